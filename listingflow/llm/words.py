"""Words of whole Arrow text columns as 64-bit hashes, in numpy.

A text column is one byte buffer with offsets.  A 256-entry byte table says
which bytes belong to words (and folds A-Z to a-z where wanted); word borders,
hashes and n-gram hashes are then array operations, without a Python object
per word.  Working memory follows ``BLOCK_BYTES``, not the size of the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text read at once; a longer single document is a block of its own.
BLOCK_BYTES = 1 << 20

_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xBF58476D1CE4E5B9)
_ODD_3 = np.uint64(0x94D049BB133111EB)


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """Byte -> byte inside a word (0 for a separator), A-Z folded if ``lower``.

    NUL inside a word becomes 255, which UTF-8 never has.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


# Words between white space: space and the control characters TAB to CR.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
# Words of ASCII letters, digits and anything beyond ASCII.
NON_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


class Words(NamedTuple):
    """Words of a block: row in the block, byte range in ``data``, hash; and words per row."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    counts: np.ndarray
    data: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    h = (h ^ (h >> np.uint64(30))) * _ODD_2
    h = (h ^ (h >> np.uint64(27))) * _ODD_3
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, table: np.ndarray) -> Words:
    """Every word of a string column, by ``byte_table``."""
    data, offsets = text_bytes(column)
    n = len(data)
    folded = np.zeros(n + 8, np.uint8)
    np.take(table, data, out=folded[:n])
    inside = folded[: n + 1] != 0
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    before = np.empty(n + 1, bool)
    before[0], before[1:] = False, inside[:-1]
    start = np.flatnonzero(inside & (first | ~before))
    end = np.flatnonzero(before & (first | ~inside))
    row_ends = np.searchsorted(start, offsets)
    counts = np.diff(row_ends)
    return Words(np.repeat(np.arange(len(counts)), counts), start, end, _hash(folded, start, end), counts, folded)


def _hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range, eight bytes at a step."""
    eights = np.ndarray(len(data) - 7, np.dtype("<u8"), data, strides=(1,))
    length = end - start
    out = length.astype(np.uint64) * _ODD_1
    todo, at = slice(None), start
    left = length
    while len(at):
        chunk = eights[at]
        short = left < 8
        chunk[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        out[todo] = mix(out[todo] ^ chunk)
        more = np.flatnonzero(left > 8)
        todo = more if isinstance(todo, slice) else todo[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def double(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all windows of ``2 n`` items from those of ``n`` items (shorter by ``n``)."""
    if len(h) <= n:
        return h[:0]
    return mix(h[:-n] * _ODD_1 + h[n:])


def grams(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all windows of ``n`` consecutive items, rows not regarded."""
    out = h[: max(0, len(h) - n + 1)]
    for k in range(1, n):
        out = out * _ODD_1 + mix(h[k : k + len(out)] + np.uint64(k))
    return mix(out)


def window_starts(words: Words, n: int) -> np.ndarray:
    """Whether the ``n`` words from each word on lie in one row."""
    ends = np.repeat(np.cumsum(words.counts), words.counts)
    return np.arange(len(words.row)) + n <= ends


def blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the ``text`` column of each slice holds about ``BLOCK_BYTES``."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def text_of(words: Words, i: int, j: int) -> list[bytes]:
    """Folded bytes of the words ``i`` to ``j - 1``."""
    return [words.data[a:b].tobytes() for a, b in zip(words.start[i:j], words.end[i:j], strict=True)]
