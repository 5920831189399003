"""Byte-level BPE: texts to token ids and back.

A rank file names the tokens of a vocabulary in the order in which they are
merged.  From it a tokenizer of the ``tokenizers`` library is built, in which
every byte stands as a printable character.  Each Arrow batch of texts is cut
into words with the white space before them, every distinct word is encoded
once, and the ids and offsets of all words are laid out with numpy.  Decoding
turns the characters of the tokens back into bytes and joins those of a text, so
a character whose bytes lie in several tokens comes back whole.

Null and empty texts have no tokens.  Text that looks like a special token is
ordinary text.  A long text is encoded in sections that end before white space,
where a match of the split pattern always ends, so beside its ids it takes the
memory of one section; only a run without white space is encoded in one go.
A large batch is encoded and decoded ``TEXTS`` texts at a time for the same reason.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from listingflow.llm.tables import table

# Characters encoded at once.
SECTION = 1 << 20
# Texts encoded or decoded at once.
TEXTS = 256
# Distinct words whose tokens a task keeps.
REMEMBERED = 1 << 18

# Bytes that stand for themselves; the others are named by the characters from 256 on, in their order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_TO_CHARACTER = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + k) for k, b in enumerate(_OTHERS)}
CHARACTER_TO_BYTE = {c: b for b, c in BYTE_TO_CHARACTER.items()}

# Characters with the Unicode property White_Space.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_BREAK = re.compile(f"(?<=[^{_WHITE}])[{_WHITE}]")


class Vocabulary(NamedTuple):
    """A tokenizer and the bytes of every token, by id."""

    tokenizer: Tokenizer
    tokens: pa.Array


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file: a line per token with its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    names = {token: "".join(map(BYTE_TO_CHARACTER.get, token)) for token in ranks}
    # Any two tokens that make up a third may be merged, the third of lowest rank first.
    merges = [
        (names[token[:k]], names[token[k:]])
        for token in sorted(ranks, key=ranks.get)
        for k in range(1, len(token))
        if token[:k] in ranks and token[k:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({names[token]: rank for token, rank in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return Vocabulary(tokenizer, token_bytes(tokenizer))


def token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """The bytes of every token of a byte-level tokenizer; null for ids that it does not use."""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    out: list[bytes | None] = [None] * (max(vocab.values()) + 1)
    for name, k in vocab.items():
        out[k] = bytes(map(CHARACTER_TO_BYTE.get, name))
    return pa.array(out, pa.large_binary())


def _sections(texts: pa.Array) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """Rows, first characters and strings of parts of the texts, about ``SECTION`` characters at a time."""
    rows, firsts, parts, size = [], [], [], 0
    for row, value in enumerate(texts):
        text, at = value.as_py() or "", 0
        while at < len(text):
            cut = _BREAK.search(text, at + SECTION)
            end = cut.start() if cut else len(text)
            rows.append(row)
            firsts.append(at)
            parts.append(text[at:end])
            size += end - at
            at = end
            if size >= SECTION:
                yield rows, firsts, parts
                rows, firsts, parts, size = [], [], [], 0
    if parts:
        yield rows, firsts, parts


class _Places(dict):
    """Numbers words from 0 in the order in which they are first looked up; ``new`` are those since it was emptied."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        place = self[word] = len(self)
        return place


class Encoder:
    """Encodes words and remembers about ``REMEMBERED`` of them from one batch to the next."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.places = _Places()
        # Characters and tokens of each known word; ids and first characters of all their tokens.
        self.length, self.size, self.ids, self.begins = (np.zeros(0, np.int32) for _ in range(4))

    def _look_up(self, words: Iterator[str]) -> np.ndarray:
        """The places of words among the known ones; those that are new are encoded."""
        if len(self.places) > REMEMBERED:
            self._forget()
        places = np.fromiter(map(self.places.__getitem__, words), np.int64)
        new = self.places.new
        if new:
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            self.length = np.append(self.length, np.fromiter(map(len, new), np.int32, len(new)))
            self.size = np.append(self.size, np.bincount(found.word_ids, minlength=len(new)))
            self.ids = np.append(self.ids, np.array(found.ids, np.int32))
            self.begins = np.append(self.begins, np.fromiter((begin for begin, _ in found.offsets), np.int32, len(found)))
            self.places.new = []
        return places

    def tokens(self, firsts: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of parts of texts, the characters at which they begin, and the number of ids per part."""
        words = [_WORD.findall(part) for part in parts]
        word = self._look_up(chain.from_iterable(words))
        part_ends = np.cumsum([len(w) for w in words])
        part_begins = np.cumsum([0, *map(len, parts)])[:-1]
        length = self.length[word]
        word_begins = np.cumsum(length) - length + np.repeat(np.array(firsts) - part_begins, np.diff(part_ends, prepend=0))
        # Where the ids of each word lie among those of the known words.
        count = self.size[word]
        ends = np.cumsum(count)
        at = np.arange(ends[-1]) + np.repeat((np.cumsum(self.size) - self.size)[word] - ends + count, count)
        begins = self.begins[at] + np.repeat(word_begins, count).astype(np.int32)
        return self.ids[at], begins, np.diff(ends[part_ends - 1], prepend=0)


def _pieces(batch: pa.Array) -> Iterator[pa.Array]:
    """A batch in parts of ``TEXTS`` values; an empty one is one part."""
    return (batch.slice(at, TEXTS) for at in range(0, max(len(batch), 1), TEXTS))


def encode_texts(encoder: Encoder, texts: pa.Array) -> pa.StructArray:
    """The ``ids`` of every text and the characters at which they ``start``."""
    ids, starts, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], np.zeros(len(texts) + 1, np.int64)
    for rows, firsts, parts in _sections(texts):
        own, begins, count = encoder.tokens(firsts, parts)
        ids.append(own)
        starts.append(begins)
        np.add.at(sizes, np.array(rows) + 1, count)
    offsets = pa.array(np.cumsum(sizes), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (ids, starts)]
    return pa.StructArray.from_arrays(lists, ["ids", "starts"])


def encode_batches(encoder: Encoder, batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
    """What ``encode_texts`` gives for all batches, for at most ``TEXTS`` texts at a time."""
    for texts in chain.from_iterable(map(_pieces, batches)):
        yield encode_texts(encoder, texts)


def _by_pieces(run: Callable[[pa.Array], pa.Array], batch: pa.Array) -> pa.Array:
    return pa.concat_arrays([run(piece) for piece in _pieces(batch)])


def _joined(ids: pa.Array, values: pa.Array, width: np.ndarray) -> pa.Array:
    """One binary value per list: the bytes of its items, which ``width`` measures, in ``values``."""
    sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(sizes)])]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), values]).cast(pa.binary())


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """A struct: the token ``ids`` of a text, and ``starts``, the character at which each begins."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary.tokenizer)

    @F.arrow_udf("struct<ids: array<int>, starts: array<int>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_batches(Encoder(shared.value), batches)

    return run(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that a list of token ids stands for; null gives none, an id without a token fails."""
    tokens = vocabulary.tokens

    def piece(lists: pa.Array) -> pa.Array:
        found = tokens.take(lists.flatten())
        if found.null_count:
            raise ValueError("token id without a token")
        width = pc.binary_length(found).to_numpy()
        return _joined(lists, found.buffers()[2], width)

    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        return _by_pieces(piece, lists)

    return run(ids)


def decode_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of a list of token ids; a character cut off at either end becomes U+FFFD."""
    return F.make_valid_utf8(decode(ids, vocabulary).cast("string"))


def packed(ids: Column) -> Column:
    """Token ids as little-endian 32-bit integers, the form in which training data is stored."""

    def piece(lists: pa.Array) -> pa.Array:
        flat = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
        return _joined(lists, pa.py_buffer(flat), np.full(len(flat), 4))

    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        return _by_pieces(piece, lists)

    return run(ids)


def document_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of the text decoded from them.

    ``ranks`` is the rank file, by default the 50k one in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = read_vocabulary(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = table(spark, folder, "documents")
    encoded = docs.select("doc_id", encode(docs["text"], vocabulary)["ids"].alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(packed(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
