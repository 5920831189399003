"""Remove passages that stand earlier in the corpus, by doubling window lengths.

A passage is repeated if ``window`` of its words in a row are.  Windows of that
length are too many to compare, so shorter ones go first: a long window can only
be repeated if a short one inside it is.  Level by level, only windows around
short windows found in several documents are extended to twice the length, until
the full length is reached or nothing is left.

Two things keep the comparisons few, and drop nothing:

* A long window is represented by one short window inside it, the one with the
  smallest hash.  Equal windows have equal representatives, and neighbours
  mostly share theirs.
* At full length, neighbouring windows with one representative are compared as
  one *stretch*.  Only where a representative stands in different stretches, at
  the edges of copied text, are the first copies compared window by window.

Every comparison is a count or a minimum by hash, which Spark combines before
it shuffles, so a passage in a third of all documents is no burden.

Words stand between white space and are compared unchanged, by 64-bit hashes.
Earlier means a smaller id, or an earlier place in the same document; null ids
come last.  Rows that repeat an id are not compared with each other.  Null and
empty texts have no words; documents shorter than a window lose nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.tables import table
from listingflow.llm.words import SPACES, Words, blocks, byte_table, double, grams, mix, split_words, text_bytes, window_starts

WINDOW = 20
SHORTEST = 10

_TABLE = byte_table(SPACES, lower=False)
_ROW = np.uint64(0xD6E8FEB86659FD93)


class Windows(NamedTuple):
    """All windows of a block: first word, row, hash, and representatives by level, shortest first."""

    at: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    levels: list[np.ndarray]


class Stretches(NamedTuple):
    """Neighbouring windows with one representative: first and last window, and hash of the text."""

    first: np.ndarray
    last: np.ndarray
    hash: np.ndarray


def lengths(window: int) -> list[int]:
    """Window lengths of the levels, each twice the one before, ending at ``window``."""
    out = [window]
    while out[0] % 2 == 0 and out[0] > SHORTEST:
        out.insert(0, out[0] // 2)
    return out


def _least(h: np.ndarray, n: int) -> np.ndarray:
    """Minimum of every ``n`` values in a row."""
    k = 1
    while 2 * k <= n:
        h, k = np.minimum(h[:-k], h[k:]), 2 * k
    return np.minimum(h[: len(h) - (n - k)], h[n - k :]) if k < n else h


def read_windows(words: Words, window: int) -> Windows:
    """Hashes and representatives of all windows of a block."""
    if len(words.row) < window:
        none = np.zeros(0, np.uint64)
        return Windows(none.astype(np.int64), none.astype(np.int64), none, [none for _ in lengths(window)[1:]])
    sizes = lengths(window)
    at = np.flatnonzero(window_starts(words, window))
    h = grams(words.hash, sizes[0])
    levels = []
    for n in sizes[:-1]:
        levels.append(_least(h, window - n + 1)[at])
        h = double(h, n)
    return Windows(at, words.row[at], h[at], levels)


def read_stretches(w: Windows) -> Stretches:
    same = np.zeros(len(w.at), bool)
    by = w.levels[-1] if w.levels else w.hash
    same[1:] = (by[1:] == by[:-1]) & (w.row[1:] == w.row[:-1])
    first = np.flatnonzero(~same)
    last = np.append(first[1:], len(same))[: len(first)] - 1
    length = (last - first).astype(np.uint64)
    # First and last window cover all words between them unless a representative repeats; then each window counts.
    total = np.append(np.uint64(0), np.cumsum(mix(w.hash)))
    return Stretches(first, last, mix(total[last + 1] - total[first] + mix(w.hash[first]) * _ROW + length))


def _in(row: np.ndarray, h: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each hash is in the list of its row."""
    known = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    known_row = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    return np.isin(mix(h + row.astype(np.uint64) * _ROW), mix(known + known_row * _ROW))


def _hashes(window: int, choose: Callable[[Windows, pa.RecordBatch], tuple[np.ndarray, list[np.ndarray]]]) -> Callable:
    """A map over documents: ``choose`` gives rows and hash columns, returned once for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            w = read_windows(split_words(batch.column("text"), _TABLE), window)
            row, columns = choose(w, batch)
            _, once = np.unique(mix(columns[-1] + row.astype(np.uint64) * _ROW), return_index=True)
            doc = batch.column("doc").take(pa.array(row[once]))
            yield pa.RecordBatch.from_arrays([doc, *(pa.array(c[once].view(np.int64)) for c in columns)], ["doc", "by", "h"][: 1 + len(columns)])

    return run


def _per_document(rows: DataFrame, hashes: str, name: str) -> DataFrame:
    """The hashes of each document as one array; no longer than the document."""
    return rows.groupBy("doc").agg(F.collect_set(hashes).alias(name))


def repeated(texts: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Per ``doc``, hashes of the ``stretches`` and of the single ``windows`` that an earlier document holds."""
    alive = None
    levels = len(lengths(window)) - 1
    for level in range(levels):

        def short(w: Windows, batch: pa.RecordBatch, level: int = level) -> tuple[np.ndarray, list[np.ndarray]]:
            keep = _in(w.row, w.levels[level - 1], batch.column("alive")) if level else slice(None)
            return w.row[keep], [w.levels[level][keep]]

        source = texts.join(alive, "doc") if level else texts
        found = source.mapInArrow(_hashes(window, short), "doc bigint, by bigint")
        shared = found.groupBy("by").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("by")
        alive = _per_document(found.join(shared, "by"), "by", "alive")

    def stretches(w: Windows, batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        s = read_stretches(w)
        by, row = (w.levels[-1] if w.levels else w.hash)[s.first], w.row[s.first]
        keep = _in(row, by, batch.column("alive")) if levels else slice(None)
        return row[keep], [by[keep], s.hash[keep]]

    source = texts.join(alive, "doc") if levels else texts
    long = source.mapInArrow(_hashes(window, stretches), "doc bigint, by bigint, h bigint")
    firsts = long.groupBy("h").agg(F.min("doc").alias("first"), F.min("by").alias("by"), F.count(F.lit(1)).alias("n"))
    copies = long.select("doc", "h").join(firsts.where("n > 1").select("h", "first"), "h").where("doc > first")

    mixed = firsts.groupBy("by").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("by")
    edges = _per_document(firsts.join(mixed, "by").select(F.col("first").alias("doc"), "h"), "h", "edges")

    def singles(w: Windows, batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        s = read_stretches(w)
        keep = _in(w.row[s.first], s.hash, batch.column("edges"))
        inside = np.repeat(keep, s.last - s.first + 1)
        return w.row[inside], [w.hash[inside]]

    pieces = texts.join(edges, "doc").mapInArrow(_hashes(window, singles), "doc bigint, by bigint").withColumnRenamed("by", "h")
    earliest = pieces.groupBy("h").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("h", "first")
    return _per_document(copies, "h", "stretches"), _per_document(pieces.join(earliest, "h").where("doc > first"), "h", "windows")


def _removed(window: int):
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept: string>")
    def run(texts: pa.Array, stretches: pa.Array, windows: pa.Array) -> pa.Array:
        out = []
        for batch in blocks(iter([pa.RecordBatch.from_arrays([texts, stretches, windows], ["text", "stretches", "windows"])]), "text"):
            data, _ = text_bytes(batch.column("text"))
            words = split_words(batch.column("text"), _TABLE)
            w = read_windows(words, window)
            s = read_stretches(w)
            gone = np.repeat(_in(w.row[s.first], s.hash, batch.column("stretches")), s.last - s.first + 1)
            gone |= _in(w.row, w.hash, batch.column("windows"))
            own = mix(w.hash + w.row.astype(np.uint64) * _ROW)
            order = np.argsort(own, kind="stable")
            gone[order[1:][own[order[1:]] == own[order[:-1]]]] = True
            border = np.zeros(len(words.row) + 1, np.int64)
            border[w.at[gone]] += 1
            border[w.at[gone] + window] -= 1
            keep = np.cumsum(border[:-1]) == 0
            ends = np.cumsum(words.counts)
            for n, end in zip(words.counts.tolist(), ends.tolist(), strict=True):
                mine = np.flatnonzero(np.diff(np.concatenate([[False], keep[end - n : end], [False]]).astype(np.int8))) + end - n
                runs = [data[words.start[a] : words.end[b - 1]].tobytes() for a, b in mine.reshape(-1, 2)]
                kept = b" ".join(b" ".join(runs).split())
                out.append({"n_words": n, "n_removed": n - int(keep[end - n : end].sum()), "kept": kept.decode()})
        return pa.array(out, kind)

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs`` its id, ``n_words``, ``n_removed`` and the ``kept`` words, joined by blanks."""
    last = F.lit((1 << 63) - 1)
    texts = docs.select(F.coalesce(docs[doc_id].cast("long"), last).alias("doc"), docs[text].alias("text"))
    stretches, windows = repeated(texts, window)
    rows = texts.join(stretches, "doc", "left").join(windows, "doc", "left")
    done = rows.select(F.nullif("doc", last).alias(doc_id), _removed(window)(F.col("text"), F.col("stretches"), F.col("windows")).alias("r"))
    return done.select(doc_id, "r.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words left once every passage that stands earlier in the corpus is gone."""
    found = remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
