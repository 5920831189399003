"""Benchmark decontamination with suffix arrays of the training text.

Every block of training documents is a shard.  Its suffix array holds the word
positions at which a benchmark window could begin, sorted by the words that
follow; each window of each benchmark item is then binary-searched in it, which
gives all places where the window stands.  From those places the longest
verbatim match is read off, and the documents with any match can be removed.

A window is ``window`` consecutive words of an item; an item with fewer words
is one window.  Words are runs of ASCII letters (folded to lower case), digits
and characters beyond ASCII.  Null and empty texts have no words and no hits;
items without words match nothing; items given twice under one id count once.

The benchmark is the query set: it is read in blocks of ``BENCHMARK_BYTES``,
each sent to all executors and searched in turn.  The driver holds all blocks, so a
benchmark must fit there; its items may have any length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.tables import table
from listingflow.llm.words import BLOCK_BYTES, NON_ALPHANUMERIC, Words, byte_table, split_words, text_bytes

WINDOW = 10
BENCHMARK_BYTES = 8 << 20

_TABLE = byte_table(NON_ALPHANUMERIC, lower=True)
_MATCH = "struct<n_words: bigint, n_hit: bigint, items: array<string>, longest: bigint, longest_at: bigint, hit: binary>"


class TestSuffixes:
    """The windows of a block of benchmark items, by ids of its own vocabulary."""

    def __init__(self, ids: list[str], texts: list[str], window: int) -> None:
        words = split_words(pa.array(texts, pa.string()), _TABLE)
        self.window = window
        self.vocabulary = np.unique(words.hash)
        self.tokens = (np.searchsorted(self.vocabulary, words.hash) + 1).astype(">u4")
        ends = np.cumsum(words.counts)
        self.item_end = np.repeat(ends, words.counts)
        length = np.minimum(np.repeat(words.counts, words.counts), window)
        start = np.flatnonzero(np.arange(len(self.tokens)) + length <= self.item_end)
        length = length[start]
        keys = suffix_keys(self.tokens, start, start + length, window)
        # One search per distinct window; the items that hold it stand in item_of[first[w]:first[w + 1]].
        self.keys, which = np.unique(keys, return_inverse=True)
        self.length = np.zeros(len(self.keys), np.int64)
        self.length[which] = length
        # The last suffix that begins with a window: whatever follows its own words.
        last = self.keys.view(">u4").reshape(-1, window).copy()
        last[np.arange(window) >= self.length[:, None]] = 0xFFFFFFFF
        self.last = last.view(self.keys.dtype).ravel()
        pairs = np.unique(np.stack([which, words.row[start]], axis=1), axis=0) if len(start) else np.zeros((0, 2), int)
        self.item_of = np.array(ids, object)[pairs[:, 1]] if len(pairs) else np.zeros(0, object)
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(self.keys) + 1))
        # The shortest window that begins with a word; a training suffix shorter than that can't match.
        self.need = np.full(len(self.vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(self.need, self.tokens[start].astype(np.int64), length)
        self.raw = self.tokens.tobytes()
        self.order = suffix_order(self.tokens, self.item_end).tolist()

    def longest(self, suffix: bytes) -> int:
        """Words that ``suffix`` shares with the benchmark suffix that matches it longest."""
        at = bisect_left(self.order, suffix, key=lambda i: self.raw[4 * i : 4 * self.item_end[i]])
        best = 0
        for i in self.order[max(0, at - 1) : at + 1]:
            n = min(len(suffix) // 4, int(self.item_end[i]) - i)
            differ = np.flatnonzero(np.frombuffer(suffix, ">u4", n) != self.tokens[i : i + n])
            best = max(best, int(differ[0]) if len(differ) else n)
        return best


def suffix_order(tokens: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Starts of all suffixes, each up to its ``end``, in the order of their words.

    Suffixes are ranked by their first word, then by twice as many words each time.
    """
    at = np.arange(len(tokens))
    rank, step, distinct = tokens.astype(np.int64), 1, 0
    while True:
        after = np.zeros(len(rank), np.int64)
        inside = at + step < end
        after[inside] = rank[at[inside] + step]
        found, which = np.unique(rank * (max(len(rank), int(rank.max(initial=0))) + 1) + after, return_inverse=True)
        rank, step = which + 1, 2 * step
        if len(found) == distinct or len(found) == len(rank):
            return np.argsort(rank, kind="stable")
        distinct = len(found)


def suffix_keys(tokens: np.ndarray, start: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` tokens from each start, none beyond its end, as byte strings that sort like them."""
    at = start[:, None] + np.arange(depth)
    inside = at < np.asarray(end)[:, None]
    words = np.where(inside, tokens[np.minimum(at, max(len(tokens) - 1, 0))], 0) if len(start) else np.zeros((0, depth))
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * depth}").ravel()


def search(words: Words, test: TestSuffixes, hit: np.ndarray) -> tuple[dict[int, set[str]], dict[int, tuple[int, int]]]:
    """Mark in ``hit`` the words under any window; per row, the items found and the longest match (length, word)."""
    known = np.minimum(np.searchsorted(test.vocabulary, words.hash), max(len(test.vocabulary) - 1, 0))
    tokens = np.where(test.vocabulary[known] == words.hash, known + 1, 0).astype(">u4") if len(test.vocabulary) else np.zeros(len(words.row), ">u4")
    n = len(tokens)
    row_end = np.cumsum(words.counts)
    stops = np.append(np.flatnonzero(tokens == 0), n)
    run_end = np.minimum(stops[np.searchsorted(stops, np.arange(n))], row_end[words.row])
    candidates = np.flatnonzero((tokens > 0) & (run_end - np.arange(n) >= test.need[tokens.astype(np.int64)]))
    keys = suffix_keys(tokens, candidates, run_end[candidates], test.window)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = candidates[order], keys[order]
    low = np.searchsorted(keys, test.keys, "left")
    high = np.searchsorted(keys, test.last, "right")

    items: dict[int, set[str]] = {}
    border = np.zeros(n + 1, np.int64)
    found = []
    for w in np.flatnonzero(high > low):
        places = suffixes[low[w] : high[w]]
        np.add.at(border, places, 1)
        np.add.at(border, places + test.length[w], -1)
        found.append(places)
        names = test.item_of[test.first[w] : test.first[w + 1]]
        for row in np.unique(words.row[places]).tolist():
            items.setdefault(row, set()).update(names)
    hit |= np.cumsum(border[:-1]) > 0

    longest: dict[int, tuple[int, int]] = {}
    for at in np.unique(np.concatenate(found)).tolist() if found else ():
        row = int(words.row[at])
        best = longest.get(row, (0, 0))
        if run_end[at] - at > best[0]:
            length = test.longest(tokens[at : run_end[at]].tobytes())
            if length > best[0]:
                longest[row] = length, int(at - row_end[row] + words.counts[row])
    return items, longest


def benchmark_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list[str], list[str]]]:
    """Ids and texts of the benchmark, ``BENCHMARK_BYTES`` of text at a time."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col(item_id).cast("string").alias("i"), F.coalesce(text, F.lit("")).alias("t")).toLocalIterator():
        ids.append(row.i or "")
        texts.append(row.t)
        size += len(row.t)
        if size >= BENCHMARK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def contamination(text: Column, items: DataFrame, item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> Column:
    """Matches of ``text`` with the benchmark ``items``.

    A struct: ``n_words``; ``n_hit`` words under any window; ``items``, the ids of
    the items found, sorted as strings; ``longest``, the length in words of the
    longest verbatim match, and ``longest_at``, the word it begins at (null
    without a match); ``hit``, one bit per word.
    """
    found = F.lit(None).cast(_MATCH)
    for ids, texts in benchmark_blocks(items, item_id, item_text):
        found = _searched(TestSuffixes(ids, texts, window))(text, found)
    return found


def _searched(test: TestSuffixes):
    @F.arrow_udf(_MATCH)
    def run(texts: pa.Array, before: pa.Array) -> pa.Array:
        _, offsets = text_bytes(texts)
        out, at = [], 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
            words = split_words(texts.slice(at, to - at), _TABLE)
            earlier = before.slice(at, to - at).to_pylist()
            ends = np.cumsum(words.counts)
            hit = np.zeros(len(words.row), bool)
            for row, old in enumerate(earlier):
                if old and old["n_hit"]:
                    n = int(words.counts[row])
                    hit[ends[row] - n : ends[row]] = np.unpackbits(np.frombuffer(old["hit"], np.uint8), count=n)
            items, longest = search(words, test, hit)
            for row, old in enumerate(earlier):
                n = int(words.counts[row])
                mine = hit[ends[row] - n : ends[row]]
                names = items.get(row, set()) | set(old["items"] if old else ())
                best = max([longest.get(row, (0, 0)), ((old or {}).get("longest") or 0, (old or {}).get("longest_at") or 0)], key=lambda x: x[0])
                out.append({"n_words": n, "n_hit": int(mine.sum()), "items": sorted(names), "longest": best[0] or None, "longest_at": best[1] if best[0] else None, "hit": np.packbits(mine).tobytes() if names else b""})
            at = to
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("longest", pa.int64()), ("longest_at", pa.int64()), ("hit", pa.binary())]))

    return run


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows whose text holds any benchmark window; columns unchanged."""
    found = contamination(docs["text"], items, window=window)
    return docs.where(found["n_hit"] == 0)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it stands in the benchmark, and in which items."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", contamination(docs["text"], table(spark, folder, "benchmark")).alias("m"))
    return found.select(
        "doc_id",
        "m.n_words",
        "m.n_hit",
        F.size("m.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("m.items", ","), 256).alias("items_sha256"),
        (F.col("m.n_hit") > 0).alias("contaminated"),
        F.col("m.longest").alias("longest_match_words"),
        F.col("m.longest_at").alias("longest_match_start"),
    )
