"""Exact Jaccard join of documents on word shingles, by pivots and the triangle inequality.

Jaccard distance, 1 - intersection / union, is a metric, so distances to a pivot
bound those between other documents.  Texts without a common passage are all at
distance 1, though, where no pivot can tell them apart.  So regions come from
single shingles first: documents with enough in common share one of their rarest
shingles (``n - t n + 1`` of ``n``), and all that share one belong to the region
of the same pivot.  Documents with several rare shingles are in several regions.
Rare is judged by a table of counts over all documents, of fixed size; an
inexact count costs time, not links.

Regions are joined twice.  Sizes and sketches of the sets rule out most pairs and
leave groups of likely copies, connected across regions.  Each group is then
joined exactly: all documents are compared with a pivot, and those not linked to
it with what the triangle inequality leaves.  Pairs already connected are
skipped, so a group of many copies takes few comparisons.  A group too large for
one task is cut in blocks, and every two blocks are joined.

Equal sets are one from the start.  A document's set holds its distinct shingles of ``size``
words; with fewer words, all of them are one shingle.  Words stand between white
space, A-Z folded.  Null texts and texts without words have an empty set and no
links.  Sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.components import components
from listingflow.llm.tables import staged, table
from listingflow.llm.words import SPACES, blocks, byte_table, grams, mix, split_words, window_starts

SHINGLE = 5
PERCENT = 80

# Documents and shingles compared in one task; larger regions are cut in blocks, and every two blocks compared.
BLOCK = 4096
BLOCK_SHINGLES = 1 << 19
COUNT_BITS = 20
LEAST_LEVEL = 10
_CHUNK = 1 << 16
_SALTS = 16

_TABLE = byte_table(SPACES, lower=True)
_ROW = np.uint64(0xD6E8FEB86659FD93)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, by row."""
    words = split_words(texts, _TABLE)
    whole = np.flatnonzero(window_starts(words, size))
    row, h = words.row[whole], grams(words.hash, size)[whole] if len(whole) else words.hash[:0]
    ends = np.cumsum(words.counts)
    for n in range(1, size):  # shorter texts, by their number of words
        short = np.flatnonzero(words.counts == n)
        if len(short):
            own = words.hash[(ends[short, None] - n + np.arange(n)).ravel()]
            row = np.concatenate([row, short])
            h = np.concatenate([h, mix(grams(own, n)[::n] + np.uint64(n))])
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (h[1:] != h[:-1])
    return row[new], h[new]


def sketch_levels(n: np.ndarray) -> np.ndarray:
    """Binary logarithm of the bits in the sketch of a set of ``n``: at least as many bits as elements."""
    return np.maximum(LEAST_LEVEL, np.ceil(np.log2(np.maximum(n, 1)))).astype(np.int64)


def sketches(row: np.ndarray, h: np.ndarray, n: np.ndarray) -> list[bytes]:
    """Whether the shingles of each row that fall on each bit are odd in number; ``n`` has the sizes.

    Two sketches never differ in more bits than their sets do in shingles.
    """
    levels, out = sketch_levels(n), [b""] * len(n)
    for level in np.unique(levels).tolist():
        rows = np.flatnonzero(levels == level)
        mine = levels[row] == level
        place = np.searchsorted(rows, row[mine])
        bit = (h[mine] & np.uint64((1 << level) - 1)).astype(np.int64)
        step = max(1, (1 << 18) >> level)
        for first in range(0, len(rows), step):
            k = min(step, len(rows) - first)
            own = slice(*np.searchsorted(place, [first, first + k]))
            odd = np.bincount(((place[own] - first) << level) + bit[own], minlength=k << level) & 1
            for r, s in zip(rows[first : first + k].tolist(), np.packbits(odd.astype(np.uint8).reshape(k, -1), axis=1), strict=True):
                out[r] = s.tobytes()
    return out


class Sketches:
    """Sketches of many sets, compared at the length of the shorter one; a longer one is folded in half."""

    def __init__(self, bits: list[bytes], n: np.ndarray) -> None:
        self.n, self.levels = n, sketch_levels(n)
        self.at, self.rows = {}, {}
        for level in np.unique(self.levels).tolist():
            parts = []
            for longer in (0, 1):
                own = np.flatnonzero(self.levels == level + longer)
                words = np.frombuffer(b"".join(bits[i] for i in own.tolist()), np.uint64).reshape(len(own), 1 + longer, -1 if len(own) else 1 << (level - 6))
                parts.append((own, np.bitwise_xor.reduce(words, axis=1)))
            own = np.concatenate([p[0] for p in parts])
            order = np.argsort(own)
            self.at[level], self.rows[level] = own[order], np.concatenate([p[1] for p in parts])[order]

    def near(self, i: int, others: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``others`` may be linked to ``i``, and in how many bits they differ.

        Sizes and sketches prove that the rest are not.
        """
        n = self.n
        others = others[100 * np.minimum(n[others], n[i]) >= percent * np.maximum(n[others], n[i])]
        found, bits = [others[:0]], [others[:0]]
        shared = np.minimum(self.levels[others], self.levels[i])
        for level in np.unique(shared).tolist():
            mine, at = others[shared == level], self.at[level]
            rows = self.rows[level]
            differ = np.bitwise_count(rows[np.searchsorted(at, mine)] ^ rows[np.searchsorted(at, i)]).sum(axis=1, dtype=np.int64)
            keep = (100 + percent) * differ <= (100 - percent) * (n[mine] + n[i])
            found.append(mine[keep])
            bits.append(differ[keep])
        return np.concatenate(found), np.concatenate(bits)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all documents fall into each of ``2 ** COUNT_BITS`` hash ranges."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in blocks(batches, "text"):
            h = shingles(batch.column("text"), size)[1]
            total += np.bincount((h >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        parts = total.reshape(-1, _CHUNK)
        # Salted, so that the counts of many tasks meet in steps.
        salt = np.full(len(parts), TaskContext.get().partitionId() % _SALTS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts)), pa.int32()), pa.array(salt, pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", "salt", "n"])

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(_CHUNK, np.int64), None
        for batch in parts:
            part = batch.column("part")[:1] if len(batch) else part
            for n in batch.column("n"):
                total += np.frombuffer(n.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([part, pa.array([total.tobytes()])], ["part", "n"])

    partial = docs.select("text").mapInArrow(count, "part int, salt int, n binary")
    salted = partial.groupBy("part", "salt").applyInArrow(add, "part int, n binary")
    counts = np.zeros((1 << COUNT_BITS) // _CHUNK * _CHUNK, np.int64).reshape(-1, _CHUNK)
    for r in salted.groupBy("part").applyInArrow(add, "part int, n binary").collect():
        counts[r.part] = np.frombuffer(r.n, np.int64)
    return counts.ravel()


def summaries(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document ``key``, ``doc``: set size ``n``, ``set`` hash, parity ``sketch`` and its ``rare`` shingles."""
    counts = docs.sparkSession.sparkContext.broadcast(np.minimum(shingle_counts(docs, size), (1 << 24) - 1).astype(np.uint32))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            row, h = shingles(batch.column("text"), size)
            n = np.bincount(row, minlength=len(batch))
            total = np.append(np.uint64(0), np.cumsum(mix(h ^ _ROW)))
            ends = np.cumsum(n)
            sets = mix(total[ends] - total[ends - n] + n.astype(np.uint64))
            seen = counts.value[(h >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64)
            order = np.lexsort(((seen << np.uint64(40)) | (h & np.uint64((1 << 40) - 1)), row))
            place = np.arange(len(row)) - (ends - n)[row]
            first = place < (n - (percent * n + 99) // 100 + 1)[row]
            rare, rare_ends = h[order][first].view(np.int64), np.append(0, np.cumsum(np.bincount(row[first], minlength=len(batch))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("doc"), pa.array(n), pa.array(sets.view(np.int64)), pa.array(sketches(row, h, n), pa.binary()), pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(rare))],
                ["key", "doc", "n", "set", "sketch", "rare"],
            )

    return staged(docs.mapInArrow(summarise, "key bigint, doc bigint, n bigint, set bigint, sketch binary, rare array<bigint>"), "near-dedup")


def in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Add ``part``: large groups are cut in blocks, and each pair of blocks is a part."""
    blocks = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") / BLOCK_SHINGLES)
    sizes = rows.groupBy(group).agg(F.ceil(blocks).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return rows.join(sizes, group).withColumn("part", F.explode(parts)).drop("blocks")


def linked_by(rows: DataFrame, group: str, link: Callable[[pa.RecordBatch, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Links ``a``, ``b`` that ``link`` finds in each part of each group; it gets whole groups and their borders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(batch: pa.RecordBatch, borders: np.ndarray) -> pa.RecordBatch:
            sets = batch.column("set").to_numpy()
            pairs = list(link(batch, borders))
            a, b = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, np.int64) for k in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(sets[a]), pa.array(sets[b])], ["a", "b"])

        for batch in batches:
            held.append(batch)
            keys = [np.concatenate([h.column(k).to_numpy() for h in held]) for k in (group, "part")]
            new = np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])) + 1
            if len(new):
                whole = pa.concat_batches(held)
                yield found(whole.slice(0, new[-1]), np.append(0, new))
                held = [whole.slice(new[-1])]
        if held:
            whole = pa.concat_batches(held)
            yield found(whole, np.array([0, len(whole)]))

    dealt = in_blocks(rows, group).repartition(group, "part").sortWithinPartitions(group, "part")
    return dealt.mapInArrow(run, "a bigint, b bigint")


def candidates(regions: DataFrame, percent: int) -> DataFrame:
    """Links that connect, in each region, all documents whose sketches don't rule a link out."""

    def link(batch: pa.RecordBatch, borders: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        known = Sketches(batch.column("sketch").to_pylist(), batch.column("n").to_numpy())
        for start, end in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            left = np.arange(start, end)
            while len(left) > 1:
                root, left, reached = left[0], left[1:], [left[0]]
                while reached and len(left):
                    near = np.sort(known.near(int(reached.pop()), left, percent)[0])
                    if len(near):
                        yield np.full(len(near), root), near
                        reached += near.tolist()
                        left = np.setdiff1d(left, near, assume_unique=True)

    return linked_by(regions, "region", link)


def exact_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the texts of each group, as many as it takes to connect what is connected."""
    reach = 1 - percent / 100 + 1e-9

    def link(batch: pa.RecordBatch, borders: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            if end - start < 2:
                continue
            row, h = shingles(batch.column("text").slice(start, end - start), size)
            n = np.bincount(row, minlength=end - start)
            sets = np.split(h, np.cumsum(n)[:-1])
            known = Sketches(sketches(row, h, n), n)

            def distance(i: int, j: int) -> float:
                """0 if linked."""
                common = np.isin(sets[i], sets[j], assume_unique=True).sum()
                union = n[i] + n[j] - common
                return 0.0 if 100 * common >= percent * union else 1 - common / union

            # Most others are near a document of middling size, if near any.
            pivot = int(np.argsort(n)[len(n) // 2])
            near, _ = known.near(pivot, np.arange(len(n)), percent)
            group = np.arange(len(n))
            for j in near.tolist():
                if distance(pivot, j) == 0.0:
                    group[j] = pivot
            linked = group == pivot
            if linked.sum() > 1:
                yield np.full(linked.sum() - 1, pivot + start), np.flatnonzero(linked & (np.arange(len(n)) != pivot)) + start
            for i in np.flatnonzero(~linked).tolist():
                # What is linked to the pivot can't be near a document more than twice as far from it.
                apart = group != group[i]
                if distance(pivot, i) > 2 * reach:
                    apart &= ~linked
                others, bits = known.near(i, np.flatnonzero(apart), percent)
                others = others[np.argsort(bits, kind="stable")]
                while len(others):
                    j, others = int(others[0]), others[1:]
                    if distance(i, j) == 0.0:
                        yield np.array([i + start]), np.array([j + start])
                        group[group == group[j]] = group[i]
                        others = others[group[others] != group[i]]

    return linked_by(members, "root", link)


def links(summary: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between set hashes: not all, but enough to connect what is connected."""
    shingle = summary.select("set", F.explode("rare").alias("shingle"))
    first = shingle.groupBy("shingle").agg(F.min("set").alias("region"), F.max("set").alias("last")).where("region < last")
    regions = staged(shingle.join(first, "shingle").select("region", "set").distinct(), "near-dedup")
    classes = summary.groupBy("set").agg(F.min("key").alias("key"))
    known = summary.join(classes, ["set", "key"]).dropDuplicates(["set"]).select("set", "key", "n", "sketch")
    near = components(candidates(regions.join(known.drop("key"), "set"), percent)).withColumnRenamed("node", "set")
    members = near.join(known.select("set", "key", "n"), "set").join(docs.select("key", "text"), "key").dropDuplicates(["set"])
    return exact_links(members.select("root", "set", "n", "text"), size, percent)


def groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs`` its ``key``, ``doc``, set size ``n``, ``component`` and ``root``.

    ``component`` is the smallest id that its links reach.  Ids may be null or
    repeated; ``root`` tells groups apart all the same (null without words).
    """
    rows = docs.select(row_key(docs[doc_id], docs[text]).alias("key"), docs[doc_id].cast("long").alias("doc"), docs[text].alias("text"))
    summary = summaries(rows, size, percent)
    full = summary.where("n > 0")
    roots = components(links(full, rows, size, percent))
    classes = full.groupBy("set").agg(F.min("doc").alias("doc")).join(roots.withColumnRenamed("node", "set"), "set", "left")
    classes = classes.select("set", "doc", F.coalesce("root", "set").alias("root"))
    first = classes.groupBy("root").agg(F.min("doc").alias("component"))
    named = classes.join(first, "root").select("set", "component", "root")
    done = full.select("key", "doc", "n", "set").join(named, "set").select("key", "doc", "n", "component", "root")
    return done.unionByName(summary.where("n = 0").select("key", "doc", "n", F.col("doc").alias("component"), F.lit(None).cast("long").alias("root")))


def row_key(doc_id: Column, text: Column) -> Column:
    """A hash that tells rows apart even where an id is repeated or null."""
    return F.xxhash64(doc_id, text)


def keep_one(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near copies, that of the smallest id; columns unchanged.

    Rows without words are in no group, and all stay.
    """
    found = groups(docs, size, percent).where("n > 0")
    chosen = staged(found.groupBy("root").agg(F.min(F.struct(F.col("doc").isNull(), "doc", "key")).alias("k")).select("k.key"), "near-dedup")
    worded = F.coalesce(docs["text"].rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.where(worded).select(row_key(docs["doc_id"], docs["text"]).alias("key"), F.struct("*").alias("row"))
    return rows.join(chosen, "key").dropDuplicates(["key"]).select("row.*").unionByName(docs.where(~worded))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of near copies it belongs to: 4-word shingles, similarity 0.85."""
    found = groups(table(spark, folder, "documents"), size=4, percent=85)
    return found.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
