"""Draw the documents that look most like a target text (importance resampling).

Every text is a bag of hashed features: its runs of one to three words, each in
one of ``BUCKETS`` buckets.  How much likelier a bucket is in the target than in
the corpus is its gain, and the gains of a document's features add up to its
weight.  With Gumbel noise on the weights, hashed from the document's id, the
highest scores are a sample without replacement in which a document's chance
follows its weight.

A 256-byte table lower-cases A-Z and blanks separators in the UTF-8 bytes, and
``bytes.split`` yields the words.  The crc32 of a run is the seed for the run
that is one word longer.  The counts of the buckets are added up in a Counter
per task, and then over all tasks.

Null and empty texts have no features and weight 0.  Documents of fewer than
``MIN_WORDS`` words are scored but never drawn.  Among equal scores the smaller
id comes first, null last.  A long text is read in sections, so only the list of
one section's features is in memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.tables import staged, table
from listingflow.llm.words import NON_ALPHANUMERIC
from listingflow.operators.keys import dense_serial

BUCKETS = 10_000
LONGEST = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
# Bytes of text read at once.
SECTION = 1 << 20

_TABLE = bytes(32 if b in NON_ALPHANUMERIC else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _sections(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, those of about ``SECTION`` bytes at a time."""
    blanked, at = text.translate(_TABLE), 0
    while at < len(blanked):
        end = blanked.find(b" ", at + SECTION)
        end = len(blanked) if end < 0 else end
        yield blanked[at:end].split()
        at = end


def buckets(text: bytes | None) -> Iterator[tuple[int, list[int]]]:
    """Per section of a text, the number of its words and the buckets of all features that end in it."""
    before: list[bytes] = []
    for new in _sections(text or b""):
        words = before + new
        longer = [b" " + w for w in words]
        runs = list(map(crc32, words))
        found = runs[len(before) :]
        for n in range(1, LONGEST):
            # Each run of n words, and the word after it.
            runs = list(map(crc32, longer[n:], runs))
            found += runs[max(0, len(before) - n) :]
        yield len(new), [h % BUCKETS for h in found]
        before = words[1 - LONGEST :]


def bucket_counts(texts: DataFrame) -> list[int]:
    """How many features of all ``text`` values fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, found in buckets(text.as_py()):
                    total.update(found)
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket int, n long")
    # At most BUCKETS rows.
    counts = {r.bucket: r.n for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    return [counts.get(k, 0) for k in range(BUCKETS)]


def gains(docs: DataFrame, target: DataFrame) -> list[int]:
    """Per bucket, 1000 times the logarithm of its share of the target over its share of ``docs``."""
    have, want = bucket_counts(docs), bucket_counts(target)
    s_all, t_all = sum(have) + BUCKETS, sum(want) + BUCKETS
    return [floor(1000 * log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(have, want, strict=True)]


def importance(text: Column, gain: list[int]) -> Column:
    """A struct: ``n_words``, ``n_features`` and ``weight`` of a text."""

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = features = weight = 0
            for n, found in buckets(text.as_py()):
                words += n
                features += len(found)
                weight += sum(map(gain.__getitem__, found))
            out.append((words, features, weight))
        columns = zip(*out, strict=True) if out else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    return run(text.cast("binary"))


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel-distributed number hashed from the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32)))).cast("long")


def rank(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Every document's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score``, and the ``rank`` of those drawn.

    ``percent`` of the documents with enough words are drawn.
    """
    measured = docs.select("doc_id", importance(docs["text"], gains(docs, target)).alias("m"))
    scored = measured.select("doc_id", "m.*", (F.col("m.weight") + noise(F.col("doc_id"), seed)).alias("score"))
    # Written once: the texts are not read again to count, to sample range bounds and to sort.
    rows = staged(scored.withColumn("row", F.monotonically_increasing_id()), "importance")
    enough = F.col("n_words") >= MIN_WORDS
    drawn = rows.where(enough).count() * percent // 100
    order = [enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row")]
    ranked = dense_serial(rows, order, 1, "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("row")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The drawn documents with all their columns; rows repeated under one id are drawn together."""
    ids = rank(docs, target, percent, seed).where("rank is not null").select(F.col("doc_id").alias("__drawn")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(F.col("__drawn")), "left_semi")


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn."""
    return rank(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
