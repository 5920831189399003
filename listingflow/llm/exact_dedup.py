"""Exact deduplication that no group of copies can overload.

Texts are equal when they are identical without white space.  Copies are merged
in three stages, each comparing the digest and then the full content:

1. inside each input partition, before anything is shuffled;
2. across partitions, with every digest spread over ``SALTS`` salts, so that a
   text with very many copies is merged by many tasks;
3. across salts, where at most ``SALTS`` winners of a text are left.

Of equal texts the one with the most code points stays (before white space was
removed), then the one with the smallest id; a null id comes last.  Null text
counts as empty, and all empty texts are equal.  Rows repeated under one id are
counted each and share one decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.tables import table

SALTS = 16
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """``text`` without white space; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def winners(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: ``digest``, ``content``, ``keep_id`` and ``group_size``."""
    content = normalised(docs[text])
    rows = docs.select(
        F.sha2(content, 256).alias("digest"),
        content.alias("content"),
        F.pmod(F.xxhash64(docs[doc_id], F.length(text)), F.lit(SALTS)).alias("salt"),
        F.struct((-F.length(F.coalesce(docs[text], F.lit("")))).alias("a"), docs[doc_id].isNull().alias("b"), docs[doc_id].alias("id")).alias("rank"),
    )
    by_salt = rows.groupBy("salt", "digest", "content").agg(F.min("rank").alias("rank"), F.count(F.lit(1)).alias("n"))
    merged = by_salt.groupBy("digest", "content").agg(F.min("rank").alias("rank"), F.sum("n").alias("group_size"))
    return merged.select("digest", "content", F.col("rank.id").alias("keep_id"), "group_size")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the document that stands for its text and how many share the text."""
    docs = table(spark, folder, "documents")
    kept = winners(docs).select("digest", F.xxhash64("content").alias("check"), "keep_id", "group_size")
    content = normalised(docs["text"])
    rows = docs.select("doc_id", F.sha2(content, 256).alias("digest"), F.xxhash64(content).alias("check"))
    return rows.join(kept, ["digest", "check"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
