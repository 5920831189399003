"""From raw documents to training shards, one operator after the other.

Each stage takes ``(spark, docs, folder)``, works on everything that the stage
before kept, and returns a DataFrame.  ``run`` writes every stage as Parquet to
the shared folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingflow.llm import decontaminate, mixing, near_dedup, quality, sharding
from listingflow.llm.tables import staged, table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality field, fitted on the labelled ones, holds to be good."""
    field = quality.fit(docs, table(spark, folder, "labels"))
    return docs.where(quality.quality(docs["text"], field) >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.keep_one(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.decontaminate(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents repeated so that every source has the same share of the bytes, shuffled."""
    return mixing.mix(docs).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each row's shard and its place there."""
    return sharding.byte_shards(spark, folder, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the ``documents`` of a corpus folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
