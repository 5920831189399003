"""Spread small scans over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its input has fewer partitions than cores.

    A small input stored as one file or row group is read by a single task; the
    CPU-heavy steps after it (regexes over page bodies, HTML reading, attribute
    rules) would then use one core.  Large inputs already have enough splits
    and pass through untouched, so this never adds a shuffle at scale.  Meant
    for bare scans: counting the partitions of a join would run the join.  Streams
    pass through as well.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
