"""Changes between consecutive rows of a key, without one task per key.

A window partitioned by the key alone sends every row of a key to one task,
so a key holding a third of the data (one listing fetched over and over) would
be sorted by a single core.  ``consecutive_changes`` range-partitions the rows
by (key, order) instead: a hot key is cut into pieces that land in several
partitions, each piece is scanned with a window over (partition, key), and
the pieces are joined again through their first and last values.  The second
step sees one row per piece, at most one per partition for any key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"


def run_edges(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """The rows that begin or end a run of equal, non-null ``value`` of a key in ``order``.

    Rows inside a run are left out, so that few are left of a key with very many,
    and a window by key can follow.  A run cut by a partition leaves its edges there as well.
    """
    order_cols = [F.col(c) for c in order]
    cut = df.repartitionByRange(F.col(key), *order_cols).withColumn(_PART, F.spark_partition_id())
    w = Window.partitionBy(_PART, key).orderBy(*order_cols)
    inside = (F.lag(value).over(w) == F.col(value)) & (F.lead(value).over(w) == F.col(value))
    return cut.withColumn("__in", F.coalesce(inside, F.lit(False))).filter(~F.col("__in")).drop(_PART, "__in")


def consecutive_changes(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """Per ``key``: rows, changes, first and last ``value`` in ``order``.

    ``order`` must be a total order within a key.  ``changes`` counts the
    consecutive pairs whose values differ, a null next to a non-null counting
    as a change and two nulls as equal.
    Output columns: key, rows, changes, first, last.
    """
    order_cols: list[Column] = [F.col(c) for c in order]
    pos = F.struct(*order_cols)
    cut = df.select(key, *order, value).repartitionByRange(F.col(key), *order_cols).withColumn(
        _PART, F.spark_partition_id()
    )
    w = Window.partitionBy(_PART, key).orderBy(*order_cols)
    steps = cut.withColumn("__prev", F.lag(value).over(w)).withColumn("__i", F.row_number().over(w))
    changed = (F.col("__i") > 1) & ~F.col(value).eqNullSafe(F.col("__prev"))
    pieces = steps.groupBy(_PART, key).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(changed).alias("__c"),
        F.min_by(value, pos).alias("__first"),
        F.max_by(value, pos).alias("__last"),
    )
    # Range partitions follow the order, so a key's pieces in partition order
    # are its rows in order; each piece after the first adds one pair.
    by_part = Window.partitionBy(key).orderBy(_PART)
    joined = pieces.withColumn("__prev_last", F.lag("__last").over(by_part)).withColumn(
        "__j", F.row_number().over(by_part)
    )
    seam = (F.col("__j") > 1) & ~F.col("__first").eqNullSafe(F.col("__prev_last"))
    return joined.groupBy(key).agg(
        F.sum("__n").alias("rows"),
        (F.sum("__c") + F.count_if(seam)).alias("changes"),
        F.min_by("__first", F.col(_PART)).alias("first"),
        F.max_by("__last", F.col(_PART)).alias("last"),
    )
