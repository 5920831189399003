"""Serial keys without a single-task window.

``row_number()`` over an unpartitioned window pulls every row through one task.
``dense_serial`` instead range-partitions the rows by the ordering columns,
sorts each partition, takes a row's position inside its partition from
``monotonically_increasing_id`` (partition index in the high bits, position in
the low bits), and adds the size of all earlier partitions.  The only full
shuffle is the range partitioning; the offsets table has one row per
partition, a size bounded by the partition count, so broadcasting it is safe
at any data size.

Range partitioning samples its bounds every time it runs, so the positions
and the sizes must come from one run of it: the sorted range partitions are
checkpointed to the shared folder (which also cuts the lineage), and both
read those files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.sources.workspace import ensure_checkpoint_dir

_PART = "__part"
_LOCAL = "__local"


def dense_serial(df: DataFrame, order: list[Column | str], start: Column | int, name: str) -> DataFrame:
    """Add ``name`` = start + 0, 1, 2, ... following ``order`` (which must be a total order).

    ``start`` may be a literal or a column holding the same value on every row
    (for example a broadcast ``max(id) + 1``).
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols).checkpoint()
    part = F.spark_partition_id()
    local = ranged.withColumn(_PART, part).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    )
    sizes = local.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    start_col = F.lit(start) if isinstance(start, int) else start
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(name, (start_col + F.col("__off") + F.col(_LOCAL)).cast("long"))
        .drop(_PART, _LOCAL, "__off")
    )


def reserved_ids(df: DataFrame, key: str, start: int, name: str) -> DataFrame:
    """Add unused ids ``name`` from ``start`` on, without sorting or counting the rows first.

    The rows are dealt to tasks by ``key``, and each task takes every n-th id from
    a first one of its own.  So ids are distinct but may have gaps.  Write the
    result before using it twice: another run may deal out the ids differently.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id().cast("long")
    position = F.monotonically_increasing_id() - F.shiftleft(part, 33)
    return df.repartition(parts, key).withColumn(name, F.lit(start) + position * parts + part)
