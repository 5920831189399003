"""Shards of equal bytes from a k-d tree over document metadata.

All documents start in one leaf.  A leaf that should become several shards is
cut in two along its widest metadata dimension, at the value that divides its
bytes in the right proportion, until every leaf is one shard.  The cuts of all
leaves of a level are found together: bytes are summed in ``BINS`` bins of the
sort key, then in the bins of the bin that holds the cut, down to single keys.
So only sums leave the executors, and the work of a level is a few scans of a
narrow table.

The dimensions, size and script, are read off the text, so equal texts lie at one
point whatever their other columns say.  Ties on a dimension are ordered by a hash of
the text, so that equal texts stay together.  If the cut falls inside such a group, the whole group goes left and
the cut moves down by as many bytes; a group larger than its side is divided.
Null texts are empty and count one byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.llm.tables import staged, table

SHARDS = 8
BIN_BITS = 12
_KEY_BITS = 48  # 16 for the dimension, 32 for the text hash


def scaled(value: Column) -> Column:
    """A count or size on a logarithmic scale of 0 to 65535."""
    return F.least(F.lit(65535), F.floor(F.log2(F.coalesce(value, F.lit(0)).cast("double") + 1) * 1500)).cast("long")


def script(text: Column) -> Column:
    """UTF-8 bytes per character beyond the first, as 0 to 65535: 0 for ASCII, a third for Greek, two thirds for Chinese."""
    return F.floor((F.octet_length(text) / F.greatest(F.length(text), F.lit(1)) - 1) * 21845).cast("long")


def cuts(rows: DataFrame, wanted: dict[int, float]) -> dict[int, tuple[int, float, float]]:
    """Per node, the key at which the running sum of ``size`` reaches the wanted bytes.

    Returns (key, bytes before it, bytes of that key).
    """
    spark = rows.sparkSession
    found = {n: (0, 0.0, 0.0) for n in wanted}
    for shift in range(_KEY_BITS - BIN_BITS, -1, -BIN_BITS):
        state = spark.createDataFrame([(n, k, b, wanted[n]) for n, (k, b, _) in found.items()], "node int, prefix long, before double, goal double")
        inside = rows.join(F.broadcast(state), "node").where(F.shiftright("key", shift + BIN_BITS) == F.col("prefix"))
        bins = inside.groupBy("node", "before", "goal", F.shiftright("key", shift).alias("bin")).agg(F.sum("size").cast("double").alias("b"))
        upto = F.sum("b").over(Window.partitionBy("node").orderBy("bin")) + F.col("before")
        sums = bins.withColumn("upto", upto).withColumn("last", F.max("bin").over(Window.partitionBy("node")))
        hit = sums.where((F.col("upto") >= F.col("goal")) | (F.col("bin") == F.col("last")))
        for r in hit.groupBy("node").agg(F.min(F.struct("bin", "upto", "b")).alias("c")).collect():
            found[r["node"]] = (r.c.bin, r.c.upto - r.c.b, r.c.b)
    return found


def kd_shards(rows: DataFrame, dims: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` to ``rows``, which have ``size``, ``text_crc32`` and the dimensions (0 to 65535)."""
    spark = rows.sparkSession
    tree = rows.withColumn("node", F.lit(0))
    leaves = {0: (0, shards)}  # node -> first shard, number of shards
    next_node = 1
    while any(n > 1 for _, n in leaves.values()):
        open_nodes = [k for k, (_, n) in leaves.items() if n > 1]
        extent = tree.where(F.col("node").isin(open_nodes)).groupBy("node").agg(
            F.sum("size").alias("bytes"), *(F.struct((F.max(d) - F.min(d)).alias("w"), F.lit(d).alias("d")).alias(d) for d in dims)
        )
        widest = {r["node"]: (float(r["bytes"]), max((r[d] for d in dims), key=lambda x: x["w"])["d"]) for r in extent.collect()}
        if not widest:  # no rows
            break
        dimension = F.lit(0).cast("long")
        for node, (_, d) in widest.items():
            dimension = F.when(F.col("node") == node, F.col(d)).otherwise(dimension)
        keyed = tree.withColumn("key", F.shiftleft(dimension, 32) + F.col("text_crc32"))
        goal = {n: b * (leaves[n][1] // 2) / leaves[n][1] for n, (b, _) in widest.items()}
        at = cuts(keyed, goal)
        # A group of equal texts on the cut goes left as a whole, if the left side can hold it.
        group = {n: k for n, (k, _, size) in at.items() if size <= goal[n]}
        moved = {n: goal[n] - at[n][2] for n in group}
        lower = cuts(keyed.where(~_any(group)), moved) if moved else {}
        # A larger group is divided by a hash of its rows.
        large = {n: k for n, (k, _, _) in at.items() if n not in group}
        inner = keyed.where(_any(large)).withColumn("key", _row_key())
        within = cuts(inner, {n: goal[n] - at[n][1] for n in large}) if large else {}
        left = F.lit(False)
        split = []
        for n, (k, _, _) in at.items():
            if n in group:
                cut, below, inner = lower.get(n, (0, 0.0, 0.0))
                upper = cut + 1 if moved[n] - below > inner / 2 else cut
                side = (F.col("key") < upper) | (F.col("key") == k)
            else:
                side = (F.col("key") < k) | ((F.col("key") == k) & (_row_key() < within.get(n, (0, 0.0, 0.0))[0]))
            left = left | ((F.col("node") == n) & side)
            split.append(n)
        node = F.col("node")
        for n in split:
            first, parts = leaves.pop(n)
            leaves[next_node], leaves[next_node + 1] = (first, parts // 2), (first + parts // 2, parts - parts // 2)
            node = F.when((F.col("node") == n) & left, next_node).when(F.col("node") == n, next_node + 1).otherwise(node)
            next_node += 2
        tree = staged(keyed.withColumn("node", node).drop("key"), "kd-shards")
        if len(split) < len(open_nodes):  # a node without rows needs no cut
            for n in set(open_nodes) - set(split):
                leaves[n] = (leaves[n][0], 1)
    names = spark.createDataFrame([(n, first) for n, (first, _) in leaves.items()], "node int, shard int")
    return tree.join(F.broadcast(names), "node").drop("node")


def _row_key() -> Column:
    return F.pmod(F.xxhash64("doc_id", "row"), F.lit(1 << _KEY_BITS))


def _any(keys: dict[int, int]) -> Column:
    hit = F.lit(False)
    for n, k in keys.items():
        hit = hit | ((F.col("node") == n) & (F.col("key") == k))
    return hit


def slots(rows: DataFrame, pieces: int) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... inside each shard, numbered in ``pieces`` parts at once."""
    piece = F.pmod(F.xxhash64("doc_id", "row"), F.lit(pieces))
    rows = rows.withColumn("piece", piece)
    sizes = rows.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("shard", "piece", F.coalesce(before, F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id", "row"))
    return rows.withColumn("place", place).join(offsets, ["shard", "piece"]).withColumn("slot", F.col("offset") + F.col("place") - 1).drop("piece", "place", "offset")


def metadata(docs: DataFrame) -> DataFrame:
    """The narrow table that the tree works on: id, size, text hash and the dimensions size and script."""
    text = F.coalesce(docs["text"], F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    return docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        scaled(size).alias("by_size"),
        F.greatest(script(text), F.lit(0)).alias("by_script"),
    )


def byte_shards(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Every document with its shard of 8 of nearly equal bytes, and its place there."""
    docs = table(spark, folder, "documents") if docs is None else docs
    rows = kd_shards(staged(metadata(docs), "kd-shards"), ["by_size", "by_script"])
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return slots(rows, pieces).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
