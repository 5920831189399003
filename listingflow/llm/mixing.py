"""Mix sources to target weights by Poisson replication.

Each source has a target share of the mixture, and so a mean repetition rate:
the bytes it should have over the bytes it has.  A document's number of copies
is drawn from the Poisson distribution with that mean, by inverting the
distribution at a uniform number hashed from the document and a seed.  No
state is shared between documents, a rerun gives the same mixture, and sources
of any size need no second pass.  The copies are then dealt to partitions and
ordered within them by a hash, which shuffles the whole mixture.

Null is a source of its own.  Empty texts count one byte.  Rows repeated under
one id and text draw the same number.  A source without a target weight, or
with weight 0, is left out of the mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.tables import staged, table, uniform

SEED = 17


def poisson_cdf(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson distribution, to where the rest is below 1e-15."""
    last = F.ceil(mean + 9 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.lit(0.0).alias("log"), F.array(F.exp(-mean)).alias("cdf"))

    def step(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.ln(mean) - F.ln(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + F.exp(log - mean))).alias("cdf"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, step)["cdf"]).otherwise(F.array(F.lit(1.0)))


def rates(docs: DataFrame, weights: DataFrame | None = None, total_bytes: int | None = None) -> DataFrame:
    """Per source its bytes, mean repetition ``rate`` and Poisson ``cdf``.

    ``weights`` has ``source`` and ``weight``; without it all sources weigh the
    same.  ``total_bytes`` is the size of the mixture, by default that of ``docs``.
    """
    size = F.octet_length(F.coalesce(docs["text"], F.lit(""))) + 1
    have = docs.groupBy(docs["source"].alias("source")).agg(F.sum(size).alias("bytes"))
    if weights is not None:
        want = weights.select(F.col("source").alias("wanted"), F.col("weight").cast("double").alias("weight"))
        have = have.join(want, F.col("source").eqNullSafe(F.col("wanted"))).drop("wanted")
    else:
        have = have.withColumn("weight", F.lit(1.0))
    sums = have.agg(F.sum("weight").alias("all_weight"), F.sum("bytes").alias("all_bytes"))
    goal = F.lit(float(total_bytes)) if total_bytes is not None else F.col("all_bytes").cast("double")
    rate = F.when(F.col("all_weight") > 0, goal * F.col("weight") / F.col("all_weight") / F.col("bytes")).otherwise(0.0)
    return have.crossJoin(F.broadcast(sums)).select("source", "bytes", rate.alias("rate")).withColumn("cdf", poisson_cdf(F.col("rate")))


def mix(docs: DataFrame, weights: DataFrame | None = None, total_bytes: int | None = None, seed: int = SEED) -> DataFrame:
    """The mixture: a struct ``doc`` with all columns, its ``copy`` number from 0, ``copies`` and source ``rate``."""
    # Written first, so that Spark knows how small it is and needn't shuffle the texts by source.
    by_source = staged(rates(docs, weights, total_bytes).select(F.col("source").alias("of"), "rate", "cdf"), "source-rates")
    rows = docs.select(F.struct("*").alias("doc"))
    drawn = rows.join(by_source, F.col("doc.source").eqNullSafe(F.col("of")))
    u = uniform(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text"))
    copies = drawn.select("doc", "rate", F.size(F.filter("cdf", lambda p: p < u)).alias("copies"))
    dealt = copies.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    dealt = dealt.withColumn("place", F.xxhash64(F.lit(seed + 1), F.col("doc.doc_id"), F.col("doc.text"), F.col("copy")))
    return dealt.repartition("place").sortWithinPartitions("place")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that every source has the same share of the bytes, in training order."""
    mixed = mix(table(spark, folder, "documents"))
    return mixed.select("doc.doc_id", "doc.source", "doc.text", "copy", "copies", "rate", "place")
