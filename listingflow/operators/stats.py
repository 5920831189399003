"""Order statistics per group without collecting a group into one task.

``exact_lower_median`` narrows each group to a thin band around the middle with
``percentile_approx`` (rank error at most n / accuracy) and counts the rows
below the band with an ordinary aggregate.  Inside the band a second sketch
over a fixed grid of quantiles brackets the wanted rank again, and only the
distinct values inside that bracket are ranked, each with its count.  No
group is ever gathered whole: a hot key holding a third of the data ranks
about 0.0015% of its rows in one task, and a hot key of identical values
ranks one row.

A sketch depends on the order in which its parts are merged, which changes from
run to run on a cluster.  So bands and brackets are written once, and every step
reads the same ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.sources.workspace import staged

_ACCURACY = 10_000
# Half-width of the band in quantile units.  percentile_approx misses a rank
# by at most n / _ACCURACY, so five times that keeps the true middle inside
# the band; the band holds about 0.1% of a group's rows.
_HALF_BAND = 0.0005
# Quantile grid inside the band: steps of 1/_GRID, far wider than the sketch's
# rank error, so the grid points one step below and two steps above the
# wanted position bracket it.
_GRID = 200


def _null_safe_on(keys: list[str], other: str):
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{other}{k}")) for k in keys])


def _prefixed(keys: list[str], prefix: str) -> list:
    return [F.col(k).alias(f"{prefix}{k}") for k in keys]


def exact_lower_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Per group of ``keys``: n and the lower middle value (the ((n+1) div 2)-th smallest).

    Rows whose ``value`` is null are ignored.  Null keys form their own group.
    ``keys`` must not be empty.
    """
    # Read three times, so written first.
    vals = staged(df.select(*keys, F.col(value).alias("__v")).filter(F.col("__v").isNotNull()), "median-values")
    band = staged(vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__v", [max(0.0, 0.5 - _HALF_BAND), min(1.0, 0.5 + _HALF_BAND)], _ACCURACY).alias("__b"),
    ).select(*_prefixed(keys, "__g_"), "__n", F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi")), "median-bands")
    joined = vals.join(band, _null_safe_on(keys, "__g_")).select(*keys, "__v", "__n", "__lo", "__hi")
    in_band = (F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi"))
    # One pass: rows below the band, rows in it, and a grid of quantiles over them.
    stats = joined.groupBy(*keys).agg(
        F.first("__n").alias("__n"),
        F.count_if(F.col("__v") < F.col("__lo")).alias("__below"),
        F.count_if(in_band).alias("__m"),
        F.percentile_approx(F.when(in_band, F.col("__v")), [i / _GRID for i in range(_GRID + 1)], _ACCURACY)
        .alias("__q"),
    )
    target = ((F.col("__n") + 1) / 2).cast("long")
    step = F.floor((target - F.col("__below") - 1) * _GRID / F.col("__m")).cast("int")
    bracket = staged(stats.select(
        *_prefixed(keys, "__k_"), "__n", "__below",
        F.element_at("__q", F.greatest(step - 1, F.lit(0)) + 1).alias("__lo2"),
        F.element_at("__q", F.least(step + 2, F.lit(_GRID)) + 1).alias("__hi2"),
    ), "median-brackets")
    # Band rows below the bracket become one null value per group; equal values
    # inside it collapse to one row with a count (combined map-side), so a hot
    # group of identical amounts ranks one row.
    narrowed = joined.filter(in_band).select(*keys, "__v").join(bracket, _null_safe_on(keys, "__k_")).filter(
        F.col("__v") <= F.col("__hi2")
    ).select(*keys, F.when(F.col("__v") >= F.col("__lo2"), F.col("__v")).alias("__v"), "__n", "__below")
    counted = narrowed.groupBy(*keys, "__v").agg(
        F.count(F.lit(1)).alias("__c"), F.first("__n").alias("__n"), F.first("__below").alias("__below")
    )
    upto = Window.partitionBy(*keys).orderBy(F.col("__v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counted.withColumn("__cum", F.col("__below") + F.sum("__c").over(upto))
    picked = ranked.filter(
        F.col("__v").isNotNull() & (F.col("__cum") >= target) & (F.col("__cum") - F.col("__c") < target)
    )
    # A group whose middle were outside its bracket must not go missing.
    middle = picked.select(*_prefixed(keys, "__m_"), F.col("__v").alias("__m"))
    groups = band.select(*[F.col(f"__g_{k}").alias(k) for k in keys], F.col("__n").alias("n"))
    found = F.coalesce("__m", F.raise_error(F.lit("the middle of a group is outside its quantile band")))
    return groups.join(middle, _null_safe_on(keys, "__m_"), "left").select(*keys, "n", found.alias(out))
