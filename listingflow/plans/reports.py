"""Reports over raw records and the frontier: ages, mixes, prices, duplicates, backlog."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.functions import unicode as _uni
from listingflow.functions.timeutil import utc_day, utc_month, whole_days_between
from listingflow.operators import clean as C
from listingflow.operators import frontier as FR
from listingflow.operators.sizing import spread
from listingflow.operators.stats import exact_lower_median
from listingflow.plans.cleaning import first_per_id
from listingflow.plans.common import DEFAULT_AS_OF, Tables
from listingflow.sources.workspace import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(_uni)

# Sketch size for approximate distinct counts: exact coupons up to ~1,500
# values, about 0.8% relative error above.
_HLL_LG_K = 14


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Tables(spark, data_dir).raw_items)


def listing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: days from posting to scrape (min, max, mean) and rows older than 30 days."""
    age = whole_days_between(F.col("date_posted"), F.col("scraped_at")).cast("long")
    r = _raw(spark, data_dir).select("cat_name", age.alias("age"))
    return r.groupBy("cat_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("age").alias("min_age"), F.max("age").alias("max_age"),
        F.avg(F.col("age").cast("double")).alias("avg_age"), F.count_if(F.col("age") > 30).alias("over_30"),
    )


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per category and currency with the currency's share of the category."""
    per = _raw(spark, data_dir).groupBy("cat_name", "currency").agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the small aggregated table (one row per category and currency).
    total = F.sum("rows").over(Window.partitionBy("cat_name"))
    return per.withColumn("share", F.col("rows") / total)


def listings_per_category_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (cat_name, reg_id): records, distinct content ids, rows without id, region name."""
    t = Tables(spark, data_dir)
    per = t.raw_items.groupBy("cat_name", "reg_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("item_id").alias("listings"),
        F.count_if(F.col("item_id").isNull()).alias("no_id"),
    )
    regs = t.geo_regions.select(F.col("id").alias("reg_id"), F.col("name").alias("reg_name"))
    return per.join(regs, "reg_id", "left").select("cat_name", "reg_id", "reg_name", "records", "listings", "no_id")


def shared_content_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content ids carried by at least two distinct record variants."""
    r = _raw(spark, data_dir).filter(F.col("item_id").isNotNull())
    variant = F.struct("cat_name", "reg_id", "address", "date_posted", "attrs")
    per = r.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(variant).alias("variants"),
        F.array_sort(F.collect_set("cat_name")).alias("cats"),
    )
    return per.filter(F.col("variants") >= 2)


def address_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised addresses written differently and carried by at least two content ids."""
    norm = F.pandas_udf(_uni.normalise_series, "string")
    r = _raw(spark, data_dir).select("item_id", "address", norm(F.col("address")).alias("norm"))
    per = r.filter(F.col("norm") != "").groupBy("norm").agg(
        F.countDistinct("item_id").alias("ids"),
        F.countDistinct("address").alias("spellings"),
        F.count(F.lit(1)).alias("records"),
    )
    return per.filter(F.col("ids") >= 2)


def raw_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records delivered more than once, identical in every column."""
    r = _raw(spark, data_dir)
    per = r.groupBy(*r.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per.filter(F.col("copies") >= 2).select("item_id", "cat_name", "scraped_at", "copies")


def amounts(raw: DataFrame) -> DataFrame:
    """Readable non-zero price amounts under the category gate, one per (cat_name, currency, item_id, price).

    Rows without a content id count once each.
    """
    gated = C.with_gate(raw)
    amount, _, ok = C.price_columns(F.coalesce(F.col("rental"), F.lit(False)))
    rows = gated.select("cat_name", "currency", "item_id", "price", amount.alias("amount"), ok.alias("ok")).filter(
        F.col("ok") & F.col("amount").isNotNull() & (F.col("amount") != 0)
    )
    with_id = rows.filter(F.col("item_id").isNotNull()).dropDuplicates(["cat_name", "currency", "item_id", "price"])
    return with_id.unionByName(rows.filter(F.col("item_id").isNull()))


def median_price_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and currency: n amounts and approximate quartiles (rank error under 1% of n)."""
    a = amounts(_raw(spark, data_dir))
    q = a.groupBy("cat_name", "currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.25, 0.5, 0.75], 10_000).alias("q"),
    )
    return q.select(
        "cat_name", "currency", "n",
        F.col("q")[0].cast("long").alias("q1"), F.col("q")[1].cast("long").alias("median"),
        F.col("q")[2].cast("long").alias("q3"),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prices over ten times or under a tenth of the exact median of their category and currency."""
    # Amounts feed four steps of the exact median; they are written once to the
    # checkpoint folder instead of being recomputed from raw records each time.
    ensure_checkpoint_dir(spark)
    a = amounts(_raw(spark, data_dir)).checkpoint()
    med = exact_lower_median(a, ["cat_name", "currency"], "amount", "m")
    j = a.join(med.select(F.col("cat_name").alias("__c"), F.col("currency").alias("__cur"), "m"),
               (F.col("cat_name") == F.col("__c")) & F.col("currency").eqNullSafe(F.col("__cur")))
    far = j.filter((F.col("amount") > 10 * F.col("m")) | (F.col("amount") < F.col("m") / 10))
    return far.select("cat_name", "currency", "price", (F.col("amount") / F.col("m")).alias("ratio")).dropDuplicates(
        ["cat_name", "currency", "price"]
    )


def price_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per square metre of sale listings per category, region and currency."""
    raw = C.with_gate(_raw(spark, data_dir)).filter(~F.coalesce(F.col("rental"), F.lit(False)))
    amount, ok = C.sale_amount(F.col("price"))
    rows = raw.select(
        "cat_name", "reg_id", "currency", "item_id", "price",
        amount.alias("amount"), ok.alias("ok"), C.area(C.attr("floor_area")).alias("area"),
    ).filter(F.col("ok") & (F.col("amount") > 0) & (F.col("area") > 0))
    keys = ["cat_name", "reg_id", "currency", "item_id", "price", "area"]
    once = rows.filter(F.col("item_id").isNotNull()).dropDuplicates(keys).unionByName(
        rows.filter(F.col("item_id").isNull())
    )
    return once.groupBy("cat_name", "reg_id", "currency").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("amount") / F.col("area")).alias("avg_ppsqm")
    )


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """A year of typical monthly rent against the typical sale price, both per square metre.

    Per kind of property, region and currency that has both; typical is the
    exact lower median over cleaned records, one per content id.
    """
    raw = _raw(spark, data_dir).filter(F.col("cat_name").rlike("_for_(rent|sale)$"))
    once = first_per_id(C.with_gate(raw).filter(F.col("item_id").isNotNull()), ["cat_name", "item_id"])
    price, duration, price_ok = C.price_columns(F.coalesce(F.col("rental"), F.lit(False)))
    typed, typed_ok = C.typed_attributes(staged=True)
    records = C.with_raw_values(once).select(
        F.regexp_replace("cat_name", "_for_(rent|sale)$", "").alias("kind"), "reg_id", "currency",
        F.col("cat_name").endswith("_for_rent").alias("rent"), price.alias("amount"), duration.alias("duration"),
        *typed, (price_ok & typed_ok).alias("ok"),
    )
    wanted = F.when(F.col("rent"), F.col("duration").eqNullSafe(F.lit("monthly"))).otherwise(F.col("duration").isNull())
    used = records.filter(F.col("ok") & wanted & (F.col("amount") != 0) & (F.col("floor_area") != 0))
    values = used.select("kind", "reg_id", "currency", "rent", (F.col("amount") / F.col("floor_area")).alias("sqm"))
    typical = exact_lower_median(values, ["kind", "reg_id", "currency", "rent"], "sqm", "m")
    both = typical.groupBy("kind", "reg_id", "currency").agg(
        F.max(F.when(F.col("rent"), F.col("n"))).alias("rents"), F.max(F.when(~F.col("rent"), F.col("n"))).alias("sales"),
        F.max(F.when(F.col("rent"), F.col("m"))).alias("rent_sqm"), F.max(F.when(~F.col("rent"), F.col("m"))).alias("sale_sqm"),
    ).filter(F.col("rents").isNotNull() & F.col("sales").isNotNull())
    return both.withColumn("gross_yield", 12 * F.col("rent_sqm") / F.col("sale_sqm"))


def region_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, region, currency and UTC month of posting: the exact lower
    median price per square metre of sale listings, for trend reports.

    Rows are those of ``price_per_sqm`` (readable sale amount and floor area
    above zero); a content id counts once per distinct price and area in a
    month, rows without an id count each.  The median never gathers a group
    (``exact_lower_median``).
    Columns: cat_name, reg_id, currency, month, n, median_ppsqm.
    """
    raw = C.with_gate(_raw(spark, data_dir)).filter(~F.coalesce(F.col("rental"), F.lit(False)))
    amount, ok = C.sale_amount(F.col("price"))
    rows = raw.select(
        "cat_name", "reg_id", "currency", utc_month(F.col("date_posted")).alias("month"), "item_id", "price",
        amount.alias("amount"), ok.alias("ok"), C.area(C.attr("floor_area")).alias("area"),
    ).filter(F.col("ok") & (F.col("amount") > 0) & (F.col("area") > 0))
    keys = ["cat_name", "reg_id", "currency", "month", "item_id", "price", "area"]
    once = rows.filter(F.col("item_id").isNotNull()).dropDuplicates(keys).unionByName(
        rows.filter(F.col("item_id").isNull())
    )
    per_sqm = once.select("cat_name", "reg_id", "currency", "month", (F.col("amount") / F.col("area")).alias("ppsqm"))
    return exact_lower_median(per_sqm, ["cat_name", "reg_id", "currency", "month"], "ppsqm", "median_ppsqm")


def distinct_ids_monthly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and UTC month of posting: approximate distinct content ids, exact rows."""
    r = _raw(spark, data_dir).select("cat_name", utc_month(F.col("date_posted")).alias("month"), "item_id")
    return r.groupBy("cat_name", "month").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("item_id", _HLL_LG_K)), F.lit(0)).cast("long").alias("ids"),
        F.count(F.lit(1)).alias("rows"),
    )


def backlog_age(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pending frontier URLs per category name and creation age band."""
    t = Tables(spark, data_dir)
    return FR.backlog_age(t.frontier, t.property_types, as_of)


def frontier_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """New frontier URLs per category and UTC day, with the running total per category."""
    f = Tables(spark, data_dir).frontier
    per = f.groupBy("cat_id", utc_day(F.col("created_at")).alias("day")).agg(F.count(F.lit(1)).alias("new_urls"))
    # The window runs over daily counts, one row per category and day.
    w = Window.partitionBy("cat_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("total", F.sum("new_urls").over(w))


def url_variant_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frontier URLs naming the same listing in different spellings."""
    return FR.url_variant_duplicates(Tables(spark, data_dir).frontier)


def frontier_fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frontier rows whose category or region is missing from the dimensions."""
    t = Tables(spark, data_dir)
    return FR.fk_violations(t.frontier, t.property_types, t.geo_regions)


def pending_worklist(spark: SparkSession, data_dir: str, cat_id: int | None = None,
                     reg_id: int | None = None) -> DataFrame:
    """Work list of not yet retrieved URLs per (cat_id, reg_id) with dimension names."""
    t = Tables(spark, data_dir)
    return FR.pending_worklist(t.frontier, t.property_types, t.geo_regions, cat_id, reg_id).select(
        "cat_id", "reg_id", "cat_name", "reg_name", "urls", "n_urls"
    )


def worklist_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending work list nested per category name."""
    t = Tables(spark, data_dir)
    return FR.worklist_by_category(FR.pending_worklist(t.frontier, t.property_types, t.geo_regions))


