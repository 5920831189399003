"""Cleaning jobs over raw listing records: rule tables, category statistics, typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow import constants as K
from listingflow.functions.text import strip_currency as _strip
from listingflow.functions.timeutil import ts_literal
from listingflow.operators import clean as C
from listingflow.operators.load import attribute_types, widen, with_attributes
from listingflow.operators.sizing import spread
from listingflow.plans.common import DEFAULT_SPLIT_AT, Tables
from listingflow.sources.workspace import run_dir, staged

DEFAULT_CATEGORY = "apartments_for_rent"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Tables(spark, data_dir).raw_items)


def strip_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null price with currency signs and commas removed."""
    prices = _raw(spark, data_dir).select("price").filter(F.col("price").isNotNull()).distinct()
    return prices.select("price", _strip(F.col("price")).alias("clean"))


def rental_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: does any price name a rental period ('daily' / 'monthly')."""
    return C.rental_gate(_raw(spark, data_dir))


def split_price_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null prices of rental categories split into amount and duration."""
    raw = _raw(spark, data_dir)
    pairs = raw.select("cat_name", "price").filter(F.col("price").isNotNull()).distinct()
    rental = C.rental_gate(pairs).filter("rental").select("cat_name")
    prices = pairs.join(rental, "cat_name").select("price").distinct()
    amount, duration, ok = C.rental_split(F.col("price"))
    return prices.select("price", amount.alias("amount"), duration.alias("duration"), ok.alias("ok"))


def _pairs(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> DataFrame:
    return C.exploded_attrs(_raw(spark, data_dir), names).select("name", "value").distinct()


def clean_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct area values and their integer reading (first digit run, else 0)."""
    p = _pairs(spark, data_dir, K.AREA_ATTRIBUTES)
    return p.select("name", "value", C.area(F.col("value")).alias("area"))


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count values: '+' removed, integer when readable, else ok = false."""
    p = _pairs(spark, data_dir, K.COUNT_ATTRIBUTES)
    cnt, ok = C.count_value(F.col("value"))
    is_null = F.col("value").isNull()
    return p.select(
        "name", "value",
        F.when(is_null, F.lit(0).cast("bigint")).otherwise(cnt).alias("count"),
        (is_null | ok).alias("ok"),
    )


def clean_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct Yes/No/Negotiable values as codes 10/11/12."""
    p = _pairs(spark, data_dir, K.TERNARY_ATTRIBUTES)
    code, ok = C.ternary_code(F.col("value"))
    is_null = F.col("value").isNull()
    return p.select(
        "name", "value",
        F.when(is_null, F.lit(0)).otherwise(code).cast("int").alias("code"),
        (is_null | ok).alias("ok"),
    )


def clean_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct utility-payment values as codes 10/11/12."""
    p = _pairs(spark, data_dir, K.UTILITY_ATTRIBUTES).select("value").distinct()
    code, ok = C.utility_code(F.col("value"))
    is_null = F.col("value").isNull()
    return p.select(
        "value",
        F.when(is_null, F.lit(0)).otherwise(code).cast("int").alias("code"),
        (is_null | ok).alias("ok"),
    )


def clean_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ceiling heights and their number of metres (first decimal number)."""
    p = _pairs(spark, data_dir, K.HEIGHT_ATTRIBUTES).select("value").distinct()
    return p.select("value", C.height(F.col("value")).alias("height"))


def clean_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct new-construction and elevator values as 0/1 flags by exact text."""
    flags = dict(K.FLAG_TEXT)
    p = _pairs(spark, data_dir, tuple(flags))
    expr = None
    for name, yes in flags.items():
        rule = C.flag(F.col("value"), yes)
        expr = F.when(F.col("name") == name, rule) if expr is None else expr.when(F.col("name") == name, rule)
    return p.select("name", "value", expr.cast("int").alias("flag"))


CLEAN_RECORD_COLUMNS = [
    "item_id", "reg_id", "currency", "price", "duration", "date_posted",
    *K.AREA_ATTRIBUTES, *K.COUNT_ATTRIBUTES, *K.TERNARY_ATTRIBUTES, *K.UTILITY_ATTRIBUTES,
    *K.HEIGHT_ATTRIBUTES, *[n for n, _ in K.FLAG_TEXT],
]


def first_per_id(raw: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the first by scraped_at, then address, then price (nulls first).

    ``min`` over a struct is a mergeable aggregate: a hot id (one developer's
    identical units) is reduced map-side before the shuffle.
    """
    rest = [c for c in raw.columns if c not in keys and c not in ("scraped_at", "address", "price")]
    best = raw.groupBy(*keys).agg(F.min(F.struct("scraped_at", "address", "price", *rest)).alias("__r"))
    return best.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in ["scraped_at", "address", "price", *rest]])


def table_columns_by_category(raw: DataFrame) -> DataFrame:
    """cat_name and ``kept``, the columns of its table by ``typed_table_schema``: a row per category."""
    rows = table_schema_rows(C.kept_columns(raw))
    return staged(rows.groupBy("cat_name").agg(F.array_sort(F.collect_set("column")).alias("kept")), "table-columns")


def cleaned_records(raw: DataFrame) -> DataFrame:
    """Every raw row typed and cleaned, with its category's kept columns and an ``ok`` flag.

    ``raw`` has ``rental`` (the gate of its category) and ``kept``; only values in
    kept columns can make a record unreadable.  Columns: cat_name, item_id,
    cat_id, reg_id, currency, address, price, duration, date_posted, scraped_at,
    the typed attribute columns, attrs, rental, kept, ok.
    """
    kept = F.col("kept")
    amount, duration, p_ok = C.price_columns(F.col("rental"))
    typed, a_ok = C.typed_attributes(staged=True, kept=kept)
    return C.with_raw_values(raw).select(
        "cat_name", "item_id", "cat_id", "reg_id", "currency", "address",
        amount.alias("price"), duration.alias("duration"), "date_posted", "scraped_at",
        *typed, "attrs", "rental", "kept", ((p_ok | ~F.array_contains(kept, "price")) & a_ok).alias("ok"),
    )


def clean_category_records(spark: SparkSession, data_dir: str, cat_name: str = DEFAULT_CATEGORY) -> DataFrame:
    """Typed, cleaned records of one category, one per content id; unreadable records left out."""
    raw = _raw(spark, data_dir)
    gate = C.rental_gate(raw.filter(F.col("cat_name") == cat_name))
    one = first_per_id(raw.filter((F.col("cat_name") == cat_name) & F.col("item_id").isNotNull()), ["item_id"])
    gated = C.with_raw_values(one.join(gate, "cat_name", "left"))
    amount, duration, p_ok = C.price_columns(F.coalesce(F.col("rental"), F.lit(False)))
    typed, a_ok = C.typed_attributes(staged=True)
    out = gated.select(
        "item_id", "reg_id", "currency", amount.alias("price"), duration.alias("duration"),
        "date_posted", *typed, (p_ok & a_ok).alias("__ok"),
    )
    return out.filter("__ok").select(*CLEAN_RECORD_COLUMNS)


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable values per category and attribute (or 'price'), with their row counts."""
    return C.not_ok_values(_raw(spark, data_dir)).groupBy("cat_name", "name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the column names the sparse-column rule keeps, with n and c."""
    return C.kept_columns(_raw(spark, data_dir)).select("cat_name", "name", "n", "c")


def attribute_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and attribute: rows, rows carrying it, rate, and whether it is kept."""
    cc = C.candidate_counts(_raw(spark, data_dir)).filter(~F.col("fixed"))
    return cc.select(
        "cat_name", "name", F.col("n").alias("rows"), F.col("c").alias("present"),
        (F.col("c") / F.col("n")).alias("rate"), C.keep_rule(F.col("n"), F.col("c")).alias("kept"),
    )


# Table column for each fixed raw column, and its type.
FIXED_TABLE_COLUMNS = {
    "item_id": ("id", "char(64)"),
    "currency": ("currency", "string"),
    "address": ("address", "string"),
    "price": ("price", "bigint"),
    "date_posted": ("date_posted", "date"),
    "scraped_at": ("datetime", "timestamp"),
    "reg_id": ("reg_id", "int"),
    "cat_id": ("cat_id", "int"),
}


def column_type(name: F.Column) -> F.Column:
    """Type of a category-table column by the naming rule."""
    expr = F.when(name == "id", "char(64)")
    for col, typ in [("date_posted", "date"), ("datetime", "timestamp"), ("price", "bigint"),
                     ("reg_id", "int"), ("cat_id", "int")]:
        expr = expr.when(name == col, typ)
    for col, typ in C.TYPED_ATTRIBUTES.items():
        expr = expr.when(name == col, typ)
    return expr.otherwise("string")


def table_schema_rows(kept: DataFrame) -> DataFrame:
    """cat_name, column, type, is_key from the kept candidates of each category."""
    mapping = F.create_map(*[x for k, (v, _) in FIXED_TABLE_COLUMNS.items() for x in (F.lit(k), F.lit(v))])
    renamed = kept.select(
        "cat_name",
        F.when(F.col("fixed"), mapping[F.col("name")]).otherwise(F.col("name")).alias("column"),
    )
    with_name = renamed.unionByName(kept.select("cat_name", F.lit("cat_name").alias("column")).distinct())
    return with_name.distinct().select(
        "cat_name", "column", column_type(F.col("column")).alias("type"), (F.col("column") == "id").alias("is_key")
    )


def typed_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of each category table created from its kept columns."""
    return table_schema_rows(C.kept_columns(_raw(spark, data_dir)))


def dropped_columns_report(spark: SparkSession, data_dir: str, split_at: str = DEFAULT_SPLIT_AT) -> DataFrame:
    """Attributes a later load keeps but the category table (made from earlier rows) lacks.

    Only categories whose table exists, i.e. that have earlier rows, are reported.
    """
    raw = _raw(spark, data_dir)
    cut = ts_literal(split_at)
    early = C.kept_columns(raw.filter(F.col("scraped_at") < cut)).filter(~F.col("fixed"))
    late = C.kept_columns(raw.filter(F.col("scraped_at") >= cut)).filter(~F.col("fixed"))
    tables = early.select("cat_name").distinct()
    missing = late.join(early.select("cat_name", "name"), ["cat_name", "name"], "left_anti")
    return missing.join(tables, "cat_name").select("cat_name", "name", F.col("c").alias("rows"))


def wide_tables(records: DataFrame, root: str) -> DataFrame:
    """Write a table per ``cat_name``, with a column for every attribute that its records have.

    The records are written once, in a partition per category, from which each table
    is then made.  Returns a row per table: cat_name, path, columns.
    """
    spark = records.sparkSession
    free = with_attributes(records)
    free.write.partitionBy("cat_name").parquet(f"{root}/_records")
    stored = spark.read.schema(free.schema).parquet(f"{root}/_records").select(*free.columns)
    tables = []
    # A row per category with the columns of its table.
    for number, r in enumerate(attribute_types(stored, ["cat_name"]).orderBy("cat_name").collect()):
        own = widen(stored.filter(F.col("cat_name").eqNullSafe(r.cat_name)), {c.name: c.type for c in r.columns})
        own.write.parquet(f"{root}/{number:05d}")
        tables.append((r.cat_name, f"{root}/{number:05d}", own.columns))
    return spark.createDataFrame(tables, "cat_name string, path string, columns array<string>")


def wide_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide table per category, a column per attribute name of that category's records."""
    return wide_tables(_raw(spark, data_dir), run_dir(spark, "wide-items"))
