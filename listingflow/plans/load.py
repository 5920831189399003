"""Load jobs: insert-if-absent into per-category tables, CSV bulk append, whole clean/load runs."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.functions.timeutil import ts_literal, utc_day
from listingflow.operators import clean as C
from listingflow.operators import frontier as FR
from listingflow.operators import load as LD
from listingflow.operators.items import last_per_name
from listingflow.operators.sizing import spread
from listingflow.plans.cleaning import FIXED_TABLE_COLUMNS, cleaned_records, table_columns_by_category
from listingflow.plans.common import DEFAULT_SPLIT_AT, Tables
from listingflow.plans.harvest import frontier_store
from listingflow.sources import SCHEMAS, table_path
from listingflow.sources.workspace import has_files, run_dir, write_once

ITEM_COLUMNS = ["cat_name", "item_id", "reg_id", "currency", "address", "price", "date_posted", "scraped_at"]
KEYS = ["cat_name", "item_id"]
ORDER = ["scraped_at", "address", "price"]
# Timestamps in CSV text keep microseconds and the UTC offset.
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Text of a null in CSV (the null marker of PostgreSQL's COPY).
_NULL_TEXT = "\\N"
# Columns that any category table may have, in order, before those of its attributes.
_FIXED_NAMES = ["id", "cat_name", "cat_id", "reg_id", "currency", "duration", "address", "price", "date_posted", "datetime"]
# Category tables loaded at the same time.
_PARALLEL_LOADS = 8


def _split(spark: SparkSession, data_dir: str, split_at: str):
    raw = spread(Tables(spark, data_dir).raw_items)
    cut = ts_literal(split_at)
    return raw.filter(F.col("scraped_at") < cut), raw.filter(F.col("scraped_at") >= cut)


def append_absent(batch: DataFrame, target: str) -> DataFrame:
    """Append to the table at ``target`` the first record of each new content id; return the whole table."""
    spark = batch.sparkSession
    rows = LD.keep_first(batch.filter(F.col("item_id").isNotNull()).select(*ITEM_COLUMNS), KEYS, ORDER).select(*ITEM_COLUMNS)
    if has_files(spark, target):
        rows = LD.new_rows(spark.read.schema(rows.schema).parquet(target), rows, KEYS).select(*ITEM_COLUMNS)
    rows.write.mode("append").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def items_insert_absent(spark: SparkSession, data_dir: str, split_at: str = DEFAULT_SPLIT_AT,
                        target: str | None = None) -> DataFrame:
    """A stored table of the records before ``split_at``, after the later ones with new ids are appended."""
    early, batch = _split(spark, data_dir, split_at)
    target = target or f"{run_dir(spark, 'insert_absent')}/items"
    append_absent(early, target)
    return append_absent(batch, target)


def items_insert_counts(spark: SparkSession, data_dir: str, split_at: str = DEFAULT_SPLIT_AT) -> DataFrame:
    """Per batch category: records offered, without id, inserted, and skipped as known."""
    target, batch = _split(spark, data_dir, split_at)
    offered = batch.groupBy("cat_name").agg(
        F.count(F.lit(1)).alias("offered"), F.count_if(F.col("item_id").isNull()).alias("no_id")
    )
    ids = batch.filter(F.col("item_id").isNotNull()).select(*KEYS).distinct()
    inserted = LD.new_rows(target.filter(F.col("item_id").isNotNull()), ids, KEYS).groupBy("cat_name").agg(
        F.count(F.lit(1)).alias("inserted")
    )
    out = offered.join(inserted, "cat_name", "left").withColumn(
        "inserted", F.coalesce(F.col("inserted"), F.lit(0)).cast("long")
    )
    return out.select(
        "cat_name", "offered", "no_id", "inserted",
        (F.col("offered") - F.col("no_id") - F.col("inserted")).alias("known"),
    )


def bulk_append_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append raw records as headerless CSV text with the row position as ``id``; read them back."""
    raw = spread(Tables(spark, data_dir).raw_items)
    flat = LD.csv_columns(raw)
    numbered = LD.with_row_position(
        flat, ["scraped_at", "cat_name", "item_id", "address", "price", "attrs"], "id"
    ).select("id", *flat.columns)
    path = f"{out_dir or run_dir(spark, 'bulk_append')}/records_csv"
    # The CSV writer trims values unless told not to; quoted values may hold
    # line breaks, so the reader takes records across lines.  Nulls are
    # written as \N (as PostgreSQL's COPY does) so that they stay apart from
    # empty strings.
    (numbered.write.mode("append").option("header", False).option("timestampFormat", _TS_FORMAT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", _NULL_TEXT).csv(path))
    schema = T.StructType(
        [T.StructField("id", T.LongType())]
        + [T.StructField(f.name, f.dataType if f.name != "attrs" else T.StringType())
           for f in SCHEMAS["raw_items"].fields]
    )
    return (spark.read.schema(schema).option("header", False).option("timestampFormat", _TS_FORMAT)
            .option("multiLine", True).option("nullValue", _NULL_TEXT).csv(path))


# --- whole cleaning and load runs -------------------------------------------------

def with_category_rules(raw: DataFrame) -> DataFrame:
    """Raw rows with their category's ``rental`` gate and ``kept`` table columns.

    Both are small tables, written first, so that the records are not shuffled.
    """
    return C.with_gate(raw).join(table_columns_by_category(raw), "cat_name", "left")


def readable(records: DataFrame, strict: bool = False) -> DataFrame:
    """Cleaned records without unreadable values; with ``strict`` the first unreadable one fails the job."""
    ok = F.coalesce(F.col("ok"), F.lit(False))
    if strict:
        ok = F.when(ok, True).otherwise(F.raise_error(F.concat(
            F.lit("unreadable value in category "), F.coalesce(F.col("cat_name"), F.lit("?")),
            F.lit(", record "), F.coalesce(F.col("item_id"), F.lit("without id")),
        )))
    return records.withColumn("ok", ok).filter("ok").drop("ok")


def clean_items(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed records of every category with that category's sparse columns dropped.

    Columns a category does not keep, fixed ones too, are null; kept untyped
    attributes stay in ``extra`` (map); ``kept`` lists the columns of the
    category's table and ``rental`` says whether it has durations.  Records with
    unreadable values in kept columns are left out (``rejected_values`` lists
    them); with ``strict`` the first one fails the job instead, naming its
    category and content id.
    """
    return clean_kept(cleaned_records(with_category_rules(raw)), strict)


def clean_kept(records: DataFrame, strict: bool = False) -> DataFrame:
    """Readable ones of ``cleaned_records`` with only the values that their category keeps."""
    recs = readable(records, strict)
    typed = list(C.TYPED_ATTRIBUTES)
    extra = F.map_from_entries(
        last_per_name(F.filter("attrs", lambda a: F.array_contains("kept", a["name"]) & ~a["name"].isin(*typed)))
    )

    def if_kept(name: str) -> F.Column:
        return F.when(F.array_contains("kept", FIXED_TABLE_COLUMNS.get(name, (name,))[0]), F.col(name)).alias(name)

    fixed = ["cat_id", "reg_id", "currency", "duration", "address", "price", "date_posted", "scraped_at"]
    return recs.select(
        "cat_name", "item_id", *[F.col(c) if c == "duration" else if_kept(c) for c in fixed],
        *[if_kept(a) for a in typed], extra.alias("extra"), "kept", "rental",
    )


def item_clean(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Whole cleaning job: raw records to typed, cleaned records per category.

    ``strict`` fails on the first unreadable value instead of leaving its
    record out.
    """
    return clean_items(spread(Tables(spark, data_dir).raw_items), strict)


def table_schema(kept: list[str], rental: bool) -> list[str]:
    """Columns of a category table in order: fixed ones, ``duration`` after ``currency`` if rented out, attributes."""
    have = {*kept, "id", *(["duration"] if rental else [])}
    return [c for c in _FIXED_NAMES if c in have] + sorted(have - set(_FIXED_NAMES))


def table_column(name: str) -> F.Column:
    """A column of a category table from cleaned records, typed by the naming rule."""
    source = {table: raw for raw, (table, _) in FIXED_TABLE_COLUMNS.items()}.get(name, name)
    if name == "date_posted":
        return utc_day(F.col(source)).alias(name)
    if name in C.TYPED_ATTRIBUTES or source in FIXED_TABLE_COLUMNS or name in ("cat_name", "duration"):
        return F.col(source).alias(name)
    return F.col("extra")[name].alias(name)


def table_sources(columns: list[str], names: list[str]) -> dict[str, str]:
    """The name behind each table column that ``names`` has; a prefix keeps names apart that differ only in case."""
    plain = {c: c.removeprefix("attr_") if c not in names else c for c in columns}
    return {c: name for c, name in plain.items() if name in names}


def load_category_tables(cleaned: DataFrame, root: str) -> DataFrame:
    """Insert cleaned records into one Parquet table per category when their id is new.

    The cleaned frame is written once, partitioned by category; each category
    table then reads only its partition.  A table gets the columns that its
    category keeps when it is created.  Inside a category the first record per id
    wins (scraped_at, address, price); ids already in the table are skipped.  A
    table that exists keeps its columns: only columns it has are inserted, and
    batch columns it lacks are reported as ``dropped``.  After a write that was
    stopped, the next one adds what is missing.
    Returns cat_name, offered, inserted, dropped, path.
    """
    spark = cleaned.sparkSession
    staged_path = f"{root}/_staged/{uuid.uuid4().hex[:12]}"
    cleaned.filter(F.col("item_id").isNotNull()).write.partitionBy("cat_name").parquet(staged_path)
    staged_rows = spark.read.schema(cleaned.schema).parquet(staged_path)
    # A row per category, each of which is a table of its own.
    offered = staged_rows.groupBy("cat_name").agg(
        F.count(F.lit(1)).alias("offered"), F.first("kept").alias("kept"), F.first("rental").alias("rental")
    ).collect()

    def load_one(r: Row) -> tuple[str, int, int, list[str], str]:
        part = staged_rows.filter(F.col("cat_name") == r.cat_name)
        first = LD.keep_first(part, ["item_id"], ORDER)
        table = f"{root}/{r.cat_name}"
        wanted = table_schema(r.kept, r.rental)
        dropped: list[str] = []
        if has_files(spark, table):
            existing = spark.read.parquet(table)
            first = LD.new_rows(existing.select(F.col("id").alias("item_id")), first, ["item_id"])
            sources = table_sources(existing.columns, wanted)
            dropped = [n for n in wanted if n not in sources.values()]
            cols = [(table_column(sources[f.name]) if f.name in sources else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in existing.schema.fields]
        else:
            own = [n for n in wanted if n not in _FIXED_NAMES]
            names = LD.attribute_columns(_FIXED_NAMES, own)
            cols = [table_column(n).alias(names.get(n, n)) for n in wanted]
        obs = Observation(f"load_{uuid.uuid4().hex[:12]}")
        first.select(*cols).observe(obs, F.count(F.lit(1)).alias("inserted")).write.mode("append").parquet(table)
        return r.cat_name, r.offered, int(obs.get["inserted"]), dropped, table

    # Categories are independent tables: their loads run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=_PARALLEL_LOADS) as pool:
        report = list(pool.map(load_one, offered))
    return spark.createDataFrame(
        report, "cat_name string, offered long, inserted long, dropped array<string>, path string"
    )


def loaded_ids(report: DataFrame) -> DataFrame:
    """cat_name and item_id of every record in the category tables of a load report."""
    spark = report.sparkSession
    paths = [r.path for r in report.select("path").collect()]
    schema = "cat_name string, id string"
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return rows.select("cat_name", F.col("id").alias("item_id"))


def item_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whole load job: clean records into a table per category, then their URLs marked retrieved.

    Of the records with one content id the first counts.  ``item_sources`` names
    the listing page of every record, so a URL is loaded if the record's id is in
    its category's table after the run.  The marked frontier is committed as a
    new snapshot and returned.  Under ``root`` the run leaves the category tables,
    the ``loads`` with their inserted counts and the ``rejected_values``; run again
    on the same ``root`` it inserts nothing and returns the same frontier.
    """
    t = Tables(spark, data_dir)
    root = root or run_dir(spark, "item_load")
    raw = spread(t.raw_items)
    with_rules = with_category_rules(raw)
    firsts = LD.keep_first(with_rules.filter(F.col("item_id").isNotNull()), KEYS, ORDER)
    report = load_category_tables(clean_kept(cleaned_records(firsts)), f"{root}/tables")
    report.write.mode("append").parquet(f"{root}/loads")
    write_once(C.not_ok_values(raw).groupBy("cat_name", "name", "value").agg(F.count(F.lit(1)).alias("rows")),
               f"{root}/rejected_values")
    sources = spark.read.parquet(table_path(data_dir, "item_sources")).select("url", *KEYS)
    urls = sources.join(loaded_ids(report), KEYS, "left_semi").select("url")
    store = frontier_store(spark, data_dir, f"{root}/frontier")
    version, _ = store.commit(FR.mark_retrieved(store.read(), urls), note="mark_loaded",
                              counts={"rows": F.count(F.lit(1))})
    return store.read(version)
