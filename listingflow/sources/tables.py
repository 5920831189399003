"""Table readers with declared schemas.

Every table is read with its schema stated up front, so no job pays for schema
inference and a drifting file fails loudly instead of changing column types.
Readers return lazy DataFrames: Catalyst prunes columns and pushes filters into
the Parquet scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "property_types": T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("q_string", T.StringType()),
    ]),
    "geo_regions": T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("q_string", T.StringType()),
    ]),
    "dimension_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", _TS),
        T.StructField("html", T.StringType()),
    ]),
    "frontier": T.StructType([
        T.StructField("url_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("cat_id", T.IntegerType()),
        T.StructField("reg_id", T.IntegerType()),
        T.StructField("retrieved", T.IntegerType()),
        T.StructField("created_at", _TS),
    ]),
    "index_pages": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("cat_id", T.IntegerType()),
        T.StructField("reg_id", T.IntegerType()),
        T.StructField("cat_name", T.StringType()),
        T.StructField("reg_name", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", _TS),
        T.StructField("html", T.StringType()),
    ]),
    "item_pages": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("cat_id", T.IntegerType()),
        T.StructField("reg_id", T.IntegerType()),
        T.StructField("cat_name", T.StringType()),
        T.StructField("reg_name", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", _TS),
        T.StructField("html", T.StringType()),
    ]),
    "raw_items": T.StructType([
        T.StructField("item_id", T.StringType()),
        T.StructField("cat_id", T.IntegerType()),
        T.StructField("cat_name", T.StringType()),
        T.StructField("reg_id", T.IntegerType()),
        T.StructField("currency", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("date_posted", _TS),
        T.StructField("scraped_at", _TS),
        T.StructField("attrs", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("value", T.StringType()),
        ]))),
    ]),
}

# Later visits to listing pages.
SCHEMAS["revisit_pages"] = SCHEMAS["item_pages"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the crawl with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_fetched(status: Column | str = "status", html: Column | str = "html") -> Column:
    """A page counts as fetched when its status is unknown or below 300 and it has a body.

    Redirects are not followed, so 3xx pages are not fetched; a null status is
    taken as a successful fetch whose status was not recorded.
    """
    s = F.col(status) if isinstance(status, str) else status
    h = F.col(html) if isinstance(html, str) else html
    return (s.isNull() | (s < 300)) & h.isNotNull() & (F.length(h) > 0)


def fetched(pages: DataFrame) -> DataFrame:
    """Keep fetched pages only; every input row at most once, retries included."""
    return pages.filter(is_fetched())
