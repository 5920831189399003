"""The two small dimensions: category x region pairs, index-page URLs, bootstrap loads.

Categories are dealt to a few buckets and the regions copied to each, so their
product is an equi-join of any size and nothing passes through the driver.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow import constants as K
from listingflow.functions import html as _html
from listingflow.functions.html import dimension_entries
from listingflow.functions.text import ustrip
from listingflow.operators.keys import dense_serial

cloudpickle.register_pickle_by_value(_html)

ENTRY_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("section", T.LongType()),
    T.StructField("heading", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])


# Parts in which the product of categories and regions is made.
_PAIR_BUCKETS = 16


def scan(dim: DataFrame, names: list[str] | None = None) -> DataFrame:
    """name, id, q_string of a dimension, optionally only the listed names (exact)."""
    out = dim.select("name", "id", "q_string")
    if names is not None:
        out = out.filter(F.col("name").isin(*names)) if names else out.limit(0)
    return out


def pairs(categories: DataFrame, regions: DataFrame) -> DataFrame:
    """Every category x region pair: cat_id, cat_name, cat_q, reg_id, reg_name, reg_q."""
    cats = categories.select(
        F.col("id").alias("cat_id"), F.col("name").alias("cat_name"), F.col("q_string").alias("cat_q"),
        F.pmod(F.xxhash64("id", "name", "q_string"), F.lit(_PAIR_BUCKETS)).alias("__bucket"),
    )
    regs = regions.select(
        F.col("id").cast("int").alias("reg_id"), F.col("name").alias("reg_name"), F.col("q_string").alias("reg_q"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_PAIR_BUCKETS - 1).cast("long"))).alias("__bucket"),
    )
    return cats.join(regs, "__bucket").select("cat_id", "cat_name", "cat_q", "reg_id", "reg_name", "reg_q")


def index_urls(pair_rows: DataFrame, site: str = K.SITE) -> DataFrame:
    """Expand pairs into page_no 1..250 with the index-page URL of each."""
    return pair_rows.select(
        "cat_id", "cat_name", "reg_id", "reg_name", "cat_q", "reg_q",
        F.explode(F.sequence(F.lit(1), F.lit(K.PAGES_PER_PAIR))).alias("page_no"),
    ).select(
        "cat_id", "cat_name", "reg_id", "reg_name", "page_no",
        F.concat(F.lit(site + K.INDEX_PATH_PREFIX), F.col("cat_q"), F.lit("/"),
                 F.col("page_no").cast("string"), F.col("reg_q")).alias("url"),
    )


def dimension_page_entries(pages: DataFrame) -> DataFrame:
    """Category links and region entries of dimension pages, in document order."""
    return pages.select("page_id", "html").mapInPandas(dimension_entries, ENTRY_SCHEMA)


def latest_page(pages: DataFrame, kind: str) -> DataFrame:
    """The most recent fetch of a dimension page kind (ties: highest page_id)."""
    of_kind = pages.filter(F.col("kind") == kind)
    last = of_kind.agg(F.max(F.struct("fetched_at", "page_id")).alias("m")).select("m.page_id")
    return of_kind.join(last, "page_id")


def section_suffix(heading: Column) -> Column:
    """Name suffix of a category section heading (lower-cased, stripped); null if unknown."""
    h = F.lower(ustrip(heading))
    expr = None
    for text, suffix in K.CATEGORY_SECTIONS:
        expr = F.when(h == text, suffix) if expr is None else expr.when(h == text, suffix)
    return expr


def category_links(entries: DataFrame) -> DataFrame:
    """name, q_string, first_pos per category name: last link wins for the path, first position kept."""
    cats = entries.filter(F.col("kind") == "category").withColumn("suffix", section_suffix(F.col("heading")))
    named = cats.filter(F.col("suffix").isNotNull()).select(
        "page_id", "pos",
        F.concat(F.lower(F.replace(ustrip(F.col("text")), F.lit(" "), F.lit("_"))), F.col("suffix")).alias("name"),
        F.col("href").alias("q_string"),
    )
    return named.groupBy("page_id", "name").agg(
        F.max_by("q_string", "pos").alias("q_string"), F.min("pos").alias("first_pos")
    )


def region_links(entries: DataFrame) -> DataFrame:
    """name, q_string, first_pos: entries whose name starts in A..z, first and last dropped, first wins."""
    regs = entries.filter((F.col("kind") == "region") & F.col("name").rlike("^[A-z]"))
    bounds = regs.groupBy("page_id").agg(F.min("pos").alias("__lo"), F.max("pos").alias("__hi"))
    inner = regs.join(bounds, "page_id").filter((F.col("pos") > F.col("__lo")) & (F.col("pos") < F.col("__hi")))
    return inner.groupBy("page_id", "name").agg(
        F.min_by(F.concat(F.lit("?n="), F.col("value")), "pos").alias("q_string"), F.min("pos").alias("first_pos")
    )


def insert_absent(dim: DataFrame, incoming: DataFrame, order: str) -> DataFrame:
    """Dimension plus incoming (name, q_string) rows whose q_string is new; ids continue after max(id).

    An incoming q_string is taken once, at its first position by ``order``;
    new ids follow that order.
    """
    known = dim.select("q_string")
    first = incoming.groupBy("q_string").agg(F.min_by(F.struct("name", order), order).alias("f")).select(
        "q_string", F.col("f.name").alias("name"), F.col(f"f.{order}").alias(order)
    )
    fresh = first.join(known, "q_string", "left_anti")
    top = dim.agg(F.max("id")).first()[0]
    start = 1 if top is None else int(top) + 1
    numbered = dense_serial(fresh, [order], start, "id").select(F.col("id").cast("int"), "name", "q_string")
    return dim.select("id", "name", "q_string").unionByName(numbered)
