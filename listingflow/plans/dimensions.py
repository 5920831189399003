"""Dimension jobs: scans, index-page URL generation, crawl coverage, bootstrap loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow import constants as K
from listingflow.operators import dimensions as D
from listingflow.plans.common import Tables
from listingflow.sources import is_fetched

PAGE_INDEX_COLUMNS = ["cat_id", "cat_name", "reg_id", "reg_name", "page_no", "url"]


def dimension_scan(spark: SparkSession, data_dir: str, dimension: str = "property_types",
                   names: list[str] | None = None) -> DataFrame:
    """name, id, q_string of one dimension, optionally only the listed names."""
    return D.scan(getattr(Tables(spark, data_dir), dimension), names)


def page_index(spark: SparkSession, data_dir: str, categories: list[str] | None = None,
               regions: list[str] | None = None) -> DataFrame:
    """Every index-page URL: each category x region with page numbers 1..250."""
    t = Tables(spark, data_dir)
    cats = D.scan(t.property_types, categories).select("id", "name", "q_string")
    regs = D.scan(t.geo_regions, regions).select("id", "name", "q_string")
    return D.index_urls(D.pairs(cats, regs)).select(*PAGE_INDEX_COLUMNS)


def page_index_slice(spark: SparkSession, data_dir: str, skip: int = 1, take: int = 2) -> DataFrame:
    """The run slice: pairs ordered by (cat_id, reg_id), skip ``skip``, keep ``take``, as page URLs."""
    t = Tables(spark, data_dir)
    chosen = D.pairs(t.property_types, t.geo_regions).orderBy("cat_id", "reg_id").offset(skip).limit(take)
    return D.index_urls(chosen).select(*PAGE_INDEX_COLUMNS)


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category x region pair: index pages fetched, failed, missing, and retries."""
    t = Tables(spark, data_dir)
    per_page = t.index_pages.groupBy("cat_id", "reg_id", "page_no").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or(is_fetched()).alias("ok")
    )
    per_pair = per_page.groupBy("cat_id", "reg_id").agg(
        F.count_if("ok").alias("fetched"),
        F.count_if(~F.col("ok")).alias("failed"),
        (F.sum("rows") - F.count(F.lit(1))).alias("retries"),
    )
    grid = D.pairs(t.property_types, t.geo_regions).select("cat_id", "reg_id")
    j = grid.join(per_pair, ["cat_id", "reg_id"], "left")
    fetched = F.coalesce(F.col("fetched"), F.lit(0)).cast("long")
    failed = F.coalesce(F.col("failed"), F.lit(0)).cast("long")
    return j.select(
        "cat_id", "reg_id", fetched.alias("fetched"), failed.alias("failed"),
        (F.lit(K.PAGES_PER_PAIR) - fetched - failed).cast("long").alias("missing"),
        F.coalesce(F.col("retries"), F.lit(0)).cast("long").alias("retries"),
    )


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names and paths read from the latest category page (last path wins per name)."""
    t = Tables(spark, data_dir)
    entries = D.dimension_page_entries(D.latest_page(t.dimension_pages, "categories"))
    return D.category_links(entries).select("name", "q_string", "first_pos")


def dimension_categories_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """property_types plus categories of the latest category page whose path is new."""
    t = Tables(spark, data_dir)
    entries = D.dimension_page_entries(D.latest_page(t.dimension_pages, "categories"))
    return D.insert_absent(t.property_types, D.category_links(entries), "first_pos")


def dimension_regions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """geo_regions plus regions of the latest region page whose query string is new."""
    t = Tables(spark, data_dir)
    entries = D.dimension_page_entries(D.latest_page(t.dimension_pages, "regions"))
    return D.insert_absent(t.geo_regions, D.region_links(entries), "first_pos")


def dimension_insert_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serial insert of new categories skipping known paths.

    Existing table: property_types rows with odd id.  Incoming: every row by id,
    then a copy of each row whose path has '/x' appended, again by id.
    """
    pt = Tables(spark, data_dir).property_types
    existing = pt.filter(F.col("id") % 2 == 1)
    incoming = pt.select("name", "q_string", F.struct(F.lit(0), F.col("id")).alias("seq")).unionByName(
        pt.select("name", F.concat(F.col("q_string"), F.lit("/x")).alias("q_string"),
                  F.struct(F.lit(1), F.col("id")).alias("seq"))
    )
    return D.insert_absent(existing, incoming, "seq")
