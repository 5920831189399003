"""Crawl-level jobs: next-page chains, the whole restartable ETL run, and the price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions import urls as U
from listingflow.operators import chains
from listingflow.operators import frontier as FR
from listingflow.plans.common import DEFAULT_AS_OF, Tables
from listingflow.plans.harvest import frontier_store, run_harvest
from listingflow.plans.items import run_extract
from listingflow.plans.load import clean_items, load_category_tables, loaded_ids
from listingflow.sources import fetched
from listingflow.sources.workspace import run_dir, write_once


def next_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (cat_id, reg_id): how deep the next-page links lead from page 1 through fetched pages."""
    t = Tables(spark, data_dir)
    pages = fetched(t.index_pages).select(
        "url", "fetched_at", "fetch_id", U.next_link(F.col("html")).alias("next_url")
    )
    first = pages.groupBy(F.col("url").alias("node")).agg(
        F.min_by("next_url", F.struct("fetched_at", "fetch_id")).alias("cand")
    )
    nodes = first.select(F.col("node").alias("__t"))
    edges = first.join(nodes, F.col("cand") == F.col("__t"), "left").select(
        "node", F.col("__t").alias("nxt")
    )
    walked = chains.walk(edges)
    starts = t.index_pages.groupBy("cat_id", "reg_id").agg(
        F.min(F.when(F.col("page_no") == 1, F.col("url"))).alias("start")
    )
    return starts.join(walked, F.col("start") == F.col("node"), "left").select(
        "cat_id", "reg_id",
        F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth"),
        F.col("last").alias("last_url"),
    )


# --- the whole run ----------------------------------------------------------------


def records_as_raw(records: DataFrame) -> DataFrame:
    """Extracted page records in the raw-record shape the cleaning rules read."""
    return records.select(
        F.col("id").alias("item_id"), "cat_id", "cat_name", "reg_id", "currency", "address", "price",
        "date_posted", F.col("datetime").alias("scraped_at"),
        F.transform(F.map_entries("attrs"), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))
        .alias("attrs"),
        "url",
    )


def run_etl(spark: SparkSession, data_dir: str, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Harvest, then extract, clean and load the pending listings, then mark them retrieved.

    Every step leaves its output under ``root``; a rerun after a stop skips the
    steps that finished (the harvest and marking snapshots, the extracted
    tables) and the insert-if-absent load adds nothing twice.  Exactly the URLs
    whose content id is in a category table afterwards are marked.
    Returns one row per step: step, rows.
    """
    t = Tables(spark, data_dir)
    store = frontier_store(spark, data_dir, f"{root}/frontier")
    notes = {r.note for r in store.history().select("note").collect()}
    report: list[tuple[str, int]] = []
    if "harvest" not in notes:
        h = run_harvest(t.index_pages, store, as_of)
        report += [("harvest_inserted", h.inserted), ("harvest_updated", h.updated)]
    frontier = store.read()
    ex = run_extract(t.item_pages, f"{root}/extract", as_of)
    report += [("pages", int(ex.counts["pages"])), ("rejected", int(ex.counts["rejected"]))]
    # The narrow records are filtered, not the page bodies.
    pending = FR.pending_urls(frontier, t.property_types, t.geo_regions).select("url").distinct()
    records = write_once(ex.records.join(pending, "url", "left_semi").select(*ex.records.columns), f"{root}/pending")
    loaded = load_category_tables(clean_items(records_as_raw(records).drop("url")), f"{root}/tables")
    report += [(f"loaded:{r.cat_name}", int(r.inserted)) for r in loaded.collect()]
    if "mark_loaded" not in notes:
        urls = records.select("url", "cat_name", F.col("id").alias("item_id")).join(
            loaded_ids(loaded), ["cat_name", "item_id"], "left_semi"
        )
        _, m = store.commit(FR.mark_retrieved(frontier, urls), note="mark_loaded", counts={
            "rows": F.count(F.lit(1)), "updated": F.count_if(F.col("retrieved") == 1),
        })
        report.append(("frontier_rows", int(m["rows"])))
    return spark.createDataFrame(report, "step string, rows long")


def etl_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Entry point: one whole run (harvest, extract, clean, load, mark) in a fresh run folder."""
    return run_etl(spark, data_dir, run_dir(spark, "etl_run"), as_of)
