"""URL harvest jobs: fetched index pages to listing URLs and the upserted frontier.

Each public function takes ``(spark, data_dir)`` (plus optional parameters) and
returns a DataFrame.  Jobs that change the frontier write a new snapshot under
the shared checkpoint folder and return what they committed.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow import constants as K
from listingflow.functions import urls as U
from listingflow.functions.timeutil import utc_day
from listingflow.operators import frontier as FR
from listingflow.operators import links as L
from listingflow.operators.extract import apply_reader
from listingflow.plans.common import DEFAULT_AS_OF, Tables
from listingflow.sources import SCHEMAS, fetched, table_path
from listingflow.sources.snapshots import SnapshotStore
from listingflow.sources.workspace import run_dir, staged, write_once


def intake_filter(spark: SparkSession, data_dir: str, table: str = "index_pages") -> DataFrame:
    """Fetched rows of one page table (index_pages or item_pages), columns unchanged."""
    pages = getattr(Tables(spark, data_dir), table)
    return fetched(pages).select("fetch_id", "url", "status", "fetched_at", "html")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listing URLs of each fetched index page with the request context."""
    return L.page_links(Tables(spark, data_dir).index_pages).select("fetch_id", "cat_id", "reg_id", "pos", "url")


def absolute_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct captured link text with its absolute URL (null when not a valid reference)."""
    return L.captured_links(Tables(spark, data_dir).index_pages)


def links_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The harvest batch: each URL once with the cat_id/reg_id of its first discovery."""
    return L.harvest_batch(Tables(spark, data_dir).index_pages).select("url", "cat_id", "reg_id")


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute next-page link of every fetched index page that has one."""
    return L.next_page_links(Tables(spark, data_dir).index_pages)


def new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvested URLs unknown to the frontier, with their first-discovery context."""
    t = Tables(spark, data_dir)
    batch = L.harvest_batch(t.index_pages)
    return batch.join(t.frontier.select("url"), "url", "left_anti").select("url", "cat_id", "reg_id", "fetch_id")


def harvest_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and known harvested URLs per (cat_id, reg_id) of first discovery."""
    t = Tables(spark, data_dir)
    batch = L.harvest_batch(t.index_pages)
    known = t.frontier.select("url").withColumn("__known", F.lit(True))
    j = batch.join(known, "url", "left")
    return j.groupBy("cat_id", "reg_id").agg(
        F.count_if(F.col("__known").isNotNull()).alias("known"),
        F.count_if(F.col("__known").isNull()).alias("new"),
    )


def link_harvest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: fetched pages, link matches, URLs inserted and URLs updated by a harvest."""
    t = Tables(spark, data_dir)
    batch = L.harvest_batch(t.index_pages)
    known = t.frontier.select("url").withColumn("__known", F.lit(True))
    counts = batch.join(known, "url", "left").agg(
        F.count_if(F.col("__known").isNull()).alias("inserted"),
        F.count_if(F.col("__known").isNotNull()).alias("updated"),
    )
    # Two one-row results side by side: union them and take each column's only value.
    totals = L.link_totals(t.index_pages).select(
        "pages", "links", F.lit(None).cast("long").alias("inserted"), F.lit(None).cast("long").alias("updated")
    )
    found = counts.select(
        F.lit(None).cast("long").alias("pages"), F.lit(None).cast("long").alias("links"), "inserted", "updated"
    )
    return totals.unionByName(found).agg(*[F.max(c).alias(c) for c in ["pages", "links", "inserted", "updated"]])


def index_cards(spark: SparkSession, data_dir: str, reader: str = "index_cards") -> DataFrame:
    """Price and title of every listing card on the index pages, to watch prices without fetching listings.

    The page reader is chosen by name.  Pages on which it fails go to a table of
    their own with the error.
    """
    fields = T.StructType().add("pos", T.IntegerType())
    for name in ("href", "price", "title"):
        fields = fields.add(name, T.StringType())
    read = staged(apply_reader(fetched(Tables(spark, data_dir).index_pages), reader, fields, ["fetch_id"], True), "index-cards")
    write_once(read.filter(F.col("error").isNotNull()).select("fetch_id", "error"), f"{run_dir(spark, 'index-cards')}/failed")
    link = F.substring("href", len(K.ITEM_BASE_PATH) + 1, 1 << 30)
    return read.filter(F.col("error").isNull()).select("fetch_id", "pos", U.resolve_item_link(link).alias("url"), "price", "title")


def top_linked_listings(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` URLs linked from the most fetched index pages; share of all fetched pages."""
    t = Tables(spark, data_dir)
    per_url = L.page_links(t.index_pages).groupBy("url").agg(F.count(F.lit(1)).alias("pages"))
    total = fetched(t.index_pages).agg(F.count(F.lit(1)).alias("__total"))
    best = per_url.orderBy(F.col("pages").desc(), F.col("url").asc()).limit(top).withColumn(
        "__total", F.lit(None).cast("long")
    )
    # The top rows and the one-row page total meet in a window over at most
    # ``top`` + 1 rows, left by the limit.
    both = best.unionByName(total.select(
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("long").alias("pages"), "__total"
    ))
    whole = Window.partitionBy(F.lit(0))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("pages").desc(), F.col("url").asc())
    ranked = both.withColumn("__all", F.max("__total").over(whole)).filter(F.col("url").isNotNull())
    return ranked.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "rank", "url", "pages", (F.col("pages") / F.col("__all")).alias("share")
    )


def stale_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieved frontier URLs that no fetched index page links any more."""
    t = Tables(spark, data_dir)
    harvested = L.page_links(t.index_pages).select("url").distinct()
    return (
        t.frontier.filter(F.col("retrieved") == 1)
        .join(harvested, "url", "left_anti")
        .select("url_id", "url", "cat_id", "created_at")
    )


def distinct_links_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of fetch: fetched pages (exact) and distinct linked URLs (sketch).

    The HLL sketch keeps exact coupons for small days and is mergeable, so each
    task ships one sketch per day instead of its URLs.
    """
    t = Tables(spark, data_dir)
    pages = fetched(t.index_pages).groupBy(utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("pages")
    )
    urls = L.page_links(t.index_pages).groupBy(utc_day(F.col("fetched_at")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", 14)).alias("urls")
    )
    return pages.join(urls, "day", "left").select(
        "day", "pages", F.coalesce(F.col("urls"), F.lit(0)).cast("long").alias("urls")
    )


# --- the harvest job -------------------------------------------------------


@dataclass
class HarvestResult:
    version: int
    inserted: int
    updated: int
    frontier: DataFrame


def run_harvest(index_pages: DataFrame, store: SnapshotStore,
                as_of: str | _dt.datetime = DEFAULT_AS_OF, batch_id: int | None = None) -> HarvestResult:
    """Upsert the URLs harvested from ``index_pages`` into the store's current frontier.

    Writes one new snapshot (never the one read) and reports inserted/updated
    counts observed during that write.
    """
    last = store.last_commit()
    if last is None:
        raise FileNotFoundError(f"no committed frontier under {store.root}")
    current = store.read(last.version)
    # The upsert uses the batch twice; written once, it costs one pass over the page bodies.
    batch = staged(L.harvest_batch(index_pages), "harvest-batch")
    merged = FR.upsert(current, batch, as_of, last.max_id)
    version, m = store.commit(
        merged.select(*FR.FRONTIER_COLUMNS, "action"), batch_id=batch_id, note="harvest",
        counts=FR.upsert_counts(),
    )
    out = store.read(version).select(*FR.FRONTIER_COLUMNS)
    return HarvestResult(version, int(m.get("inserted") or 0), int(m.get("updated") or 0), out)


def frontier_store(spark: SparkSession, data_dir: str, root: str | None = None) -> SnapshotStore:
    """A frontier store whose base version is the data folder's frontier table."""
    store = SnapshotStore(spark, root or run_dir(spark, "frontier"), SCHEMAS["frontier"], key="url_id")
    store.register_base(table_path(data_dir, "frontier"))
    return store


def link_harvest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                 store_root: str | None = None) -> DataFrame:
    """Whole URL job: fetched index pages upserted into the frontier; the new frontier.

    Index pages are read with their declared schema; the result is the committed
    snapshot (the ``action`` column written with it tells inserted from updated).
    """
    t = Tables(spark, data_dir)
    store = frontier_store(spark, data_dir, store_root)
    return run_harvest(t.index_pages, store, as_of).frontier


def harvest_rerun_stable(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the harvest twice on the same pages; compare both frontiers per URL."""
    t = Tables(spark, data_dir)
    store = frontier_store(spark, data_dir)
    first = run_harvest(t.index_pages, store, as_of)
    second = run_harvest(t.index_pages, store, as_of)
    if second.inserted != 0:
        raise AssertionError(f"second harvest inserted {second.inserted} URLs")
    a = first.frontier.select(*[F.col(c).alias("a_" + c) for c in FR.FRONTIER_COLUMNS])
    b = second.frontier.select(*[F.col(c).alias("b_" + c) for c in FR.FRONTIER_COLUMNS])
    j = a.join(b, F.col("a_url") == F.col("b_url"), "full_outer")
    same = F.lit(True)
    for c in ["url_id", "cat_id", "reg_id", "retrieved", "created_at"]:
        same = same & F.col("a_" + c).eqNullSafe(F.col("b_" + c))
    return j.select(
        F.coalesce("a_url", "b_url").alias("url"),
        F.col("a_url").isNotNull().alias("in_a"),
        F.col("b_url").isNotNull().alias("in_b"),
        (same & F.col("a_url").isNotNull() & F.col("b_url").isNotNull()).alias("same"),
    )


def frontier_snapshot_history(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Commit log of a frontier store after a harvest and a marking run.

    Every committed version stays readable through ``SnapshotStore.read(version)``.
    Columns: version, committed_at, note, rows, inserted, updated, path.
    """
    t = Tables(spark, data_dir)
    store = frontier_store(spark, data_dir)
    run_harvest(t.index_pages, store, as_of)
    marked = FR.mark_retrieved(store.read(), FR.loaded_urls(t.item_pages))
    store.commit(marked, note="mark_retrieved", counts={"rows": F.count(F.lit(1))})
    return store.history().select("version", "committed_at", "note", "rows", "inserted", "updated", "path")


def frontier_snapshot_diff(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What one crawl cycle changed in the frontier: the given frontier against the
    version committed after a harvest and the removal of URLs that answered 404.

    Any two committed versions compare the same way (``FR.snapshot_diff``);
    this job diffs the first and the last of one cycle.
    """
    t = Tables(spark, data_dir)
    store = frontier_store(spark, data_dir)
    run_harvest(t.index_pages, store, as_of)
    kept = FR.drop_urls(store.read(), FR.gone_urls(t.item_pages))
    last, _ = store.commit(kept, note="drop_gone", counts={"rows": F.count(F.lit(1))})
    return FR.snapshot_diff(store.read(0), store.read(last))
