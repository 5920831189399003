"""What runs of a crawl change in the frontier.

An event says what one run saw of one URL: a link to it, a fetched listing page,
or a page that is gone.  Of a run's events first the links count (the URL is added
or opened again), then the fetched pages (it is marked retrieved), then the gone
ones (it is removed).  Several runs are worked out together: each URL's events are
followed in run order, and the result is the same as run by run.

Repeated events of a URL and run are merged before the shuffle, so a URL linked
from every page costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.operators import links as L
from listingflow.operators.keys import reserved_ids
from listingflow.sources import is_fetched
from listingflow.sources.frontier_log import CHANGE_COLUMNS


def events(index_pages: DataFrame, listing_pages: DataFrame, run: Column) -> DataFrame:
    """One row per URL and ``run``: its first link ``found``, and whether its page was ``loaded`` or ``gone``."""
    found = F.struct("fetched_at", "fetch_id", "pos", "cat_id", "reg_id")
    linked = L.page_links(index_pages).select("url", run.alias("run"), found.alias("found"))
    gone = F.coalesce(F.col("status") == 404, F.lit(False))
    visits = listing_pages.select("url", run.alias("run"), is_fetched().alias("loaded"), gone.alias("gone"))
    both = linked.unionByName(visits.filter("loaded or gone"), allowMissingColumns=True)
    flags = [F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("loaded", "gone")]
    return both.groupBy("url", "run").agg(F.min("found").alias("found"), *flags)


def changes(frontier: DataFrame, seen: DataFrame, next_id: int) -> DataFrame:
    """The rows that the runs of ``seen`` events change in ``frontier``, one per run and URL.

    New URLs get unused ids from ``next_id`` on, and the time of their first link.
    """
    touched = frontier.join(seen.select("url").distinct(), "url", "left_semi")
    before = touched.select("url", F.lit("").alias("run"), F.struct("url_id", "created_at", "cat_id", "reg_id", "retrieved").alias("old"))
    rows = seen.unionByName(before, allowMissingColumns=True)
    by_run = Window.partitionBy("url").orderBy("run")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, 0)

    def latest(value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(so_far)

    is_old, is_found = F.col("old").isNotNull(), F.col("found").isNotNull()
    context = F.when(is_old, F.struct("old.cat_id", "old.reg_id")).when(is_found, F.struct("found.cat_id", "found.reg_id"))
    rows = rows.select(
        "url", "run", "found", "loaded", "old",
        F.coalesce(latest(F.when(F.col("gone"), False).when(is_old | is_found, True)), F.lit(False)).alias("known"),
        latest(context).alias("context"),
        latest(F.when(is_old, F.struct("old.url_id", "old.created_at"))).alias("first"),
    )
    rows = rows.withColumn("was_known", F.coalesce(F.lag("known").over(by_run), F.lit(False)))
    marked = F.when(F.col("loaded") & (is_found | F.col("was_known")), 1).when(is_found, 0).when(is_old, F.col("old.retrieved"))
    rows = rows.withColumn("retrieved", latest(marked))
    same = F.col("context").eqNullSafe(F.lag("context").over(by_run)) & F.col("retrieved").eqNullSafe(F.lag("retrieved").over(by_run))
    change = (
        F.when(F.col("known") & ~F.col("was_known"), "added")
        .when(~F.col("known") & F.col("was_known"), "removed")
        .when(F.col("known") & ~same, "changed")
    )
    changed = rows.withColumn("change", change).filter(F.col("change").isNotNull() & (F.col("run") != ""))
    numbered = reserved_ids(changed.drop("old"), "url", next_id, "new_id")
    # A URL's id and time of creation are those of its last addition, or those it had before.
    added = F.when(F.col("change") == "added", F.struct(F.col("new_id").alias("url_id"), F.col("found.fetched_at").alias("created_at")))
    numbered = numbered.withColumn("identity", F.coalesce(latest(added), F.col("first")))
    kept = F.col("change") != "removed"
    return numbered.select(
        "run", "url", "change", "identity.url_id", F.when(kept, F.col("context.cat_id")).alias("cat_id"),
        F.when(kept, F.col("context.reg_id")).alias("reg_id"), F.when(kept, F.col("retrieved")).alias("retrieved"), "identity.created_at",
    ).select(*CHANGE_COLUMNS)
