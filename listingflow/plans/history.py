"""Listings and the frontier over time, rebuilt from the archived pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.functions.timeutil import utc_day, whole_days_between
from listingflow.operators import clean as C
from listingflow.operators import frontier as FR
from listingflow.operators import frontier_changes as FC
from listingflow.operators import items as I
from listingflow.operators import links as L
from listingflow.operators.keys import dense_serial, reserved_ids
from listingflow.operators.sequences import run_edges
from listingflow.plans.common import DEFAULT_AS_OF, Tables
from listingflow.plans.harvest import frontier_store, link_harvest
from listingflow.sources import SCHEMAS, fetched
from listingflow.sources.frontier_log import FrontierLog
from listingflow.sources.snapshots import SnapshotStore
from listingflow.sources.workspace import run_dir, staged, write_once


def accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the listing pages that the parser accepts, with their fetch time."""
    pages = I.with_outcome(I.parse_item_pages(Tables(spark, data_dir).item_pages), DEFAULT_AS_OF)
    return pages.filter(F.col("reason").isNull())


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version of a listing's content with the time it was valid.

    Content is price, currency, address and attributes.  Consecutive fetches
    with equal content are one version; content that returns is a new one.
    """
    pages = accepted_pages(spark, data_dir)
    content = F.struct("price", "currency", "address", F.array_sort(F.map_entries("attrs")).alias("attrs"))
    rows = pages.select("url", "fetched_at", "fetch_id", "price", "currency", "address", "attrs", content.alias("content"))
    order = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    is_new = F.row_number().over(order) == 1
    is_new = is_new | ~F.col("content").eqNullSafe(F.lag("content").over(order))
    numbered = rows.withColumn("new", is_new.cast("int")).withColumn("version", F.sum("new").over(order).cast("int"))
    versions = numbered.groupBy("url", "version").agg(
        *[F.first(c).alias(c) for c in ("price", "currency", "address", "attrs")],
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("fetches"),
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.select("url", "version", "price", "currency", "address", "attrs", "valid_from",
                           valid_to.alias("valid_to"), "fetches")


def active_listings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings online per category, region and UTC day, with those that start and end that day.

    A listing is online from its posting or first fetch to its last fetch.
    """
    seen = utc_day(F.col("fetched_at"))
    listings = accepted_pages(spark, data_dir).groupBy("url").agg(
        F.least(F.min(utc_day(F.col("date_posted"))), F.min(seen)).alias("first"), F.max(seen).alias("last"),
        F.max(F.struct("fetched_at", "fetch_id", "cat_name", "reg_id")).alias("newest"),
    ).select("newest.cat_name", "newest.reg_id", "first", "last")
    # Per pair and day only; the calendar adds the days on which nothing changes.
    changes = staged(listings.select("cat_name", "reg_id", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )).alias("c")).groupBy("cat_name", "reg_id", "c.day").agg(
        F.sum("c.started").alias("started"), F.sum("c.ended").alias("ended")
    ), "listing-days")
    calendar = changes.groupBy("cat_name", "reg_id").agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(
        "cat_name", "reg_id", F.explode("days").alias("day"), F.lit(0).alias("started"), F.lit(0).alias("ended")
    )
    days = changes.unionByName(calendar).groupBy("cat_name", "reg_id", "day").agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended")
    )
    upto = Window.partitionBy("cat_name", "reg_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    online = F.sum("started").over(upto) - F.sum("ended").over(upto) + F.col("ended")
    return days.select("cat_name", "reg_id", "day", online.alias("online"), "started", "ended")


def crawl_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how many discovered listings reach each stage from link to record with content id."""
    t = Tables(spark, data_dir)
    found = L.harvest_batch(t.index_pages).select("url", "cat_id")
    ok = F.col("reason").isNull()
    pages = staged(I.with_outcome(I.parse_item_pages(t.item_pages), DEFAULT_AS_OF).select(
        "url", ok.alias("accepted"), F.when(ok, F.col("id")).alias("id")
    ).distinct(), "page-outcomes")
    by_url = pages.groupBy("url").agg(F.max("accepted").alias("accepted"), F.max(F.col("id").isNotNull()).alias("with_id"))
    batch = staged(found, "harvest-batch")
    counts = batch.join(by_url, "url", "left").groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("found"), F.count_if(F.col("accepted").isNotNull()).alias("fetched"),
        F.count_if("accepted").alias("accepted"), F.count_if("with_id").alias("with_id"),
    )
    ids = batch.join(pages.filter(F.col("id").isNotNull()), "url").select("cat_id", "id").distinct()
    parts = [
        counts,
        ids.groupBy("cat_id").agg(F.count(F.lit(1)).alias("ids")),
        t.property_types.select(F.col("id").alias("cat_id"), F.col("name").alias("cat_name")),
    ]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    stages = ["found", "fetched", "accepted", "with_id", "ids"]
    return both.groupBy("cat_id").agg(
        F.max("cat_name").alias("cat_name"), *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in stages]
    )


def listing_relisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that went offline and came back, with the days between and the change in price.

    A listing is gone while its page answers 404.  Prices can be compared if both can
    be read and are for the same period in the same currency.
    """
    t = Tables(spark, data_dir)
    order = ["fetched_at", "source", "fetch_id"]
    visits = []
    for source, pages in enumerate((t.item_pages, t.revisit_pages)):
        online = I.parse_item_pages(pages).withColumn("page", F.struct(F.col("price_text").alias("price"), I.currency().alias("currency")))
        gone = pages.filter(F.col("status") == 404)
        for state, rows in ((True, online), (False, gone.withColumn("page", F.lit(None)))):
            visits.append(rows.select("url", "fetched_at", F.lit(source).alias("source"), "fetch_id", F.lit(state).alias("online"), "page"))
    seen = staged(reduce(DataFrame.unionByName, visits), "listing-visits")

    by_time = Window.partitionBy("url").orderBy(*order)
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    rows = run_edges(seen, "url", order, "online").withColumn("was_online", F.lag("online").over(by_time))
    back = rows.select(
        "url", "online", "was_online", F.col("fetched_at").alias("back_at"), F.col("page").alias("after"),
        F.last(F.when(F.col("was_online") & ~F.col("online"), F.col("fetched_at")), ignorenulls=True).over(before).alias("gone_at"),
        F.last(F.when(F.col("online"), F.col("page")), ignorenulls=True).over(before).alias("before"),
    ).filter(F.col("online") & ~F.col("was_online") & F.col("gone_at").isNotNull())
    (old, old_for, _), (new, new_for, _) = (C.rental_split(F.col(f"{p}.price")) for p in ("before", "after"))
    comparable = old_for.eqNullSafe(new_for) & (F.col("before.currency") == F.col("after.currency"))
    return back.select(
        "url", F.row_number().over(Window.partitionBy("url").orderBy("back_at")).alias("n"), "gone_at", "back_at",
        whole_days_between(F.col("gone_at"), F.col("back_at")).alias("days"),
        F.col("before.price").alias("price_before"), F.col("after.price").alias("price_after"), F.when(comparable, new - old).alias("change"),
    )


def frontier_merge(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """The harvested frontier with one row for all spellings of a listing's URL.

    The oldest spelling gives the row its id and context.  Under ``root`` the run
    leaves the new snapshot and, in ``merged_urls`` under its version, a table from
    every former url to the one it became.
    """
    root = root or run_dir(spark, "frontier_merge")
    store = frontier_store(spark, data_dir, f"{root}/frontier")
    rows = link_harvest(spark, data_dir, as_of, f"{root}/frontier").withColumn("canonical", FR.canonical_url(F.col("url")))
    write_once(rows.select(F.col("url").alias("former_url"), F.col("canonical").alias("url")), f"{root}/merged_urls/{store.current_version() + 1}")
    oldest = F.min_by(F.struct("url_id", "cat_id", "reg_id", "created_at"), F.struct("created_at", "url")).alias("o")
    merged = rows.groupBy("canonical").agg(oldest, F.min("retrieved").alias("retrieved"), F.count(F.lit(1)).alias("spellings"))
    merged = merged.select("o.url_id", F.col("canonical").alias("url"), "o.cat_id", "o.reg_id", "retrieved", "o.created_at", "spellings")
    store.commit(merged, note="merge spellings", counts={"rows": F.count(F.lit(1)), "max_id": F.max("url_id")})
    return spark.read.schema(merged.schema).parquet(store.last_commit().path)


def frontier_replay(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """A lost frontier rebuilt from the archived pages, as if each were processed when it was fetched.

    A link opens its URL again with the page's context; a fetched listing page
    closes it until the next link.  Both are the latest of their kind, so two
    aggregates replace the replay.  The result is committed as a new snapshot.
    """
    t = Tables(spark, data_dir)
    opened = L.page_links(t.index_pages).groupBy("url").agg(
        F.min("fetched_at").alias("created_at"),
        F.max(F.struct("fetched_at", "fetch_id", "cat_id", "reg_id")).alias("last"),
    )
    closed = fetched(t.item_pages).groupBy("url").agg(F.max("fetched_at").alias("closed_at"))
    done = F.coalesce(F.col("closed_at") >= F.col("last.fetched_at"), F.lit(False))
    rows = opened.join(closed, "url", "left").select("url", "last.cat_id", "last.reg_id", done.cast("int").alias("retrieved"), "created_at")
    numbered = dense_serial(rows, ["url"], 1, "url_id").select(*FR.FRONTIER_COLUMNS)
    store = SnapshotStore(spark, root or run_dir(spark, "frontier_replay"), SCHEMAS["frontier"], key="url_id")
    version, _ = store.commit(numbered, note="replay", counts={"rows": F.count(F.lit(1)), "max_id": F.max("url_id")})
    return store.read(version)


def frontier_import(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The frontier under its table rules, with the listings known only from archived pages taken in.

    Every url occurs once and has a valid category and region.  Rows that break a rule
    are set aside in ``violations`` under ``root``, with the rule; the others are
    committed as a new snapshot.
    """
    t = Tables(spark, data_dir)
    root = root or run_dir(spark, "frontier_import")
    store = frontier_store(spark, data_dir, f"{root}/frontier")
    frontier = store.read()
    old = staged(FR.with_broken_rule(frontier, t.property_types, t.geo_regions), "frontier-rules")
    kept = staged(FR.one_row_per_url(old.filter(F.col("rule").isNull())), "frontier-kept")
    repeated = old.filter(F.col("rule").isNull()).join(kept.select("url_id"), "url_id", "left_anti").withColumn("rule", F.lit("url repeated"))

    pages = [fetched(p).select("url", F.struct("fetched_at", F.lit(k).alias("source"), "fetch_id", "cat_id", "reg_id").alias("page"))
             for k, p in enumerate((t.item_pages, t.revisit_pages))]
    first = pages[0].unionByName(pages[1]).groupBy("url").agg(F.min("page").alias("page")).join(kept.select("url"), "url", "left_anti")
    highest = frontier.agg(F.max("url_id")).first()[0] or 0
    new = reserved_ids(first, "url", highest + 1, "url_id").select(
        "url_id", "url", "page.cat_id", "page.reg_id", F.lit(1).alias("retrieved"), F.col("page.fetched_at").alias("created_at")
    )
    new = staged(FR.with_broken_rule(new, t.property_types, t.geo_regions), "frontier-new")
    broken = old.unionByName(new).filter(F.col("rule").isNotNull()).unionByName(repeated)
    broken.write.mode("append").parquet(f"{root}/violations")
    rows = kept.unionByName(new.filter(F.col("rule").isNull()).drop("rule"))
    version, _ = store.commit(rows, note="import", counts={"rows": F.count(F.lit(1)), "max_id": F.max("url_id")})
    return store.read(version)


def run_crawl_days(log: FrontierLog, index_pages: DataFrame, listing_pages: DataFrame, upto: str | None = None) -> None:
    """Bring the frontier up to date with all days (UTC) of fetched pages after its last run, to ``upto``.

    Each day is a run.  Days that are due together are appended together; days that
    have run are not looked at again.
    """
    done = (log.runs() or [""])[-1]
    day = utc_day(F.col("fetched_at")).cast("string")
    due = (day > done) if upto is None else (day > done) & (day <= upto)
    seen = staged(FC.events(index_pages.filter(due), listing_pages.filter(due), day), "crawl-events")
    last = seen.agg(F.max("run")).first()[0]
    if last is not None:
        log.append(last, FC.changes(log.read(), seen, log.next_id()))


def frontier_change_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What the crawl changed in the frontier, day by day; the frontier as of any day can be read from it.

    A URL found on a day's index pages is added or opened again, one whose page was
    fetched is marked retrieved, and one whose page answered 404 is removed.
    """
    t = Tables(spark, data_dir)
    log = FrontierLog(t.frontier, root or run_dir(spark, "frontier_change_log"))
    run_crawl_days(log, t.index_pages, t.item_pages.unionByName(t.revisit_pages))
    return log.changes().select(F.to_date("run").alias("day"), "url", "change", "cat_id", "reg_id", "retrieved")
