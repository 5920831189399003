"""Listing-page jobs: parse fetched pages into raw records, and page-level reports."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.functions.timeutil import hours_between, ts_literal, utc_day
from listingflow.operators import frontier as FR
from listingflow.operators import items as I
from listingflow.operators.sequences import consecutive_changes
from listingflow.operators.stats import exact_lower_median
from listingflow.plans.common import DEFAULT_AS_OF, Tables
from listingflow.plans.harvest import frontier_store
from listingflow.sources import fetched
from listingflow.sources.workspace import run_dir, staged, write_once


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_item_pages(Tables(spark, data_dir).item_pages)


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency, address and raw price text of each fetched listing page."""
    return I.page_fields(_parsed(spark, data_dir))


def breadcrumb_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category stated by the breadcrumb, and whether it differs from the requested one."""
    return I.breadcrumb_category(_parsed(spark, data_dir))


def attribute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised attribute name/value pairs of each fetched listing page."""
    return I.attribute_pairs(_parsed(spark, data_dir))


def posting_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting date of each fetched listing page, with an ok flag."""
    return I.posting_dates(_parsed(spark, data_dir))


def content_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content id (SHA-256 of price tag, seller link, address) of each fetched listing page."""
    return I.content_ids(_parsed(spark, data_dir))


def reject_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject reason of each fetched listing page (null = accepted); the rejected ones also go to a table."""
    split = staged(I.with_outcome(_parsed(spark, data_dir), DEFAULT_AS_OF).select("fetch_id", "url", "reason"), "reject_split")
    write_once(split.filter(F.col("reason").isNotNull()), f"{run_dir(spark, 'reject_split')}/rejected")
    return split.select("fetch_id", "reason")


@dataclass
class Extraction:
    records: DataFrame
    rejected: DataFrame
    counts: dict


def run_extract(item_pages: DataFrame, out_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> Extraction:
    """Parse fetched pages once into the tables ``records`` and ``rejected`` under ``out_dir``.

    Each fetched page lands in exactly one of them; ``counts`` has their sizes
    and is kept beside them.  Run again after a stop, finished tables stay.
    """
    pages = write_once(I.with_outcome(I.parse_item_pages(item_pages), as_of), f"{out_dir}/pages")
    reason = F.col("reason")
    records = write_once(pages.filter(reason.isNull()).select(*I.RECORD_COLUMNS, "fetched_at"), f"{out_dir}/records")
    rejected = write_once(pages.filter(reason.isNotNull()).select("fetch_id", "url", "reason"), f"{out_dir}/rejected")
    counts = write_once(pages.agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(reason.isNull()).alias("records"),
        F.count_if(reason.isNotNull()).alias("rejected"),
    ), f"{out_dir}/counts")
    return Extraction(records, rejected, counts.first().asDict())


def item_extract(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whole parse job: fetched listing pages to raw records (rejected pages kept apart)."""
    ex = run_extract(Tables(spark, data_dir).item_pages, run_dir(spark, "item_extract"), as_of)
    return ex.records.select(*I.RECORD_COLUMNS)


def category_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested category: pages, pages without breadcrumb, pages stating another category."""
    p = _parsed(spark, data_dir).select("cat_name", I.actual_category().alias("actual"),
                                         I.category_differs().alias("differs"))
    return p.groupBy("cat_name").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("actual").isNull()).alias("no_crumb"),
        F.count_if(F.col("differs")).alias("differs"),
    ).withColumn("rate", F.col("differs") / F.col("pages"))


def item_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested category and UTC day of fetch: fetched pages and rejected pages by reason.

    A rising count for one reason on one day shows the listing pages changed
    under the parser.  One aggregate with a column per reason, combined map-side.
    Columns: cat_name, day, pages, no_breadcrumb, bad_date, uneven_pairs, rejected, reject_rate.
    """
    p = _parsed(spark, data_dir).select(
        "cat_name", utc_day(F.col("fetched_at")).alias("day"), I.reject_reason().alias("reason")
    )
    per = p.groupBy("cat_name", "day").agg(
        F.count(F.lit(1)).alias("pages"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in I.REJECT_REASONS],
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    return per.withColumn("reject_rate", F.col("rejected") / F.col("pages"))


def renewal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: fetched listing pages and the share showing a renewed date."""
    p = _parsed(spark, data_dir)
    return p.groupBy("cat_name").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("renewed").isNotNull()).alias("renewed"),
    ).withColumn("share", F.col("renewed") / F.col("pages"))


def top_sellers(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` sellers by distinct listing URLs among fetched listing pages."""
    p = _parsed(spark, data_dir).filter(F.col("seller").isNotNull())
    per = p.groupBy("seller").agg(
        F.countDistinct("url").alias("urls"), F.count(F.lit(1)).alias("pages")
    )
    best = per.orderBy(F.col("urls").desc(), F.col("seller").asc()).limit(top)
    # The window sees only the ``top`` rows left by the limit.
    return best.select(
        F.row_number().over(Window.orderBy(F.col("urls").desc(), F.col("seller").asc())).cast("int").alias("rank"),
        "seller", "urls", "pages",
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings fetched more than once whose price text changed between consecutive fetches.

    Fetches of one URL are ordered by (fetched_at, fetch_id); a URL fetched
    very often is split over several tasks (``consecutive_changes``).
    """
    p = _parsed(spark, data_dir).select("url", "fetched_at", "fetch_id", F.col("price_text").alias("price"))
    # Range partitioning reads its input twice; written first, the pages are parsed once.
    per = consecutive_changes(staged(p, "prices"), "url", ["fetched_at", "fetch_id"], "price")
    return per.filter(F.col("changes") >= 1).select(
        "url", F.col("rows").alias("fetches"), "changes",
        F.col("first").alias("first_price"), F.col("last").alias("last_price"),
    )


def listing_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: how long listings stay online, and how many answered 404 afterwards.

    Per URL: first and last successful fetch, the category of the first one,
    and whether a 404 came after the last successful fetch.  Both steps are
    mergeable aggregates, so a URL fetched very often is combined map-side.
    Columns: cat_name, listings, avg_days, max_days, gone_after.
    """
    return I.listing_lifetimes(Tables(spark, data_dir).item_pages)


def seller_category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers whose fetched listing pages span several requested categories or regions.

    Agencies and cross-posters show up here.  ``cats`` is bounded by the
    number of categories, whatever the seller's volume.
    Columns: seller, urls, categories, regions, cats.
    """
    p = _parsed(spark, data_dir).filter(F.col("seller").isNotNull()).select("seller", "url", "cat_name", "reg_id")
    per = p.groupBy("seller").agg(
        F.countDistinct("url").alias("urls"),
        F.countDistinct("cat_name").alias("categories"),
        F.countDistinct("reg_id").alias("regions"),
        F.array_sort(F.collect_set("cat_name")).alias("cats"),
    )
    return per.filter((F.col("categories") >= 2) | (F.col("regions") >= 2))


def frontier_revisit_due(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         days: int = 30) -> DataFrame:
    """The next recrawl list: frontier URLs never fetched successfully, or last
    fetched successfully more than ``days`` days before ``as_of``.

    The last fetch per URL is a mergeable ``max``, joined to the frontier on
    its unique url.
    Columns: url_id, url, cat_id, reg_id, retrieved, last_fetch, days_since.
    """
    t = Tables(spark, data_dir)
    last = fetched(t.item_pages).groupBy("url").agg(F.max("fetched_at").alias("last_fetch"))
    since = (F.unix_micros(ts_literal(as_of)) - F.unix_micros(F.col("last_fetch"))) / 86_400_000_000.0
    out = t.frontier.join(last, "url", "left").select(
        "url_id", "url", "cat_id", "reg_id", "retrieved", "last_fetch", since.alias("days_since")
    )
    return out.filter(F.col("last_fetch").isNull() | (F.col("days_since") > days))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing URL, each price text it showed, with its first and last fetch and fetch count.

    Pages without a price tag count under a null price.  The grouping is by
    (url, price), combined map-side, so a URL fetched very often with one
    price collapses before the shuffle.
    Columns: url, price, first_seen, last_seen, fetches.
    """
    p = _parsed(spark, data_dir).select("url", F.col("price_text").alias("price"), "fetched_at")
    return p.groupBy("url", "price").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("fetches"),
    )


def fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frontier cat_id: URLs fetched, median wait in hours (lower middle), negative waits."""
    t = Tables(spark, data_dir)
    first = fetched(t.item_pages).groupBy("url").agg(F.min("fetched_at").alias("first_fetch"))
    lags = staged(t.frontier.join(first, "url").select(
        "cat_id", hours_between(F.col("created_at"), F.col("first_fetch")).alias("lag")
    ), "fetch-lags")
    med = exact_lower_median(lags, ["cat_id"], "lag", "median_h")
    neg = lags.groupBy(F.col("cat_id").alias("__cat")).agg(F.count_if(F.col("lag") < 0).alias("negative"))
    return med.join(neg, F.col("cat_id").eqNullSafe(F.col("__cat"))).select(
        "cat_id", F.col("n").alias("urls"), "median_h", "negative"
    )


def mark_retrieved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frontier with retrieved = 1 on URLs whose listing page was fetched; new snapshot."""
    t = Tables(spark, data_dir)
    store = frontier_store(spark, data_dir)
    marked = FR.mark_retrieved(store.read(), FR.loaded_urls(t.item_pages))
    version, _ = store.commit(marked, note="mark_retrieved", counts={"rows": F.count(F.lit(1))})
    return store.read(version)


def mark_retrieved_since(spark: SparkSession, data_dir: str, as_of_date: str = "2024-06-01") -> DataFrame:
    """The date rule: retrieved = 1 on frontier URLs created on or after ``as_of_date``."""
    return FR.mark_retrieved_since(Tables(spark, data_dir).frontier, as_of_date)


def frontier_drop_gone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frontier without URLs whose listing page answered 404; new snapshot."""
    t = Tables(spark, data_dir)
    store = frontier_store(spark, data_dir)
    kept = FR.drop_urls(store.read(), FR.gone_urls(t.item_pages))
    version, _ = store.commit(kept, note="drop_gone", counts={"rows": F.count(F.lit(1))})
    return store.read(version)
