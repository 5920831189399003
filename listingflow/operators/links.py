"""Index pages to listing URLs: capture, resolve, keep first discovery.

Page HTML is read once, turned into arrays of links by built-in regex
functions and exploded right after the scan, so the large ``html`` column never
reaches a shuffle.  First discovery per URL is a ``min`` over a struct ordered
(fetched_at, fetch_id, position): a mergeable aggregate, so hot URLs that sit on
nearly every page (promoted listings) are reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions import urls as U
from listingflow.operators.sizing import spread
from listingflow.sources import fetched


def page_links(index_pages: DataFrame) -> DataFrame:
    """One row per fetched page and distinct URL: fetch_id, cat_id, reg_id, fetched_at, pos, url.

    ``pos`` is the 1-based rank of the URL's first occurrence among the page's
    distinct URLs.
    """
    pages = spread(fetched(index_pages).select("fetch_id", "cat_id", "reg_id", "fetched_at", "html")).select(
        "fetch_id", "cat_id", "reg_id", "fetched_at", U.resolved_item_links(F.col("html")).alias("links")
    )
    return pages.select(
        "fetch_id", "cat_id", "reg_id", "fetched_at", F.posexplode("links").alias("pos", "url")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def first_discovery(links: DataFrame) -> DataFrame:
    """Each distinct URL once with the context of its first discovery.

    Order of discovery: fetched_at, then fetch_id, then position on the page.
    Output: url, cat_id, reg_id, fetch_id, fetched_at, pos.
    """
    first = links.groupBy("url").agg(
        F.min(F.struct("fetched_at", "fetch_id", "pos", "cat_id", "reg_id")).alias("d")
    )
    return first.select(
        "url",
        F.col("d.cat_id").alias("cat_id"),
        F.col("d.reg_id").alias("reg_id"),
        F.col("d.fetch_id").alias("fetch_id"),
        F.col("d.fetched_at").alias("fetched_at"),
        F.col("d.pos").alias("pos"),
    )


def harvest_batch(index_pages: DataFrame) -> DataFrame:
    """The deduplicated URL batch of one harvest: url, cat_id, reg_id (+ discovery key)."""
    return first_discovery(page_links(index_pages))


def captured_links(index_pages: DataFrame) -> DataFrame:
    """Distinct raw captured link texts with their resolved URL (null when invalid)."""
    texts = spread(fetched(index_pages).select("html")).select(
        F.explode(U.item_links(F.col("html"))).alias("link")
    ).distinct()
    return texts.select("link", U.resolve_item_link(F.col("link")).alias("url"))


def next_page_links(index_pages: DataFrame) -> DataFrame:
    """fetch_id and absolute next-page URL of every fetched page that has one."""
    return (
        fetched(index_pages)
        .filter(U.has_next_link(F.col("html")))
        .select("fetch_id", U.next_link(F.col("html")).alias("next_url"))
    )


def link_totals(index_pages: DataFrame) -> DataFrame:
    """One row: fetched pages and all link matches on them, repeats included."""
    return spread(fetched(index_pages).select("html")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum(F.size(U.item_links(F.col("html")))), F.lit(0)).cast("long").alias("links"),
    )
