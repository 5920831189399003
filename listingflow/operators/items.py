"""Listing pages to raw records: breadcrumb, fixed fields, date, content id, attributes.

``parse_item_pages`` is the only Python step: one ``mapInArrow`` pass over
fetched pages reads the raw element texts (``functions.html``).  The page body
goes into that pass and nowhere else; its output is a narrow row of short
texts.  All rules after it are built-in expressions evaluated by Spark.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from listingflow import constants as K
from listingflow.functions import html as _html
from listingflow.functions.html import item_page_fields
from listingflow.functions.text import attribute_name, usplit, ustrip
from listingflow.functions.timeutil import ts_literal, utc_midnight
from listingflow.operators.sizing import spread
from listingflow.sources import fetched, is_fetched

# Ship the page reader to the Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(_html)

_PASSTHROUGH = ["fetch_id", "url", "cat_id", "reg_id", "cat_name", "status", "fetched_us"]

PARSED_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("cat_id", T.IntegerType()),
    T.StructField("reg_id", T.IntegerType()),
    T.StructField("cat_name", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_us", T.LongType()),
    T.StructField("crumb_type", T.StringType()),
    T.StructField("crumb_deal", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("loc_text", T.StringType()),
    T.StructField("seller", T.StringType()),
    T.StructField("titles", T.ArrayType(T.StringType())),
    T.StructField("values", T.ArrayType(T.StringType())),
    T.StructField("renewed", T.StringType()),
    T.StructField("posted", T.StringType()),
])


def parse_item_pages(item_pages: DataFrame) -> DataFrame:
    """Fetched listing pages with the raw texts of their fixed elements (no html)."""
    pages = spread(fetched(item_pages).select(
        "fetch_id", "url", "cat_id", "reg_id", "cat_name", "status",
        F.unix_micros("fetched_at").alias("fetched_us"), "html",
    ))
    body = functools.partial(item_page_fields, passthrough=_PASSTHROUGH)
    parsed = pages.mapInArrow(body, PARSED_SCHEMA)
    return parsed.withColumn("fetched_at", F.timestamp_micros("fetched_us")).drop("fetched_us")


# --- rules over parsed pages (Column expressions) ---------------------------


def actual_category() -> Column:
    """Breadcrumb category: lower(type + '_' + deal), ASCII spaces to '_'; null if a part is missing."""
    both = F.col("crumb_type").isNotNull() & F.col("crumb_deal").isNotNull()
    joined = F.lower(F.concat(F.col("crumb_type"), F.lit("_"), F.col("crumb_deal")))
    return F.when(both, F.replace(joined, F.lit(" "), F.lit("_")))


def category_differs() -> Column:
    a = actual_category()
    return a.isNotNull() & (a != F.col("cat_name"))


def date_text() -> Column:
    """Renewed text when shown, else posted text."""
    return F.coalesce(F.col("renewed"), F.col("posted"))


def posting_date() -> Column:
    """Second whitespace token of the date text read as d.M.yyyy, at 00:00 UTC; null if invalid."""
    token = F.try_element_at(usplit(date_text()), F.lit(2))
    day = F.when(
        token.rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"), F.try_to_date(token, "d.M.yyyy")
    )
    return utc_midnight(day)


def currency() -> Column:
    return F.coalesce(F.col("currency"), F.lit("unknown"))


def address() -> Column:
    return F.coalesce(F.col("loc_text"), F.lit(""))


def content_id() -> Column:
    """SHA-256 hex of price tag markup + seller link + address; null without a seller link."""
    tag = F.coalesce(
        F.concat(F.lit('<span class="price">'), F.col("price_text"), F.lit("</span>")), F.lit("0")
    )
    return F.sha2(F.concat(tag, F.col("seller"), address()), 256)


def uneven_pairs() -> Column:
    return F.size("values") < F.size("titles")


def attribute_entries() -> Column:
    """(name, value) structs: i-th title with i-th value, denied names removed, last repeat kept.

    Null when the page has fewer values than titles.
    """
    names = F.transform("titles", attribute_name)
    pairs = F.arrays_zip(names.alias("name"), F.slice("values", 1, F.size("titles")).alias("value"))
    denied = F.array(*[F.lit(n) for n in K.DENIED_ATTRIBUTES])
    allowed = F.filter(pairs, lambda p: ~F.array_contains(denied, p["name"]))
    typed = last_per_name(allowed).cast("array<struct<name:string,value:string>>")
    return F.when(~uneven_pairs(), typed)


def last_per_name(entries: Column) -> Column:
    """Keep, for each name, only its last (name, value) entry of the array."""
    return F.filter(
        entries,
        lambda p, i: ~F.exists(
            F.slice(F.transform(entries, lambda q: q["name"]), i + 2, F.size(entries) + 1),
            lambda n: n == p["name"],
        ),
    )


# Reasons a listing page is rejected, in the order they are tested.
REJECT_REASONS = ["no_breadcrumb", "bad_date", "uneven_pairs"]


def reject_reason() -> Column:
    """First failed check of a parsed page (one of ``REJECT_REASONS``), null when the page is accepted."""
    return (
        F.when(actual_category().isNull(), "no_breadcrumb")
        .when(posting_date().isNull(), "bad_date")
        .when(uneven_pairs(), "uneven_pairs")
    )


def page_fields(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "fetch_id", currency().alias("currency"), address().alias("address"),
        F.col("price_text").alias("price"), "reg_id", "cat_name",
    )


def breadcrumb_category(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "fetch_id", actual_category().alias("actual"), category_differs().alias("differs"),
        F.when(category_differs(), F.col("cat_id")).alias("cat_id_out"),
    )


def posting_dates(parsed: DataFrame) -> DataFrame:
    d = posting_date()
    return parsed.select("fetch_id", d.alias("date_posted"), d.isNotNull().alias("ok"))


def attribute_pairs(parsed: DataFrame) -> DataFrame:
    return parsed.select("fetch_id", F.explode(attribute_entries()).alias("p")).select(
        "fetch_id", F.col("p.name").alias("name"), F.col("p.value").alias("value")
    )


def content_ids(parsed: DataFrame) -> DataFrame:
    return parsed.select("fetch_id", content_id().alias("id"))


def reject_split(parsed: DataFrame) -> DataFrame:
    return parsed.select("fetch_id", reject_reason().alias("reason"))


RECORD_COLUMNS = ["fetch_id", "url", "cat_id", "currency", "address", "price", "date_posted",
                  "datetime", "reg_id", "cat_name", "id", "attrs"]


def with_outcome(parsed: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Every parsed page with its record columns and its reject ``reason`` (null = accepted)."""
    entries = attribute_entries()
    return parsed.select(
        "fetch_id", "url",
        F.when(category_differs(), F.col("cat_id")).alias("cat_id"),
        currency().alias("currency"),
        address().alias("address"),
        F.col("price_text").alias("price"),
        posting_date().alias("date_posted"),
        ts_literal(as_of).alias("datetime"),
        "reg_id", "cat_name",
        content_id().alias("id"),
        F.map_from_entries(F.coalesce(entries, F.array().cast(entries_type()))).alias("attrs"),
        "fetched_at",
        reject_reason().alias("reason"),
    )


def entries_type() -> str:
    return "array<struct<name:string,value:string>>"


def listing_lifetimes(item_pages: DataFrame) -> DataFrame:
    """Per category of first successful fetch: listings, mean and longest days online, gone later.

    A listing's days online run from its first to its last successful fetch;
    it is gone after when a 404 came later than its last successful fetch.
    Columns: cat_name, listings, avg_days, max_days, gone_after.
    """
    pages = item_pages.select("url", "cat_name", "fetch_id", "fetched_at", "status", is_fetched().alias("ok"))
    per_url = pages.groupBy("url").agg(
        F.min(F.when(F.col("ok"), F.struct("fetched_at", "fetch_id", "cat_name"))).alias("first"),
        F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("last_ok"),
        F.max(F.when(F.col("status") == 404, F.col("fetched_at"))).alias("last_404"),
    ).filter(F.col("first").isNotNull())
    days = (F.unix_micros("last_ok") - F.unix_micros(F.col("first.fetched_at"))) / 86_400_000_000.0
    return per_url.select(
        F.col("first.cat_name").alias("cat_name"), days.alias("days"),
        F.coalesce(F.col("last_404") > F.col("last_ok"), F.lit(False)).alias("gone"),
    ).groupBy("cat_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
        F.count_if(F.col("gone")).alias("gone_after"),
    )
