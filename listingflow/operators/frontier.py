"""The URL frontier: upsert of a harvest batch, marking, deletion and checks.

Every operator here maps a frontier DataFrame to a new one; writing it as a new
snapshot is the caller's business (``sources.snapshots``).  Joins are on the
``url`` key, which is unique on both sides, so they shuffle evenly; Spark
broadcasts the dimension tables while they are small.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions.timeutil import ts_literal, whole_days_between
from listingflow.operators.keys import dense_serial
from listingflow.sources import fetched

# Longest url that the frontier takes, in characters.
MAX_URL = 255
FRONTIER_COLUMNS = ["url_id", "url", "cat_id", "reg_id", "retrieved", "created_at"]


def upsert(frontier: DataFrame, batch: DataFrame, as_of: str | _dt.datetime, max_id: int | None = None) -> DataFrame:
    """Frontier after taking in a deduplicated batch (url, cat_id, reg_id).

    Known URL: keeps url_id and created_at, takes the batch cat_id/reg_id,
    retrieved = 0 (re-opened).  New URL: fresh url_id after the current maximum,
    created_at = ``as_of``, retrieved = 0.  Other rows unchanged.  The result
    carries ``action`` in ('inserted', 'updated', 'unchanged').  ``max_id`` is
    the largest id in use when known (e.g. from the snapshot's commit row);
    otherwise it is read from the frontier.
    """
    f = frontier.select(*FRONTIER_COLUMNS)
    b = batch.select(
        "url", F.col("cat_id").alias("__b_cat"), F.col("reg_id").alias("__b_reg")
    ).withColumn("__in_b", F.lit(True))
    in_b = F.coalesce(F.col("__in_b"), F.lit(False))
    kept = f.join(b, "url", "left").select(
        "url_id",
        "url",
        F.when(in_b, F.col("__b_cat")).otherwise(F.col("cat_id")).alias("cat_id"),
        F.when(in_b, F.col("__b_reg")).otherwise(F.col("reg_id")).alias("reg_id"),
        F.when(in_b, F.lit(0)).otherwise(F.col("retrieved")).cast("int").alias("retrieved"),
        "created_at",
        F.when(in_b, F.lit("updated")).otherwise(F.lit("unchanged")).alias("action"),
    )
    # New URLs need only the frontier's url column to be found.
    fresh = b.join(frontier.select("url"), "url", "left_anti").select(
        "url",
        F.col("__b_cat").alias("cat_id"),
        F.col("__b_reg").alias("reg_id"),
        F.lit(0).alias("retrieved"),
        ts_literal(as_of).alias("created_at"),
        F.lit("inserted").alias("action"),
    )
    if max_id is None:
        max_id = frontier.agg(F.max("url_id")).first()[0]
    start = 1 if max_id is None else int(max_id) + 1
    new = dense_serial(fresh, ["url"], start, "url_id")
    return kept.unionByName(new.select(*FRONTIER_COLUMNS, "action"))


def upsert_counts() -> dict[str, Column]:
    """Aggregates observed while an upserted frontier is written."""
    return {
        "rows": F.count(F.lit(1)),
        "inserted": F.count_if(F.col("action") == "inserted"),
        "updated": F.count_if(F.col("action") == "updated"),
        "max_id": F.max("url_id"),
    }


def loaded_urls(item_pages: DataFrame) -> DataFrame:
    """Distinct URLs of fetched listing pages."""
    return fetched(item_pages).select("url").distinct()


def mark_retrieved(frontier: DataFrame, loaded: DataFrame) -> DataFrame:
    """retrieved = 1 where url equals a loaded URL; other rows and columns unchanged."""
    hits = loaded.select("url").distinct().withColumn("__hit", F.lit(True))
    return frontier.join(hits, "url", "left").select(
        "url_id", "url", "cat_id", "reg_id",
        F.when(F.col("__hit"), F.lit(1)).otherwise(F.col("retrieved")).cast("int").alias("retrieved"),
        "created_at",
    )


def mark_retrieved_since(frontier: DataFrame, as_of_date: str | _dt.date) -> DataFrame:
    """retrieved = 1 on rows created on or after ``as_of_date`` 00:00 UTC, whatever was loaded."""
    if isinstance(as_of_date, str):
        as_of_date = _dt.date.fromisoformat(as_of_date)
    cut = ts_literal(as_of_date)
    return frontier.select(
        "url_id", "url", "cat_id", "reg_id",
        F.when(F.col("created_at") >= cut, F.lit(1)).otherwise(F.col("retrieved")).cast("int").alias("retrieved"),
        "created_at",
    )


def drop_urls(frontier: DataFrame, urls: DataFrame) -> DataFrame:
    """Frontier rows whose url is not in ``urls`` (exact match)."""
    return frontier.join(urls.select("url").distinct(), "url", "left_anti").select(*FRONTIER_COLUMNS)


def gone_urls(item_pages: DataFrame) -> DataFrame:
    """URLs whose listing page answered 404 at least once."""
    return item_pages.filter(F.col("status") == 404).select("url").distinct()


def fk_violations(frontier: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows whose cat_id or reg_id is null or missing from its dimension."""
    cats = categories.select(F.col("id").alias("__cid")).distinct()
    regs = regions.select(F.col("id").alias("__rid")).distinct()
    j = (
        frontier.select("url_id", "cat_id", "reg_id")
        .join(cats, F.col("cat_id") == F.col("__cid"), "left")
        .join(regs, F.col("reg_id") == F.col("__rid"), "left")
    )
    return j.select(
        "url_id", "cat_id", "reg_id",
        F.col("__cid").isNull().alias("bad_cat"),
        F.col("__rid").isNull().alias("bad_reg"),
    ).filter(F.col("bad_cat") | F.col("bad_reg"))


def with_broken_rule(rows: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """Frontier rows with the ``rule`` of the table that each breaks by itself, null if none.

    A url has at most 255 characters; cat_id and reg_id are null or in their dimension.
    """
    cats = categories.select(F.col("id").alias("__cid")).distinct()
    regs = regions.select(F.col("id").alias("__rid")).distinct()
    j = rows.join(cats, F.col("cat_id") == F.col("__cid"), "left").join(regs, F.col("reg_id") == F.col("__rid"), "left")
    rule = (
        F.when(F.length("url") > MAX_URL, "url too long")
        .when(F.col("cat_id").isNotNull() & F.col("__cid").isNull(), "unknown category")
        .when(F.col("reg_id").isNotNull() & F.col("__rid").isNull(), "unknown region")
    )
    return j.select(*FRONTIER_COLUMNS, rule.alias("rule"))


def one_row_per_url(rows: DataFrame) -> DataFrame:
    """The oldest row of each url, by created_at, then url_id."""
    oldest = rows.groupBy("url").agg(F.min(F.struct("created_at", "url_id", "cat_id", "reg_id", "retrieved")).alias("r"))
    return oldest.select("url", "r.*").select(*FRONTIER_COLUMNS)


def pending_worklist(frontier: DataFrame, categories: DataFrame, regions: DataFrame,
                     cat_id: int | None = None, reg_id: int | None = None) -> DataFrame:
    """Not yet retrieved URLs grouped per (cat_id, reg_id) with both dimension names.

    The URL array of a group is the work list's defined shape; the
    long form for large runs is ``pending_urls``.
    """
    pending = pending_urls(frontier, categories, regions, cat_id, reg_id)
    return pending.groupBy("cat_id", "reg_id").agg(
        F.max("cat_name").alias("cat_name"),
        F.array_join(F.array_sort(F.collect_set("reg_name")), ",").alias("reg_name"),
        F.array_sort(F.collect_list("url")).alias("urls"),
    ).withColumn("n_urls", F.size("urls").cast("long"))


def pending_urls(frontier: DataFrame, categories: DataFrame, regions: DataFrame,
                 cat_id: int | None = None, reg_id: int | None = None) -> DataFrame:
    """One row per pending URL with cat_id, reg_id, cat_name, reg_name, url."""
    f = frontier.filter(F.col("retrieved") == 0)
    if cat_id is not None:
        f = f.filter(F.col("cat_id") == cat_id)
    if reg_id is not None:
        f = f.filter(F.col("reg_id") == reg_id)
    cats = categories.select(F.col("id").alias("__cid"), F.col("name").alias("cat_name"))
    regs = regions.select(F.col("id").alias("__rid"), F.col("name").alias("reg_name"))
    return (
        f.join(cats, F.col("cat_id") == F.col("__cid"))
        .join(regs, F.col("reg_id") == F.col("__rid"))
        .select("cat_id", "reg_id", "cat_name", "reg_name", "url")
    )


def worklist_by_category(worklist: DataFrame) -> DataFrame:
    """Nest a work list per category name; groups sorted by cat_id then reg_id."""
    return worklist.groupBy("cat_name").agg(
        F.array_sort(
            F.collect_list(F.struct("cat_id", "reg_id", "cat_name", "urls", "reg_name"))
        ).alias("groups"),
        F.sum("n_urls").cast("long").alias("n_urls"),
    )


def age_band(days: Column) -> Column:
    """Age band of a whole number of days."""
    return (
        F.when(days < 0, "future")
        .when(days <= 6, "0-6")
        .when(days <= 29, "7-29")
        .when(days <= 89, "30-89")
        .otherwise("90+")
    )


def backlog_age(frontier: DataFrame, categories: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Pending URLs per category name and creation age band as of ``as_of``."""
    cats = categories.select(F.col("id").alias("__cid"), F.col("name").alias("cat_name"))
    pend = frontier.filter(F.col("retrieved") == 0).join(cats, F.col("cat_id") == F.col("__cid"), "left")
    band = age_band(whole_days_between(F.col("created_at"), ts_literal(as_of)))
    return pend.groupBy("cat_name", band.alias("band")).agg(F.count(F.lit(1)).alias("urls"))


def canonical_url(url: Column) -> Column:
    """URL without query/fragment and trailing slashes, ASCII letters lower-cased."""
    base = F.regexp_replace(F.regexp_replace(url, r"[?#].*$", ""), r"/+$", "")
    return F.translate(base, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_variant_duplicates(frontier: DataFrame) -> DataFrame:
    """Canonical URLs shared by at least two frontier URLs, with the sorted spellings."""
    return (
        frontier.select(canonical_url(F.col("url")).alias("canonical"), "url")
        .groupBy("canonical")
        .agg(F.array_sort(F.collect_list("url")).alias("urls"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """URLs that differ between two frontier versions, one row each.

    ``change`` is 'added' (only in ``new``), 'retired' (only in ``old``),
    'reopened' (retrieved 1 -> 0), 'marked' (0 -> 1), 'moved' (same retrieved,
    other cat_id or reg_id) or 'rekeyed' (other url_id or created_at only).
    Unchanged URLs are left out.  Both sides are keyed by the unique url, so the
    full outer join shuffles evenly.
    Columns: url, change, url_id, old_cat_id, new_cat_id, old_reg_id, new_reg_id,
    old_retrieved, new_retrieved.
    """
    cols = ["url_id", "cat_id", "reg_id", "retrieved", "created_at"]
    o = old.select("url", *[F.col(c).alias("old_" + c) for c in cols], F.lit(True).alias("__o"))
    n = new.select("url", *[F.col(c).alias("new_" + c) for c in cols], F.lit(True).alias("__n"))
    j = o.join(n, "url", "full_outer")
    same = {c: F.col("old_" + c).eqNullSafe(F.col("new_" + c)) for c in cols}
    change = (
        F.when(F.col("__o").isNull(), "added")
        .when(F.col("__n").isNull(), "retired")
        .when((F.col("old_retrieved") == 1) & (F.col("new_retrieved") == 0), "reopened")
        .when((F.col("old_retrieved") == 0) & (F.col("new_retrieved") == 1), "marked")
        .when(~(same["cat_id"] & same["reg_id"] & same["retrieved"]), "moved")
        .when(~(same["url_id"] & same["created_at"]), "rekeyed")
    )
    return j.select(
        "url", change.alias("change"), F.coalesce("new_url_id", "old_url_id").alias("url_id"),
        "old_cat_id", "new_cat_id", "old_reg_id", "new_reg_id", "old_retrieved", "new_retrieved",
    ).filter(F.col("change").isNotNull())
