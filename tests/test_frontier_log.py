"""The frontier as changes over a base: day by day in plain Python, any grouping of days, stops, and old states."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from listingflow.operators import links as L
from listingflow.operators.keys import reserved_ids
from listingflow.plans import history
from listingflow.sources import read_table
from listingflow.sources.frontier_log import FrontierLog
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def visits(spark, data: str):
    return read_table(spark, data, "item_pages").unionByName(read_table(spark, data, "revisit_pages"))


def state(df) -> dict:
    return {r.url: (r.cat_id, r.reg_id, r.retrieved) for r in df.collect()}


@pytest.fixture(scope="module", params=FOLDERS)
def crawl(request, spark):
    """A folder, the changes of each day worked out one page at a time, and the frontier after each day."""
    data = folder(request.param)
    days = defaultdict(lambda: ({}, set(), set()))
    for r in L.page_links(read_table(spark, data, "index_pages")).collect():
        found = days[r.fetched_at.date()][0]
        found[r.url] = min(found.get(r.url, (r.fetched_at, r.fetch_id, r.pos + 1, 0, 0)), (r.fetched_at, r.fetch_id, r.pos, r.cat_id, r.reg_id))
    for r in visits(spark, data).collect():
        if (r.status is None or r.status < 300) and r.html:
            days[r.fetched_at.date()][1].add(r.url)
        if r.status == 404:
            days[r.fetched_at.date()][2].add(r.url)
    now = state(read_table(spark, data, "frontier"))
    changes, states = {}, {}
    for day in sorted(days):
        found, loaded, gone = days[day]
        before = dict(now)
        for url, first in found.items():
            now[url] = (*first[3:], 0)
        for url in loaded & now.keys():
            now[url] = (*now[url][:2], 1)
        for url in gone:
            now.pop(url, None)
        for url in before.keys() | now.keys():
            if before.get(url) != now.get(url):
                kind = "added" if url not in before else "removed" if url not in now else "changed"
                changes[day, url] = (kind, *now.get(url, (None, None, None)))
        states[str(day)] = dict(now)
    return data, changes, states


def test_changes_day_by_day(spark, crawl, tmp_path):
    data, changes, states = crawl
    root = str(tmp_path / "log")
    got = history.frontier_change_log(spark, data, root).collect()
    assert len(got) == len(changes)
    assert {(r.day, r.url): tuple(r[2:]) for r in got} == changes
    assert {c[0] for c in changes.values()} == {"added", "changed", "removed"}
    log = FrontierLog(read_table(spark, data, "frontier"), root)
    for day in [*sorted(states)[:: max(1, len(states) // 3)], max(states)]:
        assert state(log.read(day)) == states[day]
    ids = [r.url_id for r in log.read().select("url_id").collect()]
    assert None not in ids and len(ids) == len(set(ids))
    known = {r.url: r for r in read_table(spark, data, "frontier").collect()}
    removed = {url for (_, url), c in changes.items() if c[0] == "removed"}
    for r in log.read().collect():
        if r.url in known and r.url not in removed:
            assert (r.url_id, r.created_at) == (known[r.url].url_id, known[r.url].created_at)
    # Run again, nothing is added.
    assert history.frontier_change_log(spark, data, root).count() == len(changes)


def test_days_in_several_runs_with_stops_and_a_new_base(spark, crawl, tmp_path):
    data, changes, states = crawl
    pages, listings = read_table(spark, data, "index_pages"), visits(spark, data)
    log = FrontierLog(read_table(spark, data, "frontier"), str(tmp_path / "log"))
    days = sorted(states)
    first, second = days[len(days) // 3], days[len(days) * 2 // 3]
    history.run_crawl_days(log, pages, listings, first)
    log.compact()
    # What a stopped run leaves: files, but no sign that all of them are there.
    log.changes().withColumn("run", F.lit(second)).write.parquet(f"{log.root}/changes/{second}/attempt-0")
    os.remove(f"{log.root}/changes/{second}/attempt-0/_SUCCESS")
    history.run_crawl_days(log, pages, listings, second)
    history.run_crawl_days(log, pages, listings)
    assert {(r.run, r.url): tuple(r)[2:3] + tuple(r)[4:7] for r in log.changes().collect()} == {(str(d), u): c for (d, u), c in changes.items()}
    for day in (days[0], first, second, days[-1]):
        assert state(log.read(day)) == states[day]
    assert len(log.runs()) == 3


def test_reserved_ids_are_unused_and_distinct(spark):
    rows = spark.range(5000).select(F.concat(F.lit("u"), F.col("id") % 4000).alias("url"))
    ids = [r.i for r in reserved_ids(rows, "url", 70, "i").collect()]
    assert len(set(ids)) == 5000 and min(ids) >= 70
    assert reserved_ids(rows.limit(0), "url", 1, "i").count() == 0
