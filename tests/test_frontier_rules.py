"""The frontier's table rules, a lost frontier, and page readers called from SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from listingflow.operators import extract
from listingflow.plans import harvest, history
from listingflow.sources import SCHEMAS, read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark, tmp_path_factory):
    """A folder whose frontier also has invented rows that break its rules."""
    source, out = os.path.join(data_root(), request.param), str(tmp_path_factory.mktemp("rules"))
    for name in ("item_pages", "revisit_pages", "index_pages", "property_types", "geo_regions"):
        os.symlink(f"{source}/{name}.parquet", f"{out}/{name}.parquet")
    rows = [tuple(r) for r in read_table(spark, source, "frontier").collect()]
    old, (page,) = dt.datetime(2020, 1, 1), read_table(spark, source, "item_pages").filter("status = 200").select("url").take(1)
    rows += [(900_000_000 + k, r[1], *r[2:5], old if k % 2 else r[5]) for k, r in enumerate(rows[:20])]
    rows += [(900_000_100, "https://a.example/" + "x" * 300, 1, 1, 0, old), (900_000_101, "https://a.example/none", None, None, 0, old)]
    rows += [(900_000_102, page.url, 1, 99_999, 0, old)]
    spark.createDataFrame(rows, SCHEMAS["frontier"]).write.parquet(f"{out}/frontier.parquet")
    return out


def test_import_against_plain_python(spark, data, tmp_path):
    cats = {None, *(r.id for r in read_table(spark, data, "property_types").collect())}
    regs = {None, *(r.id for r in read_table(spark, data, "geo_regions").collect())}
    frontier = read_table(spark, data, "frontier").collect()

    def valid(r) -> bool:
        return len(r.url) <= 255 and r.cat_id in cats and r.reg_id in regs

    want = {}
    for r in sorted(filter(valid, frontier), key=lambda r: (r.created_at, r.url_id)):
        want.setdefault(r.url, tuple(r))
    first = {}
    for k, name in enumerate(("item_pages", "revisit_pages")):
        for r in read_table(spark, data, name).drop("html").withColumn("ok", F.lit(True)).join(
            read_table(spark, data, name).filter("length(html) > 0 and coalesce(status, 200) < 300").select("fetch_id"), "fetch_id"
        ).collect():
            first[r.url] = min(first.get(r.url, (dt.datetime(9999, 1, 1),)), (r.fetched_at, k, r.fetch_id, r))
    new = {u: p[3] for u, p in first.items() if u not in want}
    taken = {u: (u, r.cat_id, r.reg_id, 1, r.fetched_at) for u, r in new.items() if valid(r)}
    assert taken

    got = history.frontier_import(spark, data, str(tmp_path / "i")).collect()
    assert len(got) == len({r.url for r in got}) == len({r.url_id for r in got}) == len(want) + len(taken)
    assert {r.url: tuple(r) for r in got if r.url in want} == want
    assert {r.url: tuple(r)[1:] for r in got if r.url not in want} == taken
    used = {r.url_id for r in frontier}
    assert not used & {r.url_id for r in got if r.url in taken}
    broken = spark.read.parquet(f"{tmp_path}/i/violations")
    assert broken.count() == len(frontier) - len(want) + len(new) - len(taken)
    assert {"url too long", "unknown category", "unknown region", "url repeated"} >= {r.rule for r in broken.collect()} >= {"url too long", "unknown region", "url repeated"}
    # Run again on the result, it changes nothing.
    again = history.frontier_import(spark, data, str(tmp_path / "i"))
    assert sorted(again.collect(), key=str) == sorted(got, key=str)


def test_replay_without_a_frontier(spark, data, tmp_path):
    for name in ("item_pages", "index_pages"):
        os.symlink(os.path.realpath(f"{data}/{name}.parquet"), tmp_path / f"{name}.parquet")
    want = history.frontier_replay(spark, data).drop("url_id")
    assert sorted(history.frontier_replay(spark, str(tmp_path)).drop("url_id").collect(), key=str) == sorted(want.collect(), key=str)


def test_each_merge_leaves_its_own_mapping(spark, tmp_path):
    source, root = os.path.join(data_root(), "odd"), str(tmp_path / "m")
    for _ in range(2):
        merged = history.frontier_merge(spark, source, root=root)
        version = harvest.frontier_store(spark, source, f"{root}/frontier").current_version()
        mapping = spark.read.option("recursiveFileLookup", True).parquet(f"{root}/merged_urls/{version}")
        assert {r.url for r in mapping.collect()} == {r.url for r in merged.collect()}
        assert mapping.count() == merged.agg(F.sum("spellings")).first()[0]


def test_readers_called_from_sql(spark, data, monkeypatch):
    cards = extract.READERS["index_cards"]

    def picky(html):
        if "fail" in html:
            raise RuntimeError("made-up failure")
        return cards(html)

    monkeypatch.setitem(extract.READERS, "index_cards", picky)
    extract.register_read_page(spark)
    pages = harvest.intake_filter(spark, data).select("fetch_id", "html").limit(20)
    pages.unionByName(spark.createDataFrame([(-1, "fail"), (-2, "")], "fetch_id long, html string")).createOrReplaceTempView("some_pages")
    got = spark.sql("SELECT fetch_id, r.* FROM some_pages, LATERAL read_page(html, 'index_cards') r")
    assert got.columns == ["fetch_id", "pos", "href", "price", "title", "error"]
    rows = {(r.fetch_id, r.pos): tuple(r)[2:] for r in got.collect()}
    want = {(p.fetch_id, c["pos"]): (c["href"], c["price"], c.get("title"), None) for p in pages.collect() for c in cards(p.html)}
    assert want and rows == want | {(-1, None): (None, None, None, "RuntimeError: made-up failure")}
    assert spark.sql("SELECT r.seller FROM some_pages, LATERAL read_page(html, 'item_page') r").count() == 22
    with pytest.raises(Exception, match="no page reader named 'other'"):
        spark.sql("SELECT * FROM some_pages, LATERAL read_page(html, 'other')")
