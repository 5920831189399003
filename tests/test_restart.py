"""Jobs that are stopped and run again, ids that are never reused, and inputs of any size."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from listingflow.functions.urls import resolve_item_link
from listingflow.operators import dimensions, frontier
from listingflow.plans import cleaning, crawl, harvest, load
from listingflow.sources import read_table
from tests.conftest import data_root


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_links_of_any_length_resolve(spark):
    links = ["a" * 100_000, "a.b" * 40_000, "%41" * 30_000, "x" * 50_000 + "%4", "../" * 500 + "a"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in links], "t string").select(resolve_item_link(F.col("t"))).collect()]
    assert [u is None for u in got] == [False, False, False, True, False]
    assert got[0].endswith("/" + links[0]) and got[2].endswith(links[2])


def test_pairs_of_very_many_regions(spark):
    cats = spark.createDataFrame([(1, "a", "/1"), (2, "b", "/2")], "id int, name string, q_string string")
    regs = spark.range(150_000).select(F.col("id").cast("int"), F.lit("r").alias("name"), F.lit("?n").alias("q_string"))
    pairs = dimensions.pairs(cats, regs)
    assert pairs.count() == pairs.distinct().count() == 300_000


def test_ids_of_deleted_urls_are_not_used_again(spark, tmp_path):
    data = folder("sf0.001")
    store = harvest.frontier_store(spark, data, str(tmp_path / "f"))
    top = [r.url_id for r in store.read().orderBy(F.desc("url_id")).limit(5).collect()]
    gone = store.read().filter(F.col("url_id").isin(top)).select("url")
    store.commit(frontier.drop_urls(store.read(), gone), note="drop")
    harvest.run_harvest(read_table(spark, data, "index_pages"), store)
    new = store.read().join(read_table(spark, data, "frontier").select("url_id"), "url_id", "left_anti")
    assert new.agg(F.min("url_id")).first()[0] == max(top) + 1


@pytest.mark.parametrize("stop_at", ["extract", "tables", "mark"])
def test_whole_run_continues_after_a_stop(spark, tmp_path, monkeypatch, stop_at):
    """A run that fails in one of its steps, run again, ends like an unbroken one."""
    data = folder("sf0.001")
    whole, broken = str(tmp_path / "whole"), str(tmp_path / "broken")
    crawl.run_etl(spark, data, whole)

    def fail(*args, **kwargs):
        raise RuntimeError("stopped")

    target = {"extract": (crawl, "run_extract"), "tables": (crawl, "loaded_ids"), "mark": (crawl.FR, "mark_retrieved")}
    with monkeypatch.context() as m:
        m.setattr(*target[stop_at], fail)
        with pytest.raises(RuntimeError):
            crawl.run_etl(spark, data, broken)
    os.makedirs(f"{broken}/extract/pages/attempt-0/_temporary", exist_ok=True)
    crawl.run_etl(spark, data, broken)
    frontiers = [harvest.frontier_store(spark, data, f"{r}/frontier").read() for r in (whole, broken)]
    assert rows(frontiers[0]) == rows(frontiers[1])
    tables = sorted(t for t in os.listdir(f"{whole}/tables") if t[0] != "_")
    assert tables == sorted(t for t in os.listdir(f"{broken}/tables") if t[0] != "_")
    for t in tables:
        assert rows(spark.read.parquet(f"{whole}/tables/{t}")) == rows(spark.read.parquet(f"{broken}/tables/{t}"))


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_item_load_against_plain_python(spark, tmp_path, zone):
    """Tables as their declared schema says, marked URLs by brute force, and a second run that changes nothing."""
    data, root = folder("odd"), str(tmp_path / "run")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        marked = rows(load.item_load(spark, data, root))
        schema = {}
        for r in cleaning.typed_table_schema(spark, data).collect():
            schema.setdefault(r.cat_name, {})[r.column] = r.type.replace("char(64)", "string")
        held = set()
        for cat in (t for t in os.listdir(f"{root}/tables") if t[0] != "_"):
            table = spark.read.parquet(f"{root}/tables/{cat}")
            types = dict(table.dtypes)
            if "duration" in types and "currency" in types:
                assert table.columns.index("duration") == table.columns.index("currency") + 1
            types.pop("duration", None)
            assert types == {"id": "string", **schema[cat]}
            held |= {(cat, r.id) for r in table.select("id").collect()}
        sources = read_plain(spark, data, "item_sources")
        urls = {r.url for r in sources if (r.cat_name, r.item_id) in held}
        want = [(*r[:4], 1 if r.url in urls else r.retrieved, r.created_at) for r in read_plain(spark, data, "frontier")]
        assert marked == sorted(want, key=str)
        assert rows(load.item_load(spark, data, root)) == marked
        again = spark.read.parquet(f"{root}/loads").groupBy("cat_name").agg(F.count("*").alias("n"), F.min("inserted").alias("i"))
        assert {(r.n, r.i) for r in again.collect()} == {(2, 0)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def read_plain(spark, data: str, table: str) -> list:
    return spark.read.parquet(f"{data}/{table}.parquet").collect()
