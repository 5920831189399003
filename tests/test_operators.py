"""Operators checked against brute force on small tables the tests build."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from listingflow.operators.chains import walk
from listingflow.operators.keys import dense_serial
from listingflow.operators.stats import exact_lower_median


def brute_walk(edges: dict):
    out = {}
    for s in edges:
        seen, cur = [s], s
        while edges.get(cur) is not None and edges[cur] not in seen:
            cur = edges[cur]
            seen.append(cur)
        out[s] = (len(seen), seen[-1])
    return out


def test_walk_chains_and_loops(spark):
    # Chains, a self loop, a loop with a tail, and a loop reached after a long tail.
    edges = {"a": "b", "b": "c", "c": None, "d": "d", "e": "f", "f": "g", "g": "f",
             "h": "i", "i": "j", "j": "k", "k": "l", "l": "m", "m": "n", "n": "l", "x": None}
    df = spark.createDataFrame(list(edges.items()), "node string, nxt string")
    got = {r.node: (r.depth, r.last) for r in walk(df).collect()}
    assert got == brute_walk(edges)


def test_walk_random_functional_graph(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = {n: (rnd.choice(nodes) if rnd.random() < 0.8 else None) for n in nodes}
    df = spark.createDataFrame(list(edges.items()), "node string, nxt string")
    got = {r.node: (r.depth, r.last) for r in walk(df).collect()}
    assert got == brute_walk(edges)


def test_exact_lower_median_with_hot_and_null_keys(spark):
    rnd = random.Random(5)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3000)]
    rows += [(k, float(rnd.randint(0, 9))) for k in ["a", "b", None] for _ in range(rnd.randint(1, 9))]
    rows += [("one", 4.0), ("ties", 1.0), ("ties", 1.0), ("ties", 2.0), ("ties", 2.0), ("nulls", None)]
    # A hot group of identical values next to a few outliers.
    rows += [("same", 7.0)] * 2000 + [("same", 1.0), ("same", 99.0), ("same", 7.5)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.median) for r in exact_lower_median(df, ["k"], "v").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        vals = sorted(v for kk, v in rows if kk == k and v is not None)
        if vals:
            want[k] = (len(vals), vals[(len(vals) + 1) // 2 - 1])
    assert got == want


def test_dense_serial_is_contiguous(spark):
    df = spark.range(0, 1000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("url")).repartition(7)
    ids = sorted(r.url_id for r in dense_serial(df, ["url"], 41, "url_id").collect())
    assert ids == list(range(41, 1041))


def test_apply_reader_with_user_callback(spark):
    from pyspark.sql import types as T

    from listingflow.operators.extract import apply_reader

    def words(html):
        # A made-up reader: one row per word of the page text.
        return [{"word": w} for w in (html or "").split()]

    pages = spark.createDataFrame([(1, "a b"), (2, ""), (3, None), (4, "c")], "fetch_id long, html string")
    out = apply_reader(pages, words, T.StructType([T.StructField("word", T.StringType())]), ["fetch_id"])
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (1, "b"), (4, "c")]
    fields = apply_reader(pages.limit(1), "item_page", T.StructType([T.StructField("seller", T.StringType())]),
                          ["fetch_id"]).collect()
    assert fields[0].seller is None


def test_consecutive_changes_splits_a_hot_key(spark):
    from listingflow.operators.sequences import consecutive_changes

    rnd = random.Random(11)
    prices = ["100", "200", None, "100"]
    rows = [("hot", i // 7, i, rnd.choice(prices)) for i in range(4000)]
    rows += [(f"u{k}", rnd.randint(0, 3), k * 10 + j, rnd.choice(prices)) for k in range(40) for j in range(5)]
    rows += [("once", 1, 99999, "5"), ("nulls", 1, 1, None), ("nulls", 2, 2, None), ("back", 1, 1, "1"),
             ("back", 2, 2, None), ("back", 3, 3, "1")]
    df = spark.createDataFrame(rows, "url string, t long, id long, price string").repartition(5)
    got = {r.url: (r.rows, r.changes, r.first, r.last)
           for r in consecutive_changes(df, "url", ["t", "id"], "price").collect()}
    want = {}
    for u in {r[0] for r in rows}:
        seq = [r[3] for r in sorted((r for r in rows if r[0] == u), key=lambda r: (r[1], r[2]))]
        changes = sum(1 for a, b in zip(seq, seq[1:]) if a != b)
        want[u] = (len(seq), changes, seq[0], seq[-1])
    assert got == want


def test_dense_serial_with_many_small_partitions(spark):
    # Many range partitions, several of them empty or nearly so, and duplicate-free keys.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        keys = [f"k{i:05d}" for i in range(0, 3000, 7)] + ["", "Z", "a"]
        df = spark.createDataFrame([(k,) for k in keys], "url string").repartition(3)
        got = {r.url: r.url_id for r in dense_serial(df, ["url"], 1, "url_id").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_listing_lifetimes_brute_force(spark):
    import datetime as dt

    from listingflow.operators.items import listing_lifetimes

    t = lambda h: dt.datetime(2024, 5, 1) + dt.timedelta(hours=h)
    # url, cat_name, fetch_id, fetched_at, status, html
    rows = [
        ("a", "flats", 1, t(0), 200, "<p>"), ("a", "flats", 2, t(30), None, "<p>"), ("a", "flats", 3, t(50), 404, ""),
        ("b", "houses", 4, t(5), 200, "<p>"), ("b", "flats", 5, t(5), 200, "<p>"),
        ("c", "flats", 6, t(1), 404, None), ("c", "flats", 7, t(2), 200, "<p>"),
        ("d", "flats", 8, t(3), 301, "<p>"), ("e", "houses", 9, t(4), 200, ""),
        ("f", "houses", 10, t(9), 500, None), ("f", "houses", 11, t(7), 200, "<p>"), ("f", "houses", 12, t(8), 404, "x"),
    ]
    df = spark.createDataFrame(rows, "url string, cat_name string, fetch_id long, fetched_at timestamp, "
                                     "status int, html string")
    got = {r.cat_name: (r.listings, round(r.avg_days, 9), round(r.max_days, 9), r.gone_after)
           for r in listing_lifetimes(df).collect()}
    ok = lambda r: (r[4] is None or r[4] < 300) and bool(r[5])
    per = {}
    for u in {r[0] for r in rows}:
        good = sorted((r for r in rows if r[0] == u and ok(r)), key=lambda r: (r[3], r[2]))
        if not good:
            continue
        last = good[-1][3]
        gone = any(r[4] == 404 and r[3] > last for r in rows if r[0] == u)
        per[u] = (good[0][1], (last - good[0][3]).total_seconds() / 86400, gone)
    want = {}
    for cat in {v[0] for v in per.values()}:
        ds = [v[1] for v in per.values() if v[0] == cat]
        want[cat] = (len(ds), round(sum(ds) / len(ds), 9), round(max(ds), 9),
                     sum(1 for v in per.values() if v[0] == cat and v[2]))
    assert got == want


def test_strict_cleaning_fails_on_an_unreadable_value(spark):
    import datetime as dt

    import pytest
    from pyspark.errors import PySparkException

    from listingflow.plans.load import clean_items
    from listingflow.sources import SCHEMAS

    day = dt.datetime(2024, 5, 1)
    good = ("id1", 1, "flats_for_sale", 3, "USD", "Main st", "$100,000", day, day,
            [("number_of_rooms", "3+"), ("floor_area", "50 sq.m.")])
    bad = ("id2", 1, "flats_for_sale", 3, "USD", "Side st", "$90,000", day, day,
           [("number_of_rooms", "basement")])
    raw = spark.createDataFrame([good, bad], SCHEMAS["raw_items"])
    lenient = clean_items(raw).collect()
    assert [r.item_id for r in lenient] == ["id1"] and lenient[0].number_of_rooms == 3
    assert clean_items(raw.filter("item_id = 'id1'"), strict=True).count() == 1
    with pytest.raises(PySparkException, match="unreadable value in category flats_for_sale, record id2"):
        clean_items(raw, strict=True).collect()


def test_dense_serial_when_range_bounds_are_sampled(spark):
    # Enough rows that range partitioning samples its bounds, and extra columns
    # that only one use of the partitions needs.
    df = spark.range(0, 30000).select(
        F.concat(F.lit("u"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("url"),
        (F.col("id") % 7).alias("cat_id"), F.lit("x").alias("note"),
    ).repartition(6)
    got = dense_serial(df, ["url"], 100, "url_id").select("url", "url_id", "cat_id", "note")
    rows = got.collect()
    assert len(rows) == 30000
    assert all(r.url_id == 100 + int(r.url[1:]) for r in rows)


def test_exact_lower_median_when_the_sketch_is_approximate(spark):
    # Groups large enough that percentile_approx compresses its samples.
    df = spark.range(0, 260000).select(
        F.when(F.col("id") < 200000, F.lit("big")).otherwise(F.lit("mid")).alias("k"),
        ((F.col("id") * 7919) % 100003 + (F.col("id") % 3) * 0.25).alias("v"),
    ).repartition(8)
    got = {r.k: (r.n, r.median) for r in exact_lower_median(df, ["k"], "v").collect()}
    want = {}
    for k, lo, hi in [("big", 0, 200000), ("mid", 200000, 260000)]:
        vals = sorted((i * 7919) % 100003 + (i % 3) * 0.25 for i in range(lo, hi))
        want[k] = (len(vals), vals[(len(vals) + 1) // 2 - 1])
    assert got == want


def test_snapshot_store_refuses_a_lost_race(spark, tmp_path):
    import pytest

    from listingflow.sources.snapshots import ConcurrentCommitError, SnapshotStore

    root = str(tmp_path / "store")
    a = SnapshotStore(spark, root)
    b = SnapshotStore(spark, root)
    a.commit(spark.createDataFrame([(1,)], "x int"), note="base")
    # b still believes the table is at version 1 when a moves it to version 2.
    b.current_version = lambda: 1
    a.commit(spark.createDataFrame([(2,)], "x int"), note="a")
    with pytest.raises(ConcurrentCommitError):
        b.commit(spark.createDataFrame([(3,)], "x int"), note="b")
    fresh = SnapshotStore(spark, root)
    assert [r.x for r in fresh.read().collect()] == [2]
    assert [r.note for r in fresh.history().collect()] == ["base", "a"]


def test_exact_lower_median_grid_step_on_a_wide_band(spark, monkeypatch):
    # A band of almost the whole group makes the grid step work where its own
    # sketch is approximate.
    from listingflow.operators import stats

    monkeypatch.setattr(stats, "_HALF_BAND", 0.49)
    df = spark.range(0, 300000).select(
        F.when(F.col("id") % 5 == 0, F.lit("a")).otherwise(F.lit("b")).alias("k"),
        F.floor((F.col("id") * 104729) % 250007 / 3).cast("double").alias("v"),
    ).repartition(8)
    got = {r.k: (r.n, r.median) for r in stats.exact_lower_median(df, ["k"], "v").collect()}
    want = {}
    for k, test in [("a", lambda i: i % 5 == 0), ("b", lambda i: i % 5 != 0)]:
        vals = sorted(float((i * 104729) % 250007 // 3) for i in range(300000) if test(i))
        want[k] = (len(vals), vals[(len(vals) + 1) // 2 - 1])
    assert got == want


def test_exact_lower_median_takes_each_sketch_once(spark):
    # A sketch taken again, merged in another order, gives another band than the one the rows were counted by.
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("k"), F.col("id").cast("double").alias("v"))
    median = exact_lower_median(df, ["k"], "v")
    assert "percentile_approx" not in median._jdf.queryExecution().toString()
    assert {r.k: (r.n, r.median) for r in median.collect()} == {0: (334, 498.0), 1: (333, 499.0), 2: (333, 500.0)}
