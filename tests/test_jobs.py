"""Whole jobs: laws of the harvest and the parse, streams equal to batches, restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from listingflow.operators import links as L
from listingflow.plans import cleaning, crawl, harvest, items, model
from listingflow.sources import read_table
from listingflow.streaming import jobs as streams
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="module")
def split_dir(spark, tmp_path_factory):
    """The odd tables with both page tables split into several files (several stream batches)."""
    out = str(tmp_path_factory.mktemp("split"))
    src = folder("odd")
    for name in ["frontier", "property_types", "geo_regions", "raw_items", "dimension_pages"]:
        read_table(spark, src, name).coalesce(1).write.parquet(f"{out}/{name}.parquet")
    for name in ["index_pages", "item_pages"]:
        read_table(spark, src, name).repartition(4, "fetch_id").write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_harvest_rerun_is_stable(spark, name):
    rows = harvest.harvest_rerun_stable(spark, folder(name)).collect()
    assert rows and all(r.in_a and r.in_b and r.same for r in rows)


@pytest.mark.parametrize("name", FOLDERS)
def test_harvest_counts_law(spark, name):
    c = harvest.link_harvest_counts(spark, folder(name)).first()
    assert c.inserted + c.updated == harvest.links_keep_first(spark, folder(name)).count()


@pytest.mark.parametrize("name", FOLDERS)
def test_every_fetched_page_lands_once(spark, name, tmp_path):
    pages = read_table(spark, folder(name), "item_pages")
    ex = items.run_extract(pages, str(tmp_path / "x"))
    fetched = harvest.intake_filter(spark, folder(name), "item_pages").count()
    assert ex.counts["records"] + ex.counts["rejected"] == fetched
    assert ex.records.count() == ex.counts["records"]
    assert ex.rejected.count() == ex.counts["rejected"]
    assert ex.records.join(ex.rejected, "fetch_id").count() == 0


def test_stream_harvest_equals_batch(spark, split_dir, tmp_path):
    log = streams.run_harvest_stream(spark, split_dir, str(tmp_path / "s"), max_files=1)
    assert len(log.runs()) == 4
    streamed = {r.url: r for r in log.read().collect()}
    batch = {r.url: r for r in harvest.link_harvest(spark, split_dir).collect()}
    known = {r.url for r in read_table(spark, split_dir, "frontier").collect()}
    assert streamed.keys() == batch.keys()
    for url, b in batch.items():
        s = streamed[url]
        assert (s.cat_id, s.reg_id, s.retrieved, s.created_at) == (b.cat_id, b.reg_id, b.retrieved, b.created_at)
        if url in known:
            assert s.url_id == b.url_id
    assert len({r.url_id for r in streamed.values()}) == len(streamed)


def test_stream_harvest_state_is_a_plain_aggregate(spark, split_dir):
    """A call into Python per URL would make loading a frontier of millions of URLs take hours."""
    links = L.page_links(streams.read_stream(spark, split_dir, "index_pages"))
    seen = streams.FirstDiscoveries(0)(links, streams.read_stream(spark, split_dir, "frontier", None))
    plan = seen._jdf.queryExecution().analyzed().toString()
    assert "Aggregate [url" in plan and "Python" not in plan


def test_stream_harvest_replayed_batch_is_skipped(spark, split_dir, tmp_path):
    log = streams.run_harvest_stream(spark, split_dir, str(tmp_path / "r"))
    before = log.read().collect()
    batch = spark.createDataFrame([("https://new.example/", False, None, 0, 1, 1)], streams.FirstDiscoveries.OUTPUT)
    streams.HarvestSink(log)(batch, 0)
    assert sorted(log.read().collect()) == sorted(before)


def test_stream_harvest_continues_after_a_stop(spark, split_dir, tmp_path, monkeypatch):
    """A stream that fails while it writes a batch, started again, ends like an unbroken one."""
    broken = str(tmp_path / "b")
    append = streams.FrontierLog.append

    def stop(log, run, changes):
        if run == "000000002":
            raise RuntimeError("stopped")
        return append(log, run, changes)

    with monkeypatch.context() as m:
        m.setattr(streams.FrontierLog, "append", stop)
        with pytest.raises(Exception, match="stopped"):
            streams.run_harvest_stream(spark, split_dir, broken, max_files=1)
    got = streams.run_harvest_stream(spark, split_dir, broken, max_files=1)
    want = streams.link_harvest_stream(spark, split_dir).drop("url_id")
    assert len(got.runs()) == 4
    assert sorted(got.read().drop("url_id").collect(), key=str) == sorted(want.collect(), key=str)
    assert got.read().select("url_id").distinct().count() == want.count()


def test_stream_dedup_equals_batch(spark, split_dir):
    got = {(r.url, r.fetch_id, r.fetched_at) for r in streams.item_fetch_dedup_stream(spark, split_dir).collect()}
    pages = harvest.intake_filter(spark, split_dir, "item_pages")
    want = pages.groupBy("url").agg(F.min(F.struct("fetched_at", "fetch_id")).alias("m")).select(
        "url", "m.fetch_id", "m.fetched_at")
    assert got == {(r.url, r.fetch_id, r.fetched_at) for r in want.collect()}


def test_stream_fetch_rates_equal_batch(spark, split_dir):
    got = {tuple(r) for r in streams.fetch_rate_hourly_stream(spark, split_dir).collect()}
    want = set()
    for source, table in [("index", "index_pages"), ("item", "item_pages")]:
        for r in read_table(spark, split_dir, table).collect():
            want.add((source, r.fetched_at.replace(minute=0, second=0, microsecond=0), r))
    counts = {}
    for source, hour, r in want:
        ok = (r.status is None or r.status < 300) and bool(r.html)
        c = counts.setdefault((source, hour), [0, 0, 0])
        c[0 if ok else 1] += 1
        c[2] += int(r.status is not None and r.status >= 400)
    assert got == {(s, h, *c) for (s, h), c in counts.items()}


def test_stream_item_load_equals_batch(spark, split_dir, tmp_path):
    got = {tuple(r) for r in streams.item_load_stream(spark, split_dir).collect()}
    ex = items.run_extract(read_table(spark, split_dir, "item_pages"), str(tmp_path / "x"))
    best = {}
    for r in ex.records.filter(F.col("id").isNotNull()).collect():
        key = (r.cat_name, r.id)
        if key not in best or (r.fetched_at, r.fetch_id) < (best[key].fetched_at, best[key].fetch_id):
            best[key] = r
    assert got == {(r.cat_name, r.id, r.fetch_id, r.price, r.address, r.date_posted) for r in best.values()}


@pytest.mark.parametrize("name", FOLDERS)
def test_next_page_chain_brute_force(spark, name):
    pages = harvest.intake_filter(spark, folder(name), "index_pages").collect()
    nexts = {r.fetch_id: r.next_url for r in harvest.next_page_links(spark, folder(name)).collect()}
    first = {}
    for r in pages:
        if r.url not in first or (r.fetched_at, r.fetch_id) < first[r.url][0]:
            first[r.url] = ((r.fetched_at, r.fetch_id), nexts.get(r.fetch_id))
    want = {}
    for r in read_table(spark, folder(name), "index_pages").collect():
        want.setdefault((r.cat_id, r.reg_id), None)
        if r.page_no == 1:
            cur = want[(r.cat_id, r.reg_id)]
            want[(r.cat_id, r.reg_id)] = r.url if cur is None else min(cur, r.url)
    expected = {}
    for pair, start in want.items():
        if start is None or start not in first:
            expected[pair] = (0, None)
            continue
        seen, cur = [start], start
        while first[cur][1] in first and first[cur][1] not in seen:
            cur = first[cur][1]
            seen.append(cur)
        expected[pair] = (len(seen), seen[-1])
    got = {(r.cat_id, r.reg_id): (r.depth, r.last_url) for r in crawl.next_page_chain(spark, folder(name)).collect()}
    assert got == expected


def test_results_do_not_depend_on_session_time_zone(spark):
    d = folder("odd")
    jobs = [harvest.distinct_links_daily_approx, items.posting_date]
    utc = [sorted(map(tuple, j(spark, d).collect())) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = [sorted(map(tuple, j(spark, d).collect())) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_price_model_trains_on_rows_cleaned_once(spark, sf001, monkeypatch):
    given = []

    class Training:
        def fit(self, rows):
            given.append(rows)

    monkeypatch.setattr(model, "pipeline", lambda seed: Training())
    model.train(model.features(read_table(spark, sf001, "raw_items")))
    plan = given[0]._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and given[0].count() > 0


def test_price_model_held_out_error(spark):
    rows = model.features(read_table(spark, folder("sf0.01"), "raw_items")).filter(F.col("amount").isNotNull())
    rows = rows.withColumn("label", F.log1p("amount"))
    train, test = rows.randomSplit([0.8, 0.2], seed=11)
    scored = model.train(train).transform(test)
    keys = ["cat_name", "currency", "duration"]
    group = train.groupBy(*keys).agg(F.avg("label").alias("group"))
    overall = train.agg(F.avg("label")).first()[0]
    j = scored.join(group, keys, "left").fillna(overall, subset=["group"])
    err = j.agg(
        F.avg((F.col("prediction") - F.col("label")) ** 2).alias("model"),
        F.avg((F.col("group") - F.col("label")) ** 2).alias("group"),
        F.avg((F.lit(overall) - F.col("label")) ** 2).alias("overall"),
    ).first()
    # Far better than one mean for all; about as good as a mean per category,
    # currency and duration, which is where nearly all price signal sits.
    assert err.model < 0.5 * err.overall
    assert err.model < 1.05 * err.group


@pytest.mark.parametrize("name", FOLDERS)
def test_snapshot_diff_matches_the_cycle(spark, name):
    from listingflow.operators import frontier as FR

    d = folder(name)
    store = harvest.frontier_store(spark, d)
    base = store.read(0)
    assert FR.snapshot_diff(base, base).count() == 0
    result = harvest.run_harvest(read_table(spark, d, "index_pages"), store)
    diff = FR.snapshot_diff(base, result.frontier)
    kinds = {r.change: r.n for r in diff.groupBy("change").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert kinds.get("added", 0) == result.inserted
    assert "retired" not in kinds and "marked" not in kinds and "rekeyed" not in kinds
    # Every updated URL that changed shows up once as reopened or moved.
    assert kinds.get("reopened", 0) + kinds.get("moved", 0) <= result.updated
    whole = harvest.frontier_snapshot_diff(spark, d)
    gone = FR.drop_urls(result.frontier, FR.gone_urls(read_table(spark, d, "item_pages")))
    retired = base.join(gone.select("url"), "url", "left_anti").count()
    assert whole.filter(F.col("change") == "retired").count() == retired
    brute_added = gone.join(base.select("url"), "url", "left_anti").count()
    assert whole.filter(F.col("change") == "added").count() == brute_added


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_approximate_quartiles_within_their_rank_bound(spark, name):
    import bisect

    from listingflow.plans import reports
    from listingflow.plans import sql as SQL
    from tests.oracle import duck_rows

    # The amounts, stated independently by the outlier query's reference SQL.
    outliers = SQL.load("price_outliers")
    amounts_sql = outliers[:outliers.index("), m AS (")] + ")\nSELECT cat_name, currency, amount FROM once"
    groups: dict = {}
    for cat, cur, amount in duck_rows(amounts_sql, folder(name)):
        groups.setdefault((cat, cur), []).append(amount)
    got = {(r.cat_name, r.currency): r for r in reports.median_price_approx(spark, folder(name)).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        r = got[key]
        assert r.n == n
        for value, p in [(r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)]:
            lo, hi = bisect.bisect_left(vals, value) + 1, bisect.bisect_right(vals, value)
            assert lo <= hi, (key, value)
            distance = max(lo - p * n, p * n - hi, 0)
            # Ranks are whole numbers, so one rank of slack on top of 1% of n.
            assert distance <= 0.01 * n + 1, (key, p, value, lo, hi, n)


@pytest.mark.parametrize("name", FOLDERS)
def test_bulk_append_csv_round_trip(spark, name, tmp_path):
    from listingflow.operators.load import csv_columns
    from listingflow.plans import load

    out = load.bulk_append_csv(spark, folder(name), str(tmp_path / "csv")).collect()
    raw = csv_columns(read_table(spark, folder(name), "raw_items")).collect()
    assert sorted(r.id for r in out) == list(range(len(raw)))
    key = lambda row: tuple((v is None, v) for v in row)
    assert sorted((tuple(r)[1:] for r in out), key=key) == sorted((tuple(r) for r in raw), key=key)


@pytest.mark.parametrize("name", FOLDERS)
def test_address_duplicates_brute_force(spark, name):
    import unicodedata

    from listingflow.plans import reports

    def norm(text):
        return " ".join(unicodedata.normalize("NFKC", text).split()).casefold()

    groups: dict = {}
    for r in read_table(spark, folder(name), "raw_items").select("item_id", "address").collect():
        n = norm(r.address)
        if n:
            g = groups.setdefault(n, [set(), set(), 0])
            if r.item_id is not None:
                g[0].add(r.item_id)
            g[1].add(r.address)
            g[2] += 1
    want = {n: (len(g[0]), len(g[1]), g[2]) for n, g in groups.items() if len(g[0]) >= 2}
    got = {r.norm: (r.ids, r.spellings, r.records) for r in reports.address_duplicates(spark, folder(name)).collect()}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_wide_items_brute_force(spark, name):
    raw = read_table(spark, folder(name), "raw_items").collect()
    fixed = [c for c in raw[0].__fields__ if c != "attrs"]
    tables = {t.cat_name: t for t in cleaning.wide_items(spark, folder(name)).collect()}
    assert tables.keys() == {r.cat_name for r in raw}
    key = lambda row: tuple((v is None, str(v)) for v in row)
    for cat, t in tables.items():
        own = [r for r in raw if r.cat_name == cat]
        names = sorted({a.name for r in own for a in (r.attrs or [])})
        assert t.columns == fixed + names
        want = []
        for r in own:
            last = {a.name: a.value for a in (r.attrs or [])}
            want.append(tuple(r[c] for c in fixed) + tuple(last.get(n) for n in names))
        assert sorted((tuple(r) for r in spark.read.parquet(t.path).collect()), key=key) == sorted(want, key=key)


def test_wide_tables_of_any_attributes(spark, tmp_path):
    """Invented records: names that differ in case, clash with columns or hold marks; values of several types."""
    rows = [
        (1, "a", [("Floor", "1"), ("floor", "2"), ("id", '"x"'), ("a b.c`", "3"), ("mixed", "1"), ("list", "[1, 2]")]),
        (2, "a", [("floor", "2.5"), ("mixed", '"one"'), (None, "7"), ("", "true"), ("none", "null")]),
        (3, None, [("floor", '"low"')]), (4, "b", None), (5, "b", []),
    ]
    records = spark.createDataFrame(rows, "id int, cat_name string, attrs array<struct<name: string, value: string>>")
    typed = records.withColumn("attrs", F.transform("attrs", lambda a: F.struct(a["name"], F.parse_json(a["value"]).alias("value"))))
    tables = {r.cat_name: spark.read.parquet(r.path) for r in cleaning.wide_tables(typed, str(tmp_path / "w")).collect()}
    assert tables.keys() == {"a", None, "b"}
    types = dict(tables["a"].dtypes)
    assert {k: types[k] for k in ("attr_floor", "attr_id", "a b.c`", "mixed", "list", "none", "attr_")} == {
        "attr_floor": "decimal(21,1)", "attr_id": "string", "a b.c`": "bigint", "mixed": "variant", "list": "variant", "none": "string", "attr_": "boolean"}
    first = tables["a"].filter("id = 1").select(F.col("Floor"), "attr_floor", "attr_id", F.col("list").cast("string")).first()
    assert (first[0], float(first[1]), *first[2:]) == (1, 2.0, "x", "[1,2]")
    assert tables[None].columns == ["id", "cat_name", "floor"] and tables[None].first().floor == "low"
    assert tables["b"].columns == ["id", "cat_name"] and tables["b"].count() == 2


@pytest.mark.parametrize("name", FOLDERS)
def test_snapshot_history_keeps_every_version_readable(spark, name):
    hist = harvest.frontier_snapshot_history(spark, folder(name)).collect()
    assert [(r.version, r.note) for r in hist] == [(0, "base"), (1, "harvest"), (2, "mark_retrieved")]
    base = read_table(spark, folder(name), "frontier").count()
    batch = harvest.links_keep_first(spark, folder(name)).count()
    v1, v2 = hist[1], hist[2]
    assert v1.inserted + v1.updated == batch
    assert v1.rows == base + v1.inserted == v2.rows
    for r in hist[1:]:
        assert spark.read.parquet(r.path).count() == r.rows
