"""Jobs over archived pages against plain Python, on the smallest and on the odd tables."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import defaultdict

import pytest

from listingflow.operators import extract
from listingflow.operators import links as L
from listingflow.plans import cleaning, harvest, history, reports
from listingflow.sources import fetched, read_table
from listingflow.streaming import jobs as streams
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="module", params=FOLDERS)
def data(request, spark):
    """The folder, and its accepted pages by URL in order of fetching."""
    pages = defaultdict(list)
    for r in history.accepted_pages(spark, folder(request.param)).collect():
        pages[r.url].append(r)
    for own in pages.values():
        own.sort(key=lambda r: (r.fetched_at, r.fetch_id))
    return folder(request.param), pages


def test_versions(spark, data):
    path, pages = data
    want = {}
    for url, own in pages.items():
        runs = []
        for r in own:
            content = (r.price, r.currency, r.address, r.attrs)
            if not runs or runs[-1][0] != content:
                runs.append([content, r.fetched_at, 0])
            runs[-1][2] += 1
        for k, (content, start, n) in enumerate(runs):
            want[url, k + 1] = (*content, start, runs[k + 1][1] if k + 1 < len(runs) else None, n)
    assert {(r[0], r[1]): tuple(r[2:]) for r in history.listing_versions(spark, path).collect()} == want


def test_daily_stock(spark, data):
    path, pages = data
    stock = defaultdict(list)
    for own in pages.values():
        days = [r.fetched_at.date() for r in own]
        stock[own[-1].cat_name, own[-1].reg_id].append((min(days + [r.date_posted.date() for r in own]), max(days)))
    want = {}
    for pair, spans in stock.items():
        day, last = min(a for a, _ in spans), max(b for _, b in spans)
        while day <= last:
            want[(*pair, day)] = (sum(a <= day <= b for a, b in spans), sum(a == day for a, _ in spans), sum(b == day for _, b in spans))
            day += dt.timedelta(1)
    assert {tuple(r[:3]): tuple(r[3:]) for r in history.active_listings_daily(spark, path).collect()} == want


def test_funnel(spark, data):
    path, pages = data
    seen = {r.url for r in fetched(read_table(spark, path, "item_pages")).select("url").collect()}
    want = {r.id: [r.name, 0, 0, 0, 0, set()] for r in read_table(spark, path, "property_types").collect()}
    for r in harvest.links_keep_first(spark, path).collect():
        row, own = want.setdefault(r.cat_id, [None, 0, 0, 0, 0, set()]), pages.get(r.url, [])
        ids = {p.id for p in own if p.id}
        for k, yes in enumerate((True, r.url in seen, own, ids), 1):
            row[k] += bool(yes)
        row[5] |= ids
    got = {r[0]: [*r[1:6], r.ids] for r in history.crawl_funnel(spark, path).collect()}
    assert got == {k: [*v[:5], len(v[5])] for k, v in want.items()}


def test_merged_spellings(spark, data, tmp_path):
    path, _ = data
    rows = history.frontier_merge(spark, path, root=str(tmp_path)).collect()
    old = harvest.link_harvest(spark, path)
    assert sum(r.spellings for r in rows) == old.count()
    assert len({r.url for r in rows}) == len({r.url_id for r in rows}) == len(rows)
    store = harvest.frontier_store(spark, path, f"{tmp_path}/frontier")
    assert store.read().count() == len(rows) and store.read(1).count() == old.count()


def test_replayed_frontier(spark, data, tmp_path):
    path, _ = data
    events = [(r.fetched_at, 0, r.fetch_id, r) for r in L.page_links(read_table(spark, path, "index_pages")).collect()]
    events += [(r.fetched_at, 1, r.fetch_id, r) for r in fetched(read_table(spark, path, "item_pages")).drop("html").collect()]
    want = {}
    for at, kind, _, r in sorted(events, key=lambda e: e[:3]):
        if kind == 0:
            want[r.url] = [r.cat_id, r.reg_id, 0, want.get(r.url, [0, 0, 0, at])[3]]
        elif r.url in want:
            want[r.url][2] = 1
    got = history.frontier_replay(spark, path, str(tmp_path)).collect()
    assert {r.url: [r.cat_id, r.reg_id, r.retrieved, r.created_at] for r in got} == want
    assert len({r.url_id for r in got}) == len(got)


def test_rental_yield(spark, data):
    path, _ = data
    values = defaultdict(list)
    for cat in (r.cat_name for r in read_table(spark, path, "raw_items").select("cat_name").distinct().collect()):
        kind, _, deal = (cat or "").rpartition("_for_")
        if deal in ("rent", "sale"):
            for r in cleaning.clean_category_records(spark, path, cat).collect():
                if r.price and r.floor_area and r.duration == {"rent": "monthly", "sale": None}[deal]:
                    values[kind, r.reg_id, r.currency, deal].append(r.price / r.floor_area)
    want = {}
    for (*key, deal), rents in values.items():
        sales = values.get((*key, "sale"))
        if deal == "rent" and sales:
            low, high = statistics.median_low(rents), statistics.median_low(sales)
            want[tuple(key)] = (len(rents), len(sales), low, high, pytest.approx(12 * low / high))
    assert {tuple(r[:3]): tuple(r[3:]) for r in reports.rental_yield(spark, path).collect()} == want


def test_newest_listings_do_not_depend_on_batches(spark, data, tmp_path):
    path, pages = data
    gone = defaultdict(list)
    for r in read_table(spark, path, "item_pages").filter("status = 404").select("url", "fetched_at").collect():
        gone[r.url].append(r.fetched_at)
    want = {u: (p[-1].fetch_id, p[-1].price, any(t > p[-1].fetched_at for t in gone[u])) for u, p in pages.items()}
    parts = str(tmp_path / "parts")
    read_table(spark, path, "item_pages").repartition(3).write.parquet(f"{parts}/item_pages.parquet")
    for source in (path, parts):
        got = streams.current_listings_stream(spark, source, str(tmp_path / str(hash(source))), max_files=1).collect()
        assert {r.url: (r.fetch_id, r.price, r.gone) for r in got} == want


def test_cards_and_failing_readers(spark, monkeypatch, tmp_path):
    page = ('<a href="/en/item/7?x=1"><img></a><a href="/en/item/7?x=1"><div class="a p">$5 &amp; <i>up</i></div><div class=l>T</div>'
            '<div class=p>no</div></a><a href="/x"><div class=p>1</div></a><a href="/en/item/a b"><div class="p"></div></a>')
    rows = [(1, page, 200), (2, "", 200), (3, page, 404), (4, "broken", None)]
    pages = spark.createDataFrame([(i, "u", 1, 1, "c", "r", 1, s, dt.datetime(2024, 1, 1), h) for i, h, s in rows],
                                  read_table(spark, folder("odd"), "index_pages").schema)
    pages.write.parquet(f"{tmp_path}/index_pages.parquet")
    cards = harvest.index_cards(spark, str(tmp_path)).orderBy("pos").collect()
    site = "https://www.listhub.example/en/item/"
    assert [tuple(r) for r in cards] == [(1, 1, site + "7?x=1", "$5 & up", "T"), (1, 2, None, "", None)]
    with pytest.raises(ValueError, match="no page reader"):
        harvest.index_cards(spark, str(tmp_path), "unknown")

    def picky(html):
        return [{"pos": len(html)}] if html != "broken" else 1 / 0

    monkeypatch.setitem(extract.READERS, "picky", picky)
    got = harvest.index_cards(spark, str(tmp_path), "picky").collect()
    assert [(r.fetch_id, r.pos) for r in got] == [(1, len(page))]


def test_rental_yield_takes_each_sketch_once(spark, sf001):
    assert "percentile_approx" not in reports.rental_yield(spark, sf001)._jdf.queryExecution().toString()
