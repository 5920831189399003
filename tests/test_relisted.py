"""Listings that went and came back, against plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest

from listingflow.functions.html import read_item_page
from listingflow.operators.sequences import run_edges
from listingflow.plans import history
from listingflow.sources import read_table
from tests.conftest import data_root


def amount(price: str | None) -> tuple:
    """Amount and period of a price text, both None if it can't be read."""
    tokens = re.sub("[$֏₽€,]", "", price or "").split()
    return (int(tokens[0]), *tokens[1:]) if 1 <= len(tokens) <= 2 and re.fullmatch("[0-9]+", tokens[0]) else (None,)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_relistings(spark, name):
    data = os.path.join(data_root(), name)
    visits = defaultdict(list)
    for source, table in enumerate(("item_pages", "revisit_pages")):
        for r in read_table(spark, data, table).collect():
            ok = (r.status is None or r.status < 300) and bool(r.html)
            if ok or r.status == 404:
                visits[r.url].append((r.fetched_at, source, r.fetch_id, ok, r.html))
    want = {}
    for url, own in visits.items():
        own.sort(key=lambda v: v[:3])
        last, gone, n = None, None, 0
        for at, _, _, ok, html in own:
            if not ok:
                gone = gone or (last and at)
                continue
            page = read_item_page(html)
            if last and gone:
                n += 1
                a, b = amount(last["price_text"]), amount(page["price_text"])
                same = None not in (a[0], b[0]) and a[1:] == b[1:] and (last["currency"] or "unknown") == (page["currency"] or "unknown")
                want[url, n] = (gone, at, (at - gone).days, last["price_text"], page["price_text"], b[0] - a[0] if same else None)
            last, gone = page, None
    got = history.listing_relisted(spark, data).collect()
    assert want and len(got) == len(want)
    assert {(r.url, r.n): tuple(r)[2:] for r in got} == want


def test_edges_of_a_key_with_very_many_rows(spark):
    rows = spark.range(30_000).selectExpr("'k' as k", "id as t", "id between 10000 and 10002 as v")
    edges = sorted(tuple(r)[1:] for r in run_edges(rows, "k", ["t"], "v").collect())
    assert len(edges) < 40 and {(9999, False), (10_000, True), (10_002, True), (10_003, False)} <= set(edges)
