"""Listing-link resolution agrees with RFC 3986 resolution from the standard library."""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql import functions as F

from listingflow import constants as K
from listingflow.functions import urls as U

# Made-up link texts covering every reference form.
VALID = [
    "123", "123/", "123?ref=top", "123?lang=en", "./123", "../x", "../../a/b", "../../../../x",
    "/abs/p", "//other.example/p?q", "?q=1", "#frag", "", "a/./b/../c", "a/b/..", "a/b/.",
    "123#f", "%41bc",
]
INVALID = ["a b", "%zz", "1:2", 'a"b', "x#y#z", "üml"]


def test_valid_references_match_urljoin(spark):
    df = spark.createDataFrame([(t,) for t in VALID], "t string")
    got = {r.t: r.u for r in df.select("t", U.resolve_item_link(F.col("t")).alias("u")).collect()}
    for t in VALID:
        assert got[t] == urljoin(K.ITEM_BASE, t), t


def test_absolute_reference_removes_dot_segments(spark):
    # RFC 3986 5.2.2 removes dot segments of an absolute reference too; urljoin
    # returns such a reference unchanged when its scheme differs from the base.
    # Empty segments stay, where urljoin drops them.
    df = spark.createDataFrame([("http://x.example/a/../b",), ("a//b",)], "t string")
    got = [r.u for r in df.select(U.resolve_item_link(F.col("t")).alias("u")).collect()]
    assert got == ["http://x.example/b", K.ITEM_BASE + "a//b"]


def test_general_resolution_matches_fast_path(spark):
    df = spark.createDataFrame([(t,) for t in VALID], "t string")
    rows = df.select(U.resolve_reference(F.col("t")).alias("a"), U.resolve_item_link(F.col("t")).alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_invalid_references_resolve_to_null(spark):
    df = spark.createDataFrame([(t,) for t in INVALID], "t string")
    assert [r.u for r in df.select(U.resolve_item_link(F.col("t")).alias("u")).collect()] == [None] * len(INVALID)


def test_page_links_dedupe_and_rank(spark):
    html = ('<a href="/en/item/1">x</a><a href="/en/item/2?ref=top"></a><a href="/en/item/1">y</a>'
            '<a href="/EN/item/3"></a><a href="/en/item/./1"></a><a href="/en/item/4/"></a>')
    df = spark.createDataFrame([(html,)], "html string")
    links = df.select(U.resolved_item_links(F.col("html")).alias("l")).first().l
    assert links == [K.ITEM_BASE + "1", K.ITEM_BASE + "2?ref=top", K.ITEM_BASE + "4/"]


def test_next_link_first_match(spark):
    html = '<a href="/en/c/2?n=1">Next ></a> <a href="/en/c/9">Next ></a>'
    df = spark.createDataFrame([(html,), ("<p>none</p>",)], "html string")
    got = [r.n for r in df.select(U.next_link(F.col("html")).alias("n")).collect()]
    assert got == [K.SITE + "/en/c/2?n=1", None]
