"""The fetch stream whose state is bounded: late pages apart, one page per URL and visit, small state."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from listingflow.sources import SCHEMAS
from listingflow.sources.workspace import read_written
from listingflow.streaming import jobs as streams


@pytest.fixture(scope="module")
def pages(spark, tmp_path_factory):
    """Invented pages in eight files, one for each stretch of 20 days, with one page that comes 70 days late."""
    out = str(tmp_path_factory.mktemp("visits"))
    for k in range(8):
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=20 * k)
        urls = [("same", 0), ("same", 1), (f"only{k}", 2), *([("late", -70)] if k == 7 else [])]
        rows = [(10 * k + n, url, 1, 1, "c", "r", 200, day + dt.timedelta(days=late), "x") for n, (url, late) in enumerate(urls)]
        rows.append((10 * k + 9, f"gone{k}", 1, 1, "c", "r", 404, day, "x"))
        spark.createDataFrame(rows, SCHEMAS["item_pages"]).coalesce(1).write.mode("append").parquet(f"{out}/item_pages.parquet")
        newest = max((f for f in os.scandir(f"{out}/item_pages.parquet") if f.name.startswith("part-")), key=lambda f: f.stat().st_mtime)
        os.utime(newest.path, (1_700_000_000 + 60 * k,) * 2)
    return out


def test_late_pages_and_repeated_urls(spark, pages, tmp_path):
    root = str(tmp_path / "s")
    got = streams.fresh_fetches_stream(spark, pages, days=30, root=root, max_files=1).collect()
    late = read_written(spark, f"{root}/late", streams.FETCH_SCHEMA).collect()
    assert [r.url for r in late] == ["late"]
    assert sorted(r.url for r in got if r.url != "same") == [f"only{k}" for k in range(8)]
    # Seen every 20 days for 140 days, and forgotten once the stream is 60 days on.
    visits = sorted(r.fetched_at for r in got if r.url == "same")
    assert len(visits) == 2 and all(b - a >= dt.timedelta(days=60) for a, b in zip(visits, visits[1:]))
    assert len(streams.fresh_fetches_stream(spark, pages, days=30, root=root, max_files=1).collect()) == len(got)
