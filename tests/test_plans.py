"""Physical plans: no pairwise joins, and scans that read only what a job needs."""

from __future__ import annotations

import os

import pytest

from listingflow.plans import harvest, reports
from listingflow.plans import sql as SQL
from tests.conftest import data_root
from tests.oracle import job

PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str, table: str) -> list[str]:
    """ReadSchema of every scan of ``table`` in a plan."""
    return [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines()
            if "FileScan" in line and f"/{table}.parquet" in line and "ReadSchema: " in line]


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", SQL.names())
def test_no_pairwise_join(spark, small, name):
    plan = plan_text(job(name)(spark, small))
    assert not any(op in plan for op in PAIRWISE), plan


def test_frontier_reports_read_only_their_columns(spark, small):
    plan = plan_text(reports.frontier_growth_daily(spark, small))
    schemas = read_schemas(plan, "frontier")
    assert schemas and all("url:" not in s and "retrieved" not in s for s in schemas), schemas
    plan = plan_text(reports.backlog_age(spark, small))
    assert all("url:" not in s for s in read_schemas(plan, "frontier"))
    assert "PushedFilters: [IsNotNull(retrieved), EqualTo(retrieved,0)]" in plan


def test_raw_record_reports_skip_the_attributes(spark, small):
    for df in [reports.listing_age(spark, small), reports.currency_mix(spark, small)]:
        schemas = read_schemas(plan_text(df), "raw_items")
        assert schemas and all("attrs" not in s for s in schemas), schemas


def test_page_jobs_without_bodies_skip_html(spark, small):
    from listingflow.operators import frontier as FR
    from listingflow.plans.common import Tables

    plan = plan_text(FR.gone_urls(Tables(spark, small).item_pages))
    schemas = read_schemas(plan, "item_pages")
    assert schemas and all("html" not in s for s in schemas), schemas
    assert "EqualTo(status,404)" in plan
    plan = plan_text(harvest.stale_frontier(spark, small))
    assert "PushedFilters: [IsNotNull(retrieved), EqualTo(retrieved,1)" in plan
