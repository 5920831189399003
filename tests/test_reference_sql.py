"""Every job with reference SQL returns the same rows as DuckDB on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from listingflow.plans import sql as SQL
from tests.conftest import data_root
from tests.oracle import canon, diff, duck_rows, job, spark_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", SQL.names())
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    got = canon(spark_rows(job(name)(spark, data_dir)))
    want = canon(duck_rows(SQL.load(name), data_dir))
    assert got == want, diff(got, want)
