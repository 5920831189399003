"""Loads that were stopped in their first write and run again, and attribute names that differ in case."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from listingflow.plans import load
from listingflow.sources import read_table
from listingflow.streaming import jobs as streams
from tests.conftest import data_root


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def leave_unfinished(whole: str, broken: str) -> None:
    """At ``broken`` what a write of the table ``whole`` leaves when it is stopped: some files, no success mark."""
    os.makedirs(f"{broken}/_temporary")
    files = sorted(glob.glob(f"{whole}/part-*"))
    for path in files[: max(1, len(files) // 2)]:
        shutil.copy(path, broken)


def test_insert_absent_after_a_stopped_first_write(spark, tmp_path):
    data = os.path.join(data_root(), "odd")
    want = rows(load.items_insert_absent(spark, data, target=str(tmp_path / "whole")))
    early, _ = load._split(spark, data, load.DEFAULT_SPLIT_AT)
    load.append_absent(early.repartition(6), str(tmp_path / "first"))
    leave_unfinished(str(tmp_path / "first"), str(tmp_path / "broken"))
    assert rows(load.items_insert_absent(spark, data, target=str(tmp_path / "broken"))) == want


def test_category_tables_after_a_stopped_first_write(spark, tmp_path):
    raw = read_table(spark, os.path.join(data_root(), "sf0.001"), "raw_items").filter("cat_name like 'apartments%'")
    cleaned = load.clean_items(raw)
    whole = load.load_category_tables(cleaned, str(tmp_path / "whole")).collect()
    leave_unfinished(whole[0].path, f"{tmp_path}/broken/{whole[0].cat_name}")
    again = {r.cat_name: r for r in load.load_category_tables(cleaned, str(tmp_path / "broken")).collect()}
    for r in whole:
        assert rows(spark.read.parquet(r.path)) == rows(spark.read.parquet(again[r.cat_name].path))
        assert not again[r.cat_name].dropped


def test_stream_load_after_a_stopped_batch(spark, tmp_path, monkeypatch):
    data, root = os.path.join(data_root(), "odd"), str(tmp_path / "s")
    want = rows(streams.item_load_stream(spark, data))
    write_once = streams.write_once

    def stop(df, folder):
        if "/items/" in folder:
            df.write.parquet(f"{folder}/attempt-0")
            os.remove(f"{folder}/attempt-0/_SUCCESS")
            raise RuntimeError("stopped")
        return write_once(df, folder)

    with monkeypatch.context() as m:
        m.setattr(streams, "write_once", stop)
        with pytest.raises(Exception, match="stopped"):
            streams.item_load_stream(spark, data, root=root)
    assert rows(streams.item_load_stream(spark, data, root=root)) == want


def test_attribute_names_that_differ_in_case(spark, tmp_path):
    raw = read_table(spark, os.path.join(data_root(), "sf0.001"), "raw_items").filter("cat_name = 'houses_for_sale'").limit(20)
    both = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(v).alias("value")) for n, v in (("View", "sea"), ("view", "hill"))])
    raw = raw.withColumn("attrs", both)
    assert raw.filter("item_id is not null").count()
    for root in (str(tmp_path / "t"),) * 2:
        report = load.load_category_tables(load.clean_items(raw), root).first()
        assert not report.dropped
    assert {tuple(r) for r in spark.read.parquet(report.path).select("View", "attr_view").collect()} == {("sea", "hill")}
