"""Defaults shared by the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingflow.sources import read_table

# Run time used when a job is not given one: the end of the crawl window.
DEFAULT_AS_OF = "2024-07-01T00:00:00+00:00"
# Date from which the date-based marking rule flags URLs.
DEFAULT_MARK_DATE = "2024-06-01"
# Split between an already loaded part and a new batch of raw records.
DEFAULT_SPLIT_AT = "2024-04-01T00:00:00+00:00"


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
