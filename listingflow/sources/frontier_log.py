"""The frontier as a given table and the changes that runs have made to it since.

A run appends only the URLs it changed, in a folder of its own that is written
once; a run stopped half way leaves nothing that is read.  The frontier as of any
run is the newest change per URL over the base.  ``compact`` writes it out as a
new base, after which reading starts from there.  Nothing is rewritten or
deleted, so every earlier state stays readable.

Runs are named so that text order is their order: ISO dates or padded numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.sources.tables import SCHEMAS
from listingflow.sources.workspace import finished_writes, read_written, write_once

CHANGE_SCHEMA = (
    "run string, url string, change string, url_id long, cat_id int, reg_id int, retrieved int, created_at timestamp"
)
CHANGE_COLUMNS = [field.split()[0] for field in CHANGE_SCHEMA.split(", ")]
_FRONTIER = SCHEMAS["frontier"].names


class FrontierLog:
    """A frontier under ``root`` that starts from the table ``base``.

    A change holds the whole row after it: 'added', 'changed', or 'removed'.  Only
    one of a URL's changes needs to carry its ``url_id``.
    """

    def __init__(self, base: DataFrame, root: str):
        self.spark = base.sparkSession
        self.base = base.select(*_FRONTIER)
        self.root = root.rstrip("/")

    def runs(self) -> list[str]:
        """Names of the finished appends, each that of its last run."""
        return sorted(finished_writes(self.spark, f"{self.root}/changes"))

    def append(self, run: str, changes: DataFrame) -> DataFrame:
        """The changes of all runs up to ``run``, written unless they are there already."""
        return write_once(changes.select(*CHANGE_COLUMNS), f"{self.root}/changes/{run}")

    def changes(self, after: str = "", upto: str | None = None) -> DataFrame:
        """The changes of the runs later than ``after``, and not later than ``upto``."""
        runs = self.runs()
        # A folder may hold several runs: the last one needed is the first that reaches ``upto``.
        ends = next((k for k, run in enumerate(runs) if upto is not None and run >= upto), len(runs))
        rows = read_written(self.spark, f"{self.root}/changes", CHANGE_SCHEMA, {r for r in runs[: ends + 1] if r > after})
        rows = rows.filter(F.col("run") > after)
        return rows if upto is None else rows.filter(F.col("run") <= upto)

    def _base(self, upto: str | None) -> tuple[str, DataFrame]:
        """The newest base that is not later than ``upto``, and the run it was made after."""
        bases = finished_writes(self.spark, f"{self.root}/bases")
        usable = [run for run in bases if upto is None or run <= upto]
        if not usable:
            return "", self.base
        return max(usable), self.spark.read.schema(SCHEMAS["frontier"]).parquet(bases[max(usable)])

    def read(self, upto: str | None = None) -> DataFrame:
        """The frontier after the run ``upto`` (default: the latest)."""
        after, base = self._base(upto)
        row = F.struct("change", "cat_id", "reg_id", "retrieved", "created_at")
        # Ids only grow, so that of a URL added again after its removal is its highest.
        newest = self.changes(after, upto).groupBy("url").agg(F.max_by(row, "run").alias("r"), F.max("url_id").alias("url_id"))
        rest = base.join(newest.select("url"), "url", "left_anti").select(*_FRONTIER)
        kept = newest.filter(F.col("r.change") != "removed").select("url", "url_id", "r.*").select(*_FRONTIER)
        return rest.unionByName(kept)

    def compact(self) -> DataFrame:
        """The latest frontier, written as the base from which it is read from now on."""
        runs = self.runs()
        if not runs:
            return self.base
        return write_once(self.read(runs[-1]), f"{self.root}/bases/{runs[-1]}")

    def next_id(self) -> int:
        """An id above all that were ever used; reads one column."""
        _, base = self._base(None)
        used = [df.agg(F.max("url_id")).first()[0] for df in (base, self.changes())]
        return max((i for i in used if i is not None), default=0) + 1
