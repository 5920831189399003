"""Versioned snapshots of a table on plain Parquet, with a commit log.

Parquet tables refuse MERGE/UPDATE/DELETE, and a job cannot overwrite the path
it reads.  So every change writes a complete new version into its own folder
(``v=000001-<attempt>`` ...) and then commits it as one small file in
``_commits``, named for the version.  A version exists only once that file does:
a run stopped half way leaves an uncommitted folder that no reader ever opens,
and the next attempt writes a folder of its own.  Nothing is deleted or
overwritten; earlier versions stay readable for audits and roll-backs.

The commit file is moved into place only if there is none of that name, which
the file system decides, so of two writers of one version exactly one wins; the
other gets ``ConcurrentCommitError`` and its folder is never read.  A commit
carries forward the highest id ever used, so the ids of deleted rows are not
given out again, and the last streaming batch.  Finding the latest version
lists the file names and reads one file.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.sources.workspace import path_exists

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("note", T.StringType()),
    T.StructField("max_id", T.LongType()),
])

_COMMIT_FILE = re.compile(r"v=(\d+)\.json")


class ConcurrentCommitError(RuntimeError):
    """Another writer committed the same version first; the caller may retry on the new version."""


@dataclass
class Commit:
    version: int
    path: str
    rows: int | None
    inserted: int | None
    updated: int | None
    max_id: int | None
    last_batch: int | None = None


class SnapshotStore:
    """A table kept as numbered full snapshots under ``root``; ``key`` names its serial id, if it has one."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None, key: str | None = None):
        self.key = key
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        # Committed versions seen so far.  A committed version never changes,
        # so reading it again needs no pass over the commit log.
        self._seen: dict[int, Commit] = {}

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def history(self) -> DataFrame:
        """Every committed version, oldest first."""
        if not path_exists(self.spark, self.commits_path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).json(self.commits_path).orderBy("version")

    def _file(self, name: str):
        """A commit file and its file system, through the cluster's Hadoop client."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.commits_path}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _last(self) -> Commit | None:
        """The latest commit."""
        if not path_exists(self.spark, self.commits_path):
            return None
        folder, fs = self._file("")
        names = [_COMMIT_FILE.fullmatch(s.getPath().getName()) for s in fs.listStatus(folder)]
        versions = [int(m[1]) for m in names if m]
        if not versions:
            return None
        path, fs = self._file(f"v={max(versions):06d}.json")
        stream = fs.open(path)
        try:
            row = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        c = Commit(*(row.get(k) for k in ("version", "path", "rows", "inserted", "updated", "max_id", "last_batch")))
        self._seen[c.version] = c
        return c

    def last_commit(self) -> Commit | None:
        """The latest committed version with its recorded counts."""
        return self._last()

    def current_version(self) -> int | None:
        last = self._last()
        return None if last is None else last.version

    def has_batch(self, batch_id: int) -> bool:
        """Whether a streaming batch is committed; batches are committed in their order."""
        last = self._last()
        return last is not None and last.last_batch is not None and last.last_batch >= batch_id

    def read(self, version: int | None = None) -> DataFrame:
        """A committed version (default: the latest)."""
        if version is None:
            last = self._last()
            if last is None:
                raise FileNotFoundError(f"no committed snapshot under {self.root}")
            path = last.path
        elif version in self._seen:
            path = self._seen[version].path
        else:
            rows = self.history().filter(F.col("version") == version).select("path").collect()
            if not rows:
                raise FileNotFoundError(f"version {version} not committed under {self.root}")
            path = rows[0].path
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def _append_commit(self, version: int, path: str, batch_id: int | None, rows: int | None,
                       inserted: int | None, updated: int | None, note: str, max_id: int | None = None,
                       last_batch: int | None = None) -> None:
        """Commit ``path`` as ``version``, or raise if that version exists."""
        row = {
            "version": version, "path": path, "committed_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
            "batch_id": batch_id, "rows": rows, "inserted": inserted, "updated": updated, "note": note,
            "max_id": max_id, "last_batch": last_batch,
        }
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        draft, fs = self._file(f".{uuid.uuid4().hex}")
        final, _ = self._file(f"v={version:06d}.json")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(row).encode()))
        out.close()
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        never_over = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            files.rename(fs.makeQualified(draft), fs.makeQualified(final), never_over)
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in str(error.java_exception):
                raise
            fs.delete(draft, False)
            raise ConcurrentCommitError(
                f"version {version} under {self.root} was committed by another writer; "
                f"{path} is not part of the table"
            ) from None
        self._seen[version] = Commit(version, path, rows, inserted, updated, max_id, last_batch)

    def _highest_id(self, last: Commit | None) -> int | None:
        """The highest id used up to ``last``; read from the data only if no commit recorded it."""
        if last is None or self.key is None or last.max_id is not None:
            return last.max_id if last else None
        return self.read(last.version).agg(F.max(self.key)).first()[0]

    def register_base(self, path: str, note: str = "base") -> int:
        """Record an existing dataset as version 0 without copying it."""
        current = self.current_version()
        if current is not None:
            return current
        self._append_commit(0, path, None, None, None, None, note)
        return 0

    def commit(self, df: DataFrame, *, batch_id: int | None = None, note: str = "",
               counts: dict[str, F.Column] | None = None) -> tuple[int, dict]:
        """Write ``df`` as the next version and commit it.

        ``counts`` are aggregate expressions observed while the snapshot is
        written (no second pass over the data); their values are returned and
        stored in the commit row when named ``rows``, ``inserted``, ``updated``
        or ``max_id``.
        """
        last = self.current_version()
        version = 1 if last is None else last + 1
        before = self._seen.get(last)
        used = self._highest_id(before)
        path = f"{self.root}/v={version:06d}-{uuid.uuid4().hex[:8]}"
        metrics: dict = {}
        out = df
        obs = None
        if counts:
            obs = Observation(f"snapshot_{version}")
            out = df.observe(obs, *[expr.alias(name) for name, expr in counts.items()])
        out.write.mode("errorifexists").parquet(path)
        if obs is not None:
            metrics = dict(obs.get)
        self._append_commit(version, path, batch_id, metrics.get("rows"), metrics.get("inserted"),
                            metrics.get("updated"), note,
                            max((i for i in (used, metrics.get("max_id")) if i is not None), default=None),
                            batch_id if batch_id is not None else before.last_batch if before else None)
        return version, metrics
