"""Where jobs write: a folder under the cluster's shared checkpoint directory.

The location comes from the session setting ``spark.checkpoint.dir`` (a folder
every executor can reach).  Nothing here falls back to a machine-local folder:
a session without that setting is refused.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        # A folder set at run time with SparkContext.setCheckpointDir (a uuid below it).
        current = spark.sparkContext.getCheckpointDir()
        value = current.rsplit("/", 1)[0] if current else None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: ``<shared>/listingflow/<job>/<stamp>-<uuid>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/listingflow/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/listingflow/_rdd")


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    It is computed once however often it is used, a lost executor costs no
    recomputation, and Spark knows its size when it plans a join: a small
    result is broadcast without a shuffle of the other side.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished_write(spark: SparkSession, folder: str) -> str | None:
    """The first finished attempt that ``write_once`` made under ``folder``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/attempt-*/_SUCCESS")
    done = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    paths = sorted(str(s.getPath().getParent()) for s in done or [])
    return paths[0] if paths else None


def write_once(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as a table under ``folder`` that is written by the first run to finish it.

    Every attempt has a folder of its own, so a run stopped half way is in
    nobody's way; a later run reads what was finished and writes nothing.
    """
    spark = df.sparkSession
    if finished_write(spark, folder) is None:
        df.write.parquet(f"{folder}/attempt-{uuid.uuid4().hex[:12]}")
    return spark.read.schema(df.schema).parquet(finished_write(spark, folder))


def finished_writes(spark: SparkSession, folder: str) -> dict[str, str]:
    """What ``write_once`` finished in the subfolders of ``folder``: their names and the path of each one's data."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/attempt-*/_SUCCESS")
    done = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    paths = sorted((str(s.getPath().getParent()) for s in done or []), reverse=True)
    return {path.split("/")[-2]: path for path in paths}


def read_written(spark: SparkSession, folder: str, schema: T.StructType | str, names: set[str] | None = None) -> DataFrame:
    """All finished subfolders of ``folder`` (or those named) as one table, maybe an empty one."""
    paths = [path for name, path in finished_writes(spark, folder).items() if names is None or name in names]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's Hadoop file system client."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def has_files(spark: SparkSession, table: str) -> bool:
    """Whether the Parquet table at ``table`` holds any data files.

    A first write that was stopped leaves a folder, maybe with some of its files,
    but no ``_SUCCESS``.  Those files are whole, so a job that is run again takes
    them for rows it has, and writes the rest.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/part-*")
    return bool(pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern))
