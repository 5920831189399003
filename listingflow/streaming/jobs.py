"""Structured Streaming forms of the harvest, the fetch dedup, fetch rates and the item load.

Every stream reads a page table as a file stream with its declared schema,
runs with a checkpoint under the shared folder, and can be stopped and
restarted: Spark's checkpoint records which files each micro-batch took, and
each sink below is idempotent per batch id, so a batch replayed after a crash
neither loses nor repeats rows.  Runs here use ``trigger(availableNow=True)``:
the stream drains what is there and stops, the same code serves a continuous
trigger.

No watermark drops late rows: the results count a late row under its own
timestamp, exactly as the batch jobs do.  State is bounded by distinct keys (URLs, hours),
not by input size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.timeutil import ts_literal, utc_ts
from listingflow.operators import items as I
from listingflow.operators import links as L
from listingflow.operators.keys import reserved_ids
from listingflow.operators.load import keep_first
from listingflow.plans.common import DEFAULT_AS_OF
from listingflow.sources import SCHEMAS, is_fetched, read_table, table_path
from listingflow.sources.frontier_log import FrontierLog
from listingflow.sources.workspace import finished_writes, read_written, run_dir, write_once

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Files taken in one micro-batch: a batch has a fixed cost, so it should hold many.
MAX_FILES = 1000


def read_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = MAX_FILES) -> DataFrame:
    """A table as a file stream with its declared schema, ``max_files`` files per batch (None: all in the first).

    The path is given as a glob matching exactly the table's name, so the
    table may be one Parquet file or a folder of them.
    """
    path = table_path(data_dir, table)
    glob = path[:-1] + "[" + path[-1] + "]"
    files = spark.readStream.schema(SCHEMAS[table])
    if max_files is not None:
        files = files.option("maxFilesPerTrigger", max_files)
    return files.parquet(glob)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- streaming harvest ------------------------------------------------------------


class FirstDiscoveries:
    """Keeps each URL's id, time of creation and first discovery, and tells what a batch makes of the URL.

    The state is that of a streaming aggregate.  It starts from the frontier, which
    comes in with the first batch, so no later batch has to look a URL up there.  A
    late link with an earlier fetch moves the URL to the context of that page.
    """

    OUTPUT = "url string, known boolean, url_id long, created_us long, cat_id int, reg_id int"

    def __init__(self, as_of_us: int):
        self.as_of_us = as_of_us

    def __call__(self, links: DataFrame, frontier: DataFrame) -> DataFrame:
        """The URLs linked in a batch, from the streams of ``page_links`` and of the frontier."""
        # All links of a batch carry its time, so a URL with two times was there before.
        found = links.select(
            "url", F.struct("fetched_at", "fetch_id", "pos", "cat_id", "reg_id").alias("link"), F.current_timestamp().alias("at")
        )
        listed = frontier.select("url", "url_id", F.unix_micros("created_at").alias("created_us"), F.lit(True).alias("listed"))
        urls = found.unionByName(listed, allowMissingColumns=True).groupBy("url").agg(
            F.max("listed").alias("listed"), F.max("url_id").alias("url_id"), F.max("created_us").alias("created_us"),
            F.min("link").alias("first"), F.min("at").alias("since"), F.max("at").alias("at"),
        )
        listed = F.col("listed").isNotNull()
        return urls.filter(F.col("at").isNotNull()).select(
            "url", (listed | (F.col("since") < F.col("at"))).alias("known"), "url_id",
            F.when(listed, F.col("created_us")).otherwise(self.as_of_us).alias("created_us"), "first.cat_id", "first.reg_id",
        )


class HarvestSink:
    """foreachBatch sink: append the URLs that a batch added or opened again to the frontier log.

    New URLs get unused ids.  A batch replayed after a stop is worked out once more,
    for its state, but not written again.
    """

    def __init__(self, log: FrontierLog):
        self.log = log
        self.next_id = log.next_id()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run = f"{batch_id:09d}"
        if run in self.log.runs():
            batch.write.format("noop").mode("overwrite").save()
            return
        rows = reserved_ids(batch, "url", self.next_id, "new_id").select(
            F.lit(run).alias("run"), "url", F.when(F.col("known"), "changed").otherwise("added").alias("change"),
            F.when(F.col("known"), F.col("url_id")).otherwise(F.col("new_id")).alias("url_id"), "cat_id", "reg_id",
            F.lit(0).alias("retrieved"), F.timestamp_micros("created_us").alias("created_at"),
        )
        highest = self.log.append(run, rows).agg(F.max("url_id")).first()[0]
        self.next_id = max(self.next_id, (highest or 0) + 1)


def run_harvest_stream(spark: SparkSession, data_dir: str, root: str, as_of=DEFAULT_AS_OF,
                       max_files: int = MAX_FILES) -> FrontierLog:
    """Drain the index-page stream into the frontier log under ``root``; return the log.

    A batch costs what its own links cost: known URLs are in the stream's state,
    which is loaded from the frontier when the stream first starts.
    """
    frontier = read_table(spark, data_dir, "frontier")
    log = FrontierLog(frontier, root)
    links = L.page_links(read_stream(spark, data_dir, "index_pages", max_files))
    as_of_us = int(utc_ts(as_of).timestamp() * 1_000_000)
    seen = FirstDiscoveries(as_of_us)(links, read_stream(spark, data_dir, "frontier", None))
    stream = seen.writeStream.outputMode("update").foreachBatch(HarvestSink(log)).option("checkpointLocation", f"{root}/_checkpoint")
    with keyed_state(spark):
        q = stream.trigger(availableNow=True).start()
    _drain(q)
    return log


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB: on disk, so that it may outgrow the memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def link_harvest_stream(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        root: str | None = None) -> DataFrame:
    """Streaming URL harvest; the frontier once the stream is drained."""
    return run_harvest_stream(spark, data_dir, root or run_dir(spark, "harvest_stream"), as_of).read()


# --- streaming fetch dedup -----------------------------------------------------------


def item_fetch_dedup_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files: int = MAX_FILES) -> DataFrame:
    """First fetched page per URL over the whole stream (smallest fetched_at, then fetch_id).

    A streaming aggregation keeps one state row per URL in the checkpoint;
    each batch appends the URLs whose first page changed.  The minimum only
    decreases, so the final answer is the minimum over the appended updates.
    """
    root = root or run_dir(spark, "fetch_dedup_stream")
    pages = read_stream(spark, data_dir, "item_pages", max_files).filter(is_fetched())
    firsts = pages.groupBy("url").agg(F.min(F.struct("fetched_at", "fetch_id")).alias("first"))
    out = f"{root}/updates"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out)

    q = (firsts.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    _drain(q)
    final = spark.read.parquet(out).groupBy("url").agg(F.min("first").alias("f"))
    return final.select("url", F.col("f.fetch_id").alias("fetch_id"), F.col("f.fetched_at").alias("fetched_at"))


# --- streaming fetch dedup with bounded state ---------------------------------------------

FETCH_SCHEMA = "url string, fetch_id long, fetched_at timestamp"


class LatenessSink:
    """foreachBatch sink: keep fetched pages that are too late apart from those in time.

    A page is late if it was fetched more than ``days`` before the newest page of the
    earlier batches.  Both kinds are written once per batch, without their bodies.
    """

    def __init__(self, spark: SparkSession, root: str, days: int):
        self.root, self.days = root, days
        on_time = read_written(spark, f"{root}/on_time", FETCH_SCHEMA)
        self.newest = on_time.agg(F.max("fetched_at")).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:09d}"
        if name in finished_writes(batch.sparkSession, f"{self.root}/on_time"):
            return  # its late pages were written before
        late = F.lit(False)
        if self.newest is not None:
            late = F.col("fetched_at") < ts_literal(self.newest) - F.make_dt_interval(F.lit(self.days))
        pages = batch.filter(is_fetched()).select("url", "fetch_id", "fetched_at", late.alias("late"))
        write_once(pages.filter("late").drop("late"), f"{self.root}/late/{name}")
        kept = write_once(pages.filter(~F.col("late")).drop("late"), f"{self.root}/on_time/{name}")
        newest = kept.agg(F.max("fetched_at")).first()[0]
        self.newest = max((t for t in (self.newest, newest) if t is not None), default=None)


def fresh_fetches_stream(spark: SparkSession, data_dir: str, days: int = 30, root: str | None = None,
                         max_files: int = MAX_FILES) -> DataFrame:
    """One fetched page per URL and visit, from an endless stream with a state that stops growing.

    Further pages of a URL within ``days`` of one that was let through are dropped.  The
    URL is forgotten when the stream has moved on by twice that, and its next page then
    counts as a new visit.  Pages more than ``days`` late are set aside in ``late`` under
    ``root``.  Two streams do this: the first takes out the late pages, the second drops
    repeated URLs.
    """
    root = root or run_dir(spark, "fresh_fetches_stream")
    _drain(read_stream(spark, data_dir, "item_pages", max_files).writeStream.foreachBatch(LatenessSink(spark, root, days))
           .option("checkpointLocation", f"{root}/_checkpoint_late").trigger(availableNow=True).start())
    in_time = spark.readStream.schema(FETCH_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(f"{root}/on_time/*/*")
    fresh = in_time.withWatermark("fetched_at", f"{days} days").dropDuplicatesWithinWatermark(["url"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        if f"{batch_id:09d}" in finished_writes(spark, f"{root}/fresh"):
            batch.write.format("noop").mode("overwrite").save()
        else:
            write_once(batch, f"{root}/fresh/{batch_id:09d}")

    with keyed_state(spark):
        q = fresh.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    _drain(q)
    return read_written(spark, f"{root}/fresh", FETCH_SCHEMA)


# --- streaming fetch rates -------------------------------------------------------------


def fetch_rate_hourly_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                             max_files: int = MAX_FILES) -> DataFrame:
    """Fetched and failed pages per source and UTC hour, from both page tables as one stream."""
    root = root or run_dir(spark, "fetch_rate_stream")
    cols = ["status", "fetched_at", "html"]
    index = read_stream(spark, data_dir, "index_pages", max_files).select(*cols).withColumn("source", F.lit("index"))
    item = read_stream(spark, data_dir, "item_pages", max_files).select(*cols).withColumn("source", F.lit("item"))
    both = index.unionByName(item)
    rates = both.groupBy("source", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count_if(is_fetched()).alias("ok"),
        F.count_if(~is_fetched()).alias("failed"),
        F.count_if(F.col("status") >= 400).alias("errors"),
    ).select("source", F.col("w.start").alias("window_start"), "ok", "failed", "errors")
    out = f"{root}/updates"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out)

    q = (rates.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    _drain(q)
    latest = spark.read.parquet(out).groupBy("source", "window_start").agg(
        F.max_by(F.struct("ok", "failed", "errors"), "batch_id").alias("c")
    )
    return latest.select("source", "window_start", "c.ok", "c.failed", "c.errors")


# --- streaming item load ------------------------------------------------------------------

LOADED_SCHEMA = "cat_name string, id string, fetch_id long, price string, address string, date_posted timestamp, fetched_at timestamp"
LOADED_COLUMNS = ["cat_name", "id", "fetch_id", "price", "address", "date_posted", "fetched_at"]


class ItemLoadSink:
    """foreachBatch sink: parse the batch, keep rejected pages, and write its first record per content id.

    Every batch has folders of its own, written once, so a batch replayed after a
    stop adds nothing, and no batch reads what earlier ones loaded.  A late row may
    come before the loaded one; ``loaded_items`` reads the earliest per key.
    """

    def __init__(self, root: str, as_of):
        self.root = root
        self.as_of = as_of

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        outcome = I.with_outcome(I.parse_item_pages(batch), self.as_of)
        pages = write_once(outcome, f"{self.root}/_staged/{batch_id}")
        rejected = pages.filter(F.col("reason").isNotNull()).select("fetch_id", "url", "reason")
        write_once(rejected.withColumn("batch_id", F.lit(batch_id)), f"{self.root}/rejected/{batch_id}")
        records = pages.filter(F.col("reason").isNull() & F.col("id").isNotNull()).select(*LOADED_COLUMNS)
        write_once(keep_first(records, ["cat_name", "id"], ["fetched_at", "fetch_id"]), f"{self.root}/items/{batch_id}")


def loaded_items(spark: SparkSession, target: str) -> DataFrame:
    """The item table: the earliest loaded record per (cat_name, id)."""
    return keep_first(read_written(spark, target, LOADED_SCHEMA), ["cat_name", "id"], ["fetched_at", "fetch_id"])


def item_load_stream(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None,
                     max_files: int = MAX_FILES) -> DataFrame:
    """Streaming item load from an empty target; the loaded records once drained."""
    root = root or run_dir(spark, "item_load_stream")
    q = (
        read_stream(spark, data_dir, "item_pages", max_files)
        .writeStream.foreachBatch(ItemLoadSink(root, as_of))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _drain(q)
    items = loaded_items(spark, f"{root}/items")
    return items.select("cat_name", "id", "fetch_id", "price", "address", "date_posted")


# --- streaming catalogue --------------------------------------------------------------


def current_listings_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files: int = MAX_FILES) -> DataFrame:
    """Each listing's newest content and whether it has gone, kept up to date while pages stream in.

    A batch leaves one row per URL: its newest accepted page and its latest 404.
    Both are maxima, so neither the order nor the split of the pages matters, and a
    batch replayed after a stop finds its rows already written.
    """
    root = root or run_dir(spark, "current_listings_stream")
    content = ["fetched_at", "fetch_id", "cat_name", "reg_id", "price", "currency", "address", "date_posted"]
    out = f"{root}/updates"

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("url").agg(F.max("page").alias("page"), F.max("gone_at").alias("gone_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        accepted = I.with_outcome(I.parse_item_pages(batch), DEFAULT_AS_OF).filter(F.col("reason").isNull())
        pages = accepted.select("url", F.struct(*content).alias("page"))
        gone = batch.filter(F.col("status") == 404).select("url", F.col("fetched_at").alias("gone_at"))
        write_once(newest(pages.unionByName(gone, allowMissingColumns=True)), f"{out}/{batch_id}")

    q = (read_stream(spark, data_dir, "item_pages", max_files).writeStream.foreachBatch(sink)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    _drain(q)
    rows = newest(spark.read.option("recursiveFileLookup", True).parquet(out)).filter(F.col("page").isNotNull())
    gone = F.coalesce(F.col("gone_at") > F.col("page.fetched_at"), F.lit(False))
    return rows.select("url", "page.fetch_id", *[f"page.{c}" for c in content if c != "fetch_id"], gone.alias("gone"))
