"""Streaming device-telemetry jobs over the device topic."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.binary import utf8
from feedworks.functions.times import ts_from_millis
from feedworks.plans.devices import device_fields, device_records, valid_device_messages
from feedworks.session import drop_stage, is_folder, materialize, run_dir
from feedworks.sinks.keyed import (
    latest_per_key, read_keyed_table, read_snapshot, snapshot_sink, upsert_sink)
from feedworks.streaming.runner import run_once, stream_table

STATS_SCHEMA = "device_type STRING, count_device BIGINT, avg_signal DOUBLE"
# There is one row of state per device type, so more partitions only cost time in every trigger.
STATS_STATE_PARTITIONS = 2


def running_device_stats(feed: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Running per-type count and mean signal (2 places) of messages above ``threshold``."""
    present = feed.where(F.col("msg_value").isNotNull() & (F.octet_length("msg_value") > 0))
    kept = device_fields(present).where(F.col("signal") > threshold)
    return (kept.groupBy("device_type")
                .agg(F.count("device_type").alias("count_device"),
                     F.round(F.avg("signal"), 2).alias("avg_signal")))


DEVICE_STATS_SQL = """
SELECT device_type, count(device_type) AS count_device, round(avg(signal), 2) AS avg_signal
FROM {view} WHERE signal > {threshold} GROUP BY device_type
"""


def running_device_stats_sql(feed: DataFrame, view: str, threshold: float = 30.0) -> DataFrame:
    """The same statistics written in SQL over a temporary view of decoded messages."""
    present = feed.where(F.col("msg_value").isNotNull() & (F.octet_length("msg_value") > 0))
    device_fields(present).createOrReplaceTempView(view)
    return feed.sparkSession.sql(DEVICE_STATS_SQL.format(view=view, threshold=threshold))


def stream_device_stats(feed: DataFrame, table: str, checkpoint: str, sql_view: str | None = None) -> DataFrame:
    """Complete-mode device statistics, each trigger's result replacing ``table``."""
    stats = running_device_stats_sql(feed, sql_view) if sql_view else running_device_stats(feed)
    run_once(stats, checkpoint, "complete", sink=snapshot_sink(table), state_partitions=STATS_STATE_PARTITIONS)
    return read_snapshot(feed.sparkSession, table, STATS_SCHEMA)


def each_batch(handler: Callable[[DataFrame, int], None]):
    """foreachBatch adapter calling ``handler(result, batch_id)`` for non-empty results only."""
    def call(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            handler(batch, batch_id)
    return call


def running_device_stats_typed(feed: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Running per-type count (non-null device field) and exact mean of decoded records."""
    records = device_records(feed).observe("device_records_stream",
                                           F.count_if("corrupt").alias("corrupt"))
    kept = records.where(~F.col("corrupt") & (F.col("signal") > threshold))
    return kept.groupBy("device_type").agg(F.count("device").alias("count_device"),
                                           F.avg("signal").alias("avg_signal"))


def device_window_stats(feed: DataFrame, size: str = "1 minute", delay: str = "10 minutes") -> DataFrame:
    """Per one-minute event-time window and type: messages and mean signal, with lateness."""
    f = device_fields(feed.where(F.col("msg_value").isNotNull()))
    usable = f.where(F.col("valid") & F.col("event_ms").isNotNull() & F.col("signal").isNotNull()
                     & F.col("_time_text").rlike("^[+-]?[0-9]+$"))
    timed = (usable.withColumn("event_ts", ts_from_millis("event_ms"))
                   .where(F.col("event_ts").isNotNull()).withWatermark("event_ts", delay))
    return (timed.groupBy(F.window("event_ts", size).alias("w"), "device_type")
                 .agg(F.count("*").alias("messages"), F.avg("signal").alias("avg_signal"))
                 .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "device_type", "messages", "avg_signal"))


KEPT_MESSAGES = ("msg_key BINARY, msg_value BINARY, topic_partition INT, msg_offset BIGINT, "
                 "msg_ts TIMESTAMP")


def _same_message(a: str, b: str) -> Column:
    """Byte-equal key and value; null keys equal each other."""
    return (F.col(f"{a}.msg_key").eqNullSafe(F.col(f"{b}.msg_key"))
            & (F.col(f"{a}.msg_value") == F.col(f"{b}.msg_value")))


def first_copies_sink(path: str, within: str = "1 hour"):
    """A ``foreachBatch`` function storing the earliest copy of each re-sent message.

    Copies (byte-equal key and value) sent up to ``within`` after a kept one, or
    before one kept by an earlier trigger, are dropped.  What earlier triggers
    kept around the batch's own times is the only state, read back from ``path``.
    Each pass keeps the first copy of every message and goes on with the copies
    sent more than ``within`` later, so a message is never gathered in one task
    however often it was sent.  A retried batch overwrites its own folder.
    """
    span = F.expr(f"INTERVAL {within}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        names = [f.split()[0] for f in KEPT_MESSAGES.split(", ")]
        rest = batch.where(F.col("msg_value").isNotNull()).select(*names)
        times = rest.agg(F.min("msg_ts").alias("first"), F.max("msg_ts").alias("last")).first()
        if is_folder(spark, path) and times["first"] is not None:
            kept = (spark.read.schema(f"{KEPT_MESSAGES}, batch_id BIGINT").parquet(path)
                    .where((F.col("batch_id") < batch_id)
                           & F.col("msg_ts").between(F.lit(times["first"]) - span, F.lit(times["last"]) + span)))
            near = F.col("r.msg_ts").between(F.col("k.msg_ts") - span, F.col("k.msg_ts") + span)
            rest = rest.alias("r").join(kept.alias("k"), _same_message("r", "k") & near, "left_anti")
        found = []
        while True:
            sent = F.struct("msg_ts", "topic_partition", "msg_offset")
            first = materialize(rest.groupBy("msg_key", "msg_value").agg(F.min(sent).alias("sent"))
                                .select("msg_key", "msg_value", "sent.*").select(*names), "first_copies")
            found.append(first)
            later = materialize(
                rest.alias("r").join(first.alias("f"), _same_message("r", "f"))
                .where(F.col("r.msg_ts") > F.col("f.msg_ts") + span).select("r.*"), "later_copies")
            if later.isEmpty():
                break
            rest = later
        (reduce(DataFrame.unionByName, found).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
        for stage in found:
            drop_stage(stage)
    return write


def stream_first_copies(feed: DataFrame, table: str, checkpoint: str, within: str = "1 hour") -> DataFrame:
    """Run ``first_copies_sink`` over a device stream and read what it kept, as text."""
    spark = feed.sparkSession
    run_once(feed, checkpoint, "append", sink=first_copies_sink(table, within))
    kept = (spark.read.schema(KEPT_MESSAGES).parquet(table) if is_folder(spark, table)
            else spark.createDataFrame([], KEPT_MESSAGES))
    return kept.select("topic_partition", "msg_offset", "msg_ts", utf8("msg_key").alias("key"),
                       utf8("msg_value").alias("value"))


LATEST_STATE = ("device STRING, device_type STRING, signal DOUBLE, event_ms BIGINT, "
                "msg_ts TIMESTAMP, topic_partition INT, msg_offset BIGINT")
# A reading is newer by event time, then by when and where it was sent.
READING_ORDER = ["event_ms", "msg_ts", "topic_partition", "msg_offset"]


def latest_device_state(feed: DataFrame) -> DataFrame:
    """Running latest reading per device, with the columns that order readings."""
    names = [f.split()[0] for f in LATEST_STATE.split(", ")]
    return latest_per_key(valid_device_messages(feed).select(*names), ["device"], READING_ORDER)


def merge_latest_state(feed: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Merge a device stream into the table of latest readings and read the table.

    Stored rows keep their order columns, so an older reading never replaces a
    newer one, even when a run starts again with a new checkpoint.
    """
    run_once(latest_device_state(feed), checkpoint, "update", sink=upsert_sink(table))
    state = read_keyed_table(feed.sparkSession, table, ["device"], LATEST_STATE, READING_ORDER)
    return state.select("device", "device_type", "signal", "event_ms")


# ---- jobs over a tables folder -------------------------------------------

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "device_feed")


def run_stream_device_stats_sql(spark, folder):
    root = run_dir(spark, "stream_device_stats_sql")
    view = "device_messages_" + root.rsplit("/", 1)[-1][:8]
    return stream_device_stats(_feed(spark, folder), f"{root}/table", f"{root}/checkpoint", sql_view=view)


def run_stream_device_stats_each_batch(spark, folder):
    root = run_dir(spark, "stream_device_stats_each_batch")
    calls = f"{root}/calls"

    def record(result: DataFrame, batch_id: int) -> None:
        result.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
              .write.mode("overwrite").parquet(f"{calls}/batch_id={batch_id}")

    run_once(running_device_stats(_feed(spark, folder)), f"{root}/checkpoint", "complete",
             sink=each_batch(record))
    got = spark.read.schema(STATS_SCHEMA + ", batch_id BIGINT").parquet(calls)
    last = got.agg(F.max("batch_id")).scalar()
    return got.where(F.col("batch_id") == last).select("device_type", "count_device", "avg_signal")


def run_stream_device_stats_typed(spark, folder):
    root = run_dir(spark, "stream_device_stats_typed")
    stats = running_device_stats_typed(_feed(spark, folder))
    run_once(stats, f"{root}/checkpoint", "complete", sink=snapshot_sink(f"{root}/table"))
    return read_snapshot(spark, f"{root}/table", STATS_SCHEMA)


def run_stream_device_window_stats(spark, folder):
    root = run_dir(spark, "stream_device_window_stats")
    stats = device_window_stats(_feed(spark, folder))
    run_once(stats, f"{root}/checkpoint", "update",
             sink=upsert_sink(f"{root}/table"))
    return read_keyed_table(spark, f"{root}/table", ["window_start", "device_type"],
                            "window_start TIMESTAMP, window_end TIMESTAMP, device_type STRING, "
                            "messages BIGINT, avg_signal DOUBLE")


def run_stream_device_message_dedup(spark, folder):
    root = run_dir(spark, "stream_device_message_dedup")
    return stream_first_copies(_feed(spark, folder), f"{root}/table", f"{root}/checkpoint")


def run_merge_device_latest_state(spark, folder):
    root = run_dir(spark, "merge_device_latest_state")
    return merge_latest_state(_feed(spark, folder), f"{root}/table", f"{root}/checkpoint")
