"""Streaming call-log jobs: the success filter and windowed station counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.binary import utf8
from feedworks.functions.delimited import field, split_fields, to_long
from feedworks.functions.times import MAX_EPOCH_MS, MIN_EPOCH_MS
from feedworks.plans.calls import CALLS_SQL, calls
from feedworks.session import run_dir
from feedworks.sinks.keyed import read_keyed_table, upsert_sink
from feedworks.streaming.runner import run_once, start, stream_table


def successful_calls(feed: DataFrame) -> DataFrame:
    """Records whose value is a six-field call with status exactly ``success``.

    Key and value pass through as received (UTF-8 text, untrimmed).
    """
    value = utf8("msg_value")
    f = split_fields(value, ",")
    ok = value.isNotNull() & (F.size(f) == 6) & (field(f, 3) == "success")
    return feed.where(ok).select(utf8("msg_key").alias("key"), value.alias("value"))


def to_topic(df: DataFrame, checkpoint: str, servers: str | None = None, topic: str | None = None,
             path: str | None = None, continuous: str | None = None):
    """Append key/value records to a Kafka topic, or to a Parquet folder without brokers.

    ``continuous`` (e.g. ``"1 second"``) runs in continuous processing mode
    with that checkpoint interval; it needs a Kafka or rate source.
    """
    trigger = {"continuous": continuous} if continuous else {"availableNow": True}
    if servers:
        return start(df, checkpoint, "append", fmt="kafka", trigger=trigger,
                     options={"kafka.bootstrap.servers": servers, "topic": topic})
    return start(df, checkpoint, "append", fmt="parquet", path=path, trigger=trigger)


def station_success_windows(feed: DataFrame, size: str = "5 minutes",
                            delay: str = "10 minutes") -> DataFrame:
    """Per station and call-time window: calls and successes, late records allowed to drop."""
    c = calls(feed).withColumn("call_ms", to_long("call_time"))
    c = c.where(F.col("call_ms").between(MIN_EPOCH_MS, MAX_EPOCH_MS))
    timed = c.withColumn("call_ts", F.timestamp_millis("call_ms")).withWatermark("call_ts", delay)
    return (timed.groupBy("station_id", F.window("call_ts", size).alias("w"))
                 .agg(F.count("*").alias("calls"),
                      F.count_if(F.col("call_status") == "success").alias("successes"))
                 .select("station_id", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "calls", "successes"))


# ---- jobs over a tables folder -------------------------------------------

def run_call_success_etl(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "call_success_etl")
    q = to_topic(successful_calls(stream_table(spark, folder, "call_feed")),
                 f"{root}/checkpoint", path=f"{root}/topic")
    q.awaitTermination()
    return spark.read.schema("key STRING, value STRING").parquet(f"{root}/topic")


def run_stream_station_success_windows(spark, folder):
    root = run_dir(spark, "stream_station_success_windows")
    stats = station_success_windows(stream_table(spark, folder, "call_feed"))
    run_once(stats, f"{root}/checkpoint", "update",
             sink=upsert_sink(f"{root}/table"))
    return read_keyed_table(spark, f"{root}/table", ["station_id", "window_start"],
                            "station_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
                            "calls BIGINT, successes BIGINT")


# ---- expected-result SQL (DuckDB) over the tables, for testing -------------------

STREAM_STATION_SUCCESS_WINDOWS_SQL = CALLS_SQL + r"""
, w AS (
  SELECT station_id, make_timestamp((call_ms // 300000) * 300000 * 1000) AS window_start,
         call_status = 'success' AS ok
  FROM c WHERE call_ms IS NOT NULL
)
SELECT station_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS calls, count(*) FILTER (WHERE ok) AS successes
FROM w GROUP BY station_id, window_start
"""
