"""Device-telemetry jobs over the device status topic.

Messages are JSON objects ``{"device", "deviceType", "signal", "time"}``
keyed by device id.  Fields are read by name; a numeric string counts as a
number; a message that is not one complete JSON object yields null fields.
Type text is compared exactly, so ``DB`` and ``db`` are separate groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from feedworks import tables
from feedworks.functions.binary import utf8
from feedworks.functions.jsonfields import as_double, as_long, is_integer, with_json_fields
from feedworks.functions.text import is_blank
from feedworks.functions.times import ts_from_millis
from feedworks.operators.sketches import approx_distinct, approx_percentiles
from feedworks.operators.timeseries import HOUR_MS, gaps_over, running_offsets
from feedworks.session import run_dir
from feedworks.sinks.quality import read_split, split_by_quality

DEVICE_KEYS = ["device", "deviceType", "signal", "time"]


def device_fields(df: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add text ``value`` and typed ``device, device_type, signal, event_ms, valid``.

    The message is parsed once; ``_time_text`` keeps the raw time text for
    integer checks.
    """
    parsed = with_json_fields(df.withColumn("value", utf8(value_col)), "value", DEVICE_KEYS)
    return (parsed.select("*",
                          F.col("_j_device").alias("device"),
                          F.col("_j_deviceType").alias("device_type"),
                          as_double("_j_signal").alias("signal"),
                          as_long("_j_time").alias("event_ms"),
                          F.col("_j_time").alias("_time_text"))
                  .drop("_j_device", "_j_deviceType", "_j_signal", "_j_time"))


def _present(df: DataFrame) -> DataFrame:
    """Records with a non-null, non-empty value."""
    return df.where(F.col("msg_value").isNotNull() & (F.octet_length("msg_value") > 0))


def device_stats(feed: DataFrame, threshold: float = 30.0, rounded: bool = True,
                 count_col: str = "device_type") -> DataFrame:
    """Per device type: messages with ``signal > threshold`` and their mean signal.

    ``count_device`` counts kept messages whose ``count_col`` is not null (0 for
    the null type group); ``avg_signal`` is the mean over all kept messages,
    rounded half-up to 2 places unless ``rounded`` is false.  Every record
    counts, repeats included.  Partial aggregation before the shuffle keeps a
    hot type from concentrating raw rows in one task.
    """
    kept = device_fields(_present(feed)).where(F.col("signal") > threshold)
    avg = F.avg("signal")
    return (kept.groupBy("device_type")
                .agg(F.count(count_col).alias("count_device"),
                     (F.round(avg, 2) if rounded else avg).alias("avg_signal")))


def device_records(feed: DataFrame) -> DataFrame:
    """Whole-record decoding: one row per present message with a corrupt flag.

    ``raw`` is the value as received; ``device, device_type, signal, event_ms``
    are null when the trimmed value is not one valid JSON object.
    """
    fields = device_fields(_present(feed))
    return fields.select("topic_partition", "msg_offset", "device", "device_type",
                         "signal", "event_ms", (~F.col("valid")).alias("corrupt"),
                         F.col("value").alias("raw"))


def device_stats_typed(feed: DataFrame, threshold: float = 90.0,
                       count_col: str = "device_type",
                       observation: Observation | None = None) -> DataFrame:
    """Per type, count and unrounded mean signal over decoded records above ``threshold``.

    Corrupt messages are excluded and counted in ``observation`` (metric
    ``corrupt``) instead of failing the job.
    """
    records = device_records(feed)
    if observation is not None:
        records = records.observe(observation, F.count_if("corrupt").alias("corrupt"))
    kept = records.where(~F.col("corrupt") & (F.col("signal") > threshold))
    return (kept.groupBy("device_type")
                .agg(F.count(count_col).alias("count_device"),
                     F.avg("signal").alias("avg_signal")))


def extract_device_fields(feed: DataFrame) -> DataFrame:
    """Flatten every record into key text and typed fields by JSON path."""
    fields = device_fields(feed)
    return fields.select("topic_partition", "msg_offset", utf8("msg_key").alias("key"),
                         "device", "device_type", "signal", "event_ms")


def encode_device_messages(records: DataFrame) -> DataFrame:
    """Decoded records back to keyed JSON messages for the device topic.

    The message holds exactly ``device, deviceType, signal, time`` in that
    order, nulls written as JSON null.
    """
    good = records.where(~F.col("corrupt") & F.col("device").isNotNull())
    body = F.struct(F.col("device").alias("device"), F.col("device_type").alias("deviceType"),
                    F.col("signal").alias("signal"), F.col("event_ms").alias("time"))
    return good.select("topic_partition", "msg_offset", F.col("device").alias("msg_key"),
                       F.to_json(body, {"ignoreNullFields": "false"}).alias("msg_value"))


def device_quality(feed: DataFrame) -> DataFrame:
    """Every record with ``status``: the first failed check, else ``valid``.

    Checks in order: null_value, blank_value, malformed_json, missing_device
    (absent, null or empty), missing_type (absent or null), bad_signal (absent,
    null, not numeric or below 0), bad_time (absent or not an integer).
    """
    fields = device_fields(feed)
    status = (F.when(F.col("msg_value").isNull(), "null_value")
              .when(is_blank("value"), "blank_value")
              .when(~F.col("valid"), "malformed_json")
              .when(F.col("device").isNull() | (F.col("device") == ""), "missing_device")
              .when(F.col("device_type").isNull(), "missing_type")
              .when(F.col("signal").isNull() | (F.col("signal") < 0), "bad_signal")
              .when(~F.coalesce(is_integer("_time_text"), F.lit(False))
                    | F.col("event_ms").isNull(), "bad_time")
              .otherwise("valid"))
    return fields.withColumn("status", status)


def valid_device_messages(feed: DataFrame) -> DataFrame:
    """Records that pass every quality check, with typed fields."""
    return device_quality(feed).where(F.col("status") == "valid")


def device_feed_quarantine(feed: DataFrame, path: str) -> DataFrame:
    """Validate messages into clean and quarantine tables; return both read back."""
    cols = ["topic_partition", "msg_offset", F.when(F.col("valid"), F.col("device")).alias("device"),
            "status"]
    clean, bad = split_by_quality(device_quality(feed), path, cols)
    return read_split(feed.sparkSession, clean, bad,
                      "topic_partition INT, msg_offset BIGINT, device STRING, status STRING")


def device_silence_gaps(feed: DataFrame, min_gap_ms: int = 600_000) -> DataFrame:
    """Gaps longer than ``min_gap_ms`` between consecutive distinct event times per device."""
    fields = device_fields(feed.where(F.col("msg_value").isNotNull()))
    times = (fields.where(F.col("valid") & (F.col("device") != "")
                          & F.coalesce(is_integer("_time_text"), F.lit(False))
                          & F.col("event_ms").isNotNull())
             .select("device", F.col("event_ms").alias("t")))
    gaps = gaps_over(times, "device", "t", min_gap_ms)
    return gaps.select("device", ts_from_millis("prev_t").alias("gap_start"),
                       ts_from_millis("t").alias("gap_end"),
                       F.try_subtract("t", "prev_t").alias("gap_ms"))


def weak_signal_episodes(feed: DataFrame, weakest: float = 30.0) -> DataFrame:
    """Longest runs of event times at which a device reported a signal of ``weakest`` or less.

    Moments of a run have the same number of stronger moments before them.  That number is counted
    within hours and carried over by a summary of each hour, so no task holds all of a device and
    a run may be of any length.  Messages are placed by device and hour once, for all of this.
    """
    sent = (valid_device_messages(feed)
            .select("device", F.floor(F.col("event_ms") / HOUR_MS).alias("hour"), "event_ms", "signal")
            # Always true.  Left to a later join, it would be asked of one use only, and no shuffle be shared.
            .where("device is not null and hour is not null").repartition("device", "hour"))
    # The first record of a moment has its lowest signal.
    in_order = Window.partitionBy("device", "hour").orderBy("event_ms", "signal")
    moments = (sent.withColumn("previous", F.lag("event_ms").over(in_order))
               .where("previous is null or previous < event_ms").drop("previous")
               .withColumn("stronger", (F.col("signal") > weakest).cast("bigint")))
    placed = running_offsets(moments, "device", "event_ms", "stronger", out="before", block="hour")
    return (placed.where(F.col("stronger") == 0).groupBy("device", "before")
            .agg(F.min("event_ms").alias("start_ms"), F.max("event_ms").alias("end_ms"),
                 F.count(F.lit(1)).alias("moments"), F.min("signal").alias("lowest_signal")).drop("before"))


def first_copies(feed: DataFrame) -> DataFrame:
    """One row per byte-equal (key, value) with the lowest msg_ts of its copies.

    Copies are combined per task before the shuffle, so a message repeated
    many times costs one row per task.
    """
    return feed.groupBy("msg_key", "msg_value").agg(F.min("msg_ts").alias("msg_ts"))


def device_daily_health(feed: DataFrame, late_after_s: int = 60) -> DataFrame:
    """Per device and UTC day of event time: messages, mean/peak signal, late arrivals.

    Valid records only; byte-equal copies count once (the earliest).  A
    message is late when it was appended more than ``late_after_s`` seconds
    after its event time.  Copies are merged before parsing, so each
    distinct message is parsed once.
    """
    msgs = valid_device_messages(first_copies(feed))
    event_us = F.try_multiply("event_ms", F.lit(1000))
    late = F.try_subtract(F.unix_micros("msg_ts"), event_us) > late_after_s * 1_000_000
    return (msgs.groupBy("device", F.to_date(ts_from_millis("event_ms")).alias("day"))
                .agg(F.count("*").alias("messages"), F.avg("signal").alias("avg_signal"),
                     F.max("signal").alias("max_signal"),
                     F.count_if(late).alias("late_messages")))


def device_type_daily_summary(feed: DataFrame) -> DataFrame:
    """Per device type and UTC event day: messages, distinct devices, mean and peak signal.

    Valid messages only, byte-equal copies counted once.  Distinct devices are
    counted exactly: (type, day, device) is reduced per task first, so the
    shuffle carries at most one row per device and task.
    """
    msgs = valid_device_messages(first_copies(feed))
    day = F.to_date(ts_from_millis("event_ms"))
    per_device = (msgs.groupBy("device_type", day.alias("day"), "device")
                      .agg(F.count("*").alias("n"), F.sum("signal").alias("s"),
                           F.max("signal").alias("m")))
    return (per_device.groupBy("device_type", "day")
                      .agg(F.sum("n").alias("messages"), F.count("*").alias("devices"),
                           (F.sum("s") / F.sum("n")).alias("avg_signal"),
                           F.max("m").alias("max_signal")))


def device_type_hourly_rollup(feed: DataFrame) -> DataFrame:
    """Per device type and event hour: messages, estimated distinct devices, p50/p90 signal.

    Valid messages only, byte-equal copies counted once.  The distinct count
    and percentiles are mergeable sketches, so a busy type-hour never gathers
    its rows in one task.
    """
    msgs = valid_device_messages(first_copies(feed))
    hour = F.date_trunc("hour", ts_from_millis("event_ms"))
    return (msgs.groupBy("device_type", hour.alias("hour"))
                .agg(F.count("*").alias("messages"),
                     F.hll_sketch_estimate(F.hll_sketch_agg("device", 14)).alias("est_devices"),
                     F.percentile_approx("signal", [0.5, 0.9], 10_000).alias("_q"))
                .select("device_type", "hour", "messages", "est_devices",
                        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_distinct_devices_by_type(feed: DataFrame) -> DataFrame:
    """Estimated distinct devices per type (null type is a group)."""
    fields = device_fields(feed.where(F.col("msg_value").isNotNull()))
    kept = fields.where(F.col("valid") & F.col("device").isNotNull())
    return approx_distinct(kept, "device_type", "device", "est_devices")


def approx_signal_percentiles(feed: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of signal per device type."""
    fields = device_fields(feed.where(F.col("msg_value").isNotNull()))
    kept = fields.where(F.col("valid") & F.col("signal").isNotNull())
    return approx_percentiles(kept, "device_type", "signal",
                              {"p50": 0.5, "p90": 0.9, "p99": 0.99})


# ---- jobs over a tables folder -------------------------------------------

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "device_feed")


def run_device_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded read of the exported device topic, then ``device_stats``."""
    return device_stats(_feed(spark, folder))


def run_device_stats_typed(spark: SparkSession, folder: str) -> DataFrame:
    return device_stats_typed(_feed(spark, folder), observation=Observation("device_records"))


def run_extract_device_fields(spark: SparkSession, folder: str) -> DataFrame:
    return extract_device_fields(_feed(spark, folder))


def run_decode_device_records(spark: SparkSession, folder: str) -> DataFrame:
    return device_records(_feed(spark, folder))


def run_encode_device_messages(spark: SparkSession, folder: str) -> DataFrame:
    return encode_device_messages(device_records(_feed(spark, folder)))


def run_device_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return device_feed_quarantine(_feed(spark, folder), run_dir(spark, "device_feed_quarantine"))


def run_device_weak_signal_episodes(spark, folder):
    return weak_signal_episodes(tables.load(spark, folder, "device_feed"))


def run_device_silence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return device_silence_gaps(_feed(spark, folder))


def run_device_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    return device_daily_health(_feed(spark, folder))


def run_device_type_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return device_type_daily_summary(_feed(spark, folder))


def run_device_type_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return device_type_hourly_rollup(_feed(spark, folder))


def run_approx_distinct_devices_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_devices_by_type(_feed(spark, folder))


def run_approx_signal_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_signal_percentiles(_feed(spark, folder))



# ---- expected-result SQL (DuckDB) over the exported topic, for testing ----------

# Device messages with fields by JSON path; invalid JSON gives null fields.
DEVICE_FIELDS_SQL = r"""
WITH v AS (
  SELECT *, decode(msg_value) AS value FROM device_feed
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS valid
  FROM v
), o AS (
  SELECT *, CASE WHEN valid THEN value END AS obj FROM j
), f AS (
  SELECT *,
    obj ->> '$.device' AS device,
    obj ->> '$.deviceType' AS device_type,
    obj ->> '$.time' AS time_text,
    CASE WHEN regexp_full_match(obj ->> '$.signal',
                   '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(obj ->> '$.signal' AS DOUBLE) END AS signal
  FROM o
), d AS (
  SELECT *, CASE WHEN regexp_full_match(time_text, '[+-]?[0-9]+')
                 THEN TRY_CAST(time_text AS BIGINT) END AS event_ms
  FROM f
)
"""

DEVICE_STATS_SQL = DEVICE_FIELDS_SQL + r"""
SELECT device_type, count(device_type) AS count_device, round(avg(signal), 2) AS avg_signal
FROM d WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0 AND signal > 30
GROUP BY device_type
"""

DEVICE_STATS_TYPED_SQL = DEVICE_FIELDS_SQL + r"""
SELECT device_type, count(device_type) AS count_device, avg(signal) AS avg_signal
FROM d WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0 AND valid AND signal > 90
GROUP BY device_type
"""

STREAM_DEVICE_STATS_TYPED_SQL = DEVICE_FIELDS_SQL + r"""
SELECT device_type, count(device) AS count_device, avg(signal) AS avg_signal
FROM d WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0 AND valid AND signal > 10
GROUP BY device_type
"""

EXTRACT_DEVICE_FIELDS_SQL = DEVICE_FIELDS_SQL + r"""
SELECT topic_partition, msg_offset, decode(msg_key) AS key, device, device_type, signal, event_ms
FROM d
"""

DECODE_DEVICE_RECORDS_SQL = DEVICE_FIELDS_SQL + r"""
SELECT topic_partition, msg_offset, device, device_type, signal, event_ms,
       NOT valid AS corrupt, value AS raw
FROM d WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0
"""

# First failed check of every record.
DEVICE_QUALITY_SQL = DEVICE_FIELDS_SQL + r"""
, q AS (
  SELECT *, CASE
    WHEN msg_value IS NULL THEN 'null_value'
    WHEN regexp_full_match(value, '[ \t\n\x0B\f\r]*') THEN 'blank_value'
    WHEN NOT valid THEN 'malformed_json'
    WHEN device IS NULL OR device = '' THEN 'missing_device'
    WHEN device_type IS NULL THEN 'missing_type'
    WHEN signal IS NULL OR signal < 0 THEN 'bad_signal'
    WHEN event_ms IS NULL THEN 'bad_time'
    ELSE 'valid' END AS status
  FROM d
)
"""

DEVICE_FEED_QUARANTINE_SQL = DEVICE_QUALITY_SQL + r"""
SELECT topic_partition, msg_offset, device, status FROM q
"""

DEVICE_SILENCE_GAPS_SQL = DEVICE_FIELDS_SQL + r"""
, t AS (
  SELECT DISTINCT device, event_ms AS t FROM d
  WHERE valid AND device <> '' AND event_ms IS NOT NULL
), p AS (
  SELECT device, t, lag(t) OVER (PARTITION BY device ORDER BY t) AS prev FROM t
)
SELECT device, make_timestamp(prev * 1000) AS gap_start, make_timestamp(t * 1000) AS gap_end,
       t - prev AS gap_ms
FROM p WHERE t - prev > 600000
"""

DEVICE_DAILY_HEALTH_SQL = DEVICE_QUALITY_SQL + r"""
, m AS (
  SELECT msg_key, msg_value, any_value(device) AS device, any_value(signal) AS signal,
         any_value(event_ms) AS event_ms, min(msg_ts) AS msg_ts
  FROM q WHERE status = 'valid' GROUP BY msg_key, msg_value
)
SELECT device, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, count(*) AS messages,
       avg(signal) AS avg_signal, max(signal) AS max_signal,
       count(*) FILTER (WHERE epoch_us(msg_ts) - event_ms * 1000 > 60000000) AS late_messages
FROM m GROUP BY 1, 2
"""

MERGE_DEVICE_LATEST_STATE_SQL = DEVICE_QUALITY_SQL + r"""
SELECT device, device_type, signal, event_ms FROM q WHERE status = 'valid'
QUALIFY row_number() OVER (PARTITION BY device
          ORDER BY event_ms DESC, msg_ts DESC, topic_partition DESC, msg_offset DESC) = 1
"""

DEVICE_WINDOW_STATS_SQL = DEVICE_FIELDS_SQL + r"""
, w AS (
  SELECT make_timestamp((event_ms // 60000) * 60000 * 1000) AS window_start, device_type, signal
  FROM d WHERE valid AND event_ms IS NOT NULL AND signal IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, device_type,
       count(*) AS messages, avg(signal) AS avg_signal
FROM w GROUP BY window_start, device_type
"""

DEVICE_TYPE_DAILY_SUMMARY_SQL = DEVICE_QUALITY_SQL + r"""
, m AS (
  SELECT msg_key, msg_value, any_value(device) AS device, any_value(device_type) AS device_type,
         any_value(signal) AS signal, any_value(event_ms) AS event_ms
  FROM q WHERE status = 'valid' GROUP BY msg_key, msg_value
)
SELECT device_type, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, count(*) AS messages,
       count(DISTINCT device) AS devices, sum(signal) / count(*) AS avg_signal,
       max(signal) AS max_signal
FROM m GROUP BY 1, 2
"""

DEVICE_WEAK_SIGNAL_EPISODES_SQL = DEVICE_QUALITY_SQL + r"""
, m AS (
  SELECT device, event_ms, min(signal) AS signal FROM q WHERE status = 'valid' GROUP BY device, event_ms
), s AS (
  SELECT *, count_if(signal > 30) OVER (PARTITION BY device ORDER BY event_ms) AS before FROM m
)
SELECT device, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS moments,
       min(signal) AS lowest_signal
FROM s WHERE signal <= 30 GROUP BY device, before
"""
