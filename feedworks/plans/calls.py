"""Call-log jobs over the station call topic.

A call message is ``stationId,callOut,callIn,callStatus,callTime,duration``
keyed by station.  A value is a call when, trimmed and with trailing commas
removed, it splits on ``,`` into exactly six fields; fields are kept as
written unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedworks import tables
from feedworks.functions.binary import utf8
from feedworks.functions.computed import with_computed
from feedworks.functions.delimited import field, is_integer_text, split_fields, to_long
from feedworks.functions.text import NON_WS, is_blank, trim_ws
from feedworks.functions.times import MAX_EPOCH_MS, MIN_EPOCH_MS, ts_from_millis
from feedworks.operators import relational as rel
from feedworks.operators.custom_agg import top_k_per_group
from feedworks.operators.graph import connected_components, link_ranks
from feedworks.operators.placement import partition_load
from feedworks.operators.sketches import approx_distinct
from feedworks.session import materialize, run_dir, work_dir
from feedworks.sinks.files import can_join_files, join_part_files
from feedworks.sinks.quality import read_split, split_by_quality
from feedworks.sources.topic import decode_messages

CALL_FIELDS = ["station_id", "caller", "callee", "call_status", "call_time", "duration"]
CALL_STATUSES = ["success", "fail", "busy", "barring"]


def call_fields(feed: DataFrame) -> DataFrame:
    """Add text ``value``, the field array ``_f`` and its size ``_n``."""
    with_value = with_computed(feed, {"value": utf8("msg_value")})
    with_f = with_computed(with_value, {"_f": split_fields("value", ",")})
    return with_f.withColumn("_n", F.size("_f"))


def calls(feed: DataFrame) -> DataFrame:
    """Records whose value is a six-field call, with the fields as text columns."""
    parsed = call_fields(feed).where(F.col("_n") == 6)
    return parsed.select("*", *[field("_f", i).alias(name) for i, name in enumerate(CALL_FIELDS)])


def calls_with_duration(feed: DataFrame) -> DataFrame:
    """Calls whose duration field is a base-10 integer, with ``duration_ms``."""
    c = calls(feed).withColumn("duration_ms", to_long("duration"))
    return c.where(F.col("duration_ms").isNotNull())


def call_duration_by_station(feed: DataFrame) -> DataFrame:
    """Total duration per station over every call record, in 64 bits."""
    return (calls_with_duration(feed).groupBy("station_id")
            .agg(F.sum("duration_ms").alias("total_duration")))


def total_call_duration(feed: DataFrame) -> DataFrame:
    """One row: total duration of all call records (null when there is none)."""
    return calls_with_duration(feed).agg(F.sum("duration_ms").alias("total_duration"))


def top_k_call_durations(feed: DataFrame, k: int = 10) -> DataFrame:
    """The k longest durations, repeats kept, in descending order."""
    durations = calls_with_duration(feed).select(F.col("duration_ms").alias("duration"))
    return rel.top_k(durations, "duration", k)


def bottom_k_call_durations(feed: DataFrame, k: int = 10) -> DataFrame:
    """The k shortest durations, repeats kept, in ascending order."""
    durations = calls_with_duration(feed).select(F.col("duration_ms").alias("duration"))
    return rel.bottom_k(durations, "duration", k)


def call_duration_seconds(feed: DataFrame) -> DataFrame:
    """Each call's duration rescaled to seconds; station key unchanged."""
    return calls_with_duration(feed).select(
        "station_id", (F.col("duration_ms") / F.lit(1000.0)).alias("duration_s"))


def format_call_times(feed: DataFrame) -> DataFrame:
    """Epoch-ms call times as ``yyyyMMddHHmmss`` and ``yyyy-MM-dd HH:mm:ss`` UTC text."""
    c = calls(feed).withColumn("call_ms", to_long("call_time")).where(F.col("call_ms").isNotNull())
    ts = F.when(F.col("call_ms").between(MIN_EPOCH_MS, MAX_EPOCH_MS),
                F.timestamp_millis("call_ms"))
    return c.select("call_ms", F.date_format(ts, "yyyyMMddHHmmss").alias("compact"),
                    F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("readable"))


def _numbers(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    c = calls(feed)
    return (c.select(F.col("caller").alias("number")),
            c.select(F.col("callee").alias("number")))


def callers_union_callees(feed: DataFrame) -> DataFrame:
    """Distinct non-empty numbers seen as caller or callee."""
    outs, ins = _numbers(feed)
    return rel.union_distinct(outs, ins).where(F.col("number") != "")


def callers_and_callees(feed: DataFrame) -> DataFrame:
    """Distinct non-empty numbers that both place and receive calls."""
    outs, ins = _numbers(feed)
    return rel.intersect(outs.where(F.col("number") != ""), ins)


def callers_never_called(feed: DataFrame) -> DataFrame:
    """Caller entries (repeats kept) whose number is never a callee; null-safe."""
    outs, ins = _numbers(feed)
    return rel.subtract(outs, ins.distinct(), ["number"]).select(F.col("number").alias("caller"))


def encode_call_records(records: DataFrame) -> DataFrame:
    """Parsed call records to station-keyed, comma-joined messages.

    Null fields are written as empty text, so every value has five commas.
    """
    parts = [F.coalesce(F.col(c), F.lit("")) for c in CALL_FIELDS]
    return records.select(F.col("station_id").alias("msg_key"),
                          F.concat_ws(",", *parts).alias("msg_value"))


def first_call_records(feed: DataFrame, n: int = 20) -> DataFrame:
    """The first n records by partition and offset, key and value as text."""
    ordered = rel.first_rows(feed, n, ["topic_partition", "msg_offset"])
    return ordered.select("topic_partition", "msg_offset", utf8("msg_key").alias("key"),
                          utf8("msg_value").alias("value"))


def station_hourly_call_report(feed: DataFrame) -> DataFrame:
    """Per station and UTC hour: distinct calls, successes, success rate, talk time.

    Calls with identical trimmed value text count once.
    """
    c = (calls(feed)
         .withColumn("call_ms", to_long("call_time"))
         .withColumn("duration_ms", to_long("duration"))
         .where(F.col("call_ms").between(MIN_EPOCH_MS, MAX_EPOCH_MS)
                & F.col("duration_ms").isNotNull())
         .withColumn("trimmed", trim_ws("value")))
    ok = F.lower(trim_ws("call_status")) == "success"
    hour = F.date_trunc("hour", F.timestamp_millis("call_ms"))
    # Every selected column is a function of the trimmed text, so a plain
    # distinct (a hash aggregate on the keys) removes the repeats.
    distinct_calls = c.select("trimmed", "station_id", hour.alias("hour"), ok.alias("ok"),
                              "duration_ms").distinct()
    ok = F.col("ok")
    return (distinct_calls.groupBy("station_id", "hour")
            .agg(F.count("*").alias("calls"), F.count_if(ok).alias("successes"),
                 F.sum(F.when(ok, F.col("duration_ms")).otherwise(0)).alias("total_duration"))
            .withColumn("success_rate", F.col("successes") / F.col("calls"))
            .select("station_id", "hour", "calls", "successes", "success_rate",
                    "total_duration"))


def station_daily_failures(feed: DataFrame) -> DataFrame:
    """Per station and UTC call day: distinct valid calls, failures by status, failure rate.

    Valid calls only (see ``call_quality``); identical normalized values count
    once.  ``failure_rate`` is (fail + busy + barring) / calls.
    """
    valid = call_quality(feed).where(F.col("status") == "valid")
    status = F.lower(trim_ws(field("_f", 3)))
    day = F.to_date(ts_from_millis(field("_f", 4).try_cast("bigint")))
    distinct_calls = valid.select(F.array_join("_f", ",").alias("norm"), "station_id",
                                  day.alias("day"), status.alias("s")).distinct()
    return (distinct_calls.groupBy("station_id", "day")
            .agg(F.count("*").alias("calls"),
                 F.count_if(F.col("s") == "fail").alias("failed"),
                 F.count_if(F.col("s") == "busy").alias("busy"),
                 F.count_if(F.col("s") == "barring").alias("barred"))
            .withColumn("failure_rate",
                        (F.col("failed") + F.col("busy") + F.col("barred")) / F.col("calls")))


def approx_distinct_callers_by_station(feed: DataFrame) -> DataFrame:
    """Estimated distinct calling numbers per station."""
    return approx_distinct(calls(feed), "station_id", "caller", "est_callers")


def top3_durations_per_station(feed: DataFrame, k: int = 3) -> DataFrame:
    """Each station's k longest durations, descending, via a mergeable aggregate."""
    c = calls_with_duration(feed).select("station_id", "duration_ms")
    return top_k_per_group(c, "station_id", "duration_ms", k, out="top_durations")


def call_quality(feed: DataFrame) -> DataFrame:
    """Every record with ``status``: the first failed check, else ``valid``.

    Checks: null_value, blank_value, bad_field_count (not six fields),
    bad_status (4th field trimmed and lower-cased not a known status),
    bad_time (5th field not an integer), bad_duration (6th not an integer).
    """
    f = call_fields(feed)
    status = (F.when(F.col("msg_value").isNull(), "null_value")
              .when(is_blank("value"), "blank_value")
              .when(F.col("_n") != 6, "bad_field_count")
              .when(~F.lower(trim_ws(field("_f", 3))).isin(CALL_STATUSES), "bad_status")
              .when(~is_integer_text(field("_f", 4)), "bad_time")
              .when(~is_integer_text(field("_f", 5)), "bad_duration")
              .otherwise("valid"))
    return f.select("*", F.when(F.col("_n") == 6, field("_f", 0)).alias("station_id"),
                    status.alias("status"))


def call_feed_quarantine(feed: DataFrame, path: str) -> DataFrame:
    """Validate records into clean and quarantine tables; return both read back."""
    cols = ["topic_partition", "msg_offset", "station_id", "status"]
    clean, bad = split_by_quality(call_quality(feed), path, cols)
    return read_split(feed.sparkSession, clean, bad,
                      "topic_partition INT, msg_offset BIGINT, station_id STRING, status STRING")


def landed_calls(feed: DataFrame) -> DataFrame:
    """Valid calls, de-duplicated on their normalized value and typed."""
    valid = call_quality(feed).where(F.col("status") == "valid")
    call_ms = field("_f", 4).try_cast("bigint")
    ts = F.when(call_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(call_ms))
    # The fields are functions of the normalized value, so distinct rows of
    # (value, fields) are distinct calls.
    typed = valid.select(F.array_join("_f", ",").alias("norm"),
                         field("_f", 0).alias("station_id"), field("_f", 1).alias("caller"),
                         field("_f", 2).alias("callee"),
                         F.lower(trim_ws(field("_f", 3))).alias("call_status"),
                         ts.alias("call_time"), field("_f", 5).try_cast("bigint").alias("duration_ms"),
                         F.to_date(ts).alias("call_date"))
    return typed.distinct().drop("norm")


def land_call_records(feed: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write valid calls as Parquet partitioned by call date; reruns replace partitions.

    Rows are rebalanced by date before writing: small dates share a task, busy ones are
    split over several, so each date gets a few files of even size.
    """
    landed = landed_calls(feed)
    (landed.hint("rebalance", "call_date").write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .option("maxRecordsPerFile", max_records_per_file)
           .partitionBy("call_date").parquet(path))
    return feed.sparkSession.read.parquet(path).select(*landed.columns)


def archive_messages(feed: DataFrame, path: str, observation: Observation | None = None,
                     single_file: bool = True) -> DataFrame:
    """Count all records, then overwrite a JSON archive of non-blank messages.

    The record count is reported as metric ``records`` of ``observation``.
    Every task writes its own file; with ``single_file`` these are then joined into
    one.  Only stores that cannot join files get all rows from one task.
    """
    msgs = decode_messages(feed)
    if observation is not None:
        msgs = msgs.observe(observation, F.count("*").alias("records"))
    kept = msgs.where(F.col("value").isNotNull() & F.col("value").rlike(NON_WS))
    out = kept.select("topic", "topic_partition", "msg_offset", "msg_ts", "ts_type", "key", "value")
    joined = single_file and can_join_files(feed.sparkSession, path)
    (out.repartition(1) if single_file and not joined else out).write.mode("overwrite") \
        .option("timestampFormat", ARCHIVE_TIME_FORMAT).option("compression", "none").json(path)
    if joined:
        join_part_files(feed.sparkSession, path)
    schema = ("topic STRING, topic_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, "
              "ts_type INT, key STRING, value STRING")
    return feed.sparkSession.read.schema(schema).option("timestampFormat", ARCHIVE_TIME_FORMAT).json(path)


# Archive timestamps keep microseconds and the UTC offset.
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# ---- jobs over a tables folder -------------------------------------------

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "call_feed")


def run_call_duration_by_station(spark, folder):
    return call_duration_by_station(_feed(spark, folder))


def run_total_call_duration(spark, folder):
    return total_call_duration(_feed(spark, folder))


def run_top_k_call_durations(spark, folder):
    return top_k_call_durations(_feed(spark, folder))


def run_bottom_k_call_durations(spark, folder):
    return bottom_k_call_durations(_feed(spark, folder))


def run_call_duration_seconds(spark, folder):
    return call_duration_seconds(_feed(spark, folder))


def run_format_call_times(spark, folder):
    return format_call_times(_feed(spark, folder))


def run_callers_union_callees(spark, folder):
    return callers_union_callees(_feed(spark, folder))


def run_callers_and_callees(spark, folder):
    return callers_and_callees(_feed(spark, folder))


def run_callers_never_called(spark, folder):
    return callers_never_called(_feed(spark, folder))


def run_encode_call_records(spark, folder):
    return encode_call_records(calls(_feed(spark, folder)))


def run_first_call_records(spark, folder):
    return first_call_records(_feed(spark, folder))


def run_decode_messages(spark, folder):
    return decode_messages(_feed(spark, folder))


def run_influential_numbers(spark, folder):
    return influential_numbers(tables.load(spark, folder, "call_feed"))


def run_station_partition_load(spark, folder, n: int = 3):
    return partition_load(tables.load(spark, folder, "call_feed"), "msg_key", n)


def run_station_hourly_call_report(spark, folder):
    return station_hourly_call_report(_feed(spark, folder))


def run_station_daily_failures(spark, folder):
    return station_daily_failures(_feed(spark, folder))


def run_approx_distinct_callers_by_station(spark, folder):
    return approx_distinct_callers_by_station(_feed(spark, folder))


def run_top3_durations_per_station(spark, folder):
    return top3_durations_per_station(_feed(spark, folder))


def run_call_feed_quarantine(spark, folder):
    return call_feed_quarantine(_feed(spark, folder), run_dir(spark, "call_feed_quarantine"))


def run_land_call_records(spark, folder):
    return land_call_records(_feed(spark, folder), run_dir(spark, "land_call_records"))


def run_archive_call_messages(spark, folder):
    obs = Observation("call_archive")
    return archive_messages(_feed(spark, folder), run_dir(spark, "archive_call_messages"), obs)


def call_edges(feed: DataFrame) -> DataFrame:
    """(src, dst): caller and callee of every call with both present; a number may call itself."""
    c = calls(feed).where((F.col("caller") != "") & (F.col("callee") != ""))
    return c.select(F.col("caller").alias("src"), F.col("callee").alias("dst"))


def call_graph_components(feed: DataFrame) -> DataFrame:
    """Connected calling communities: each number with the smallest number it reaches."""
    comps = connected_components(call_edges(feed), "src", "dst")
    return comps.select(F.col("node").alias("number"), "component")


def influential_numbers(feed: DataFrame) -> DataFrame:
    """(number, callers, rank): how much calling leads to each number, also through its callers."""
    edges = materialize(call_edges(feed).distinct(), "edges")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    links = edges.where("src <> dst")
    callers = links.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("callers"))
    ranks = link_ranks(nodes, links)
    return ranks.join(callers, "node", "left").select(
        F.col("node").alias("number"), F.coalesce("callers", F.lit(0).cast("long")).alias("callers"), "rank")


# Calls before this instant train the failure model; later calls are scored.
FAILURE_TRAIN_CUTOFF = "2026-06-06 00:00:00"
FAILURE_FEATURES = [["station_id"], ["hour"], ["station_id", "hour"], ["callee"],
                    ["dow"]]


def failure_examples(feed: DataFrame) -> DataFrame:
    """Distinct calls (by trimmed value) with model inputs and the ``failed`` label.

    Only the values are shuffled; what they hold is read afterwards.
    """
    values = feed.select(trim_ws(utf8("msg_value")).cast("binary").alias("msg_value")).distinct()
    c = (calls(values).withColumn("call_ms", to_long("call_time"))
         .where(F.col("call_ms").between(MIN_EPOCH_MS, MAX_EPOCH_MS))
         .withColumnRenamed("value", "call_value"))
    ts = F.timestamp_millis("call_ms")
    return c.select("call_value", "station_id", "caller", "callee", ts.alias("call_ts"),
                    F.hour(ts).alias("hour"), F.dayofweek(ts).alias("dow"),
                    (F.lower(trim_ws("call_status")) != "success").alias("failed"))


def call_failure_model(feed: DataFrame, model_path: str,
                       cutoff: str = FAILURE_TRAIN_CUTOFF) -> DataFrame:
    """Train on calls before ``cutoff``, save the model, score the later calls with it.

    The model sees station, numbers and call time only (never status or
    duration).  Returns (call_value, p_fail) for every scored call.
    """
    from feedworks.operators.model import fit_rate_model, score_rate_model
    spark = feed.sparkSession
    work_dir(spark)
    examples = materialize(failure_examples(feed), "failure_examples")
    boundary = F.to_timestamp(F.lit(cutoff))
    train = examples.where(F.col("call_ts") < boundary)
    fit_rate_model(train, "failed", FAILURE_FEATURES, model_path, id_col="call_value")
    later = examples.where(F.col("call_ts") >= boundary)
    return score_rate_model(spark, model_path, later, id_col="call_value", out="p_fail")


def run_call_graph_components(spark, folder):
    return call_graph_components(_feed(spark, folder))


def run_call_failure_model(spark, folder):
    return call_failure_model(_feed(spark, folder), run_dir(spark, "call_failure_model"))


# ---- expected-result SQL (DuckDB) over the exported topic, for testing ----------

# Six-field calls parsed from the topic: trimmed, trailing commas removed.
CALLS_SQL = r"""
WITH v AS (
  SELECT *, decode(msg_value) AS value FROM call_feed
), n AS (
  SELECT *, regexp_replace(regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                           ',+$', '') AS norm
  FROM v WHERE value IS NOT NULL
), s AS (
  SELECT *, string_split(norm, ',') AS f FROM n
), c AS (
  SELECT *, f[1] AS station_id, f[2] AS caller, f[3] AS callee, f[4] AS call_status,
         f[5] AS call_time, f[6] AS duration,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS duration_ms,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS call_ms
  FROM s WHERE len(f) = 6
)
"""

CALL_DURATION_BY_STATION_SQL = CALLS_SQL + r"""
SELECT station_id, CAST(sum(duration_ms) AS BIGINT) AS total_duration
FROM c WHERE duration_ms IS NOT NULL GROUP BY station_id
"""

TOTAL_CALL_DURATION_SQL = CALLS_SQL + r"""
SELECT CAST(sum(duration_ms) AS BIGINT) AS total_duration FROM c WHERE duration_ms IS NOT NULL
"""

TOP_K_CALL_DURATIONS_SQL = CALLS_SQL + r"""
SELECT duration_ms AS duration FROM c WHERE duration_ms IS NOT NULL
ORDER BY duration_ms DESC LIMIT 10
"""

BOTTOM_K_CALL_DURATIONS_SQL = CALLS_SQL + r"""
SELECT duration_ms AS duration FROM c WHERE duration_ms IS NOT NULL
ORDER BY duration_ms ASC LIMIT 10
"""

CALL_DURATION_SECONDS_SQL = CALLS_SQL + r"""
SELECT station_id, duration_ms / 1000.0 AS duration_s FROM c WHERE duration_ms IS NOT NULL
"""

FORMAT_CALL_TIMES_SQL = CALLS_SQL + r"""
SELECT call_ms, strftime(make_timestamp(call_ms * 1000), '%Y%m%d%H%M%S') AS compact,
       strftime(make_timestamp(call_ms * 1000), '%Y-%m-%d %H:%M:%S') AS readable
FROM c WHERE call_ms IS NOT NULL
"""

CALLERS_UNION_CALLEES_SQL = CALLS_SQL + r"""
SELECT DISTINCT number FROM (SELECT caller AS number FROM c UNION ALL SELECT callee FROM c)
WHERE number <> ''
"""

CALLERS_AND_CALLEES_SQL = CALLS_SQL + r"""
SELECT caller AS number FROM c WHERE caller <> '' INTERSECT SELECT callee FROM c
"""

CALLERS_NEVER_CALLED_SQL = CALLS_SQL + r"""
SELECT caller FROM c AS o
WHERE NOT EXISTS (SELECT 1 FROM c AS i WHERE i.callee IS NOT DISTINCT FROM o.caller)
"""

ENCODE_CALL_RECORDS_SQL = CALLS_SQL + r"""
SELECT station_id AS msg_key, norm AS msg_value FROM c
"""

FIRST_CALL_RECORDS_SQL = r"""
SELECT topic_partition, msg_offset, decode(msg_key) AS key, decode(msg_value) AS value
FROM call_feed ORDER BY topic_partition, msg_offset LIMIT 20
"""

DECODE_MESSAGES_SQL = r"""
SELECT decode(msg_key) AS key, decode(msg_value) AS value, topic, topic_partition, msg_offset,
       timezone('UTC', msg_ts) AS msg_ts, ts_type
FROM call_feed
"""

ARCHIVE_CALL_MESSAGES_SQL = r"""
SELECT topic, topic_partition, msg_offset, timezone('UTC', msg_ts) AS msg_ts, ts_type,
       decode(msg_key) AS key, decode(msg_value) AS value
FROM call_feed
WHERE msg_value IS NOT NULL AND regexp_matches(decode(msg_value), '[^ \t\n\x0B\f\r]')
"""

STATION_HOURLY_CALL_REPORT_SQL = CALLS_SQL + r"""
, d AS (
  SELECT DISTINCT ON (regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) *
  FROM c WHERE call_ms IS NOT NULL AND duration_ms IS NOT NULL
), k AS (
  SELECT station_id, date_trunc('hour', make_timestamp(call_ms * 1000)) AS hour,
         lower(regexp_replace(call_status, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) = 'success' AS ok,
         duration_ms
  FROM d
)
SELECT station_id, hour, count(*) AS calls, count(*) FILTER (WHERE ok) AS successes,
       (count(*) FILTER (WHERE ok)) / count(*) AS success_rate,
       CAST(coalesce(sum(duration_ms) FILTER (WHERE ok), 0) AS BIGINT) AS total_duration
FROM k GROUP BY station_id, hour
"""

TOP3_DURATIONS_PER_STATION_SQL = CALLS_SQL + r"""
SELECT station_id, list(duration_ms ORDER BY duration_ms DESC)[1:3] AS top_durations
FROM c WHERE duration_ms IS NOT NULL GROUP BY station_id
"""

# First failed check of every record.
CALL_QUALITY_SQL = r"""
WITH v AS (
  SELECT *, decode(msg_value) AS value FROM call_feed
), s AS (
  SELECT *, string_split(regexp_replace(regexp_replace(value,
           '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), ',+$', ''), ',') AS f
  FROM v
), q AS (
  SELECT *, CASE
    WHEN msg_value IS NULL THEN 'null_value'
    WHEN regexp_full_match(value, '[ \t\n\x0B\f\r]*') THEN 'blank_value'
    WHEN len(f) <> 6 THEN 'bad_field_count'
    WHEN lower(regexp_replace(f[4], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))
         NOT IN ('success', 'fail', 'busy', 'barring') THEN 'bad_status'
    WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+') THEN 'bad_time'
    WHEN NOT regexp_full_match(f[6], '[+-]?[0-9]+') THEN 'bad_duration'
    ELSE 'valid' END AS status,
    CASE WHEN len(f) = 6 THEN f[1] END AS station_id
  FROM s
)
"""

CALL_FEED_QUARANTINE_SQL = CALL_QUALITY_SQL + r"""
SELECT topic_partition, msg_offset, station_id, status FROM q
"""

LAND_CALL_RECORDS_SQL = CALL_QUALITY_SQL + r"""
, d AS (
  SELECT DISTINCT ON (array_to_string(f, ',')) * FROM q WHERE status = 'valid'
)
SELECT f[1] AS station_id, f[2] AS caller, f[3] AS callee,
       lower(regexp_replace(f[4], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS call_status,
       make_timestamp(CAST(f[5] AS BIGINT) * 1000) AS call_time,
       CAST(f[6] AS BIGINT) AS duration_ms,
       CAST(make_timestamp(CAST(f[5] AS BIGINT) * 1000) AS DATE) AS call_date
FROM d
"""

CALL_SUCCESS_ETL_SQL = CALLS_SQL + r"""
SELECT decode(msg_key) AS key, value FROM c WHERE call_status = 'success'
"""

STATION_DAILY_FAILURES_SQL = CALL_QUALITY_SQL + r"""
, d AS (
  SELECT DISTINCT array_to_string(f, ',') AS norm, station_id,
         CAST(make_timestamp(CAST(f[5] AS BIGINT) * 1000) AS DATE) AS day,
         lower(regexp_replace(f[4], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS s
  FROM q WHERE status = 'valid'
)
SELECT station_id, day, count(*) AS calls, count(*) FILTER (WHERE s = 'fail') AS failed,
       count(*) FILTER (WHERE s = 'busy') AS busy, count(*) FILTER (WHERE s = 'barring') AS barred,
       (count(*) FILTER (WHERE s <> 'success')) / count(*) AS failure_rate
FROM d GROUP BY station_id, day
"""
