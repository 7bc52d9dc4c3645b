"""Event-time streaming jobs: sliding windows, watermarks, dedup, sessions, files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.jsonfields import with_json_fields
from feedworks.functions.text import explode_words, is_blank, trim_ws
from feedworks.plans.records import young_hobby_counts
from feedworks.session import run_dir
from feedworks.sinks.keyed import read_keyed_table, read_snapshot, snapshot_sink, upsert_sink
from feedworks.streaming.runner import run_once, stream_table

# Accepted event-time text: date, space, time, optional fraction of a second.
EVENT_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"


def event_time(text) -> F.Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss[.fraction]`` text as a UTC timestamp, else null."""
    t = trim_ws(text)
    micros = F.regexp_replace(t, r"([.][0-9]{6})[0-9]+\z", "$1")
    return F.when(t.rlike(EVENT_TIME_RE), F.try_to_timestamp(micros, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """(line_id, event_time, word) from ``time,words`` sentences and ``word,time`` lines.

    A line splits at its first comma; sentences split their right part into
    words, word lines take the trimmed left part as the one word.
    """
    head = F.regexp_extract("line", "^([^,]*),", 1)
    has_comma = F.col("line").contains(",")
    tail = F.substring_index("line", ",", 1)
    rest = F.expr("substring(line, length(substring_index(line, ',', 1)) + 2)")
    is_sentence = F.col("source") == "sentences"
    ts = F.when(is_sentence, event_time(head)).otherwise(event_time(rest))
    words_text = F.when(is_sentence, rest).otherwise(trim_ws(tail))
    parsed = (lines.where(has_comma)
                   .select("line_id", ts.alias("event_time"), words_text.alias("_w"), is_sentence.alias("_s"))
                   .where(F.col("event_time").isNotNull()))
    sentences = explode_words(parsed.where("_s"), "_w", keep=["line_id", "event_time"])
    singles = (parsed.where(~F.col("_s")).where(F.col("_w") != "")
                     .select("line_id", "event_time", F.col("_w").alias("word")))
    return sentences.unionByName(singles)


def sliding_counts(events: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                   delay: str | None = None) -> DataFrame:
    """Word counts per sliding event-time window; with ``delay`` late rows may drop."""
    if delay:
        events = events.withWatermark("event_time", delay)
    return (events.groupBy(F.window("event_time", size, slide).alias("w"), "word")
                  .agg(F.count("*").alias("count"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "word", "count"))


ACTION_KEYS = ["userID", "eventType", "eventTime"]


def actions(lines: DataFrame) -> DataFrame:
    """user_id, event_type, event_text, valid from JSON action lines (blank lines skipped)."""
    parsed = with_json_fields(lines.where(~is_blank("line")), "line", ACTION_KEYS)
    return parsed.select(F.col("_j_userID").alias("user_id"), F.col("_j_eventType").alias("event_type"),
                         F.col("_j_eventTime").alias("event_text"), "valid")


def distinct_pairs(acts: DataFrame) -> DataFrame:
    """One row per (user_id, event_type) ever seen, count always 1; state has no time bound."""
    return (acts.dropDuplicates(["user_id", "event_type"])
                .groupBy("user_id", "event_type").agg(F.count("*").alias("count")))


def sessions(acts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user, sessions of distinct actions; a gap of ``gap_minutes`` or more starts a new one.

    A session window merges actions closer than its gap, and one that is
    exactly the gap apart would still touch the window's end, so the window
    gap is one microsecond short of the inactivity limit.
    """
    gap = f"{gap_minutes * 60 * 1_000_000 - 1} microseconds"
    timed = acts.where(F.col("valid") & F.col("user_id").isNotNull()).withColumn(
        "event_ts", F.when(F.col("event_text").rlike(
            "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
            F.try_to_timestamp("event_text", F.lit("yyyy-MM-dd HH:mm:ss"))))
    distinct = timed.where(F.col("event_ts").isNotNull()).dropDuplicates(
        ["user_id", "event_type", "event_ts"])
    return (distinct.groupBy("user_id", F.session_window("event_ts", gap).alias("s"))
                    .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
                         F.count("*").alias("actions"))
                    .select("user_id", "session_start", "session_end", "actions"))


def stream_young_hobby_counts(people: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Hobbies of young people over all files that have arrived, most common first."""
    run_once(young_hobby_counts(people), checkpoint, "complete", sink=snapshot_sink(path))
    return (read_snapshot(people.sparkSession, path, "hobby STRING, count BIGINT")
            .orderBy(F.col("count").desc()))


# ---- jobs over a tables folder -------------------------------------------

def run_parse_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse_event_lines(spark.read.parquet(f"{folder}/timed_lines.parquet"))


def run_stream_sliding_counts(spark, folder):
    root = run_dir(spark, "stream_sliding_counts")
    lines = stream_table(spark, folder, "timed_lines").where(F.col("source") == "sentences")
    counts = sliding_counts(parse_event_lines(lines)).orderBy("window_start", "word")
    run_once(counts, f"{root}/checkpoint", "complete", sink=snapshot_sink(f"{root}/table"))
    return read_snapshot(spark, f"{root}/table", "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, "
                             "count BIGINT").orderBy("window_start")


def run_stream_watermarked_counts(spark, folder):
    root = run_dir(spark, "stream_watermarked_counts")
    lines = stream_table(spark, folder, "timed_lines").where(F.col("source") == "words")
    counts = sliding_counts(parse_event_lines(lines), delay="10 seconds")
    run_once(counts, f"{root}/checkpoint", "update",
             sink=upsert_sink(f"{root}/table"))
    return read_keyed_table(spark, f"{root}/table", ["window_start", "word"],
                            "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT")


def run_stream_dedup_actions(spark, folder):
    root = run_dir(spark, "stream_dedup_actions")
    counts = distinct_pairs(actions(stream_table(spark, folder, "user_actions")))
    run_once(counts, f"{root}/checkpoint", "complete", sink=snapshot_sink(f"{root}/table"))
    return read_snapshot(spark, f"{root}/table", "user_id STRING, event_type STRING, count BIGINT")


def run_stream_user_sessions(spark, folder):
    root = run_dir(spark, "stream_user_sessions")
    out = sessions(actions(stream_table(spark, folder, "user_actions")))
    run_once(out, f"{root}/checkpoint", "complete", sink=snapshot_sink(f"{root}/table"))
    return read_snapshot(spark, f"{root}/table", "user_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, "
                             "actions BIGINT")


# ---- expected-result SQL (DuckDB) over the tables, for testing -------------------

# (line_id, event_time, word) for every parsable timed line.
EVENT_LINES_SQL = r"""
WITH s AS (
  SELECT line_id, source, line,
         regexp_extract(line, '^([^,]*),', 1) AS head,
         substr(line, strpos(line, ',') + 1) AS rest
  FROM timed_lines WHERE strpos(line, ',') > 0
), p AS (
  SELECT line_id, source,
    regexp_replace(CASE WHEN source = 'sentences' THEN head ELSE rest END,
                   '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS ttext,
    CASE WHEN source = 'sentences' THEN rest
         ELSE regexp_replace(head, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') END AS wtext
  FROM s
), e AS (
  SELECT line_id, source, wtext, TRY_CAST(ttext AS TIMESTAMP) AS event_time FROM p
  WHERE regexp_full_match(ttext, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
), w AS (
  SELECT line_id, source, event_time, unnest(regexp_split_to_array(wtext, '[ \t\n\x0B\f\r]+')) AS word
  FROM e WHERE source = 'sentences' AND event_time IS NOT NULL
  UNION ALL
  SELECT line_id, source, event_time, wtext AS word
  FROM e WHERE source <> 'sentences' AND event_time IS NOT NULL
), ev AS (
  SELECT * FROM w WHERE word <> ''
)
"""

PARSE_EVENT_LINES_SQL = EVENT_LINES_SQL + "SELECT line_id, event_time, word FROM ev"

# Each occurrence falls in the two ten-second windows starting on the five
# seconds at or before it.
SLIDING_COUNTS_SQL = EVENT_LINES_SQL + r"""
, b AS (
  SELECT source, word, make_timestamp((epoch_us(event_time) // 5000000) * 5000000) AS b0 FROM ev
), x AS (
  SELECT source, word, b0 AS window_start FROM b
  UNION ALL SELECT source, word, b0 - INTERVAL 5 SECOND FROM b
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*) AS count
FROM x WHERE source = '{source}' GROUP BY window_start, word
"""

STREAM_SLIDING_COUNTS_SQL = SLIDING_COUNTS_SQL.replace("{source}", "sentences")

STREAM_WATERMARKED_COUNTS_SQL = SLIDING_COUNTS_SQL.replace("{source}", "words")

# Action lines with fields by JSON path; invalid JSON gives null fields.
ACTIONS_SQL = r"""
WITH l AS (
  SELECT line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok
  FROM user_actions WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')
), o AS (
  SELECT ok, CASE WHEN ok THEN line END AS obj FROM l
), a AS (
  SELECT ok, obj ->> '$.userID' AS user_id, obj ->> '$.eventType' AS event_type,
         obj ->> '$.eventTime' AS event_text
  FROM o
)
"""

STREAM_DEDUP_ACTIONS_SQL = ACTIONS_SQL + r"""
SELECT DISTINCT user_id, event_type, CAST(1 AS BIGINT) AS count FROM a
"""

STREAM_USER_SESSIONS_SQL = ACTIONS_SQL + r"""
, d AS (
  SELECT DISTINCT user_id, event_type, TRY_CAST(event_text AS TIMESTAMP) AS event_ts FROM a
  WHERE ok AND user_id IS NOT NULL
    AND regexp_full_match(event_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), g AS (
  SELECT *, CASE WHEN event_ts - lag(event_ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM d WHERE event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_ts
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS actions
FROM s GROUP BY user_id, sid
"""
