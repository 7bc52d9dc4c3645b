"""Jobs on user actions: the way from browsing to ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks import tables
from feedworks.functions.jsonfields import with_json_fields

STEPS = {"browsed": "browse", "clicked": "click", "carted": "cart", "ordered": "order"}
ACTION_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def timed_actions(lines: DataFrame) -> DataFrame:
    """(user_id, event_type, event_time) of JSON action lines, the type in lower case.

    Lines that are not one JSON object with a user, a type and a valid time are left out.
    """
    parsed = with_json_fields(lines, "line", ["userID", "eventType", "eventTime"]).where("valid")
    text = F.col("_j_eventTime")
    time = F.when(text.rlike(ACTION_TIME_RE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
    return (parsed.select(F.col("_j_userID").alias("user_id"), F.lower("_j_eventType").alias("event_type"),
                          time.alias("event_time")).dropna())


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per UTC day, the number of users that reached each step in the order of STEPS.

    A step counts from the earliest action of its type at or after the step before.  Repeated
    actions are dropped before users are brought together, so a user's day holds at most one row
    for each second and step, however much was sent.
    """
    wanted = (actions.where(F.col("event_type").isin(*STEPS.values())).dropDuplicates()
              .withColumn("day", F.to_date("event_time")))
    of_user = Window.partitionBy("day", "user_id")
    before = F.lit("0001-01-01").cast("timestamp")
    for name, step in STEPS.items():
        reached = F.when((F.col("event_type") == step) & (F.col("event_time") >= before), F.col("event_time"))
        wanted = wanted.withColumn(name, F.min(reached).over(of_user))
        before = F.col(name)
    users = wanted.groupBy("day", "user_id").agg(*[F.max(name).alias(name) for name in STEPS])
    return (users.where("browsed IS NOT NULL").groupBy("day")
            .agg(*[F.count(name).alias(name) for name in STEPS]))


def run_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_funnel(timed_actions(tables.load(spark, folder, "user_actions")))


# ---- expected-result SQL (DuckDB) over the tables, for testing -------------------

TIMED_ACTIONS_SQL = r"""
WITH o AS (
  SELECT CASE WHEN json_valid(line) THEN line END AS line FROM user_actions
), a AS (
  SELECT DISTINCT line ->> '$.userID' AS user_id, lower(line ->> '$.eventType') AS event_type,
         TRY_CAST(line ->> '$.eventTime' AS TIMESTAMP) AS event_time
  FROM o WHERE json_type(line) = 'OBJECT' AND line ->> '$.userID' IS NOT NULL
    AND regexp_full_match(line ->> '$.eventTime', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
"""

PURCHASE_FUNNEL_SQL = TIMED_ACTIONS_SQL + r"""
, d AS (
  SELECT user_id, CAST(event_time AS DATE) AS day, event_type, event_time FROM a
), s1 AS (
  SELECT day, user_id, min(event_time) AS t FROM d WHERE event_type = 'browse' GROUP BY ALL
), s2 AS (
  SELECT day, user_id, min(event_time) AS t FROM d JOIN s1 USING (day, user_id)
  WHERE event_type = 'click' AND event_time >= s1.t GROUP BY ALL
), s3 AS (
  SELECT day, user_id, min(event_time) AS t FROM d JOIN s2 USING (day, user_id)
  WHERE event_type = 'cart' AND event_time >= s2.t GROUP BY ALL
), s4 AS (
  SELECT day, user_id, min(event_time) AS t FROM d JOIN s3 USING (day, user_id)
  WHERE event_type = 'order' AND event_time >= s3.t GROUP BY ALL
)
SELECT day, count(*) AS browsed, count(s2.t) AS clicked, count(s3.t) AS carted, count(s4.t) AS ordered
FROM s1 LEFT JOIN s2 USING (day, user_id) LEFT JOIN s3 USING (day, user_id) LEFT JOIN s4 USING (day, user_id)
GROUP BY day
"""
