"""Delimited record files: ratings (``::``) and people (``;``).

Lines are trimmed, trailing separators removed and split; a line is used
only with the right field count and well-formed numbers.  Rejected lines
never fail a job; they are counted as a metric.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from feedworks import tables
from feedworks.functions.computed import with_computed
from feedworks.functions.delimited import field, is_decimal_text, is_integer_text, split_fields, to_int
from feedworks.functions.text import is_blank
from feedworks.operators import relational as rel
from feedworks.operators.udfs import register_upper, upper_udf
from feedworks.session import materialize
from feedworks.sources.files import parse_json_lines

SHARE_ITEMS = 1000


def parse_delimited(lines: DataFrame, sep: str, names: list[str], checks: dict,
                    types: dict[str, str], line_col: str = "line", keep: list[str] | None = None,
                    observation: Observation | None = None) -> DataFrame:
    """Typed records from delimited lines; rejected lines are dropped and counted.

    ``checks`` maps a field name to a predicate on its text; ``types`` maps a
    field name to the type it is cast to.  With ``observation`` the metrics
    ``kept`` and ``rejected`` are reported.
    """
    keep = keep or []
    parsed = with_computed(lines.select(*keep, F.col(line_col).alias("_line")),
                           {"_f": split_fields("_line", sep)})
    ok = F.size("_f") == len(names)
    for i, name in enumerate(names):
        if name in checks:
            ok = ok & checks[name](field("_f", i))
    ok = F.coalesce(ok, F.lit(False))
    if observation is not None:
        parsed = parsed.observe(observation, F.count_if(ok).alias("kept"),
                                F.count_if(~ok).alias("rejected"))
    cols = []
    for i, name in enumerate(names):
        c = field("_f", i)
        cols.append((c.try_cast(types[name]) if name in types else c).alias(name))
    return parsed.where(ok).select(*keep, *cols)


RATING_FIELDS = ["user_id", "item_id", "rating", "ts"]
RATING_CHECKS = {"rating": is_decimal_text, "ts": is_integer_text}
RATING_TYPES = {"rating": "double", "ts": "bigint"}


def rating_ok(line_col: str = "line"):
    """True when a line is a well-formed rating record."""
    f = split_fields(line_col, "::")
    return F.coalesce((F.size(f) == 4) & is_decimal_text(field(f, 2)) & is_integer_text(field(f, 3))
                      & field(f, 3).try_cast("bigint").isNotNull(), F.lit(False))


def parse_rating_lines(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """``user::item::rating::epoch_s`` lines to typed rows; ids stay text."""
    checks = dict(RATING_CHECKS, ts=lambda c: is_integer_text(c) & c.try_cast("bigint").isNotNull())
    return parse_delimited(lines, "::", RATING_FIELDS, checks, RATING_TYPES,
                           keep=["line_id"], observation=observation)


def top_rated_items(ratings: DataFrame, min_count: int = 0, k: int = 10) -> DataFrame:
    """Items with more than ``min_count`` ratings, best mean first, then most rated, then id."""
    per_item = (ratings.groupBy("item_id")
                .agg(F.round(F.avg("rating"), 2).alias("avg_rating"), F.count("*").alias("cnt"))
                .where(F.col("cnt") > min_count))
    return per_item.orderBy(F.col("avg_rating").desc(), F.col("cnt").desc(),
                            F.col("item_id").asc()).limit(k)


def related_items(ratings: DataFrame, min_common: int = 2, k: int = 10,
                  share_items: int = SHARE_ITEMS) -> DataFrame:
    """(item_id, related_item, place, common, similarity): the ``k`` items most alike in who rated them.

    Similarity is the number of users who rated both, ``common``, divided by those who rated
    either; items need ``min_common`` such users.  A user with n items makes n * (n - 1) / 2 pairs,
    far more than there are ratings.  So items are dealt into groups of about ``share_items``, and
    each pair of groups goes to one task with what every user rated of the two.  The task makes and
    counts all pairs of these items: no pair is shuffled before it is counted, and a task holds about
    ``share_items`` ** 2 counts, however much is rated.  Items go by numbers, which are much faster to
    compare than their ids.
    """
    named = materialize(ratings.select("user_id", "item_id").distinct(), "named")
    items = materialize(named.groupBy("item_id").agg(F.count(F.lit(1)).alias("users"))
                        .withColumn("number", F.monotonically_increasing_id()), "items")
    rated = materialize(named.join(items, "item_id").select("user_id", "number"), "rated")
    squares = rated.groupBy("user_id").count().agg(F.sum(F.pow("count", F.lit(2)))).first()[0] or 0
    # As many groups as the items need, or fewer if users make fewer pairs than the items allow.
    groups = max(1, math.ceil(min(items.count(), math.sqrt(squares)) / share_items))
    baskets = (rated.repartition("user_id")
               .groupBy("user_id", F.pmod(F.xxhash64("number"), F.lit(groups)).alias("group"))
               .agg(F.collect_list("number").alias("numbers")))
    met = (baskets.toDF("user_id", "a", "ones").join(baskets.toDF("user_id", "b", "twos"), "user_id")
           .where("a <= b")
           .select((F.col("b") * (F.col("b") + 1) / 2 + F.col("a")).cast("int").alias("task"),
                   (F.col("a") < F.col("b")).alias("apart"), "ones", "twos")
           .repartitionById(groups * (groups + 1) // 2, "task"))
    # With the task among the keys, Spark knows that equal pairs are together already.
    keys = ["task", "one", "two"] if groups > 1 else ["one", "two"]
    pairs = (met.select("task", "apart", "twos", F.explode("ones").alias("one"))
             .select("task", "apart", "one", F.explode("twos").alias("two"))
             .where("apart or one < two").groupBy(keys)
             .agg(F.count(F.lit(1)).alias("common")).where(F.col("common") >= min_common)
             .select("one", "two", "common"))
    alike = (pairs.join(items.toDF("item", "a", "one"), "one").join(items.toDF("other", "b", "two"), "two")
             .withColumn("similarity", F.col("common") / (F.col("a") + F.col("b") - F.col("common"))))
    both = alike.select(F.explode(F.array(
        F.struct(F.col("item").alias("item_id"), F.col("other").alias("related_item"), "common", "similarity"),
        F.struct(F.col("other").alias("item_id"), F.col("item").alias("related_item"), "common", "similarity")))
        .alias("pair")).select("pair.*")
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.desc("common"), "related_item")
    return (both.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
            .select("item_id", "related_item", "place", "common", "similarity"))


def max_item_id(ratings: DataFrame) -> DataFrame:
    """Greatest item id by text order ('914' beats '3619')."""
    return rel.max_string(ratings, "item_id", "max_item_id")


PEOPLE_FIELDS = ["name", "age", "hobby"]


def parse_people_lines(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """``name;age;hobby`` lines to typed rows; blank lines skipped, bad lines rejected."""
    present = lines.where(~is_blank("line"))
    checks = {"age": lambda c: to_int(c).isNotNull()}
    return parse_delimited(present, ";", PEOPLE_FIELDS, checks, {"age": "int"},
                           keep=["file_name", "line_no"], observation=observation)


def integer_avg_age_by_hobby(people: DataFrame) -> DataFrame:
    """Mean age per hobby, truncated to an integer, from a 64-bit sum."""
    return rel.integer_avg_by_key(people, ["hobby"], "age", out="avg_age")


def upper_names(people: DataFrame, via_sql: bool = True) -> DataFrame:
    """Names upper-cased by a registered function, from SQL or the DataFrame API."""
    spark = people.sparkSession
    if via_sql:
        name = register_upper(spark)
        view = f"people_{uuid.uuid4().hex}"
        people.createOrReplaceTempView(view)
        return spark.sql(f"SELECT file_name, line_no, name, {name}(name) AS upper_name FROM {view}")
    return people.select("file_name", "line_no", "name", upper_udf()("name").alias("upper_name"))


PEOPLE_CSV_SCHEMA = "name STRING, age INT, hobby STRING"


def young_hobby_counts(people: DataFrame, max_age: int = 25) -> DataFrame:
    """Hobby counts of people younger than ``max_age``, most common first."""
    young = people.where(F.col("age") < max_age)
    return young.groupBy("hobby").agg(F.count("*").alias("count")).orderBy(F.col("count").desc())


# ---- jobs over a tables folder -------------------------------------------

def _ratings(spark, folder, observation=None):
    return parse_rating_lines(tables.load(spark, folder, "rating_lines"), observation)


def _people(spark, folder, observation=None):
    return parse_people_lines(tables.load(spark, folder, "people_lines"), observation)


def run_parse_rating_lines(spark, folder):
    return _ratings(spark, folder, Observation("rating_lines"))


def run_top_rated_items(spark, folder):
    return top_rated_items(_ratings(spark, folder))


def run_related_items(spark, folder):
    return related_items(_ratings(spark, folder))


def run_max_item_id(spark, folder):
    return max_item_id(_ratings(spark, folder))


def run_people_records(spark, folder):
    return _people(spark, folder, Observation("people_lines"))


def run_integer_avg_age_by_hobby(spark, folder):
    return integer_avg_age_by_hobby(_people(spark, folder))


def run_upper_names_udf(spark, folder):
    return upper_names(_people(spark, folder), via_sql=True)


def run_read_json_inferred(spark, folder):
    lines = tables.load(spark, folder, "user_actions")
    parsed = parse_json_lines(lines, "line", corrupt_col="corrupt_record")
    known = [c for c in ACTION_COLUMNS if c in parsed.columns]
    rest = [c for c in parsed.columns if c not in known and c != "corrupt_record"]
    return parsed.select(*known, *rest, "corrupt_record")


# Usual member order of action messages, used to order inferred columns.
ACTION_COLUMNS = ["eventTime", "eventType", "userID", "page"]


# ---- expected-result SQL (DuckDB) over the tables, for testing -------------------

# Rating lines split on '::' after trimming and stripping trailing separators.
RATINGS_SQL = r"""
WITH s AS (
  SELECT line_id, string_split(regexp_replace(regexp_replace(line,
           '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '(::)+$', ''), '::') AS f
  FROM rating_lines
), r AS (
  SELECT line_id, f[1] AS user_id, f[2] AS item_id, CAST(f[3] AS DOUBLE) AS rating,
         CAST(f[4] AS BIGINT) AS ts
  FROM s
  WHERE len(f) = 4 AND regexp_full_match(f[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
)
"""

PARSE_RATING_LINES_SQL = RATINGS_SQL + "SELECT line_id, user_id, item_id, rating, ts FROM r"

TOP_RATED_ITEMS_SQL = RATINGS_SQL + r"""
SELECT item_id, round(avg(rating), 2) AS avg_rating, count(*) AS cnt FROM r
GROUP BY item_id HAVING count(*) > 0
ORDER BY avg_rating DESC, cnt DESC, item_id ASC LIMIT 10
"""

RELATED_ITEMS_SQL = RATINGS_SQL + r"""
, u AS (
  SELECT DISTINCT user_id, item_id FROM r
), n AS (
  SELECT item_id, count(*) AS users FROM u GROUP BY item_id
), p AS (
  SELECT a.item_id, b.item_id AS related_item, count(*) AS common
  FROM u AS a JOIN u AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY a.item_id, b.item_id HAVING count(*) >= 2
), s2 AS (
  SELECT p.item_id, related_item, common, common / (x.users + y.users - common) AS similarity
  FROM p JOIN n AS x ON x.item_id = p.item_id JOIN n AS y ON y.item_id = p.related_item
)
SELECT item_id, related_item,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, common DESC, related_item)
            AS INTEGER) AS place, common, similarity
FROM s2 QUALIFY place <= 10
"""

MAX_ITEM_ID_SQL = RATINGS_SQL + "SELECT max(item_id) AS max_item_id FROM r"

# People lines split on ';' after trimming and stripping trailing separators.
PEOPLE_SQL = r"""
WITH s AS (
  SELECT file_name, line_no, string_split(regexp_replace(regexp_replace(line,
           '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), ';+$', ''), ';') AS f
  FROM people_lines WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')
), p AS (
  SELECT file_name, line_no, f[1] AS name, TRY_CAST(f[2] AS INTEGER) AS age, f[3] AS hobby
  FROM s WHERE len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
)
"""

PEOPLE_RECORDS_SQL = PEOPLE_SQL + "SELECT file_name, line_no, name, age, hobby FROM p"

INTEGER_AVG_AGE_BY_HOBBY_SQL = PEOPLE_SQL + r"""
SELECT hobby, CAST(trunc(sum(age) / count(*)) AS BIGINT) AS avg_age FROM p GROUP BY hobby
"""

# People lines read as headerless ';' CSV: empty or missing fields are null.
YOUNG_HOBBY_COUNTS_SQL = r"""
WITH s AS (
  SELECT string_split(line, ';') AS f FROM people_lines WHERE line <> ''
), p AS (
  SELECT CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age,
         nullif(f[3], '') AS hobby
  FROM s
)
SELECT hobby, count(*) AS count FROM p WHERE age < 25 GROUP BY hobby
"""

READ_JSON_INFERRED_SQL = r"""
WITH l AS (
  SELECT line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok
  FROM user_actions WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')
), o AS (
  SELECT line, ok, CASE WHEN ok THEN line END AS obj FROM l
)
SELECT obj ->> '$.eventTime' AS eventTime, obj ->> '$.eventType' AS eventType,
       obj ->> '$.userID' AS userID, obj ->> '$.page' AS page,
       CASE WHEN NOT ok THEN line END AS corrupt_record
FROM o
"""
