"""Word-count jobs over text lines and their output forms.

Words are whitespace-separated tokens, compared exactly (case, accents and
punctuation kept).  Every count is a partial aggregation: each task counts
its own words before the shuffle, so a very frequent word costs one row per
task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedworks import tables
from feedworks.functions.text import explode_words, text_columns
from feedworks.operators import relational as rel
from feedworks.operators.placement import aggregate_into_partitions, route_by_initial
from feedworks.operators.sketches import heavy_hitters
from feedworks.operators.timeseries import running_offsets
from feedworks.session import run_dir
from feedworks.sinks.cells import write_cells
from feedworks.sinks.files import write_kv_text, write_tuple_text, read_kv_text, read_tuple_text

# Punctuation tokens dropped by the rejecting word count (whole tokens only).
PUNCTUATION_STOP_LIST = [",", ".", "!", "#", "$", "&"]


def word_counts(lines: DataFrame, line_col: str = "line", keys: list[str] | None = None) -> DataFrame:
    """(keys..., word, count) over all tokens of ``line_col``."""
    keys = keys or []
    words = explode_words(lines, line_col, keep=keys)
    return words.groupBy(*keys, "word").agg(F.count("*").alias("count"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct words with their counts, most frequent first."""
    return word_counts(lines, line_col).orderBy(F.col("count").desc())


def word_count_excluding(lines: DataFrame, drop: list[str], line_col: str = "line",
                         observation: Observation | None = None) -> DataFrame:
    """Word counts without the tokens in ``drop`` (exact whole-token match).

    A short fixed list is a literal set inlined into the filter, i.e. shipped
    to every task with the plan.  With ``observation`` the rejected tokens are
    counted as metric ``rejected`` while the words stream past.
    """
    words = explode_words(lines, line_col)
    stop = F.col("word").isin(drop)
    if observation is not None:
        words = words.observe(observation, F.count_if(stop).alias("rejected"),
                              F.count(F.lit(1)).alias("tokens"))
    return words.where(~stop).groupBy("word").agg(F.count("*").alias("count"))


def word_count_to_text(lines: DataFrame, path: str, drop_word: str = "hadoop") -> DataFrame:
    """Count words except ``drop_word`` and save ``(word,count)`` lines as one text file."""
    counts = word_count_excluding(lines, [drop_word])
    write_tuple_text(counts, path, ["word", "count"], single_file=True)
    return read_tuple_text(lines.sparkSession, path)


def word_count_kv_text(lines: DataFrame, path: str) -> DataFrame:
    """Count words and save ``word<TAB>count`` lines to a new output folder."""
    counts = word_counts(lines)
    write_kv_text(counts, path, "word", "count")
    return read_kv_text(lines.sparkSession, path)


def line_byte_offsets(lines: DataFrame, source_prefix: str = "hdfs://") -> DataFrame:
    """Starting byte offset of every file line: earlier lines' bytes plus one newline each.

    Offsets are computed by blocks of lines, so a single very large file is
    spread over many tasks.
    """
    files = lines.where(F.col("source").startswith(source_prefix))
    sized = files.select("source", "line_no",
                         F.octet_length("line").cast("bigint").alias("line_bytes"))
    sized = sized.withColumn("_step", F.col("line_bytes") + 1)
    out = running_offsets(sized, "source", "line_no", "_step", out="byte_offset")
    return out.select("source", "line_no", "line_bytes", "byte_offset")


def word_count_per_shard(lines: DataFrame, shard=None, shards: int = 3) -> DataFrame:
    """Separate counts per input shard in one job; shard defaults to line_id modulo ``shards``."""
    shard = shard if shard is not None else F.pmod(F.col("line_id"), F.lit(shards))
    with_shard = lines.withColumn("shard", shard.cast("int"))
    return word_counts(with_shard, keys=["shard"])


def words_by_initial_bucket(lines: DataFrame) -> DataFrame:
    """Word counts placed in partition 0 (a-z initial), 1 (A-Z) or 2 (anything else)."""
    return route_by_initial(word_counts(lines), "word")


def word_totals_by_hash_partition(word_totals: DataFrame, n: int = 3) -> DataFrame:
    """One total per distinct word (null is a word) over exactly ``n`` hash partitions."""
    return aggregate_into_partitions(word_totals, ["word"], "cnt", n, out="total")


def word_count_to_cells(lines: DataFrame, store: str) -> DataFrame:
    """Store each word's count as cell (word, info, count) in a wide-column table."""
    counts = word_counts(lines)
    cells = counts.select(F.col("word").alias("row_key"), F.lit("info").alias("family"),
                          F.lit("count").alias("qualifier"),
                          F.col("count").cast("string").alias("value"))
    return write_cells(cells, store)


def approx_frequent_words(lines: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Words making up at least ``phi`` of all tokens, with counts off by at most ``eps`` of them."""
    return heavy_hitters(explode_words(lines, "line"), "word", phi, eps)


def _fresh_counts(lines: DataFrame) -> DataFrame:
    return word_counts(lines)


def _stored(word_totals: DataFrame) -> DataFrame:
    return word_totals.select("id", "word", "cnt")


def join_inner_counts(word_totals: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored totals matched with fresh text counts on the word (null-safe)."""
    return rel.join_inner(_stored(word_totals), _fresh_counts(lines), ["word"]) \
              .select("id", "word", "cnt", "count")


def join_left_counts(word_totals: DataFrame, lines: DataFrame) -> DataFrame:
    """Every stored total with the fresh count of its word, if any."""
    return rel.join_left(_stored(word_totals), _fresh_counts(lines), ["word"]) \
              .select("id", "word", "cnt", "count")


def join_full_counts(word_totals: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored totals and fresh counts side by side, unmatched words of both kept."""
    return rel.join_full(_stored(word_totals), _fresh_counts(lines), ["word"]) \
              .select("id", "word", "cnt", "count")


# ---- jobs over a tables folder -------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "text_lines")


def run_word_count(spark, folder):
    return word_count(_lines(spark, folder))


def run_word_count_to_text(spark, folder):
    return word_count_to_text(_lines(spark, folder), run_dir(spark, "word_count_to_text"))


def run_line_byte_offsets(spark, folder):
    return line_byte_offsets(_lines(spark, folder))


def run_word_count_with_rejects(spark, folder):
    return word_count_excluding(_lines(spark, folder), PUNCTUATION_STOP_LIST,
                                observation=Observation("word_rejects"))


def run_word_count_per_shard(spark, folder):
    return word_count_per_shard(_lines(spark, folder))


def run_words_by_initial_bucket(spark, folder):
    return words_by_initial_bucket(_lines(spark, folder))


def run_word_totals_by_hash_partition(spark, folder):
    return word_totals_by_hash_partition(tables.load(spark, folder, "word_totals"))


def run_word_count_to_cells(spark, folder):
    return word_count_to_cells(_lines(spark, folder), run_dir(spark, "word_cells"))


def run_approx_frequent_words(spark, folder):
    return approx_frequent_words(_lines(spark, folder))


def run_text_columns(spark, folder):
    return text_columns(_lines(spark, folder)).select("line_id", "upper_line", "trimmed", "length")


def run_join_inner(spark, folder):
    return join_inner_counts(tables.load(spark, folder, "word_totals"), _lines(spark, folder))


def run_join_left(spark, folder):
    return join_left_counts(tables.load(spark, folder, "word_totals"), _lines(spark, folder))


def run_join_full(spark, folder):
    return join_full_counts(tables.load(spark, folder, "word_totals"), _lines(spark, folder))


def run_join_cross(spark, folder):
    region = tables.load(spark, folder, "region").select("r_regionkey", "r_name")
    nation = tables.load(spark, folder, "nation").select("n_nationkey", "n_name")
    return rel.join_cross(region, nation)


# ---- expected-result SQL (DuckDB) over the tables, for testing -------------------

# All whitespace-separated tokens of text_lines.
TOKENS_SQL = r"""
WITH t AS (
  SELECT word FROM (
    SELECT unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS word
    FROM text_lines WHERE line IS NOT NULL)
  WHERE word <> ''
), wc AS (
  SELECT word, count(*) AS count FROM t GROUP BY word
)
"""

WORD_COUNT_SQL = TOKENS_SQL + "SELECT word, count FROM wc"

WORD_COUNT_TO_TEXT_SQL = TOKENS_SQL + "SELECT word, count FROM wc WHERE word <> 'hadoop'"

WORD_COUNT_WITH_REJECTS_SQL = TOKENS_SQL + r"""
SELECT word, count FROM wc WHERE word NOT IN (',', '.', '!', '#', '$', '&')
"""

WORD_COUNT_PER_SHARD_SQL = r"""
SELECT CAST(line_id % 3 AS INTEGER) AS shard, word, count(*) AS count FROM (
  SELECT line_id, unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS word
  FROM text_lines WHERE line IS NOT NULL)
WHERE word <> '' GROUP BY 1, 2
"""

WORDS_BY_INITIAL_BUCKET_SQL = TOKENS_SQL + r"""
SELECT word, count,
       CAST(CASE WHEN regexp_matches(word, '^[a-z]') THEN 0
                 WHEN regexp_matches(word, '^[A-Z]') THEN 1 ELSE 2 END AS INTEGER) AS bucket
FROM wc
"""

WORD_TOTALS_BY_HASH_PARTITION_SQL = r"""
SELECT word, CAST(sum(cnt) AS BIGINT) AS total FROM word_totals GROUP BY word
"""

WORD_COUNT_TO_CELLS_SQL = TOKENS_SQL + r"""
SELECT encode(word) AS row_key, encode('info') AS family, encode('count') AS qualifier,
       encode(CAST(count AS VARCHAR)) AS cell_value
FROM wc
"""

APPROX_FREQUENT_WORDS_EXACT_SQL = TOKENS_SQL + r"""
SELECT word, count AS est_count FROM wc
WHERE count >= 0.001 * (SELECT sum(count) FROM wc)
"""

LINE_BYTE_OFFSETS_SQL = r"""
SELECT source, line_no, CAST(strlen(line) AS BIGINT) AS line_bytes,
       CAST(coalesce(sum(strlen(line) + 1) OVER (PARTITION BY source ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS byte_offset
FROM text_lines WHERE starts_with(source, 'hdfs://')
"""

JOIN_INNER_SQL = TOKENS_SQL + r"""
SELECT l.id, l.word, l.cnt, r.count FROM word_totals l JOIN wc r ON l.word IS NOT DISTINCT FROM r.word
"""

JOIN_LEFT_SQL = TOKENS_SQL + r"""
SELECT l.id, l.word, l.cnt, r.count FROM word_totals l LEFT JOIN wc r
ON l.word IS NOT DISTINCT FROM r.word
"""

JOIN_FULL_SQL = TOKENS_SQL + r"""
SELECT l.id, CASE WHEN l.id IS NOT NULL THEN l.word ELSE r.word END AS word, l.cnt, r.count
FROM word_totals l FULL JOIN wc r ON l.word IS NOT DISTINCT FROM r.word
"""

JOIN_CROSS_SQL = r"""
SELECT r_regionkey, r_name, n_nationkey, n_name FROM region, nation
"""


def exclude_tokens(words: DataFrame, stop, col: str = "word") -> DataFrame:
    """Drop whole tokens found in ``stop``: a short list inlined as a literal set, or a
    one-column DataFrame joined with a left anti join (broadcast when adaptive
    execution measures it small)."""
    if isinstance(stop, DataFrame):
        other = stop.select(stop.columns[0]).withColumnRenamed(stop.columns[0], col).distinct()
        return words.join(other, col, "left_anti")
    return words.where(~F.col(col).isin(list(stop)))
