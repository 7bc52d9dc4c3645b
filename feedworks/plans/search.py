"""Jobs for search and typing help: a stored index of terms, and what word follows another."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import tables
from feedworks.functions.text import WS_CHARS
from feedworks.operators.udfs import flat_map_rows, map_batches, table_function
from feedworks.session import drop_stage, materialize, run_dir

INDEX_FOLDERS = 32
SHARES_PER_WORD = 16
SEPARATORS = re.compile(f"[{re.escape(WS_CHARS)}]+")


def folded_terms(line: str) -> list[str]:
    """The terms of a line, the same for all ways to write them in case, accents and width."""
    text = "".join(c for c in unicodedata.normalize("NFKD", line) if unicodedata.category(c) != "Mn")
    return [term for term in SEPARATORS.split(text.casefold()) if term]


def count_terms(terms_of: Callable[[str], list[str]]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Batch code for ``map_batches``: (source, line) rows to (term, source, occurrences) rows."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Counter((term, source) for source, line in zip(*(c.to_pylist() for c in batch.columns))
                        if line for term in terms_of(line))
        return pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in found], pa.string()), pa.array([s for _, s in found], pa.string()),
             pa.array(found.values(), pa.int64())], ["term", "source", "occurrences"])
    return run


def build_search_index(lines: DataFrame, path: str,
                       count_batch: Callable[[pa.RecordBatch], pa.RecordBatch] = count_terms(folded_terms),
                       folders: int = INDEX_FOLDERS) -> None:
    """Write (term, source, occurrences, sources, score) to a new index at ``path``.

    ``count_batch`` makes (term, source, occurrences) rows of batches of (source, line) rows.  A
    term scores occurrences * ln(all sources / sources with the term).  Terms are spread over
    ``folders`` folders by their hash and sorted within, so a search reads few files.
    """
    counts = materialize(
        map_batches(lines.select("source", "line"), count_batch, "term string, source string, occurrences long")
        .groupBy("term", "source").agg(F.sum("occurrences").alias("occurrences")), "terms")
    holding = counts.groupBy("term").agg(F.count(F.lit(1)).alias("sources"))
    total = lines.agg(F.count_distinct("source").alias("total"))
    score = F.col("occurrences") * F.log(F.col("total") / F.col("sources"))
    index = (counts.join(holding, "term").join(F.broadcast(total))
             .select("term", "source", "occurrences", "sources", score.alias("score"),
                     _folder_of(F.col("term"), folders).alias("folder")))
    order = ["folder", "term", "source"]
    (index.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("folder")
     .option("parquet.block.size", 16 << 20).parquet(path))
    drop_stage(counts)


def _folder_of(term, folders: int):
    return F.pmod(F.xxhash64(term), F.lit(folders)).cast("int")


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("folder")


def search_sources(spark: SparkSession, path: str, text: str,
                   terms_of: Callable[[str], list[str]] = folded_terms,
                   folders: int = INDEX_FOLDERS) -> DataFrame:
    """(source, score) of sources with any term of ``text``, best first; reads only these terms' folders."""
    wanted = sorted(set(terms_of(text)))
    held = spark.createDataFrame([(t,) for t in wanted], "term string").select(
        _folder_of(F.col("term"), folders)).distinct()
    found = spark.read.parquet(path).where(
        F.col("folder").isin([r[0] for r in held.collect()]) & F.col("term").isin(wanted))
    return found.groupBy("source").agg(F.sum("score").alias("score")).orderBy(F.desc("score"), "source")


def word_pairs(line: str | None) -> Iterator[tuple[str, str]]:
    """Each word of a line with the word after it."""
    words = [w for w in SEPARATORS.split(line or "") if w]
    return zip(words, words[1:])


def next_word_probabilities(lines: DataFrame, pairs_of: Callable = word_pairs) -> DataFrame:
    """(word, next_word, pairs, probability) over the pairs that ``pairs_of`` makes of each line.

    A word's pairs are dealt out over SHARES_PER_WORD shares, each with a copy of the word's total,
    so the followers of a very frequent word do not all meet in one task.
    """
    made = table_function(lines.sparkSession, "word_pairs", pairs_of, "word string, next_word string")
    counts = (flat_map_rows(lines.select("line"), made, "line").groupBy("word", "next_word")
              .agg(F.count(F.lit(1)).alias("pairs")))
    counts = materialize(counts.withColumn("share", F.pmod(F.xxhash64("next_word"), F.lit(SHARES_PER_WORD))),
                         "word_pairs")
    totals = (counts.groupBy("word").agg(F.sum("pairs").alias("total"))
              .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES_PER_WORD - 1)))))
    return counts.join(totals, ["word", "share"]).select(
        "word", "next_word", "pairs", (F.col("pairs") / F.col("total")).alias("probability"))


# ---- jobs over a tables folder -------------------------------------------

def run_search_index(spark, folder):
    path = run_dir(spark, "search_index")
    build_search_index(tables.load(spark, folder, "text_lines"), path)
    return read_search_index(spark, path)


def run_next_word_probabilities(spark, folder):
    return next_word_probabilities(tables.load(spark, folder, "text_lines"))


# Expected-result SQL (DuckDB) over the tables, for testing.
NEXT_WORD_PROBABILITIES_SQL = r"""
WITH w AS (
  SELECT list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS words
  FROM text_lines WHERE line IS NOT NULL
), p AS (
  SELECT unnest(words[:-2]) AS word, unnest(words[2:]) AS next_word FROM w WHERE len(words) > 1
), c AS (
  SELECT word, next_word, count(*) AS pairs FROM p GROUP BY word, next_word
)
SELECT word, next_word, pairs, pairs / sum(pairs) OVER (PARTITION BY word) AS probability FROM c
"""
