"""Caller-supplied SQL over named batch or streaming tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedworks import tables


def run_sql(spark: SparkSession, sql: str, **named: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword DataFrame visible under its name.

    Names are bound as temporary views for this statement; the result is an
    ordinary (batch or streaming) DataFrame planned by Catalyst.
    """
    for name, df in named.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# Example service query: total count per stored word.
WORD_TOTALS_SQL = "SELECT word, sum(cnt) AS total FROM word_totals GROUP BY word"


def run_word_totals_sql(spark, folder):
    suffix = uuid.uuid4().hex[:8]
    totals = tables.load(spark, folder, "word_totals")
    return run_sql(spark, WORD_TOTALS_SQL.replace("word_totals", f"word_totals_{suffix}"),
                   **{f"word_totals_{suffix}": totals})

# The same statement in DuckDB, for testing.
WORD_TOTALS_DUCKDB_SQL = "SELECT word, CAST(sum(cnt) AS BIGINT) AS total FROM word_totals GROUP BY word"
