"""Jobs over the stored word-totals table: ids, keys, export forms and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks import tables
from feedworks.operators import relational as rel
from feedworks.session import run_dir
from feedworks.sources.catalog import read_catalog_table, register_table


def padded_ids(df: DataFrame, col: str = "id", prefix: str = "W", width: int = 12) -> DataFrame:
    """``prefix`` + id zero-padded to ``width`` digits; longer ids are never cut."""
    pattern = prefix.replace("%", "%%") + f"%0{width}d"
    return df.select(col, F.format_string(pattern, F.col(col)).alias("padded"))


def add_row_keys(df: DataFrame, col: str = "word") -> DataFrame:
    """Hex MD5 of the word's UTF-8 bytes and a random dash-less UUID per row."""
    return df.select("id", F.md5(F.encode(F.col(col), "UTF-8")).alias("md5_key"),
                     F.replace(F.expr("uuid()"), F.lit("-"), F.lit("")).alias("row_uuid"))


def render_rows(df: DataFrame, time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Export text form: doubles stay numbers, nulls stay null, the rest becomes text.

    Timestamps use ``time_format`` (UTC session), arrays become JSON arrays.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            cols.append(F.date_format(c, time_format).alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(c).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def extend_columns(df: DataFrame) -> DataFrame:
    """Keep every column; add typed empty columns and lenient cast copies.

    Casts use ``try_cast``: text that is not a plain (optionally signed,
    space-padded) integer in range becomes null instead of failing.
    """
    return df.withColumns({
        "school": F.lit(None).cast("string"),
        "grand": F.lit(None).cast("int"),
        "game": F.col("word").try_cast("int"),
        "lol": F.col("word").cast("string"),
        "chiji": F.col("cnt").try_cast("int"),
    })


def filter_to_parquet(spark: SparkSession, table: str, path: str, threshold: int = 10) -> DataFrame:
    """Catalog table rows with ``cnt > threshold`` saved as Parquet; returns them read back."""
    kept = read_catalog_table(spark, table).where(F.col("cnt") > threshold)
    kept.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- jobs over a tables folder -------------------------------------------

def _totals(spark, folder):
    return tables.load(spark, folder, "word_totals")


def run_padded_word_ids(spark, folder):
    return padded_ids(_totals(spark, folder))


def run_add_row_keys(spark, folder):
    return add_row_keys(_totals(spark, folder))


def run_render_rows(spark, folder):
    return render_rows(_totals(spark, folder).select("id", "word", "cnt", "updated_at"))


def run_paginate_query_result(spark, folder):
    return rel.paginate(_totals(spark, folder).select("id", "word", "cnt", "updated_at"),
                        ["id"], 0, 99)


def run_export_word_totals_extended(spark, folder):
    name = register_table(spark, "word_totals", tables.table_path(folder, "word_totals"))
    return extend_columns(read_catalog_table(spark, name))


def run_catalog_filter_to_parquet(spark, folder):
    name = register_table(spark, "word_totals", tables.table_path(folder, "word_totals"))
    return filter_to_parquet(spark, name, run_dir(spark, "catalog_filter"), threshold=10)


# ---- expected-result SQL (DuckDB) over the tables, for testing -------------------

PADDED_WORD_IDS_SQL = "SELECT id, printf('W%012d', id) AS padded FROM word_totals"

RENDER_ROWS_SQL = r"""
SELECT CAST(id AS VARCHAR) AS id, word, CAST(cnt AS VARCHAR) AS cnt,
       strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S') AS updated_at
FROM word_totals
"""

PAGINATE_QUERY_RESULT_SQL = r"""
SELECT id, word, cnt, timezone('UTC', updated_at) AS updated_at,
       (SELECT count(*) FROM word_totals) AS total
FROM word_totals ORDER BY id LIMIT 100 OFFSET 0
"""

EXPORT_WORD_TOTALS_EXTENDED_SQL = r"""
SELECT id, word, cnt, timezone('UTC', updated_at) AS updated_at,
       CAST(NULL AS VARCHAR) AS school, CAST(NULL AS INTEGER) AS grand,
       CASE WHEN regexp_full_match(word, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*')
            THEN TRY_CAST(regexp_replace(word, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')
                          AS INTEGER) END AS game,
       word AS lol, TRY_CAST(cnt AS INTEGER) AS chiji
FROM word_totals
"""

CATALOG_FILTER_TO_PARQUET_SQL = r"""
SELECT id, word, cnt, timezone('UTC', updated_at) AS updated_at FROM word_totals WHERE cnt > 10
"""
