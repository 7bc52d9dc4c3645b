"""Extension points for user code: registered functions and batch mappers.

User functions run in Python workers and get their data in Arrow batches.  Column
functions and batch mappers work on whole batches, table functions on one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER_NAME = "upper_full"


def _upper(s: pd.Series) -> pd.Series:
    # Python's str.upper applies the full Unicode case mapping ('ß' -> 'SS')
    # independent of any locale; nulls stay null.
    return s.str.upper()


def upper_udf():
    """Vectorized upper-case function (null in, null out)."""
    return F.pandas_udf(_upper, "string")


def register_upper(spark: SparkSession, name: str = UPPER_NAME) -> str:
    """Register the upper-case function for SQL under ``name``."""
    spark.udf.register(name, upper_udf())
    return name


def udf_sql(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
            return_type: str) -> str:
    """Register a vectorized scalar function for SQL use."""
    spark.udf.register(name, F.pandas_udf(fn, return_type))
    return name


def udf_column(df: DataFrame, fn: Callable[[pd.Series], pd.Series], return_type: str,
               col: str, out: str) -> DataFrame:
    """Apply a vectorized scalar function to one column."""
    return df.withColumn(out, F.pandas_udf(fn, return_type)(F.col(col)))


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: str) -> DataFrame:
    """Run ``fn`` over each Arrow record batch of every partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield fn(b)
    return df.mapInArrow(run, schema)


def table_function(spark: SparkSession, name: str, fn: Callable[..., Iterable[tuple]], schema: str):
    """Register ``fn``, which gives any number of rows for its arguments, for SQL and DataFrames.

    In SQL it is called as ``FROM t, LATERAL name(t.column)``; ``flat_map_rows`` takes what this
    returns.  ``fn`` must accept nulls.
    """
    class Rows:
        def eval(self, *values):
            yield from fn(*values)

    made = F.udtf(Rows, returnType=schema, useArrow=False)
    spark.udtf.register(name, made)
    return made


def flat_map_rows(df: DataFrame, made, *columns: str) -> DataFrame:
    """Each row of ``df`` joined with the rows that a table function makes of its ``columns``."""
    return df.lateralJoin(made(*[F.col(c).outer() for c in columns]))
