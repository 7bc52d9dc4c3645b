"""Loading the input tables of a tables folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.session import apply_runtime_defaults


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    Jobs interpret times in UTC, so the session's time zone is set to UTC.
    """
    apply_runtime_defaults(spark)
    return spark.read.parquet(table_path(folder, name))
