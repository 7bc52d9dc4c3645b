"""Catalog tables: registering datasets under names and reading them back."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _safe(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", name)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   unique: bool = True) -> str:
    """Register files at ``path`` as an external catalog table; returns its name.

    With ``unique`` the name gets a random suffix so concurrent jobs never
    collide.  The data is not copied.
    """
    table = f"{_safe(name)}_{uuid.uuid4().hex[:12]}" if unique else _safe(name)
    spark.catalog.createTable(table, path=path, source=fmt)
    return table


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by name (filters and projections push down)."""
    return spark.table(name)
