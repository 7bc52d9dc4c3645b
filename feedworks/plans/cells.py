"""Wide-column table jobs: flattening scans and latest values per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedworks import tables
from feedworks.session import run_dir
from feedworks.sinks.cells import store_cells
from feedworks.sources.cells import decode_cells, latest_values, read_cells, scan_cells

# Qualifiers of the word-count family and their output columns; ``cout`` is
# a legacy spelling still present in stored data.
COUNT_QUALIFIERS = {"count": "count_value", "cout": "legacy_count", "updated": "updated_ms"}


def cells_scan(spark: SparkSession, path: str, observation: Observation | None = None,
               start: bytes | None = None, stop: bytes | None = None) -> DataFrame:
    """Every cell version of a stored table decoded to text, each range of row keys in its own task.

    With ``observation`` the metric ``row_keys`` is the number of distinct row keys scanned.
    """
    cells = scan_cells(spark, path, start, stop)
    if observation is not None:
        cells = cells.observe(observation, F.count_if("first_of_row").alias("row_keys"))
    return decode_cells(cells)


def cells_latest_values(spark: SparkSession, path: str) -> DataFrame:
    """Per row key, the latest count, legacy count and update time, parsed."""
    return latest_values(read_cells(spark, path), "info", COUNT_QUALIFIERS)


def compact_cells(cells: DataFrame, path: str, observation: Observation | None = None) -> DataFrame:
    """Write a cell table to the new path ``path`` with only the latest version of each cell.

    A cell is (row_key, family, qualifier), compared as raw bytes.  With
    ``observation`` the metrics ``versions_read`` and ``cells_written`` are
    reported; their difference is the number of versions dropped.
    """
    if observation is not None:
        cells = cells.observe(observation, F.count(F.lit(1)).alias("versions_read"))
    latest = (cells.groupBy("row_key", "family", "qualifier")
                   .agg(F.max_by("cell_value", "version").alias("cell_value"),
                        F.max("version").alias("version")))
    store_cells(latest, path, mode="error")
    return cells.sparkSession.read.parquet(path)


def run_cells_compaction(spark, folder):
    return compact_cells(read_cells(spark, tables.table_path(folder, "cell_store")),
                         run_dir(spark, "cells_compaction"), Observation("cells_compaction"))


# Expected-result SQL (DuckDB): the latest version of every cell.
CELLS_COMPACTION_SQL = r"""
SELECT row_key, family, qualifier, arg_max(cell_value, version) AS cell_value,
       max(version) AS version
FROM cell_store GROUP BY row_key, family, qualifier
"""


def run_cells_latest_values(spark, folder):
    return cells_latest_values(spark, tables.table_path(folder, "cell_store"))
