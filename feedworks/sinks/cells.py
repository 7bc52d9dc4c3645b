"""Writing cells to a wide-column table kept as Parquet in cell layout.

The layout is ``row_key, family, qualifier, cell_value`` (bytes) plus a
``version`` in epoch milliseconds; a put appends a new version and readers
take the highest version per cell, so writing the same result twice leaves
the same latest values.  Every put is stored in row-key order, in row groups that
each cover a narrow range of keys, so a scan of some keys reads little else.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.binary import utf8_bytes

ROW_GROUP_BYTES = 32 << 20


def to_cells(df: DataFrame, row_key: str, family: str, columns: list[str]) -> DataFrame:
    """One (row_key, family, qualifier, value) text cell per row and column, values as text."""
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"),
                                           F.col(c).cast("string").alias("value"))
                                  for c in columns]))
    return (df.select(F.col(row_key).cast("string").alias("row_key"), stacked.alias("_c"))
              .select("row_key", F.lit(family).alias("family"), "_c.qualifier", "_c.value"))


def store_cells(cells: DataFrame, store: str, mode: str = "append",
                row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Add cells of bytes and versions to a table, in row-key order."""
    order = ["row_key", "family", "qualifier"]
    (cells.repartitionByRange(*order).sortWithinPartitions(*order, F.desc("version"))
     .write.option("parquet.block.size", row_group_bytes).mode(mode).parquet(store))


def write_cells(cells: DataFrame, store: str, version: int | None = None) -> DataFrame:
    """Append text cells as one put each; returns the cells written, read back.

    All cells of one call share one version (the job's start time unless
    given), so a retried write rewrites identical versions.
    """
    version = int(time.time() * 1000) if version is None else version
    puts = cells.select(utf8_bytes("row_key").alias("row_key"), utf8_bytes("family").alias("family"),
                        utf8_bytes("qualifier").alias("qualifier"),
                        utf8_bytes("value").alias("cell_value"),
                        F.lit(version).cast("bigint").alias("version"))
    store_cells(puts, store)
    stored = cells.sparkSession.read.parquet(store)
    return (stored.where(F.col("version") == version)
                  .select("row_key", "family", "qualifier", "cell_value"))
