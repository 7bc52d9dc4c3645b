"""Keyed Parquet tables with replayable upserts, whole-table snapshots and batch logs.

A keyed table is a log of changes: every upsert adds its rows in a new folder
``change=N`` and reading keeps the newest row of each key.  Nothing stored is
ever rewritten, so a write that fails half-way loses no row, and writing the
same absolute values again changes nothing.  To shorten a long log, write what
``read_keyed_table`` returns to a new path with ``create_keyed_table``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHANGE = "change"


def _files(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and the file system that holds it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def _changes(spark: SparkSession, path: str, complete: bool = False) -> list[int]:
    """Numbers of the changes stored at ``path``, optionally only of finished writes."""
    folder, files = _files(spark, path)
    if not files.exists(folder):
        return []
    found = [s.getPath().getName() for s in files.listStatus(folder)]
    numbers = sorted(int(n.removeprefix(f"{CHANGE}=")) for n in found if n.startswith(f"{CHANGE}="))
    if complete:
        numbers = [n for n in numbers if files.exists(_files(spark, f"{path}/{CHANGE}={n}/_SUCCESS")[0])]
    return numbers


def _add_change(rows: DataFrame, path: str) -> str:
    number = max(_changes(rows.sparkSession, path), default=-1) + 1
    rows.write.parquet(f"{path}/{CHANGE}={number}")
    return f"{path}/{CHANGE}={number}"


def create_keyed_table(df: DataFrame, path: str) -> None:
    """Start a keyed table at the new path ``path``; keys may repeat in ``df``."""
    df.write.parquet(f"{path}/{CHANGE}=0")


def upsert(updates: DataFrame, path: str) -> None:
    """Add ``updates``, one row per key, which replace all earlier rows of their keys."""
    _add_change(updates, path)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` values."""
    pick = F.max_by(F.struct(*[c for c in df.columns]), F.struct(*order))
    return df.groupBy(*keys).agg(pick.alias("_r")).select("_r.*")


def read_keyed_table(spark: SparkSession, path: str, keys: list[str], schema: str,
                     order: list[str] | None = None) -> DataFrame:
    """The newest row of each key; a table never written to is empty.

    Newest is the greatest ``order`` columns, then the latest change, so with
    ``order`` an older record never replaces a newer one, whenever it arrives.
    """
    if not _changes(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(f"{schema}, {CHANGE} BIGINT").parquet(path)
    return latest_per_key(log, keys, [*(order or []), CHANGE]).drop(CHANGE)


def read_keyed_table_with_repeats(spark: SparkSession, path: str, keys: list[str],
                                  schema: str) -> DataFrame:
    """Like ``read_keyed_table`` for tables created with repeated keys.

    A key that was never updated keeps all its rows.
    """
    log = spark.read.schema(f"{schema}, {CHANGE} BIGINT").parquet(path)
    newest = log.groupBy(*keys).agg(F.max(CHANGE).alias(CHANGE))
    a, b = log.alias("a"), newest.alias("b")
    same = reduce(lambda x, y: x & y, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in [*keys, CHANGE]])
    return a.join(b, same, "left_semi").drop(CHANGE)


def upsert_sink(path: str):
    """A ``foreachBatch`` function adding each micro-batch, one row per key, to a keyed table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, path)
    return write


def snapshot_sink(path: str):
    """A ``foreachBatch`` function making each batch (a complete result) the table's content.

    The result before stays readable until the new one is complete.  Of its own
    earlier results, the sink deletes all but the last two.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        written.append(_add_change(batch, path))
        if len(written) > 2:
            folder, files = _files(batch.sparkSession, written.pop(0))
            files.delete(folder, True)
    return write


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The last complete result written by ``snapshot_sink``; empty before the first."""
    done = _changes(spark, path, complete=True)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{CHANGE}={done[-1]}")


def batch_log_sink(path: str, skip_empty: bool = True):
    """A ``foreachBatch`` function storing each batch under ``batch_id=N`` (retries overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if skip_empty and batch.isEmpty():
            return
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id").parquet(path))
    return write
