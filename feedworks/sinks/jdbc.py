"""Streaming sinks into database tables over JDBC.

Spark writes JDBC rows in parallel but has no upsert; keyed writes go to a
staging table in parallel, then one statement per trigger merges them.  The
statement runs through a caller-supplied executor (a function taking SQL
text), so connection handling stays with the caller.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedworks.sources.jdbc import write_jdbc


def jdbc_snapshot_sink(url: str, table: str, properties: dict[str, str]):
    """``foreachBatch`` function replacing ``table`` with each complete result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_jdbc(batch, url, table, dict(properties, truncate="true"), mode="overwrite")
    return write


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """Standard ``MERGE`` of staged rows into the target on ``keys``."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def jdbc_upsert_sink(url: str, table: str, keys: list[str], properties: dict[str, str],
                     execute: Callable[[str], None]):
    """``foreachBatch`` function upserting absolute values by key, safe to replay.

    Each trigger overwrites a staging table named after the target, then
    merges it; replaying a trigger merges the same absolute values again.
    """
    staging = f"{table}_staging"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_jdbc(batch, url, staging, dict(properties, truncate="true"), mode="overwrite")
        execute(merge_statement(table, staging, keys, batch.columns))
    return write
