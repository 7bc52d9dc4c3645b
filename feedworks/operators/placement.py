"""Explicit data placement: routing rows to chosen output partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def initial_bucket(col: str):
    """0 when the first character is a-z, 1 when A-Z, 2 otherwise (empty and null too)."""
    first = F.substring(F.col(col), 1, 1)
    return (F.when(first.rlike("^[a-z]$"), 0)
             .when(first.rlike("^[A-Z]$"), 1)
             .otherwise(2)).cast("int")


def route_by_initial(df: DataFrame, col: str, bucket_col: str = "bucket") -> DataFrame:
    """Add the initial bucket and place bucket b in output partition b (three partitions)."""
    with_bucket = df.withColumn(bucket_col, initial_bucket(col))
    return with_bucket.repartitionById(3, F.col(bucket_col))


def aggregate_into_partitions(df: DataFrame, keys: list[str], value: str, n: int,
                              out: str = "total") -> DataFrame:
    """Per-key sums spread over exactly ``n`` hash partitions, each key in one.

    The sum is combined per task before its shuffle; the small aggregated
    result is then hash-placed on the keys.
    """
    totals = df.groupBy(*keys).agg(F.sum(value).alias(out))
    return totals.repartition(n, *keys)


def tag_partitions(df: DataFrame, out: str = "partition_id") -> DataFrame:
    """Label rows with the partition that holds them."""
    return df.withColumn(out, F.spark_partition_id())


def partition_load(df: DataFrame, key: str, n: int) -> DataFrame:
    """(key, partition, records, partition_records, partition_share) of rows placed by ``key``.

    The rows are really placed, as a job keyed by ``key`` would have them, and labelled there.  Only
    the key column is moved; a key's rows are then counted where they lie.
    """
    placed = tag_partitions(df.select(key).repartition(n, key), "partition")
    keys = placed.groupBy("partition", key).agg(F.count(F.lit(1)).alias("records"))
    loads = keys.groupBy("partition").agg(F.sum("records").alias("partition_records"))
    total = loads.agg(F.sum("partition_records").alias("all_records"))
    loads = loads.join(F.broadcast(total)).select(
        "partition", "partition_records",
        (F.col("partition_records") / F.col("all_records")).alias("partition_share"))
    return keys.join(F.broadcast(loads), "partition").select(
        key, "partition", "records", "partition_records", "partition_share")
