"""Loading files into a table as they arrive, with a report on each file."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.plans.records import parse_people_lines
from feedworks.session import is_folder
from feedworks.streaming.runner import run_once

REPORT = "file_name string, lines bigint, loaded bigint, refused bigint"
PEOPLE = "file_name string, line_no int, name string, age int, hobby string"


def _write_delivery(rows: DataFrame, path: str, delivery: str) -> None:
    (rows.withColumn("delivery", F.lit(delivery)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(path))


def _read_deliveries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    schema = f"{schema}, delivery string"
    return spark.read.schema(schema).parquet(path) if is_folder(spark, path) else spark.createDataFrame([], schema)


def intake_sink(path: str, run: str):
    """A ``foreachBatch`` function that loads people files into ``path``/people and reports on them.

    The rows of a trigger are stored under the name of the run and its number, so a trigger that is
    run again replaces its own rows and no others.  Files that another trigger has reported are left
    out and repeated lines of a file dropped, so delivering a file again, or starting from a new
    checkpoint, loads nothing twice.  The report is written last: a file is in it only once its people
    are stored.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delivery = f"{run}-{batch_id}"
        done = _read_deliveries(spark, f"{path}/report", REPORT).where(F.col("delivery") != delivery)
        lines = (batch.join(done.select("file_name"), "file_name", "left_anti")
                 .dropDuplicates(["file_name", "line_no"]))
        people = parse_people_lines(lines).select("file_name", "line_no", "name", "age", "hobby")
        _write_delivery(people, f"{path}/people", delivery)
        stored = (_read_deliveries(spark, f"{path}/people", PEOPLE).where(F.col("delivery") == delivery)
                  .groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded")))
        report = (lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
                  .join(stored, "file_name", "left")
                  .select("file_name", "lines", F.coalesce("loaded", F.lit(0)).alias("loaded"))
                  .withColumn("refused", F.col("lines") - F.col("loaded")))
        _write_delivery(report, f"{path}/report", delivery)
    return write


def take_in_people_files(lines: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Load the files that have arrived since the last run; returns the report on all files so far.

    ``lines`` is a stream of (file_name, line_no, line) in which a file comes whole.
    """
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    run_once(lines, checkpoint, sink=intake_sink(path, run))
    return _read_deliveries(lines.sparkSession, f"{path}/report", REPORT).drop("delivery")


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """The people loaded so far."""
    return _read_deliveries(spark, f"{path}/people", PEOPLE).drop("delivery")
