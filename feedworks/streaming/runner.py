"""Starting, draining and stopping streaming queries; table replays as streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedworks import tables
from feedworks.session import apply_runtime_defaults, is_folder


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay table ``name`` of a tables folder as a file stream (new files are picked up).

    A table is a folder of part files or a single file; a file is read through the
    folder that holds it, since a stream watches folders.
    """
    apply_runtime_defaults(spark)
    path = tables.table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_folder(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Pick up new files of ``folder`` as they arrive."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(folder)


def start(df: DataFrame, checkpoint: str, mode: str = "append",
          sink: Callable | None = None, fmt: str | None = None, path: str | None = None,
          name: str | None = None, trigger: dict | None = None,
          options: dict[str, str] | None = None,
          state_partitions: int | None = None,
          settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint; ``sink`` is a foreachBatch function.

    ``state_partitions`` (default: twice the cluster's cores) is the number of
    state partitions of a new query; the checkpoint keeps it for every later
    restart, so it is chosen once, when the query first starts.  ``settings`` are
    session settings that hold for this query only.
    """
    spark = df.sparkSession
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if sink is not None:
        w = w.foreachBatch(sink)
    elif fmt:
        w = w.format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w = w.trigger(**(trigger or {"availableNow": True}))
    parts = state_partitions or 2 * spark.sparkContext.defaultParallelism
    own = {"spark.sql.shuffle.partitions": str(parts), **(settings or {})}
    previous = {key: spark.conf.get(key) for key in own}
    try:
        for key, value in own.items():
            spark.conf.set(key, value)
        return w.start(path) if path else w.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def drain(query: StreamingQuery, timeout_s: int = 3600) -> None:
    """Wait until the query has processed everything available, then stop it."""
    if query.isActive:
        query.processAllAvailable()
    query.stop()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def run_once(df: DataFrame, checkpoint: str, mode: str = "append", **kw) -> StreamingQuery:
    """Process all input available now and stop."""
    q = start(df, checkpoint, mode, **kw)
    drain(q)
    return q


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines arriving on a TCP socket (``line`` column); for demos, not fault tolerant."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .load().withColumnRenamed("value", "line"))


def stream_csv(spark: SparkSession, folder: str, schema: str, sep: str = ";",
               max_files_per_trigger: int | None = None, corrupt_col: str = "corrupt_line") -> DataFrame:
    """Headerless delimited files picked up as they arrive in ``folder`` or a folder in it.

    A line with too few or too many fields, or with text in place of a number, keeps what could be
    read and stands whole in ``corrupt_col``, which is null for good lines.
    """
    return stream_folder(spark, folder, f"{schema}, {corrupt_col} STRING", max_files_per_trigger, fmt="csv",
                         options={"sep": sep, "header": "false", "mode": "PERMISSIVE",
                                  "columnNameOfCorruptRecord": corrupt_col, "recursiveFileLookup": "true"})


def stream_rate(spark: SparkSession, rows_per_second: int = 1, ramp_up_s: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Generated (timestamp, value) rows at a fixed rate."""
    reader = (spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
              .option("rampUpTime", f"{ramp_up_s}s"))
    if partitions:
        reader = reader.option("numPartitions", str(partitions))
    return reader.load()


def console_sink(df: DataFrame, checkpoint: str, mode: str = "update", rows: int = 20,
                 truncate: bool = False) -> StreamingQuery:
    """Print each trigger's result on the driver (small results only)."""
    return start(df, checkpoint, mode, fmt="console",
                 options={"numRows": str(rows), "truncate": str(truncate).lower()},
                 trigger={"processingTime": "5 seconds"})
