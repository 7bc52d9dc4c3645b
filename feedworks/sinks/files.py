"""Text output forms and their readers.

``single_file`` output is opt-in.  Small results (already aggregated rows) go
through one writing task; ``join_part_files`` makes one file of a large result
that many tasks have written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_tuple_text(df: DataFrame, path: str, columns: list[str],
                     single_file: bool = False) -> None:
    """Write ``(a,b,...)`` lines without quoting, replacing ``path``."""
    body = F.concat_ws(",", *[F.col(c).cast("string") for c in columns])
    out = df.select(F.concat(F.lit("("), body, F.lit(")")).alias("value"))
    (out.repartition(1) if single_file else out).write.mode("overwrite").text(path)


def read_tuple_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(word,count)`` lines back; the count follows the last comma."""
    m = F.regexp_extract("value", r"(?s)^\((.*),([0-9]+)\)\z", 1)
    n = F.regexp_extract("value", r"(?s)^\((.*),([0-9]+)\)\z", 2)
    return spark.read.text(path).select(m.alias("word"), n.try_cast("bigint").alias("count"))


def write_kv_text(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``key<TAB>value`` lines to a new folder (fails if it exists)."""
    out = df.select(F.concat_ws("\t", F.col(key).cast("string"),
                                F.col(value).cast("string")).alias("value"))
    out.write.mode("errorifexists").text(path)


def read_kv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` lines back."""
    parts = F.split("value", "\t", 2)
    return spark.read.text(path).select(parts[0].alias("word"),
                                        parts[1].try_cast("bigint").alias("count"))


JOINED_RANGE_BYTES = 64 << 20


def can_join_files(spark: SparkSession, path: str) -> bool:
    """Whether ``join_part_files`` works in the store of ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() in ("file", "hdfs")


def join_part_files(spark: SparkSession, path: str, range_bytes: int = JOINED_RANGE_BYTES) -> None:
    """Make one file of the uncompressed text files that a job has just written to ``path``.

    HDFS joins files without copying them.  In a folder shared by all machines, tasks copy ranges of
    at most ``range_bytes`` to their places in the new file, so none of them handles the whole.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = sorted((s.getPath().getName(), s.getLen()) for s in store.listStatus(folder)
                   if s.getPath().getName().startswith("part-"))
    if len(parts) < 2:
        return
    if store.getUri().getScheme() == "hdfs":
        rest = spark.sparkContext._gateway.new_array(hadoop.Path, len(parts) - 1)
        for i, (name, _) in enumerate(parts[1:]):
            rest[i] = hadoop.Path(folder, name)
        store.concat(hadoop.Path(folder, parts[0][0]), rest)
        return
    root = store.makeQualified(folder).toUri().getPath()
    joined = f"{root}/_joined"
    ranges, place = [], 0
    for name, size in parts:
        ranges += [(f"{root}/{name}", start, min(range_bytes, size - start), place + start)
                   for start in range(0, size, range_bytes)]
        place += size
    with open(joined, "wb") as whole:
        whole.truncate(place)

    def copy(share):
        for part, start, size, at in share:
            with open(part, "rb") as source, open(joined, "r+b") as whole:
                source.seek(start)
                whole.seek(at)
                while size:
                    piece = source.read(min(size, 1 << 20))
                    if not piece:
                        raise OSError(f"{part} is shorter than when it was written")
                    whole.write(piece)
                    size -= len(piece)

    if ranges:
        spark.sparkContext.parallelize(ranges, len(ranges)).foreachPartition(copy)
    for name, _ in parts:
        store.delete(hadoop.Path(folder, name), False)
    store.rename(hadoop.Path(folder, "_joined"), hadoop.Path(folder, parts[0][0]))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
