"""File readers: text lines, text with byte offsets, JSON Lines, records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.functions.jsonfields import is_complete, parse_object
from feedworks.functions.text import is_blank


def read_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the text files at ``path`` (a file, folder or glob)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_text_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """(byte_offset, line) records through Hadoop's text input format.

    Offsets come from the input format itself, so they are exact per file and
    need no ordering step.  Lines pass through Python workers once.
    """
    rdd = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    schema = T.StructType([T.StructField("byte_offset", T.LongType()),
                           T.StructField("line", T.StringType())])
    return spark.createDataFrame(rdd, schema)


def read_json_files(spark: SparkSession, path: str,
                    corrupt_col: str = "corrupt_record") -> DataFrame:
    """JSON Lines files with an inferred schema; primitives are kept as text."""
    return (spark.read.option("mode", "PERMISSIVE")
            .option("primitivesAsString", "true")
            .option("columnNameOfCorruptRecord", corrupt_col)
            .json(path))


def infer_json_keys(lines: DataFrame, line_col: str = "line") -> list[str]:
    """Union of top-level member names over all JSON object lines, sorted.

    The distinct-key aggregation runs on the executors; only the key names,
    which make up the schema, reach the driver.
    """
    keys = (lines.select(F.explode(F.json_object_keys(F.col(line_col))).alias("k"))
            .distinct().orderBy("k"))
    return [r["k"] for r in keys.collect()]


def parse_json_lines(lines: DataFrame, line_col: str = "line",
                     keys: list[str] | None = None,
                     corrupt_col: str = "corrupt_record") -> DataFrame:
    """JSON Lines held in a text column, one row per non-blank line.

    Columns are the given (or inferred) member names as text, plus
    ``corrupt_col`` holding lines that are not one valid JSON object.
    """
    if keys is None:
        keys = infer_json_keys(lines.where(~is_blank(line_col)), line_col)
    line = F.col(line_col)
    parsed = parse_object(line, T.StructType([T.StructField(k, T.StringType()) for k in keys]))
    ok = is_complete(parsed, line)
    return (lines.where(~is_blank(line_col))
            .select(*[F.when(ok, parsed["value"][k]).alias(k) for k in keys],
                    F.when(~ok, line).alias(corrupt_col)))


def from_records(spark: SparkSession, rows, schema: str | T.StructType,
                 partitions: int | None = None) -> DataFrame:
    """Distribute in-memory records as a typed table."""
    df = spark.createDataFrame(rows, schema)
    return df.repartition(partitions) if partitions else df
