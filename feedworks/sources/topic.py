"""Message topics in the record layout used by every topic job.

Records carry ``msg_key`` and ``msg_value`` (binary), ``topic``,
``topic_partition``, ``msg_offset`` (per partition), ``msg_ts`` (append time)
and ``ts_type``.  A live topic is read through Spark's Kafka source and
renamed into this layout; an exported topic (a Parquet dataset in the same
layout) is read directly, as a batch or replayed as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.binary import utf8

TOPIC_SCHEMA = ("msg_key BINARY, msg_value BINARY, topic STRING, topic_partition INT, "
                "msg_offset BIGINT, msg_ts TIMESTAMP, ts_type INT")

_KAFKA_RENAMES = {"key": "msg_key", "value": "msg_value", "topic": "topic",
                  "partition": "topic_partition", "offset": "msg_offset",
                  "timestamp": "msg_ts", "timestampType": "ts_type"}


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(k).alias(v) for k, v in _KAFKA_RENAMES.items()])


def read_topic_batch(spark: SparkSession, servers: str, topic: str,
                     starting: str = "earliest", ending: str = "latest",
                     options: dict[str, str] | None = None) -> DataFrame:
    """Bounded read of a Kafka topic between two offsets (needs the Kafka connector)."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("endingOffsets", ending))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return _from_kafka(reader.load())


def stream_topic(spark: SparkSession, servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None,
                 starting: str = "earliest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic, optionally capping records per trigger."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return _from_kafka(reader.load())


def read_topic_export(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of an exported topic (Parquet in the topic layout)."""
    return spark.read.parquet(path)


def stream_topic_export(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        schema: str = TOPIC_SCHEMA,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay an exported topic folder as a stream, one or more files per trigger."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def decode_messages(df: DataFrame) -> DataFrame:
    """Binary key and value to UTF-8 text, metadata copied unchanged."""
    return df.select(utf8("msg_key").alias("key"), utf8("msg_value").alias("value"),
                     "topic", "topic_partition", "msg_offset", "msg_ts", "ts_type")
