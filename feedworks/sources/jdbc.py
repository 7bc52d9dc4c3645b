"""JDBC tables: parallel reads, writes, identifier quoting and type mapping.

Connection details and credentials always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# URL prefix -> identifier quote character used in generated statements.
QUOTE_BY_URL_PREFIX = {
    "jdbc:mysql": "`",
    "jdbc:oracle": '"',
    "jdbc:postgresql": '"',
    "jdbc:pivotal:greenplum": '"',
}
# Column types renamed in generated DDL; other types pass through unchanged.
DDL_TYPE_RENAMES = {"double": "double precision", "string": "text"}


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a database table, split into ``num_partitions`` range reads when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "append", column_types: str | None = None) -> None:
    """Write rows to a database table; ``column_types`` sets DDL types on create."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    for k, v in properties.items():
        writer = writer.option(k, v)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def quote_char(url: str) -> str:
    for prefix, q in QUOTE_BY_URL_PREFIX.items():
        if url.startswith(prefix):
            return q
    return ""


def quote_ident_col(name: Column, url: Column) -> Column:
    """Quote a name for the dialect of ``url`` unless it is already wrapped."""
    q = F.lit("")
    for prefix, ch in reversed(list(QUOTE_BY_URL_PREFIX.items())):
        q = F.when(url.startswith(prefix), F.lit(ch)).otherwise(q)
    wrapped = (F.length(name) >= 2) & name.startswith(q) & name.endswith(q)
    return F.when((q == "") | wrapped, name).otherwise(F.concat(q, name, q))


def ddl_type_col(type_name: Column) -> Column:
    out = type_name
    for src, dst in DDL_TYPE_RENAMES.items():
        out = F.when(type_name == src, F.lit(dst)).otherwise(out)
    return out
