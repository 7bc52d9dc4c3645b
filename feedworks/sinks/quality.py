"""Clean/quarantine split of validated records in a single write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_quality(quality: DataFrame, path: str, columns: list[str]) -> tuple[str, str]:
    """Write ``status == 'valid'`` rows to ``path/outcome=clean`` and the rest to ``outcome=quarantine``.

    Rows are written once, partitioned by outcome, so the input is scanned a
    single time; each outcome folder is a table of its own.
    """
    outcome = F.when(F.col("status") == "valid", "clean").otherwise("quarantine")
    (quality.select(*columns, outcome.alias("outcome"))
            .write.mode("overwrite").partitionBy("outcome").parquet(path))
    return f"{path}/outcome=clean", f"{path}/outcome=quarantine"


def read_split(spark, clean: str, quarantine: str, schema: str) -> DataFrame:
    """Both outcome tables together (every record once); either may have no rows.

    They lie in one folder, which exists even if one of them does not.
    """
    return spark.read.schema(schema).parquet(clean.rsplit("/", 1)[0]).drop("outcome")
