"""Columns evaluated exactly once per row.

Catalyst inlines projected expressions into later filters and projections,
so an expensive expression (decoding, splitting, parsing) referenced many
times can run many times per row.  Producing the values through a
generator makes them plain input columns of everything above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` (name -> expression), each evaluated once per row."""
    names = list(columns)
    packed = F.struct(*[columns[n].alias(n) for n in names])
    return df.select("*", F.inline(F.array(packed)).alias(*names))
