"""Mergeable approximate aggregates: distinct counts, quantiles, heavy hitters.

All are partial aggregates, so each task summarizes its rows before the
shuffle and a hot group never brings its raw rows to one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets gives about 0.8% relative standard error and
# counts small sets exactly (the sketch keeps a coupon list below that size).
HLL_LG_K = 14
# Rank accuracy of percentile_approx: error at most n / 10000.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group_col: str, value_col: str, out: str,
                    lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct ``value_col`` per ``group_col`` (nulls ignored).

    The sketch skips empty text, so every value gets a character in front.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col(value_col).cast("string")), lg_k)
    return (df.groupBy(group_col)
              .agg(F.hll_sketch_estimate(sketch).alias(out)))


def approx_percentiles(df: DataFrame, group_col: str, value_col: str,
                       quantiles: dict[str, float],
                       accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles per group; each result is a value of the group."""
    qs = list(quantiles.values())
    agg = F.percentile_approx(F.col(value_col), qs, accuracy).alias("_q")
    return (df.groupBy(group_col).agg(agg)
              .select(group_col, *[F.col("_q")[i].alias(name)
                                   for i, name in enumerate(quantiles)]))


def heavy_hitters(items: DataFrame, item_col: str, phi: float, eps: float,
                  out: str = "est_count") -> DataFrame:
    """Items making up at least ``phi`` of all, with counts at most ``eps`` of all too high.

    Each task keeps a frequent-items sketch of fixed size, whose counts are never
    too low and at most 3.5 / size of all items too high; the sketches merge into one.
    """
    most = math.floor(1 / (phi - eps)) + 1
    size = max(most, math.ceil(3.5 / eps))
    top = F.call_function("approx_top_k", F.col(item_col), F.lit(most), F.lit(size))
    found = items.agg(F.count(item_col).alias("_n"), top.alias("_top")).select("_n", F.inline("_top"))
    return (found.where(F.col("count") >= F.lit(phi) * F.col("_n"))
                 .select(F.col("item").alias(item_col), F.col("count").alias(out)))
