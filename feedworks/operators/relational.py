"""Thin relational operators with the semantics the jobs need.

Joins match null keys by default (key/value pair semantics), set
differences keep left duplicates, and top-k helpers always put the limit
directly on the sort so Spark plans a per-task bounded top-k instead of a
global sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def project(df: DataFrame, columns: dict[str, str] | list[str]) -> DataFrame:
    """Select columns, renaming with a {source: target} mapping."""
    if isinstance(columns, dict):
        return df.select(*[F.col(s).alias(t) for s, t in columns.items()])
    return df.select(*columns)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    return df.where(predicate)


def _key_condition(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    conds = [(left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds)


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str,
          null_safe: bool) -> DataFrame:
    l, r = left.alias("_l"), right.alias("_r")
    joined = l.join(r, _key_condition(l, r, keys, null_safe), how)
    key_cols = ([F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
                if how == "full" else [F.col(f"_l.{k}").alias(k) for k in keys])
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_l, *rest_r)


def join_inner(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Equi-join; null keys match each other unless ``null_safe`` is false."""
    return _join(left, right, keys, "inner", null_safe)


def join_left(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Every left row, with the matching right columns or nulls."""
    return _join(left, right, keys, "left", null_safe)


def join_full(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Matched pairs plus unmatched rows of both sides under one key column."""
    return _join(left, right, keys, "full", null_safe)


def join_cross(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of a left and a right row; the output is as large as their product."""
    return left.crossJoin(right)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name, then distinct rows."""
    return a.unionByName(b).distinct()


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return a.distinct().intersect(b.distinct())


def subtract(left: DataFrame, right: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Left rows with no null-safe match in ``right``; left duplicates are kept."""
    keys = keys or left.columns
    l, r = left.alias("_l"), right.alias("_r")
    return l.join(r, _key_condition(l, r, keys, True), "left_anti")


def map_values(df: DataFrame, col: str, expr: Column) -> DataFrame:
    """Replace the value column with ``expr``; keys and other columns unchanged."""
    return df.withColumn(col, expr)


def sort_rows(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    return df.orderBy(*keys)


def top_k(df: DataFrame, col: str, k: int) -> DataFrame:
    """The k largest values of ``col``, repeats kept, descending."""
    return df.orderBy(F.col(col).desc()).limit(k)


def bottom_k(df: DataFrame, col: str, k: int) -> DataFrame:
    """The k smallest values of ``col``, repeats kept, ascending."""
    return df.orderBy(F.col(col).asc()).limit(k)


def first_rows(df: DataFrame, n: int, order: list[str | Column]) -> DataFrame:
    """The first n rows in ``order``."""
    return df.orderBy(*order).limit(n)


def paginate(df: DataFrame, order: list[str | Column], start: int = 0,
             end: int | None = None, total_col: str = "total") -> DataFrame:
    """Rows at zero-based positions ``start..end`` (inclusive) plus the table's row count.

    The count is a scalar subquery, so the page and the total come from one
    query plan.
    """
    if start < 0 or (end is not None and end < start):
        raise ValueError("need 0 <= start <= end")
    page = df.orderBy(*order).offset(start)
    if end is not None:
        page = page.limit(end - start + 1)
    total = df.select(F.count(F.lit(1))).scalar()
    return page.withColumn(total_col, total)


def sum_by_key(df: DataFrame, keys: list[str], col: str, out: str = "total") -> DataFrame:
    """Per-key sum with partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(F.sum(col).alias(out))


def integer_avg_by_key(df: DataFrame, keys: list[str], col: str, out: str = "avg") -> DataFrame:
    """Per-key mean truncated toward zero, from a 64-bit sum and a count."""
    sums = df.groupBy(*keys).agg(F.sum(F.col(col).cast("bigint")).alias("_sum"),
                                 F.count(col).alias("_n"))
    return sums.select(*keys, F.expr("_sum div nullif(_n, 0)").alias(out))


def global_sum(df: DataFrame, col: str, out: str = "total") -> DataFrame:
    """One-row sum of a column; null on empty input."""
    return df.agg(F.sum(col).alias(out))


def row_count(df: DataFrame, out: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(out))


def max_string(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Greatest text value by code-point order."""
    return df.agg(F.max(F.col(col).cast("string")).alias(out or f"max_{col}"))
