"""User-defined mergeable aggregates in two Arrow-batched steps.

``partial`` summarizes the rows of each task per key (state stays small no
matter how many rows a key has), the partial states are shuffled by key,
and ``merge`` combines the states of one key, at most one per input task.
No group's raw rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame


def aggregate_custom(df: DataFrame, keys: list[str],
                     partial: Callable[[pd.DataFrame], pd.DataFrame], partial_schema: str,
                     merge: Callable[[pd.DataFrame], pd.DataFrame], out_schema: str) -> DataFrame:
    """Run ``partial`` per task and ``merge`` per key.

    ``partial`` maps a pandas frame of raw rows to partial-state rows and must
    also accept its own output (it is re-applied to fold batches together).
    ``merge`` maps all partial rows of one key to the output rows.
    """
    def per_task(batches):
        state = None
        for pdf in batches:
            part = partial(pdf)
            state = part if state is None else partial(pd.concat([state, part], ignore_index=True))
        if state is not None and len(state):
            yield state

    partials = df.mapInPandas(per_task, partial_schema)
    return partials.groupBy(*keys).applyInPandas(merge, out_schema)


def top_k_per_group(df: DataFrame, key: str, value: str, k: int, out: str = "top") -> DataFrame:
    """The k largest ``value`` per ``key``, descending, repeats kept."""
    types = dict(df.dtypes)

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        ranked = pdf.sort_values(value, ascending=False, kind="stable")
        return ranked.groupby(key, sort=False, dropna=False).head(k)[[key, value]]

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        top = pdf[value].nlargest(k).astype("int64").tolist()
        return pd.DataFrame({key: [pdf[key].iloc[0]], out: [top]})

    return aggregate_custom(df.select(key, value), [key], partial,
                            f"{key} {types[key]}, {value} {types[value]}", merge,
                            f"{key} {types[key]}, {out} array<bigint>")
