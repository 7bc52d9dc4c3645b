"""Reading array columns of vectors into matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite numbers."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                                        & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def common_length(rows: DataFrame, vector_col: str) -> int:
    """The most frequent number of components, 0 for an empty table; the smaller of equals."""
    sizes = (rows.groupBy(F.size(vector_col).alias("size")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), "size").first())
    return sizes["size"] if sizes else 0


def matrix(column: pa.Array | pa.ChunkedArray, length: int, dtype=np.float64) -> np.ndarray:
    """One row per vector of ``length`` components, none of them null."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(
        len(column), length)


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, also where squares of their components overflow."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
