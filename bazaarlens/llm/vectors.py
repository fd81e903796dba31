"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that are not null or zero and hold finite numbers only."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & good & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_doubles(df: DataFrame, vector: str) -> Column:
    return F.transform(F.col(vector), lambda x: x.cast("double"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column of doubles, all of one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    """``count`` random unit directions, in orthogonal sets as far as they go."""
    pick = np.random.default_rng(seed)
    sets = [np.linalg.qr(pick.normal(size=(dimensions, dimensions)))[0] for _ in range(-(-count // dimensions))]
    return np.concatenate(sets, axis=1)[:, :count]
