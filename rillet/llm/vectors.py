"""Vector columns: which rows count, and their values as a numpy matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that are not null, empty or zero and hold finite numbers only."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long vectors as rows in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def first_by_hash(rows: DataFrame, key: str, vector: str, n: int) -> np.ndarray:
    """At most ``n`` vectors, those with the smallest hash of their key, as a matrix."""
    held = rows.select(key, vector).orderBy(F.xxhash64(key), key).limit(n).collect()
    return np.array([r[vector] for r in held], dtype=np.float64) if held else np.zeros((0, 0))
