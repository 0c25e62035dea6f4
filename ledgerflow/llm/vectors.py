"""Columns of vectors: which are usable, and their numbers as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column, limit: float = float("inf")) -> Column:
    """True for vectors without null, NaN or infinite components; false for null ones.

    With ``limit``, components of that size or more are not usable either.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= F.lit(limit)))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def common_length(vectors: DataFrame, vector: str) -> int:
    """The number of components that most vectors have, 0 for a table without any; of equals the smaller one."""
    lengths = vectors.groupBy(F.size(vector).alias("length")).count().filter("length > 0")
    found = lengths.orderBy(F.desc("count"), "length").first()
    return found["length"] if found else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """Vectors of ``length`` components each as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)
