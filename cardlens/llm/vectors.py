"""Vectors in Arrow columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def of_common_length(embeddings: DataFrame) -> DataFrame:
    """Rows whose embedding is as long as most are in the whole table; of equally common lengths, the largest."""
    length = F.size("embedding")
    most = embeddings.groupBy(length.alias("length")).count().where("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
    return embeddings.where(length == (most["length"] if most else -2))


def usable(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the matrix of the vectors, all of one length, that can be compared.

    Left out are zero vectors and those with null or non-finite components.
    """
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))
    good = np.isfinite(matrix).all(1) & (matrix != 0).any(1)
    return np.flatnonzero(good), matrix[good]


def as_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in np.ascontiguousarray(matrix, np.float64)], pa.binary())


def from_binary(column: pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(x.as_buffer()) for x in column]).reshape(len(column), -1)
