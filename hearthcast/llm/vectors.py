"""Validation, sampling and NumPy conversion for embedding columns."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Return false if a vector is null, empty or all zeros, or contains a null, NaN or infinity."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    # NaN sorts above infinity, and `array_contains` returns null on a miss if any element is null.
    is_finite = (max_value < math.inf) & ~F.array_contains(vector, -math.inf)
    return F.coalesce(is_finite & ((min_value != 0) | (max_value != 0)), F.lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding them to `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize nonzero rows, avoiding intermediate overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def seeded_uniform(seed: int) -> Column:
    """Return a deterministic uniform value in [0, 1) for each `(id, vector)` row."""
    return F.shiftrightunsigned(F.xxhash64("id", "vector", F.lit(seed)), 11) / 2.0**53


def sample_rows(df: DataFrame, n_rows: int, sample_size: int, seed: int) -> pa.Table:
    """Sample up to `sample_size` of `n_rows` `(id, vector)` rows, independent of partitioning."""
    random_key = seeded_uniform(seed)
    candidates_df = df.filter(random_key < (1.1 * sample_size + 30) / max(n_rows, 1))
    return (
        candidates_df.orderBy(random_key)
        .limit(sample_size)
        .select("id", "vector")
        .toArrow()
    )
