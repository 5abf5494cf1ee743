"""Shared helpers for embedding operators: vector validation and matrix conversion."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, lit


def is_finite(vector: Column) -> Column:
    """Return true for a non-null, possibly empty vector with no null, NaN or infinite values."""
    # `array_contains` returns null if there is no match and the array contains a null.
    non_finite = (lit(value).cast("float") for value in (math.nan, math.inf, -math.inf))
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(vector, value) for value in non_finite
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def is_nonzero(vector: Column) -> Column:
    """Return true if the vector has at least one nonzero component."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def as_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert non-null vectors of dimension `dim` to a matrix with one row per vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dim)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split the batches into non-empty slices of at most `max_rows` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)
