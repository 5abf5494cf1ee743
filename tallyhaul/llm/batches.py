"""Helpers for splitting Arrow batches of text to limit per-task memory use."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multi-megabyte rows need small row groups to keep Parquet files splittable across tasks.
LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into evenly sized slices of up to roughly `max_bytes` of `text`.

    `text` must be non-null. A single row is never split.
    """
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        targets = np.linspace(
            0, end_offsets[-1], math.ceil(end_offsets[-1] / max_bytes) + 1
        )[1:-1]
        split_indices = np.unique(
            [0, *np.searchsorted(end_offsets, targets) + 1, len(batch)]
        )
        for start, end in pairwise(split_indices):
            yield batch.slice(start, end - start)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of `values` with the given `lengths`, which must be positive."""
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)
