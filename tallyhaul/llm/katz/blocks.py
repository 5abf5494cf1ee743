"""Compact binary encoding that packs many numbers into one Spark row.

With one row per n-gram, every shuffle would be several times the size of the corpus. Instead,
n-grams are packed into one block per source and destination, at about six bytes per n-gram.
Encoding and decoding are vectorized across all blocks in a task, so the cost per n-gram stays
bounded even when the corpus is so large that each block contains only one.

Integers are encoded as varints with seven data bits per byte. A block is an array of byte planes:
the lowest byte of every value, then the next byte of the values that need one, and so on. Doubles
are stored in a single plane.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

PACKED_TYPE = pa.list_(pa.binary())


class Routing(NamedTuple):
    """Items grouped by destination: the sort `order`, plus per-block `receivers` and `sizes`."""

    order: np.ndarray
    receivers: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, destinations: np.ndarray, num_destinations: int) -> "Routing":
        """Group items by destination id (< `num_destinations`), preserving order within blocks."""
        destinations = destinations.astype(np.min_scalar_type(num_destinations))
        order = np.argsort(destinations, kind="stable")
        destinations = destinations[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(destinations, prepend=-1))
        return cls(order, destinations[starts], np.diff(starts, append=len(order)))


def block_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each block, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def pack(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """Encode doubles or non-negative integers as blocks of the given `sizes` (default: one block).

    If `values` is a matrix, each column is one item.
    """
    matrix = np.atleast_2d(values)
    offsets = block_offsets([matrix.shape[1]] if sizes is None else sizes) * len(matrix)
    remaining = matrix.T.ravel()
    planes = []
    if remaining.dtype.kind == "f":
        planes.append(_slices(remaining, offsets * remaining.itemsize))
    else:
        while len(remaining) or not planes:
            continuation_indices = np.flatnonzero(remaining > 127)
            low_bytes = remaining.astype(np.uint8)
            low_bytes[continuation_indices] |= 128
            planes.append(_slices(low_bytes, offsets))
            offsets = np.searchsorted(continuation_indices, offsets)
            remaining = remaining[continuation_indices] >> 7
    block_order = (
        np.arange(len(planes) * len(planes[0])).reshape(len(planes), -1).T.ravel()
    )
    list_offsets = np.arange(len(offsets), dtype=np.int32) * len(planes)
    return pa.ListArray.from_arrays(
        list_offsets, pa.concat_arrays(planes).take(block_order)
    )


def _slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_planes(blocks: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Concatenate each byte plane across all blocks."""
    blocks = blocks.combine_chunks() if isinstance(blocks, pa.ChunkedArray) else blocks
    offsets = blocks.offsets.to_numpy()
    starts = offsets[:-1]
    plane_counts = np.diff(offsets)
    planes = (
        blocks.values.take(starts[plane_counts > n] + n)
        for n in range(plane_counts.max())
    )
    return [
        np.frombuffer(plane.buffers()[2], np.uint8, plane.total_values_length)
        for plane in planes
    ]


def unpack(blocks: pa.Array | pa.ChunkedArray, rows: int = 1) -> np.ndarray:
    """Decode one or more integer blocks, in order, into a matrix with `rows` rows."""
    planes = _concat_planes(blocks)
    values = high_bits = np.empty(0, np.int32 if len(planes) <= 4 else np.int64)
    for plane in reversed(planes):
        values = (plane & 127).astype(high_bits.dtype)
        values[np.flatnonzero(plane > 127)] |= high_bits << 7
        high_bits = values
    return np.ascontiguousarray(values.reshape(-1, rows).T)


def unpack_doubles(blocks: pa.Array | pa.ChunkedArray, rows: int = 1) -> np.ndarray:
    """Decode blocks of doubles into a matrix, as `unpack` does for integers."""
    return _concat_planes(blocks)[0].view(np.float64).reshape(-1, rows).T


def pack_sorted(ngrams: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack a matrix, delta-encoding its first row, which must be non-decreasing in each block."""
    delta_encoded = ngrams.copy()
    starts = block_offsets(sizes)[:-1]
    delta_encoded[0, 1:] -= ngrams[0, :-1]
    delta_encoded[0, starts] = ngrams[0, starts]
    return pack(delta_encoded, sizes)


def unpack_sorted(
    blocks: pa.Array | pa.ChunkedArray, sizes: np.ndarray, rows: int
) -> np.ndarray:
    """Decode a matrix encoded by `pack_sorted`."""
    ngrams = unpack(blocks, rows)
    starts = block_offsets(sizes)[:-1]
    first_row = np.cumsum(ngrams[0], dtype=np.int64)
    first_row -= np.repeat(first_row[starts] - ngrams[0, starts], sizes)
    if first_row.max() > np.iinfo(ngrams.dtype).max:
        ngrams = ngrams.astype(np.int64)
    ngrams[0] = first_row
    return ngrams
