"""Vectorized n-gram extraction, deduplication, lookup and sharding.

A set of n-grams is a matrix of word ids with one column per n-gram. Row 0 is the predicted word,
row 1 the preceding word, and so on, so dropping the last row gives the back-off n-gram and dropping
the first gives the context.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhaul.llm.katz.blocks import Routing

# Ids reserved for special tokens.
START, END, UNKNOWN = 0, 1, 2
FIRST_WORD_ID = 3

KEY_LIMIT = 2**63

# Odd 64-bit multipliers that spread consecutive ids across the hash space.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def windows(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token of concatenated documents, left-padded with START."""
    rows = [tokens]
    while len(rows) < order:
        rows.append(np.where(tokens == START, START, np.roll(rows[-1], 1)))
    return np.stack(rows)


def distinct(
    grams: np.ndarray, sort_kind: str = "quicksort"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them.

    A `sort_kind` of "stable" is faster when the input consists of presorted blocks.
    """
    keys, sort_order = grams[0].astype(np.int64), None
    for row in grams[1:]:
        base = int(row.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= KEY_LIMIT:
            sort_order, keys = _ranked(keys, sort_order, sort_kind)
        keys *= base
        keys += row if sort_order is None else row[sort_order]
    sort_order, ranks = _ranked(keys, sort_order, sort_kind)
    inverse = np.empty(len(sort_order), np.int32)
    inverse[sort_order] = ranks
    return grams.take(sort_order[np.diff(ranks, prepend=-1) > 0], axis=1), inverse


def count_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts.

    Uses a plain sort where possible, which is faster than computing inverse indices.
    """
    shape = (grams.max(axis=1, initial=0) + 1).tolist()
    if math.prod(shape) >= KEY_LIMIT:
        grams, inverse = distinct(grams)
        return grams, np.bincount(inverse)
    keys, counts = np.unique(np.ravel_multi_index(grams, shape), return_counts=True)
    return np.stack(np.unravel_index(keys, shape)), counts


def _ranked(
    keys: np.ndarray, sort_order: np.ndarray | None, sort_kind: str
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys already permuted by `sort_order`; return the new order and sorted dense ranks."""
    permutation = np.argsort(keys, kind=sort_kind)
    keys = keys[permutation]
    np.cumsum(keys[1:] != keys[:-1], out=keys[1:])
    keys[:1] = 0
    return permutation if sort_order is None else sort_order[permutation], keys


def look_up(
    stored: np.ndarray, values: np.ndarray, queries: np.ndarray, missing: int
) -> np.ndarray:
    """Return each query n-gram's value, or `missing`. `stored` must be sorted and distinct."""
    stored_keys = stored[0].astype(np.int64)
    query_keys = queries[0].astype(np.int64)
    for stored_row, query_row in zip(stored[1:], queries[1:]):
        base = int(max(stored_row.max(), query_row.max())) + 1
        if (int(max(stored_keys[-1], query_keys.max())) + 1) * base >= KEY_LIMIT:
            ranks = np.cumsum(np.diff(stored_keys, prepend=stored_keys[0]) > 0) + 1
            stored_keys, query_keys = ranks, _lookup_sorted(
                stored_keys, ranks, query_keys, 0
            )
        stored_keys = stored_keys * base + stored_row
        query_keys = query_keys * base + query_row
    return _lookup_sorted(stored_keys, values, query_keys, missing)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, missing: int
) -> np.ndarray:
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], missing)


class Sharding(NamedTuple):
    """Hash partitioning of n-grams into shards.

    The shard key is the last two words, which co-locates an n-gram with its back-off n-grams while
    spreading even the most frequent word over all `shards` (Brants et al., 2007). For the few
    `hot_pairs` (sorted rows of two ids and a count), the key also includes the third word. Their
    counts are available to every task, so they need no co-location.

    In tables, the first shards are identified by their ascending `labels`. Any remaining shards are
    numbered consecutively after the last label.
    """

    shards: int
    hot_pairs: list[list[int]]
    labels: Sequence[int] = (0,)

    def label(self, shards: np.ndarray | int) -> np.ndarray:
        """Map shard indices to the labels used in tables, preserving their order."""
        label_indices = np.minimum(np.asarray(shards, np.int64), len(self.labels) - 1)
        return np.take(self.labels, label_indices) + (shards - label_indices)

    def hot_counts(self, grams: np.ndarray) -> np.ndarray:
        """Return the count of each n-gram's last two words if they are a hot pair, otherwise 0."""
        counts = np.zeros(grams.shape[1], np.int64)
        hot_pairs = np.array(self.hot_pairs, np.int64).reshape(-1, 3).T
        candidates = np.flatnonzero(
            np.maximum(grams[0], grams[1]) <= hot_pairs[:2].max(initial=-1)
        )
        if len(candidates):
            counts[candidates] = look_up(
                hot_pairs[:2],
                hot_pairs[2],
                grams[:2].take(candidates, axis=1),
                missing=0,
            )
        return counts

    def route(self, grams: np.ndarray) -> Routing:
        """Hash the n-grams and return a routing that groups them by shard."""
        hashes = sum(
            row.astype(np.uint64) * multiplier
            for row, multiplier in zip(grams[:2], _HASH_MULTIPLIERS)
        )
        if len(grams) > 2:
            hot_indices = np.flatnonzero(self.hot_counts(grams) > 0)
            hashes[hot_indices] += (
                grams[2, hot_indices].astype(np.uint64) * _HASH_MULTIPLIERS[2]
            )
        return Routing.of((hashes >> 32) * self.shards >> 32, self.shards)
