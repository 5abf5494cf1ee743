"""Shared helpers for grouping near-duplicates into connected components.

Rows with equal `content` form an equivalence class, so exact duplicates are compared only once.
Each class is a `node` in the similarity graph: a struct that sorts classes by their minimum id, so
the root of a connected component identifies the duplicate group.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, struct

from tallyhaul.operators.graphs import find_non_root_nodes
from tallyhaul.operators.joins import attach_counted


def class_node_key(min_id: Column, content: Column) -> Column:
    """Build a class's node key. Null ids sort last, so a non-null id is preferred as the root."""
    return struct(
        min_id.isNull().alias("anonymous"), min_id.alias("id"), content.alias("content")
    )


def assign_duplicate_groups(
    df: DataFrame, classes: DataFrame, edges: DataFrame, row_count: int
) -> DataFrame:
    """Add `root`, the minimum node reachable via `edges`, and the other columns of `classes`.

    `df` has `row_count` rows with `id` and `content`. `classes` has `content`, `node` and `uses`
    (the number of rows in the class). `edges` has the node columns `a` and `b`.
    """
    classes_with_roots = classes.join(find_non_root_nodes(edges), "node", "left")
    lookup = classes_with_roots.withColumn("root", coalesce("root", "node")).drop(
        "node"
    )
    return attach_counted(df, lookup, "content", row_count, spread_by=["id"])


class UnionFind:
    """Union-find over the rows of one task, so the task emits fewer edges than it has rows."""

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the component of each row in `left` with that of the paired row in `right`."""
        while len(left):
            left, right = self._find(left), self._find(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))

    def _find(self, indices: np.ndarray) -> np.ndarray:
        roots = self._roots[indices]
        while not np.array_equal(parents := self._roots[roots], roots):
            self._roots[indices] = roots = parents
        return roots

    def stars(self, nodes: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the linked row indices and, for each, the index of its component's minimum node."""
        roots = self._find(np.arange(len(nodes)))
        linked = np.flatnonzero(np.bincount(roots)[roots] > 1)
        sort_keys = [("anonymous", "ascending"), ("id", "ascending")]
        linked = linked[pc.sort_indices(nodes.take(linked), sort_keys).to_numpy()]
        _, first_indices, labels = np.unique(
            roots[linked], return_index=True, return_inverse=True
        )
        return linked, linked[first_indices[labels]]
