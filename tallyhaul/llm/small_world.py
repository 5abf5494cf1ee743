"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered from the top layer down, so each layer holds a prefix of the node ids and its
adjacency lists form one matrix. Searches are vectorized across queries, each expanding one node per
step. Nodes are inserted in batches that are small relative to the current graph (Manohar et al.,
2024).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Each candidate is packed into an integer that sorts by distance: the high bits of its squared
# distance as a double, then its node id, then an "expanded" flag.
NODE_BITS = 22
MAX_NODES = (1 << NODE_BITS) - 1
NO_NODE = -1
_NO_CANDIDATE = np.iinfo(np.int64).max

# Maximum insert batch size relative to the graph, since nodes in a batch cannot find each other.
BATCH_FRACTION = 0.2

# Approximate number of visited flags and coordinates per search batch, to bound memory usage.
BATCH_VALUES = 1 << 22

# Distances are computed in chunks of about this many coordinates to fit in the CPU cache.
CACHED_VALUES = 1 << 16

# Magnitude range in which squared differences neither overflow nor underflow in single precision.
SINGLE_PRECISION_RANGE = (1e-10, 1e15)


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW graph over distinct vectors.

    Attributes:
        vectors: One row per node.
        layer_sizes: The number of nodes in each layer, from the bottom layer up.
        neighbours: The adjacency lists of all layers in one flat array, in node order, padded with
            `NO_NODE`. Each node's last link points to the next node, so every node is reachable.
    """

    vectors: np.ndarray
    layer_sizes: list[int]
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> "SmallWorld":
        """Build a graph from `vectors`, which must be in effectively random order.

        Each new node connects to up to `links` of the `beam` nearest nodes found by a search, and
        reverse links can grow that to twice as many. Each layer is `links` times smaller than the
        layer below.
        """
        if len(vectors) >= MAX_NODES:
            raise ValueError(f"A graph holds fewer than {MAX_NODES} vectors.")
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * links:
            sizes.append(sizes[-1] // links)
        graph = cls(
            vectors, sizes, np.full(sum(sizes) * (2 * links + 1), NO_NODE, np.int32)
        )
        start = 1
        for level in reversed(range(len(sizes))):
            while start < sizes[level]:
                batch_size = min(
                    int(start * BATCH_FRACTION) + 1, graph._batch_rows(beam)
                )
                nodes = np.arange(start, start := min(start + batch_size, sizes[level]))
                graph._insert(nodes, level, links, beam)
        for layer in graph.layers:
            layer[:, -1] = next_nodes = np.roll(np.arange(len(layer)), -1)
            layer[:, :-1][layer[:, :-1] == next_nodes[:, None]] = NO_NODE
        return graph

    @cached_property
    def layers(self) -> list[np.ndarray]:
        """Views of `neighbours` with one row per node, from the bottom layer up."""
        rows = self.neighbours.reshape(sum(self.layer_sizes), -1)
        return np.split(rows, np.cumsum(self.layer_sizes)[:-1])

    def search(
        self, queries: np.ndarray, beam: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice and up to `beam` neighbours per query, nearest first."""
        beam, batch_size = min(beam, len(self.vectors)), self._batch_rows(beam)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            points = _cast_to_search_precision(queries[batch])
            entry_nodes = self._descend(points, 0)
            yield batch, self._explore(points, entry_nodes, self.layers[0], beam)

    @cached_property
    def _points(self) -> np.ndarray:
        return _cast_to_search_precision(self.vectors)

    def _batch_rows(self, beam: int) -> int:
        return (
            BATCH_VALUES // max(len(self.vectors) // 4, beam * self.vectors.shape[1])
            + 1
        )

    def _descend(self, points: np.ndarray, level: int) -> np.ndarray:
        """Find each point's entry node at `level` by greedy search through the layers above."""
        entry_nodes = np.zeros((len(points), 1), np.int32)
        for layer in self.layers[:level:-1]:
            entry_nodes = self._explore(points, entry_nodes, layer, 1)
        return entry_nodes

    def _explore(
        self, points: np.ndarray, frontier: np.ndarray, layer: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run a best-first search per point until its `beam` nearest candidates are expanded."""
        stride = len(layer) + 1
        unvisited = np.ones(len(points) * stride, bool)
        # Each search has a sentinel slot for `NO_NODE`, which is marked as already visited.
        unvisited[::stride] = False
        results = np.full((len(points), beam), _NO_CANDIDATE)
        active, best = np.arange(len(points)), results
        while len(active):
            visit_indices = frontier + (active * stride + 1)[:, None]
            new_indices = np.flatnonzero(unvisited.take(visit_indices))
            unvisited[visit_indices.take(new_indices)] = False
            candidates = np.full(frontier.shape, _NO_CANDIDATE)
            query_indices = active.take(new_indices // frontier.shape[1])
            candidates.put(
                new_indices,
                self._candidates(points, query_indices, frontier.take(new_indices)),
            )
            best = np.hstack([best, candidates])
            best.sort()
            best = best[:, :beam]
            first_unexpanded = np.arange(len(active)), (best & 1).argmin(axis=1)
            selected = best[first_unexpanded]
            best[first_unexpanded] |= 1
            if (done := selected & 1 == 1).any():
                results[active[done]] = best[done]
                active = active[~done]
                best = best[~done]
                selected = selected[~done]
            frontier = layer.take(_decode_node_ids(selected), axis=0)
        return _decode_node_ids(results)

    def _candidates(
        self, points: np.ndarray, query_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Pack each `nodes[i]` with its squared distance to `points[query_indices[i]]`."""
        squared_distances = np.empty(len(nodes))
        chunk_size = CACHED_VALUES // points.shape[1] + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(nodes), chunk_size)
        ):
            offsets = self._points.take(nodes[chunk], axis=0) - points.take(
                query_indices[chunk], axis=0
            )
            squared_distances[chunk] = np.einsum("ij,ij->i", offsets, offsets)
        return (
            squared_distances.view(np.int64) >> NODE_BITS + 1 << NODE_BITS | nodes
        ) << 1

    def _insert(self, nodes: np.ndarray, level: int, links: int, beam: int) -> None:
        points = self._points[nodes]
        nearest = self._descend(points, level)
        for layer in self.layers[level::-1]:
            nearest = self._explore(points, nearest, layer, max(beam, links))
            layer[nodes, :links] = selected = self._diverse(nodes, nearest, links)
            rows, slots = np.nonzero(selected != NO_NODE)
            self._link_back(layer[:, :-1], selected[rows, slots], nodes[rows])

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, new_nodes: np.ndarray
    ) -> None:
        """Add reverse links from `sources` to `new_nodes`, pruning any overflow with `_diverse`."""
        order = np.argsort(sources, kind="stable")
        sources = sources[order]
        new_nodes = new_nodes[order]
        max_degree = layer.shape[1]
        links_per_round = max_degree // 4 + 1
        rounds, slots = np.divmod(
            np.arange(len(sources)) - np.searchsorted(sources, sources), links_per_round
        )
        for round_index in range(rounds.max() + 1):
            in_round = rounds == round_index
            nodes, rows = np.unique(sources[in_round], return_inverse=True)
            candidates = np.hstack(
                [layer[nodes], np.full((len(nodes), links_per_round), NO_NODE)]
            )
            candidates[rows, max_degree + slots[in_round]] = new_nodes[in_round]
            candidates = -np.sort(-candidates)
            layer[nodes] = candidates[:, :max_degree]
            overflow_rows = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
            for batch in np.array_split(
                overflow_rows,
                len(overflow_rows) // self._batch_rows(4 * max_degree) + 1,
            ):
                batch_candidates = candidates[batch]
                occupied = np.nonzero(batch_candidates != NO_NODE)
                ranked = np.full(batch_candidates.shape, _NO_CANDIDATE)
                query_indices = nodes[batch][occupied[0]]
                ranked[occupied] = self._candidates(
                    self._points, query_indices, batch_candidates[occupied]
                )
                layer[nodes[batch]] = self._diverse(
                    nodes[batch], _decode_node_ids(np.sort(ranked)), max_degree
                )

    def _diverse(
        self, nodes: np.ndarray, sorted_candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select up to `max_degree` neighbours per node from candidates sorted nearest first.

        A candidate is pruned if it is closer to an already selected neighbour than to the node.
        This preserves links in all directions, and therefore between clusters.
        """
        offsets = (
            self._points.take(sorted_candidates, axis=0) - self._points[nodes, None]
        )
        dot_products = offsets @ offsets.transpose(0, 2, 1)
        occludes = (
            2 * dot_products > np.diagonal(dot_products, axis1=1, axis2=2)[:, :, None]
        )
        pruned = sorted_candidates == NO_NODE
        for i in range(sorted_candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~pruned[:, i, None]
        selected_indices = np.argsort(pruned, axis=1, kind="stable")[:, :max_degree]
        return np.take_along_axis(
            np.where(pruned, NO_NODE, sorted_candidates), selected_indices, axis=1
        )


def _decode_node_ids(candidates: np.ndarray) -> np.ndarray:
    return np.where(candidates == _NO_CANDIDATE, NO_NODE, candidates >> 1 & MAX_NODES)


def _cast_to_search_precision(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 unless the vectors are float32 and within `SINGLE_PRECISION_RANGE`."""
    magnitudes, (low, high) = np.abs(vectors).max(axis=1), SINGLE_PRECISION_RANGE
    is_float32_safe = (
        vectors.dtype == np.float32
        and low < magnitudes.min()
        and magnitudes.max() < high
    )
    return vectors if is_float32_safe else vectors.astype(np.float64, copy=False)
