"""Test the sharded graph search against brute-force nearest neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tallyhaul.llm import queries
from tallyhaul.llm.neighbour_store import NeighbourStore
from tallyhaul.llm.neighbours import (
    BUILD_BEAM,
    LINKS,
    SEARCH_BEAM,
    SHARD_VALUES,
    NeighbourIndex,
)
from tallyhaul.llm.small_world import NO_NODE, SmallWorld
from tests.llm.corpus import with_conflicting_columns
from tests.support import frame, stopped_before_commit, collect_tuples


def embeddings(spark, rows, element_type="FLOAT"):
    return with_conflicting_columns(
        frame(spark, f"vec_id LONG, embedding ARRAY<{element_type}>", rows)
    )


def reference_neighbours(vectors: dict[int, list], query_ids, k=10) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        scores = (
            (math.dist(vectors[query_id], v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return rows


def compute_recall(results: list[tuple], vectors: dict[int, list], query_ids) -> float:
    """Validate the ranks and scores in `results`, then return recall@10."""
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in results:
        assert vec_id != query_id and score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), 1e-14
        )
        neighbours[query_id].append((score, vec_id))
        assert rank == len(neighbours[query_id])
    assert all(
        len(set(neighbours[q])) == 10 and neighbours[q] == sorted(neighbours[q])
        for q in query_ids
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in reference_neighbours(vectors, query_ids)
    }
    return len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) / len(expected)


def make_skewed_vectors() -> np.ndarray:
    """Generate scattered vectors, tight clusters and one vector repeated in a third of the rows."""
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(1200, 32))
    clustered = scattered[rng.integers(8, size=800)] + 0.01 * rng.normal(size=(800, 32))
    return rng.permutation(
        np.vstack([scattered, clustered, scattered[[9] * 1000]])
    ).astype("f4")


def test_query_recall_is_at_least_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(
        collect_tuples(
            queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    result_df = queries.nearest_neighbours(spark, data_dir)
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert (
        compute_recall(
            collect_tuples(result_df),
            vectors,
            [vec_id for vec_id in vectors if vec_id % 100 == 0],
        )
        >= 0.9
    )


def test_merges_results_across_shards_and_query_blocks(as_if_large, tmp_path):
    vectors = dict(enumerate(make_skewed_vectors().tolist()))
    vectors_df = embeddings(as_if_large, vectors.items())
    path = str(tmp_path / "index")
    NeighbourIndex.build(vectors_df, path, shard_values=64 * 600)
    index = NeighbourIndex.open(as_if_large, path)
    query_ids = range(0, 3000, 50)
    sizes = [len(shard.ids) for shard in index.shards.select("ids").collect()]
    assert sum(sizes) == 3000 and len(sizes) == 5 and max(sizes) < 700

    query_df = vectors_df.filter("vec_id % 50 = 0")
    results = collect_tuples(index.search(query_df, beam=30, block_values=64 * 25))
    assert compute_recall(results, vectors, query_ids) == pytest.approx(
        index.recall(query_df, beam=30)
    )
    assert compute_recall(results, vectors, query_ids) >= 0.95
    assert compute_recall(collect_tuples(index.scan(query_df)), vectors, query_ids) == 1

    rebuilt_index = NeighbourIndex.build(
        vectors_df.repartition(7), shard_values=64 * 600
    )
    assert collect_tuples(rebuilt_index.search(query_df, beam=30)) == results


def test_full_shard_of_random_vectors_maintains_recall():
    points = (
        np.random.default_rng(2)
        .normal(size=(SHARD_VALUES // 64 + 100, 64))
        .astype("f4")
    )
    vectors = points[100:]
    query_vectors = points[:100]
    graph = SmallWorld.build(vectors, LINKS, BUILD_BEAM)
    actual = np.vstack(
        [nodes[:, :10] for _, nodes in graph.search(query_vectors, SEARCH_BEAM)]
    )
    expected = np.argsort(np.vecdot(vectors, vectors) - 2 * query_vectors @ vectors.T)[
        :, :10
    ]
    assert np.mean([np.isin(a, b).mean() for a, b in zip(expected, actual)]) >= 0.93


def test_layers_shrink_and_search_visits_few_nodes(monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(4000, 3))
    graph = SmallWorld.build(vectors, links=6, beam=20)
    assert graph.layer_sizes == [4000, 666, 111, 18, 3] and graph.neighbours.ndim == 1
    for layer in graph.layers:
        adjacency = [row[row != NO_NODE].tolist() for row in layer]
        assert layer.max() < len(layer)
        assert all(
            len(set(row) - {node}) == len(row) for node, row in enumerate(adjacency)
        )

    candidate_counts = []
    original_method = SmallWorld._candidates
    monkeypatch.setattr(
        SmallWorld,
        "_candidates",
        lambda *args: candidate_counts.append(len(args[2])) or original_method(*args),
    )
    ((_, nodes),) = graph.search(vectors[-100:] + 1e-6, 10)
    assert (
        nodes[:, 0].tolist() == list(range(3900, 4000))
        and sum(candidate_counts) < 100 * 150
    )


def test_edge_case_rows(spark):
    rows = [
        (5, [3.0, 4.0]),
        (5, [3.0, 4.0]),
        (4, [3.0, 4.0]),
        (-2, [0.0, 8.0]),
        (3, [6.0, 8.0]),
    ]
    rows += [
        (6, [1.0] * 50_000),
        (7, [1.0, 0.0, 0.0]),
        (8, [1e300, 0.0, 0.0]),
        (None, [3.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [3.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors_df = embeddings(
        spark, [*rows, *enumerate(invalid_vectors, start=10)], "DOUBLE"
    )
    result_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.filter("vec_id IS NULL OR vec_id >= 5")
    )
    assert collect_tuples(result_df) == [
        (5, 1, 4, 0),
        (5, 2, -2, 5),
        (5, 3, 3, 5),
        (7, 1, 8, math.inf),
        (8, 1, 7, math.inf),
    ]


@pytest.mark.parametrize("magnitude", [1e-30, 1e30])
def test_maintains_recall_at_extreme_float32_magnitudes(spark, magnitude):
    vectors = dict(
        enumerate((make_skewed_vectors()[:600] * np.float32(magnitude)).tolist())
    )
    vectors_df = embeddings(spark, vectors.items())
    result_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.filter("vec_id < 20"), beam=40
    )
    assert compute_recall(collect_tuples(result_df), vectors, range(20)) >= 0.95


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    for indexed_df, query_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert NeighbourIndex.build(indexed_df).search(query_df).collect() == []


def test_store_adds_batches_idempotently_and_compacts_only_small_ones(spark, tmp_path):
    vectors = dict(enumerate(make_skewed_vectors()[:1120].tolist()))
    vectors_df = embeddings(spark, vectors.items())
    query_ids = range(0, 1120, 20)
    store = NeighbourStore(str(tmp_path), shard_values=64 * 500)
    store.add(vectors_df.filter("vec_id < 1000"), 0)
    large_batch_files = set(store.index(spark).shards.inputFiles())
    with stopped_before_commit():
        store.add(vectors_df.filter("vec_id >= 1000"), 1)
    assert store.read(spark).count() == 1000

    shard_counts = []
    for batch_id in (1, 2, 3, 2, 4):
        store.add(
            vectors_df.filter(f"vec_id >= 1000 AND vec_id % 4 = {batch_id - 1}"),
            batch_id,
        )
        shard_counts.append(store.index(spark).shards.count())
    index = store.index(spark)
    assert shard_counts == [3, 4, 5, 5, 3] and large_batch_files < set(
        index.shards.inputFiles()
    )
    assert collect_tuples(store.read(spark)) == list(vectors.items())
    assert (
        compute_recall(
            collect_tuples(index.search(vectors_df.filter("vec_id % 20 = 0"))),
            vectors,
            query_ids,
        )
        >= 0.95
    )


def test_store_handles_edge_case_batches(spark, tmp_path):
    store = NeighbourStore(str(tmp_path), "DOUBLE")
    query_rows = [(0, [0.1, 0.0])]
    assert (
        store.index(spark).search(embeddings(spark, query_rows, "DOUBLE")).collect()
        == []
    )
    near, far = (1, [0.1, 3.0]), (2, [0.1, 4.0])
    for batch_id, rows in enumerate(
        [[near, (3, [1.0])], [], [(4, None), (None, [1.0])], [near, far]]
    ):
        store.add(embeddings(spark, rows, "DOUBLE"), batch_id)
    for _ in range(2):
        result_df = store.index(spark).search(
            embeddings(spark, query_rows, "DOUBLE"), k=2
        )
        assert collect_tuples(result_df) == [(0, 1, 1, 3), (0, 2, 2, 4)]
        store.compact(spark)
    assert collect_tuples(store.read(spark)) == [near, far, (3, [1.0])]
