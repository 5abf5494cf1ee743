"""Test the tiled near-duplicate search against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from tallyhaul.llm import embedding_dedup
from tallyhaul.llm.embedding_dedup import (
    RotatedVectors,
    find_near_duplicates,
    principal_axes,
)
from tests.llm.corpus import min_id_per_component, with_conflicting_columns
from tests.support import frame, collect_tuples


def embeddings(spark, rows, element_type="FLOAT"):
    return with_conflicting_columns(
        frame(spark, f"vec_id LONG, embedding ARRAY<{element_type}>", rows)
    )


def make_clustered_vectors(dimensions: int, decay: float) -> np.ndarray:
    """Generate loose clusters (cosine similarity near 0.9), a tight cluster and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(40, dimensions))
    loose = centres[rng.integers(40, size=400)] + 0.35 * rng.normal(
        size=(400, dimensions)
    )
    tight = centres[0] + 0.01 * rng.normal(size=(200, dimensions))
    vectors = np.vstack([loose, tight, loose[[7] * 200]]) * decay ** np.arange(
        dimensions
    )
    return (vectors @ np.linalg.qr(rng.normal(size=(dimensions,) * 2))[0]).astype(
        np.float32
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("dimensions", "decay", "block_rows"),
    [(64, 1, 5000), (50, 0.8, 60), (20, 1, None), (3, 1, 9)],
)
def test_degrees_and_components_match_brute_force(
    as_if_large, monkeypatch, dimensions, decay, block_rows
):
    monkeypatch.setattr(embedding_dedup, "PATCH_COLUMNS", 100)
    vectors = make_clustered_vectors(dimensions, decay)
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    components = min_id_per_component(range(len(vectors)), np.argwhere(adjacency))
    result_df = find_near_duplicates(
        embeddings(as_if_large, enumerate(vectors.tolist())), 0.9, block_rows
    )
    assert collect_tuples(result_df) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in enumerate(components)
    ]


@pytest.mark.parametrize("size", [2, 64, 4096])
def test_block_size_grows_with_row_count_up_to_task_limit(size):
    row_counts = [1, 1000, 4000, 10**9]
    block_rows = [
        embedding_dedup.choose_block_rows(count, size, cores=6) for count in row_counts
    ]
    assert block_rows[:3] == [1, 200, 800]
    assert 800 < block_rows[3] <= math.ceil(embedding_dedup.BLOCK_VALUES / size)


def test_principal_axes_prune_most_pairs_early(spark):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(1000, 96)) * 0.93 ** np.arange(96)[::-1])
    axes = principal_axes(
        frame(spark, "vector ARRAY<DOUBLE>", zip(vectors.tolist())), 96
    )
    rotated = RotatedVectors(vectors @ axes)
    unrotated = RotatedVectors(vectors)
    for search in (rotated, unrotated):
        search.close_pairs(slice(0, 500), slice(500, 1000), 0.9)
    assert rotated.products < 0.2 * 500 * 500 * 96 < unrotated.products / 3


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (None, [3e-300, 4e-300]),
    ]
    rows += [(22, [-3.0, -4.0]), (23, [3.0, 4.0, 0.0]), (24, [3.0, 4.0, 0.1])]
    result_df = find_near_duplicates(
        embeddings(spark, [*enumerate(invalid_vectors), *rows], "DOUBLE")
    )
    assert collect_tuples(result_df) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, [5.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.0 - 1e-12])]
    result_df = find_near_duplicates(embeddings(spark, rows, "DOUBLE"), threshold=0.8)
    assert collect_tuples(result_df, "vec_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_empty_input(spark):
    assert find_near_duplicates(embeddings(spark, [])).collect() == []


def test_high_dimensional_vectors_are_partially_rotated(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MAX_ROTATED", 40)
    base, unrelated, noise = np.random.default_rng(0).normal(size=(3, 50_000))
    vectors = [base, base + 0.4 * noise, base + 0.6 * noise, unrelated, np.ones(70_000)]
    result_df = find_near_duplicates(
        embeddings(spark, enumerate(vector.tolist() for vector in vectors))
    )
    assert [row[1:3] for row in collect_tuples(result_df)] == [
        (1, 0),
        (2, 0),
        (1, 0),
        (0, 3),
        (0, 4),
    ]
