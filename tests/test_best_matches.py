"""Tests for the top-k bounding-box tree search against a brute-force reference."""

import random

import pytest
from pyspark.sql.functions import col, expr, struct

from tallyhaul.operators import best_matches as search
from tallyhaul.operators.best_matches import (
    find_top_k_matches,
    clamp_to_bounding_box,
    z_order,
)
from tests.support import frame, collect_tuples


def find_nearest(spark, queries: list[tuple], candidates: list[tuple]) -> list[tuple]:
    """Return the three nearest candidates for each query by Manhattan distance.

    Candidates with a smaller `x` than the query are excluded. A null `y` adds no distance.
    """

    def build_cost_expr(other: str):
        return expr(
            f"IF({other}.x >= x, {other}.x - x + coalesce(abs({other}.y - y), 0), NULL)"
        )

    matches_df = find_top_k_matches(
        frame(spark, "seeker LONG, block INT, x DOUBLE, y DOUBLE", queries),
        frame(spark, "name STRING, block INT, x DOUBLE, y DOUBLE", candidates),
        build_cost_expr,
        ideal=struct(clamp_to_bounding_box("x", "x"), clamp_to_bounding_box("y", "y")),
        order_by=[z_order(col("x"), col("y"))],
        k=3,
    )
    return collect_tuples(matches_df, "seeker", "rank", "cost", "match.name")


def reference_nearest(queries: list[tuple], candidates: list[tuple]) -> list[tuple]:
    costs = {query_id: [] for query_id, *_ in queries}
    for query_id, block, x, y in queries:
        for name, candidate_block, candidate_x, candidate_y in candidates:
            if candidate_block == block and candidate_x >= x:
                y_distance = 0 if None in (y, candidate_y) else abs(candidate_y - y)
                costs[query_id].append((candidate_x - x + y_distance, name))
    ranked = (
        (query_id, enumerate(sorted(matches)[:3], start=1))
        for query_id, matches in costs.items()
    )
    return sorted(
        (query_id, rank, *match)
        for query_id, matches in ranked
        for rank, match in matches
    )


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_matches_brute_force_with_ties_nulls_and_multiple_blocks(request, session):
    rng = random.Random(4)

    def sample_point() -> tuple:
        return rng.randrange(-15, 15), rng.choice([None, *range(-9, 9)])

    candidates = [
        (f"c{number}", rng.randrange(3), *sample_point()) for number in range(400)
    ]
    candidates.append(("alone", 7, 20, 0))
    points = {query_id: sample_point() for query_id in range(80)}
    queries = [
        (i, block, *point)
        for i, point in points.items()
        for block in rng.sample(range(8), 2)
    ]
    matches = find_nearest(request.getfixturevalue(session), queries, candidates)
    assert matches == reference_nearest(queries, candidates) and len(matches) > 100


def test_search_expands_few_nodes_despite_many_candidates_and_duplicates(
    spark, monkeypatch
):
    rng = random.Random(5)
    probe_counts = []
    original_match_rows = search.match_rows
    monkeypatch.setattr(
        search,
        "match_rows",
        lambda *args: probe_counts.append(args[0].count())
        or original_match_rows(*args),
    )
    points = [(rng.randrange(9999), rng.randrange(9999)) for _ in range(20_000)]
    points += [points[0]] * 10_000
    candidates = [(f"c{number}", 0, *point) for number, point in enumerate(points)]
    queries = [(number, 0, *point) for number, point in enumerate(points[::1000])]
    assert find_nearest(spark, queries, candidates) == reference_nearest(
        queries, candidates
    )
    assert len(probe_counts) == 5 and max(probe_counts) < 12 * len(queries)


def test_empty_queries_or_candidates_return_no_rows(spark):
    assert (
        find_nearest(spark, [], [("a", 0, 1, 1)])
        == find_nearest(spark, [(1, 0, 1, 1)], [])
        == []
    )
