"""Tests for tenure tiers, outlier fences and exact quantiles."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhaul.operators import quantiles
from tallyhaul.operators.quantiles import Distribution, group_quantiles
from tests.support import frame, collect_by_key, collect_tuples

NAN, INF = float("nan"), float("inf")
SHARES = [Fraction(twelfths, 12) for twelfths in (0, 3, 4, 8, 9, 12)]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=30))
def test_quantiles_match_numpy_for_arbitrary_floats(spark, values):
    actual = Distribution(frame(spark, "x DOUBLE", zip(values)), "x").quantiles(SHARES)
    scale = max(map(abs, values))
    assert actual == pytest.approx(
        np.quantile(values, list(map(float, SHARES))), abs=scale * 1e-14
    )


@pytest.fixture(scope="module")
def hard_columns() -> dict[str, list[float]]:
    rng = random.Random(3)
    return {
        "crowded": [1 + rng.random() * 1e-9 for _ in range(9000)]
        + [1.005, -1e300, 1e300],
        "tied": [0.0] * 6000 + [rng.gauss(0, 1) for _ in range(6001)],
        "small": [3.0, 1.0],
    }


def test_quantiles_are_exact_when_values_cluster_in_one_bin(spark, hard_columns):
    for values in hard_columns.values():
        distribution = Distribution(frame(spark, "x DOUBLE", zip(values)), "x")
        expected = np.quantile(values, list(map(float, SHARES)))
        assert distribution.quantiles(SHARES) == pytest.approx(
            expected, rel=1e-15, abs=0
        )
        iqr_ranks = [
            rank
            for rank, x in enumerate(sorted(values))
            if expected[1] <= x <= expected[4]
        ]
        assert list(distribution.ranks_between(expected[1], expected[4])) == iqr_ranks


def test_large_and_small_groups_have_exact_quantiles(spark, hard_columns, monkeypatch):
    monkeypatch.setattr(quantiles, "SORTABLE_GROUP_ROWS", 100)
    valid_rows = [
        (name, value) for name, values in hard_columns.items() for value in values
    ]
    ignored_rows = [(None, 1.0), ("tied", NAN), ("tied", None)]
    df = frame(spark, "key STRING, x DOUBLE", valid_rows + ignored_rows)
    probabilities_by_column = {
        f"q{index}": probability for index, probability in enumerate(SHARES)
    }
    actual = collect_by_key(
        group_quantiles(df, ["key"], "x", probabilities_by_column), "key"
    )
    assert actual.keys() == hard_columns.keys()
    for name, values in hard_columns.items():
        expected = [len(values), *np.quantile(values, list(map(float, SHARES)))]
        assert list(actual[name])[1:] == pytest.approx(expected, rel=1e-15, abs=0)
