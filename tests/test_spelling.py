"""Tests for alias suggestions and the edit-distance join, checked against a cross join."""

import random

import duckdb
import pytest

from tallyhaul.operators import spelling
from tallyhaul.operators.spelling import suggest_aliases, edit_distance_join
from tests.support import frame, collect_tuples


@pytest.mark.parametrize(("max_edits", "small_side"), [(2, 32), (2, 1), (1, 1)])
def test_edit_distance_join_matches_brute_force(
    spark, monkeypatch, max_edits, small_side
):
    monkeypatch.setattr(spelling, "SMALL_SIDE", small_side)
    rng = random.Random(5)

    def make_random_strings() -> list[str]:
        stems = ("".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(200))
        return sorted(
            {stem + rng.choice(["", "supplyinc", "suplyinc"]) for stem in stems}
        )

    probes = make_random_strings()
    candidates = make_random_strings()
    expected = duckdb.execute(
        """SELECT a, b, levenshtein(a, b) AS distance FROM unnest(?) AS x(a), unnest(?) AS y(b)
           WHERE distance <= ? ORDER BY ALL""",
        [probes, candidates, max_edits],
    ).fetchall()
    join_inputs = [
        frame(spark, "text STRING", zip(strings)) for strings in (probes, candidates)
    ]
    assert collect_tuples(edit_distance_join(*join_inputs, max_edits)) == expected


def test_suggests_closest_company_only_for_unmatched_names(spark):
    listed_companies = [
        "ACME, inc",
        "Acme Inc",
        "Acne Inc",
        "Old Acme",
        "Bolt",
        "物流",
        None,
        "Far Away",
    ]
    shipping_companies = ["Acme Inc.", "Acme Inc", "Old Acne", "Boat", "Belt", "運輸"]
    suggestions = suggest_aliases(
        frame(spark, "company STRING", zip(listed_companies)),
        frame(spark, "company STRING", zip(shipping_companies)),
        frame(spark, "company_aliases", [(1, "Old Acme", "Acme Inc")]),
    )
    assert collect_tuples(suggestions) == [
        ("ACME, inc", "Acme Inc", 0),
        ("Acne Inc", "Acme Inc", 1),
        ("Bolt", "Belt", 1),
    ]
