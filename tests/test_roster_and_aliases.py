"""Tests for sales rep assignment and alias graph resolution against plain Python references."""

import random

import pytest

from tallyhaul.operators.aliases import (
    canonicalize_companies,
    name_groups,
    resolve_chains,
)
from tallyhaul.operators.roster import (
    assign_sales_rep,
    deduplicate_roster,
    build_roster_entries,
    resolve_sales_reps,
)
from tests.support import frame, collect_tuples


def numbered(spark, table_name: str, rows, step: int = 1):
    return frame(
        spark, table_name, [(index * step, *row) for index, row in enumerate(rows)]
    )


def test_assigns_sales_rep_from_earliest_roster_entry(spark):
    roster_rows = [
        ("Rep 1", "Acme"),
        ("Rep 2", "Acme"),
        (None, "Ash"),
        ("Rep 2", "Ash"),
        ("Rep 3", "Cedar"),
        ("Rp 4", "Elm Works"),
        ("Rep 6", "Kid's Co"),
    ]
    manual_rows = [("Rep 9", "Acme"), ("Rp 5", "Elm")]
    rules = [
        ("Birch", "Cedar"),
        ("Cedar", "Birch"),
        ("Elm", "Elm Ltd"),
        ("Kid's Co", "Kid\\'s Co"),
    ]
    entries = build_roster_entries(
        numbered(spark, "rosters", roster_rows),
        numbered(spark, "manual_assignments", manual_rows),
        numbered(spark, "company_aliases", rules),
        {"Rp": "Rep"},
    )
    expected = [
        ("Acme", "Rep 1", "file"),
        ("Ash", "Unassigned", "file"),
        ("Birch", "Rep 3", "file"),
        ("Cedar", "Unassigned", None),
        ("Elm Ltd", "Rp 5", "manual"),
        ("Elm Works", "Rep 4", "file"),
        ("Kid\\'s Co", "Rep 6", "file"),
    ]
    companies = frame(spark, "company STRING", expected)
    assert (
        collect_tuples(assign_sales_rep(companies, resolve_sales_reps(entries)))
        == expected
    )


def test_deduplication_keeps_entries_that_differ_in_extra_column(spark):
    roster_rows = [
        ("Rep", "Acme", "East"),
        ("Rep", "Acme", None),
        ("Rep", "Acme", "East"),
    ]
    roster = deduplicate_roster(
        build_roster_entries(numbered(spark, "rosters", roster_rows))
    )
    assert collect_tuples(roster) == [
        ("file", 0, "Rep", "Acme"),
        ("file", 1, "Rep", "Acme"),
    ]


@pytest.fixture(scope="module")
def rules() -> list[tuple[str, str]]:
    """Return alias rules with a long chain, a long cycle with a tail, a star and random edges."""
    rng = random.Random(11)
    chain = [f"chain {number}" for number in rng.sample(range(300), 300)]
    return [
        *zip(chain, chain[1:]),
        *(
            (f"ring {(step - 1) % 64}", f"ring {step % 64}")
            for step in range(64, 0, -1)
        ),
        ("tail", "ring 5"),
        *(
            (f"spoke {n}", "hub") if n % 3 else ("hub", f"spoke {n + 1}")
            for n in range(90)
        ),
        *(
            (f"name {rng.randrange(40)}", f"name {rng.randrange(40)}")
            for _ in range(70)
        ),
    ]


def test_rules_apply_once_and_in_order(spark, rules):
    def apply_rules(name):
        rename_count = 0
        for alias, canonical in rules:
            if name == alias != canonical:
                name, rename_count = canonical, rename_count + 1
        return name, rename_count

    names = [None, *sorted({"unlisted"}.union(*rules))]
    canonical_df = canonicalize_companies(
        frame(spark, "company STRING", zip(names)),
        numbered(spark, "company_aliases", rules, 9001),
    )
    assert collect_tuples(canonical_df) == [
        (name, *apply_rules(name)) for name in names
    ]


def test_resolves_alias_chains_and_detects_cycles(spark, rules):
    alias_map = {
        alias: canonical for alias, canonical in reversed(rules) if alias != canonical
    }

    def resolve_alias(name):
        for hops in range(len(alias_map) + 1):
            if name not in alias_map:
                return name, hops, False
            name = alias_map[name]
        return None, None, True

    resolved_df = resolve_chains(numbered(spark, "company_aliases", rules))
    assert collect_tuples(resolved_df) == [
        (alias, *resolve_alias(alias)) for alias in sorted(alias_map)
    ]


def test_name_groups_are_connected_components(spark, rules):
    groups = {}
    for edge in rules:
        merged = set().union(*(groups.get(name, {name}) for name in edge))
        groups.update(dict.fromkeys(merged, merged))
    groups_df = name_groups(numbered(spark, "company_aliases", rules))
    assert collect_tuples(groups_df) == sorted(
        (name, min(group)) for name, group in groups.items()
    )
