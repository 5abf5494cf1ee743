"""Tests that incremental alias directory updates match a full recompute after each batch."""

import random
from contextlib import nullcontext

import pytest

from tallyhaul.errors import InputError
from tallyhaul.jobs import alias_directory
from tallyhaul.jobs.alias_directory import AliasDirectory
from tests.support import (
    frame,
    make_store_spy,
    stopped_before_commit,
    collect_tuples,
    write_files,
)
from tests.test_jobs import run


def reference_directory(rules: list[tuple]) -> dict[str, tuple]:
    alias_map, components = {}, {name: {name} for _, *names in rules for name in names}
    for _, alias, canonical in sorted(rules):
        if alias != canonical:
            alias_map.setdefault(alias, canonical)
        merged = components[alias] | components[canonical]
        components |= dict.fromkeys(merged, merged)

    def build_entry(name: str) -> tuple:
        renamed = resolved = name
        for _, alias, canonical in sorted(rules):
            renamed = canonical if renamed == alias else renamed
            resolved = alias_map.get(resolved, resolved)
        return (
            renamed,
            None if resolved in alias_map else resolved,
            min(components[name]),
        )

    return {name: build_entry(name) for name in components}


def test_change_log_matches_full_recompute_for_each_batch(spark, tmp_path):
    rng = random.Random(7)
    directory = AliasDirectory(str(tmp_path), buckets=2)
    names = [f"{letter}{i}" for letter in "aA" for i in range(20)]
    rules = [
        (order, *rng.choices(names, k=2)) for order in rng.sample(range(-99, 99), 45)
    ]
    batches = {
        5: rules[:20],
        2: [*rules[18:], (200, "x", "y"), (100, "y", "x"), (0, None, "z")],
    }
    known_rules, expected_changes = [], []
    for batch_no, batch in batches.items():
        directory.add(frame(spark, "company_aliases", batch), batch_no)
        before = reference_directory(known_rules)
        after = reference_directory(
            known_rules := list(
                {*known_rules, *(rule for rule in batch if all(rule[1:]))}
            )
        )
        expected_changes += [
            (batch_no, name, "changed" if name in before else "added", *entry)
            for name, entry in after.items()
            if entry != before.get(name)
        ]
        assert collect_tuples(directory.read(spark)) == sorted(
            (name, *after[name]) for name in after
        )
    directory.add(frame(spark, "company_aliases", [(999, "a1", "other")]), 5)
    assert collect_tuples(directory.changes(spark)) == sorted(expected_changes)


def test_new_rule_recomputes_only_its_connected_component(
    as_if_large, tmp_path, monkeypatch
):
    lines = ["Rule Order,Alias,Canonical", "10,A,B", "30,B,C"]
    lines += [f"{100 + number},Other {number},Hub" for number in range(50)]
    input_dir = write_files(tmp_path / "in", {"rules.csv": "\n".join(lines)})
    assert run("aliases", input_dir, "--load", 1, "--output", tmp_path) == 0

    spark = as_if_large
    directory = AliasDirectory(str(tmp_path))
    captured_dfs = []
    for name in ("compose_rules", "resolve_chains"):
        monkeypatch.setattr(
            alias_directory,
            name,
            make_store_spy(getattr(alias_directory, name), captured_dfs),
        )
    monkeypatch.setattr(alias_directory, "scratch_scope", lambda spark: nullcontext())
    directory.add(frame(spark, "company_aliases", [(20, "B", "A")]), 2)
    assert [rules_df.count() for rules_df in captured_dfs] == [3, 3]
    assert collect_tuples(directory.changes(spark).filter("batch_no = 2")) == [
        (2, "A", "changed", "A", None, "A"),
        (2, "B", "changed", "A", None, "A"),
    ]
    canonicalized_df = directory.canonicalize(
        frame(spark, "company STRING", zip(["Other 7", "Z", None]))
    )
    assert collect_tuples(canonicalized_df) == [
        (None, None),
        ("Other 7", "Hub"),
        ("Z", "Z"),
    ]


def test_uncommitted_or_conflicting_batch_leaves_state_unchanged(spark, tmp_path):
    directory = AliasDirectory(str(tmp_path))
    with stopped_before_commit():
        directory.add(frame(spark, "company_aliases", [(1, "Lost", "Gone")]), 7)
    directory.add(frame(spark, "company_aliases", [(1, "A", "B")]), 1)
    with pytest.raises(InputError, match="rule_order 1"):
        directory.add(frame(spark, "company_aliases", [(1, "X", "Y")]), 2)
    assert collect_tuples(directory.rules(spark)) == [(1, 1, "A", "B")]
    assert collect_tuples(directory.changes(spark), "company") == collect_tuples(
        directory.read(spark), "company"
    )
