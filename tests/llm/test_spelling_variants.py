"""Tests for the trie-based spelling variant search against brute-force pairwise edit distances."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhaul.llm import spelling_variants
from tallyhaul.llm.spelling_variants import (
    group_variants,
    extract_words,
    find_single_edit_pairs,
    vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    with_conflicting_columns,
)
from tests.support import frame, make_store_spy, collect_tuples


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) - len(shorter) == 1 and shorter in deletions


def reference_groups(
    counts: dict[str, int], neighbors: dict[str, list[str]] | None = None
) -> list[tuple]:
    neighbors = neighbors or {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    preferred_forms = {}
    for word, candidates in neighbors.items():
        most_frequent = min(
            candidates, key=lambda other: (-counts[other], other), default=None
        )
        if candidates and counts[most_frequent] >= 2 * counts[word]:
            preferred_forms[word] = most_frequent

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def counted(spark, counts: dict):
    return with_conflicting_columns(frame(spark, "word STRING, n LONG", counts.items()))


@pytest.mark.parametrize(
    ("session", "letters"), [("spark", "ab"), ("as_if_large", "aé<🙂")]
)
def test_dense_vocabulary_groups_match_brute_force(request, session, letters):
    spark = request.getfixturevalue(session)
    rng = random.Random(letters)
    words = ("".join(rng.choices(letters, k=rng.randrange(8))) for _ in range(900))
    counts = {word: rng.choice([1, 2, 3, 4, 8, 16, 32, 64]) for word in words}
    assert collect_tuples(group_variants(counted(spark, counts))) == reference_groups(
        counts
    )


def test_single_edits_at_every_position_are_found_once(spark):
    stem = "mississippi"
    words = {stem, stem + "s", stem + "ss", "imssissippi"}
    for i in range(len(stem)):
        words |= {
            stem[:i] + replacement + stem[i + 1 :]
            for replacement in ("", "a", "z", "z" + stem[i])
        }
    actual = find_single_edit_pairs(counted(spark, dict.fromkeys(words, 1))).collect()
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_preferred_forms_require_double_frequency_and_resolve_to_root(spark):
    counts = {
        "colour": 5,
        "color": 10,
        "dolor": 20,
        "colon": 20,
        "colors": 11,
        None: 9,
        "alone": 1,
    }
    assert collect_tuples(group_variants(counted(spark, counts))) == [
        ("alone", None, "alone", 1, 0, None),
        ("colon", None, "colon", 20, 1, None),
        ("color", "colon", "colon", 10, 4, 20),
        ("colors", None, "colors", 11, 1, None),
        ("colour", "color", "colon", 5, 1, 10),
        ("dolor", None, "dolor", 20, 1, None),
    ]


def test_sums_duplicate_words_and_drops_zero_or_null_counts(spark):
    rows = [("color", 3), ("colour", 3), ("color", 3), ("color", None)]
    rows += [("colon", 0), ("colons", 0), ("dolor", None)]
    assert collect_tuples(
        group_variants(frame(spark, "word STRING, n LONG", rows))
    ) == [
        ("color", None, "color", 6, 1, None),
        ("colour", "color", "color", 3, 1, 6),
    ]


def test_very_long_words_take_few_passes(spark, monkeypatch):
    advance_calls = []
    monkeypatch.setattr(
        spelling_variants,
        "advance",
        make_store_spy(spelling_variants.advance, advance_calls),
    )
    affix = "é" + "ab" * 20_000
    counts = {
        affix + "x" + affix: 8,
        affix + "y" + affix: 4,
        affix + affix: 2,
        affix: 1,
    }
    actual = collect_tuples(
        group_variants(counted(spark, counts)), "n", "n_near", "form_n"
    )
    assert (
        actual == [(1, 0, None), (2, 2, 8), (4, 2, 8), (8, 2, None)]
        and len(advance_calls) == 2
    )


@pytest.mark.parametrize(("session", "levels"), [("spark", 1), ("as_if_large", 3)])
def test_deep_trie_levels_take_one_pass_without_missing_pairs(
    request, monkeypatch, session, levels
):
    spark = request.getfixturevalue(session)
    rng = random.Random(levels)
    advance_calls = []
    monkeypatch.setattr(spelling_variants, "SINGLE_LEVELS", levels)
    monkeypatch.setattr(
        spelling_variants,
        "advance",
        make_store_spy(spelling_variants.advance, advance_calls),
    )
    words = {("ha" * 100)[:length] for length in range(200)} | {
        "z" * size for size in range(90)
    }
    for word in sorted(words)[1::2]:
        pos = rng.randrange(len(word))
        words.add(word[:pos] + rng.choice(["", "é", "é" + word[pos]]) + word[pos + 1 :])
    words |= {"".join(rng.choices("ahz", k=rng.randrange(8))) for _ in range(400)}
    actual = find_single_edit_pairs(counted(spark, dict.fromkeys(words, 1))).collect()
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert (
        sorted(tuple(sorted(pair)) for pair in actual) == expected
        and len(advance_calls) == levels + 1
    )


def test_extract_words_preserves_accented_capitals_and_counts_duplicate_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "ÉCOLE's école-ÉcolE abcd a×b÷c word" + "s" * 30_000 + "Ārrest"),
    ]
    words_df = extract_words(documents(spark, rows))
    assert to_multiset(words_df.filter("doc_id = 904")) == Counter(
        {(904, "École"): 2, (904, "école"): 1}
    )
    assert collect_tuples(vocabulary(words_df, min_count=2)) == [
        ("twice", 2),
        ("École", 4),
        ("école", 2),
    ]
    all_words = {word for word, _ in collect_tuples(vocabulary(words_df, min_count=1))}
    assert {
        "a×b÷c",
        "rrest",
        "word" + "s" * 30_000,
    } < all_words and "abcd" not in all_words


def test_empty_input_returns_no_rows(spark):
    assert (
        group_variants(vocabulary(extract_words(documents(spark, [])))).collect() == []
    )
