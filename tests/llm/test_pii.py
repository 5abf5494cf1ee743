"""Tests for PII rules (checked against Python regexes) and bootstrapping. All PII is synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, inline

from tallyhaul.llm import pii
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text
from tests.support import frame, get_physical_plan, collect_tuples


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    digit_sums = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return sum(digit_sums) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rule_spans_match_python_regexes(spark):
    rng = random.Random(5)
    fragments = [
        *" .-+@_(🙂a0\n",
        "255",
        "256",
        "1.2",
        "10.0.0.1",
        "a@b.example",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-0199", "4012888888881881"]
    texts = ["".join(rng.choices(fragments, k=size % 14)) for size in range(4000)]
    df = frame(spark, "text STRING", zip([*texts, " é ".join(texts)]))
    for text, spans in df.select("text", pii.find_rule_spans(col("text"))).collect():
        assert list(map(tuple, spans)) == reference_spans(text)


def test_redact_handles_edge_cases_and_very_long_texts(spark):
    redactions = {
        "Write 🙂 a@b.example, or c@d.example": "Write 🙂 <EMAIL>, or <EMAIL>",
        "root@10.0.0.1.example +4222222222222.": "<EMAIL> <PHONE>.",
        "10.0.0.1; " * 20_000: "<IP>; " * 20_000,
    }
    long_rows = [
        (5, "1 " * 100_000),
        (6, "a" * 300_000 + " 7"),
        (7, "7" * 300_000),
        (8, "a.1" * 100_000),
    ]
    docs = documents(spark, [*enumerate(redactions), *long_rows, *EDGE_CASE_DOCUMENTS])
    expected_df = documents(
        spark, [*enumerate(redactions.values()), *long_rows, *EDGE_CASE_DOCUMENTS]
    )
    redacted_df = pii.redact(docs)
    assert redacted_df.columns == docs.columns and "Python" not in get_physical_plan(
        redacted_df
    )
    assert to_multiset(redacted_df) == to_multiset(expected_df)


def test_patterns_discover_unseen_identifiers_over_two_passes(as_if_large):
    handles = [f"mara_{n}k7" for n in range(10)]
    phrases = [
        *(f"reach me at user{n}@mail.example" for n in range(30)),
        *(f"reach me at {handle}" for handle in handles),
        # This context has no seed values, so it can only be learned from the handles found above.
        *(f"my pager: {handle}" for handle in handles),
        "my pager: ZX-4410-Q",
        # Negative cases: a common word, a context with one distinct value, and one with few seeds.
        *(f"ba host{n}@mail.example" for n in range(9)),
        *["signed by one@mail.example"] * 9,
        *(f"order number {n}@mail.example" for n in range(3)),
        *(f"order number A{n}0001" for n in range(9)),
        "ba v1.20.3",
        "signed by v1.20.4",
    ]
    texts = [
        f"{generate_text(n, 100)} {phrase} {generate_text(-n - 999, 100)}"
        for n, phrase in enumerate(phrases)
    ]
    docs = documents(as_if_large, enumerate(texts))

    def find_learned_identifiers(config: pii.BootstrapConfig) -> list[str]:
        spans_df = pii.find_spans(docs, config).select("doc_id", inline("spans"))
        learned_spans = collect_tuples(spans_df.filter(col("kind") == pii.LEARNED_KIND))
        return [texts[doc_id][start:end] for doc_id, start, end, _ in learned_spans]

    assert find_learned_identifiers(pii.BootstrapConfig(passes=1)) == handles
    assert find_learned_identifiers(pii.BootstrapConfig()) == [
        *handles,
        *handles,
        "ZX-4410-Q",
    ]


def test_learned_context_redacts_short_distant_and_wordlike_identifiers(spark):
    identifiers = [
        "4471",
        "john_smith",
        "@jsmith",
        "J.Smith-Jones",
        "jsmith",
        "-" * 100 + " mara77",
    ]
    texts = [
        f"🙂 Reach me at {value}, not my home." for value in [*identifiers, "home"]
    ]
    texts += [f"reach me at user{n}@mail.example" for n in range(40)]
    docs = documents(spark, [*enumerate(texts), (1, texts[1])])
    redacted_rows = collect_tuples(
        pii.redact(docs).filter("doc_id < 7").distinct(), "doc_id", "text"
    )
    assert [
        text.removeprefix("🙂 Reach me at ").strip("- ") for _, text in redacted_rows
    ] == [
        *["<IDENTIFIER>, not my home."] * 6,
        "home, not my home.",
    ]


def test_pattern_confidence_matches_iterative_reference(spark):
    rng = random.Random(5)
    config = pii.BootstrapConfig(min_confidence=0.5)
    values = [f"user{n}@mail.example" for n in range(16)] + [
        f"id{n}" for n in range(20)
    ]
    values_by_context = {
        letter * 3: rng.sample(values, rng.randrange(2, 12))
        for letter in "abcdefghijklmnop"
    }
    value_scores, patterns_by_pass = {
        value: 1.0 for value in values if "@" in value
    }, []
    for _ in range(config.passes):
        context_scores = {
            context: sum(value_scores.get(value, 0) for value in context_values)
            / (len(context_values) + 1)
            for context, context_values in values_by_context.items()
            if len(value_scores.keys() & context_values) >= config.min_support
        }
        patterns_by_pass.append(
            {
                context: context_scores[context]
                for context in context_scores
                if context_scores[context] >= config.min_confidence
            }
        )
        if len(patterns_by_pass) > 1 and len(patterns_by_pass[-1]) == len(
            patterns_by_pass[-2]
        ):
            break
        for context, confidence in patterns_by_pass[-1].items():
            value_scores |= {
                value: max(value_scores.get(value, 0), confidence)
                for value in values_by_context[context]
            }

    lines = (
        f"{context} {value}"
        for context, context_values in values_by_context.items()
        for value in context_values
    )
    texts_df = frame(spark, "text STRING", zip(lines))
    patterns_df = pii.learn_patterns(texts_df, pii.find_mentions(texts_df), config)
    expected = {
        f"{context} _": confidence
        for context, confidence in patterns_by_pass[-1].items()
    }
    assert len(patterns_by_pass) > 2
    assert dict(collect_tuples(patterns_df, "pattern", "confidence")) == pytest.approx(
        expected
    )


def test_random_keys_are_redacted_only_in_learned_context(spark):
    keys = [hashlib.sha1(bytes([n])).hexdigest() for n in range(9)]
    texts = [f'api secret = "{key}"' for key in [*keys[1:], "hunter-2024"]] + [
        f"see {keys[0]}"
    ]
    redacted_rows = collect_tuples(
        pii.redact(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert [text for _, text in redacted_rows] == [
        'api secret = "<IDENTIFIER>"'
    ] * 9 + texts[-1:]


def test_empty_input_returns_no_rows(spark):
    assert pii.find_spans(documents(spark, [])).collect() == []
