"""Test the sharded Katz backoff model against an in-memory reference implementation."""

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, regexp_extract

from tallyhaul.llm.katz import blocks, grams
from tallyhaul.llm.katz.discounts import (
    MAX_DISCOUNTED_COUNT,
    RESERVED_MASS,
    count_losses,
)
from tallyhaul.llm.katz.model import KatzModel, train_and_score
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import collect_tuples

COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
)
CORPUS = [
    *((n, generate_text(n, 20 + 7 * n)) for n in range(40)),
    (40, generate_text(40, 30_000)),
    (41, "ba de " * 3000),
    *((50 + n, "ba always followed so") for n in range(12)),
    (63, "ba always followed otherwise"),
    *EDGE_CASE_DOCUMENTS,
]


def is_training_doc(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id % 7 != 0


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def reference_scores(
    training_texts: list[str | None], rows: list[tuple], order: int
) -> list[tuple]:
    def extract_ngrams(text):
        padded = ["start"] * (order - 1) + tokens(text)
        return [
            (tuple(padded[i - order + 1 : i]), padded[i])
            for i in range(order - 1, len(padded))
        ]

    ngram_counts = defaultdict(Counter)
    for context, word in (
        ngram for text in training_texts for ngram in extract_ngrams(text)
    ):
        for start in range(order):
            ngram_counts[context[start:]][word] += 1
    counts_of_counts = [Counter() for _ in range(order)]
    for context, counts in ngram_counts.items():
        counts_of_counts[len(context)].update(counts.values())
    discounts_by_order = [
        count_losses([histogram[r] for r in range(MAX_DISCOUNTED_COUNT + 2)])
        for histogram in counts_of_counts
    ]
    totals = {context: counts.total() for context, counts in ngram_counts.items()}
    unigram_counts = ngram_counts[()]

    @cache
    def backoff_weight(context):
        leftover_mass = 1 - math.fsum(
            probability(context, word) for word in ngram_counts[context]
        )
        if not context:
            return leftover_mass / (len(unigram_counts) + 1)
        return leftover_mass / (
            1
            - math.fsum(
                probability(context[1:], word) for word in ngram_counts[context]
            )
        )

    def probability(context, word):
        if count := ngram_counts[context][word]:
            discounts = discounts_by_order[len(context)]
            return (count - discounts[min(count, len(discounts) - 1)]) / totals[context]
        return backoff_weight(context) * (
            probability(context[1:], word) if context else 1
        )

    return [
        (
            doc_id,
            len(tokens(text)),
            sum(word in unigram_counts for word in tokens(text)),
            totals[()],
            sum(
                math.log10(
                    (unigram_counts[w] + 1) / (totals[()] + len(unigram_counts) + 1)
                )
                for w in tokens(text)
            ),
            sum(math.log10(probability(*ngram)) for ngram in extract_ngrams(text)),
        )
        for doc_id, text in rows
    ]


def train(spark, rows, **options):
    sizes = {"chunk_bytes": 5000, "shard_tokens": 6000}
    return train_and_score(
        documents(spark, rows), col("doc_id") % 7 != 0, **sizes, **options
    )


@pytest.fixture(scope="module")
def trained(as_if_large, tmp_path_factory):
    return train(
        as_if_large, CORPUS, path=str(tmp_path_factory.mktemp("katz") / "model")
    )


def assert_matches_reference(scores_df, order: int) -> None:
    training_texts = [text for doc_id, text in CORPUS if is_training_doc(doc_id)]
    expected = {
        row[:2]: row[2:] for row in reference_scores(training_texts, CORPUS, order)
    }
    actual = collect_tuples(scores_df, *COLUMNS)
    assert len(actual) == len(CORPUS)
    for doc_id, held_out, n_tokens, *metrics in actual:
        assert held_out != is_training_doc(doc_id)
        assert metrics == pytest.approx(expected[doc_id, n_tokens], rel=1e-8)


def test_trigram_scores_match_reference(trained):
    shards, hot_pairs, _ = trained[0].parameters.sharding
    assert shards > 4 and len(hot_pairs) == 2
    assert_matches_reference(trained[1], order=3)


def test_each_shard_maps_to_a_distinct_bucket(spark, trained):
    sharding = trained[0].parameters.sharding
    ngrams_df = spark.read.parquet(f"{trained[0].path}/ngrams")
    bucket = regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
    shard_buckets_df = (
        ngrams_df.filter(col("shard").isin(sharding.labels))
        .select(bucket, "shard")
        .distinct()
    )
    assert [bucket for bucket, _ in collect_tuples(shard_buckets_df)] == list(
        range(sharding.shards)
    )
    assert grams.Sharding(4, [], [0, 5]).label(np.arange(5)).tolist() == [0, 5, 6, 7, 8]


@pytest.mark.parametrize("order", [2, 4])
def test_other_ngram_orders_match_reference(spark, order):
    assert_matches_reference(train(spark, CORPUS, order=order)[1], order)


def test_text_probabilities_sum_to_one(spark, tmp_path):
    texts = [""] * 2000 + ["a"] * 60 + ["a a"] * 7
    model, _ = train(spark, [(1, text) for text in texts], path=str(tmp_path / "model"))
    eval_texts = [
        " ".join(words) for size in range(7) for words in product("a?", repeat=size)
    ]
    scores_df = KatzModel.load(spark, model.path).score(
        documents(spark, enumerate(eval_texts))
    )
    num_unknown_words = model.parameters.types + 1
    probabilities = [
        10**row.score * num_unknown_words ** eval_texts[row.doc_id].count("?")
        for row in scores_df.collect()
    ]
    assert math.fsum(probabilities) == pytest.approx(1, abs=1e-10)


def test_fluent_text_has_lower_perplexity_than_reversed_text_and_noise(spark, trained):
    texts = ["ba always followed so", "so followed always ba", "qq zz xx yy"]
    scored = collect_tuples(
        trained[0].score(documents(spark, enumerate(texts))), "doc_id", "perplexity"
    )
    fluent, reversal, noise = (perplexity for _, perplexity in scored)
    assert 10 * fluent < min(reversal, noise)


def test_empty_training_set(spark):
    assert train(spark, [])[1].collect() == []
    assert collect_tuples(train(spark, [(7, "a b")])[1], *COLUMNS) == [
        (7, True, 3, 0, 0, 0.0, 0.0)
    ]


def test_hot_pair_trigrams_are_distributed_across_all_shards():
    trigrams = np.array(
        [(word, 4, first) for word in (3, 5) for first in range(8000)]
    ).T
    routing = grams.Sharding(8, [[3, 4, 8000]]).route(trigrams)
    assert sorted(routing.sizes) == pytest.approx([1000] * 7 + [9000], abs=50)


def test_discounted_mass_equals_singleton_mass():
    counts_of_counts = [0, 1000, 300, 140, 80, 52, 36]
    _, *discounts, high_count_discount = count_losses(counts_of_counts)
    assert (
        len(discounts) == MAX_DISCOUNTED_COUNT and high_count_discount == RESERVED_MASS
    )
    assert discounts[0] == pytest.approx(1 - (0.6 - 0.216) / (1 - 0.216))
    assert np.dot(discounts, counts_of_counts[1:-1]) == pytest.approx(1000)


@given(st.lists(st.integers(0, 9) | st.integers(0, 10**12), min_size=6, max_size=6))
def test_discount_rates_are_between_zero_and_one_and_strictly_decreasing(
    counts_of_counts,
):
    _, *discounts, _ = count_losses([0, *counts_of_counts])
    rates = [
        1,
        *(discount / count for count, discount in enumerate(discounts, start=1)),
        0,
    ]
    assert len(discounts) == MAX_DISCOUNTED_COUNT and rates == sorted(
        set(rates), reverse=True
    )


def test_smoothed_discounts_depend_on_counts_of_counts():
    steep, flat = ([0, 1000, doubletons, 140, 200, 0, 0] for doubletons in (100, 400))
    assert count_losses(steep)[1] > count_losses(flat)[1]


TOKEN_IDS = st.sampled_from([0, 1, 255, 256, 2**24, 2**31, 2**40])
TRIGRAMS = st.lists(st.tuples(TOKEN_IDS, TOKEN_IDS, TOKEN_IDS), min_size=1)


@settings(deadline=None)
@given(TRIGRAMS, TRIGRAMS)
def test_blocks_round_trip_ids_of_any_size(stored_ngrams, query_ngrams):
    distinct_ngrams, inverse_indices = grams.distinct(np.array(stored_ngrams).T)
    expected = sorted(set(stored_ngrams))
    assert [expected[i] for i in inverse_indices] == stored_ngrams
    sizes = np.bincount(np.arange(len(expected)) // 3)
    unpacked = blocks.unpack_sorted(
        blocks.pack_sorted(distinct_ngrams, sizes), sizes, rows=3
    )
    assert list(zip(*unpacked.tolist())) == expected
    indices = grams.look_up(
        unpacked, np.arange(len(expected)), np.array(query_ngrams).T, missing=-1
    )
    assert indices.tolist() == [
        expected.index(ngram) if ngram in expected else -1 for ngram in query_ngrams
    ]


@settings(deadline=None)
@given(st.lists(st.lists(TOKEN_IDS, min_size=1), min_size=1))
def test_independently_packed_blocks_unpack_together(batches):
    packed = pa.chunked_array([blocks.pack(np.array(values)) for values in batches])
    assert blocks.unpack(packed).tolist() == [
        [value for values in batches for value in values]
    ]
