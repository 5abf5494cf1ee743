"""Tests that packing preserves every token ID and the subset-sum search finds the best fit."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhaul.llm import packing
from tallyhaul.llm.queries import PACKING_TOKENIZER, tokenizer_path
from tallyhaul.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def plain_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(path)


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.token_ids, "<u4").tolist()


CORPORA = {
    "varied": [
        *((n, generate_text(n, 1 + n % 70)) for n in range(300)),
        (300, generate_text(0, 9000)),
        *EDGE_CASE_DOCUMENTS,
    ],
    "just over half a window": [(n, " a" * 70) for n in range(100)],
    "whole windows": [(n, " a" * 255) for n in range(5)],
}


@pytest.mark.parametrize("mix", CORPORA)
def test_packs_each_token_once_with_minimal_padding(as_if_large, path, plain_ids, mix):
    packed_df = packing.pack_documents(
        documents(as_if_large, CORPORA[mix]), path, capacity=128
    )
    actual, sequences = Counter(), defaultdict(list)
    for chunk in packed_df.orderBy("sequence_id", "offset").collect():
        ids = decode_token_ids(chunk)
        assert chunk.length == len(ids) > 0 and chunk.offset == len(
            sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id] += ids
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )

    tokenized_docs = [(doc_id, [*plain_ids(text), 0]) for doc_id, text in CORPORA[mix]]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    *full_lengths, last_length = map(len, sequences.values())
    assert (
        list(sequences) == list(range(len(sequences)))
        and set(full_lengths) <= {127, 128}
        and last_length <= 128
    )

    assembled = packing.assemble_sequences(packed_df, capacity=128, pad_id=7).collect()
    padded = {
        sequence_id: ids + [7] * (128 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assert {row.sequence_id: decode_token_ids(row) for row in assembled} == padded


EDGE_CASE_FRAGMENTS = [
    *"  \n\t\x85\xa0\u2003\u3000\x1c",
    "\n\n",
    "'s",
    "<|endoftext|>",
    "12",
    " word",
]
HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4)


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_best_subset_sum_matches_brute_force(length_counts, capacity):
    selected = packing.best_subset_sum(length_counts, capacity)
    candidates = product(
        *(range(0, length * n + 1, length) for length, n in length_counts.items())
    )
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_minimum_slack_finds_exact_fit_where_first_fit_leaves_gaps():
    patterns = packing.minimum_slack_patterns({4: 10**12, 3: 2 * 10**12}, 10)
    assert list(patterns) == [({4: 1, 3: 2}, 10**12)]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.text(max_size=5) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_fast_encoder_matches_reference_tokenizer(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(["not this one", *texts]).slice(1))
    assert [ids.tolist() for ids in encoded] == list(map(plain_ids, texts))


def test_encoder_handles_long_whitespace_and_other_tokenizer_types(encoder, plain_ids):
    whitespace_text = " " * 1_100_000 + "\na"
    assert encoder.encode(pa.array([whitespace_text]))[0].tolist() == plain_ids(
        whitespace_text
    )
    word_bpe_path = tokenizer_path("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(word_bpe_path)
        .encode("Two Words", add_special_tokens=False)
        .ids
    )
    assert (
        Encoder(word_bpe_path).encode(pa.array(["Two Words"]))[0].tolist() == expected
    )


def test_special_token_maps_to_its_id_unless_escaped(spark, path):
    docs = documents(spark, [(1, "one <|endoftext|> two")])
    assert decode_token_ids(packing.pack_documents(docs, path).first()) == [
        505,
        220,
        50256,
        734,
        0,
    ]
    escaped_ids = decode_token_ids(
        packing.pack_documents(docs, path, escape_special=True).first()
    )
    assert len(escaped_ids) == 10 and 50256 not in escaped_ids


def test_empty_input_returns_no_rows(spark, path):
    assert packing.pack_documents(documents(spark, []), path).collect() == []
