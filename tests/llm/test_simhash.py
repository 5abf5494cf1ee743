"""Tests for SimHash fingerprints and duplicate groups against a brute-force pairwise reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from tallyhaul.llm import simhash
from tallyhaul.llm.duplicates import class_node_key
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    min_id_per_component,
    generate_text,
)
from tests.support import frame


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(ids: list, fingerprints: list[int], max_bits: int = 3) -> list:
    pairs = combinations(range(len(ids)), 2)
    return min_id_per_component(
        ids,
        (
            p
            for p in pairs
            if (fingerprints[p[0]] ^ fingerprints[p[1]]).bit_count() <= max_bits
        ),
    )


ROWS = [
    *((n, generate_text(n % 8, 600) + " more" * (n // 8)) for n in range(48)),
    *(
        (100 + n, generate_text(1, 600).upper().replace("É", "é").replace("Ü", "ü"))
        for n in range(60)
    ),
    (200, generate_text(200, 20_000)),
    (None, generate_text(2, 600)),
    *EDGE_CASE_DOCUMENTS,
]
FINGERPRINTS = [reference_fingerprint(text) for _, text in ROWS]
IDS = [doc_id for doc_id, _ in ROWS]


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_duplicate_groups_match_brute_force(request, session):
    result_df = simhash.near_duplicates(
        documents(request.getfixturevalue(session), ROWS)
    )
    components = reference_components(IDS, FINGERPRINTS)
    assert len(set(components)) < len(set(FINGERPRINTS)) - 10
    assert to_multiset(result_df) == Counter(
        zip(IDS, (f"{value:016x}" for value in FINGERPRINTS), components)
    )


@pytest.mark.parametrize(
    ("max_bits", "slice_rows"), [(3, 1024), (3, 8), (0, 8), (5, 50)]
)
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, max_bits, slice_rows
):
    rng = random.Random(max_bits)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    while len(fingerprints) < 700:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), max_bits + rng.choice([0, 0, 1]))
        )
        fingerprints = list(
            dict.fromkeys(
                [
                    *fingerprints,
                    rng.choice([fingerprints[2], rng.choice(fingerprints)]) ^ flip_mask,
                ]
            )
        )
    signed_rows = [
        (i, value - (value >> 63 << 64)) for i, value in enumerate(fingerprints)
    ]
    node_key = class_node_key(col("id"), col("content")).alias("node")
    nodes_df = frame(spark, "id LONG, content LONG", signed_rows).select(node_key)
    edges_df = simhash.find_similarity_edges(
        nodes_df, len(fingerprints), max_bits, slice_rows
    ).select("a.id", "b.id")
    ids = list(range(len(fingerprints)))
    assert min_id_per_component(ids, edges_df.collect()) == reference_components(
        ids, fingerprints, max_bits
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.schema.names == docs.schema.names
    assert to_multiset(deduplicated_df) <= to_multiset(docs)
    # ID 906 identifies two groups because it appears with two different texts.
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        zip([*set(reference_components(IDS, FINGERPRINTS)), 906])
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
