"""Tests for product quantization against a reference implementation using Python integers."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhaul.errors import InputError
from tallyhaul.llm import queries, vector_codes
from tallyhaul.llm.limbs import Limbs, squared_distances
from tallyhaul.llm.vector_codes import MAX_ERROR, Codebooks, compress, train_codebooks
from tests.llm.corpus import to_multiset, with_conflicting_columns
from tests.support import frame, get_physical_plan, collect_tuples


def embeddings(spark, rows, element_type="FLOAT"):
    return with_conflicting_columns(
        frame(spark, f"vec_id LONG, embedding ARRAY<{element_type}>, label INT", rows)
    )


def distance(a, b) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def reference_codes(rows, parts=8, entries=16, iterations=6) -> tuple[Counter, str]:
    """Return the expected (id, code, error, label_error) rows and the codebooks' SHA-256 digest."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    quantized = [[math.floor(4096 * x) for x in vector] for _, vector, _ in rows]
    subvector_dim = len(quantized[0]) // parts
    components = []
    assignments = []
    for start in range(0, len(quantized[0]), subvector_dim):
        subvectors = [vector[start : start + subvector_dim] for vector in quantized]
        codebook = subvectors[:entries]
        for iteration in range(iterations + 1):
            nearest = [
                min(
                    (distance(subvector, centroid), i)
                    for i, centroid in enumerate(codebook)
                )
                for subvector in subvectors
            ]
            for i in range(len(codebook) if iteration < iterations else 0):
                if members := [
                    subvector
                    for subvector, (_, cluster_id) in zip(subvectors, nearest)
                    if cluster_id == i
                ]:
                    codebook[i] = [
                        sum(column) // len(members) for column in zip(*members)
                    ]
        components += [value for centroid in codebook for value in centroid]
        assignments.append(nearest)
    errors = [
        min(sum(error for error, _ in row), MAX_ERROR) for row in zip(*assignments)
    ]
    error_by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        error_by_label[label] = min(error_by_label[label] + error, MAX_ERROR)
    encoded_rows = Counter(
        (
            vec_id,
            bytes(cluster_id for _, cluster_id in row),
            error,
            error_by_label[label],
        )
        for (vec_id, _, label), row, error in zip(rows, zip(*assignments), errors)
    )
    return (
        encoded_rows,
        hashlib.sha256(",".join(map(str, components)).encode()).hexdigest(),
    )


def codes(vectors, **options) -> tuple[Counter, str]:
    codebooks = train_codebooks(vectors, **options)
    return to_multiset(compress(vectors, codebooks)), codebooks.sha256


def test_compressed_vectors_query_matches_reference(spark, sample_dir):
    rows = collect_tuples(queries.read_table(spark, sample_dir, "embeddings"))
    expected_rows, digest = reference_codes(rows)
    result_df = queries.compressed_vectors(spark, sample_dir)
    assert result_df.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert to_multiset(result_df) == Counter(
        (vec_id, code.hex(), *errors, digest) for vec_id, code, *errors in expected_rows
    )


@pytest.mark.parametrize("spread", [0.0005, 1, 60_000, 1e9, 1e30])
def test_codes_are_exact_with_ties_and_large_components(
    as_if_large, monkeypatch, spread
):
    monkeypatch.setattr(vector_codes, "SLICE_VALUES", 100)
    rng = np.random.default_rng(3)
    vectors = (
        spread * rng.integers(-2, 3, (120, 8)) + rng.integers(-2, 3, (120, 8)) / 4096
    )
    rows = list(zip(range(119, -1, -1), vectors.tolist(), [None, 1, 1, 2] * 30))
    rows += [rows[-1], (None, rows[5][1], 2), (0, rows[6][1], None)]
    options = {"parts": 2, "entries": 5, "iterations": 2}
    vectors_df = embeddings(as_if_large, rows, "DOUBLE").repartition(3)
    assert codes(vectors_df, **options) == reference_codes(rows, **options)


@settings(deadline=None)
@given(st.data(), st.integers(0, 90), st.integers(1, 40))
def test_limb_products_are_exact_at_any_size(data, bits, width):
    bound = 2**bits - 1
    row_strategy = st.lists(
        st.integers(-bound, bound) | st.sampled_from([-bound, bound]), min_size=width
    )
    left, right = (
        [data.draw(row_strategy)[:width] for _ in range(2)] for _ in range(2)
    )
    operands = [Limbs.of(np.array(matrix, object)) for matrix in (left, right)]
    assert all(
        width * np.abs(digit).max() ** 2 < 2**53
        for operand in operands
        for digit in operand.digits
    )
    assert squared_distances(*operands).tolist() == [
        [distance(a, b) for b in right] for a in left
    ]


def test_limb_distances_avoid_float64_precision_loss():
    point = np.full((1, 8), 2.0**28 + 1)
    codebook = np.full((2, 8), 2.0**28 + 1)
    codebook[0, 0] += 1
    rounded = (
        np.vecdot(point, point) + np.vecdot(codebook, codebook) - 2 * point @ codebook.T
    )
    exact = squared_distances(Limbs.of(point), Limbs.of(codebook))
    assert exact.dtype == np.int64 and exact.tolist() == [[1, 0]] != rounded.tolist()


def test_handles_invalid_and_wrong_dimension_vectors(spark):
    valid_rows = [(1, [0.0, 0.0, 0.0], None), (2, [-0.0001, 1.0, 1.0], 7)]
    invalid_vectors = [
        None,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [0.0, math.inf, 0.0],
        [-math.inf] * 3,
    ]
    wrong_dim_rows = [(8, [], 7), (9, [0.5] * 50_000, 9)]
    vectors_df = embeddings(
        spark,
        [*valid_rows, *wrong_dim_rows, *((0, vector, 7) for vector in invalid_vectors)],
    )
    codebooks = train_codebooks(vectors_df, parts=2)
    assert [codebook.tolist() for codebook in codebooks.entries] == [
        [[0], [-1]],
        [[0, 0], [4096, 4096]],
    ]
    assert collect_tuples(compress(vectors_df, codebooks)) == [
        (1, b"\0\0", 0, 0),
        (2, b"\1\1", 0, 0),
        (8, None, None, 0),
        (9, None, None, 0),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, None, 1)], []), ([(1, [], 1)], [(1, bytes(8), 0, 0)])],
)
def test_handles_empty_training_data(spark, rows, expected):
    actual, digest = codes(embeddings(spark, rows), iterations=1)
    assert (list(actual), digest) == (expected, hashlib.sha256().hexdigest())


def test_new_vectors_encode_without_shuffle_and_decode_within_error_bound(spark):
    vectors = np.random.default_rng(4).normal(size=(300, 6)).tolist()
    vectors_df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)], "DOUBLE"
    )
    codebooks = train_codebooks(
        vectors_df.filter("vec_id < 250"), parts=3, entries=200, iterations=1
    )
    encoded_df = codebooks.encode(
        vectors_df.filter("vec_id >= 250").withColumn("error", lit("extra"))
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert encoded_df.columns == [
        *vectors_df.drop("embedding").columns,
        "code",
        "error",
    ]
    for vec_id, error, decoded in collect_tuples(
        encoded_df.select("vec_id", "error", codebooks.decode(encoded_df.code))
    ):
        assert (
            abs(math.dist(decoded, vectors[vec_id]) * 4096 - math.sqrt(error))
            <= math.sqrt(6) / 2
        )


@pytest.mark.parametrize(("count", "spread"), [(40, 1), (40, 1e30), (0, 1)])
def test_codebook_save_load_round_trip_preserves_codes(spark, tmp_path, count, spread):
    vectors = (spread * np.random.default_rng(5).normal(size=(count, 5))).tolist()
    vectors_df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)], "DOUBLE"
    )
    trained = train_codebooks(vectors_df, parts=2, entries=3, iterations=1, scale=100)
    path = f"{tmp_path}/books"
    vector_codes.save_codebooks(spark, trained, path)
    loaded = vector_codes.load(spark, path)
    assert (loaded.sha256, loaded.size, loaded.scale) == (
        trained.sha256,
        trained.size,
        100,
    )
    assert to_multiset(compress(vectors_df, loaded)) == to_multiset(
        compress(vectors_df, trained)
    )


def test_save_rejects_overwrite_and_load_rejects_corrupted_codebooks(spark, tmp_path):
    codebooks = Codebooks((np.array([[7, -7]], object),), 10)
    vector_codes.save_codebooks(spark, codebooks, f"{tmp_path}/books")
    with pytest.raises(InputError, match="exists"):
        vector_codes.save_codebooks(spark, codebooks, f"{tmp_path}/books")
    # Deliberately corrupt a copy of the saved file.
    (tmp_path / "copy").write_text((tmp_path / "books").read_text().replace("-7", "-8"))
    with pytest.raises(InputError, match="altered"):
        vector_codes.load(spark, f"{tmp_path}/copy")
