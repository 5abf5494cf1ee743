"""Tests for the quality ranker on held-out labels and small corpora with synthetic corruptions."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from tallyhaul.llm import quality
from tallyhaul.llm.queries import (
    is_held_out,
    train_quality_model,
    quality_scores,
    read_table,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text
from tests.support import frame, collect_tuples

LABEL_SCHEMA = "doc_id LONG, quality INT"
TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: f"{text.split()[0]} " * 90,
)


def make_document_text(doc_id: int) -> str:
    text = generate_text(doc_id, 60 + doc_id)
    return TEXT_CORRUPTIONS[doc_id % 3](text) if doc_id % 4 == 0 else text


ROWS = [(doc_id, make_document_text(doc_id)) for doc_id in range(120)]


def test_held_out_labels_are_predicted_but_excluded_from_training(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    held_out_df = (
        quality_scores(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    recalls = (
        held_out_df.groupBy("quality")
        .agg(avg(expr("INT(predicted = quality)")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)

    features_df = quality.extract_features(read_table(spark, sample_dir, "documents"))
    train_only_model = quality.fit_to_labels(
        features_df.filter(~is_held_out(0, 5)).repartition(3), labels_df
    )
    assert train_only_model == train_quality_model(features_df, sample_dir)


def test_handles_edge_case_rows_and_labels(as_if_large):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(60)]
    labels += [(1, 1), (2, 0), (None, 0), (61, None), (900, 1), (5000, 0)]
    docs = documents(
        as_if_large, [*ROWS, *EDGE_CASE_DOCUMENTS, (999, generate_text(9, 3000))]
    )
    features_df = quality.extract_features(docs)
    model = quality.fit_to_labels(features_df, frame(as_if_large, LABEL_SCHEMA, labels))

    scored_rows = model.classify(features_df).collect()
    assert len(scored_rows) == docs.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (900, 901, 902)} == {0}
    passing_ids = {row.doc_id for row in scored_rows if row.predicted}
    assert passing_ids & {*range(120), 999} == {
        doc_id for doc_id in range(120) if doc_id % 4
    } | {999}
    assert set(to_multiset(model.keep_passing(docs))) <= set(to_multiset(docs))


def test_preference_model_filters_at_quantile_threshold(spark):
    docs = documents(spark, ROWS)
    pairs = [(4 * n + 1, 4 * n) for n in range(12)] + [(None, 4), (1, 7777)]
    model = quality.fit_to_preferences(
        quality.extract_features(docs),
        frame(spark, "preferred_id LONG, rejected_id LONG", pairs),
        reject_share=0.25,
    )
    assert collect_tuples(model.keep_passing(docs), "doc_id") == [
        (n,) for n in range(120) if n % 4
    ]


def test_bradley_terry_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_preferred = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    fitted_weights = quality.fit_bradley_terry(
        np.where(first_preferred[:, None], feature_diffs, -feature_diffs)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_non_null_text_passes_when_a_label_class_is_missing(spark):
    features_df = quality.extract_features(documents(spark, [(1, "a | b"), (2, None)]))
    model = quality.fit_to_labels(features_df, frame(spark, LABEL_SCHEMA, [(1, 0)]))
    assert collect_tuples(model.classify(features_df), "doc_id", "predicted") == [
        (1, 1),
        (2, 0),
    ]
    empty_df = quality.extract_features(documents(spark, []))
    assert (
        quality.fit_to_labels(empty_df, frame(spark, LABEL_SCHEMA, []))
        .classify(empty_df)
        .collect()
        == []
    )


def test_weights_scores_and_threshold_match_reference_gradient_descent(spark):
    rows = [
        *ROWS[:40],
        (40, generate_text(40, 60_000)),
        *((41 + n, make_document_text(1)) for n in range(40)),
    ]
    pairs = [
        (preferred, rejected)
        for preferred in range(1, 41)
        for rejected in range(0, 40, 4)
        if preferred % 4
    ]
    features_df = quality.extract_features(documents(spark, rows))
    features = np.array([values for _, values in collect_tuples(features_df)])

    feature_diffs = np.array(
        [features[preferred] - features[rejected] for preferred, rejected in pairs]
    )
    weights, velocity = np.zeros((2, feature_diffs.shape[1]))
    learning_rate = 1 / (
        np.linalg.norm(feature_diffs, 2) ** 2 / len(feature_diffs) / 4
        + quality.L2_PENALTY
    )
    for _ in range(20_000):
        gradient = quality.L2_PENALTY * weights - (
            feature_diffs.T / (1 + np.exp(feature_diffs @ weights))
        ).mean(axis=1)
        velocity = 0.99 * velocity - learning_rate * gradient
        weights = weights + velocity
    raw_scores = np.vecdot(features, weights)

    # Half of the documents have identical text, so all of them tie at the median score.
    preferences_df = frame(spark, "preferred_id LONG, rejected_id LONG", pairs)
    model = quality.fit_to_preferences(features_df, preferences_df, reject_share=0.5)
    _, scores, predicted = zip(*collect_tuples(model.classify(features_df)))
    assert model.weights == pytest.approx(weights, abs=1e-4)
    assert scores == pytest.approx(
        0.3 / (0.3 + 0.7 * np.exp(np.median(raw_scores) - raw_scores)), abs=1e-4
    )
    assert list(predicted) == list(raw_scores >= raw_scores[1]) and all(predicted[41:])
