"""Tests for the quality classifier: word vectors, network training, calibration and held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scenelake.llm import queries
from scenelake.llm.corpus import read_table
from scenelake.llm.network import fit_network, fit_temperature
from scenelake.llm.quality_classifier import fit_quality_model, score_quality
from scenelake.llm.random_indexing import DIMENSIONS, fit_word_vectors, pool_texts
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored_df.filter("held_out").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in held_out if row.quality == quality]
            )
            > 0.9
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out]) < 0.02


def test_edge_case_texts_get_valid_probabilities(spark, odd_corpus_dir):
    scored_rows = sorted(queries.quality_scores(spark, odd_corpus_dir).collect())[
        : len(EDGE_CASE_TEXTS)
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert (
        len(
            {
                row.score
                for row, text in zip(scored_rows, EDGE_CASE_TEXTS)
                if not (text or "").strip()
            }
        )
        == 1
    )


def test_words_with_same_context_get_same_vector(spark):
    vectors = fit_word_vectors(
        documents(
            spark, ["the cat sleeps", "the dog sleeps", "sleeps fish the", "alone"]
        )
    )
    cat, dog, fish, alone = pool_texts(
        pa.array(["cat", "dog", "fish", "alone"]), vectors
    )[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and abs(cat @ fish) < 0.5 and not alone.any()


def test_network_learns_nonlinear_boundary_and_is_calibrated_under_label_noise():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 2))
    true_labels = (features[:, 0] > 0) == (features[:, 1] > 0)
    noisy_labels = (true_labels ^ (rng.random(true_labels.size) < 0.1)).astype(int)
    probs = fit_network(features[:8000], noisy_labels[:8000]).probabilities(
        features[8000:]
    )
    assert np.mean((probs >= 0.5) == true_labels[8000:]) > 0.95
    assert np.maximum(probs, 1 - probs).mean() == pytest.approx(
        np.mean((probs >= 0.5) == noisy_labels[8000:]), abs=0.07
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(logits.size) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_model_is_unaffected_by_partitioning_and_invalid_or_duplicate_labels(spark):
    texts = [
        prose(seed).replace(" ", "!! ") if seed % 2 else prose(seed)
        for seed in range(80)
    ]
    labels = [(seed, 1 - seed % 2) for seed in range(60)]
    noisy_labels_df = spark.createDataFrame(
        [*labels, *labels, (1, 1), (None, 0), (70, None), (71, 5), (999, 0)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(
        with_clashing_columns(documents(spark, texts)),
        with_clashing_columns(noisy_labels_df),
        max_examples=50,
    )
    baseline_model = fit_quality_model(
        documents(spark, texts, 1),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_examples=50,
    )
    np.testing.assert_array_equal(
        model.network.hidden_weights, baseline_model.network.hidden_weights
    )

    docs = with_clashing_columns(
        documents(spark, [(1, texts[70]), (1, texts[70]), (None, texts[71])])
    )
    scored_df = score_quality(docs, model, keep=("doc_id", "score"))
    assert Counter(scored_df.select("doc_id", "predicted").collect()) == {
        (1, 1): 2,
        (None, 0): 1,
    }


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, ["word"]), model).collect() == [(0, 0.5, 1)]
    assert score_quality(documents(spark, []), model).isEmpty()
