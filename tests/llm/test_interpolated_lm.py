"""Test the interpolated language model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scenelake.llm import queries
from scenelake.llm.corpus import read_table
from scenelake.llm.interpolated_lm import fit_mixture_weights, score_documents
from tests.llm.made_up import documents, with_clashing_columns, words_of

END, BEGINNING = 0, 1


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [BEGINNING, BEGINNING, *words_of(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class NgramCounts:
    def __init__(self, texts: list):
        ngrams = [
            trigram[start:]
            for text in texts
            for trigram in extract_trigrams(text)
            for start in range(3)
        ]
        self.ngrams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.types = sum(len(ngram) == 1 for ngram in self.ngrams)

    def estimate(self, trigram: tuple) -> tuple[tuple, list[float]]:
        suffixes = [
            trigram[start:] for start in (2, 1, 0) if self.contexts[trigram[start:-1]]
        ]
        estimates = [
            1 / (self.types + 1),
            *(self.ngrams[ngram] / self.contexts[ngram[:-1]] for ngram in suffixes),
        ]
        return (len(suffixes), self.contexts[suffixes[-1][:-1]].bit_length()), estimates


def test_base_scores_match_unigram_reference(spark, corpus_dir):
    texts = dict(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        word
        for doc_id in texts
        if not held_out[doc_id]
        for word in [*words_of(texts[doc_id]), END]
    )
    total = counts.total()
    for row in queries.language_model_scores(spark, corpus_dir).collect():
        token_counts = [
            counts[word] for word in [*words_of(texts.pop(row.doc_id)), END]
        ]
        assert row[1:5] == (
            held_out[row.doc_id],
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts)
        )
        assert -math.inf < row.score < 0
    assert not texts


def make_markov_texts(count: int) -> list[str]:
    """Generate texts from a noisy second-order Markov chain."""
    rng, texts = random.Random(0), []
    for _ in range(count):
        words = [0, 1]
        for _ in range(rng.randint(0, 40)):
            words.append(
                (words[-2] + 3 * words[-1]) % 11
                if rng.random() < 0.6
                else int(rng.paretovariate(0.5))
            )
        texts.append(" ".join(f"W{word}" for word in words[2:]))
    return texts


def test_scores_match_reference_across_slabs_and_shards(spark):
    texts = make_markov_texts(1200)
    docs = documents(spark, texts)
    is_validation = dict(
        docs.selectExpr("doc_id", "pmod(xxhash64(text), 3) = 0").collect()
    )
    retained_counts = NgramCounts(
        [texts[n] for n in range(1000) if not is_validation[n]]
    )
    estimates_by_bucket = defaultdict(list)
    for trigram in (
        trigram
        for n in range(1000)
        if is_validation[n]
        for trigram in extract_trigrams(texts[n])
    ):
        bucket, estimates = retained_counts.estimate(trigram)
        estimates_by_bucket[bucket].append(estimates)
    weights = {
        bucket: fit_mixture_weights(np.array(samples), np.ones(len(samples)))
        for bucket, samples in estimates_by_bucket.items()
    }
    counts = NgramCounts(texts[:1000])

    def compute_probability(trigram: tuple) -> float:
        bucket, estimates = counts.estimate(trigram)
        return (
            weights[
                max(
                    fitted_bucket
                    for fitted_bucket in weights
                    if fitted_bucket <= bucket
                )
            ]
            @ estimates
        )

    options = {"deleted_one_in": 3, "slab_bytes": 200_000, "shard_tokens": 5000}
    actual = sorted(
        score_documents(
            with_clashing_columns(docs), F.col("doc_id") < 1000, **options
        ).collect()
    )
    expected = [
        sum(
            math.log10(compute_probability(trigram))
            for trigram in extract_trigrams(text)
        )
        for text in texts
    ]
    np.testing.assert_allclose(
        [row.score for row in actual], expected, rtol=0.01, atol=0.02
    )
    assert sum(row.score for row in actual[1000:]) > 0.8 * sum(
        row.base_score for row in actual[1000:]
    )

    single_partition_rows = sorted(
        score_documents(
            docs.repartition(1), F.col("doc_id") < 1000, deleted_one_in=3
        ).collect()
    )
    np.testing.assert_allclose(
        [row.score for row in actual],
        [row.score for row in single_partition_rows],
        rtol=1e-12,
    )


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array(
        [[0.7, 0.1, 0.1, 0.1], [0.1, 0.6, 0.2, 0.1], [0.0, 0.0, 0.5, 0.5]]
    ).T
    counts = 10**6 * components @ [0.5, 0.3, 0.2]
    np.testing.assert_allclose(
        fit_mixture_weights(components, counts), [0.5, 0.3, 0.2], atol=1e-3
    )


def test_training_counts_duplicate_rows_and_excludes_null_ids(spark):
    docs = documents(spark, [(1, "a"), (1, "A"), (None, "a b")])
    actual = score_documents(docs, F.col("doc_id") > 0).orderBy("doc_id").collect()
    assert [row[:5] for row in actual] == [
        (None, False, 3, 2, 4),
        (1, True, 2, 2, 4),
        (1, True, 2, 2, 4),
    ]
    assert [10**row.base_score for row in actual] == pytest.approx(
        [3 / 7 * 1 / 7 * 3 / 7, 9 / 49, 9 / 49]
    )


def test_probabilities_are_one_without_training_data(spark):
    assert score_documents(documents(spark, ["a b"]), F.lit(False)).collect() == [
        (0, False, 3, 0, 0, 0.0, 0.0)
    ]


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), F.lit(True), order=2).isEmpty()
