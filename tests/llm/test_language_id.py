"""Test language profiles against a per-letter vector binding reference, and check held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scenelake.llm import queries
from scenelake.llm.corpus import read_table
from scenelake.llm.language_id import (
    identify_languages,
    fit_language_profiles,
    letter_bits,
    build_text_profiles,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

LABELLED_SCHEMA = "text string, lang string"


def test_held_out_accuracy(spark, sample_dir):
    predictions = queries.predicted_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = (
        predictions.filter("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.98
    assert all(0 <= row.score <= 1 for row in held_out)


def test_profiles_are_sums_of_bound_letter_vectors():
    def encode(letter: str) -> np.ndarray:
        return 1 - 2 * letter_bits(np.array([ord(letter)]), 128)[0].astype(int)

    texts = [text or "" for text in EDGE_CASE_TEXTS]
    for text, profile in zip(texts, build_text_profiles(pa.array(texts), 128)):
        letters = [
            letter.lower()[0] if letter.isalpha() else " " for letter in f" {text} "
        ]
        expected = np.zeros(128)
        for (first, middle, last), count in Counter(
            zip(letters, letters[1:], letters[2:])
        ).items():
            if middle != " ":
                expected += (
                    round(count**0.5)
                    * np.roll(encode(first), 2)
                    * np.roll(encode(middle), 1)
                    * encode(last)
                )
        np.testing.assert_array_equal(profile, expected)


def test_texts_without_letters_are_undetermined(spark, odd_corpus_dir):
    predictions = {
        row.doc_id: row
        for row in queries.predicted_languages(spark, odd_corpus_dir).collect()
    }
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        has_letter = any(map(str.isalpha, text or ""))
        assert predictions[doc_id].lang_pred == ("xx" if has_letter else "und")
        assert 0 <= predictions[doc_id].score <= has_letter


def test_handles_non_latin_scripts_ties_duplicates_and_column_collisions(spark):
    greek = "κα λο μη ρα τη σε".split()
    examples = [
        (prose(1, 500, greek), "el"),
        (prose(2, 500), "b"),
        (prose(2, 500), "a"),
        (prose(3), None),
        ("1", "no"),
    ]
    profiles = fit_language_profiles(
        with_clashing_columns(spark.createDataFrame(examples, LABELLED_SCHEMA))
    )
    assert profiles.languages == ("a", "b", "el")
    docs = with_clashing_columns(
        documents(
            spark, [(1, prose(4, 9, greek)), (1, prose(4, 9, greek)), (None, prose(5))]
        )
    )
    predictions = identify_languages(docs, profiles, keep=("doc_id", "score"))
    assert predictions.columns == ["doc_id", "lang_pred", "score"]
    assert Counter(row[:2] for row in predictions.collect()) == {
        (1, "el"): 2,
        (None, "a"): 1,
    }


def test_handles_empty_training_set_and_empty_input(spark):
    profiles = fit_language_profiles(documents(spark, []))
    assert identify_languages(documents(spark, []), profiles).isEmpty()
    assert identify_languages(documents(spark, ["word"]), profiles).collect() == [
        (0, "und", 0.0)
    ]


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_profiles(
            spark.createDataFrame([("x", "a"), ("y", "b")], LABELLED_SCHEMA),
            max_languages=1,
        )
