"""Tests that model predictions are unchanged by a save/load round trip."""

import pytest
from pyspark.errors import AnalysisException

from scenelake.llm.language_id import (
    LanguageProfiles,
    identify_languages,
    fit_language_profiles,
)
from scenelake.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tests.llm.made_up import documents, prose


def test_quality_model_round_trip_preserves_scores(spark, tmp_path):
    docs = documents(
        spark, [prose(seed) if seed % 2 else prose(seed).upper() for seed in range(20)]
    )
    model = fit_quality_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality"))
    model.save(spark, f"{tmp_path}/model")
    loaded_model = QualityModel.load(spark, f"{tmp_path}/model")
    assert sorted(score_quality(docs, loaded_model).collect()) == sorted(
        score_quality(docs, model).collect()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, f"{tmp_path}/model")


@pytest.mark.parametrize(
    "languages", [("xx", "yÿ-long"), (None, None)], ids=["two", "none"]
)
def test_language_profiles_round_trip_preserves_predictions(spark, tmp_path, languages):
    rows = zip(range(2), (prose(0), prose(1, syllables=["zu", "xy"])), languages)
    docs = spark.createDataFrame(
        list(rows), "doc_id long, text string, lang string"
    ).coalesce(1)
    profiles = fit_language_profiles(docs)
    profiles.save(spark, f"{tmp_path}/profiles")
    predictions = identify_languages(
        docs, LanguageProfiles.load(spark, f"{tmp_path}/profiles")
    ).collect()
    assert predictions == identify_languages(docs, profiles).collect()
    assert [row.lang_pred for row in predictions] == [
        language or "und" for language in languages
    ]
