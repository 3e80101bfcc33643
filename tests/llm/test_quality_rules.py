"""Tests for quality rules: feature counts, the robust fit against NumPy, and filtering of injected outliers."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scenelake.limits import BROADCAST_ROWS, ROWS_PER_KEY
from scenelake.llm.mcd import (
    chi_squared_quantile,
    chi_squared_cdf,
    with_robust_distance,
)
from scenelake.llm.quality_rules import (
    BASE_COUNTS,
    count_features,
    drop_outliers,
    evaluate_quality_rules,
)
from scenelake.session import unless_set
from tests.llm.made_up import documents, prose, with_clashing_columns
from tests.plans import get_physical_plan

EIGHT_WORDS = "a b c d e f g h"


def test_feature_counts_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " é x\t<b>|\x0b": (2, 7, 3, 0, 0),
        "a\n\n\na\n \n \na \na": (4, 4, 0, 2, 0),
        "x " * 8: (8, 8, 0, 0, 0),
        "x " * 9: (9, 9, 0, 0, 9),
        f"{EIGHT_WORDS} 1 {EIGHT_WORDS} 2": (18, 18, 0, 0, 16),
        f"{EIGHT_WORDS} i 1 {EIGHT_WORDS} i 2 {EIGHT_WORDS.upper()}": (
            28,
            28,
            0,
            0,
            18,
        ),
        f"{EIGHT_WORDS}\n{EIGHT_WORDS[:-1]}x": (16, 16, 0, 0, 0),
    }
    counts_df = count_features(documents(spark, list(expected)))
    assert [
        row[1:] for row in sorted(counts_df.select("doc_id", *BASE_COUNTS).collect())
    ] == list(expected.values())
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(counts_df))


def test_chi_squared_quantiles_match_published_values():
    assert chi_squared_quantile(0.975, 6) == pytest.approx(14.4494, abs=1e-4)
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)


def reference_robust_distances(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Compute reweighted MCD distances using random restarts, selecting each subset with a full sort."""

    def fit(subset: np.ndarray, support_fraction: float) -> tuple[float, np.ndarray]:
        consistency_factor = (
            support_fraction
            / chi_squared_cdf(chi_squared_quantile(support_fraction, 3), 5)
            if support_fraction < 1
            else 1
        )
        covariance = consistency_factor * np.cov(
            subset.T, bias=True
        ) + tolerance**2 * np.eye(3)
        deviations = points - subset.mean(axis=0)
        return np.linalg.det(covariance), np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )

    subsets = []
    for seed in range(20):
        subset = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(20):
            subset = points[np.argsort(fit(subset, 1)[1])[: len(points) * 3 // 4]]
        subsets.append(subset)
    _, squared_distances = fit(min(subsets, key=lambda subset: fit(subset, 1)[0]), 0.75)
    return np.sqrt(
        fit(points[squared_distances <= chi_squared_quantile(0.975, 3)], 0.975)[1]
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {BROADCAST_ROWS.key: "0", ROWS_PER_KEY.key: "100"}],
    ids=["few", "many"],
)
def test_robust_fit_detects_outlier_cluster_missed_by_classical_fit(spark, settings):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal(
        [0, 0, 5], [[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]], 800
    )
    points = np.vstack([inliers, rng.normal([3, -3, 5], 0.6, (200, 3))])
    deviations = points - points.mean(axis=0)
    assert (
        np.median(
            np.einsum(
                "ij,jk,ik->i", deviations, np.linalg.inv(np.cov(points.T)), deviations
            )[800:]
        )
        < 9
    )

    cohorts = {"plain": points, "moved": points + 50}
    rows = [
        (name, fingerprint, *point)
        for name, cohort_points in cohorts.items()
        for fingerprint, point in enumerate(cohort_points.tolist())
    ]
    schema = "cohort string, fingerprint int, u double, v double, w double"
    with unless_set(spark, settings):
        features_df = spark.createDataFrame(
            [*rows, ("void", 0, None, 1.0, 1.0)], schema
        )
        *scored_rows, null_feature_row = sorted(
            with_robust_distance(features_df, dict.fromkeys("uvw", 0.01)).collect()
        )
    assert null_feature_row.distance is None
    np.testing.assert_allclose(
        [row.distance for row in scored_rows],
        [*reference_robust_distances(points, 0.01)] * 2,
        0.03,
        0.03,
    )
    assert min(row.distance for row in scored_rows[800:1000]) > 6


def test_detects_outliers_per_source(spark):
    def make_menu_text(seed: int) -> str:
        return prose(seed).replace(" ", " | ")

    outliers = [
        make_menu_text(0),
        prose(1).upper(),
        prose(2).replace(" ", "$$$ "),
        prose(3, 400).replace(" ", ""),
    ]
    # The duplicates outnumber the prose documents, but count as a single document in the fit.
    web_docs = documents(
        spark,
        [
            *(prose(seed) for seed in range(10, 50)),
            *outliers,
            *[make_menu_text(4)] * 200,
            "too short",
        ],
    )
    menu_docs = documents(
        spark, [(seed, make_menu_text(seed)) for seed in range(1000, 1020)]
    ).withColumn("source", F.lit(None))
    passing_rows = (
        evaluate_quality_rules(web_docs.union(menu_docs))
        .where("kept")
        .select("doc_id")
        .collect()
    )
    assert sorted(doc_id for (doc_id,) in passing_rows) == [
        *range(40),
        *range(1000, 1020),
    ]


def test_drop_outliers_preserves_full_rows_with_null_and_duplicate_ids(spark):
    valid_rows = [
        *((seed, prose(seed)) for seed in range(20)),
        (0, prose(0)),
        (None, prose(30)),
    ]
    invalid_rows = [(1, prose(1).replace(" ", " | ")), (None, None), (None, "")]
    docs = with_clashing_columns(documents(spark, valid_rows + invalid_rows))
    filtered_df = drop_outliers(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(filtered_df.select("doc_id", "text", "kept").collect()) == Counter(
        (*row, "mine") for row in valid_rows
    )


@pytest.mark.parametrize(
    "texts", [[], [None, "short"]], ids=["empty", "nothing to fit"]
)
def test_handles_input_with_no_rows_to_fit(spark, texts):
    results = (
        evaluate_quality_rules(documents(spark, texts))
        .select("base_failed", "distance", "kept")
        .collect()
    )
    assert results == [(True, None, False)] * len(texts)
