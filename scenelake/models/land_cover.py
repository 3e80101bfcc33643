"""Land cover classifier trained on labelled field points and their sampled spectra."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.functions.spectral import CLASS_BAND, SPECTRUM, SPECTRUM_LAYERS
from scenelake.models.moments import moments
from scenelake.models.parameters import linear_score_sql, save_parameters
from scenelake.operators.lines import stack_scene_lines
from scenelake.operators.points import sample_clear_spectra
from scenelake.operators.series import TILE_POSITION, Series, apply_over_time

# Candidate shrinkage values: 0 uses the pooled covariance, 1 reduces to Euclidean distance.
SHRINKAGES = (1.0, 0.1, 0.01)


@dataclass(frozen=True)
class Discriminant:
    """Linear discriminant with an intercept and band weights per label. Predicts the highest-scoring label."""

    weights: dict[str, list[float]]

    def predict(self) -> Column:
        """Return the label predicted from the band columns, or null if the model has no labels."""
        if not self.weights:
            return F.lit(None).cast("string")
        scores = (
            linear_score_sql(intercept, weights)
            for intercept, *weights in self.weights.values()
        )
        score_structs = ", ".join(
            f"struct({score} AS score, {index} AS index)"
            for index, score in enumerate(scores)
        )
        return F.lit(list(self.weights))[
            F.expr(f"array_max(array({score_structs})).index")
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table with one row per label."""
        schema = pa.schema(
            {"land_cover": pa.string(), "weights": pa.list_(pa.float64())}
        )
        save_parameters(
            spark,
            pa.table([list(self.weights), list(self.weights.values())], schema),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Discriminant":
        """Read a saved model."""
        return cls(dict(sorted(spark.read.parquet(path).collect())))


def build_point_features(
    points: DataFrame, lines: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the mean spectrum and `split` of each point with at least one clear observation."""
    spectra = sample_clear_spectra(
        points, lines, profiles, SPECTRUM, keep=("point_id", "land_cover")
    )
    return with_split(
        spectra.groupBy("point_id", "land_cover").agg(*_feature_aggregates())
    )


def build_position_features(lines: DataFrame) -> DataFrame:
    """Return the mean spectrum of each tile position with at least one clear observation."""

    def aggregate_features(series: Series) -> DataFrame:
        return series.observations().groupBy(*TILE_POSITION).agg(*_feature_aggregates())

    return apply_over_time(
        stack_scene_lines(lines, (CLASS_BAND, *SPECTRUM)), SPECTRUM, aggregate_features
    ).drop("col_offset")


def with_split(points: DataFrame) -> DataFrame:
    """Add a `split` column: 'unlabelled' if there is no label, 'test' for every fifth id, otherwise 'train'."""
    split = F.expr(
        "CASE WHEN land_cover IS NULL THEN 'unlabelled' WHEN point_id % 5 = 0 THEN 'test' ELSE 'train' END"
    )
    return points.withColumn("split", split)


def fit_land_cover(features: DataFrame) -> Discriminant:
    """Fit a discriminant to the 'train' rows of `build_point_features`, selecting shrinkage by training accuracy."""
    train = features.filter("split = 'train'")
    class_stats = dict(
        sorted(moments(train, SPECTRUM_LAYERS, F.col("land_cover")).items())
    )
    if not class_stats:
        return Discriminant({})
    pooled_cov = sum(stats.scatter for stats in class_stats.values()) / sum(
        stats.size for stats in class_stats.values()
    )
    spherical_cov = np.eye(len(pooled_cov)) * max(pooled_cov.diagonal().mean(), 1.0)

    def fit_candidate(shrinkage: float) -> Discriminant:
        precision = np.linalg.inv(
            (1 - shrinkage) * pooled_cov + shrinkage * spherical_cov
        )
        weights = {
            label: precision @ stats.mean for label, stats in class_stats.items()
        }
        intercepts = {
            label: float(-weights[label] @ stats.mean / 2)
            for label, stats in class_stats.items()
        }
        return Discriminant(
            {
                label: [intercepts[label], *weights[label].tolist()]
                for label in class_stats
            }
        )

    candidates = [fit_candidate(shrinkage) for shrinkage in SHRINKAGES]
    correct_counts = train.agg(
        *(F.count_if(model.predict() == F.col("land_cover")) for model in candidates)
    ).first()
    return candidates[correct_counts.index(max(correct_counts))]


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the size of the 'test' split and the classification accuracy on it."""
    test_rows = predictions.filter("split = 'test'")
    return test_rows.agg(
        F.count("*").alias("test_count"),
        F.expr("avg(int(predicted <=> land_cover)) AS accuracy"),
    )


def _feature_aggregates() -> list[Column]:
    means = (F.expr(f"int(rint(avg({name}))) AS {name}") for name in SPECTRUM_LAYERS)
    return [F.count("*").alias("observation_count"), *means]
