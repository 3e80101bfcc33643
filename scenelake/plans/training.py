"""Train and apply models, saving the `model` and a held-out evaluation `report` to a new directory."""

from pyspark.sql import DataFrame

from scenelake.cluster import materialize
from scenelake.functions.spectral import (
    CLASS_BAND,
    RED,
    SPECTRUM,
    SPECTRUM_LAYERS,
    all_valid,
    is_clear,
)
from scenelake.keys import POSITION
from scenelake.models import clouds, land_cover
from scenelake.models.clusters import fit_clusters
from scenelake.operators.grids import get_latest_georeferenced
from scenelake.operators.joins import join_salted
from scenelake.operators.lines import explode_positions, stack_scene_lines
from scenelake.operators.points import locate_points
from scenelake.sinks.tables import store, write


def classify_land_cover(
    points: DataFrame, lines: DataFrame, profiles: DataFrame, output_dir: str
) -> DataFrame:
    """Train a land cover classifier and return the `predicted` class for each point with a clear observation."""
    features = materialize(land_cover.build_point_features(points, lines, profiles))
    model = land_cover.fit_land_cover(features)
    model.save(points.sparkSession, f"{output_dir}/model")
    predictions = features.withColumn("predicted", model.predict())
    write(land_cover.accuracy(predictions), f"{output_dir}/report")
    return predictions


def map_land_cover(
    model_path: str,
    points: DataFrame,
    lines: DataFrame,
    profiles: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Apply a saved model to every position with a clear observation, then write and return the `map`.

    The `report` evaluates the map against the test points on each tile's latest grid.
    """
    model = land_cover.Discriminant.load(lines.sparkSession, model_path)
    predictions = land_cover.build_position_features(lines).withColumn(
        "predicted", model.predict()
    )
    land_cover_map = store(predictions.drop(*SPECTRUM_LAYERS), f"{output_dir}/map")
    test_points = land_cover.with_split(points).filter("split = 'test'")
    located_points = materialize(
        locate_points(
            test_points,
            get_latest_georeferenced(profiles, RED),
            ("point_id", "land_cover", "split"),
        )
    )
    write(
        land_cover.accuracy(
            join_salted(
                located_points, land_cover_map, ("tile", *POSITION), ["point_id"]
            )
        ),
        f"{output_dir}/report",
    )
    return land_cover_map


def classify_clouds(lines: DataFrame, output_dir: str) -> DataFrame:
    """Train a cloud classifier and return the `predicted` flag for each position with data in all five bands."""
    is_test_scene = clouds.in_test_scene()
    tree = clouds.fit_cloud_tree(
        clouds.build_cloud_examples(lines.filter(~is_test_scene))
    )
    tree.save(lines.sparkSession, f"{output_dir}/model")

    def predict_clouds(scene_lines: DataFrame) -> DataFrame:
        return clouds.build_cloud_examples(scene_lines).withColumn(
            "predicted", tree.predict()
        )

    write(
        clouds.balanced_accuracy(predict_clouds(lines.filter(is_test_scene))),
        f"{output_dir}/report",
    )
    return predict_clouds(lines)


def cluster_spectra(lines: DataFrame, output_dir: str, k: int = 6) -> DataFrame:
    """Assign a `cluster` to each clear position with data in all five bands, and save the centroids."""
    # Materialize the stacked bands before exploding, so each training pass rereads compact lines.
    clear_positions = explode_positions(
        materialize(stack_scene_lines(lines, (CLASS_BAND, *SPECTRUM)))
    ).filter(is_clear() & all_valid(*SPECTRUM))
    model, centroids = fit_clusters(clear_positions.select(*SPECTRUM_LAYERS), k)
    centroids.save(lines.sparkSession, f"{output_dir}/model")
    return clear_positions.withColumn("cluster", model.predict())
