"""Test models against dense linear algebra solutions and simple baselines on held-out data."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from scenelake.functions.spectral import SPECTRUM_LAYERS
from scenelake.limits import EDGES_PER_TASK
from scenelake.models.clouds import CloudTree, build_cloud_examples, fit_cloud_tree
from scenelake.models.clusters import Clusters, fit_clusters
from scenelake.models.land_cover import Discriminant, fit_land_cover
from scenelake.models.moments import principal_components
from scenelake.models.seams import balance_seams
from scenelake.operators.overlaps import compute_seam_differences
from scenelake.plans import training
from scenelake.queries import geometry, geometry_sql, learning_sql
from scenelake.session import unless_set
from scenelake.sources.archive import Archive
from tests.brute_force import fetch_rows
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import SPECTRAL_BANDS, frame, make_raster_lines

LAYERS = list(SPECTRUM_LAYERS)
PIXEL_KEY = ["tile", "acquired_at", "row_no", "col_no"]
VECTORS_SCHEMA = ", ".join(f"{name} int" for name in LAYERS)


def test_identical_spectra_have_no_principal_components(spark):
    lines = [
        line
        for band in (*SPECTRAL_BANDS, "SCL")
        for line in make_raster_lines([[5, 5], [5, 5]], band)
    ]
    assert principal_components(frame(spark, "raster_lines", lines)).isEmpty()


def solve_dense_corrections(tiles: list[str], seams: list[tuple]) -> list[tuple]:
    incidence = np.array(
        [
            [(tile == first) - (tile == second) for tile in tiles]
            for first, second, _ in seams
        ]
    )
    solution = np.linalg.solve(
        incidence.T @ incidence + 0.1 * np.eye(len(tiles)),
        -incidence.T @ [seam[2] for seam in seams],
    )
    return [
        (tile, sum(seam[0] == tile for seam in seams), pytest.approx(k, abs=1e-4))
        for tile, k in zip(tiles, solution)
    ]


def test_seam_balance(spark, archive_dir):
    archive = Archive(spark, archive_dir)
    seams = run_sql(archive_dir, geometry_sql.SEAM_DIFFERENCES)
    assert_same_rows(compute_seam_differences(archive.lines, archive.profiles), seams)
    assert_same_rows(
        compute_seam_differences(archive.lines, archive.profiles, edge=7), seams
    )
    tiles = sorted(
        tile for (tile,) in fetch_rows(archive_dir, "SELECT tile FROM latest_red")
    )
    expected = solve_dense_corrections(
        tiles, [tuple(seam.values()) for seam in seams.to_pylist()]
    )
    assert (
        sorted(geometry.mosaic_seam_balance(spark, archive_dir).collect()) == expected
    )


def test_seam_balance_with_few_edges_per_task(spark):
    seams = [
        ("A", "B", 100.0),
        ("B", "A", -90.0),
        ("B", "C", 40.0),
        ("C", "A", 7.0),
        ("D", "E", -300.0),
    ]
    tiles = spark.createDataFrame(list("ABCDEF"), "string").toDF("tile")
    with unless_set(spark, {EDGES_PER_TASK.key: "2"}):
        actual = balance_seams(
            tiles,
            spark.createDataFrame(
                seams, "tile string, other string, difference double"
            ),
        )
    assert sorted(actual.collect()) == solve_dense_corrections(list("ABCDEF"), seams)


def test_seam_balance_on_long_chain_spanning_multiple_patches(spark):
    tiles = [f"T{i:03}" for i in range(300)]
    rng = np.random.default_rng(0)
    seams = [(*pair, rng.normal(0, 50)) for pair in pairwise(tiles)]
    seams_df = spark.createDataFrame(
        seams, "tile string, other string, difference double"
    )
    incidence = np.eye(299, 300) - np.eye(299, 300, 1)
    expected = np.linalg.solve(
        incidence.T @ incidence + 2 * np.eye(300),
        -incidence.T @ [seam[2] for seam in seams],
    )
    with unless_set(spark, {EDGES_PER_TASK.key: "400"}):
        actual = balance_seams(
            spark.createDataFrame(tiles, "string").toDF("tile"),
            seams_df,
            damping=2.0,
            tolerance=0.01,
        )
    np.testing.assert_allclose(
        [row.correction for row in sorted(actual.collect())], expected, atol=0.01
    )


def test_clusters_are_saved_and_independent_of_partitioning(spark, awkward, tmp_path):
    clustered = training.cluster_spectra(awkward.lines, str(tmp_path)).toPandas()
    saved_centroids = Clusters.load(spark, str(tmp_path / "model")).centres
    np.testing.assert_allclose(
        saved_centroids, clustered.groupby("cluster")[LAYERS].mean()
    )
    _, refitted_model = fit_clusters(
        spark.createDataFrame(pa.table(clustered[LAYERS])).repartition(7)
    )
    assert np.array_equal(refitted_model.centres, saved_centroids)


@pytest.mark.parametrize("distinct", [1, 4, 6, 8])
def test_near_identical_spectra_leave_no_empty_clusters(spark, distinct):
    rows = [(1000, 1000, 1000, 1000, 1000)] * 500 + [
        (1000, 1000, 1000 + step, 1000, 1000) for step in range(distinct)
    ]
    spectra = spark.createDataFrame(rows, VECTORS_SCHEMA).coalesce(1).cache()
    model, _ = fit_clusters(spectra)
    assert {cluster for (cluster,) in spectra.select(model.predict()).collect()} == set(
        range(min(distinct, 6))
    )


def test_saved_cloud_model_beats_brightness_threshold_on_held_out_scenes(
    spark, sample_dir, tmp_path
):
    predictions = training.classify_clouds(
        Archive(spark, sample_dir).lines, str(tmp_path)
    )
    saved_model = CloudTree.load(spark, str(tmp_path / "model"))
    held_out = (
        predictions.withColumn("again", saved_model.predict())
        .where("split = 'test'")
        .toPandas()
    )

    def balanced_accuracy(predicted: pd.Series) -> float:
        return (predicted == held_out.is_cloud).groupby(held_out.is_cloud).mean().mean()

    assert held_out.again.equals(held_out.predicted)
    assert balanced_accuracy(held_out.predicted) > balanced_accuracy(
        held_out.b02 > 2500
    )
    assert spark.read.parquet(str(tmp_path / "report")).first() == (
        len(held_out),
        pytest.approx(balanced_accuracy(held_out.predicted)),
    )


def test_cloud_model_fits_on_train_split_only(awkward):
    examples = build_cloud_examples(awkward.lines)
    assert fit_cloud_tree(examples) == fit_cloud_tree(
        examples.where("split = 'train'").repartition(5)
    )
    assert fit_cloud_tree(examples.where("split != 'train'")) == CloudTree(
        {}, {1: False}
    )


def test_saved_land_cover_model_meets_nearest_centroid_baseline_on_held_out_points(
    spark, sample_dir, tmp_path
):
    archive = Archive(spark, sample_dir)
    labelled = training.classify_land_cover(
        archive.points, archive.lines, archive.profiles, str(tmp_path)
    )
    assert labelled.where(
        Discriminant.load(spark, str(tmp_path / "model")).predict()
        != labelled.predicted
    ).isEmpty()

    points = run_sql(sample_dir, learning_sql.POINT_SPECTRA).to_pandas()
    centroids = points[points.split == "train"].groupby("land_cover")[LAYERS].mean()
    held_out = points[points.split == "test"]
    nearest = (
        ((held_out[LAYERS].to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report.test_count == len(held_out) >= 100
    assert report.accuracy >= np.mean(centroids.index[nearest] == held_out.land_cover)


def test_land_cover_model_fits_on_train_split_only(spark):
    rows = [("crop", "train", 1, 2, 3, 4, 5), ("water", "test", 9, 9, 9, 9, 9)]
    points = spark.createDataFrame(
        rows, f"land_cover string, split string, {VECTORS_SCHEMA}"
    )
    assert points.select(fit_land_cover(points).predict()).collect() == [
        ("crop",),
        ("crop",),
    ]
    assert points.select(
        fit_land_cover(points.where("split = 'test'")).predict()
    ).collect() == [(None,), (None,)]


def test_land_cover_map_applies_saved_model_to_every_pixel(spark, sample_dir, tmp_path):
    archive = Archive(spark, sample_dir)
    tables = archive.points, archive.lines, archive.profiles
    training.classify_land_cover(*tables, f"{tmp_path}/fit")
    predictions = training.map_land_cover(
        f"{tmp_path}/fit/model", *tables, f"{tmp_path}/map"
    ).toPandas()
    predictions = predictions.set_index(["tile", "row_no", "col_no"]).sort_index()

    spectra_by_pixel = (
        run_sql(sample_dir, learning_sql.CLEAR_SPECTRA)
        .to_pandas()
        .groupby(["tile", "row_no", "col_no"])
    )
    labels, weights = map(
        np.array,
        zip(*Discriminant.load(spark, f"{tmp_path}/fit/model").weights.items()),
    )
    scores = (
        spectra_by_pixel[LAYERS].mean().round().to_numpy() @ weights[:, 1:].T
        + weights[:, 0]
    )
    assert predictions.observation_count.to_dict() == spectra_by_pixel.size().to_dict()
    assert predictions.predicted.tolist() == labels[scores.argmax(axis=1)].tolist()
    fit_report, map_report = (
        spark.read.parquet(f"{tmp_path}/{step}/report").first()
        for step in ("fit", "map")
    )
    assert map_report.accuracy > fit_report.accuracy - 0.05
