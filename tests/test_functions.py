"""Tests for column expressions against hand-computed expected values."""

import math
from pathlib import PurePosixPath

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scenelake.functions import paths, times, utm
from scenelake.functions.names import tile_crs
from scenelake.functions.spectral import stretch
from scenelake.operators import catalog
from scenelake.sources.folders import create_file_list, split_paths
from tests.made_up import DATES


def evaluate(spark, function, values: list, data_type: str = "string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


def test_stretch(spark):
    expected = {
        -5.0: 1,
        0.0: 1,
        1102.0: 1,
        1103.0: 1.081,
        1500.0: 51.5,
        2000.0: 115,
        65535.0: 115,
        None: None,
        math.nan: None,
    }
    assert evaluate(spark, stretch, list(expected), "double") == pytest.approx(
        list(expected.values()), abs=1e-9
    )
    assert evaluate(
        spark, lambda value: stretch(value, 0.4, as_int=True), [3000, 4000, None], "int"
    ) == [51, 115, None]
    assert evaluate(
        spark, lambda value: stretch(value, 1.25), [10000, 20000], "int"
    ) == pytest.approx([64.2, 64.2])
    with pytest.raises(ValueError, match="threshold"):
        stretch(F.lit(1), 0)


@pytest.mark.parametrize("threshold", [0.05, 0.2, 0.254, 0.3, 1.5, 3.0])
def test_stretch_matches_clipped_linear_formula_for_all_uint16_values(spark, threshold):
    reflectance = np.clip(np.arange(65536) / 10000, 0, min(threshold, 1))
    expected = 1 + np.maximum(reflectance / threshold * 254 - 140, 0)
    actual = (
        spark.range(65536)
        .select(stretch(F.col("id"), threshold), stretch(F.col("id"), threshold, True))
        .toArrow()
    )
    np.testing.assert_allclose(actual[0], expected, rtol=1e-13)
    assert np.array_equal(actual[1], np.floor(expected))


def test_suffix_replacement_matches_pathlib(spark):
    names = ["a.jp2", "x.y.jp2", "none", ".hidden", "a.b/c", "a.b/.c", "a b.JP2\n"]
    assert evaluate(spark, paths.swap_suffix, names) == [
        str(PurePosixPath(name).with_suffix(".tif")) for name in names
    ]
    expected = {"a/b.jp2": "b.tif", "x.": "x..tif", "a/": None, "": None, None: None}
    assert evaluate(spark, paths.output_name, list(expected)) == list(expected.values())


def test_folder_of_returns_parent_directory(spark):
    assert evaluate(spark, paths.folder_of, ["a/b/c", "/c", "c", "a/", "", None]) == [
        "a/b",
        "",
        "",
        "a",
        "",
        None,
    ]


def test_split_paths_supports_mounted_original_and_custom_prefixes(spark):
    paths_df = spark.createDataFrame([("dbfs:/in/a.jp2",)], "path string")
    assert split_paths(paths_df).collect() == [("/dbfs/in", "a.jp2")]
    assert split_paths(paths_df, mount=False).collect() == [("dbfs:/in", "a.jp2")]
    assert split_paths(paths_df, prefix="/elsewhere").collect() == [
        ("/elsewhere", "a.jp2")
    ]


def test_tile_crs(spark):
    expected = {
        "T32UME": "EPSG:32632",
        "T01M": "EPSG:32701",
        "T60NAA": "EPSG:32660",
        "T61UAA": None,
        "T32YAA": None,
        "t32UME": None,
    }
    assert evaluate(spark, tile_crs, list(expected)) == list(expected.values())


def test_timestamp_ntz_round_trips_through_instant(spark):
    timestamps = [
        *DATES,
        DATES[4].replace(year=9999, microsecond=999_999),
        DATES[1].replace(year=1),
    ]
    assert (
        evaluate(
            spark,
            lambda ts: times.to_utc_clock(times.to_instant(ts)),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )


def test_utm_projection_matches_known_coordinates():
    assert utm.arrays_to_utm(9.0, 0.0, 32632) == pytest.approx((500_000, 0), abs=1e-6)
    assert utm.arrays_to_utm(9.0, 0.0, 32732) == pytest.approx(
        (500_000, 10_000_000), abs=1e-6
    )
    quarter_meridian = utm.arrays_to_utm(9.0, 89.99999, 32632)[1] / 0.9996 + 1.117
    assert quarter_meridian == pytest.approx(10_001_965.729, abs=0.005)


def test_utm_projection_round_trip(spark):
    coordinates = (
        np.random.default_rng(2).uniform((-180, -80), (180, 84), (500, 2)).tolist()
    )
    coordinates += [[180.0, 84.0], [-180.0, -80.0]]
    points = spark.createDataFrame(coordinates, "east double, north double")
    points = points.withColumn("epsg", utm.zone_epsg(points.east, points.north))
    projected = utm.with_utm(points, points.east, points.north, points.epsg)
    actual = utm.with_degrees(
        projected, projected.x, projected.y, projected.epsg
    ).toPandas()
    np.testing.assert_allclose(
        actual[["lon", "lat"]], actual[["east", "north"]], rtol=0, atol=1e-8
    )
    np.testing.assert_allclose(
        utm.arrays_to_utm(actual.east, actual.north, actual.epsg),
        [actual.x, actual.y],
        rtol=0,
        atol=1e-7,
    )


def test_strict_parsing_raises_only_on_invalid_timestamp(spark):
    files = create_file_list(
        spark,
        "/landing",
        [
            "T32UAA_20250101T000000_B04_60m.jp2",
            "other",
            "T32UAA_20251301T000000_B04_60m.jp2",
        ],
    )
    assert [
        row.crs for row in catalog.parse_names(files.limit(2), strict=True).collect()
    ] == ["EPSG:32632", None]
    with pytest.raises(PySparkException, match="impossible time in T32UAA_20251301"):
        catalog.parse_names(files, strict=True).collect()


def test_gold_catalog_groups_per_scene_and_rejects_duplicate_bands(spark):
    names = [
        f"T32UAA_{timestamp}_{band}_60m.jp2"
        for timestamp in ("20250330T023000", "20250601T120000")
        for band in ("B02", "B04")
    ]
    silver = catalog.build_silver_catalog(
        catalog.build_bronze_catalog(create_file_list(spark, "/in", names), "/b"),
        "/s",
        keep=["timestamp"],
    )
    per_scene = catalog.build_gold_catalog(silver, "/g", per_scene=True, strict=True)
    assert min(
        per_scene.select("gold_storage_path", "silver_storage_paths").collect()
    ) == (
        "/g/T32UAA_20250330T023000_rgb.tif",
        [
            "/s/T32UAA_20250330T023000_B04_60m.tif",
            "/s/T32UAA_20250330T023000_B02_60m.tif",
        ],
    )
    for duplicates_df, per_scene in ((silver, False), (silver.union(silver), True)):
        with pytest.raises(
            PySparkException, match="several files for one band of T32UAA"
        ):
            catalog.build_gold_catalog(
                duplicates_df, "/g", per_scene=per_scene, strict=True
            ).collect()
