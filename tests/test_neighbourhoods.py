"""Test gap filling and cloud distance over long distances and across block boundaries."""

import numpy as np
import pytest

from scenelake.operators.distances import cloud_distance
from scenelake.operators.gap_fill import fill_gaps
from scenelake.queries import land_surface, land_surface_sql
from tests.brute_force import as_rasters, fetch_rows, fill_gaps_by_dilation
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import NOON, frame, make_raster_lines, make_raster_profile


def test_gap_fill(spark, archive_dir):
    cells = as_rasters(fetch_rows(archive_dir, "FROM cells"), 3)
    sizes = fetch_rows(
        archive_dir,
        "SELECT width, height, tile, acquired_at, band FROM raster_profiles SEMI JOIN reflectance USING (band)",
    )
    expected = {
        size[2:]: fill_gaps_by_dilation(cells.get(size[2:], {}), *size[:2])
        for size in sizes
    }
    actual = as_rasters(land_surface.spatial_gap_fill(spark, archive_dir).collect(), 3)
    assert actual == {
        raster_key: filled for raster_key, filled in expected.items() if filled
    }


def test_fills_gaps_across_blocks_and_around_nodata_cells(spark):
    rng = np.random.default_rng(3)
    sparse_raster = rng.choice(
        [-1, 0, 1], (18, 22), p=[0.78, 0.2, 0.02]
    ) * rng.integers(1, 9000, (18, 22))
    single_valid_cell = np.full((13, 16), -1)
    single_valid_cell[12, 0] = 777
    rasters = {
        "B02": sparse_raster,
        "B03": single_valid_cell,
        "B04": np.full((7, 7), -1),
    }
    lines = frame(
        spark,
        "raster_lines",
        [
            line
            for band, cells in rasters.items()
            for line in make_raster_lines(cells, band)
        ],
    )
    profiles = frame(
        spark,
        "raster_profiles",
        [
            make_raster_profile(*cells.shape[::-1], band)
            for band, cells in rasters.items()
        ],
    )
    actual = as_rasters(fill_gaps(lines, profiles, edge=5).collect(), 3)
    for band, cells in rasters.items():
        present = {
            position: int(value)
            for position, value in np.ndenumerate(cells)
            if value >= 0
        }
        assert actual.get(("T32UAA", NOON, band), {}) == fill_gaps_by_dilation(
            present, *cells.shape[::-1]
        )
    assert actual["T32UAA", NOON, "B03"][0, 15] == (777, 27)


@pytest.mark.parametrize("strip_columns", [3, 50])
def test_cloud_distance_is_independent_of_strip_width(awkward, strip_columns):
    assert_same_rows(
        cloud_distance(awkward.lines, strip_columns),
        run_sql(awkward.folder, land_surface_sql.CLOUD_DISTANCE),
    )


def test_distance_to_single_cloud_in_short_line_propagates_to_all_cells(spark):
    lines = frame(
        spark, "raster_lines", make_raster_lines([[9], *np.full((150, 300), 4)], "SCL")
    )
    actual = cloud_distance(lines).toPandas()
    assert len(actual) == 150 * 300
    assert (actual.distance == np.maximum(actual.row_no, actual.col_no)).all()
