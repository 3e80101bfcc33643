"""Tests that approximate queries stay within their error bounds."""

import math

import numpy as np
import pytest

from scenelake.operators.warp import warp_approximate
from scenelake.queries import (
    catalog,
    catalog_sql,
    geometry,
    geometry_sql,
    rasters,
    rasters_sql,
)
from scenelake.queries.shared_sql import IN_BOUNDS, build_statement
from scenelake.sources.archive import Archive
from tests.comparison import run_sql
from tests.made_up import make_raster_lines, make_raster_profile, write_archive

RASTER_KEY = ["tile", "acquired_at", "band"]


def test_approximate_archive_counts_are_within_tolerance(spark, archive_dir):
    actual = {
        row.period: list(row[1:])
        for row in catalog.archive_counts_approx(spark, archive_dir).collect()
    }
    exact = run_sql(archive_dir, catalog_sql.EXACT_ARCHIVE_COUNTS).to_pylist()
    assert actual == {
        period: pytest.approx(counts, rel=0.03)
        for period, *counts in map(dict.values, exact)
    }


def test_monthly_percentiles_match_exact_nearest_rank(spark, archive_dir):
    expected = [
        (
            band,
            month,
            len(sorted_values),
            *(
                sorted_values[math.ceil(len(sorted_values) * percent / 100) - 1]
                for percent in (2, 50, 98)
            ),
        )
        for band, month, sorted_values in map(
            dict.values, run_sql(archive_dir, rasters_sql.MONTHLY_VALUES).to_pylist()
        )
    ]
    assert sorted(
        rasters.band_quantiles_approx(spark, archive_dir).collect()
    ) == sorted(expected)


def assert_warp_within_tolerance(actual, archive_dir: str) -> float:
    """Validate an approximate warp and return the fraction of cells whose source row differs from the exact warp."""
    exact = run_sql(archive_dir, geometry_sql.EXACT_SOURCE_POSITIONS).to_pandas()
    joined = actual.toPandas().merge(
        exact, "outer", [*RASTER_KEY, "row_no", "col_no"], validate="1:1"
    )
    for source_index, exact_position in (
        (joined.source_row, joined.down),
        (joined.source_col, joined.across),
    ):
        assert source_index.between(
            np.floor(exact_position - 0.125), np.floor(exact_position + 0.125)
        ).all()
    source_sql = f"""SELECT tile, acquired_at, band, row_no AS source_row, col_no AS source_col, value AS source_value
                  FROM cells JOIN placed USING (tile, acquired_at, band) WHERE {IN_BOUNDS}"""
    joined = joined.merge(
        run_sql(archive_dir, build_statement(source_sql)).to_pandas(), "left"
    )
    assert (joined.value.fillna(-1) == joined.source_value.fillna(-1)).all()
    return (joined.source_row != np.floor(joined.down)).mean()


def test_approximate_warp_is_within_tolerance(spark, archive_dir):
    assert_warp_within_tolerance(
        geometry.warp_approximate(spark, archive_dir), archive_dir
    )


def test_approximate_warp_is_within_tolerance_under_high_distortion(spark, tmp_path):
    cells = np.arange(90 * 300).reshape(90, 300)
    tables = {
        "raster_lines": make_raster_lines(cells),
        "raster_profiles": [make_raster_profile(300, 90, x=50000.0, size=3000.0)],
    }
    archive = Archive(spark, write_archive(tmp_path, tables))
    assert (
        assert_warp_within_tolerance(
            warp_approximate(archive.lines, archive.profiles, edge=32), archive.folder
        )
        > 0
    )
