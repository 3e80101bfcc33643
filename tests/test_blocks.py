"""Tests that block packing, overviews and warping produce the same cells at any block size."""

import struct
import zlib

import numpy as np
import pytest

from scenelake.keys import RASTER
from scenelake.operators import blocks, parcels, warp
from scenelake.operators.bands import align_bands, stretch_between_percentiles
from scenelake.operators.lines import filter_by_bands
from scenelake.operators.mosaics import latest_first_order, render_web_map_patches
from scenelake.operators.neighbourhoods import apply_focal_filters
from scenelake.queries import geometry_sql, rasters_sql
from scenelake.queries.shared_sql import IN_BOUNDS, build_statement
from scenelake.sinks.map_tiles import store_map_tiles
from scenelake.sources.archive import Archive
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import (
    NOON,
    frame,
    make_raster_lines,
    make_raster_profile,
    write_archive,
)

IN_BOUNDS_CELLS_SQL = f"SELECT cells.* FROM cells JOIN raster_profiles USING (tile, acquired_at, band) WHERE {IN_BOUNDS}"


@pytest.mark.parametrize("edge", [1, 7, 128])
def test_pack_unpack_round_trip(awkward, edge):
    expected = run_sql(awkward.folder, build_statement(IN_BOUNDS_CELLS_SQL))
    assert_same_rows(
        blocks.unpack(blocks.pack_lines(awkward.lines, awkward.profiles, edge=edge)),
        expected,
    )


def test_cell_and_line_packing_are_consistent_with_or_without_profiles(awkward):
    cells = blocks.distinct_cells(awkward.lines)
    sizes = awkward.profiles.select(*RASTER, "width", "height")
    assert_same_rows(
        blocks.pack_cells(cells, sizes, edge=16),
        blocks.pack_lines(awkward.lines, sizes, edge=16),
    )
    assert_same_rows(
        blocks.unpack(blocks.pack_lines(awkward.lines, None, edge=16)), cells
    )


def test_halo_includes_only_neighbours_within_profile_bounds(spark):
    lines = frame(spark, "raster_lines", make_raster_lines(np.arange(16).reshape(4, 4)))
    profiles = frame(spark, "raster_profiles", [make_raster_profile(3, 3)])
    packed = {
        (row.block_row, row.block_col): row.cells
        for row in blocks.pack_lines(lines, profiles, edge=2, halo=1).collect()
    }
    assert packed[0, 0] == [None] * 5 + [0, 1, 2, None, 4, 5, 6, None, 8, 9, 10]
    assert packed[1, 1] == [5, 6, None, 9, 10, None, None, None, None]


def test_halo_only_blocks_are_not_emitted(spark):
    packed = blocks.pack_lines(
        frame(spark, "raster_lines", make_raster_lines(np.ones((8, 3)))),
        None,
        edge=4,
        halo=1,
    )
    assert sorted(packed.select(*blocks.BLOCK_EXTENT).collect()) == [
        (0, 0, 0, 0, 4, 3),
        (1, 0, 4, 0, 4, 3),
    ]


def test_pack_bands_pads_bands_to_common_extent(spark):
    lines = frame(
        spark,
        "raster_lines",
        make_raster_lines([[1, 2]], "B02") * 2 + make_raster_lines([[3], [4]], "B03"),
    )
    (block,) = blocks.pack_bands(lines, ["B02", "B03", "B04"]).collect()
    assert (block.b02, block.b03, block.b04) == (
        [1, 2, None, None],
        [3, None, 4, None],
        [None] * 4,
    )


def test_fill_missing_replaces_null_cells(spark):
    packed = blocks.pack_lines(
        frame(spark, "raster_lines", make_raster_lines([[1, -1], [0]])), None
    )
    assert blocks.fill_missing(packed, 9).first().cells == [1, 9, 0, 9]


def test_focal_filters_and_percentiles_are_independent_of_block_size(awkward):
    filtered = apply_focal_filters(filter_by_bands(awkward.lines, "B8A"), edge=5).drop(
        "band"
    )
    assert_same_rows(filtered, run_sql(awkward.folder, rasters_sql.FOCAL_FILTERS))
    stretched = stretch_between_percentiles(
        filter_by_bands(awkward.lines, "B02", "B03", "B04"), edge=9
    )
    assert_same_rows(stretched, run_sql(awkward.folder, rasters_sql.PERCENTILE_STRETCH))


def test_align_bands_uses_reference_scene_grid(spark):
    lines = frame(
        spark,
        "raster_lines",
        make_raster_lines([[1, 2]]) + make_raster_lines([[3, 4]], tile="EAST"),
    )
    other_profiles = [
        make_raster_profile(2, 1, tile="EAST", x=600060.0),
        make_raster_profile(2, 1, tile="FAR", epsg=32633),
    ]
    aligned = align_bands(
        lines,
        frame(spark, "raster_profiles", [make_raster_profile(2, 1), *other_profiles]),
        "B04",
        ("T32UAA", NOON),
    )
    expected = [("EAST", 0, None), ("EAST", 1, 3), ("T32UAA", 0, 1), ("T32UAA", 1, 2)]
    assert sorted(aligned.select("tile", "col_no", "value").collect()) == expected


def test_read_window_returns_cells_in_range(awkward):
    actual = blocks.read_window(
        blocks.pack_lines(awkward.lines, awkward.profiles, edge=8),
        range(8, 17),
        range(7, 16),
    )
    assert_same_rows(
        actual,
        run_sql(
            awkward.folder,
            build_statement(
                f"{IN_BOUNDS_CELLS_SQL} AND row_no BETWEEN 8 AND 16 AND col_no BETWEEN 7 AND 15"
            ),
        ),
    )


def test_warp_is_independent_of_block_size(awkward):
    lines, profiles = awkward.lines, awkward.profiles
    nearest = warp.warp_nearest(lines, profiles)
    assert_same_rows(warp.warp_nearest(lines, profiles, edge=9), nearest)
    assert_same_rows(
        blocks.unpack(
            warp.warp_blocks(blocks.pack_lines(lines, profiles, edge=9), edge=14)
        ),
        nearest.dropna(),
    )
    assert_same_rows(
        warp.warp_bilinear(lines, profiles, edge=9), warp.warp_bilinear(lines, profiles)
    )
    assert_same_rows(
        warp.warp_approximate(lines, profiles, edge=9),
        warp.warp_approximate(lines, profiles),
    )


def test_warp_handles_extreme_cell_sizes_and_out_of_zone_coordinates(spark, tmp_path):
    georefs = {
        "tiny cells": {"size": 0.25},
        "huge cells": {"x": -400000.0, "y": 1000000.0, "size": 50000.0},
        "far east": {"x": 3000000.0, "y": 7000000.0, "size": 500.0},
        "near the pole": {"x": 520000.0, "y": 9990000.0, "size": 300.0},
        "around the pole": {"x": 495010.0, "y": 10003000.0, "size": 300.0},
        "beyond the pole": {"x": 600000.0, "y": 11000000.0},
    }
    cells = np.arange(30 * 40).reshape(30, 40)
    tables = {
        "raster_lines": [
            line for tile in georefs for line in make_raster_lines(cells, tile=tile)
        ],
        "raster_profiles": [
            make_raster_profile(40, 30, tile=tile, **georef)
            for tile, georef in georefs.items()
        ],
    }
    archive = Archive(spark, write_archive(tmp_path, tables))
    assert_same_rows(
        warp.warp_nearest(archive.lines, archive.profiles, edge=8),
        run_sql(archive.folder, geometry_sql.WARP_NEAREST),
    )


def test_parcel_masks_are_independent_of_block_size(awkward):
    assert_same_rows(
        parcels.rasterize(awkward.parcels, awkward.profiles, edge=11),
        run_sql(awkward.folder, geometry_sql.PARCEL_RASTERIZE),
    )


def test_rasterize_handles_large_self_intersecting_ring(spark, tmp_path):
    ring = list(
        map(
            tuple,
            np.random.default_rng(4)
            .uniform((10.46, 52.32), (10.51, 52.35), (700, 2))
            .tolist(),
        )
    )
    folder = write_archive(
        tmp_path,
        {
            "parcels": [(1, None, ring)],
            "raster_profiles": [make_raster_profile(40, 30)],
        },
    )
    archive = Archive(spark, folder)
    expected = run_sql(folder, geometry_sql.PARCEL_RASTERIZE)
    assert expected.num_rows > 100
    assert_same_rows(parcels.rasterize(archive.parcels, archive.profiles), expected)


def test_map_tiles_encode_rendered_pixels_as_png(awkward, tmp_path):
    patches = render_web_map_patches(awkward.lines, awkward.profiles, zooms=[10])
    expected_pixels = {}
    for patch in patches.orderBy(*latest_first_order()).collect():
        for pixel in patch.pixels:
            expected_pixels.setdefault(
                (10, patch.map_x, patch.map_y, pixel >> 24),
                tuple(pixel.to_bytes(8, "little")[:3]),
            )
    actual_pixels = []
    for tile in store_map_tiles(patches, str(tmp_path / "tiles")).collect():
        assert tile.png.startswith(b"\x89PNG\r\n\x1a\n") and tile.png.endswith(
            b"IEND\xaeB`\x82"
        )
        assert struct.unpack_from(">4sIIBB", tile.png, 12) == (b"IHDR", 256, 256, 8, 6)
        image = (
            np.frombuffer(zlib.decompress(tile.png[41:-16]), np.uint8)
            .reshape(256, -1)[:, 1:]
            .reshape(-1, 4)
        )
        actual_pixels += [
            (*tile[:3], index, *image[index, :3])
            for index in np.flatnonzero(image[:, 3] == 255)
        ]
        assert np.count_nonzero(image[:, 3]) == tile.pixel_count
    assert sorted(actual_pixels) == sorted(
        (*position, *rgb) for position, rgb in expected_pixels.items()
    )


def test_warp_to_other_crs_matches_known_coordinates(spark):
    lines = frame(spark, "raster_lines", make_raster_lines([[1, 2], [3, 4]]))
    packed = blocks.pack_lines(
        lines,
        frame(spark, "raster_profiles", [make_raster_profile(2, 2, x=500000.0, y=0.0)]),
    )
    # The top-left corner is at 9 degrees east on the equator.
    for crs, easting in (
        ("EPSG:3857", 1001875.42),
        ("EPSG:32632", 500000.0),
        ("EPSG:32633", -168881.69),
    ):
        (warped,) = warp.warp_blocks(packed, crs=crs).collect()
        assert (warped.crs, warped.cells) == (crs, [1, 2, 3, 4])
        assert (warped.geotransform.c, warped.geotransform.f) == pytest.approx(
            (easting, 0), abs=0.01
        )
    with pytest.raises(ValueError, match="cannot reproject to EPSG:3035"):
        warp.warp_blocks(packed, crs="EPSG:3035")


@pytest.fixture
def geometry_calls(spark, monkeypatch):
    """Return an accumulator that counts block geometry computations across tasks."""
    call_count = spark.sparkContext.accumulator(0)
    original_shares = warp.shares

    def shares_spy(*args):
        call_count.add(1)
        return original_shares(*args)

    monkeypatch.setattr(warp, "shares", shares_spy)
    return call_count


def make_two_grid_profiles(spark, days: int):
    rasters = [
        (f"T{x:.0f}", NOON.replace(day=day + 1), 32632, x)
        for x in (500000.0, 600000.0)
        for day in range(days)
    ]
    return frame(
        spark,
        "raster_profiles",
        [make_raster_profile(40, 40, "B04", *raster) for raster in rasters],
    )


def test_warp_blocks_computes_block_geometry_once_across_dates(spark, geometry_calls):
    profiles = make_two_grid_profiles(spark, 6)
    warp.warp_blocks(
        blocks.pack_lines(frame(spark, "raster_lines", []), profiles, edge=2), edge=2
    ).count()
    assert geometry_calls.value == 2 * 20 * 20


def test_warp_nearest_computes_block_geometry_at_most_once_per_task(
    spark, geometry_calls
):
    warp.warp_nearest(
        frame(spark, "raster_lines", []), make_two_grid_profiles(spark, 12), edge=2
    ).count()
    assert (
        2 * 20 * 20
        <= geometry_calls.value
        <= 2 * 20 * 20 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
