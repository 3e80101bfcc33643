"""Test clipping the least cloudy scene to each parcel against a hand-computed example."""

from datetime import timedelta

import numpy as np

from scenelake.operators.grids import distinct_grids, expand_to_rasters, placed
from scenelake.operators.parcels import covered_cells, build_parcel_masks
from scenelake.plans.clips import write_parcel_clips
from tests.made_up import NOON, frame, make_raster_lines, make_raster_profile
from tests.written_files import read_levels

# Covers three of the four cells around 9 degrees east on the equator, excluding the north-east cell.
RING = [
    (8.9995, 0.0005),
    (9.0, 0.0005),
    (9.0, 0.0),
    (9.0005, 0.0),
    (9.0005, -0.0005),
    (8.9995, -0.0005),
]
CORNER = {"x": 499880.0, "y": 120.0}


def test_clip_uses_least_cloudy_scene_and_masks_cells_outside_parcel(spark, tmp_path):
    cells = np.arange(1, 17).reshape(4, 4)
    cloudy_scl = np.full((4, 4), 4)
    cloudy_scl[1, 1] = 9
    scl_by_time = {NOON: np.full((4, 4), 4), NOON + timedelta(days=1): cloudy_scl}
    rasters = [
        (cells, band, ts) for ts in scl_by_time for band in ("B04", "B03", "B02")
    ]
    rasters += [(scl, "SCL", ts) for ts, scl in scl_by_time.items()]
    lines = frame(
        spark,
        "raster_lines",
        [
            line
            for values, band, ts in rasters
            for line in make_raster_lines(values, band, at=ts)
        ],
    )
    profiles = frame(
        spark,
        "raster_profiles",
        [make_raster_profile(4, 4, at=ts, **CORNER) for ts in scl_by_time],
    )
    parcels = frame(spark, "parcels", [(7, "field", RING), (8, "no outline", None)])

    (clip,) = write_parcel_clips(parcels, lines, profiles, str(tmp_path)).collect()
    assert (
        clip.parcel_id,
        clip.acquired_at,
        clip.covered_count,
        clip.usable_count,
    ) == (7, NOON, 3, 3)
    assert (clip.origin_x, clip.origin_y, clip.b04_sum) == (499940.0, 60.0, 27)
    assert read_levels(f"{tmp_path}/7.tif")[0][1][..., 0].tolist() == [[6, 0], [10, 11]]


def test_position_past_end_of_short_line_does_not_wrap_to_next_row(spark):
    rasters = placed(
        frame(spark, "raster_profiles", [make_raster_profile(4, 4, **CORNER)])
    )
    lines = frame(
        spark, "raster_lines", make_raster_lines([[1, 2], [3, 4], [5, 6], [7, 8]])
    )
    masks = build_parcel_masks(
        frame(spark, "parcels", [(7, "field", RING)]), distinct_grids(rasters)
    )
    cells = covered_cells(
        expand_to_rasters(masks, rasters, ["parcel_id"]), lines, ["B04"]
    )
    assert sorted(cells.select("row_no", "col_no", "b04").collect()) == [
        (1, 1, 4),
        (2, 1, 6),
        (2, 2, None),
    ]
