"""Point operators: UTM projection, raster sampling and raster-to-point conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import materialize
from scenelake.functions.georeference import (
    centre_x,
    centre_y,
    x_to_col,
    is_within_grid,
    y_to_row,
)
from scenelake.functions.spectral import (
    CLASS_BAND,
    RED,
    VEGETATION_BANDS,
    all_valid,
    is_clear,
    layer,
    ndvi,
)
from scenelake.functions.times import format_month
from scenelake.functions.utm import in_utm_range, with_degrees, with_utm, zone_epsg
from scenelake.keys import LINE, POSITION, RASTER, SCENE, SCENE_LINE
from scenelake.operators.boxes import wrap_antimeridian, join_overlapping
from scenelake.operators.grids import (
    GRID,
    distinct_grids,
    expand_to_rasters,
    placed,
    with_search_box,
)
from scenelake.operators.joins import join_salted
from scenelake.operators.lines import (
    deduplicate_lines,
    explode_positions,
    stack_scene_lines,
    vegetation_lines,
    join_profile_lines,
)


def project_points(points: DataFrame) -> DataFrame:
    """Deduplicate points and project each to its UTM zone. `crs`, `easting` and `northing` are null outside UTM range."""
    lon, lat = F.col("lon"), F.col("lat")
    distinct_points = points.select("point_id", "lon", "lat").distinct()
    points_with_epsg = distinct_points.withColumn(
        "epsg", F.when(in_utm_range(lon, lat), zone_epsg(lon, lat))
    )
    projected = with_utm(points_with_epsg, lon, lat, F.col("epsg"))
    return projected.selectExpr(
        "point_id", "'EPSG:' || epsg AS crs", "x AS easting", "y AS northing"
    )


def locate_points(
    points: DataFrame, rasters: DataFrame, keep: Sequence[str] = ("point_id",)
) -> DataFrame:
    """Find the row and column of each distinct point within UTM range in every `placed` raster that contains it."""
    lon, lat = F.col("lon"), F.col("lat")
    valid_points = (
        points.filter(in_utm_range(lon, lat)).select(*keep, "lon", "lat").distinct()
    )
    point_boxes = valid_points.withColumn(
        "spot", F.expr("struct(lon AS west, lat AS south, lon AS east, lat AS north)")
    )
    candidates = join_overlapping(
        point_boxes,
        "spot",
        wrap_antimeridian(with_search_box(distinct_grids(rasters)), "box"),
        "box",
    )
    positions = with_utm(candidates, lon, lat, F.col("grid.epsg")).select(
        *keep,
        *GRID,
        y_to_row(F.col("y")).alias("row_no"),
        x_to_col(F.col("x")).alias("col_no"),
    )
    return expand_to_rasters(
        materialize(positions.filter(is_within_grid())), rasters, keep
    ).select(*keep, *RASTER, *POSITION)


def sample_points(
    points: DataFrame, lines: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Sample every band and acquisition at each point. `value` is null where the cell is missing."""
    samples = join_salted(
        locate_points(points, placed(profiles)),
        deduplicate_lines(lines),
        LINE,
        ["point_id"],
        "left",
    )
    return samples.select(
        "point_id", *RASTER, *POSITION, F.get("cells", "col_no").alias("value")
    )


def sample_clear_spectra(
    points: DataFrame,
    lines: DataFrame,
    profiles: DataFrame,
    bands: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per point and scene, with a column per band, where the cell is clear and valid in all `bands`."""
    positions = locate_points(points, placed(profiles, RED), keep)
    samples = join_salted(
        positions,
        stack_scene_lines(lines, (CLASS_BAND, *bands)),
        SCENE_LINE,
        spread_by=keep,
    )
    band_values = (
        F.get(name, "col_no").alias(name) for name in map(layer, (CLASS_BAND, *bands))
    )
    return samples.select(*keep, *SCENE, *band_values).filter(
        is_clear() & all_valid(*bands)
    )


def cells_as_points(
    lines: DataFrame, profiles: DataFrame, band: str = RED
) -> DataFrame:
    """Return the valid cells of a band's georeferenced rasters, with the `lon` and `lat` of their centres."""
    cells = _positions_with_grid(
        stack_scene_lines(lines, (band,)), profiles, band
    ).filter(all_valid(band))
    return _with_centre(cells).select(
        *SCENE, *POSITION, "lon", "lat", F.col(layer(band)).alias("value")
    )


def monthly_vegetation_grid(
    lines: DataFrame, profiles: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Compute the mean NDVI of all clear observations per month and global grid cell."""
    clear_cells = _positions_with_grid(vegetation_lines(lines), profiles, RED).filter(
        is_clear() & all_valid(*VEGETATION_BANDS)
    )
    grid_index_cols = [
        F.floor(cells_per_degree * F.col(name)).cast("int").alias(f"{name}_index")
        for name in ("lon", "lat")
    ]
    geolocated = _with_centre(clear_cells)
    scene_totals = geolocated.groupBy(*SCENE, *grid_index_cols).agg(
        F.count("*").alias("seen"), F.sum(ndvi()).alias("total")
    )
    return scene_totals.groupBy(
        format_month(F.col("acquired_at")).alias("month"), "lon_index", "lat_index"
    ).agg(
        F.sum("seen").alias("observation_count"),
        F.count("*").alias("scene_count"),
        F.expr("sum(total) / sum(seen) AS mean_ndvi"),
    )


def _positions_with_grid(
    stacked: DataFrame, profiles: DataFrame, band: str
) -> DataFrame:
    """Explode `stack_scene_lines` output, clipped to each scene's georeferenced `band` raster, and add its `grid`."""
    lines_with_grid = join_profile_lines(
        placed(profiles, band).select(*SCENE, "grid", "height"), stacked, SCENE_LINE
    )
    return explode_positions(lines_with_grid).filter("col_no < grid.width")


def _with_centre(cells: DataFrame) -> DataFrame:
    return with_degrees(cells, centre_x(), centre_y(), F.col("grid.epsg"))
