"""Geometry of georeferenced rasters: distinct grids, footprints and output grids in degrees.

All bands and dates of a tile normally share one grid, so geometry is computed once per
distinct grid and joined back to the rasters with a skew-safe join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import spread
from scenelake.functions.arrays import explode_range
from scenelake.functions.georeference import grid_from_profile, is_georeferenced
from scenelake.functions.utm import with_degrees
from scenelake.keys import BLOCK, RASTER
from scenelake.operators.blocks import generate_block_extents
from scenelake.operators.joins import join_lookup
from scenelake.operators.lines import filter_by_bands

GRID = ("tile", "grid_id")

# Footprints are sampled at 21 points per edge, expressed as fractions of the raster's width and height.
_EDGE_FRACTIONS = [step / 20 for step in range(20)]
BOUNDARY_COL_FRACTIONS = [
    *_EDGE_FRACTIONS,
    *[1.0] * 20,
    *(1 - fraction for fraction in _EDGE_FRACTIONS),
    *[0.0] * 20,
]
BOUNDARY_ROW_FRACTIONS = BOUNDARY_COL_FRACTIONS[60:] + BOUNDARY_COL_FRACTIONS[:60]


def placed(profiles: DataFrame, band: str | None = None) -> DataFrame:
    """Return georeferenced profiles with their `grid` and per-tile `grid_id`, optionally filtered to one band."""
    georeferenced = (
        profiles if band is None else filter_by_bands(profiles, band)
    ).filter(is_georeferenced())
    return georeferenced.withColumn("grid", grid_from_profile()).withColumn(
        "grid_id", F.xxhash64("grid")
    )


def get_latest_georeferenced(profiles: DataFrame, band: str) -> DataFrame:
    """Return the latest georeferenced raster of `band` for each tile."""
    raster = F.struct("acquired_at", "band", "width", "height", "grid", "grid_id")
    latest = (
        placed(profiles, band)
        .groupBy("tile")
        .agg(F.max_by(raster, "acquired_at").alias("latest"))
    )
    return latest.select("tile", "latest.*")


def distinct_grids(rasters: DataFrame) -> DataFrame:
    """Deduplicate the output of `placed` to one row per grid."""
    return rasters.select(*GRID, "grid").dropDuplicates(list(GRID))


def expand_to_rasters(
    grid_results: DataFrame, rasters: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Join rows derived from `distinct_grids` to every raster on the same grid.

    The `spread_by` columns distinguish rows within a grid, so that a skewed grid is split across tasks.
    """
    return join_lookup(
        spread(grid_results, *spread_by),
        rasters.select(*RASTER, "grid_id"),
        GRID,
        spread_by,
    )


def with_footprint(grids: DataFrame, grid_col: str = "grid") -> DataFrame:
    """Add `box`, the bounding box in degrees of each grid's outer edges. Input rows must be distinct."""
    boundary_points = grids.select(
        "*", explode_range(str(len(BOUNDARY_COL_FRACTIONS))).alias("point")
    )
    x = F.expr(
        f"{grid_col}.x0 + {grid_col}.dx * {grid_col}.width * {_double_array_sql(BOUNDARY_COL_FRACTIONS)}[point]"
    )
    y = F.expr(
        f"{grid_col}.y0 + {grid_col}.dy * {grid_col}.height * {_double_array_sql(BOUNDARY_ROW_FRACTIONS)}[point]"
    )
    bbox = F.expr(
        "struct(min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north) AS box"
    )
    return (
        with_degrees(boundary_points, x, y, F.col("grid.epsg"))
        .groupBy(*grids.columns)
        .agg(bbox)
    )


def with_search_box(grids: DataFrame, grid_col: str = "grid") -> DataFrame:
    """Add `box` as in `with_footprint`, padded to allow for edge curvature between the sample points."""
    return with_footprint(grids, grid_col).withColumn(
        "box",
        F.expr("""struct(box.west - (box.east - box.west) / 50 - 1e-6 AS west,
                      box.south - (box.north - box.south) / 50 - 1e-6 AS south,
                      box.east + (box.east - box.west) / 50 + 1e-6 AS east,
                      box.north + (box.north - box.south) / 50 + 1e-6 AS north)"""),
    )


def block_boxes(grids: DataFrame, edge: int) -> DataFrame:
    """Return one row per block of each grid from `distinct_grids`, with its extent and search `box`."""
    block_grid = """struct(grid.x0 + grid.dx * col_offset AS x0, grid.y0 + grid.dy * row_offset AS y0,
                           grid.dx, grid.dy, block_width AS width, block_height AS height)"""
    blocks = spread(
        generate_block_extents(grids.select("*", "grid.width", "grid.height"), edge),
        *GRID,
        *BLOCK,
    )
    return with_search_box(
        blocks.withColumn("block_grid", F.expr(block_grid)), "block_grid"
    ).drop("block_grid")


def compute_output_grids(profiles: DataFrame) -> DataFrame:
    """Compute each georeferenced raster's footprint and the target grid, in degrees, that it is warped to.

    The grid origin is the footprint's top-left corner. Cells are square and sized so that the
    diagonal spans the same number of cells as in the source raster.
    """
    rasters = placed(profiles)
    boxes = with_footprint(distinct_grids(rasters)).select("*", "box.*")
    grids = boxes.withColumn(
        "cell_size",
        F.expr("hypot(east - west, north - south) / hypot(grid.width, grid.height)"),
    )
    return expand_to_rasters(grids, rasters, GRID).selectExpr(
        *RASTER,
        "box.*",
        "cell_size",
        "int(greatest(1, floor((east - west) / cell_size + 0.5D))) AS width",
        "int(greatest(1, floor((north - south) / cell_size + 0.5D))) AS height",
    )


def _double_array_sql(numbers: list[float]) -> str:
    return f"array({', '.join(f'{number!r}D' for number in numbers)})"
