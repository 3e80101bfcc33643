"""Data quality checks for decoded rasters: header validity and consistency of scan lines with headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.arrays import has_no_nulls
from scenelake.functions.georeference import grid_from_profile, is_georeferenced
from scenelake.functions.names import tile_crs
from scenelake.functions.spectral import RED
from scenelake.keys import LINE, RASTER, SCENE
from scenelake.operators.grids import placed


def audit_georeference(profiles: DataFrame, reference_band: str = RED) -> DataFrame:
    """Check each raster's CRS against its tile name, and its grid against its scene's reference band."""
    references = placed(profiles, reference_band).select(
        *SCENE, F.col("grid").alias("reference")
    )
    georeferences = profiles.select(
        *RASTER,
        "crs",
        tile_crs(F.col("tile")).alias("tile_crs"),
        is_georeferenced().alias("placed"),
        grid_from_profile().alias("grid"),
    )
    return georeferences.join(references, list(SCENE), "left").selectExpr(
        *RASTER,
        "tile_crs",
        """CASE WHEN crs IS NULL THEN 'missing' WHEN tile_crs IS NULL THEN 'unknown_tile'
                WHEN crs = tile_crs THEN 'ok' ELSE 'different' END AS crs_status""",
        "placed",
        "IF(placed, grid = reference, NULL) AS on_reference_grid",
    )


def audit_lines(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count each raster's duplicate, missing, damaged and out-of-range lines without shuffling cell data."""
    intact_width = F.when(has_no_nulls("cells"), F.size("cells"))
    line_stats = lines.groupBy(*LINE).agg(
        F.count("*").alias("copies"), F.first(intact_width).alias("intact_width")
    )
    sizes = profiles.select(*RASTER, "width", "height")
    in_range = "row_no >= 0 AND row_no < height"
    is_damaged = f"{in_range} AND intact_width IS DISTINCT FROM width"
    counts = (
        line_stats.join(sizes, list(RASTER), "left")
        .unionByName(sizes, allowMissingColumns=True)
        .groupBy(*RASTER, "height")
        .agg(
            F.expr("count(row_no) AS line_count"),
            F.expr("coalesce(sum(copies - 1), 0) AS repeated_count"),
            F.expr(f"height - count_if({in_range}) AS absent_lines"),
            F.expr(f"nvl2(height, count_if({is_damaged}), NULL) AS damaged_lines"),
            F.expr(f"nvl2(height, count_if(NOT ({in_range})), NULL) AS surplus_lines"),
        )
    )
    status = F.expr(
        """CASE WHEN height IS NULL THEN 'no_profile' WHEN line_count = 0 THEN 'no_lines'
                WHEN absent_lines + damaged_lines + surplus_lines > 0 THEN 'damaged' ELSE 'ok' END"""
    )
    return counts.withColumn("status", status).drop("height")
