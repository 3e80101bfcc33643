"""Geospatial jobs for reprojection, points, parcels and mosaics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.cluster import new_scratch_path
from scenelake.functions.georeference import is_georeferenced
from scenelake.functions.spectral import RED
from scenelake.keys import RASTER
from scenelake.models.seams import balance_seams
from scenelake.operators import grids, mosaics, overlaps, parcels, points, warp
from scenelake.operators.blocks import compute_block_checksums, pack_lines, position_at
from scenelake.operators.lines import filter_by_band_kind
from scenelake.plans.clips import write_parcel_clips
from scenelake.session import SMALL_ARROW_BATCH_CONF, unless_set
from scenelake.sinks.map_tiles import store_map_tiles
from scenelake.sinks.tables import BLOCK_WRITE_OPTIONS, store
from scenelake.sources.archive import Archive


def warp_grid(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each georeferenced raster's footprint and output grid in EPSG:4326."""
    return grids.compute_output_grids(Archive(spark, archive_dir).profiles)


def warp_nearest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reproject georeferenced rasters to EPSG:4326 by nearest neighbour, returning one row per output position."""
    archive = Archive(spark, archive_dir)
    return warp.warp_nearest(archive.lines, archive.profiles)


def warp_nearest_blocks(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reproject block by block, as the silver stage does, and return checksums for each output block."""
    archive = Archive(spark, archive_dir)
    return compute_block_checksums(
        warp.warp_blocks(pack_lines(archive.lines, archive.profiles))
    )


def warp_to_target(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write georeferenced rasters in Web Mercator and an adjacent UTM zone; return each output's grid and checksums."""
    archive = Archive(spark, archive_dir)
    keys = (*RASTER, "target_crs")
    adjacent_zone_crs = (
        "'EPSG:' || (int(substring(crs, 6)) + IF(endswith(crs, '60'), -1, 1))"
    )
    blocks = pack_lines(archive.lines, archive.profiles.filter(is_georeferenced()))
    blocks = blocks.selectExpr(
        "*", f"explode(array('EPSG:3857', {adjacent_zone_crs})) AS target_crs"
    )
    warped_blocks = warp.warp_blocks(blocks, keys, crs=F.col("target_crs"))
    with unless_set(spark, SMALL_ARROW_BATCH_CONF):
        stored_blocks = store(
            warped_blocks,
            new_scratch_path(spark, "warped"),
            options=BLOCK_WRITE_OPTIONS,
        )

    cells = stored_blocks.select(
        "*", F.posexplode("cells").alias("place", "value")
    ).select("*", *position_at("place"))
    grid_columns = map(
        F.expr,
        (
            "geotransform.c AS origin_x",
            "geotransform.f AS origin_y",
            "geotransform.a AS cell_size",
        ),
    )
    return cells.groupBy(*keys, *grid_columns, "width", "height").agg(
        F.expr("count(value) AS cell_count"),
        F.expr("coalesce(sum(value), 0) AS cell_sum"),
        F.expr("coalesce(sum(bigint(value) * row_no), 0) AS row_weighted_sum"),
        F.expr("coalesce(sum(bigint(value) * col_no), 0) AS col_weighted_sum"),
    )


def warp_approximate(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reproject with a cheaper approximate transform, allowing a position error of up to 1/8 of a cell."""
    archive = Archive(spark, archive_dir)
    return warp.warp_approximate(archive.lines, archive.profiles)


def warp_bilinear(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reproject the reflectance bands with bilinear resampling."""
    archive = Archive(spark, archive_dir)
    return warp.warp_bilinear(
        filter_by_band_kind(archive.lines, archive.band_specs),
        filter_by_band_kind(archive.profiles, archive.band_specs),
    )


def points_to_utm(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Project each ground point into its UTM zone."""
    return points.project_points(Archive(spark, archive_dir).points)


def cells_to_lonlat(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Export the red band as points with longitude and latitude."""
    archive = Archive(spark, archive_dir)
    return points.cells_as_points(archive.lines, archive.profiles)


def point_sampling(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sample the time series of every band at each ground point."""
    archive = Archive(spark, archive_dir)
    return points.sample_points(archive.points, archive.lines, archive.profiles)


def geo_grid_monthly(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate vegetation from all tiles and zones by month on a global 0.01-degree grid."""
    archive = Archive(spark, archive_dir)
    return points.monthly_vegetation_grid(archive.lines, archive.profiles)


def parcel_scene_search(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the scenes whose footprint intersects each parcel."""
    archive = Archive(spark, archive_dir)
    return parcels.search_scenes(archive.parcels, archive.profiles)


def parcel_rasterize(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rasterize the parcel polygons onto each tile's latest grid."""
    archive = Archive(spark, archive_dir)
    return parcels.rasterize(archive.parcels, archive.profiles)


def parcel_zonal_series(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute zonal vegetation statistics for each parcel in every scene that covers it."""
    archive = Archive(spark, archive_dir)
    return parcels.zonal_vegetation(archive.parcels, archive.lines, archive.profiles)


def parcel_image_clips(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Clip each parcel from its clearest scene to a GeoTIFF, then read back and summarise each file."""
    archive = Archive(spark, archive_dir)
    return write_parcel_clips(
        archive.parcels,
        archive.lines,
        archive.profiles,
        new_scratch_path(spark, "parcel_clips"),
    )


def mosaic_latest_clear(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write one cloud-free true-colour mosaic of all tiles and dates on a global 0.0005-degree grid."""
    archive = Archive(spark, archive_dir)
    return store(
        mosaics.build_latest_clear_mosaic(archive.lines, archive.profiles),
        new_scratch_path(spark, "mosaic"),
    )


def web_map_tiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write the latest imagery as PNG map tiles at zoom levels 9 to 11 and return totals for each tile."""
    archive = Archive(spark, archive_dir)
    patches = mosaics.render_web_map_patches(archive.lines, archive.profiles)
    return store_map_tiles(patches, new_scratch_path(spark, "map_tiles")).drop("png")


def mosaic_groups(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group overlapping tiles into the areas that should be mosaicked together."""
    return overlaps.find_mosaic_groups(Archive(spark, archive_dir).profiles)


def mosaic_seam_balance(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute per-tile brightness corrections that reduce the seams between overlapping tiles."""
    archive = Archive(spark, archive_dir)
    seams = overlaps.compute_seam_differences(archive.lines, archive.profiles)
    return balance_seams(grids.get_latest_georeferenced(archive.profiles, RED), seams)
