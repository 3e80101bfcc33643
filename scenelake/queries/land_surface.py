"""Land surface jobs: time series analysis, gap filling and feature extraction."""

from pyspark.sql import DataFrame, SparkSession

from scenelake.operators import distances, gap_fill, polygons, regions, time_series
from scenelake.operators.lines import filter_by_band_kind
from scenelake.sources.archive import Archive


def median_composite(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build a cloud-free median composite for each tile and quarter."""
    return time_series.median_composite(Archive(spark, archive_dir).lines)


def greenest_composite(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build a maximum-NDVI composite from the clear observations of each tile and year."""
    return time_series.greenest_composite(Archive(spark, archive_dir).lines)


def vegetation_loss(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Detect sharp NDVI drops between consecutive clear observations of the same cell."""
    return time_series.vegetation_loss(Archive(spark, archive_dir).lines)


def temporal_gap_fill(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Fill cloud gaps in each cell's NDVI time series by interpolating between clear observations."""
    return time_series.fill_cloud_gaps(Archive(spark, archive_dir).lines)


def class_transitions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count year-over-year cell transitions between the vegetation, bare land and water classes."""
    return time_series.class_transitions(Archive(spark, archive_dir).lines)


def cloud_distance(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the distance from each clear cell to the nearest cloud or shadow."""
    return distances.cloud_distance(Archive(spark, archive_dir).lines)


def spatial_gap_fill(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Fill missing scanlines and cells in the reflectance bands from neighbouring cells."""
    archive = Archive(spark, archive_dir)
    return gap_fill.fill_gaps(
        filter_by_band_kind(archive.lines, archive.band_specs),
        filter_by_band_kind(archive.profiles, archive.band_specs),
    )


def water_bodies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the permanent water bodies in each tile, with their size and extent."""
    return regions.find_water_bodies(Archive(spark, archive_dir).lines)


def class_polygons(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Polygonize the latest classification raster of each tile."""
    archive = Archive(spark, archive_dir)
    return polygons.polygonize_classes(archive.lines, archive.profiles)


def image_segments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Assign each valid cell to a connected, spectrally homogeneous segment, identified by its first cell."""
    return regions.segment_scenes(Archive(spark, archive_dir).lines)


def segment_features(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the size, extent and mean spectrum of each image segment for object-based classification."""
    return regions.describe_segments(
        regions.segment_scenes(Archive(spark, archive_dir).lines, with_spectra=True)
    )
