"""Jobs that process individual rasters or the bands of a single scene."""

from pyspark.sql import DataFrame, SparkSession

from scenelake.cluster import new_scratch_path
from scenelake.functions.spectral import (
    CLASS_BAND,
    NEAR_INFRARED,
    RED,
    RGB_BANDS,
    SPECTRUM,
)
from scenelake.keys import SCENE
from scenelake.keys import RASTER
from scenelake.operators import (
    audits,
    bands,
    blocks,
    neighbourhoods,
    pyramids,
    statistics,
)
from scenelake.operators.lines import filter_by_bands, filter_by_band_kind
from scenelake.sinks.tables import (
    BLOCK_WRITE_OPTIONS,
    store,
    store_with_concurrent_writers,
)
from scenelake.sources.archive import Archive


def raster_reblock(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write all rasters as compressed blocks and return one row of checksums per stored block."""
    return blocks.compute_block_checksums(_stored_blocks(Archive(spark, archive_dir)))


def block_band_read(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write all rasters as blocks and read the red band back as cells."""
    return blocks.unpack(
        filter_by_bands(_stored_blocks(Archive(spark, archive_dir)), RED), SCENE
    )


def stretch_blocks(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stretch the RGB bands to integer brightness without unpacking their blocks; return per-block checksums."""
    archive = Archive(spark, archive_dir)
    rgb_blocks = blocks.pack_lines(
        filter_by_bands(archive.lines, *RGB_BANDS),
        filter_by_bands(archive.profiles, *RGB_BANDS),
    )
    return blocks.compute_block_checksums(bands.stretch_blocks(rgb_blocks))


def overview_pyramid(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write four subsampled overview levels of each raster for fast display, partitioned by level."""
    overviews = pyramids.overview_cells(Archive(spark, archive_dir).lines)
    return store_with_concurrent_writers(
        overviews,
        new_scratch_path(spark, "overviews"),
        "level",
        pyramids.OVERVIEW_LEVELS,
    )


def downsample_rasters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Downsample rasters by a factor of three, using the mean for reflectance and the mode for classes."""
    return pyramids.downsample(Archive(spark, archive_dir).lines)


def reflectance_stretch(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the display brightness of each reflectance cell."""
    return bands.stretch_cells(_reflectance_lines(Archive(spark, archive_dir)))


def percentile_stretch(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stretch each RGB band raster between its own 2nd and 98th percentiles."""
    return bands.stretch_between_percentiles(
        filter_by_bands(Archive(spark, archive_dir).lines, *RGB_BANDS)
    )


def multispectral_stack(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stack the bands of each scene and write them as a table with one column per band."""
    stack = bands.stack_bands(
        Archive(spark, archive_dir).lines, (*SPECTRUM, CLASS_BAND)
    )
    return store(stack, new_scratch_path(spark, "stack"))


def align_to_reference(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Resample the other bands of each scene onto the grid of its red band."""
    archive = Archive(spark, archive_dir)
    return bands.align_bands(archive.lines, archive.profiles)


def rgb_composite(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build a contrast-stretched true-colour composite for each scene."""
    archive = Archive(spark, archive_dir)
    return bands.rgb_cells(archive.lines, archive.profiles)


def spectral_indices(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute cloud-masked vegetation (NDVI), water (NDWI) and moisture (NDMI) indices."""
    return bands.compute_spectral_indices(Archive(spark, archive_dir).lines)


def focal_filters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Apply smoothing and edge detection filters to the near-infrared band."""
    return neighbourhoods.apply_focal_filters(
        filter_by_bands(Archive(spark, archive_dir).lines, NEAR_INFRARED)
    ).drop("band")


def raster_extents(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Infer each raster's dimensions from its scanlines alone and flag rasters with no header."""
    archive = Archive(spark, archive_dir)
    headers = archive.profiles.selectExpr(*RASTER, "true AS has_header")
    return (
        statistics.raster_extents(archive.lines)
        .join(headers, list(RASTER), "left")
        .fillna(False)
    )


def raster_statistics(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each raster's data coverage, minimum, maximum, mean and standard deviation."""
    archive = Archive(spark, archive_dir)
    return statistics.raster_statistics(archive.lines, archive.profiles)


def band_histogram(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute reflectance histograms (bin width 100) per tile and band, for choosing a stretch threshold."""
    return statistics.histograms(_reflectance_lines(Archive(spark, archive_dir)))


def band_quantiles_approx(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate archive-wide monthly percentiles of each reflectance band to monitor drift."""
    return statistics.monthly_percentiles(
        _reflectance_lines(Archive(spark, archive_dir))
    )


def cloud_cover(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the cloud, shadow, snow and clear-sky coverage of each scene."""
    return statistics.cloud_cover(Archive(spark, archive_dir).lines)


def clearest_scene_per_month(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Select the scene with the most clear, valid RGB cells for each tile and month."""
    return statistics.clearest_scenes(Archive(spark, archive_dir).lines)


def georeference_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Validate each raster's CRS against its tile name, and its grid against the red band's."""
    return audits.audit_georeference(Archive(spark, archive_dir).profiles)


def raster_integrity_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find rasters whose decoding failed silently."""
    archive = Archive(spark, archive_dir)
    return audits.audit_lines(archive.lines, archive.profiles)


def _stored_blocks(archive: Archive) -> DataFrame:
    sorted_blocks = blocks.sort_by_band(
        blocks.pack_lines(archive.lines, archive.profiles)
    )
    return store(
        sorted_blocks,
        new_scratch_path(archive.spark, "blocks"),
        options=BLOCK_WRITE_OPTIONS,
    )


def _reflectance_lines(archive: Archive) -> DataFrame:
    return filter_by_band_kind(archive.lines, archive.band_specs)
