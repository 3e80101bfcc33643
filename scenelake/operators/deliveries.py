"""Data quality checks for deliveries, based only on file names and event notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.paths import base_name, join_path, output_name
from scenelake.functions.spectral import COLOURS, RGB_BANDS
from scenelake.functions.times import format_month
from scenelake.keys import SCENE
from scenelake.operators.catalog import IMAGE, well_formed, with_name_fields
from scenelake.operators.lines import filter_by_bands

# Key columns of a delivery: a scene at one resolution. '60m' and '60M' are the same delivery.
DELIVERY = (*SCENE, "resolution")

# 2**14 buckets per sketch give a standard error of 0.8 percent.
_HLL_PRECISION = 14


def get_delivered_bands(files: DataFrame) -> DataFrame:
    """Return the well-formed files with their `DELIVERY` key and band."""
    return well_formed(files).withColumn("resolution", F.lower("resolution"))


def with_rejection_reason(files: DataFrame, band_specs: DataFrame) -> DataFrame:
    """Add `reason`: the first validation check that each file fails, or null if it is valid."""
    parsed = with_name_fields(files).withColumn("resolution", F.lower("resolution"))
    reason = F.expr("""CASE WHEN coalesce(file_name, '') = '' THEN 'no_name'
                WHEN coalesce(prefix, '') = '' THEN 'no_prefix'
                WHEN tile IS NULL THEN 'pattern'
                WHEN acquired_at IS NULL THEN 'time'
                WHEN expected IS NULL THEN 'band' END""")
    return _with_expected_flag(parsed, band_specs).select(
        *files.columns, reason.alias("reason")
    )


def find_name_collisions(files: DataFrame) -> DataFrame:
    """Find output names that multiple distinct source files would be written to."""
    sources = files.filter(
        "prefix IS NOT NULL AND file_name != '' AND NOT endswith(file_name, '/')"
    )
    path = join_path(F.col("prefix"), F.col("file_name"))
    return (
        sources.select("prefix", "file_name")
        .distinct()
        .groupBy(output_name(F.col("file_name")).alias("bronze_storage_filename"))
        .agg(
            F.count("*").alias("source_count"),
            F.min(path).alias("first_source"),
            F.max(path).alias("last_source"),
        )
        .filter("source_count > 1")
    )


def get_rgb_files(files: DataFrame, location: str) -> DataFrame:
    """Return each delivery's RGB paths under `location`, with a `status` flagging missing or duplicate bands."""
    rgb_files = filter_by_bands(get_delivered_bands(files), *RGB_BANDS)
    rgb_files = rgb_files.withColumn(
        "path", join_path(location, output_name(F.col("file_name")))
    )
    paths = (
        F.min(F.when(F.col("band") == band, F.col("path"))).alias(f"{colour}_path")
        for band, colour in zip(RGB_BANDS, COLOURS)
    )
    status = F.expr(
        """CASE WHEN red_path IS NULL OR green_path IS NULL OR blue_path IS NULL THEN 'incomplete'
                WHEN file_count > 3 THEN 'duplicate' ELSE 'complete' END"""
    )
    return (
        rgb_files.groupBy(*DELIVERY)
        .agg(F.count("*").alias("file_count"), *paths)
        .withColumn("status", status)
    )


def check_completeness(files: DataFrame, band_specs: DataFrame) -> DataFrame:
    """Count the expected, present and unexpected bands per delivery, and list the missing ones."""
    actual = (
        _with_expected_flag(get_delivered_bands(files), band_specs)
        .groupBy(*DELIVERY)
        .agg(
            F.expr("collect_set(IF(expected, band, NULL)) AS present"),
            F.expr("int(count(DISTINCT IF(expected, NULL, band))) AS unexpected_count"),
        )
    )
    expected = (
        _expected_bands(band_specs)
        .groupBy("resolution")
        .agg(F.sort_array(F.collect_list("band")).alias("wanted"))
    )
    return actual.join(F.broadcast(expected), "resolution", "left").selectExpr(
        *DELIVERY,
        "coalesce(array_size(wanted), 0) AS expected_count",
        "size(present) AS present_count",
        "unexpected_count",
        "concat_ws(',', array_except(wanted, present)) AS missing_bands",
    )


def find_decode_backlog(files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find images that are listed but not decoded, or decoded but not listed."""
    combined = (
        well_formed(files)
        .selectExpr(*IMAGE, "true AS listed")
        .union(profiles.selectExpr(*IMAGE, "false"))
    )
    is_decoded = F.bool_or(~F.col("listed"))
    images = combined.groupBy(*IMAGE).agg(
        F.count_if("listed").alias("file_count"), is_decoded.alias("decoded")
    )
    return images.filter("file_count = 0 OR NOT decoded").selectExpr(
        *IMAGE, "IF(decoded, 'not_listed', 'not_decoded') AS status", "file_count"
    )


def approximate_counts(events: DataFrame) -> DataFrame:
    """Estimate distinct file, scene and tile counts in put events, per month and overall (period 'all').

    Events are scanned once to build monthly HyperLogLog sketches, which are merged for the overall counts.
    """
    put_events = with_name_fields(
        events.filter("event_type = 'put'"), base_name(F.col("path"))
    )
    has_valid_time = F.col("acquired_at").isNotNull()
    hashed_keys = {
        "file_count": F.xxhash64("path"),
        "scene_count": F.when(has_valid_time, F.xxhash64(*SCENE)),
        "tile_count": F.when(has_valid_time, F.xxhash64("tile")),
    }
    monthly_sketches = put_events.groupBy(
        format_month(F.col("modified_at")).alias("month")
    ).agg(
        *(
            F.hll_sketch_agg(key, _HLL_PRECISION).alias(name)
            for name, key in hashed_keys.items()
        )
    )
    by_period = monthly_sketches.withColumn(
        "period", F.expr("explode(array(month, 'all'))")
    ).groupBy("period")
    return by_period.agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in hashed_keys
        )
    )


def _expected_bands(band_specs: DataFrame) -> DataFrame:
    return band_specs.select(
        "band", F.explode(F.array_distinct("resolutions")).alias("resolution")
    )


def _with_expected_flag(images: DataFrame, band_specs: DataFrame) -> DataFrame:
    """Add `expected`: true if the sensor delivers this band at this resolution, null otherwise."""
    expected = _expected_bands(band_specs).withColumn("expected", F.lit(True))
    return images.join(F.broadcast(expected), ["band", "resolution"], "left")
