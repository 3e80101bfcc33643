"""Streaming job queries. Each processes all available input in a scratch lake and returns its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.plans.lake import Lake
from scenelake.plans.stage_reports import describe_bronze
from scenelake.sources.archive import Archive
from scenelake.streaming import deliveries, ingest, rasters


def raw_ingest_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Append each newly delivered file to a raw table exactly once, based on storage notifications."""
    return ingest.ingest_notifications(
        Archive(spark, archive_dir).stream("file_events"), Lake.scratch(spark)
    )


def bronze_append_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build bronze incrementally from the file list, storing each raster once."""
    archive = Archive(spark, archive_dir)
    lake = Lake.scratch(spark)
    bronze, blocks = ingest.append_bronze(
        archive.stream("raw_files"), archive.lines, archive.profiles, lake
    )
    return describe_bronze(bronze, blocks)


def stream_rgb_ready(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Mark each scene as ready as soon as its red, green and blue files have arrived."""
    return deliveries.track_ready_scenes(
        Archive(spark, archive_dir).stream("file_events"), Lake.scratch(spark)
    )


def stream_arrival_windows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate delivery metrics over hourly windows."""
    return deliveries.monitor_arrivals(
        Archive(spark, archive_dir).stream("file_events"), Lake.scratch(spark)
    )


def stream_gold_upsert(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Upsert newly listed files into the gold table and return it with silver paths counted and joined by '|'."""
    gold = deliveries.upsert_gold(
        Archive(spark, archive_dir).stream("raw_files"), Lake.scratch(spark)
    )
    return gold.select(
        "tile",
        "gold_storage_path",
        F.size("silver_storage_paths").cast("bigint").alias("file_count"),
        F.array_join("silver_storage_paths", "|").alias("silver_storage_paths"),
    )


def stream_raster_reproject(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Assemble rasters from streamed scan lines and reproject each one once it is complete."""
    archive = Archive(spark, archive_dir)
    return rasters.reproject_when_complete(
        archive.stream("raster_lines"), archive.profiles, Lake.scratch(spark)
    )


def stream_latest_clear(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Maintain the latest cloud-free composite of each tile as scan lines arrive."""
    return rasters.upsert_latest_clear_composite(
        Archive(spark, archive_dir).stream("raster_lines"), Lake.scratch(spark)
    )
