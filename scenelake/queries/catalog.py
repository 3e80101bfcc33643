"""Jobs over the file listing and storage event notifications."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.cluster import new_scratch_path
from scenelake.operators import calendar, catalog, deliveries
from scenelake.plans.inventory import Inventory
from scenelake.plans.lake import BRONZE_LOCATION, GOLD_LOCATION, SILVER_LOCATION, Lake
from scenelake.sources.archive import Archive
from scenelake.sources.folders import split_paths


def parse_scene_name(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Parse each listed file name into fields and derive the UTM CRS from its tile."""
    return catalog.parse_names(Archive(spark, archive_dir).files, crs_from_tile=True)


def catalog_from_paths(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Split each event's path into a mounted directory and file name, as in the raw table."""
    return split_paths(Archive(spark, archive_dir).events.select("event_id", "path"))


def gold_catalog(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the gold catalog from file names alone, with each tile's image path and pipe-delimited silver paths."""
    bronze = catalog.build_bronze_catalog(
        Archive(spark, archive_dir).files, BRONZE_LOCATION
    )
    gold = catalog.build_gold_catalog(
        catalog.build_silver_catalog(bronze, SILVER_LOCATION), GOLD_LOCATION
    )
    return gold.withColumn(
        "silver_storage_paths", F.array_join("silver_storage_paths", "|")
    )


def name_quarantine(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Split the file listing into accepted and quarantine tables, and count the rejected entries."""
    archive = Archive(spark, archive_dir)
    lake = Lake.scratch(spark)
    checked_files = deliveries.with_rejection_reason(archive.files, archive.band_specs)
    lake.publish("accepted", checked_files.filter("reason IS NULL").drop("reason"))
    lake.publish("quarantine", checked_files.filter("reason IS NOT NULL"))
    return (
        lake.table("quarantine")
        .groupBy("prefix", "file_name", "reason")
        .agg(F.count("*").alias("row_count"))
    )


def output_name_collisions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find distinct source files that would overwrite each other in the flat bronze directory."""
    return deliveries.find_name_collisions(Archive(spark, archive_dir).files)


def gold_scene_catalog(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the three silver files for each scene's RGB image, flagging missing and duplicate bands."""
    return deliveries.get_rgb_files(Archive(spark, archive_dir).files, SILVER_LOCATION)


def scene_completeness(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Check that each delivered scene has the bands expected for its resolution."""
    archive = Archive(spark, archive_dir)
    return deliveries.check_completeness(archive.files, archive.band_specs)


def decode_backlog(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile the file listing with the decoded rasters."""
    archive = Archive(spark, archive_dir)
    return deliveries.find_decode_backlog(archive.files, archive.profiles)


def revisit_gaps(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report how often each tile was imaged and its longest gap between acquisitions."""
    return calendar.revisit_gaps(catalog.well_formed(Archive(spark, archive_dir).files))


def file_inventory_merge(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Merge events into a persistent file inventory in two batches, split at the midpoint of `received_at`."""
    events = Archive(spark, archive_dir).events
    inventory = Inventory(spark, new_scratch_path(spark, "inventory"))
    time_range = events.agg(F.min("received_at"), F.max("received_at")).first()
    start, end = (timestamp or datetime.min for timestamp in time_range)
    in_first_batch = F.expr(
        f"received_at <= TIMESTAMP_NTZ '{start + (end - start) / 2}'"
    )
    inventory.merge(events.filter(in_first_batch), batch=0)
    inventory.merge(events.filter(~in_first_batch), batch=1)
    return inventory.files()


def archive_counts_approx(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate distinct counts of delivered files, scenes and tiles, per month and overall."""
    return deliveries.approximate_counts(Archive(spark, archive_dir).events)
