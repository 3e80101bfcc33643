"""Jobs that run the raw, bronze, silver and gold stages in a scratch lake and read back the published output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.plans import stage_reports, stages
from scenelake.plans.lake import Lake
from scenelake.sources.archive import Archive


def raw_stage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Publish the source file listing unchanged."""
    return _run_stages(Lake.scratch(spark), archive_dir, until="raw").table("raw")


def bronze_stage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Parse each file name and write its raster as compressed blocks; return one row per raw row."""
    lake = _run_stages(Lake.scratch(spark), archive_dir, until="bronze")
    return stage_reports.describe_bronze(lake.table("bronze"), lake.rasters("bronze"))


def silver_stage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reproject each georeferenced bronze raster to EPSG:4326; return one row per bronze row."""
    return stage_reports.describe_silver(
        _run_stages(Lake.scratch(spark), archive_dir, until="silver")
    )


def gold_stage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build each tile's true-colour composite; return one row per tile with its silver paths joined by '|'."""
    gold_report = stage_reports.describe_gold(
        _run_stages(Lake.scratch(spark), archive_dir, until="gold")
    )
    return gold_report.withColumn(
        "silver_storage_paths", F.array_join("silver_storage_paths", "|")
    )


def all_stages_run(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run all four stages, stopping after bronze and resuming; return one summary row per stage."""
    lake = _run_stages(Lake.scratch(spark), archive_dir, until="bronze")
    return stage_reports.summarize(_run_stages(lake, archive_dir, until="gold"))


def gold_picture_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run all four stages, export each tile's composite as a GeoTIFF and read back one row per file."""
    return stages.export_pictures(
        _run_stages(Lake.scratch(spark), archive_dir, until="gold")
    )


def _run_stages(lake: Lake, archive_dir: str, until: str) -> Lake:
    archive = Archive(lake.spark, archive_dir)
    stages.run_stages(
        lake,
        archive.files,
        archive.lines,
        archive.profiles,
        run_id="first",
        until=until,
    )
    return lake
