"""Incremental raw and bronze ingestion. Uses separate tables from the batch stages, which overwrite theirs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import glob_paths, materialize
from scenelake.functions.paths import join_path
from scenelake.keys import RASTER
from scenelake.operators.blocks import BLOCK_EDGE, pack_lines
from scenelake.operators.catalog import build_bronze_catalog, filter_cataloged_profiles
from scenelake.operators.joins import broadcast_if_small
from scenelake.operators.lines import filter_by_scenes
from scenelake.plans.image_lake import convert_raw
from scenelake.plans.lake import Lake
from scenelake.sinks.batches import BatchTable
from scenelake.sinks.tables import BLOCK_WRITE_OPTIONS, publish_folders
from scenelake.sources.archive import Archive
from scenelake.sources.folders import (
    load_paths,
    split_paths,
    watch_folder,
    watch_by_file_source,
    with_split_path,
)
from scenelake.streaming.runner import (
    append_to_table,
    deduplicate_stream,
    for_each_batch,
)

_CONVERTED_SCHEMA = """path string, raw_storage_prefix string, raw_storage_filename string, bronze_storage_prefix string,
    bronze_storage_filename string, tile string, timestamp timestamp, band string, resolution string, crs string,
    status string, bronze_path string, tile_count int, cell_sum bigint"""


def ingest_notifications(
    events: DataFrame, lake: Lake, table: str = "raw_notified"
) -> DataFrame:
    """Append one raw row per path on its first put event, tolerating late and duplicate notifications."""
    paths = deduplicate_stream(
        events.filter("event_type = 'put'").select("path"), "path"
    )
    return append_to_table(split_paths(paths), lake, table)


def ingest_folder(
    folder: str, lake: Lake, glob: str = "*", table: str = "raw_landed"
) -> DataFrame:
    """Recursively scan a landing folder and append a raw row for each file not seen in earlier runs."""
    # A checkpoint created by Spark's file source holds a log of seen files that only that source can resume from.
    has_file_source_log = glob_paths(
        lake.spark, lake.folder("checkpoints", table, "sources")
    )
    watch_files = watch_by_file_source if has_file_source_log else watch_folder
    return append_to_table(watch_files(lake.spark, folder, glob), lake, table)


def append_bronze(
    raw: DataFrame, lines: DataFrame, profiles: DataFrame, lake: Lake
) -> tuple[DataFrame, DataFrame]:
    """Append a bronze row per streamed raw row, store any new rasters, and return the bronze and block tables."""
    bronze = build_bronze_catalog(raw, lake.bronze_location)
    bronze_table = BatchTable(
        lake.spark, lake.folder("streams", "bronze"), bronze.schema
    )
    block_schema = pack_lines(lines, profiles).schema
    block_table = BatchTable(
        lake.spark,
        lake.folder(lake.bronze_location, "stream"),
        block_schema,
        BLOCK_WRITE_OPTIONS,
    )
    # Track stored rasters in a narrow index table to avoid scanning the blocks of earlier batches.
    index_table = BatchTable(
        lake.spark,
        lake.folder("streams", "stored"),
        profiles.select(*RASTER).schema,
        bucket_by="tile",
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_keys = index_table.read(batch_id, near=batch_df)
        new_profiles = materialize(
            filter_cataloged_profiles(batch_df, profiles).join(
                existing_keys, list(RASTER), "left_anti"
            )
        )
        # Write rasters first, so readers never see a bronze row before its raster is stored.
        block_table.write(
            pack_lines(filter_by_scenes(lines, new_profiles, RASTER), new_profiles),
            batch_id,
        )
        index_table.write(new_profiles, batch_id)
        bronze_table.write(batch_df, batch_id)
        for table in (block_table, index_table, bronze_table):
            table.compact(batch_id)

    for_each_batch(bronze, lake, "bronze", append_batch)
    return bronze_table.read(), block_table.read()


def convert_landed_folder(
    folder: str, lake: Lake, glob: str = "*.tif", block_size: int = BLOCK_EDGE
) -> DataFrame:
    """Ingest a landing folder's new files into raw_landed, stream them into bronze_landed, and return that table."""
    ingest_folder(folder, lake, glob)
    raw = lake.spark.readStream.table(lake.table_name("raw_landed"))
    return _convert_new_files(
        raw.withColumn("path", join_path(F.col("prefix"), F.col("file_name"))),
        load_paths,
        lake,
        block_size,
    )


def convert_landed_table(
    archive: Archive, lake: Lake, block_size: int = BLOCK_EDGE
) -> DataFrame:
    """Like `convert_landed_folder`, but for files delivered as rows of an archive's GeoTIFF table."""

    def load_content(paths: DataFrame) -> DataFrame:
        return archive.tiffs.join(broadcast_if_small(paths), "path", "left_semi")

    append_to_table(
        with_split_path(archive.stream("tiff_files").select("path")), lake, "raw_landed"
    )
    return _convert_new_files(
        lake.spark.readStream.table(lake.table_name("raw_landed")),
        load_content,
        lake,
        block_size,
    )


def _convert_new_files(
    raw: DataFrame,
    load_content: Callable[[DataFrame], DataFrame],
    lake: Lake,
    block_size: int,
) -> DataFrame:
    """Load each streamed raw row's file with `load_content(paths)`, convert it, then append its bronze row."""
    bronze_table = BatchTable(
        lake.spark, lake.folder("streams", "bronze_landed"), _CONVERTED_SCHEMA
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not bronze_table.has_batch(batch_id):
            bronze_table.write(
                convert_raw(
                    batch_df, load_content(batch_df.select("path")), lake, block_size
                ),
                batch_id,
            )
        bronze_table.compact(batch_id)

    for_each_batch(raw, lake, "bronze_landed", append_batch)
    if not (folders := bronze_table.folders()):
        return bronze_table.read()
    publish_folders(lake.spark, lake.table_name("bronze_landed"), folders)
    return lake.table("bronze_landed")
