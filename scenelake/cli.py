"""Command-line interface: ``python -m scenelake COMMAND``. Use ``--help`` for details on each command."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scenelake.functions.spectral import RGB_BANDS
from scenelake.operators.blocks import pack_lines
from scenelake.operators.warp import warp_blocks
from scenelake.plans import image_files, image_lake, stages
from scenelake.plans.lake import (
    BRONZE_LOCATION,
    GOLD_LOCATION,
    SILVER_LOCATION,
    STAGES,
    Lake,
)
from scenelake.plans.stage_reports import summarize
from scenelake.queries import jobs
from scenelake.session import build_session
from scenelake.sinks import tables
from scenelake.sources.archive import Archive
from scenelake.sources.folders import load_folder
from scenelake.sources.reference_image import ReferenceImage
from scenelake.streaming import deliveries, ingest, rasters
from scenelake.streaming.sync import SyncedLake

FILE_JOBS = {
    "cog": image_files.convert_to_cog,
    "reproject": image_files.reproject_files,
    "rgb": image_files.compose_rgb_files,
    "all": image_files.run_file_stages,
}
STREAMS = (
    "folder",
    "landed",
    "raw",
    "bronze",
    "silver",
    "gold",
    "sync",
    "ready",
    "arrivals",
    "latest-clear",
)

_ARCHIVE_HELP = "the folder of the archive's tables"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result to ``--output`` as Parquet, or show the first rows if that is not set."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    result_df = options.action(
        SparkSession.getActiveSession() or build_session(), options
    )
    if result_df is None:
        return
    if options.output:
        tables.write(result_df, options.output)
    else:
        result_df.show(truncate=80)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return jobs()[options.job](spark, options.archive)


def _run_stages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    archive = Archive(spark, options.archive)
    lake = _build_lake(spark, options)
    settings = _build_stage_settings(spark, options)
    stages.run_stages(
        lake,
        archive.files,
        archive.lines,
        archive.profiles,
        options.run_id,
        options.until,
        settings,
    )
    if options.export:
        stages.export_pictures(lake, settings.edge)
    return summarize(lake, STAGES[: STAGES.index(options.until) + 1])


def _show_table(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = _build_lake(spark, options)
    lake.preview(options.table, options.rows).show(options.rows, truncate=80)
    print(f"{lake.table(options.table).count()} rows in all")


def _drop_stages(spark: SparkSession, options: argparse.Namespace) -> None:
    _build_lake(spark, options).drop_stages()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    archive = Archive(spark, options.source)
    lake = _build_lake(spark, options)
    match options.stream:
        case "folder":
            return ingest.ingest_folder(options.source, lake, options.glob)
        case "landed":
            return ingest.convert_landed_folder(
                options.source, lake, options.glob, options.block_size
            )
        case "raw":
            return ingest.ingest_notifications(archive.stream("file_events"), lake)
        case "bronze":
            return ingest.append_bronze(
                archive.stream("raw_files"), archive.lines, archive.profiles, lake
            )[0]
        case "silver":
            return rasters.reproject_when_complete(
                archive.stream("raster_lines"), archive.profiles, lake
            )
        case "gold":
            return deliveries.upsert_gold(archive.stream("raw_files"), lake)
        case "sync":
            synced_lake = SyncedLake(
                lake,
                archive.lines,
                archive.profiles,
                _build_stage_settings(spark, options),
            )
            synced_lake.follow(archive.stream("file_events"))
            return synced_lake.describe_tiles()
        case "ready":
            return deliveries.track_ready_scenes(archive.stream("file_events"), lake)
        case "arrivals":
            return deliveries.monitor_arrivals(archive.stream("file_events"), lake)
        case "latest-clear":
            return rasters.upsert_latest_clear_composite(
                archive.stream("raster_lines"), lake
            )


def _files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return FILE_JOBS[options.job](
        load_folder(spark, options.source, options.glob), options.target
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lake = _build_lake(spark, options)
    image_lake.publish_image_lake(
        lake,
        load_folder(spark, options.source, options.glob),
        _build_stage_settings(spark, options),
    )
    return image_lake.trace_files(lake)


def _warp(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    archive = Archive(spark, options.archive)
    return warp_blocks(pack_lines(archive.lines, archive.profiles), crs=options.crs)


def _build_stage_settings(
    spark: SparkSession, options: argparse.Namespace
) -> stages.StageSettings:
    image = (
        ReferenceImage.read(spark, options.reference_image)
        if options.reference_image
        else None
    )
    return stages.StageSettings(
        options.block_size, options.threshold, options.reference_band, image
    )


def _build_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(
        spark,
        options.root,
        options.schema,
        options.catalog,
        options.bronze,
        options.silver,
        options.gold,
    )


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )

    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--root", required=True, help="the store that holds the lake"
    )
    lake_parser.add_argument(
        "--schema", required=True, help="the schema of its tables; created if missing"
    )
    lake_parser.add_argument(
        "--catalog", default="spark_catalog", help="the catalog that holds the schema"
    )
    for stage, location in zip(
        STAGES[1:], (BRONZE_LOCATION, SILVER_LOCATION, GOLD_LOCATION)
    ):
        lake_parser.add_argument(
            f"--{stage}",
            default=location,
            help=f"where {stage} rasters go (default: {location})",
        )

    tuning_parser = argparse.ArgumentParser(add_help=False)
    defaults = stages.StageSettings()
    tuning_parser.add_argument(
        "--block-size",
        type=int,
        default=defaults.edge,
        help="the edge of a block, in cells",
    )
    tuning_parser.add_argument(
        "--threshold",
        type=float,
        default=defaults.threshold,
        help="where the stretch saturates",
    )
    tuning_parser.add_argument(
        "--reference-band",
        choices=RGB_BANDS,
        default=defaults.reference_band,
        help="a picture's grid",
    )
    tuning_parser.add_argument(
        "--reference-image",
        help="a GeoTIFF in EPSG:4326 whose grid all pictures take instead",
    )

    parser = argparse.ArgumentParser(
        prog="scenelake", description="Process an archive of satellite scenes on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=help_text)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", None, "show the ready-made jobs")

    run_parser = add_command("run", _run_job, "run a ready-made job", output_parser)
    run_parser.add_argument(
        "job", choices=jobs(), metavar="job", help="a name from 'list'"
    )
    run_parser.add_argument("archive", help=_ARCHIVE_HELP)

    stages_parser = add_command(
        "stages",
        _run_stages,
        "run raw, bronze, silver and gold in order",
        output_parser,
        lake_parser,
        tuning_parser,
    )
    stages_parser.add_argument("archive", help=_ARCHIVE_HELP)
    stages_parser.add_argument(
        "--run-id",
        required=True,
        help="repeat an id to resume that run; a new one redoes all stages",
    )
    scope_group = stages_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    scope_group.add_argument(
        "--export",
        action="store_true",
        help="also write each gold picture as a GeoTIFF",
    )

    show_parser = add_command(
        "show",
        _show_table,
        "show the first rows and the size of a published table",
        lake_parser,
    )
    show_parser.add_argument("table")
    show_parser.add_argument("--rows", type=int, default=20)

    add_command(
        "drop", _drop_stages, "take the stage tables out of the catalog", lake_parser
    )

    stream_parser = add_command(
        "stream",
        _run_stream,
        "process what is new since the last call",
        output_parser,
        lake_parser,
        tuning_parser,
    )
    stream_parser.add_argument(
        "stream",
        choices=STREAMS,
        help="only 'landed' and 'sync' take the block and picture options",
    )
    stream_parser.add_argument(
        "source", help=f"{_ARCHIVE_HELP}; for 'folder' and 'landed', the landing folder"
    )
    stream_parser.add_argument(
        "--glob",
        default="*",
        help="the names to catalogue in a landing folder (default: all)",
    )

    files_parser = add_command(
        "files",
        _files,
        "convert, reproject or compose a folder of GeoTIFFs, or do all three",
        output_parser,
    )
    files_parser.add_argument("job", choices=FILE_JOBS)
    files_parser.add_argument("source", help="the folder to read, with its sub-folders")
    files_parser.add_argument("target", help="the folder to write to")
    files_parser.add_argument(
        "--glob", default="*.tif", help="the names to read (default: *.tif)"
    )

    publish_parser = add_command(
        "publish",
        _publish,
        "run the four stages on a folder of GeoTIFFs",
        output_parser,
        lake_parser,
        tuning_parser,
    )
    publish_parser.add_argument(
        "source", help="the folder to read, with its sub-folders"
    )
    publish_parser.add_argument(
        "--glob", default="*.tif", help="the names to read (default: *.tif)"
    )

    warp_parser = add_command(
        "warp", _warp, "reproject all placed rasters, giving blocks", output_parser
    )
    warp_parser.add_argument("archive", help=_ARCHIVE_HELP)
    warp_parser.add_argument(
        "crs", help="EPSG:4326, EPSG:3857 or a UTM zone such as EPSG:32633"
    )
    return parser
