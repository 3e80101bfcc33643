"""Streaming raster processing for out-of-order, duplicate and late scan lines.

Pending lines are buffered in tables rather than in the state store: a raster can be too large for a
single task, and tables allow a completed raster to be processed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import run_concurrently, materialize
from scenelake.functions.georeference import is_georeferenced
from scenelake.functions.spectral import CLASS_BAND, RGB_BANDS, layer
from scenelake.keys import LINE, POSITION, RASTER, SCENE_LINE
from scenelake.operators.blocks import block_totals, pack_lines
from scenelake.operators.lines import filter_by_scenes, stack_scene_lines
from scenelake.operators.time_series import latest_clear
from scenelake.operators.warp import warp_blocks
from scenelake.plans.lake import Lake
from scenelake.sinks.batches import BatchTable, KeyedTable
from scenelake.sinks.tables import BLOCK_WRITE_OPTIONS
from scenelake.streaming.runner import for_each_batch, with_batch_id

_PROGRESS_SCHEMA = "tile string, acquired_at timestamp_ntz, band string, lines_received int, published boolean"
_COMPOSITE_SCHEMA = "tile string, row_no int, col_no int, acquired_at timestamp_ntz, b04 int, b03 int, b02 int"
_PENDING_BANDS_SCHEMA = """tile string, acquired_at timestamp_ntz, row_no int,
    scl array<int>, b04 array<int>, b03 array<int>, b02 array<int>, done boolean, batch bigint"""


def reproject_when_complete(
    lines: DataFrame, profiles: DataFrame, lake: Lake
) -> DataFrame:
    """Reproject and write each georeferenced raster in the micro-batch that delivers its last missing line.

    Returns `lines_received` and `status` for each georeferenced raster, with cell totals for published rasters.
    """
    spark = lake.spark
    rasters = profiles.filter(is_georeferenced())
    folder = lake.folder("streams")
    pending_lines = BatchTable(
        spark, f"{folder}/waiting_lines", lines.schema, bucket_by="tile"
    )
    progress = KeyedTable(
        spark,
        f"{folder}/raster_progress",
        _PROGRESS_SCHEMA,
        RASTER,
        ["lines_received"],
        bucket_by="tile",
    )
    block_schema = warp_blocks(pack_lines(pending_lines.read(), rasters)).schema
    blocks = BatchTable(
        spark,
        lake.folder(lake.silver_location, "stream"),
        block_schema,
        BLOCK_WRITE_OPTIONS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        raster_keys = materialize(batch_df.select(*RASTER).distinct())
        buffered_lines = filter_by_scenes(
            pending_lines.read(batch_id, near=raster_keys), raster_keys, RASTER
        )
        received_lines = buffered_lines.unionByName(
            batch_df.withColumn("is_new", F.lit(True)), True
        )
        line_counts = materialize(_count_received_lines(received_lines, rasters))
        already_published = progress.read(batch_id, near=line_counts).filter(
            "published"
        )
        updates = line_counts.join(already_published, list(RASTER), "left_anti")
        complete = updates.filter("published").select(rasters.columns)
        run_concurrently(
            spark,
            lambda: blocks.write(
                warp_blocks(
                    pack_lines(
                        filter_by_scenes(received_lines, complete, RASTER), complete
                    )
                ),
                batch_id,
            ),
            lambda: pending_lines.write(
                filter_by_scenes(batch_df, updates.filter("NOT published"), RASTER),
                batch_id,
            ),
        )
        progress.write(updates, batch_id)
        progress.compact(batch_id)
        pending_lines.compact(
            batch_id,
            lambda df: filter_by_scenes(
                df, progress.read(near=df).filter("NOT published"), RASTER
            ),
        )

    for_each_batch(lines, lake, "silver", process_batch)
    raster_progress = rasters.join(progress.read(), list(RASTER), "left")
    return raster_progress.join(
        block_totals(blocks.read(), RASTER), list(RASTER), "left"
    ).selectExpr(
        *RASTER,
        "coalesce(lines_received, 0) AS lines_received",
        "IF(published, 'published', 'waiting') AS status",
        "cell_count",
        "cell_sum",
    )


def upsert_latest_clear_composite(lines: DataFrame, lake: Lake) -> DataFrame:
    """Maintain a per-tile composite of the latest clear true-colour observation at each pixel.

    A scene's line is buffered until all four bands have arrived, after which only a `done` marker is kept to
    ignore duplicates. The latest acquisition time takes precedence, so a late-arriving older scene only fills
    pixels that have no newer observation.
    """
    spark = lake.spark
    bands = (CLASS_BAND, *RGB_BANDS)
    folder = lake.folder("streams")
    pending_bands = KeyedTable(
        spark,
        f"{folder}/waiting_bands",
        _PENDING_BANDS_SCHEMA,
        SCENE_LINE,
        ["batch"],
        bucket_by="tile",
    )
    composite = KeyedTable(
        spark,
        f"{folder}/latest_clear",
        _COMPOSITE_SCHEMA,
        ("tile", *POSITION),
        ["acquired_at"],
    )
    layers = [layer(band) for band in bands]
    has_all_bands = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in layers))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        buffered = pending_bands.read(batch_id, near=batch_df).select(
            *SCENE_LINE, "done", F.struct(*layers).alias("earlier")
        )
        joined = (
            stack_scene_lines(batch_df, bands)
            .join(buffered, list(SCENE_LINE), "left")
            .filter("done IS NOT TRUE")
        )
        band_exprs = (f"coalesce({name}, earlier.{name}) AS {name}" for name in layers)
        merged = materialize(joined.selectExpr(*SCENE_LINE, *band_exprs))
        composite.write(latest_clear(merged.filter(has_all_bands)), batch_id)
        pending_columns = {name: F.when(~has_all_bands, F.col(name)) for name in layers}
        pending_bands.write(
            with_batch_id(
                merged.withColumns(pending_columns | {"done": has_all_bands}), batch_id
            ),
            batch_id,
        )
        composite.compact(batch_id)
        pending_bands.compact(batch_id)

    for_each_batch(lines, lake, "latest_clear", upsert_batch)
    return composite.read()


def _count_received_lines(received_lines: DataFrame, rasters: DataFrame) -> DataFrame:
    """Return rasters with lines in this batch, adding `lines_received` and a `published` flag set when complete."""
    distinct_lines = received_lines.groupBy(*LINE).agg(
        F.bool_or("is_new").alias("is_new")
    )
    valid_lines = distinct_lines.join(rasters, list(RASTER)).filter(
        "row_no >= 0 AND row_no < height"
    )
    line_counts = valid_lines.groupBy(*rasters.columns).agg(
        F.expr("int(count(*)) AS lines_received"),
        F.expr("count(*) = height AS published"),
        F.bool_or("is_new").alias("is_new"),
    )
    return line_counts.filter("is_new")
