"""Clip each parcel from its clearest scene and export it as a GeoTIFF."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.cluster import materialize, qualify_path
from scenelake.functions.spectral import (
    CLASS_BAND,
    RED,
    RGB_BANDS,
    RGB_LAYERS,
    all_valid,
    is_clear,
)
from scenelake.keys import BLOCK, SCENE
from scenelake.operators.blocks import pack_cells
from scenelake.operators.grids import GRID, distinct_grids, expand_to_rasters, placed
from scenelake.operators.joins import join_lookup
from scenelake.operators.lines import filter_by_scenes
from scenelake.operators.mosaics import latest_first_order
from scenelake.operators.parcels import (
    covered_cells,
    covered_positions,
    build_parcel_masks,
)
from scenelake.sinks.geotiff import write_geotiffs

_PARCEL_GRID_KEYS = ["parcel_id", *GRID]
_CLIP_SUMMARY_COLUMNS = ("parcel_id", *SCENE, "usable_count", "covered_count")


def write_parcel_clips(
    parcels: DataFrame, lines: DataFrame, profiles: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``{parcel_id}.tif`` for each parcel with a clear observation, then read back and summarise the files.

    Uses the scene with the most usable positions (clear, with valid red, green and blue), breaking ties by latest
    acquisition, then lowest tile ID. Each clip covers the parcel's bounding box, with cells outside the parcel set to 0.
    """
    rasters = placed(profiles, RED)
    masks = materialize(build_parcel_masks(parcels, distinct_grids(rasters)))
    clip_bounds = (
        covered_positions(masks)
        .groupBy(*_PARCEL_GRID_KEYS)
        .agg(
            F.expr("count(*) AS covered_count"),
            F.expr("min(row_no) AS first_row"),
            F.expr("min(col_no) AS first_col"),
            F.expr("max(row_no) - min(row_no) + 1 AS height"),
            F.expr("max(col_no) - min(col_no) + 1 AS width"),
        )
    )
    clips = _select_clearest_scenes(masks, rasters, lines).join(
        clip_bounds, _PARCEL_GRID_KEYS
    )
    clips = materialize(
        join_lookup(clips, distinct_grids(rasters), GRID, spread_by=["parcel_id"])
    )

    clip_masks = masks.join(
        clips.select(*_PARCEL_GRID_KEYS, "acquired_at", "first_row", "first_col"),
        _PARCEL_GRID_KEYS,
    )
    cells = covered_cells(
        clip_masks, filter_by_scenes(lines, clips.select(*SCENE).distinct()), RGB_BANDS
    ).selectExpr(
        "parcel_id",
        "row_no - first_row AS row_no",
        "col_no - first_col AS col_no",
        f"posexplode(array({', '.join(RGB_LAYERS)})) AS (layer, value)",
    )
    blocks = pack_cells(
        cells, _layer_profiles(clips, output_dir), ("parcel_id", "layer")
    )
    sum_exprs = (
        f"layer_sums[{index}] AS {name}_sum" for index, name in enumerate(RGB_LAYERS)
    )
    return write_geotiffs(blocks, keep=_CLIP_SUMMARY_COLUMNS).selectExpr(
        *_CLIP_SUMMARY_COLUMNS,
        "crs",
        "geotransform.c AS origin_x",
        "geotransform.f AS origin_y",
        "width",
        "height",
        *sum_exprs,
    )


def _select_clearest_scenes(
    masks: DataFrame, rasters: DataFrame, lines: DataFrame
) -> DataFrame:
    cells = covered_cells(
        expand_to_rasters(masks, rasters, ("parcel_id", *BLOCK)),
        lines,
        (CLASS_BAND, *RGB_BANDS),
    )
    usable_cells = cells.filter(is_clear() & all_valid(*RGB_BANDS))
    usable_counts = usable_cells.groupBy(*_PARCEL_GRID_KEYS, "acquired_at").agg(
        F.count("*").alias("usable_count")
    )
    rank = F.row_number().over(
        Window.partitionBy("parcel_id").orderBy(
            F.desc("usable_count"), *latest_first_order()
        )
    )
    return usable_counts.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _layer_profiles(clips: DataFrame, output_dir: str) -> DataFrame:
    geotransform = """struct(grid.dx AS a, 0D AS b, grid.x0 + grid.dx * first_col AS c,
                             0D AS d, grid.dy AS e, grid.y0 + grid.dy * first_row AS f)"""
    path = F.concat(
        F.lit(f"{qualify_path(clips.sparkSession, output_dir)}/"),
        "parcel_id",
        F.lit(".tif"),
    )
    return clips.withColumn("output_path", path).selectExpr(
        *_CLIP_SUMMARY_COLUMNS,
        *("output_path", "width", "height"),
        "'EPSG:' || grid.epsg AS crs",
        f"{geotransform} AS geotransform",
        "'uint16' AS dtype",
        f"{len(RGB_LAYERS)} AS layer_count",
        f"explode(sequence(0, {len(RGB_LAYERS) - 1})) AS layer",
    )
