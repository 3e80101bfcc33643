"""Tile overlap analysis: mosaic groups and brightness differences at the seams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import materialize
from scenelake.functions.arrays import explode_range
from scenelake.functions.georeference import (
    centre_x,
    centre_y,
    x_to_col,
    is_within_grid,
    y_to_row,
)
from scenelake.functions.spectral import CLASS_BAND, RED, all_valid, is_clear, layer
from scenelake.functions.utm import with_degrees, with_utm
from scenelake.keys import SCENE, SCENE_LINE
from scenelake.operators.blocks import BLOCK_EDGE
from scenelake.operators.boxes import wrap_antimeridian, join_overlapping
from scenelake.operators.components import connected_components
from scenelake.operators.grids import (
    block_boxes,
    get_latest_georeferenced,
    with_footprint,
    with_search_box,
)
from scenelake.operators.joins import join_lookup
from scenelake.operators.lines import (
    filter_by_scenes,
    explode_positions,
    stack_scene_lines,
    join_lines,
)


def find_mosaic_groups(profiles: DataFrame) -> DataFrame:
    """Group tiles whose latest footprints overlap, directly or transitively.

    Tiles with identical footprints are collapsed into one graph node to avoid generating pairs among them.
    """
    footprints = materialize(
        with_footprint(
            get_latest_georeferenced(profiles, RED).select("tile", "grid")
        ).drop("grid")
    )
    nodes = footprints.groupBy("box").agg(
        F.min("tile").alias("node"), F.count("*").alias("tiles")
    )
    overlaps = materialize(
        join_overlapping(
            nodes, "box", nodes.toDF("other_box", "other", "other_tiles"), "other_box"
        )
    )
    # Every footprint overlaps itself, which keeps isolated nodes in the result.
    neighbour_counts = overlaps.groupBy("box", "node", "tiles").agg(
        (F.sum("other_tiles") - 1).alias("neighbour_count")
    )
    node_groups = neighbour_counts.join(
        connected_components(overlaps.filter("node < other")), "node", "left"
    )
    node_groups = materialize(
        node_groups.withColumn("group_tile", F.coalesce("component", "node"))
    )
    group_sizes = node_groups.groupBy("group_tile").agg(
        F.sum("tiles").alias("group_size")
    )
    tile_groups = join_lookup(
        footprints.join(node_groups, "box"),
        group_sizes,
        ["group_tile"],
        spread_by=["tile"],
    )
    return tile_groups.select("tile", "group_tile", "group_size", "neighbour_count")


def compute_seam_differences(
    lines: DataFrame, profiles: DataFrame, band: str = RED, edge: int = BLOCK_EDGE
) -> DataFrame:
    """Compute the mean brightness difference, `tile` minus `other`, over cells that are clear in both latest rasters.

    Before being exploded, lines are sliced to the blocks of size `edge` that overlap the other tile.
    """
    latest_scenes = materialize(
        with_search_box(
            get_latest_georeferenced(profiles, band).select(*SCENE, "grid", "grid_id")
        )
    )
    stacked = stack_scene_lines(
        filter_by_scenes(lines, latest_scenes), (CLASS_BAND, band)
    )
    is_clear_and_valid = is_clear() & all_valid(band)
    value = F.col(layer(band))
    layers = (layer(CLASS_BAND), layer(band))

    source_lines = join_lines(
        _find_overlap_columns(latest_scenes, edge), stacked, SCENE_LINE, "inner"
    )
    strips = source_lines.withColumns(
        {name: F.slice(name, F.col("col_offset") + 1, "strip_width") for name in layers}
    )
    source_cells = _project_to_other_zone(
        explode_positions(strips).filter(is_clear_and_valid)
    ).select(
        F.col("tile").alias("source"),
        value.alias("source_value"),
        F.col("other").alias("tile"),
        F.col("other_at").alias("acquired_at"),
        y_to_row(F.col("other_y"), "other_grid").alias("row_no"),
        x_to_col(F.col("other_x"), "other_grid").alias("col_no"),
    )
    joined = join_lines(
        source_cells.filter(is_within_grid()), stacked, SCENE_LINE, "inner"
    )
    clear_pairs = joined.withColumns(
        {name: F.get(name, "col_no") for name in layers}
    ).filter(is_clear_and_valid)
    return (
        clear_pairs.groupBy("source", "tile")
        .agg(F.avg(F.col("source_value") - value))
        .toDF("tile", "other", "difference")
    )


def _find_overlap_columns(latest_scenes: DataFrame, edge: int) -> DataFrame:
    """For each line and `other` tile, find the column range of the blocks that intersect that tile's bounding box.

    Includes overlaps across the antimeridian.
    """
    other_cols = ("other", "other_at", "other_grid")
    blocks = materialize(
        wrap_antimeridian(block_boxes(latest_scenes.drop("box"), edge), "box")
    )
    other_scenes = wrap_antimeridian(
        latest_scenes.select(*SCENE, "grid", "box"), "box"
    ).toDF(*other_cols, "other_box")
    overlaps = join_overlapping(blocks, "box", other_scenes, "other_box").filter(
        "tile != other"
    )
    strips = overlaps.groupBy(
        *SCENE, "grid", *other_cols, "row_offset", "block_height"
    ).agg(
        F.min("col_offset").alias("col_offset"),
        F.expr("max(col_offset + block_width) - min(col_offset) AS strip_width"),
    )
    rows = strips.select("*", explode_range("block_height").alias("row"))
    return rows.selectExpr(
        *SCENE,
        "row_offset + row AS row_no",
        "grid",
        *other_cols,
        "col_offset",
        "strip_width"
    )


def _project_to_other_zone(cells: DataFrame) -> DataFrame:
    """Add each cell's centre in the UTM zone of `other_grid` as `other_x` and `other_y`, reprojecting only if needed."""
    zones_differ = F.col("grid.epsg") != F.col("other_grid.epsg")
    in_degrees = with_degrees(
        cells,
        F.when(zones_differ, centre_x()),
        F.when(zones_differ, centre_y()),
        F.col("grid.epsg"),
    )
    projected = with_utm(
        in_degrees, F.col("lon"), F.col("lat"), F.col("other_grid.epsg")
    )
    return projected.withColumns(
        {"other_x": F.coalesce("x", centre_x()), "other_y": F.coalesce("y", centre_y())}
    )
