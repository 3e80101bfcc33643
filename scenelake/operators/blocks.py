"""Square raster blocks, the format used for storage and warping.

A block row has its raster's columns, its `BLOCK_EXTENT`, and a row-major `cells` array with null for missing
cells. Blocks at the right and bottom edges are smaller. Block size is independent of raster size, so
the workload stays balanced however large a raster is.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import spread
from scenelake.functions.arrays import (
    cell_count,
    cell_sum,
    explode_range,
    array_from_runs,
)
from scenelake.functions.spectral import layer
from scenelake.keys import BLOCK, RASTER, SCENE
from scenelake.operators.lines import filter_by_bands

BLOCK_EDGE = 128
BLOCK_EXTENT = (*BLOCK, "row_offset", "col_offset", "block_height", "block_width")

_SINGLE_LAYER = {"cells": "true"}
_RUN_LENGTH = 16


def generate_block_extents(profiles: DataFrame, edge: int = BLOCK_EDGE) -> DataFrame:
    """Generate one row per block covering each profile's `width` and `height`, with its `BLOCK_EXTENT`."""
    rows = profiles.select(
        "*", explode_range(f"ceil(height / {edge})").alias("block_row")
    )
    return with_block_extent(
        rows.select("*", explode_range(f"ceil(width / {edge})").alias("block_col")),
        edge,
    )


def with_block_extent(blocks: DataFrame, edge: int = BLOCK_EDGE) -> DataFrame:
    """Derive the remaining `BLOCK_EXTENT` columns from the block index and raster size."""
    return blocks.selectExpr(
        "*",
        f"block_row * {edge} AS row_offset",
        f"block_col * {edge} AS col_offset",
        f"int(least({edge}, height - block_row * {edge})) AS block_height",
        f"int(least({edge}, width - block_col * {edge})) AS block_width",
    )


def pack_lines(
    lines: DataFrame,
    profiles: DataFrame | None,
    keys: Sequence[str] = RASTER,
    edge: int = BLOCK_EDGE,
    halo: int = 0,
) -> DataFrame:
    """Deduplicate scan lines and pack them into blocks with a single shuffle.

    With `profiles`, return every block of every profile, including empty ones, and drop out-of-bounds
    cells. Otherwise, return only the blocks that the lines intersect, sized to fit the data.
    `halo` pads each side of `cells` with that many cells from the neighbouring blocks.
    """
    return _pack_runs(_as_runs(lines), profiles, keys, edge, halo, _SINGLE_LAYER)


def pack_cells(
    cells: DataFrame,
    profiles: DataFrame | None,
    keys: Sequence[str] = RASTER,
    edge: int = BLOCK_EDGE,
    halo: int = 0,
) -> DataFrame:
    """Pack a table with one `value` per `row_no` and `col_no` into blocks; see `pack_lines`.

    Adjacent cells are first pivoted into short runs, because a codegen aggregate is much faster
    than collecting blocks cell by cell.
    """
    run = F.array(
        *(
            F.expr(f"max(value) FILTER (WHERE place = {offset})")
            for offset in range(_RUN_LENGTH)
        )
    )
    indexed = cells.withColumn("place", F.pmod("col_no", F.lit(_RUN_LENGTH)))
    runs = indexed.groupBy(*keys, "row_no", F.expr("col_no - place AS col_no")).agg(
        run.alias("cells")
    )
    return _pack_runs(runs, profiles, keys, edge, halo, _SINGLE_LAYER)


def pack_bands(
    lines: DataFrame, bands: Sequence[str], edge: int = BLOCK_EDGE, halo: int = 0
) -> DataFrame:
    """Pack whole scenes like `pack_lines` without profiles, but with one array per band instead of `cells`."""
    layers = {layer(band): f"band = '{band}'" for band in bands}
    return _pack_runs(
        _as_runs(filter_by_bands(lines, *bands)), None, SCENE, edge, halo, layers
    )


def distinct_cells(lines: DataFrame, keys: Sequence[str] = RASTER) -> DataFrame:
    """Deduplicate lines and explode them into `row_no`, `col_no` and `value`, dropping null cells.

    A block's cells stay in one partition, so partial aggregation reduces the data before a downstream shuffle.
    """
    blocks = (
        _split_runs_by_block(_as_runs(lines), BLOCK_EDGE, 0)
        .groupBy(*keys, *BLOCK)
        .agg(F.collect_set("piece").alias("pieces"))
    )
    cells = blocks.select(*keys, *BLOCK, F.inline("pieces")).selectExpr(
        "*", "posexplode(cells) AS (place, value)"
    )
    return cells.filter("value IS NOT NULL").selectExpr(
        *keys,
        f"block_row * {BLOCK_EDGE} + row AS row_no",
        f"block_col * {BLOCK_EDGE} + place AS col_no",
        "value",
    )


def unpack(blocks: DataFrame, keys: Sequence[str] = RASTER) -> DataFrame:
    """Explode blocks into `row_no`, `col_no` and `value`, dropping null cells."""
    cells = blocks.select("*", _places()).filter("value IS NOT NULL")
    return cells.select(*keys, *position_at("place"), "value")


def position_at(cell_index: str) -> tuple[Column, Column]:
    """Convert an index into a block's cells to the raster's `row_no` and `col_no`."""
    return (
        F.expr(f"row_offset + int(({cell_index}) div block_width)").alias("row_no"),
        F.expr(f"col_offset + ({cell_index}) % block_width").alias("col_no"),
    )


def fill_missing(blocks: DataFrame, value: int = 0) -> DataFrame:
    """Replace null cells with `value`, for readers that do not support nulls."""
    return blocks.withColumn(
        "cells", F.transform("cells", lambda cell: F.coalesce(cell, F.lit(value)))
    )


def read_window(
    blocks: DataFrame, rows: range, cols: range, keys: Sequence[str] = RASTER
) -> DataFrame:
    """Return the cells in a window of each raster, unpacking only the blocks that intersect it."""
    intersecting_blocks = blocks.filter(
        f"""row_offset < {rows.stop} AND row_offset + block_height > {rows.start}
        AND col_offset < {cols.stop} AND col_offset + block_width > {cols.start}"""
    )
    in_window = F.col("row_no").between(rows.start, rows.stop - 1) & F.col(
        "col_no"
    ).between(cols.start, cols.stop - 1)
    return unpack(intersecting_blocks, keys).filter(in_window)


def sort_by_band(blocks: DataFrame, *partition_cols: str) -> DataFrame:
    """Sort blocks within partitions so that readers filtering by band can skip row groups."""
    return blocks.sortWithinPartitions(*partition_cols, "band", *SCENE, *BLOCK)


def is_first_block() -> Column:
    """Return a predicate that matches exactly one block of each stored raster."""
    return F.expr("block_row = 0 AND block_col = 0")


def get_stored_profiles(blocks: DataFrame) -> DataFrame:
    """Return the profile of each stored raster without reading its cells."""
    return blocks.filter(is_first_block()).drop(*BLOCK_EXTENT, "cells")


def block_totals(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `block_count`, `cell_count` and `cell_sum` per key."""
    return blocks.groupBy(*keys).agg(
        F.count("*").alias("block_count"),
        F.sum(cell_count("cells")).alias("cell_count"),
        F.sum(cell_sum("cells")).alias("cell_sum"),
    )


def compute_block_checksums(
    blocks: DataFrame, keys: Sequence[str] = RASTER
) -> DataFrame:
    """Return each block's size, `cell_count`, `cell_sum` and a position-sensitive `weighted_sum`."""
    size_cols = F.col("block_width").alias("width"), F.col("block_height").alias(
        "height"
    )
    grouped = blocks.select("*", _places()).groupBy(*keys, *BLOCK, *size_cols)
    return grouped.agg(
        F.expr("count(value) AS cell_count"),
        F.expr("coalesce(sum(value), 0) AS cell_sum"),
        F.expr("coalesce(sum(value * (place + 1L)), 0) AS weighted_sum"),
    )


def _places() -> Column:
    # Blocks are never empty. Without "outer", Spark would infer a non-empty filter and evaluate `cells` again.
    return F.posexplode_outer("cells").alias("place", "value")


def _as_runs(lines: DataFrame) -> DataFrame:
    """Convert lines to runs: consecutive `cells` in one raster row, starting at `col_no`."""
    return lines.withColumn("col_no", F.lit(0))


def _pack_runs(
    runs: DataFrame,
    profiles: DataFrame | None,
    keys: Sequence[str],
    edge: int,
    halo: int,
    layers: Mapping[str, str],
) -> DataFrame:
    """Build blocks with one array per entry in `layers`, from the runs that match that entry's SQL predicate."""
    block_keys = [*keys, *BLOCK]
    grouped = _split_runs_by_block(runs, edge, halo).groupBy(*block_keys)
    layer_aggs = [
        F.expr(f"sort_array(collect_set(IF({predicate}, piece, NULL))) AS {name}")
        for name, predicate in layers.items()
    ]
    if profiles is None:
        in_core_rows = f"piece.row >= {halo} AND piece.row < {edge + halo}"
        in_core_cols = (
            f"piece.col + size(piece.cells) > {halo} AND piece.col < {edge + halo}"
        )
        with_size = grouped.agg(
            *layer_aggs,
            F.expr(f"block_row * {edge}L - {halo} + max(piece.row) + 1 AS height"),
            F.expr(
                f"block_col * {edge}L - {halo} + max(piece.col + size(piece.cells)) AS width"
            ),
            F.expr(f"any({in_core_rows} AND {in_core_cols}) AS more_than_halo"),
        )
        blocks = with_block_extent(
            with_size.filter("more_than_halo").drop("more_than_halo"), edge
        )
    else:
        extents = spread(generate_block_extents(profiles, edge), *block_keys)
        blocks = extents.hint("shuffle_hash").join(
            grouped.agg(*layer_aggs), block_keys, "left"
        )

    size = f"(block_height + {2 * halo}) * (block_width + {2 * halo})"
    clipped = blocks.withColumns({name: _clip_pieces(name, halo) for name in layers})
    drop_cols = (*layers, "width", "height") if profiles is None else layers
    return clipped.select(
        *clipped.drop(*drop_cols).columns,
        *(array_from_runs(name, size).alias(name) for name in layers),
    )


def _split_runs_by_block(runs: DataFrame, edge: int, halo: int) -> DataFrame:
    """Split runs into one `piece` (row, col, cells) per block, with offsets relative to the halo's origin."""
    if not 0 <= halo < edge:
        raise ValueError(f"a block edge of {edge} cannot have a halo of {halo}")

    def explode_block_indices(first: str, last: str) -> Column:
        return F.expr(
            f"explode(sequence(int(floor(({first}) / {edge})), int(floor(({last}) / {edge}))))"
        )

    block_rows = explode_block_indices(f"row_no - {halo}L", f"row_no + {halo}L")
    block_cols = explode_block_indices(
        f"greatest(0, col_no - {halo})", f"col_no + size(cells) - 1 + {halo}"
    )
    block_runs = (
        runs.filter("size(cells) > 0")
        .withColumn("block_row", block_rows)
        .withColumn("block_col", block_cols)
    )
    halo_start = f"(block_col * {edge} - {halo})"
    first_col = f"greatest(col_no, {halo_start})"
    return block_runs.selectExpr(
        "*",
        f"""named_struct(
            'row', int(row_no - block_row * {edge}L + {halo}),
            'col', {first_col} - {halo_start},
            'cells', slice(cells, {first_col} - col_no + 1, {halo_start} + {edge + 2 * halo} - {first_col})) AS piece""",
    )


def _clip_pieces(pieces_col: str, halo: int) -> Column:
    """Clip a block's pieces to the raster bounds and return (start, cells) structs for `array_from_runs`."""
    max_length = f"int(width - col_offset + {halo} - piece.col)"
    in_bounds = f"filter(coalesce({pieces_col}, array()), piece -> piece.row < height - row_offset + {halo} AND {max_length} > 0)"
    start = f"piece.row * (block_width + {2 * halo}) + piece.col"
    cells = f"IF(size(piece.cells) > {max_length}, slice(piece.cells, 1, {max_length}), piece.cells)"
    return F.expr(
        f"transform({in_bounds}, piece -> named_struct('start', {start}, 'cells', {cells}))"
    )
