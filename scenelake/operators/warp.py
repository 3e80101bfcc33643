"""Reprojection from UTM to longitude and latitude, to web Mercator or to another zone.

Each source block is warped independently into runs of output cells, so there is no join and no key
skew from tiles with many scenes or from large rasters. The runs are then either exploded into cells,
which needs no shuffle, or regrouped into output blocks, which needs one.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.arrays import array_from_runs
from scenelake.functions.georeference import GEOGRAPHIC_CRS, is_georeferenced
from scenelake.functions.projections import parse_epsg
from scenelake.keys import BLOCK, RASTER
from scenelake.operators.blocks import (
    BLOCK_EDGE,
    BLOCK_EXTENT,
    pack_lines,
    position_at,
    with_block_extent,
)
from scenelake.operators.grids import placed
from scenelake.operators.kernels import MISSING, map_rows, memoize
from scenelake.operators.warp_geometry import (
    OutputGrid,
    BlockMapping,
    output_grid,
    shares,
)

APPROXIMATE_TOLERANCE = 0.125

_RUNS = """epsg int, west double, north double, cell_size double, width int, height int, block_row int, block_col int,
    starts array<int>, lengths array<int>, ends array<int>"""

# Source blocks that match on these keys have the same geometry, regardless of band and date.
_PLACE = ("grid_id", *BLOCK, "to_crs")


def warp_blocks(
    blocks: DataFrame,
    keys: Sequence[str] = RASTER,
    edge: int = BLOCK_EDGE,
    fill: int | None = None,
    crs: str | Column = GEOGRAPHIC_CRS,
) -> DataFrame:
    """Reproject the georeferenced rasters in `blocks` by nearest neighbour, returning blocks with their new profile.

    `keys` identify a raster and may include extra columns to pass through. Output cells outside the
    source are set to `fill`, or missing by default. `crs` is the target CRS: a string for all rasters
    or a per-raster column. A CRS that `projections` does not support is rejected.
    """
    # Computing geometry costs far more than shuffling a block, so co-locate all bands and dates of a location.
    # Adaptive query execution splits any skewed partitions.
    sources = _prepare_source_blocks(blocks, keys, crs).hint("rebalance", *_PLACE)
    runs = _warp(
        sources,
        keys,
        edge,
        {"cells": "int"},
        lambda block, share: (_sample_nearest(block, share, fill),),
    )
    block_runs = runs.groupBy(*keys, *BLOCK).agg(
        F.sort_array(F.collect_list(F.struct("start", "cells"))).alias("runs"),
        *(F.first(name).alias(name) for name in OutputGrid._fields),
    )
    return with_block_extent(block_runs, edge).select(
        *keys,
        F.expr("'EPSG:' || epsg AS crs"),
        F.expr(
            "struct(cell_size AS a, 0D AS b, west AS c, 0D AS d, -cell_size AS e, north AS f) AS geotransform"
        ),
        "width",
        "height",
        *BLOCK_EXTENT,
        array_from_runs("runs", "block_height * block_width").alias("cells"),
    )


def warp_nearest(
    lines: DataFrame,
    profiles: DataFrame,
    edge: int = BLOCK_EDGE,
    fill: int | None = None,
) -> DataFrame:
    """Return every output position of each georeferenced raster, with the source cell that contains its centre.

    The `value` is null where that cell is missing, and `fill` where the centre lies outside the source.
    """
    blocks = pack_lines(lines, profiles.filter(is_georeferenced()), edge=edge)
    return _warp_to_cells(
        blocks,
        edge,
        {"value": "int"},
        lambda block, share: (_sample_nearest(block, share, fill),),
    )


def warp_approximate(
    lines: DataFrame,
    profiles: DataFrame,
    tolerance: float = APPROXIMATE_TOLERANCE,
    edge: int = BLOCK_EDGE,
) -> DataFrame:
    """Approximate `warp_nearest` to within `tolerance` source cells, also returning the sampled source position.

    Only a few cell centres per output row are projected; the rest are interpolated linearly.
    """

    def sample(block, share: BlockMapping):
        return (
            np.floor(share.down),
            np.floor(share.across),
            _sample_nearest(block, share),
        )

    blocks = pack_lines(lines, profiles.filter(is_georeferenced()), edge=edge)
    return _warp_to_cells(
        blocks,
        edge,
        {"source_row": "int", "source_col": "int", "value": "int"},
        sample,
        tolerance,
    )


def warp_bilinear(
    lines: DataFrame, profiles: DataFrame, edge: int = BLOCK_EDGE
) -> DataFrame:
    """Return output positions centred on a valid source cell, with the weighted mean of the surrounding valid cells."""
    blocks = pack_lines(lines, profiles.filter(is_georeferenced()), edge=edge, halo=1)
    return _warp_to_cells(blocks, edge, {"value": "double"}, _sample_bilinear).filter(
        "value IS NOT NULL"
    )


def _sample_nearest(block, share: BlockMapping, fill: int | None = None) -> np.ndarray:
    # Centres outside the raster have index -1, which selects the appended fill value.
    return np.append(block.cells, np.int32(MISSING if fill is None else fill))[
        share.places
    ]


def _sample_bilinear(block, share: BlockMapping) -> tuple[np.ndarray]:
    """Interpolate among the four cells around each centre, weighting only valid cells. Requires a halo of 1."""
    padded = np.maximum(block.cells, 0).reshape(
        block.block_height + 2, block.block_width + 2
    )
    has_data = np.append(padded[1:-1, 1:-1], 0)[share.places] > 0
    rows = share.down[has_data] - 0.5
    cols = share.across[has_data] - 0.5
    top, left = np.floor(rows), np.floor(cols)
    dy, dx = rows - top, cols - left
    stride = padded.shape[1]
    top_left_idx = (
        (top - block.row_offset + 1) * stride + left - block.col_offset + 1
    ).astype(np.intp)
    neighbours = padded.take(
        top_left_idx + np.array([[0], [1], [stride], [stride + 1]])
    )
    weights = np.stack([(1 - dy) * (1 - dx), (1 - dy) * dx, dy * (1 - dx), dy * dx]) * (
        neighbours > 0
    )
    values = np.full(has_data.size, float(MISSING))
    values[has_data] = (weights * neighbours).sum(axis=0) / weights.sum(axis=0)
    return (values,)


def _prepare_source_blocks(
    blocks: DataFrame, keys: Sequence[str], crs: str | Column = GEOGRAPHIC_CRS
) -> DataFrame:
    """Select the blocks of georeferenced rasters, with their grid and target CRS (`to_crs`)."""
    to_crs = F.lit(f"EPSG:{parse_epsg(crs)}") if isinstance(crs, str) else crs
    return placed(blocks).select(
        *keys, "grid", "grid_id", to_crs.alias("to_crs"), *BLOCK_EXTENT, "cells"
    )


def _warp(
    sources: DataFrame,
    keys: Sequence[str],
    edge: int,
    outputs: dict[str, str],
    sample: Callable,
    tolerance: float = 0,
) -> DataFrame:
    """Return one row per run of output cells: its grid, block and `start`, and an array for each of `outputs`.

    `sample(block, share)` returns the outputs in order. Each task computes the geometry only once per `_PLACE` key.
    """
    # Blocks are sorted by `_PLACE`, so cache only the latest key's mappings, which are larger than the cell data.
    get_grid = memoize(output_grid)
    get_mappings = memoize(shares, size=1)

    def kernel(block):
        target = get_grid(block.grid, block.to_crs)
        rows = range(block.row_offset, block.row_offset + block.block_height)
        cols = range(block.col_offset, block.col_offset + block.block_width)
        for mapping in get_mappings(block.grid, target, rows, cols, edge, tolerance):
            values = dict(zip(outputs, sample(block, mapping)))
            yield target._asdict() | mapping._asdict() | values | {
                "ends": mapping.lengths.cumsum()
            }

    arrays_ddl = ", ".join(f"{name} array<{dtype}>" for name, dtype in outputs.items())
    warped = map_rows(
        sources.sortWithinPartitions(*_PLACE), kernel, keys, f"{_RUNS}, {arrays_ddl}"
    )
    runs = warped.select(
        "*",
        F.inline(F.arrays_zip("starts", "lengths", "ends")).alias(
            "start", "length", "end"
        ),
    )
    slice_exprs = (
        f"slice({name}, end - length + 1, length) AS {name}" for name in outputs
    )
    return runs.selectExpr(*keys, *OutputGrid._fields, *BLOCK, "start", *slice_exprs)


def _warp_to_cells(
    blocks: DataFrame,
    edge: int,
    outputs: dict[str, str],
    sample: Callable,
    tolerance: float = 0.0,
):
    runs = with_block_extent(
        _warp(
            _prepare_source_blocks(blocks, RASTER),
            RASTER,
            edge,
            outputs,
            sample,
            tolerance,
        ),
        edge,
    )
    cells = runs.select(
        *RASTER, *BLOCK_EXTENT, "start", F.posexplode(F.arrays_zip(*outputs))
    )
    return cells.select(*RASTER, *position_at("start + pos"), "col.*")
