"""Gap filling by iteratively propagating neighbouring values into missing cells.

Each block is flood-filled locally, then sends its filled border cells and their fill steps to adjacent
blocks (halo exchange). Only blocks adjacent to a change are recomputed, so the number of Spark passes
depends on how many blocks a gap spans rather than how many cells.

The state of a block between passes is its `filled` cells and the subset on its border (`rim`). A block is
`exposed` if it has a gap adjacent to another block, and `changed` if its `rim` differs from the previous pass.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import with_columns_evaluated_once, new_scratch_path, materialize
from scenelake.functions.arrays import cell_count
from scenelake.keys import BLOCK, RASTER
from scenelake.operators.blocks import BLOCK_EDGE, BLOCK_EXTENT, pack_lines
from scenelake.operators.kernels import MISSING, map_rows
from scenelake.sinks.tables import store

_FILLS_TYPE = "array<struct<row_no: int, col_no: int, value: int, round_no: int>>"
_BLOCK_COLUMNS = (*RASTER, "width", "height", *BLOCK_EXTENT)


def fill_gaps(
    lines: DataFrame, profiles: DataFrame, edge: int = BLOCK_EDGE
) -> DataFrame:
    """Return one row per missing cell reachable from valid data, with its `value` and fill step (`round_no`).

    In each step, every missing cell with a known 4-connected neighbour takes the mean of those neighbours,
    rounded down. Cells with value 0 are neither filled nor used as input.
    """
    empty_fills = F.array().cast(_FILLS_TYPE)
    blocks = pack_lines(
        lines, profiles.select(*RASTER, "width", "height"), edge=edge, halo=1
    )
    first_pass = _run_fill_pass(
        _filter_blocks_with_gaps(blocks).withColumns(
            {"heard": empty_fills, "rim": empty_fills}
        ),
        pass_no=0,
    )
    exposed = first_pass.filter("exposed")
    keys = [*RASTER, *BLOCK]
    # Carry only border state between passes. Cells and fills stay in the materialized output of their pass.
    passes = [exposed]
    borders = exposed.select(*_BLOCK_COLUMNS, "rim", "changed", "pass_no")
    while not borders.filter("changed").isEmpty():
        active = borders.join(_gather_halo_updates(borders), keys).join(
            exposed.select(*keys, "cells"), keys
        )
        passes.append(_run_fill_pass(active, pass_no=len(passes)))
        inactive = borders.join(passes[-1], keys, "left_anti").withColumn(
            "changed", F.lit(False)
        )
        borders = store(
            inactive.unionByName(passes[-1].select(borders.columns)),
            new_scratch_path(lines.sparkSession, "rims"),
        )
    latest = reduce(DataFrame.union, passes).join(
        borders, [*keys, "pass_no"], "left_semi"
    )
    return (
        first_pass.filter("NOT exposed")
        .unionByName(latest)
        .select(*RASTER, F.inline("filled"))
    )


def _filter_blocks_with_gaps(blocks: DataFrame) -> DataFrame:
    """Keep blocks with a missing cell, either in the block itself or in the part of its halo inside the raster."""
    rows = "least(height, row_offset + block_height + 1) - greatest(0, row_offset - 1)"
    cols = "least(width, col_offset + block_width + 1) - greatest(0, col_offset - 1)"
    return with_columns_evaluated_once(
        blocks, cell_count("cells").alias("present")
    ).filter(f"present < ({rows}) * ({cols})")


def _run_fill_pass(blocks: DataFrame, pass_no: int) -> DataFrame:
    output_ddl = f"cells array<int>, filled {_FILLS_TYPE}, rim {_FILLS_TYPE}, exposed boolean, changed boolean"
    inputs = blocks.select(*_BLOCK_COLUMNS, "cells", "heard", "rim")
    return materialize(
        map_rows(inputs, _fill_block, _BLOCK_COLUMNS, output_ddl).withColumn(
            "pass_no", F.lit(pass_no)
        )
    )


def _gather_halo_updates(blocks: DataFrame) -> DataFrame:
    """For each block adjacent to a changed one, collect the filled halo cells from all its neighbours as `heard`."""
    sides = """stack(4, row_no = row_offset, block_row - 1, block_col,
                        row_no = row_offset + block_height - 1, block_row + 1, block_col,
                        col_no = col_offset, block_row, block_col - 1,
                        col_no = col_offset + block_width - 1, block_row, block_col + 1) AS (facing, to_row, to_col)"""
    messages = (
        blocks.select(*RASTER, *BLOCK_EXTENT, "changed", F.inline("rim"))
        .selectExpr("*", sides)
        .filter("facing")
    )
    updates = messages.groupBy(
        *RASTER, F.col("to_row").alias("block_row"), F.col("to_col").alias("block_col")
    ).agg(
        F.expr("collect_list(struct(row_no, col_no, value, round_no)) AS heard"),
        F.expr("any(changed) AS is_new"),
    )
    return updates.filter("is_new")


def _fill_block(block):
    """Fill one block from its own cells and its halo updates. Flat indices refer to the block including its halo."""
    shape = block.block_height + 2, block.block_width + 2
    origin = np.array([block.row_offset - 1, block.col_offset - 1])
    is_gap = np.pad(block.cells.reshape(shape)[1:-1, 1:-1] == MISSING, 1).ravel()
    halo_updates = (
        np.ravel_multi_index((block.heard[:, :2] - origin).T, shape),
        block.heard[:, 2],
        block.heard[:, 3],
    )
    values, steps = _flood_fill(
        np.maximum(block.cells, 0), np.flatnonzero(is_gap), shape[1], *halo_updates
    )

    indices = np.flatnonzero(steps)
    on_border = _shared_border_mask(block, shape).ravel()
    filled = np.column_stack(
        [
            np.column_stack(np.divmod(indices, shape[1])) + origin,
            values[indices],
            steps[indices],
        ]
    )
    border_fills = filled[on_border[indices]]
    has_border_gap = bool((is_gap & on_border).any())
    yield {
        "cells": block.cells if has_border_gap else block.cells[:0],
        "filled": filled,
        "rim": border_fills,
        "exposed": has_border_gap,
        "changed": not np.array_equal(border_fills, block.rim),
    }


def _shared_border_mask(block, shape: tuple[int, int]) -> np.ndarray:
    mask = np.zeros(shape, bool)
    mask[1] |= block.row_offset > 0
    mask[-2] |= block.row_offset + block.block_height < block.height
    mask[:, 1] |= block.col_offset > 0
    mask[:, -2] |= block.col_offset + block.block_width < block.width
    return mask


def _flood_fill(
    values: np.ndarray,
    gap_indices: np.ndarray,
    row_length: int,
    halo_indices,
    halo_values,
    halo_steps,
):
    """Fill `values` in place at `gap_indices`, treating 0 as unknown. Return it with each cell's fill step.

    Each halo value becomes available only after the step in which its source block filled it.
    """
    neighbour_offsets = np.array([[-row_length], [row_length], [-1], [1]])
    step, steps = 0, np.zeros(values.size, np.int32)
    while gap_indices.size:
        neighbours = values[gap_indices + neighbour_offsets]
        counts = np.count_nonzero(neighbours, axis=0)
        if (fillable := counts > 0).any():
            step += 1
            values[gap_indices[fillable]] = (
                neighbours.sum(axis=0)[fillable] // counts[fillable]
            )
            steps[gap_indices[fillable]] = step
            gap_indices = gap_indices[~fillable]
        elif (halo_steps > step).any():
            # Nothing can be filled until the next halo value is available, so skip to that step.
            step = halo_steps[halo_steps > step].min()
        else:
            break
        values[halo_indices[halo_steps == step]] = halo_values[halo_steps == step]
    return values, steps
