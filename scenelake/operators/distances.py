"""Distance transform from clear cells to the nearest cloud or shadow.

Chebyshev (chessboard) distance is separable, so it is exact at any range without iterating over the whole scene:
a window function finds the nearest cloud along each line, then a kernel searches each column strip vertically.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.functions.spectral import (
    CLASS_BAND,
    CLEAR_CLASSES,
    CLOUD_CLASSES,
    SHADOW,
)
from scenelake.keys import LINE, RASTER, SCENE, SCENE_LINE
from scenelake.limits import CELLS_PER_STRIP
from scenelake.operators.kernels import MISSING, map_groups
from scenelake.operators.lines import deduplicate_lines, filter_by_bands, join_summary

_OBSCURED_CLASSES = (SHADOW, *CLOUD_CLASSES)
_INFINITE_DISTANCE = np.iinfo(np.int32).max
_RESULTS_PER_ROW = 1 << 14


def cloud_distance(lines: DataFrame, max_strip_width: int = 256) -> DataFrame:
    """Compute each clear cell's Chebyshev `distance` to the nearest cloud or shadow; null if its scene has none."""
    strips = _with_nearest_outside_clouds(
        _split_into_strips(filter_by_bands(lines, CLASS_BAND), max_strip_width)
    )
    output_ddl = "found array<struct<row_no: int, col_no: int, distance: int>>"
    distances = map_groups(
        strips, _compute_strip_distances, (*SCENE, "col_offset"), output_ddl, ["row_no"]
    )
    return distances.select(*SCENE, F.inline("found"))


def _split_into_strips(lines: DataFrame, max_width: int) -> DataFrame:
    """Split each line into strips keyed by `col_offset`. Taller scenes get narrower strips to bound strip size."""
    line_count = "least(count(*), max(row_no) + 1L - min(row_no))"
    shapes = lines.groupBy(*RASTER).agg(
        F.max(F.array_size("cells")).alias("width"),
        F.expr(
            f"int(greatest(1, least({max_width}, {CELLS_PER_STRIP.of(lines)} div {line_count}))) AS strip_width"
        ),
    )
    # Pad short lines with empty strips up to the scene width, since their clouds affect distances there too.
    offsets = F.expr("explode(sequence(0, width - 1, strip_width))")
    strips = join_summary(
        deduplicate_lines(lines), shapes.filter("width > 0"), LINE
    ).withColumn("col_offset", offsets)
    return strips.withColumn(
        "cells", F.expr("slice(coalesce(cells, array()), col_offset + 1, strip_width)")
    )


def _with_nearest_outside_clouds(strips: DataFrame) -> DataFrame:
    """Add `cloud_before` and `cloud_after`: the column indices of the line's nearest clouds outside each strip."""
    cloud_indices = F.transform(
        "cells", lambda cell, index: F.when(cell.isin(*_OBSCURED_CLASSES), index)
    )
    with_clouds = strips.withColumn(
        "clouds", F.when(F.col("strip_width") < F.col("width"), cloud_indices)
    )
    first, last = (
        F.col("col_offset") + array_fn("clouds")
        for array_fn in (F.array_min, F.array_max)
    )
    window = Window.partitionBy(*LINE).rowsBetween(Window.unboundedPreceding, -1)
    return with_clouds.select(
        *SCENE_LINE,
        "col_offset",
        "cells",
        F.coalesce(
            F.max(last).over(window.orderBy("col_offset")), F.lit(-_INFINITE_DISTANCE)
        ).alias("cloud_before"),
        F.coalesce(
            F.min(first).over(window.orderBy(F.desc("col_offset"))),
            F.lit(2 * _INFINITE_DISTANCE),
        ).alias("cloud_after"),
    )


def _is_in_classes(cells: np.ndarray, classes: tuple[int, ...]) -> np.ndarray:
    return np.logical_or.reduce([cells == value for value in classes])


def _horizontal_cloud_distances(lines: list, classes: np.ndarray) -> np.ndarray:
    """Return the distance in columns from each cell to the nearest cloud on the same line."""
    cols = lines[0].col_offset + np.arange(classes.shape[1])
    obscured = _is_in_classes(classes, _OBSCURED_CLASSES)
    before = np.where(obscured, cols, [[line.cloud_before] for line in lines])
    after = np.where(obscured, cols, [[line.cloud_after] for line in lines])
    before = np.maximum.accumulate(before, axis=1)
    after = np.minimum.accumulate(after[:, ::-1], axis=1)[:, ::-1]
    return np.minimum(
        np.minimum(cols - before, after - cols), _INFINITE_DISTANCE
    ).astype(np.int32)


def _compute_strip_distances(lines):
    """Yield the distances for one strip's clear cells, at most `_RESULTS_PER_ROW` per output row."""
    lines = list(lines)
    row_nos = np.array([line.row_no for line in lines])
    classes = np.zeros((len(lines), max(line.cells.size for line in lines)), np.int32)
    for index, line in enumerate(lines):
        classes[index, : line.cells.size] = line.cells
    sparse_table = _build_sparse_table(_horizontal_cloud_distances(lines, classes))
    has_cloud = sparse_table[0].min() < _INFINITE_DISTANCE

    clear_indices = np.flatnonzero(_is_in_classes(classes, CLEAR_CLASSES))
    for start in range(0, clear_indices.size, _RESULTS_PER_ROW):
        rows, cols = np.divmod(
            clear_indices[start : start + _RESULTS_PER_ROW], classes.shape[1]
        )
        distance = (
            _find_min_radius(row_nos, sparse_table, rows, cols)
            if has_cloud
            else np.full(rows.size, MISSING)
        )
        yield {
            "found": np.stack(
                [row_nos[rows], lines[0].col_offset + cols, distance], axis=1
            )
        }


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table for range minimum queries.

    Entry [k, i] holds the per-column minimum of `values` over the 2**k rows starting at row i.
    """
    table = np.repeat(values[None], len(values).bit_length(), axis=0)
    for k in range(1, len(table)):
        half = 1 << (k - 1)
        np.minimum(table[k - 1, :-half], table[k - 1, half:], out=table[k, :-half])
    return table


def _find_min_radius(
    row_nos: np.ndarray, sparse_table: np.ndarray, rows: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    """Binary search for the smallest radius r such that a line within r rows has a cloud within r columns."""
    low = np.ones(rows.size, np.int64)
    high = np.minimum(
        sparse_table[0, rows, cols],
        np.maximum(np.ptp(row_nos), sparse_table[0].min(axis=0))[cols],
    )
    while (active := np.flatnonzero(low < high)).size:
        radius = (low[active] + high[active]) // 2
        centre = row_nos[rows[active]]
        col = cols[active]
        start = row_nos.searchsorted(centre - radius)
        end = row_nos.searchsorted(centre + radius, "right")
        k = np.frexp(end - start)[1] - 1
        has_cloud = (
            np.minimum(
                sparse_table[k, start, col], sparse_table[k, end - (1 << k), col]
            )
            <= radius
        )
        high[active[has_cloud]], low[active[~has_cloud]] = (
            radius[has_cloud],
            radius[~has_cloud] + 1,
        )
    return high
