"""Map source blocks to output grid cells for reprojection.

Each output cell is assigned to the source block containing its centre, or to the nearest edge block
if the centre is outside the raster. Every output cell therefore has exactly one owner, so blocks
can be warped independently.
"""

import math
from typing import NamedTuple

import numpy as np

from scenelake.functions import projections, utm
from scenelake.operators.grids import BOUNDARY_COL_FRACTIONS, BOUNDARY_ROW_FRACTIONS

# Upper bound on either coordinate's second derivative w.r.t. longitude, within 45 degrees of the central meridian.
_CURVATURE = 1.5 * utm.RADIUS


class OutputGrid(NamedTuple):
    """A grid of square cells in the CRS identified by `epsg`."""

    epsg: int
    west: float
    north: float
    cell_size: float
    width: int
    height: int


class BlockMapping(NamedTuple):
    """The cells of one output block that are assigned to one source block, in row-major order.

    `starts` and `lengths` run-length encode their indexes in the output block. `down` and `across` are their centres
    as fractional source rows and columns. `places` holds flat indexes into the source block, or -1 outside it.
    """

    block_row: int
    block_col: int
    starts: np.ndarray
    lengths: np.ndarray
    down: np.ndarray
    across: np.ndarray
    places: np.ndarray


def output_grid(grid, crs: str) -> OutputGrid:
    """Compute one output grid in any CRS, mirroring `grids.compute_output_grids` so that warping needs no join."""
    epsg = projections.parse_epsg(crs)
    x, y = _project_boundary(epsg, grid, 0, 0, grid.height, grid.width)
    extents = np.ptp(x), np.ptp(y)
    cell_size = math.hypot(*extents) / math.hypot(grid.width, grid.height)
    width, height = (max(1, math.floor(extent / cell_size + 0.5)) for extent in extents)
    return OutputGrid(epsg, float(x.min()), float(y.max()), cell_size, width, height)


def shares(
    grid, target: OutputGrid, rows: range, cols: range, edge: int, tolerance: float
) -> list[BlockMapping]:
    """Map the source block at `rows` and `cols` to output blocks, with centres accurate to `tolerance` cells."""
    window_rows, window_cols = _window(grid, target, rows, cols)
    stride = _interpolation_stride(grid, target, tolerance)
    mappings = []
    for block_row, target_rows in split_span_by_block(window_rows, edge):
        for block_col, target_cols in split_span_by_block(window_cols, edge):
            src_rows, src_cols = _locate_output_centres(
                grid, target, target_rows, target_cols, stride
            )
            is_owned = _ownership_mask(rows, src_rows, grid.height) & _ownership_mask(
                cols, src_cols, grid.width
            )
            if is_owned.any():
                block_width = min(edge, target.width - block_col * edge)
                starts, lengths = _encode_runs(
                    np.add.outer(target_rows % edge * block_width, target_cols % edge)[
                        is_owned
                    ]
                )
                src_rows = src_rows[is_owned]
                src_cols = src_cols[is_owned]
                src_indexes = _source_indexes(grid, rows, cols, src_rows, src_cols)
                mappings.append(
                    BlockMapping(
                        block_row,
                        block_col,
                        starts,
                        lengths,
                        src_rows,
                        src_cols,
                        src_indexes,
                    )
                )
    return mappings


def split_span_by_block(span: range, edge: int):
    """Yield the index of each block that overlaps `span`, with the row or column indexes that fall in it."""
    for block in range(span.start // edge, -(-span.stop // edge)) if span else ():
        yield block, np.arange(
            max(span.start, block * edge), min(span.stop, (block + 1) * edge)
        )


def _project_boundary(
    epsg: int, grid, top: float, left: float, height: float, width: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the boundary of a rectangle of source cells and project the points to `epsg`."""
    x = grid.x0 + grid.dx * left + grid.dx * width * np.array(BOUNDARY_COL_FRACTIONS)
    y = grid.y0 + grid.dy * top + grid.dy * height * np.array(BOUNDARY_ROW_FRACTIONS)
    return projections.from_degrees(*utm.arrays_to_degrees(x, y, grid.epsg), epsg)


def _encode_runs(indexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ascending indexes as the starts and lengths of consecutive runs."""
    run_offsets = np.flatnonzero(np.diff(indexes, prepend=-2) != 1)
    return indexes[run_offsets], np.diff(run_offsets, append=indexes.size)


def _source_indexes(
    grid, rows: range, cols: range, src_rows: np.ndarray, src_cols: np.ndarray
) -> np.ndarray:
    """Return each point's flat cell index in the source block, or -1 if it is outside the raster."""
    in_bounds = (
        (src_rows >= 0)
        & (src_rows < grid.height)
        & (src_cols >= 0)
        & (src_cols < grid.width)
    )
    indexes = (
        (src_rows.astype(np.int32) - rows.start) * len(cols)
        + src_cols.astype(np.int32)
        - cols.start
    )
    return np.where(in_bounds, indexes, -1)


def _ownership_bounds(
    span: range, size: int, outer_min: float, outer_max: float
) -> tuple[float, float]:
    """Return the interval a block owns along one axis, extending edge blocks to the given outer bounds."""
    return span.start if span.start > 0 else outer_min, (
        span.stop if span.stop < size else outer_max
    )


def _ownership_mask(span: range, coords: np.ndarray, size: int) -> np.ndarray:
    low, high = _ownership_bounds(span, size, -np.inf, np.inf)
    return (coords >= low) & (coords < high)


def _window(grid, target: OutputGrid, rows: range, cols: range) -> tuple[range, range]:
    """Return output row and column ranges guaranteed to cover every cell assigned to a source block."""
    full_window = range(target.height), range(target.width)
    east = target.west + target.width * target.cell_size
    south = target.north - target.height * target.cell_size
    if (len(rows), len(cols)) == (grid.height, grid.width):
        return full_window
    if target.epsg != projections.DEGREES:
        return _sampled_window(grid, target, rows, cols)
    if _max_meridian_offset(grid, target) > 45 or max(target.north, -south) > 89:
        return full_window

    # Within these limits both projections are monotonic on either side of the central meridian and the equator,
    # so a projected rectangle is bounded by its corners and its intersections with those two lines.
    lon = _critical_points(target.west, east, utm.central_meridian(grid.epsg))
    lat = _critical_points(south, target.north, 0)
    src_rows, src_cols = _to_source_coords(grid, target, lon, lat[:, None])
    top, bottom = _ownership_bounds(
        rows, grid.height, min(0, src_rows.min()), max(grid.height, src_rows.max())
    )
    left, right = _ownership_bounds(
        cols, grid.width, min(0, src_cols.min()), max(grid.width, src_cols.max())
    )
    margin = 1.0  # metres, well above the round-trip error of the forward and inverse projection series
    x = _critical_points(
        grid.x0 + left * grid.dx - margin,
        grid.x0 + right * grid.dx + margin,
        utm.FALSE_EASTING,
    )
    equator = utm.false_northing(grid.epsg)
    y = _critical_points(
        grid.y0 + bottom * grid.dy - margin, grid.y0 + top * grid.dy + margin, equator
    )
    lon, lat = utm.arrays_to_degrees(x, y[:, None], grid.epsg)
    return (
        _covering_range((target.north - lat) / target.cell_size, target.height),
        _covering_range((lon - target.west) / target.cell_size, target.width),
    )


def _sampled_window(
    grid, target: OutputGrid, rows: range, cols: range
) -> tuple[range, range]:
    """Compute `_window` for a projected CRS from boundary samples, padded for curvature between them."""

    def pad_bounds(coords: np.ndarray) -> np.ndarray:
        margin = np.ptp(coords) / 50 + 1
        return np.array([coords.min() - margin, coords.max() + margin])

    x = target.west + target.cell_size * target.width * np.array(BOUNDARY_COL_FRACTIONS)
    y = target.north - target.cell_size * target.height * np.array(
        BOUNDARY_ROW_FRACTIONS
    )
    row_bounds, col_bounds = map(pad_bounds, _to_source_coords(grid, target, x, y))
    (top, bottom), (left, right) = _ownership_bounds(
        rows, grid.height, *row_bounds
    ), _ownership_bounds(cols, grid.width, *col_bounds)
    x, y = _project_boundary(target.epsg, grid, top, left, bottom - top, right - left)
    return (
        _covering_range(
            pad_bounds((target.north - y) / target.cell_size), target.height
        ),
        _covering_range(pad_bounds((x - target.west) / target.cell_size), target.width),
    )


def _critical_points(low: float, high: float, axis: float) -> np.ndarray:
    return np.array([low, min(max(axis, low), high), high])


def _covering_range(coords: np.ndarray, size: int) -> range:
    return range(max(0, math.floor(coords.min())), min(size, math.ceil(coords.max())))


def _max_meridian_offset(grid, target: OutputGrid) -> float:
    """Return the output grid's maximum distance from the UTM zone's central meridian, in degrees."""
    west_offset = target.west - utm.central_meridian(grid.epsg)
    return max(-west_offset, west_offset + target.width * target.cell_size)


def _interpolation_stride(grid, target: OutputGrid, tolerance: float) -> int:
    """Return a column stride that keeps the linear interpolation error (curvature * span**2 / 8) within `tolerance`."""
    if target.epsg != projections.DEGREES or _max_meridian_offset(grid, target) > 40:
        return 1
    span = math.degrees(math.sqrt(8 * tolerance * min(grid.dx, -grid.dy) / _CURVATURE))
    return max(1, int(min(span, 5) / target.cell_size))


def _locate_output_centres(
    grid, target: OutputGrid, rows: np.ndarray, cols: np.ndarray, stride: int
):
    """Locate output cell centres in the source grid, projecting every `stride`-th column and interpolating the rest."""
    y = target.north - (rows[:, None] + 0.5) * target.cell_size
    if stride == 1:
        return _to_source_coords(
            grid, target, target.west + (cols + 0.5) * target.cell_size, y
        )
    knots = np.arange(cols[0] // stride, cols[-1] // stride + 2) * stride
    left_knot = cols // stride - cols[0] // stride
    weight = cols % stride / stride
    knot_coords = _to_source_coords(
        grid, target, target.west + (knots + 0.5) * target.cell_size, y
    )
    return tuple(
        coords[:, left_knot] + weight * np.diff(coords)[:, left_knot]
        for coords in knot_coords
    )


def _to_source_coords(
    grid, target: OutputGrid, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    x, y = utm.arrays_to_utm(*projections.to_degrees(x, y, target.epsg), grid.epsg)
    return (y - grid.y0) / grid.dy, (x - grid.x0) / grid.dx
