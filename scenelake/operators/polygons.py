"""Polygonization of classification rasters."""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.arrays import explode_range
from scenelake.functions.spectral import CLASS_BAND
from scenelake.keys import RASTER
from scenelake.operators.blocks import BLOCK_EDGE, pack_lines
from scenelake.operators.grids import get_latest_georeferenced
from scenelake.operators.kernels import map_rows
from scenelake.operators.lines import filter_by_bands, filter_by_scenes
from scenelake.operators.regions import REGION, RegionRule, label_regions

# Cell corners as (row, column) offsets, and the possible turn types. `turns` stores two bits per corner.
_CORNERS = ((0, 0), (0, 1), (1, 0), (1, 1))
_CONVEX, _CONCAVE = 1, 2


def polygonize_classes(
    lines: DataFrame, profiles: DataFrame, edge: int = BLOCK_EDGE
) -> DataFrame:
    """Return the regions of each tile's latest class raster, with area, perimeter and a WKT `outline` in UTM metres.

    Only the polygon's vertices, where the outline turns, are collected per region. All edges are axis-aligned,
    so area and perimeter are order-independent signed sums over the vertices.
    """
    latest_rasters = get_latest_georeferenced(profiles, CLASS_BAND)
    blocks = pack_lines(
        filter_by_scenes(filter_by_bands(lines, CLASS_BAND), latest_rasters),
        latest_rasters,
        RASTER,
        edge,
        halo=1,
    )
    rule = RegionRule(
        measures={
            "scl": lambda classes: classes[1:-1, 1:-1],
            "turns": _find_corner_turns,
        }
    )
    corner_cells = label_regions(
        blocks, ["tile"], rule, edge, keep=("acquired_at", "grid")
    ).filter("turns > 0")
    region_keys = ("tile", *REGION, "acquired_at", "scl")
    vertices_by_region = _extract_vertices(corner_cells).groupBy(*region_keys, "grid")
    region_stats = vertices_by_region.agg(
        F.expr("sum(area_term) AS cell_count"),
        F.expr("sum(area_term) * grid.dx * -grid.dy AS area"),
        F.expr(
            "sum(col * (1 - 2 * runs_right)) * grid.dx - sum(row * (1 - 2 * runs_down)) * grid.dy AS perimeter"
        ),
        F.expr("collect_list((row, col, runs_right, runs_down)) AS vertices"),
    )
    return map_rows(
        region_stats,
        _build_outline_wkt,
        (*region_keys, "cell_count", "area", "perimeter"),
        "outline string",
    )


def _matches_neighbour(classes: np.ndarray, d_row: int, d_col: int) -> np.ndarray:
    """Test whether each cell of a halo-padded block has the same class as its neighbour at the given offset."""
    height, width = classes.shape
    return (
        classes[1:-1, 1:-1]
        == classes[1 + d_row : height - 1 + d_row, 1 + d_col : width - 1 + d_col]
    )


def _find_corner_turns(classes: np.ndarray) -> np.ndarray:
    """Return a bit field per cell that encodes how its region's outline turns at each of its four corners."""
    turns = 0
    for corner, (d_row, d_col) in enumerate(_CORNERS):
        d_row, d_col = 2 * d_row - 1, 2 * d_col - 1
        vertical = _matches_neighbour(classes, d_row, 0)
        horizontal = _matches_neighbour(classes, 0, d_col)
        diagonal = _matches_neighbour(classes, d_row, d_col)
        turns += 4**corner * (
            _CONVEX * (~vertical & ~horizontal)
            + _CONCAVE * (vertical & horizontal & ~diagonal)
        )
    return turns


def _extract_vertices(corner_cells: DataFrame) -> DataFrame:
    """Return one row per vertex, with its `row`, `col` and the 0/1 edge direction flags `runs_right` and `runs_down`."""
    corners = corner_cells.withColumn(
        "corner", explode_range(F.lit(len(_CORNERS)))
    ).selectExpr(
        "*",
        "shiftright(turns, 2 * corner) & 3 AS turn",
        "shiftright(corner, 1) AS is_low",
        "corner & 1 AS is_right",
    )
    vertices = corners.filter("turn > 0").selectExpr(
        "*", "row_no + is_low AS row", "col_no + is_right AS col"
    )
    return vertices.selectExpr(
        "*",
        f"is_right ^ int(turn = {_CONVEX}) AS runs_right",
        f"is_low ^ int(turn = {_CONVEX}) AS runs_down",
        f"IF((is_low = is_right) = (turn = {_CONVEX}), 1L, -1L) * row * col AS area_term",
    )


def _build_outline_wkt(region):
    """Build a WKT polygon from one region's vertices."""
    grid = region.grid
    vertices = region.vertices.tolist()
    # Where a region touches itself at a point, swap the two vertices' vertical edges to avoid a ring self-intersection.
    vertex_counts = Counter((row, col) for row, col, *_ in vertices)
    rings = _build_rings(
        [
            (row, col, runs_right, runs_down ^ (vertex_counts[row, col] > 1))
            for row, col, runs_right, runs_down in vertices
        ]
    )

    def format_ring(ring: list[tuple]) -> str:
        return ", ".join(
            f"{grid.x0 + col * grid.dx!r} {grid.y0 + row * grid.dy!r}"
            for row, col in ring
        )

    yield {"outline": f"POLYGON (({'), ('.join(map(format_ring, rings))}))"}


def _build_rings(vertices: list[tuple]):
    """Link vertices into closed rings, exterior first. Consecutive vertices along a row or column are paired into edges."""
    by_row = sorted(vertices)
    by_col = sorted(vertices, key=lambda vertex: (vertex[1], vertex[0], vertex[3]))
    horizontal_edges, vertical_edges = (
        {vertex: ordered[i ^ 1] for i, vertex in enumerate(ordered)}
        for ordered in (by_row, by_col)
    )
    for vertex in by_row:
        ring = []
        while vertex in horizontal_edges:
            next_vertex = horizontal_edges.pop(vertex)
            del horizontal_edges[next_vertex]
            ring += [vertex[:2], next_vertex[:2]]
            vertex = vertical_edges[next_vertex]
        if ring:
            yield [*ring, ring[0]]
