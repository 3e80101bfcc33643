"""Mosaic operators that merge all tiles and UTM zones onto one global grid.

Each source block is resampled within its partition into patches: arrays of candidate values for one block of
the global grid. Patches are then grouped by target block, and one task selects the value for each cell. Cells
are always shuffled as arrays, never as individual rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import materialize, spread
from scenelake.functions import utm
from scenelake.functions.spectral import (
    CLASS_BAND,
    CLEAR_CLASSES,
    RED,
    RGB_BANDS,
    RGB_LAYERS,
    stretch,
)
from scenelake.keys import BLOCK, SCENE
from scenelake.limits import SCENES_PER_SLICE
from scenelake.operators.blocks import BLOCK_EDGE, pack_bands
from scenelake.operators.grids import (
    GRID,
    BOUNDARY_COL_FRACTIONS,
    BOUNDARY_ROW_FRACTIONS,
    get_latest_georeferenced,
    placed,
)
from scenelake.operators.joins import broadcast_if_small, join_lookup
from scenelake.operators.kernels import map_groups, map_rows
from scenelake.operators.lines import filter_by_scenes
from scenelake.operators.warp_geometry import split_span_by_block

MAP_TILE = ("zoom", "map_x", "map_y")
MAP_TILE_PIXELS = 256
ZOOMS = (9, 10, 11)

_MISSING_TIME = np.iinfo(np.int64).min
_PATCH_SCHEMA = f"places array<int>, times array<bigint>, {', '.join(f'{name} array<int>' for name in RGB_LAYERS)}"


@dataclass(frozen=True)
class GlobalGrid:
    """A global grid of square cells, `columns` wide and divided into blocks of `edge` by `edge` cells.

    Rows are numbered from the north and evenly spaced in latitude, or in Web Mercator if `mercator` is set.
    """

    columns: int
    edge: int
    mercator: bool = False

    @property
    def rows(self) -> int:
        """The number of rows."""
        return self.columns if self.mercator else self.columns // 2

    def cells_on(
        self, grid, block_row: int, block_col: int
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield the cells whose centres fall within one block of a source grid, grouped by target block.

        Each item is (target block row, target block column, flat target indices, flat source indices).
        """
        rows = range(
            max(0, block_row * BLOCK_EDGE),
            min(grid.height, (block_row + 1) * BLOCK_EDGE),
        )
        cols = range(
            block_col * BLOCK_EDGE, min(grid.width, (block_col + 1) * BLOCK_EDGE)
        )
        if not (rows and cols):
            return
        row_span, *col_spans = self._window(grid, rows, cols)
        for target_row, target_rows in split_span_by_block(row_span, self.edge):
            for target_col, target_cols in chain.from_iterable(
                split_span_by_block(span, self.edge) for span in col_spans
            ):
                x, y = utm.arrays_to_utm(
                    *self._centres(target_rows[:, None], target_cols), grid.epsg
                )
                source_rows = (y - grid.y0) / grid.dy - rows.start
                source_cols = (x - grid.x0) / grid.dx - cols.start
                in_bounds = (
                    (source_rows >= 0)
                    & (source_rows < len(rows))
                    & (source_cols >= 0)
                    & (source_cols < len(cols))
                )
                target_idx = np.add.outer(
                    target_rows % self.edge * self.edge, target_cols % self.edge
                )[in_bounds]
                yield target_row, target_col, target_idx, source_rows[in_bounds].astype(
                    int
                ) * BLOCK_EDGE + source_cols[in_bounds].astype(int)

    def _window(self, grid, rows: range, cols: range) -> tuple[range, range, range]:
        """Return the row range and the two column ranges, split at the antimeridian, that cover a source window."""
        x = grid.x0 + grid.dx * (
            cols.start + len(cols) * np.array(BOUNDARY_COL_FRACTIONS)
        )
        y = grid.y0 + grid.dy * (
            rows.start + len(rows) * np.array(BOUNDARY_ROW_FRACTIONS)
        )
        # Pad the bounds because reprojected edges curve slightly between the sampled points.
        lon, lat = (
            np.array([coords.min(), coords.max()])
            + np.array([-1, 1]) * (np.ptp(coords) / 50 + 1e-6)
            for coords in utm.arrays_to_degrees(x, y, grid.epsg)
        )
        normalized_y = (
            np.asinh(np.tan(np.radians(lat.clip(-89, 89)))) / math.tau
            if self.mercator
            else lat / 360
        )
        south, north = (
            np.floor(self.rows / 2 - normalized_y * self.columns)
            .clip(0, self.rows - 1)
            .astype(int)
        )
        west, east = np.floor((lon + 180) / 360 * self.columns).astype(int)
        start = west % self.columns
        stop = start + min(east - west + 1, self.columns)
        return (
            range(north, south + 1),
            range(start, min(stop, self.columns)),
            range(stop - self.columns),
        )

    def _centres(
        self, rows: np.ndarray, cols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        normalized_y = (self.rows / 2 - rows - 0.5) / self.columns
        lat = (
            np.degrees(np.atan(np.sinh(normalized_y * math.tau)))
            if self.mercator
            else normalized_y * 360
        )
        return (cols + 0.5) / self.columns * 360 - 180, lat


def latest_first_order() -> list[Column]:
    """Return the sort order that ranks scenes for a mosaic cell: latest first, with ties broken by smallest tile ID."""
    return [F.desc("acquired_at"), F.asc("tile")]


def build_latest_clear_mosaic(
    lines: DataFrame, profiles: DataFrame, cell_size: float = 0.0005
) -> DataFrame:
    """Return the latest clear true-colour observation across all tiles for each cell of a global lon/lat grid.

    Each source block is composited over time before it is resampled. Grids with many scenes are split into
    slices by hash, with one composite per slice.
    """
    target_grid = GlobalGrid(round(360 / cell_size), BLOCK_EDGE)

    def composite_and_resample(scene_blocks):
        times = np.full(BLOCK_EDGE**2, _MISSING_TIME)
        colours = np.zeros((len(RGB_LAYERS), BLOCK_EDGE**2), np.int32)
        for block in scene_blocks:
            block_colours = _stack_padded_layers(block, RGB_LAYERS)
            is_clear = np.isin(_stack_padded_layers(block, ["scl"])[0], CLEAR_CLASSES)
            update_idx = np.flatnonzero(
                is_clear & (block_colours.min(axis=0) > 0) & (times < block.acquired_at)
            )
            times[update_idx], colours[:, update_idx] = (
                block.acquired_at,
                block_colours[:, update_idx],
            )
        for row, col, target_idx, source_idx in target_grid.cells_on(
            block.grid, block.block_row, block.block_col
        ):
            if (has_data := times[source_idx] > _MISSING_TIME).any():
                yield {"target_row": row, "target_col": col} | _build_patch(
                    target_idx[has_data], source_idx[has_data], times, colours
                )

    rasters = placed(profiles, RED).select(*SCENE, "grid", "grid_id")
    slice_counts = rasters.groupBy(*GRID).agg(
        F.ceil(F.count("*") / SCENES_PER_SLICE.of(rasters)).alias("slices")
    )
    sliced_rasters = join_lookup(rasters, slice_counts, GRID, SCENE).withColumn(
        "slice", F.pmod(F.xxhash64(*SCENE), F.col("slices"))
    )
    blocks = pack_bands(lines, (CLASS_BAND, *RGB_BANDS)).join(
        broadcast_if_small(materialize(sliced_rasters)), list(SCENE)
    )
    patches = map_groups(
        blocks,
        composite_and_resample,
        (*GRID, *BLOCK, "slice"),
        f"target_row int, target_col int, {_PATCH_SCHEMA}",
    )
    latest_patches = map_groups(
        patches,
        _select_latest_cells,
        ("target_row", "target_col"),
        f"tile string, {_PATCH_SCHEMA}",
        ["tile"],
    )
    cells = latest_patches.select(
        "target_row",
        "target_col",
        "tile",
        F.inline(F.arrays_zip("places", "times", *RGB_LAYERS)),
    )
    return cells.selectExpr(
        f"target_row * {BLOCK_EDGE} + int(places div {BLOCK_EDGE}) AS grid_row",
        f"target_col * {BLOCK_EDGE} + places % {BLOCK_EDGE} AS grid_col",
        "tile",
        "TIMESTAMP_NTZ '1970-01-01' + times * INTERVAL '0.000001' SECOND AS acquired_at",
        *RGB_LAYERS,
    )


def render_web_map_patches(
    lines: DataFrame, profiles: DataFrame, zooms: Sequence[int] = ZOOMS
) -> DataFrame:
    """Render each block of each tile's latest scene as one `pixels` array per `MAP_TILE` it overlaps.

    Each pixel is a packed integer: red, green and blue in the low three bytes, and its flat index within
    the map tile in the higher bits.
    """

    def render_block(block):
        colours = _stack_padded_layers(block, RGB_LAYERS)
        is_valid = colours.min(axis=0) > 0
        packed_rgb = colours[0] | colours[1] << 8 | colours[2] << 16
        for zoom in zooms:
            target_grid = GlobalGrid(
                MAP_TILE_PIXELS << zoom, MAP_TILE_PIXELS, mercator=True
            )
            for row, col, target_idx, source_idx in target_grid.cells_on(
                block.grid, block.block_row, block.block_col
            ):
                if (
                    pixels := (target_idx << 24 | packed_rgb[source_idx])[
                        is_valid[source_idx]
                    ]
                ).size:
                    yield {"zoom": zoom, "map_x": col, "map_y": row, "pixels": pixels}

    def stretch_if_valid(cell: Column) -> Column:
        return F.when(cell > 0, stretch(cell, as_int=True))

    latest_scenes = materialize(
        get_latest_georeferenced(profiles, RED).select(*SCENE, "grid")
    )
    blocks = pack_bands(filter_by_scenes(lines, latest_scenes), RGB_BANDS).join(
        broadcast_if_small(latest_scenes), list(SCENE)
    )
    stretched = spread(blocks, *SCENE, *BLOCK).withColumns(
        {name: F.transform(name, stretch_if_valid) for name in RGB_LAYERS}
    )
    return map_rows(
        stretched,
        render_block,
        SCENE,
        "zoom int, map_x int, map_y int, pixels array<bigint>",
    )


def _stack_padded_layers(block, layer_names: Sequence[str]) -> np.ndarray:
    """Stack a block's layers into a (layer, cell) array padded to the full block size, with 0 for missing cells."""
    layers = np.zeros((len(layer_names), BLOCK_EDGE, BLOCK_EDGE), np.int32)
    for layer, name in zip(layers, layer_names):
        cells = np.maximum(getattr(block, name), 0)
        layer[: block.block_height, : block.block_width] = cells.reshape(
            block.block_height, block.block_width
        )
    return layers.reshape(len(layer_names), -1)


def _build_patch(
    target_idx: np.ndarray,
    source_idx: np.ndarray,
    times: np.ndarray,
    colours: np.ndarray,
) -> dict:
    return {"places": target_idx, "times": times[source_idx]} | dict(
        zip(RGB_LAYERS, colours[:, source_idx])
    )


def _select_latest_cells(coats):
    """Select the latest observation for each cell of a target block, yielding one patch per contributing input patch.

    `coats` holds the block's candidate patches sorted by tile, so ties go to the smallest tile ID.
    """
    times = np.full(BLOCK_EDGE**2, _MISSING_TIME)
    colours = np.zeros((len(RGB_LAYERS), BLOCK_EDGE**2), np.int32)
    patch_ids, tiles = np.full(BLOCK_EDGE**2, -1), []
    for patch in coats:
        is_newer = patch.times > times[patch.places]
        update_idx = patch.places[is_newer]
        times[update_idx], patch_ids[update_idx] = patch.times[is_newer], len(tiles)
        colours[:, update_idx] = [getattr(patch, name)[is_newer] for name in RGB_LAYERS]
        tiles.append(patch.tile)
    for patch_id in np.unique(patch_ids[patch_ids >= 0]):
        cell_idx = np.flatnonzero(patch_ids == patch_id)
        yield {"tile": tiles[patch_id]} | _build_patch(
            cell_idx, cell_idx, times, colours
        )
