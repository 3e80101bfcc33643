"""Parcel operators: spatial scene search, raster masks and zonal statistics."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import materialize, parallelism
from scenelake.functions.spectral import (
    CLASS_BAND,
    RED,
    VEGETATION_BANDS,
    is_clear,
    layer,
    ndvi,
)
from scenelake.functions.utm import arrays_to_degrees, in_utm_range
from scenelake.keys import BLOCK, POSITION, SCENE
from scenelake.operators.blocks import BLOCK_EDGE, BLOCK_EXTENT, pack_bands, position_at
from scenelake.operators.boxes import join_overlapping
from scenelake.operators.grids import (
    GRID,
    block_boxes,
    distinct_grids,
    expand_to_rasters,
    get_latest_georeferenced,
    placed,
    with_footprint,
)
from scenelake.operators.joins import join_salted
from scenelake.operators.kernels import map_rows, memoize

_EDGE_BATCH_SIZE = 128


def filter_valid_parcels(parcels: DataFrame) -> DataFrame:
    """Keep parcels whose ring has at least three vertices, all in UTM range, and add their bounding box as `extent`."""
    is_valid = (F.size("ring") >= 3) & F.forall(
        "ring", lambda vertex: in_utm_range(vertex.lon, vertex.lat)
    )
    extent_expr = """struct(array_min(ring.lon) AS west, array_min(ring.lat) AS south,
                       array_max(ring.lon) AS east, array_max(ring.lat) AS north) AS extent"""
    return parcels.filter(is_valid).selectExpr("parcel_id", "ring", extent_expr)


def search_scenes(parcels: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match parcels to scenes by bounding box intersection. `covers` is true if the scene's box contains the parcel's."""
    rasters = placed(profiles, RED)
    footprints = with_footprint(distinct_grids(rasters))
    overlaps = join_overlapping(
        filter_valid_parcels(parcels).drop("ring"), "extent", footprints, "box"
    )
    covers_expr = """box.west <= extent.west AND extent.east <= box.east
                AND box.south <= extent.south AND extent.north <= box.north"""
    matches = overlaps.selectExpr("parcel_id", *GRID, f"{covers_expr} AS covers")
    return expand_to_rasters(matches, rasters, ("parcel_id", *GRID)).select(
        "parcel_id", *SCENE, "covers"
    )


def build_parcel_masks(
    parcels: DataFrame, grids: DataFrame, edge: int = BLOCK_EDGE
) -> DataFrame:
    """Build a mask for each parcel and block of `grids`, which is the output of `distinct_grids`.

    `places` holds the flat indices of the block's cells whose centres are inside the ring (even-odd rule).
    Empty masks are omitted.
    """
    overlaps = join_overlapping(
        filter_valid_parcels(parcels), "extent", block_boxes(grids, edge), "box"
    )
    pairs = overlaps.select("parcel_id", "ring", *GRID, "grid", *BLOCK_EXTENT)
    # Range partitioning colocates a block's parcels, so its centres are projected once, but can still split a skewed block.
    sort_keys = (*GRID, *BLOCK, "parcel_id")
    pairs = pairs.repartitionByRange(
        parallelism(pairs.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    get_centres = memoize(_sort_centres_by_latitude, size=1)

    def compute_mask(pair):
        lon, lat, cell_idx = get_centres(
            pair.grid,
            pair.row_offset,
            pair.col_offset,
            pair.block_height,
            pair.block_width,
        )
        if (covered_idx := cell_idx[_points_in_ring(pair.ring, lon, lat)]).size:
            yield {"places": np.sort(covered_idx)}

    return map_rows(
        pairs, compute_mask, ("parcel_id", *GRID, *BLOCK_EXTENT), "places array<int>"
    )


def covered_positions(masks: DataFrame) -> DataFrame:
    """Explode `build_parcel_masks` output to one row per covered `row_no` and `col_no`."""
    return masks.withColumn("place", F.explode("places")).select(
        "*", *position_at("place")
    )


def covered_cells(
    scene_masks: DataFrame,
    lines: DataFrame,
    bands: Sequence[str],
    edge: int = BLOCK_EDGE,
) -> DataFrame:
    """Return the `covered_positions` of per-scene masks, with a cell value or null for each of `bands`.

    Masks are joined to whole blocks and must use the same `edge`. The join is salted to distribute blocks
    with many parcels across tasks.
    """
    join_keys = (*SCENE, *BLOCK)
    layers = list(map(layer, bands))
    # A block's width comes from its lines and may differ from the profile used to build the masks.
    blocks = pack_bands(lines, bands, edge).selectExpr(
        *join_keys, "block_width AS stride", *layers
    )
    cells = covered_positions(
        join_salted(scene_masks, blocks, join_keys, ["parcel_id"], "left")
    )
    cell_idx = F.expr(
        "IF(col_no - col_offset < stride, (row_no - row_offset) * stride + col_no - col_offset, NULL)"
    )
    return cells.withColumns({name: F.get(name, cell_idx) for name in layers})


def rasterize(
    parcels: DataFrame, profiles: DataFrame, edge: int = BLOCK_EDGE
) -> DataFrame:
    """Rasterize parcels onto each tile's latest grid, with the parcel count and smallest ID per covered position."""
    masks = build_parcel_masks(
        parcels, distinct_grids(get_latest_georeferenced(profiles, RED)), edge
    )
    return (
        covered_positions(masks)
        .groupBy("tile", *POSITION)
        .agg(
            F.min("parcel_id").alias("parcel_id"),
            F.count("*").cast("int").alias("parcel_count"),
        )
    )


def zonal_vegetation(
    parcels: DataFrame, lines: DataFrame, profiles: DataFrame, edge: int = BLOCK_EDGE
) -> DataFrame:
    """Compute the covered cell count, clear observation count and NDVI statistics per parcel and scene."""
    rasters = placed(profiles, RED)
    masks = materialize(build_parcel_masks(parcels, distinct_grids(rasters), edge))
    scene_masks = expand_to_rasters(masks, rasters, ("parcel_id", *BLOCK))
    cells = covered_cells(scene_masks, lines, (CLASS_BAND, *VEGETATION_BANDS), edge)
    return (
        cells.withColumn("ndvi", F.when(is_clear(), ndvi()))
        .groupBy("parcel_id", *SCENE)
        .agg(
            F.count("*").alias("cell_count"),
            F.count("ndvi").alias("observed_count"),
            F.avg("ndvi").alias("mean_ndvi"),
            F.min("ndvi").alias("min_ndvi"),
            F.max("ndvi").alias("max_ndvi"),
        )
    )


def _sort_centres_by_latitude(
    grid, row_offset: int, col_offset: int, height: int, width: int
):
    """Return the longitudes, latitudes and flat indices of a block's cell centres, sorted from south to north."""
    x = grid.x0 + grid.dx * (np.arange(col_offset, col_offset + width) + 0.5)
    y = grid.y0 + grid.dy * (np.arange(row_offset, row_offset + height) + 0.5)
    lon, lat = arrays_to_degrees(x, y[:, None], grid.epsg)
    cell_idx = np.argsort(lat, axis=None)
    return lon.take(cell_idx), lat.take(cell_idx), cell_idx


def _points_in_ring(ring: np.ndarray, lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Test whether each point is inside a ring by ray casting. Edges are batched to bound memory use on long rings."""
    start, end = ring, np.roll(ring, -1, axis=0)
    is_inside = np.zeros(lon.size, bool)
    for offset in range(0, len(ring), _EDGE_BATCH_SIZE):
        batch = slice(offset, offset + _EDGE_BATCH_SIZE)
        np.logical_xor.at(
            is_inside, _find_ray_crossings(start[batch], end[batch], lon, lat), True
        )
    return is_inside


def _find_ray_crossings(
    start: np.ndarray, end: np.ndarray, lon: np.ndarray, lat: np.ndarray
) -> np.ndarray:
    """Return each point's index once per edge that its eastward ray crosses.

    Each edge is tested only against points within its latitude range. Points must be sorted by latitude.
    """
    ranks = lat.searchsorted(start[:, 1]), lat.searchsorted(end[:, 1])
    first_idx = np.minimum(*ranks)
    counts = np.abs(ranks[0] - ranks[1])
    edge_idx = np.repeat(np.arange(len(start)), counts)
    point_idx = (
        np.arange(edge_idx.size) + (first_idx + counts - counts.cumsum())[edge_idx]
    )
    (lon0, lat0), (lon1, lat1) = start[edge_idx].T, end[edge_idx].T
    return point_idx[
        lon[point_idx] < lon0 + (lat[point_idx] - lat0) * (lon1 - lon0) / (lat1 - lat0)
    ]
