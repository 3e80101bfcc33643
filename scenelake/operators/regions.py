"""Connected-region labelling for rasters of any size.

Each block is labelled independently into local components, called *pieces*. Only the small graph of links across
block borders goes through `connected_components`, so the result has no seams and does not depend on the block size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import with_columns_evaluated_once, materialize, spread
from scenelake.functions.spectral import (
    CLASS_BAND,
    SPECTRUM,
    SPECTRUM_LAYERS,
    WATER,
    layer,
)
from scenelake.keys import BLOCK, SCENE
from scenelake.operators.blocks import (
    BLOCK_EDGE,
    BLOCK_EXTENT,
    pack_bands,
    pack_cells,
    position_at,
)
from scenelake.operators.components import connected_components, find_component_roots
from scenelake.operators.kernels import MISSING, map_rows
from scenelake.operators.lines import stack_scene_lines
from scenelake.operators.series import TILE_POSITION, Series, apply_over_time
from scenelake.session import SMALL_ARROW_BATCH_CONF, unless_set

REGION = ("first_row", "first_col")

# A node ID in the border graph encodes a position: the row in the upper 32 bits, twice the column in the lower 32.
# The lowest bit is 0 for the first cell of a piece and 1 for a contact point between two pieces.
_ROW_SHIFT = 32

_PIECES = "pieces array<int>, firsts array<struct<node: bigint, linked: int>>"
_LINK = ("node", "other")

_BANDS = len(SPECTRUM_LAYERS)
_LOWS, _HIGHS, _LEVELS = (
    [f"{kind}_{name}" for name in SPECTRUM_LAYERS] for kind in ("low", "high", "level")
)
_RANGE = ("node", *_LOWS, *_HIGHS)

# Parts of a split zone are connected across a block border when both blocks match on these keys.
_CONTACT = ("side", "zone", *_LEVELS)

_SIDES = ((0, 1), (1, 0))
_SIDES_AND_CORNERS = (*_SIDES, (1, 1), (1, -1))


def _reshape_with_halo(block, name: str = "cells") -> np.ndarray:
    return getattr(block, name).reshape(block.block_height + 2, block.block_width + 2)


@dataclass(frozen=True)
class RegionRule:
    """Connectivity rule over a block's values, including the halo, shaped (row, column) or (row, column, layer).

    `values` extracts the array from a block, and neighbours are connected where `alike(values, others)` is true.
    Each function in `measures` maps the array to one integer per position, excluding the halo.
    """

    alike: Callable = np.equal
    diagonal: bool = False
    values: Callable = _reshape_with_halo
    measures: Mapping[str, Callable] = field(default_factory=dict)


def label_regions(
    blocks: DataFrame,
    keys: Sequence[str],
    rule: RegionRule,
    edge: int = BLOCK_EDGE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per valid position, with its measures and `REGION` (the region's first cell in row-major order).

    `blocks` must have a halo of 1. `keys` identify a raster, and `keep` lists extra columns to pass through.
    """

    def kernel(block):
        values = rule.values(block)
        measurements = {
            name: measure(values).ravel() for name, measure in rule.measures.items()
        }
        yield _find_pieces(block, values, rule) | measurements

    added_ddl = ", ".join(
        [
            _PIECES,
            _struct_array_ddl("links", _LINK),
            *(f"{name} array<int>" for name in rule.measures),
        ]
    )
    labelled = _map_and_materialize(
        blocks, kernel, (*keys, *keep, *BLOCK_EXTENT), added_ddl
    )
    return _resolve_region_cells(
        labelled,
        labelled.select(*keys, F.inline("links")),
        keys,
        edge,
        [*rule.measures],
        keep,
    )


def find_water_bodies(lines: DataFrame, edge: int = BLOCK_EDGE) -> DataFrame:
    """Return size and extent of each tile's connected areas that are water in at least half of their clear observations."""

    def find_persistent_water(series: Series) -> DataFrame:
        is_persistent = 2 * F.count_if(F.col(layer(CLASS_BAND)) == WATER) >= F.count(
            "*"
        )
        return (
            series.observations()
            .groupBy(*TILE_POSITION)
            .agg(is_persistent.alias("lasting"))
            .filter("lasting")
        )

    water = apply_over_time(
        stack_scene_lines(lines, (CLASS_BAND,)), (CLASS_BAND,), find_persistent_water
    )
    blocks = pack_cells(
        water.withColumn("value", F.lit(WATER)), None, ["tile"], edge, halo=1
    )
    cells = label_regions(blocks, ["tile"], RegionRule(diagonal=True), edge)
    return cells.groupBy("tile", *REGION).agg(*_size_and_extent_aggs())


def segment_scenes(
    lines: DataFrame,
    max_step: float = 200.0,
    max_range: int = 1000,
    edge: int = BLOCK_EDGE,
    with_spectra: bool = False,
) -> DataFrame:
    """Segment scenes into spectrally homogeneous objects, returning the `REGION` of each position with data in all bands.

    4-connected neighbours are merged if their spectral distance is at most `max_step`, in stored units. An isolated
    cell, which has no such neighbour, joins the most similar one and uses that neighbour's spectrum as its effective
    spectrum. A resulting zone that spans more than `max_range` in any band, such as a smooth gradient, is split into
    connected parts within that limit. Both thresholds follow Soille, "Constrained connectivity for hierarchical
    image partitioning" (2008).

    Cells stay packed in blocks until after the last shuffle; only data that touches a block border is regrouped.
    """
    spectrum_layers = SPECTRUM_LAYERS if with_spectra else ()

    def split_zones(block):
        values = _merge_isolated_cells(block, max_step)
        parts = _split_zones_by_range(
            block, values, _find_pieces(block, values, _zone_rule(max_step)), max_range
        )
        yield parts | {
            name: values[1:-1, 1:-1, index].ravel()
            for index, name in enumerate(spectrum_layers)
        }

    blocks = pack_bands(lines, SPECTRUM, edge, halo=2)
    added_ddl = (
        f"{_struct_array_ddl('links', _LINK)}, {_struct_array_ddl('ranges', _RANGE)}"
    )
    with_ranges = _map_and_materialize(
        blocks,
        lambda block: [_find_links_and_ranges(block, max_step)],
        blocks.columns,
        added_ddl,
    )
    with_zones = _update_linked_blocks(
        with_ranges.drop("ranges"), _merge_zones_across_blocks(with_ranges, edge), SCENE
    )

    added_ddl = ", ".join(
        [
            _PIECES,
            _struct_array_ddl("links", ("node", *_CONTACT)),
            *(f"{name} array<int>" for name in spectrum_layers),
        ]
    )
    labelled = _map_and_materialize(
        with_zones, split_zones, (*SCENE, *BLOCK_EXTENT), added_ddl
    )
    contacts = labelled.select(*SCENE, F.inline("links")).groupBy(*SCENE, *_CONTACT)
    links = contacts.agg(
        F.min("node").alias("node"), F.max("node").alias("other")
    ).filter("node != other")
    return _resolve_region_cells(labelled, links, SCENE, edge, spectrum_layers)


def describe_segments(segments: DataFrame) -> DataFrame:
    """Return the size, extent and mean spectrum of each segment from `segment_scenes(..., with_spectra=True)`."""
    means = (F.avg(name).alias(name) for name in SPECTRUM_LAYERS)
    return segments.groupBy(*SCENE, *REGION).agg(*_size_and_extent_aggs(), *means)


def _merge_isolated_cells(block, max_step: float) -> np.ndarray:
    """Build the segmentation layers, with a halo of 1, from a block with a halo of 2.

    The layers are the cell's spectrum, its effective spectrum (for an isolated cell, that of its most similar
    neighbour), a tag that is unique within two cells, and the tag of its most similar 4-connected neighbour.
    """
    spectra = _stack_spectra(block)
    valid = (spectra > 0).all(axis=0)
    height, width = valid.shape
    # Compute the squared distance once per pair of neighbours and reuse it for both cells.
    vertical, horizontal = (
        np.square(np.diff(spectra, axis=axis), dtype=float).sum(axis=0)
        for axis in (1, 2)
    )
    vertical[~(valid[:-1] & valid[1:])] = horizontal[
        ~(valid[:, :-1] & valid[:, 1:])
    ] = np.inf
    sq_dists = np.stack(
        [
            vertical[:-1, 1:-1],
            horizontal[1:-1, :-1],
            horizontal[1:-1, 1:],
            vertical[1:, 1:-1],
        ]
    )
    cell_idx = np.arange(valid.size).reshape(valid.shape)[1:-1, 1:-1]
    nearest_idx = cell_idx + np.array([-width, -1, 1, width])[sq_dists.argmin(axis=0)]
    min_sq_dist = sq_dists.min(axis=0)
    effective_idx = np.where(
        np.isfinite(min_sq_dist) & (min_sq_dist > max_step**2), nearest_idx, cell_idx
    )
    rows = np.arange(height, dtype=np.int32)
    cols = np.arange(width, dtype=np.int32)
    tags = np.add.outer(
        (rows + block.row_offset % 3) % 3 * 3, (cols + block.col_offset % 3) % 3 + 1
    )
    layers = (
        spectra[:, 1:-1, 1:-1],
        spectra.reshape(_BANDS, -1).take(effective_idx, axis=1),
        tags.take([cell_idx, nearest_idx]),
    )
    # Keep each layer contiguous in memory, which makes operations across layers much faster.
    return np.concatenate(layers).transpose(1, 2, 0)


def _stack_spectra(block) -> np.ndarray:
    """Stack the bands of a block with a halo of 2 into a (band, row, column) array."""
    return np.stack([getattr(block, name) for name in SPECTRUM_LAYERS]).reshape(
        _BANDS, block.block_height + 4, -1
    )


def _find_links_and_ranges(block, max_step: float) -> dict:
    """Return the border `links` of a block with a halo of 2, and the spectral `ranges` of its linked pieces."""
    border_idx, _ = _find_shared_borders(
        block, (_stack_spectra(block)[:, 1:-1, 1:-1] > 0).all(axis=0)
    )
    if not border_idx.size:
        return {
            "links": np.empty((0, len(_LINK)), np.int64),
            "ranges": np.empty((0, len(_RANGE)), np.int64),
        }
    values = _merge_isolated_cells(block, max_step)
    found = _find_pieces(block, values, _zone_rule(max_step))
    return {
        "links": found["links"],
        "ranges": _compute_piece_ranges(found, values)[found["firsts"][:, 1] == 1],
    }


def _zone_rule(max_step: float) -> RegionRule:
    """Build the connectivity rule for the layers returned by `_merge_isolated_cells`."""

    def is_connected(cells: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        sq_dist = np.square(
            cells[..., :_BANDS] - neighbours[..., :_BANDS], dtype=float
        ).sum(axis=2)
        is_nearest = (cells[..., -1] == neighbours[..., -2]) | (
            cells[..., -2] == neighbours[..., -1]
        )
        return is_nearest | (sq_dist <= max_step**2)

    return RegionRule(is_connected)


def _effective_spectra(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the effective spectra from `_merge_isolated_cells` at the flat block indexes `places`, as (band, cell)."""
    return (
        values.transpose(2, 0, 1)[_BANDS : 2 * _BANDS, 1:-1, 1:-1]
        .reshape(_BANDS, -1)
        .take(places, axis=1)
    )


def _compute_piece_ranges(found: dict, values: np.ndarray) -> np.ndarray:
    """Return a `_RANGE` row for each piece in `found`: its node ID and per-band minimum and maximum."""
    valid_idx = np.flatnonzero(found["pieces"] != MISSING)
    group_idx = np.add.outer(
        np.arange(_BANDS), found["pieces"][valid_idx] * _BANDS
    ).ravel()
    spectra = _effective_spectra(values, valid_idx).ravel()
    highs = np.zeros(len(found["firsts"]) * _BANDS, spectra.dtype)
    np.maximum.at(highs, group_idx, spectra)
    lows = highs.copy()
    np.minimum.at(lows, group_idx, spectra)
    return np.column_stack(
        [found["firsts"][:, 0], lows.reshape(-1, _BANDS), highs.reshape(-1, _BANDS)]
    )


def _merge_zones_across_blocks(blocks: DataFrame, edge: int) -> DataFrame:
    """Return `zones` per block: each linked piece's first cell, its zone's first cell, and the zone's overall range."""
    pieces = connected_components(
        blocks.select(*SCENE, F.inline("links")), SCENE
    ).filter("node % 2 = 0")
    ranges = blocks.select(*SCENE, F.inline("ranges")).join(
        pieces.hint("merge"), [*SCENE, "node"]
    )
    range_aggs = [
        *(F.min(name).alias(name) for name in _LOWS),
        *(F.max(name).alias(name) for name in _HIGHS),
    ]
    piece_zones = pieces.join(
        ranges.groupBy(*SCENE, "component").agg(*range_aggs).hint("merge"),
        [*SCENE, "component"],
    )
    zones = F.collect_list(F.struct("node", "component", *_LOWS, *_HIGHS))
    return piece_zones.groupBy(*SCENE, *_node_to_block("node", edge)).agg(
        zones.alias("zones")
    )


def _split_zones_by_range(
    block, values: np.ndarray, found: dict, max_range: int
) -> dict:
    """Split the pieces in `found` whose zone spans more than `max_range` in any band.

    The result is structured like that of `_find_pieces`, but `links` holds border contacts (see `_CONTACT`),
    and unsplit zones already have their final region ID.
    """
    zones = _compute_piece_ranges(found, values)
    if block.zones is not None:
        zones[np.searchsorted(zones[:, 0], block.zones[:, 0])] = block.zones[:, 1:]
    zone_ids = zones[:, 0]
    lows = zones[:, 1:-_BANDS]
    highs = zones[:, -_BANDS:]
    exceeds_range = (highs - lows > max_range).any(axis=1)
    if not exceeds_range.any():
        resolved_firsts = np.column_stack([zone_ids, np.zeros_like(zone_ids)])
        return found | {
            "firsts": resolved_firsts,
            "links": np.empty((0, 1 + len(_CONTACT)), np.int64),
        }

    pieces = found["pieces"]
    valid_idx = np.flatnonzero(pieces != MISSING)
    piece_idx = pieces[valid_idx]
    # A cell's class is its zone and its quantization level in each band, all 1-based.
    classes = np.zeros((1 + _BANDS, pieces.size), np.int32)
    classes[0, valid_idx] = np.unique(zone_ids, return_inverse=True)[1][piece_idx] + 1
    classes[1:, valid_idx] = (
        _effective_spectra(values, valid_idx) - lows.T.take(piece_idx, axis=1)
    ) // (max_range + 1) + 1
    padded = np.zeros((len(classes), *values.shape[:2]), np.int32)
    padded[:, 1:-1, 1:-1] = classes.reshape(-1, block.block_height, block.block_width)
    same_class = RegionRule(lambda cells, neighbours: (cells == neighbours).all(axis=2))
    split_result = _find_pieces(block, padded.transpose(1, 2, 0), same_class)

    parts = split_result["pieces"]
    firsts = split_result["firsts"]
    unsplit_idx = valid_idx[~exceeds_range[piece_idx]]
    firsts[parts[unsplit_idx], 0] = zone_ids[pieces[unsplit_idx]]
    border_idx, side_ids = _find_shared_borders(
        block, (values[..., :_BANDS] > 0).all(axis=2)
    )
    needs_link = (exceeds_range & (found["firsts"][:, 1] == 1))[pieces[border_idx]]
    border_idx = border_idx[needs_link]
    side_ids = side_ids[needs_link]
    firsts[parts[border_idx], 1] = 1
    return split_result | {
        "links": np.column_stack(
            [
                firsts[parts[border_idx], 0],
                side_ids,
                zone_ids[pieces[border_idx]],
                classes[1:, border_idx].T,
            ]
        )
    }


def _find_shared_borders(block, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each side between valid block and halo cells, return the flat block index and a side ID both blocks share."""
    index = np.arange(valid.size).reshape(valid.shape)
    border_idx = np.concatenate(
        [index[1, 1:-1], index[-2, 1:-1], index[1:-1, 1], index[1:-1, -2]]
    )
    halo_idx = np.concatenate(
        [index[0, 1:-1], index[-1, 1:-1], index[1:-1, 0], index[1:-1, -1]]
    )
    both_valid = valid.take(border_idx) & valid.take(halo_idx)
    border_idx = border_idx[both_valid]
    halo_idx = halo_idx[both_valid]
    row, col = np.divmod(border_idx, valid.shape[1])
    return (row - 1) * block.block_width + col - 1, _encode_nodes(
        block, np.minimum(border_idx, halo_idx)
    ) + (abs(border_idx - halo_idx) > 1)


def _size_and_extent_aggs() -> list[Column]:
    return [
        F.count("*").alias("cell_count"),
        F.max("row_no").alias("max_row"),
        F.min("col_no").alias("min_col"),
        F.max("col_no").alias("max_col"),
    ]


def _struct_array_ddl(name: str, fields: Sequence[str]) -> str:
    """Return the DDL for an array-of-structs column that a kernel emits as an integer matrix."""
    return (
        f"{name} array<struct<{', '.join(f'{column}: bigint' for column in fields)}>>"
    )


def _map_and_materialize(
    blocks: DataFrame, kernel: Callable, keep: Sequence[str], added_ddl: str
) -> DataFrame:
    """Run `map_rows` and materialize the result, using small Arrow batches unless configured otherwise."""
    with unless_set(blocks.sparkSession, SMALL_ARROW_BATCH_CONF):
        return materialize(map_rows(blocks, kernel, keep, added_ddl))


def _resolve_region_cells(
    labelled: DataFrame,
    links: DataFrame,
    keys: Sequence[str],
    edge: int,
    measures: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Merge the pieces connected by `links` and explode the `labelled` blocks into the `label_regions` output format."""
    with_merges = _update_linked_blocks(
        labelled, _build_merge_maps(connected_components(links, keys), keys, edge), keys
    )
    region_expr = "coalesce(IF(first.linked = 1, try_element_at(merges, first.node), NULL), first.node)"
    merged = with_columns_evaluated_once(
        with_merges,
        F.expr(f"transform(firsts, first -> {region_expr})").alias("regions"),
    )
    merged = merged.withColumn(
        "region", F.expr("transform(pieces, piece -> regions[piece])")
    )
    cells = merged.select(
        *keys, *keep, *BLOCK_EXTENT, F.posexplode(F.arrays_zip("region", *measures))
    )
    return cells.filter("col.region IS NOT NULL").select(
        *keys,
        *keep,
        *position_at("pos"),
        *(
            index.alias(name)
            for index, name in zip(_node_to_position("col.region"), REGION)
        ),
        *(f"col.{name}" for name in measures),
    )


def _update_linked_blocks(
    blocks: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each block's `links` with its row from `updates`. Unlinked blocks have no update and skip the shuffle."""
    linked, unlinked = (
        blocks.filter(f"size(links) {op} 0").drop("links") for op in (">", "=")
    )
    updated = spread(linked, *keys, *BLOCK).join(
        updates.hint("shuffle_hash"), [*keys, *BLOCK], "left"
    )
    return updated.unionByName(unlinked, allowMissingColumns=True)


def _build_merge_maps(
    components: DataFrame, keys: Sequence[str], edge: int
) -> DataFrame:
    """Build a per-block map from each piece's first cell to its region's first cell, where the two differ."""
    merged_pieces = components.filter("node % 2 = 0 AND node != component").groupBy(
        *keys, *_node_to_block("node", edge)
    )
    return merged_pieces.agg(
        F.expr("map_from_entries(collect_list((node, component))) AS merges")
    )


def _node_to_block(node: str, edge: int) -> list[Column]:
    return [
        F.floor(index / edge).cast("int").alias(name)
        for index, name in zip(_node_to_position(node), BLOCK)
    ]


def _encode_nodes(block, at: np.ndarray) -> np.ndarray:
    """Encode cells as node IDs. `at` holds indexes into the flattened block, including its halo."""
    row, col = np.divmod(at, block.block_width + 2)
    return ((block.row_offset - 1 + row) << _ROW_SHIFT) + 2 * (
        block.col_offset - 1 + col
    )


def _node_to_position(node: str) -> tuple[Column, Column]:
    return F.expr(f"int(shiftright({node}, {_ROW_SHIFT}))"), F.expr(
        f"int(pmod({node}, {1 << _ROW_SHIFT}) div 2)"
    )


def _find_neighbour_links(
    values: np.ndarray, valid: np.ndarray, rule: RegionRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoints of each link between neighbours, as indexes into the flattened block, including its halo."""
    height, width = valid.shape
    index = np.arange(valid.size).reshape(valid.shape)
    sources, destinations = [], []
    for row_step, col_step in _SIDES_AND_CORNERS if rule.diagonal else _SIDES:
        src = np.s_[: height - row_step, max(0, -col_step) : width - max(0, col_step)]
        dst = np.s_[row_step:, max(0, col_step) : width - max(0, -col_step)]
        linked = index[src][
            valid[src] & valid[dst] & rule.alike(values[src], values[dst])
        ]
        sources.append(linked)
        destinations.append(linked + row_step * width + col_step)
    return np.concatenate(sources), np.concatenate(destinations)


def _find_pieces(block, values: np.ndarray, rule: RegionRule) -> dict:
    """Label the connected components (pieces) within one block.

    In the result, `pieces` holds each position's piece index, `firsts` each piece's first cell and whether
    it is linked to another block, and `links` the block's edges in the border graph.
    """
    height, width = values.shape[:2]
    valid = (values > 0).reshape(height, width, -1).all(axis=2)
    src, dst = _find_neighbour_links(values, valid, rule)

    # Local indexes cover only the block's own cells; halo cells get -1.
    interior = np.arange(valid.size).reshape(valid.shape)[1:-1, 1:-1].ravel()
    local_idx = np.full(valid.size, -1)
    local_idx[interior] = np.arange(interior.size)
    src_local = local_idx[src]
    dst_local = local_idx[dst]
    is_internal = (src_local >= 0) & (dst_local >= 0)
    roots = find_component_roots(
        interior.size, src_local[is_internal], dst_local[is_internal]
    )
    is_valid = valid.ravel()[interior]
    is_root = is_valid & (roots == np.arange(interior.size))

    # The blocks on both sides of a border see the same link and derive its ID from its first cell.
    crosses_border = (src_local >= 0) != (dst_local >= 0)
    linked_roots = interior[roots[np.maximum(src_local, dst_local)[crosses_border]]]
    return {
        "pieces": np.where(is_valid, is_root.cumsum()[roots] - 1, MISSING),
        "firsts": np.stack(
            [
                _encode_nodes(block, interior[is_root]),
                np.isin(interior[is_root], linked_roots),
            ],
            axis=1,
        ),
        "links": np.stack(
            [
                _encode_nodes(block, linked_roots),
                _encode_nodes(block, src[crosses_border]) + 1,
            ],
            axis=1,
        ),
    }
