"""Test connected components, water bodies, polygons and segments against flood-fill reference implementations."""

import math
import operator
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scenelake.functions.spectral import SPECTRUM_LAYERS
from scenelake.limits import EDGES_PER_TASK
from scenelake.operators import regions
from scenelake.operators.components import connected_components, find_component_roots
from scenelake.operators.polygons import polygonize_classes
from scenelake.operators.regions import (
    describe_segments,
    segment_scenes,
    find_water_bodies,
)
from scenelake.queries import land_surface
from scenelake.queries.shared_sql import IN_BOUNDS
from scenelake.session import unless_set
from tests.brute_force import (
    NEIGHBOUR_OFFSETS_8,
    as_rasters,
    extent,
    fetch_rows,
    find_connected_regions,
)
from tests.comparison import assert_same_rows
from tests.made_up import SPECTRAL_BANDS, frame, make_raster_lines, make_raster_profile
from tests.plans import plans_run


def reference_component_labels(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_component_root_is_smallest_node(edges):
    labels = find_component_roots(30, *np.array(edges, int).reshape(-1, 2).T)
    expected = reference_component_labels(edges)
    assert labels.tolist() == [expected.get(node, node) for node in range(30)]


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_components_of_chain_star_and_sparse_graphs(spark, edges_per_task):
    rng = np.random.default_rng(1)
    graphs = {
        "chain": list(pairwise(range(200))),
        "pair": [(9, 4)],
        "star": [(500, leaf) for leaf in range(300)] * 2,
        "sparse": [(7, 7), *map(tuple, rng.integers(0, 300, (150, 2)).tolist())],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    with unless_set(spark, {EDGES_PER_TASK.key: str(edges_per_task)}):
        actual = connected_components(
            spark.createDataFrame(rows, "graph string, node long, other long"),
            ["graph"],
        )
    expected = [
        (name, *label)
        for name, edges in graphs.items()
        for label in reference_component_labels(edges).items()
    ]
    assert sorted(actual.select("graph", "node", "component").collect()) == sorted(
        expected
    )


def test_long_chain_contracts_to_one_component_across_partitions(spark):
    nodes = [f"T{i:05}" for i in range(3000)]
    edges = spark.createDataFrame(list(pairwise(nodes)), "node string, other string")
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert sorted(connected_components(edges).collect()) == [
            (node, nodes[0]) for node in nodes
        ]


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "node long, other long")
    ).isEmpty()


def test_water_bodies(spark, archive_dir):
    persistent_water_sql = "SELECT tile, row_no, col_no, 6 FROM clear GROUP BY ALL HAVING avg((scl = 6)::INT) >= 0.5"
    tiles = as_rasters(fetch_rows(archive_dir, persistent_water_sql), 1)
    expected = [
        (*tile, *extent(body))
        for tile, cells in tiles.items()
        for body in find_connected_regions(cells, operator.eq, NEIGHBOUR_OFFSETS_8)
    ]
    assert sorted(land_surface.water_bodies(spark, archive_dir).collect()) == sorted(
        expected
    )


def test_river_spanning_many_blocks_is_one_water_body(spark):
    river = np.full((41, 30), 4)
    river[::2, 1:-1] = river[1::4, -1] = river[3::4, 0] = 6
    lines = frame(spark, "raster_lines", make_raster_lines(river, "SCL"))
    assert find_water_bodies(lines, edge=4).collect() == [
        ("T32UAA", 0, 1, (river == 6).sum(), 40, 0, 29)
    ]


def test_regions_are_independent_of_block_size(awkward):
    assert_same_rows(
        find_water_bodies(awkward.lines, edge=5), find_water_bodies(awkward.lines)
    )
    segments = [
        segment_scenes(awkward.lines, edge=block_size, with_spectra=True)
        for block_size in (7, 128)
    ]
    assert_same_rows(*segments)
    assert_same_rows(
        polygonize_classes(awkward.lines, awkward.profiles, edge=6),
        polygonize_classes(awkward.lines, awkward.profiles),
    )


def test_segments_are_connected_and_features_match_their_cells(spark, archive_dir):
    spectra_sql = "SELECT * EXCLUDE (scl) FROM stack WHERE b02 > 0 AND b03 > 0 AND b04 > 0 AND b8a > 0 AND b11 > 0"
    scenes = as_rasters(fetch_rows(archive_dir, spectra_sql), 2)
    segments = defaultdict(dict)
    for row in land_surface.image_segments(spark, archive_dir).collect():
        segments[*row[:2], *row[4:]][row[2:4]] = scenes[row[:2]].pop(row[2:4])
    assert (
        not any(scenes.values())
        and len(segments) < sum(map(len, segments.values())) / 2
    )
    expected_features = []
    for (*scene, first_row, first_col), cells in segments.items():
        assert (
            min(cells) == (first_row, first_col)
            and len(find_connected_regions(cells, lambda *_: True)) == 1
        )
        expected_features.append(
            (*scene, *extent(set(cells)), *np.mean(list(cells.values()), axis=0))
        )
    assert sorted(
        land_surface.segment_features(spark, archive_dir).collect()
    ) == sorted(expected_features)


def compute_segment_labels(spark, spectra: np.ndarray) -> np.ndarray:
    """Segment a (band, row, column) array and label each cell with its segment's `first_row * 1000 + first_col`."""
    lines = [
        line
        for band, cells in zip(SPECTRAL_BANDS, spectra)
        for line in make_raster_lines(cells, band)
    ]
    rows = sorted(
        segment_scenes(frame(spark, "raster_lines", lines), edge=16).collect()
    )
    return np.reshape(
        [row.first_row * 1000 + row.first_col for row in rows], spectra.shape[1:]
    )


def test_gradual_ramp_is_split_into_segments_of_bounded_range(spark):
    ramp = np.tile(np.arange(100, 10_100, 80), (5, 3, 1))
    segments = compute_segment_labels(spark, ramp)
    assert [
        np.ptp(ramp[0][segments == label]) <= 1000 for label in np.unique(segments)
    ] == [True] * 10


def test_wide_range_zones_are_split_across_blocks_without_cell_level_shuffle(spark):
    rows, cols = np.indices((40, 45))
    cone = 100 + 80 * (abs(rows - 17) + abs(cols - 23))
    lines = frame(
        spark,
        "raster_lines",
        [line for band in SPECTRAL_BANDS for line in make_raster_lines(cone, band)],
    )
    with plans_run(spark) as plans:
        actual = describe_segments(
            segment_scenes(lines, edge=8, with_spectra=True)
        ).collect()
    rings = find_connected_regions(
        dict(np.ndenumerate((cone - 100) // 1001)), operator.eq
    )
    expected = [
        (*extent(ring), *[np.mean([cone[cell] for cell in ring])] * 5) for ring in rings
    ]
    assert sorted(row[2:] for row in actual) == sorted(expected)
    assert plans and not [
        plan for plan in plans if re.search(r"hashpartitioning\(.*\bcol_no#", plan)
    ]


def make_block(cells: np.ndarray) -> SimpleNamespace:
    """Build a block that uses `cells` for every band. `cells` must include a 2-cell halo."""
    height, width = np.subtract(cells.shape, 4)
    layers = dict.fromkeys(SPECTRUM_LAYERS, cells.astype(np.int32).ravel())
    return SimpleNamespace(
        row_offset=0, col_offset=0, block_height=height, block_width=width, **layers
    )


def test_merging_isolated_cells_does_not_copy_block_per_neighbour():
    block = make_block(np.random.default_rng(0).integers(1, 3000, (132, 132)))
    tracemalloc.start()
    try:
        regions._merge_isolated_cells(block, 200.0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 * sum(
        getattr(block, name).nbytes for name in SPECTRUM_LAYERS
    )


def test_skips_link_search_for_block_without_neighbours(monkeypatch):
    assert (
        len(
            regions._find_links_and_ranges(make_block(np.full((12, 12), 500)), 200.0)[
                "links"
            ]
        )
        == 4 * 8
    )
    monkeypatch.setattr(
        regions, "_find_pieces", lambda *_: pytest.fail("the block was divided")
    )
    actual = regions._find_links_and_ranges(
        make_block(np.pad(np.full((8, 8), 500), 2)), 200.0
    )
    assert len(actual["links"]) == len(actual["ranges"]) == 0


def test_segmentation_recovers_fields_despite_noise_and_outliers(spark):
    fields = np.kron([[0, 1, 2], [3, 4, 5]], np.ones((15, 15), int))
    spectra = (
        np.random.default_rng(0)
        .normal(800 + 500 * fields, 35, (5, *fields.shape))
        .astype(int)
    )
    spectra[:, 7::15, 1::15] = 9000
    np.testing.assert_array_equal(
        compute_segment_labels(spark, spectra), fields // 3 * 15_000 + fields % 3 * 15
    )


def parse_wkt_rings(wkt: str, x0: float, y0: float) -> list[list[tuple]]:
    """Parse a WKT polygon into rings of (row, col) vertices on a 60 m grid."""
    rings = (
        [map(float, point.split()) for point in ring.split(",")]
        for ring in re.findall(r"\(([^()]+)\)", wkt)
    )
    return [
        [(round((y0 - y) / 60), round((x - x0) / 60)) for x, y in ring]
        for ring in rings
    ]


def enclosed(ring: list[tuple]) -> set:
    """Return the cells inside a ring, asserting that it is closed and does not touch or cross itself."""
    assert ring[0] == ring[-1]
    visits, crossings = Counter(), []
    for (row, col), (next_row, next_col) in pairwise(ring):
        assert (row == next_row) != (col == next_col)
        d_row, d_col = np.sign(next_row - row), np.sign(next_col - col)
        visits.update(
            (row + d_row * step, col + d_col * step)
            for step in range(abs(next_row - row + next_col - col))
        )
        crossings += [
            (scanline, col)
            for scanline in range(min(row, next_row), max(row, next_row))
        ]
    assert set(visits.values()) == {1}
    crossings.sort()
    return {
        (row, col)
        for (row, left), (_, right) in zip(crossings[::2], crossings[1::2])
        for col in range(left, right)
    }


def test_class_polygons_cover_exactly_their_regions(spark, archive_dir):
    latest_scl_sql = "FROM placed WHERE band = 'SCL' QUALIFY acquired_at = max(acquired_at) OVER (PARTITION BY tile)"
    valid_sql = f"FROM cells JOIN ({latest_scl_sql}) USING (tile, acquired_at, band) WHERE value > 0 AND {IN_BOUNDS}"
    rasters = as_rasters(
        fetch_rows(
            archive_dir,
            f"SELECT tile, acquired_at, c, f, row_no, col_no, value {valid_sql}",
        ),
        4,
    )
    polygons = {
        row[:3]: row
        for row in land_surface.class_polygons(spark, archive_dir).collect()
    }
    for (tile, acquired_at, x0, y0), cells in rasters.items():
        for region in find_connected_regions(cells, operator.eq):
            polygon = polygons.pop((tile, *min(region)))
            exterior, *holes = rings = parse_wkt_rings(polygon.outline, x0, y0)
            perimeter = sum(
                math.dist(*side) for ring in rings for side in pairwise(ring)
            )
            assert polygon[3:8] == (
                acquired_at,
                cells[min(region)],
                len(region),
                3600 * len(region),
                60 * perimeter,
            )
            assert enclosed(exterior).difference(*map(enclosed, holes)) == region
    assert not polygons


def test_holes_touching_at_corner_remain_separate_rings(spark):
    cells = [[0, 4, 4, 4], [4, 5, 4, 4], [4, 4, -1, 4], [4, 4, 4, 4]]
    lines = frame(spark, "raster_lines", make_raster_lines(cells, "SCL"))
    profiles = frame(
        spark, "raster_profiles", [make_raster_profile(4, 4, "SCL", x=0.0, y=0.0)]
    )
    (polygon,) = polygonize_classes(lines, profiles, edge=2).filter("scl = 4").collect()
    _, *holes = parse_wkt_rings(polygon.outline, 0, 0)
    assert list(map(enclosed, holes)) == [{(1, 1)}, {(2, 2)}]
