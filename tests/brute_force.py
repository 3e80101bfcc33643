"""Brute-force reference implementations of the raster algorithms, using {(row, col): value} dicts."""

from collections import defaultdict
from collections.abc import Callable

from scenelake.queries.shared_sql import build_statement
from tests.comparison import run_sql

NEIGHBOUR_OFFSETS_4 = ((0, 1), (1, 0), (0, -1), (-1, 0))
NEIGHBOUR_OFFSETS_8 = (*NEIGHBOUR_OFFSETS_4, (1, 1), (1, -1), (-1, 1), (-1, -1))


def fetch_rows(archive_dir: str, query: str) -> list[tuple]:
    """Run a query against the shared SQL relations and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(archive_dir, build_statement(query)).to_pylist()
    ]


def as_rasters(rows, key_length: int) -> dict[tuple, dict]:
    """Group rows of (key..., row, col, values...) by key; a single value is not wrapped in a tuple."""
    rasters = defaultdict(dict)
    for row in rows:
        position = tuple(row[key_length : key_length + 2])
        values = tuple(row[key_length + 2 :])
        assert position not in rasters[tuple(row[:key_length])]
        rasters[tuple(row[:key_length])][position] = (
            values[0] if len(values) == 1 else values
        )
    return dict(rasters)


def find_connected_regions(
    cells: dict, is_connected: Callable, offsets=NEIGHBOUR_OFFSETS_4
) -> list[set]:
    """Find the connected regions of a raster using breadth-first search."""
    unvisited, regions = set(cells), []
    while unvisited:
        region = [unvisited.pop()]
        for row, col in region:
            for neighbour in ((row + dy, col + dx) for dy, dx in offsets):
                if neighbour in unvisited and is_connected(
                    cells[row, col], cells[neighbour]
                ):
                    unvisited.remove(neighbour)
                    region.append(neighbour)
        regions.append(set(region))
    return regions


def extent(region: set) -> tuple:
    """Return the first cell's row and column, the cell count, the max row, and the min and max columns."""
    rows, cols = zip(*region)
    return *min(region), len(region), max(rows), min(cols), max(cols)


def fill_gaps_by_dilation(cells: dict, width: int, height: int) -> dict:
    """Iteratively fill gaps with the floored mean of known neighbours, and return (value, step) per filled cell."""
    known = {
        (row, col): value
        for (row, col), value in cells.items()
        if value and 0 <= row < height and col < width
    }
    gaps = {(row, col) for row in range(height) for col in range(width)} - set(cells)
    filled, step = {}, 0
    while True:
        step += 1
        neighbour_values = {
            gap: [
                known[neighbour]
                for dy, dx in NEIGHBOUR_OFFSETS_4
                if (neighbour := (gap[0] + dy, gap[1] + dx)) in known
            ]
            for gap in gaps
        }
        newly_filled = {
            gap: sum(values) // len(values)
            for gap, values in neighbour_values.items()
            if values
        }
        if not newly_filled:
            return filled
        known |= newly_filled
        gaps -= set(newly_filled)
        filled |= {gap: (value, step) for gap, value in newly_filled.items()}
