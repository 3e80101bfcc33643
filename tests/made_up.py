"""Synthetic test data. All names, locations, images and corrupt records are made up for the tests."""

import functools
import math
import struct
import zlib
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scenelake.functions.utm import arrays_to_degrees, arrays_to_utm
from scenelake.sources import archive

TIMESTAMP_TYPE = pa.timestamp("us")
_RASTER_KEY_FIELDS = {
    "tile": pa.string(),
    "acquired_at": TIMESTAMP_TYPE,
    "band": pa.string(),
}
SCHEMAS = {
    "raw_files": {"prefix": pa.string(), "file_name": pa.string()},
    "file_events": {
        "event_id": pa.int64(),
        "path": pa.string(),
        "event_type": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
    },
    "raster_profiles": {
        **_RASTER_KEY_FIELDS,
        "resolution": pa.string(),
        "crs": pa.string(),
        "geotransform": pa.struct({term: pa.float64() for term in "abcdef"}),
        "width": pa.int32(),
        "height": pa.int32(),
        "dtype": pa.string(),
    },
    "raster_lines": {
        **_RASTER_KEY_FIELDS,
        "row_no": pa.int32(),
        "cells": pa.list_(pa.int32()),
    },
    "tiff_files": {
        "path": pa.string(),
        "modified_at": TIMESTAMP_TYPE,
        "size_bytes": pa.int64(),
        "content": pa.binary(),
    },
    "ground_points": {
        "point_id": pa.int64(),
        "lon": pa.float64(),
        "lat": pa.float64(),
        "observed_at": TIMESTAMP_TYPE,
        "land_cover": pa.string(),
        "remark": pa.string(),
    },
    "parcels": {
        "parcel_id": pa.int64(),
        "parcel_name": pa.string(),
        "ring": pa.list_(pa.struct({"lon": pa.float64(), "lat": pa.float64()})),
    },
    "band_specs": {
        "band": pa.string(),
        "kind": pa.string(),
        "resolutions": pa.list_(pa.string()),
    },
}

NOON = datetime(2025, 6, 1, 12)
SPECTRAL_BANDS = ("B02", "B03", "B04", "B8A", "B11")

# DST edge cases: in Berlin, the second timestamp does not exist and the fourth is ambiguous.
DATES = [
    datetime(2024, 2, 29, 10, 0, 1),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 3, 31, 23, 59, 59),
    datetime(2024, 10, 27, 2, 30),
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 1, 1),
    datetime(2025, 7, 14, 9, 15),
]

# Tile, UTM zone EPSG code, longitude and latitude of the top-left corner, width, height and scene count.
TILE_LOCATIONS = [
    ("T32UAA", 32632, 11.99, 52.0, 24, 20, 7),
    ("T33UAA", 32633, 12.001, 51.997, 22, 18, 7),
    ("T33UAB", 32633, 12.015, 51.992, 16, 15, 3),
    ("T33UAC", 32633, 12.015, 51.992, 16, 15, 3),
    ("T31NAA", 32631, 2.96, 0.04, 150, 135, 1),
    ("T19FAA", 32719, -71.9, -54.0, 270, 9, 2),
    ("T33XAA", 32633, 20.5, 79.0, 10, 135, 1),
    ("T60KAA", 32760, 179.993, -17.0, 20, 12, 2),
    ("T01KAA", 32701, -180.004, -17.002, 20, 12, 2),
    ("T35TAA", 32635, 27.0, 45.0, 1, 1, 4),
    ("o'dd tïle", 32635, 26.0, 44.0, 9, 7, 3),
]

EDGE_CASE_FILE_NAMES = [
    None,
    "",
    "/",
    "folder/",
    ".hidden",
    "..",
    "ends.",
    "no_suffix",
    "two.dots.jp2",
    "T32UAA_20240229T100001_B04_60m.jp2\n",
    "T32UAA_20240229T100001_B04_60m.jp2\n\n",
    "T32UAA_20240229T100001_B04_60m.jp2\r\n",
    "T32UAA_20240229T100001_B04_60m.jp2\u2028",
    " T32UAA_20240229T100001_B04_60m.jp2",
    "T32UAA_20240229T100001_B04_60m.JP2",
    "T32UAA_20240229T100001_B04_60m.tif",
    "T32UAA_20240229T100001_B04_60M.jp2",
    "T32UAA_20240229T100001_B04_30m.jp2",
    "T32UAA_20240229T100001_B99_60m.jp2",
    "t32uaa_20240229T100001_B04_60m.jp2",
    "again/T32UAA_20240229T100001_B04_60m.jp2",
    "T32UAA_\uff120240229T100001_B04_60m.jp2",
    "T32UAA_20250229T100001_B04_60m.jp2",
    "T32UAA_20241301T100001_B03_60m.jp2",
    "T32UAA_20240229T240000_B03_60m.jp2",
    "T99ZZZ_20240229T100060_B02_60m.jp2",
    "T99ZZZ_00000101T000000_B02_60m.jp2",
    "X_00010101T000000_B02_60m.jp2",
    "X_15821010T000000_B02_60m.jp2",
    "X_99991231T235959_B02_60m.jp2",
    "\U0001f6f0.jp2",
    "x" * 5000,
]


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named archive table."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with the schema of the named archive table."""
    return spark.createDataFrame(table(name, rows), archive.SCHEMAS[name])


def write_archive(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each archive table as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def make_raster_lines(
    cells, band: str = "B04", tile: str = "T32UAA", at: datetime = NOON
) -> list[tuple]:
    """Build `raster_lines` rows from a 2D array, converting negative values to null."""
    return [
        (tile, at, band, row, [None if cell < 0 else int(cell) for cell in line])
        for row, line in enumerate(cells)
    ]


def make_raster_profile(
    width,
    height,
    band="B04",
    tile="T32UAA",
    at=NOON,
    epsg=32632,
    x=600000.0,
    y=5800000.0,
    size=60.0,
):
    """Build a `raster_profiles` row for a georeferenced raster."""
    return (
        tile,
        at,
        band,
        f"{size:.0f}m",
        f"EPSG:{epsg}",
        (size, 0.0, x, 0.0, -size, y),
        width,
        height,
        "uint16",
    )


def make_random_cells(
    height: int, width: int, layers: int = 1, dtype: str = "uint16"
) -> np.ndarray:
    """Generate a random (row, column, layer) array, seeded by its size for reproducibility."""
    rng = np.random.default_rng(height * width)
    return rng.integers(
        0, np.iinfo(dtype).max, (height, width, layers), dtype, endpoint=True
    )


def make_tiff_bytes(
    cells,
    order="<",
    strip=None,
    tile=None,
    deflate=False,
    predictor=False,
    place=None,
    extra=None,
) -> bytes:
    """Encode (row, column, layer) cells as a TIFF with a trailing IFD; `place` is (EPSG code, x, y, cell size)."""
    height, width, layers = cells.shape
    rows, cols = (tile, tile) if tile else (strip or height, width)
    padded = np.pad(
        cells,
        ((0, -height % rows if tile else 0), (0, -width % cols), (0, 0)),
        constant_values=7,
    )
    segments = []
    for top in range(0, height, rows):
        for left in range(0, width, cols):
            chunk = padded[top : top + rows, left : left + cols].copy()
            if predictor:
                chunk[:, 1:] -= chunk[:, :-1].copy()
            data = chunk.astype(chunk.dtype.newbyteorder(order)).tobytes()
            segments.append(zlib.compress(data) if deflate else data)
    sizes = [len(segment) for segment in segments]
    offsets = [8 + sum(sizes[:index]) for index in range(len(sizes))]
    tags = {
        256: ("I", [width]),
        257: ("H", [height]),
        258: ("H", [8 * cells.itemsize] * layers),
        277: ("H", [layers]),
    }
    tags |= {259: ("H", [8 if deflate else 1]), 317: ("H", [2 if predictor else 1])}
    if tile:
        tags |= {
            322: ("H", [tile]),
            323: ("H", [tile]),
            324: ("I", offsets),
            325: ("I", sizes),
        }
    else:
        tags |= {273: ("I", offsets), 279: ("I", sizes)} | (
            {278: ("H", [strip])} if strip else {}
        )
    if place:
        epsg, x, y, size = place
        tags |= {33550: ("d", [size, size, 0]), 33922: ("d", [0, 0, 0, x, y, 0])}
        tags |= {34735: ("H", [1, 1, 0, 1, 3072, 0, 1, epsg])}
    body, entries = b"".join(segments), []
    for tag, (code, values) in sorted((tags | (extra or {})).items()):
        field = struct.pack(f"{order}{len(values)}{code}", *values)
        if len(field) > 4:
            field, body = struct.pack(f"{order}I", 8 + len(body)), body + field
        entries.append(
            struct.pack(
                f"{order}HHI4s",
                tag,
                {"H": 3, "I": 4, "d": 12}[code],
                len(values),
                field,
            )
        )
    header = (b"II" if order == "<" else b"MM") + struct.pack(
        f"{order}HI", 42, 8 + len(body)
    )
    return (
        header
        + body
        + struct.pack(f"{order}H", len(entries))
        + b"".join(entries)
        + bytes(4)
    )


@functools.cache
def awkward_tables() -> dict[str, list[tuple]]:
    """Build edge-case tables with corrupt records and rasters crossing UTM zones, the equator and the antimeridian."""
    rng = np.random.default_rng(7)
    profiles, lines = _rasters(rng)
    names = [
        f"{tile}_{at:%Y%m%dT%H%M%S}_{band}_{resolution}.jp2"
        for tile, at, band, resolution, *_ in profiles
    ]
    names = [name for name in names if rng.random() < 0.97] + EDGE_CASE_FILE_NAMES
    files = [("/landing", name) for name in names + names[::9]]
    edge_case_prefixes = (None, "", "/landing/again", "/übergabe")
    files += [
        (prefix, name)
        for prefix in edge_case_prefixes
        for name in names[::31] + EDGE_CASE_FILE_NAMES
    ]
    specs = [
        (band, "reflectance", ["20m", "60m"])
        for band in (*SPECTRAL_BANDS, "B05", "B12")
    ] + [("SCL", "class", ["60m"])]
    return {
        "raw_files": files,
        "file_events": _make_events(rng, [name for name in names if name is not None]),
        "raster_profiles": profiles,
        "raster_lines": [lines[index] for index in rng.permutation(len(lines))],
        "ground_points": _make_points(rng),
        "parcels": _make_parcels(rng),
        "band_specs": specs,
    }


def _project_corner(epsg: int, lon: float, lat: float) -> tuple[float, float]:
    x, y = arrays_to_utm(np.float64(lon), np.float64(lat), epsg)
    return round(x / 60) * 60.0, round(y / 60) * 60.0


def _make_patches(rng, choices, height: int, width: int, size: int) -> np.ndarray:
    coarse = rng.choice(choices, (height // size + 1, width // size + 1))
    return np.kron(coarse, np.ones((size, size), int))[:height, :width]


def _rasters(rng) -> tuple[list[tuple], list[tuple]]:
    profiles, lines = [], []
    for tile, epsg, lon, lat, width, height, scene_count in TILE_LOCATIONS:
        x, y = _project_corner(epsg, lon, lat)
        land_cover = _make_patches(rng, [4, 4, 5, 6], height, width, 2)
        for scene_index, at in enumerate(DATES[-scene_count:]):
            class_overrides = _make_patches(
                rng, [-1] * 24 + [0, 3, 5, 6, 7, 8, 9, 10, 11], height, width, 3
            )
            classes = np.where(class_overrides < 0, land_cover, class_overrides)
            rasters = {
                band: 900 + classes * (70 + 60 * k) + rng.integers(0, 90, classes.shape)
                for k, band in enumerate(SPECTRAL_BANDS)
            }
            rasters["B8A"] = rasters["B8A"] * _make_patches(
                rng, [1, 1, 3], height, width, 5
            )
            rasters |= {"SCL": classes}
            for band, cells in rasters.items():
                # One scene has a shifted origin. In the last, the green band is larger and the blue band smaller.
                size_delta = (
                    {"B03": 3, "B02": -2}.get(band, 0)
                    if at == DATES[-1] and width > 2
                    else 0
                )
                x_offset = 90 if scene_index == 2 else 0
                profiles.append(
                    make_raster_profile(
                        width + size_delta,
                        height + size_delta,
                        band,
                        tile,
                        at,
                        epsg,
                        x + x_offset,
                        y,
                    )
                )
                lines += _corrupt_lines(rng, make_raster_lines(cells, band, tile, at))
            if scene_index == 1:
                profiles.append(
                    make_raster_profile(
                        2 * width,
                        4 * height,
                        "B05",
                        tile,
                        at,
                        epsg,
                        x + 50,
                        y - 70,
                        20.0,
                    )
                )
                lines += _corrupt_lines(
                    rng,
                    make_raster_lines(
                        rng.integers(0, 12000, (4 * height, 2 * width)), "B05", tile, at
                    ),
                )

    north_up = (60.0, 0.0, 5e5, 0.0, -60.0, 5e6)
    invalid_georefs = [
        (crs, north_up)
        for crs in (
            None,
            "epsg:32632",
            "EPSG:32661",
            "EPSG:32600",
            "EPSG:3035",
            "EPSG:32632\n",
        )
    ]
    mutations = [
        (0, -60.0),
        (1, 1.5),
        (2, math.nan),
        (2, None),
        (3, None),
        (4, 60.0),
        (5, math.inf),
        (0, math.nan),
    ]
    invalid_georefs += [("EPSG:32632", None)]
    invalid_georefs += [
        ("EPSG:32632", (*north_up[:i], term, *north_up[i + 1 :]))
        for i, term in mutations
    ]
    for scene_index, (crs, geotransform) in enumerate(invalid_georefs):
        at = NOON + timedelta(seconds=scene_index, microseconds=250 * (scene_index % 2))
        values = {
            "B04": 1500,
            "B03": 0,
            "B02": 65535,
            "B8A": 1500 + scene_index,
            "SCL": 9 if scene_index % 3 == 1 else 4,
        }
        for band, value in values.items():
            profiles.append(
                ("T32TAA", at, band, "60m", crs, geotransform, 4, 3, "uint16")
            )
            lines += make_raster_lines(np.full((3, 4), value), band, "T32TAA", at)
    profiles += [
        make_raster_profile(5, 4, band, "T32UZZ")
        for band in ("B02", "B03", "B04", "SCL")
    ]
    lines += make_raster_lines(
        [[4, 6, 6], [6, 0, 5]], "SCL", "T32UYY"
    ) + make_raster_lines([[1, 2]], "b04", "T32UYY")
    out_of_bounds_rows = {-1: [6, 4], -4: [4, 9], 2_000_000_000: [6, 4]}
    lines += [
        ("T32UYY", NOON, "SCL", row, cells) for row, cells in out_of_bounds_rows.items()
    ]
    return profiles, [*lines, ("T32UXX", NOON, "SCL", 0, None)]


def _corrupt_lines(rng, lines: list[tuple]) -> list[tuple]:
    if rng.random() < 0.4:
        return lines
    corrupted = []
    for *raster_key, row, cells in [*lines, (*lines[0][:3], len(lines), lines[0][4])]:
        col = int(rng.integers(len(cells)))
        replaced = (
            [*cells[:col], value, *cells[col + 1 :]] for value in (None, 0, 65535)
        )
        variants = [
            [],
            [cells] * 3,
            [None],
            [[]],
            [cells[:col]],
            [cells + cells[:4]],
            *([line] for line in replaced),
        ]
        choice = int(rng.integers(4 * len(variants)))
        corrupted += [
            (*raster_key, row, line)
            for line in (variants[choice] if choice < len(variants) else [cells])
        ]
    return corrupted


def _make_events(rng, names: list[str]) -> list[tuple]:
    paths = [f"dbfs:/landing/{name}" for name in names]
    paths += ["bare.jp2", "dbfs:/a/dbfs:/b/c%20d.jp2", f"/other/{names[0]}"]
    events = []
    for event_id, path in enumerate(paths * 2):
        modified_at = DATES[rng.integers(len(DATES))] + timedelta(
            minutes=30 * int(rng.integers(3))
        )
        delay = timedelta(seconds=float(rng.choice([1, 3600, 3600.000001, 500000])))
        event_type = ("put", "put", "put", "delete")[rng.integers(4)]
        size = (None, 0, 123, 2**40)[rng.integers(4)]
        events.append(
            (event_id, path, event_type, size, modified_at, modified_at + delay)
        )
    return events + events[::5]


def _sample_coordinates(rng, count: int):
    """Yield `count` random (lon, lat) pairs in or just outside each tile."""
    for _, epsg, lon, lat, width, height, _ in TILE_LOCATIONS:
        x, y = _project_corner(epsg, lon, lat)
        x_fraction, y_fraction = rng.uniform(-0.1, 1.1, (2, count))
        lons, lats = arrays_to_degrees(
            x + 60 * width * x_fraction, y - 60 * height * y_fraction, epsg
        )
        yield from zip(((lons + 180) % 360 - 180).tolist(), lats.tolist())


def _make_points(rng) -> list[tuple]:
    edge_cases = [(None, 1.0), (1.0, None), (math.nan, 1.0), (1.0, math.inf)]
    edge_cases += [(0.0, 0.0), (180.0, 84.0), (-180.0, -80.0), (52.0, 190.0)]
    labels = ["crop", "Crop", "water", "it's bare", None]
    coordinates = [*_sample_coordinates(rng, 12), *edge_cases]
    points = [
        (index - 3, *lon_lat, None, labels[rng.integers(5)], "")
        for index, lon_lat in enumerate(coordinates)
    ]
    return points + points[::7]


def _make_parcels(rng) -> list[tuple]:
    rings = [None, [], [(12.0, 52.0), (12.1, 51.9)]]
    rings += [
        [(12.0, 52.0), (None, 51.9), (12.1, 51.9)],
        [(12.0, 52.0), None, (12.1, 51.9)],
    ]
    rings += [[(12.0, 52.0), (12.1, 85.0), (12.1, 51.9)]]
    rings += [[(-170.0, 40.0), (170.0, 40.0), (170.0, 84.0), (12.005, 51.99)]]
    for lon, lat in _sample_coordinates(rng, 5):
        # Leave some vertex lists unsorted to produce self-intersecting rings.
        angles = rng.uniform(0, math.tau, rng.choice([3, 5, 60]))
        angles, radius = np.sort(angles) if rng.random() < 0.7 else angles, rng.choice(
            [0.0001, 0.003, 0.02]
        )
        ring = [
            (lon + radius * math.cos(angle), lat + radius * math.sin(angle))
            for angle in angles
        ]
        rings.append(ring + ring[:1] if rng.random() < 0.5 else ring[::-1])
    return [(parcel_id, None, ring) for parcel_id, ring in enumerate(rings)]
