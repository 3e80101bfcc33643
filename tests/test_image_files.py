"""Tests for GeoTIFF I/O. All files, including the corrupt ones, are synthetic."""

import itertools
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from scenelake.formats import tiff
from scenelake.sources.geotiff import read_headers
from tests.made_up import make_random_cells, make_tiff_bytes

GEOREFERENCE = (32632, 700000.0, 5800000.0, 60.0)


def make_unreadable_files() -> dict[str, bytes]:
    valid_tiff = make_tiff_bytes(
        make_random_cells(200, 9), strip=8, deflate=True, place=GEOREFERENCE
    )
    corruption_offset = len(valid_tiff) * 3 // 4
    return {
        "empty": b"",
        "text": b"<html>not found</html>",
        "cut": valid_tiff[:-20],
        "garbled": valid_tiff[:corruption_offset]
        + bytes(30)
        + valid_tiff[corruption_offset + 30 :],
        "signed": make_tiff_bytes(make_random_cells(3, 3), extra={339: ("H", [2])}),
        "planar": make_tiff_bytes(make_random_cells(3, 3, 3), extra={284: ("H", [2])}),
        "other compression": make_tiff_bytes(
            make_random_cells(3, 3), extra={259: ("H", [5])}
        ),
        "short strip": make_tiff_bytes(
            make_random_cells(3, 3), extra={279: ("I", [10])}
        ),
    }


def apply_contrast_stretch(cells: np.ndarray) -> np.ndarray:
    return np.floor(1 + np.maximum(0, np.minimum(cells / 10000, 0.2) / 0.2 * 254 - 140))


def make_files_df(spark, contents: dict[str, bytes]):
    return spark.createDataFrame(list(contents.items()), "path string, content binary")


@pytest.mark.parametrize(
    "layout", [{}, {"strip": 1}, {"strip": 7}, {"strip": 500}, {"tile": 16}]
)
def test_every_layout_decodes_to_the_same_cells(layout):
    encodings = itertools.product(
        "<>", ("uint8", "uint16"), (1, 3), (False, True), (False, True)
    )
    for byte_order, dtype, layers, deflate, predictor in encodings:
        cells = make_random_cells(37, 21, layers, dtype)
        content = make_tiff_bytes(
            cells, byte_order, deflate=deflate, predictor=predictor, **layout
        )
        row_chunks = list(tiff.read_rows(content, *tiff.read_header(content), rows=10))
        assert [len(chunk) for chunk in row_chunks] == [10, 10, 10, 7]
        assert np.array_equal(np.vstack(row_chunks), cells)


def test_file_truncated_at_any_offset_raises_invalid_tiff_error():
    content = make_tiff_bytes(make_random_cells(5, 5), strip=2, place=GEOREFERENCE)
    for length in range(len(content)):
        with pytest.raises(tiff.InvalidTiffError):
            tiff.read_header(content[:length])


@settings(max_examples=1000, deadline=None)
@given(
    st.booleans(),
    st.lists(
        st.tuples(st.integers(-260, 7), st.integers(0, 255)), min_size=1, max_size=3
    ),
)
def test_corrupt_file_decodes_or_raises_invalid_tiff_error(tiled, mutations):
    content = bytearray(
        make_tiff_bytes(
            make_random_cells(20, 20),
            deflate=True,
            place=GEOREFERENCE,
            **({"tile": 16} if tiled else {"strip": 8}),
        )
    )
    for offset, byte in mutations:
        content[offset] = byte
    try:
        image, layout = tiff.read_header(bytes(content))
        cells = np.vstack(list(tiff.read_rows(bytes(content), image, layout, rows=8)))
    except tiff.InvalidTiffError:
        return
    assert cells.shape == (image.height, image.width, image.layer_count)


def test_read_headers_returns_status_and_metadata(spark):
    contents = {
        "placed": make_tiff_bytes(
            make_random_cells(4, 5, 3, "uint8"),
            ">",
            tile=16,
            deflate=True,
            place=GEOREFERENCE,
        ),
        "bare": make_tiff_bytes(make_random_cells(4, 5)),
        "corner only": make_tiff_bytes(
            make_random_cells(4, 5), extra={33922: ("d", [0, 0, 0, 1, 2, 0])}
        ),
    }
    headers = {
        row.path: row[1:]
        for row in read_headers(
            make_files_df(spark, contents | make_unreadable_files())
        ).collect()
    }
    assert headers.pop("placed") == (
        "ok",
        5,
        4,
        3,
        "uint8",
        "deflate",
        True,
        "EPSG:32632",
        700000,
        5800000,
        60,
        60,
    )
    assert headers.pop("bare") == (
        "ok",
        5,
        4,
        1,
        "uint16",
        "none",
        False,
        None,
        None,
        None,
        None,
        None,
    )
    assert headers.pop("corner only")[-5:] == (None, 1, 2, None, None)
    assert headers == {
        path: ("empty" if path == "empty" else "broken", *[None] * 11)
        for path in make_unreadable_files()
    }


def test_segment_decompression_is_limited_to_declared_size():
    content = make_tiff_bytes(
        np.zeros((1, 20_000_000, 1), "uint8"), deflate=True, extra={256: ("I", [3])}
    )
    tracemalloc.start()
    try:
        with pytest.raises(tiff.InvalidTiffError):
            list(tiff.inflate_segments(content, *tiff.read_header(content)))
        assert tracemalloc.get_traced_memory()[1] < 1_000_000
    finally:
        tracemalloc.stop()
