"""Parse headers and blocks from GeoTIFF files supplied as rows of `path` and `content`.

An unreadable file never fails the job; it is reported through the header `status` column instead.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from scenelake.cluster import materialize
from scenelake.formats import tiff
from scenelake.functions.georeference import GEOTRANSFORM
from scenelake.operators.blocks import BLOCK_EDGE, with_block_extent
from scenelake.operators.joins import broadcast_if_small
from scenelake.operators.kernels import map_rows

_SIZE_COLUMNS = "width int, height int, layer_count int, dtype string"

# Columns for image-level metadata and for a single block of one layer.
PROFILE_FIELDS = (
    "width",
    "height",
    "layer_count",
    "dtype",
    "crs",
    "projected",
    "geotransform",
)
PROFILE_COLUMNS = (
    f"{_SIZE_COLUMNS}, crs string, projected boolean, geotransform {GEOTRANSFORM}"
)
_BLOCK_COLUMNS = "layer int, block_row int, block_col int, cells array<int>"


class DecodedRasters(NamedTuple):
    """The decode `status` of every file, plus the profiles and blocks of files with status 'ok'."""

    statuses: DataFrame
    blocks: DataFrame


def read_headers(files: DataFrame, keep_cols: Sequence[str] = ("path",)) -> DataFrame:
    """Return each file's `status` ('ok', 'empty' or 'broken') and, if ok, its size, layout and projected georeference.

    Cell data is also decompressed, one segment at a time, so 'ok' guarantees that the image is readable.
    """

    def parse_header(file):
        try:
            metadata, layout = tiff.read_header(file.content)
            for _ in tiff.inflate_segments(file.content, metadata, layout):
                pass
        except tiff.InvalidTiffError:
            yield {"status": "broken" if file.content else "empty"}
            return
        yield {
            **metadata._asdict(),
            **dict(zip(("origin_x", "origin_y"), metadata.origin or ())),
            **dict(
                zip(("cell_width", "cell_height"), map(abs, metadata.cell_size or ()))
            ),
            "status": "ok",
            "compression": "deflate" if layout.deflated else "none",
            "tiled": layout.tiled,
            "crs": f"EPSG:{metadata.epsg}" if metadata.projected else None,
        }

    output_schema = f"""status string, {_SIZE_COLUMNS}, compression string, tiled boolean,
        crs string, origin_x double, origin_y double, cell_width double, cell_height double"""
    return map_rows(
        files.select(*keep_cols, "content"), parse_header, keep_cols, output_schema
    )


def read_blocks(
    files: DataFrame,
    keep_cols: Sequence[str] = ("path",),
    all_layers: bool = False,
    block_size: int = BLOCK_EDGE,
) -> DataFrame:
    """Read the blocks of each file's first layer, or of every `layer`, along with the file's profile.

    Files are decoded one block row at a time, so a corrupt file still yields the blocks before the error.
    Repartition the blocks before expensive processing to distribute large files across tasks.
    """
    return _select_block_rows(
        _decode_blocks_and_statuses(files, keep_cols, all_layers, block_size),
        block_size,
    )


def decode(
    files: DataFrame, keep_cols: Sequence[str] = (), block_size: int = BLOCK_EDGE
) -> DecodedRasters:
    """Eagerly decode each file's first layer in a single pass. Both results include `path` and `keep_cols`."""
    decoded = materialize(
        _decode_blocks_and_statuses(files, ("path", *keep_cols), False, block_size)
    )
    statuses = materialize(
        decoded.filter("status IS NOT NULL").select(
            "path", *keep_cols, "status", *PROFILE_FIELDS
        )
    )
    corrupt_paths = broadcast_if_small(
        statuses.filter("status = 'broken'").select("path")
    )
    return DecodedRasters(
        statuses,
        _select_block_rows(decoded, block_size).join(
            corrupt_paths, "path", "left_anti"
        ),
    )


def extract_profile(metadata: tiff.ImageMetadata) -> dict:
    """Convert image header metadata to raster profile columns."""
    origin_x, origin_y = metadata.origin or (None, None)
    scale_x, scale_y = (
        (metadata.cell_size[0], -metadata.cell_size[1])
        if metadata.cell_size
        else (None, None)
    )
    return metadata._asdict() | {
        "crs": None if metadata.epsg is None else f"EPSG:{metadata.epsg}",
        "geotransform": (scale_x, 0.0, origin_x, 0.0, scale_y, origin_y),
    }


def _decode_blocks_and_statuses(
    files: DataFrame, keep_cols: Sequence[str], all_layers: bool, block_size: int
) -> DataFrame:
    """Emit each file's blocks, followed by one `status` row with no cells."""

    def decode_file(file):
        empty_cells = {"cells": np.empty(0, np.int32)}
        try:
            metadata, layout = tiff.read_header(file.content)
            profile = extract_profile(metadata)
            for block_row, pixels in enumerate(
                tiff.read_rows(file.content, metadata, layout, block_size)
            ):
                for block in _split_into_blocks(
                    pixels if all_layers else pixels[..., :1], block_size
                ):
                    yield profile | block | {"block_row": block_row}
            yield profile | empty_cells | {"status": "ok"}
        except tiff.InvalidTiffError:
            yield empty_cells | {"status": "broken" if file.content else "empty"}

    return map_rows(
        files.select(*keep_cols, "content"),
        decode_file,
        keep_cols,
        f"{PROFILE_COLUMNS}, {_BLOCK_COLUMNS}, status string",
    )


def _select_block_rows(decoded: DataFrame, block_size: int) -> DataFrame:
    return with_block_extent(
        decoded.filter("status IS NULL").drop("status"), block_size
    )


def _split_into_blocks(pixels: np.ndarray, block_size: int) -> Iterator[dict]:
    """Split one block row, given as a (row, column, layer) array, into blocks."""
    _, width, layer_count = pixels.shape
    for col, layer in product(range(0, width, block_size), range(layer_count)):
        cells = pixels[:, col : col + block_size, layer].astype(np.int32).ravel()
        yield {"layer": layer, "block_col": col // block_size, "cells": cells}
