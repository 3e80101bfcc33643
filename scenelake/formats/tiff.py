"""Read and write the subset of TIFF 6.0 and GeoTIFF 1.1 used by delivered files.

Supports classic TIFF in either byte order, in strips or tiles, uncompressed or DEFLATE-compressed, with or
without the horizontal predictor, and with pixel-interleaved unsigned 8- or 16-bit bands.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple, Protocol

import numpy as np

# Tag IDs, GeoKey IDs and field types defined by the TIFF and GeoTIFF specifications.
SUBFILE_TYPE = 254
WIDTH = 256
HEIGHT = 257
BITS = 258
COMPRESSION = 259
PHOTOMETRIC = 262
STRIP_OFFSETS = 273
LAYERS = 277
STRIP_HEIGHT = 278
STRIP_SIZES = 279
PLANAR = 284
PREDICTOR = 317
TILE_WIDTH = 322
TILE_HEIGHT = 323
TILE_OFFSETS = 324
TILE_SIZES = 325
EXTRA_LAYERS = 338
SAMPLE_FORMAT = 339
CELL_SIZE = 33550
TIE_POINT = 33922
GEO_KEYS = 34735
MODEL_TYPE = 1024
RASTER_TYPE = 1025
GEOGRAPHIC_CODE = 2048
PROJECTED_CODE = 3072
BYTE, SHORT, LONG, DOUBLE = 1, 3, 4, 12
PLAIN, DEFLATE = 1, 8

_TYPE_SIZES = {
    1: 1,
    2: 1,
    3: 2,
    4: 4,
    5: 8,
    6: 1,
    7: 1,
    8: 2,
    9: 4,
    10: 8,
    11: 4,
    12: 8,
}
_TYPE_CODES = {BYTE: "B", SHORT: "H", LONG: "I", DOUBLE: "d"}
_BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}


class InvalidTiffError(ValueError):
    """Raised when a TIFF is truncated, malformed or unsupported."""


class ByteSource(Protocol):
    """The bytes of a file, in memory or fetched on demand."""

    def __len__(self) -> int: ...

    def __getitem__(self, byte_range: slice) -> bytes: ...


class ImageMetadata(NamedTuple):
    """Dimensions, sample type and georeferencing of an image. Georeferencing fields may be None."""

    width: int
    height: int
    layer_count: int
    dtype: str
    epsg: int | None = None
    origin: tuple[float, float] | None = None
    cell_size: tuple[float, float] | None = None
    projected: bool = True


class SegmentLayout(NamedTuple):
    """Storage layout of an image's pixel data. Each segment is a strip or tile, given as (offset, size)."""

    byte_order: str
    deflated: bool
    differenced: bool
    tiled: bool
    segment_width: int
    segment_height: int
    segments: list[tuple[int, int]]


def read_header(content: ByteSource) -> tuple[ImageMetadata, SegmentLayout]:
    """Parse the first image's metadata and layout, validating that all its byte ranges are within the file.

    Uncompressed segments are also checked for length. Corrupt compressed data is only detected on decompression.
    """
    try:
        byte_order = _BYTE_ORDERS[content[:4]]
        tags = _read_directory(content, byte_order)
        image = _parse_image_metadata(tags)
        layout = _parse_layout(tags, byte_order, image)
    except (LookupError, struct.error) as error:
        raise InvalidTiffError("no complete TIFF directory") from error
    if any(offset + size > len(content) for offset, size in layout.segments):
        raise InvalidTiffError("cell data is cut off")
    min_sizes = (
        rows * _row_bytes(image, layout) for rows in _segment_row_counts(image, layout)
    )
    if not layout.deflated and any(
        size < min_size for (_, size), min_size in zip(layout.segments, min_sizes)
    ):
        raise InvalidTiffError("a segment is too short")
    return image, layout


def count_images(content: ByteSource) -> int:
    """Count the image file directories (IFDs) in a file: the first image plus its overviews."""
    byte_order = _BYTE_ORDERS[content[:4]]
    seen = set()
    pointer_offset = 4
    while (
        ifd_offset := _unpack(f"{byte_order}I", content, pointer_offset)[0]
    ) and ifd_offset not in seen:
        seen.add(ifd_offset)
        pointer_offset = (
            ifd_offset + 2 + 12 * _unpack(f"{byte_order}H", content, ifd_offset)[0]
        )
    return len(seen)


def count_segments(image: ImageMetadata, width: int, height: int) -> int:
    """Return the number of strips or tiles of the given size needed to cover an image."""
    return -(-image.width // width) * -(-image.height // height)


def inflate_segments(
    content: ByteSource, image: ImageMetadata, layout: SegmentLayout
) -> Iterator[np.ndarray]:
    """Yield each segment's stored samples as a (row, column, band) array, excluding bottom padding."""
    dtype = np.dtype(image.dtype).newbyteorder(layout.byte_order)
    max_rows = (
        layout.segment_height
        if layout.tiled
        else min(layout.segment_height, image.height)
    )
    for (offset, size), rows in zip(
        layout.segments, _segment_row_counts(image, layout)
    ):
        sample_count = rows * layout.segment_width * image.layer_count
        data = content[offset : offset + size]
        data = (
            _inflate(data, max_rows * _row_bytes(image, layout))
            if layout.deflated
            else data
        )
        if len(data) < sample_count * dtype.itemsize:
            raise InvalidTiffError("a segment is too short")
        yield np.frombuffer(data, dtype, sample_count).reshape(
            rows, layout.segment_width, image.layer_count
        )


def read_rows(
    content: ByteSource, image: ImageMetadata, layout: SegmentLayout, rows: int
) -> Iterator[np.ndarray]:
    """Yield the image from top to bottom as (row, column, band) arrays of up to `rows` rows."""
    segments = inflate_segments(content, image, layout)
    buffer = np.empty((0, image.width, image.layer_count), image.dtype)
    for start_row in range(0, image.height, rows):
        chunks = [buffer]
        rows_needed = min(rows, image.height - start_row) - len(buffer)
        while rows_needed > 0:
            segment_row = [
                next(segments) for _ in range(0, image.width, layout.segment_width)
            ]
            if layout.differenced:
                segment_row = [
                    segment.cumsum(axis=1, dtype=image.dtype) for segment in segment_row
                ]
            chunks.append(np.hstack(segment_row)[:, : image.width])
            rows_needed -= len(chunks[-1])
        buffer = np.vstack(chunks) if len(chunks) > 1 else buffer
        yield buffer[:rows]
        buffer = buffer[rows:]


def deflate_tile(pixels: np.ndarray) -> bytes:
    """Compress a (row, column, band) tile into the format declared by `build_cog_header`."""
    return zlib.compress(
        pixels.astype(pixels.dtype.newbyteorder("<"), copy=False).tobytes()
    )


def build_cog_header(
    image: ImageMetadata, tile_size: int, tile_byte_counts: Sequence[Sequence[int]]
) -> bytes:
    """Build the header and IFDs that precede the tile data in a cloud-optimised GeoTIFF (COG).

    `tile_byte_counts` lists the byte counts per level, from full resolution to the smallest overview. The tiles
    must be written after the header, smallest overview first, with each level in row-major order.
    """

    def pack_header(data_offset: int) -> bytes:
        header = b"II*\0" + struct.pack("<I", 8)
        for level, byte_counts in enumerate(tile_byte_counts):
            level_offset = data_offset + sum(map(sum, tile_byte_counts[level + 1 :]))
            tags = _build_level_tags(image, tile_size, level)
            tags |= {
                TILE_OFFSETS: (
                    LONG,
                    list(accumulate(byte_counts[:-1], initial=level_offset)),
                ),
                TILE_SIZES: (LONG, byte_counts),
            }
            header += _pack_directory(
                tags, len(header), last=level == len(tile_byte_counts) - 1
            )
        return header

    return pack_header(len(pack_header(0)))


def _segment_row_counts(image: ImageMetadata, layout: SegmentLayout) -> Iterator[int]:
    """Return the number of image rows in each segment."""
    segments_across = -(-image.width // layout.segment_width)
    height = layout.segment_height
    return (
        min(height, image.height - index // segments_across * height)
        for index in range(len(layout.segments))
    )


def _row_bytes(image: ImageMetadata, layout: SegmentLayout) -> int:
    return layout.segment_width * image.layer_count * np.dtype(image.dtype).itemsize


def _inflate(data: bytes, max_bytes: int) -> bytes:
    """Decompress a segment, aborting if the stream continues past `max_bytes`, the size implied by the header."""
    decompressor = zlib.decompressobj()
    try:
        data = decompressor.decompress(data, max_bytes + 1)
    except (zlib.error, OverflowError) as error:
        raise InvalidTiffError("cell data is damaged") from error
    if not decompressor.eof:
        raise InvalidTiffError("a segment does not end where it should")
    return data


def _unpack(fmt: str, content: ByteSource, offset: int) -> tuple:
    return struct.unpack(fmt, content[offset : offset + struct.calcsize(fmt)])


def _read_directory(content: ByteSource, byte_order: str) -> dict[int, tuple]:
    (ifd_offset,) = _unpack(f"{byte_order}I", content, 4)
    (entry_count,) = _unpack(f"{byte_order}H", content, ifd_offset)
    entries_end = ifd_offset + 2 + 12 * entry_count
    if entries_end + 4 > len(content):
        raise InvalidTiffError("the directory is cut off")
    tags = {}
    for tag, field_type, count, field in struct.iter_unpack(
        f"{byte_order}HHI4s", content[ifd_offset + 2 : entries_end]
    ):
        size = _TYPE_SIZES.get(field_type, 0) * count
        # Values of up to 4 bytes are stored inline; for larger values, the field holds an offset.
        source, offset = (
            (content, *_unpack(f"{byte_order}I", field, 0)) if size > 4 else (field, 0)
        )
        if offset + size > len(source):
            raise InvalidTiffError("a tag value is cut off")
        if field_type in _TYPE_CODES and (field_type == DOUBLE) == (
            tag in (CELL_SIZE, TIE_POINT)
        ):
            tags[tag] = _unpack(
                f"{byte_order}{count}{_TYPE_CODES[field_type]}", source, offset
            )
    return tags


def _parse_image_metadata(tags: dict[int, tuple]) -> ImageMetadata:
    width = tags[WIDTH][0]
    height = tags[HEIGHT][0]
    layer_count = tags.get(LAYERS, (1,))[0]
    bits = tags[BITS]
    if (
        not width * height * layer_count
        or set(bits) not in ({8}, {16})
        or set(tags.get(SAMPLE_FORMAT, (1,))) != {1}
    ):
        raise InvalidTiffError("not an image of unsigned 8- or 16-bit numbers")
    entries = tags.get(GEO_KEYS, ())[4:]
    geo_keys = {
        key: value
        for key, location, value in zip(entries[::4], entries[1::4], entries[3::4])
        if not location
    }
    cell_size = tags[CELL_SIZE][:2] if len(tags.get(CELL_SIZE, ())) >= 2 else None
    origin = None
    if len(tags.get(TIE_POINT, ())) >= 5:
        col, row, _, x, y = tags[TIE_POINT][:5]
        origin = (
            (x - col * cell_size[0], y + row * cell_size[1])
            if cell_size and (col or row)
            else (x, y)
        )
    epsg = geo_keys.get(PROJECTED_CODE, geo_keys.get(GEOGRAPHIC_CODE))
    return ImageMetadata(
        width,
        height,
        layer_count,
        f"uint{bits[0]}",
        epsg,
        origin,
        cell_size,
        PROJECTED_CODE in geo_keys,
    )


def _parse_layout(
    tags: dict[int, tuple], byte_order: str, image: ImageMetadata
) -> SegmentLayout:
    compression, predictor, planar = (
        tags.get(tag, (1,))[0] for tag in (COMPRESSION, PREDICTOR, PLANAR)
    )
    if (
        compression not in (PLAIN, DEFLATE)
        or predictor not in (1, 2)
        or (planar != 1 and image.layer_count > 1)
    ):
        raise InvalidTiffError("unsupported compression, predictor or layer order")
    tiled = TILE_WIDTH in tags
    if tiled:
        width = tags[TILE_WIDTH][0]
        height = tags[TILE_HEIGHT][0]
        offsets = tags[TILE_OFFSETS]
        byte_counts = tags[TILE_SIZES]
    else:
        width = image.width
        height = tags.get(STRIP_HEIGHT, (image.height,))[0]
        offsets = tags[STRIP_OFFSETS]
        byte_counts = tags[STRIP_SIZES]
    if not width * height or not len(offsets) == len(byte_counts) == count_segments(
        image, width, height
    ):
        raise InvalidTiffError("the segments do not cover the image")
    return SegmentLayout(
        byte_order,
        compression == DEFLATE,
        predictor == 2,
        tiled,
        width,
        height,
        list(zip(offsets, byte_counts)),
    )


def _build_level_tags(
    image: ImageMetadata, tile_size: int, level: int
) -> dict[int, tuple[int, Sequence]]:
    is_rgb = image.layer_count == 3
    tags = {
        SUBFILE_TYPE: (LONG, [int(level > 0)]),
        WIDTH: (LONG, [-(-image.width >> level)]),
        HEIGHT: (LONG, [-(-image.height >> level)]),
        BITS: (SHORT, [8 * np.dtype(image.dtype).itemsize] * image.layer_count),
        COMPRESSION: (SHORT, [DEFLATE]),
        PHOTOMETRIC: (SHORT, [2 if is_rgb else 1]),
        LAYERS: (SHORT, [image.layer_count]),
        PLANAR: (SHORT, [1]),
        TILE_WIDTH: (SHORT, [tile_size]),
        TILE_HEIGHT: (SHORT, [tile_size]),
        SAMPLE_FORMAT: (SHORT, [1] * image.layer_count),
    }
    if image.layer_count > 1 and not is_rgb:
        tags[EXTRA_LAYERS] = (SHORT, [0] * (image.layer_count - 1))
    if image.cell_size and not level:
        tags[CELL_SIZE] = (DOUBLE, [*image.cell_size, 0])
    if image.origin and not level:
        tags[TIE_POINT] = (DOUBLE, [0, 0, 0, *image.origin, 0])
    if image.epsg is not None and not level:
        model, key = (1, PROJECTED_CODE) if image.projected else (2, GEOGRAPHIC_CODE)
        tags[GEO_KEYS] = (
            SHORT,
            [
                1,
                1,
                0,
                3,
                MODEL_TYPE,
                0,
                1,
                model,
                RASTER_TYPE,
                0,
                1,
                1,
                key,
                0,
                1,
                image.epsg,
            ],
        )
    return tags


def _pack_directory(
    tags: dict[int, tuple[int, Sequence]], ifd_offset: int, last: bool
) -> bytes:
    """Encode an IFD located at `ifd_offset`, followed by the values too large to store inline."""
    entries = struct.pack("<H", len(tags))
    overflow = b""
    overflow_offset = ifd_offset + 2 + 12 * len(tags) + 4
    for tag, (field_type, values) in sorted(tags.items()):
        field = struct.pack(f"<{len(values)}{_TYPE_CODES[field_type]}", *values)
        if len(field) > 4:
            field, overflow = (
                struct.pack("<I", overflow_offset + len(overflow)),
                overflow + field,
            )
        entries += struct.pack("<HHI4s", tag, field_type, len(values), field)
    return (
        entries
        + struct.pack("<I", 0 if last else overflow_offset + len(overflow))
        + overflow
    )
