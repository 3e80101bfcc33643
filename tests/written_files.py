"""An independent GeoTIFF reader for verifying job output."""

import struct
import zlib
from pathlib import Path

import numpy as np


def read_levels(path: str) -> list[tuple[dict, np.ndarray]]:
    """Return each image's tags and cells, asserting that all image file directories (IFDs) precede the tile data."""
    content, levels = Path(path).read_bytes(), []
    (ifd_offset,), ifd_end = struct.unpack_from("<I", content, 4), 0
    while ifd_offset:
        (tag_count,), tags = struct.unpack_from("<H", content, ifd_offset), {}
        for tag, field_type, count, field in struct.iter_unpack(
            "<HHI4s", content[ifd_offset + 2 : ifd_offset + 2 + 12 * tag_count]
        ):
            fmt = f"<{count}{ {3: 'H', 4: 'I', 12: 'd'}[field_type] }"
            buffer = (
                field
                if struct.calcsize(fmt) <= 4
                else content[int.from_bytes(field, "little") :]
            )
            tags[tag] = struct.unpack_from(fmt, buffer)
        (width,), (height,), (tile_size,), (band_count,) = (
            tags[256],
            tags[257],
            tags[322],
            tags[277],
        )
        data = b"".join(
            zlib.decompress(content[offset : offset + size])
            for offset, size in zip(tags[324], tags[325])
        )
        tile_rows = -(-height // tile_size)
        tile_cols = -(-width // tile_size)
        tiles = np.frombuffer(data, f"<u{tags[258][0] // 8}").reshape(
            tile_rows, tile_cols, tile_size, tile_size, band_count
        )
        levels.append((tags, np.hstack(np.hstack(tiles))[:height, :width]))
        ifd_end = ifd_offset + 2 + 12 * tag_count
        (ifd_offset,) = struct.unpack_from("<I", content, ifd_end)
    assert ifd_end < min(min(tags[324]) for tags, _ in levels)
    return levels
