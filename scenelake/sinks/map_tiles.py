"""Write web map pixels as one PNG image per map tile."""

import numpy as np
from pyspark.sql import DataFrame

from scenelake.formats.png import encode_png
from scenelake.functions.spectral import COLOURS
from scenelake.operators.kernels import map_groups
from scenelake.operators.mosaics import MAP_TILE, MAP_TILE_PIXELS, latest_first_order
from scenelake.sinks.tables import store

_OPAQUE = 255


def store_map_tiles(coats: DataFrame, path: str) -> DataFrame:
    """Write the patches from `render_web_map_patches` as a table with one `png` per map tile, and read it back.

    Where scenes overlap, the latest takes precedence; uncovered pixels are transparent. Each row
    also has the tile's `pixel_count` and the sum of each colour channel.
    """
    output_schema = ", ".join(
        [
            "pixel_count bigint",
            *(f"{colour}_sum bigint" for colour in COLOURS),
            "png binary",
        ]
    )
    return store(
        map_groups(
            coats, _composite_map_tile, MAP_TILE, output_schema, latest_first_order()
        ),
        path,
        partition_by=["zoom"],
    )


def _composite_map_tile(coats):
    """Composite patches into one map tile; each patch fills only the pixels that are still transparent."""
    image = np.zeros((MAP_TILE_PIXELS**2, 4), np.uint8)
    for patch in coats:
        pixels = patch.pixels[image[patch.pixels >> 24, 3] != _OPAQUE]
        image[pixels >> 24, :3] = pixels[:, None] >> np.array([0, 8, 16]) & 255
        image[pixels >> 24, 3] = _OPAQUE
    yield {
        "pixel_count": np.count_nonzero(image[:, 3]),
        **{
            f"{colour}_sum": int(image[:, channel].sum())
            for channel, colour in enumerate(COLOURS)
        },
        "png": encode_png(image.reshape(MAP_TILE_PIXELS, MAP_TILE_PIXELS, 4)),
    }
