"""Focal filters over the 3x3 window around each cell. Blocks are padded with a halo to avoid boundary artefacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import with_columns_evaluated_once
from scenelake.functions.arrays import explode_range, median_of_sorted
from scenelake.keys import POSITION, RASTER
from scenelake.operators.blocks import BLOCK_EDGE, pack_lines

# Maps each compass direction to its (row, column) offset within the window.
_WINDOW_OFFSETS = {
    name: divmod(index, 3)
    for index, name in enumerate(("nw", "n", "ne", "w", "centre", "e", "sw", "s", "se"))
}


def apply_focal_filters(lines: DataFrame, edge: int = BLOCK_EDGE) -> DataFrame:
    """Compute the focal count, mean, median and Sobel `edge_strength` for every valid cell.

    The count, mean and median use only the window's valid cells. The edge strength is null unless all nine are valid.
    """
    windows = with_columns_evaluated_once(
        _explode_windows(pack_lines(lines, None, edge=edge, halo=1)).filter(
            "centre > 0"
        ),
        F.sort_array(F.array_remove(F.array(*_WINDOW_OFFSETS), 0)).alias("valid"),
        F.expr(" + ".join(_WINDOW_OFFSETS)).alias("total"),
        F.expr("double(ne + 2 * e + se - nw - 2 * w - sw)").alias("rightwards"),
        F.expr("double(sw + 2 * s + se - nw - 2 * n - ne)").alias("downwards"),
    )
    valid_count = F.size("valid")
    gradient_magnitude = F.expr("sqrt(rightwards * rightwards + downwards * downwards)")
    return windows.select(
        *RASTER,
        *POSITION,
        valid_count.alias("valid_count"),
        (F.col("total") / valid_count).alias("mean_value"),
        median_of_sorted("valid").alias("median_value"),
        F.when(valid_count == len(_WINDOW_OFFSETS), gradient_magnitude).alias(
            "edge_strength"
        ),
    )


def _explode_windows(blocks: DataFrame) -> DataFrame:
    """Explode halo-padded blocks to one row per position, with a column per window cell (0 where missing)."""
    rows = blocks.select("*", explode_range("block_height").alias("row")).selectExpr(
        *RASTER,
        "row_offset + row AS row_no",
        "col_offset",
        "block_width",
        *(
            f"slice(cells, (row + {d_row}) * (block_width + 2) + 1, block_width + 2) AS line{d_row}"
            for d_row in range(3)
        ),
    )
    return rows.select("*", explode_range("block_width").alias("col")).selectExpr(
        *RASTER,
        "row_no",
        "col_offset + col AS col_no",
        *(
            f"nvl(get(line{d_row}, col + {d_col}), 0) AS {name}"
            for name, (d_row, d_col) in _WINDOW_OFFSETS.items()
        ),
    )
