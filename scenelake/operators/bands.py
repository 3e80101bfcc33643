"""Band operations within a scene: stacking, alignment, contrast stretching and spectral indices."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import spread
from scenelake.functions import spectral
from scenelake.functions.arrays import explode_range
from scenelake.functions.georeference import centre_x, centre_y, x_to_col, y_to_row
from scenelake.functions.spectral import (
    COLOURS,
    RED,
    RGB_BANDS,
    STRETCH_THRESHOLD,
    layer,
    stretch,
)
from scenelake.keys import BLOCK, LINE, POSITION, RASTER, SCENE, SCENE_LINE
from scenelake.operators.blocks import BLOCK_EDGE, distinct_cells, pack_lines, unpack
from scenelake.operators.grids import placed
from scenelake.operators.lines import (
    deduplicate_lines,
    filter_by_bands,
    explode_positions,
    stack_scene_lines,
    join_lines,
    join_profile_lines,
)
from scenelake.operators.statistics import raster_percentiles


def stack_bands(lines: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Pivot `bands` into columns, with one row per scene and position where at least one band is non-null."""
    return explode_positions(stack_scene_lines(lines, bands)).filter(
        F.coalesce(*map(layer, bands)).isNotNull()
    )


def align_bands(
    lines: DataFrame,
    profiles: DataFrame,
    reference_band: str = RED,
    reference_scene: tuple[str, datetime] | None = None,
) -> DataFrame:
    """Resample the other bands of each scene onto the grid of its reference band, by nearest neighbour.

    If `reference_scene` (tile, UTC time) is given, all rasters in that scene's CRS are resampled onto its grid.
    Both grids are axis-aligned and share a CRS, so each output line reads from a single source line.
    """
    references = placed(profiles, reference_band).select(
        *SCENE, "crs", F.col("grid").alias("reference")
    )
    if reference_scene is None:
        lines = lines.filter(F.col("band") != reference_band)
        pairs = (
            placed(profiles)
            .filter(F.col("band") != reference_band)
            .join(references, [*SCENE, "crs"])
        )
    else:
        tile = F.lit(reference_scene[0])
        time = F.lit(str(reference_scene[1])).cast("timestamp_ntz")
        reference_grid = references.filter(
            (F.col("tile") == tile) & (F.col("acquired_at") == time)
        ).drop(*SCENE)
        pairs = placed(profiles).join(F.broadcast(reference_grid), "crs")

    rows = pairs.select(
        *RASTER, "grid", "reference", explode_range("reference.height").alias("row_no")
    )
    row_mapping = rows.withColumns(
        {"output_row": F.col("row_no"), "row_no": y_to_row(centre_y("reference"))}
    )
    # Give rows outside the source distinct, non-matching join keys to avoid skew on null.
    row_mapping = row_mapping.withColumn(
        "row_no", F.expr("coalesce(row_no, -1 - output_row)")
    )
    source_lines = join_lines(
        row_mapping, deduplicate_lines(lines.filter("row_no >= 0")), LINE
    )
    cells = source_lines.select("*", explode_range("reference.width").alias("col_no"))
    value = F.get("cells", x_to_col(centre_x("reference")))
    return cells.select(
        *RASTER, F.col("output_row").alias("row_no"), "col_no", value.alias("value")
    )


def stretch_cells(lines: DataFrame, threshold: float = STRETCH_THRESHOLD) -> DataFrame:
    """Return deduplicated cells with their display `brightness`."""
    return distinct_cells(lines).withColumn(
        "brightness", stretch(F.col("value"), threshold)
    )


def stretch_blocks(
    blocks: DataFrame, threshold: float = STRETCH_THRESHOLD, as_int: bool = True
) -> DataFrame:
    """Replace each block's cell values with display brightness."""
    return blocks.withColumn(
        "cells", F.transform("cells", lambda cell: stretch(cell, threshold, as_int))
    )


def stretch_between_percentiles(
    lines: DataFrame, low: int = 2, high: int = 98, edge: int = BLOCK_EDGE
) -> DataFrame:
    """Scale each valid cell to a `brightness` of 1 to 255 between its raster's `low` and `high` percentiles."""
    blocks = pack_lines(lines, None, edge=edge)
    # The bounds are returned per block, so the join reuses the block partitioning and cells are shuffled only once.
    bounds = spread(
        raster_percentiles(blocks, {"low": low, "high": high}), *RASTER, *BLOCK
    )
    cells = unpack(
        blocks.join(bounds.hint("shuffle_hash"), [*RASTER, *BLOCK], "left"),
        (*RASTER, "low", "high"),
    )
    brightness = "IF(high = low, 128, 1 + int(254 * (least(greatest(value, low), high) - low) div (high - low)))"
    return cells.filter("value > 0").selectExpr(
        *RASTER, *POSITION, f"{brightness} AS brightness"
    )


def rgb_cells(
    lines: DataFrame, profiles: DataFrame, threshold: float = STRETCH_THRESHOLD
) -> DataFrame:
    """Return stretched `red`, `green` and `blue` for every position of each scene's red raster; null where missing."""
    sizes = filter_by_bands(profiles, RED).select(*SCENE, "width", "height")
    rows = join_profile_lines(
        sizes, stack_scene_lines(lines, RGB_BANDS), SCENE_LINE, "left"
    )
    cells = rows.select("*", explode_range("width").alias("col_no"))
    values = (
        F.get(layer(band), "col_no").alias(name)
        for band, name in zip(RGB_BANDS, COLOURS)
    )
    cells = cells.select(*SCENE, *POSITION, *values)
    return cells.withColumns(
        {name: stretch(F.col(name), threshold) for name in COLOURS}
    )


def stretch_rgb_blocks(
    blocks: DataFrame, threshold: float = STRETCH_THRESHOLD, reference_band: str = RED
) -> DataFrame:
    """Return the reference band's blocks with stretched `red`, `green` and `blue` arrays replacing `band` and `cells`.

    The visible bands are matched by row and column, and cropped or padded to the reference block's size.
    """
    aliases = {reference_band: "reference"} | dict(zip(RGB_BANDS, COLOURS))
    ref = aliases[reference_band]
    block_struct = F.struct(
        *(name for name in blocks.columns if name not in (*RASTER, *BLOCK))
    )
    band_aggs = (
        F.first(F.when(F.col("band") == band, block_struct), True).alias(name)
        for band, name in aliases.items()
    )
    stacked = (
        stretch_blocks(filter_by_bands(blocks, *aliases), threshold)
        .groupBy(*SCENE, *BLOCK)
        .agg(*band_aggs)
    )

    def align_to_reference(name: str) -> str:
        source_index = (
            f"int(i div {ref}.block_width) * {name}.block_width + i % {ref}.block_width"
        )
        source_value = f"IF(i % {ref}.block_width < {name}.block_width, get({name}.cells, {source_index}), NULL)"
        same_size = f"{name}.block_width = {ref}.block_width AND {name}.block_height = {ref}.block_height"
        return f"IF({same_size}, {name}.cells, transform({ref}.cells, (cell, i) -> {source_value})) AS {name}"

    rgb_blocks = stacked.dropna(subset=ref).selectExpr(
        *SCENE, *BLOCK, f"{ref}.*", *map(align_to_reference, COLOURS)
    )
    return rgb_blocks.drop("cells")


def compute_spectral_indices(lines: DataFrame) -> DataFrame:
    """Compute the vegetation (NDVI), water (NDWI) and moisture (NDMI) indices at every clear position."""
    green = spectral.GREEN
    nir = spectral.NEAR_INFRARED
    swir = spectral.SHORTWAVE_INFRARED
    stacked = stack_scene_lines(lines, (spectral.CLASS_BAND, green, RED, nir, swir))
    clear_positions = explode_positions(stacked).filter(spectral.is_clear())
    return clear_positions.select(
        *SCENE,
        *POSITION,
        spectral.ndvi().alias("ndvi"),
        spectral.normalized_difference(green, nir).alias("ndwi"),
        spectral.normalized_difference(nir, swir).alias("ndmi"),
    )
