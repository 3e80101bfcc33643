"""Scan line operators for rasters stored as one array of cells per row.

Cells are shuffled as arrays and exploded into rows only after the last shuffle that needs them.
Every shuffle key includes a row number, so neither a tile with very many scenes nor one very large
raster ends up in a single task. Duplicate lines are combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from scenelake.cluster import spread
from scenelake.functions.arrays import explode_range
from scenelake.functions.spectral import (
    CLASS_BAND,
    VEGETATION_BANDS,
    all_valid,
    is_clear,
    layer,
)
from scenelake.keys import LINE, SCENE, SCENE_LINE
from scenelake.operators.joins import broadcast_if_small


def filter_by_bands(df: DataFrame, *bands: str) -> DataFrame:
    """Filter rows to the given bands."""
    return df.filter(F.col("band").isin(*bands))


def filter_by_band_kind(
    df: DataFrame, band_specs: DataFrame, kind: str = "reflectance"
) -> DataFrame:
    """Filter rows to bands of the given `kind`. `band_specs` has one row per sensor band, so it is safe to collect."""
    return filter_by_bands(
        df,
        *(
            band
            for (band,) in band_specs.filter(F.col("kind") == kind)
            .select("band")
            .collect()
        ),
    )


def filter_by_scenes(
    df: DataFrame, scenes: DataFrame, keys: Sequence[str] = SCENE
) -> DataFrame:
    """Filter rows to the given scenes, without a shuffle if `scenes` is small enough to broadcast.

    The scenes' time and tile ranges are pushed down as predicates, which prunes the scan of an archive
    partitioned or clustered by either column.
    """
    time_bounds = F.array(F.min("acquired_at"), F.max("acquired_at")).cast(
        "array<string>"
    )
    scene_count, time_bounds, *tile_bounds = scenes.agg(
        F.count("*"), time_bounds, F.min("tile"), F.max("tile")
    ).first()
    in_time_range = F.col("acquired_at").between(
        *(F.lit(bound).cast("timestamp_ntz") for bound in time_bounds)
    )
    pruned = df.filter(in_time_range & F.col("tile").between(*map(F.lit, tile_bounds)))
    return pruned.join(
        broadcast_if_small(scenes.select(*keys), scene_count), list(keys), "left_semi"
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines, leaving the result partitioned for a join on the line key."""
    return lines.dropDuplicates(list(LINE))


def stack_scene_lines(lines: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Pivot lines to one row per scene and row number, with an array column per band, ignoring duplicates."""
    band_arrays = [
        F.expr(f"first(cells) FILTER (WHERE band = '{band}')").alias(layer(band))
        for band in bands
    ]
    return filter_by_bands(lines, *bands).groupBy(*SCENE_LINE).agg(*band_arrays)


def vegetation_lines(lines: DataFrame) -> DataFrame:
    """Stack the bands needed for a cloud-masked vegetation index with `stack_scene_lines`."""
    return stack_scene_lines(lines, (CLASS_BAND, *VEGETATION_BANDS))


def explode_positions(stacked: DataFrame) -> DataFrame:
    """Explode `stack_scene_lines` output, or slices of it, to one row per `col_no` with a value or null per band."""
    array_cols = array_columns(stacked)
    other_cols = [name for name in stacked.columns if name not in array_cols]
    null_filled = stacked.selectExpr(
        *other_cols, *(f"coalesce({name}, array()) AS {name}" for name in array_cols)
    )
    exploded = null_filled.select(*other_cols, F.posexplode(F.arrays_zip(*array_cols)))
    col_no_expr = "col_offset + pos" if "col_offset" in other_cols else "pos"
    return exploded.select(*other_cols, F.expr(col_no_expr).alias("col_no"), "col.*")


def clear_positions(lines: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Return the positions in each scene that are clear and have valid data in all `bands`."""
    return explode_positions(stack_scene_lines(lines, (CLASS_BAND, *bands))).filter(
        is_clear() & all_valid(*bands)
    )


def join_profile_lines(
    profiles: DataFrame, lines: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Explode each profile into its raster rows and join them to their lines. `keys` must end with `row_no`.

    Joining by line rather than by raster reuses the shuffle that deduplicated `lines`.
    """
    return join_lines(
        profiles.select("*", explode_range("height").alias("row_no")), lines, keys, how
    )


def join_lines(
    requests: DataFrame, lines: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each request to its line on `keys`. Either side can be large, so neither is broadcast.

    Each line must have few requests. Points and parcels can be skewed towards one line, so they use `join_salted`.
    """
    return spread(requests, *keys).join(lines.hint("merge"), list(keys), how)


def join_summary(
    lines: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join `summary` to `lines` on all `keys` except the last, `row_no`. `lines` must be unique on `keys`.

    The summary is first joined to the key columns alone, then joined back using the existing partitioning
    of `lines`. This avoids reshuffling the cells or partitioning them by a key as coarse as a raster.
    """
    return join_lines(
        lines.select(*keys).join(summary, list(keys[:-1])), lines, keys, "inner"
    )


def array_columns(df: DataFrame) -> list[str]:
    """Return the names of the array-typed columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]
