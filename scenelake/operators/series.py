"""Partitioning that co-locates the time series of each position in a tile.

Scenes of a tile are matched by position. Their lines are split into short strips and shuffled once,
still packed; windows and aggregates over `TILE_POSITION` then run without another shuffle.

A *skewed* tile has more scenes than one task should hold. Its strips are also partitioned by time, into
slices of consecutive scenes, and only the partial aggregates of each slice are shuffled again.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.cluster import materialize, spread
from scenelake.functions.arrays import explode_range
from scenelake.functions.spectral import CLASS_BAND, all_valid, is_clear, layer
from scenelake.keys import SCENE, SCENE_LINE
from scenelake.limits import SCENES_PER_SLICE
from scenelake.operators.calendar import build_scene_calendar
from scenelake.operators.joins import broadcast_if_small
from scenelake.operators.lines import array_columns, explode_positions, join_summary

STRIP_COLUMNS = 32
STRIP = ("tile", "row_no", "col_offset")

# `col_offset` is logically redundant, but tells Spark that each position's rows are already co-located.
TILE_POSITION = (*STRIP, "col_no")


@dataclass(frozen=True)
class Series:
    """The `strips` of a set of tiles, partitioned by `STRIP`, and also by `slice` if `sliced` is true."""

    strips: DataFrame
    required: Sequence[str]
    sliced: bool

    def observations(self) -> DataFrame:
        """Return one row per scene and position that is clear and has data in the `required` bands."""
        return explode_positions(self.strips).filter(
            is_clear() & all_valid(*self.required)
        )

    def with_previous(
        self, observations: DataFrame, time_col: str, *value_cols: str
    ) -> DataFrame:
        """Select `time_col` and `value_cols`, plus the previous observation's values at each position as `previous_NAME`."""
        columns = (time_col, *value_cols)

        def add_lag_columns(
            df: DataFrame, keys: Sequence[str], source_template: str = "{}"
        ) -> DataFrame:
            window = Window.partitionBy(*keys).orderBy(time_col)
            previous = (
                F.lag(source_template.format(name))
                .over(window)
                .alias(f"previous_{name}")
                for name in columns
            )
            return df.select(*TILE_POSITION, *columns, *previous)

        if not self.sliced:
            return add_lag_columns(observations, TILE_POSITION)
        within_slices = add_lag_columns(observations, (*TILE_POSITION, "slice")).dropna(
            subset=f"previous_{time_col}"
        )
        # Pair each slice's first observation with the last one of the previous non-empty slice.
        slice_boundaries = observations.groupBy(*TILE_POSITION, "slice").agg(
            *(F.min_by(name, time_col).alias(name) for name in columns),
            *(F.max_by(name, time_col).alias(f"last_{name}") for name in columns),
        )
        return within_slices.union(
            add_lag_columns(slice_boundaries, TILE_POSITION, "last_{}")
        )


def apply_over_time(
    stacked: DataFrame,
    required: Sequence[str],
    operator: Callable[[Series], DataFrame],
    scenes: DataFrame | None = None,
) -> DataFrame:
    """Apply `operator` to the output of `stack_scene_lines`, processing any skewed tiles separately.

    `scenes` is an optional, cheaper source of scene keys. It must cover at least the scenes in `stacked`.
    """
    slice_size = SCENES_PER_SLICE.of(stacked)
    scenes = (stacked if scenes is None else scenes).select(*SCENE).distinct()
    skewed_tiles = (
        scenes.groupBy("tile")
        .count()
        .filter(F.col("count") > slice_size)
        .select("tile")
    )

    def apply(df: DataFrame, *slice_keys: str) -> DataFrame:
        complete_lines = df.dropna(
            subset=[layer(band) for band in (CLASS_BAND, *required)]
        )
        return operator(
            Series(
                spread(_split_into_strips(complete_lines), *STRIP, *slice_keys),
                required,
                sliced=bool(slice_keys),
            )
        )

    if skewed_tiles.isEmpty():
        return apply(stacked)
    skewed_tiles = broadcast_if_small(materialize(skewed_tiles))
    slices = build_scene_calendar(
        scenes.join(skewed_tiles, "tile", "left_semi")
    ).selectExpr(*SCENE, f"scene_no div {slice_size} AS slice")
    sliced = join_summary(
        stacked.join(skewed_tiles, "tile", "left_semi"), slices, SCENE_LINE
    )
    return apply(stacked.join(skewed_tiles, "tile", "left_anti")).unionByName(
        apply(sliced, "slice")
    )


def _split_into_strips(stacked: DataFrame) -> DataFrame:
    array_cols = array_columns(stacked)
    max_length = F.greatest(F.lit(0), *map(F.array_size, array_cols))
    strips = stacked.select(
        "*", explode_range(F.ceil(max_length / STRIP_COLUMNS)).alias("strip")
    )
    offset = F.col("strip") * STRIP_COLUMNS
    slice_exprs = {
        name: F.slice(name, offset + 1, STRIP_COLUMNS) for name in array_cols
    }
    return strips.withColumns(slice_exprs | {"col_offset": offset}).drop("strip")
