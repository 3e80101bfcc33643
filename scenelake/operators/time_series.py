"""Time series operators: compositing and change detection at each position of a tile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.cluster import materialize, spread
from scenelake.functions.arrays import explode_range, median_of_sorted
from scenelake.functions.spectral import (
    CLASS_BAND,
    CLEAR_CLASSES,
    NEAR_INFRARED,
    RGB_BANDS,
    RGB_LAYERS,
    VEGETATION_BANDS,
    layer,
    ndvi,
)
from scenelake.functions.times import to_instant
from scenelake.keys import POSITION, SCENE, SCENE_LINE
from scenelake.limits import SCENES_PER_SLICE
from scenelake.operators.calendar import build_scene_calendar
from scenelake.operators.joins import broadcast_if_small, is_broadcastable
from scenelake.operators.lines import stack_scene_lines, vegetation_lines, join_summary
from scenelake.operators.series import STRIP, TILE_POSITION, Series, apply_over_time

_CLASS_LAYER = layer(CLASS_BAND)
_QUARTER_KEYS = ("year", "quarter")


def latest_clear(
    stacked: DataFrame, keys: Sequence[str] = (), scenes: DataFrame | None = None
) -> DataFrame:
    """Return the timestamp and RGB values of the latest clear observation per tile, position and extra `keys`."""

    def select_latest(series: Series) -> DataFrame:
        latest_aggs = (
            F.max_by(name, "acquired_at").alias(name)
            for name in ("acquired_at", *RGB_LAYERS)
        )
        return series.observations().groupBy(*TILE_POSITION, *keys).agg(*latest_aggs)

    return apply_over_time(stacked, RGB_BANDS, select_latest, scenes).drop("col_offset")


def median_composite(lines: DataFrame) -> DataFrame:
    """Compute the exact median of each visible band over the clear observations, per tile, quarter and position."""

    def compute_medians(series: Series) -> DataFrame:
        medians = (
            _medians_from_counts(series)
            if series.sliced
            else _medians_from_sorted_arrays(series)
        )
        return medians.select(
            "tile", *_QUARTER_KEYS, *POSITION, "observation_count", *RGB_LAYERS
        )

    stacked = stack_scene_lines(lines, (CLASS_BAND, *RGB_BANDS))
    with_quarter = stacked.withColumns(
        {"year": F.year("acquired_at"), "quarter": F.quarter("acquired_at")}
    )
    return apply_over_time(with_quarter, RGB_BANDS, compute_medians)


def greenest_composite(lines: DataFrame) -> DataFrame:
    """Return the clear observation with the highest NDVI per tile, year and position, taking the earliest on ties."""

    def select_max_ndvi(series: Series) -> DataFrame:
        ndvi_window = Window.partitionBy(*TILE_POSITION, "year").orderBy(
            F.desc("ndvi"), "acquired_at"
        )
        ranked = _ndvi_observations(series).withColumn(
            "rank", F.row_number().over(ndvi_window)
        )
        return ranked.filter("rank = 1").select(
            "tile", "year", *POSITION, "acquired_at", "ndvi", *RGB_LAYERS
        )

    stacked = stack_scene_lines(lines, (CLASS_BAND, NEAR_INFRARED, *RGB_BANDS))
    return apply_over_time(
        stacked.withColumn("year", F.year("acquired_at")),
        VEGETATION_BANDS,
        select_max_ndvi,
    )


def vegetation_loss(lines: DataFrame, drop_threshold: float = 0.2) -> DataFrame:
    """Return clear observations whose NDVI is more than `drop_threshold` below the previous one at that position."""

    def add_previous_ndvi(series: Series) -> DataFrame:
        return series.with_previous(_ndvi_observations(series), "acquired_at", "ndvi")

    losses = apply_over_time(
        vegetation_lines(lines), VEGETATION_BANDS, add_previous_ndvi
    ).filter(F.col("previous_ndvi") - F.col("ndvi") > drop_threshold)
    return losses.selectExpr(
        *SCENE,
        *POSITION,
        "previous_acquired_at AS previous_at",
        "previous_ndvi",
        "ndvi",
    )


def fill_cloud_gaps(lines: DataFrame) -> DataFrame:
    """Return each position's NDVI for every scene from its first clear observation to its last.

    Scenes without an observation are interpolated linearly in time and marked as `filled`.
    """
    time_col = F.unix_micros(to_instant(F.col("acquired_at"))).alias("time")
    calendar = materialize(
        build_scene_calendar(lines).select(*SCENE, "scene_no", time_col)
    )
    interpolation_expr = "previous_ndvi + (ndvi - previous_ndvi) * ((time - previous_time) / (next_time - previous_time))"

    def interpolate_gaps(series: Series) -> DataFrame:
        observations = series.with_previous(
            _ndvi_observations(series), "scene_no", "time", "ndvi"
        )
        # Explode each observation into one row for its own scene and one per scene missed since the previous observation.
        exploded = observations.select(
            "*",
            explode_range("coalesce(scene_no - previous_scene_no, 1)").alias("back"),
        )
        scenes = exploded.withColumn(
            "scene_no", F.expr("scene_no - back")
        ).withColumnRenamed("time", "next_time")
        return _with_times(scenes, calendar, series).selectExpr(
            *SCENE,
            *POSITION,
            f"IF(back = 0, ndvi, {interpolation_expr}) AS ndvi",
            "back > 0 AS filled",
        )

    return apply_over_time(
        join_summary(vegetation_lines(lines), calendar, SCENE_LINE),
        VEGETATION_BANDS,
        interpolate_gaps,
        calendar,
    )


def class_transitions(lines: DataFrame) -> DataFrame:
    """Count positions by year-over-year transition of their most frequent land cover class, per tile and year."""

    def count_transitions(series: Series) -> DataFrame:
        class_counts = F.array(
            *(F.count_if(F.col(_CLASS_LAYER) == value) for value in CLEAR_CLASSES)
        ).alias("votes")
        modal_class = F.element_at(
            F.lit(list(CLEAR_CLASSES)),
            F.array_position("votes", F.array_max("votes")).cast("int"),
        )
        yearly = (
            series.observations()
            .groupBy(*TILE_POSITION, "year")
            .agg(class_counts)
            .withColumn("to_class", modal_class)
        )
        window = Window.partitionBy(*TILE_POSITION).orderBy("year")
        transitions = yearly.withColumns(
            {
                "from_class": F.lag("to_class").over(window),
                "before": F.lag("year").over(window),
            }
        )
        consecutive = transitions.filter("before = year - 1")
        return consecutive.groupBy("tile", "year", "from_class", "to_class").agg(
            F.count("*").alias("cell_count")
        )

    stacked = stack_scene_lines(lines, (CLASS_BAND,)).withColumn(
        "year", F.year("acquired_at")
    )
    return apply_over_time(stacked, (CLASS_BAND,), count_transitions)


def _ndvi_observations(series: Series) -> DataFrame:
    return series.observations().withColumn("ndvi", ndvi())


def _with_times(cells: DataFrame, calendar: DataFrame, series: Series) -> DataFrame:
    """Look up `acquired_at` and `time` by `scene_no` for rows co-partitioned with the strips of `series`."""
    if series.sliced:
        skewed_tiles = calendar.filter(
            F.col("scene_no") == SCENES_PER_SLICE.of(calendar)
        ).select("tile")
        return cells.join(
            broadcast_if_small(calendar.join(skewed_tiles, "tile", "left_semi")),
            ["tile", "scene_no"],
        )
    if is_broadcastable(calendar):
        return cells.join(F.broadcast(calendar), ["tile", "scene_no"])
    # A non-skewed tile's timestamps fit in one array. Replicate it to each of the tile's strips to avoid shuffling cells.
    first_slices = calendar.filter(
        F.col("scene_no") < SCENES_PER_SLICE.of(calendar)
    ).groupBy("tile")
    tile_times = first_slices.agg(
        *(
            F.sort_array(F.collect_list(name)).alias(name)
            for name in ("acquired_at", "time")
        )
    )
    strip_times = spread(
        series.strips.select(*STRIP).distinct().join(tile_times, "tile"), *STRIP
    )
    joined = cells.join(strip_times.hint("merge"), list(STRIP))
    return joined.withColumns(
        {name: F.expr(f"{name}[scene_no]") for name in ("acquired_at", "time")}
    )


def _medians_from_counts(series: Series) -> DataFrame:
    """Compute medians from value counts. There are at most 65,536 distinct values, regardless of series length."""
    medians = (F.median(name).alias(name) for name in RGB_LAYERS)
    by_position = series.observations().groupBy(*TILE_POSITION, *_QUARTER_KEYS)
    return by_position.agg(F.count("*").alias("observation_count"), *medians)


def _medians_from_sorted_arrays(series: Series) -> DataFrame:
    """Compute medians from sorted arrays, which is several times faster than counting values.

    Only for non-skewed tiles, whose strips have few enough scenes to collect into an array.
    """
    layers = (_CLASS_LAYER, *RGB_LAYERS)

    def is_clear_and_valid(cell: Column) -> Column:
        red, green, blue = (cell[name] for name in RGB_LAYERS)
        return (
            cell[_CLASS_LAYER].isin(*CLEAR_CLASSES)
            & (red > 0)
            & (green > 0)
            & (blue > 0)
        )

    def get_observations_at(index: Column) -> Column:
        cells = F.transform(
            "scenes",
            lambda scene: F.struct(
                *(F.get(scene[name], index).alias(name) for name in layers)
            ),
        )
        return F.filter(cells, is_clear_and_valid)

    strips = series.strips.groupBy(*STRIP, *_QUARTER_KEYS).agg(
        F.collect_list(F.struct(*layers)).alias("scenes"),
        F.max(F.size(_CLASS_LAYER)).alias("width"),
    )
    per_column = F.transform(
        F.sequence(F.lit(0), F.greatest(F.col("width") - 1, F.lit(0))),
        get_observations_at,
    )
    observations = strips.select(
        *STRIP, *_QUARTER_KEYS, F.posexplode(per_column).alias("col", "seen")
    ).filter("size(seen) > 0")
    sorted_bands = observations.withColumns(
        {name: F.sort_array(F.col("seen")[name]) for name in RGB_LAYERS}
    )
    return sorted_bands.withColumns(
        {
            "col_no": F.expr("col_offset + col"),
            "observation_count": F.size("seen").cast("bigint"),
        }
        | {name: median_of_sorted(name) for name in RGB_LAYERS}
    )
