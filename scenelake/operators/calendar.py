"""Chronological ordering of each tile's scenes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.functions.times import seconds_between


def build_scene_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct scenes in `df`, with a zero-based `scene_no` per tile and `previous_at`.

    Scenes are sorted within each day. The per-tile window only sorts daily aggregates, so a
    tile with very many scenes is never sorted in a single task.
    """
    days = df.groupBy("tile", F.to_date("acquired_at").alias("day")).agg(
        F.sort_array(F.collect_set("acquired_at")).alias("times")
    )
    tile_window = Window.partitionBy("tile").orderBy("day")
    day_offsets = days.select(
        "tile",
        "day",
        F.size("times").alias("scenes"),
        F.array_max("times").alias("last"),
    ).select(
        "tile",
        "day",
        (F.sum("scenes").over(tile_window) - F.col("scenes")).alias("scenes_before"),
        F.lag("last").over(tile_window).alias("last_before"),
    )
    lagged = days.join(day_offsets, ["tile", "day"]).withColumns(
        {
            "acquired_at": F.col("times"),
            "previous_at": F.expr("slice(array(last_before) || times, 1, size(times))"),
        }
    )
    scenes = lagged.select(
        "tile",
        "scenes_before",
        F.posexplode(F.arrays_zip("acquired_at", "previous_at")),
    )
    return scenes.selectExpr(
        "tile", "col.acquired_at", "scenes_before + pos AS scene_no", "col.previous_at"
    )


def revisit_gaps(scenes: DataFrame) -> DataFrame:
    """Return each tile's scene count, time range, and maximum and median gap between consecutive scenes."""
    gap = seconds_between(F.col("previous_at"), F.col("acquired_at")).cast("bigint")
    # The median keeps one counter per distinct gap. Gaps sum to the tile's time span, so even
    # a century of data has at most 80,000 distinct values.
    return (
        build_scene_calendar(scenes)
        .withColumn("gap", gap)
        .groupBy("tile")
        .agg(
            F.count("*").alias("scene_count"),
            F.min("acquired_at").alias("first_at"),
            F.max("acquired_at").alias("last_at"),
            F.max("gap").alias("max_gap_seconds"),
            F.expr(
                "min_by(previous_at, struct(-gap, previous_at)) FILTER (WHERE gap IS NOT NULL) AS max_gap_from"
            ),
            F.median("gap").alias("median_gap_seconds"),
        )
    )
