"""Test that plans for hot keys and large tables match the simple plans' results and distribute work across tasks."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from scenelake.cluster import materialize
from scenelake.limits import (
    BROADCAST_ROWS,
    CELLS_PER_STRIP,
    EDGES_PER_TASK,
    ROWS_PER_KEY,
    SCENES_PER_SLICE,
)
from scenelake.operators.blocks import generate_block_extents
from scenelake.operators.joins import join_salted, join_lookup
from scenelake.operators.lines import stack_scene_lines
from scenelake.operators.parcels import covered_cells
from scenelake.operators.points import sample_points
from scenelake.operators.series import STRIP, apply_over_time
from scenelake.session import unless_set
from scenelake.streaming.runner import deduplicate_stream
from tests.comparison import assert_same_rows
from tests.made_up import NOON, frame, make_raster_lines, make_raster_profile
from tests.plans import get_physical_plan

TEMPORAL_JOBS = [
    "median_composite",
    "greenest_composite",
    "vegetation_loss",
    "temporal_gap_fill",
    "class_transitions",
]


@pytest.fixture
def tighten(spark):
    """Yield a function that lowers the limits until teardown, so no table is broadcastable and most keys are hot."""
    overrides = {
        BROADCAST_ROWS: 0,
        ROWS_PER_KEY: 2,
        SCENES_PER_SLICE: 2,
        CELLS_PER_STRIP: 100,
        EDGES_PER_TASK: 20,
    }

    def lower_limits():
        for limit, value in overrides.items():
            spark.conf.set(limit.key, value)

    yield lower_limits
    for limit in overrides:
        spark.conf.unset(limit.key)


def test_only_hot_tiles_are_sliced_and_slices_respect_size_limit(spark, tighten):
    times = {
        "BUSY": [NOON + timedelta(seconds=step) for step in range(7)],
        "QUIET": [NOON, NOON + timedelta(days=1)],
    }
    rows = [
        line
        for tile in times
        for ts in times[tile]
        for line in make_raster_lines(np.full((1, 40), 4), "SCL", tile, ts)
    ]

    def count_per_group(series):
        return (
            series.strips.groupBy(*STRIP, *["slice"] * series.sliced)
            .count()
            .select("tile", "col_offset", "count")
        )

    tighten()
    actual = apply_over_time(
        stack_scene_lines(frame(spark, "raster_lines", rows * 2), ["SCL"]),
        ["SCL"],
        count_per_group,
    ).collect()
    expected = {"BUSY": [1, 2, 2, 2], "QUIET": [2]}
    assert sorted(actual) == [
        (tile, offset, size)
        for tile in times
        for offset in (0, 32)
        for size in expected[tile]
    ]


def test_hot_key_is_salted_across_partitions(spark, tighten):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 1000 THEN 0 WHEN id < 2990 THEN id END AS key"
    )
    lookup_df = spark.range(2000).selectExpr(
        "id AS key", "explode(array(1, 2)) AS partner"
    )
    assert "BroadcastHashJoin [key" in get_physical_plan(
        join_lookup(skewed_df, lookup_df, ["key"], ["id"])
    )
    tighten()
    assert_same_rows(
        join_lookup(skewed_df, lookup_df, ["key"], ["id"]),
        skewed_df.join(lookup_df, "key"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined = (
            join_salted(skewed_df, lookup_df, ["key"], ["id"])
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert joined.task[joined.key == 0].nunique() > 1


def test_join_handles_hot_key_on_both_sides(spark, tighten):
    skewed_df = spark.range(90).selectExpr("id", "IF(id < 30, 0, id) AS key")
    lookup_df = spark.range(120).selectExpr(
        "id AS partner", "IF(id < 80, id % 2 * 50, id) AS key"
    )
    tighten()
    assert_same_rows(
        join_lookup(skewed_df, lookup_df, ["key"], ["id"]),
        skewed_df.join(lookup_df, "key"),
    )


def test_duplicate_events_are_dropped_before_stateful_operator(spark, tmp_path):
    spark.range(3000, numPartitions=1).selectExpr(
        "greatest(id, 2990) AS id"
    ).write.parquet(f"{tmp_path}/events")
    events = deduplicate_stream(
        spark.readStream.schema("id bigint").parquet(f"{tmp_path}/events"), "id"
    )
    query = events.writeStream.trigger(availableNow=True).start(
        format="noop", checkpointLocation=f"{tmp_path}/state"
    )
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        10,
        0,
    )


def test_points_and_parcels_on_one_line_are_distributed_across_partitions(spark):
    lines = frame(spark, "raster_lines", make_raster_lines([[7, 8]]))
    profiles = frame(
        spark, "raster_profiles", [make_raster_profile(2, 1, x=499970.0, y=30.0)]
    )
    points = spark.range(4000).selectExpr("id AS point_id", "9D AS lon", "0D AS lat")
    location_exprs = (
        "'T32UAA' AS tile",
        f"TIMESTAMP_NTZ '{NOON}' AS acquired_at",
        "array(0) AS places",
    )
    masks = spark.range(4000).selectExpr(
        "id AS parcel_id", *location_exprs, "2 AS width", "1 AS height"
    )
    parcels = materialize(generate_block_extents(masks))
    settings = {
        ROWS_PER_KEY.key: "100",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16",
    }
    with unless_set(spark, settings):
        point_cells = sample_points(points, lines, profiles).select("value")
        parcel_cells = covered_cells(parcels, lines, ["B04"]).select("b04")
        for cells in (point_cells, parcel_cells):
            values, partition_ids = zip(
                *cells.withColumn("task", F.spark_partition_id()).collect()
            )
            assert values == (7,) * 4000 and np.bincount(partition_ids).max() < 1500
