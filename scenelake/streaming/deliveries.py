"""Streaming jobs that track file deliveries.

No watermark is set, because late notifications must never be dropped. The state holds only a few numbers
per scene, hour or event ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import materialize
from scenelake.functions.spectral import RGB_BANDS, layer
from scenelake.operators import catalog
from scenelake.operators.deliveries import DELIVERY, get_delivered_bands
from scenelake.operators.lines import filter_by_bands
from scenelake.plans.lake import Lake
from scenelake.sinks.batches import BatchTable, KeyedTable
from scenelake.sources.folders import split_paths
from scenelake.streaming.runner import (
    deduplicate_stream,
    for_each_batch,
    upsert_aggregate,
    with_batch_id,
)

_MEMBERS_SCHEMA = "tile string, layer bigint, path string, copies bigint"
_GOLD_SCHEMA = "tile string, gold_storage_path string, silver_storage_paths array<string>, batch bigint"


def track_ready_scenes(events: DataFrame, lake: Lake) -> DataFrame:
    """Maintain a table of deliveries that have all three RGB bands, with the first and last band's arrival times.

    A scene is inserted by the batch that completes it, and updated if a late event has an earlier arrival time.
    """
    rgb_puts = filter_by_bands(
        get_delivered_bands(split_paths(events.filter("event_type = 'put'"))),
        *RGB_BANDS,
    )
    arrival_cols = [layer(band) for band in RGB_BANDS]
    scenes = rgb_puts.groupBy(*DELIVERY).agg(
        *(
            F.expr(f"min(IF(band = '{band}', received_at, NULL))").alias(name)
            for band, name in zip(RGB_BANDS, arrival_cols)
        )
    )
    ready_scenes = scenes.dropna(subset=arrival_cols).select(
        *DELIVERY,
        F.least(*arrival_cols).alias("first_at"),
        F.greatest(*arrival_cols).alias("ready_at"),
    )
    return upsert_aggregate(ready_scenes, lake, "ready_scenes", DELIVERY)


def monitor_arrivals(events: DataFrame, lake: Lake) -> DataFrame:
    """Maintain hourly totals of puts, deletes, bytes, empty files and late notifications, deduplicated by event ID."""
    unique_events = deduplicate_stream(events.drop("path"), "event_id")
    hourly_groups = unique_events.groupBy(
        F.window("modified_at", "1 hour").start.alias("window_start")
    )
    hourly_metrics = hourly_groups.agg(
        F.expr("count_if(event_type = 'put') AS put_count"),
        F.expr("count_if(event_type = 'delete') AS delete_count"),
        F.expr(
            "coalesce(sum(IF(event_type = 'put', size_bytes, NULL)), 0) AS put_bytes"
        ),
        F.expr("count_if(event_type = 'put' AND size_bytes = 0) AS empty_count"),
        F.expr("count_if(received_at - modified_at > INTERVAL 1 HOUR) AS late_count"),
    )
    return upsert_aggregate(hourly_metrics, lake, "arrivals", ["window_start"])


def upsert_gold(raw: DataFrame, lake: Lake) -> DataFrame:
    """Upsert into the gold table as raw rows arrive, rewriting only the tiles affected by each batch."""
    members_table = BatchTable(
        lake.spark,
        lake.folder("streams", "gold_members"),
        _MEMBERS_SCHEMA,
        bucket_by="tile",
    )
    gold_table = KeyedTable(
        lake.spark, lake.folder("streams", "gold"), _GOLD_SCHEMA, ["tile"], ["batch"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_members = materialize(catalog.gold_members(batch_df))
        members_table.write(new_members, batch_id)
        affected_members = (
            members_table.read(batch_id, near=new_members)
            .join(new_members.select("tile").distinct(), "tile", "left_semi")
            .union(new_members)
        )
        file_counts = affected_members.groupBy("tile", "layer", "path").agg(
            F.sum("copies").alias("copies")
        )
        gold_table.write(
            with_batch_id(
                catalog.aggregate_gold_rows(file_counts, lake.gold_location), batch_id
            ),
            batch_id,
        )
        members_table.compact(batch_id)
        gold_table.compact(batch_id)

    silver = catalog.build_silver_catalog(
        catalog.build_bronze_catalog(raw, lake.bronze_location), lake.silver_location
    )
    for_each_batch(silver, lake, "gold", upsert_batch)
    return gold_table.read().drop("batch")
