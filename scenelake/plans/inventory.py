"""Maintain a persistent file inventory from storage event notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.sinks.batches import KeyedTable

EVENT_ORDER = ("modified_at", "event_id")


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each path by `modified_at`, breaking ties by `event_id`."""
    latest_event = F.max(F.struct(*EVENT_ORDER, "event_type", "size_bytes")).alias(
        "event"
    )
    return events.groupBy("path").agg(latest_event).select("path", "event.*")


class Inventory:
    """A table of the latest event for each path.

    Delete events are retained as tombstones, so a late-arriving put cannot restore a deleted file.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "path string, modified_at timestamp_ntz, event_id bigint, event_type string, size_bytes bigint"
        self.table = KeyedTable(spark, path, schema, ["path"], EVENT_ORDER)

    def merge(self, events: DataFrame, batch: int) -> None:
        """Upsert `events` under the given batch ID, however late they are. Batches may arrive in any order.

        Merging is idempotent per batch ID, so an interrupted job can safely be rerun.
        """
        if not self.table.has_batch(batch):
            self.table.write(get_latest_events(events), batch)
        self.table.compact(batch)

    def files(self) -> DataFrame:
        """Return the files currently in storage, each with its latest put event."""
        return (
            self.table.read()
            .filter("event_type = 'put'")
            .select("path", "event_id", "modified_at", "size_bytes")
        )
