"""Helpers for running streaming queries with the available-now trigger."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scenelake.cluster import parallelism
from scenelake.plans.lake import STAGES, Lake
from scenelake.session import SMALL_ARROW_BATCH_CONF, unless_set
from scenelake.sinks.batches import KeyedTable

# Arbitrarily late events must be processed, so state is never evicted. Keep it on disk rather than on
# the executor heap, and checkpoint only the changes from each micro-batch.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Adaptive query execution does not adjust the number of state partitions or file-listing tasks.
_PARALLELISM_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def append_to_table(rows: DataFrame, lake: Lake, table: str) -> DataFrame:
    """Append all available rows to a catalog table written only by this stream, and return the table."""
    if table in STAGES or lake.has_versions(table):
        raise ValueError(
            f"table {table} belongs to a batch job, which replaces all its rows"
        )
    lake.prepare()
    with _available_now_writer(rows, lake, table) as writer:
        writer.toTable(
            lake.table_name(table), "parquet", path=lake.folder("streams", table)
        ).awaitTermination()
    lake.spark.catalog.refreshTable(lake.table_name(table))
    return lake.table(table)


def for_each_batch(
    rows: DataFrame,
    lake: Lake,
    job: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `process_batch` on each available micro-batch. A restart may replay the last batch with the same ID."""
    with _available_now_writer(rows, lake, job) as writer:
        writer.outputMode(mode).foreachBatch(process_batch).start().awaitTermination()


def upsert_aggregate(
    aggregate: DataFrame, lake: Lake, job: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate in each micro-batch, and return the stored table."""
    table = KeyedTable(
        lake.spark,
        lake.folder("streams", job),
        with_batch_id(aggregate, 0).schema,
        keys,
        ["batch"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(with_batch_id(batch_df, batch_id), batch_id)
        table.compact(batch_id)

    for_each_batch(aggregate, lake, job, upsert_batch, mode="update")
    return table.read().drop("batch")


def deduplicate_stream(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key` across all micro-batches. Rows with the same key must be identical.

    Streaming `dropDuplicates` shuffles every duplicate, so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates([key])


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add the batch ID as a `batch` column, which keyed tables use to select the latest row per key."""
    return rows.withColumn("batch", F.lit(batch_id).cast("bigint"))


@contextmanager
def _available_now_writer(
    rows: DataFrame, lake: Lake, job: str
) -> Iterator[DataStreamWriter]:
    parallelism_conf = dict.fromkeys(
        _PARALLELISM_CONF_KEYS, str(parallelism(lake.spark))
    )
    with unless_set(
        lake.spark, _ROCKSDB_STATE_CONF | SMALL_ARROW_BATCH_CONF | parallelism_conf
    ):
        yield rows.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", lake.folder("checkpoints", job)
        )
