"""Idempotent sinks for ``foreachBatch``: Parquet tables that commit each batch ID exactly once.

Each write attempt uses its own folder, which is committed once Spark writes the success marker.
A replayed batch finds that marker and skips the write, and failed attempts are never read. Nothing is
overwritten, renamed or deleted, so these guarantees also hold on object stores.

Batches are stored in a folder tree with one level per digit of the batch ID. Once all children of a node are
committed, their rows are compacted into that node. This keeps folder listings small, lets readers scan only a
few nodes per level, and rewrites each row once per level rather than once per compaction.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scenelake.cluster import glob_paths, unique_name
from scenelake.sinks import tables

_LEVELS = 9


class BatchTable:
    """An append-only table written in numbered batches; `options` are passed to the Parquet writer.

    If `bucket_by` is set, rows are hash-bucketed by that column so that reads can prune buckets.
    """

    FAN_IN = 8
    BUCKETS = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        options: Mapping | None = None,
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.options = options
        self.bucket_by = bucket_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return bool(self._stored(self._leaf(batch_id)))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Commit the rows of a batch, unless that batch is already committed."""
        if self.has_batch(batch_id):
            # A stateful stream commits its state only if the replayed batch is consumed.
            df.write.format("noop").mode("append").save()
        else:
            self._commit(df, self._leaf(batch_id))

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read all batches, or only those with IDs below `before`, so a replay sees the same rows as its first attempt.

        If `near` is given, read only the buckets that its rows hash to.
        """
        return self._scan(self.folders(before), near)

    def folders(self, before: int | None = None, node: str = "") -> list[str]:
        """Return the minimal list of folders covering all batches, or those with IDs below `before`."""
        min_id, max_id = (
            int(node.ljust(_LEVELS, str(digit)), self.FAN_IN)
            for digit in (0, self.FAN_IN - 1)
        )
        if before is not None and min_id >= before:
            return []
        if (before is None or max_id < before) and (committed := self._stored(node)):
            return committed
        child_digits = sorted(
            path[-1] for path in glob_paths(self.spark, f"{self._folder(node)}/[0-9]")
        )
        return [
            folder
            for digit in child_digits
            for folder in self.folders(before, node + digit)
        ]

    def compact(
        self,
        batch_id: int,
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the nodes completed by this batch, retaining only the rows returned by `filter_rows`."""
        node = self._leaf(batch_id)
        while node := node[:-1]:
            child_folders = [
                folder
                for digit in range(self.FAN_IN)
                for folder in self._stored(f"{node}{digit}")
            ]
            if len(child_folders) < self.FAN_IN:
                return
            if not self._stored(node):
                self._commit(filter_rows(self._merged(self._scan(child_folders))), node)

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _leaf(self, batch_id: int) -> str:
        if not 0 <= batch_id < self.FAN_IN**_LEVELS:
            raise ValueError(
                f"batches are numbered from 0 to below {self.FAN_IN**_LEVELS}, not {batch_id}"
            )
        return np.base_repr(batch_id, self.FAN_IN).zfill(_LEVELS)

    def _folder(self, node: str) -> str:
        return "/".join([self.path, *node])

    def _stored(self, node: str) -> list[str]:
        """Return the node's committed attempt folder as a one-element list, or an empty list if there is none."""
        parent = self._folder(node)
        return [
            f"{parent}/{name}"
            for name in tables.list_committed_folders(self.spark, parent, "rows_*")[:1]
        ]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), self.BUCKETS).alias("bucket")

    def _commit(self, df: DataFrame, node: str) -> None:
        df = df.select(self.schema.names)
        attempt_path = f"{self._folder(node)}/{unique_name('rows')}"
        if self.bucket_by:
            df = df.select("*", self._bucket()).hint("rebalance", "bucket")
        tables.write(
            df, attempt_path, ["bucket"] if self.bucket_by else [], self.options
        )

    def _scan(self, folders: list[str], near: DataFrame | None = None) -> DataFrame:
        if folders and self.bucket_by:
            bucket_ids = range(self.BUCKETS)
            if near is not None:
                bucket_ids = [
                    bucket
                    for (bucket,) in near.select(self._bucket()).distinct().collect()
                ]
            bucket_paths = (
                path
                for folder in folders
                for path in glob_paths(self.spark, f"{folder}/bucket=*")
            )
            folders = [
                path
                for path in bucket_paths
                if int(path.rpartition("=")[2]) in bucket_ids
            ]
        if folders:
            return self.spark.read.schema(self.schema).parquet(*folders)
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return self.spark.range(0).select(*null_cols).limit(0)


class KeyedTable(BatchTable):
    """A merge-on-read table that supports upserts; keys must be unique within each batch.

    For each key, the row with the highest `precedence` values is current, regardless of batch order.
    Write cost depends only on the batch size, because rows are merged during reads and compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence: Sequence[str],
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path, schema, bucket_by=bucket_by)
        self.keys = list(keys)
        self.precedence = list(precedence)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row per key, optionally only for keys that match `near` on the shared key columns."""
        folders = self.folders(before)
        df = self._scan(folders, near)
        if near is not None:
            join_keys = [key for key in self.keys if key in near.columns]
            df = df.join(near.select(join_keys).distinct(), join_keys, "left_semi")
        return (self._merged(df) if len(folders) > 1 else df).select(self.schema.names)

    def _merged(self, df: DataFrame) -> DataFrame:
        current_row = F.max_by(F.struct(*self.schema.names), F.struct(*self.precedence))
        return df.groupBy(*self.keys).agg(current_row.alias("row")).select("row.*")
