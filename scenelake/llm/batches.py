"""Apply vectorized functions to a text column in size-limited Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20

# Even an empty text allocates a vector or signature, so assume a minimum row size to cap batches of short texts.
_MIN_ROW_BYTES = 1 << 10


def map_texts(
    df: DataFrame,
    column: str,
    kernel: Callable[[pa.Array], Mapping],
    added_ddl: str,
    keep: Sequence[str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `kernel` to a text column, returning the `keep` columns and the added columns for each input row.

    `kernel(texts)` must return the columns declared in `added_ddl`, keyed by name. Nulls in `column` are passed
    as empty strings. An added column replaces a `keep` column of the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    keep = [name for name in keep if name.lower() not in added_schema.names]
    input_df = df.select(*dict.fromkeys([*keep, column]))

    def append_columns(batch: pa.RecordBatch) -> list[Mapping]:
        return [
            {name: batch[name] for name in keep} | kernel(batch[column].fill_null(""))
        ]

    schema = StructType([*(input_df.schema[name] for name in keep), *added_schema])
    return map_batches(input_df, column, append_columns, schema, batch_bytes)


def map_batches(
    df: DataFrame,
    column: str,
    kernel: Callable,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `kernel(batch)`, which yields dicts of columns, to batches with about `batch_bytes` of `column` data."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column, batch_bytes):
            for columns in kernel(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly by the byte size of `column`. A slice may exceed `batch_bytes` by less than its last row."""
    for batch in filter(len, batches):
        row_sizes = np.maximum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), _MIN_ROW_BYTES
        )
        offsets = np.concatenate([[0], np.cumsum(row_sizes)])
        split_points = np.searchsorted(
            offsets, np.linspace(0, offsets[-1], offsets[-1] // batch_bytes + 2)
        )
        for start, stop in pairwise(np.unique(split_points)):
            yield batch[start:stop]
        release_memory()


def release_memory() -> None:
    """Release unused memory to the operating system.

    The Arrow and libc allocators both retain freed memory, and Spark reuses Python workers. Without this,
    a worker would hold one stage's peak memory through all later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter for use in tasks that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size. The result is cached in the
    broadcast value, which workers reuse across tasks, so any caches inside the result stay warm.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(
                *broadcast_state.value["arguments"]
            )
        return broadcast_state.value["built"]

    return get_or_create
