"""Helpers for applying small NumPy functions (kernels) to rows with array columns.

Spark handles partitioning, shuffling and sorting; a kernel processes one block or one sorted group at a time.
Rows are transferred in Arrow batches. Kernels receive named tuples and yield dicts. In both, numeric arrays
are NumPy arrays with `MISSING` as the null sentinel, and timestamps are microseconds.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scenelake.cluster import spread

Kernel = Callable[..., Iterable[dict]]

MISSING = np.iinfo(np.int32).min

_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1 << 10


def map_rows(
    df: DataFrame, kernel: Kernel, passthrough_cols: Sequence[str], output_ddl: str
) -> DataFrame:
    """Call `kernel(row)` for each row.

    Each yielded dict becomes an output row with `passthrough_cols` plus the columns defined in `output_ddl`.
    """

    def process_partition(records: Iterator[tuple]) -> Iterator[dict]:
        for record in records:
            passthrough = {name: getattr(record, name) for name in passthrough_cols}
            for result in kernel(record):
                yield passthrough | result

    return _map_partitions(df, process_partition, passthrough_cols, output_ddl)


def map_groups(
    df: DataFrame,
    kernel: Kernel,
    keys: Sequence[str],
    output_ddl: str,
    order_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Call `kernel(records)` with an iterator over each group, sorted by `order_by`. The output includes `keys`.

    Unlike ``applyInArrow``, this lets many small groups share one batch and a large group span several.
    """

    def process_partition(records: Iterator[tuple]) -> Iterator[dict]:
        for group_key, group in groupby(
            records, lambda record: {name: getattr(record, name) for name in keys}
        ):
            for result in kernel(group):
                yield group_key | result

    return _map_partitions(
        spread(df, *keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        keys,
        output_ddl,
    )


def memoize(func: Callable, size: int = 256) -> Callable:
    """Wrap `func` in a per-task FIFO cache of `size` results. Unlike ``lru_cache``, the wrapper is serializable."""
    cache: dict = {}

    def wrapper(*args):
        if args not in cache:
            if len(cache) == size:
                del cache[next(iter(cache))]
            cache[args] = func(*args)
        return cache[args]

    return wrapper


def _map_partitions(
    df: DataFrame, func: Callable, passthrough_cols: Sequence[str], output_ddl: str
) -> DataFrame:
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(output_ddl),
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _to_batches(func(_to_records(batches)), arrow_schema), schema
    )


def _to_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from _from_arrow(batch.to_struct_array())


def _from_arrow(column: pa.Array) -> list:
    if pa.types.is_struct(column.type):
        record_cls = namedtuple("Record", [field.name for field in column.type])
        values = map(record_cls._make, zip(*map(_from_arrow, column.flatten())))
    elif pa.types.is_list(column.type):
        elements = _to_numpy(column.values)
        offsets = column.offsets.to_pylist()
        values = (elements[start:stop] for start, stop in zip(offsets, offsets[1:]))
    else:
        scalars = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        )
        return (
            scalars.to_pylist()
            if scalars.null_count
            else scalars.to_numpy(zero_copy_only=False).tolist()
        )
    if not column.null_count:
        return list(values)
    return [
        value if valid else None
        for value, valid in zip(values, column.is_valid().to_pylist())
    ]


def _to_numpy(elements: pa.Array) -> np.ndarray:
    """Convert numeric values to a 1-D array, or numeric structs to a 2-D array with one column per field."""
    if pa.types.is_struct(elements.type):
        return np.stack([_to_numpy(field) for field in elements.flatten()], axis=-1)
    return (elements.fill_null(MISSING) if elements.null_count else elements).to_numpy()


def _to_batches(results: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def build_batch(rows: list[dict]) -> pa.RecordBatch:
        columns = [
            _to_arrow([row[field.name] for row in rows], field.type) for field in schema
        ]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    var_length_cols = [
        field.name
        for field in schema
        if pa.types.is_list(field.type) or pa.types.is_binary(field.type)
    ]
    names = schema.names
    pending = []
    pending_bytes = 0
    for result in results:
        # Buffer only schema fields; other entries would hold memory without counting towards the batch size.
        pending.append({name: result.get(name) for name in names})
        pending_bytes += _ROW_BYTES + sum(
            memoryview(result[name]).nbytes
            for name in var_length_cols
            if name in result
        )
        if pending_bytes >= _BATCH_BYTES:
            yield build_batch(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield build_batch(pending)


def _to_arrow(values: list, arrow_type: pa.DataType) -> pa.Array:
    if not pa.types.is_list(arrow_type):
        return pa.array(values, arrow_type)
    offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, _from_numpy(np.concatenate(values), arrow_type.value_type), arrow_type
    )


def _from_numpy(elements: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    if pa.types.is_struct(arrow_type):
        fields = [
            _from_numpy(column, field.type)
            for column, field in zip(elements.T, arrow_type)
        ]
        return pa.StructArray.from_arrays(fields, fields=list(arrow_type))
    missing = elements == MISSING
    return pa.array(
        elements.astype(arrow_type.to_pandas_dtype(), copy=False),
        mask=missing if missing.any() else None,
    )
