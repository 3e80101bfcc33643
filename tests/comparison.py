"""Helpers for comparing Spark and DuckDB results."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scenelake.sources.archive import SCHEMAS


def run_sql(archive_dir: str, sql: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run a DuckDB statement against an archive's tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(archive_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-10,
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            row = next(
                index
                for index, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(row, 1).to_pylist()} is not {expected.slice(row, 1).to_pylist()}"
            )


def _canonicalize(rows: DataFrame | pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and sort by the non-nested columns, with floating-point keys last."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    dtypes = (
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    )
    table = table.cast(pa.schema(zip(table.column_names, dtypes)))
    sort_keys = [field for field in table.schema if not pa.types.is_nested(field.type)]
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in sorted(
                sort_keys, key=lambda field: pa.types.is_floating(field.type)
            )
        ]
    )
