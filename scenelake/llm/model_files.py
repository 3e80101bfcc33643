"""Persistence for model arrays, so a model trained once scores all later batches consistently.

I/O goes through Spark, so any storage it supports works. Each array is one row in NumPy's .npy format, never a pickle.
"""

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from scenelake.models.parameters import save_parameters


def save_arrays(
    spark: SparkSession, arrays: Mapping[str, ArrayLike], path: str
) -> None:
    """Write named arrays to the directory `path`, which must not already exist."""
    save_parameters(
        spark,
        pa.table({"name": list(arrays), "npy": list(map(_to_bytes, arrays.values()))}),
        path,
    )


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`. The round trip is bit-exact."""
    rows = spark.read.parquet(path).select("name", "npy").collect()
    return {
        name: np.load(io.BytesIO(content), allow_pickle=False) for name, content in rows
    }


def _to_bytes(array: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
