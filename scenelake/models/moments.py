"""Means and covariances of integer columns, using exact sums so results are independent of partitioning."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.spectral import SPECTRUM, SPECTRUM_LAYERS
from scenelake.operators.lines import clear_positions

MAX_GROUPS = 10_000


class Moments(NamedTuple):
    """A group's sample size, mean vector and scatter matrix (the sum of outer products of deviations)."""

    size: int
    mean: np.ndarray
    scatter: np.ndarray


def moments(vectors: DataFrame, columns: Sequence[str], group_key: Column) -> dict:
    """Compute `Moments` per `group_key`, such as a class label. Raise ValueError above `MAX_GROUPS` groups."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    terms = ["1", *columns, *(f"bigint({columns[i]}) * {columns[j]}" for i, j in pairs)]
    moments_by_key = {}
    for key, (size, *sums) in collect_exact_sums(vectors, terms, group_key).items():
        scatter = np.empty((len(columns), len(columns)))
        for (i, j), product_sum in zip(pairs, sums[len(columns) :]):
            scatter[i, j] = scatter[j, i] = (
                size * product_sum - sums[i] * sums[j]
            ) / size
        moments_by_key[key] = Moments(
            size, np.array([total / size for total in sums[: len(columns)]]), scatter
        )
    return moments_by_key


def collect_exact_sums(df: DataFrame, terms: Sequence[str], group_key: Column) -> dict:
    """Collect the sums of integer `terms` per `group_key`, merging fast 64-bit per-partition sums as decimals."""
    partial = df.select(
        "*", group_key.alias("key"), F.spark_partition_id().alias("part")
    ).groupBy("key", "part")
    partial = partial.agg(
        *(F.expr(f"sum({term}) AS sum{index}") for index, term in enumerate(terms))
    )
    totals = partial.groupBy("key").agg(
        *(F.sum(F.col(name).cast("decimal(28)")) for name in partial.columns[2:])
    )
    rows = totals.orderBy("key").take(MAX_GROUPS + 1)
    if len(rows) > MAX_GROUPS:
        raise ValueError(f"there are more than {MAX_GROUPS} groups")
    return {key: [int(total) for total in sums] for key, *sums in rows}


def principal_components(lines: DataFrame) -> DataFrame:
    """Return the principal components of all clear spectra, ordered by descending `variance`.

    Each is signed so that its largest-magnitude entry is positive. The result is empty if no two spectra differ.
    """
    variances = np.empty(0)
    vectors = np.empty((len(SPECTRUM), 0))
    stats = moments(clear_positions(lines, SPECTRUM), SPECTRUM_LAYERS, F.lit(True)).get(
        True
    )
    if stats and stats.scatter.any():
        variances, vectors = np.linalg.eigh(stats.scatter / (stats.size - 1))
        variances = np.maximum(variances[::-1], 0)
        vectors = vectors[:, ::-1]
        vectors = vectors * np.sign(
            vectors[np.abs(vectors).argmax(axis=0), np.arange(variances.size)]
        )
    summary = {
        "component": np.arange(1, variances.size + 1, dtype=np.int32),
        "variance": variances,
        "variance_share": variances / variances.sum(),
    }
    return lines.sparkSession.createDataFrame(
        pa.table(summary | dict(zip(SPECTRUM_LAYERS, vectors)))
    )
