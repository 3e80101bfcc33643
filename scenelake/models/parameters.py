"""Helpers to render fitted model parameters as SQL over the band columns and save them as a table."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import SparkSession

from scenelake.functions.spectral import SPECTRUM_LAYERS
from scenelake.sinks import tables


def linear_score_sql(intercept: float, weights: Iterable[float]) -> str:
    """Build SQL for `intercept` plus the weighted sum of the spectrum's bands."""
    terms = (
        f"{float(weight)!r}D * {name}"
        for weight, name in zip(weights, SPECTRUM_LAYERS, strict=True)
    )
    return " + ".join([f"{float(intercept)!r}D", *terms])


def grid_cell_sql(bin_template: str, bits: int) -> str:
    """Build SQL that bit-packs per-band bin indices into one integer; `bin_template` uses ``{}`` for the band."""
    bins = (f"bigint({bin_template.format(name)})" for name in SPECTRUM_LAYERS)
    return " + ".join(
        f"shiftleft({band_bin}, {bits * index})" for index, band_bin in enumerate(bins)
    )


def save_parameters(spark: SparkSession, parameters: pa.Table, path: str) -> None:
    """Write a model's parameters as a single-file Parquet table."""
    tables.write(spark.createDataFrame(parameters).coalesce(1), path)
