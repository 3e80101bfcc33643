"""Cloud mask classifier trained on the class band, for use on imagery that lacks one.

Spark aggregates the training pixels into a coarse, fixed-size histogram over the five bands.
A decision tree is then fitted to the histogram counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.functions.spectral import (
    CLASS_BAND,
    CLOUD_CLASSES,
    SPECTRUM,
    SPECTRUM_LAYERS,
    all_valid,
    layer,
)
from scenelake.models.parameters import grid_cell_sql, save_parameters
from scenelake.operators.lines import explode_positions, stack_scene_lines

FIRST_TEST_DAY = 25

_BIN_WIDTH = 500
_BIN_BITS = 4


@dataclass(frozen=True)
class CloudTree:
    """A binary decision tree. Node n in `splits` routes values above its threshold to 2n + 1 and the rest to 2n."""

    splits: dict[int, tuple[str, int]]
    leaves: dict[int, bool]

    def predict(self) -> Column:
        """Return a boolean Column that predicts whether a pixel is cloud from its band columns."""

        def node_to_sql(node: int) -> str:
            if node in self.leaves:
                return str(self.leaves[node])
            band, threshold = self.splits[node]
            return f"IF({band} > {threshold}, {node_to_sql(2 * node + 1)}, {node_to_sql(2 * node)})"

        return F.expr(node_to_sql(1))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tree as a table with one row per node."""
        nodes = [
            {"node": node, "layer": band, "threshold": value}
            for node, (band, value) in self.splits.items()
        ]
        nodes += [
            {"node": node, "is_cloud": is_cloud}
            for node, is_cloud in self.leaves.items()
        ]
        schema = pa.schema(
            {
                "node": pa.int64(),
                "layer": pa.string(),
                "threshold": pa.int32(),
                "is_cloud": pa.bool_(),
            }
        )
        save_parameters(spark, pa.Table.from_pylist(nodes, schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CloudTree":
        """Read a saved tree."""
        nodes = spark.read.parquet(path).collect()
        splits = {row.node: (row.layer, row.threshold) for row in nodes if row.layer}
        return cls(splits, {row.node: row.is_cloud for row in nodes if not row.layer})


def build_cloud_examples(lines: DataFrame) -> DataFrame:
    """Return pixels with valid data in all five bands, with an `is_cloud` label from the class band and a `split`.

    Whole scenes are held out by day of month to avoid leakage, since neighbouring pixels are nearly identical.
    """
    classes = F.col(layer(CLASS_BAND))
    spectra = explode_positions(
        stack_scene_lines(lines, (CLASS_BAND, *SPECTRUM))
    ).filter(all_valid(*SPECTRUM))
    labelled = spectra.withColumn(
        "is_cloud", F.when(classes > 0, classes.isin(*CLOUD_CLASSES))
    )
    split = (
        F.when(F.isnull("is_cloud"), "unlabelled")
        .when(in_test_scene(), "test")
        .otherwise("train")
    )
    return labelled.withColumn("split", split)


def in_test_scene() -> Column:
    """Return a predicate matching rows from held-out test scenes."""
    return F.dayofmonth("acquired_at") >= FIRST_TEST_DAY


def fit_cloud_tree(examples: DataFrame, max_depth: int = 5) -> CloudTree:
    """Fit a decision tree to the 'train' rows from `build_cloud_examples`, using balanced class weights."""
    bins, counts = _build_class_histogram(examples.filter("split = 'train'"))
    class_weights = 1 / np.maximum(counts.sum(axis=0), 1)

    tree = CloudTree({}, {})
    stack = [(1, bins, counts)]
    while stack:
        node, bins, counts = stack.pop()
        split = (
            _best_split(bins, counts, class_weights) if node < 1 << max_depth else None
        )
        if split is None:
            tree.leaves[node] = bool(np.argmax(counts.sum(axis=0) * class_weights))
            continue
        band, split_bin = split
        tree.splits[node] = SPECTRUM_LAYERS[band], (split_bin + 1) * _BIN_WIDTH
        is_right = bins[:, band] > split_bin
        stack += [
            (2 * node, bins[~is_right], counts[~is_right]),
            (2 * node + 1, bins[is_right], counts[is_right]),
        ]
    return tree


def balanced_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the pixel count and balanced accuracy (mean per-class recall) of the 'test' split."""
    return predictions.filter("split = 'test'").agg(
        F.count("*").alias("test_count"),
        F.expr(
            """(avg(int(predicted)) FILTER (WHERE is_cloud)
              + avg(int(NOT predicted)) FILTER (WHERE NOT is_cloud)) / 2 AS balanced_accuracy"""
        ),
    )


def _build_class_histogram(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-band bin indices and (non-cloud, cloud) counts of each non-empty grid cell (at most 16**5)."""
    max_bin = (1 << _BIN_BITS) - 1
    cell = F.expr(
        grid_cell_sql(f"least(({{}} - 1) div {_BIN_WIDTH}, {max_bin})", _BIN_BITS)
    )
    histogram = examples.groupBy(cell).agg(
        F.count_if(~F.col("is_cloud")), F.count_if("is_cloud")
    )
    cells, *counts = (column.to_numpy() for column in histogram.toArrow().columns)
    shifts = np.arange(len(SPECTRUM_LAYERS)) * _BIN_BITS
    return (cells[:, None] >> shifts) & max_bin, np.stack(counts, axis=1)


def _best_split(
    bins: np.ndarray, counts: np.ndarray, class_weights: np.ndarray
) -> tuple[int, int] | None:
    """Return the (band, last left bin) of the split that minimises Gini impurity, or None if no split reduces it."""

    def impurity(class_counts: np.ndarray) -> np.ndarray:
        weights = class_counts * class_weights
        return weights.prod(axis=-1) / np.maximum(
            weights.sum(axis=-1), np.finfo(float).tiny
        )

    histograms = np.zeros((bins.shape[1], 1 << _BIN_BITS, 2), np.int64)
    np.add.at(histograms, (np.arange(bins.shape[1]), bins), counts[:, None])
    left_counts = histograms.cumsum(axis=1)
    total_counts = counts.sum(axis=0)
    costs = impurity(left_counts) + impurity(total_counts - left_counts)
    return (
        divmod(int(costs.argmin()), costs.shape[1])
        if costs.min() < impurity(total_counts) * (1 - 1e-9)
        else None
    )
