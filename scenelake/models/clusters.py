"""Unsupervised spectral classification using k-means over all spectra in the archive.

Lloyd's algorithm runs on the full table with one aggregation per iteration. Centres are initialised from a
fixed-size summary, so only one or two iterations are typically needed. All sums are exact and there is no
randomness, so unlike MLlib's k-means, the result is independent of partitioning.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.functions.spectral import SPECTRUM_LAYERS
from scenelake.models.moments import collect_exact_sums
from scenelake.models.parameters import grid_cell_sql, linear_score_sql, save_parameters

# The summary uses 12 bins per band (narrower for dark values), giving at most 12^5 cells.
_SUMMARY_BIN = "least(11, int(sqrt({}) / 7))"
_SQUARED_LENGTH = " + ".join(f"bigint({name}) * {name}" for name in SPECTRUM_LAYERS)


@dataclass(frozen=True)
class Clusters:
    """A k-means model with one row of band values per cluster centre."""

    centres: np.ndarray

    def predict(self) -> Column:
        """Return a Column with the index of the nearest centre for each spectrum."""
        if not len(self.centres):
            return F.lit(None).cast("int")
        # Omit the spectrum's squared norm from the squared distance, since it is the same for all centres.
        scores = (
            linear_score_sql(centre @ centre, -2 * centre) for centre in self.centres
        )
        distances = f"array({', '.join(scores)})"
        return F.expr(f"int(array_position({distances}, array_min({distances})) - 1)")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centres as a table with one row per cluster."""
        columns = {"cluster": np.arange(len(self.centres), dtype=np.int32)} | dict(
            zip(SPECTRUM_LAYERS, self.centres.T)
        )
        save_parameters(spark, pa.table(columns), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clusters":
        """Read saved centres."""
        rows = sorted(spark.read.parquet(path).collect())
        return cls(
            np.array([row[1:] for row in rows]).reshape(-1, len(SPECTRUM_LAYERS))
        )


def fit_clusters(
    spectra: DataFrame, k: int = 6, tolerance: float = 0.001
) -> tuple[Clusters, Clusters]:
    """Fit k-means and return the centres used for assignment and the means of the resulting clusters.

    At convergence, reassigning to the means would reduce the sum of squared distances by a fraction of at most
    `tolerance`. Produces `k` non-empty clusters unless there are fewer than `k` distinct spectra.
    """
    centres = _init_centres(*_summarize_by_grid_cell(spectra), k)
    previous = None
    while len(centres):
        nonempty_ids, sizes, means, cost = _assign_clusters(spectra, centres)
        if len(means) < k and cost > 0:
            centres = np.vstack([means, _find_farthest_spectrum(spectra, means)])
            previous = None
            continue
        cost_at_centres = cost + sizes @ ((means - centres[nonempty_ids]) ** 2).sum(
            axis=1
        )
        if previous and previous[1] - cost_at_centres <= tolerance * previous[1]:
            return Clusters(previous[0]), Clusters(centres)
        centres, previous = means, (centres[nonempty_ids], cost)
    return Clusters(centres), Clusters(centres)


def _assign_clusters(spectra: DataFrame, centres: np.ndarray):
    """Run one assignment pass; return non-empty cluster ids, sizes, means and the within-cluster sum of squares."""
    terms = ["1", _SQUARED_LENGTH, *SPECTRUM_LAYERS]
    stats = dict(
        sorted(collect_exact_sums(spectra, terms, Clusters(centres).predict()).items())
    )
    sizes = np.array([size for size, *_ in stats.values()], float)
    means = np.array(
        [[total / size for total in sums] for size, _, *sums in stats.values()]
    )
    cost = sum(
        (size * sum_sq - sum(total**2 for total in sums)) / size
        for size, sum_sq, *sums in stats.values()
    )
    return list(stats), sizes, means, cost


def _find_farthest_spectrum(spectra: DataFrame, centres: np.ndarray) -> tuple:
    """Return the spectrum farthest from its nearest centre."""
    scores = (
        F.expr(linear_score_sql(centre @ centre, -2 * centre)) for centre in centres
    )
    distance = F.array_min(F.array(*scores)) + F.expr(_SQUARED_LENGTH)
    return spectra.agg(F.max(F.struct(distance, *SPECTRUM_LAYERS))).first()[0][1:]


def _summarize_by_grid_cell(spectra: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean spectrum and row count of each non-empty cell in a fixed grid."""
    cell = F.expr(grid_cell_sql(_SUMMARY_BIN, bits=4)).alias("cell")
    summary = (
        spectra.groupBy(cell).agg(F.count("*"), *map(F.sum, SPECTRUM_LAYERS)).toArrow()
    )
    _, sizes, *sums = (column.to_numpy() for column in summary.sort_by("cell").columns)
    return np.stack(sums, axis=1) / sizes[:, None], sizes


def _init_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Initialise up to `k` centres from weighted points.

    Repeatedly bisect the cluster with the largest sum of squares along its principal axis and rerun Lloyd's algorithm.
    """
    if len(points) <= k:
        return points
    labels = np.zeros(len(points), int)
    while True:
        centres, labels = _run_lloyd(points, weights, labels)
        if len(centres) == k:
            return centres
        residuals = points - centres[labels]
        split_mask = (
            labels == np.bincount(labels, weights * (residuals**2).sum(axis=1)).argmax()
        )
        axis = np.linalg.eigh(
            (residuals[split_mask].T * weights[split_mask]) @ residuals[split_mask]
        )[1][:, -1]
        labels[split_mask & (residuals @ axis > 0)] = len(centres)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, max_iter: int = 100
):
    """Run Lloyd's algorithm on weighted points and return the centres and the labels they were computed from."""
    for _ in range(max_iter):
        current_labels = np.unique(labels, return_inverse=True)[1]
        sums = np.stack(
            [np.bincount(current_labels, weights * column) for column in points.T],
            axis=1,
        )
        centres = sums / np.bincount(current_labels, weights)[:, None]
        labels = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        if np.array_equal(labels, current_labels):
            break
    return centres, current_labels
