"""Robust distances from per-cohort minimum covariance determinant (MCD) fits, using only SQL expressions.

The fit follows Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant
Estimator" (1999): from each initial estimate, concentration steps (C-steps) refit on the nearest points until
the determinant stops decreasing, and the best fit is reweighted. No cohort is ever sorted or collected. Each
step pre-aggregates the points into narrow distance bins before the shuffle, then selects bins nearest first.
"""

import math
from collections.abc import Mapping
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.cluster import materialize
from scenelake.operators.joins import is_broadcastable, join_salted

# Sums of products of multiples of 1/256 are exact, so fits are independent of row order.
_GRID = 256
_RINGS_PER_E_FOLD = 32
_MIN_IMPROVEMENT = 1e-3
_REWEIGHTING_QUANTILE = 0.975
# Approximate size of one fit in narrow-table rows, used to estimate the broadcast size.
_ROWS_PER_FIT = 20


def with_robust_distance(
    points: DataFrame,
    tolerances: Mapping[str, float],
    support_fraction: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Add `distance`, each point's Mahalanobis distance from the fit of its `cohort`.

    The keys of `tolerances` are the feature columns. Each value is a standard deviation that regularizes the
    fitted one, keeping the covariance invertible when a cohort is tiny or a feature is mostly constant.
    Each fit uses `support_fraction` of its cohort. For fitting, points are deduplicated on `fingerprint` and
    all features. Points with a null feature are excluded from the fit and get a null distance.
    """
    feature_cols = list(tolerances)
    quantized_exprs = [
        f"rint({name} * {_GRID}) / {_GRID} AS x{index}"
        for index, name in enumerate(feature_cols)
    ]
    distinct_points = materialize(
        points.dropna(subset=feature_cols)
        .selectExpr("cohort", "fingerprint", *quantized_exprs)
        .distinct()
    )
    estimator = _McdEstimator(distinct_points, list(tolerances.values()))

    fits, candidates = estimator.starts, []
    for _ in range(max_steps):
        candidates.append(materialize(estimator.concentrate(fits, support_fraction)))
        fits = candidates[-1].filter(
            F.col("log_det") < F.col("previous") - _MIN_IMPROVEMENT
        )
        if fits.isEmpty():
            break
    min_det_fit = F.min(F.struct("log_det", "centre", "precision")).alias("fit")
    best_fits = (
        reduce(DataFrame.unionByName, candidates)
        .groupBy("cohort")
        .agg(min_det_fit)
        .select("cohort", "fit.*")
    )

    # Keep a row for every cohort, with nulls if it has no fit, so the inner join below drops no points.
    final_fits = (
        points.select("cohort")
        .distinct()
        .join(estimator.reweight(best_fits).hint("merge"), "cohort", "left")
    )
    joined = estimator.attach(
        points, materialize(final_fits.select("cohort", "centre", "precision"))
    )
    return joined.select(
        *points.columns, F.sqrt(_squared_distance(feature_cols)).alias("distance")
    )


def chi_squared_cdf(x: float, degrees_of_freedom: int) -> float:
    """Return the chi-squared cumulative distribution function evaluated at `x`."""
    half_x, shape = x / 2, degrees_of_freedom / 2
    return sum(
        math.exp((shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1))
        for n in range(1000)
    )


def chi_squared_quantile(share: float, degrees_of_freedom: int) -> float:
    """Invert `chi_squared_cdf` at probability `share` by bisection."""
    low, high = 0.0, 1000.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, degrees_of_freedom) < share
            else (low, middle)
        )
    return high


class _McdEstimator:
    """MCD fitting steps. A fit consists of `centre`, `precision` (the flattened inverse covariance) and `log_det`."""

    def __init__(self, points: DataFrame, tolerances: list[float]):
        self.points, self.tolerances = points, tolerances
        self.names = [f"x{index}" for index in range(len(tolerances))]
        products = {
            left + right: f"{left} * {right}"
            for left, right in combinations_with_replacement(self.names, 2)
        }
        self.moments = {name: name for name in self.names} | products
        self.starts = materialize(self._starts())
        self.has_few_cohorts = is_broadcastable(
            self.starts, self.starts.count() * _ROWS_PER_FIT
        )

    def attach(self, points: DataFrame, fits: DataFrame) -> DataFrame:
        """Join each point to every fit of its cohort, using a broadcast or salted join."""
        if self.has_few_cohorts:
            return points.join(F.broadcast(fits), "cohort")
        return join_salted(points, fits, ["cohort"], spread_by=points.columns)

    def concentrate(self, fits: DataFrame, support_fraction: float) -> DataFrame:
        """Run one C-step: refit on the nearest `support_fraction` of points, weighting the last bin fractionally."""
        distance_bin = F.floor(
            F.log(_squared_distance(self.names) + 1e-3) * _RINGS_PER_E_FOLD
        )
        keys = ("cohort", "start", "previous")
        sums = (F.expr(f"sum({term}) AS {name}") for name, term in self.moments.items())
        bins = (
            self.attach(
                self.points,
                fits.selectExpr(
                    "cohort", "start", "centre", "precision", "log_det AS previous"
                ),
            )
            .groupBy(*keys, distance_bin.alias("ring"))
            .agg(F.count("*").alias("size"), *sums)
        )
        fit_window = Window.partitionBy(*keys)
        preceding_count = F.sum("size").over(fit_window.orderBy("ring")) - F.col("size")
        remaining_count = (
            F.ceil(F.sum("size").over(fit_window) * support_fraction) - preceding_count
        )
        selected_bins = bins.withColumn(
            "part", F.least(F.lit(1.0), remaining_count / F.col("size"))
        ).filter("part > 0")
        means = (
            F.expr(f"sum(part * {name}) / sum(part * size) AS {name}")
            for name in self.moments
        )
        return self._solve(selected_bins.groupBy(*keys).agg(*means), support_fraction)

    def reweight(self, fits: DataFrame) -> DataFrame:
        """Refit on all points that are inliers under `fits`."""
        cutoff = chi_squared_quantile(_REWEIGHTING_QUANTILE, len(self.names))
        inliers = self.attach(self.points, fits).filter(
            _squared_distance(self.names) <= cutoff
        )
        return self._solve(
            inliers.groupBy("cohort").agg(*self._means()), _REWEIGHTING_QUANTILE
        )

    def _starts(self) -> DataFrame:
        """Build two initial fits per cohort: the classical fit and a tolerance-only fit at the densest grid cell."""
        classical = self.points.groupBy("cohort").agg(*self._means())
        cell_centres = (
            f"rint({name} / {step}D) * {step}D AS {name}"
            for name, step in zip(self.names, self.tolerances)
        )
        cell_counts = (
            self.points.selectExpr("cohort", *cell_centres)
            .groupBy("cohort", *self.names)
            .count()
        )
        modes = cell_counts.groupBy("cohort").agg(
            F.max(F.struct("count", *self.names)).alias("cell")
        )
        point_moments = (f"{term} AS {name}" for name, term in self.moments.items())
        modal = modes.select("cohort", "cell.*").selectExpr(
            "cohort", *point_moments, "'modal' AS start"
        )
        initial_moments = classical.withColumn("start", F.lit("classical")).unionByName(
            modal
        )
        # Initial fits use a different support size, so their determinants are not comparable with those of C-steps.
        return self._solve(initial_moments, share=1.0).withColumn(
            "log_det", F.lit(math.inf)
        )

    def _means(self) -> list[Column]:
        return [F.expr(f"avg({term}) AS {name}") for name, term in self.moments.items()]

    def _solve(self, means: DataFrame, share: float) -> DataFrame:
        """Compute fits from the moments of each cohort's innermost fraction `share`, inverting with the sweep operator."""
        dim = len(self.names)
        # Correct for a truncated normal distribution having lower variance than the full distribution.
        consistency_factor = (
            share / chi_squared_cdf(chi_squared_quantile(share, dim), dim + 2)
            if share < 1
            else 1.0
        )
        covariance = ", ".join(
            f"{consistency_factor}D * (x{min(i, j)}x{max(i, j)} - x{i} * x{j}) + {self.tolerances[i] ** 2 * (i == j)}D"
            for i, j in product(range(dim), repeat=2)
        )
        row = f"int(at div {dim})"
        col = f"at % {dim}"
        pivot = f"swept.cells[k * {dim + 1}]"
        sweep_sql = f"""aggregate(
            sequence(0, {dim - 1}),
            named_struct('cells', array({covariance}), 'log_det', 0D),
            (swept, k) -> named_struct(
                'cells', transform(swept.cells, (cell, at) -> CASE
                    WHEN {row} = k AND {col} = k THEN -1 / cell
                    WHEN {row} = k OR {col} = k THEN cell / {pivot}
                    ELSE cell - swept.cells[{row} * {dim} + k] * swept.cells[k * {dim} + {col}] / {pivot} END),
                'log_det', swept.log_det + ln({pivot})),
            swept -> named_struct('precision', transform(swept.cells, cell -> -cell), 'log_det', swept.log_det))"""
        keys = [name for name in means.columns if name not in self.moments]
        return means.selectExpr(
            *keys,
            f"array({', '.join(self.names)}) AS centre",
            f"inline(array({sweep_sql}))",
        )


def _squared_distance(feature_cols: list[str]) -> Column:
    deviations = [
        f"({name} - centre[{index}])" for index, name in enumerate(feature_cols)
    ]
    pairs = combinations_with_replacement(range(len(feature_cols)), 2)
    terms = (
        f"{1 + (i != j)} * precision[{i * len(feature_cols) + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in pairs
    )
    return F.expr(" + ".join(terms))
