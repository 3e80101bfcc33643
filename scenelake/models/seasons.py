"""Harmonic regression of NDVI per position, with a linear trend and an annual cycle.

A time series of any length is reduced to sums of products, from which the fit follows in closed form. In
column names, t is time, c and s are the seasonal cosine and sine terms, and y is NDVI. Two-letter names
are centred sums of products; centring eliminates the intercept (`level`) from the normal equations.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.spectral import VEGETATION_BANDS, ndvi
from scenelake.functions.times import seconds_between
from scenelake.keys import POSITION
from scenelake.operators.lines import vegetation_lines
from scenelake.operators.series import TILE_POSITION, Series, apply_over_time

REFERENCE_TIME = "TIMESTAMP_NTZ '2025-01-01 00:00:00'"
SECONDS_PER_YEAR = 365.25 * 86400

_COEFFICIENTS = {"t": "trend", "c": "cos_term", "s": "sin_term"}


def fit_seasonal_model(
    lines: DataFrame, damping: float = 0.1, min_observations: int = 3
) -> DataFrame:
    """Fit ndvi = level + trend*t + cos_term*cos(2*pi*t) + sin_term*sin(2*pi*t) per position and report `rmse`.

    t is in years since `REFERENCE_TIME`; `damping` is the ridge penalty on all coefficients except `level`.
    """
    years = (
        seconds_between(F.expr(REFERENCE_TIME), F.col("acquired_at")).cast("double")
        / SECONDS_PER_YEAR
    )
    with_time = vegetation_lines(lines).withColumn("t", years)
    features = with_time.selectExpr(
        "*", "cos(2 * pi() * t) AS c", "sin(2 * pi() * t) AS s"
    )
    sums = apply_over_time(features, VEGETATION_BANDS, _centred_sums).filter(
        F.col("n") >= min_observations
    )
    explained_ss = " + ".join(
        f"{name} * ({term}y + ridge * {name})" for term, name in _COEFFICIENTS.items()
    )
    return _solve(sums.withColumn("ridge", F.lit(damping))).selectExpr(
        "tile",
        *POSITION,
        "n AS observation_count",
        "(sum_y - trend * sum_t - cos_term * sum_c - sin_term * sum_s) / n AS level",
        *_COEFFICIENTS.values(),
        f"sqrt(greatest(0D, yy - ({explained_ss})) / n) AS rmse",
    )


def _solve(sums: DataFrame) -> DataFrame:
    """Add the three ridge coefficients by eliminating t, then c, from the normal equations and back-substituting."""
    factors = sums.selectExpr(
        "*", "tc / (tt + ridge) AS c_by_t", "ts / (tt + ridge) AS s_by_t"
    )
    reduced = factors.selectExpr(
        "*",
        "cc + ridge - c_by_t * tc AS cc_rest",
        "cs - c_by_t * ts AS cs_rest",
        "cy - c_by_t * ty AS cy_rest",
        "ss + ridge - s_by_t * ts AS ss_rest",
        "sy - s_by_t * ty AS sy_rest",
    )
    sin_term = "(sy_rest - cs_rest * cy_rest / cc_rest) / (ss_rest - cs_rest * cs_rest / cc_rest)"
    return (
        reduced.withColumn("sin_term", F.expr(sin_term))
        .withColumn("cos_term", F.expr("(cy_rest - cs_rest * sin_term) / cc_rest"))
        .withColumn(
            "trend", F.expr("(ty - tc * cos_term - ts * sin_term) / (tt + ridge)")
        )
    )


def _centred_sums(series: Series) -> DataFrame:
    """Compute the count `n`, the sums of t, c, s and y, and their centred sums of pairwise products per position."""
    pairs = combinations_with_replacement("tcsy", 2)
    return (
        series.observations()
        .withColumn("y", ndvi())
        .groupBy(*TILE_POSITION)
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum({a}) AS sum_{a}") for a in "tcsy"),
            *(
                F.expr(f"sum({a} * {b}) - sum({a}) * sum({b}) / count(*) AS {a}{b}")
                for a, b in pairs
            ),
        )
    )
