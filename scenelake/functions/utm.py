"""UTM on WGS 84 by Krüger's series of third order, which is good to a millimetre within a zone.

See Karney, "Transverse Mercator with an accuracy of a few nanometers" (2011). The series is written
once over a namespace of math functions and runs both on Columns and on numpy arrays. Zones are
named by their EPSG code: 326zz in the north, 327zz in the south. Longitudes are not wrapped.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import with_columns_evaluated_once

_N = 1 / (2 * 298.257223563 - 1)
_ECCENTRICITY = 2 * _N**0.5 / (1 + _N)
_ALPHA = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16,
    13 * _N**2 / 48 - 3 * _N**3 / 5,
    61 * _N**3 / 240,
)
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96,
    _N**2 / 48 + _N**3 / 15,
    17 * _N**3 / 480,
)
_DELTA = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3,
    7 * _N**2 / 3 - 8 * _N**3 / 5,
    56 * _N**3 / 15,
)

RADIUS = 0.9996 * 6378137 / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
FALSE_EASTING = 500_000.0
SOUTHERN_FALSE_NORTHING = 10_000_000.0


def central_meridian(epsg):
    """The longitude of a zone's middle, in degrees."""
    return epsg % 100 * 6 - 183


def false_northing(epsg):
    """The northing of the equator in a zone."""
    return (epsg - epsg % 100 - 32600) * (SOUTHERN_FALSE_NORTHING / 100)


def zone_epsg(lon: Column, lat: Column) -> Column:
    """The code of the zone that a point lies in, without regional exceptions."""
    zone = F.least(F.floor((lon + 180) / 6) + 1, F.lit(60))
    return (F.when(lat >= 0, 32600).when(lat < 0, 32700) + zone).cast("int")


def in_utm_range(lon: Column, lat: Column) -> Column:
    """Whether UTM is defined at a point; false, not null, for null and NaN."""
    return F.coalesce(lon.between(-180, 180) & lat.between(-80, 84), F.lit(False))


def with_utm(frame: DataFrame, lon: Column, lat: Column, epsg: Column) -> DataFrame:
    """Add `x` and `y`: the point in metres of the given zone."""
    steps = _IntermediateColumns(frame)
    x, y = _forward(F, steps.keep, lon, lat, epsg)
    return steps.finish(x.alias("x"), y.alias("y"))


def with_degrees(frame: DataFrame, x: Column, y: Column, epsg: Column) -> DataFrame:
    """Add `lon` and `lat`: the point of the given zone in degrees."""
    steps = _IntermediateColumns(frame)
    lon, lat = _inverse(F, steps.keep, x, y, epsg)
    return steps.finish(lon.alias("lon"), lat.alias("lat"))


def arrays_to_utm(
    lon: np.ndarray, lat: np.ndarray, epsg: int
) -> tuple[np.ndarray, np.ndarray]:
    """`with_utm` for arrays, which are broadcast against each other."""
    return _forward(np, lambda *values: values, lon, lat, epsg)


def arrays_to_degrees(
    x: np.ndarray, y: np.ndarray, epsg: int
) -> tuple[np.ndarray, np.ndarray]:
    """`with_degrees` for arrays, which are broadcast against each other."""
    return _inverse(np, lambda *values: values, x, y, epsg)


class _IntermediateColumns:
    """Holds intermediate results as columns, so that each is computed once however often it is used."""

    def __init__(self, frame: DataFrame):
        self.frame = frame
        self.names: list[str] = []

    def keep(self, *values: Column) -> list[Column]:
        names = [f"_step{len(self.names) + index}" for index in range(len(values))]
        self.frame = self.frame.select(
            "*", *(value.alias(name) for value, name in zip(values, names))
        )
        self.names += names
        return [F.col(name) for name in names]

    def finish(self, *results: Column) -> DataFrame:
        return with_columns_evaluated_once(self.frame, *results).drop(*self.names)


def _forward(math, keep, lon, lat, epsg):
    sin_lat, offset = keep(
        math.sin(math.radians(lat)), math.radians(lon - central_meridian(epsg))
    )
    (tan,) = keep(
        math.sinh(
            math.atanh(sin_lat) - _ECCENTRICITY * math.atanh(_ECCENTRICITY * sin_lat)
        )
    )
    cos, sin, secant = keep(
        math.cos(offset), math.sin(offset), math.sqrt(1 + tan * tan)
    )
    xi, eta, scale = keep(
        math.atan2(tan, cos), math.atanh(sin / secant), 2 / (tan * tan + cos * cos)
    )
    # The functions of 2·xi and 2·eta follow from the values above without further transcendental calls.
    doubled = keep(
        tan * cos * scale,
        cos * cos * scale - 1,
        sin * secant * scale,
        sin * sin * scale + 1,
    )
    north, east = _complex_sine_sum(keep, _ALPHA, *doubled)
    return FALSE_EASTING + RADIUS * (eta + east), false_northing(epsg) + RADIUS * (
        xi + north
    )


def _inverse(math, keep, x, y, epsg):
    xi, eta = keep((y - false_northing(epsg)) / RADIUS, (x - FALSE_EASTING) / RADIUS)
    sin, cos, exp = keep(math.sin(2 * xi), math.cos(2 * xi), math.exp(2 * eta))
    north, east = _complex_sine_sum(
        keep, _BETA, sin, cos, (exp - 1 / exp) / 2, (exp + 1 / exp) / 2
    )
    xi, sinh = keep(xi - north, math.sinh(eta - east))
    (sin,) = keep(math.sin(xi) / math.sqrt(1 + sinh * sinh))
    sin2, cos2 = keep(2 * sin * math.sqrt(1 - sin * sin), 1 - 2 * sin * sin)
    p0, p1, p2 = _polynomial_coefficients(_DELTA)
    lat = math.asin(sin) + sin2 * (p0 + cos2 * (p1 + cos2 * p2))
    return central_meridian(epsg) + math.degrees(
        math.atan2(sinh, math.cos(xi))
    ), math.degrees(lat)


def _polynomial_coefficients(terms):
    """The p for which the sum of terms[j - 1]·sin 2jz equals sin 2z·(p0 + p1·cos 2z + p2·cos² 2z)."""
    return terms[0] - terms[2], 2 * terms[1], 4 * terms[2]


def _complex_sine_sum(keep, terms, sin, cos, sinh, cosh):
    """Real and imaginary part of that sum at z = xi + i·eta, from sin and cos of 2·xi and sinh and cosh of 2·eta."""
    p0, p1, p2 = _polynomial_coefficients(terms)
    sin_re, sin_im, cos_re, cos_im = keep(
        sin * cosh, cos * sinh, cos * cosh, -sin * sinh
    )
    inner_re, inner_im = p1 + p2 * cos_re, p2 * cos_im
    outer_re = p0 + cos_re * inner_re - cos_im * inner_im
    outer_im = cos_re * inner_im + cos_im * inner_re
    return sin_re * outer_re - sin_im * outer_im, sin_re * outer_im + sin_im * outer_re
