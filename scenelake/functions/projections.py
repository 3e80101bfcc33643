"""Coordinate transforms for the supported reprojection targets: WGS 84, Web Mercator and any UTM zone."""

import re

import numpy as np

from scenelake.functions import utm
from scenelake.functions.names import UTM_ZONE_PATTERN

DEGREES, WEB_MERCATOR = 4326, 3857

# Radius of the Web Mercator sphere, in metres.
_SPHERE_RADIUS = 6378137.0


def parse_epsg(crs: str) -> int:
    """Parse the EPSG code from a string such as 'EPSG:3857', raising ValueError for an unsupported CRS."""
    if not (
        match := re.fullmatch(
            rf"EPSG:({DEGREES}|{WEB_MERCATOR}|32[67]{UTM_ZONE_PATTERN})", crs or ""
        )
    ):
        raise ValueError(
            f"cannot reproject to {crs}; EPSG:{DEGREES}, EPSG:{WEB_MERCATOR} and UTM zones are supported"
        )
    return int(match[1])


def from_degrees(
    lon: np.ndarray, lat: np.ndarray, epsg: int
) -> tuple[np.ndarray, np.ndarray]:
    """Transform longitude and latitude to coordinates in the CRS given by `epsg`."""
    if epsg == DEGREES:
        return lon, lat
    if epsg == WEB_MERCATOR:
        return _SPHERE_RADIUS * np.radians(lon), _SPHERE_RADIUS * np.atanh(
            np.sin(np.radians(lat))
        )
    return utm.arrays_to_utm(lon, lat, epsg)


def to_degrees(
    x: np.ndarray, y: np.ndarray, epsg: int
) -> tuple[np.ndarray, np.ndarray]:
    """Transform coordinates in the CRS given by `epsg` to longitude and latitude."""
    if epsg == DEGREES:
        return x, y
    if epsg == WEB_MERCATOR:
        return np.degrees(x / _SPHERE_RADIUS), np.degrees(
            np.atan(np.sinh(y / _SPHERE_RADIUS))
        )
    return utm.arrays_to_degrees(x, y, epsg)
