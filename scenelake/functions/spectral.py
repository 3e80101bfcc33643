"""Spectral bands, scene classification, spectral indices and the contrast stretch."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

RED, GREEN, BLUE = "B04", "B03", "B02"
NEAR_INFRARED, SHORTWAVE_INFRARED = "B8A", "B11"
CLASS_BAND = "SCL"
RGB_BANDS = (RED, GREEN, BLUE)
COLOURS = ("red", "green", "blue")
SPECTRUM = (BLUE, GREEN, RED, NEAR_INFRARED, SHORTWAVE_INFRARED)
VEGETATION_BANDS = (RED, NEAR_INFRARED)

SHADOW = 3
VEGETATION = 4
NOT_VEGETATED = 5
WATER = 6
SNOW = 11
CLEAR_CLASSES = (VEGETATION, NOT_VEGETATED, WATER)
CLOUD_CLASSES = (8, 9, 10)

# Contrast stretch parameters: the reflectance scale factor, the reflectance at which the stretch saturates,
# the number of brightness levels, and the number of levels clipped at the dark end.
REFLECTANCE_SCALE = 10000
STRETCH_THRESHOLD = 0.2
BRIGHTNESS_STEPS = 254
DARK_STEPS = 140


def layer(band: str) -> str:
    """Return a band's column name in wide format (one column per band)."""
    return band.lower()


RGB_LAYERS = tuple(map(layer, RGB_BANDS))
SPECTRUM_LAYERS = tuple(map(layer, SPECTRUM))


def is_clear() -> Column:
    """Return whether a pixel's scene class indicates a clear view of the surface."""
    return F.col(layer(CLASS_BAND)).isin(*CLEAR_CLASSES)


def all_valid(*bands: str) -> Column:
    """Return whether a pixel has valid data (a value above 0) in all of `bands`."""
    return reduce(and_, (F.col(layer(band)) > 0 for band in bands))


def normalized_difference(band_a: str, band_b: str) -> Column:
    """Compute (a - b) / (a + b) for two bands, returning null unless both have valid data."""
    a, b = F.col(layer(band_a)), F.col(layer(band_b))
    return F.when(all_valid(band_a, band_b), (a - b) / (a + b))


def ndvi() -> Column:
    """Compute a pixel's normalized difference vegetation index (NDVI)."""
    return normalized_difference(NEAR_INFRARED, RED)


def clip(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clip `value` to [low, high]. Spark's ``greatest`` skips nulls, so callers must guard against them."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def stretch(
    value: Column, threshold: float = STRETCH_THRESHOLD, as_int: bool = False
) -> Column:
    """Map a scaled reflectance value to a display brightness from 1 to 115, returning null for null and NaN."""
    if not threshold > 0:
        raise ValueError(f"threshold must be above 0, not {threshold}")

    def to_brightness_level(reflectance: Column) -> Column:
        return F.greatest(
            reflectance / threshold * BRIGHTNESS_STEPS - DARK_STEPS, F.lit(0.0)
        )

    # Most pixels are clipped at one end of the range and skip the arithmetic. Null and NaN match no branch.
    black_point = threshold * DARK_STEPS / BRIGHTNESS_STEPS
    white_point = min(threshold, 1.0)
    brightness = (
        F.when(value <= math.floor(black_point * REFLECTANCE_SCALE), 1.0)
        .when(
            value < white_point * REFLECTANCE_SCALE,
            1 + to_brightness_level(value / REFLECTANCE_SCALE),
        )
        .when(value <= math.inf, 1 + to_brightness_level(F.lit(white_point)))
    )
    return brightness.cast("int") if as_int else brightness
