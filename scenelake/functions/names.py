"""Validate and parse delivered image file names: ``{tile}_{yyyyMMddTHHmmss}_{band}_{resolution}.jp2``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four fields of an image file name, and the declared CRS of delivered files.
FILE_NAME_PATTERN = r"([A-Z0-9]+)_([0-9]{8}T[0-9]{6})_([A-Z0-9]+)_([0-9]+[mM])"
DELIVERY_CRS = "EPSG:32632"

UTM_ZONE_PATTERN = "(0[1-9]|[1-5][0-9]|60)"


def matches_naming_scheme(file_name: Column, suffix: str = "jp2") -> Column:
    """Return whether `file_name` matches the naming scheme. Case-sensitive; allows one trailing newline."""
    return file_name.rlike(rf"\A{FILE_NAME_PATTERN}\.{suffix}\n?\z")


def parse_name_fields(file_name: Column) -> Column:
    """Split a valid file name into an array of tile, timestamp, band and resolution."""
    return F.split(F.substring_index(file_name, ".", 1), "_")


def parse_acquisition_time(timestamp_str: Column) -> Column:
    """Parse a 'yyyyMMddTHHmmss' string as ``timestamp_ntz``, returning null for an invalid date or time."""
    year, month, day, hour, minute, second = (
        F.substring(timestamp_str, start, length).try_cast("int")
        for start, length in ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))
    )
    # Spark would accept year 0 and roll a leap second over into the next minute.
    return F.when(
        (year > 0) & (second < 60),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def tile_crs(tile: Column) -> Column:
    """Derive the UTM CRS from a tile's zone and latitude band, returning null for unrecognised tile names."""
    epsg_prefix = F.when(F.substring(tile, 4, 1) < "N", "EPSG:327").otherwise(
        "EPSG:326"
    )
    return F.when(
        tile.rlike(rf"\AT{UTM_ZONE_PATTERN}[C-X]"),
        F.concat(epsg_prefix, F.substring(tile, 2, 2)),
    )
