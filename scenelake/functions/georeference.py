"""Column expressions for raster georeferencing.

A raster is *georeferenced* if it has a UTM CRS and a finite, north-up geotransform. Its geometry is stored in
a `grid` struct: the zone's `epsg` code, the top-left corner (`x0`, `y0`), the signed cell size along each
axis (`dx` > 0, `dy` < 0), `width` and `height`. The helpers below read that column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scenelake.functions.names import UTM_ZONE_PATTERN

GEOGRAPHIC_CRS = "EPSG:4326"
GEOTRANSFORM = (
    "struct<a: double, b: double, c: double, d: double, e: double, f: double>"
)


def is_georeferenced() -> Column:
    """Return whether a profile has a UTM `crs` and a finite, north-up `geotransform`. Never null."""
    is_north_up = "geotransform.a > 0 AND geotransform.b = 0 AND geotransform.d = 0 AND geotransform.e < 0"
    is_finite = " AND ".join(
        f"abs(geotransform.{coefficient}) < double('inf')" for coefficient in "acef"
    )
    is_utm = F.col("crs").rlike(rf"\AEPSG:32[67]{UTM_ZONE_PATTERN}\z")
    return F.coalesce(is_utm & F.expr(f"{is_north_up} AND {is_finite}"), F.lit(False))


def grid_from_profile() -> Column:
    """Build the `grid` struct from a georeferenced profile."""
    return F.expr(
        """struct(try_cast(substring(crs, 6) AS int) AS epsg, geotransform.c AS x0, geotransform.f AS y0,
                  geotransform.a AS dx, geotransform.e AS dy, width, height)"""
    )


def centre_x(grid: str = "grid") -> Column:
    """Return the easting of the centre of column `col_no`."""
    return F.expr(f"{grid}.x0 + {grid}.dx * (col_no + 0.5D)")


def centre_y(grid: str = "grid") -> Column:
    """Return the northing of the centre of row `row_no`."""
    return F.expr(f"{grid}.y0 + {grid}.dy * (row_no + 0.5D)")


def x_to_col(x: Column, grid: str = "grid") -> Column:
    """Convert easting `x` to a column index, or null if it is outside the grid."""
    return _index(
        (x - F.col(f"{grid}.x0")) / F.col(f"{grid}.dx"), F.col(f"{grid}.width")
    )


def y_to_row(y: Column, grid: str = "grid") -> Column:
    """Convert northing `y` to a row index, or null if it is outside the grid."""
    return _index(
        (y - F.col(f"{grid}.y0")) / F.col(f"{grid}.dy"), F.col(f"{grid}.height")
    )


def is_within_grid() -> Column:
    """Return whether `row_no` and `col_no`, as computed by `y_to_row` and `x_to_col`, are within the grid."""
    return F.expr("row_no IS NOT NULL AND col_no IS NOT NULL")


def _index(cell_offset: Column, size: Column) -> Column:
    return F.when((cell_offset >= 0) & (cell_offset < size), cell_offset.cast("int"))
