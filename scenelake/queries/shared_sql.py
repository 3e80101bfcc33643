"""Shared SQL fragments for the DuckDB reference queries: simple per-cell logic, not optimized for performance."""

_N = "(1 / (2 * 298.257223563e0 - 1))"
_R = f"(0.9996e0 * 6378137 / (1 + {_N}) * (1 + {_N}^2 / 4 + {_N}^4 / 64))"
_Q = f"(2 * sqrt({_N}) / (1 + {_N}))"
_ALPHA = (
    f"{_N}/2 - 2*{_N}^2/3 + 5*{_N}^3/16",
    f"13*{_N}^2/48 - 3*{_N}^3/5",
    f"61*{_N}^3/240",
)
_BETA = (
    f"{_N}/2 - 2*{_N}^2/3 + 37*{_N}^3/96",
    f"{_N}^2/48 + {_N}^3/15",
    f"17*{_N}^3/480",
)
_DELTA = (
    f"2*{_N} - 2*{_N}^2/3 - 2*{_N}^3",
    f"7*{_N}^2/3 - 8*{_N}^3/5",
    f"56*{_N}^3/15",
)


def _series_sum(coeffs: tuple[str, ...], template: str) -> str:
    return (
        "("
        + " + ".join(
            f"({coeff}) * {template.replace('#', str(2 * j))}"
            for j, coeff in enumerate(coeffs, 1)
        )
        + ")"
    )


def to_utm(points_sql: str) -> str:
    """Add UTM coordinates x and y to a query with lon, lat, zone and y_zero (false northing) columns."""
    return f"""
    SELECT * EXCLUDE (t, dl, xi, eta),
           500000 + {_R} * (eta + {_series_sum(_ALPHA, "cos(# * xi) * sinh(# * eta)")}) AS x,
           y_zero + {_R} * (xi + {_series_sum(_ALPHA, "sin(# * xi) * cosh(# * eta)")}) AS y
    FROM (SELECT *, radians(lon - (6 * zone - 183)) AS dl,
                 sinh(atanh(sin(radians(lat))) - {_Q} * atanh({_Q} * sin(radians(lat)))) AS t,
                 atan2(t, cos(dl)) AS xi, atanh(sin(dl) / sqrt(1 + t * t)) AS eta
          FROM ({points_sql}))"""


def to_degrees(points_sql: str) -> str:
    """Replace UTM coordinates with lon and lat in a query with x, y, zone and y_zero columns."""
    return f"""
    SELECT * EXCLUDE (x, y, xi, eta, xi1, eta1, chi),
           6 * zone - 183 + degrees(atan2(sinh(eta1), cos(xi1))) AS lon,
           degrees(chi + {_series_sum(_DELTA, "sin(# * chi)")}) AS lat
    FROM (SELECT *, (y - y_zero) / {_R} AS xi, (x - 500000) / {_R} AS eta,
                 xi - {_series_sum(_BETA, "sin(# * xi) * cosh(# * eta)")} AS xi1,
                 eta - {_series_sum(_BETA, "cos(# * xi) * sinh(# * eta)")} AS eta1,
                 asin(sin(xi1) / cosh(eta1)) AS chi
          FROM ({points_sql}))"""


def with_containing_cell(points_sql: str) -> str:
    """Add the containing cell's row_no and col_no to a query of lon/lat points joined to georeferenced rasters."""
    return f"SELECT *, floor((y - f) / e)::INT AS row_no, floor((x - c) / a)::INT AS col_no FROM ({to_utm(points_sql)})"


def centres(cells_sql: str) -> str:
    """Add the lon and lat of each cell centre to a query of cells joined to georeferenced rasters."""
    return to_degrees(
        f"SELECT *, c + a * (col_no + 0.5e0) AS x, f + e * (row_no + 0.5e0) AS y FROM ({cells_sql})"
    )


def explode_positions(rasters_sql: str) -> str:
    """Explode a query with width and height columns into one row per (row_no, col_no) of each raster."""
    rows_sql = f"SELECT *, unnest(range(height))::INT AS row_no FROM ({rasters_sql})"
    return f"SELECT *, unnest(range(width))::INT AS col_no FROM ({rows_sql})"


def with_name_fields(files_sql: str) -> str:
    """Add tile, acquired_at, band and resolution to a query by parsing its file_name column."""
    pattern = r"^([A-Z0-9]+)_([0-9]{8}T[0-9]{6})_([A-Z0-9]+)_([0-9]+[mM])\.jp2\n?$"
    tile, timestamp, band, resolution = (
        f"nullif(regexp_extract(file_name, '{pattern}', {n}), '')" for n in (1, 2, 3, 4)
    )
    return f"""
    SELECT *, {tile} AS tile, if({timestamp} LIKE '0000%', NULL, try_strptime({timestamp}, '%Y%m%dT%H%M%S')) AS acquired_at,
           {band} AS band, {resolution} AS resolution
    FROM ({files_sql})"""


def brightness(value: str) -> str:
    """Return a SQL expression that stretches a cell value to display brightness, without rounding."""
    return f"if({value} IS NULL, NULL, 1 + greatest(0, least({value} / 10000, 0.2e0) / 0.2e0 * 254 - 140))"


def block_checksums(cells_sql: str) -> str:
    """Build a per-block checksum query. The input needs every cell, with its nullable value and the raster width."""
    return f"""
    SELECT tile, acquired_at, band, row_no // 128 AS block_row, col_no // 128 AS block_col,
           count(DISTINCT col_no)::INT AS width, count(DISTINCT row_no)::INT AS height,
           count(value) AS cell_count, coalesce(sum(value), 0)::BIGINT AS cell_sum,
           coalesce(sum(value * place), 0)::BIGINT AS weighted_sum
    FROM (SELECT *, (row_no % 128 * least(128, width - col_no // 128 * 128) + col_no % 128 + 1)::BIGINT AS place
          FROM ({cells_sql}))
    GROUP BY 1, 2, 3, 4, 5"""


IN_BOUNDS = "row_no >= 0 AND row_no < height AND col_no >= 0 AND col_no < width"

# Sample points along the edges of each georeferenced raster, used to compute its footprint.
FOOTPRINT_BOUNDARY_SQL = """
    SELECT *, c + a * width * point[1] AS x, f + e * height * point[2] AS y
    FROM (SELECT *, unnest([[k / 20, 0], [k / 20, 1], [0, k / 20], [1, k / 20]]) AS point
          FROM (SELECT *, unnest(range(21)) AS k FROM placed))"""

_TARGET_CELLS_SQL = """
    SELECT *, west + (out_col + 0.5e0) * cell_size AS lon, north - (out_row + 0.5e0) * cell_size AS lat
    FROM (SELECT *, unnest(range(out_width))::INT AS out_col
          FROM (SELECT *, unnest(range(out_height))::INT AS out_row FROM footprints))"""

_SHARED_CTES = rf"""
named AS (
    SELECT *, nullif(regexp_extract(file_name, '[^/]*$'), '') AS base,
           regexp_replace(base, '(?s)^(.+)\.[^.]+$', '\1') || '.tif' AS output_name
    FROM ({with_name_fields("FROM raw_files")})),
well_formed AS (FROM named WHERE acquired_at IS NOT NULL),
puts AS ({with_name_fields("SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM file_events WHERE event_type = 'put'")}),
cells AS (
    FROM (SELECT tile, acquired_at, band, row_no, (generate_subscripts(cells, 1) - 1)::INT AS col_no,
                 unnest(cells) AS value
          FROM (SELECT DISTINCT * FROM raster_lines))
    WHERE value IS NOT NULL),
reflectance AS (SELECT band FROM band_specs WHERE kind = 'reflectance'),
stack AS (
    SELECT tile, acquired_at, row_no, col_no,
           max(value) FILTER (band = 'B02') AS b02, max(value) FILTER (band = 'B03') AS b03,
           max(value) FILTER (band = 'B04') AS b04, max(value) FILTER (band = 'B8A') AS b8a,
           max(value) FILTER (band = 'B11') AS b11, max(value) FILTER (band = 'SCL') AS scl
    FROM cells WHERE band IN ('B02', 'B03', 'B04', 'B8A', 'B11', 'SCL') GROUP BY ALL),
clear AS (FROM stack WHERE scl IN (4, 5, 6)),
clear_colour AS (FROM clear WHERE b02 > 0 AND b03 > 0 AND b04 > 0),
vegetation AS (SELECT *, (b8a - b04) / (b8a + b04) AS ndvi FROM clear WHERE b04 > 0 AND b8a > 0),
placed AS (
    SELECT * EXCLUDE (b, d), try_cast(crs[9:] AS INT) AS zone, if(crs[8] = '7', 1e7, 0) AS y_zero
    FROM (SELECT * EXCLUDE (geotransform), geotransform.* FROM raster_profiles)
    WHERE regexp_full_match(crs, 'EPSG:32[67](0[1-9]|[1-5][0-9]|60)')
      AND b = 0 AND d = 0 AND a > 0 AND e < 0 AND isfinite(a) AND isfinite(c) AND isfinite(e) AND isfinite(f)),
footprints AS (
    SELECT *, sqrt((east - west)^2 + (north - south)^2) / sqrt(width^2 + height^2) AS cell_size,
           greatest(1, floor((east - west) / cell_size + 0.5e0))::INT AS out_width,
           greatest(1, floor((north - south) / cell_size + 0.5e0))::INT AS out_height
    FROM placed JOIN (SELECT tile, acquired_at, band, min(lon) AS west, min(lat) AS south, max(lon) AS east,
                             max(lat) AS north
                      FROM ({to_degrees(FOOTPRINT_BOUNDARY_SQL)}) GROUP BY ALL) USING (tile, acquired_at, band)),
red_footprints AS (FROM footprints WHERE band = 'B04'),
latest_red AS (FROM red_footprints QUALIFY acquired_at = max(acquired_at) OVER (PARTITION BY tile)),
targets AS ({with_containing_cell(_TARGET_CELLS_SQL)}),
warped AS (
    SELECT tile, acquired_at, band, resolution, out_width AS width, out_height AS height,
           out_row AS row_no, out_col AS col_no, if(inside, value, NULL) AS value
    FROM (SELECT *, {IN_BOUNDS} AS inside FROM targets) LEFT JOIN cells USING (tile, acquired_at, band, row_no, col_no))
"""


def build_statement(query: str) -> str:
    """Wrap `query` in a complete statement that defines the shared CTEs."""
    return f"WITH {_SHARED_CTES} SELECT * FROM ({query})"
