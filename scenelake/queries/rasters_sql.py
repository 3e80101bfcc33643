"""DuckDB reference queries for the raster jobs."""

from scenelake.queries.catalog_sql import TILE_CRS
from scenelake.queries.shared_sql import (
    brightness,
    block_checksums,
    explode_positions,
    build_statement,
)

_PROFILE_CELLS = f"""
    FROM ({explode_positions("FROM raster_profiles")}) LEFT JOIN cells USING (tile, acquired_at, band, row_no, col_no)"""

RASTER_REBLOCK = build_statement(block_checksums(_PROFILE_CELLS))

BLOCK_BAND_READ = build_statement(
    f"""
    SELECT tile, acquired_at, row_no, col_no, value {_PROFILE_CELLS} WHERE band = 'B04' AND value IS NOT NULL"""
)

STRETCH_BLOCKS = build_statement(block_checksums(f"""
    SELECT * REPLACE (floor({brightness("value")})::INT AS value) {_PROFILE_CELLS}
    WHERE band IN ('B02', 'B03', 'B04')"""))

OVERVIEW_PYRAMID = build_statement("""
    SELECT tile, acquired_at, band, level, row_no // (1 << level) AS row_no, col_no // (1 << level) AS col_no, value
    FROM (FROM (SELECT *, unnest([1, 2, 3, 4]) AS level FROM cells)
          WHERE row_no % (1 << level) = 0 AND col_no % (1 << level) = 0)""")

DOWNSAMPLE_RASTERS = build_statement("""
    SELECT tile, acquired_at, band, row_no, col_no, sum(times)::INT AS valid_count,
           if(band = 'SCL', first(value ORDER BY times DESC, value), sum(value * times) / sum(times)) AS value
    FROM (SELECT tile, acquired_at, band, floor(row_no / 3)::INT AS row_no, col_no // 3 AS col_no, value,
                 count(*) AS times
          FROM cells WHERE value > 0 GROUP BY 1, 2, 3, 4, 5, 6)
    GROUP BY 1, 2, 3, 4, 5""")

REFLECTANCE_STRETCH = build_statement(
    f"""
    SELECT *, {brightness("value")} AS brightness FROM cells SEMI JOIN reflectance USING (band)"""
)

PERCENTILE_STRETCH = build_statement("""
    WITH valid AS (FROM cells WHERE value > 0 AND band IN ('B02', 'B03', 'B04')),
    limits AS (
        SELECT tile, acquired_at, band, list(value ORDER BY value)[(2 * count(*) + 99) // 100] AS low,
               list(value ORDER BY value)[(98 * count(*) + 99) // 100] AS high
        FROM valid GROUP BY 1, 2, 3)
    SELECT tile, acquired_at, band, row_no, col_no,
           if(low = high, 128, 1 + 254 * (least(greatest(value, low), high) - low) // (high - low)) AS brightness
    FROM valid JOIN limits USING (tile, acquired_at, band)""")

MULTISPECTRAL_STACK = build_statement("FROM stack")

ALIGN_TO_REFERENCE = build_statement(f"""
    SELECT r.tile, r.acquired_at, o.band, r.row_no, r.col_no, cells.value
    FROM ({explode_positions("FROM placed WHERE band = 'B04'")}) r
    JOIN placed o ON o.tile = r.tile AND o.acquired_at = r.acquired_at AND o.crs = r.crs AND o.band != 'B04'
    LEFT JOIN ({_PROFILE_CELLS}) cells
      ON cells.tile = o.tile AND cells.acquired_at = o.acquired_at AND cells.band = o.band
     AND cells.row_no = floor((r.f + r.e * (r.row_no + 0.5e0) - o.f) / o.e)
     AND cells.col_no = floor((r.c + r.a * (r.col_no + 0.5e0) - o.c) / o.a)""")

RGB_COMPOSITE = build_statement(f"""
    SELECT tile, acquired_at, row_no, col_no, {brightness("b04")} AS red, {brightness("b03")} AS green,
           {brightness("b02")} AS blue
    FROM ({explode_positions("FROM raster_profiles WHERE band = 'B04'")})
    LEFT JOIN stack USING (tile, acquired_at, row_no, col_no)""")

SPECTRAL_INDICES = build_statement("""
    SELECT tile, acquired_at, row_no, col_no,
           if(b8a > 0 AND b04 > 0, (b8a - b04) / (b8a + b04), NULL) AS ndvi,
           if(b03 > 0 AND b8a > 0, (b03 - b8a) / (b03 + b8a), NULL) AS ndwi,
           if(b8a > 0 AND b11 > 0, (b8a - b11) / (b8a + b11), NULL) AS ndmi
    FROM clear""")

FOCAL_FILTERS = build_statement("""
    WITH valid AS (FROM cells WHERE value > 0 AND band = 'B8A'),
    around AS (SELECT *, unnest([-1, 0, 1]) AS dx FROM (SELECT *, unnest([-1, 0, 1]) AS dy FROM valid))
    SELECT a.tile, a.acquired_at, a.row_no, a.col_no, count(*)::INT AS valid_count, avg(v.value) AS mean_value,
           median(v.value) AS median_value,
           if(count(*) = 9, sqrt(sum(v.value * dx * (2 - abs(dy)))^2 + sum(v.value * dy * (2 - abs(dx)))^2),
              NULL) AS edge_strength
    FROM around a JOIN valid v
      ON v.tile = a.tile AND v.acquired_at = a.acquired_at AND v.row_no = a.row_no + dy AND v.col_no = a.col_no + dx
    GROUP BY 1, 2, 3, 4""")

RASTER_EXTENTS = """
    SELECT tile, acquired_at, band, first(length ORDER BY lines DESC, length DESC)::INT AS width,
           max(last_row) + 1 AS height, count(dtype) > 0 AS has_header
    FROM (SELECT tile, acquired_at, band, len(cells) AS length, count(DISTINCT row_no) AS lines, max(row_no) AS last_row
          FROM raster_lines WHERE len(cells) > 0 AND row_no >= 0 GROUP BY ALL)
    LEFT JOIN raster_profiles USING (tile, acquired_at, band) GROUP BY ALL"""

RASTER_STATISTICS = build_statement(f"""
    SELECT tile, acquired_at, band, width, height, count(*) FILTER (value > 0) AS valid_count,
           count(*) FILTER (value = 0) AS nodata_count, count(*) FILTER (value IS NULL) AS missing_count,
           min(nullif(value, 0)) AS min_value, max(nullif(value, 0)) AS max_value,
           avg(nullif(value, 0)) AS mean_value, stddev_pop(nullif(value, 0)) AS stddev_value
    {_PROFILE_CELLS} GROUP BY ALL""")

BAND_HISTOGRAM = build_statement(
    """
    SELECT *, sum(cell_count) OVER (PARTITION BY tile, band ORDER BY bin_start)
              / sum(cell_count) OVER (PARTITION BY tile, band) AS cumulative_share
    FROM (SELECT tile, band, least(value // 100 * 100, 10000) AS bin_start, count(*) AS cell_count
          FROM cells SEMI JOIN reflectance USING (band) WHERE value > 0 GROUP BY ALL)"""
)

# Sorted values per band and month, used to check the rank error of the approximate percentiles.
MONTHLY_VALUES = build_statement("""
    SELECT band, strftime(acquired_at, '%Y-%m') AS month, list(value ORDER BY value) AS rising
    FROM cells SEMI JOIN reflectance USING (band) WHERE value > 0 GROUP BY ALL""")

CLOUD_COVER = build_statement("""
    SELECT tile, acquired_at, count(*) FILTER (scl > 0) AS valid_count,
           count(*) FILTER (scl IN (8, 9, 10)) AS cloud_count,
           count(*) FILTER (scl = 3) AS shadow_count, count(*) FILTER (scl = 11) AS snow_count,
           count(*) FILTER (scl IN (4, 5, 6)) AS clear_count, cloud_count / nullif(valid_count, 0) AS cloud_share
    FROM (SELECT DISTINCT tile, acquired_at FROM raster_lines WHERE band = 'SCL')
    LEFT JOIN stack USING (tile, acquired_at)
    GROUP BY 1, 2""")

CLEAREST_SCENE_PER_MONTH = build_statement(
    """
    SELECT *, count(*) OVER (PARTITION BY tile, month) AS candidate_count
    FROM (SELECT tile, strftime(acquired_at, '%Y-%m') AS month, acquired_at, count(*) AS usable_count FROM clear_colour
          GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY tile, month ORDER BY usable_count DESC, acquired_at DESC) = 1"""
)

GEOREFERENCE_AUDIT = build_statement(
    f"""
    WITH grids AS (SELECT tile, acquired_at, band, [zone, y_zero, a, c, e, f, width, height] AS grid FROM placed)
    SELECT tile, acquired_at, band, {TILE_CRS} AS tile_crs,
           CASE WHEN crs IS NULL THEN 'missing' WHEN tile_crs IS NULL THEN 'unknown_tile'
                WHEN crs = tile_crs THEN 'ok' ELSE 'different' END AS crs_status,
           grid IS NOT NULL AS placed, grid = red_grid AS on_reference_grid
    FROM raster_profiles LEFT JOIN grids USING (tile, acquired_at, band)
    LEFT JOIN (SELECT tile, acquired_at, grid AS red_grid FROM grids WHERE band = 'B04') USING (tile, acquired_at)"""
)

RASTER_INTEGRITY_AUDIT = """
    SELECT tile, acquired_at, band, count(DISTINCT row_no) AS line_count, count(row_no) - line_count AS repeated_count,
           height - count(DISTINCT row_no) FILTER (row_no BETWEEN 0 AND height - 1) AS absent_lines,
           0 * height + count(DISTINCT row_no) FILTER (
               row_no BETWEEN 0 AND height - 1 AND (cells IS NULL OR len(cells) != width OR list_count(cells) != width)
           ) AS damaged_lines,
           0 * height + count(DISTINCT row_no) FILTER (row_no NOT BETWEEN 0 AND height - 1) AS surplus_lines,
           CASE WHEN height IS NULL THEN 'no_profile' WHEN line_count = 0 THEN 'no_lines'
                WHEN greatest(absent_lines, damaged_lines, surplus_lines) > 0 THEN 'damaged' ELSE 'ok' END AS status
    FROM raster_lines FULL JOIN raster_profiles USING (tile, acquired_at, band) GROUP BY 1, 2, 3, height"""
