"""DuckDB reference queries for the geometry jobs."""

from scenelake.queries.shared_sql import (
    IN_BOUNDS,
    FOOTPRINT_BOUNDARY_SQL,
    brightness,
    centres,
    block_checksums,
    explode_positions,
    with_containing_cell,
    build_statement,
    to_degrees,
    to_utm,
)

_VALID_COORDINATES = (
    "lon BETWEEN -180 AND 180 AND lat BETWEEN -80 AND 84 AND NOT isnan(lon + lat)"
)

_PARCELS = f"""
    SELECT parcel_id, min(lon) AS p_west, min(lat) AS p_south, max(lon) AS p_east, max(lat) AS p_north
    FROM (SELECT parcel_id, unnest(ring, recursive := true) FROM parcels)
    GROUP BY 1 HAVING count(*) >= 3 AND count(*) FILTER ({_VALID_COORDINATES}) = count(*)"""

# Spatial join of each ground point to its containing cell in every georeferenced raster that covers it.
LOCATED_POINTS = f"""
    FROM ({with_containing_cell(f'''
        FROM (SELECT DISTINCT point_id, land_cover, lon, lat FROM ground_points WHERE {_VALID_COORDINATES})
        JOIN footprints ON lat BETWEEN south - 0.01 AND north + 0.01
        WHERE (lon - west + 720.01) % 360 <= east - west + 0.02''')})
    WHERE {IN_BOUNDS}"""


def _covered_positions(rasters_sql: str) -> str:
    """Build a point-in-polygon join between the cell centres of georeferenced rasters and the parcels."""
    return f"""
    SELECT parcel_id, tile, acquired_at, row_no, col_no
    FROM ({centres(explode_positions(rasters_sql))})
    JOIN ({_PARCELS}) ON lon BETWEEN p_west AND p_east AND lat BETWEEN p_south AND p_north
    JOIN (SELECT parcel_id, unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q FROM parcels) USING (parcel_id)
    WHERE if((p.lat > lat) != (q.lat > lat), lon < p.lon + (q.lon - p.lon) * (lat - p.lat) / (q.lat - p.lat), false)
    GROUP BY ALL HAVING count(*) % 2 = 1"""


WARP_GRID = build_statement("""
    SELECT tile, acquired_at, band, west, south, east, north, cell_size, out_width AS width, out_height AS height
    FROM footprints""")

WARP_NEAREST = build_statement(
    "SELECT tile, acquired_at, band, row_no, col_no, value FROM warped"
)

WARP_NEAREST_BLOCKS = build_statement(block_checksums("FROM warped"))

_OTHER_ZONE = (
    "SELECT * REPLACE (if(zone = 60, 59, zone + 1) AS zone), zone AS own_zone FROM"
)

WARP_TO_TARGET = build_statement(f"""
    WITH rims AS ({to_degrees(FOOTPRINT_BOUNDARY_SQL)}),
    projected AS (
        SELECT tile, acquired_at, band, 'EPSG:3857' AS target_crs, 6378137 * radians(lon) AS x,
               6378137 * atanh(sin(radians(lat))) AS y FROM rims
        UNION ALL SELECT tile, acquired_at, band, crs[:8] || lpad(zone::TEXT, 2, '0'), x, y
        FROM ({to_utm(f"{_OTHER_ZONE} rims")})),
    grids AS (
        SELECT *, sqrt(across^2 + down^2) / sqrt(width^2 + height^2) AS cell_size,
               greatest(1, floor(across / cell_size + 0.5e0))::INT AS out_width,
               greatest(1, floor(down / cell_size + 0.5e0))::INT AS out_height
        FROM placed JOIN (SELECT tile, acquired_at, band, target_crs, min(x) AS origin_x, max(y) AS origin_y,
                                 max(x) - min(x) AS across, max(y) - min(y) AS down
                          FROM projected GROUP BY ALL) USING (tile, acquired_at, band)),
    centres AS (
        SELECT *, origin_x + (out_col + 0.5e0) * cell_size AS x, origin_y - (out_row + 0.5e0) * cell_size AS y
        FROM (SELECT *, unnest(range(out_width)) AS out_col
              FROM (SELECT *, unnest(range(out_height)) AS out_row FROM grids))),
    in_degrees AS (
        SELECT * EXCLUDE (x, y), degrees(x / 6378137) AS lon, degrees(asin(tanh(y / 6378137))) AS lat
        FROM centres WHERE target_crs = 'EPSG:3857'
        UNION ALL BY NAME SELECT * EXCLUDE (own_zone) REPLACE (own_zone AS zone)
        FROM ({to_degrees(f"{_OTHER_ZONE} centres WHERE target_crs != 'EPSG:3857'")})),
    taken AS (
        SELECT * REPLACE (if(inside, value, NULL) AS value)
        FROM (SELECT *, {IN_BOUNDS} AS inside FROM ({with_containing_cell("FROM in_degrees")}))
        LEFT JOIN cells USING (tile, acquired_at, band, row_no, col_no))
    SELECT tile, acquired_at, band, target_crs, origin_x, origin_y, cell_size, out_width AS width,
           out_height AS height, count(value) AS cell_count, coalesce(sum(value), 0)::BIGINT AS cell_sum,
           coalesce(sum(value * out_row), 0)::BIGINT AS row_weighted_sum,
           coalesce(sum(value * out_col), 0)::BIGINT AS col_weighted_sum
    FROM taken GROUP BY ALL""")

# Exact source pixel coordinates of each output cell centre, used to validate the approximate warp.
EXACT_SOURCE_POSITIONS = build_statement("""
    SELECT tile, acquired_at, band, out_row AS row_no, out_col AS col_no, (y - f) / e AS down, (x - c) / a AS across
    FROM targets""")

WARP_BILINEAR = build_statement(f"""
    WITH valid AS (
        SELECT tile, acquired_at, band, row_no, col_no, value
        FROM cells JOIN placed USING (tile, acquired_at, band) SEMI JOIN reflectance USING (band)
        WHERE value > 0 AND {IN_BOUNDS}),
    on_data AS (
        SELECT tile, acquired_at, band, out_row, out_col, (x - c) / a - 0.5e0 AS u, (y - f) / e - 0.5e0 AS v
        FROM targets SEMI JOIN valid USING (tile, acquired_at, band, row_no, col_no)),
    around AS (SELECT *, floor(v) + unnest([0, 0, 1, 1]) AS row_no, floor(u) + unnest([0, 1, 0, 1]) AS col_no
               FROM on_data)
    SELECT tile, acquired_at, band, out_row AS row_no, out_col AS col_no, sum(weight * value) / sum(weight) AS value
    FROM (SELECT *, (1 - abs(u - col_no)) * (1 - abs(v - row_no)) AS weight
          FROM around JOIN valid USING (tile, acquired_at, band, row_no, col_no))
    GROUP BY 1, 2, 3, 4, 5""")

POINTS_TO_UTM = f"""
    SELECT point_id, 'EPSG:' || (if(lat >= 0, 32600, 32700) + zone) AS crs, x AS easting, y AS northing
    FROM (SELECT DISTINCT point_id FROM ground_points)
    LEFT JOIN ({to_utm(f'''
        SELECT DISTINCT point_id, lon, lat, least(floor((lon + 180) / 6) + 1, 60)::INT AS zone,
               if(lat >= 0, 0, 1e7) AS y_zero
        FROM ground_points WHERE {_VALID_COORDINATES}''')}) USING (point_id)"""

CELLS_TO_LONLAT = build_statement(f"""
    SELECT tile, acquired_at, row_no, col_no, lon, lat, value
    FROM ({centres(f'''FROM cells JOIN placed USING (tile, acquired_at, band)
                       WHERE band = 'B04' AND value > 0 AND {IN_BOUNDS}''')})""")

POINT_SAMPLING = build_statement(
    f"""
    SELECT point_id, tile, acquired_at, band, row_no, col_no, value
    FROM ({LOCATED_POINTS}) LEFT JOIN cells USING (tile, acquired_at, band, row_no, col_no)"""
)

GEO_GRID_MONTHLY = build_statement(f"""
    SELECT strftime(acquired_at, '%Y-%m') AS month, floor(100 * lon)::INT AS lon_index,
           floor(100 * lat)::INT AS lat_index,
           count(*) AS observation_count, count(DISTINCT (tile, acquired_at)) AS scene_count, avg(ndvi) AS mean_ndvi
    FROM ({centres(f"FROM vegetation JOIN placed USING (tile, acquired_at) WHERE band = 'B04' AND {IN_BOUNDS}")})
    GROUP BY 1, 2, 3""")

PARCEL_SCENE_SEARCH = build_statement(f"""
    SELECT parcel_id, tile, acquired_at,
           west <= p_west AND p_east <= east AND south <= p_south AND p_north <= north AS covers
    FROM ({_PARCELS}) JOIN red_footprints
      ON p_west <= east AND west <= p_east AND p_south <= north AND south <= p_north""")

PARCEL_RASTERIZE = build_statement(f"""
    SELECT tile, row_no, col_no, min(parcel_id) AS parcel_id, count(*)::INT AS parcel_count
    FROM ({_covered_positions("FROM latest_red")}) GROUP BY 1, 2, 3""")

PARCEL_ZONAL_SERIES = build_statement(f"""
    SELECT parcel_id, tile, acquired_at, count(*) AS cell_count, count(ndvi) AS observed_count,
           avg(ndvi) AS mean_ndvi, min(ndvi) AS min_ndvi, max(ndvi) AS max_ndvi
    FROM ({_covered_positions("FROM red_footprints")}) LEFT JOIN vegetation USING (tile, acquired_at, row_no, col_no)
    GROUP BY ALL""")

PARCEL_IMAGE_CLIPS = build_statement(
    f"""
    WITH clips AS (
        SELECT parcel_id, tile, acquired_at,
               count(*) FILTER (scl IN (4, 5, 6) AND b04 > 0 AND b03 > 0 AND b02 > 0) AS usable_count,
               count(*) AS covered_count, crs, min(c + a * col_no) AS origin_x, max(f + e * row_no) AS origin_y,
               max(col_no) - min(col_no) + 1 AS width, max(row_no) - min(row_no) + 1 AS height,
               coalesce(sum(b04), 0)::BIGINT AS b04_sum, coalesce(sum(b03), 0)::BIGINT AS b03_sum,
               coalesce(sum(b02), 0)::BIGINT AS b02_sum
        FROM ({_covered_positions("FROM red_footprints")}) JOIN red_footprints USING (tile, acquired_at)
        LEFT JOIN stack USING (tile, acquired_at, row_no, col_no) GROUP BY ALL)
    FROM clips WHERE usable_count > 0
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY usable_count DESC, acquired_at DESC, tile) = 1"""
)

MOSAIC_LATEST_CLEAR = build_statement(
    f"""
    WITH grid_rows AS (
        SELECT *, unnest(range(((90 - north) * 2000)::INT - 3, ((90 - south) * 2000)::INT + 3))::INT AS grid_row
        FROM red_footprints),
    grid_cells AS (
        SELECT *, (unnest(range(((west + 540) * 2000)::INT - 3,
                                ((east + 540) * 2000)::INT + 3)) % 720000)::INT AS grid_col
        FROM grid_rows)
    SELECT grid_row, grid_col, tile, acquired_at, b04, b03, b02
    FROM ({with_containing_cell('''SELECT *, -180 + (grid_col + 0.5e0) * 5e-4 AS lon, 90 - (grid_row + 0.5e0) * 5e-4 AS lat
                      FROM grid_cells''')})
    JOIN clear_colour USING (tile, acquired_at, row_no, col_no) WHERE {IN_BOUNDS}
    QUALIFY row_number() OVER (PARTITION BY grid_row, grid_col ORDER BY acquired_at DESC, tile) = 1"""
)

WEB_MAP_TILES = build_statement(f"""
    WITH zooms AS (SELECT *, 256 << zoom AS side FROM (SELECT *, unnest([9, 10, 11]) AS zoom FROM latest_red)),
    pixel_rows AS (
        SELECT *, unnest(range((side * (1 - asinh(tan(radians(north))) / pi()) / 2)::INT - 3,
                               (side * (1 - asinh(tan(radians(south))) / pi()) / 2)::INT + 3)) AS py
        FROM zooms),
    pixels AS (
        SELECT *, unnest(range((side * (west + 540) / 360)::INT - 3, (side * (east + 540) / 360)::INT + 3)) % side AS px
        FROM pixel_rows),
    shown AS (
        FROM ({with_containing_cell('''SELECT *, (px + 0.5e0) / side * 360 - 180 AS lon,
                                 degrees(atan(sinh(pi() * (1 - 2 * (py + 0.5e0) / side)))) AS lat FROM pixels''')})
        JOIN stack USING (tile, acquired_at, row_no, col_no) WHERE {IN_BOUNDS} AND b04 > 0 AND b03 > 0 AND b02 > 0
        QUALIFY row_number() OVER (PARTITION BY zoom, px, py ORDER BY acquired_at DESC, tile) = 1)
    SELECT zoom, (px // 256)::INT AS map_x, (py // 256)::INT AS map_y, count(*) AS pixel_count,
           sum(floor({brightness("b04")}))::BIGINT AS red_sum, sum(floor({brightness("b03")}))::BIGINT AS green_sum,
           sum(floor({brightness("b02")}))::BIGINT AS blue_sum
    FROM shown GROUP BY 1, 2, 3""")

MOSAIC_GROUPS = build_statement(
    """
    WITH RECURSIVE links AS (
        SELECT s.tile, t.tile AS other FROM latest_red s
        JOIN latest_red t ON s.west <= t.east AND t.west <= s.east AND s.south <= t.north AND t.south <= s.north),
    reach AS (FROM links UNION SELECT reach.tile, links.other FROM reach JOIN links ON links.tile = reach.other)
    FROM (SELECT tile, min(other) AS group_tile, count(*) AS group_size FROM reach GROUP BY tile)
    JOIN (SELECT tile, count(*) - 1 AS neighbour_count FROM links GROUP BY tile) USING (tile)"""
)

# Mean red-band differences between overlapping tiles, used to fit the seam corrections.
SEAM_DIFFERENCES = build_statement(f"""
    WITH good AS (FROM clear JOIN latest_red USING (tile, acquired_at) WHERE b04 > 0 AND {IN_BOUNDS}),
    sources AS (
        SELECT tile AS source, crs AS source_crs, b04 AS value, lon, lat,
               c + a * (col_no + 0.5e0) AS source_x, f + e * (row_no + 0.5e0) AS source_y
        FROM ({centres("FROM good")})),
    probes AS (
        SELECT source, value, tile, floor((if(crs = source_crs, source_y, y) - f) / e) AS row_no,
               floor((if(crs = source_crs, source_x, x) - c) / a) AS col_no
        FROM ({to_utm('''FROM sources JOIN latest_red ON lat BETWEEN south - 0.01 AND north + 0.01
                         WHERE source != tile AND (lon - west + 720.01) % 360 <= east - west + 0.02''')}))
    SELECT source AS tile, probes.tile AS other, avg(value - b04) AS difference
    FROM probes JOIN good USING (tile, row_no, col_no) GROUP BY 1, 2""")
