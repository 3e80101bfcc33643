"""DuckDB reference queries for the raw, bronze, silver and gold stages."""

from scenelake.queries.shared_sql import IN_BOUNDS, brightness, build_statement

_IMAGE_KEY = "tile, acquired_at, band, resolution"

GOLD_ROWS = """
    SELECT tile, '/lake/gold/' || tile || '_rgb.tif' AS gold_storage_path, count(*) AS file_count,
           string_agg('/lake/silver/' || output_name, '|' ORDER BY band DESC, output_name) AS silver_storage_paths
    FROM named WHERE band IN ('B02', 'B03', 'B04') GROUP BY tile"""

_STORED_RASTER_CTES = f"""
WITH bronze_rasters AS (
    SELECT {_IMAGE_KEY}, (ceil(width / 128) * ceil(height / 128))::BIGINT AS block_count,
           coalesce(sum(value) FILTER ({IN_BOUNDS}), 0)::BIGINT AS cell_sum
    FROM raster_profiles SEMI JOIN named USING ({_IMAGE_KEY}) LEFT JOIN cells USING (tile, acquired_at, band)
    GROUP BY {_IMAGE_KEY}, width, height),
silver_rasters AS (
    SELECT {_IMAGE_KEY}, width, height, count(value) AS cell_count, coalesce(sum(value), 0)::BIGINT AS cell_sum
    FROM warped SEMI JOIN named USING ({_IMAGE_KEY}) GROUP BY ALL),
complete_scenes AS (
    SELECT tile, acquired_at, max(width) FILTER (band = 'B04') AS red_width,
           max(height) FILTER (band = 'B04') AS red_height
    FROM silver_rasters WHERE band IN ('B02', 'B03', 'B04') GROUP BY ALL HAVING count(*) = 3),
pictures AS (
    SELECT tile, acquired_at AS picture_time,
           coalesce(sum(step) FILTER (band = 'B04'), 0)::BIGINT AS red_sum,
           coalesce(sum(step) FILTER (band = 'B03'), 0)::BIGINT AS green_sum,
           coalesce(sum(step) FILTER (band = 'B02'), 0)::BIGINT AS blue_sum
    FROM (FROM complete_scenes QUALIFY acquired_at = max(acquired_at) OVER (PARTITION BY tile))
    JOIN (SELECT *, floor({brightness("value")}) AS step FROM warped) USING (tile, acquired_at)
    WHERE row_no < red_height AND col_no < red_width GROUP BY ALL)"""

RAW_STAGE = "SELECT prefix, file_name FROM raw_files"

BRONZE_STAGE = build_statement(f"""{_STORED_RASTER_CTES}
    SELECT prefix AS raw_storage_prefix, file_name AS raw_storage_filename, '/lake/bronze' AS bronze_storage_prefix,
           output_name AS bronze_storage_filename, tile, acquired_at AS "timestamp", band, resolution,
           if(tile IS NULL, NULL, 'EPSG:32632') AS crs, block_count, cell_sum
    FROM named LEFT JOIN bronze_rasters USING ({_IMAGE_KEY})""")

SILVER_STAGE = build_statement(f"""{_STORED_RASTER_CTES}
    SELECT '/lake/bronze' AS bronze_storage_prefix, output_name AS bronze_storage_filename,
           '/lake/silver' AS silver_storage_prefix, output_name AS silver_storage_filename,
           '/lake/silver/' || output_name AS silver_storage_path, tile, band, 'EPSG:4326' AS crs,
           width, height, cell_count, cell_sum
    FROM named LEFT JOIN silver_rasters USING ({_IMAGE_KEY})""")

GOLD_STAGE = build_statement(f"""{_STORED_RASTER_CTES}
    SELECT gold_storage_path, silver_storage_paths, picture_time, red_sum, green_sum, blue_sum
    FROM ({GOLD_ROWS}) LEFT JOIN pictures USING (tile)""")

GOLD_PICTURE_FILES = build_statement(
    f"""{_STORED_RASTER_CTES}
    SELECT gold_storage_path, picture_time, out_width AS width, out_height AS height, west, north, cell_size,
           red_sum, green_sum, blue_sum
    FROM ({GOLD_ROWS}) JOIN pictures USING (tile) JOIN red_footprints USING (tile) WHERE acquired_at = picture_time"""
)

ALL_STAGES_RUN = build_statement(f"""{_STORED_RASTER_CTES}
    SELECT stage, row_count, raster_count::BIGINT AS raster_count, coalesce(cell_sum, 0)::BIGINT AS cell_sum
    FROM (SELECT 'raw' AS stage, count(*) AS row_count, 0 AS raster_count, 0 AS cell_sum FROM raw_files
          UNION ALL SELECT 'bronze', (SELECT count(*) FROM raw_files), count(*), sum(cell_sum) FROM bronze_rasters
          UNION ALL SELECT 'silver', (SELECT count(*) FROM raw_files), count(*), sum(cell_sum) FROM silver_rasters
          UNION ALL SELECT 'gold', (SELECT count(*) FROM ({GOLD_ROWS})), count(*), sum(red_sum + green_sum + blue_sum)
                    FROM pictures)""")
