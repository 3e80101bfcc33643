"""DuckDB reference queries for the catalog jobs."""

from scenelake.queries.shared_sql import build_statement
from scenelake.queries.stages_sql import GOLD_ROWS

TILE_CRS = """CASE WHEN regexp_matches(tile, '^T(0[1-9]|[1-5][0-9]|60)[C-M]') THEN 'EPSG:327' || tile[2:3]
                   WHEN regexp_matches(tile, '^T(0[1-9]|[1-5][0-9]|60)[N-X]') THEN 'EPSG:326' || tile[2:3] END"""

PREFIX_AND_NAME = """replace(regexp_extract(path, '(?s)^(.*)/', 1), 'dbfs:', '/dbfs') AS prefix,
                     regexp_extract(path, '[^/]*$') AS file_name"""

PARSE_SCENE_NAME = build_statement(
    f"""
    SELECT prefix, file_name, tile, acquired_at AS "timestamp", band, resolution, {TILE_CRS} AS crs FROM named"""
)

CATALOG_FROM_PATHS = f"SELECT {PREFIX_AND_NAME}, event_id FROM file_events"

GOLD_CATALOG = build_statement(f"SELECT * EXCLUDE (file_count) FROM ({GOLD_ROWS})")

NAME_QUARANTINE = build_statement("""
    SELECT prefix, file_name, reason, count(*) AS row_count
    FROM (SELECT prefix, file_name,
                 CASE WHEN file_name IS NULL OR file_name = '' THEN 'no_name'
                      WHEN prefix IS NULL OR prefix = '' THEN 'no_prefix'
                      WHEN tile IS NULL THEN 'pattern'
                      WHEN acquired_at IS NULL THEN 'time'
                      WHEN list_contains(resolutions, lower(resolution)) IS NOT TRUE THEN 'band' END AS reason
          FROM named LEFT JOIN band_specs USING (band))
    WHERE reason IS NOT NULL GROUP BY ALL""")

OUTPUT_NAME_COLLISIONS = build_statement("""
    SELECT output_name AS bronze_storage_filename, count(*) AS source_count,
           min(prefix || '/' || file_name) AS first_source, max(prefix || '/' || file_name) AS last_source
    FROM (SELECT DISTINCT prefix, file_name, output_name FROM named
          WHERE prefix IS NOT NULL AND output_name IS NOT NULL)
    GROUP BY 1 HAVING count(*) > 1""")

GOLD_SCENE_CATALOG = build_statement("""
    SELECT tile, acquired_at, lower(resolution) AS resolution, count(*) AS file_count,
           '/lake/silver/' || min(output_name) FILTER (band = 'B04') AS red_path,
           '/lake/silver/' || min(output_name) FILTER (band = 'B03') AS green_path,
           '/lake/silver/' || min(output_name) FILTER (band = 'B02') AS blue_path,
           CASE WHEN count(DISTINCT band) < 3 THEN 'incomplete' WHEN count(*) > 3 THEN 'duplicate'
                ELSE 'complete' END AS status
    FROM well_formed WHERE band IN ('B02', 'B03', 'B04') GROUP BY 1, 2, 3""")

SCENE_COMPLETENESS = build_statement("""
    SELECT tile, acquired_at, resolution, count(band)::INT AS expected_count,
           (count(band) FILTER (list_contains(found, band)))::INT AS present_count,
           (len(found) - present_count)::INT AS unexpected_count,
           coalesce(string_agg(band, ',' ORDER BY band) FILTER (NOT list_contains(found, band)), '') AS missing_bands
    FROM (SELECT tile, acquired_at, lower(resolution) AS resolution, list(DISTINCT band) AS found FROM well_formed
          GROUP BY 1, 2, 3)
    LEFT JOIN (SELECT band, unnest(resolutions) AS resolution FROM band_specs) USING (resolution)
    GROUP BY tile, acquired_at, resolution, found""")

DECODE_BACKLOG = build_statement(
    """
    SELECT tile, acquired_at, band, resolution, 'not_decoded' AS status, count(*) AS file_count
    FROM well_formed ANTI JOIN raster_profiles USING (tile, acquired_at, band, resolution) GROUP BY ALL
    UNION ALL
    SELECT tile, acquired_at, band, resolution, 'not_listed', 0
    FROM raster_profiles ANTI JOIN well_formed USING (tile, acquired_at, band, resolution)"""
)

REVISIT_GAPS = build_statement("""
    SELECT tile, count(*) AS scene_count, min(acquired_at) AS first_at, max(acquired_at) AS last_at,
           max(gap) AS max_gap_seconds, first(before ORDER BY gap DESC NULLS LAST, before) AS max_gap_from,
           median(gap) AS median_gap_seconds
    FROM (SELECT *, lag(acquired_at) OVER (PARTITION BY tile ORDER BY acquired_at) AS before,
                 date_diff('second', before, acquired_at) AS gap
          FROM (SELECT DISTINCT tile, acquired_at FROM well_formed))
    GROUP BY tile""")

FILE_INVENTORY_MERGE = """
    SELECT path, event_id, modified_at, size_bytes FROM file_events
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, event_id DESC) = 1 AND event_type = 'put'"""

# Exact counts used to validate the approximate archive counts.
EXACT_ARCHIVE_COUNTS = build_statement(
    """
    SELECT period, count(DISTINCT path) AS file_count,
           count(DISTINCT (tile, acquired_at)) FILTER (acquired_at IS NOT NULL) AS scene_count,
           count(DISTINCT tile) FILTER (acquired_at IS NOT NULL) AS tile_count
    FROM (SELECT *, unnest([strftime(modified_at, '%Y-%m'), 'all']) AS period FROM puts) GROUP BY period"""
)
