"""DuckDB reference queries that compute the expected results of the streaming jobs."""

from scenelake.queries.catalog_sql import PREFIX_AND_NAME
from scenelake.queries.shared_sql import build_statement
from scenelake.queries.stages_sql import BRONZE_STAGE, GOLD_ROWS

RAW_INGEST_STREAM = f"SELECT {PREFIX_AND_NAME} FROM (SELECT DISTINCT path FROM file_events WHERE event_type = 'put')"

BRONZE_APPEND_STREAM = BRONZE_STAGE

STREAM_RGB_READY = build_statement("""
    SELECT tile, acquired_at, resolution, min(arrival) AS first_at, max(arrival) AS ready_at
    FROM (SELECT tile, acquired_at, lower(resolution) AS resolution, band, min(received_at) AS arrival
          FROM puts WHERE acquired_at IS NOT NULL AND band IN ('B02', 'B03', 'B04') GROUP BY 1, 2, 3, 4)
    GROUP BY ALL HAVING count(*) = 3""")

STREAM_ARRIVAL_WINDOWS = """
    SELECT date_trunc('hour', modified_at) AS window_start, count(*) FILTER (event_type = 'put') AS put_count,
           count(*) FILTER (event_type = 'delete') AS delete_count,
           coalesce(sum(size_bytes) FILTER (event_type = 'put'), 0)::BIGINT AS put_bytes,
           count(*) FILTER (event_type = 'put' AND size_bytes = 0) AS empty_count,
           count(*) FILTER (received_at > modified_at + INTERVAL 1 HOUR) AS late_count
    FROM (SELECT DISTINCT * FROM file_events) GROUP BY 1"""

STREAM_GOLD_UPSERT = build_statement(GOLD_ROWS)

STREAM_RASTER_REPROJECT = build_statement("""
    SELECT tile, acquired_at, band, lines_received, if(complete, 'published', 'waiting') AS status,
           if(complete, count(value), NULL) AS cell_count,
           if(complete, coalesce(sum(value), 0), NULL)::BIGINT AS cell_sum
    FROM (SELECT tile, acquired_at, band,
                 (count(DISTINCT row_no) FILTER (row_no BETWEEN 0 AND height - 1))::INT AS lines_received,
                 lines_received = height AS complete
          FROM placed LEFT JOIN raster_lines USING (tile, acquired_at, band) GROUP BY 1, 2, 3, height)
    JOIN warped USING (tile, acquired_at, band) GROUP BY 1, 2, 3, 4, complete""")

STREAM_LATEST_CLEAR = build_statement("""
    SELECT tile, row_no, col_no, acquired_at, b04, b03, b02 FROM clear_colour
    QUALIFY acquired_at = max(acquired_at) OVER (PARTITION BY tile, row_no, col_no)""")
