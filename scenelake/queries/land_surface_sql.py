"""DuckDB reference queries for the land surface jobs."""

from scenelake.queries.shared_sql import build_statement

MEDIAN_COMPOSITE = build_statement("""
    SELECT tile, year(acquired_at)::INT AS year, quarter(acquired_at)::INT AS quarter, row_no, col_no,
           count(*) AS observation_count, median(b04) AS b04, median(b03) AS b03, median(b02) AS b02
    FROM clear_colour GROUP BY 1, 2, 3, 4, 5""")

GREENEST_COMPOSITE = build_statement("""
    SELECT tile, year(acquired_at)::INT AS year, row_no, col_no, acquired_at, ndvi, b04, b03, b02 FROM vegetation
    QUALIFY row_number() OVER (PARTITION BY tile, year(acquired_at), row_no, col_no
                               ORDER BY ndvi DESC, acquired_at) = 1""")

VEGETATION_LOSS = build_statement("""
    SELECT tile, acquired_at, row_no, col_no, lag(acquired_at) OVER series AS previous_at,
           lag(ndvi) OVER series AS previous_ndvi, ndvi
    FROM vegetation WINDOW series AS (PARTITION BY tile, row_no, col_no ORDER BY acquired_at)
    QUALIFY previous_ndvi - ndvi > 0.2e0""")

TEMPORAL_GAP_FILL = build_statement("""
    WITH spans AS (
        SELECT tile, row_no, col_no, acquired_at AS seen_at, ndvi AS seen,
               lead(acquired_at) OVER series AS next_at, lead(ndvi) OVER series AS next_seen
        FROM vegetation WINDOW series AS (PARTITION BY tile, row_no, col_no ORDER BY acquired_at))
    SELECT tile, acquired_at, row_no, col_no,
           if(acquired_at = seen_at, seen,
              seen + (next_seen - seen) * epoch(acquired_at - seen_at) / epoch(next_at - seen_at)) AS ndvi,
           acquired_at != seen_at AS filled
    FROM spans JOIN (SELECT DISTINCT tile, acquired_at FROM raster_lines) USING (tile)
    WHERE acquired_at = seen_at OR (acquired_at > seen_at AND acquired_at < next_at)""")

CLASS_TRANSITIONS = build_statement("""
    WITH yearly AS (
        FROM (SELECT tile, row_no, col_no, year(acquired_at)::INT AS year, scl, count(*) AS times FROM clear
              GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY tile, row_no, col_no, year ORDER BY times DESC, scl) = 1)
    SELECT tile, later.year, earlier.scl AS from_class, later.scl AS to_class, count(*) AS cell_count
    FROM yearly later JOIN yearly earlier USING (tile, row_no, col_no) WHERE later.year = earlier.year + 1
    GROUP BY ALL""")

CLOUD_DISTANCE = build_statement(
    """
    SELECT tile, acquired_at, clear.row_no, clear.col_no,
           min(greatest(abs(clear.row_no - cloud.row_no), abs(clear.col_no - cloud.col_no))) AS distance
    FROM clear LEFT JOIN (FROM stack WHERE scl IN (3, 8, 9, 10)) cloud USING (tile, acquired_at) GROUP BY ALL"""
)
