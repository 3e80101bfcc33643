"""DuckDB reference queries for the results or training data of the machine learning jobs."""

from scenelake.queries.geometry_sql import LOCATED_POINTS
from scenelake.queries.shared_sql import build_statement

RADIOMETRIC_NORMALISE = build_statement(
    """
    WITH clearest AS (
        SELECT tile, acquired_at FROM clear GROUP BY tile, acquired_at
        QUALIFY row_number() OVER (PARTITION BY tile ORDER BY count(*) DESC, acquired_at) = 1),
    usable AS (FROM cells SEMI JOIN clear USING (tile, acquired_at, row_no, col_no)
               WHERE value > 0 AND band IN ('B02', 'B03', 'B04'))
    SELECT tile, own.acquired_at, band, target.acquired_at AS reference_at, count(*) AS pair_count,
           if(min(own.value) = max(own.value), NULL, regr_slope(target.value, own.value)) AS gain,
           avg(target.value) - gain * avg(own.value) AS bias
    FROM usable own
    JOIN (FROM usable SEMI JOIN clearest USING (tile, acquired_at)) target USING (tile, band, row_no, col_no)
    WHERE own.acquired_at != target.acquired_at GROUP BY 1, 2, 3, 4 HAVING count(*) >= 10"""
)

CLEAR_SPECTRA = build_statement(
    "SELECT * EXCLUDE (scl) FROM clear_colour WHERE b8a > 0 AND b11 > 0"
)

VEGETATION_SERIES = build_statement(
    "SELECT tile, row_no, col_no, acquired_at, ndvi FROM vegetation"
)

CLOUD_EXAMPLES = build_statement("""
    SELECT * EXCLUDE (scl), nullif(scl, 0) IN (8, 9, 10) AS is_cloud,
           CASE WHEN is_cloud IS NULL THEN 'unlabelled' WHEN day(acquired_at) >= 25 THEN 'test'
                ELSE 'train' END AS split
    FROM stack WHERE b02 > 0 AND b03 > 0 AND b04 > 0 AND b8a > 0 AND b11 > 0""")

POINT_SPECTRA = build_statement(f"""
    SELECT point_id, count(*) AS observation_count, land_cover,
           CASE WHEN land_cover IS NULL THEN 'unlabelled' WHEN point_id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
           avg(b02) AS b02, avg(b03) AS b03, avg(b04) AS b04, avg(b8a) AS b8a, avg(b11) AS b11
    FROM ({LOCATED_POINTS}) JOIN clear_colour USING (tile, acquired_at, row_no, col_no)
    WHERE band = 'B04' AND b8a > 0 AND b11 > 0 GROUP BY point_id, land_cover""")
