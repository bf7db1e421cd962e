"""DuckDB SQL for the streaming queries that have no batch equivalent to compare against."""

from emberline.queries.inputs_sql import VALID_CTE

DETECTION_ROUTES = f"""
WITH {VALID_CTE}
SELECT hotspot_id, if(is_valid, 'valid', 'rejected') AS route, detected_at FROM checked"""

HIGH_RISK_ALERTS = f"""
WITH {VALID_CTE},
running AS (
    SELECT *, sum(frp) OVER (PARTITION BY data, municipio ORDER BY detected_at) AS so_far
    FROM valid WHERE municipio IS NOT NULL)
SELECT data, municipio, min(detected_at) FILTER (round(so_far, 6) >= 500) AS reached_at,
       sum(frp) AS frp
FROM running GROUP BY data, municipio HAVING round(sum(running.frp), 6) >= 500"""
