"""DuckDB SQL for the report queries that have exact results."""

from emberline.queries.inputs_sql import (
    HAVERSINE_DISTANCE_KM,
    PANEL_CTE,
    VALID_CTE,
    risk_class_sql,
)

MONTHLY_RISK = f"""
WITH {VALID_CTE},
days AS (
    SELECT coalesce(estado, '(unknown)') AS state, strftime(data, '%Y-%m') AS period,
           count(*) AS detections, sum(frp) AS frp, {risk_class_sql("sum(frp)")} AS class
    FROM valid WHERE municipio IS NOT NULL GROUP BY data, state, municipio)
SELECT state AS estado, period, sum(detections)::BIGINT AS detections, sum(frp) AS frp,
       count(*) FILTER (class = 'Baixo') AS days_baixo,
       count(*) FILTER (class = 'Médio') AS days_medio,
       count(*) FILTER (class = 'Alto') AS days_alto
FROM days GROUP BY CUBE (state, period) HAVING count(*) > 0"""

TOP_MUNICIPALITIES = f"""
WITH {PANEL_CTE},
years AS (
    SELECT year(data)::INT AS ano, municipio, sum(frp) AS frp, count(*) AS fire_days,
           first(data ORDER BY round(panel.frp, 6) DESC, data) AS peak_day
    FROM panel GROUP BY ano, municipio)
SELECT ano,
       row_number() OVER (PARTITION BY ano ORDER BY round(frp, 6) DESC, municipio)::INT AS ranking,
       municipio, frp, fire_days, peak_day
FROM years QUALIFY ranking <= 10"""

# Finds connected components by traversing the ``links`` edge table from each local minimum ID.
# The table must include a self-loop for every node.
_CONNECTED_COMPONENTS_CTE = """
reached(origin, node) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reached JOIN links ON node = a),
components AS (SELECT node AS hotspot_id, min(origin) AS component FROM reached GROUP BY node)"""

FIRE_EVENTS = f"""
WITH RECURSIVE {VALID_CTE},
points AS (SELECT * FROM valid WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
links AS MATERIALIZED (
    SELECT a.hotspot_id AS a, b.hotspot_id AS b
    FROM (SELECT *, data + unnest([-1, 0, 1]) AS other_day FROM points) a
    JOIN points b ON a.other_day = b.data
    WHERE round({HAVERSINE_DISTANCE_KM}, 6) <= 1),
{_CONNECTED_COMPONENTS_CTE}
SELECT component AS fire_id, min(data) AS first_day, max(data) AS last_day, count(*) AS detections,
       sum(frp) AS frp, count(DISTINCT municipio) AS municipalities
FROM points JOIN components USING (hotspot_id) GROUP BY component"""

FIRE_CLUSTERS = f"""
WITH RECURSIVE {VALID_CTE},
neighbours AS MATERIALIZED (
    SELECT a.hotspot_id AS a, b.hotspot_id AS b
    FROM valid a JOIN valid b ON a.data = b.data AND a.municipio = b.municipio
    WHERE round({HAVERSINE_DISTANCE_KM}, 6) <= 5),
core AS (SELECT a FROM neighbours GROUP BY a HAVING count(*) >= 4),
links AS MATERIALIZED (SELECT * FROM neighbours WHERE a IN (FROM core) AND b IN (FROM core)),
{_CONNECTED_COMPONENTS_CTE}
SELECT a AS hotspot_id,
       CASE WHEN count(*) >= 4 THEN 'core'
            WHEN count(component) > 0 THEN 'border' ELSE 'noise' END AS point_kind,
       min(component) AS cluster_id
FROM neighbours LEFT JOIN components ON b = components.hotspot_id GROUP BY a"""
