"""DuckDB SQL for the data quality queries."""

from emberline.queries.inputs_sql import (
    HAVERSINE_DISTANCE_KM,
    PANEL_CTE,
    VALID_CTE,
    risk_class_sql,
)

VALID_DETECTIONS = f"""
WITH {VALID_CTE}
SELECT hotspot_id, detected_at, data, satelite, estado, municipio,
       diasemchuva, precipitacao, riscofogo, frp, latitude, longitude
FROM valid"""

REJECTED_DETECTIONS = f"""
WITH {VALID_CTE}
SELECT hotspot_id, source_file,
       pais IS DISTINCT FROM 'Brasil' OR bioma IS DISTINCT FROM 'Amazônia' AS out_of_scope,
       detected_at IS NULL AS bad_time,
       satelite IS NULL OR latitude IS NULL OR longitude IS NULL
           OR list_count(measures) < 4 AS missing_value,
       len(list_filter(measures, lambda m: m = -999)) > 0 AS faulty_reading,
       len(list_filter(measures, lambda m: m < 0 AND m <> -999)) > 0 AS negative_reading
FROM (SELECT *, [frp, riscofogo, diasemchuva, precipitacao] AS measures FROM rejected)"""

ROWS_PER_FILE = f"""
WITH {VALID_CTE}
SELECT source_file, count(*) AS total_rows, count(*) FILTER (is_valid) AS valid_rows,
       count(*) FILTER (NOT is_valid) AS rejected_rows,
       min(data) AS first_day, max(data) AS last_day
FROM checked GROUP BY source_file"""

READING_PROFILE = f"""
WITH {VALID_CTE},
readings AS (
    SELECT satelite, date_trunc('month', data)::DATE AS month_start,
           unnest(['frp', 'riscofogo', 'diasemchuva', 'precipitacao']) AS measure,
           unnest([frp, riscofogo, diasemchuva, precipitacao]) AS reading
    FROM checked)
SELECT satelite, month_start, measure,
       count(*) FILTER (reading IS NULL) AS missing_rows,
       count(*) FILTER (reading = -999) AS faulty_rows,
       count(*) FILTER (reading < 0 AND reading <> -999) AS negative_rows,
       count(*) FILTER (reading >= 0) AS usable_rows
FROM readings GROUP BY ALL"""

DUPLICATE_DETECTIONS = f"""
WITH {VALID_CTE},
copies AS (
    SELECT *, min(hotspot_id) OVER (
                  PARTITION BY detected_at, satelite, latitude, longitude) AS first_id
    FROM checked
    WHERE detected_at IS NOT NULL AND satelite IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT first_id, max(hotspot_id) AS last_id, count(*) AS copies,
       count(DISTINCT source_file) AS files,
       coalesce(sum(frp) FILTER (frp >= 0 AND hotspot_id <> first_id), 0) AS surplus_frp
FROM copies GROUP BY first_id HAVING count(*) > 1"""

NAME_CONFLICTS = rf"""
WITH {VALID_CTE}
SELECT municipio,
       first(municipio) OVER (
           PARTITION BY trim(regexp_replace(strip_accents(lower(municipio)), '[\s\pZ]+', ' ', 'g'))
           ORDER BY count(*) DESC, municipio) AS usual_spelling,
       count(*) AS detections, count(DISTINCT estado) AS states
FROM valid WHERE municipio IS NOT NULL GROUP BY municipio
QUALIFY municipio <> usual_spelling OR states > 1"""

MISPLACED_DETECTIONS = f"""
WITH {VALID_CTE},
days AS (
    SELECT estado, municipio, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM valid GROUP BY data, estado, municipio),
centres AS (
    SELECT estado, municipio, median(latitude) AS latitude, median(longitude) AS longitude
    FROM days GROUP BY estado, municipio),
eligible AS (
    SELECT hotspot_id, c.latitude, c.longitude
    FROM valid v JOIN centres c USING (municipio)
    WHERE c.estado = v.estado OR v.estado IS NULL AND (
        c.estado IS NOT NULL
        OR NOT EXISTS (FROM centres o WHERE o.municipio = v.municipio AND o.estado IS NOT NULL))),
swapped AS (
    SELECT hotspot_id, min({HAVERSINE_DISTANCE_KM}) <= 500 AS is_swapped
    FROM (SELECT * REPLACE (longitude AS latitude, latitude AS longitude) FROM valid) a
    JOIN eligible b USING (hotspot_id) GROUP BY hotspot_id)
SELECT hotspot_id, municipio, a.latitude, a.longitude, min({HAVERSINE_DISTANCE_KM}) AS distance_km,
       is_swapped
FROM valid a JOIN eligible b USING (hotspot_id) JOIN swapped USING (hotspot_id)
GROUP BY ALL HAVING distance_km > 500"""

DAYS_SPLIT_OVER_FILES = f"""
WITH {PANEL_CTE}
SELECT data, municipio, source_file, count(*) AS detections, sum(v.frp) AS frp,
       {risk_class_sql("sum(v.frp)")} AS class_in_file, categoria_risco AS class_of_day
FROM valid v JOIN panel USING (data, municipio)
GROUP BY data, municipio, source_file, categoria_risco
QUALIFY count(*) OVER (PARTITION BY data, municipio) > 1"""
