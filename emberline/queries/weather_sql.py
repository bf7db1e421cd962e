"""DuckDB SQL equivalents of the weather queries."""

from emberline.queries.inputs_sql import PANEL_CTE, READINGS_CTE, VALID_CTE

_DRY_SPELLS_CTE = f"""{READINGS_CTE},
rain AS (
    SELECT reading_date AS data, municipio, avg(precipitacao) AS precipitacao
    FROM readings GROUP BY ALL),
spells AS (
    SELECT a.*, (a.data - b.data)::INT AS diasemchuva
    FROM rain a ASOF LEFT JOIN (SELECT * FROM rain WHERE precipitacao > 0) b
      ON a.municipio = b.municipio AND a.data >= b.data)"""

DAYS_SINCE_RAIN = f"WITH {_DRY_SPELLS_CTE} SELECT * FROM spells"

FIRE_AND_WEATHER = f"""
WITH {VALID_CTE}, {READINGS_CTE},
both_kinds AS (
    SELECT data, municipio, hotspot_id, frp FROM valid WHERE municipio IS NOT NULL
    UNION ALL BY NAME
    SELECT * RENAME (reading_date AS data) FROM readings)
SELECT data, municipio, count(hotspot_id) AS detections, coalesce(sum(frp), 0) AS frp,
       count(point_id) AS readings, avg(precipitacao) AS precipitacao, avg(riscofogo) AS riscofogo,
       avg(temperatura) AS temperatura, avg(umidade) AS umidade
FROM both_kinds GROUP BY data, municipio"""

WEATHER_KNOWN_AT_DETECTION = f"""
WITH {VALID_CTE}, {READINGS_CTE}
SELECT hotspot_id, point_id, reading_date, received_at, r.riscofogo AS known_riscofogo
FROM valid v LEFT JOIN (SELECT * FROM readings WHERE riscofogo IS NOT NULL) r
  ON v.municipio = r.municipio AND r.received_at <= v.detected_at
QUALIFY row_number() OVER (
    PARTITION BY hotspot_id
    ORDER BY reading_date DESC, received_at DESC, point_id, r.riscofogo) = 1"""

DRY_SPELL_GAPS = f"""
WITH {PANEL_CTE}, {_DRY_SPELLS_CTE},
gaps AS (
    SELECT municipio, p.diasemchuva - s.diasemchuva AS gap
    FROM panel p JOIN spells s USING (data, municipio) WHERE s.diasemchuva IS NOT NULL)
SELECT municipio, count(*) AS days_compared, count(*) FILTER (gap = 0) AS days_equal,
       avg(gap) AS mean_gap, max(abs(gap)) AS max_abs_gap
FROM gaps GROUP BY municipio"""
