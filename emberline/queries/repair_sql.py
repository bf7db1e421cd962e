"""DuckDB SQL for the repair queries, using brute-force pairwise comparison within each day."""

from emberline.queries.inputs_sql import (
    HAVERSINE_DISTANCE_KM,
    IS_VALID,
    VALID_CTE,
    risk_class_sql,
)


def _build_nearest_donor_cte(recipient_table: str) -> str:
    return f"""
pairs AS (
    SELECT a.*, b.hotspot_id AS donor_id, b.frp AS donor_frp, b.riscofogo AS donor_riscofogo,
           b.diasemchuva AS donor_diasemchuva, b.precipitacao AS donor_precipitacao,
           a.latitude = b.latitude AND a.longitude = b.longitude AS is_same_point,
           if(a.latitude + a.longitude IS NULL, NULL, {HAVERSINE_DISTANCE_KM}) AS km
    FROM {recipient_table} a JOIN valid b
      ON a.scope = b.scope AND a.data = b.data AND a.municipio = b.municipio
     AND a.hotspot_id <> b.hotspot_id),
nearest AS (
    SELECT * FROM pairs WHERE km IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hotspot_id ORDER BY round(km, 6), donor_id) = 1)"""


REPAIRS_CTE = f"""{_build_nearest_donor_cte("rejected")},
mended AS (
    SELECT * REPLACE (
               if(frp = -999, donor_frp, frp) AS frp,
               if(riscofogo = -999, donor_riscofogo, riscofogo) AS riscofogo,
               if(diasemchuva = -999, donor_diasemchuva, diasemchuva) AS diasemchuva,
               if(precipitacao = -999, donor_precipitacao, precipitacao) AS precipitacao),
           len(list_filter([n.frp, n.riscofogo, n.diasemchuva, n.precipitacao],
                           lambda m: m = -999))::INT AS replaced
    FROM nearest n WHERE round(km, 6) <= 5),
repaired AS (SELECT * FROM mended WHERE {IS_VALID}),
readmitted AS (
    SELECT * FROM mended
    WHERE satelite || pais || estado || bioma IS NOT NULL
      AND frp + riscofogo + diasemchuva + precipitacao IS NOT NULL),
kept AS (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM repaired)"""

DONOR_COUNTS = f"""
WITH {VALID_CTE}, {REPAIRS_CTE}
SELECT hotspot_id, count(donor_id) AS candidates, count(*) FILTER (round(km, 6) <= 5) AS within_5km,
       count(*) FILTER (is_same_point) AS same_point
FROM rejected LEFT JOIN pairs USING (hotspot_id) GROUP BY hotspot_id"""

NEAREST_DONORS = f"""
WITH {VALID_CTE}, {REPAIRS_CTE}
SELECT hotspot_id, donor_id, km AS distance_km, round(km, 6) <= 5 AS accepted FROM nearest"""

VALID_AND_REPAIRED = f"""
WITH {VALID_CTE}, {REPAIRS_CTE}
SELECT hotspot_id, data, municipio, diasemchuva, precipitacao, riscofogo, frp,
       latitude, longitude, donor_id
FROM kept"""

REPAIRED_READINGS = f"""
WITH {VALID_CTE}, {REPAIRS_CTE}
SELECT hotspot_id, donor_id, diasemchuva, precipitacao, riscofogo, frp FROM repaired"""

READMITTED_DETECTIONS = f"""
WITH {VALID_CTE}, {REPAIRS_CTE}
SELECT hotspot_id, data, municipio, pais, bioma, diasemchuva, precipitacao, riscofogo, frp,
       donor_id, replaced
FROM readmitted"""


def _same_point_repair_sql(measure: str) -> str:
    first_usable = f"arg_min({measure}, hotspot_id) FILTER ({measure} >= 0) OVER place"
    return (
        f"if({measure} = -999, coalesce({first_usable}, -999), {measure}) AS {measure}"
    )


_FAULT_COUNT = """
len(list_filter([c.frp, c.riscofogo, c.diasemchuva, c.precipitacao], lambda m: m = -999))"""

SAME_POINT_REPAIRS = f"""
WITH {VALID_CTE},
mended AS (
    SELECT hotspot_id, data, municipio, {_same_point_repair_sql("diasemchuva")},
           {_same_point_repair_sql("precipitacao")}, {_same_point_repair_sql("riscofogo")},
           {_same_point_repair_sql("frp")}, {_FAULT_COUNT}::INT AS replaced
    FROM checked c
    WHERE data IS NOT NULL AND municipio IS NOT NULL AND latitude + longitude IS NOT NULL
    WINDOW place AS (PARTITION BY data, municipio, latitude, longitude))
SELECT * FROM mended c WHERE replaced > 0 AND {_FAULT_COUNT} = 0"""

CLASSES_BY_REPAIR_MODE = f"""
WITH {VALID_CTE}, {REPAIRS_CTE},
powers AS (
    SELECT data, municipio, frp, 'valid' AS kind FROM valid
    UNION ALL SELECT data, municipio, frp, 'repaired' FROM repaired
    UNION ALL SELECT data, municipio, frp, 'readmitted' FROM readmitted),
classes AS (
    SELECT {risk_class_sql("sum(frp) FILTER (kind = 'valid')")} AS class_off,
           {risk_class_sql("sum(frp) FILTER (kind <> 'readmitted')")} AS class_strict,
           {risk_class_sql("sum(frp) FILTER (kind <> 'repaired')")} AS class_permissive
    FROM powers WHERE municipio IS NOT NULL GROUP BY data, municipio)
SELECT class_off, class_strict, class_permissive, count(*) AS municipality_days
FROM classes GROUP BY ALL"""

NEIGHBOUR_ERROR_BY_DISTANCE = f"""
WITH {VALID_CTE}, {_build_nearest_donor_cte("valid")}
SELECT ceil(round(km, 6))::INT AS km_band, count(*) AS pairs,
       avg(abs(frp - donor_frp)) AS frp_error,
       avg(abs(riscofogo - donor_riscofogo)) AS riscofogo_error,
       avg(abs(diasemchuva - donor_diasemchuva)) AS diasemchuva_error,
       avg(abs(precipitacao - donor_precipitacao)) AS precipitacao_error
FROM nearest WHERE round(km, 6) <= 5 GROUP BY km_band"""
