"""Common table expressions (CTEs) shared by the DuckDB queries.

They favour clarity over performance and share no code with the Spark operators. Each query
starts from a ``raw`` table whose ``scope`` column partitions it into independent datasets.
"""

UNPARTITIONED_HOTSPOTS_CTE = "raw AS (SELECT *, '' AS scope FROM hotspots)"
HOTSPOTS_PER_FILE_CTE = "raw AS (SELECT *, source_file AS scope FROM hotspots)"

PARSED_TIMESTAMP = r"""
CASE WHEN regexp_full_match(datahora, '(\d{4}/\d\d/\d\d|\d{4}-\d\d-\d\d) \d\d:\d\d:\d\d')
      AND datahora NOT LIKE '0000%'
     THEN try_strptime(replace(datahora, '/', '-'), '%Y-%m-%d %H:%M:%S') END"""

IS_VALID = """
coalesce(pais = 'Brasil' AND bioma = 'Amazônia' AND detected_at IS NOT NULL
         AND satelite IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
         AND frp >= 0 AND riscofogo >= 0 AND diasemchuva >= 0 AND precipitacao >= 0, false)"""

CHECKED_CTE = f"""
parsed AS (
    SELECT * REPLACE (
               if(isfinite(precipitacao), precipitacao, NULL) AS precipitacao,
               if(isfinite(riscofogo), riscofogo, NULL) AS riscofogo,
               if(isfinite(frp), frp, NULL) AS frp,
               if(isfinite(latitude), latitude, NULL) AS latitude,
               if(isfinite(longitude), longitude, NULL) AS longitude),
           {PARSED_TIMESTAMP} AS detected_at
    FROM raw),
checked AS (SELECT *, detected_at::DATE AS data, {IS_VALID} AS is_valid FROM parsed),
valid AS (SELECT * FROM checked WHERE is_valid),
rejected AS (SELECT * FROM checked WHERE NOT is_valid)"""

VALID_CTE = f"{UNPARTITIONED_HOTSPOTS_CTE}, {CHECKED_CTE}"

HAVERSINE_DISTANCE_KM = """
2 * 6371 * asin(sqrt(least(1, abs(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))"""


def risk_class_sql(frp_expr: str) -> str:
    """Return a SQL expression that maps total fire radiative power (FRP) to a risk class."""
    return (
        f"CASE WHEN round({frp_expr}, 6) < 100 THEN 'Baixo'"
        f" WHEN round({frp_expr}, 6) < 500 THEN 'Médio' ELSE 'Alto' END"
    )


def build_panel_cte(source_table: str) -> str:
    """Build the ``panel`` CTE, which aggregates usable detections by day and municipality."""
    return f"""
panel AS (
    SELECT scope, data, municipio, sum(frp) AS frp, avg(riscofogo) AS riscofogo,
           max(diasemchuva) AS diasemchuva, avg(precipitacao) AS precipitacao,
           avg(latitude) AS latitude, avg(longitude) AS longitude,
           {risk_class_sql("sum(frp)")} AS categoria_risco
    FROM {source_table} WHERE municipio IS NOT NULL GROUP BY scope, data, municipio)"""


PANEL_CTE = f"{VALID_CTE}, {build_panel_cte('valid')}"

READINGS_CTE = """
readings AS (
    SELECT * REPLACE (
               if(isfinite(precipitacao) AND precipitacao >= 0, precipitacao, NULL) AS precipitacao,
               if(isfinite(riscofogo) AND riscofogo >= 0, riscofogo, NULL) AS riscofogo,
               if(isfinite(temperatura) AND temperatura >= 0, temperatura, NULL) AS temperatura,
               if(isfinite(umidade) AND umidade >= 0, umidade, NULL) AS umidade)
    FROM weather_readings WHERE municipio IS NOT NULL AND reading_date IS NOT NULL)"""
