"""DuckDB SQL for the panel and feature queries."""

from emberline.queries.inputs_sql import PANEL_CTE, VALID_CTE, risk_class_sql


def _min_max_scale_sql(column: str, bounded_by: str) -> str:
    lower, upper = (
        f"{agg_func}({column}) FILTER ({bounded_by}) OVER (PARTITION BY scope)"
        for agg_func in ("min", "max")
    )
    return f"if({upper} - {lower} < 1e-9, NULL, ({column} - {lower}) / ({upper} - {lower}))"


def point_features_sql(bounded_by: str = "true") -> str:
    """Return the SQL select list for the point features.

    Coordinates are min-max scaled using the bounds of the rows that match ``bounded_by``.
    """
    return f"""
    year(data)::INT AS ano, month(data)::INT AS mes, day(data)::INT AS dia,
    dayofyear(data)::INT AS diaano,
    sin(2 * pi() * month(data) / 12) AS mes_sin, cos(2 * pi() * month(data) / 12) AS mes_cos,
    sin(2 * pi() * dayofyear(data) / 365) AS diaano_sin,
    cos(2 * pi() * dayofyear(data) / 365) AS diaano_cos,
    riscofogo * diasemchuva AS riscofogo_x_diasemchuva, riscofogo * riscofogo AS riscofogo_squared,
    diasemchuva::DOUBLE * diasemchuva AS diasemchuva_squared,
    {_min_max_scale_sql("latitude", bounded_by)} AS latitude_norm,
    {_min_max_scale_sql("longitude", bounded_by)} AS longitude_norm"""


TRAILING_COLUMNS = """
    avg(riscofogo) OVER last_7 AS riscofogo_media_movel_7,
    avg(precipitacao) OVER last_7 AS precipitacao_media_movel_7,
    avg(diasemchuva) OVER last_14 AS diasemchuva_media_movel_14,
    coalesce(stddev_samp(riscofogo) OVER last_7, 0) AS riscofogo_volatilidade_7,
    coalesce(stddev_samp(precipitacao) OVER last_7, 0) AS precipitacao_volatilidade_7,
    max(riscofogo) OVER last_14 AS riscofogo_max_14,
    min(precipitacao) OVER last_7 AS precipitacao_min_7,
    sum(precipitacao) OVER last_7 AS precipitacao_acumulada_7,
    sum(precipitacao) OVER last_30 AS precipitacao_acumulada_30"""

NON_LAGGED_COLUMNS = "precipitacao_media_movel_7, precipitacao_volatilidade_7"

_SERIES_WINDOW = "WINDOW series AS (PARTITION BY scope, municipio ORDER BY data)"

ROWS_UP_TO_CURRENT = f"""{_SERIES_WINDOW},
    last_7 AS (series ROWS 6 PRECEDING),
    last_14 AS (series ROWS 13 PRECEDING),
    last_30 AS (series ROWS 29 PRECEDING)"""

ROWS_BEFORE_CURRENT = f"""{_SERIES_WINDOW},
    last_7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    last_14 AS (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
    last_30 AS (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)"""

DAILY_PANEL = (
    f"WITH {PANEL_CTE} SELECT * EXCLUDE (scope) FROM panel ORDER BY data, municipio"
)

UNVALIDATED_PANEL = f"""
WITH {VALID_CTE},
days AS (
    SELECT data, municipio, coalesce(sum(frp), 0) AS frp,
           avg(riscofogo) FILTER (riscofogo <> -999) AS riscofogo,
           max(diasemchuva) FILTER (diasemchuva <> -999) AS diasemchuva,
           avg(precipitacao) FILTER (precipitacao <> -999) AS precipitacao,
           avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM checked GROUP BY data, municipio)
SELECT *, {risk_class_sql("frp")} AS categoria_risco FROM days WHERE COLUMNS(*) IS NOT NULL"""

GRID_PANEL = f"""
WITH {VALID_CTE}
SELECT data, floor(latitude * 4)::INT AS cell_y, floor(longitude * 4)::INT AS cell_x,
       count(*) AS detections, sum(frp) AS frp, avg(riscofogo) AS riscofogo,
       max(diasemchuva) AS diasemchuva, avg(precipitacao) AS precipitacao,
       {risk_class_sql("sum(frp)")} AS categoria_risco
FROM valid WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY data, cell_y, cell_x"""

POINT_FEATURES = (
    f"WITH {PANEL_CTE} SELECT data, municipio, {point_features_sql()} FROM panel"
)

ROLLING_FEATURES = f"""
WITH {PANEL_CTE} SELECT data, municipio, {TRAILING_COLUMNS} FROM panel {ROWS_UP_TO_CURRENT}"""

LAGGED_FEATURES = f"""
WITH {PANEL_CTE}
SELECT * EXCLUDE ({NON_LAGGED_COLUMNS})
FROM (SELECT data, municipio, {TRAILING_COLUMNS} FROM panel {ROWS_BEFORE_CURRENT})"""

CALENDAR_WINDOW_FEATURES = f"""
WITH {PANEL_CTE}
SELECT data, municipio, {TRAILING_COLUMNS} FROM panel {_SERIES_WINDOW},
    last_7 AS (series RANGE INTERVAL 6 DAYS PRECEDING),
    last_14 AS (series RANGE INTERVAL 13 DAYS PRECEDING),
    last_30 AS (series RANGE INTERVAL 29 DAYS PRECEDING)"""

DAILY_DELTAS = f"""
WITH {PANEL_CTE}
SELECT data, municipio, riscofogo - lag(riscofogo) OVER series AS riscofogo_delta_1,
       precipitacao - lag(precipitacao) OVER series AS precipitacao_delta_1
FROM panel {_SERIES_WINDOW}"""

DRY_SOIL = f"""
WITH {PANEL_CTE}
SELECT data, municipio, diasemchuva, precipitacao_acumulada_7,
       if(diasemchuva > 7 AND round(precipitacao_acumulada_7, 6) < 5, 1, 0) AS solo_seco
FROM (SELECT *, {TRAILING_COLUMNS} FROM panel {ROWS_BEFORE_CURRENT})"""

RECENT_FIRE_DAYS = f"""
WITH {PANEL_CTE}
SELECT data, municipio,
       if(row_number() OVER series > 7, count(*) FILTER (frp > 0) OVER last_7, NULL) dias_com_fogo_7
FROM panel {ROWS_BEFORE_CURRENT}"""

HISTORY_FEATURES = f"""
SELECT * FROM ({DAILY_PANEL})
JOIN ({LAGGED_FEATURES}) USING (data, municipio)
JOIN ({DAILY_DELTAS}) USING (data, municipio)
JOIN ({RECENT_FIRE_DAYS}) USING (data, municipio)
JOIN (SELECT data, municipio, solo_seco FROM ({DRY_SOIL})) USING (data, municipio)"""
