"""DuckDB reference SQL for the stored feature tables."""

from emberline.queries.features_sql import (
    ROWS_UP_TO_CURRENT,
    TRAILING_COLUMNS,
    point_features_sql,
)
from emberline.queries.inputs_sql import (
    CHECKED_CTE,
    HOTSPOTS_PER_FILE_CTE,
    PARSED_TIMESTAMP,
    VALID_CTE,
    build_panel_cte,
)
from emberline.queries.loading_sql import EXPORT_ROWS_CTE, LATEST_DETECTIONS
from emberline.queries.repair_sql import REPAIRS_CTE

_FEATURES_CTE = f"""
features AS (SELECT *, {point_features_sql()}, {TRAILING_COLUMNS} FROM panel {ROWS_UP_TO_CURRENT})"""

FEATURES_PER_EXPORT = f"""
WITH {EXPORT_ROWS_CTE},
raw AS (SELECT *, line_id AS hotspot_id, source_file AS scope FROM export_rows),
{CHECKED_CTE}, {REPAIRS_CTE}, {build_panel_cte("kept")}, {_FEATURES_CTE}
SELECT * RENAME (scope AS source_file) FROM features"""

_SELECT_MODEL_COLUMNS = """
SELECT ano, mes, dia, diaano, mes_cos, mes_sin, municipio, riscofogo, diaano_sin, diaano_cos,
       diasemchuva, precipitacao, latitude_norm, longitude_norm, riscofogo_max_14,
       riscofogo_squared, precipitacao_min_7, diasemchuva_squared, riscofogo_x_diasemchuva,
       riscofogo_media_movel_7, precipitacao_acumulada_7, precipitacao_acumulada_30,
       diasemchuva_media_movel_14, precipitacao_media_movel_7
FROM features"""

_FEATURES_WITH_COUNTS_CTE = f"""{CHECKED_CTE}, {REPAIRS_CTE}, {build_panel_cte("kept")}, {_FEATURES_CTE},
counts AS (
    SELECT data, municipio, count(*) AS detections, count(donor_id) AS repaired
    FROM kept GROUP BY data, municipio)
SELECT * EXCLUDE (scope) FROM features JOIN counts USING (data, municipio)"""

MODEL_FEATURES = f"""
WITH {HOTSPOTS_PER_FILE_CTE}, {CHECKED_CTE}, {build_panel_cte("valid")}, {_FEATURES_CTE} {_SELECT_MODEL_COLUMNS}"""

KEYLESS_MODEL_FEATURES = f"""
WITH raw AS (
    SELECT * EXCLUDE (hotspot_id), '' AS scope, row_number() OVER (
        ORDER BY {PARSED_TIMESTAMP}, riscofogo, diasemchuva, precipitacao, frp) AS hotspot_id
    FROM hotspots),
{CHECKED_CTE}, {REPAIRS_CTE}, {build_panel_cte("kept")}, {_FEATURES_CTE} {_SELECT_MODEL_COLUMNS}"""

FEATURES_OF_MERGED_DETECTIONS = f"""
WITH merged AS ({LATEST_DETECTIONS}),
raw AS (
    SELECT * EXCLUDE (detected_at), strftime(detected_at, '%Y-%m-%d %H:%M:%S') AS datahora,
           row_number() OVER (ORDER BY detected_at, satelite, latitude, longitude) AS hotspot_id,
           '' AS scope
    FROM merged),
{_FEATURES_WITH_COUNTS_CTE}"""

FEATURES_OF_ALL_EXPORTS = f"""
WITH {EXPORT_ROWS_CTE},
raw AS (
    SELECT *, row_number() OVER (ORDER BY source_file, line_id) AS hotspot_id, '' AS scope
    FROM export_rows),
{_FEATURES_WITH_COUNTS_CTE}"""

FEATURE_TABLE = f"""
WITH {VALID_CTE}, {REPAIRS_CTE}, {build_panel_cte("kept")}, {_FEATURES_CTE}
SELECT * EXCLUDE (scope) FROM features"""

REFRESHED_FEATURE_TABLE = f"""
WITH {VALID_CTE}, {REPAIRS_CTE}, {build_panel_cte("kept")}, {_FEATURES_CTE},
ages AS (
    SELECT data, municipio, min(loaded_at) >= TIMESTAMP '2025-01-01' AS is_new
    FROM valid GROUP BY data, municipio)
SELECT * EXCLUDE (scope) FROM features JOIN ages USING (data, municipio)"""
