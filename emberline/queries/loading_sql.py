"""DuckDB SQL for the loading queries."""

from emberline.queries.inputs_sql import CHECKED_CTE, PARSED_TIMESTAMP, VALID_CTE

_DETECTION_COLUMNS = """datahora, satelite, pais, estado, municipio, bioma,
    diasemchuva, precipitacao, riscofogo, frp, latitude, longitude"""

_FIELDS_CTE = r"""
files AS (SELECT * FROM export_lines WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'),
filled AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_path) AS is_header
    FROM files WHERE regexp_matches(line_text, '[^\x00-\x20]')),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || if(is_header, ltrim(line_text, chr(65279)), line_text),
                           ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda field: replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                      || regexp_replace(field, '^"(?:[^"]|"")*"?', '')) AS fields
    FROM filled),
headers AS (
    SELECT file_path, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS column_name
    FROM split WHERE is_header),
texts AS (
    SELECT file_path, line_id, line_text, column_no, lower(column_name) AS name,
           len(fields) = width AS is_aligned,
           fields[column_no] AS field,
           if(field IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, field) AS text
    FROM split JOIN headers USING (file_path) WHERE NOT is_header),
cells AS (
    SELECT *,
           if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) AS number,
           if(number = floor(number), try_cast(number AS INT), NULL) AS whole
    FROM texts)"""

EXPORT_ROWS_CTE = f"""{_FIELDS_CTE},
export_rows AS (
    SELECT file_path AS source_file, line_id,
           max(text) FILTER (name = 'datahora') AS datahora,
           max(text) FILTER (name = 'satelite') AS satelite,
           max(text) FILTER (name = 'pais') AS pais,
           max(text) FILTER (name = 'estado') AS estado,
           max(text) FILTER (name = 'municipio') AS municipio,
           max(text) FILTER (name = 'bioma') AS bioma,
           max(whole) FILTER (name = 'diasemchuva') AS diasemchuva,
           max(number) FILTER (name = 'precipitacao') AS precipitacao,
           max(number) FILTER (name = 'riscofogo') AS riscofogo,
           max(number) FILTER (name = 'frp') AS frp,
           max(number) FILTER (name = 'latitude') AS latitude,
           max(number) FILTER (name = 'longitude') AS longitude
    FROM cells GROUP BY file_path, line_id)"""

RAW_EXPORT_ROWS = f"WITH {EXPORT_ROWS_CTE} SELECT * EXCLUDE (line_id) FROM export_rows"

QUARANTINED_LINES = f"""
WITH {_FIELDS_CTE},
failures AS (
    SELECT DISTINCT file_path, line_id, line_text, if(is_aligned, name, 'field_count') AS failure
    FROM (SELECT *, text AS datahora FROM cells)
    WHERE NOT is_aligned OR text IS NOT NULL AND (
        name = 'datahora' AND {PARSED_TIMESTAMP} IS NULL
        OR name = 'diasemchuva' AND whole IS NULL
        OR name IN ('precipitacao', 'riscofogo', 'frp', 'latitude', 'longitude')
           AND number IS NULL))
SELECT file_path AS source_file, line_text, string_agg(failure, ',' ORDER BY failure) AS failed
FROM failures GROUP BY file_path, line_id, line_text"""

LOADS_PER_FILE = f"""
WITH {_FIELDS_CTE}
SELECT file_path AS source_file, count(*) FILTER (NOT is_header) AS stored_rows,
       1::BIGINT AS times_loaded
FROM (SELECT DISTINCT file_path FROM files) LEFT JOIN filled USING (file_path) GROUP BY file_path"""

EXPORT_COLUMN_TYPES = rf"""
WITH {_FIELDS_CTE}
SELECT file_path AS source_file, column_no, column_name,
       count(line_id) - count(text) AS missing_values,
       CASE WHEN count(line_id) = 0 THEN 'text'
            WHEN bool_and(regexp_full_match(coalesce(text, ''), '[+-]?\d+')) THEN 'integer'
            WHEN count(text) = count(number) THEN 'float'
            ELSE 'text' END AS inferred_type
FROM headers LEFT JOIN cells USING (file_path, column_no)
GROUP BY file_path, column_no, column_name"""

LATEST_DETECTIONS = f"""
WITH {EXPORT_ROWS_CTE},
raw AS (
    SELECT false AS is_export, '' AS path, hotspot_id AS position, {_DETECTION_COLUMNS}
    FROM hotspots
    UNION ALL
    SELECT true, source_file, line_id, {_DETECTION_COLUMNS} FROM export_rows),
{CHECKED_CTE}
SELECT detected_at, satelite, latitude, longitude, pais, estado, municipio, bioma,
       diasemchuva, precipitacao, riscofogo, frp,
       CASE WHEN bool_and(is_export) OVER same THEN 'export'
            WHEN is_export THEN 'both' ELSE 'stored' END AS origin
FROM checked
WHERE detected_at IS NOT NULL AND satelite IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL
WINDOW same AS (PARTITION BY detected_at, satelite, latitude, longitude)
QUALIFY row_number() OVER (same ORDER BY is_export DESC, path DESC, position DESC) = 1"""

STORABLE_DETECTIONS = (
    f"WITH {VALID_CTE} SELECT hotspot_id, {_DETECTION_COLUMNS} FROM checked"
)
