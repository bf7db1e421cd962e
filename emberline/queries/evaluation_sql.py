"""DuckDB reference SQL for the labels, training sets, folds and baseline metrics."""

from emberline.queries.features_sql import (
    NON_LAGGED_COLUMNS,
    ROWS_BEFORE_CURRENT,
    TRAILING_COLUMNS,
    point_features_sql,
)
from emberline.queries.inputs_sql import PANEL_CTE, READINGS_CTE, VALID_CTE

_IS_TRAIN = "data < DATE '2024-07-01'"

_LABELS_CTE = f"""{VALID_CTE},
placed AS (SELECT * FROM valid WHERE municipio IS NOT NULL),
calendar AS (
    SELECT municipio, unnest((SELECT generate_series(min(data), max(data), INTERVAL 1 DAY)
                              FROM placed))::DATE AS data
    FROM (SELECT DISTINCT municipio FROM placed)),
days AS (
    SELECT data, municipio, count(hotspot_id) AS detections, (count(hotspot_id) > 0)::INT AS fire
    FROM calendar LEFT JOIN placed USING (data, municipio) GROUP BY data, municipio)"""

OCCURRENCE_LABELS = f"WITH {_LABELS_CTE} SELECT * FROM days"

OCCURRENCE_TRAINING_SET = f"""
WITH {_LABELS_CTE}, {READINGS_CTE},
weather AS (
    SELECT data, d.municipio, avg(riscofogo) FILTER (reading_date = data - 1) AS riscofogo_1,
           avg(riscofogo) AS riscofogo_7, avg(precipitacao) AS precipitacao_7,
           avg(temperatura) AS temperatura_7, avg(umidade) AS umidade_7
    FROM days d JOIN readings r
      ON d.municipio = r.municipio AND reading_date BETWEEN data - 7 AND data - 1
     AND received_at < data::TIMESTAMP
    GROUP BY data, d.municipio)
SELECT data, municipio, fire, if({_IS_TRAIN}, 'train', 'test') AS subset,
       sin(2 * pi() * dayofyear(data) / 365) AS diaano_sin,
       cos(2 * pi() * dayofyear(data) / 365) AS diaano_cos,
       (sum(fire) OVER (series RANGE INTERVAL 7 DAYS PRECEDING) - fire)::BIGINT AS fire_days_7,
       (sum(fire) OVER (series RANGE INTERVAL 30 DAYS PRECEDING) - fire)::BIGINT AS fire_days_30,
       riscofogo_1, riscofogo_7, precipitacao_7, temperatura_7, umidade_7
FROM days LEFT JOIN weather USING (data, municipio)
WINDOW series AS (PARTITION BY municipio ORDER BY data)"""

RISK_TRAINING_SET = f"""
WITH {PANEL_CTE}
SELECT * EXCLUDE (ano, mes, dia, {NON_LAGGED_COLUMNS}) FROM (
    SELECT data, municipio, list_position(['Baixo', 'Médio', 'Alto'], categoria_risco) - 1 AS label,
           if({_IS_TRAIN}, 'train', 'test') AS subset, riscofogo, diasemchuva, precipitacao,
           {point_features_sql(bounded_by=_IS_TRAIN)}, {TRAILING_COLUMNS}
    FROM panel {ROWS_BEFORE_CURRENT})"""

FEATURE_CORRELATIONS = f"""
WITH train AS (
    SELECT row_number() OVER () AS example, COLUMNS(* EXCLUDE (data, municipio, subset))::DOUBLE
    FROM ({RISK_TRAINING_SET}) WHERE subset = 'train'
    UNION ALL BY NAME SELECT 0 AS example),
cells AS (FROM train UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (example))))),
paired AS (
    SELECT a.name AS column_a, b.name AS column_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b ON a.example = b.example AND a.name < b.name)
SELECT column_a, column_b, count(x) AS pairs,
       if(max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9, corr(x, y), NULL) AS correlation
FROM paired GROUP BY column_a, column_b"""

TEMPORAL_FOLDS = f"""
WITH {_LABELS_CTE},
folds(fold, cutoff, next_cutoff) AS (
    VALUES (1, DATE '2023-10-01', DATE '2024-01-01'), (2, DATE '2024-01-01', DATE '2024-04-01'),
           (3, DATE '2024-04-01', DATE '2024-07-01'), (4, DATE '2024-07-01', DATE 'infinity'))
SELECT fold, data, municipio, if(data < cutoff, 'train', 'test') AS subset, fire
FROM days JOIN folds ON data < next_cutoff"""

LAST_CLASS_METRICS = f"""
WITH {PANEL_CTE},
guesses AS (
    SELECT categoria_risco AS truth,
           lag(categoria_risco) OVER (PARTITION BY municipio ORDER BY data) AS guess
    FROM panel QUALIFY guess IS NOT NULL),
counts AS (
    SELECT class AS categoria_risco, count(*) FILTER (truth = class) AS true_rows,
           count(*) FILTER (truth = class AND guess = 'Baixo') AS as_baixo,
           count(*) FILTER (truth = class AND guess = 'Médio') AS as_medio,
           count(*) FILTER (truth = class AND guess = 'Alto') AS as_alto,
           count(*) FILTER (guess = class) AS predicted_rows,
           count(*) FILTER (truth = guess) AS hits
    FROM (VALUES ('Baixo'), ('Médio'), ('Alto')) classes(class)
    LEFT JOIN guesses ON class IN (truth, guess) GROUP BY class)
SELECT * EXCLUDE (hits), hits / greatest(predicted_rows, 1) AS precision_score,
       hits / greatest(true_rows, 1) AS recall_score,
       2 * hits / greatest(true_rows + predicted_rows, 1) AS f1_score
FROM counts"""

_SCORED_CTE = f"""{_LABELS_CTE}, {READINGS_CTE},
scored AS (
    SELECT data, fire, round(avg(riscofogo), 9) AS score
    FROM days d JOIN readings r
      ON d.municipio = r.municipio AND reading_date BETWEEN data - 7 AND data - 1
    WHERE riscofogo IS NOT NULL GROUP BY data, d.municipio, fire)"""

# ROC AUC is computed with the rank-sum (Mann-Whitney U) formula.
ROC_AND_PR_AREAS = f"""
WITH {_SCORED_CTE},
ranked AS (
    SELECT period, fire, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(fire) OVER (PARTITION BY period ORDER BY score DESC) AS precision_here
    FROM (SELECT *, unnest([strftime(data, '%Y'), 'all']) AS period FROM scored)
    WINDOW rising AS (PARTITION BY period ORDER BY score))
SELECT period, count(*) FILTER (fire = 1) AS positives, count(*) FILTER (fire = 0) AS negatives,
       if(positives * negatives = 0, NULL,
          (avg(mid_rank) FILTER (fire = 1) - (positives + 1) / 2) / negatives) AS roc_area,
       if(positives * negatives = 0, NULL, avg(precision_here) FILTER (fire = 1)) AS pr_area
FROM ranked GROUP BY period"""

THRESHOLD_CURVE = f"""
WITH {_SCORED_CTE},
counts AS (
    SELECT pct::INT AS threshold_pct, count(*) FILTER (fire = 1) AS tp,
           count(*) FILTER (fire = 0) AS fp,
           (SELECT count(*) FROM scored WHERE fire = 1) - tp AS fn,
           (SELECT count(*) FROM scored WHERE fire = 0) - fp AS tn
    FROM range(101) thresholds(pct) LEFT JOIN scored ON score >= pct / 100 GROUP BY pct),
curve AS (
    SELECT *, tp / greatest(tp + fp, 1) AS precision_score,
           tp / greatest(tp + fn, 1) AS recall_score,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
    FROM counts)
SELECT *, row_number() OVER (ORDER BY f1_score DESC, threshold_pct) = 1 AS is_best FROM curve"""

SEASONAL_BASELINE = f"""
WITH {_LABELS_CTE},
history AS (SELECT * FROM days WHERE {_IS_TRAIN}),
later AS (SELECT * FROM days WHERE NOT {_IS_TRAIN})
SELECT d.data, d.municipio, d.fire, count(h.fire) AS history_days, avg(h.fire) AS probability,
       pow(avg(h.fire) - d.fire, 2) AS squared_error
FROM later d LEFT JOIN history h ON d.municipio = h.municipio AND month(d.data) = month(h.data)
GROUP BY d.data, d.municipio, d.fire"""
