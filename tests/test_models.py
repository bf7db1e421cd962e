"""Tests for model training, forecasting and evaluation on held-out days."""

import math
import random
import threading
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import lit
from emberline.models.learners import (
    LEARNERS,
    ClassificationTask,
    assembled_once,
    classify,
    run_concurrently,
)
from emberline.plans.forecast import forecast_next_day
from emberline.plans.training import train_occurrence_model
from emberline.queries import evaluation, inputs
from emberline.sources.model_store import load_model, save_model
from emberline.tuning import FIT_ROWS_PER_CORE
from emberline.workspace import materialize
from tests.builders import (
    HEADER,
    make_archive,
    make_detection,
    make_export_line,
    make_reading,
    write_tables,
)
from tests.comparison import assert_same_rows, assert_same_table

FIRST_DAY = date(2023, 7, 1)
DAYS = 458
PLACES = ["A", "B", "C", "D", "no weather"]
TEST_DAYS = 92


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic dataset where a slowly varying risk index drives fire occurrence and FRP."""
    rng = random.Random(6)
    hotspots, readings = [], []
    for phase, municipality in enumerate(PLACES):
        for offset in range(DAYS):
            day = FIRST_DAY + timedelta(offset)
            risk = (1 + math.sin(offset / 9 + phase)) / 2
            if municipality != "no weather":
                noisy_risk = rng.choice([risk] * 9 + [math.nan, -999.0, None])
                readings.append(
                    make_reading(
                        day, municipio=municipality, riscofogo=noisy_risk, umidade=None
                    )
                )
            if rng.random() < risk or offset in (0, DAYS - 1):
                values = {"riscofogo": risk, "frp": 2000**risk, "latitude": -phase}
                hotspots.append(
                    make_detection(
                        len(hotspots),
                        datahora=f"{day} 12:00:00",
                        municipio=municipality,
                        **values,
                    )
                )
    lines = [
        make_export_line(**{k: v for k, v in row.items() if k != "hotspot_id"})
        for row in hotspots
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        hotspots=hotspots,
        weather_readings=readings,
        export_lines=make_archive(
            {"a.csv": [HEADER, *lines[::2]], "b.csv": [HEADER, *lines[1::2]]}
        ),
    )


def roc_area(rows):
    positives, negatives = (
        np.array([r.probability for r in rows if r.fire == label]) for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_saved_metrics_and_model_match_predictions(spark, samples, tmp_path):
    examples = inputs.build_days_with_features(spark, str(samples / "sf0.01"))
    result = train_occurrence_model(
        examples, LEARNERS["forest"], inputs.TEST_START, str(tmp_path)
    )
    rows = result.predictions.collect()
    metrics = result.metrics.first()
    confusion = Counter((row.fire, row.predicted) for row in rows)
    assert metrics.roc_area == pytest.approx(roc_area(rows))
    assert min(metrics.positives, metrics.negatives) >= 500 and metrics.roc_area > 0.7
    assert metrics.recall_score == pytest.approx(
        confusion[1, 1] / (confusion[1, 1] + confusion[1, 0])
    )
    test_df = examples.filter(examples.data >= inputs.TEST_START)
    reloaded_predictions = classify(
        load_model(spark, str(tmp_path / "models")), test_df
    )
    assert_same_rows(
        reloaded_predictions.selectExpr(
            "data", "municipio", "fire", "probabilities[1]", "predicted"
        ).collect(),
        rows,
    )


@pytest.mark.parametrize("learner", LEARNERS)
def test_predicts_after_training_on_single_class_with_null_features(spark, learner):
    df = spark.createDataFrame([(0, None)] * 10, "label int, feature double")
    model = LEARNERS[learner](ClassificationTask("label", ["feature"], classes=2), df)
    prediction = classify(model, df).first()
    assert prediction.predicted == 0 and len(prediction.probabilities) == 2


def test_multiclass_boosted_model_round_trips_through_save_and_load(spark, tmp_path):
    df = spark.range(60).selectExpr("int(id / 20) AS label", "id AS feature")
    model = LEARNERS["boosted"](
        ClassificationTask("label", ["feature"], classes=3), df, maxIter=2
    )
    save_model(spark, model, str(tmp_path))
    assert_same_table(
        classify(load_model(spark, str(tmp_path)), df), classify(model, df)
    )


def test_forecast_rerun_overwrites_same_day(spark, planted, tmp_path):
    valid_df = inputs.read_valid_hotspots(spark, planted)
    readings = inputs.weather_readings(spark, planted)
    output_dirs = str(tmp_path / "models"), str(tmp_path / "forecasts")
    first_run = forecast_next_day(valid_df, readings, *output_dirs).read()
    rows = first_run.collect()
    forecast_date = FIRST_DAY + timedelta(DAYS)
    assert sorted((row.municipio, row.data) for row in rows) == [
        (municipality, forecast_date) for municipality in PLACES
    ]
    assert all(
        r.ranking == 1 + sum(o.probability > r.probability for o in rows) for r in rows
    )

    filtered_df = valid_df.filter("municipio != 'A'")
    second_run = forecast_next_day(
        filtered_df, readings, *output_dirs, refit=False
    ).read()
    assert_same_table(
        second_run.drop("ranking"), first_run.filter("municipio != 'A'").drop("ranking")
    )


def test_future_data_does_not_leak_into_training_rows(spark, tmp_path_factory):
    history = [
        make_detection(n, datahora=f"2024/06/{n:02} 12:00:00", latitude=n)
        for n in range(1, 10)
    ]
    before, after = (
        evaluation.risk_training_set(
            spark, write_tables(tmp_path_factory.mktemp("days"), hotspots=rows)
        )
        for rows in (history, [*history, make_detection(99, latitude=17)])
    )
    assert_same_table(after.filter("subset = 'train'"), before)
    assert after.filter("subset = 'test'").first().latitude_norm == 2


def make_vector_only_learner(name, fitted_models, **params):
    """Return a learner that zeroes the raw feature columns before fitting.

    Each (model, training DataFrame) pair is appended to `fitted_models`.
    """

    def fit(task, train_df):
        zeroed_df = train_df.withColumns(dict.fromkeys(task.features, lit(0.0)))
        fitted_models.append((LEARNERS[name](task, zeroed_df, **params), train_df))
        return fitted_models[-1][0]

    return fit


def assert_matches_reference_fit(name, task, model, train_df, **params):
    raw_df = train_df.select(task.label, *task.features)
    expected = LEARNERS[name](task, raw_df, **params)
    assert classify(model, raw_df).collect() == classify(expected, raw_df).collect()


def test_preassembled_features_give_same_models_and_predictions_as_raw_columns(spark):
    rng = random.Random(3)
    edge_values = [None, math.nan, math.inf, 1e300, -1e12, 0.0]
    values = [
        (rng.choice([*edge_values, rng.random()]), rng.randrange(9)) for _ in range(300)
    ]
    labeled_rows = [
        (int(a is None or b + rng.randrange(4) > 6), a, b) for a, b in values
    ]
    raw_df = materialize(
        spark.createDataFrame(labeled_rows, "label int, a double, b int")
    )
    task = ClassificationTask("label", ["a", "b"], classes=2)
    params = {"maxIter": 2, "maxDepth": 3, "stepSize": 0.3, "seed": 1}

    def predict_proba(model, df):
        return classify(model, df).select("probabilities").collect()

    with assembled_once(task.features, raw_df) as assembled_df:
        boosted = LEARNERS["boosted"](task, assembled_df, **params)
        expected = Pipeline(stages=[*boosted.stages[:-1], GBTClassifier(**params)]).fit(
            raw_df
        )
        assert (
            predict_proba(boosted, assembled_df)
            == predict_proba(boosted, raw_df)
            == predict_proba(expected, raw_df)
        )
        logistic, expected = (
            LEARNERS["logistic"](task, df) for df in (assembled_df, raw_df)
        )
        assert np.allclose(
            predict_proba(logistic, assembled_df),
            predict_proba(expected, raw_df),
            rtol=0,
            atol=1e-9,
        )
    with assembled_once(["b", "a"], raw_df) as reordered_df:
        assert predict_proba(boosted, reordered_df) == predict_proba(boosted, raw_df)


@pytest.mark.parametrize(("rows_per_core", "at_once"), [(1, 6), (50, 2), (1000, 1)])
def test_fit_concurrency_decreases_as_training_size_grows(
    spark, configure, rows_per_core, at_once
):
    configure({FIT_ROWS_PER_CORE.key: 100})
    barrier = threading.Barrier(at_once, timeout=60)

    def fit(_):
        barrier.wait()
        return threading.get_ident()

    rows_per_fit = rows_per_core * spark.sparkContext.defaultParallelism
    assert len(set(run_concurrently(spark, fit, range(6), rows_per_fit))) == at_once
