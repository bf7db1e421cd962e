"""Jobs that train and evaluate a model on a temporal split and write the outputs to one folder::

models         the fitted pipeline of every run, versioned
predictions    a table of the latest run's test set predictions
metrics        a table of evaluation metrics for those predictions
"""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import batched, product
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, log1p

from emberline.models.folds import even_cutoffs, expanding_folds
from emberline.models.learners import (
    OCCURRENCE_TASK,
    RISK_TASK,
    SEED,
    Learner,
    classify,
    fit_forest,
    fit_forest_regressor,
)
from emberline.models.metrics import (
    DECISION_THRESHOLD,
    ranking_quality,
    risk_class_report,
)
from emberline.models.risk_trials import try_on_folds
from emberline.models.selection import (
    BoostingSetting,
    cross_validate,
    draw_settings,
    feature_ranking,
)
from emberline.models.training_sets import (
    RISK_FEATURES,
    build_risk_examples,
    build_risk_history,
)
from emberline.operators.panel import PANEL_TYPES
from emberline.plans.feature_tables import rebuild_features
from emberline.plans.raw_load import load_exports
from emberline.schema import DAY_KEY
from emberline.sources.model_store import save_model
from emberline.sources.tables import TableLayout, Table
from emberline.workspace import materialize

logger = logging.getLogger(__name__)

COMPARISON_SCHEMA = (
    "candidate int, fold int, model string, settings string, test_from date, train_rows bigint,"
    " test_rows bigint, macro_f1 double, chosen boolean"
)


class EmptyTrainingSetError(ValueError):
    """No data precedes the test period, so a new model would only shadow the last valid one."""


class TestedModel(NamedTuple):
    """A fitted model with its stored test predictions and metrics."""

    model: PipelineModel
    predictions: DataFrame
    metrics: DataFrame


def require_training_days(df: DataFrame, test_start: date = date.max) -> None:
    """Raise ``EmptyTrainingSetError`` if no row has a ``data`` value before ``test_start``."""
    if df.filter(col("data") < test_start).isEmpty():
        raise EmptyTrainingSetError(
            f"There are no days before {test_start} to train on"
        )


def train_occurrence_model(
    examples_df: DataFrame, learner: Learner, test_start: date, folder: str
) -> TestedModel:
    """Fit a binary fire occurrence classifier and report ROC AUC, precision, recall and F1."""
    examples_df = materialize(examples_df)
    is_train = col("data") < test_start
    model = learner(OCCURRENCE_TASK, examples_df.filter(is_train))
    scored_df = classify(model, examples_df.filter(~is_train)).selectExpr(
        *DAY_KEY,
        "fire",
        "probabilities[1] AS probability",
        f"int(probabilities[1] > {DECISION_THRESHOLD}) AS predicted",
    )
    predictions_df = _write_and_read_table(scored_df, f"{folder}/predictions")
    return _save_training_outputs(
        model, predictions_df, ranking_quality(predictions_df, "probability"), folder
    )


def train_risk_model(
    panel_df: DataFrame, learner: Learner, test_start: date, folder: str
) -> TestedModel:
    """Fit a three-class risk classifier and report per-class precision, recall and F1."""
    examples_df = materialize(build_risk_examples(panel_df, test_start))
    train_df = examples_df.filter("subset = 'train'")
    model = learner(RISK_TASK, train_df)
    scored_df = classify(model, examples_df.filter("subset = 'test'"))
    predictions_df = _write_and_read_table(
        scored_df.select(*DAY_KEY, "label", "probabilities", "predicted"),
        f"{folder}/predictions",
    )
    train_counts_df = train_df.groupBy("label").count().toDF("level", "train_rows")
    metrics_df = (
        risk_class_report(predictions_df)
        .join(train_counts_df, "level", "left")
        .fillna(0)
    )
    return _save_training_outputs(model, predictions_df, metrics_df, folder)


def train_power_model(
    panel_df: DataFrame, test_start: date, folder: str
) -> TestedModel:
    """Fit a regressor for ``log_frp``, the ``log1p`` of daily fire radiative power (FRP)."""
    examples_df = materialize(
        build_risk_examples(panel_df, test_start).withColumn("log_frp", log1p("frp"))
    )
    model = fit_forest_regressor(
        "log_frp", RISK_FEATURES, examples_df.filter("subset = 'train'")
    )
    scored_df = model.transform(examples_df.filter("subset = 'test'"))
    predictions_df = _write_and_read_table(
        scored_df.select(*DAY_KEY, "log_frp", "predicted"), f"{folder}/predictions"
    )
    metrics_df = predictions_df.selectExpr(
        "count(*) AS test_rows",
        "avg(pow(predicted - log_frp, 2)) AS mean_squared_error",
    )
    return _save_training_outputs(model, predictions_df, metrics_df, folder)


def tune_occurrence_model(
    examples_df: DataFrame,
    settings: Sequence[BoostingSetting],
    cutoffs: Sequence[date],
    folder: str,
) -> tuple[DataFrame, TestedModel]:
    """Cross-validate boosting hyperparameters before the last cutoff, then refit and test the best.

    Returns one row per setting and fold, and the final model. The holdout is not used for tuning.
    """
    examples_df = materialize(examples_df)
    *folds, holdout = expanding_folds(cutoffs)
    cv_results_df = cross_validate(
        examples_df, [setting.fit for setting in settings], folds
    )
    best_setting = settings[cv_results_df.filter("chosen").first().candidate]
    logger.info("Chose %s", best_setting)
    param_columns = {
        name: get(lit([getattr(setting, name) for setting in settings]), "candidate")
        for name in BoostingSetting._fields
    }
    tested_model = train_occurrence_model(
        examples_df, best_setting.fit, holdout.start, folder
    )
    return cv_results_df.withColumns(param_columns), tested_model


def select_risk_model(
    panel_df: DataFrame,
    folder: str,
    draws: int = 3,
    seed: int = SEED,
    cutoffs: Sequence[date] = (),
) -> DataFrame:
    """Compare the forest with ``draws`` random boosting settings, then test and save the best model.

    Each cutoff starts a fold; by default, four cutoffs split the days into equal blocks. The last
    fold is the holdout, which is excluded from model selection and used only to evaluate the best
    model. Also writes that model's ranked feature ``importances``, and returns the stored
    ``comparison`` table with one row per fit.
    """
    spark = panel_df.sparkSession
    history_df = materialize(build_risk_history(panel_df))
    cutoffs = cutoffs or even_cutoffs(history_df, blocks=5)
    if len(cutoffs) < 2:
        raise EmptyTrainingSetError(
            "There are too few days or cut-offs for a fold and a holdout"
        )
    *folds, holdout = expanding_folds(cutoffs)
    require_training_days(history_df, folds[0].start)

    settings = draw_settings(draws, seed)
    learners = [fit_forest, *(setting.fit for setting in settings)]
    candidate_names = [
        ("forest", "default"),
        *(("boosted", str(setting)) for setting in settings),
    ]
    candidate_folds = list(product(range(len(learners)), folds))
    trials = try_on_folds(
        history_df, [(learners[idx], RISK_TASK, fold) for idx, fold in candidate_folds]
    )
    scores = [
        sum(trial.macro_f1 or 0 for trial in candidate_trials)
        for candidate_trials in batched(trials, len(folds))
    ]
    best_idx = scores.index(max(scores))

    (holdout_trial,) = try_on_folds(
        history_df, [(learners[best_idx], RISK_TASK, holdout)]
    )
    if holdout_trial.model is None:
        raise ValueError(
            f"There are no days from {holdout.start} on to test the winner on"
        )
    predictions_df = _write_and_read_table(
        holdout_trial.predictions, f"{folder}/predictions"
    )
    _save_training_outputs(
        holdout_trial.model, predictions_df, risk_class_report(predictions_df), folder
    )
    importances_df = _write_and_read_table(
        feature_ranking(spark, holdout_trial.model, RISK_TASK), f"{folder}/importances"
    )
    logger.info(
        "Chose %s, which relies on %s",
        candidate_names[best_idx],
        importances_df.orderBy("ranking").collect(),
    )

    comparison_rows = [
        (
            idx,
            fold.number,
            *candidate_names[idx],
            fold.start,
            trial.train_rows,
            trial.test_rows,
            trial.macro_f1,
            idx == best_idx,
        )
        for (idx, fold), trial in zip(
            [*candidate_folds, (best_idx, holdout)], [*trials, holdout_trial]
        )
    ]
    return _write_and_read_table(
        spark.createDataFrame(comparison_rows, COMPARISON_SCHEMA),
        f"{folder}/comparison",
    )


def build_panel_from_exports(
    spark: SparkSession, exports_folder: str, folder: str
) -> DataFrame:
    """Build the ``raw`` and ``features`` tables from CSV exports and return the daily panel."""
    raw_table = load_exports(spark, exports_folder, f"{folder}/raw")
    feature_table, _ = rebuild_features(raw_table.read(), f"{folder}/features")
    return feature_table.read().select(*PANEL_TYPES)


def _save_training_outputs(
    model: PipelineModel, predictions_df: DataFrame, metrics_df: DataFrame, folder: str
) -> TestedModel:
    model_path = save_model(predictions_df.sparkSession, model, f"{folder}/models")
    metrics_df = _write_and_read_table(metrics_df, f"{folder}/metrics")
    logger.info(
        "Saved %s, which scores %s on the test days", model_path, metrics_df.collect()
    )
    return TestedModel(model, predictions_df, metrics_df)


def _write_and_read_table(df: DataFrame, table_path: str) -> DataFrame:
    table = Table.create(df.sparkSession, table_path, TableLayout(dict(df.dtypes)))
    table.replace(df)
    return table.read()
