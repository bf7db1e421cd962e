"""Time-series cross-validation of risk classifiers and feature sets."""

from collections import Counter
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial
from itertools import chain, product
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from emberline.models.folds import Fold
from emberline.models.learners import (
    RISK_TASK,
    Learner,
    ClassificationTask,
    assembled_once,
    classify,
    fit_forest,
    run_concurrently,
)
from emberline.models.metrics import risk_class_report
from emberline.models.training_sets import EXTRA_FEATURES, build_risk_history
from emberline.operators.features import compute_coordinate_bounds, with_scaled_position
from emberline.schema import DAY_KEY
from emberline.workspace import materialize

_FEATURE_TRIALS_SCHEMA = (
    "feature_set string, fold int, train_rows bigint, test_rows bigint, complete_rows bigint,"
    " macro_f1 double"
)


class Trial(NamedTuple):
    """The result of one fit and evaluation. Only row counts are set if train or test is empty."""

    train_rows: int
    test_rows: int
    complete_rows: int  # test rows with no null features
    model: PipelineModel | None = None
    predictions: DataFrame | None = None
    macro_f1: float | None = None


class _FoldSplit(NamedTuple):
    """A fold's train and test sets, with row counts for each feature set."""

    train: DataFrame
    test: DataFrame
    sizes: dict[tuple[str, ...], Trial]


def try_on_folds(
    days: DataFrame, trial_specs: Sequence[tuple[Learner, ClassificationTask, Fold]]
) -> list[Trial]:
    """Run trials concurrently on the materialized output of :func:`build_risk_history`.

    Each fold scales coordinates using the bounds of its own training set.
    """
    spark = days.sparkSession
    folds = list({fold for _, _, fold in trial_specs})
    split_fold = partial(_split_fold, days, [task for _, task, _ in trial_specs])
    splits = dict(zip(folds, run_concurrently(spark, split_fold, folds)))

    def run_trial(spec: tuple[Learner, ClassificationTask, Fold]) -> Trial:
        learner, task, fold = spec
        split = splits[fold]
        features = tuple(task.features)
        sizes = split.sizes[features]
        if not sizes.train_rows or not sizes.test_rows:
            return sizes
        train = train_cache.get((features, fold)) or split.train.select(
            task.label, *features
        )
        with assembled_once(features, train) as assembled:
            model = learner(task, assembled)
        scored = classify(model, split.test)
        predictions = scored.select(*DAY_KEY, "label", "probabilities", "predicted")
        macro_f1 = risk_class_report(predictions).select(avg("f1_score")).first()[0]
        return sizes._replace(model=model, predictions=predictions, macro_f1=macro_f1)

    train_rows = (
        sizes.train_rows for split in splits.values() for sizes in split.sizes.values()
    )
    usage_counts = Counter(
        (tuple(task.features), fold) for _, task, fold in trial_specs
    )
    train_cache = {}
    with ExitStack() as stack:
        for features, fold in (key for key, count in usage_counts.items() if count > 1):
            train = splits[fold].train
            train_cache[features, fold] = stack.enter_context(
                assembled_once(features, train)
            )
        return run_concurrently(
            spark, run_trial, trial_specs, max(train_rows, default=0)
        )


def compare_feature_sets(panel: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Evaluate the risk forest per fold with no extra features, each extra group, and all groups.

    ``gain`` is the macro F1 over the three classes minus that of the fold's ``base`` feature set.
    """
    feature_groups = {
        "base": (),
        **EXTRA_FEATURES,
        "all": tuple(chain(*EXTRA_FEATURES.values())),
    }
    tasks = {
        name: RISK_TASK._replace(features=(*RISK_TASK.features, *extra))
        for name, extra in feature_groups.items()
    }
    grid = list(product(tasks, folds))
    history = materialize(build_risk_history(panel))
    trials = try_on_folds(
        history, [(fit_forest, tasks[name], fold) for name, fold in grid]
    )
    rows = [
        (
            name,
            fold.number,
            trial.train_rows,
            trial.test_rows,
            trial.complete_rows,
            trial.macro_f1,
        )
        for (name, fold), trial in zip(grid, trials)
    ]
    base_f1_sql = (
        "max(if(feature_set = 'base', macro_f1, NULL)) OVER (PARTITION BY fold)"
    )
    results = panel.sparkSession.createDataFrame(rows, _FEATURE_TRIALS_SCHEMA)
    return results.selectExpr("*", f"macro_f1 - {base_f1_sql} AS gain")


def _split_fold(
    days: DataFrame, tasks: Sequence[ClassificationTask], fold: Fold
) -> _FoldSplit:
    """Materialize a fold's train and test sets with only the required columns, and count them once."""
    required_cols = dict.fromkeys(
        name for task in tasks for name in ("label", task.label, *task.features)
    )
    bounds = materialize(compute_coordinate_bounds(days.filter(fold.is_train())))
    scaled = with_scaled_position(days, bounds)
    train = materialize(scaled.filter(fold.is_train()).select(*required_cols))
    test = materialize(scaled.filter(fold.is_test()).select(*DAY_KEY, *required_cols))

    feature_sets = list(dict.fromkeys(tuple(task.features) for task in tasks))
    not_null_conditions = (
        " AND ".join(f"{name} IS NOT NULL" for name in names) for names in feature_sets
    )
    counts = test.selectExpr(
        "count(*)", *(f"count_if({condition})" for condition in not_null_conditions)
    )
    train_rows, (test_rows, *complete_counts) = train.count(), counts.first()
    sizes = (
        Trial(train_rows, test_rows, complete_rows) for complete_rows in complete_counts
    )
    return _FoldSplit(train, test, dict(zip(feature_sets, sizes)))
