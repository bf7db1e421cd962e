"""MLlib models. Each pipeline includes its preprocessing, so a saved model is self-contained."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import Normalizer, SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, get, lit, nullif

from emberline.models.training_sets import OCCURRENCE_FEATURES, RISK_FEATURES
from emberline.schema import RISK_CLASSES
from emberline.tuning import FIT_ROWS_PER_CORE

logger = logging.getLogger(__name__)

SEED = 7
MAX_CONCURRENT_FITS = 6

# Tree models impute missing features with a value below all real ones, so one split can isolate them.
_MISSING_SENTINEL = -1e12

# Optional column with a preassembled feature vector for tree models. Its metadata lists the features.
_ASSEMBLED_COLUMN = "assembled_features"

# Weight of the single placeholder row added for a class with no training rows.
_PLACEHOLDER_WEIGHT = 1e-6

# Features are cast to single precision to remove summation-order noise from means, which could move
# a row across a split threshold. Values that overflow single precision are treated as missing.
_IS_FINITE_SQL = "abs(float({})) < float('inf')"

_FOREST_PARAMS = {"numTrees": 30, "maxDepth": 7, "minInstancesPerNode": 5, "seed": SEED}
_BOOSTING_PARAMS = {"maxIter": 12, "maxDepth": 3, "stepSize": 0.3, "seed": SEED}
_LOGISTIC_PARAMS = {"maxIter": 30, "regParam": 0.001}


class ClassificationTask(NamedTuple):
    """A zero-based label and its features. ``balanced`` enables inverse-frequency class weights."""

    label: str
    features: Sequence[str]
    classes: int
    balanced: bool = False


OCCURRENCE_TASK = ClassificationTask("fire", OCCURRENCE_FEATURES, classes=2)
RISK_TASK = ClassificationTask(
    "label", RISK_FEATURES, classes=len(RISK_CLASSES), balanced=True
)

Learner = Callable[[ClassificationTask, DataFrame], PipelineModel]


def fit_forest(
    task: ClassificationTask, train: DataFrame, **settings: float
) -> PipelineModel:
    """Fit a random forest; ``settings`` are MLlib parameters."""
    forest = RandomForestClassifier(
        labelCol=task.label, weightCol="weight", **_FOREST_PARAMS | settings
    )
    with _prepare_tree_training_data(task, train) as prepared:
        return PipelineModel([*_build_tree_stages(task.features), forest.fit(prepared)])


def fit_logistic(
    task: ClassificationTask, train: DataFrame, **settings: float
) -> PipelineModel:
    """Fit a logistic regression; ``settings`` are MLlib parameters."""
    regression = LogisticRegression(
        labelCol=task.label, weightCol="weight", **_LOGISTIC_PARAMS | settings
    )
    return _fit_pipeline(
        [*build_linear_stages(task.features), regression],
        _with_class_weights(task, train),
    )


def fit_boosted(
    task: ClassificationTask, train: DataFrame, **settings: float
) -> PipelineModel:
    """Fit gradient-boosted trees; ``settings`` are MLlib parameters.

    MLlib's GBT classifier is binary only, so multiclass tasks use a one-vs-rest model per class,
    with the probabilities normalized to sum to 1.
    """
    feature_stages = _build_tree_stages(task.features)
    settings = _BOOSTING_PARAMS | settings | {"weightCol": "weight"}
    if task.classes == 2:
        booster = GBTClassifier(labelCol=task.label, **settings)
        with _prepare_tree_training_data(task, train) as prepared:
            return PipelineModel([*feature_stages, booster.fit(prepared)])

    def fit_one_vs_rest(class_id: int) -> Transformer:
        binary_df = prepared.withColumn(
            "is_class", expr(f"int({task.label} = {class_id})")
        )
        booster = GBTClassifier(labelCol="is_class", predictionCol="", **settings)
        return (
            booster.setRawPredictionCol("")
            .setProbabilityCol(f"class_{class_id}")
            .fit(binary_df)
        )

    class_ids = range(task.classes)
    with _prepare_tree_training_data(task, train) as prepared:
        class_models = run_concurrently(
            train.sparkSession, fit_one_vs_rest, class_ids, prepared.count()
        )
    probability_stages = [
        VectorAssembler(
            inputCols=[f"class_{class_id}" for class_id in class_ids],
            outputCol="no_and_yes",
        ),
        VectorSlicer(
            inputCol="no_and_yes",
            indices=[2 * n + 1 for n in class_ids],
            outputCol="yes",
        ),
        Normalizer(inputCol="yes", p=1.0, outputCol="probability"),
    ]
    return PipelineModel([*feature_stages, *class_models, *probability_stages])


LEARNERS: dict[str, Learner] = {
    "forest": fit_forest,
    "logistic": fit_logistic,
    "boosted": fit_boosted,
}


def fit_forest_regressor(
    target: str, features: Sequence[str], train: DataFrame
) -> PipelineModel:
    """Fit a random forest regressor on rows with a finite ``target``. It outputs ``predicted``."""
    forest = RandomForestRegressor(
        labelCol=target, predictionCol="predicted", **_FOREST_PARAMS
    )
    train = train.filter(_IS_FINITE_SQL.format(target))
    if train.isEmpty():
        train = create_placeholder_rows(train.sparkSession, target, features, [0])
    return _fit_pipeline([*_build_tree_stages(features), forest], train)


def classify(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add class ``probabilities`` and their argmax as ``predicted``. Ties go to the lowest class."""
    return (
        _transform(model, rows)
        .select(
            *rows.columns, vector_to_array(col("probability")).alias("probabilities")
        )
        .withColumn(
            "predicted",
            expr("int(array_position(probabilities, array_max(probabilities))) - 1"),
        )
    )


@contextmanager
def assembled_once(features: Sequence[str], rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` with a persisted feature vector, reusable for fitting and applying tree models.

    MLlib scans its input three times per fit and would otherwise reassemble the vectors each time.
    Partitioning and row order are preserved, so the fitted models are unchanged. The data is
    persisted to disk only, leaving executor memory for training.

    Each scan reads every persisted column, so features are stored only in the vector. The feature
    columns are derived from it as the models see them: in single precision, and null if missing.
    """
    if _ASSEMBLED_COLUMN in rows.columns:
        yield rows
        return
    values_sql = ", ".join(
        _fill_non_finite_sql(name, _MISSING_SENTINEL) for name in features
    )
    vector = array_to_vector(expr(f"array({values_sql})"))
    other_cols = (name for name in rows.columns if name not in features)
    assembled = rows.select(
        *other_cols,
        vector.alias(_ASSEMBLED_COLUMN, metadata={"features": list(features)}),
    )
    feature_array = vector_to_array(col(_ASSEMBLED_COLUMN))
    sentinel = lit(_MISSING_SENTINEL)
    feature_cols = {
        name: nullif(feature_array[i], sentinel) for i, name in enumerate(features)
    }
    try:
        yield assembled.persist(StorageLevel.DISK_ONLY).withColumns(feature_cols)
    finally:
        assembled.unpersist()


def run_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    rows_per_fit: int = 0,
) -> list[Result]:
    """Run fits in a thread pool, since a single fit leaves the cluster idle between its short jobs.

    Each fit caches up to ``rows_per_fit`` training rows in memory. Concurrency is reduced for large
    fits, which would otherwise evict each other's cached rows to disk.
    """
    row_budget = FIT_ROWS_PER_CORE.value(spark) * spark.sparkContext.defaultParallelism
    max_workers = max(1, min(MAX_CONCURRENT_FITS, row_budget // max(rows_per_fit, 1)))
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def build_linear_stages(features: Sequence[str]) -> list[Transformer]:
    """Build linear model stages that impute 0 and add a missing-value indicator per feature."""
    values = {f"{name}_value": _fill_non_finite_sql(name, 0) for name in features}
    indicators = {
        f"{name}_missing": f"if({_IS_FINITE_SQL.format(name)}, 0D, 1D)"
        for name in features
    }
    return _build_feature_stages(values | indicators)


def create_placeholder_rows(
    spark: SparkSession, label: str, features: Sequence[str], label_values: list[int]
) -> DataFrame:
    """Create one row with null features per label value, for when MLlib requires rows to fit."""
    logger.warning("No training rows have %s in %s", label, label_values)
    null_features = (expr(f"double(NULL) AS {name}") for name in features)
    return spark.range(1).select(
        explode(lit(label_values)).alias(label), *null_features
    )


def _build_tree_stages(features: Sequence[str]) -> list[Transformer]:
    return _build_feature_stages(
        {
            f"{name}_value": _fill_non_finite_sql(name, _MISSING_SENTINEL)
            for name in features
        }
    )


def _fill_non_finite_sql(name: str, fill_value: float) -> str:
    return f"if({_IS_FINITE_SQL.format(name)}, double(float({name})), {fill_value}D)"


def _build_feature_stages(expressions: dict[str, str]) -> list[Transformer]:
    columns = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=list(expressions), outputCol="features"),
    ]


def _fit_pipeline(
    stages: list[Transformer | Estimator], train: DataFrame
) -> PipelineModel:
    return Pipeline(stages=stages).fit(train)


def _transform(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a model, skipping its feature stages if ``rows`` has a matching preassembled vector."""
    if _ASSEMBLED_COLUMN in rows.columns and isinstance(
        model.stages[0], SQLTransformer
    ):
        feature_stages = _build_tree_stages(
            rows.schema[_ASSEMBLED_COLUMN].metadata["features"]
        )
        if model.stages[0].getStatement() == feature_stages[0].getStatement():
            tree_model = PipelineModel(model.stages[len(feature_stages) :])
            return tree_model.transform(
                rows.withColumn("features", col(_ASSEMBLED_COLUMN))
            )
    return model.transform(rows)


@contextmanager
def _prepare_tree_training_data(
    task: ClassificationTask, train: DataFrame
) -> Iterator[DataFrame]:
    with assembled_once(task.features, _with_class_weights(task, train)) as assembled:
        yield assembled.select(
            task.label, "weight", col(_ASSEMBLED_COLUMN).alias("features")
        )


def _with_class_weights(task: ClassificationTask, train: DataFrame) -> DataFrame:
    """Add ``weight``. Missing classes get a low-weight placeholder row so the model includes them."""
    class_ids = range(task.classes)
    counts = train.selectExpr(
        *(f"count_if({task.label} = {class_id})" for class_id in class_ids)
    ).first()
    weights = [_class_weight(task, count, sum(counts)) for count in counts]
    df = train.select(task.label, *task.features)
    if missing_classes := [class_id for class_id in class_ids if counts[class_id] == 0]:
        df = df.union(
            create_placeholder_rows(
                train.sparkSession, task.label, task.features, missing_classes
            )
        )
    elif _ASSEMBLED_COLUMN in train.columns:
        df = train.select(*df.columns, _ASSEMBLED_COLUMN)
    return df.withColumn("weight", get(lit(weights), task.label))


def _class_weight(
    task: ClassificationTask, class_count: int, total_count: int
) -> float:
    if class_count == 0:
        return _PLACEHOLDER_WEIGHT
    return total_count / (task.classes * class_count) if task.balanced else 1.0
