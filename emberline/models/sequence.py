"""An autoregressive forecast of each municipality's daily detection count.

The log-transformed series is regressed on its own lags, seasonality and the weather known the
previous evening (an ARX model). A global regression is fitted on all municipalities, followed by a
ridge regression on each one's residuals. Municipalities with many fires keep their own dynamics,
while those with few shrink towards the global model.
"""

from collections.abc import Callable
from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lit, log1p

from emberline.models.learners import build_linear_stages, create_placeholder_rows
from emberline.models.training_sets import OCCURRENCE_FEATURES
from emberline.schema import DAY_KEY
from emberline.workspace import materialize


def forecast_series(
    examples: DataFrame, test_start: date, order: int = 7, shrinkage: float = 100.0
) -> DataFrame:
    """Produce one-day-ahead forecasts from ``test_start`` on, using a model fitted on earlier days.

    ``examples`` are occurrence examples, which have a row for every day. ``order`` is the number of
    lags; a larger ``shrinkage`` keeps municipalities closer to the global model. The result has the
    actual ``detections``, the ``forecast``, and ``previous_day`` as a naive baseline.
    """
    date_window = Window.partitionBy("municipio").orderBy("data")
    lags = {
        f"lag_{days}": lag("level", days, 0.0).over(date_window)
        for days in range(1, order + 1)
    }
    series = materialize(
        examples.withColumn("level", log1p("detections")).withColumns(
            lags | {"previous_day": lag("detections").over(date_window)}
        )
    )
    is_train = col("data") < test_start

    regressors = [*lags, *OCCURRENCE_FEATURES]
    train = series.where(is_train)
    if train.isEmpty():
        train = create_placeholder_rows(series.sparkSession, "level", regressors, [0])
    regression = LinearRegression(
        labelCol="level", predictionCol="common", regParam=1e-4
    )
    scored = (
        Pipeline(stages=[*build_linear_stages(regressors), regression])
        .fit(train)
        .transform(series)
    )

    local_terms = ["constant", *lags, "diaano_sin", "diaano_cos"]
    scored = scored.withColumns(
        {"constant": lit(1.0), "residual": expr("level - common")}
    )
    # Each group has one row per training day, so its size is bounded by the training period.
    local_weights = (
        scored.where(is_train)
        .select("municipio", "residual", *local_terms)
        .groupBy("municipio")
        .applyInPandas(
            _make_ridge_forecaster(local_terms, shrinkage),
            "municipio string, weights array<double>",
        )
    )
    correction_sql = " + ".join(
        f"weights[{i}] * {term}" for i, term in enumerate(local_terms)
    )
    return (
        scored.where(~is_train)
        .join(local_weights, "municipio", "left")
        .selectExpr(
            *DAY_KEY,
            "detections",
            f"greatest(expm1(common + coalesce({correction_sql}, 0D)), 0D) AS forecast",
            "previous_day",
        )
    )


def _make_ridge_forecaster(
    terms: list[str], shrinkage: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the ``applyInPandas`` function as a closure, so workers do not need this package."""

    def fit_ridge(pdf: pd.DataFrame) -> pd.DataFrame:
        design_matrix = pdf[terms].to_numpy()
        regularized_gram = design_matrix.T @ design_matrix + shrinkage * np.eye(
            len(terms)
        )
        weights = np.linalg.solve(
            regularized_gram, design_matrix.T @ pdf["residual"].to_numpy()
        )
        return pd.DataFrame(
            {"municipio": pdf["municipio"].iloc[:1], "weights": [weights]}
        )

    return fit_ridge
