"""Labelled training sets built without target leakage or look-ahead bias."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lag, lead, when

from emberline.functions.risk import risk_level
from emberline.operators.features import (
    compute_coordinate_bounds,
    with_calendar_features,
    with_point_features,
    with_polynomial_features,
)
from emberline.operators.panel import aggregate_daily_activity
from emberline.operators.partitioning import repartition_by_keys
from emberline.operators.weather import RecentMean, recent_weather
from emberline.operators.windows import (
    LAGGED_COLUMNS,
    LAGGED_FEATURES,
    with_history_features,
    with_trailing_features,
)
from emberline.schema import DAY_KEY
from emberline.workspace import materialize

RISK_FEATURES = (
    "riscofogo",
    "diasemchuva",
    "precipitacao",
    "diaano",
    "mes_sin",
    "mes_cos",
    "diaano_sin",
    "diaano_cos",
    "riscofogo_x_diasemchuva",
    "riscofogo_squared",
    "diasemchuva_squared",
    "latitude_norm",
    "longitude_norm",
    *LAGGED_COLUMNS,
)

# Optional feature groups for trials. The risk models do not use them by default.
EXTRA_FEATURES = {
    "deltas": ("riscofogo_delta_1", "precipitacao_delta_1"),
    "dry_soil": ("solo_seco",),
    "fire_days": ("dias_com_fogo_7",),
}

_FIRE_HISTORY_DAYS = (7, 30)
_WEATHER_MEANS = (
    RecentMean("riscofogo", 1),
    RecentMean("riscofogo", 7),
    RecentMean("precipitacao", 7),
    RecentMean("temperatura", 7),
    RecentMean("umidade", 7),
)
OCCURRENCE_FEATURES = (
    "diaano_sin",
    "diaano_cos",
    *(f"fire_days_{days}" for days in _FIRE_HISTORY_DAYS),
    *(mean.name for mean in _WEATHER_MEANS),
)


def assign_subset(test_start: date) -> Column:
    """Assign days before ``test_start`` to the ``train`` subset and all others to ``test``."""
    return when(col("data") < test_start, "train").otherwise("test")


def build_risk_examples(panel: DataFrame, test_start: date) -> DataFrame:
    """Return each daily row with its risk level as ``label``, its ``subset`` and ``RISK_FEATURES``.

    Coordinates are scaled using the bounds of the training set only. ``frp`` is passed through but
    is not a feature, because the label is derived from it.
    """
    panel = materialize(panel.withColumn("subset", assign_subset(test_start)))
    lagged = with_trailing_features(
        repartition_by_keys(panel, "municipio"), LAGGED_FEATURES, lag=1
    )
    features_df = with_point_features(
        lagged, compute_coordinate_bounds(panel.filter("subset = 'train'"))
    )
    return features_df.select(
        *DAY_KEY, risk_level("frp").alias("label"), "subset", *RISK_FEATURES, "frp"
    )


def build_risk_history(panel: DataFrame) -> DataFrame:
    """Add the ``label`` and all fold-independent features to each daily row.

    These are the ``RISK_FEATURES`` except the scaled coordinates, plus all ``EXTRA_FEATURES``.
    """
    history = with_history_features(
        repartition_by_keys(materialize(panel), "municipio")
    )
    features_df = with_polynomial_features(with_calendar_features(history))
    return features_df.withColumn("label", risk_level("frp"))


def build_occurrence_labels(valid_df: DataFrame, days_ahead: int = 0) -> DataFrame:
    """Label every municipality and day of the observed period with ``detections`` and ``fire``.

    The input contains only fires, so the gaps around fire days are filled with zero-detection rows.
    ``days_ahead`` appends days after the period, whose labels are unknown and therefore null.
    """
    activity = materialize(aggregate_daily_activity(valid_df).drop("frp"))
    period = activity.selectExpr(
        "struct(min(data) AS first_day, max(data) AS last_day)"
    ).scalar()
    date_window = Window.partitionBy("municipio").orderBy("data")
    intervals = repartition_by_keys(activity, "municipio").select(
        "*",
        period.alias("period"),
        lag("data").over(date_window).alias("previous_fire"),
        lead("data").over(date_window).alias("next_fire"),
    )
    start_sql = "if(previous_fire IS NULL, period.first_day, data)"
    end_sql = f"coalesce(next_fire - 1, period.last_day + {days_ahead})"
    return (
        intervals.withColumn("day", expr(f"explode(sequence({start_sql}, {end_sql}))"))
        .selectExpr(
            "day AS data",
            "municipio",
            "CASE WHEN day = data THEN detections WHEN day <= period.last_day THEN 0 END"
            " AS detections",
        )
        .withColumn("fire", expr("int(detections > 0)"))
    )


def build_occurrence_examples(labels: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the ``OCCURRENCE_FEATURES``, all of which are known before the labelled day begins."""
    date_window = Window.partitionBy("municipio").orderBy("data")
    history_cols = {
        f"fire_days_{days}": count_if(col("fire") == 1).over(
            date_window.rowsBetween(-days, -1)
        )
        for days in _FIRE_HISTORY_DAYS
    }
    weather = recent_weather(readings, _WEATHER_MEANS, known_only=True)
    features_df = labels.withColumns(history_cols).join(weather, list(DAY_KEY), "left")
    return with_calendar_features(features_df).select(
        *labels.columns, *OCCURRENCE_FEATURES
    )
