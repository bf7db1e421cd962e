"""Baseline forecasts that need no training. A model must outperform them to be worth running."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, month, when

from emberline.functions.risk import risk_level
from emberline.operators.weather import RecentMean, recent_weather
from emberline.schema import DAY_KEY

# Round scores so that means differing only by floating-point summation order tie.
_SCORE_DECIMALS = 9


def persistence_baseline(panel: DataFrame) -> DataFrame:
    """Predict each day's risk ``label`` from the municipality's previous fire day."""
    previous_label = lag("label").over(Window.partitionBy("municipio").orderBy("data"))
    return (
        panel.select(*DAY_KEY, risk_level("frp").alias("label"))
        .withColumn("predicted", previous_label)
        .filter("predicted IS NOT NULL")
    )


def weekly_risk_baseline(labels: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the previous week's mean fire-risk index as ``score``, dropping days without one."""
    weekly_mean = RecentMean("riscofogo", 7)
    scores = recent_weather(readings, [weekly_mean], known_only=False).select(
        *DAY_KEY, F.round(weekly_mean.name, _SCORE_DECIMALS).alias("score")
    )
    return labels.join(scores.filter("score IS NOT NULL"), list(DAY_KEY))


def seasonal_rate_baseline(labels: DataFrame, test_start: date) -> DataFrame:
    """Forecast from ``test_start`` on using the historical fire rate per municipality and month."""
    month_window = Window.partitionBy("municipio", month("data"))
    past_fire = when(col("data") < test_start, col("fire"))
    return (
        labels.select(
            *DAY_KEY,
            "fire",
            count(past_fire).over(month_window).alias("history_days"),
            avg(past_fire).over(month_window).alias("probability"),
        )
        .filter(col("data") >= test_start)
        .withColumn("squared_error", expr("pow(probability - fire, 2)"))
    )
