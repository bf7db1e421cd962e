"""Trailing window features over each location's daily time series.

A series has at most one row per day, so its size is bounded by the date range regardless of the
location's detection count. All features of a series share one shuffle and one sort.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_samp,
    unix_date,
    when,
)

from emberline.functions.values import round_for_comparison

SERIES_KEY = ("municipio",)

# Soil is dry when rainless days exceed the first threshold and recent rain (mm) is below the second.
DRY_SOIL_DAYS = 7
DRY_SOIL_RAIN_THRESHOLD = 5

_AGG_FUNCTIONS = {
    "media_movel": avg,
    "volatilidade": stddev_samp,
    "max": F.max,
    "min": F.min,
    "acumulada": F.sum,
}


class TrailingFeature(NamedTuple):
    """A rolling aggregate of a measure over the last ``size`` rows or days."""

    measure: str
    statistic: Literal["media_movel", "volatilidade", "max", "min", "acumulada"]
    size: int

    @property
    def name(self) -> str:
        """The feature's column name."""
        return f"{self.measure}_{self.statistic}_{self.size}"

    def over(self, window_spec: WindowSpec) -> Column:
        """Compute the statistic over a window. Volatility is 0 for fewer than two rows."""
        value = _AGG_FUNCTIONS[self.statistic](self.measure).over(window_spec)
        return coalesce(value, lit(0.0)) if self.statistic == "volatilidade" else value


# Trailing features written to the feature table.
ROLLING_FEATURES = (
    TrailingFeature("riscofogo", "media_movel", 7),
    TrailingFeature("precipitacao", "media_movel", 7),
    TrailingFeature("diasemchuva", "media_movel", 14),
    TrailingFeature("riscofogo", "volatilidade", 7),
    TrailingFeature("precipitacao", "volatilidade", 7),
    TrailingFeature("riscofogo", "max", 14),
    TrailingFeature("precipitacao", "min", 7),
    TrailingFeature("precipitacao", "acumulada", 7),
    TrailingFeature("precipitacao", "acumulada", 30),
)

# Trailing features used by the models, computed excluding the current row.
LAGGED_FEATURES = (
    TrailingFeature("riscofogo", "media_movel", 7),
    TrailingFeature("diasemchuva", "media_movel", 14),
    TrailingFeature("riscofogo", "volatilidade", 7),
    TrailingFeature("riscofogo", "max", 14),
    TrailingFeature("precipitacao", "min", 7),
    TrailingFeature("precipitacao", "acumulada", 7),
    TrailingFeature("precipitacao", "acumulada", 30),
)

_RECENT_RAIN_FEATURE = TrailingFeature("precipitacao", "acumulada", 7)

ROLLING_COLUMNS = tuple(feature.name for feature in ROLLING_FEATURES)
LAGGED_COLUMNS = tuple(feature.name for feature in LAGGED_FEATURES)


def with_trailing_features(
    panel_df: DataFrame,
    features: Sequence[TrailingFeature] = ROLLING_FEATURES,
    series: Sequence[str] = SERIES_KEY,
    lag: int = 0,
    unit: Literal["rows", "days"] = "rows",
) -> DataFrame:
    """Add rolling aggregates over windows that end ``lag`` rows or days before each row.

    Days without detections have no row. Row-based windows span such gaps regardless of their
    length; day-based windows include only the rows within the date range.
    """
    if unit == "rows":
        window_between = _date_ordered_window(series).rowsBetween
    elif unit == "days":
        window_between = Window.partitionBy(*series).orderBy("day_number").rangeBetween
    else:
        raise ValueError(f"Windows count 'rows' or 'days', not {unit!r}")
    columns = {
        feature.name: feature.over(window_between(1 - feature.size - lag, -lag))
        for feature in features
    }
    return (
        panel_df.withColumn("day_number", unix_date("data"))
        .withColumns(columns)
        .drop("day_number")
    )


def with_deltas(
    panel_df: DataFrame,
    measures: Sequence[str] = ("riscofogo", "precipitacao"),
    series: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Add ``<measure>_delta_1``, the change from the previous row (null for a series' first row)."""
    date_window = _date_ordered_window(series)
    return panel_df.withColumns(
        {
            f"{name}_delta_1": col(name) - F.lag(name).over(date_window)
            for name in measures
        }
    )


def with_dry_soil(panel_df: DataFrame, series: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add total rainfall over the previous seven rows and ``solo_seco`` (1 for dry soil, else 0)."""
    rainfall_df = with_trailing_features(
        panel_df, [_RECENT_RAIN_FEATURE], series, lag=1
    )
    return rainfall_df.withColumn("solo_seco", _dry_soil_flag())


def with_recent_fire_days(
    panel_df: DataFrame, window_size: int = 7, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Count the previous ``window_size`` rows with positive FRP; null until the window is full."""
    trailing_window = _date_ordered_window(series).rowsBetween(-window_size, -1)
    fire_day_count = count_if(col("frp") > 0).over(trailing_window)
    return panel_df.withColumn(
        f"dias_com_fogo_{window_size}",
        when(count("*").over(trailing_window) == window_size, fire_day_count),
    )


def with_history_features(
    panel_df: DataFrame, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add the lagged statistics, deltas, recent fire day count and dry-soil flag."""
    lagged_df = with_trailing_features(panel_df, LAGGED_FEATURES, series, lag=1)
    features_df = with_recent_fire_days(
        with_deltas(lagged_df, series=series), series=series
    )
    return features_df.withColumn("solo_seco", _dry_soil_flag())


def _dry_soil_flag() -> Column:
    has_low_rainfall = (
        round_for_comparison(_RECENT_RAIN_FEATURE.name) < DRY_SOIL_RAIN_THRESHOLD
    )
    return when((col("diasemchuva") > DRY_SOIL_DAYS) & has_low_rainfall, 1).otherwise(0)


def _date_ordered_window(series: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*series).orderBy("data")
