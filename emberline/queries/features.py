"""Queries for the daily panel and its features, built from valid detections only."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import panel, windows
from emberline.operators.features import (
    POINT_FEATURE_TYPES,
    compute_coordinate_bounds,
    with_point_features,
)
from emberline.operators.validation import normalize_detections
from emberline.queries import inputs
from emberline.schema import DAY_KEY
from emberline.workspace import materialize


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate and sort by date and municipality, labelling each row with its risk class."""
    return inputs.build_panel(spark, data_dir).orderBy(*DAY_KEY)


def daily_panel_unvalidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate and label unvalidated detections, ignoring only invalid weather readings."""
    return panel.build_daily_panel(
        normalize_detections(inputs.hotspots(spark, data_dir))
    )


def grid_cell_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled daily panel on a 0.25-degree grid, finer than a large municipality."""
    return panel.build_grid_panel(inputs.read_valid_hotspots(spark, data_dir))


def point_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar, seasonal, polynomial and location features for each daily row."""
    panel_df = materialize(inputs.build_panel(spark, data_dir))
    return with_point_features(panel_df, compute_coordinate_bounds(panel_df)).select(
        *DAY_KEY, *POINT_FEATURE_TYPES
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing statistics over each municipality's daily rows, including the current row."""
    features_df = windows.with_trailing_features(inputs.build_panel(spark, data_dir))
    return features_df.select(*DAY_KEY, *windows.ROLLING_COLUMNS)


def lagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing statistics that exclude the current row to prevent data leakage."""
    panel_df = inputs.build_panel(spark, data_dir)
    features_df = windows.with_trailing_features(
        panel_df, windows.LAGGED_FEATURES, lag=1
    )
    return features_df.select(*DAY_KEY, *windows.LAGGED_COLUMNS)


def calendar_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing statistics over calendar days, so old fires do not count as recent."""
    features_df = windows.with_trailing_features(
        inputs.build_panel(spark, data_dir), unit="days"
    )
    return features_df.select(*DAY_KEY, *windows.ROLLING_COLUMNS)


def daily_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in fire risk and rainfall since each municipality's previous daily row."""
    deltas_df = windows.with_deltas(inputs.build_panel(spark, data_dir))
    return deltas_df.select(*DAY_KEY, "riscofogo_delta_1", "precipitacao_delta_1")


def dry_soil_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows with over seven rainless days and low rainfall across the previous seven rows."""
    flagged_df = windows.with_dry_soil(inputs.build_panel(spark, data_dir))
    return flagged_df.select(
        *DAY_KEY, "diasemchuva", "precipitacao_acumulada_7", "solo_seco"
    )


def recent_fire_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of a municipality's previous seven daily rows have positive FRP."""
    fire_days_df = windows.with_recent_fire_days(inputs.build_panel(spark, data_dir))
    return fire_days_df.select(*DAY_KEY, "dias_com_fogo_7")


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all per-municipality history features to the labelled panel in a single pass."""
    return windows.with_history_features(inputs.build_panel(spark, data_dir))
