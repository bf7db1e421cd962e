"""Queries on weather time series and their relationship to fire detections."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import weather
from emberline.operators.panel import aggregate_daily_activity
from emberline.queries import inputs


def days_since_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since the last rain from each municipality's daily precipitation."""
    return weather.dry_spells(inputs.weather_readings(spark, data_dir))


def merge_fire_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine detections and weather by day and municipality, keeping unmatched days of both."""
    activity_df = aggregate_daily_activity(inputs.read_valid_hotspots(spark, data_dir))
    return weather.align_with_weather(
        activity_df, inputs.weather_readings(spark, data_dir)
    )


def weather_known_at_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid detection to the latest reading received as of its detection time."""
    return weather.risk_known_at_detection(
        inputs.read_valid_hotspots(spark, data_dir),
        inputs.weather_readings(spark, data_dir),
    )


def dry_days_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dry spells reported with detections against those derived from precipitation."""
    return weather.compare_dry_spells(
        inputs.build_panel(spark, data_dir), inputs.weather_readings(spark, data_dir)
    )
