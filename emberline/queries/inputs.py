"""Input table readers and train/test split dates shared by the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberline.models.training_sets import (
    build_occurrence_examples,
    build_occurrence_labels,
)
from emberline.operators.panel import build_daily_panel
from emberline.operators.validation import filter_valid_detections
from emberline.sources.line_archive import unpack_exports
from emberline.workspace import new_folder

# Test period start date for each validation fold. The last fold is the holdout.
FOLD_CUTOFFS = (date(2023, 10, 1), date(2024, 1, 1), date(2024, 4, 1), date(2024, 7, 1))
TEST_START = FOLD_CUTOFFS[-1]


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw detections, including ``hotspot_id``, ``source_file`` and ``loaded_at``."""
    return spark.read.parquet(f"{data_dir}/hotspots.parquet")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of CSV exports pending ingestion, one row per line."""
    return spark.read.parquet(f"{data_dir}/export_lines.parquet")


def create_export_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived exports as CSV files into a new shared folder and return its path."""
    folder = new_folder(spark, "exports")
    unpack_exports(export_lines(spark, data_dir), folder)
    return folder


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily weather readings for each measurement point."""
    return spark.read.parquet(f"{data_dir}/weather_readings.parquet")


def fire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the audited records."""
    return spark.read.parquet(f"{data_dir}/fire_records.parquet")


def record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending change requests for the audited records."""
    return spark.read.parquet(f"{data_dir}/record_changes.parquet")


def read_valid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid detections."""
    return filter_valid_detections(hotspots(spark, data_dir))


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the valid detections into the labelled daily panel, without applying repairs."""
    return build_daily_panel(read_valid_hotspots(spark, data_dir))


def build_labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every municipality and calendar day as fire or no fire."""
    return build_occurrence_labels(read_valid_hotspots(spark, data_dir))


def build_days_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled days with features available before the start of each day."""
    return build_occurrence_examples(
        build_labelled_days(spark, data_dir), weather_readings(spark, data_dir)
    )
