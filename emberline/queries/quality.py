"""Data quality queries for the stored detections."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import key_checks, quality, validation
from emberline.queries import inputs
from emberline.schema import COORDINATE_COLUMNS, MEASURE_COLUMNS


def valid_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, fault-free detections in the Brazilian Amazon, with parsed timestamps."""
    return inputs.read_valid_hotspots(spark, data_dir).select(
        "hotspot_id",
        "detected_at",
        "data",
        "satelite",
        "estado",
        "municipio",
        *MEASURE_COLUMNS,
        *COORDINATE_COLUMNS,
    )


def rejected_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detections that fail validation, with a flag for each rejection reason."""
    rejection_flags = validation.build_rejection_flags()
    rejected_df = validation.filter_rejected_detections(
        inputs.hotspots(spark, data_dir)
    )
    return rejected_df.withColumns(rejection_flags).select(
        "hotspot_id", "source_file", *rejection_flags
    )


def file_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total, valid and rejected row counts and the date range of each source file."""
    return quality.count_rows_per_file(inputs.hotspots(spark, data_dir))


def faulty_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, faulty and usable readings of each measure by satellite and month."""
    return quality.profile_readings(inputs.hotspots(spark, data_dir))


def repeated_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate detections caused by overlapping exports or reruns."""
    return quality.find_duplicate_detections(inputs.hotspots(spark, data_dir))


def municipality_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities with multiple spellings and names shared by different municipalities."""
    return key_checks.find_name_conflicts(inputs.read_valid_hotspots(spark, data_dir))


def misplaced_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid detections far from their municipality, e.g. due to swapped coordinates."""
    return key_checks.find_misplaced_detections(
        inputs.read_valid_hotspots(spark, data_dir)
    )


def days_split_over_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipality-days that span files, comparing per-file and full-day risk classes."""
    return key_checks.find_days_split_across_files(
        inputs.read_valid_hotspots(spark, data_dir)
    )
