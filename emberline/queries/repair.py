"""Queries that repair faulty readings by donor imputation and evaluate the repair rule."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import repair_analysis
from emberline.operators.repair import (
    RepairMode,
    get_recovered_detections,
    repair_from_same_point,
    get_usable_detections,
)
from emberline.queries import inputs
from emberline.schema import COORDINATE_COLUMNS, DAY_KEY, MEASURE_COLUMNS


def donor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid detections that are candidate donors for each rejected detection."""
    counts_df = repair_analysis.count_donors(
        inputs.hotspots(spark, data_dir), radius_km=5
    )
    return counts_df.withColumnRenamed("in_range", "within_5km")


def nearest_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rejected detection's nearest valid neighbour with the same day and municipality."""
    return repair_analysis.find_nearest_donors(inputs.hotspots(spark, data_dir))


def repair_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid detections with those that pass validation after donor imputation."""
    usable_df = get_usable_detections(
        inputs.hotspots(spark, data_dir), keep=["hotspot_id"]
    )
    return usable_df.select(
        "hotspot_id", *DAY_KEY, *MEASURE_COLUMNS, *COORDINATE_COLUMNS, "donor_id"
    )


def repair_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover every complete rejected detection that has a donor, without revalidating it."""
    recovered_df = get_recovered_detections(
        inputs.hotspots(spark, data_dir),
        RepairMode.PERMISSIVE,
        keep=["hotspot_id", "pais", "bioma"],
    )
    return recovered_df.select(
        "hotspot_id",
        *DAY_KEY,
        "pais",
        "bioma",
        *MEASURE_COLUMNS,
        "donor_id",
        "replaced"
    )


def repair_same_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute faulty readings from other detections with the same coordinates and day."""
    repaired_df = repair_from_same_point(inputs.hotspots(spark, data_dir))
    return repaired_df.select("hotspot_id", *DAY_KEY, *MEASURE_COLUMNS, "replaced")


def repair_effect_on_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many daily risk classes change with the repair mode."""
    return repair_analysis.compare_risk_classes_by_mode(
        inputs.hotspots(spark, data_dir)
    )


def repair_error_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nearest-neighbour imputation error on valid readings, by distance band."""
    return repair_analysis.compute_repair_error_by_distance(
        inputs.hotspots(spark, data_dir)
    ).select(
        "km_band",
        "pairs",
        "frp_error",
        "riscofogo_error",
        "diasemchuva_error",
        "precipitacao_error",
    )
