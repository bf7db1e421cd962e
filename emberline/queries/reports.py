"""Summary reports on the fire season."""

from pyspark.sql import DataFrame, SparkSession

from emberline.models.regimes import cluster_fire_regimes
from emberline.operators import fires, reports
from emberline.queries import inputs


def monthly_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fire activity and the risk class distribution by state and month, with totals."""
    return reports.summarize_monthly_risk(inputs.read_valid_hotspots(spark, data_dir))


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten municipalities per year by total fire radiative power (FRP)."""
    return reports.rank_municipalities_by_frp(
        inputs.read_valid_hotspots(spark, data_dir)
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measure by state, to check distributions and outliers."""
    return reports.estimate_measure_percentiles(
        inputs.read_valid_hotspots(spark, data_dir)
    )


def approx_burning_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the burned area as a distinct count of grid cells per month, year and overall."""
    return reports.estimate_burned_cell_counts(
        inputs.read_valid_hotspots(spark, data_dir)
    )


def fire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group detections within 1 km and one day of each other into fire events."""
    return fires.summarize_fires(inputs.read_valid_hotspots(spark, data_dir))


def fire_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each municipality's daily detections by density into fire fronts and noise points."""
    return fires.cluster_fronts(inputs.read_valid_hotspots(spark, data_dir))


def municipality_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities by their seasonal fire pattern."""
    return cluster_fire_regimes(inputs.read_valid_hotspots(spark, data_dir))
