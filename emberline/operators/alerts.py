"""Alerts for when a municipality's cumulative daily fire radiative power (FRP) reaches high risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from emberline.functions.values import round_for_comparison
from emberline.schema import DAY_KEY, HIGH_RISK_FRP


def sum_frp_per_second(valid_df: DataFrame) -> DataFrame:
    """Sum FRP by municipality and second, giving at most 86,400 rows per municipality and day."""
    located_df = valid_df.filter("municipio IS NOT NULL")
    return located_df.groupBy(*DAY_KEY, "detected_at").agg(F.sum("frp").alias("frp"))


def high_risk_alerts(
    valid_df: DataFrame, threshold: float = HIGH_RISK_FRP
) -> DataFrame:
    """Return municipality-days that reach the threshold, with ``reached_at`` and total ``frp``."""
    cumulative_frp = F.sum("frp").over(
        Window.partitionBy(*DAY_KEY).orderBy("detected_at")
    )
    reached_at = F.min(
        when(round_for_comparison("frp_so_far") >= threshold, col("detected_at"))
    )
    return (
        sum_frp_per_second(valid_df)
        .withColumn("frp_so_far", cumulative_frp)
        .groupBy(*DAY_KEY)
        .agg(reached_at.alias("reached_at"), F.sum("frp").alias("frp"))
        .filter("reached_at IS NOT NULL")
    )
