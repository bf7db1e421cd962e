"""Summary reports on valid detections for fire season monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    row_number,
    struct,
    xxhash64,
    year,
)

from emberline.functions.geo import grid_index, has_valid_coordinates
from emberline.functions.risk import risk_level
from emberline.functions.times import month_start
from emberline.functions.values import round_for_comparison
from emberline.operators.panel import aggregate_daily_activity
from emberline.schema import DAY_KEY, MEASURE_COLUMNS, RISK_SUFFIXES

UNKNOWN_STATE = "(unknown)"
DEFAULT_PERCENTILES = (5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# HyperLogLog sketches use 2**14 registers, for a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def summarize_monthly_risk(valid_df: DataFrame) -> DataFrame:
    """Aggregate detection count, total FRP and days per risk class by state and month.

    A null ``estado`` or ``period`` marks the subtotal over that column.
    """
    filled_df = valid_df.fillna({"estado": UNKNOWN_STATE})
    daily_df = aggregate_daily_activity(filled_df, (*DAY_KEY, "estado")).withColumns(
        {"period": date_format("data", "yyyy-MM"), "level": risk_level("frp")}
    )
    return daily_df.cube("estado", "period").agg(
        F.sum("detections").alias("detections"),
        F.sum("frp").alias("frp"),
        *(
            expr(f"count_if(level = {level}) AS days_{suffix}")
            for level, suffix in enumerate(RISK_SUFFIXES)
        ),
    )


def rank_municipalities_by_frp(valid_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's ``top_n`` municipalities by total FRP, breaking ties by name."""
    peak_day_sort_key = struct(-round_for_comparison("frp"), "data")
    yearly_df = (
        aggregate_daily_activity(valid_df)
        .groupBy(year("data").alias("ano"), "municipio")
        .agg(
            F.sum("frp").alias("frp"),
            count("*").alias("fire_days"),
            min_by("data", peak_day_sort_key).alias("peak_day"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so only top-N candidates are shuffled.
    rank_window = Window.partitionBy("ano").orderBy(
        round_for_comparison("frp").desc(), "municipio"
    )
    return (
        yearly_df.withColumn("ranking", row_number().over(rank_window))
        .filter(col("ranking") <= top_n)
        .select("ano", "ranking", "municipio", "frp", "fire_days", "peak_day")
    )


def estimate_measure_percentiles(
    valid_df: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of every measure by state, using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    state_estimates = valid_df.groupBy("estado").agg(
        count("*").alias("detections"),
        *(
            percentile_approx(
                col(name).cast("double"), fractions, _PERCENTILE_ACCURACY
            ).alias(name)
            for name in MEASURE_COLUMNS
        ),
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        state_estimates.unpivot(
            ["estado", "detections"], list(MEASURE_COLUMNS), "measure", "estimates"
        )
        .select("*", explode(percentile_map).alias("pct", "estimate"))
        .select("estado", "measure", "pct", "detections", "estimate")
    )


def estimate_burned_cell_counts(
    valid_df: DataFrame, cells_per_degree: int = 64
) -> DataFrame:
    """Estimate the number of distinct burned grid cells per month, per year and overall (``all``).

    One HyperLogLog sketch is built per month; the yearly and overall counts merge those sketches.
    """
    cell_hash = xxhash64(
        grid_index("latitude", cells_per_degree).cast("bigint"),
        grid_index("longitude", cells_per_degree).cast("bigint"),
    )
    monthly_sketches = (
        valid_df.filter(has_valid_coordinates())
        .groupBy(month_start("data").alias("month"))
        .agg(
            count("*").alias("detections"),
            hll_sketch_agg(cell_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("detections").alias("detections"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("cells"),
        )
    )
