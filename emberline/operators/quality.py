"""Data quality reports for raw detections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from emberline.functions.times import month_start
from emberline.functions.values import is_faulty, is_finite, is_usable, usable
from emberline.operators.joins import lookup_join
from emberline.operators.validation import (
    has_identity_columns,
    is_valid,
    with_detection_time,
)
from emberline.schema import DETECTION_KEY, MEASURE_COLUMNS


def count_rows_per_file(raw_df: DataFrame) -> DataFrame:
    """Return each source file's valid and rejected row counts and its range of parseable dates."""
    total_count = count("*")
    valid_count = count_if(is_valid())
    return (
        with_detection_time(raw_df)
        .groupBy("source_file")
        .agg(
            total_count.alias("total_rows"),
            valid_count.alias("valid_rows"),
            (total_count - valid_count).alias("rejected_rows"),
            F.min("data").alias("first_day"),
            F.max("data").alias("last_day"),
        )
    )


def profile_readings(raw_df: DataFrame) -> DataFrame:
    """Count missing, faulty, negative and usable readings by satellite, month and measure."""
    return (
        with_detection_time(raw_df)
        .groupBy("satelite", month_start("data").alias("month_start"))
        .agg(array(*map(_reading_counts_struct, MEASURE_COLUMNS)).alias("counts"))
        .select("satelite", "month_start", inline("counts"))
    )


def _reading_counts_struct(measure: str) -> Column:
    finite_count, faulty_count, usable_count = (
        count_if(predicate(measure)) for predicate in (is_finite, is_faulty, is_usable)
    )
    return struct(
        lit(measure).alias("measure"),
        (count("*") - finite_count).alias("missing_rows"),
        faulty_count.alias("faulty_rows"),
        (finite_count - faulty_count - usable_count).alias("negative_rows"),
        usable_count.alias("usable_rows"),
    )


def find_duplicate_detections(raw_df: DataFrame) -> DataFrame:
    """Return one row per duplicated detection, with the surplus FRP added by its later copies."""
    detections = with_detection_time(raw_df).filter(has_identity_columns())
    duplicate_keys = (
        detections.groupBy(*DETECTION_KEY)
        .agg(
            F.min("hotspot_id").alias("first_id"), F.max("hotspot_id").alias("last_id")
        )
        .filter("first_id < last_id")
    )
    surplus_frp = when(col("hotspot_id") != col("first_id"), usable("frp"))
    return (
        lookup_join(detections, duplicate_keys, DETECTION_KEY, "inner")
        .groupBy("first_id", "last_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("source_file").alias("files"),
            coalesce(F.sum(surplus_frp), lit(0.0)).alias("surplus_frp"),
        )
    )
