"""Data quality checks on the names, coordinates and source files behind the daily panel.

These issues pass validation but affect which detections are aggregated into each daily row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    first,
    median,
)

from emberline.functions.geo import haversine_km
from emberline.functions.names import normalize_name
from emberline.functions.risk import risk_class
from emberline.operators.joins import lookup_join
from emberline.operators.panel import aggregate_daily_activity, summarize_days
from emberline.schema import COORDINATE_COLUMNS, DAY_KEY

# No municipality extends this far from its centre.
MISPLACED_THRESHOLD_KM = 500.0


def find_name_conflicts(detections: DataFrame) -> DataFrame:
    """Return the names that split one municipality's series or merge different municipalities.

    A name splits a series if it differs from a more frequent one, its ``usual_spelling``, only in
    case, accents or whitespace. It merges municipalities if it occurs in multiple ``states``.
    """
    spelling_window = Window.partitionBy(normalize_name("municipio")).orderBy(
        desc("detections"), "municipio"
    )
    return (
        detections.filter("municipio IS NOT NULL")
        .groupBy("municipio")
        .agg(count("*").alias("detections"), count_distinct("estado").alias("states"))
        .withColumn("usual_spelling", first("municipio").over(spelling_window))
        .filter("municipio != usual_spelling OR states > 1")
        .select("municipio", "usual_spelling", "detections", "states")
    )


def find_misplaced_detections(
    detections: DataFrame, threshold_km: float = MISPLACED_THRESHOLD_KM
) -> DataFrame:
    """Return detections far from their municipality, which distort its position and all bounds.

    A municipality's centre is the median of its daily positions, which is robust to outliers.
    Municipalities with the same name are disambiguated by state, and a row with no state is
    compared with the nearest of them. ``is_swapped`` flags detections that would be within the
    threshold if latitude and longitude were swapped.
    """
    daily_summary = summarize_days(
        detections.filter("municipio IS NOT NULL"), ["data", "estado", "municipio"]
    )
    # Rows with a null state define a centre only if the name never appears with a state.
    centres = (
        daily_summary.groupBy("estado", "municipio")
        .agg(*(median(name).alias(name) for name in COORDINATE_COLUMNS))
        .withColumn(
            "has_state", expr("count(estado) OVER (PARTITION BY municipio) > 0")
        )
        .filter("estado IS NOT NULL OR NOT has_state")
        .selectExpr("municipio", "struct(estado, latitude, longitude) AS centre")
        .withColumn("namesakes", expr("count(*) OVER (PARTITION BY municipio)"))
    )
    centre_columns = ("centre.latitude", "centre.longitude")
    in_range_if_swapped = (
        haversine_km("longitude", "latitude", *centre_columns) <= threshold_km
    )
    return (
        lookup_join(detections, centres, ["municipio"], "inner")
        .filter("estado IS NULL OR estado = centre.estado")
        .withColumn(
            "distance_km", haversine_km("latitude", "longitude", *centre_columns)
        )
        .filter(col("distance_km") > threshold_km)
        .groupBy("hotspot_id", "municipio", *COORDINATE_COLUMNS)
        .agg(
            F.min("distance_km").alias("distance_km"),
            bool_or(in_range_if_swapped).alias("is_swapped"),
            expr("count(*) = max(if(estado IS NULL, namesakes, 1)) AS is_far_from_all"),
        )
        .filter("is_far_from_all")
        .drop("is_far_from_all")
    )


def find_days_split_across_files(detections: DataFrame) -> DataFrame:
    """Return per-file totals for days that span multiple files, which per-file jobs duplicate.

    ``class_in_file`` is the risk class a per-file job assigns; ``class_of_day`` is the correct one.
    """
    day_window = Window.partitionBy(*DAY_KEY)
    return (
        aggregate_daily_activity(detections, (*DAY_KEY, "source_file"))
        .withColumns(
            {
                "files": count("*").over(day_window),
                "whole": F.sum("frp").over(day_window),
            }
        )
        .filter("files > 1")
        .select(
            *DAY_KEY,
            "source_file",
            "detections",
            "frp",
            risk_class("frp").alias("class_in_file"),
            risk_class("whole").alias("class_of_day"),
        )
    )
