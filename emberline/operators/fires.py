"""Cluster individual detections into fires and fire fronts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from emberline.functions.geo import has_valid_coordinates
from emberline.operators.density import cluster_small_groups
from emberline.operators.joins import LookupTable, lookup_join
from emberline.operators.linking import CUBE_COLUMNS, with_component, with_cube
from emberline.operators.proximity import totals_within
from emberline.schema import COORDINATE_COLUMNS, DAY_KEY
from emberline.tuning import GROUP_LIMIT
from emberline.workspace import materialize, stage

_POINT_COLUMNS = ("hotspot_id", *DAY_KEY, *COORDINATE_COLUMNS)


def summarize_fires(
    detections: DataFrame, radius_km: float = 1.0, days_apart: int = 1
) -> DataFrame:
    """Aggregate valid detections connected in space and time into fires, across municipalities.

    Each fire's id is its smallest ``hotspot_id``.
    """
    points = detections.filter(has_valid_coordinates()).select(*_POINT_COLUMNS, "frp")
    return (
        with_component(points, [], radius_km, days_apart)
        .groupBy("component")
        .agg(
            F.min("hotspot_id").alias("fire_id"),
            F.min("data").alias("first_day"),
            F.max("data").alias("last_day"),
            count("*").alias("detections"),
            F.sum("frp").alias("frp"),
            count_distinct("municipio").alias("municipalities"),
        )
        .drop("component")
    )


def cluster_fronts(
    detections: DataFrame, radius_km: float = 5.0, min_points: int = 4
) -> DataFrame:
    """Cluster the valid detections of each municipality-day with DBSCAN.

    A ``core`` point has at least ``min_points`` detections in range, including itself. Connected
    core points form a cluster, labelled with their smallest id. A ``border`` point is assigned the
    smallest cluster id among the core points in its range. All other points are ``noise``.
    """
    points = stage(
        detections.filter("municipio IS NOT NULL").select(*_POINT_COLUMNS), compact=True
    )
    is_skewed = col("count") > GROUP_LIMIT.value(detections.sparkSession)
    skewed_days = LookupTable(
        points.groupBy(*DAY_KEY).count().filter(is_skewed), DAY_KEY
    )
    if skewed_days.is_empty():
        return cluster_small_groups(points, DAY_KEY, radius_km, min_points)
    regular_points, skewed_points = (
        skewed_days.attach_to(points, how) for how in ("left_anti", "left_semi")
    )
    return cluster_small_groups(regular_points, DAY_KEY, radius_km, min_points).union(
        _cluster_skewed_days(skewed_points, radius_km, min_points)
    )


def _cluster_skewed_days(
    detections: DataFrame, radius_km: float, min_points: int
) -> DataFrame:
    """Cluster municipality-days of any size without loading an entire one into a single task."""
    points = materialize(with_cube(detections, radius_km))

    # Every point in a dense cube is a core point, so only count neighbours for the remaining points.
    cube_key = [*DAY_KEY, *CUBE_COLUMNS]
    dense_cubes = LookupTable(
        points.groupBy(*cube_key).count().filter(f"count >= {min_points}"), cube_key
    )
    neighbour_counts = materialize(
        totals_within(
            dense_cubes.attach_to(points, "left_anti").select(*_POINT_COLUMNS),
            points.withColumn("in_range", lit(1)),
            DAY_KEY,
            radius_km,
            {"in_range": F.sum},
        )
    )
    is_core = col("in_range") >= min_points
    dense_points = dense_cubes.attach_to(points, "left_semi").select(*_POINT_COLUMNS)
    core_points = dense_points.union(
        neighbour_counts.filter(is_core).select(*_POINT_COLUMNS)
    )
    non_core_points = neighbour_counts.filter(~is_core).select(*_POINT_COLUMNS)

    components = with_component(core_points, ["municipio"], radius_km, days_apart=0)
    cluster_ids = components.groupBy("component").agg(
        F.min("hotspot_id").alias("cluster_id")
    )
    clusters = materialize(lookup_join(components, cluster_ids, ["component"], "inner"))
    border_points = totals_within(
        non_core_points, clusters, DAY_KEY, radius_km, {"cluster_id": F.min}
    )
    return clusters.selectExpr(
        "hotspot_id", "'core' AS point_kind", "cluster_id"
    ).union(
        non_core_points.join(
            border_points.select("hotspot_id", "cluster_id"), "hotspot_id", "left"
        ).selectExpr(
            "hotspot_id", "if(cluster_id IS NULL, 'noise', 'border')", "cluster_id"
        )
    )
