"""Clustering of municipalities by fire seasonality."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, expr, get, lit, sqrt, zip_with

from emberline.models.learners import SEED
from emberline.workspace import materialize


def build_seasonal_profiles(valid_df: DataFrame) -> DataFrame:
    """Compute the fraction of each municipality's detections in each calendar month."""
    monthly_counts_sql = ", ".join(
        f"count_if(month = {month})" for month in range(1, 13)
    )
    return (
        valid_df.filter("municipio IS NOT NULL")
        .withColumn("month", F.month("data"))
        .groupBy("municipio")
        .agg(
            count("*").alias("detections"),
            expr(f"array({monthly_counts_sql}) AS monthly"),
        )
        .selectExpr(
            "municipio",
            "detections",
            "int(array_position(monthly, array_max(monthly))) AS peak_month",
            "transform(monthly, count -> count / detections) AS profile",
        )
    )


def cluster_fire_regimes(valid_df: DataFrame, n_regimes: int = 4) -> DataFrame:
    """Cluster seasonal profiles with k-means, adding ``regime`` and ``distance`` to its centroid."""
    profiles = materialize(build_seasonal_profiles(valid_df))
    # MLlib fails if k exceeds the number of distinct points.
    n_distinct_profiles = profiles.select("profile").distinct().count()
    if n_distinct_profiles < 2:
        return profiles.drop("profile").selectExpr("*", "0 AS regime", "0D AS distance")

    points = profiles.withColumn("features", array_to_vector(col("profile")))
    k_means = KMeans(
        k=min(n_regimes, n_distinct_profiles),
        initSteps=5,
        seed=SEED,
        predictionCol="regime",
    )
    model = k_means.fit(points)
    centroids = lit([centroid.tolist() for centroid in model.clusterCenters()])
    squared_diffs = zip_with(
        "profile", get(centroids, "regime"), lambda a, b: (a - b) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return (
        model.transform(points)
        .withColumn("distance", distance)
        .drop("profile", "features")
    )
