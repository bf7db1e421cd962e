"""Build the daily panel: one row per day and location with detections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from emberline.functions.geo import grid_index, has_valid_coordinates
from emberline.functions.risk import risk_class
from emberline.functions.values import nullify_fault_code
from emberline.schema import DAY_KEY

DAILY_VALUE_TYPES = {
    "frp": "double",
    "riscofogo": "double",
    "diasemchuva": "int",
    "precipitacao": "double",
    "latitude": "double",
    "longitude": "double",
}
PANEL_TYPES = {
    "data": "date",
    "municipio": "string",
    **DAILY_VALUE_TYPES,
    "categoria_risco": "string",
}

_MEAN_COLUMNS = ("riscofogo", "precipitacao", "latitude", "longitude")


def summarize_days(
    detections: DataFrame, keys: Sequence[str] = DAY_KEY, **extra_aggregates: Column
) -> DataFrame:
    """Aggregate detections into daily values and a detection count, keeping every group.

    Fire radiative power (FRP) is summed, days without rain take the maximum, and the other values
    are averaged. Faulty weather readings are ignored. FRP is summed as is, so validate or repair
    it first.
    """
    return detections.groupBy(*keys).agg(
        expr("coalesce(sum(frp), 0) AS frp"),
        avg(nullify_fault_code("riscofogo")).alias("riscofogo"),
        F.max(nullify_fault_code("diasemchuva")).alias("diasemchuva"),
        avg(nullify_fault_code("precipitacao")).alias("precipitacao"),
        expr("avg(latitude) AS latitude"),
        expr("avg(longitude) AS longitude"),
        expr("count(*) AS detections"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def combine_summaries(summaries: DataFrame, keys: Sequence[str] = DAY_KEY) -> DataFrame:
    """Merge partial :func:`summarize_days` results that cover disjoint detections of a day."""
    return summaries.groupBy(*keys).agg(
        F.sum("frp").alias("frp"),
        F.max("diasemchuva").alias("diasemchuva"),
        *(
            expr(f"sum({name} * detections) / sum(detections) AS {name}")
            for name in _MEAN_COLUMNS
        ),
        F.sum("detections").alias("detections"),
    )


def label_days(summaries: DataFrame, keys: Sequence[str] = DAY_KEY) -> DataFrame:
    """Drop summaries with a missing key or value, and add the ``categoria_risco`` label."""
    complete_df = summaries.dropna(subset=[*keys, *DAILY_VALUE_TYPES])
    return complete_df.withColumn("categoria_risco", risk_class("frp"))


def build_daily_panel(
    detections: DataFrame, keys: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Build the labelled panel. Add ``estado`` to the keys to separate same-name municipalities."""
    labelled_df = label_days(summarize_days(detections, keys), keys)
    return labelled_df.select(*keys, *DAILY_VALUE_TYPES, "categoria_risco")


def build_grid_panel(detections: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Build the labelled panel by grid cell instead of by municipality."""
    keys = ("data", "cell_y", "cell_x")
    gridded_df = detections.filter(has_valid_coordinates()).withColumns(
        {
            "cell_y": grid_index("latitude", cells_per_degree),
            "cell_x": grid_index("longitude", cells_per_degree),
        }
    )
    return label_days(summarize_days(gridded_df, keys), keys).select(
        *keys,
        "detections",
        "frp",
        "riscofogo",
        "diasemchuva",
        "precipitacao",
        "categoria_risco",
    )


def aggregate_daily_activity(
    detections: DataFrame, keys: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Count valid detections and sum their FRP, without reading the other value columns."""
    return (
        detections.filter("municipio IS NOT NULL")
        .groupBy(*keys)
        .agg(count("*").alias("detections"), F.sum("frp").alias("frp"))
    )
