"""Running aggregates over series that are too large for a single task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from emberline.workspace import materialize


class RunningAggregate(NamedTuple):
    """An aggregate function and a function that merges its earlier and later partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = RunningAggregate(F.sum, lambda acc, x: coalesce(acc, lit(0)) + x)
MAX = RunningAggregate(F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    series_keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add ``running_<column>``: each column's aggregate over its series through the current row.

    A plain window would sort an entire series in one task. Instead, rows are range-partitioned into
    slices, each slice is scanned independently, and only the per-slice totals are carried forward.
    ``order_by`` must be unique within a series.
    """
    sliced_df = materialize(
        df.repartitionByRange(*series_keys, *order_by).withColumn(
            "slice", struct(*series_keys, spark_partition_id().alias("number"))
        )
    )
    slice_totals = sliced_df.groupBy("slice").agg(
        *(spec.aggregate(name).alias(name) for name, spec in aggregates.items())
    )
    preceding_slices_window = (
        Window.partitionBy(*(f"slice.{name}" for name in series_keys))
        .orderBy("slice.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_columns = {
        f"carried_{name}": spec.aggregate(name).over(preceding_slices_window)
        for name, spec in aggregates.items()
    }
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_columns = {
        f"running_{name}": spec.combine(
            col(f"carried_{name}"), spec.aggregate(name).over(running_window)
        )
        for name, spec in aggregates.items()
    }
    return (
        sliced_df.join(
            slice_totals.withColumns(carried_columns).drop(*aggregates), "slice"
        )
        .withColumns(running_columns)
        .drop("slice", *carried_columns)
    )
