"""Identify the stored rows affected by an incremental batch of detections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, collect_set

from emberline.functions.times import month_start
from emberline.operators.joins import LookupTable, lookup_join
from emberline.operators.windows import ROLLING_FEATURES, with_trailing_features
from emberline.schema import DAY_KEY

_MAX_FILTER_NAMES = 100


class AffectedDays:
    """The distinct municipality-days in a batch of new rows."""

    def __init__(self, new_rows: DataFrame) -> None:
        self._days = LookupTable(new_rows.select(*DAY_KEY).dropna().distinct(), DAY_KEY)

    def select(self, stored: DataFrame) -> DataFrame:
        """Return the rows of the affected days, pruning ``month_start`` partitions if present."""
        if "month_start" in stored.columns:
            months = self._days.table.select(collect_set(month_start("data"))).first()[
                0
            ]
            stored = stored.filter(col("month_start").isin(months))
        return self._days.attach_to(stored, "left_semi")

    def exclude(self, stored: DataFrame) -> DataFrame:
        """Return the rows outside the affected days."""
        return self._days.attach_to(stored, "left_anti")

    def select_series(self, stored: DataFrame) -> DataFrame:
        """Return all rows of the affected municipalities.

        A short list of names is pushed down as a predicate, so the scan can skip row groups.
        """
        municipalities = self._days.table.select("municipio").distinct()
        names = [row.municipio for row in municipalities.take(_MAX_FILTER_NAMES + 1)]
        if len(names) <= _MAX_FILTER_NAMES:
            return stored.filter(col("municipio").isin(names))
        return lookup_join(stored, municipalities, ["municipio"], "left_semi")

    def revise_windows(self, stored: DataFrame, new_days: DataFrame) -> DataFrame:
        """Compute trailing features for the new rows and stored rows whose windows include them."""
        existing_days = self.exclude(self.select_series(stored)).select(
            *new_days.columns
        )
        series = existing_days.selectExpr("*", "false AS is_new").union(
            new_days.selectExpr("*", "true")
        )
        max_window_size = max(feature.size for feature in ROLLING_FEATURES)
        lookback_window = (
            Window.partitionBy("municipio")
            .orderBy("data")
            .rowsBetween(1 - max_window_size, 0)
        )
        flagged = series.withColumn(
            "is_affected", bool_or("is_new").over(lookback_window)
        )
        return (
            with_trailing_features(flagged)
            .filter("is_affected")
            .drop("is_new", "is_affected")
        )
