"""Feature engineering for the daily panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from emberline.functions.values import ZERO_RANGE_TOLERANCE
from emberline.operators.joins import lookup_join
from emberline.operators.panel import PANEL_TYPES
from emberline.operators.partitioning import repartition_by_keys
from emberline.operators.windows import (
    ROLLING_COLUMNS,
    SERIES_KEY,
    with_trailing_features,
)
from emberline.schema import COORDINATE_COLUMNS

POINT_FEATURE_TYPES = {
    "ano": "int",
    "mes": "int",
    "dia": "int",
    "diaano": "int",
    "mes_sin": "double",
    "mes_cos": "double",
    "diaano_sin": "double",
    "diaano_cos": "double",
    "riscofogo_x_diasemchuva": "double",
    "riscofogo_squared": "double",
    "diasemchuva_squared": "double",
    "latitude_norm": "double",
    "longitude_norm": "double",
}
FEATURE_TYPES = (
    PANEL_TYPES | POINT_FEATURE_TYPES | dict.fromkeys(ROLLING_COLUMNS, "double")
)


def with_calendar_features(df: DataFrame, year_length: float = 365) -> DataFrame:
    """Add the date parts of ``data`` and cyclical encodings of the month and day of year.

    The sine/cosine encoding makes December adjacent to January. With the default ``year_length``,
    day 366 of a leap year is encoded the same as day 1.
    """
    return df.selectExpr(
        "*",
        "year(data) AS ano",
        "month(data) AS mes",
        "day(data) AS dia",
        "dayofyear(data) AS diaano",
        "sin(2 * pi() * month(data) / 12) AS mes_sin",
        "cos(2 * pi() * month(data) / 12) AS mes_cos",
        f"sin(2 * pi() * dayofyear(data) / {year_length}) AS diaano_sin",
        f"cos(2 * pi() * dayofyear(data) / {year_length}) AS diaano_cos",
    )


def with_polynomial_features(panel: DataFrame) -> DataFrame:
    """Add the interaction and squared terms of fire risk and days without rain."""
    return panel.selectExpr(
        "*",
        "riscofogo * diasemchuva AS riscofogo_x_diasemchuva",
        "pow(riscofogo, 2) AS riscofogo_squared",
        "pow(diasemchuva, 2) AS diasemchuva_squared",
    )


def compute_coordinate_bounds(panel: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the min/max coordinates as a ``bounds`` struct, globally or grouped by ``scope``."""
    min_max_sql = ", ".join(
        f"min({name}) {name}_min, max({name}) {name}_max" for name in COORDINATE_COLUMNS
    )
    return panel.groupBy(*scope).agg(expr(f"struct({min_max_sql}) AS bounds"))


def with_scaled_position(panel: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add min-max scaled coordinates, where 0 is the lower bound and 1 is the upper bound.

    ``bounds`` comes from :func:`compute_coordinate_bounds`. A zero range yields null.
    """
    scope = [name for name in bounds.columns if name != "bounds"]
    if scope:
        panel_with_bounds = lookup_join(panel, bounds, scope)
    else:
        panel_with_bounds = panel.withColumn("bounds", bounds.scalar())
    scaled_columns = {
        f"{name}_norm": _min_max_scale(name) for name in COORDINATE_COLUMNS
    }
    return panel_with_bounds.withColumns(scaled_columns).drop("bounds")


def _min_max_scale(name: str) -> Column:
    low = f"bounds.{name}_min"
    high = f"bounds.{name}_max"
    return expr(
        f"if({high} - {low} < {ZERO_RANGE_TOLERANCE}, NULL, ({name} - {low}) / ({high} - {low}))"
    )


def with_point_features(panel: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add the 13 row-level features, which need no window over the series."""
    return with_scaled_position(
        with_polynomial_features(with_calendar_features(panel)), bounds
    )


def engineer_features(
    panel: DataFrame, scope: Sequence[str] = (), series_keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add all 22 features, computing bounds and windows separately for each ``scope`` group.

    The panel is read twice, so materialize it first.
    """
    series_keys = (*scope, *series_keys)
    windowed = with_trailing_features(
        repartition_by_keys(panel, *series_keys), series=series_keys
    )
    features = with_point_features(windowed, compute_coordinate_bounds(panel, scope))
    return features.select(*panel.columns, *POINT_FEATURE_TYPES, *ROLLING_COLUMNS)
