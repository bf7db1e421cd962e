"""Validation rules for detections.

A detection is valid if it lies in the Brazilian Amazon, has a parseable timestamp, a satellite and
both coordinates, and all four measures are non-negative. NaN and infinities count as missing, and
string comparisons are exact. The predicates below expect the columns added by
:func:`with_detection_time`.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
)

from emberline.functions.times import parse_timestamp
from emberline.functions.values import (
    nullify_non_finite,
    is_faulty,
    is_finite,
    is_usable,
)
from emberline.schema import (
    BIOME,
    COORDINATE_COLUMNS,
    COUNTRY,
    DETECTION_TYPES,
    MEASURE_COLUMNS,
)


def with_detection_time(raw_df: DataFrame) -> DataFrame:
    """Add ``detected_at`` and its date ``data``; both are null if ``datahora`` cannot be parsed.

    Input without ``datahora``, such as merged detections, must already have ``detected_at``.
    """
    if "datahora" not in raw_df.columns:
        return raw_df.withColumn("data", to_date("detected_at"))
    # Spark would inline a plain expression into every filter that uses it and re-parse each time.
    # Wrapping it in a generator ensures it is evaluated only once.
    parsed_timestamp = explode(array(parse_timestamp("datahora")))
    return raw_df.withColumn("detected_at", parsed_timestamp).withColumn(
        "data", to_date("detected_at")
    )


def with_finite_numbers(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nullify_non_finite(name) for name in float_columns})


def normalize_detections(raw_df: DataFrame) -> DataFrame:
    """Parse the detection timestamp and replace non-finite numbers with null."""
    return with_finite_numbers(with_detection_time(raw_df))


def is_in_scope() -> Column:
    """Check that the detection is in the target country and biome."""
    return expr(f"pais = '{COUNTRY}' AND bioma = '{BIOME}'")


def has_valid_coordinates() -> Column:
    """Check that both coordinates are finite."""
    return reduce(operator.and_, map(is_finite, COORDINATE_COLUMNS))


def has_identity_columns() -> Column:
    """Check that the identifying columns are populated: timestamp, satellite and coordinates."""
    return (
        expr("detected_at IS NOT NULL AND satelite IS NOT NULL")
        & has_valid_coordinates()
    )


def is_complete() -> Column:
    """Check that all twelve detection columns are populated, whether or not they are valid."""
    conditions = (
        is_finite(name) if dtype == "double" else isnotnull(name)
        for name, dtype in DETECTION_TYPES.items()
    )
    return reduce(operator.and_, conditions)


def has_faulty_reading() -> Column:
    """Check that at least one measure holds the fault sentinel value."""
    return reduce(operator.or_, map(is_faulty, MEASURE_COLUMNS))


def is_valid() -> Column:
    """Check that the detection is valid. Null means invalid, so negate with :func:`is_rejected`."""
    return reduce(
        operator.and_,
        map(is_usable, MEASURE_COLUMNS),
        is_in_scope() & has_identity_columns(),
    )


def is_rejected() -> Column:
    """Check that the detection is invalid. The result is never null."""
    return ~coalesce(is_valid(), lit(False))


def is_repairable() -> Column:
    """Check that the detection fails validation only because of faulty readings."""
    usable_or_faulty = (is_usable(name) | is_faulty(name) for name in MEASURE_COLUMNS)
    return reduce(
        operator.and_,
        usable_or_faulty,
        has_faulty_reading() & is_in_scope() & has_identity_columns(),
    )


def filter_valid_detections(raw_df: DataFrame) -> DataFrame:
    """Return the valid detections with their parsed timestamp."""
    return with_detection_time(raw_df).filter(is_valid())


def filter_rejected_detections(raw_df: DataFrame) -> DataFrame:
    """Return the rejected detections, normalized."""
    return with_finite_numbers(with_detection_time(raw_df).filter(is_rejected()))


def build_rejection_flags() -> dict[str, Column]:
    """Return a non-null boolean column per rejection reason, for use on normalized rows."""
    required_columns = ("satelite", *COORDINATE_COLUMNS, *MEASURE_COLUMNS)
    non_sentinel_negatives = (
        (col(name) < 0) & ~is_faulty(name) for name in MEASURE_COLUMNS
    )
    return {
        "out_of_scope": ~coalesce(is_in_scope(), lit(False)),
        "bad_time": isnull("detected_at"),
        "missing_value": reduce(operator.or_, map(isnull, required_columns)),
        "faulty_reading": has_faulty_reading(),
        "negative_reading": coalesce(
            reduce(operator.or_, non_sentinel_negatives), lit(False)
        ),
    }
