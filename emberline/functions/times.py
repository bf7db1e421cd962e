"""Detection timestamp helpers. Values are naive UTC, so the session time zone never shifts them."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, trunc, when

# The two formats found in exports: yyyy/MM/dd HH:mm:ss and yyyy-MM-dd HH:mm:ss.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}([/-])\d\d\1\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(name: str) -> Column:
    """Parse a detection timestamp; return null for unsupported formats or invalid values."""
    parsed = expr(f"try_cast(replace({name}, '/', '-') AS timestamp_ntz)")
    return when(col(name).rlike(_TIMESTAMP_PATTERN), parsed)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")
