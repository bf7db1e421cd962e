"""Column expressions for handling missing, faulty and non-finite numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from emberline.schema import FAULT_SENTINEL

COMPARISON_DECIMALS = 6

# A column whose range is below this tolerance is treated as constant.
ZERO_RANGE_TOLERANCE = 1e-9


def is_finite(name: str) -> Column:
    """Check that a value is neither NaN nor infinite, in a form that allows Parquet pushdown."""
    return expr(f"{name} > double('-inf') AND {name} < double('inf')")


def is_usable(name: str) -> Column:
    """Check that a reading is finite and non-negative. Spark orders NaN above infinity."""
    return expr(f"{name} >= 0 AND {name} < double('inf')")


def is_faulty(name: str) -> Column:
    """Check whether a reading equals the fault sentinel; never returns null."""
    return expr(f"{name} <=> {FAULT_SENTINEL}")


def nullify_non_finite(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(name), col(name))


def usable(name: str) -> Column:
    """Replace negative and non-finite readings with null."""
    return when(is_usable(name), col(name))


def nullify_fault_code(name: str) -> Column:
    """Replace the fault sentinel with null so that aggregates skip it."""
    return expr(f"nullif({name}, {FAULT_SENTINEL})")


def round_for_comparison(total: Column | str) -> Column:
    """Round a floating-point sum so that summation order cannot affect a comparison."""
    return F.round(total, COMPARISON_DECIMALS)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
