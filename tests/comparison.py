"""Helpers for order-independent result comparison with floating-point tolerance."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "hotspots",
    "export_lines",
    "weather_readings",
    "fire_records",
    "record_changes",
)


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in TABLES:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                conn.read_parquet(str(path)).create_view(table)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _columns(actual_table) == _columns(
        expected_table
    ), f"{_columns(actual_table)} are not {_columns(expected_table)}"
    assert_same_rows(to_tuples(actual_table), to_tuples(expected_table))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    """Sort by non-float values first, so that floating-point error does not misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        f"{round(value + 1.234e-7, 5) + 0.0}"
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, rounded_floats


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted
