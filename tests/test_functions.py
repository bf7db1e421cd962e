"""Edge-case tests for column expressions."""

import csv
from datetime import datetime
from itertools import product
from math import inf, nan

import pytest
from pyspark.sql.functions import col

from emberline.functions.csv_fields import parse_double, split_fields, to_exact_int
from emberline.functions.geo import grid_index, haversine_km
from emberline.functions.risk import risk_class
from emberline.functions.times import parse_timestamp
from emberline.functions.values import nullify_non_finite, usable, nullify_fault_code


def evaluate(spark, expression, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_evaluates_to(spark, expression, data_type, expected):
    assert evaluate(spark, expression, data_type, expected) == list(expected.values())


def test_parse_timestamp_accepts_only_valid_times_in_supported_formats(spark):
    # This time falls in a daylight saving gap in the test session's time zone.
    valid = dict.fromkeys(
        ["2017/10/15 00:30:00", "2017-10-15 00:30:00"], datetime(2017, 10, 15, 0, 30)
    )
    invalid = [
        None,
        "",
        "2023/02/29 10:00:00",
        "2024/08-01 10:00:00",
        "2024/8/1 10:00:00",
        "2024-08-01T10:00:00",
        "2024-08-01 24:00:00",
        "2024-08-01 10:00:60",
        "2024-08-01 10:00:00.5",
        " 2024-08-01 10:00:00",
        "2024-08-01 10:00:00\n",
        "0000/01/01 00:00:00",
    ]
    assert_evaluates_to(
        spark, parse_timestamp("value"), "string", valid | dict.fromkeys(invalid)
    )


def test_risk_class_lower_bounds_are_inclusive(spark):
    expected = {
        -989.0: "Baixo",
        99.99: "Baixo",
        99.9999999: "Médio",
        100.0: "Médio",
        499.99: "Médio",
        500.0: "Alto",
        inf: "Alto",
        None: None,
    }
    assert_evaluates_to(spark, risk_class("value"), "double", expected)


def test_invalid_values_are_replaced_with_null(spark):
    values = [1.5, 0.0, -1.0, -999.0, nan, inf, -inf, None]
    assert (
        evaluate(spark, nullify_non_finite("value"), "double", values)
        == [1.5, 0, -1, -999] + [None] * 4
    )
    assert evaluate(spark, usable("value"), "double", values) == [1.5, 0] + [None] * 6
    assert_evaluates_to(
        spark, nullify_fault_code("value"), "int", {3: 3, -1: -1, -999: None}
    )


def test_great_circle_distances(spark):
    point_pairs = [
        (0, 0, 0, 1),
        (0, 0, 0, 180),
        (0, 179, 0, -180),
        (90, 0, 90, 77),
        (0, None, 0, 1),
    ]
    df = spark.createDataFrame(point_pairs, "a int, b int, c int, d int")
    *distances, null_distance = (
        row[0] for row in df.select(haversine_km("a", "b", "c", "d")).collect()
    )
    assert distances == pytest.approx(
        [111.194927, 20015.086796, 111.194927, 0], abs=1e-6
    )
    assert null_distance is None


def test_grid_index_rounds_toward_negative_infinity(spark):
    assert_evaluates_to(
        spark, grid_index("value", 4), "double", {-0.25: -1, -0.01: -1, 0.0: 0, 0.25: 1}
    )


def test_split_fields_handles_csv_quoting(spark):
    expected = {
        "a,,c,": ["a", "", "c", ""],
        ',"a,b","c""d","",': ["", "a,b", 'c"d', "", ""],
        'a,"b,c': ["a", "b,c"],
        'a"b, "c",d\\': ['a"b', ' "c"', "d\\"],
    }
    assert_evaluates_to(spark, split_fields(col("value")), "string", expected)


def test_split_fields_matches_python_csv_reader_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    expected = {line: next(csv.reader([line])) for line in lines}
    assert_evaluates_to(spark, split_fields(col("value")), "string", expected)


def test_numeric_parsing_and_exact_int_conversion(spark):
    valid = {" -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01}
    invalid = ["1,5", "1d", "0x10", "Infinity", ".", "1e", "1 2", "três"]
    assert_evaluates_to(
        spark, parse_double("value"), "string", valid | dict.fromkeys(invalid)
    )
    assert_evaluates_to(
        spark,
        to_exact_int("value"),
        "double",
        {-999.0: -999, 3.5: None, 2.0**31: None, inf: None},
    )
