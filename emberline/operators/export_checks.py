"""Data quality checks for CSV exports before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    nullif,
    posexplode,
    try_element_at,
    when,
)

from emberline.functions.csv_fields import (
    is_integer_string,
    parse_double,
    nullify_missing,
)
from emberline.functions.times import parse_timestamp
from emberline.functions.values import is_finite
from emberline.schema import COORDINATE_COLUMNS, MEASURE_COLUMNS


def with_failed_checks(parsed_lines: DataFrame) -> DataFrame:
    """Add ``failed``: a comma-separated list of the line's failed checks, or null if all pass.

    A line whose field count differs from its header's fails only ``field_count``, since its values
    may be misaligned. Otherwise, each non-null value that cannot be parsed as its column's type is
    reported under the column's name.
    """
    parsed_values = {
        name: col(name) for name in (*MEASURE_COLUMNS, *COORDINATE_COLUMNS)
    }
    parsed_values["datahora"] = parse_timestamp("datahora")
    type_errors = (
        when(isnotnull(f"text_{name}") & parsed_values[name].isNull(), name)
        for name in sorted(parsed_values)
    )
    failed_checks = when(expr("size(fields) != header_width"), "field_count").otherwise(
        concat_ws(",", *type_errors)
    )
    return parsed_lines.withColumn("failed", nullif(failed_checks, lit("")))


def infer_column_types(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the type of each export's columns (integer, float or text) from all of their values.

    Integer columns are not nullable, so integers with missing values are inferred as float.
    """
    values = (
        lines.select(
            "source_file",
            "fields",
            expr("explode(sequence(1, header_width)) column_no"),
        )
        .withColumn("value", try_element_at("fields", "column_no"))
        .withColumn("value", nullify_missing("value"))
        .withColumn("number", parse_double("value"))
    )
    counts = values.groupBy("source_file", "column_no").agg(
        count("*").alias("lines"),
        count("value").alias("filled"),
        count_if(is_integer_string("value")).alias("integers"),
        count_if(is_finite("number")).alias("numbers"),
    )
    header_columns = (
        headers.select(
            "source_file", posexplode("column_names").alias("index", "column_name")
        )
        .selectExpr("source_file", "index + 1 AS column_no", "column_name")
        .distinct()
    )
    return header_columns.join(counts, ["source_file", "column_no"], "left").selectExpr(
        "source_file",
        "column_no",
        "column_name",
        "coalesce(lines - filled, 0) AS missing_values",
        "CASE WHEN integers = lines THEN 'integer' WHEN numbers = filled THEN 'float'"
        " ELSE 'text' END AS inferred_type",
    )
