"""JSON Lines reader and writer, for systems that do not read Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import StructType

from emberline.operators.validation import with_finite_numbers
from emberline.sources.folders import escape_glob_path

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write one JSON object per row to a new folder, including null fields.

    JSON has no NaN or infinity, so these are written as null.
    """
    with_finite_numbers(df).write.options(**_JSON_OPTIONS).json(folder)


def read_json_lines(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines records, keeping each raw line in the ``json_line`` column."""
    lines_df = spark.read.text(escape_glob_path(folder))
    return lines_df.select(
        from_json("value", schema, _JSON_OPTIONS).alias("record"),
        col("value").alias("json_line"),
    ).select("record.*", "json_line")
