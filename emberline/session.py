"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Delete intermediate checkpoints once their DataFrames are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming jobs and model tuning reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("emberline").config(
        map=_SPARK_CONFIG | dict(overrides or {})
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
