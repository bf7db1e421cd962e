"""Partitioning for stages that are compute-heavy relative to their input size."""

from pyspark.sql import DataFrame


def repartition_by_keys(materialized_df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into the current partition count or the core count, if larger.

    Spark coalesces shuffle partitions by byte size, which leaves too few tasks when small rows
    each explode into many or trigger an expensive search. An explicit count is not coalesced.
    """
    num_cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return materialized_df.repartition(
        max(materialized_df.rdd.getNumPartitions(), num_cores), *keys
    )
