"""Helpers for measuring the I/O of Spark jobs."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession


def measure_bytes_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of bytes it reads from files."""

    def get_total_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    baseline = get_total_bytes_read()
    job()
    return get_total_bytes_read() - baseline


def measure_bytes_written(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of bytes it writes to tables, staging data and checkpoints."""

    def get_total_bytes_written() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesWritten() for stats in fs_stats)

    baseline = get_total_bytes_written()
    job()
    return get_total_bytes_written() - baseline


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter
