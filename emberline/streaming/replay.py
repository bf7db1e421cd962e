"""Replay historical data through a streaming job for backfills or testing.

The data is split into several deliveries. The job starts once per delivery and stops after
processing all available input, as it would in a scheduled run.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, least, lit, width_bucket
from pyspark.sql.streaming import DataStreamWriter

from emberline.sources.folders import Folder, escape_glob_path
from emberline.sources.line_archive import unpack_exports

DEFAULT_NUM_DELIVERIES = 3


def replay_rows(
    history_df: DataFrame,
    arrival_col: Column,
    folder: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Stream all rows through a job, split into equal-width ranges of numeric ``arrival_col``."""
    spark = history_df.sparkSession
    staging_dir = Folder(spark, f"{folder}/waiting")
    input_dir = Folder(spark, f"{folder}/inbox")
    if escape_glob_path(input_dir.path) != input_dir.path:
        raise ValueError(
            f"Spark's file stream would repeat files under the wildcards in {folder}"
        )
    min_arrival, max_arrival = history_df.select(
        F.min(arrival_col), F.max(arrival_col)
    ).first()
    bucket_col = width_bucket(
        arrival_col, lit(min_arrival or 0), lit(max_arrival or 0), num_deliveries
    )
    delivery_col = least(bucket_col, lit(num_deliveries))
    delivery_ids = sorted(history_df.select(collect_set(delivery_col)).first()[0])
    dir_names = [f"delivery={delivery_id:05d}" for delivery_id in delivery_ids]
    # Write each delivery separately: a partitioned write would buffer and sort each task's rows.
    for delivery_id, dir_name in zip(delivery_ids, dir_names):
        history_df.filter(delivery_col == delivery_id).write.parquet(
            staging_dir.child(dir_name)
        )

    input_dir.create()
    reader = spark.readStream.schema(history_df.schema).option(
        "recursiveFileLookup", True
    )
    writer = build_writer(reader.parquet(input_dir.path))
    _deliver_and_process(batched(dir_names, 1), staging_dir, input_dir, writer)


def replay_exports(
    archive_df: DataFrame,
    folder: str,
    build_writer: Callable[[str], DataStreamWriter],
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Unpack archived export lines and move the files into a job's input directory in batches.

    The first delivery is moved into place before ``build_writer`` is called.
    """
    spark = archive_df.sparkSession
    staging_dir = Folder(spark, f"{folder}/waiting")
    input_dir = Folder(spark, f"{folder}/inbox")
    file_names = unpack_exports(archive_df, staging_dir.path)
    input_dir.create()
    deliveries = batched(
        file_names, max(1, math.ceil(len(file_names) / num_deliveries))
    )
    for name in next(deliveries, ()):
        staging_dir.move(name, input_dir.child(name))
    _deliver_and_process(
        [(), *deliveries], staging_dir, input_dir, build_writer(input_dir.path)
    )


def _deliver_and_process(
    deliveries: Iterable[Sequence[str]],
    staging_dir: Folder,
    input_dir: Folder,
    writer: DataStreamWriter,
) -> None:
    for delivery in deliveries:
        for name in delivery:
            staging_dir.move(name, input_dir.child(name))
        writer.trigger(availableNow=True).start().awaitTermination()
