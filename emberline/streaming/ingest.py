"""Streaming ingestion of new exports and routing of detections to valid and rejected tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from emberline.operators.validation import is_rejected, is_valid, with_detection_time
from emberline.plans.feature_tables import catch_up_features
from emberline.plans.raw_load import (
    FILES_PER_COMMIT,
    RAW_LAYOUT,
    load_exports,
    repartition_by_detection_month,
)
from emberline.sources.exports import Exports, list_arrived_exports, watch_exports
from emberline.sources.tables import MicroBatchId, TableLayout, Table
from emberline.streaming.batches import for_each_batch


def ingest_exports(
    spark: SparkSession,
    watched_folder: str,
    folder: str,
    files_per_batch: int = FILES_PER_COMMIT,
) -> DataStreamWriter:
    """Append each new export in a folder to the ``raw`` table. Exports must arrive atomically.

    The table tracks processed exports, so this job and the batch load never ingest one twice.
    """
    write_batch = _make_batch_writer(
        Table.create(spark, f"{folder}/raw", RAW_LAYOUT), watched_folder
    )
    return for_each_batch(
        watch_exports(spark, watched_folder, files_per_batch), folder, write_batch
    )


def maintain_features_from_exports(
    spark: SparkSession,
    watched_folder: str,
    raw_path: str,
    features_path: str,
    files_per_batch: int = FILES_PER_COMMIT,
) -> DataStreamWriter:
    """Backfill the raw and feature tables from a folder, and return a writer that updates them.

    The feature table tracks its processed files, so if a failure leaves it behind the raw table,
    it catches up on the next start or batch.
    """
    raw_table = load_exports(spark, watched_folder, raw_path)
    catch_up_features(raw_table, features_path)
    write_batch = _make_batch_writer(raw_table, watched_folder)

    def write_batch_and_refresh_features(
        paths_df: DataFrame, batch_id: MicroBatchId
    ) -> None:
        write_batch(paths_df, batch_id)
        catch_up_features(raw_table, features_path)

    paths_stream = watch_exports(spark, watched_folder, files_per_batch)
    return for_each_batch(paths_stream, features_path, write_batch_and_refresh_features)


def route_detections(detections: DataFrame, folder: str) -> DataStreamWriter:
    """Append each full detection row, with its parsed timestamp, to ``valid`` or ``rejected``."""
    timestamped_df = with_detection_time(detections)
    layout = TableLayout(dict(timestamped_df.dtypes))
    valid_table = Table.create(detections.sparkSession, f"{folder}/valid", layout)
    rejected_table = Table.create(detections.sparkSession, f"{folder}/rejected", layout)

    def write_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        valid_table.append(batch_df.filter(is_valid()), batch=batch_id)
        rejected_table.append(batch_df.filter(is_rejected()), batch=batch_id)

    return for_each_batch(timestamped_df, folder, write_batch)


def _make_batch_writer(
    raw_table: Table, watched_folder: str
) -> Callable[[DataFrame, MicroBatchId], None]:
    """Build a handler that appends, in full, each unprocessed export in a micro-batch of paths."""

    def write_batch(paths_df: DataFrame, batch_id: MicroBatchId) -> None:
        spark = paths_df.sparkSession
        listing = list_arrived_exports(paths_df, watched_folder)
        if unprocessed := raw_table.unfinished(listing):
            exports = Exports.from_listing(
                spark, watched_folder, {name: listing[name] for name in unprocessed}
            )
            raw_table.append(
                repartition_by_detection_month(exports.detections()),
                source_files=unprocessed,
                batch=batch_id,
            )

    return write_batch
