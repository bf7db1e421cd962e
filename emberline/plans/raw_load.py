"""Load CSV exports into the raw detection table, ingesting each file exactly once.

Exports are loaded in batches. A batch's rows and file names are committed atomically, so a failure
cannot leave a file partially loaded, or loaded but unrecorded. Reruns skip the recorded files.
"""

import logging
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from emberline.functions.times import month_start
from emberline.operators.export_checks import with_failed_checks
from emberline.operators.validation import with_detection_time
from emberline.schema import DETECTION_TYPES
from emberline.sources.exports import LINE_POSITION_TYPE, Exports, list_exports
from emberline.sources.tables import TableLayout, Table
from emberline.workspace import stage

logger = logging.getLogger(__name__)

FILES_PER_COMMIT = 10_000

RAW_LAYOUT = TableLayout(
    {
        "source_file": "string",
        **DETECTION_TYPES,
        "line_position": LINE_POSITION_TYPE,
        "month_start": "date",
    },
    partition_by=["month_start"],
)
LINE_QUARANTINE_LAYOUT = TableLayout(
    {"source_file": "string", "line_text": "string", "failed": "string"}
)


class TableSummary(NamedTuple):
    """A table's row count, column count and preview rows."""

    rows: int
    columns: int
    preview: list[Row]


def load_exports(
    spark: SparkSession,
    folder: str,
    table_path: str,
    files_per_commit: int = FILES_PER_COMMIT,
    stop_after_files: int | None = None,
) -> Table:
    """Append every data line of the folder's new exports, unfiltered, to the raw table.

    ``stop_after_files`` limits how many files this run loads; the rest are left for the next run.
    """
    table = Table.create(spark, table_path, RAW_LAYOUT)
    for file_names, exports in iter_pending_exports(
        spark, folder, table, files_per_commit, stop_after_files
    ):
        table.append(
            repartition_by_detection_month(exports.detections()),
            source_files=file_names,
        )
        logger.info("Stored %d exports, up to %s", len(file_names), file_names[-1])
    return table


def load_checked_exports(
    spark: SparkSession, folder: str, table_path: str, quarantine_path: str
) -> tuple[Table, Table]:
    """Load the lines that pass schema validation and quarantine the rest."""
    table = Table.create(spark, table_path, RAW_LAYOUT)
    quarantine = Table.create(spark, quarantine_path, LINE_QUARANTINE_LAYOUT)
    for file_names, exports in iter_pending_exports(spark, folder, table):
        checked_df = stage(
            with_failed_checks(exports.parsed()).selectExpr(
                "source_file",
                "line_position",
                *DETECTION_TYPES,
                "failed",
                "if(failed IS NULL, NULL, line_text) AS line_text",
            )
        )
        append_new_files(
            quarantine, checked_df.filter("failed IS NOT NULL"), file_names
        )
        table.append(
            repartition_by_detection_month(checked_df.filter("failed IS NULL")),
            source_files=file_names,
        )
    return table, quarantine


def iter_pending_exports(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_commit: int = FILES_PER_COMMIT,
    stop_after_files: int | None = None,
) -> Iterator[tuple[list[str], Exports]]:
    """Yield batches of the folder's exports that have not yet been committed to the table."""
    files = list_exports(spark, folder)
    pending_files = table.unfinished(files)[:stop_after_files]
    for batch in batched(pending_files, files_per_commit):
        yield list(batch), Exports.from_listing(
            spark, folder, {name: files[name] for name in batch}
        )


def append_new_files(table: Table, df: DataFrame, file_names: list[str]) -> None:
    """Append to an auxiliary table, skipping files already committed by an interrupted run."""
    pending_files = table.unfinished(file_names)
    if len(pending_files) < len(file_names):
        df = df.filter(df["source_file"].isin(pending_files))
    table.append(df, source_files=pending_files)


def repartition_by_detection_month(detections_df: DataFrame) -> DataFrame:
    """Add the ``month_start`` partition column, which is null for unparseable timestamps.

    Rows are rebalanced by month into evenly sized partitions to avoid writing many small files.
    """
    dated_df = with_detection_time(detections_df).withColumn(
        "month_start", month_start("data")
    )
    return dated_df.hint("rebalance", "month_start")


def build_load_report(table: Table) -> DataFrame:
    """Return the stored row count and the number of recorded loads for each source file."""
    load_counts_df = table.finished_files().groupBy("source_file").count()
    row_counts_df = table.read().groupBy("source_file").count()
    return (
        row_counts_df.toDF("source_file", "stored_rows")
        .join(load_counts_df.toDF("source_file", "times_loaded"), "source_file", "full")
        .fillna(0)
    )


def summarize_table(df: DataFrame, preview_rows: int = 5) -> TableSummary:
    """Log and return a table's row count, column count and preview rows."""
    summary = TableSummary(df.count(), len(df.columns), df.take(preview_rows))
    logger.info("%d rows in %d columns, such as %s", *summary)
    return summary
