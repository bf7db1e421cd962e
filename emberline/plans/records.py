"""Jobs that maintain tables of audited records. Records are never hard-deleted."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from emberline.operators.audit import with_audit_columns
from emberline.operators.change_replay import replayed_records
from emberline.operators.joins import lookup_join
from emberline.sources.folders import Folder, escape_glob_path
from emberline.sources.tables import TableLayout, Table
from emberline.workspace import stage

# Takes the current records and a change feed, and returns the changed records.
ChangeRule = Callable[[DataFrame, DataFrame], DataFrame]


def open_records_table(records_df: DataFrame, table_path: str) -> Table:
    """Open a records table, initializing it from ``records_df`` if it is new."""
    table = Table.create(
        records_df.sparkSession, table_path, _build_records_layout(records_df)
    )
    if table.is_new():
        table.replace(records_df)
    return table


def insert_records(
    df: DataFrame,
    table_path: str,
    actor: str | None = None,
    now: datetime | None = None,
) -> Table:
    """Insert rows as new records created by ``actor`` at ``now`` (default: current UTC time)."""
    records_df = with_audit_columns(
        df, now or datetime.now(UTC).replace(tzinfo=None), actor
    )
    table = Table.create(df.sparkSession, table_path, _build_records_layout(records_df))
    table.upsert(records_df)
    return table


def apply_change_feed(
    table: Table,
    changes_df: DataFrame,
    feed_name: str,
    rule: ChangeRule = replayed_records,
) -> None:
    """Incrementally apply a named change feed, skipping changes that were already applied.

    Each batch's ``change_id`` values are written to a receipt alongside the table. A receipt takes
    effect only once the upsert's commit references it, so the update is atomic and a restart never
    applies a change twice.
    """
    spark = changes_df.sparkSession
    feed_id = uuid.uuid5(uuid.NAMESPACE_URL, feed_name).hex
    receipts_folder = Folder(spark, f"{table.path}/receipts/{feed_id}")
    if receipts_folder.count("source_file=*/part-*"):
        receipts_df = spark.read.schema("change_id bigint, source_file string").parquet(
            escape_glob_path(receipts_folder.path)
        )
        applied_df = lookup_join(
            receipts_df, table.finished_files(), ["source_file"], "left_semi"
        )
        changes_df = stage(changes_df.join(applied_df, "change_id", "left_anti"))
        if changes_df.isEmpty():
            return
    receipt_name = f"receipt-{uuid.uuid4().hex}"
    change_ids_df = changes_df.selectExpr("bigint(change_id) AS change_id")
    change_ids_df.write.parquet(receipts_folder.child(f"source_file={receipt_name}"))
    table.upsert(rule(table.read(), changes_df), source_files=[receipt_name])


def _build_records_layout(records_df: DataFrame) -> TableLayout:
    return TableLayout(dict(records_df.dtypes), key=["id"])
