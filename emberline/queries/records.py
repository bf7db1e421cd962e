"""Queries that insert, update, soft-delete, restore and export audited records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import audit
from emberline.operators.change_replay import replayed_records
from emberline.plans.records import (
    ChangeRule,
    insert_records,
    apply_change_feed,
    open_records_table,
)
from emberline.queries import inputs
from emberline.schema import DETECTION_TYPES
from emberline.sources.json_lines import read_json_lines, write_json_lines
from emberline.workspace import new_folder

# Audit actor and timestamp for inserted records. Both are fixed to keep the result deterministic.
LOAD_ACTOR = "loader"
LOAD_TIME = datetime(2025, 2, 1)


def stamp_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert every detection as an audited record and return its audit columns."""
    detections_df = inputs.hotspots(spark, data_dir).select(
        "hotspot_id", *DETECTION_TYPES
    )
    table = insert_records(
        detections_df, new_folder(spark, "records"), LOAD_ACTOR, LOAD_TIME
    )
    return table.read().select("hotspot_id", *audit.AUDIT_TYPES)


def update_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply payload updates, setting ``updated_at`` only on records that changed."""
    return _apply_changes_and_read(spark, data_dir, audit.updated_records)


def soft_delete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delete requests by marking records as deleted, without removing any rows."""
    return _apply_changes_and_read(spark, data_dir, audit.deleted_records)


def restore_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply restore requests to soft-deleted records."""
    return _apply_changes_and_read(spark, data_dir, audit.restored_records)


def apply_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change feed (inserts, updates, deletes and restores) into the records."""
    return _apply_changes_and_read(spark, data_dir, replayed_records)


def active_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that are not soft-deleted."""
    records_df = inputs.fire_records(spark, data_dir)
    return audit.filter_active(records_df).select(
        "id", *audit.payload_columns(records_df), "created_at", "updated_at"
    )


def export_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records as JSON Lines and read them back."""
    records_df = inputs.fire_records(spark, data_dir)
    folder = new_folder(spark, "records-json")
    write_json_lines(records_df, folder)
    return read_json_lines(spark, folder, records_df.schema)


def _apply_changes_and_read(
    spark: SparkSession, data_dir: str, rule: ChangeRule
) -> DataFrame:
    table = open_records_table(
        inputs.fire_records(spark, data_dir), new_folder(spark, "records")
    )
    apply_change_feed(
        table, inputs.record_changes(spark, data_dir), "record_changes", rule
    )
    return table.read()
