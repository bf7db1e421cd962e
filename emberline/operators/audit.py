"""Operations on records with an id, audit columns and a soft-delete flag.

A record's payload is every column not in ``AUDIT_TYPES``. Changes arrive as a change feed with the
``CHANGE_TYPES`` columns and a payload. The functions that apply changes return only the modified
records, ready to be upserted.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, min_by, struct, when

from emberline.functions.times import timestamp_literal

AUDIT_TYPES = {
    "id": "string",
    "created_at": "timestamp_ntz",
    "created_by": "string",
    "updated_at": "timestamp_ntz",
    "updated_by": "string",
    "deleted_at": "timestamp_ntz",
    "deleted_by": "string",
    "is_deleted": "boolean",
}
CHANGE_TYPES = {
    "change_id": "bigint",
    "record_id": "string",
    "change_kind": "string",
    "changed_at": "timestamp_ntz",
    "actor": "string",
}


def payload_columns(records: DataFrame) -> list[str]:
    """Return the names of the non-audit columns, which an update overwrites."""
    return [name for name in records.columns if name not in AUDIT_TYPES]


def change_order() -> Column:
    """Return the sort key that orders a record's changes."""
    return struct("changed_at", "change_id")


def soft_delete_columns() -> dict[str, Column]:
    """Return the soft-delete column expressions for a delete or restore change."""
    is_delete = expr("change_kind = 'delete'")
    return {
        "deleted_at": when(is_delete, col("changed_at")),
        "deleted_by": when(is_delete, col("actor")),
        "is_deleted": is_delete,
    }


def creation_audit_columns(timestamp: Column, actor: Column) -> dict[str, Column]:
    """Return the audit column expressions for a new record, excluding the id."""
    return {
        "created_at": timestamp,
        "created_by": actor,
        "updated_at": timestamp,
        "updated_by": expr("CAST(NULL AS string)"),
        "deleted_at": expr("CAST(NULL AS timestamp_ntz)"),
        "deleted_by": expr("CAST(NULL AS string)"),
        "is_deleted": lit(False),
    }


def with_audit_columns(
    df: DataFrame, now: datetime, actor: str | None = None
) -> DataFrame:
    """Add audit columns and random UUIDs. Write the result out before relying on the ids."""
    audit_columns = creation_audit_columns(
        timestamp_literal(now), lit(actor).cast("string")
    )
    return df.withColumns({"id": expr("uuid()"), **audit_columns})


def filter_active(records: DataFrame) -> DataFrame:
    """Filter out soft-deleted records, based only on ``is_deleted``."""
    return records.filter("NOT is_deleted")


def updated_records(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite each record's entire payload with that of its latest update."""
    payload = {name: col(name) for name in payload_columns(records)}
    return _assign(records, changes.filter("change_kind = 'update'"), payload, max_by)


def deleted_records(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Soft-delete each record using its latest delete, even if it is already deleted."""
    return _assign(
        records, changes.filter("change_kind = 'delete'"), soft_delete_columns(), max_by
    )


def restored_records(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Restore each soft-deleted record using its earliest restore; later ones are no-ops."""
    return _assign(
        records,
        changes.filter("change_kind = 'restore'"),
        soft_delete_columns(),
        min_by,
    )


def _assign(
    records: DataFrame,
    changes: DataFrame,
    assignments: Mapping[str, Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply one change per record and set ``updated_at``, skipping no-op changes."""
    new_values = struct(
        *(value.alias(name) for name, value in assignments.items())
    ).alias("wanted")
    selected_changes = changes.groupBy(col("record_id").alias("id")).agg(
        agg_func(struct(new_values, "changed_at"), change_order()).alias("request")
    )
    return (
        records.join(selected_changes, "id")
        .filter(~struct(*assignments).eqNullSafe(col("request.wanted")))
        .withColumns({name: col(f"request.wanted.{name}") for name in assignments})
        .withColumn("updated_at", col("request.changed_at"))
        .select(*records.columns)
    )
