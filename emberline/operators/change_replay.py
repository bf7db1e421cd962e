"""Compute the result of replaying a change feed using aggregations.

Sequential replay would put a record's entire history in one task. However, a record has two
independent column groups, payload and soft-delete state, and every edit fully overwrites one of
them. A group's final value therefore comes from its last edit, and it was last modified by the
first edit in the final run of that value. Both can be computed with partial aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from emberline.operators.audit import (
    change_order,
    creation_audit_columns,
    payload_columns,
    soft_delete_columns,
)
from emberline.operators.joins import lookup_join
from emberline.workspace import materialize


def replayed_records(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the records created or modified by a feed of inserts, updates, deletes and restores.

    Changes apply in order of ``changed_at``, then ``change_id``, and duplicates apply once. Inserts
    of an existing id, edits of a missing id and unknown change kinds are ignored. ``updated_at`` is
    set to the time of the last change that modified the record.
    """
    payload_names = payload_columns(records)
    deletion_names = list(soft_delete_columns())
    changes = changes.withColumnRenamed("record_id", "id").withColumn(
        "turn", change_order()
    )
    initial_records = materialize(_get_initial_records(records, changes))
    edits = _extract_edits(changes, payload_names)

    # A column group is modified if its final or any intermediate value differs from the initial one.
    final_equals_initial = when(
        col("is_update"), struct(*payload_names).eqNullSafe(col("value.payload"))
    ).otherwise(struct(*deletion_names).eqNullSafe(col("value.deletion")))
    has_intermediate_value = expr(
        "other_turn IS NOT NULL AND (born IS NULL OR other_turn > born)"
    )
    modified_groups = materialize(
        _resolve_final_values(edits)
        .join(initial_records, "id")
        .filter(~final_equals_initial | has_intermediate_value)
        .selectExpr(
            "id", "is_update", "value", "greatest(born, other_turn) AS final_run_after"
        )
    )

    group_keys = ["id", "is_update"]
    net_changes = (
        lookup_join(
            edits.drop("value"), modified_groups.drop("value"), group_keys, "inner"
        )
        .filter("final_run_after IS NULL OR turn > final_run_after")
        .groupBy(*group_keys)
        .agg(F.min("turn.changed_at").alias("altered_at"))
        .join(modified_groups, group_keys)
        .groupBy("id")
        .agg(
            F.max("altered_at").alias("altered_at"),
            any_value("value.payload", True).alias("payload"),
            any_value("value.deletion", True).alias("deletion"),
        )
    )
    final_values = {
        name: expr(f"if({source} IS NULL, {name}, {source}.{name})")
        for source, names in (("payload", payload_names), ("deletion", deletion_names))
        for name in names
    }
    return (
        initial_records.join(net_changes, "id", "left")
        .filter("born IS NOT NULL OR altered_at IS NOT NULL")
        .withColumns(
            final_values | {"updated_at": coalesce("altered_at", "updated_at")}
        )
        .select(*records.columns)
    )


def _get_initial_records(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the initial state of each id in the feed: its stored record or its first insert.

    ``born`` is the sort key of that insert, or null for a stored record.
    """
    payload_names = payload_columns(records)
    insert_order = expr("if(change_kind = 'insert', turn, NULL)")
    feed_ids = changes.groupBy("id").agg(
        min_by(struct("turn", "actor", *payload_names), insert_order).alias(
            "first_insert"
        )
    )
    insert_values = {
        name: col(f"first_insert.{name}") for name in payload_names
    } | creation_audit_columns(
        col("first_insert.turn.changed_at"), col("first_insert.actor")
    )
    is_new = isnotnull("born")
    return (
        feed_ids.join(records.withColumn("is_stored", lit(True)), "id", "left")
        .withColumn("born", expr("if(is_stored, NULL, first_insert.turn)"))
        .filter(is_new | col("is_stored"))
        .withColumns(
            {
                name: when(is_new, value).otherwise(col(name))
                for name, value in insert_values.items()
            }
        )
        .select(*records.columns, "born")
    )


def _extract_edits(changes: DataFrame, payload_names: Sequence[str]) -> DataFrame:
    """Return the updates, deletes and restores with the ``value`` each writes to its column group."""
    is_update = expr("change_kind = 'update'")
    deletion = struct(
        *(value.alias(name) for name, value in soft_delete_columns().items())
    )
    value = struct(
        when(is_update, struct(*payload_names)).alias("payload"),
        when(~is_update, deletion).alias("deletion"),
    )
    return changes.filter("change_kind IN ('update', 'delete', 'restore')").select(
        "id", "turn", is_update.alias("is_update"), value.alias("value")
    )


def _resolve_final_values(edits: DataFrame) -> DataFrame:
    """Return each column group's final ``value`` and the sort key of its last differing edit."""
    latest_first = Window.partitionBy("id", "is_update").orderBy(desc("turn"))
    return (
        edits.groupBy("id", "is_update", "value")
        .agg(F.max("turn").alias("turn"))
        .withColumn("recency", row_number().over(latest_first))
        # Spark also applies this limit before the shuffle, which keeps tasks small for hot keys.
        .filter("recency <= 2")
        .withColumn("other_turn", lead("turn").over(latest_first))
        .filter("recency = 1")
        .select("id", "is_update", "value", "other_turn")
    )
