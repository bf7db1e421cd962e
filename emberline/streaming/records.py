"""Maintain audited records from a change feed with out-of-order and duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from emberline.operators.change_replay import replayed_records
from emberline.operators.joins import LookupTable
from emberline.plans.records import open_records_table
from emberline.sources.tables import MicroBatchId, Table
from emberline.streaming.batches import HashBuckets, for_each_batch
from emberline.tuning import STATE_BUCKETS
from emberline.workspace import materialize


def maintain_records(
    changes: DataFrame, folder: str, initial: DataFrame
) -> DataStreamWriter:
    """Maintain the ``records`` table as ``initial`` with all received changes applied in order.

    A late event can alter the effect of subsequent events, so every event is logged in the
    ``changes`` table. Each micro-batch rebuilds the affected records from the snapshot in the
    ``initial`` table, which is populated on the first run. Both tables are bucketed by id, and a
    micro-batch reads only the buckets that contain its ids.
    """
    spark = changes.sparkSession
    buckets = HashBuckets("id", STATE_BUCKETS.value(spark))
    records_table = open_records_table(initial, f"{folder}/records")
    snapshot_table = Table.create(
        spark, f"{folder}/initial", buckets.layout(dict(initial.dtypes))
    )
    if snapshot_table.is_new():
        snapshot_table.replace(buckets.arrange(initial))
    events_df = changes.withColumnRenamed("record_id", "id")
    changelog_table = Table.create(
        spark, f"{folder}/changes", buckets.layout(dict(events_df.dtypes))
    )

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        changelog_table.append(buckets.arrange(batch_df), batch=batch_id)
        affected_ids = LookupTable(batch_df.select("id").distinct(), ["id"])
        bucket_filter = buckets.named_by(affected_ids.table)
        snapshot_df, history_df = (
            affected_ids.attach_to(
                table.read().filter(bucket_filter).drop(buckets.name), "left_semi"
            )
            for table in (snapshot_table, changelog_table)
        )
        history_df = materialize(history_df.withColumnRenamed("id", "record_id"))
        records_table.upsert(replayed_records(snapshot_df, history_df), batch=batch_id)

    return for_each_batch(events_df, folder, process_batch)
