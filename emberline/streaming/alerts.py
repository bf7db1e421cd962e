"""Streaming alerts, raised when a municipality's daily FRP reaches the high-risk threshold."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from emberline.operators.alerts import high_risk_alerts, sum_frp_per_second
from emberline.operators.increments import AffectedDays
from emberline.operators.validation import filter_valid_detections
from emberline.schema import DAY_KEY
from emberline.sources.tables import MicroBatchId, Table
from emberline.streaming.batches import (
    repartition_by_month,
    for_each_batch,
    build_monthly_layout,
)
from emberline.workspace import materialize

_DAY_TYPES = {"data": "date", "municipio": "string"}
FRP_LAYOUT = build_monthly_layout(
    _DAY_TYPES | {"detected_at": "timestamp_ntz", "frp": "double"}
)
ALERT_LAYOUT = build_monthly_layout(
    _DAY_TYPES | {"reached_at": "timestamp_ntz", "frp": "double"}, DAY_KEY
)


def maintain_alerts(detections: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert one row per municipality and high-risk day into the ``alerts`` table.

    Late data can move an alert earlier, so the ``power`` table stores each day's FRP timeline.
    """
    frp_table = Table.create(detections.sparkSession, f"{folder}/power", FRP_LAYOUT)
    alerts_table = Table.create(
        detections.sparkSession, f"{folder}/alerts", ALERT_LAYOUT
    )

    def write_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        new_frp_df = materialize(sum_frp_per_second(batch_df))
        frp_table.append(repartition_by_month(new_frp_df), batch=batch_id)
        timelines_df = AffectedDays(new_frp_df).select(frp_table.read())
        alerts_table.upsert(
            repartition_by_month(high_risk_alerts(timelines_df)), batch=batch_id
        )

    valid_df = filter_valid_detections(detections).select(
        *DAY_KEY, "detected_at", "frp"
    )
    return for_each_batch(valid_df, folder, write_batch)
