"""Streaming imputation of faulty readings, with support for late-arriving donor rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from emberline.operators.increments import AffectedDays
from emberline.operators.repair import repair_from_donors
from emberline.operators.validation import (
    has_faulty_reading,
    is_repairable,
    is_valid,
    with_detection_time,
)
from emberline.schema import COORDINATE_COLUMNS, DETECTION_TYPES, MEASURE_COLUMNS
from emberline.sources.tables import MicroBatchId, Table
from emberline.streaming.batches import (
    repartition_by_month,
    for_each_batch,
    build_monthly_layout,
)
from emberline.workspace import materialize

_DETECTION_TYPES = {
    "hotspot_id": "bigint",
    "data": "date",
    "municipio": "string",
    **{name: DETECTION_TYPES[name] for name in (*MEASURE_COLUMNS, *COORDINATE_COLUMNS)},
}
SEEN_DETECTIONS_LAYOUT = build_monthly_layout(_DETECTION_TYPES)
REPAIR_LAYOUT = build_monthly_layout(
    _DETECTION_TYPES | {"donor_id": "bigint"}, ["hotspot_id"]
)


def maintain_repairs(detections: DataFrame, folder: str) -> DataStreamWriter:
    """Update the ``repairs`` table using the best donor received so far for each faulty row.

    All donors and repairable rows are appended to the ``seen`` table, and each micro-batch reruns
    the donor search for the affected municipality-days. Donors are never deleted, so repairs never
    need to be retracted.
    """
    seen_table = Table.create(
        detections.sparkSession, f"{folder}/seen", SEEN_DETECTIONS_LAYOUT
    )
    repairs_table = Table.create(
        detections.sparkSession, f"{folder}/repairs", REPAIR_LAYOUT
    )

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        batch_df = materialize(batch_df)
        seen_table.append(repartition_by_month(batch_df), batch=batch_id)
        affected_df = materialize(
            AffectedDays(batch_df).select(seen_table.read()).select(*_DETECTION_TYPES)
        )
        repaired_df = repair_from_donors(
            affected_df.filter(has_faulty_reading()),
            affected_df.filter(~has_faulty_reading()),
        )
        repairs_table.upsert(repartition_by_month(repaired_df), batch=batch_id)

    eligible_df = with_detection_time(
        detections.filter("municipio IS NOT NULL")
    ).filter(is_valid() | is_repairable())
    return for_each_batch(eligible_df.select(*_DETECTION_TYPES), folder, process_batch)
