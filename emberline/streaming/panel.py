"""Streaming jobs that incrementally update the daily panel and its derived tables.

Each daily row stores its detection count, so new detections can be merged in without rereading
earlier ones.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, dayofyear
from pyspark.sql.streaming import DataStreamWriter

from emberline.functions.risk import risk_level, risk_level_to_class
from emberline.models.learners import RISK_TASK, classify, fit_forest
from emberline.operators.increments import AffectedDays
from emberline.operators.panel import (
    PANEL_TYPES,
    combine_summaries,
    label_days,
    summarize_days,
)
from emberline.operators.validation import filter_valid_detections
from emberline.operators.windows import ROLLING_COLUMNS
from emberline.schema import DAY_KEY
from emberline.sources.model_store import load_model
from emberline.sources.tables import MicroBatchId, Table
from emberline.streaming.batches import (
    HashBuckets,
    repartition_by_month,
    for_each_batch,
    build_monthly_layout,
)
from emberline.tuning import STATE_BUCKETS
from emberline.workspace import materialize

_DAY_TYPES = PANEL_TYPES | {"detections": "bigint"}

PANEL_LAYOUT = build_monthly_layout(_DAY_TYPES, DAY_KEY)
SCORE_LAYOUT = build_monthly_layout(
    _DAY_TYPES | {"predicted": "string", "probability": "double"}, DAY_KEY
)

# Use only same-day features, so updating one day never invalidates the scores of other days.
SAME_DAY_RISK = RISK_TASK._replace(
    features=(
        "riscofogo",
        "diasemchuva",
        "precipitacao",
        "latitude",
        "longitude",
        "diaano",
    )
)


def maintain_panel(detections: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert the days affected by each micro-batch into the ``panel`` table."""
    panel_table = Table.create(detections.sparkSession, f"{folder}/panel", PANEL_LAYOUT)

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        updated_df, _ = _merge_affected_days(batch_df, panel_table.read())
        panel_table.upsert(repartition_by_month(updated_df), batch=batch_id)

    return for_each_batch(filter_valid_detections(detections), folder, process_batch)


def maintain_rolling_features(detections: DataFrame, folder: str) -> DataStreamWriter:
    """Update the ``features`` table, recomputing every rolling window that includes a changed day.

    Windows over a sparse series can span any number of months, so the table is bucketed by
    municipality.
    """
    spark = detections.sparkSession
    buckets = HashBuckets("municipio", STATE_BUCKETS.value(spark))
    layout = buckets.layout(
        _DAY_TYPES | dict.fromkeys(ROLLING_COLUMNS, "double"), DAY_KEY
    )
    features_table = Table.create(spark, f"{folder}/features", layout)

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        existing_df = features_table.read().filter(buckets.named_by(batch_df))
        updated_df, affected_days = _merge_affected_days(batch_df, existing_df)
        features_table.upsert(
            buckets.arrange(affected_days.revise_windows(existing_df, updated_df)),
            batch=batch_id,
        )

    return for_each_batch(filter_valid_detections(detections), folder, process_batch)


def fit_same_day_model(panel_df: DataFrame) -> PipelineModel:
    """Fit the random forest used by :func:`maintain_risk_scores` on the full daily panel."""
    train_df = panel_df.withColumns(
        {"label": risk_level("frp"), "diaano": dayofyear("data")}
    )
    return fit_forest(SAME_DAY_RISK, materialize(train_df))


def maintain_risk_scores(
    detections: DataFrame, folder: str, model_folder: str, first_day: date
) -> DataStreamWriter:
    """Score new and changed days from ``first_day`` onward and upsert them into ``scores``."""
    model = load_model(detections.sparkSession, model_folder)
    scores_table = Table.create(
        detections.sparkSession, f"{folder}/scores", SCORE_LAYOUT
    )

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        updated_df, _ = _merge_affected_days(batch_df, scores_table.read())
        scored_df = classify(
            model, updated_df.withColumn("diaano", dayofyear("data"))
        ).withColumns(
            {
                "predicted": risk_level_to_class("predicted"),
                "probability": array_max("probabilities"),
            }
        )
        scores_table.upsert(repartition_by_month(scored_df), batch=batch_id)

    recent_df = filter_valid_detections(detections).filter(col("data") >= first_day)
    return for_each_batch(recent_df, folder, process_batch)


def _merge_affected_days(
    valid_df: DataFrame, existing_df: DataFrame
) -> tuple[DataFrame, AffectedDays]:
    """Merge a batch of valid detections into the existing aggregates for the affected days."""
    delta_df = materialize(summarize_days(valid_df.filter("municipio IS NOT NULL")))
    affected_days = AffectedDays(delta_df)
    previous_df = affected_days.select(existing_df).select(*delta_df.columns)
    return label_days(combine_summaries(previous_df.union(delta_df))), affected_days
