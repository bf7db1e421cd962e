"""Streaming queries that backfill from historical data, restarting the job between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from emberline.operators.panel import PANEL_TYPES
from emberline.operators.windows import ROLLING_COLUMNS
from emberline.queries import inputs
from emberline.queries.inputs import TEST_START
from emberline.schema import DAY_KEY, DETECTION_TYPES, MEASURE_COLUMNS
from emberline.sources.model_store import save_model
from emberline.sources.tables import read_table
from emberline.streaming import panel
from emberline.streaming.alerts import maintain_alerts
from emberline.streaming.ingest import (
    ingest_exports,
    maintain_features_from_exports,
    route_detections,
)
from emberline.streaming.records import maintain_records
from emberline.streaming.repair import maintain_repairs
from emberline.streaming.replay import replay_exports, replay_rows
from emberline.workspace import new_folder


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder and append each new CSV export to the raw table exactly once."""
    folder = new_folder(spark, "stream")
    job = partial(ingest_exports, spark, folder=folder)
    replay_exports(inputs.export_lines(spark, data_dir), folder, job)
    return read_table(spark, f"{folder}/raw").select("source_file", *DETECTION_TYPES)


def stream_exports_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw and feature tables from exports, then update both as new exports arrive."""
    folder = new_folder(spark, "stream")
    table_paths = {"raw_path": f"{folder}/raw", "features_path": f"{folder}/features"}
    job = partial(maintain_features_from_exports, spark, **table_paths)
    replay_exports(inputs.export_lines(spark, data_dir), folder, job)
    return read_table(spark, f"{folder}/features")


def stream_validate_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming detections to the valid or quarantine table and return each row's route."""
    folder = _replay_hotspots(spark, data_dir, route_detections)
    valid_df, rejected_df = (
        read_table(spark, f"{folder}/{route}").withColumn("route", lit(route))
        for route in ("valid", "rejected")
    )
    return valid_df.union(rejected_df).select("hotspot_id", "route", "detected_at")


def stream_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the labelled daily panel, including late-arriving detections."""
    folder = _replay_hotspots(spark, data_dir, panel.maintain_panel)
    return read_table(spark, f"{folder}/panel").select(*PANEL_TYPES)


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the rolling features, recomputing subsequent days when an earlier day changes."""
    folder = _replay_hotspots(spark, data_dir, panel.maintain_rolling_features)
    return read_table(spark, f"{folder}/features").select(*DAY_KEY, *ROLLING_COLUMNS)


def stream_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair incoming faulty readings and update the repair if a better donor arrives later."""
    folder = _replay_hotspots(spark, data_dir, maintain_repairs)
    return read_table(spark, f"{folder}/repairs").select(
        "hotspot_id", "donor_id", *MEASURE_COLUMNS
    )


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert as soon as a municipality's daily FRP reaches the high-risk threshold."""
    folder = _replay_hotspots(spark, data_dir, maintain_alerts)
    return read_table(spark, f"{folder}/alerts").select(*DAY_KEY, "reached_at", "frp")


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a risk model on the training period, then score later days as they change."""
    model_folder = new_folder(spark, "same-day-model")
    train_df = inputs.build_panel(spark, data_dir).filter(col("data") < TEST_START)
    save_model(spark, panel.fit_same_day_model(train_df), model_folder)
    job = partial(
        panel.maintain_risk_scores, model_folder=model_folder, first_day=TEST_START
    )
    return read_table(spark, f"{_replay_hotspots(spark, data_dir, job)}/scores").select(
        *DAY_KEY, "riscofogo", "categoria_risco", "predicted", "probability"
    )


def stream_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the audited records from a change feed ordered by ``change_id``, not event time."""
    folder = new_folder(spark, "stream")
    job = partial(
        maintain_records, folder=folder, initial=inputs.fire_records(spark, data_dir)
    )
    replay_rows(inputs.record_changes(spark, data_dir), col("change_id"), folder, job)
    return read_table(spark, f"{folder}/records")


def _replay_hotspots(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str], DataStreamWriter],
) -> str:
    """Replay the detections through a streaming job in load order and return its output folder."""
    folder = new_folder(spark, "stream")
    load_time = unix_seconds(col("loaded_at").cast("timestamp"))
    replay_rows(
        inputs.hotspots(spark, data_dir), load_time, folder, partial(job, folder=folder)
    )
    return folder
