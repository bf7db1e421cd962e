"""Command-line interface. Each command is a function whose parameters define its CLI arguments.

Input table arguments accept either a table written by these jobs or plain Parquet.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from emberline.models.folds import expanding_folds
from emberline.models.learners import LEARNERS, SEED
from emberline.models.risk_trials import compare_feature_sets
from emberline.models.selection import draw_settings
from emberline.models.training_sets import (
    OCCURRENCE_FEATURES,
    build_occurrence_examples,
    build_occurrence_labels,
)
from emberline.operators.audit import CHANGE_TYPES, payload_columns
from emberline.operators.panel import PANEL_TYPES
from emberline.operators.repair import RepairMode
from emberline.operators.validation import filter_valid_detections
from emberline.plans import detection_merge, feature_tables, raw_load, records, training
from emberline.plans.forecast import explain_forecasts, forecast_next_day
from emberline.queries.catalog import get_all_queries
from emberline.schema import DAY_KEY, DETECTION_TYPES, to_ddl
from emberline.session import build_session
from emberline.sources.database import Database
from emberline.sources.folders import Folder
from emberline.sources.json_lines import write_json_lines
from emberline.sources.tables import Table, read_table
from emberline.streaming.alerts import maintain_alerts
from emberline.streaming.ingest import (
    ingest_exports,
    maintain_features_from_exports,
    route_detections,
)
from emberline.streaming.panel import maintain_panel, maintain_rolling_features
from emberline.streaming.records import maintain_records
from emberline.streaming.repair import maintain_repairs

_DETECTION_STREAM_WRITERS = {
    "route": route_detections,
    "panel": maintain_panel,
    "features": maintain_rolling_features,
    "repairs": maintain_repairs,
    "alerts": maintain_alerts,
}


def load_exports(
    spark: SparkSession, folder: str, table: str, quarantine: str | None = None
) -> None:
    """Append a folder's new CSV exports to the raw table and show a table summary."""
    if quarantine is None:
        raw = raw_load.load_exports(spark, folder, table)
    else:
        raw, _ = raw_load.load_checked_exports(spark, folder, table, quarantine)
    raw_load.summarize_table(raw.read().select("source_file", *DETECTION_TYPES))


def merge_exports(
    spark: SparkSession, raw: str, folder: str, table: str, quarantine: str
) -> None:
    """Merge the raw table with a folder of newer exports, deduplicating detections."""
    detection_merge.merge_exports(read_table(spark, raw), folder, table, quarantine)


def merge_features(
    spark: SparkSession, raw: str, folder: str, detections: str, table: str
) -> None:
    """Merge exports into deduplicated detections and rebuild the feature table from them."""
    feature_tables.merge_and_build_features(
        read_table(spark, raw), folder, detections, table
    )


def export_features(
    spark: SparkSession, folder: str, table: str, repair: RepairMode = RepairMode.STRICT
) -> None:
    """Append daily features for a folder's new CSV exports, computed per file."""
    feature_tables.build_features_from_exports(spark, folder, table, repair)


def model_features(
    spark: SparkSession, raw: str, table: str, repair: RepairMode = RepairMode.OFF
) -> None:
    """Append the 24 model columns for raw detections, computed per source file."""
    feature_tables.append_model_features(read_table(spark, raw), table, repair)


def build_features(
    spark: SparkSession, raw: str, table: str, repair: RepairMode = RepairMode.STRICT
) -> None:
    """Rebuild the feature table from all raw detections."""
    feature_tables.rebuild_features(read_table(spark, raw), table, repair)


def refresh_features(
    spark: SparkSession,
    raw: str,
    table: str,
    files: list[str],
    repair: RepairMode = RepairMode.STRICT,
) -> None:
    """Update the feature table after the given files have been loaded into the raw table."""
    detections = read_table(spark, raw)
    new_detections = detections.filter(detections["source_file"].isin(files))
    feature_tables.refresh_features(detections, new_detections, table, repair)


def to_database(spark: SparkSession, source: str, database_table: str) -> None:
    """Append a table to the relational database at EMBERLINE_DB_URL."""
    _get_database().append(
        read_table(spark, source).drop("line_position"), database_table
    )


def database_features(
    spark: SparkSession,
    raw_table: str,
    model_table: str,
    repair: RepairMode = RepairMode.STRICT,
) -> None:
    """Rebuild the 24-column model table from the raw table in the EMBERLINE_DB_URL database."""
    feature_tables.build_features_in_database(
        spark, _get_database(), raw_table, model_table, repair
    )


def add_records(
    spark: SparkSession, source: str, table: str, actor: str | None = None
) -> None:
    """Insert rows as new audited records."""
    records.insert_records(read_table(spark, source), table, actor)


def apply_changes(spark: SparkSession, feed: str, table: str) -> None:
    """Apply a feed of inserts, updates, deletes and restores to audited records exactly once."""
    records.apply_change_feed(
        Table(spark, table), read_table(spark, feed), Folder(spark, feed).path
    )


def export_json(spark: SparkSession, source: str, folder: str) -> None:
    """Write a table to a new folder as JSON Lines."""
    write_json_lines(read_table(spark, source), folder)


def compact(spark: SparkSession, table: str) -> None:
    """Compact a table's upserts into a single write and print the unreferenced folders."""
    target_table = Table(spark, table)
    target_table.compact()
    print(*target_table.unused_folders(), sep="\n")


def train_risk(
    spark: SparkSession,
    features: str,
    folder: str,
    test_start: date,
    model: str = "forest",
) -> None:
    """Train and evaluate a daily risk classifier on the feature table."""
    panel = read_table(spark, features).select(*PANEL_TYPES)
    training.require_training_days(panel, test_start)
    training.train_risk_model(panel, LEARNERS[model], test_start, folder)


def train_occurrence(
    spark: SparkSession,
    raw: str,
    weather: str,
    folder: str,
    test_start: date,
    model: str = "forest",
) -> None:
    """Train and evaluate a model of daily fire occurrence per municipality."""
    examples = _load_occurrence_examples(spark, raw, weather)
    training.require_training_days(examples, test_start)
    training.train_occurrence_model(examples, LEARNERS[model], test_start, folder)


def train_from_exports(
    spark: SparkSession, exports: str, folder: str, test_start: date
) -> None:
    """Run the full pipeline from a folder of CSV exports to an evaluated risk model."""
    panel = training.build_panel_from_exports(spark, exports, folder)
    training.require_training_days(panel, test_start)
    training.train_risk_model(panel, LEARNERS["forest"], test_start, folder)


def select_risk(
    spark: SparkSession,
    features: str,
    folder: str,
    draws: int = 3,
    seed: int = SEED,
    cutoffs: Sequence[date] = (),
) -> None:
    """Compare the risk forest with tuned boosted trees; evaluate, explain and save the best."""
    panel = read_table(spark, features).select(*PANEL_TYPES)
    comparison = training.select_risk_model(panel, folder, draws, seed, cutoffs)
    _show_all_rows(comparison.orderBy("candidate", "fold"))


def trial_features(spark: SparkSession, features: str, cutoffs: Sequence[date]) -> None:
    """Compare feature sets for the risk forest, using only the days before the last cut-off."""
    panel = read_table(spark, features).select(*PANEL_TYPES)
    _show_all_rows(compare_feature_sets(panel, expanding_folds(cutoffs)[:-1]))


def tune_occurrence(
    spark: SparkSession,
    raw: str,
    weather: str,
    folder: str,
    cutoffs: Sequence[date],
    draws: int = 6,
    seed: int = SEED,
) -> None:
    """Tune boosted trees for fire occurrence and evaluate the best from the last cut-off onward."""
    if len(cutoffs) < 2:
        raise SystemExit("Give at least two cut-offs: the last one starts the holdout")
    examples = _load_occurrence_examples(spark, raw, weather)
    training.require_training_days(examples, min(cutoffs))
    param_sets = draw_settings(draws, seed)
    trials, _ = training.tune_occurrence_model(examples, param_sets, cutoffs, folder)
    _show_all_rows(trials.orderBy("candidate", "fold"))


def explain(spark: SparkSession, folder: str, days: str, table: str) -> None:
    """Write per-feature contributions to a saved forest's fire probability for a table of days."""
    features_df = read_table(spark, days).select(*DAY_KEY, *OCCURRENCE_FEATURES)
    explain_forecasts(features_df, f"{folder}/models", table)


def forecast(
    spark: SparkSession, raw: str, weather: str, folder: str, refit: bool = True
) -> None:
    """Write the next-day fire probability for every municipality."""
    valid_df = filter_valid_detections(read_table(spark, raw))
    weather_df = read_table(spark, weather)
    if refit:
        training.require_training_days(valid_df.filter("municipio IS NOT NULL"))
    forecast_next_day(
        valid_df, weather_df, f"{folder}/models", f"{folder}/forecasts", refit
    )


def watch_exports(
    spark: SparkSession, inbox: str, folder: str, every: str | None = None
) -> None:
    """Stream incoming CSV exports from a folder into a raw table."""
    _run_stream(ingest_exports(spark, inbox, folder), every)


def watch_features(
    spark: SparkSession, inbox: str, raw: str, table: str, every: str | None = None
) -> None:
    """Backfill the raw and feature tables from a folder of exports and keep them up to date."""
    _run_stream(maintain_features_from_exports(spark, inbox, raw, table), every)


def watch_detections(
    spark: SparkSession, job: str, inbox: str, folder: str, every: str | None = None
) -> None:
    """Incrementally update a table from Parquet detection files arriving in a folder."""
    schema = to_ddl({"hotspot_id": "bigint", "source_file": "string"} | DETECTION_TYPES)
    _run_stream(
        _DETECTION_STREAM_WRITERS[job](
            spark.readStream.schema(schema).parquet(inbox), folder
        ),
        every,
    )


def watch_changes(
    spark: SparkSession, initial: str, inbox: str, folder: str, every: str | None = None
) -> None:
    """Maintain a replica of audited records from Parquet change files arriving in any order."""
    initial_records = read_table(spark, initial)
    types = dict(initial_records.dtypes)
    schema = to_ddl(
        CHANGE_TYPES | {name: types[name] for name in payload_columns(initial_records)}
    )
    changes = spark.readStream.schema(schema).parquet(inbox)
    _run_stream(maintain_records(changes, folder, initial_records), every)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a data folder; show the result or write a new Parquet folder."""
    result = get_all_queries()[name](spark, data_dir)
    if output is None:
        result.show()
    else:
        result.write.parquet(output)


_COMMANDS = (
    load_exports,
    merge_exports,
    merge_features,
    export_features,
    model_features,
    build_features,
    refresh_features,
    to_database,
    database_features,
    add_records,
    apply_changes,
    export_json,
    compact,
    train_risk,
    train_occurrence,
    train_from_exports,
    select_risk,
    trial_features,
    tune_occurrence,
    explain,
    forecast,
    watch_exports,
    watch_features,
    watch_detections,
    watch_changes,
    query,
)

# argparse options for the arguments that are not plain strings.
_ARGUMENTS = {
    "cutoffs": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the first day of each fold",
    },
    "draws": {"type": int, "help": "how many boosting settings to try"},
    "every": {
        "help": "keep running at an interval such as '5 minutes', instead of catching up once"
    },
    "files": {"nargs": "+"},
    "job": {"choices": list(_DETECTION_STREAM_WRITERS)},
    "model": {"choices": list(LEARNERS)},
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "refit": {"action": argparse.BooleanOptionalAction},
    "repair": {"type": RepairMode, "choices": list(RepairMode)},
    "seed": {"type": int},
    "test_start": {
        "type": date.fromisoformat,
        "help": "the first day to test on, as yyyy-MM-dd",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    args.pop("command")(build_session(), **args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "emberline", description="Wildfire-risk data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            options = _ARGUMENTS.get(parameter.name, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                subparser.add_argument(
                    f"--{parameter.name}", default=parameter.default, **options
                )
    return parser


def _get_database() -> Database:
    database = Database.from_environment()
    if database is None:
        raise SystemExit("Set EMBERLINE_DB_URL to the JDBC address of the database")
    return database


def _load_occurrence_examples(spark: SparkSession, raw: str, weather: str) -> DataFrame:
    labels = build_occurrence_labels(filter_valid_detections(read_table(spark, raw)))
    return build_occurrence_examples(labels, read_table(spark, weather))


def _show_all_rows(metrics_df: DataFrame) -> None:
    metrics_df.show(metrics_df.count(), truncate=False)


def _run_stream(writer: DataStreamWriter, every: str | None) -> None:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
