"""Forecast next-day fire probability for each municipality."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc

from emberline.models.explanation import explain_forest
from emberline.models.learners import OCCURRENCE_TASK, classify, fit_forest
from emberline.models.training_sets import (
    OCCURRENCE_FEATURES,
    build_occurrence_examples,
    build_occurrence_labels,
)
from emberline.operators.joins import lookup_join
from emberline.operators.running import SUM, with_running_aggregates
from emberline.schema import DAY_KEY
from emberline.sources.model_store import get_latest_model_path, load_model, save_model
from emberline.sources.tables import TableLayout, Table
from emberline.workspace import materialize

logger = logging.getLogger(__name__)


def forecast_next_day(
    valid_df: DataFrame,
    readings_df: DataFrame,
    model_folder: str,
    table_path: str,
    refit: bool = True,
) -> Table:
    """Score the day after the last detection with the latest saved model and upsert the result.

    With ``refit``, a random forest is first fitted on all labelled days and saved to
    ``model_folder``. The table is keyed by date, so a rerun replaces only that date's rows.
    """
    spark = valid_df.sparkSession
    examples_df = materialize(
        build_occurrence_examples(
            build_occurrence_labels(valid_df, days_ahead=1), readings_df
        )
    )
    if refit:
        save_model(
            spark,
            fit_forest(OCCURRENCE_TASK, examples_df.filter("fire IS NOT NULL")),
            model_folder,
        )
    scored_df = classify(
        load_model(spark, model_folder), examples_df.filter("fire IS NULL")
    ).selectExpr(*DAY_KEY, *OCCURRENCE_FEATURES, "probabilities[1] AS probability")
    forecast_df = _with_probability_rank(materialize(scored_df))
    table = Table.create(
        spark, table_path, TableLayout(dict(forecast_df.dtypes), key=["data"])
    )
    table.upsert(forecast_df)
    return table


def explain_forecasts(
    features_df: DataFrame, model_folder: str, table_path: str
) -> Table:
    """Write each feature's contribution to the fire probability predicted by the latest forest.

    ``features_df`` must contain the ``OCCURRENCE_FEATURES``. Features are logged in descending
    order of mean absolute contribution.
    """
    spark = features_df.sparkSession
    contributions_df = explain_forest(
        spark, get_latest_model_path(spark, model_folder), OCCURRENCE_TASK, features_df
    )
    table = Table.create(spark, table_path, TableLayout(dict(contributions_df.dtypes)))
    table.replace(contributions_df)
    effects_df = (
        table.read().groupBy("feature").agg(avg(F.abs("contribution")).alias("effect"))
    )
    logger.info(
        "Mean effects: %s", effects_df.orderBy(desc("effect"), "feature").collect()
    )
    return table


def _with_probability_rank(scored_df: DataFrame) -> DataFrame:
    """Rank by descending probability, with ties sharing a rank, avoiding a single-partition sort."""
    counts_df = scored_df.groupBy("probability").count()
    ranks_df = with_running_aggregates(
        counts_df, [], [desc("probability")], {"count": SUM}
    ).selectExpr("probability", "int(running_count - count + 1) AS ranking")
    return lookup_join(scored_df, ranks_df, ["probability"], "inner").select(
        *scored_df.columns, "ranking"
    )
