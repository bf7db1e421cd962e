"""Queries for labels, training sets, folds and model evaluation baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, date_format, explode, lit

from emberline.models import baselines, metrics
from emberline.models.folds import expanding_folds, with_folds
from emberline.models.training_sets import (
    OCCURRENCE_FEATURES,
    RISK_FEATURES,
    build_risk_examples,
    assign_subset,
)
from emberline.operators.correlation import pairwise_correlations
from emberline.queries import inputs
from emberline.queries.inputs import FOLD_CUTOFFS, TEST_START
from emberline.schema import DAY_KEY


def occurrence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every municipality and calendar day as fire or no fire."""
    return inputs.build_labelled_days(spark, data_dir)


def occurrence_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fire occurrence labels with features that are available before each day begins."""
    return inputs.build_days_with_features(spark, data_dir).select(
        *DAY_KEY,
        "fire",
        assign_subset(TEST_START).alias("subset"),
        *OCCURRENCE_FEATURES
    )


def risk_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk labels with features that are free of target and test set leakage."""
    return build_risk_examples(inputs.build_panel(spark, data_dir), TEST_START).drop(
        "frp"
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the risk features and the label on the training set."""
    train_df = risk_training_set(spark, data_dir).filter("subset = 'train'")
    return pairwise_correlations(train_df, [*RISK_FEATURES, "label"])


def temporal_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled days into time-ordered validation folds and a final holdout."""
    folds_df = with_folds(
        inputs.build_labelled_days(spark, data_dir), expanding_folds(FOLD_CUTOFFS)
    )
    return folds_df.select("fold", *DAY_KEY, "subset", "fire")


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics for the persistence baseline (a municipality's previous class)."""
    predictions_df = baselines.persistence_baseline(inputs.build_panel(spark, data_dir))
    return metrics.risk_class_report(predictions_df).drop("level", "hits")


def roc_pr_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and PR AUC of the prior week's risk index, per year and overall."""
    periods = array(date_format("data", "yyyy"), lit("all"))
    scored_df = _score_with_risk_index(spark, data_dir).withColumn(
        "period", explode(periods)
    )
    return metrics.ranking_quality(scored_df, "score", ["period"]).select(
        "period", "positives", "negatives", "roc_area", "pr_area"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep alert thresholds on the prior week's risk index to select one for imbalanced data."""
    return metrics.threshold_curve(_score_with_risk_index(spark, data_dir), "score")


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast fire from each municipality's historical fire rate for the same calendar month."""
    return baselines.seasonal_rate_baseline(
        inputs.build_labelled_days(spark, data_dir), TEST_START
    )


def _score_with_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.weekly_risk_baseline(
        inputs.build_labelled_days(spark, data_dir),
        inputs.weather_readings(spark, data_dir),
    )
