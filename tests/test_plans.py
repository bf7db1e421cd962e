"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from emberline.operators.repair_analysis import count_donors
from emberline.queries import (
    evaluation,
    features,
    inputs,
    quality,
    repair,
    reports,
    weather,
)
from emberline.tuning import BROADCAST_BYTES
from tests.comparison import assert_same_table, get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 5000,
        }
    )


def test_validation_pushes_down_filters_and_parses_once(spark, data_dir):
    plan = get_physical_plan(quality.valid_detections(spark, data_dir))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert (
        "EqualTo(pais,Brasil)" in pushed_filters
        and "GreaterThanOrEqual(frp,0.0)" in pushed_filters
    )
    assert plan.count("RLIKE") == 1


def test_panel_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, data_dir
):
    plan = get_physical_plan(inputs.build_panel(spark, data_dir))
    assert not re.search("hotspot_id|source_file|loaded_at|estado", plan)
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    "query", [features.rolling_features, features.calendar_window_features]
)
def test_trailing_features_share_one_window(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert (plan.count("Exchange"), plan.count("Window ")) == (2, 1)


def test_history_features_share_one_sort(spark, data_dir):
    plan = get_physical_plan(features.history_features(spark, data_dir))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (2, 1)


def test_donor_search_shuffles_each_side_once_and_avoids_sort_aggregate(
    spark, data_dir
):
    plan = get_physical_plan(repair.repair_detections(spark, data_dir))
    assert plan.count(" Exchange") == 2 and "SortAggregate" not in plan
    assert "LeftSemi" in plan


def test_donor_search_prefilters_days_and_computes_positions_after_shuffle(
    spark, data_dir, configure
):
    expected = repair.repair_detections(spark, data_dir)
    configure({BROADCAST_BYTES.key: 2000})
    repaired = repair.repair_detections(spark, data_dir)
    plan = get_physical_plan(repaired)
    assert (
        len(re.findall(r"Project .*COS\(.*\n.* Exchange hashpartitioning", plan)) == 2
    )
    assert "filter_bits" in plan
    assert_same_table(repaired, expected)


def test_yearly_top_n_applies_partial_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(reports.top_municipalities(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        features.point_features,
        repair.donor_counts,
        weather.weather_known_at_detection,
        evaluation.occurrence_training_set,
        evaluation.temporal_folds,
        evaluation.roc_pr_areas,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, data_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_physical_plan(query(spark, data_dir))
    )
