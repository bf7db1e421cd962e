"""Tests for fire event grouping and density-based clustering of detections."""

import random

from emberline.queries import reports, reports_sql
from emberline.tuning import GROUP_LIMIT
from tests.builders import make_detection, write_tables
from tests.comparison import (
    assert_same_rows,
    assert_same_table,
    get_physical_plan,
    run_sql,
)
from tests.meters import measure_bytes_written

DEGREES_PER_KM = 1 / 111.194927


def detection_at(hotspot_id, km_north, day=1, **overrides):
    return make_detection(
        hotspot_id,
        latitude=km_north * DEGREES_PER_KM,
        datahora=f"2024/08/{day:02} 12:00:00",
        **overrides,
    )


def test_fire_events_link_detections_across_days_and_municipalities(spark, tmp_path):
    chain = [
        detection_at(n, 0.999 * n, day=1 + n // 10, municipio="AB"[n % 2])
        for n in range(100)
    ]
    too_far = detection_at(100, -1.001)
    too_late = detection_at(101, 0, day=3)
    fires = reports.fire_events(
        spark, write_tables(tmp_path, hotspots=[*chain, too_far, too_late])
    )
    summary = fires.selectExpr(
        "fire_id", "day(last_day)", "detections", "municipalities"
    )
    assert_same_rows(
        summary.collect(), [(0, 10, 100, 2), (100, 1, 1, 1), (101, 3, 1, 1)]
    )


def test_border_point_joins_lowest_cluster_id_without_merging_clusters(spark, tmp_path):
    south = [
        detection_at(11, -4),
        detection_at(12, -8),
        detection_at(13, -8),
        detection_at(14, -8),
    ]
    north = [
        detection_at(21, 4),
        detection_at(22, 8),
        detection_at(23, 8),
        detection_at(5, 8),
    ]
    rows = [*south, *north, detection_at(1, 0), detection_at(2, 50)]
    clusters = reports.fire_clusters(spark, write_tables(tmp_path, hotspots=rows))
    core_points = [(n, "core", 11) for n in (11, 12, 13, 14)] + [
        (n, "core", 5) for n in (5, 21, 22, 23)
    ]
    assert_same_rows(
        clusters.collect(), [*core_points, (1, "border", 5), (2, "noise", None)]
    )


def test_fire_events_match_brute_force_for_barely_connected_clusters(spark, tmp_path):
    rng = random.Random(5)
    centers = [(rng.uniform(0, 16), rng.uniform(0, 16)) for _ in range(120)]
    rows = [
        detection_at(
            n, rng.gauss(north, 0.15), longitude=rng.gauss(east, 0.15) * DEGREES_PER_KM
        )
        for n, (north, east) in enumerate(centers * 6)
    ]
    input_dir = write_tables(tmp_path, hotspots=rows)
    assert_same_table(
        reports.fire_events(spark, input_dir),
        run_sql(reports_sql.FIRE_EVENTS, input_dir),
    )


def make_random_detections(counts_per_day, width_km):
    rng = random.Random(8)
    days = [
        day for day, count in enumerate(counts_per_day, start=1) for _ in range(count)
    ]
    rng.shuffle(days)
    return [
        detection_at(
            n,
            rng.uniform(0, width_km),
            day,
            longitude=rng.uniform(0, width_km) * DEGREES_PER_KM,
        )
        for n, day in enumerate(days)
    ]


def test_days_within_group_limit_are_clustered_with_one_copy_and_one_shuffle(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    rows = make_random_detections([1, 3, 37, 74, *[100] * 20], width_km=50)
    input_dir = write_tables(tmp_path, hotspots=rows)
    results = []
    bytes_written = measure_bytes_written(
        spark, lambda: results.append(reports.fire_clusters(spark, input_dir))
    )
    assert (
        bytes_written < 40 * len(rows)
        and get_physical_plan(results[0]).count("Exchange") == 1
    )
    assert_same_table(results[0], run_sql(reports_sql.FIRE_CLUSTERS, input_dir))


def test_clusters_match_brute_force_above_and_below_group_limit(
    spark, tmp_path, configure
):
    configure({GROUP_LIMIT.key: 200})
    input_dir = write_tables(
        tmp_path, hotspots=make_random_detections([201, 200, 30], width_km=60)
    )
    expected = run_sql(reports_sql.FIRE_CLUSTERS, input_dir)
    assert_same_table(reports.fire_clusters(spark, input_dir), expected)


def test_multi_day_fire_events_match_brute_force(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, hotspots=make_random_detections([110] * 8, width_km=20)
    )
    assert_same_table(
        reports.fire_events(spark, input_dir),
        run_sql(reports_sql.FIRE_EVENTS, input_dir),
    )
