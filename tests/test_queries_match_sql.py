"""Compare queries that have exact results with their DuckDB reference SQL on sample data with edge cases."""

import pytest

from emberline.queries import (
    features,
    quality,
    quality_sql,
)
from tests.builders import make_detection, write_tables
from tests.comparison import assert_same_table, run_sql


def test_daily_panel_is_sorted_by_day_and_municipality(spark, data_dir):
    keys = [
        (row.data, row.municipio)
        for row in features.daily_panel(spark, data_dir).collect()
    ]
    assert keys == sorted(keys)


def test_detection_with_null_state_is_checked_against_nearest_same_name_municipality(
    spark, tmp_path
):
    locations = [("PA", -55), ("AC", -70), (None, -70.1), (None, -40)]
    rows = [
        make_detection(n, estado=state, longitude=lon)
        for n, (state, lon) in enumerate(locations)
    ]
    input_dir = write_tables(tmp_path, hotspots=rows)
    misplaced_df = quality.misplaced_detections(spark, input_dir)
    assert [row.hotspot_id for row in misplaced_df.collect()] == [3]
    assert_same_table(
        misplaced_df, run_sql(quality_sql.MISPLACED_DETECTIONS, input_dir)
    )
