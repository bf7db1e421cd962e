"""Tests for audited records and their export to JSON and to a database."""

import json
import math
import uuid
from datetime import datetime
from pathlib import Path

import pytest

from emberline.operators.audit import filter_active
from emberline.plans.records import apply_change_feed, open_records_table
from emberline.queries import records as queries
from tests.builders import make_change, make_detection, make_df, record, write_tables
from tests.comparison import assert_same_rows, assert_same_table
from tests.odd_rows import make_edge_case_history
from tests.step_by_step import replay_changes


def test_change_feed_is_idempotent_and_matches_sequential_replay(
    spark, tmp_path, stop_at_commit
):
    records, changes = make_edge_case_history(ids=400, seed=11)
    table = open_records_table(make_df(spark, "fire_records", records), str(tmp_path))
    changes_df = make_df(spark, "record_changes", changes)
    with stop_at_commit(str(tmp_path)):
        apply_change_feed(table, changes_df, "january")
    assert_same_table(table.read(), make_df(spark, "fire_records", records))
    apply_change_feed(table, changes_df, "january")
    apply_change_feed(table, changes_df, "january")
    assert_same_table(
        table.read(), make_df(spark, "fire_records", replay_changes(records, changes))
    )


def test_soft_delete_deactivates_record_and_restore_reactivates_it(spark, tmp_path):
    table = open_records_table(
        make_df(spark, "fire_records", [record("a"), record("b")]), str(tmp_path)
    )
    apply_change_feed(
        table,
        make_df(spark, "record_changes", [make_change(1, "a", "delete", day=1)]),
        "first",
    )
    assert (table.read().count(), filter_active(table.read()).count()) == (2, 1)
    apply_change_feed(
        table,
        make_df(spark, "record_changes", [make_change(2, "a", "restore", day=2)]),
        "second",
    )
    expected = [record("a", updated_at=datetime(2025, 1, 2)), record("b")]
    assert_same_table(
        filter_active(table.read()), make_df(spark, "fire_records", expected)
    )


def test_new_records_get_unique_stable_ids(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, hotspots=[make_detection(n, frp=math.nan) for n in range(50)]
    )
    records_df = queries.stamp_new_records(spark, input_dir)
    rows = records_df.collect()
    assert_same_rows(records_df.collect(), rows)
    assert len({row.id for row in rows}) == 50
    assert all(row.id == str(uuid.UUID(row.id)) for row in rows)
    load_time = queries.LOAD_TIME
    assert {row[2:] for row in rows} == {
        (load_time, "loader", load_time, None, None, None, False)
    }


def test_json_export_preserves_values_and_nulls(spark, tmp_path):
    records = [
        record("text", remark='"quoted" \\ \t\r\n\u2028 🔥', municipio=""),
        record(
            "time", detected_at=datetime(1500, 1, 2, 3, 4, 5, 678901), frp=0.1 + 0.2
        ),
        record("nulls", municipio=None, frp=None, is_deleted=True),
    ]
    non_finite = [record("nan", frp=math.nan), record("inf", frp=-math.inf)]
    exported = queries.export_records_json(
        spark, write_tables(tmp_path, fire_records=records + non_finite)
    )
    expected = records + [row | {"frp": None} for row in non_finite]
    assert_same_table(
        exported.drop("json_line"), make_df(spark, "fire_records", expected)
    )
    json_by_id = {row.id: json.loads(row.json_line) for row in exported.collect()}
    assert all(list(fields) == list(records[0]) for fields in json_by_id.values())
    assert json_by_id["time"]["detected_at"] == "1500-01-02T03:04:05.678901"
    assert (
        json_by_id["nan"]["frp"] is None and json_by_id["nulls"]["is_deleted"] is True
    )
