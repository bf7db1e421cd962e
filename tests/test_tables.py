"""Test atomic table writes: append, upsert, replace, and compaction."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from emberline.sources import tables
from emberline.sources.tables import MicroBatchId, TableLayout, Table, read_table
from emberline.workspace import CHECKPOINT_DIR_KEY, get_shared_folder

COLUMN_TYPES = {"year": "int", "key": "string", "value": "double"}
UNKEYED_LAYOUT = TableLayout(COLUMN_TYPES, partition_by=["year"])
KEYED_LAYOUT = TableLayout(COLUMN_TYPES, key=["key"], partition_by=["year"])


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table [1]")


def rows(spark, **values):
    """Build a DataFrame whose column order differs from the table schema."""
    return spark.createDataFrame(
        [(v, k, 2024) for k, v in values.items()], "value int, key string, year int"
    )


def collect_key_values(df):
    return sorted((row.key, row.value) for row in df.collect())


def count_write_dirs(table):
    return len({Path(file).parents[1] for file in table.read().inputFiles()})


def test_appends_match_columns_by_name(spark, path):
    table = Table.create(spark, path, UNKEYED_LAYOUT)
    assert table.read().dtypes == list(COLUMN_TYPES.items()) and table.read().isEmpty()
    table.append(rows(spark, a=1))
    table.append(rows(spark))
    Table.create(spark, path, UNKEYED_LAYOUT).append(rows(spark, a=2))
    assert table.read().dtypes == list(COLUMN_TYPES.items())
    assert collect_key_values(read_table(spark, path)) == [("a", 1), ("a", 2)]


def test_upserts_keep_latest_row_per_key_in_unpartitioned_table(spark, path):
    table = Table.create(spark, path, TableLayout(COLUMN_TYPES, key=["key"]))
    table.replace(rows(spark, a=1, b=1, c=1))
    table.upsert(rows(spark, b=2, d=2, e=2))
    table.upsert(rows(spark, c=3, d=3))
    assert collect_key_values(table.read()) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("d", 3),
        ("e", 2),
    ]


def test_upserts_keep_latest_row_per_key_after_compaction(spark, path, monkeypatch):
    monkeypatch.setattr(tables, "WRITES_PER_MERGE", 2)
    table = Table.create(spark, path, KEYED_LAYOUT)
    table.replace(rows(spark, a=1, b=1))
    bulk_files = set(table.read().inputFiles())
    for values in [{"b": 2, "c": 2}, {"b": 3}, {"c": 4}, {"d": 5}, {"d": 6}]:
        table.upsert(rows(spark, **values))
    expected = [("a", 1), ("b", 3), ("c", 4), ("d", 6)]
    assert collect_key_values(table.read()) == expected
    assert count_write_dirs(table) == 3 and bulk_files < set(table.read().inputFiles())
    table.compact()
    assert collect_key_values(table.read()) == expected
    assert (count_write_dirs(table), len(table.unused_folders())) == (1, 9)


def test_auto_compaction_merges_micro_batches_but_not_bulk_appends(
    spark, path, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_MERGE", 2)
    table = Table.create(spark, path, UNKEYED_LAYOUT)
    for batch_id in [
        None,
        None,
        None,
        MicroBatchId("s", 0),
        MicroBatchId("s", 1),
        MicroBatchId("s", 2),
    ]:
        table.append(rows(spark, a=1), batch=batch_id)
    assert (table.read().count(), count_write_dirs(table)) == (6, 5)


def test_replace_preserves_snapshot_for_existing_readers(spark, path):
    table = Table.create(spark, path, KEYED_LAYOUT)
    table.replace(rows(spark, a=1))
    snapshot_df = table.read()
    table.replace(rows(spark, b=2))
    assert (collect_key_values(snapshot_df), collect_key_values(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_failure_before_commit_leaves_table_unchanged(spark, path, stop_at_commit):
    table = Table.create(spark, path, UNKEYED_LAYOUT)
    table.append(rows(spark, a=1), source_files=["first"])
    with stop_at_commit(path):
        table.append(rows(spark, b=2), source_files=["second"])
    assert collect_key_values(table.read()) == [("a", 1)]
    assert table.unfinished(["first", "second"]) == ["second"]


def test_replayed_batch_is_ignored(spark, path):
    table = Table.create(spark, path, UNKEYED_LAYOUT)
    for value, batch_id in enumerate(
        [("one", 0), ("other", 0), ("one", 0), ("one", 1)]
    ):
        table.append(rows(spark, a=value), batch=MicroBatchId(*batch_id))
    assert collect_key_values(table.read()) == [("a", 0), ("a", 1), ("a", 3)]


def test_invalid_operations_raise_errors(spark, path):
    with pytest.raises(FileNotFoundError):
        Table(spark, path).read()
    table = Table.create(spark, path, UNKEYED_LAYOUT)
    with pytest.raises(ValueError, match="layout"):
        Table.create(spark, path, KEYED_LAYOUT)
    with pytest.raises(ValueError, match="without a key"):
        table.upsert(rows(spark, a=1))


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
