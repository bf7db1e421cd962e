"""End-to-end CLI tests, from input files to output tables."""

import pytest

from emberline import cli
from emberline.plans.records import open_records_table
from emberline.plans.training import EmptyTrainingSetError
from emberline.sources.tables import read_table
from tests.builders import (
    HEADER,
    make_change,
    make_detection,
    make_export_line,
    make_df,
    record,
    write_exports,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test session and expands ``@`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_load_build_and_refresh(spark, tmp_path, run):
    write_exports(
        tmp_path / "inbox",
        {"a.csv": [HEADER, make_export_line(), make_export_line(frp=-999)]},
    )
    run("load-exports @inbox @raw")
    run("build-features @raw @features --repair off")
    assert read_table(spark, f"{tmp_path}/features").first().frp == 60

    write_exports(tmp_path / "inbox", {"b.csv": [HEADER, make_export_line(frp=1)]})
    run("load-exports @inbox @raw --quarantine @quarantine")
    run("refresh-features @raw @features b.csv --repair off")
    assert read_table(spark, f"{tmp_path}/features").first().frp == 61


def test_stream_records_and_export(spark, tmp_path, run):
    make_df(
        spark, "hotspots", [make_detection(1, frp=600), make_detection(2)]
    ).write.parquet(f"{tmp_path}/inbox")
    run("watch-detections alerts @inbox @job")
    run("add-records @job/alerts @records --actor ranger")
    run("compact @records")
    run("export-json @records @json")
    exported_df = spark.read.json(f"{tmp_path}/json").select("frp", "created_by")
    assert [tuple(row) for row in exported_df.collect()] == [(660, "ranger")]


def test_applies_changes_in_streaming_and_batch_modes(spark, tmp_path, run):
    make_df(spark, "fire_records", [record("a")]).write.parquet(f"{tmp_path}/initial")
    for day, kind in enumerate(["delete", "restore"], start=1):
        change_df = make_df(spark, "record_changes", [make_change(day, "a", kind, day)])
        change_df.write.parquet(f"{tmp_path}/{kind}")
    run("watch-changes @initial @delete @job")
    assert read_table(spark, f"{tmp_path}/job/records").first().is_deleted
    run("apply-changes @restore @job/records")
    assert not read_table(spark, f"{tmp_path}/job/records").first().is_deleted


def test_applies_change_feed_incrementally(spark, tmp_path, run):
    table = open_records_table(
        make_df(spark, "fire_records", map(record, "ab")), f"{tmp_path}/records"
    )
    delete_change = make_change(1, "a", "delete", day=1)
    batches = [
        ([delete_change], ["a"]),
        ([make_change(2, "a", "restore", day=2)], []),
        ([delete_change, make_change(3, "b", "delete", day=3)], ["b"]),
    ]
    for changes, expected_deleted_ids in batches:
        make_df(spark, "record_changes", changes).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        run("apply-changes @feed @records")
        assert [
            row.id for row in table.read().filter("is_deleted").collect()
        ] == expected_deleted_ids


@pytest.mark.parametrize("order", [1, -1], ids=["load first", "watch first"])
def test_batch_and_streaming_loads_skip_already_ingested_files(
    spark, tmp_path, run, order
):
    commands = ["load-exports @inbox @lake/raw", "watch-exports @inbox @lake"][::order]
    for file_count, command in enumerate(commands * 2, start=1):
        write_exports(
            tmp_path / "inbox", {f"{file_count}.csv": [HEADER, make_export_line()]}
        )
        run(command)
        assert read_table(spark, f"{tmp_path}/lake/raw").count() == file_count


def test_merged_detections_are_not_double_counted_in_features(spark, tmp_path, run):
    make_df(spark, "hotspots", [make_detection(1), make_detection(2)]).write.parquet(
        f"{tmp_path}/raw"
    )
    lines = [make_export_line(frp=70), make_export_line(frp=-999, latitude=-5.01)]
    write_exports(tmp_path / "inbox", {"a.csv": [HEADER, *lines]})
    run("merge-exports @raw @inbox @merged @quarantine")
    run("build-features @merged @features")
    assert read_table(spark, f"{tmp_path}/features").first().frp == 140


def test_empty_training_set_raises_and_saves_no_model(spark, tmp_path, run):
    write_tables(tmp_path)
    write_exports(tmp_path / "inbox", {"a.csv": [HEADER, make_export_line()]})
    for command in [
        "train-from-exports @inbox @model 2020-01-01",
        "train-risk @model/features @model 2020-01-01",
        "select-risk @model/features @model",
        "select-risk @model/features @model --cutoffs 2020-01-01 2021-01-01",
        "train-occurrence @model/raw @weather_readings.parquet @model 2020-01-01",
        "tune-occurrence @model/raw @weather_readings.parquet @model 2020-01-01 2021-01-01",
        "forecast @hotspots.parquet @weather_readings.parquet @model",
    ]:
        with pytest.raises(EmptyTrainingSetError):
            run(command)
    assert not (tmp_path / "model" / "models").exists()


def test_runs_queries_by_name(spark, tmp_path, data_dir, run):
    run(f"query class_metrics {data_dir} --output @result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
    with pytest.raises(SystemExit):
        run(f"query unknown {data_dir}")
