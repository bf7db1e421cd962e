"""Test streaming jobs against late data, replayed batches, and mid-batch failures."""

import random
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, dayofyear

from emberline.models.learners import classify
from emberline.queries import inputs, streams
from emberline.schema import RISK_CLASSES
from emberline.sources.model_store import load_model
from emberline.sources.tables import read_table
from emberline.streaming.alerts import maintain_alerts
from emberline.streaming.batches import for_each_batch
from emberline.streaming.ingest import (
    ingest_exports,
    maintain_features_from_exports,
    route_detections,
)
from emberline.streaming.panel import maintain_panel, maintain_rolling_features
from emberline.streaming.records import maintain_records
from emberline.streaming.repair import maintain_repairs
from emberline.streaming.replay import replay_rows
from tests.builders import (
    HEADER,
    make_arrow_table,
    make_change,
    make_detection,
    make_export_line,
    make_df,
    record,
    write_exports,
)
from tests.comparison import assert_same_rows, assert_same_table
from tests.odd_rows import make_edge_case_history
from tests.step_by_step import replay_changes


class StreamHarness:
    """Run a streaming job on a Parquet directory, rebuilding and restarting it for each file."""

    def __init__(self, spark, folder, job, source="hotspots"):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.source = source
        self.inbox = folder / "inbox"
        self.inbox.mkdir()

    def deliver(self, *rows):
        file_index = len(list(self.inbox.iterdir()))
        pq.write_table(
            make_arrow_table(self.source, rows), self.inbox / f"{file_index}.parquet"
        )
        self.catch_up()

    def catch_up(self):
        schema = make_df(self.spark, self.source, []).schema
        stream_df = self.spark.readStream.schema(schema).parquet(str(self.inbox))
        self.job(stream_df, str(self.folder)).trigger(
            availableNow=True
        ).start().awaitTermination()

    def forget_batch(self, batch_id):
        """Simulate a crash after a batch is written but before its checkpoint is committed."""
        for commit_file in (self.folder / "checkpoint" / "commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()

    @contextmanager
    def other_buckets_unreadable(self, table_names, column, value):
        """Temporarily corrupt the tables' data files outside the bucket that contains `value`."""
        files = [
            file
            for name in table_names
            for file in (self.folder / name).rglob("part-*.parquet")
        ]
        target_buckets = {
            f.parent.name
            for f in files
            if value in pq.read_table(f)[column].to_pylist()
        }
        backups = {
            file: file.read_bytes()
            for file in files
            if file.parent.name not in target_buckets
        }
        assert len(backups) > len(files) / 2
        for file in backups:
            file.write_bytes(b"corrupted on purpose")
        yield
        for file, content in backups.items():
            file.write_bytes(content)

    def table(self, name):
        return read_table(self.spark, str(self.folder / name))

    def values(self, name, *columns):
        return sorted(tuple(row) for row in self.table(name).select(*columns).collect())


def detection_at(hotspot_id, day, hour=12, **overrides):
    return make_detection(
        hotspot_id, datahora=f"2024/{day} {hour:02}:00:00", **overrides
    )


def test_exports_are_ingested_exactly_once_after_failure(
    spark, tmp_path, stop_at_commit, configure
):
    # These limits force the first file into multiple splits and prevent whole-file reads.
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.sources.binaryFile.maxLength": 1,
        }
    )

    def ingest_files(files):
        job = ingest_exports(
            spark, write_exports(tmp_path / "inbox", files), str(tmp_path)
        )
        job.trigger(availableNow=True).start().awaitTermination()

    with stop_at_commit("/raw"):
        ingest_files(
            {"a.csv": [HEADER, *[make_export_line()] * 50], "notes.txt": ["a", "b"]}
        )
    ingest_files(
        {
            "b[1].csv": ["", "frp", "1", "frp"],
            "old/c.csv": ["frp", "2"],
            "d.csv/e.csv": ["frp", "3"],
        }
    )
    raw_df = read_table(spark, str(tmp_path / "raw")).select("source_file", "frp")
    assert_same_rows(
        raw_df.collect(),
        [("a.csv", 60.0)] * 50 + [("b[1].csv", 1.0), ("b[1].csv", None)],
    )


def test_ingest_commits_multipart_exports_atomically_and_includes_hidden_files(
    spark, tmp_path
):
    file_names = [
        *(f"long.csv/part-0000{n}" for n in range(3)),
        "short.csv",
        "_hidden.csv",
    ]
    input_dir = write_exports(
        tmp_path / "inbox", dict.fromkeys(file_names, [HEADER, make_export_line()])
    )
    job = ingest_exports(spark, input_dir, str(tmp_path), files_per_batch=1)
    job.trigger(availableNow=True).start().awaitTermination()
    writes = spark.read.parquet(str(tmp_path / "raw" / "data")).groupBy(
        "write_id", "source_file"
    )
    assert_same_rows(
        writes.count().drop("write_id").collect(),
        [("long.csv", 3), ("short.csv", 1), ("_hidden.csv", 1)],
    )


def test_features_recover_from_failure_between_table_commits(
    spark, tmp_path, stop_at_commit
):
    table_paths = (str(tmp_path / "raw"), str(tmp_path / "features"))
    input_dir = write_exports(
        tmp_path / "inbox", {"b.csv": [HEADER, make_export_line(frp=-999)]}
    )
    job = maintain_features_from_exports(spark, input_dir, *table_paths).trigger(
        availableNow=True
    )
    write_exports(tmp_path / "inbox", {"a.csv": [HEADER, make_export_line(frp=7)]})
    with stop_at_commit("/features"):
        job.start().awaitTermination()
    job.start().awaitTermination()
    features_df = read_table(spark, table_paths[1]).select(
        "frp", "detections", "repaired"
    )
    assert features_df.collect() == [(14, 2, 1)]


def test_routing_writes_no_duplicates_after_failure_between_commits(
    spark, tmp_path, stop_at_commit
):
    stream = StreamHarness(spark, tmp_path, route_detections)
    with stop_at_commit("/rejected"):
        stream.deliver(make_detection(1), make_detection(2, frp=-999))
    stream.catch_up()
    assert stream.values("valid", "hotspot_id", "frp") == [(1, 60)]
    assert stream.values("rejected", "hotspot_id", "frp") == [(2, -999)]


def test_panel_includes_late_rows_and_ignores_replayed_batch(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, maintain_panel)
    stream.deliver(
        detection_at(1, "01/01", riscofogo=0),
        detection_at(2, "01/01", riscofogo=0),
        detection_at(3, "12/31"),
    )
    stream.deliver(detection_at(4, "01/01", riscofogo=0.75, frp=400))
    stream.forget_batch(1)
    stream.catch_up()
    assert stream.values("panel", "data", "frp", "riscofogo", "categoria_risco") == [
        (date(2024, 1, 1), 520, 0.25, "Alto"),
        (date(2024, 12, 31), 60, 0.5, "Baixo"),
    ]


def test_late_data_updates_subsequent_rolling_features(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, maintain_rolling_features)
    stream.deliver(
        detection_at(1, "01/01", precipitacao=1),
        detection_at(2, "09/01", precipitacao=4),
    )
    stream.deliver(detection_at(3, "05/01", precipitacao=2))
    assert stream.values("features", "precipitacao_acumulada_7") == [(1,), (3,), (7,)]


def test_late_row_reads_one_bucket_and_rewrites_thirty_days(spark, tmp_path):
    days = [date(2023, 1, 1) + timedelta(n) for n in range(700)]
    detections = [
        make_detection(n, datahora=f"{day} 12:00:00") for n, day in enumerate(days)
    ]
    stream = StreamHarness(spark, tmp_path, maintain_rolling_features)
    stream.deliver(*detections)
    stream.deliver(*(make_detection(1000 + n, municipio=str(n)) for n in range(20)))
    with stream.other_buckets_unreadable(["features"], "municipio", "A"):
        stream.deliver(detections[1] | {"precipitacao": 8})
    latest_write_df = spark.read.parquet(
        str(max((tmp_path / "features" / "data").iterdir()))
    )
    assert [row.precipitacao_acumulada_30 for row in latest_write_df.collect()] == [
        4
    ] * 30
    assert stream.table("features").count() == 720


def test_single_change_reads_one_history_bucket(spark, tmp_path):
    records = [record(str(n)) for n in range(30)]
    changes = [make_change(n, str(n), "delete", day=5) for n in range(30)]
    late_change = make_change(99, "7", "update", day=1, frp=2)
    job = partial(maintain_records, initial=make_df(spark, "fire_records", records))
    stream = StreamHarness(spark, tmp_path, job, "record_changes")
    stream.deliver(*changes)
    with stream.other_buckets_unreadable(["initial", "changes"], "id", "7"):
        stream.deliver(late_change)
    expected_df = make_df(
        spark, "fire_records", replay_changes(records, [*changes, late_change])
    )
    assert_same_table(stream.table("records"), expected_df)


def test_closer_donor_replaces_previous_donor(spark, tmp_path, stop_at_commit):
    stream = StreamHarness(spark, tmp_path, maintain_repairs)
    stream.deliver(make_detection(1, frp=-999))
    assert stream.table("repairs").isEmpty()
    stream.deliver(make_detection(2, latitude=-5.03, frp=2))
    assert stream.values("repairs", "hotspot_id", "donor_id", "frp") == [(1, 2, 2)]
    with stop_at_commit("/repairs"):
        stream.deliver(make_detection(3, latitude=-5.01, frp=3))
    stream.catch_up()
    assert stream.values("repairs", "hotspot_id", "donor_id", "frp") == [(1, 3, 3)]


def test_alert_is_raised_immediately_and_updated_in_place(
    spark, tmp_path, stop_at_commit
):
    stream = StreamHarness(spark, tmp_path, maintain_alerts)
    stream.deliver(detection_at(1, "08/01", hour=10, frp=300))
    assert stream.table("alerts").isEmpty()
    stream.deliver(detection_at(2, "08/01", hour=20, frp=200))
    assert stream.values("alerts", "reached_at", "frp") == [
        (datetime(2024, 8, 1, 20), 500)
    ]
    with stop_at_commit("/alerts"):
        stream.deliver(detection_at(3, "08/01", hour=5, frp=250))
    stream.catch_up()
    assert stream.values("alerts", "reached_at", "frp") == [
        (datetime(2024, 8, 1, 10), 750)
    ]


def test_records_are_correct_after_each_batch_of_out_of_order_changes(spark, tmp_path):
    records, changes = make_edge_case_history(seed=12)
    random.Random(0).shuffle(changes)
    job = partial(maintain_records, initial=make_df(spark, "fire_records", records))
    stream = StreamHarness(spark, tmp_path, job, "record_changes")
    for end in (450, 900, 1350):
        stream.deliver(*changes[end - 450 : end])
        expected_df = make_df(
            spark, "fire_records", replay_changes(records, changes[:end])
        )
        assert_same_table(stream.table("records"), expected_df)


def test_final_scores_match_saved_model_predictions(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        streams, "new_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    scores_df = streams.stream_risk_scoring(spark, data_dir)
    test_df = inputs.build_panel(spark, data_dir).filter(
        col("data") >= inputs.TEST_START
    )
    model = load_model(spark, str(tmp_path / "same-day-model"))
    expected = [
        (
            r.data,
            r.municipio,
            r.riscofogo,
            r.categoria_risco,
            RISK_CLASSES[r.predicted],
            max(r.probabilities),
        )
        for r in classify(
            model, test_df.withColumn("diaano", dayofyear("data"))
        ).collect()
    ]
    assert expected
    assert_same_rows(scores_df.collect(), expected)


def test_replay_splits_rows_into_batches_without_partitioned_write(
    spark, tmp_path, monkeypatch
):
    # A partitioned write sorts all the rows of a task in memory.
    monkeypatch.delattr(DataFrameWriter, "partitionBy")

    def collect_batches(arrival_times):
        folder = str(tmp_path / str(len(arrival_times)))
        batches = []
        history_df = spark.createDataFrame(
            list(enumerate(arrival_times)), "id int, arrival int"
        )

        def capture_batch(batch_df, batch_id):
            batches.append(sorted(row.id for row in batch_df.collect()))

        job = partial(for_each_batch, folder=folder, handle=capture_batch)
        replay_rows(history_df, col("arrival"), folder, job)
        return batches

    assert collect_batches([90, 0, 45, None, 29, 60]) == [[1, 4], [2], [0, 3, 5]]
    assert collect_batches([90, 0]) == [[1], [0]]
    assert collect_batches([]) == []
