"""Tests for the export folder reader and the ingestion jobs."""

import pytest

from emberline.plans.detection_merge import merge_exports
from emberline.plans.raw_load import (
    load_checked_exports,
    load_exports,
    build_load_report,
    summarize_table,
)
from emberline.sources.exports import Exports, list_exports
from emberline.sources.line_archive import unpack_exports
from emberline.sources.tables import read_table
from emberline.tuning import BROADCAST_BYTES, LINES_PER_PART
from tests.builders import (
    HEADER,
    make_archive,
    make_detection,
    make_export_line,
    make_df,
    write_exports,
)
from tests.comparison import assert_same_rows
from tests.meters import measure_bytes_read

READ_BUFFER_BYTES = 2**16


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def make_numbered_lines(count):
    return [make_export_line(frp=number) for number in range(count)]


def load_frp_in_line_order(spark, folder):
    detections = Exports.from_folder(spark, str(folder)).detections()
    return [
        row.frp for row in detections.orderBy("source_file", "line_position").collect()
    ]


def test_lists_only_top_level_csv_files(spark, inbox):
    names = ["a.csv", "a.csv.bak", "notes.txt", "old/b.csv", "old.csv/c.csv"]
    folder = write_exports(inbox, dict.fromkeys(names, [HEADER]))
    assert list(list_exports(spark, folder)) == ["a.csv"]
    with pytest.raises(FileNotFoundError):
        list_exports(spark, f"{folder}/mistyped")


def test_loads_each_file_once_and_preserves_its_name(spark, inbox, table):
    names = ["x y.csv", "_a.csv", "x%20y.csv", ".a.csv", "é+[1]#?.csv"]
    for available_names in (names[:2], names, names):
        folder = write_exports(
            inbox, {name: ["municipio", name] for name in available_names}
        )
        loaded_df = load_exports(spark, folder, table).read()
    assert_same_rows(
        loaded_df.select("source_file", "municipio").collect(), zip(names, names)
    )


def test_rejects_duplicate_export_names(spark, inbox):
    folder = write_exports(
        inbox, dict.fromkeys(["x y.csv", "x%20y.csv/part-00000"], [HEADER])
    )
    with pytest.raises(ValueError, match="same export"):
        list_exports(spark, folder)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_preserves_raw_line_text(spark, inbox, configure, broadcast_bytes):
    configure(
        {BROADCAST_BYTES.key: broadcast_bytes, "spark.sql.files.maxPartitionNum": 1}
    )
    # These lines are intentionally malformed.
    lines = [
        "A\ufdd0B,1",
        "\x00A,1",
        "A\rB,1",
        "\ufeffA,1",
        '"A,1',
        "#A\\,1",
        "municipio,frp",
    ]
    files = {f"{n}.csv": [*[" "] * n, "municipio,frp", *lines] for n in (0, 1, 3000)}
    exports = Exports.from_folder(spark, write_exports(inbox, files))
    lines_df = exports.lines.orderBy("source_file", "line_position")
    assert [row.line_text for row in lines_df.collect()] == lines * 3


def test_splits_on_carriage_returns_when_file_has_no_line_feeds(spark, inbox):
    write_exports(inbox, {"b.csv": ["frp", "3"]})
    (inbox / "a.csv").write_bytes(b"frp\r1\r2")
    assert load_frp_in_line_order(spark, inbox) == [1, 2, 3]


def test_reads_headers_from_first_buffer_and_scans_lines_once(spark, inbox, table):
    folder = write_exports(inbox, {"a.csv": [HEADER, *make_numbered_lines(20_000)]})
    file_size = (inbox / "a.csv").stat().st_size
    header_bytes_read = measure_bytes_read(
        spark, lambda: Exports.from_folder(spark, folder).headers.collect()
    )
    assert header_bytes_read <= READ_BUFFER_BYTES < file_size / 20
    assert (
        file_size
        <= measure_bytes_read(spark, lambda: load_exports(spark, folder, table))
        < 1.1 * file_size
    )


def test_parses_each_file_with_its_own_header(spark, inbox):
    files = {
        "a.csv": ["\ufeffFRP,Municipio\r", "1,A\r"],
        "b.csv": [
            "",
            '"extra","MUNICIPIO","frp"',
            'x,"B, ""b""",2,surplus',
            " ",
            "x, C ",
        ],
        "c.csv": ["diasemchuva", "-999.0"],
    }
    detections = Exports.from_folder(spark, write_exports(inbox, files)).detections()
    assert_same_rows(
        detections.select("source_file", "municipio", "frp", "diasemchuva").collect(),
        [
            ("a.csv", "A", 1.0, None),
            ("b.csv", 'B, "b"', 2.0, None),
            ("b.csv", " C ", None, None),
            ("c.csv", None, None, -999),
        ],
    )


def test_preserves_line_order_across_input_splits(spark, inbox, configure):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    write_exports(inbox, {"a.csv": [HEADER, *make_numbered_lines(200)]})
    assert load_frp_in_line_order(spark, inbox) == list(range(200))


def test_unpacks_large_archived_export_into_ordered_part_files(spark, inbox, configure):
    configure({LINES_PER_PART.key: 20})
    lines = make_archive(
        {
            "a.csv": ["", HEADER, *make_numbered_lines(200)],
            "b.csv": [HEADER, make_export_line()],
        }
    )
    shuffled_df = make_df(spark, "export_lines", lines[::-1]).repartition(5)
    assert unpack_exports(shuffled_df, str(inbox)) == ["a.csv", "b.csv"]
    assert len(list_exports(spark, str(inbox))["a.csv"]) == 11
    assert (inbox / "b.csv").read_text().splitlines() == [HEADER, make_export_line()]
    assert load_frp_in_line_order(spark, inbox) == [*range(200), 60]


def test_interrupted_load_ingests_each_file_exactly_once(
    spark, inbox, table, stop_at_commit
):
    folder = write_exports(
        inbox, {f"{n}.csv": [HEADER, *[make_export_line()] * n] for n in range(4)}
    )
    load_exports(spark, folder, table, stop_after_files=2)
    with stop_at_commit(table):
        load_exports(spark, folder, table)
    assert read_table(spark, table).count() == 1
    load_exports(spark, folder, table, files_per_commit=1)
    loaded_table = load_exports(spark, folder, table)
    assert_same_rows(
        build_load_report(loaded_table).collect(),
        [(f"{n}.csv", n, 1) for n in range(4)],
    )
    summary = summarize_table(loaded_table.read().select("frp", "pais"))
    assert (summary.rows, summary.columns, len(summary.preview)) == (6, 2, 5)


def test_validated_lines_are_loaded_or_quarantined_exactly_once(
    spark, inbox, table, quarantine, stop_at_commit
):
    # The last two lines are intentionally malformed.
    lines = [
        make_export_line(frp=-1),
        make_export_line(frp="NA"),
        make_export_line(frp="x", datahora="x"),
        "short",
    ]
    folder = write_exports(inbox, {"a.csv": [HEADER, *lines]})
    with stop_at_commit(table):
        load_checked_exports(spark, folder, table, quarantine)
    loaded_table, quarantine_table = load_checked_exports(
        spark, folder, table, quarantine
    )
    assert_same_rows(loaded_table.read().select("frp").collect(), [(-1.0,), (None,)])
    assert_same_rows(
        quarantine_table.read().collect(),
        [("a.csv", lines[2], "datahora,frp"), ("a.csv", "short", "field_count")],
    )


def test_merge_is_independent_of_export_arrival_order(spark, inbox, table, quarantine):
    existing_rows = [
        make_detection(1),
        make_detection(2, latitude=1, frp=1),
        make_detection(3, latitude=1, frp=2),
    ]
    raw_df = make_df(
        spark, "hotspots", [*existing_rows, make_detection(4, satelite=None)]
    )
    newer_lines = [
        make_export_line(frp=3),
        make_export_line(frp="NA", datahora="2024-08-01 12:00:00"),
    ]
    older_lines = [
        make_export_line(frp=4),
        make_export_line(latitude=2, frp=5),
        make_export_line(latitude="NA"),
    ]
    for files in [
        {"b.csv": [HEADER, *newer_lines]},
        {"a.csv": [HEADER, *older_lines]},
        {},
    ]:
        merged = merge_exports(raw_df, write_exports(inbox, files), table, quarantine)
    assert_same_rows(
        merged.read().select("latitude", "frp", "origin").collect(),
        [(-5.0, None, "both"), (1.0, 2.0, "stored"), (2.0, 5.0, "export")],
    )
    assert read_table(spark, quarantine).count() == 2


def test_merge_does_not_shuffle_detections_with_unique_keys(
    spark, inbox, table, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    unique_rows = [make_detection(n, latitude=-n / 8) for n in range(1, 200)]
    duplicate_rows = [
        make_detection(200 + n, latitude=n // 2 + 1.0, frp=float(n)) for n in range(4)
    ]
    raw_df = make_df(spark, "hotspots", unique_rows + duplicate_rows).coalesce(1)
    folder = write_exports(
        inbox, {"a.csv": [HEADER, make_export_line(latitude=2, frp=9)]}
    )
    merged = (
        merge_exports(raw_df, folder, table, f"{table}/quarantine").read().collect()
    )
    # A shuffle at any step would reorder the unique rows.
    assert [row.latitude for row in merged if row.latitude < 0] == [
        d["latitude"] for d in unique_rows
    ]
    assert_same_rows(
        [(row.latitude, row.frp, row.origin) for row in merged if row.latitude > 0],
        [(1.0, 1.0, "stored"), (2.0, 9.0, "both")],
    )
