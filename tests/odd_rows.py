"""Edge-case rows for every input table. All data, including the corrupt text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    HEADER,
    make_archive,
    make_change,
    make_detection,
    make_export_line,
    make_reading,
    record,
    write_tables,
)

_EDGE_CASE_NUMBERS = [None, nan, inf, -inf, -999.0, -999.0, -999.0, -1.0, 0.0]
_EDGE_CASE_DETECTION_VALUES = {
    "datahora": [
        None,
        "",
        "2024/02/30 10:00:00",
        "2024-08/01 12:00:00",
        "2024/08/01 12:00:00\n",
    ],
    "satelite": [None, ""],
    "pais": [None, "brasil", "Brasil "],
    "estado": [None, "", "(unknown)"],
    "municipio": [None, "", "a", "A ", "🔥", "\uffee"],
    "bioma": [None, "Cerrado", "Amazo\u0302nia"],
    "diasemchuva": [None, -999, -999, -1, 5000],
    "precipitacao": _EDGE_CASE_NUMBERS,
    "riscofogo": _EDGE_CASE_NUMBERS,
    "frp": _EDGE_CASE_NUMBERS,
    "latitude": [None, nan, inf, 0.0, 95.0],
    "longitude": [None, nan, -inf, 0.0, 305.0],
}

# A typical location, both sides of the antimeridian, near the North Pole, and the origin (0, 0).
_CLUSTER_CENTRES = [
    (-5.0, -55.0),
    (10.0, 180.0),
    (10.0, -180.0),
    (89.99, 0.0),
    (0.0, 0.0),
]


def make_edge_case_detections(count: int = 1500, seed: int = 1) -> list[dict]:
    """Generate detections, injecting null, invalid or unusual values into some rows.

    Coordinates lie on a dense grid to produce duplicate points and tied distances.
    """
    rng = random.Random(seed)
    rows = []
    for hotspot_id in rng.sample(range(-count, count), count):
        latitude, longitude = rng.choice(_CLUSTER_CENTRES)
        day = rng.choice(
            ["2024/02/29", "2024-03-01", "2024/06/30", "2024-07-01", "2024/12/31"]
        )
        row = make_detection(
            hotspot_id,
            source_file=rng.choice(["a.csv", "b c.csv"]),
            loaded_at=rng.choice(
                [datetime(2023, 1, 1), datetime(2024, 3, 1), datetime(2025, 1, 1)]
            ),
            datahora=f"{day} {rng.choice(['00:00:00', '12:00:00', '23:59:59'])}",
            municipio=rng.choice("AAB"),
            diasemchuva=rng.randrange(20),
            riscofogo=rng.randrange(5) / 4,
            frp=rng.choice([0.0, 0.1, 12.5, 99.9]),
            latitude=latitude + rng.randint(-4, 4) / 128,
            longitude=longitude + rng.randint(-4, 4) / 128,
        )
        for column in rng.sample(
            list(_EDGE_CASE_DETECTION_VALUES), rng.choice([0, 0, 1, 1, 2])
        ):
            row[column] = rng.choice(_EDGE_CASE_DETECTION_VALUES[column])
        rows.append(row)
    return rows


def make_edge_case_exports() -> dict[str, list[str]]:
    """Return CSV lines by file name, covering edge-case file names, headers and rows."""
    numeric_values = [
        '"1,5"',
        " 7 ",
        "1e2",
        "1e999",
        "-999.0",
        "3.5",
        "+.5",
        "5.",
        "0x10",
        "1d",
        "Infinity",
    ]
    numeric_values += ["2147483648", "NA", "N/A", "NaN", "null", '""', "NULL", "٣"]
    municipality_names = [
        '"A, ""B"""',
        'A"B',
        " A ",
        "A\\",
        "A\tB",
        '"A',
        "x" * 20_000,
        '"' + 'y""' * 5000 + '"',
    ]
    return {
        "odd values.csv": [
            "",
            "\ufeff" + HEADER,
            *(make_export_line(diasemchuva=text, frp=text) for text in numeric_values),
            "",
            *(make_export_line(municipio=text) for text in municipality_names),
            HEADER,
            make_export_line() + ",surplus",
            make_export_line(datahora="2024/02/30 10:00:00"),
            "#2024/08/01 12:00:00,S",
            ",,,,,,,,,,,",
        ],
        "_hidden [1]: 100%+{a,b}*.csv": [
            HEADER.upper(),
            make_export_line(),
            make_export_line(),
        ],
        ".csv": ['frp,"a,b",,DATAHORA', "1,2,3,2024-08-01 12:00:00"],
        "a%20b.csv": [
            HEADER,
            make_export_line(riscofogo=-999),
            make_export_line(frp=1),
            make_export_line(frp=2),
        ],
        "header only.csv": [HEADER],
        "blank.csv": ["", ""],
        "upper.CSV": [HEADER, make_export_line()],
        "old.csv/copy.csv": [HEADER, make_export_line()],
    }


def make_edge_case_readings(count: int = 400, seed: int = 2) -> list[dict]:
    """Generate weather readings with duplicates and missing or invalid values.

    Arrival times can be early, late, exactly midnight or null.
    """
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        day = date(2024, 6, 20) + timedelta(rng.randrange(20))
        midnight = datetime(day.year, day.month, day.day)
        row = make_reading(
            day,
            point_id=rng.choice([-(2**63), 1, 2]),
            municipio=rng.choice(["A", "A", "B", "a", ""]),
            precipitacao=rng.choice([0.0] * 12 + [2.5]),
            riscofogo=rng.choice([0.0, 0.07, 0.29, 0.57, 1.0, 3.0]),
            received_at=midnight
            + timedelta(hours=rng.choice([-30, 12, 22, 24, 72, 400])),
        )
        column = rng.choice(list(row)[1:])
        if rng.random() < 0.5:
            row[column] = (
                rng.choice(_EDGE_CASE_NUMBERS)
                if isinstance(row[column], float)
                else None
            )
        rows.append(row)
    return rows + rows[:20]


def make_edge_case_history(
    ids: int = 150, seed: int = 3
) -> tuple[list[dict], list[dict]]:
    """Generate records and a change feed with low-cardinality values, so many changes are no-ops."""
    rng = random.Random(seed)

    def make_payload() -> dict:
        values = rng.choice([("A", 1.0, None), ("A", nan, ""), (None, None, None)])
        return dict(zip(["municipio", "frp", "remark"], values))

    records = [
        record(
            f"r{index}",
            is_deleted=rng.random() < 0.3,
            deleted_at=rng.choice([None, None, datetime(2025, 1, 1)]),
            deleted_by=rng.choice([None, None, "clerk"]),
            updated_at=rng.choice([datetime(2024, 12, 2), datetime(2026, 1, 1)]),
            **make_payload(),
        )
        for index in range(0, ids, 2)
    ]
    change_kinds = ["insert", "update", "update", "delete", "restore", "UPDATE"]
    changes = [
        make_change(
            change_id,
            f"r{rng.choice([0, 1]) if rng.random() < 0.3 else rng.randrange(ids)}",
            rng.choice(change_kinds),
            day=rng.randint(1, 5),
            actor=rng.choice([None, "clerk"]),
            **make_payload(),
        )
        for change_id in range(ids * 8)
    ]
    return records, changes + rng.sample(changes, ids)


def write_with_edge_cases(sample_dir: Path, folder: Path) -> None:
    """Copy the sample tables to ``folder``, adding edge-case rows and randomizing row order."""
    records, changes = make_edge_case_history()
    tables = {
        "hotspots": make_edge_case_detections(),
        "export_lines": make_archive(make_edge_case_exports()),
        "weather_readings": make_edge_case_readings(),
        "fire_records": records,
        "record_changes": changes,
    }
    for name, rows in tables.items():
        rows += pq.read_table(sample_dir / f"{name}.parquet").to_pylist()
        random.Random(0).shuffle(rows)
    write_tables(folder, **tables)
