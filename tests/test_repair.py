"""Tests for validation and repair on small inputs with known results."""

import pytest

from emberline.operators.panel import build_daily_panel
from emberline.operators.repair import (
    RepairMode,
    get_recovered_detections,
    get_usable_detections,
)
from emberline.operators.validation import (
    filter_rejected_detections,
    filter_valid_detections,
)
from tests.builders import make_detection, make_df
from tests.comparison import assert_same_rows
from tests.odd_rows import make_edge_case_detections

ONE_DAY_DETECTIONS = [
    make_detection(1),
    make_detection(
        2, latitude=-5.03, frp=30, riscofogo=1, diasemchuva=8, precipitacao=2
    ),
    make_detection(
        3, latitude=-5.01, frp=20, riscofogo=-999, diasemchuva=2, precipitacao=1
    ),
    make_detection(4, latitude=-5.10, frp=-999),
    make_detection(5, bioma="Cerrado", frp=400, riscofogo=0.25, diasemchuva=10),
    make_detection(6, frp=None),
    make_detection(7, municipio="B", riscofogo=-999),
    make_detection(
        8, latitude=-5.02, frp=5, riscofogo=0.25, diasemchuva=1, precipitacao=-1
    ),
]


def collect_donor_ids(spark, rows):
    recovered_df = get_recovered_detections(
        make_df(spark, "hotspots", rows), keep=["hotspot_id"]
    )
    return {row.hotspot_id: row.donor_id for row in recovered_df.collect()}


def test_union_of_valid_and_rejected_rows_equals_input(spark):
    raw_df = make_df(spark, "hotspots", make_edge_case_detections())
    union_df = filter_valid_detections(raw_df).unionByName(
        filter_rejected_detections(raw_df)
    )
    assert_same_rows(
        union_df.select("hotspot_id").collect(), raw_df.select("hotspot_id").collect()
    )


@pytest.mark.parametrize(
    ("mode", "kept", "day"),
    [
        (RepairMode.OFF, [1, 2], (90.0, 0.75, 8, 1.0, "Baixo")),
        (RepairMode.STRICT, [1, 2, 3], (110.0, 2 / 3, 8, 1.0, "Médio")),
        (RepairMode.PERMISSIVE, [1, 2, 3, 5, 8], (515.0, 0.5, 10, 0.4, "Alto")),
    ],
)
def test_each_repair_mode_yields_different_daily_risk_class(spark, mode, kept, day):
    usable_df = get_usable_detections(
        make_df(spark, "hotspots", ONE_DAY_DETECTIONS), mode, keep=["hotspot_id"]
    )
    assert sorted(row.hotspot_id for row in usable_df.collect()) == kept
    columns = ["frp", "riscofogo", "diasemchuva", "precipitacao", "categoria_risco"]
    assert_same_rows(build_daily_panel(usable_df).select(columns).collect(), [day])


def test_donors_are_within_five_km_and_exclude_repaired_rows(spark):
    rows = [
        make_detection(1, latitude=0),
        make_detection(2, latitude=0.0449, frp=-999),
        make_detection(3, latitude=0.0450, frp=-999),
    ]
    assert collect_donor_ids(spark, rows) == {2: 1}


def test_donor_distance_ties_are_broken_by_lowest_id(spark):
    rows = [
        make_detection(9, latitude=-5.01),
        make_detection(7, latitude=-4.99),
        make_detection(1, frp=-999),
    ]
    assert collect_donor_ids(spark, rows) == {1: 7}


def test_duplicate_faulty_rows_are_all_recovered(spark):
    raw_df = make_df(
        spark,
        "hotspots",
        [make_detection(1), make_detection(2, frp=-999), make_detection(3, frp=-999)],
    )
    assert [row.frp for row in get_recovered_detections(raw_df).collect()] == [60, 60]


def test_extra_join_keys_restrict_donor_matches(spark):
    raw_df = make_df(
        spark,
        "hotspots",
        [make_detection(1), make_detection(2, frp=-999, source_file="b.csv")],
    )
    assert get_recovered_detections(raw_df).count() == 1
    assert get_recovered_detections(
        raw_df, keys=["source_file", "data", "municipio"]
    ).isEmpty()
