"""Tests for the daily panel and its features, using small inputs with known results."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from emberline.operators import windows
from emberline.operators.features import (
    FEATURE_TYPES,
    engineer_features,
    with_calendar_features,
)
from emberline.operators.panel import PANEL_TYPES, build_daily_panel
from emberline.operators.validation import normalize_detections
from emberline.schema import to_ddl
from tests.builders import make_detection, make_df
from tests.comparison import assert_same_rows, assert_same_table

EXPECTED_STDDEVS = [0, 0.707107, 1, 1.290994, 1.581139, 1.870829, 2.160247, 2.160247]


def make_panel(spark, days_apart):
    """Build a single-municipality panel with measure values from 1 to 8."""
    base_date = date(2024, 1, 1)
    rows = [
        (
            base_date + timedelta(n * days_apart),
            "A",
            *[float(n)] * 2,
            n,
            float(n),
            -5.0,
            float(n),
            "Baixo",
        )
        for n in range(8, 0, -1)
    ]
    return spark.createDataFrame(rows, to_ddl(PANEL_TYPES))


def collect_by_day(features_df):
    return features_df.orderBy("data").toArrow().to_pydict()


def test_row_based_windows_ignore_date_gaps(spark):
    actual = collect_by_day(
        windows.with_trailing_features(make_panel(spark, days_apart=40))
    )
    assert actual["riscofogo_media_movel_7"] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]
    assert actual["riscofogo_volatilidade_7"] == pytest.approx(EXPECTED_STDDEVS)
    assert actual["riscofogo_max_14"] == [1, 2, 3, 4, 5, 6, 7, 8]
    assert actual["precipitacao_min_7"] == [1, 1, 1, 1, 1, 1, 1, 2]
    assert actual["precipitacao_acumulada_7"] == [1, 3, 6, 10, 15, 21, 28, 35]


def test_lagged_windows_exclude_current_row(spark):
    actual = collect_by_day(
        windows.with_trailing_features(
            make_panel(spark, 1), windows.LAGGED_FEATURES, lag=1
        )
    )
    assert actual["riscofogo_media_movel_7"] == [None, 1, 1.5, 2, 2.5, 3, 3.5, 4]
    assert actual["riscofogo_volatilidade_7"] == pytest.approx(
        [0, *EXPECTED_STDDEVS[:-1]]
    )
    assert actual["riscofogo_max_14"] == [None, 1, 2, 3, 4, 5, 6, 7]
    assert actual["precipitacao_min_7"] == [None, 1, 1, 1, 1, 1, 1, 1]
    assert actual["precipitacao_acumulada_7"] == [None, 1, 3, 6, 10, 15, 21, 28]


def test_day_and_row_based_windows_differ_only_with_date_gaps(spark):
    daily_df = make_panel(spark, 1)
    assert_same_table(
        windows.with_trailing_features(daily_df, unit="days"),
        windows.with_trailing_features(daily_df),
    )
    actual = collect_by_day(
        windows.with_trailing_features(make_panel(spark, 6), unit="days")
    )
    assert actual["precipitacao_acumulada_7"] == [1, 3, 5, 7, 9, 11, 13, 15]
    with pytest.raises(ValueError, match="weeks"):
        windows.with_trailing_features(daily_df, unit="weeks")


def test_deltas_and_recent_fire_days(spark):
    actual = collect_by_day(
        windows.with_recent_fire_days(windows.with_deltas(make_panel(spark, 3)))
    )
    assert actual["riscofogo_delta_1"] == [None] + [1] * 7
    assert actual["dias_com_fogo_7"] == [None] * 7 + [7]


def test_dry_soil_flag_requires_long_dry_spell_and_low_precipitation(spark):
    cases = {
        "dry": (8, 4.9),
        "short spell": (7, 4.9),
        "wet": (8, 5.0),
        "wet but for noise": (8, 5 - 1e-12),
    }
    rows = [
        (date(2024, 1, day), name, *values)
        for name, values in cases.items()
        for day in (1, 2)
    ]
    panel_df = spark.createDataFrame(
        rows, "data date, municipio string, diasemchuva int, precipitacao double"
    )
    flagged_df = windows.with_dry_soil(panel_df).filter("solo_seco != 0")
    assert_same_rows(
        flagged_df.select("municipio", F.day("data")).collect(), [("dry", 2)]
    )


def test_cyclical_encoding_wraps_day_366_to_day_1(spark):
    dates_df = spark.createDataFrame(
        [(date(2024, 12, 31),), (date(2025, 1, 1),)], "data date"
    )
    day_366_sin, day_1_sin = collect_by_day(with_calendar_features(dates_df))[
        "diaano_sin"
    ]
    assert day_366_sin == pytest.approx(day_1_sin)


def test_features_match_schema_and_constant_coordinate_normalizes_to_null(spark):
    features_df = engineer_features(make_panel(spark, 1))
    assert features_df.dtypes == list(FEATURE_TYPES.items())
    actual = collect_by_day(features_df)
    assert actual["latitude_norm"] == [None] * 8
    assert actual["longitude_norm"] == pytest.approx([n / 7 for n in range(8)])


def test_unvalidated_panel_keeps_invalid_frp_and_ignores_invalid_weather(spark):
    rows = [
        make_detection(1, frp=10),
        make_detection(2, frp=-999, riscofogo=-999),
        make_detection(3, municipio="all faulty", riscofogo=-999),
        make_detection(4, municipio=None),
        make_detection(5, municipio="no power", frp=None),
    ]
    panel_df = build_daily_panel(normalize_detections(make_df(spark, "hotspots", rows)))
    expected = [("A", -989.0, 0.5), ("no power", 0.0, 0.5)]
    assert_same_rows(
        panel_df.select("municipio", "frp", "riscofogo").collect(), expected
    )


def test_same_name_municipalities_merge_unless_grouped_by_state(spark):
    detections_df = normalize_detections(
        make_df(spark, "hotspots", [make_detection(1), make_detection(2, estado="AM")])
    )
    assert build_daily_panel(detections_df).count() == 1
    assert (
        build_daily_panel(detections_df, ["data", "estado", "municipio"]).count() == 2
    )
