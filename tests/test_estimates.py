"""Tests that compare approximate aggregations and clustering against exact results."""

import numpy as np
import pandas as pd
import pytest

from emberline.queries import inputs, reports
from tests.builders import make_detection, write_tables


@pytest.fixture(scope="module", params=["odd", "larger"])
def folder(request, data_dir, samples):
    return data_dir if request.param == "odd" else str(samples / "sf0.1")


@pytest.fixture(scope="module")
def valid(spark, folder):
    return inputs.read_valid_hotspots(spark, folder).toArrow().to_pandas()


def test_approx_percentiles_are_within_rank_error(spark, folder, valid):
    rows_by_state = {
        state if pd.notna(state) else None: rows
        for state, rows in valid.groupby("estado", dropna=False)
    }
    estimates = reports.approx_measure_quantiles(spark, folder).collect()
    assert len(estimates) == len(rows_by_state) * 4 * 6
    for row in estimates:
        values = rows_by_state[row.estado][row.measure]
        tolerance = 0.005 * len(values) + 1
        target_rank = len(values) * row.pct / 100
        assert row.detections == len(values) and (values == row.estimate).any()
        first_rank = (values < row.estimate).sum() + 1
        last_rank = (values <= row.estimate).sum()
        assert first_rank - tolerance <= target_rank <= last_rank + tolerance


def test_approx_burning_cell_counts_are_within_five_percent(spark, folder, valid):
    rows = valid[(valid.latitude.abs() <= 90) & (valid.longitude.abs() <= 180)]
    cells = np.floor(rows[["latitude", "longitude"]] * 64)
    month = rows.detected_at.dt.strftime("%Y-%m")
    cells_by_period = (
        {"all": cells}
        | dict(list(cells.groupby(month)))
        | dict(list(cells.groupby(month.str[:4])))
    )
    estimates = reports.approx_burning_cells(spark, folder).collect()
    assert sorted(row.period for row in estimates) == sorted(cells_by_period)
    for row in estimates:
        assert row.detections == len(cells_by_period[row.period])
        assert row.cells == pytest.approx(
            len(cells_by_period[row.period].drop_duplicates()), rel=0.05, abs=2
        )


def test_regimes_fit_better_than_single_cluster_baseline(spark, folder, valid):
    counts = pd.crosstab(valid.municipio, valid.detected_at.dt.month)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    regimes = (
        reports.municipality_regimes(spark, folder).toPandas().set_index("municipio")
    )
    assert regimes.peak_month.to_dict() == counts.idxmax(axis=1).to_dict()
    assert regimes.detections.to_dict() == counts.sum(axis=1).to_dict()
    assert set(regimes.regime) == {0, 1, 2, 3}
    assert (regimes.distance**2).sum() < ((profiles - profiles.mean()) ** 2).sum().sum()


def test_identical_profiles_are_assigned_to_same_regime(spark, tmp_path):
    rows = [
        make_detection(1),
        make_detection(2, municipio="B"),
        make_detection(3, municipio="C", datahora="2024/02/01 00:00:00"),
    ]
    a, b, c = sorted(
        reports.municipality_regimes(
            spark, write_tables(tmp_path, hotspots=rows)
        ).collect()
    )
    assert a.regime == b.regime != c.regime
    assert a.distance == c.distance == 0
