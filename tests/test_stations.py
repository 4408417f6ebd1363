"""Monthly station series against DuckDB, and trend models against NumPy fits."""

import math

import numpy as np
import pytest

from conftest import assert_same, duck
from quarry.plans import stations as Q


@pytest.mark.parametrize(
    "job,sql",
    [
        (Q.station_monthly_series, Q.STATION_MONTHLY_SERIES_SQL),
        (Q.station_recent_months, Q.STATION_RECENT_MONTHS_SQL),
        (Q.station_growth_rates, Q.STATION_GROWTH_RATES_SQL),
        (Q.station_trip_periodicity, Q.STATION_TRIP_PERIODICITY_SQL),
    ],
    ids=["monthly", "recent", "growth", "periodicity"],
)
def test_series_jobs(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.fixture(scope="module")
def series(data_dir):
    rows = duck(data_dir).sql(f"SELECT strt_statn, t, season, trips FROM ({Q.STATION_MONTHLY_SERIES_SQL}) ORDER BY 1, 2").fetchall()
    out = {}
    for s, t, season, y in rows:
        out.setdefault(s, []).append((t, season, float(y)))
    return {s: np.array(v) for s, v in out.items()}


def test_decomposition_rebuilds_series(spark, data_dir, series):
    got = {}
    for r in Q.monthly_trip_decomposition(spark, data_dir).collect():
        got.setdefault(r.strt_statn, []).append(r)
    s0 = sorted(series)[0]
    v = series[s0]
    y = v[:, 2]
    w = np.r_[0.5, np.ones(11), 0.5] / 12
    trend = np.full(len(y), np.nan)
    for i in range(6, len(y) - 6):
        trend[i] = w @ y[i - 6 : i + 7]
    d = y - trend
    fig = np.array([np.nanmean(d[v[:, 1] == k]) for k in range(1, 13)])
    seas = fig - fig.mean()
    rows = sorted(got[s0], key=lambda r: r.month)
    for i, r in enumerate(rows):
        assert r.seasonal == pytest.approx(seas[int(v[i, 1]) - 1], rel=1e-9, abs=1e-9)
        if not math.isnan(trend[i]):
            assert r.trend == pytest.approx(trend[i], rel=1e-9)
            assert r.trend + r.seasonal + r.remainder == pytest.approx(r.trips, rel=1e-9)
        else:
            assert r.trend is None and r.remainder is None


def test_trend_degrees_and_forecast(spark, data_dir, series):
    sel = {(r.strt_statn, r.degree): r for r in Q.station_trend_degree_selection(spark, data_dir).collect()}
    fc = {(r.strt_statn, r.step): r for r in Q.station_trend_forecast(spark, data_dir).collect()}
    busiest = sorted(series, key=lambda s: -series[s][:, 2].sum())[:3]
    for s in busiest:
        v = series[s]
        m = len(v)
        t, season, y = v[:, 0], v[:, 1].astype(int), v[:, 2]
        train = t <= m - 12
        scores = {}
        for d in range(1, 11):
            if d + 12 >= train.sum():
                assert (s, d) not in sel
                continue
            X = np.column_stack([((t - 1) / (m - 1)) ** k for k in range(d + 1)] + [(season == k) * 1.0 for k in range(2, 13)])
            b, *_ = np.linalg.lstsq(X[train], y[train], rcond=None)
            e = y[~train] - X[~train] @ b
            scores[d] = math.sqrt(np.mean(e * e))
            assert sel[(s, d)].rmse == pytest.approx(scores[d], rel=1e-4, abs=1e-6)
        best = min(scores, key=lambda d: (scores[d], d))
        assert sel[(s, best)].best
        X = np.column_stack([((t - 1) / (m - 1)) ** k for k in range(best + 1)] + [(season == k) * 1.0 for k in range(2, 13)])
        b, *_ = np.linalg.lstsq(X, y, rcond=None)
        last_season = season[-1]
        t0 = m + 1
        s0 = (last_season % 12) + 1
        x0 = np.r_[[((t0 - 1) / (m - 1)) ** k for k in range(best + 1)], [(s0 == k) * 1.0 for k in range(2, 13)]]
        assert fc[(s, 1)].forecast == pytest.approx(x0 @ b, rel=1e-5, abs=1e-5)
        assert fc[(s, 1)].lo95 < fc[(s, 1)].lo80 < fc[(s, 1)].forecast < fc[(s, 1)].hi80 < fc[(s, 1)].hi95
