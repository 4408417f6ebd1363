"""Holt-Winters and seasonal ARMA: planted parameters are recovered, station jobs return every horizon."""

import numpy as np

from quarry.operators.smoothing import _autocovariances, _polynomials, arma_forecast, auto_arima, holt_winters
from quarry.plans import stations as Q


def simulate(rng, n, ar=(), ma=(), burn=200):
    """An ARMA series from (lag, coefficient) pairs."""
    e = rng.normal(0, 1, n + burn)
    x = np.zeros(n + burn)
    for t in range(30, n + burn):
        x[t] = e[t] + sum(c * x[t - k] for k, c in ar) + sum(c * e[t - k] for k, c in ma)
    return x[burn:]


def test_likelihood_equals_the_density_of_a_long_autoregression():
    """The autocovariances are those of the series' moving average over all past innovations."""
    ar, ma = _polynomials(np.array([0.5, -0.3, 0.4, 0.6]), (1, 1, 1, 1), 4)
    psi = np.zeros(3000)
    for k in range(3000):
        psi[k] = (ma[k] if k < len(ma) else 0) + sum(ar[i] * psi[k - 1 - i] for i in range(min(k, len(ar))))
    want = [psi[: 3000 - k] @ psi[k:] for k in range(20)]
    assert np.allclose(_autocovariances(ar, ma, 20), want)


def test_planted_orders_are_found():
    rng = np.random.default_rng(3)
    # (1 - 0.6 B)(1 - 0.5 B^12): the lags multiply
    y = simulate(rng, 240, ar=[(1, 0.6), (12, 0.5), (13, -0.3)]) + 5
    best = auto_arima(y)
    assert best["d"] == 0 and best["order"] == (1, 0, 1, 0)
    assert abs(best["ar"][0] - 0.6) < 0.15 and abs(best["ar"][11] - 0.5) < 0.15 and abs(best["mu"] - 5) < 2
    y = simulate(rng, 240, ma=[(1, 0.5), (12, 0.6), (13, 0.3)])
    assert auto_arima(y)["order"] == (0, 1, 0, 1)
    assert auto_arima(np.cumsum(rng.normal(0.5, 1, 100)))["d"] == 1


def test_white_noise_mostly_gets_no_order():
    rng = np.random.default_rng(8)
    found = [auto_arima(rng.normal(50, 4, 36)) for _ in range(20)]
    assert sum(f["order"] == (0, 0, 0, 0) and f["d"] == 0 for f in found) >= 12


def test_forecasts_of_a_plain_autoregression():
    y = simulate(np.random.default_rng(1), 100, ar=[(1, 0.7)])
    fit = {"ar": np.array([0.7]), "ma": np.ones(1), "mu": 0.0, "sigma2": 2.0}
    fc, se = arma_forecast(y, fit, 5)
    assert np.allclose(fc, [y[-1] * 0.7**h for h in range(1, 6)])
    assert np.allclose(se**2, [2 * sum(0.49**j for j in range(h)) for h in range(1, 6)])
    steps, wide = arma_forecast(np.cumsum(y), {**fit, "d": 1}, 2)
    assert np.isclose(steps[1], y.sum() + y[-1] * (0.7 + 0.49)) and np.isclose(wide[1] ** 2, 2 * (1 + 1.7**2))


def test_series_without_a_fit():
    assert auto_arima(np.full(40, 3.0)) is None and auto_arima(np.array([1.0, 2.0])) is None


def test_holt_winters_tracks_a_seasonal_trend():
    t = np.arange(60)
    y = 100 + 2 * t + 15 * np.sin(2 * np.pi * t / 12)
    a, b, g, sse, fc = holt_winters(y, 12, 12)
    truth = 100 + 2 * np.arange(60, 72) + 15 * np.sin(2 * np.pi * np.arange(60, 72) / 12)
    assert np.max(np.abs(np.array(fc) - truth)) < 3.0


def test_station_jobs_cover_horizon(spark, small_dir):
    hw = Q.station_holt_winters(spark, small_dir)
    ar = Q.station_arima_forecast(spark, small_dir)
    monthly = Q.station_monthly_series(spark, small_dir).groupBy("strt_statn").agg({"trips": "var_samp"})
    series = monthly.filter("`var_samp(trips)` > 0").count()
    assert ar.count() == 12 * series
    assert hw.select("step").distinct().count() == 12
