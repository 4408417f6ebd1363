"""Residual tests and robust covariances against known values and direct sums; demand jobs on towns with little data."""

import datetime
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import residuals as RS
from quarry.plans import demand as M

# Published samples with their W and p-value.
SAMPLES = [
    ([0.11, 7.87, 4.61, 10.14, 7.95, 3.14, 0.46, 4.43, 0.21, 4.75, 0.71, 1.52, 3.24, 0.93, 0.42, 4.97, 9.53, 4.55, 0.47, 6.66], 0.90047, 0.04209),
    ([1.36, 1.14, 2.92, 2.55, 1.46, 1.06, 5.27, -1.11, 3.48, 1.10, 0.88, -0.51, 1.46, 0.52, 6.20, 1.69, 0.08, 3.67, 2.81, 3.49], 0.95903, 0.52460),
    ([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], 0.7888, 0.0067),
]


@pytest.mark.parametrize("values, w, p", SAMPLES)
def test_shapiro_wilk(values, w, p):
    got = RS.shapiro_wilk(None, np.array(values, float))
    assert got[0] == pytest.approx(w, abs=1e-4) and got[2] == pytest.approx(p, abs=1e-4)


def test_shapiro_wilk_limits():
    rng = np.random.default_rng(2)
    assert RS.shapiro_wilk(None, np.ones(10)) == RS.shapiro_wilk(None, np.arange(2.0)) == RS.UNDEFINED
    assert RS.shapiro_wilk(None, np.array([0.0, 1, 2]))[0] == pytest.approx(1)
    for n in (3, 4, 5, 6, 11, 12, 5000):
        rejected = [RS.shapiro_wilk(None, rng.normal(size=n))[2] < 0.1 for _ in range(300 if n < 5000 else 20)]
        assert np.mean(rejected) < 0.25
    assert RS.shapiro_wilk(None, rng.exponential(size=200))[2] < 1e-6


def long_run(S, weight):
    """Every pair of rows by itself."""
    return sum(np.outer(a, b) * weight(abs(i - j)) for i, a in enumerate(S) for j, b in enumerate(S))


@pytest.fixture
def model():
    rng = np.random.default_rng(4)
    X = np.column_stack([np.ones(150), rng.normal(size=(150, 2))])
    e = np.zeros(150)
    for t in range(1, 150):
        e[t] = 0.5 * e[t - 1] + rng.normal()
    return X, e


def test_prewhitened_covariances(model):
    X, e = model
    S = X * e[:, None]
    A = (np.linalg.inv(S[:-1].T @ S[:-1]) @ S[:-1].T @ S[1:]).T
    U = np.array([S[t] - A @ S[t - 1] for t in range(1, 150)])
    D = np.linalg.inv(np.eye(3) - A)
    h = U[:, 1] + U[:, 2]
    m = math.floor(3 * 1.5 ** (2 / 9))
    cov = [sum(h[t] * h[t - j] for t in range(j, 149)) for j in range(m + 1)]
    ratio = 2 * sum(j * cov[j] for j in range(1, m + 1)) / (cov[0] + 2 * sum(cov[1:]))
    lag = math.floor(1.1447 * (ratio**2 * 150) ** (1 / 3))
    want = D @ long_run(U, lambda k: max(0, 1 - k / (lag + 1))) @ D.T
    assert np.allclose(RS.newey_west(X, e), want)

    num = den = 0
    for u in (U[:, 1], U[:, 2]):
        rho = (u[1:] @ u[:-1]) / (u[:-1] @ u[:-1])
        s4 = np.mean((u[1:] - rho * u[:-1]) ** 2) ** 2
        num, den = num + 4 * rho**2 * s4 / (1 - rho) ** 8, den + s4 / (1 - rho) ** 4
    width = 1.3221 * (150 * num / den) ** 0.2

    def spectral(k):
        z = 6 * math.pi * k / width / 5
        return 3 / z**2 * (math.sin(z) / z - math.cos(z)) if k else 1

    assert np.allclose(RS.andrews(X, e), D @ long_run(U, spectral) @ D.T * 150 / 147)


def test_truncation_follows_the_falling_fit(model):
    assert RS.falling_fit(np.array([3.0, 1, 2, 2, 0, 4])).tolist() == pytest.approx([3, 1.8, 1.8, 1.8, 1.8, 1.8])
    X, e = model
    c = e - e.mean()
    fitted = RS.falling_fit(np.array([c[k:] @ c[:-k] / (c @ c) for k in range(1, 150)]))
    last = max(k for k in range(150) if k == 0 or 150 * fitted[k - 1] ** 2 > 4 and fitted[k - 1] > 0)
    assert last > 0
    assert np.allclose(RS.lumley_heagerty(X, e), long_run(X * e[:, None], lambda k: k <= last) * 150 / 147)


@pytest.fixture(scope="module")
def quiet_dir(spark, small_dir, tmp_path_factory):
    """The small tables with two more towns: one without trips, one with weather for 15 days only."""
    path = str(tmp_path_factory.mktemp("quiet"))
    weather = spark.read.parquet(os.path.join(small_dir, "weather_daily.parquet"))
    days = weather.filter("municipal = 'Eastport'").orderBy("obs_date").limit(60).withColumn("municipal", F.lit("Still"))
    few = days.orderBy("obs_date").limit(15).withColumn("municipal", F.lit("Brief"))
    weather.unionByName(days).unionByName(few).write.parquet(f"{path}/weather_daily.parquet")
    stations = spark.read.parquet(os.path.join(small_dir, "stations.parquet"))
    brief = stations.limit(1).withColumns({"id": F.lit(-5), "municipal": F.lit("Brief")})
    stations.unionByName(brief).write.parquet(f"{path}/stations.parquet")
    trips = spark.read.parquet(os.path.join(small_dir, "trips.parquet"))
    first = days.agg(F.min("obs_date")).first()[0]
    dates = [(k, f"{d.month}/{d.day}/{d.year} 8:00:00") for k in range(40) if (d := first + datetime.timedelta(k * k % 13))]
    own = trips.limit(1).drop("seq_id", "start_date").crossJoin(spark.createDataFrame(dates, "seq_id long, start_date string"))
    own = own.withColumns({"seq_id": -1 - F.col("seq_id"), "strt_statn": F.lit(-5), "duration": F.lit(60)})
    trips.unionByName(own).write.parquet(f"{path}/trips.parquet")
    return path


JOBS = [
    M.daily_demand_portmanteau, M.daily_demand_arch_test, M.daily_demand_all_subsets, M.daily_demand_residual_ar1,
    M.daily_demand_residual_normality, M.daily_demand_robust_inference, M.daily_demand_diagnostic_report, M.daily_demand_best_model_tests,
    M.daily_demand_ols, M.daily_demand_fit_summary, M.daily_demand_augment, M.daily_demand_model_comparison, M.daily_demand_nested_f,
    M.daily_demand_structural_break, M.daily_demand_linear_hypothesis, M.daily_demand_j_test, M.daily_demand_cox_test,
    M.daily_demand_stepwise_bic, M.daily_demand_selected_models, M.daily_demand_vif, M.daily_demand_condition_number,
    M.daily_demand_standardized_coefficients, M.daily_demand_aliased_terms, M.daily_demand_temp_smooth,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_towns_with_little_data(spark, quiet_dir, job):
    """They don't stop a job, and the other towns keep their rows."""
    towns = {r.municipal for r in job(spark, quiet_dir).collect()}
    assert {"Eastport", "Millbrook", "Northbridge", "Riverton"} <= towns


def test_best_models_are_those_of_the_subset_table(spark, quiet_dir):
    subsets, got = M.daily_demand_all_subsets(spark, quiet_dir).collect(), M.daily_demand_best_model_tests(spark, quiet_dir).collect()
    assert len(got) == 6 * 2 * 6
    for r in got:
        known = [s for s in subsets if s.municipal == r.municipal and s[r.criterion] is not None]
        if not known:
            assert r.municipal == "Still" and r.terms is r.statistic is r.p_value is None
            continue
        best = min(s[r.criterion] for s in known)
        tied = [s for s in known if s[r.criterion] <= best + 1e-9 * abs(best)]
        assert r.terms == min(tied, key=lambda s: (s.k, s.terms)).terms
        assert r.test != "shapiro_wilk" or 0 < r.statistic <= 1
