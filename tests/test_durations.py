"""Duration statistics and profiles against DuckDB statements and NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from quarry.plans import durations as Q
from quarry.plans.trips import CLEAN_TRIPS_SQL

CASES = [
    ("trip_column_profile", Q.trip_column_profile, Q.TRIP_COLUMN_PROFILE_SQL),
    ("trip_column_screening", Q.trip_column_screening, Q.TRIP_COLUMN_SCREENING_SQL),
    ("trip_missing_profile", Q.trip_missing_profile, Q.TRIP_MISSING_PROFILE_SQL),
    ("duration_outlier_summary", Q.duration_outlier_summary, Q.DURATION_OUTLIER_SUMMARY_SQL),
    ("duration_describe", Q.duration_describe, Q.DURATION_DESCRIBE_SQL),
    ("duration_quantiles_by_station", Q.duration_quantiles_by_station, Q.DURATION_QUANTILES_BY_STATION_SQL),
    ("duration_histogram", Q.duration_histogram, Q.DURATION_HISTOGRAM_SQL),
    ("duration_frequency_distribution", Q.duration_frequency_distribution, Q.DURATION_FREQUENCY_DISTRIBUTION_SQL),
    ("duration_sigma_coverage", Q.duration_sigma_coverage, Q.DURATION_SIGMA_COVERAGE_SQL),
    ("duration_dispersion_by_type", Q.duration_dispersion_by_type, Q.DURATION_DISPERSION_BY_TYPE_SQL),
    ("route_heavy_hitters_approx", Q.route_heavy_hitters, Q.ROUTE_HEAVY_HITTERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_duration_job_matches_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _durations(data_dir, where="TRUE"):
    rows = duck(data_dir).sql(f"SELECT subsc_type, duration FROM ({CLEAN_TRIPS_SQL}) WHERE {where}").fetchall()
    return rows


def test_density_matches_numpy(spark, data_dir):
    x = np.log10(np.array([d for _, d in _durations(data_dir, "duration > 0")], dtype=float))
    n = len(x)
    q1, q3 = np.quantile(x, [0.25, 0.75])
    h = 0.9 * min(x.std(ddof=1), (q3 - q1) / 1.34) * n ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 512)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    got = sorted(Q.duration_density(spark, data_dir).collect())
    assert [r.point for r in got] == list(range(1, 513))
    np.testing.assert_allclose([r.x for r in got], grid, rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose([r.density for r in got], want, rtol=1e-7, atol=1e-12)


def test_t_test_matches_numpy(spark, data_dir):
    rows = {r.subsc_type: r for r in Q.duration_t_test(spark, data_dir).collect()}
    by = {}
    for t, d in _durations(data_dir, "duration > 0"):
        by.setdefault(t, []).append(math.log(d))
    for t, xs in by.items():
        x = np.array(xs)
        r = rows[t]
        assert r.n == len(x)
        assert r.mean == pytest.approx(x.mean(), rel=1e-9)
        se = x.std(ddof=1) / math.sqrt(len(x))
        assert r.t == pytest.approx((x.mean() - math.log(600)) / se, rel=1e-9)
        assert 0 <= r.p_value <= 1
        assert r.lo95 < r.mean < r.hi95 and r.lo99 < r.lo95


def test_anova_matches_numpy(spark, data_dir):
    rows = {r.source: r for r in Q.duration_anova_by_municipal(spark, data_dir).collect()}
    e = duck(data_dir).sql(
        f"SELECT s.municipal, ln(c.duration) FROM ({CLEAN_TRIPS_SQL}) c JOIN stations s ON c.strt_statn = s.id "
        "WHERE c.duration > 0 AND c.end_statn IS NOT NULL AND s.municipal IS NOT NULL"
    ).fetchall()
    groups = {}
    for g, y in e:
        groups.setdefault(g, []).append(y)
    allv = np.concatenate([np.array(v) for v in groups.values()])
    ssb = sum(len(v) * (np.mean(v) - allv.mean()) ** 2 for v in groups.values())
    ssw = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in groups.values())
    assert rows["between"].sum_sq == pytest.approx(ssb, rel=1e-8)
    assert rows["within"].sum_sq == pytest.approx(ssw, rel=1e-8)
    assert rows["within"].f_stat is None and rows["between"].p_value is not None


def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    got = {r.strt_statn: r for r in Q.duration_quantiles_approx(spark, data_dir).collect()}
    by = {}
    for s, d in duck(data_dir).sql(
        f"SELECT strt_statn, duration FROM ({CLEAN_TRIPS_SQL}) WHERE strt_statn IS NOT NULL"
    ).fetchall():
        by.setdefault(s, []).append(d)
    for s, xs in by.items():
        x = np.sort(np.array(xs))
        n = len(x)
        r = got[s]
        assert r.n == n
        for p, v in ((0.5, r.median), (0.9, r.p90)):
            ranks = np.nonzero(x == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - math.ceil(p * n))) <= 0.01 * n + 1


def test_distinct_bikes_close(spark, data_dir):
    got = {r.strt_statn: r for r in Q.station_distinct_bikes_approx(spark, data_dir).collect()}
    want = duck(data_dir).sql(
        "SELECT strt_statn, count(*), count(DISTINCT bike_nr) FROM trips "
        "WHERE strt_statn IS NOT NULL AND bike_nr IS NOT NULL GROUP BY 1"
    ).fetchall()
    for s, n, d in want:
        assert got[s].trips == n
        assert abs(got[s].distinct_bikes - d) <= 0.05 * d + 2
