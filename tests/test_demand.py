"""Demand models against NumPy fits of the same rows, and the demand table against DuckDB."""

import math
from itertools import combinations

import numpy as np
import pytest

from conftest import assert_same, duck
from quarry.plans import demand as M
from quarry.sources.tables import SCHEMAS, table_path

TERMS = M.TERMS


@pytest.fixture(scope="module")
def rows(data_dir):
    con = duck(data_dir)
    data = con.sql(f"SELECT * FROM ({M.DAILY_DEMAND_TABLE_SQL}) ORDER BY municipal, obs_date").fetchall()
    cols = [d[0] for d in con.sql(f"SELECT * FROM ({M.DAILY_DEMAND_TABLE_SQL}) LIMIT 0").description]
    out = {}
    for r in data:
        d = dict(zip(cols, r))
        vals = [d["temp_c"], d["feels_like_c"], d["humidity"], d["wind_kmh"], d["holiday"], d["weekend"], d["year_index"]]
        if any(v is None for v in vals) or d["weathersit"] is None:
            continue
        x = [1.0] + [float(v) for v in vals]
        x += [float(d["weathersit"] == k) for k in (2, 3, 4)]
        x += [float(d["season"] == s) for s in ("spring", "summer", "winter")]
        out.setdefault(d["municipal"], []).append((d["obs_date"], x, float(d["cnt"])))
    return {m: (np.array([r[1] for r in v]), np.array([r[2] for r in v]), [r[0] for r in v]) for m, v in out.items()}


def np_fit(X, y, cols):
    Xs = X[:, cols]
    keep = []
    for j in range(len(cols)):
        cand = keep + [j]
        if np.linalg.matrix_rank(Xs[:, cand], tol=1e-7 * np.linalg.norm(Xs[:, cand], 2)) == len(cand):
            keep.append(j)
    Xk = Xs[:, keep]
    b, *_ = np.linalg.lstsq(Xk, y, rcond=None)
    e = y - Xk @ b
    return keep, b, e, Xk


def test_table_matches_sql(spark, data_dir):
    assert_same(M.daily_demand_table(spark, data_dir), duck(data_dir), M.DAILY_DEMAND_TABLE_SQL)


@pytest.mark.parametrize(
    "job,sql",
    [
        (M.daily_trip_running_totals, M.DAILY_TRIP_RUNNING_TOTALS_SQL),
        (M.daily_trip_log_change, M.DAILY_TRIP_LOG_CHANGE_SQL),
        (M.daily_counts_by_town_wide, M.DAILY_COUNTS_BY_TOWN_WIDE_SQL),
        (M.weather_correlation_matrix, M.WEATHER_CORRELATION_MATRIX_SQL),
    ],
)
def test_derived_tables(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_ols_and_summary(spark, data_dir, rows):
    ols = {(r.municipal, r.term): r for r in M.daily_demand_ols(spark, data_dir).collect()}
    summ = {r.municipal: r for r in M.daily_demand_fit_summary(spark, data_dir).collect()}
    for m, (X, y, _) in rows.items():
        keep, b, e, Xk = np_fit(X, y, list(range(14)))
        n, p = len(y), len(keep)
        s2 = e @ e / (n - p)
        se = np.sqrt(np.diag(np.linalg.inv(Xk.T @ Xk)) * s2)
        for pos, j in enumerate(keep):
            r = ols[(m, TERMS[j])]
            assert r.estimate == pytest.approx(b[pos], rel=1e-6, abs=1e-8)
            assert r.std_error == pytest.approx(se[pos], rel=1e-6)
        for j in set(range(14)) - set(keep):
            assert ols[(m, TERMS[j])].estimate is None
        s = summ[m]
        assert s.n == n and s.p == p
        assert s.rss == pytest.approx(e @ e, rel=1e-7)
        assert s.r2 == pytest.approx(1 - e @ e / ((y - y.mean()) @ (y - y.mean())), rel=1e-7)
        assert s.resid_median == pytest.approx(np.quantile(e, 0.5), rel=1e-6, abs=1e-6)
        assert s.resid_q1 == pytest.approx(np.quantile(e, 0.25), rel=1e-6, abs=1e-6)


def test_augment_laws(spark, data_dir, rows):
    aug = M.daily_demand_augment(spark, data_dir).collect()
    by = {}
    for r in aug:
        by.setdefault(r.municipal, []).append(r)
    for m, (X, y, _) in rows.items():
        keep, b, e, Xk = np_fit(X, y, list(range(14)))
        got = sorted(by[m], key=lambda r: r.obs_date)
        assert len(got) == len(y)
        np.testing.assert_allclose([r.residual for r in got], e, rtol=1e-6, atol=1e-6)
        H = Xk @ np.linalg.inv(Xk.T @ Xk) @ Xk.T
        np.testing.assert_allclose([r.leverage for r in got], np.diag(H), rtol=1e-6, atol=1e-9)
        assert abs(sum(r.residual for r in got)) < 1e-6 * len(got) * max(1, np.abs(y).max())


def test_model_comparison_and_tests(spark, data_dir, rows):
    comp = {(r.municipal, r.model): r for r in M.daily_demand_model_comparison(spark, data_dir).collect()}
    nested = {r.municipal: r for r in M.daily_demand_nested_f(spark, data_dir).collect()}
    jt = {(r.municipal, r.direction): r for r in M.daily_demand_j_test(spark, data_dir).collect()}
    cox = {(r.municipal, r.direction): r for r in M.daily_demand_cox_test(spark, data_dir).collect()}
    for m, (X, y, _) in rows.items():
        n = len(y)
        fits = {name: np_fit(X, y, cols) for name, cols in M.MODELS.items()}
        for name, (keep, b, e, Xk) in fits.items():
            rss, p = e @ e, len(keep)
            r = comp[(m, name)]
            assert r.p == p and r.rss == pytest.approx(rss, rel=1e-7)
            ll = n * (math.log(2 * math.pi) + 1 + math.log(rss / n))
            assert r.aic == pytest.approx(ll + 2 * (p + 1), rel=1e-9)
            assert r.bic == pytest.approx(ll + math.log(n) * (p + 1), rel=1e-9)
        rf, rw = fits["full"][2] @ fits["full"][2], fits["weather"][2] @ fits["weather"][2]
        q = len(fits["full"][0]) - len(fits["weather"][0])
        f = ((rw - rf) / q) / (rf / (n - len(fits["full"][0])))
        assert nested[m].f_stat == pytest.approx(f, rel=1e-6)
        for direction, a, bname in (("weather_vs_calendar", "weather", "calendar"), ("calendar_vs_weather", "calendar", "weather")):
            ka, ba, ea, Xa = fits[a]
            kb, bb, eb, Xb = fits[bname]
            Z = np.column_stack([Xa, Xb @ bb])
            c, *_ = np.linalg.lstsq(Z, y, rcond=None)
            ez = y - Z @ c
            s2 = ez @ ez / (n - Z.shape[1])
            se = math.sqrt(np.linalg.inv(Z.T @ Z)[-1, -1] * s2)
            assert jt[(m, direction)].estimate == pytest.approx(c[-1], rel=1e-5)
            assert jt[(m, direction)].t_value == pytest.approx(c[-1] / se, rel=1e-5)
            # Cox test from explicit regressions
            fa = Xa @ ba
            cu, *_ = np.linalg.lstsq(Xb, fa, rcond=None)
            u = fa - Xb @ cu
            s_a, s_b = ea @ ea / n, eb @ eb / n
            s_ab = s_a + u @ u / n
            dv, *_ = np.linalg.lstsq(Xa, u, rcond=None)
            v = u - Xa @ dv
            est = n / 2 * math.log(s_b / s_ab)
            var = s_a * (v @ v) / s_ab**2
            assert cox[(m, direction)].estimate == pytest.approx(est, rel=1e-5)
            assert cox[(m, direction)].z == pytest.approx(est / math.sqrt(var), rel=1e-4)


def test_hypothesis_break_and_diagnostics(spark, data_dir, rows):
    hyp = {r.municipal: r for r in M.daily_demand_linear_hypothesis(spark, data_dir).collect()}
    brk = {r.municipal: r for r in M.daily_demand_structural_break(spark, data_dir).collect()}
    diag = {(r.municipal, r.test): r for r in M.daily_demand_diagnostic_report(spark, data_dir).collect()}
    import datetime

    for m, (X, y, dates) in rows.items():
        n = len(y)
        keep, b, e, Xk = np_fit(X, y, list(range(14)))
        p = len(keep)
        pos = {j: i for i, j in enumerate(keep)}
        if all(j in pos for j in (1, 2, 4)):
            L = np.zeros((2, p))
            L[0, pos[1]], L[0, pos[2]], L[1, pos[4]] = 1, -1, 1
            d = L @ b - np.array([0, -1.0])
            V = (e @ e / (n - p)) * np.linalg.inv(Xk.T @ Xk)
            f = d @ np.linalg.solve(L @ V @ L.T, d) / 2
            assert hyp[m].f_stat == pytest.approx(f, rel=1e-5)
        post = np.array([1.0 if dt >= datetime.date(2013, 7, 1) else 0.0 for dt in dates])
        XB = np.column_stack([X, post] + [post * X[:, j] for j in range(1, 14)])
        kb, bb, eb, _ = np_fit(XB, y, list(range(28)))
        assert brk[m].rss_broken == pytest.approx(eb @ eb, rel=1e-5)
        assert brk[m].q == len(kb) - p
        # diagnostics
        dw = np.sum(np.diff(e) ** 2) / (e @ e)
        assert diag[(m, "durbin_watson")].statistic == pytest.approx(dw, rel=1e-6)
        ec = e - e.mean()
        r1 = np.sum(ec[1:] * ec[:-1]) / (ec @ ec)
        assert diag[(m, "box_pierce")].statistic == pytest.approx(n * r1 * r1, rel=1e-5)
        e2 = e * e
        c2, *_ = np.linalg.lstsq(Xk, e2, rcond=None)
        r2 = 1 - np.sum((e2 - Xk @ c2) ** 2) / np.sum((e2 - e2.mean()) ** 2)
        assert diag[(m, "breusch_pagan")].statistic == pytest.approx(n * r2, rel=1e-5)
        Z = np.column_stack([Xk, np.concatenate([[0.0], e[:-1]])])
        cz, *_ = np.linalg.lstsq(Z, e, rcond=None)
        rz = 1 - np.sum((e - Z @ cz) ** 2) / np.sum((e - e.mean()) ** 2)
        assert diag[(m, "breusch_godfrey")].statistic == pytest.approx(n * rz, rel=1e-5)
        # exact moments of d by explicit matrices
        A = np.diag(np.r_[1.0, 2.0 * np.ones(n - 2), 1.0]) - np.eye(n, k=1) - np.eye(n, k=-1)
        Mx = np.eye(n) - Xk @ np.linalg.inv(Xk.T @ Xk) @ Xk.T
        MA = Mx @ A
        dfr = n - p
        ed = np.trace(MA) / dfr
        vd = 2 * (dfr * np.trace(MA @ MA) - np.trace(MA) ** 2) / (dfr**2 * (dfr + 2))
        from quarry.functions.distributions import norm_cdf

        assert diag[(m, "durbin_watson")].p_value == pytest.approx(norm_cdf((dw - ed) / math.sqrt(vd)), rel=1e-5, abs=1e-9)


def test_selection(spark, data_dir, rows):
    subs = {(r.municipal, r.terms): r for r in M.daily_demand_all_subsets(spark, data_dir).collect()}
    steps = {}
    for r in M.daily_demand_stepwise_bic(spark, data_dir).collect():
        steps.setdefault(r.municipal, []).append(r)
    assert len(subs) == 511 * len(rows)
    for m, (X, y, _) in rows.items():
        n = len(y)
        for mask in [(0,), (7, 8), (0, 1, 2, 3, 4, 5, 6, 7, 8)]:
            cols = [0] + [c for i in mask for c in M.CANDIDATES[i][1]]
            keep, b, e, Xk = np_fit(X, y, cols)
            H = Xk @ np.linalg.inv(Xk.T @ Xk) @ Xk.T
            press = np.sum((e / (1 - np.diag(H))) ** 2)
            tss = np.sum((y - y.mean()) ** 2)
            r = subs[(m, "+".join(M.CANDIDATES[i][0] for i in mask))]
            assert r.pred_r2 == pytest.approx(1 - press / tss, rel=1e-6)
            assert r.r2 == pytest.approx(1 - e @ e / tss, rel=1e-7)
        s = sorted(steps[m], key=lambda r: r.step)
        assert s[0].removed is None and all(a.bic > b.bic for a, b in zip(s, s[1:]))


def test_collinearity_reports(spark, data_dir, rows):
    vif = {(r.municipal, r.term): r for r in M.daily_demand_vif(spark, data_dir).collect()}
    cond = {r.municipal: r for r in M.daily_demand_condition_number(spark, data_dir).collect()}
    std = {(r.municipal, r.term): r for r in M.daily_demand_standardized_coefficients(spark, data_dir).collect()}
    ali = {(r.municipal, r.term): r for r in M.daily_demand_aliased_terms(spark, data_dir).collect()}
    for m, (X, y, _) in rows.items():
        keep, b, e, Xk = np_fit(X, y, list(range(14)))
        ev = np.linalg.eigvalsh(Xk.T @ Xk)
        assert cond[m].kappa == pytest.approx(math.sqrt(ev.max() / ev.min()), rel=1e-6)
        for j in range(14):
            assert ali[(m, TERMS[j])].aliased == (j not in keep)
        if 1 in keep:
            others = [j for j in keep if j not in (0, 1)]
            c, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(y))] + [X[:, j] for j in others]), X[:, 1], rcond=None)
            res = X[:, 1] - np.column_stack([np.ones(len(y))] + [X[:, j] for j in others]) @ c
            r2 = 1 - res @ res / np.sum((X[:, 1] - X[:, 1].mean()) ** 2)
            assert vif[(m, "temp_c")].gvif == pytest.approx(1 / (1 - r2), rel=1e-5)
            assert std[(m, "temp_c")].beta_std == pytest.approx(b[keep.index(1)] * X[:, 1].std(ddof=1) / y.std(ddof=1), rel=1e-6)


def test_residual_series_tests(spark, data_dir, rows):
    port = {(r.municipal, r.lag): r for r in M.daily_demand_portmanteau(spark, data_dir).collect()}
    arch = {(r.municipal, r.lag): r for r in M.daily_demand_arch_test(spark, data_dir).collect()}
    ar1 = {r.municipal: r for r in M.daily_demand_residual_ar1(spark, data_dir).collect()}
    norm = {r.municipal: r for r in M.daily_demand_residual_normality(spark, data_dir).collect()}
    from quarry.functions.distributions import norm_cdf

    for m, (X, y, _) in rows.items():
        keep, b, e, Xk = np_fit(X, y, list(range(14)))
        n = len(e)

        def acf(v, k):
            c = v - v.mean()
            return np.sum(c[k:] * c[:-k]) / (c @ c)

        r = [acf(e, k) for k in range(1, 21)]
        assert port[(m, 20)].box_pierce == pytest.approx(n * np.sum(np.square(r)), rel=1e-6)
        lb = n * (n + 2) * sum(r[k - 1] ** 2 / (n - k) for k in range(1, 21))
        assert port[(m, 20)].ljung_box == pytest.approx(lb, rel=1e-6)
        r2 = [acf(e * e, k) for k in range(1, 6)]
        lb2 = n * (n + 2) * sum(r2[k - 1] ** 2 / (n - k) for k in range(1, 6))
        assert arch[(m, 5)].ljung_box == pytest.approx(lb2, rel=1e-6)
        slope, icpt = np.polyfit(e[:-1], e[1:], 1)
        assert ar1[m].slope == pytest.approx(slope, rel=1e-6)
        x = np.sort(e)
        z = np.array([norm_cdf(v) for v in (x - x.mean()) / x.std(ddof=1)])
        i = np.arange(1, n + 1)
        ks = max(np.max(i / n - z), np.max(z - (i - 1) / n))
        ad = -n - np.sum((2 * i - 1) * (np.log(z) + np.log(1 - z[::-1]))) / n
        assert norm[m].ks == pytest.approx(ks, rel=1e-6)
        assert norm[m].ad == pytest.approx(ad, rel=1e-6)


def test_temp_smooth_matches_numpy(spark, data_dir, rows):
    con = duck(data_dir)
    got = {}
    for r in M.daily_demand_temp_smooth(spark, data_dir).collect():
        got[(r.municipal, r.point)] = r
    data = con.sql(f"SELECT municipal, temp_c, cnt FROM ({M.DAILY_DEMAND_TABLE_SQL}) WHERE temp_c IS NOT NULL").fetchall()
    by = {}
    for m, t, c in data:
        by.setdefault(m, []).append((t, c))
    for m, v in by.items():
        x = np.array([a for a, _ in v])
        y = np.array([float(c) for _, c in v])
        n = len(x)
        q = int(math.floor(0.75 * n))
        grid = np.linspace(x.min(), x.max(), 80)
        for k in (0, 40, 79):
            g = grid[k]
            dist = np.abs(x - g)
            d = np.sort(dist)[q - 1]
            sel = dist <= d
            w = (1 - (dist[sel] / d) ** 3) ** 3
            u = x[sel] - g
            Z = np.column_stack([np.ones(sel.sum()), u, u * u])
            coef = np.linalg.solve(Z.T @ (w[:, None] * Z), Z.T @ (w * y[sel]))
            r = got[(m, k + 1)]
            assert r.temp_c == pytest.approx(g, rel=1e-9)
            assert r.smooth == pytest.approx(coef[0], rel=1e-6, abs=1e-6)


def test_selected_models_against_every_subset(spark, data_dir):
    scores = {}
    for r in M.daily_demand_all_subsets(spark, data_dir).collect():
        scores.setdefault(r.municipal, {})[frozenset(r.terms.split("+"))] = r.bic
    order = [name for name, _ in M.CANDIDATES]
    design = M.demand_design(spark, data_dir).toPandas()

    def columns(terms, days):
        cols = [0] + [c for t in terms for c in M.CANDIDATES[order.index(t)][1]]
        return days[[M.TERMS[c] for c in cols]].to_numpy(dtype=float)

    got = {(r.municipal, r.direction): r for r in M.daily_demand_selected_models(spark, data_dir).collect()}
    assert len(got) == 2 * len(scores)
    for town, bic in scores.items():
        back = frozenset(order)
        while len(back) > 1 and min(bic[back - {t}] for t in back) < bic[back]:
            back = min((back - {t} for t in order if t in back), key=bic.get)
        fore = min((frozenset([t]) for t in order), key=bic.get)
        while fore != frozenset(order) and min(bic[fore | {t}] for t in order if t not in fore) < bic[fore]:
            fore = min((fore | {t} for t in order if t not in fore), key=bic.get)
        want = {"backward": back, "forward": fore}
        days = design[design["municipal"] == town]
        y = days["_y"].to_numpy(dtype=float)
        for d, other in (("forward", back), ("backward", fore)):
            r = got[town, d]
            assert r.terms == "+".join(t for t in order if t in want[d])
            assert r.bic == pytest.approx(bic[want[d]])
            if back == fore:
                assert r.best and r.j_t is None and r.j_p is None
                continue
            rival = columns([t for t in order if t in other], days)
            X = np.column_stack([columns(r.terms.split("+"), days), rival @ np.linalg.lstsq(rival, y, rcond=None)[0]])
            beta = np.linalg.lstsq(X, y, rcond=None)[0]
            if np.linalg.matrix_rank(X) == X.shape[1]:
                rss = ((y - X @ beta) ** 2).sum()
                se = np.sqrt(rss / (len(y) - X.shape[1]) * np.linalg.inv(X.T @ X)[-1, -1])
                assert r.j_t == pytest.approx(beta[-1] / se, rel=1e-4)


READ_STORED_DAYS = [
    M.daily_demand_residual_normality,
    M.daily_demand_fit_summary,
    M.daily_demand_residual_ar1,
    M.daily_demand_all_subsets,
    M.daily_demand_portmanteau,
    M.daily_demand_best_model_tests,
    M.daily_demand_arch_test,
    M.daily_demand_augment,
    M.daily_demand_j_test,
    M.daily_demand_ols,
    M.daily_demand_robust_inference,
    M.daily_demand_stepwise_bic,
    M.daily_demand_structural_break,
    M.daily_demand_linear_hypothesis,
    M.daily_demand_condition_number,
    M.daily_demand_diagnostic_report,
    M.daily_demand_aliased_terms,
]


@pytest.mark.parametrize("job", READ_STORED_DAYS)
def test_models_start_from_stored_days(spark, tmp_path, job):
    for name in ("trips", "stations", "weather_daily"):
        spark.createDataFrame([tuple([None] * len(SCHEMAS[name].split(", ")))] if name == "trips" else [], SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
    read = job(spark, str(tmp_path)).inputFiles()
    assert not [f for f in read if "/trips.parquet" in f]


def test_fit_summary_counts_the_days_once(spark, small_dir, monkeypatch):
    built = []
    build = M.build_daily_demand
    monkeypatch.setattr(M, "build_daily_demand", lambda *where: built.append(where) or build(*where))
    assert M.daily_demand_fit_summary(spark, small_dir).count() > 0
    assert len(built) == 1
