"""Daily bike demand per town: the demand table and its linear models.

The demand table counts clean trips per (town, day) next to that day's
weather. Its size is towns x days, so it stays small however many trips there
are; every model below still fits through a distributed cross-product pass
(``quarry.operators.regression``) and per-town solves, and row-level results
(fitted values, residuals, leverages) are JVM expressions over the rows.

Model terms, in order: intercept, temp_c, feels_like_c, humidity, wind_kmh,
holiday, weekend, year_index, weathersit_2..4 (baseline: any other value) and
season_spring, season_summer, season_winter (baseline fall). A term that is a
linear combination of earlier ones in a town's rows is dropped (aliased).
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.functions import distributions as dist
from quarry.functions import tails
from quarry.operators import describe as D
from quarry.operators import regression as RG
from quarry.operators import residuals as RS
from quarry.operators.linalg import Fit, information_criteria
from quarry.plans.trips import CLEAN_TRIPS_SQL, load_clean_trips
from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir, store

BY = ["municipal"]

TERMS = [
    "intercept",
    "temp_c",
    "feels_like_c",
    "humidity",
    "wind_kmh",
    "holiday",
    "weekend",
    "year_index",
    "weathersit_2",
    "weathersit_3",
    "weathersit_4",
    "season_spring",
    "season_summer",
    "season_winter",
]
P_FULL = len(TERMS)
Y = P_FULL  # slot of the response in the Gram matrix over [terms, cnt]

WEATHER_MODEL = [0, 1, 2, 3, 4, 8, 9, 10]
CALENDAR_MODEL = [0, 5, 6, 7, 11, 12, 13]
FULL_MODEL = list(range(P_FULL))
MODELS = {"full": FULL_MODEL, "weather": WEATHER_MODEL, "calendar": CALENDAR_MODEL}

# Candidate terms for subset search, stepwise selection and VIF; factors move as blocks.
CANDIDATES = [
    ("temp_c", [1]),
    ("feels_like_c", [2]),
    ("humidity", [3]),
    ("wind_kmh", [4]),
    ("holiday", [5]),
    ("weekend", [6]),
    ("year_index", [7]),
    ("weathersit", [8, 9, 10]),
    ("season", [11, 12, 13]),
]


# ----------------------------------------------------------------------------- table


def build_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips started per town and day joined to that day's weather, with calendar fields."""
    weather = read_table(spark, data_dir, "weather_daily").distinct()
    stations = read_table(spark, data_dir, "stations").select(
        F.col("id").alias("strt_statn"), "municipal"
    )
    trips = load_clean_trips(spark, data_dir).filter(
        F.col("start_ts").isNotNull() & F.col("strt_statn").isNotNull()
    )
    counts = (
        trips.groupBy("strt_statn", F.to_date("start_ts").alias("obs_date"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .join(stations, "strt_statn")
        .groupBy("municipal", "obs_date")
        .agg(F.sum("cnt").alias("cnt"))
    )
    t = weather.join(counts, ["municipal", "obs_date"], "left")
    return t.select(
        "municipal",
        "obs_date",
        F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"),
        "temp_c",
        "feels_like_c",
        "humidity",
        "wind_kmh",
        "weathersit",
        "holiday",
        C.is_weekend("obs_date").cast("int").alias("weekend"),
        C.season_of_month(F.month("obs_date")).alias("season"),
        (F.year("obs_date") - 2012).cast("int").alias("year_index"),
    )


def daily_demand_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily demand table and return it read back."""
    path = out_dir or fresh_dir(spark, "daily_demand")
    build_daily_demand(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def term_columns(t: DataFrame) -> dict:
    ws, season = F.col("weathersit"), F.col("season")
    return {
        "intercept": F.lit(1.0),
        "temp_c": F.col("temp_c"),
        "feels_like_c": F.col("feels_like_c"),
        "humidity": F.col("humidity"),
        "wind_kmh": F.col("wind_kmh"),
        "holiday": F.col("holiday"),
        "weekend": F.col("weekend"),
        "year_index": F.col("year_index"),
        "weathersit_2": (ws == 2).cast("double"),
        "weathersit_3": (ws == 3).cast("double"),
        "weathersit_4": (ws == 4).cast("double"),
        "season_spring": (season == "spring").cast("double"),
        "season_summer": (season == "summer").cast("double"),
        "season_winter": (season == "winter").cast("double"),
    }


def demand_design(spark: SparkSession, data_dir: str, extra_keep=("obs_date",)) -> DataFrame:
    """The terms and the response of every day, from a stored demand table: trips are read once, however often the days are."""
    t = store(build_daily_demand(spark, data_dir), "daily-demand")
    return RG.design(t, BY, term_columns(t), F.col("cnt"), keep=list(extra_keep))


def demand_gram(design: DataFrame) -> DataFrame:
    return RG.gram(design, BY, TERMS + ["_y"])


def _solve(spark: SparkSession, data_dir: str, fn, schema: str) -> DataFrame:
    return RG.solve_groups(demand_gram(demand_design(spark, data_dir)), BY, P_FULL + 1, fn, schema)


def _num(v):
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) or math.isinf(v) else v


# ----------------------------------------------------------------------------- coefficient reports


def _ols_rows(keys, G, n):
    fit = Fit(G, n, FULL_MODEL, Y)
    est, se = fit.beta, fit.std_errors()
    out = []
    for i, name in enumerate(TERMS):
        t = est[i] / se[i] if fit.kept[i] and se[i] > 0 else float("nan")
        out.append(
            {
                "term": name,
                "estimate": _num(est[i]),
                "std_error": _num(se[i]),
                "t_value": _num(t),
                "p_value": _num(dist.t_two_sided(t, fit.df_resid)) if fit.kept[i] else None,
            }
        )
    return out


def daily_demand_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-town least squares of daily trips on the demand terms, with t-tests."""
    return _solve(
        spark,
        data_dir,
        _ols_rows,
        "municipal string, term string, estimate double, std_error double, t_value double, p_value double",
    )


def _fit_summary_rows(keys, G, n):
    fit = Fit(G, n, FULL_MODEL, Y)
    tss = fit.tss()
    r2 = 1 - fit.rss / tss if tss > 0 else float("nan")
    df = fit.df_resid
    adj = 1 - (1 - r2) * (n - 1) / df if df > 0 else float("nan")
    f = ((tss - fit.rss) / (fit.p - 1)) / (fit.rss / df) if fit.p > 1 and df > 0 and fit.rss > 0 else float("nan")
    return [
        {
            "n": int(n),
            "p": fit.p,
            "df_resid": int(df),
            "rss": fit.rss,
            "r2": _num(r2),
            "adj_r2": _num(adj),
            "sigma": _num(math.sqrt(fit.sigma2)) if df > 0 else None,
            "f_stat": _num(f),
            "f_p_value": _num(dist.f_sf(f, fit.p - 1, df)) if not math.isnan(f) else None,
        }
    ]


def daily_demand_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared, adjusted R squared, residual error, overall F and residual quartiles per town."""
    d = demand_design(spark, data_dir)
    summary = RG.solve_groups(
        demand_gram(d),
        BY,
        P_FULL + 1,
        _fit_summary_rows,
        "municipal string, n bigint, p int, df_resid bigint, rss double, r2 double, adj_r2 double, "
        "sigma double, f_stat double, f_p_value double",
    )
    q = D.exact_quantiles(
        augment_design(d),
        "residual",
        {"resid_min": 0.0, "resid_q1": 0.25, "resid_median": 0.5, "resid_q3": 0.75, "resid_max": 1.0},
        BY,
    ).drop("n")
    return summary.join(q, BY, "left")


def _coef_arrays(keys, G, n):
    fit = Fit(G, n, FULL_MODEL, Y)
    beta, inv = fit.padded(P_FULL, FULL_MODEL)
    return [{"beta": beta, "xtx_inv": inv}]


def coefficients(design: DataFrame) -> DataFrame:
    """Per town: coefficients and (X'X)^-1 over the full term slots, zeros where aliased."""
    return RG.solve_groups(
        demand_gram(design), BY, P_FULL + 1, _coef_arrays, "municipal string, beta array<double>, xtx_inv array<double>"
    )


def augment_design(d: DataFrame) -> DataFrame:
    """Fitted value, residual and leverage of every row used in each town's fit."""
    coef = coefficients(d)
    x = F.array(*[F.col(t) for t in TERMS])
    rows = d.join(coef, BY)
    fitted = RG.dot(x, F.col("beta"))
    return rows.select(
        "municipal",
        "obs_date",
        F.col("_y").cast("bigint").alias("cnt"),
        fitted.alias("fitted"),
        (F.col("_y") - fitted).alias("residual"),
        RG.quadratic_form(x, F.col("xtx_inv"), P_FULL).alias("leverage"),
        *TERMS,
    )


def augment(spark: SparkSession, data_dir: str) -> DataFrame:
    return augment_design(demand_design(spark, data_dir))


def daily_demand_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    return augment(spark, data_dir).select("municipal", "obs_date", "cnt", "fitted", "residual", "leverage")


# ----------------------------------------------------------------------------- model comparison


def _comparison_rows(keys, G, n):
    out = []
    for name, cols in MODELS.items():
        fit = Fit(G, n, cols, Y)
        tss = fit.tss()
        r2 = 1 - fit.rss / tss if tss > 0 else float("nan")
        adj = 1 - (1 - r2) * (n - 1) / fit.df_resid if fit.df_resid > 0 else float("nan")
        aic, bic = information_criteria(n, fit.rss, fit.p) if fit.rss > 0 else (float("nan"),) * 2
        out.append(
            {"model": name, "n": int(n), "p": fit.p, "rss": fit.rss, "adj_r2": _num(adj), "aic": _num(aic), "bic": _num(bic)}
        )
    return out


def daily_demand_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full, weather-only and calendar-only models per town on the same rows."""
    return _solve(
        spark,
        data_dir,
        _comparison_rows,
        "municipal string, model string, n bigint, p int, rss double, adj_r2 double, aic double, bic double",
    )


def _nested_rows(keys, G, n):
    full = Fit(G, n, FULL_MODEL, Y)
    small = Fit(G, n, WEATHER_MODEL, Y)
    q = full.p - small.p
    df = full.df_resid
    f = ((small.rss - full.rss) / q) / (full.rss / df) if q > 0 and df > 0 and full.rss > 0 else float("nan")
    return [
        {
            "rss_restricted": small.rss,
            "rss_full": full.rss,
            "q": q,
            "df_resid": int(df),
            "f_stat": _num(f),
            "p_value": _num(dist.f_sf(f, q, df)) if not math.isnan(f) else None,
        }
    ]


def daily_demand_nested_f(spark: SparkSession, data_dir: str) -> DataFrame:
    """F-test of the weather-only model nested in the full model."""
    return _solve(
        spark,
        data_dir,
        _nested_rows,
        "municipal string, rss_restricted double, rss_full double, q int, df_resid bigint, f_stat double, p_value double",
    )


def _hypothesis_rows(keys, G, n):
    fit = Fit(G, n, FULL_MODEL, Y)
    idx = {t: i for i, t in enumerate(TERMS)}
    need = [idx["temp_c"], idx["feels_like_c"], idx["wind_kmh"]]
    base = {"q": 2, "df_resid": int(fit.df_resid), "f_stat": None, "p_value": None}
    if not all(fit.kept[i] for i in need) or fit.df_resid <= 0 or fit.rss <= 0:
        return [base]
    pos = {c: k for k, c in enumerate(fit.K)}
    L = np.zeros((2, fit.p))
    L[0, pos[idx["temp_c"]]] = 1.0
    L[0, pos[idx["feels_like_c"]]] = -1.0
    L[1, pos[idx["wind_kmh"]]] = 1.0
    r = np.array([0.0, -1.0])
    d = L @ fit.b_kept - r
    V = fit.sigma2 * fit.inv
    f = float(d @ np.linalg.solve(L @ V @ L.T, d) / 2)
    return [{**base, "f_stat": f, "p_value": _num(dist.f_sf(f, 2, fit.df_resid))}]


def daily_demand_linear_hypothesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint F-test of b_temp = b_feels_like and b_wind = -1 in the full model."""
    return _solve(
        spark, data_dir, _hypothesis_rows, "municipal string, q int, df_resid bigint, f_stat double, p_value double"
    )


def _fitted_extension(G: np.ndarray, fit_b: Fit, cols_a: list[int]) -> tuple[np.ndarray, list[int]]:
    """Gram over [X_a, f, y] where f are the fitted values of ``fit_b``, all from G."""
    b = fit_b.b_kept
    KB = fit_b.K
    a = list(cols_a)
    k = len(a)
    H = np.zeros((k + 2, k + 2))
    H[:k, :k] = G[np.ix_(a, a)]
    H[:k, k] = H[k, :k] = G[np.ix_(a, KB)] @ b
    H[k, k] = b @ G[np.ix_(KB, KB)] @ b
    H[:k, k + 1] = H[k + 1, :k] = G[a, Y]
    H[k, k + 1] = H[k + 1, k] = b @ G[KB, Y]
    H[k + 1, k + 1] = G[Y, Y]
    return H, list(range(k + 1))


def _j_rows(keys, G, n):
    out = []
    for name, a, b in (("weather_vs_calendar", WEATHER_MODEL, CALENDAR_MODEL), ("calendar_vs_weather", CALENDAR_MODEL, WEATHER_MODEL)):
        rival = Fit(G, n, b, Y)
        H, x = _fitted_extension(G, rival, a)
        fit = Fit(H, n, x, len(x))
        est, se = fit.beta[-1], fit.std_errors()[-1]
        t = est / se if fit.kept[-1] and se > 0 else float("nan")
        out.append(
            {
                "direction": name,
                "estimate": _num(est),
                "std_error": _num(se),
                "t_value": _num(t),
                "p_value": _num(dist.t_two_sided(t, fit.df_resid)) if not math.isnan(t) else None,
            }
        )
    return out


def daily_demand_j_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davidson-MacKinnon J test between the weather and calendar models, both ways."""
    return _solve(
        spark,
        data_dir,
        _j_rows,
        "municipal string, direction string, estimate double, std_error double, t_value double, p_value double",
    )


def _cox_rows(keys, G, n):
    out = []
    for name, a, b in (("weather_vs_calendar", WEATHER_MODEL, CALENDAR_MODEL), ("calendar_vs_weather", CALENDAR_MODEL, WEATHER_MODEL)):
        fa, fb = Fit(G, n, a, Y), Fit(G, n, b, Y)
        KA, KB, ba = fa.K, fb.K, fa.b_kept
        s_a, s_b = fa.rss / n, fb.rss / n
        xb_fa = G[np.ix_(KB, KA)] @ ba
        c = fb.inv @ xb_fa
        fa_fa = ba @ G[np.ix_(KA, KA)] @ ba
        uu = fa_fa - c @ xb_fa
        s_ab = s_a + uu / n
        xa_u = G[np.ix_(KA, KA)] @ ba - G[np.ix_(KA, KB)] @ c
        d = fa.inv @ xa_u
        vv = uu - d @ xa_u
        est = n / 2 * math.log(s_b / s_ab)
        var = s_a * vv / (s_ab * s_ab)
        z = est / math.sqrt(var) if var > 0 else float("nan")
        out.append(
            {
                "direction": name,
                "estimate": _num(est),
                "std_error": _num(math.sqrt(var)) if var >= 0 else None,
                "z": _num(z),
                "p_value": _num(2 * dist.norm_sf(abs(z))) if not math.isnan(z) else None,
            }
        )
    return out


def daily_demand_cox_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox test between the weather and calendar models, both ways."""
    return _solve(
        spark,
        data_dir,
        _cox_rows,
        "municipal string, direction string, estimate double, std_error double, z double, p_value double",
    )


# ----------------------------------------------------------------------------- structural break

BREAK_DATE = "2013-07-01"


def _break_rows(keys, G, n):
    k = 2 * P_FULL
    restricted = Fit(G, n, FULL_MODEL, k)
    broken = Fit(G, n, list(range(k)), k)
    q = sum(broken.kept[P_FULL:])
    df = broken.df_resid
    f = ((restricted.rss - broken.rss) / q) / (broken.rss / df) if q > 0 and df > 0 and broken.rss > 0 else float("nan")
    return [
        {
            "rss_restricted": restricted.rss,
            "rss_broken": broken.rss,
            "q": int(q),
            "df_resid": int(df),
            "f_stat": _num(f),
            "p_value": _num(dist.f_sf(f, q, df)) if not math.isnan(f) else None,
        }
    ]


def daily_demand_structural_break(spark: SparkSession, data_dir: str, break_date: str = BREAK_DATE) -> DataFrame:
    """Joint F-test of a break indicator and its interactions with every term."""
    d = demand_design(spark, data_dir)
    post = (F.col("obs_date") >= F.lit(break_date).cast("date")).cast("double")
    extra = {"post": post}
    for t in TERMS[1:]:
        extra[f"post_x_{t}"] = post * F.col(t)
    d2 = d.select("*", *[e.alias(name) for name, e in extra.items()])
    cols = TERMS + list(extra) + ["_y"]
    g = RG.gram(d2, BY, cols)
    return RG.solve_groups(
        g,
        BY,
        len(cols),
        _break_rows,
        "municipal string, rss_restricted double, rss_broken double, q int, df_resid bigint, f_stat double, p_value double",
    )


# ----------------------------------------------------------------------------- selection


def _subset_columns(mask: tuple[int, ...]) -> tuple[list[int], str]:
    cols = [0]
    names = []
    for i in mask:
        names.append(CANDIDATES[i][0])
        cols += CANDIDATES[i][1]
    return cols, "+".join(names)


def _subsets():
    m = len(CANDIDATES)
    for size in range(1, m + 1):
        for mask in combinations(range(m), size):
            yield mask


def _all_subset_rows(keys, G, n):
    out = []
    for mask in _subsets():
        cols, terms = _subset_columns(mask)
        fit = Fit(G, n, cols, Y)
        tss = fit.tss()
        r2 = 1 - fit.rss / tss if tss > 0 else float("nan")
        adj = 1 - (1 - r2) * (n - 1) / fit.df_resid if fit.df_resid > 0 else float("nan")
        aic, bic = information_criteria(n, fit.rss, fit.p) if fit.rss > 0 else (float("nan"),) * 2
        beta, inv = fit.padded(P_FULL, cols)
        out.append(
            {
                "terms": terms,
                "k": len(mask),
                "p": fit.p,
                "r2": _num(r2),
                "adj_r2": _num(adj),
                "aic": _num(aic),
                "bic": _num(bic),
                "tss": tss,
                "beta": beta,
                "xtx_inv": inv,
            }
        )
    return out


def daily_demand_all_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every subset of the candidate terms per town, with predicted R squared.

    Scores come from sub-blocks of one Gram matrix per town. PRESS needs each
    row's residual and leverage under every subset; see ``_press``.
    """
    d = demand_design(spark, data_dir)
    models = RG.solve_groups(
        demand_gram(d),
        BY,
        P_FULL + 1,
        _all_subset_rows,
        "municipal string, terms string, k int, p int, r2 double, adj_r2 double, aic double, bic double, "
        "tss double, beta array<double>, xtx_inv array<double>",
    )
    press = _press(d, models)
    out = models.drop("beta", "xtx_inv").join(press, ["municipal", "terms"], "left")
    return out.select(
        "municipal",
        "terms",
        "k",
        "p",
        "r2",
        "adj_r2",
        (1 - F.try_divide("press", "tss")).alias("pred_r2"),
        "aic",
        "bic",
    )


def _press(design: DataFrame, models: DataFrame) -> DataFrame:
    """Sum of squared leave-one-out residuals e/(1-h) per (town, subset).

    One task per town takes its days, a row each, and its 511 subsets.
    """

    def score(days: pd.DataFrame, subsets: pd.DataFrame) -> pd.DataFrame:
        if days.empty or subsets.empty:
            return pd.DataFrame(columns=["municipal", "terms", "press"])
        X, y = days[TERMS].to_numpy(dtype=float), days["_y"].to_numpy(dtype=float)
        B = np.array(subsets["beta"].tolist())
        A = np.array(subsets["xtx_inv"].tolist()).reshape(len(subsets), P_FULL, P_FULL)
        H = np.einsum("ij,sjk,ik->is", X, A, X)
        with np.errstate(divide="ignore", invalid="ignore"):
            R = np.square((y[:, None] - X @ B.T) / (1.0 - H))
        return subsets[["municipal", "terms"]].assign(press=R.sum(axis=0))

    days = design.select("municipal", "_y", *TERMS).groupBy("municipal")
    fitted = models.select("municipal", "terms", "beta", "xtx_inv").groupBy("municipal")
    return days.cogroup(fitted).applyInPandas(score, "municipal string, terms string, press double")


def _bic(G, n, chosen: list[int]) -> tuple[float, int]:
    """BIC and number of coefficients; the BIC of a town without variation isn't a number, and no model beats another."""
    cols = [0]
    for i in chosen:
        cols += CANDIDATES[i][1]
    fit = Fit(G, n, cols, Y)
    return information_criteria(n, fit.rss, fit.p)[1] if fit.rss > 0 else math.nan, fit.p


def _stepwise_rows(keys, G, n):
    current = list(range(len(CANDIDATES)))
    bic, _ = _bic(G, n, current)

    def names(cs):
        return "+".join(CANDIDATES[i][0] for i in cs)

    out = [{"step": 0, "removed": None, "bic": _num(bic), "terms": names(current)}]
    step = 0
    while current:
        trials = [(_bic(G, n, [c for c in current if c != r])[0], pos, r) for pos, r in enumerate(current)]
        best = min(trials, key=lambda t: (t[0], t[1]))
        if not best[0] < bic:
            break
        step += 1
        current = [c for c in current if c != best[2]]
        bic = best[0]
        out.append({"step": step, "removed": CANDIDATES[best[2]][0], "bic": bic, "terms": names(current)})
    return out


def daily_demand_stepwise_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward elimination by BIC per town; factors move as blocks."""
    return _solve(spark, data_dir, _stepwise_rows, "municipal string, step int, removed string, bic double, terms string")


def _forward_selection(G, n) -> tuple[list[int], float]:
    """Candidates added one at a time while the lowest BIC falls; ties go to the earlier candidate."""
    current: list[int] = []
    bic, _ = _bic(G, n, current)
    while len(current) < len(CANDIDATES):
        trials = [(_bic(G, n, sorted([*current, c]))[0], c) for c in range(len(CANDIDATES)) if c not in current]
        best = min(trials)
        if not best[0] < bic:
            break
        bic, current = best[0], sorted([*current, best[1]])
    return current, bic


def _selected_rows(keys, G, n):
    last = _stepwise_rows(keys, G, n)[-1]
    names = [name for name, _ in CANDIDATES]
    backward = [names.index(t) for t in last["terms"].split("+") if t]
    chosen = {"forward": _forward_selection(G, n), "backward": (backward, math.nan if last["bic"] is None else last["bic"])}
    cols = {d: [0] + [c for i in terms for c in CANDIDATES[i][1]] for d, (terms, _) in chosen.items()}
    out = []
    for direction, rival in (("forward", "backward"), ("backward", "forward")):
        terms, bic = chosen[direction]
        H, x = _fitted_extension(G, Fit(G, n, cols[rival], Y), cols[direction])
        fit = Fit(H, n, x, len(x))
        se = fit.std_errors()[-1]
        known = terms != chosen[rival][0] and fit.kept[-1] and se > 0
        t = fit.beta[-1] / se if known else None
        out.append(
            {
                "direction": direction,
                "terms": "+".join(names[i] for i in terms),
                "bic": _num(bic),
                "best": bool(terms == chosen[rival][0] or bic < chosen[rival][1]),
                "j_t": _num(t),
                "j_p": _num(dist.t_two_sided(t, fit.df_resid)) if known else None,
            }
        )
    return out


def daily_demand_selected_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models that forward and backward BIC selection choose per town, each tested against the other."""
    return _solve(
        spark,
        data_dir,
        _selected_rows,
        "municipal string, direction string, terms string, bic double, best boolean, j_t double, j_p double",
    )


def _correlation(G, n, cols):
    s = G[0, cols]
    cov = (G[np.ix_(cols, cols)] - np.outer(s, s) / n) / (n - 1)
    sd = np.sqrt(np.diag(cov))
    return cov / np.outer(sd, sd), sd


def _vif_rows(keys, G, n):
    fit = Fit(G, n, FULL_MODEL, Y)
    kept = [c for c in fit.K if c != 0]
    if not kept:
        return []
    R, _ = _correlation(G, n, kept)
    det_all = np.linalg.det(R)
    out = []
    for name, cols in CANDIDATES:
        S = [kept.index(c) for c in cols if c in kept]
        if not S:
            continue
        T = [i for i in range(len(kept)) if i not in S]
        det_s = np.linalg.det(R[np.ix_(S, S)])
        det_t = np.linalg.det(R[np.ix_(T, T)]) if T else 1.0
        gvif = det_s * det_t / det_all
        out.append({"term": name, "df": len(S), "gvif": _num(gvif), "gvif_adj": _num(gvif ** (1 / (2 * len(S))))})
    return out


def daily_demand_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalised variance inflation of each candidate term per town."""
    return _solve(spark, data_dir, _vif_rows, "municipal string, term string, df int, gvif double, gvif_adj double")


def _condition_rows(keys, G, n):
    fit = Fit(G, n, FULL_MODEL, Y)
    ev = np.linalg.eigvalsh(G[np.ix_(fit.K, fit.K)])
    lmax, lmin = float(ev.max()), float(ev.min())
    return [{"lambda_max": lmax, "lambda_min": lmin, "kappa": _num(math.sqrt(lmax / lmin)) if lmin > 0 else None}]


def daily_demand_condition_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition number of each town's unscaled cross-product matrix."""
    return _solve(spark, data_dir, _condition_rows, "municipal string, lambda_max double, lambda_min double, kappa double")


def _standardized_rows(keys, G, n):
    fit = Fit(G, n, FULL_MODEL, Y)
    cols = [c for c in fit.K if c != 0]
    _, sd = _correlation(G, n, cols + [Y])
    sd_y = sd[-1]
    beta = fit.beta
    return [
        {"term": TERMS[c], "estimate": float(beta[c]), "beta_std": _num(beta[c] * sd[i] / sd_y)}
        for i, c in enumerate(cols)
    ]


def daily_demand_standardized_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients times sd(term)/sd(cnt) over the rows used."""
    return _solve(spark, data_dir, _standardized_rows, "municipal string, term string, estimate double, beta_std double")


def _aliased_rows(keys, G, n):
    fit = Fit(G, n, FULL_MODEL, Y)
    return [{"term": t, "position": i + 1, "aliased": not fit.kept[i]} for i, t in enumerate(TERMS)]


def daily_demand_aliased_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that are exact linear combinations of earlier terms in a town's rows."""
    return _solve(spark, data_dir, _aliased_rows, "municipal string, term string, position int, aliased boolean")


# ----------------------------------------------------------------------------- residual diagnostics


REPORTED_TESTS = {t.__name__: t for t in (RS.breusch_pagan, RS.runs, RS.durbin_watson, RS.box_pierce, RS.breusch_godfrey)}


def _kept_columns(pdf: pd.DataFrame, terms: list[int]) -> tuple[np.ndarray, Fit]:
    """The design columns of a model that one town's days keep, and its fit."""
    Z = pdf[[*TERMS, "_y"]].to_numpy(dtype=float)
    fit = Fit(Z.T @ Z, float(len(Z)), terms, Y)
    return Z[:, fit.K], fit


def daily_demand_diagnostic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breusch-Pagan, runs, Durbin-Watson, Box-Pierce and Breusch-Godfrey per town, each town's days in one task."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("obs_date")
        X, fit = _kept_columns(pdf, FULL_MODEL)
        e = pdf["_y"].to_numpy(dtype=float) - X @ fit.b_kept
        rows = [(pdf["municipal"].iloc[0], name, *map(_num, test(X, e))) for name, test in REPORTED_TESTS.items()]
        return pd.DataFrame(rows, columns=["municipal", "test", "statistic", "df", "p_value"])

    schema = "municipal string, test string, statistic double, df double, p_value double"
    return demand_design(spark, data_dir).groupBy(*BY).applyInPandas(run, schema)


CRITERIA = ["aic", "bic"]


def _best_subset_rows(keys, G, n):
    """The subset with the lowest AIC and the one with the lowest BIC; near ties go to fewer, then to earlier terms."""
    scored = _all_subset_rows(keys, G, n)
    out = []
    for c in CRITERIA:
        if known := [r for r in scored if r[c] is not None]:
            least = min(r[c] for r in known)
            tied = [r for r in known if r[c] <= least + 1e-9 * abs(least)]
            out.append({"criterion": c, "terms": min(tied, key=lambda r: (r["k"], r["terms"]))["terms"]})
    return out


def daily_demand_best_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual tests of each town's best demand model by AIC and by BIC, a normality test among them.

    A town for which no model has a criterion keeps its rows, without terms and statistics.
    """
    design = demand_design(spark, data_dir)
    chosen = RG.solve_groups(demand_gram(design), BY, P_FULL + 1, _best_subset_rows, "municipal string, criterion string, terms string")
    towns = read_table(spark, data_dir, "weather_daily").select("municipal").distinct()
    models = towns.select("municipal", F.explode(F.array(*map(F.lit, CRITERIA))).alias("criterion")).join(chosen, ["municipal", "criterion"], "left")
    tests = {**REPORTED_TESTS, "shapiro_wilk": RS.shapiro_wilk}
    slots = dict(CANDIDATES)

    def run(days: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        days, rows = days.sort_values("obs_date"), []
        for town, criterion, terms in models[["municipal", "criterion", "terms"]].itertuples(index=False):
            found = dict.fromkeys(tests, RS.UNDEFINED)
            if terms is not None:
                X, fit = _kept_columns(days, [0, *(c for t in terms.split("+") for c in slots[t])])
                e = days["_y"].to_numpy(dtype=float) - X @ fit.b_kept
                found = {name: test(X, e) for name, test in tests.items()}
            rows += [(town, criterion, name, terms, _num(f[0]), _num(f[2])) for name, f in found.items()]
        return pd.DataFrame(rows, columns=["municipal", "criterion", "test", "terms", "statistic", "p_value"])

    schema = "municipal string, criterion string, test string, terms string, statistic double, p_value double"
    return design.groupBy(*BY).cogroup(models.groupBy(*BY)).applyInPandas(run, schema)


def _lag_correlations(values: DataFrame, value: str, max_lag: int) -> DataFrame:
    """Autocorrelations r_1..r_max_lag per town about the town mean, as rows (municipal, lag, acf, n)."""
    w = Window.partitionBy(*BY).orderBy("obs_date")
    c = F.col(value) - F.avg(value).over(Window.partitionBy(*BY))
    centred = values.select(*BY, "obs_date", c.alias("c"))
    lagged = centred.select(
        *BY, "c", *[(F.col("c") * F.lag("c", k).over(w)).alias(f"l{k}") for k in range(1, max_lag + 1)]
    )
    sums = lagged.groupBy(*BY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("c") * F.col("c")).alias("den"),
        *[F.coalesce(F.sum(f"l{k}"), F.lit(0.0)).alias(f"l{k}") for k in range(1, max_lag + 1)],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(k).alias("lag"), F.try_divide(f"l{k}", "den").alias("acf")) for k in range(1, max_lag + 1)])
    )
    return sums.select(*BY, "n", rows.alias("r")).select(*BY, "n", "r.lag", "r.acf")


def _portmanteau(acf: DataFrame) -> DataFrame:
    w = Window.partitionBy(*BY).orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    n = F.col("n").cast("double")
    square = F.col("acf") * F.col("acf")
    reached = F.col("lag") < n  # a town with few days has no later lags
    out = acf.select(
        *BY,
        F.col("lag").cast("int"),
        F.when(reached, F.col("acf")).alias("acf"),
        F.when(reached, n * F.sum(square).over(w)).alias("box_pierce"),
        F.when(reached, n * (n + 2) * F.sum(F.try_divide(square, n - F.col("lag"))).over(w)).alias("ljung_box"),
    )
    df = F.col("lag").cast("double")
    return out.select(
        *BY,
        "lag",
        "acf",
        "box_pierce",
        tails.chi2_upper(F.col("box_pierce"), df).alias("box_pierce_p"),
        "ljung_box",
        tails.chi2_upper(F.col("ljung_box"), df).alias("ljung_box_p"),
    )


def daily_demand_portmanteau(spark: SparkSession, data_dir: str, max_lag: int = 20) -> DataFrame:
    """Box-Pierce and Ljung-Box statistics of residuals for lags 1..max_lag."""
    aug = augment(spark, data_dir)
    return _portmanteau(_lag_correlations(aug, "residual", max_lag))


def daily_demand_arch_test(spark: SparkSession, data_dir: str, max_lag: int = 20) -> DataFrame:
    """Ljung-Box on squared residuals for lags 1..max_lag."""
    aug = augment(spark, data_dir).withColumn("e2", F.col("residual") * F.col("residual"))
    return _portmanteau(_lag_correlations(aug, "e2", max_lag)).select(
        *BY, "lag", "ljung_box", F.col("ljung_box_p").alias("p_value")
    )


def daily_demand_residual_ar1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of each residual on the previous day's residual."""
    aug = augment(spark, data_dir)
    w = Window.partitionBy(*BY).orderBy("obs_date")
    pairs = aug.select(*BY, F.col("residual").alias("y"), F.lag("residual", 1).over(w).alias("x")).filter(
        F.col("x").isNotNull()
    )
    s = pairs.groupBy(*BY).agg(
        F.regr_count("y", "x").alias("m"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    rss = F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx"))
    dof = (F.col("m") - 2).cast("double")
    se = F.when(dof > 0, F.sqrt(F.try_divide(rss, dof * F.col("sxx"))))
    out = s.select(*BY, "intercept", "slope", se.alias("std_error"), dof.alias("_df"))
    t = F.try_divide("slope", "std_error")
    return out.select(*BY, "intercept", "slope", "std_error", t.alias("t_value"), tails.t_two_sided(t, F.col("_df")).alias("p_value"))


def daily_demand_residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jarque-Bera, Kolmogorov-Smirnov, Cramer-von Mises and Anderson-Darling on residuals."""
    aug = augment(spark, data_dir)
    moments = aug.groupBy(*BY).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("residual").alias("m"),
        F.stddev_samp("residual").alias("s"),
        F.skewness("residual").alias("g1"),
        F.kurtosis("residual").alias("g2"),
    )
    ranked = aug.select(*BY, "residual").join(moments, BY).select(
        *BY,
        "n",
        F.row_number().over(Window.partitionBy(*BY).orderBy("residual")).alias("i"),
        tails.normal_cdf(F.try_divide(F.col("residual") - F.col("m"), F.col("s"))).alias("z"),
    )
    n = F.col("n").cast("double")
    i = F.col("i").cast("double")
    stats = ranked.groupBy(*BY).agg(
        F.max(F.greatest(i / n - F.col("z"), F.col("z") - (i - 1) / n)).alias("ks"),
        (1 / (12 * F.first(n)) + F.sum(F.pow(F.col("z") - (2 * i - 1) / (2 * n), 2))).alias("cvm"),
        (
            -F.first(n)
            - F.sum((2 * i - 1) * F.ln(F.col("z")) + (2 * n - 2 * i + 1) * F.ln(1 - F.col("z"))) / F.first(n)
        ).alias("ad"),
    )
    jb = F.col("n") * (F.pow(F.col("g1"), 2) / 6 + F.pow(F.col("g2"), 2) / 24)
    return moments.join(stats, BY).select(
        *BY,
        F.col("n").cast("bigint"),
        jb.alias("jarque_bera"),
        tails.chi2_upper(jb, F.lit(2.0)).alias("jb_p_value"),
        "ks",
        "cvm",
        "ad",
    )


# ----------------------------------------------------------------------------- smoothing and derived series


def daily_demand_temp_smooth(spark: SparkSession, data_dir: str, points: int = 80, span: float = 0.75) -> DataFrame:
    """Local quadratic smooth (tricube weights, span 0.75) and the straight line of trips on temperature.

    Each grid point takes the floor(span*n) nearest rows (ties included); the
    weighted 3 x 3 normal equations are solved in closed form as column
    expressions, so the whole smoother stays in the JVM.
    """
    t = build_daily_demand(spark, data_dir).filter(F.col("temp_c").isNotNull()).select(
        *BY, F.col("temp_c").alias("x"), F.col("cnt").cast("double").alias("y")
    )
    stats = t.groupBy(*BY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("icpt"),
    )
    grid = stats.select(
        *BY, "n", "slope", "icpt", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
        "lo", "hi",
    ).select(
        *BY, "n", "slope", "icpt", "point",
        (F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / (points - 1)).alias("g"),
    )
    pairs = grid.join(t, BY).withColumn("dist", F.abs(F.col("x") - F.col("g")))
    w = Window.partitionBy(*BY, "point").orderBy("dist")
    q = F.floor(F.lit(span) * F.col("n"))
    ranked = pairs.withColumn("rk", F.row_number().over(w))
    dq = ranked.filter(F.col("rk") == q).select(*BY, "point", F.col("dist").alias("d"))
    near = ranked.join(dq, [*BY, "point"]).filter(F.col("dist") <= F.col("d"))
    u = F.col("x") - F.col("g")
    wt = F.pow(1 - F.pow(F.col("dist") / F.col("d"), 3), 3)
    s = near.groupBy(*BY, "point", "g", "slope", "icpt").agg(
        F.sum(wt).alias("s0"),
        F.sum(wt * u).alias("s1"),
        F.sum(wt * u * u).alias("s2"),
        F.sum(wt * F.pow(u, 3)).alias("s3"),
        F.sum(wt * F.pow(u, 4)).alias("s4"),
        F.sum(wt * F.col("y")).alias("t0"),
        F.sum(wt * u * F.col("y")).alias("t1"),
        F.sum(wt * u * u * F.col("y")).alias("t2"),
    )
    s0, s1, s2, s3, s4 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4"))
    t0, t1, t2 = (F.col(c) for c in ("t0", "t1", "t2"))
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det0 = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    return s.select(
        *BY,
        F.col("point").cast("int"),
        F.col("g").alias("temp_c"),
        F.try_divide(det0, det).alias("smooth"),
        (F.col("icpt") + F.col("slope") * F.col("g")).alias("line"),
    )


def daily_trip_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total, running mean and share of the town total of daily trips."""
    t = build_daily_demand(spark, data_dir)
    w = Window.partitionBy(*BY).orderBy("obs_date").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("cnt").over(Window.partitionBy(*BY))
    return t.select(
        *BY,
        "obs_date",
        "cnt",
        F.sum("cnt").over(w).cast("bigint").alias("cum_cnt"),
        (F.sum("cnt").over(w) / F.count(F.lit(1)).over(w)).alias("cum_mean"),
        F.when(total != 0, 100.0 * F.col("cnt") / total).alias("share_pct"),
    )


def daily_trip_log_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day log change in trips per town, in percent."""
    t = build_daily_demand(spark, data_dir)
    w = Window.partitionBy(*BY).orderBy("obs_date")
    prev = F.lag("cnt", 1).over(w)
    out = t.select(*BY, "obs_date", "cnt", prev.alias("prev_cnt"))
    ok = (F.col("cnt") > 0) & (F.col("prev_cnt") > 0)
    return out.select(
        *BY,
        "obs_date",
        "cnt",
        "prev_cnt",
        F.when(ok, 100.0 * (F.ln(F.col("cnt").cast("double")) - F.ln(F.col("prev_cnt").cast("double")))).alias("log_change"),
    )


TOWNS = ["Eastport", "Millbrook", "Northbridge", "Riverton"]


def daily_counts_by_town_wide(spark: SparkSession, data_dir: str, towns: list[str] | None = None) -> DataFrame:
    """Daily trips with one column per town and the total over all towns (a pivot)."""
    towns = towns or TOWNS
    t = build_daily_demand(spark, data_dir)
    wide = t.groupBy("obs_date").pivot("municipal", towns).agg(F.first("cnt"))
    total = t.groupBy("obs_date").agg(F.sum("cnt").alias("total"))
    return wide.join(total, "obs_date").select(
        "obs_date", *[F.col(c).cast("bigint").alias(c) for c in towns], F.col("total").cast("bigint")
    )


def weather_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of daily trips and weather measures."""
    t = build_daily_demand(spark, data_dir)
    return D.pairwise_correlation(t, ["cnt", "temp_c", "feels_like_c", "humidity", "wind_kmh"])


# DuckDB statements of the same results of the demand table, used by the tests.

DAILY_DEMAND_TABLE_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM weather_daily),
c AS (SELECT s.municipal, CAST(t.start_ts AS DATE) AS obs_date, count(*) AS cnt
      FROM ({CLEAN_TRIPS_SQL}) t JOIN stations s ON t.strt_statn = s.id
      WHERE t.start_ts IS NOT NULL GROUP BY 1, 2)
SELECT w.municipal, w.obs_date, coalesce(c.cnt, 0) AS cnt, w.temp_c, w.feels_like_c, w.humidity,
       w.wind_kmh, w.weathersit, w.holiday,
       CASE WHEN dayofweek(w.obs_date) IN (0, 6) THEN 1 ELSE 0 END AS weekend,
       CASE WHEN month(w.obs_date) BETWEEN 3 AND 5 THEN 'spring' WHEN month(w.obs_date) BETWEEN 6 AND 8 THEN 'summer'
            WHEN month(w.obs_date) BETWEEN 9 AND 11 THEN 'fall' ELSE 'winter' END AS season,
       CAST(year(w.obs_date) - 2012 AS INT) AS year_index
FROM w LEFT JOIN c ON w.municipal = c.municipal AND w.obs_date = c.obs_date
"""

DAILY_TRIP_RUNNING_TOTALS_SQL = f"""
SELECT municipal, obs_date, cnt,
       sum(cnt) OVER (PARTITION BY municipal ORDER BY obs_date)::BIGINT AS cum_cnt,
       sum(cnt) OVER (PARTITION BY municipal ORDER BY obs_date) / count(*) OVER (PARTITION BY municipal ORDER BY obs_date) AS cum_mean,
       CASE WHEN sum(cnt) OVER (PARTITION BY municipal) <> 0
            THEN 100.0 * cnt / sum(cnt) OVER (PARTITION BY municipal) END AS share_pct
FROM ({DAILY_DEMAND_TABLE_SQL})
"""

DAILY_TRIP_LOG_CHANGE_SQL = f"""
SELECT municipal, obs_date, cnt, prev_cnt,
       CASE WHEN cnt > 0 AND prev_cnt > 0 THEN 100 * (ln(cnt) - ln(prev_cnt)) END AS log_change
FROM (SELECT *, lag(cnt) OVER (PARTITION BY municipal ORDER BY obs_date) AS prev_cnt FROM ({DAILY_DEMAND_TABLE_SQL}))
"""

DAILY_COUNTS_BY_TOWN_WIDE_SQL = f"""
SELECT obs_date,
  max(cnt) FILTER (WHERE municipal = 'Eastport') AS Eastport,
  max(cnt) FILTER (WHERE municipal = 'Millbrook') AS Millbrook,
  max(cnt) FILTER (WHERE municipal = 'Northbridge') AS Northbridge,
  max(cnt) FILTER (WHERE municipal = 'Riverton') AS Riverton,
  sum(cnt)::BIGINT AS total
FROM ({DAILY_DEMAND_TABLE_SQL}) GROUP BY 1
"""

WEATHER_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS x, '{b}' AS y, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
        CASE WHEN '{a}' = '{b}' AND corr({a}, {b}) IS NOT NULL THEN 1.0
             WHEN var_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0
             THEN corr({a}, {b}) END AS r
        FROM ({DAILY_DEMAND_TABLE_SQL})"""
    for a in ["cnt", "temp_c", "feels_like_c", "humidity", "wind_kmh"]
    for b in ["cnt", "temp_c", "feels_like_c", "humidity", "wind_kmh"]
)


# ----------------------------------------------------------------------------- robust covariances

WEATHER_BLOCK = ["temp_c", "feels_like_c", "humidity", "wind_kmh", "weathersit_2", "weathersit_3", "weathersit_4"]


def _robust_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("obs_date")
    X, fit = _kept_columns(pdf, FULL_MODEL)
    e = pdf["_y"].to_numpy(dtype=float) - X @ fit.b_kept
    (n, p), key = X.shape, pdf["municipal"].iloc[0]
    block = [k for k, c in enumerate(fit.K) if TERMS[c] in WEATHER_BLOCK]
    rows = []
    for covariance in (RS.newey_west, RS.andrews, RS.lumley_heagerty):
        V = fit.inv @ covariance(X, e) @ fit.inv if n > p + 1 and fit.rss > 0 else np.full((p, p), np.nan)
        se = np.sqrt(np.where(np.diag(V) > 0, np.diag(V), np.nan))
        for b, s, c in zip(fit.b_kept, se, fit.K):
            rows.append([key, covariance.__name__, TERMS[c], float(b), _num(s), _num(b / s), dist.t_two_sided(_num(b / s), n - p)])
        wald = None
        if block and np.isfinite(V).all() and np.linalg.matrix_rank(V[np.ix_(block, block)]) == len(block):
            b = fit.b_kept[block]
            wald = float(b @ np.linalg.solve(V[np.ix_(block, block)], b)) / len(block)
        rows.append([key, covariance.__name__, "weather_block", None, None, wald, dist.f_sf(wald, len(block), n - p)])
    return pd.DataFrame(rows, columns=["municipal", "covariance", "term", "estimate", "std_error", "statistic", "p_value"])


def daily_demand_robust_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient tests and a Wald test of the weather block under three autocorrelation-robust covariances.

    Terms that a town's days leave out have no rows; a town without trips, or with
    too few days, keeps its terms without errors and tests. A town has one row per
    day, so one task takes it whole.
    """
    return demand_design(spark, data_dir).groupBy(*BY).applyInPandas(
        _robust_rows,
        "municipal string, covariance string, term string, estimate double, std_error double, statistic double, p_value double",
    )
