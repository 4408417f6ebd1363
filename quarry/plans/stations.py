"""Monthly trip series per start station: alignment, decomposition, trend models and forecasts.

Every station's series runs over the same calendar months, from the first to
the last month with any trip start, with empty months as zero. Series jobs
partition by station, so each station is ordered on its own and stations are
spread over the cluster; a series holds one row per month, however many trips
a station has.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import distributions as dist
from quarry.operators import describe as D
from quarry.operators import ranges as R
from quarry.operators import series as S
from quarry.plans.trips import CLEAN_TRIPS_SQL as _CLEAN
from quarry.plans.trips import load_clean_trips
from quarry.sources.workspace import store

KEY = ["strt_statn"]
HORIZON = 12
MAX_DEGREE = 10


def _starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_trips(spark, data_dir).filter(
        F.col("start_ts").isNotNull() & F.col("strt_statn").isNotNull()
    )


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(strt_statn, month, t, season, trips) over the common month range, zeros filled."""
    counts = (
        _starts(spark, data_dir)
        .groupBy("strt_statn", F.trunc("start_ts", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    rng = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = rng.select(F.col("lo"), F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    months = months.select(
        "month", (F.months_between("month", "lo").cast("int") + 1).alias("t"), F.month("month").alias("season")
    )
    stations = counts.select("strt_statn").distinct()
    month_list = months.agg(F.collect_list(F.struct("month", "t", "season")).alias("m")).scalar()
    grid = stations.select("strt_statn", F.explode(month_list).alias("m")).select("strt_statn", "m.*")
    out = grid.join(counts, ["strt_statn", "month"], "left")
    return out.select(
        "strt_statn",
        "month",
        F.col("t").cast("int"),
        F.col("season").cast("int"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
    )


def station_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_series(spark, data_dir)


def monthly_trip_decomposition(spark: SparkSession, data_dir: str, period: int = 12) -> DataFrame:
    """Additive decomposition: centred moving-average trend, per-season figure, remainder."""
    s = monthly_series(spark, data_dir)
    length = s.groupBy(*KEY).agg(F.count(F.lit(1)).alias("m"))
    s = s.join(length, KEY).filter(F.col("m") >= 2 * period)
    trend = S.centred_moving_average("trips", KEY, "t", period)
    s = s.withColumn("trend", trend).withColumn("d", F.col("trips") - F.col("trend"))
    figures = s.groupBy(*KEY, "season").agg(F.avg("d").alias("figure"))
    figures = figures.withColumn("seasonal", F.col("figure") - F.avg("figure").over(Window.partitionBy(*KEY)))
    out = s.join(figures.select(*KEY, "season", "seasonal"), [*KEY, "season"], "left")
    return out.select(
        *KEY,
        "month",
        "trips",
        "trend",
        "seasonal",
        (F.col("trips") - F.col("trend") - F.col("seasonal")).alias("remainder"),
    )


def station_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly growth from first to last month and geometric mean of positive months."""
    s = monthly_series(spark, data_dir)
    g = s.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("m"),
        F.min_by("trips", "t").alias("first"),
        F.max_by("trips", "t").alias("last"),
        F.avg(F.when(F.col("trips") > 0, F.ln(F.col("trips").cast("double")))).alias("_lg"),
    )
    ok = (F.col("first") > 0) & (F.col("last") > 0) & (F.col("m") > 1)
    return g.select(
        *KEY,
        F.col("first").cast("bigint"),
        F.col("last").cast("bigint"),
        F.when(ok, F.pow(F.col("last") / F.col("first"), 1 / (F.col("m") - 1)) - 1).alias("growth"),
        F.exp("_lg").alias("geo_mean"),
    )


def station_recent_months(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Trip counts in each station's latest observed calendar months."""
    counts = (
        _starts(spark, data_dir)
        .groupBy("strt_statn", F.trunc("start_ts", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy(*KEY).orderBy(F.col("month").desc())
    return (
        counts.withColumn("recency", F.row_number().over(w).cast("int"))
        .filter(F.col("recency") <= n)
        .select(*KEY, "month", "recency", "trips")
    )


def periodicity_label(seconds) -> F.Column:
    """Name of the time scale of a median spacing in seconds."""
    x = F.col(seconds) if isinstance(seconds, str) else seconds
    return (
        F.when(x < 60, "second")
        .when(x < 3600, "minute")
        .when(x < 86400, "hourly")
        .when(x < 604800, "daily")
        .when(x < 2678400, "weekly")
        .when(x < 31536000, "monthly")
        .when(x.isNotNull(), "yearly")
    )


def station_trip_periodicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last start, median spacing between starts and a periodicity label per station.

    The start before each one comes from ranges of the station's starts, so no
    window ever holds a whole station's trips.
    """
    t = _starts(spark, data_dir).select("strt_statn", "start_ts")
    paired = R.previous(t, KEY, "start_ts", "before").filter("before is not null")
    # wall-clock difference of two timestamp_ntz values, free of any time zone
    spacings = paired.select("strt_statn", (F.timestamp_diff("MICROSECOND", F.col("before"), F.col("start_ts")) / 1e6).alias("sp"))
    med = D.exact_quantiles(spacings, "sp", {"median_spacing": 0.5}, KEY).drop("n")
    base = t.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("trips"), F.min("start_ts").alias("first_start"), F.max("start_ts").alias("last_start")
    )
    out = base.join(med, KEY, "left")
    return out.select(
        *KEY,
        F.col("trips").cast("bigint"),
        "first_start",
        "last_start",
        "median_spacing",
        periodicity_label("median_spacing").alias("label"),
    )


# ----------------------------------------------------------------------------- trend + season models


def _chebyshev(u: F.Column, degree: int) -> list[F.Column]:
    """Chebyshev polynomials T_0..T_degree of u in [-1, 1]: the same span as 1, t, .., t^d, well conditioned.

    Written as cos(k acos u), one flat expression per degree.
    """
    a = F.acos(F.least(F.greatest(u, F.lit(-1.0)), F.lit(1.0)))
    return [F.lit(1.0)] + [F.cos(F.lit(float(k)) * a) for k in range(1, degree + 1)]


def _cheb_np(u: np.ndarray, degree: int) -> np.ndarray:
    cols = [np.ones_like(u), u]
    for _ in range(2, degree + 1):
        cols.append(2 * u * cols[-1] - cols[-2])
    return np.column_stack(cols[: degree + 1])


def _scale(t, lo: float, hi: float):
    return (2 * t - (lo + hi)) / (hi - lo) if hi > lo else t * 0


def _design_np(t: np.ndarray, season: np.ndarray, degree: int, lo: float, hi: float) -> np.ndarray:
    poly = _cheb_np(_scale(t.astype(float), lo, hi), degree)
    dummies = np.column_stack([(season == k).astype(float) for k in range(2, 13)])
    return np.column_stack([poly, dummies])


def _series_fit(t: np.ndarray, season: np.ndarray, y: np.ndarray, degree: int, lo: float, hi: float):
    """Least squares by orthogonal decomposition on a Chebyshev basis scaled to [lo, hi]."""
    X = _design_np(t, season, degree, lo, hi)
    beta, _, rank, _ = np.linalg.lstsq(X, y, rcond=None)
    return X, beta, rank


def _degree_scores(t: np.ndarray, season: np.ndarray, y: np.ndarray, m: int) -> list[tuple[int, float]]:
    train = t <= m - HORIZON
    n_train = int(train.sum())
    out = []
    for d in range(1, MAX_DEGREE + 1):
        if d + 12 >= n_train or n_train == len(t):
            continue
        _, beta, _ = _series_fit(t[train], season[train], y[train], d, 1.0, float(m - HORIZON))
        X_test = _design_np(t[~train], season[~train], d, 1.0, float(m - HORIZON))
        e = y[~train] - X_test @ beta
        out.append((d, float(math.sqrt(np.mean(e * e)))))
    return out


def _series_arrays(pdf: pd.DataFrame):
    pdf = pdf.sort_values("t")
    return (
        pdf["t"].to_numpy(dtype=float),
        pdf["season"].to_numpy(dtype=int),
        pdf["trips"].to_numpy(dtype=float),
    )


def station_trend_degree_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of trend-plus-season models of degree 1..10 per station, and the best.

    Each station's monthly series (one row per calendar month, whatever the
    trip volume) is fitted in its own grouped task; stations spread over the
    cluster.
    """
    s = monthly_series(spark, data_dir)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        t, season, y = _series_arrays(pdf)
        scores = _degree_scores(t, season, y, int(t.max()))
        if not scores:
            return pd.DataFrame(columns=["strt_statn", "degree", "rmse", "best"])
        best = min(scores, key=lambda v: (v[1], v[0]))[0]
        key = pdf["strt_statn"].iloc[0]
        return pd.DataFrame(
            [{"strt_statn": key, "degree": d, "rmse": v, "best": d == best} for d, v in scores],
            columns=["strt_statn", "degree", "rmse", "best"],
        )

    return s.groupBy(*KEY).applyInPandas(run, "strt_statn int, degree int, rmse double, best boolean")


def station_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month forecasts with 80% and 95% intervals from each station's best degree."""
    s = monthly_series(spark, data_dir)
    cols = ["strt_statn", "step", "month", "forecast", "lo80", "hi80", "lo95", "hi95"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        t, season, y = _series_arrays(pdf)
        m = int(t.max())
        scores = _degree_scores(t, season, y, m)
        if not scores:
            return pd.DataFrame(columns=cols)
        d = min(scores, key=lambda v: (v[1], v[0]))[0]
        X, beta, rank = _series_fit(t, season, y, d, 1.0, float(m))
        dfr = len(y) - rank
        if dfr <= 0:
            return pd.DataFrame(columns=cols)
        e = y - X @ beta
        s_err = math.sqrt(float(e @ e) / dfr)
        xtx_inv = np.linalg.pinv(X.T @ X)
        q80, q95 = dist.t_quantile(0.9, dfr), dist.t_quantile(0.975, dfr)
        last = pd.Timestamp(pdf["month"].max())
        key = pdf["strt_statn"].iloc[0]
        rows = []
        for h in range(1, HORIZON + 1):
            month = (last + pd.DateOffset(months=h)).date()
            x0 = _design_np(np.array([m + h], dtype=float), np.array([month.month]), d, 1.0, float(m))[0]
            f = float(x0 @ beta)
            se = s_err * math.sqrt(1 + float(x0 @ xtx_inv @ x0))
            rows.append([key, h, month, f, f - q80 * se, f + q80 * se, f - q95 * se, f + q95 * se])
        return pd.DataFrame(rows, columns=cols)

    return s.groupBy(*KEY).applyInPandas(
        run,
        "strt_statn int, step int, month date, forecast double, lo80 double, hi80 double, lo95 double, hi95 double",
    )


# DuckDB statements of the same results for the series jobs, used by the tests.

_STARTS_SQL = f"SELECT * FROM ({_CLEAN}) WHERE start_ts IS NOT NULL AND strt_statn IS NOT NULL"

STATION_MONTHLY_SERIES_SQL = f"""
WITH c AS (SELECT strt_statn, date_trunc('month', start_ts)::DATE AS month, count(*) AS trips
           FROM ({_STARTS_SQL}) GROUP BY 1, 2),
r AS (SELECT min(month) AS lo, max(month) AS hi FROM c),
m AS (SELECT g.month::DATE AS month FROM r, generate_series(r.lo, r.hi, INTERVAL 1 MONTH) g(month)),
s AS (SELECT DISTINCT strt_statn FROM c)
SELECT s.strt_statn, m.month, (date_diff('month', (SELECT lo FROM r), m.month) + 1)::INT AS t,
       month(m.month)::INT AS season, coalesce(c.trips, 0) AS trips
FROM s CROSS JOIN m LEFT JOIN c ON c.strt_statn = s.strt_statn AND c.month = m.month
"""

STATION_RECENT_MONTHS_SQL = f"""
SELECT strt_statn, month, recency, trips FROM (
  SELECT strt_statn, month, trips, row_number() OVER (PARTITION BY strt_statn ORDER BY month DESC)::INT AS recency
  FROM (SELECT strt_statn, date_trunc('month', start_ts)::DATE AS month, count(*) AS trips
        FROM ({_STARTS_SQL}) GROUP BY 1, 2)) WHERE recency <= 3
"""

STATION_GROWTH_RATES_SQL = f"""
WITH s AS ({STATION_MONTHLY_SERIES_SQL}),
g AS (SELECT strt_statn, count(*) AS m, arg_min(trips, t) AS first, arg_max(trips, t) AS last,
             avg(CASE WHEN trips > 0 THEN ln(trips) END) AS lg FROM s GROUP BY 1)
SELECT strt_statn, first, last,
       CASE WHEN first > 0 AND last > 0 AND m > 1 THEN power(last / first, 1 / (m - 1)) - 1 END AS growth,
       exp(lg) AS geo_mean FROM g
"""

STATION_TRIP_PERIODICITY_SQL = f"""
WITH d AS (SELECT strt_statn, start_ts,
                  epoch_us(start_ts) - epoch_us(lag(start_ts) OVER (PARTITION BY strt_statn ORDER BY start_ts)) AS us
           FROM ({_STARTS_SQL})),
g AS (SELECT strt_statn, count(*) AS trips, min(start_ts) AS first_start, max(start_ts) AS last_start,
             quantile_cont(us / 1e6, 0.5) AS median_spacing FROM d GROUP BY 1)
SELECT *, CASE WHEN median_spacing < 60 THEN 'second' WHEN median_spacing < 3600 THEN 'minute'
               WHEN median_spacing < 86400 THEN 'hourly' WHEN median_spacing < 604800 THEN 'daily'
               WHEN median_spacing < 2678400 THEN 'weekly' WHEN median_spacing < 31536000 THEN 'monthly'
               WHEN median_spacing IS NOT NULL THEN 'yearly' END AS label
FROM g
"""


# ----------------------------------------------------------------------------- exponential smoothing and ARIMA


def spread(series: DataFrame) -> DataFrame:
    """The series, stored and dealt to as many tasks as the session shuffles to: fits take time, however few the rows."""
    return store(series, "series").repartition(int(series.sparkSession.conf.get("spark.sql.shuffle.partitions")), *KEY)


def station_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive Holt-Winters per station with parameters minimising one-step error, and 12-month forecasts.

    Series shorter than two full years give no rows.
    """
    from quarry.operators.smoothing import holt_winters

    s = spread(monthly_series(spark, data_dir))
    cols = ["strt_statn", "step", "month", "forecast", "alpha", "beta", "gamma", "sse"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        t, season, y = _series_arrays(pdf)
        if len(y) < 24:
            return pd.DataFrame(columns=cols)
        a, b, g, sse, fc = holt_winters(y, 12, HORIZON)
        last = pd.Timestamp(pdf["month"].max())
        key = pdf["strt_statn"].iloc[0]
        return pd.DataFrame(
            [[key, h, (last + pd.DateOffset(months=h)).date(), fc[h - 1], a, b, g, sse] for h in range(1, HORIZON + 1)],
            columns=cols,
        )

    return s.groupBy(*KEY).applyInPandas(
        run,
        "strt_statn int, step int, month date, forecast double, alpha double, beta double, gamma double, sse double",
    )


def station_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the seasonal ARIMA order with the lowest AICc and its 12-month forecast with intervals.

    Series whose level wanders are differenced once (d). The search goes up
    to p = q = 2 and one seasonal autoregressive and moving-average term, fitted by
    exact maximum likelihood. Stations without any variation give no rows.
    """
    from quarry.operators.smoothing import arma_forecast, auto_arima

    s = spread(monthly_series(spark, data_dir))
    cols = ["strt_statn", "step", "month", "p", "d", "q", "sp", "sq", "aicc", "forecast", "lo80", "hi80", "lo95", "hi95"]
    z80, z95 = 1.2815515655446004, 1.959963984540054

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        t, season, y = _series_arrays(pdf)
        best = auto_arima(y)
        if best is None:
            return pd.DataFrame(columns=cols)
        fc, se = arma_forecast(y, best, HORIZON)
        last = pd.Timestamp(pdf["month"].max())
        key = pdf["strt_statn"].iloc[0]
        p, q, sp, sq = best["order"]
        rows = []
        for h in range(1, HORIZON + 1):
            f, e = fc[h - 1], se[h - 1]
            rows.append(
                [key, h, (last + pd.DateOffset(months=h)).date(), p, best["d"], q, sp, sq, best["aicc"], f,
                 f - z80 * e, f + z80 * e, f - z95 * e, f + z95 * e]
            )
        return pd.DataFrame(rows, columns=cols)

    return s.groupBy(*KEY).applyInPandas(
        run,
        "strt_statn int, step int, month date, p int, d int, q int, sp int, sq int, aicc double, forecast double, "
        "lo80 double, hi80 double, lo95 double, hi95 double",
    )
