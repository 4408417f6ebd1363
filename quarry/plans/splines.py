"""Model complexity of smoothing splines: train and test error across effective degrees of freedom.

Log trip duration is smoothed on the start time of day with penalised cubic
B-splines (uniform knots, second-difference penalty). Each partition builds
its basis rows with NumPy and emits partial cross-products; the partials are
summed by a Spark aggregation, so the whole sweep needs one pass over the
trips, and every degree of freedom is solved from the same two small matrices.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.trips import load_clean_trips

INTERVALS = 20
LO, HI = 0.0, 24.0
SEED = 7
DFS = list(range(3, 16))
NB = INTERVALS + 3


def bspline_basis(x: np.ndarray) -> np.ndarray:
    """Uniform cubic B-spline basis on [LO, HI] with INTERVALS intervals (n x NB)."""
    h = (HI - LO) / INTERVALS
    out = np.zeros((len(x), NB))
    for j in range(NB):
        u = (x - (LO + (j - 3) * h)) / h
        b = np.zeros_like(u)
        m0 = (u >= 0) & (u < 1)
        m1 = (u >= 1) & (u < 2)
        m2 = (u >= 2) & (u < 3)
        m3 = (u >= 3) & (u <= 4)
        b[m0] = u[m0] ** 3 / 6
        b[m1] = (-3 * u[m1] ** 3 + 12 * u[m1] ** 2 - 12 * u[m1] + 4) / 6
        b[m2] = (3 * u[m2] ** 3 - 24 * u[m2] ** 2 + 60 * u[m2] - 44) / 6
        b[m3] = (4 - u[m3]) ** 3 / 6
        out[:, j] = b
    return out


def _partials(batches):
    acc = {}
    for pdf in batches:
        for split, part in pdf.groupby("split"):
            B = bspline_basis(part["x"].to_numpy(dtype=float))
            y = part["y"].to_numpy(dtype=float)
            blk = np.concatenate([(B.T @ B).ravel(), B.T @ y, [y @ y, len(y)]])
            acc[split] = acc.get(split, 0) + blk
    rows = [(s, i, float(v)) for s, blk in acc.items() for i, v in enumerate(blk)]
    yield pd.DataFrame(rows, columns=["split", "idx", "v"])


def _sweep(pdf: pd.DataFrame) -> pd.DataFrame:
    size = NB * NB + NB + 2
    mats = {}
    for split, part in pdf.groupby("split"):
        v = np.zeros(size)
        v[part["idx"].to_numpy(dtype=int)] = part["v"].to_numpy(dtype=float)
        mats[split] = (v[: NB * NB].reshape(NB, NB), v[NB * NB : NB * NB + NB], v[-2], v[-1])
    if "train" not in mats:
        return pd.DataFrame(columns=["df", "lambda", "train_mse", "test_mse", "n_train", "n_test"])
    BtB, Bty, yty, n = mats["train"]
    D = np.diff(np.eye(NB), n=2, axis=0)
    P = D.T @ D

    def solve(lam):
        A = BtB + lam * P
        b = np.linalg.solve(A, Bty)
        edf = float(np.trace(np.linalg.solve(A, BtB)))
        return b, edf

    rows = []
    for target in DFS:
        lo, hi = -12.0, 12.0
        for _ in range(80):
            mid = (lo + hi) / 2
            _, edf = solve(10**mid)
            if edf > target:
                lo = mid
            else:
                hi = mid
        lam = 10 ** ((lo + hi) / 2)
        b, _ = solve(lam)

        def mse(m):
            G, g, yy, nn = m
            return float((yy - 2 * b @ g + b @ G @ b) / nn) if nn > 0 else math.nan

        test = mats.get("test")
        rows.append([target, lam, mse(mats["train"]), mse(test) if test else math.nan, int(n), int(test[3]) if test else 0])
    return pd.DataFrame(rows, columns=["df", "lambda", "train_mse", "test_mse", "n_train", "n_test"])


def duration_spline_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test mean squared error of spline smooths of ln(duration) on start hour, per effective df."""
    t = load_clean_trips(spark, data_dir).filter((F.col("duration") > 0) & F.col("start_ts").isNotNull())
    rows = t.select(
        F.when(F.pmod(F.xxhash64(F.col("seq_id"), F.lit(SEED)), F.lit(2)) == 0, "train").otherwise("test").alias("split"),
        (F.hour("start_ts") + F.minute("start_ts") / 60.0 + F.second("start_ts") / 3600.0).alias("x"),
        F.ln(F.col("duration").cast("double")).alias("y"),
    )
    partial = rows.mapInPandas(_partials, "split string, idx int, v double")
    sums = partial.groupBy("split", "idx").agg(F.sum("v").alias("v"))
    return sums.groupBy(F.lit(1).alias("_all")).applyInPandas(
        _sweep, "df int, lambda double, train_mse double, test_mse double, n_train bigint, n_test bigint"
    )
