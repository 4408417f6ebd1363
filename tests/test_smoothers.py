"""Spline complexity and robust covariances against direct NumPy computations."""

import math

import numpy as np
import pytest

from conftest import duck
from quarry.plans import demand as M
from quarry.plans import splines as SP
from quarry.plans.trips import CLEAN_TRIPS_SQL


def test_basis_is_a_partition_of_unity():
    x = np.linspace(0, 24, 97)
    assert np.allclose(SP.bspline_basis(x).sum(axis=1), 1.0)


def test_spline_sweep_matches_direct_fit(spark, data_dir):
    got = {r.df: r for r in SP.duration_spline_complexity(spark, data_dir).collect()}
    rows = duck(data_dir).sql(
        f"SELECT seq_id, hour(start_ts) + minute(start_ts) / 60.0 + second(start_ts) / 3600.0, ln(duration) "
        f"FROM ({CLEAN_TRIPS_SQL}) WHERE duration > 0 AND start_ts IS NOT NULL"
    ).fetchall()
    split = {r.seq_id: r.split for r in spark.read.parquet(f"{data_dir}/trips.parquet").selectExpr(
        "seq_id", "CASE WHEN pmod(xxhash64(seq_id, 7), 2) = 0 THEN 'train' ELSE 'test' END AS split").distinct().collect()}
    x = np.array([float(r[1]) for r in rows])
    y = np.array([r[2] for r in rows])
    tr = np.array([split[r[0]] == "train" for r in rows])
    B = SP.bspline_basis(x)
    D = np.diff(np.eye(SP.NB), n=2, axis=0)
    r = got[6]
    A = B[tr].T @ B[tr] + r["lambda"] * D.T @ D
    b = np.linalg.solve(A, B[tr].T @ y[tr])
    assert np.trace(np.linalg.solve(A, B[tr].T @ B[tr])) == pytest.approx(6, abs=1e-6)
    assert r.train_mse == pytest.approx(np.mean((y[tr] - B[tr] @ b) ** 2), rel=1e-7)
    assert r.test_mse == pytest.approx(np.mean((y[~tr] - B[~tr] @ b) ** 2), rel=1e-7)
    assert [got[d].train_mse for d in sorted(got)] == sorted((got[d].train_mse for d in got), reverse=True)


def test_newey_west_matches_sandwich(spark, data_dir):
    got = {(r.municipal, r.covariance, r.term): r for r in M.daily_demand_robust_inference(spark, data_dir).collect()}
    aug = {}
    for r in M.augment(spark, data_dir).collect():
        aug.setdefault(r.municipal, []).append(r)
    for m, rs in aug.items():
        rs.sort(key=lambda r: r.obs_date)
        X = np.array([[getattr(r, t) for t in M.TERMS] for r in rs])
        e = np.array([r.residual for r in rs])
        keep = [j for j, t in enumerate(M.TERMS) if got.get((m, "newey_west", t))]
        Xk = X[:, keep]
        n = len(e)
        # Scores less their first-order vector autoregression, the automatic lag, Bartlett weights, and the autoregression undone.
        S = Xk * e[:, None]
        A = (np.linalg.pinv(S[:-1]) @ S[1:]).T
        U = S[1:] - S[:-1] @ A.T
        h = U[:, 1:].sum(axis=1)
        sigma = [h[j:] @ h[: n - 1 - j] for j in range(int(math.floor(3 * (n / 100) ** (2 / 9))) + 1)]
        ratio = 2 * sum(j * v for j, v in enumerate(sigma)) / (2 * sum(sigma) - sigma[0])
        L = int(math.floor(1.1447 * (ratio**2 * n) ** (1 / 3)))
        omega = U.T @ U
        for k in range(1, L + 1):
            g = U[k:].T @ U[:-k]
            omega += (1 - k / (L + 1)) * (g + g.T)
        back = np.linalg.inv(np.eye(len(keep)) - A)
        omega = back @ omega @ back.T
        bread = np.linalg.inv(Xk.T @ Xk)
        se = np.sqrt(np.diag(bread @ omega @ bread))
        for pos, j in enumerate(keep):
            assert got[(m, "newey_west", M.TERMS[j])].std_error == pytest.approx(se[pos], rel=1e-6)
