"""Per-series exponential smoothing and seasonal ARMA fits.

These run inside one grouped task per series: a series is one row per period
of its calendar (for example a station's months), so its size does not grow
with the data volume; the number of series does, and Spark spreads them.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np


def nelder_mead(f, x0, step=0.1, iters=300, tol=1e-10):
    """Minimise f from x0 with the Nelder-Mead simplex method."""
    n = len(x0)
    pts = [np.asarray(x0, dtype=float)]
    for i in range(n):
        p = np.array(x0, dtype=float)
        p[i] += step
        pts.append(p)
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol):
            break
        c = np.mean(pts[:-1], axis=0)
        xr = c + (c - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = c + 2 * (c - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = c + 0.5 * (pts[-1] - c)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                for i in range(1, len(pts)):
                    pts[i] = pts[0] + 0.5 * (pts[i] - pts[0])
                    vals[i] = f(pts[i])
    k = int(np.argmin(vals))
    return pts[k], vals[k]


# ----------------------------------------------------------------------------- Holt-Winters


def _hw_pass(y: np.ndarray, m: int, a: float, b: float, g: float):
    level = y[:m].mean()
    trend = (y[m : 2 * m].mean() - y[:m].mean()) / m
    season = list(y[:m] - level)
    sse = 0.0
    for t in range(m, len(y)):
        s_old = season[t - m]
        pred = level + trend + s_old
        sse += (y[t] - pred) ** 2
        new_level = a * (y[t] - s_old) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        level = new_level
        season.append(g * (y[t] - level) + (1 - g) * s_old)
    return sse, level, trend, season


def holt_winters(y: np.ndarray, m: int = 12, h: int = 12):
    """Additive Holt-Winters with (alpha, beta, gamma) in [0, 1] minimising one-step squared error.

    A coarse grid picks the start and Nelder-Mead refines it on the logit scale.
    Returns (alpha, beta, gamma, sse, forecasts).
    """
    grid = np.linspace(0.05, 0.95, 7)
    best = min(((_hw_pass(y, m, a, b, g)[0], (a, b, g)) for a in grid for b in grid for g in grid), key=lambda v: v[0])

    def logit(p):
        return math.log(p / (1 - p))

    def sse(z):
        a, b, g = (1 / (1 + np.exp(-z))).tolist()
        return _hw_pass(y, m, a, b, g)[0]

    z, _ = nelder_mead(sse, [logit(p) for p in best[1]], step=0.5, iters=200)
    a, b, g = (1 / (1 + np.exp(-z))).tolist()
    s, level, trend, season = _hw_pass(y, m, a, b, g)
    n = len(y)
    fc = [level + k * trend + season[n - m + (k - 1) % m] for k in range(1, h + 1)]
    return a, b, g, s, fc


# ----------------------------------------------------------------------------- seasonal ARIMA


def _stable(x: np.ndarray) -> np.ndarray:
    """Coefficients of a stationary autoregression from any real numbers, by way of partial autocorrelations."""
    out = np.zeros(0)
    for r in np.tanh(x):
        out = np.append(out - r * out[::-1], r)
    return out


def _polynomials(x: np.ndarray, order: tuple[int, int, int, int], period: int) -> tuple[np.ndarray, np.ndarray]:
    """Autoregressive coefficients and moving-average weights (the first is 1), seasonal factors multiplied in."""
    p, q, sp, sq = order
    ar, ma, sar, sma = (_stable(part) for part in np.split(x, np.cumsum([p, q, sp])))

    def multiplied(short: np.ndarray, seasonal: np.ndarray) -> np.ndarray:
        wide = np.zeros(len(seasonal) * period + 1)
        wide[0], wide[period::period] = 1.0, -seasonal
        return np.convolve(np.append(1.0, -short), wide)

    return -multiplied(ar, sar)[1:], multiplied(ma, sma)


def _autocovariances(ar: np.ndarray, ma: np.ndarray, n: int) -> np.ndarray:
    """The first n autocovariances of an ARMA process with unit innovations, exactly."""
    p, q = len(ar), len(ma) - 1
    psi = np.zeros(q + 1)
    for j in range(q + 1):
        m = min(j, p)
        psi[j] = ma[j] + ar[:m] @ psi[j - m : j][::-1]
    drive = np.zeros(max(n, p + 1))
    for k in range(min(q + 1, len(drive))):
        drive[k] = ma[k:] @ psi[: q + 1 - k]
    A = np.eye(p + 1)
    lags = np.arange(1, p + 1)
    for k in range(p + 1):
        np.subtract.at(A[k], np.abs(k - lags), ar)
    gamma = np.zeros(len(drive))
    gamma[: p + 1] = np.linalg.solve(A, drive[: p + 1])
    for k in range(p + 1, len(gamma)):
        gamma[k] = drive[k] + ar @ gamma[k - p : k][::-1]
    return gamma[:n]


def _likelihood(y: np.ndarray, x: np.ndarray, order: tuple[int, int, int, int], period: int) -> tuple[float, float, float]:
    """Exact Gaussian log-likelihood with the best mean and innovation variance, and these two."""
    n = len(y)
    at = np.arange(n)
    try:
        gamma = _autocovariances(*_polynomials(x, order, period), n)
        root = np.linalg.cholesky(gamma[np.abs(at[:, None] - at)])
    except np.linalg.LinAlgError:  # too close to a unit root to tell
        return -np.inf, 0.0, 0.0
    one, own = np.linalg.solve(root, np.column_stack([np.ones(n), y])).T
    mean = float(one @ own / (one @ one))
    rest = own - mean * one
    variance = float(rest @ rest) / n
    if not variance > 0:
        return -np.inf, mean, 0.0
    return -0.5 * n * (math.log(2 * math.pi * variance) + 1) - float(np.log(np.diag(root)).sum()), mean, variance


def fit_arma(y, order: tuple[int, int, int, int], period: int = 12) -> dict | None:
    """Maximum likelihood of a seasonal ARMA model (p, q, P, Q) with a mean.

    Ordinary and seasonal lags multiply. Returns coefficients, mean, variance
    and AICc, or None for a series too short for the order or without variation.
    """
    y, k = np.asarray(y, dtype=float), sum(order)
    npar = k + 2
    if len(y) <= npar + 1 or np.ptp(y) == 0:
        return None
    x = np.zeros(k)
    if k:
        x, _ = nelder_mead(lambda v: -_likelihood(y, v, order, period)[0], x, step=0.4, iters=60 * k, tol=1e-7)
    loglik, mean, variance = _likelihood(y, x, order, period)
    if not math.isfinite(loglik):
        return None
    aicc = -2 * loglik + 2 * npar + 2 * npar * (npar + 1) / (len(y) - npar - 1)
    ar, ma = _polynomials(x, order, period)
    return {"order": order, "mu": mean, "ar": ar, "ma": ma, "sigma2": variance, "aicc": aicc}


def needs_difference(y: np.ndarray) -> bool:
    """Whether the KPSS test rejects a constant level at 5%."""
    n, e = len(y), y - y.mean()
    lags = min(int(12 * (n / 100) ** 0.25), n - 1)  # long enough for a season, whose repeats aren't a wandering level
    spread = e @ e + 2 * sum((1 - k / (lags + 1)) * (e[k:] @ e[:-k]) for k in range(1, lags + 1))
    return bool(spread > 0 and (np.cumsum(e) ** 2).sum() / (n * spread) > 0.463)


def auto_arima(y, largest: tuple[int, int, int, int] = (2, 2, 1, 1), period: int = 12) -> dict | None:
    """The order up to ``largest`` with a low AICc, for the series or, if its level wanders, for its differences (d = 1).

    The search starts from a few plain orders and moves to a neighbour, with one
    term or one pair of terms more or less, as long as one is better.
    """
    y = np.asarray(y, dtype=float)
    d = int(len(y) > 2 and needs_difference(y) and np.ptp(np.diff(y)) > 0)
    series = np.diff(y) if d else y
    fits: dict[tuple, dict | None] = {}

    def score(order: tuple[int, ...]) -> tuple[float, int]:
        if order not in fits:
            fits[order] = fit_arma(series, order, period)
        return (fits[order]["aicc"] if fits[order] else np.inf), sum(order)

    starts = {(0, 0, 0, 0), *(tuple(min(a, b) for a, b in zip(o, largest)) for o in ((1, 0, 1, 0), (0, 1, 0, 1)))}
    best = min(starts, key=score)
    while True:
        moves = [m for m in product((-1, 0, 1), repeat=4) if np.abs(m).sum() == 1 or m in ((1, 1, 0, 0), (-1, -1, 0, 0), (0, 0, 1, 1), (0, 0, -1, -1))]
        near = (tuple(o + s for o, s in zip(best, m)) for m in moves)
        better = min((o for o in near if all(0 <= a <= b for a, b in zip(o, largest))), key=score, default=best)
        if score(better) >= score(best):
            return fits[best] and {**fits[best], "d": d}
        best = better


def arma_forecast(y, fit: dict, h: int) -> tuple[np.ndarray, np.ndarray]:
    """Best linear forecasts and their standard errors for steps 1..h."""
    y = np.asarray(y, dtype=float)
    z = np.diff(y) if fit.get("d") else y
    n = len(z)
    gamma = _autocovariances(fit["ar"], fit["ma"], n + h)
    at = np.arange(n + h)
    every = gamma[np.abs(at[:, None] - at)]
    weights = np.linalg.solve(every[:n, :n], every[:n, n:]).T
    ahead = fit["mu"] + weights @ (z - fit["mu"])
    errors = fit["sigma2"] * (every[n:, n:] - weights @ every[:n, n:])
    if fit.get("d"):  # levels add up the forecast differences, and so do their errors
        adds = np.tri(h)
        ahead, errors = y[-1] + np.cumsum(ahead), adds @ errors @ adds.T
    return ahead, np.sqrt(np.maximum(np.diag(errors), 0))
