"""Tests and robust covariances of one model's residuals in time order.

Everything here takes the kept design columns X and the residuals e of one
group, a row per period of its calendar, inside a grouped task. A statistic that
the rows don't define is None.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

from quarry.functions import distributions as dist

Test = tuple[float | None, float | None, float | None]  # statistic, degrees of freedom, p-value
UNDEFINED: Test = (None, None, None)


def explained_share(X: np.ndarray, y: np.ndarray) -> float | None:
    """R squared of a least-squares fit of y on X, about the mean of y."""
    total = float(((y - y.mean()) ** 2).sum())
    if not total > 0:
        return None
    scale = np.sqrt((X**2).sum(axis=0))
    rest = y - X @ (np.linalg.lstsq(X / np.where(scale > 0, scale, 1), y, rcond=None)[0] / np.where(scale > 0, scale, 1))
    return 1 - float(rest @ rest) / total


def breusch_pagan(X: np.ndarray, e: np.ndarray) -> Test:
    share, df = explained_share(X, e * e), float(X.shape[1] - 1)
    return (None, df, None) if share is None else (len(e) * share, df, dist.chi2_sf(len(e) * share, df))


def breusch_godfrey(X: np.ndarray, e: np.ndarray) -> Test:
    """Of order 1; the residual before the first one counts as 0."""
    share = explained_share(np.column_stack([X, np.append(0.0, e[:-1])]), e)
    return (None, 1.0, None) if share is None else (len(e) * share, 1.0, dist.chi2_sf(len(e) * share, 1))


def runs(X: np.ndarray, e: np.ndarray) -> Test:
    n, up = len(e), e > 0
    pairs = 2.0 * up.sum() * (~up).sum()
    variance = pairs * (pairs - n) / (n * n * (n - 1)) if n > 1 else 0.0
    if not variance > 0:
        return UNDEFINED
    z = float((up[1:] != up[:-1]).sum() + 1 - (1 + pairs / n)) / math.sqrt(variance)
    return z, None, 2 * dist.norm_sf(abs(z))


def durbin_watson(X: np.ndarray, e: np.ndarray) -> Test:
    """Against positive correlation, by the exact mean and variance of the statistic given X."""
    n, p = X.shape
    if not e @ e > 0 or n <= p:
        return UNDEFINED
    d = float((np.diff(e) ** 2).sum() / (e @ e))
    steps = np.diff(X, axis=0)
    second = np.zeros_like(X)
    second[1:] += steps
    second[:-1] -= steps
    inverse = np.linalg.pinv(X.T @ X, hermitian=True)
    once, twice = inverse @ steps.T @ steps, inverse @ second.T @ second
    trace = 2 * (n - 1) - np.trace(once)
    squares = 6 * n - 8 - 2 * np.trace(twice) + np.trace(once @ once)
    mean, free = trace / (n - p), n - p
    variance = 2 * (free * squares - trace**2) / (free * free * (free + 2))
    return d, None, dist.norm_cdf((d - mean) / math.sqrt(variance)) if variance > 0 else None


def box_pierce(X: np.ndarray, e: np.ndarray) -> Test:
    """At lag 1, about the mean."""
    c = e - e.mean()
    if not c @ c > 0:
        return None, 1.0, None
    q = len(e) * float(c[1:] @ c[:-1] / (c @ c)) ** 2
    return q, 1.0, dist.chi2_sf(q, 1)


def shapiro_wilk(X: np.ndarray | None, e: np.ndarray) -> Test:
    """W and its p-value for 3 to 5,000 values, by Royston's approximations of 1995 (AS R94)."""
    n, x = len(e), np.sort(e)
    spread = float(((x - x.mean()) ** 2).sum())
    if not 3 <= n <= 5000 or not spread > 0:
        return UNDEFINED
    m = np.array([NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm, u = float(m @ m), 1 / math.sqrt(n)
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        # The outermost weights follow polynomials in 1/sqrt(n); the others keep the ratio of normal scores.
        ends = [m[-1] / math.sqrt(mm) + np.polyval([-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], u)]
        if n > 5:
            ends.append(m[-2] / math.sqrt(mm) + np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], u))
        k = len(ends)
        a = m / math.sqrt((mm - 2 * float(m[-k:] @ m[-k:])) / (1 - 2 * sum(v * v for v in ends)))
        a[-k:], a[:k] = ends[::-1], [-v for v in ends]
    w = min(float(a @ x) ** 2 / spread, 1.0)
    if n == 3:
        return w, None, max(6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))), 0.0)
    if w == 1:
        return w, None, 1.0
    y = math.log(1 - w)
    if n <= 11:
        bound = 0.459 * n - 2.273
        if y >= bound:
            return w, None, 0.0
        y = -math.log(bound - y)
        mean, deviation = np.polyval([-0.0006714, 0.025054, -0.39978, 0.5440], n), np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n)
    else:
        log = math.log(n)
        mean, deviation = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], log), np.polyval([0.0030302, -0.082676, -0.4803], log)
    return w, None, dist.norm_sf((y - mean) / math.exp(deviation))


# ----------------------------------------------------------------------------- robust covariances


def autocovariance_sum(S: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Cross-products of the rows of S with themselves and, weighted, with those 1, 2, ... rows later, both ways."""
    total = S.T @ S
    for k in np.flatnonzero(weights[: len(S) - 1]) + 1:
        later = S[k:].T @ S[:-k]
        total = total + weights[k - 1] * (later + later.T)
    return total


def prewhitened(S: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a first-order vector autoregression leaves of the scores, and the matrix that puts back what it took."""
    A = np.linalg.lstsq(S[:-1], S[1:], rcond=None)[0].T
    return S[1:] - S[:-1] @ A.T, np.linalg.inv(np.eye(S.shape[1]) - A)


def newey_west(X: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Covariance of the scores with Bartlett weights and the automatic lag of Newey and West (1994), prewhitened."""
    n = len(e)
    U, back = prewhitened(X * e[:, None])
    h = U[:, 1:].sum(axis=1)  # the intercept's scores don't choose the lag
    most = min(int(3 * (n / 100) ** (2 / 9)), len(h) - 1)
    sigma = np.array([h[j:] @ h[: len(h) - j] for j in range(most + 1)])
    flat, steep = sigma[0] + 2 * sigma[1:].sum(), 2 * (np.arange(1, most + 1) * sigma[1:]).sum()
    lag = int(1.1447 * ((steep / flat) ** 2 * n) ** (1 / 3)) if flat else 0
    return back @ autocovariance_sum(U, 1 - np.arange(1, lag + 1) / (lag + 1)) @ back.T


def andrews(X: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Covariance of the scores with quadratic spectral weights and Andrews' bandwidth (1991), prewhitened."""
    n, p = X.shape
    U, back = prewhitened(X * e[:, None])
    num = den = 0.0
    for u in U[:, 1:].T:
        if u[:-1] @ u[:-1] > 0:
            rho = float(u[1:] @ u[:-1] / (u[:-1] @ u[:-1]))
            noise = float(np.mean((u[1:] - rho * u[:-1]) ** 2))
            num += 4 * rho**2 * noise**2 / (1 - rho) ** 8
            den += noise**2 / (1 - rho) ** 4
    bandwidth = 1.3221 * (n * num / den) ** 0.2 if num > 0 else 0.0
    weights = np.zeros(0)
    if bandwidth > 0:
        x = np.arange(1, len(U)) / bandwidth
        z = 6 * np.pi * x / 5
        weights = 25 / (12 * np.pi**2 * x**2) * (np.sin(z) / z - np.cos(z))
    return back @ autocovariance_sum(U, weights) @ back.T * n / (n - p)


def falling_fit(values: np.ndarray) -> np.ndarray:
    """The least-squares fit that never rises: neighbours that do are pooled."""
    pools: list[list[float]] = []
    for v in values:
        pools.append([float(v), 1])
        while len(pools) > 1 and pools[-2][0] < pools[-1][0]:
            value, size = pools.pop()
            pools[-1] = [(pools[-1][0] * pools[-1][1] + value * size) / (pools[-1][1] + size), pools[-1][1] + size]
    return np.repeat([v for v, _ in pools], [int(s) for _, s in pools])


def lumley_heagerty(X: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Covariance of the scores with full weight up to the last lag of notable correlation.

    Autocorrelations are taken to fall with the lag (isotonic regression) and to be notable while n r^2 > 4.
    """
    (n, p), c = X.shape, e - e.mean()
    fitted = falling_fit(np.correlate(c, c, "full")[n:] / (c @ c))
    last = int(((fitted > 0) & (n * fitted**2 > 4)).sum())
    return autocovariance_sum(X * e[:, None], np.ones(last)) * n / (n - p)
