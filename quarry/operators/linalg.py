"""Small dense linear algebra on per-group cross-product summaries.

Everything here works on a p x p Gram matrix of one group (p is the number
of model columns, not of rows), inside a task of a grouped ``applyInPandas``.
Rows never reach this module.
"""

from __future__ import annotations

import math

import numpy as np


def unpack_upper(flat, k: int) -> np.ndarray:
    """Symmetric k x k matrix from its row-major upper triangle."""
    m = np.zeros((k, k))
    idx = np.triu_indices(k)
    m[idx] = np.asarray(flat, dtype=float)
    return m + np.triu(m, 1).T


def upper_pairs(k: int) -> list[tuple[int, int]]:
    """Row-major (i, j) pairs of the upper triangle, i <= j."""
    return [(i, j) for i in range(k) for j in range(i, k)]


def sequential_keep(G: np.ndarray, cols: list[int], tol: float = 1e-7) -> list[bool]:
    """Which columns survive when each is tested against the kept earlier ones.

    A column is dropped (aliased) when its residual norm after projection on
    the kept earlier columns is below ``tol`` times its own norm.
    """
    keep: list[int] = []
    flags = []
    for j in cols:
        gjj = G[j, j]
        if not gjj > 0:
            flags.append(False)
            continue
        if keep:
            K = np.array(keep)
            d = 1.0 / np.sqrt(np.diag(G)[K])
            A = G[np.ix_(K, K)] * np.outer(d, d)
            b = G[K, j] * d / math.sqrt(gjj)
            try:
                sol = np.linalg.solve(A, b)
                rel = 1.0 - float(b @ sol)
            except np.linalg.LinAlgError:
                rel = 0.0
        else:
            rel = 1.0
        ok = rel > tol * tol
        flags.append(ok)
        if ok:
            keep.append(j)
    return flags


def scaled_inverse(A: np.ndarray) -> np.ndarray:
    """Inverse of a symmetric positive definite matrix, solved on the unit-diagonal scale."""
    d = 1.0 / np.sqrt(np.diag(A))
    inv = np.linalg.inv(A * np.outer(d, d))
    return inv * np.outer(d, d)


class Fit:
    """Least squares of column ``y`` on columns ``x`` of a Gram matrix over [X, y].

    Aliased columns (see ``sequential_keep``) get NaN coefficients; ``kept``
    marks the others. ``n`` is the row count.
    """

    def __init__(self, G: np.ndarray, n: float, x: list[int], y: int, tol: float = 1e-7):
        self.G, self.n, self.x, self.y = G, float(n), list(x), y
        self.kept = sequential_keep(G, self.x, tol)
        self.K = [c for c, k in zip(self.x, self.kept) if k]
        self.p = len(self.K)
        if self.p:
            A = G[np.ix_(self.K, self.K)]
            self.inv = scaled_inverse(A)
            self.b_kept = self.inv @ G[self.K, y]
            self.rss = float(G[y, y] - self.b_kept @ G[self.K, y])
        else:
            self.inv = np.zeros((0, 0))
            self.b_kept = np.zeros(0)
            self.rss = float(G[y, y])
        self.rss = max(self.rss, 0.0)
        self.df_resid = self.n - self.p

    @property
    def beta(self) -> np.ndarray:
        """Coefficients in ``x`` order, NaN where aliased."""
        out = np.full(len(self.x), np.nan)
        out[np.array(self.kept, dtype=bool)] = self.b_kept
        return out

    @property
    def sigma2(self) -> float:
        return self.rss / self.df_resid if self.df_resid > 0 else float("nan")

    def std_errors(self) -> np.ndarray:
        out = np.full(len(self.x), np.nan)
        se = np.sqrt(np.maximum(np.diag(self.inv), 0.0) * self.sigma2)
        out[np.array(self.kept, dtype=bool)] = se
        return out

    def padded(self, size: int, positions: list[int]) -> tuple[list[float], list[float]]:
        """Coefficients and (X'X)^-1 laid out over ``size`` design slots, zeros where absent.

        ``positions`` maps each of ``x`` to its slot in the full design.
        """
        beta = np.zeros(size)
        inv = np.zeros((size, size))
        slots = [positions[i] for i, k in enumerate(self.kept) if k]
        if slots:
            beta[slots] = self.b_kept
            inv[np.ix_(slots, slots)] = self.inv
        return beta.tolist(), inv.reshape(-1).tolist()

    def tss(self, intercept: int = 0) -> float:
        """Total sum of squares of y about its mean (needs an all-ones column)."""
        sy = self.G[intercept, self.y]
        return float(self.G[self.y, self.y] - sy * sy / self.n)


def information_criteria(n: float, rss: float, p: int) -> tuple[float, float]:
    """AIC and BIC of a Gaussian linear model with p coefficients (plus the variance)."""
    ll = n * (math.log(2 * math.pi) + 1 + math.log(rss / n))
    return ll + 2 * (p + 1), ll + math.log(n) * (p + 1)
