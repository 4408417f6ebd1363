"""AdaBoost.M1 of shallow classification trees on binned features.

Features are small whole numbers: places in a sorted list of values, or codes of
categories. Trees split ordinal features on bin thresholds and categorical
features as one category against the rest, by weighted Gini impurity.

A tree grows level by level, and a level only needs the weight of each class per
node, feature and bin. Rows in memory give these sums by counting; rows of a
stored table give them by one Spark aggregation, whose result is as small as the
tree. Both ways grow the same trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.workspace import store

MIN_SPLIT, MIN_BUCKET, MIN_GAIN = 20, 7, 0.01
TIE = 1e-9  # sums of weights this close to one half are one half: they differ with the order of adding
STORE_EVERY = 10  # trees after which the weights of stored rows are stored again


def _impurity(pos, total):
    """Gini impurity times weight."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(total > 0, 2 * pos * (1 - pos / total), 0.0)


def _leaf(sums: np.ndarray) -> tuple:
    return "leaf", 1.0 if sums[1] * 2 >= sums[0] * (1 - TIE) else 0.0


def best_split(sums: np.ndarray, parts: Sequence[np.ndarray], categorical: Sequence[bool]) -> tuple | None:
    """The split that lowers impurity most, with the sums of its left side: (impurity, feature, bin, sums).

    ``sums`` holds a node's weight, positive weight and rows, ``parts`` the same per
    feature and bin. Each side keeps at least MIN_BUCKET rows; of equal splits the first counts.
    """
    best = None
    for f, bins in enumerate(parts):
        left = bins if categorical[f] else np.cumsum(bins, axis=1)[:, :-1]
        right = sums[:, None] - left
        usable = (left[0] > 0) & (right[0] > 0) & (left[2] >= MIN_BUCKET) & (right[2] >= MIN_BUCKET)
        if usable.any():
            # Rounded, since the same weights add up to slightly different sums in another order.
            after = np.where(usable, np.round(_impurity(left[1], left[0]) + _impurity(right[1], right[0]), 12), np.inf)
            k = int(np.argmin(after))
            if best is None or after[k] < best[0]:
                best = float(after[k]), f, k, left[:, k]
    return best


def grow_tree(rows, sizes: Sequence[int], categorical: Sequence[bool], depth: int) -> tuple[tuple, float]:
    """A tree over ``rows`` as nested tuples, and the share of weight that it gets wrong.

    Nodes are ('leaf', p) or ('split', f, k, is_category, left, right): rows with
    feature value k go left if it is a category, else those with k or less. A node
    splits only with MIN_SPLIT rows or more, and if that lowers the impurity by
    MIN_GAIN times the root's.
    """
    edges = np.cumsum([0, *sizes])
    splits: dict[int, tuple[int, int, bool]] = {}
    sums: dict[int, np.ndarray] = {}
    waiting, total, least = [1], 1.0, 0.0
    for level in range(depth):
        found = rows.histograms(splits, waiting)
        children = []
        for node in waiting:
            if node not in found:
                continue
            if level == 0:
                total = found[node][0, : edges[1]].sum()
            bins = found[node] / np.array([[total], [total], [1.0]])
            here = sums.setdefault(node, bins[:, : edges[1]].sum(axis=1))
            impurity = float(_impurity(here[1], here[0]))
            least = MIN_GAIN * impurity if level == 0 else least
            best = best_split(here, [bins[:, a:b] for a, b in zip(edges, edges[1:])], categorical)
            if impurity <= 0 or here[2] < MIN_SPLIT or best is None or impurity - best[0] < least:
                continue
            splits[node] = best[1], best[2], categorical[best[1]]
            sums[2 * node], sums[2 * node + 1] = best[3], here - best[3]
            children += [2 * node, 2 * node + 1]
        waiting = [c for c in children if sums[c][2] >= MIN_SPLIT and 0 < sums[c][1] < sums[c][0]]
        if not waiting:
            break

    def build(node: int) -> tuple:
        return ("split", *splits[node], build(2 * node), build(2 * node + 1)) if node in splits else _leaf(sums[node])

    if not sums:
        return ("leaf", 0.0), 0.0
    wrong = sum(min(s[1], s[0] - s[1]) for node, s in sums.items() if node not in splits)
    # Rounded like the impurities: a share of one half ends the boosting in whatever order the weights were added.
    return build(1), max(round(float(wrong), 12), 0.0)


def nodes_of(X: np.ndarray, splits: dict[int, tuple[int, int, bool]]) -> np.ndarray:
    """The node that each row has reached; the children of node n are 2n and 2n + 1."""
    at = np.ones(len(X), np.int64)
    for node in sorted(splits):
        f, k, is_category = splits[node]
        here = np.flatnonzero(at == node)
        left = X[here, f] == k if is_category else X[here, f] <= k
        at[here] = 2 * node + ~left
    return at


def count_bins(X, y, weights, counts, sizes, splits, waiting) -> dict[int, np.ndarray]:
    """Weight, positive weight and rows per bin of all features, for each waiting node with rows."""
    at = nodes_of(X, splits)
    order = np.array(sorted(waiting))
    place = np.minimum(np.searchsorted(order, at), len(order) - 1)
    here = np.flatnonzero(order[place] == at)
    width = sum(sizes)
    cell = (place[here, None] * width + X[here] + np.cumsum([0, *sizes[:-1]])).ravel()
    found = np.stack([
        np.bincount(cell, np.repeat(v[here], X.shape[1]), len(order) * width).reshape(-1, width) for v in (weights, weights * y, counts)
    ], axis=1)
    return {node: found[k] for k, node in enumerate(order.tolist()) if found[k, 2].any()}


class LocalRows:
    """Rows in memory; ``counts`` says how many rows each one stands for."""

    def __init__(self, X: np.ndarray, y: np.ndarray, counts: np.ndarray, sizes: Sequence[int]):
        self.X, self.y, self.counts, self.sizes = X, y, counts, sizes
        self.weights = counts / counts.sum() if len(counts) else counts

    def histograms(self, splits: dict, waiting: list[int]) -> dict[int, np.ndarray]:
        return count_bins(self.X, self.y, self.weights, self.counts, self.sizes, splits, waiting)

    def reweigh(self, tree: tuple, alpha: float) -> None:
        self.weights = self.weights * np.exp(np.where(predict_tree(tree, self.X) != self.y, alpha, -alpha))
        self.weights /= self.weights.sum()


class StoredRows:
    """Rows of a table with ``codes`` (bins of all features), ``label`` (0 or 1) and ``n`` (rows that each one stands for).

    Weights follow from the trees so far; they are stored after every few trees,
    so no pass has to go through all of them again.
    """

    def __init__(self, rows: DataFrame, sizes: Sequence[int]):
        self.rows, self.sizes = rows.select("codes", "label", "n", F.lit(0.0).alias("margin")), sizes
        self.latest: list[tuple[tuple, float]] = []

    def histograms(self, splits: dict, waiting: list[int]) -> dict[int, np.ndarray]:
        latest, sizes = self.latest, self.sizes

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[int, np.ndarray] = {}
            for pdf in batches:
                if len(pdf):
                    X, y, n = np.stack(pdf["codes"]), pdf["label"].to_numpy(), pdf["n"].to_numpy(float)
                    weights = n * np.exp(pdf["margin"].to_numpy() + _margin(latest, X, y))
                    for node, found in count_bins(X, y, weights, n, sizes, splits, waiting).items():
                        sums[node] = sums.get(node, 0) + found
            for node, found in sums.items():
                used = np.flatnonzero(found[2])
                yield pd.DataFrame({"node": node, "bin": used, "weight": found[0, used], "pos": found[1, used], "n": found[2, used]})

        parts = self.rows.mapInPandas(count, "node long, bin long, weight double, pos double, n double")
        out: dict[int, np.ndarray] = {}
        for r in parts.groupBy("node", "bin").agg(F.sum("weight"), F.sum("pos"), F.sum("n")).collect():
            out.setdefault(r[0], np.zeros((3, sum(sizes))))[:, r[1]] = r[2:]
        return out

    def reweigh(self, tree: tuple, alpha: float) -> None:
        self.latest = [*self.latest, (tree, alpha)]
        if len(self.latest) == STORE_EVERY:
            latest, self.latest = self.latest, []

            def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for pdf in batches:
                    if len(pdf):
                        pdf["margin"] += _margin(latest, np.stack(pdf["codes"]), pdf["label"].to_numpy())
                    yield pdf

            self.rows = store(self.rows.mapInPandas(add, self.rows.schema), "boosting-weights")


def _margin(trees: list[tuple[tuple, float]], X: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logarithm of what the trees have multiplied each row's weight by."""
    return sum((np.where(predict_tree(t, X) != y, a, -a) for t, a in trees), np.zeros(len(X)))


def predict_tree(tree, X: np.ndarray) -> np.ndarray:
    out = np.zeros(len(X))

    def walk(node, idx):
        if node[0] == "leaf":
            out[idx] = node[1]
            return
        _, f, k, is_category, left, right = node
        m = X[idx, f] == k if is_category else X[idx, f] <= k
        walk(left, idx[m])
        walk(right, idx[~m])

    walk(tree, np.arange(len(X)))
    return out


def boost(rows: LocalRows | StoredRows, sizes: Sequence[int], categorical: Sequence[bool], depth: int, rounds: int):
    """AdaBoost.M1 with alpha = 0.5 ln((1-err)/err); stops early when err is 0 or one half.

    A tree that errs on half the weight counts for nothing, and so would all after it.
    Returns (trees, alphas).
    """
    trees, alphas = [], []
    for _ in range(rounds):
        tree, err = grow_tree(rows, sizes, categorical, depth)
        trees.append(tree)
        if err <= 1e-12:
            alphas.append(1.0)
            break
        alphas.append(0.5 * math.log((1 - err) / err))
        if err >= 0.5 - TIE:
            break
        rows.reweigh(tree, alphas[-1])
    return trees, alphas


def adaboost(X, y, counts, nbins, categorical, depth: int, rounds: int):
    """:func:`boost` over rows in memory."""
    return boost(LocalRows(X, y, counts, nbins), nbins, categorical, depth, rounds)


def prefix_probabilities(trees, alphas, X, rounds: int) -> np.ndarray:
    """Weighted vote share for the positive class after every prefix 1..rounds (n x rounds).

    Prefixes longer than the fitted ensemble (early stop) repeat its last value.
    """
    n = len(X)
    votes = np.zeros(n)
    total = 0.0
    out = np.zeros((n, rounds))
    for r in range(rounds):
        if r < len(trees):
            votes += alphas[r] * predict_tree(trees[r], X)
            total += alphas[r]
        out[:, r] = votes / total if total > 0 else 0.5
    return out


def probability(trees, alphas, X: np.ndarray) -> np.ndarray:
    """Weighted vote share for the positive class of the whole ensemble."""
    total = sum(alphas)
    return sum((a * predict_tree(t, X) for a, t in zip(alphas, trees)), np.zeros(len(X))) / total if total > 0 else np.full(len(X), 0.5)


def roc_auc(score: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """P(score of a random positive > that of a random negative), ties counting one half."""
    pos_w, neg_w = weight * (y == 1), weight * (y == 0)
    P, N = pos_w.sum(), neg_w.sum()
    if P == 0 or N == 0:
        return float("nan")
    order = np.argsort(score, kind="stable")
    s, pw, nw = score[order], pos_w[order], neg_w[order]
    uniq, start = np.unique(s, return_index=True)
    pos_g = np.add.reduceat(pw, start)
    neg_g = np.add.reduceat(nw, start)
    below = np.cumsum(neg_g) - neg_g
    return float((pos_g * (below + 0.5 * neg_g)).sum() / (P * N))
