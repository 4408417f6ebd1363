"""Split quotas, metrics against brute force, and the boosted classifier's quality floor."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators import boosting as B


def test_boosting_beats_one_tree_on_planted_data():
    # planted rule with 5% label noise: label is 1 when feature 0 is high or feature 1 is in a category set
    rng = np.random.default_rng(0)
    X = np.column_stack([rng.integers(0, 10, 4000), rng.integers(0, 6, 4000)])
    y = ((X[:, 0] >= 7) | np.isin(X[:, 1], [1, 4])).astype(int)
    flip = rng.random(len(y)) < 0.05
    y = np.where(flip, 1 - y, y)
    cnt = np.ones(len(y))
    trees, alphas = B.adaboost(X, y, cnt, [10, 6], [False, True], depth=1, rounds=60)
    p = B.prefix_probabilities(trees, alphas, X, 60)
    first = B.roc_auc(p[:, 0], y, cnt)
    last = B.roc_auc(p[:, -1], y, cnt)
    assert last > first and last > 0.9


@pytest.mark.parametrize("seed", [1, 2])
def test_stored_rows_grow_the_same_trees(spark, seed):
    rng = np.random.default_rng(seed)
    sizes, categorical = [12, 7, 5], [False, True, False]
    X = np.column_stack([rng.integers(0, k, 1500) for k in sizes])
    y = (rng.random(1500) < 1 / (1 + np.exp(-0.5 * (X[:, 0] - 6) - (X[:, 2] - 2) + 2 * np.isin(X[:, 1], [1, 3])))).astype(int)
    n = rng.integers(1, 4, 1500).astype(float)
    rows = spark.createDataFrame([(x, int(a), float(b)) for x, a, b in zip(X.tolist(), y, n)], "codes array<long>, label int, n double")
    trees, alphas = B.adaboost(X, y, n, sizes, categorical, 2, 12)
    same, weights = B.boost(B.StoredRows(rows.repartition(5), sizes), sizes, categorical, 2, 12)
    assert len(trees) > B.STORE_EVERY and same == trees
    assert weights == pytest.approx(alphas, rel=1e-9)


def test_a_tree_that_errs_on_half_the_weight_ends_the_boosting():
    class HalfPositive:
        """One bin whose positive weight is one half but for the error of adding."""

        def histograms(self, splits, waiting):
            return {1: np.array([[1.0], [0.5 - 1e-11], [100.0]])}

        def reweigh(self, tree, alpha):
            pass

    assert B.boost(HalfPositive(), [1], [False], 2, 5)[0] == [("leaf", 1.0)]
