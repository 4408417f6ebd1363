"""Exact top-k against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.topk_search import top_k


def brute_force(vectors, every, k):
    good = {i: np.floor(256 * np.array(v, np.float64)).astype(np.int64) for i, v in vectors if i is not None and v and len(v) == 6 and None not in v and np.isfinite(v).all()}
    out = set()
    for q in good:
        if q % every == 0:
            best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("pivots, block", [(8, 40), (1, 4096)])
def test_same_as_brute_force(spark, pivots, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6)) * 3
    rows = [(k, (centres[k % 5] + 0.2 * rng.normal(size=6)).astype(np.float32).tolist()) for k in range(400)]
    rows += [(k, rows[0][1]) for k in range(1000, 1300)]  # one vector that fills much of the table
    rows += [(2000, None), (2001, [1.0, None] * 3), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (2004, []), (None, [1.0] * 6), (2005, [0.0] * 6)]
    df = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id bigint, embedding array<float>, rank int").repartition(5)
    got = {tuple(r) for r in top_k(df, F.col("vec_id") % 20 == 0, 5, pivots=pivots, block=block).collect()}
    assert got == brute_force(rows, 20, 5)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in top_k(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 256 * 11)]
    assert top_k(df.limit(0), F.lit(True)).collect() == []


def test_few_vectors_of_another_length_change_nothing(spark):
    rng = np.random.default_rng(5)
    keys = spark.range(60).orderBy(F.xxhash64("id")).toPandas()["id"].tolist()
    rows = [(k, rng.normal(size=4 if k in keys[:3] else 6).tolist()) for k in range(60)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(3)
    assert {tuple(r) for r in top_k(df, F.col("vec_id") % 5 == 0, 3).collect()} == brute_force(rows, 5, 3)
