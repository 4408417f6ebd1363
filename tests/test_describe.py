"""Exact order statistics from value counts, dealt in one range or many."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import describe as D
from quarry.plans.durations import one_way_anova


@pytest.mark.parametrize("coalesce", [True, False])
def test_quantiles_exact_for_skewed_groups(spark, coalesce):
    # group 0 is a hot group holding most rows; the others are small with many ties
    rng = np.random.default_rng(0)
    g = np.r_[np.zeros(5000, int), rng.integers(1, 4, 3000)]
    v = np.r_[rng.normal(size=5000), rng.integers(0, 50, 3000).astype(float)]
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(g, v)], "g int, v double")
    vc = df.groupBy("g", F.col("v").alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)  # many ranges without
    placed = D.value_counts_of(vc, ["g"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    q = D.quantiles_from_counts(placed, ["g"], {"m": 0.5, "q1": 0.25})
    got = {r.g: (r.m, r.q1) for r in q.collect()}
    for k in range(4):
        x = v[g == k]
        assert got[k][0] == pytest.approx(np.quantile(x, 0.5), abs=1e-12)
        assert got[k][1] == pytest.approx(np.quantile(x, 0.25), abs=1e-12)
    vc0 = df.groupBy(F.col("v").alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    q0 = D.quantiles_from_counts(D.value_counts_of(vc0, []), [], {"m": 0.5}).collect()[0]
    assert q0.m == pytest.approx(np.quantile(v, 0.5), abs=1e-12)


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000).select((F.col("id") % 7).alias("g"), (F.col("id") * 37 % 101).cast("double").alias("v"))
    a = D.exact_quantiles(df, "v", {"m": 0.5}, ["g"]).orderBy("g").collect()
    b = D.exact_quantiles(df.repartition(13), "v", {"m": 0.5}, ["g"]).orderBy("g").collect()
    assert a == b


def test_constant_values_and_a_single_group(spark):
    same = spark.createDataFrame([(5.0, "a")] * 9, "x double, g string")
    rows = D.frequency_distribution(same, "x").collect()
    assert [r.frequency for r in sorted(rows, key=lambda r: r["class"])] == [0, 0, 0, 9]
    assert all(r.density is None for r in D.gaussian_density(same, "x", points=4).collect())
    assert all(r.f_stat is None for r in one_way_anova(same, "x", "g").collect())
    r = D.describe(same, "x").first()
    assert (r.n, r["mean"], r["median"], r.mad, r.sd, r["skew"]) == (9, 5.0, 5.0, 0.0, 0.0, None)
