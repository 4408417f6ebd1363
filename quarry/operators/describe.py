"""Descriptive statistics.

Exact order statistics are computed from a table of distinct values and their
counts per group, never by buffering a group's rows: ``groupBy(by, value)``
combines map-side, so even a group holding a third of all rows becomes one row
per distinct value, and a running count over those rows gives every value's
positions. Quantiles, medians, trimmed means and hinges then read positions off
that table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.workspace import fresh_dir


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row, as a scalar subquery.

    The aggregate runs once and its result is used as a constant, so no join
    and no exchange of ``df`` is needed.
    """
    s = one_row.select(F.struct(*one_row.columns).alias("s")).scalar()
    return df.select("*", *[s.getField(c).alias(c) for c in one_row.columns])


def _join_groups(df: DataFrame, other: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join per-group results on ``by``, or attach a one-row result when there are no groups."""
    return df.join(other, list(by), how) if by else attach_scalars(df, other)


def value_counts(df: DataFrame, value: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values per group with ``cnt``, ``lo``/``hi`` 0-based positions and ``n``.

    A value occupies sorted positions ``lo .. hi`` (inclusive) of its group.
    """
    v = F.col(value) if isinstance(value, str) else value
    by = list(by)
    vc = (
        df.select(*[F.col(b) for b in by], v.cast("double").alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy(*by, "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return value_counts_of(vc, by)


def value_counts_of(vc: DataFrame, by: Sequence[str]) -> DataFrame:
    """Positions for a table of distinct ``value`` rows with counts ``cnt`` per group.

    The rows are dealt in ranges of group and value, as many as the session has
    shuffle partitions for data of their size, and stored once. A group's
    positions are the totals of its earlier ranges plus a running count inside
    each range, so no task takes a whole large group, and everything read off
    the result starts from the stored counts.
    """
    by = list(by)
    spark = vc.sparkSession
    path = fresh_dir(spark, "value-counts")
    vc.repartitionByRange(*by, "value").withColumn("_b", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    totals = stored.groupBy(*by, "_b").agg(F.sum("cnt").alias("_bcnt"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    totals = totals.withColumn("_off", F.sum("_bcnt").over(before) - F.col("_bcnt")).withColumn(
        "n", F.sum("_bcnt").over(Window.partitionBy(*by))
    )
    placed = stored.join(totals.drop("_bcnt"), [*by, "_b"])
    run = Window.partitionBy(*by, "_b").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.withColumn("hi", F.col("_off") + F.sum("cnt").over(run) - 1)
        .withColumn("lo", F.col("hi") - F.col("cnt") + 1)
        .drop("_off", "_b")
    )


def weighted_value_counts(
    df: DataFrame, value: str, weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``value_counts`` for rows that already carry a count column ``weight``."""
    by = list(by)
    vc = df.groupBy(*by, F.col(value).cast("double").alias("value")).agg(
        F.sum(weight).alias("cnt")
    )
    return value_counts_of(vc, by)


def _at_position(pos: Column) -> Column:
    """Aggregate picking the value whose position range covers ``pos`` (a per-row column)."""
    return F.max(F.when((F.col("lo") <= pos) & (pos <= F.col("hi")), F.col("value")))


def quantiles_from_counts(vc: DataFrame, by: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """Quantiles by linear interpolation at 0-based position p(n-1), one column per name."""
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        aggs.append(_at_position(F.floor(pos)).alias(f"_{name}_lo"))
        aggs.append(_at_position(F.ceil(pos)).alias(f"_{name}_hi"))
    g = vc.groupBy(*by).agg(*aggs)
    out = [F.col(b) for b in by] + [F.col("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo + frac * (hi - lo)).alias(name))
    return g.select(*out)


def exact_quantiles(
    df: DataFrame, value: str | Column, probs: dict[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Exact quantiles of ``value`` per group, with ``n`` the non-null count."""
    return quantiles_from_counts(value_counts(df, value, by), by, probs)


def approx_quantiles(
    df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Quantiles from a mergeable sketch: rank error about 1/accuracy of n."""
    names = list(probs)
    q = F.percentile_approx(F.col(value), [probs[k] for k in names], accuracy)
    g = df.groupBy(*by).agg(F.count(F.col(value)).alias("n"), q.alias("_q"))
    return g.select(*by, "n", *[F.col("_q")[i].cast("double").alias(k) for i, k in enumerate(names)])


def describe(df: DataFrame, value: str, by: Sequence[str] = (), trim: float = 0.1) -> DataFrame:
    """Extended description: n, mean, sd, median, trimmed mean, MAD, range, skew, kurtosis, se.

    Skew and kurtosis use the population moments corrected as
    ``skew*((n-1)/n)^1.5`` and ``(kurt+3)*(1-1/n)^2-3``.
    """
    by = list(by)
    vc = value_counts(df, value, by)
    # Trimmed mean: keep sorted positions g .. n-1-g with g = floor(trim*n).
    n, x, cnt = F.col("n"), F.col("value"), F.col("cnt")
    g = F.floor(F.lit(trim) * n)
    kept = F.greatest(F.lit(0), F.least(F.col("hi"), n - 1 - g) - F.greatest(F.col("lo"), g) + 1)
    middle = (_at_position(F.floor((n - 1) / 2)) + _at_position(F.ceil((n - 1) / 2))) / 2
    stats = vc.groupBy(*by).agg(
        F.first("n").alias("n"),
        (F.sum(x * cnt) / F.sum("cnt")).alias("mean"),
        middle.alias("median"),
        F.try_divide(F.sum(x * kept), F.sum(kept)).alias("trimmed"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    centred = _join_groups(vc.drop("n"), stats, by)
    off = x - F.col("mean")
    powers = centred.groupBy(*by).agg(*[(F.sum(F.pow(off, k) * cnt) / F.sum("cnt")).alias(f"m{k}") for k in (2, 3, 4)])
    # MAD: median of |x - median|, scaled by 1.4826.
    dev = centred.select(*by, F.abs(x - F.col("median")).alias("d"), "cnt")
    mad = quantiles_from_counts(weighted_value_counts(dev, "d", "cnt", by), by, {"mad": 0.5}).select(
        *by, (F.col("mad") * 1.4826).alias("mad")
    )
    joined = _join_groups(_join_groups(stats, powers, by), mad, by)
    n = F.col("n").cast("double")
    sd = F.sqrt(F.try_divide(F.col("m2") * n, n - 1))
    return joined.select(
        *by,
        "n",
        "mean",
        sd.alias("sd"),
        "median",
        "trimmed",
        "mad",
        "min",
        "max",
        (F.col("max") - F.col("min")).alias("range"),
        (F.try_divide(F.col("m3"), F.pow("m2", F.lit(1.5))) * F.pow((n - 1) / n, 1.5)).alias("skew"),
        (F.try_divide(F.col("m4"), F.pow("m2", F.lit(2))) * F.pow(1 - 1 / n, 2) - 3).alias("kurtosis"),
        (sd / F.sqrt(n)).alias("se"),
    )


def dispersion(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Range, sample and population variance and sd, mean absolute deviation and CV."""
    x = F.col(value).cast("double")
    base = df.select(*by, x.alias("x")).filter(F.col("x").isNotNull())
    stats = base.groupBy(*by).agg(
        F.count("x").alias("n"),
        F.min("x").alias("_min"),
        F.max("x").alias("_max"),
        F.avg("x").alias("_mean"),
        F.var_samp("x").alias("var_samp"),
        F.var_pop("x").alias("var_pop"),
        F.stddev_samp("x").alias("sd_samp"),
        F.stddev_pop("x").alias("sd_pop"),
    )
    # mean absolute deviation needs the mean first: join it to per-value counts
    vc = base.groupBy(*by, "x").agg(F.count(F.lit(1)).alias("cnt"))
    means = stats.select(*by, "_mean")
    mad = _join_groups(vc, means, by).groupBy(*by).agg(
        (F.sum(F.abs(F.col("x") - F.col("_mean")) * F.col("cnt")) / F.sum("cnt")).alias(
            "mean_abs_dev"
        )
    )
    out = _join_groups(stats, mad, by)
    return out.select(
        *by,
        "n",
        (F.col("_max") - F.col("_min")).alias("range"),
        "var_samp",
        "var_pop",
        "sd_samp",
        "sd_pop",
        "mean_abs_dev",
        F.when(F.col("_mean") != 0, F.col("sd_samp") / F.col("_mean")).alias("cv"),
    )


def histogram(
    df: DataFrame, value: str, width: float, bins: int, lower: float = 0.0
) -> DataFrame:
    """Counts and densities in right-closed bins; the lower edge belongs to bin 1.

    Bin k covers ``(lower + (k-1)w, lower + kw]``; values beyond the last bin fall in none.
    Densities divide by all non-null values times the width.
    """
    x = F.col(value).cast("double")
    k = F.greatest(F.ceil((F.col("x") - F.lit(lower)) / F.lit(width)), F.lit(1)).cast("int")
    tagged = df.select(x.alias("x")).filter(F.col("x").isNotNull()).select(
        F.when((F.col("x") >= lower) & (F.col("x") <= lower + bins * width), k).alias("bin")
    )
    counts = tagged.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("total"))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    binned = attach_scalars(grid.join(counts.filter(F.col("bin").isNotNull()), "bin", "left"), total)
    return binned.select(
        "bin",
        (F.lit(lower) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lower) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / (F.col("total") * F.lit(width))).alias("density"),
    )


def frequency_distribution(df: DataFrame, value: str) -> DataFrame:
    """Classes by the 2^k > N rule, each of width range/k; the maximum falls in class k."""
    x = F.col(value).cast("double")
    base = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    bounds = base.agg(
        F.count("x").alias("N"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).withColumn("k", F.floor(F.log2(F.col("N"))).cast("int") + 1)
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / F.col("k"))
    place = F.floor(F.try_divide(F.col("x") - F.col("lo"), F.col("width"))).cast("int") + 1
    cls = F.when(F.col("x") == F.col("hi"), F.col("k")).otherwise(F.least(place, F.col("k")))
    counts = attach_scalars(base, bounds).select(cls.alias("class")).groupBy("class").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    classes = bounds.select(
        F.explode(F.sequence(F.lit(1), F.col("k"))).alias("class"), "N", "lo", "width"
    )
    out = classes.join(counts, "class", "left").select(
        F.col("class").cast("int"),
        (F.col("lo") + (F.col("class") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("class") * F.col("width")).alias("upper"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
        "N",
    )
    run = Window.orderBy("class").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        "class",
        "lower",
        "upper",
        "frequency",
        (F.col("frequency") / F.col("N")).alias("relative"),
        F.sum("frequency").over(run).cast("bigint").alias("cumulative"),
    )


def boxplot_outliers(df: DataFrame, value: str, coef: float = 1.5) -> DataFrame:
    """Tukey hinges, fences and outlier counts.

    With depth ``d = floor((n+3)/2)/2`` the lower hinge averages the values at
    positions floor(d) and ceil(d) from the bottom (1-based), the upper from the top.
    """
    vc = value_counts(df, value)
    d = F.floor((F.col("n") + 3) / 2) / 2
    lo1, lo2 = F.floor(d) - 1, F.ceil(d) - 1
    hi1, hi2 = F.col("n") - F.floor(d), F.col("n") - F.ceil(d)
    hinges = vc.agg(
        F.first("n").alias("n"),
        ((_at_position(lo1) + _at_position(lo2)) / 2).alias("lower_hinge"),
        ((_at_position(hi1) + _at_position(hi2)) / 2).alias("upper_hinge"),
    )
    iqr = F.col("upper_hinge") - F.col("lower_hinge")
    fences = hinges.select(
        "n",
        "lower_hinge",
        "upper_hinge",
        (F.col("lower_hinge") - coef * iqr).alias("lower_fence"),
        (F.col("upper_hinge") + coef * iqr).alias("upper_fence"),
    )
    flagged = attach_scalars(vc, fences).agg(
        F.sum(
            F.when(
                (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence")),
                F.col("cnt"),
            ).otherwise(0)
        ).alias("outliers"),
        F.sum(F.when(F.col("value") < 0, F.col("cnt")).otherwise(0)).alias("negative"),
    )
    return attach_scalars(fences, flagged).select(
        F.col("n").cast("bigint"),
        "lower_hinge",
        "upper_hinge",
        "lower_fence",
        "upper_fence",
        F.col("outliers").cast("bigint"),
        (F.col("outliers") / F.col("n")).alias("outlier_share"),
        F.col("negative").cast("bigint"),
    )


def sigma_coverage(df: DataFrame, value: str, ks: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Share within k standard deviations beside Chebyshev's bound and the normal rule."""
    rule = {1: 0.68, 2: 0.95, 3: 0.997}
    x = F.col(value).cast("double")
    base = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    m = base.agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"))
    dev = F.abs(F.col("x") - F.col("mean"))
    shares = attach_scalars(base, m).agg(
        *[F.avg((dev <= k * F.col("sd")).cast("double")).alias(f"s{k}") for k in ks]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).cast("int").alias("k"),
                    F.col(f"s{k}").alias("share"),
                    F.lit(1 - 1 / k**2).alias("chebyshev"),
                    F.lit(rule.get(k)).cast("double").alias("normal_rule"),
                )
                for k in ks
            ]
        )
    )
    return shares.select(rows.alias("r")).select("r.*")


def gaussian_density(
    df: DataFrame, value: str | Column, points: int = 512, cut: float = 3.0, adjust: float = 1.0
) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid.

    Bandwidth ``0.9*min(sd, IQR/1.34)*n^-0.2``; where that is 0 the density is NULL. Values are first collapsed to
    distinct values with counts, then joined to the grid (a fixed-size,
    broadcast table), so the work is distinct values x grid points.
    """
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(v.cast("double").alias("x")).filter(F.col("x").isNotNull())
    vc = value_counts(base, "x")
    q = quantiles_from_counts(vc, (), {"q1": 0.25, "q3": 0.75})
    mom = base.agg(F.stddev_samp("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    bw = attach_scalars(q, mom).select(
        "n",
        "lo",
        "hi",
        (
            F.lit(0.9 * adjust)
            * F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / 1.34)
            * F.pow(F.col("n").cast("double"), -0.2)
        ).alias("h"),
    )
    # Beyond 39 bandwidths exp(-z^2/2) underflows to exactly 0 in double, so each
    # value only touches the grid points inside that band: exact, and the work
    # grows with distinct values times band width instead of all pairs.
    start = F.col("lo") - cut * F.col("h")
    step = ((F.col("hi") + cut * F.col("h")) - start) / (points - 1)
    params = bw.select("n", F.nullif("h", F.lit(0.0)).alias("h"), start.alias("start"), F.nullif(step, F.lit(0.0)).alias("step"))
    band = F.lit(39.0) * F.col("h")
    near = attach_scalars(vc.select("value", "cnt"), params).select(
        "value",
        "cnt",
        "h",
        "n",
        "start",
        "step",
        F.explode(
            F.sequence(
                F.greatest(F.lit(1), F.ceil((F.col("value") - band - F.col("start")) / F.col("step")) + 1),
                F.least(F.lit(points), F.floor((F.col("value") + band - F.col("start")) / F.col("step")) + 1),
            )
        ).alias("point"),
    )
    g = F.col("start") + (F.col("point") - 1) * F.col("step")
    z = (g - F.col("value")) / F.col("h")
    kern = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    sums = near.groupBy("point").agg(F.sum(kern * F.col("cnt")).alias("s"))
    spark = df.sparkSession
    grid = attach_scalars(
        spark.range(1, points + 1).select(F.col("id").cast("int").alias("point")), params
    )
    out = grid.join(sums, "point", "left")
    return out.select(
        F.col("point").cast("int"),
        (F.col("start") + (F.col("point") - 1) * F.coalesce("step", F.lit(0.0))).alias("x"),
        (F.coalesce(F.col("s"), F.lit(0.0)) / (F.col("n") * F.col("h"))).alias("density"),
    )


def mode(df: DataFrame, value: str) -> DataFrame:
    """Most frequent non-null value; ties go to the lowest value."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.agg(
        F.min_by(F.col(value), F.struct(-F.col("cnt"), F.col(value))).alias(value),
        F.max("cnt").alias("cnt"),
    )


def pairwise_correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair on pairwise complete rows.

    One aggregate computes n, covariance and both variances for all pairs; r is
    NULL when a side has zero variance or fewer than two rows.
    """
    cols = list(cols)
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            aggs += [
                F.count(xa).alias(f"n__{a}__{b}"),
                F.covar_samp(xa, xb).alias(f"c__{a}__{b}"),
                F.var_samp(xa).alias(f"va__{a}__{b}"),
                F.var_samp(xb).alias(f"vb__{a}__{b}"),
            ]
    wide = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            x, y = (a, b) if i <= j else (b, a)
            n = F.col(f"n__{x}__{y}")
            r = F.when(
                (n >= 2) & (F.col(f"va__{x}__{y}") > 0) & (F.col(f"vb__{x}__{y}") > 0),
                F.col(f"c__{x}__{y}")
                / F.sqrt(F.col(f"va__{x}__{y}") * F.col(f"vb__{x}__{y}")),
            )
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            rows.append(
                F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), n.alias("n"), r.alias("r"))
            )
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def crosstab(df: DataFrame, row: str, col: str, name: str = "count") -> DataFrame:
    """Two-way counts over every seen (row, col) value pair, zeros filled; NULL is a value.

    The seen column values form one small array (a scalar subquery); each row
    value expands over it, then the counts are joined back null-safely.
    """
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias(name))
    col_values = counts.agg(F.collect_set(F.struct(F.col(col).alias("v"))).alias("vs")).scalar()
    grid = counts.select(row).distinct().select(
        F.col(row).alias("_r"), F.explode(col_values).alias("_c")
    ).select("_r", F.col("_c.v").alias("_c"))
    cells = counts.select(F.col(row).alias("_kr"), F.col(col).alias("_kc"), F.col(name).alias("_n"))
    joined = grid.join(
        cells, F.col("_r").eqNullSafe(F.col("_kr")) & F.col("_c").eqNullSafe(F.col("_kc")), "left"
    )
    return joined.select(
        F.col("_r").alias(row),
        F.col("_c").alias(col),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(name),
    )
