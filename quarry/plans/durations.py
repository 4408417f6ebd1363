"""Profiling of the raw trip export and statistics of trip duration.

Profiles count the values of each column with a map-side combine, so the cost is
one shuffle of distinct values per column.
Duration statistics use the exact value-count machinery of
``quarry.operators.describe`` for every order statistic.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.functions import tails
from quarry.operators import describe as D
from quarry.plans.trips import (
    CLEAN_TRIPS_SQL,
    distinct_records,
    load_clean_trips,
    trip_station_enrichment,
)
from quarry.sources.tables import read_table

NUMERIC_TYPES = {"bigint", "int", "smallint", "tinyint", "double", "float"}


def column_value_counts(df: DataFrame) -> DataFrame:
    """Per column, each distinct stored value with its row count and a missing flag.

    Every column is counted by itself, from a scan of that column alone, so the
    table is read once in all and only distinct values with counts are shuffled.
    """
    parts = []
    for name, dtype in df.dtypes:
        numeric = dtype in NUMERIC_TYPES
        counted = df.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
        blank = F.lit(False) if numeric else F.coalesce(C.is_blank(F.col("value").cast("string")), F.lit(False))
        parts.append(
            counted.select(
                F.lit(name).alias("column_name"),
                (F.col("value") if numeric else F.lit(None)).cast("double").alias("number"),
                "cnt",
                (F.col("value").isNull() | blank).alias("missing"),
            )
        )
    return reduce(DataFrame.unionAll, parts)


def column_profile(df: DataFrame) -> DataFrame:
    """Type, counts, missing values, distinct values, extremes, quartiles and mean per column."""
    spark = df.sparkSession
    types = spark.createDataFrame(df.dtypes, "column_name string, data_type string")
    vc = column_value_counts(df)
    counts = vc.groupBy("column_name").agg(
        F.sum("cnt").alias("rows"),
        F.sum(F.when(F.col("missing"), F.col("cnt")).otherwise(0)).alias("missing"),
        F.count_if(~F.col("missing")).alias("distinct_values"),
        F.min("number").alias("min"),
        F.max("number").alias("max"),
        (F.sum(F.col("number") * F.col("cnt")) / F.sum(F.when(F.col("number").isNotNull(), F.col("cnt")))).alias("mean"),
    )
    nums = vc.filter(F.col("number").isNotNull()).select("column_name", F.col("number").alias("value"), "cnt")
    quart = D.quantiles_from_counts(
        D.value_counts_of(nums, ["column_name"]), ["column_name"], {"q1": 0.25, "median": 0.5, "q3": 0.75}
    ).drop("n")
    out = types.join(counts, "column_name", "left").join(quart, "column_name", "left")
    return out.select(
        "column_name",
        "data_type",
        F.col("rows").cast("bigint"),
        F.col("missing").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
        "min",
        "q1",
        "median",
        "q3",
        "max",
        "mean",
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(read_table(spark, data_dir, "trips"))


def missing_profile(df: DataFrame, parsers: dict | None = None) -> DataFrame:
    """NULL, blank and unparsed counts per column in one pass."""
    parsers = parsers or {}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for name, dtype in df.dtypes:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n__{name}"))
        blank = C.is_blank(name) if dtype == "string" else F.lit(False)
        aggs.append(F.count_if(blank).alias(f"b__{name}"))
        if name in parsers:
            bad = F.col(name).isNotNull() & ~C.is_blank(name) & parsers[name](F.col(name)).isNull()
            aggs.append(F.count_if(bad).alias(f"u__{name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"u__{name}"))
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col("__rows").alias("rows"),
                    F.col(f"n__{name}").alias("nulls"),
                    F.col(f"b__{name}").alias("blanks"),
                    F.col(f"u__{name}").alias("unparsed"),
                )
                for name in df.columns
            ]
        )
    )
    long = wide.select(rows.alias("r")).select("r.*")
    missing = F.col("nulls") + F.col("blanks") + F.col("unparsed")
    return long.select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("blanks").cast("bigint"),
        F.col("unparsed").cast("bigint"),
        missing.cast("bigint").alias("missing"),
        (F.lit(100.0) * missing / F.col("rows")).alias("missing_pct"),
    )


def trip_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    parsers = {"start_date": C.parse_us_datetime, "end_date": C.parse_us_datetime}
    return missing_profile(read_table(spark, data_dir, "trips"), parsers)


def screen_columns(
    df: DataFrame,
    dominated_share: float = 0.95,
    max_missing: float = 0.5,
    id_share: float = 0.99,
    id_min_rows: int = 100,
) -> DataFrame:
    """Flag constant, dominated, mostly missing and identifier-like columns."""
    vc = column_value_counts(df)
    per = vc.groupBy("column_name").agg(
        F.sum("cnt").alias("rows"),
        F.sum(F.when(F.col("missing"), F.col("cnt")).otherwise(0)).alias("missing"),
        F.max(F.when(~F.col("missing"), F.col("cnt"))).alias("top"),
        F.count_if(~F.col("missing")).alias("distinct"),
    )
    present = F.col("rows") - F.col("missing")
    top_share = F.coalesce(F.col("top"), F.lit(0)) / F.col("rows")
    distinct_share = F.try_divide(F.col("distinct").cast("double"), present.cast("double"))
    return per.select(
        "column_name",
        F.col("missing").cast("bigint"),
        top_share.alias("top_share"),
        distinct_share.alias("distinct_share"),
        (F.col("distinct") <= 1).alias("constant"),
        (top_share >= dominated_share).alias("dominated"),
        (F.col("missing") / F.col("rows") > max_missing).alias("mostly_missing"),
        (F.coalesce(distinct_share >= id_share, F.lit(False)) & (present > id_min_rows)).alias("id_like"),
    )


def trip_column_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen_columns(read_table(spark, data_dir, "trips"))


def duration_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot hinges, fences and outlier counts over every distinct trip record."""
    records = distinct_records(read_table(spark, data_dir, "trips"))
    return D.boxplot_outliers(records, "duration")


def duration_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.describe(load_clean_trips(spark, data_dir), "duration", ["subsc_type"])


def duration_quantiles_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of duration per start station."""
    t = load_clean_trips(spark, data_dir).filter(F.col("strt_statn").isNotNull())
    q = D.exact_quantiles(t, "duration", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["strt_statn"])
    return q.select("strt_statn", F.col("n").cast("bigint"), "q1", "median", "q3")


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    h = D.histogram(load_clean_trips(spark, data_dir), "duration", width=60.0, bins=60)
    return h.select(
        "bin", F.col("lower").cast("int"), F.col("upper").cast("int"), "count", "density"
    )


def duration_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.frequency_distribution(load_clean_trips(spark, data_dir), "duration")


def duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_clean_trips(spark, data_dir).filter(F.col("duration") > 0)
    return D.gaussian_density(t, F.log10(F.col("duration").cast("double")), points=512)


def duration_sigma_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.sigma_coverage(load_clean_trips(spark, data_dir), "duration")


def duration_dispersion_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dispersion(load_clean_trips(spark, data_dir), "duration", ["subsc_type"])


def duration_t_test(spark: SparkSession, data_dir: str, mu0: float = math.log(600.0)) -> DataFrame:
    """One-sample t-test and 95%/99% intervals of mean log duration per rider type."""
    t = load_clean_trips(spark, data_dir).filter(F.col("duration") > 0)
    x = F.ln(F.col("duration").cast("double"))
    s = t.groupBy("subsc_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd")
    )
    se = F.col("sd") / F.sqrt(F.col("n").cast("double"))
    dof = (F.col("n") - 1).cast("double")
    out = s.select(
        "subsc_type",
        "n",
        "mean",
        "sd",
        ((F.col("mean") - F.lit(mu0)) / se).alias("t"),
        se.alias("_se"),
        dof.alias("_df"),
    )
    q95 = tails.t_quantile(F.lit(0.975), F.col("_df"))
    q99 = tails.t_quantile(F.lit(0.995), F.col("_df"))
    return out.select(
        "subsc_type",
        F.col("n").cast("bigint"),
        "mean",
        "sd",
        "t",
        tails.t_two_sided(F.col("t"), F.col("_df")).alias("p_value"),
        (F.col("mean") - q95 * F.col("_se")).alias("lo95"),
        (F.col("mean") + q95 * F.col("_se")).alias("hi95"),
        (F.col("mean") - q99 * F.col("_se")).alias("lo99"),
        (F.col("mean") + q99 * F.col("_se")).alias("hi99"),
    )


def one_way_anova(df: DataFrame, y: str | F.Column, group: str) -> DataFrame:
    """Between and within sums of squares, degrees of freedom and F."""
    v = F.col(y) if isinstance(y, str) else y
    g = df.select(F.col(group).alias("g"), v.cast("double").alias("y")).filter(
        F.col("y").isNotNull() & F.col("g").isNotNull()
    )
    per = g.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("m"), (F.var_pop("y") * F.count(F.lit(1))).alias("ss")
    )
    grand = g.agg(F.avg("y").alias("grand"))
    tot = D.attach_scalars(per, grand).agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("N"),
        F.sum(F.col("n") * F.pow(F.col("m") - F.col("grand"), 2)).alias("ssb"),
        F.sum("ss").alias("ssw"),
    )
    rows = F.explode(
        F.array(
            F.struct(
                F.lit("between").alias("source"),
                (F.col("k") - 1).cast("bigint").alias("df"),
                F.col("ssb").alias("sum_sq"),
            ),
            F.struct(
                F.lit("within").alias("source"),
                (F.col("N") - F.col("k")).cast("bigint").alias("df"),
                F.col("ssw").alias("sum_sq"),
            ),
        )
    )
    long = tot.select("k", "N", "ssb", "ssw", rows.alias("r")).select(
        "r.*", "k", "N", "ssb", "ssw"
    )
    # A single group, or groups of one value each, have no F statistic.
    f = F.try_divide(F.try_divide(F.col("ssb"), F.col("k") - 1), F.try_divide(F.col("ssw"), F.col("N") - F.col("k")))
    between = F.col("source") == "between"
    return long.select(
        "source",
        "df",
        "sum_sq",
        F.try_divide(F.col("sum_sq"), F.col("df")).alias("mean_sq"),
        F.when(between, f).alias("f_stat"),
        F.when(between, tails.f_upper(f, (F.col("k") - 1).cast("double"), (F.col("N") - F.col("k")).cast("double"))).alias("p_value"),
    )


def duration_anova_by_municipal(spark: SparkSession, data_dir: str) -> DataFrame:
    e = trip_station_enrichment(spark, data_dir).filter(
        (F.col("duration") > 0) & F.col("start_station_municipal").isNotNull()
    )
    return one_way_anova(e, F.ln(F.col("duration").cast("double")), "start_station_municipal")


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per station from a mergeable sketch."""
    t = load_clean_trips(spark, data_dir).filter(F.col("strt_statn").isNotNull())
    q = D.approx_quantiles(t, "duration", {"median": 0.5, "p90": 0.9}, ["strt_statn"], accuracy=10000)
    return q.select("strt_statn", F.col("n").cast("bigint"), "median", "p90")


def station_distinct_bikes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct bikes per start station (HyperLogLog++, 1% relative error)."""
    t = read_table(spark, data_dir, "trips").filter(
        F.col("strt_statn").isNotNull() & F.col("bike_nr").isNotNull()
    )
    return t.groupBy("strt_statn").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("bike_nr", 0.01).alias("distinct_bikes"),
    )


def route_heavy_hitters(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Station pairs carrying at least ``support`` of all trips.

    Pair counts combine map-side into at most one row per pair and partition,
    so the counts are exact and the estimate error is zero.
    """
    t = load_clean_trips(spark, data_dir).filter(
        F.col("strt_statn").isNotNull() & F.col("end_statn").isNotNull()
    )
    pairs = t.groupBy("strt_statn", "end_statn").agg(F.count(F.lit(1)).alias("est_trips"))
    total = pairs.agg(F.sum("est_trips").alias("_N"))
    return D.attach_scalars(pairs, total).filter(F.col("est_trips") >= F.lit(support) * F.col("_N")).drop("_N")


# DuckDB statements of the same results for the duration and profiling jobs, used by the tests.

_PROFILE_COLUMNS = [
    ("seq_id", "bigint", True), ("hubway_id", "bigint", True), ("status", "string", False),
    ("duration", "int", True), ("start_date", "string", False), ("strt_statn", "int", True),
    ("end_date", "string", False), ("end_statn", "int", True), ("bike_nr", "string", False),
    ("subsc_type", "string", False), ("zip_code", "string", False), ("birth_date", "int", True),
    ("gender", "string", False),
]

TRIP_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL {"" if num else f"OR trim({c}) = ''"}) AS missing,
       count(DISTINCT CASE WHEN {c} IS NULL {"" if num else f"OR trim({c}) = ''"} THEN NULL ELSE {c} END) AS distinct_values,
       {f"min({c})::DOUBLE, quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), quantile_cont({c}, 0.75), max({c})::DOUBLE, avg({c})" if num else "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"}
       FROM trips"""
    for c, t, num in _PROFILE_COLUMNS
)

TRIP_COLUMN_SCREENING_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, missing, top / rows AS top_share,
       CASE WHEN rows - missing > 0 THEN dist / (rows - missing) END AS distinct_share,
       dist <= 1 AS constant, top / rows >= 0.95 AS dominated, missing / rows > 0.5 AS mostly_missing,
       coalesce(dist / (rows - missing) >= 0.99, false) AND rows - missing > 100 AS id_like
       FROM (SELECT count(*) AS rows,
                    count(*) FILTER (WHERE v IS NULL {"" if num else "OR trim(v) = ''"}) AS missing,
                    count(DISTINCT CASE WHEN v IS NULL {"" if num else "OR trim(v) = ''"} THEN NULL ELSE v END) AS dist,
                    coalesce((SELECT max(k) FROM (SELECT count(*) AS k FROM trips
                              WHERE {c} IS NOT NULL {"" if num else f"AND trim({c}) <> ''"} GROUP BY {c})), 0) AS top
             FROM (SELECT {c} AS v FROM trips))"""
    for c, t, num in _PROFILE_COLUMNS
)

TRIP_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       {f"count(*) FILTER (WHERE trim({c}) = '')" if not num else "0"} AS blanks,
       {("count(*) FILTER (WHERE " + c + " IS NOT NULL AND trim(" + c + ") <> '' AND NOT regexp_full_match(trim(" + c + "), '\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}:\\d{2}'))") if c in ("start_date", "end_date") else "0"} AS unparsed,
       0 AS missing, 0.0 AS missing_pct FROM trips"""
    for c, t, num in _PROFILE_COLUMNS
)
TRIP_MISSING_PROFILE_SQL = f"""
SELECT column_name, rows, nulls, blanks, unparsed, nulls + blanks + unparsed AS missing,
       100.0 * (nulls + blanks + unparsed) / rows AS missing_pct FROM ({TRIP_MISSING_PROFILE_SQL})
"""

DURATION_OUTLIER_SUMMARY_SQL = """
WITH v AS (SELECT duration AS x, row_number() OVER (ORDER BY duration) AS i, count(*) OVER () AS n
           FROM (SELECT DISTINCT * FROM trips)),
d AS (SELECT any_value(n) AS n, floor((any_value(n) + 3) / 2) / 2 AS d FROM v),
h AS (SELECT d.n,
        ((SELECT x FROM v WHERE i = floor(d.d)) + (SELECT x FROM v WHERE i = ceil(d.d))) / 2 AS lh,
        ((SELECT x FROM v WHERE i = d.n + 1 - floor(d.d)) + (SELECT x FROM v WHERE i = d.n + 1 - ceil(d.d))) / 2 AS uh
      FROM d)
SELECT n, lh AS lower_hinge, uh AS upper_hinge, lh - 1.5 * (uh - lh) AS lower_fence,
       uh + 1.5 * (uh - lh) AS upper_fence,
       (SELECT count(*) FROM v WHERE x < lh - 1.5 * (uh - lh) OR x > uh + 1.5 * (uh - lh)) AS outliers,
       (SELECT count(*) FROM v WHERE x < lh - 1.5 * (uh - lh) OR x > uh + 1.5 * (uh - lh)) / n AS outlier_share,
       (SELECT count(*) FROM v WHERE x < 0) AS negative
FROM h
"""

DURATION_DESCRIBE_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
r AS (SELECT subsc_type, duration::DOUBLE AS x,
             row_number() OVER (PARTITION BY subsc_type ORDER BY duration) - 1 AS i,
             count(*) OVER (PARTITION BY subsc_type) AS n FROM c),
m AS (SELECT subsc_type, median(x) AS med FROM r GROUP BY 1)
SELECT r.subsc_type, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd, any_value(m.med) AS median,
       avg(x) FILTER (WHERE i >= floor(0.1 * n) AND i <= n - 1 - floor(0.1 * n)) AS trimmed,
       1.4826 * median(abs(x - m.med)) AS mad, min(x) AS min, max(x) AS max, max(x) - min(x) AS range,
       (avg(power(x - (SELECT avg(x) FROM r r2 WHERE r2.subsc_type = r.subsc_type), 3))
         / power(var_pop(x), 1.5)) * power((count(*) - 1) / count(*), 1.5) AS skew,
       ((avg(power(x - (SELECT avg(x) FROM r r2 WHERE r2.subsc_type = r.subsc_type), 4))
         / power(var_pop(x), 2))) * power(1 - 1 / count(*), 2) - 3 AS kurtosis,
       stddev_samp(x) / sqrt(count(*)) AS se
FROM r JOIN m ON r.subsc_type = m.subsc_type GROUP BY 1
"""

DURATION_QUANTILES_BY_STATION_SQL = f"""
SELECT strt_statn, count(*) AS n, quantile_cont(duration, 0.25) AS q1,
       quantile_cont(duration, 0.5) AS median, quantile_cont(duration, 0.75) AS q3
FROM ({CLEAN_TRIPS_SQL}) WHERE strt_statn IS NOT NULL GROUP BY 1
"""

DURATION_HISTOGRAM_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
b AS (SELECT greatest(ceil(duration / 60.0), 1)::INT AS bin FROM c WHERE duration <= 3600)
SELECT g.bin::INT AS bin, ((g.bin - 1) * 60)::INT AS lower, (g.bin * 60)::INT AS upper,
       count(b.bin) AS count, count(b.bin) / ((SELECT count(*) FROM c) * 60.0) AS density
FROM range(1, 61) g(bin) LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin
"""

DURATION_FREQUENCY_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT duration::DOUBLE AS x FROM ({CLEAN_TRIPS_SQL})),
p AS (SELECT count(*) AS N, min(x) AS lo, max(x) AS hi, floor(log2(count(*)))::INT + 1 AS k FROM c),
w AS (SELECT *, (hi - lo) / k AS width FROM p),
t AS (SELECT least(floor((x - lo) / width)::INT + 1, k) AS cls FROM c, w),
g AS (SELECT i::INT AS class FROM w, range(1, w.k + 1) r(i))
SELECT g.class, lo + (g.class - 1) * width AS lower, lo + g.class * width AS upper,
       count(t.cls) AS frequency, count(t.cls) / any_value(N) AS relative,
       sum(count(t.cls)) OVER (ORDER BY g.class)::BIGINT AS cumulative
FROM g CROSS JOIN w LEFT JOIN t ON t.cls = g.class GROUP BY g.class, lo, width
"""

DURATION_SIGMA_COVERAGE_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}), m AS (SELECT avg(duration) AS mu, stddev_samp(duration) AS sd FROM c)
SELECT k::INT AS k, (SELECT avg(CASE WHEN abs(duration - mu) <= k * sd THEN 1.0 ELSE 0.0 END) FROM c, m) AS share,
       1 - 1 / (k * k) AS chebyshev, CASE k WHEN 1 THEN 0.68 WHEN 2 THEN 0.95 ELSE 0.997 END AS normal_rule
FROM range(1, 4) r(k)
"""

DURATION_DISPERSION_BY_TYPE_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}), m AS (SELECT subsc_type, avg(duration) AS mu FROM c GROUP BY 1)
SELECT c.subsc_type, count(*) AS n, (max(duration) - min(duration))::DOUBLE AS range,
       var_samp(duration) AS var_samp, var_pop(duration) AS var_pop, stddev_samp(duration) AS sd_samp,
       stddev_pop(duration) AS sd_pop, avg(abs(duration - m.mu)) AS mean_abs_dev,
       CASE WHEN any_value(m.mu) <> 0 THEN stddev_samp(duration) / any_value(m.mu) END AS cv
FROM c JOIN m ON c.subsc_type = m.subsc_type GROUP BY 1
"""

ROUTE_HEAVY_HITTERS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_TRIPS_SQL}) WHERE strt_statn IS NOT NULL AND end_statn IS NOT NULL)
SELECT strt_statn, end_statn, count(*) AS est_trips FROM c GROUP BY 1, 2
HAVING count(*) >= 0.001 * (SELECT count(*) FROM c)
"""
