"""Weather and daily merge jobs: calendar alignment, gap filling, reshaping and series merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import series as S
from quarry.plans.trips import CLEAN_TRIPS_SQL, load_clean_trips
from quarry.sources.tables import read_table

MEASURES = ["temp_c", "feels_like_c", "humidity", "wind_kmh"]


def weather_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each town's weather on a full daily calendar, temperature carried forward and interpolated."""
    w = read_table(spark, data_dir, "weather_daily").distinct()
    cal = S.calendar(w, ["municipal"], "obs_date", "1 day")
    known = w.select("municipal", "obs_date", "temp_c", F.lit(True).alias("in_source"))
    t = cal.join(known, ["municipal", "obs_date"], "left")
    day = F.datediff(F.col("obs_date"), F.lit("1970-01-01").cast("date")).cast("double")
    return t.select(
        "municipal",
        "obs_date",
        F.coalesce("in_source", F.lit(False)).alias("in_source"),
        "temp_c",
        S.carry_forward("temp_c", ["municipal"], "obs_date").alias("temp_locf"),
        S.interpolate_linear("temp_c", ["municipal"], "obs_date", day).alias("temp_interp"),
    )


def trips_crimes_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer merge of daily trip and crime counts with filled sums and carried-forward values.

    Both sides are first reduced to one row per day, so the merge and the
    date-ordered fill run over the calendar, not over trips or incidents.
    """
    trips = (
        load_clean_trips(spark, data_dir)
        .filter(F.col("start_ts").isNotNull())
        .groupBy(F.to_date("start_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    crimes = (
        read_table(spark, data_dir, "crime_reports")
        .groupBy(F.to_date("occurred_on").alias("day"))
        .agg(F.count(F.lit(1)).alias("crimes"))
    )
    m = trips.join(crimes, "day", "full")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return m.select(
        "day",
        F.col("trips").cast("bigint"),
        F.col("crimes").cast("bigint"),
        (F.coalesce("trips", F.lit(0)) + F.coalesce("crimes", F.lit(0))).cast("bigint").alias("total"),
        F.last("trips", ignorenulls=True).over(w).cast("bigint").alias("trips_locf"),
        F.last("crimes", ignorenulls=True).over(w).cast("bigint").alias("crimes_locf"),
    )


def weather_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather from one column per measure to one row per measure, NULLs kept."""
    w = read_table(spark, data_dir, "weather_daily").distinct()
    return w.select("obs_date", "municipal", *[F.col(m).cast("double") for m in MEASURES]).unpivot(
        ["obs_date", "municipal"], MEASURES, "measure", "value"
    )


WEATHER_CALENDAR_FILL_SQL = """
WITH w AS (SELECT DISTINCT * FROM weather_daily),
b AS (SELECT municipal, min(obs_date) AS lo, max(obs_date) AS hi FROM w GROUP BY 1),
c AS (SELECT municipal, g.d::DATE AS obs_date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)),
j AS (SELECT c.municipal, c.obs_date, w.obs_date IS NOT NULL AS in_source, w.temp_c FROM c
      LEFT JOIN w ON c.municipal = w.municipal AND c.obs_date = w.obs_date),
k AS (SELECT *,
        last_value(CASE WHEN temp_c IS NOT NULL THEN obs_date END IGNORE NULLS) OVER (PARTITION BY municipal ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
        last_value(temp_c IGNORE NULLS) OVER (PARTITION BY municipal ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
        first_value(CASE WHEN temp_c IS NOT NULL THEN obs_date END IGNORE NULLS) OVER (PARTITION BY municipal ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd,
        first_value(temp_c IGNORE NULLS) OVER (PARTITION BY municipal ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
      FROM j)
SELECT municipal, obs_date, in_source, temp_c, pv AS temp_locf,
       CASE WHEN temp_c IS NOT NULL THEN temp_c
            ELSE pv + (nv - pv) * date_diff('day', pd, obs_date) / date_diff('day', pd, nd) END AS temp_interp
FROM k
"""

TRIPS_CRIMES_DAILY_MERGE_SQL = f"""
WITH t AS (SELECT CAST(start_ts AS DATE) AS day, count(*) AS trips FROM ({CLEAN_TRIPS_SQL})
           WHERE start_ts IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(occurred_on AS DATE) AS day, count(*) AS crimes FROM crime_reports GROUP BY 1),
m AS (SELECT coalesce(t.day, c.day) AS day, t.trips, c.crimes FROM t FULL JOIN c ON t.day = c.day)
SELECT day, trips, crimes, coalesce(trips, 0) + coalesce(crimes, 0) AS total,
       last_value(trips IGNORE NULLS) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trips_locf,
       last_value(crimes IGNORE NULLS) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS crimes_locf
FROM m
"""

WEATHER_LONG_SQL = """
WITH w AS (SELECT DISTINCT * FROM weather_daily)
SELECT obs_date, municipal, 'temp_c' AS measure, temp_c AS value FROM w
UNION ALL SELECT obs_date, municipal, 'feels_like_c', feels_like_c FROM w
UNION ALL SELECT obs_date, municipal, 'humidity', humidity FROM w
UNION ALL SELECT obs_date, municipal, 'wind_kmh', wind_kmh FROM w
"""


def weather_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill single missing days of each measure from the next day; longer gaps stay missing.

    ``filled`` counts the measures repaired on a day and ``missing`` those still unknown.
    """
    w = read_table(spark, data_dir, "weather_daily").dropDuplicates(["municipal", "obs_date"])
    days = S.calendar(w, ["municipal"], "obs_date", "1 day").join(w, ["municipal", "obs_date"], "left")
    order = Window.partitionBy("municipal").orderBy("obs_date")

    def single(c: str) -> Column:
        before = F.lag(F.col(c).isNull(), 1, False).over(order)
        return F.col(c).isNull() & ~before & F.lead(c).over(order).isNotNull()

    count = lambda flags: sum((f.cast("int") for f in flags), F.lit(0)).cast("int")
    days = days.withColumns({f"_{c}": F.when(single(c), F.lead(c).over(order)) for c in MEASURES})
    return days.select(
        "municipal",
        "obs_date",
        *[F.coalesce(c, f"_{c}").alias(c) for c in MEASURES],
        count([F.col(f"_{c}").isNotNull() for c in MEASURES]).alias("filled"),
        count([F.coalesce(c, f"_{c}").isNull() for c in MEASURES]).alias("missing"),
    )


WEATHER_GAP_REPAIR_SQL = f"""
WITH w AS (SELECT DISTINCT municipal, obs_date, {", ".join(MEASURES)} FROM weather_daily),
d AS (SELECT municipal, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date FROM w GROUP BY 1),
f AS (SELECT d.*, {", ".join(MEASURES)} FROM d LEFT JOIN w USING (municipal, obs_date)),
r AS (SELECT municipal, obs_date, {", ".join(f"{c} AS {c}_0, CASE WHEN {c} IS NULL AND (lag(obs_date) OVER o IS NULL OR lag({c}) OVER o IS NOT NULL) THEN lead({c}) OVER o ELSE {c} END AS {c}" for c in MEASURES)}
  FROM f WINDOW o AS (PARTITION BY municipal ORDER BY obs_date))
SELECT municipal, obs_date, {", ".join(MEASURES)},
       CAST({" + ".join(f"({c}_0 IS NULL AND {c} IS NOT NULL)::INT" for c in MEASURES)} AS INT) AS filled,
       CAST({" + ".join(f"({c} IS NULL)::INT" for c in MEASURES)} AS INT) AS missing
FROM r
"""
