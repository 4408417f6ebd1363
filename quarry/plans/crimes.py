"""City incident jobs: neighbourhood shapes, point-in-polygon counts and incident profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.operators import geo as G
from quarry.operators import ordering as O
from quarry.plans.trips import load_clean_trips
from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir


def neighborhood_vertices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten neighbourhood features to one row per outer-ring vertex and write them as CSV."""
    v = G.vertices(read_table(spark, data_dir, "neighborhoods"))
    path = out_dir or fresh_dir(spark, "neighborhood_vertices")
    v.write.mode("errorifexists").option("header", True).csv(path)
    return v


def neighborhood_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.numbered_parts(read_table(spark, data_dir, "neighborhoods")).select("name", "group", "ring")


def crime_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime rows with both coordinates; repeated incident numbers count separately."""
    return read_table(spark, data_dir, "crime_reports").filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )


def crimes_per_neighborhood_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime reports inside or on the boundary of each part, zero counts kept."""
    parts = neighborhood_parts(spark, data_dir)
    pts = crime_points(spark, data_dir).select("longitude", "latitude")
    hits = G.points_in_parts(pts, parts, "longitude", "latitude").groupBy("group").agg(
        F.count(F.lit(1)).alias("crime_count")
    )
    return parts.select("name", "group").join(hits, "group", "left").select(
        "name", "group", F.coalesce(F.col("crime_count"), F.lit(0)).cast("bigint").alias("crime_count")
    )


def crimes_per_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part counts summed per whole neighbourhood, ranked."""
    parts = crimes_per_neighborhood_part(spark, data_dir)
    whole = parts.groupBy(C.strip_part_suffix("name").alias("full_neighborhood")).agg(
        F.sum("crime_count").cast("bigint").alias("number_of_crimes")
    )
    return O.with_rank(whole, "number_of_crimes")


def station_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station id, whole neighbourhood) for every neighbourhood containing the station."""
    parts = neighborhood_parts(spark, data_dir)
    st = read_table(spark, data_dir, "stations").select("id", "lng", "lat")
    hits = G.points_in_parts(st, parts, "lng", "lat")
    return hits.select("id", C.strip_part_suffix("name").alias("full_neighborhood")).distinct()


def trip_starts_per_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips and distinct start stations per whole neighbourhood of the start station.

    Trips are first reduced to counts per start station (a map-side combine,
    so the busiest station costs one row per partition); only those counts
    meet the station-to-neighbourhood table.
    """
    per_station = (
        load_clean_trips(spark, data_dir)
        .filter(F.col("strt_statn").isNotNull())
        .groupBy("strt_statn")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    hoods = station_neighborhoods(spark, data_dir)
    placed = per_station.join(hoods, per_station["strt_statn"] == hoods["id"], "left")
    counts = placed.groupBy("full_neighborhood").agg(
        F.sum("trips").alias("trips"), F.count_distinct("strt_statn").alias("stations")
    )
    names = neighborhood_parts(spark, data_dir).select(C.strip_part_suffix("name").alias("full_neighborhood")).distinct()
    named = names.join(counts.filter(F.col("full_neighborhood").isNotNull()), "full_neighborhood", "left")
    # one row for trips whose start station is unknown or in no neighbourhood, zero when none
    zero = spark.range(1).select(
        F.lit(None).cast("string").alias("full_neighborhood"),
        F.lit(0).cast("bigint").alias("trips"),
        F.lit(0).cast("bigint").alias("stations"),
    )
    none_row = (
        counts.filter(F.col("full_neighborhood").isNull())
        .unionByName(zero)
        .groupBy("full_neighborhood")
        .agg(F.sum("trips").alias("trips"), F.sum("stations").alias("stations"))
    )
    out = named.unionByName(none_row)
    return out.select(
        "full_neighborhood",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
    )


def crimes_by_offense_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per offence group, compared after trimming and lower-casing, ranked."""
    c = read_table(spark, data_dir, "crime_reports")
    counts = c.groupBy(F.lower(F.trim("offense_code_group")).alias("offense_group")).agg(
        F.count(F.lit(1)).alias("number_of_crimes")
    )
    return O.with_rank(counts, "number_of_crimes")


def crimes_calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime counts for all 168 (weekday, hour) cells, zeros included."""
    c = read_table(spark, data_dir, "crime_reports")
    counts = c.groupBy(
        C.weekday("occurred_on").alias("weekday"), F.hour("occurred_on").alias("hour")
    ).agg(F.count(F.lit(1)).alias("crimes"))
    grid = spark.range(0, 168).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    out = grid.join(counts, ["weekday", "hour"], "left")
    return out.select(
        "weekday",
        "hour",
        F.coalesce("crimes", F.lit(0)).cast("bigint").alias("crimes"),
        F.col("weekday").isin(1, 7).alias("is_weekend"),
        C.is_rush_hour(F.col("hour")).alias("is_rush"),
    )


CRIMES_BY_OFFENSE_GROUP_SQL = """
SELECT lower(trim(offense_code_group)) AS offense_group, count(*) AS number_of_crimes,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS rank
FROM crime_reports GROUP BY 1
"""

CRIMES_CALENDAR_PROFILE_SQL = """
WITH c AS (SELECT dayofweek(occurred_on) + 1 AS weekday, hour(occurred_on) AS hour, count(*) AS n
           FROM crime_reports GROUP BY 1, 2),
g AS (SELECT (i // 24 + 1)::INT AS weekday, (i % 24)::INT AS hour FROM range(168) r(i))
SELECT g.weekday, g.hour, coalesce(c.n, 0) AS crimes, g.weekday IN (1, 7) AS is_weekend,
       (g.hour BETWEEN 6 AND 9) OR (g.hour BETWEEN 16 AND 19) AS is_rush
FROM g LEFT JOIN c ON g.weekday = c.weekday AND g.hour = c.hour
"""


def cube_of(lat: str, lng: str, size: float) -> list[Column]:
    """The cube, with edges of ``size`` metres, that holds a point of the globe."""
    a, b = F.radians(lat), F.radians(lng)
    place = (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))
    return [F.floor(c * G.EARTH_RADIUS / size).alias(f"c{k}") for k, c in enumerate(place)]


def crimes_near_stations(spark: SparkSession, data_dir: str, metres: float = 250.0) -> DataFrame:
    """Crime reports and incidents within a distance of each station.

    A straight line through the earth is never longer than the way over it, so a
    report within ``metres`` lies in the station's cube or one beside it: an equal
    join on cubes, then the great-circle distance.
    """
    stations = read_table(spark, data_dir, "stations").select("id", "station", "lat", "lng").filter("lat is not null and lng is not null")
    beside = stations.select("id", "lat", "lng", *cube_of("lat", "lng", metres))
    for c in ("c0", "c1", "c2"):
        beside = beside.withColumn(c, F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1)))
    reports = read_table(spark, data_dir, "crime_reports").select(
        "incident_number", "latitude", "longitude", *cube_of("latitude", "longitude", metres)
    )
    met = reports.filter("latitude is not null and longitude is not null").join(beside, ["c0", "c1", "c2"])
    near = met.filter(G.great_circle_m(*map(F.col, ("latitude", "longitude", "lat", "lng"))) <= metres)
    # Added up per incident first, so that no task gathers all incidents of a busy place.
    counts = near.groupBy("id", "incident_number").agg(F.count("*").alias("n")).groupBy("id")
    counts = counts.agg(F.sum("n").alias("crimes"), F.count("*").alias("incidents"))
    return stations.join(counts, "id", "left").select(
        "id", "station", F.coalesce("crimes", F.lit(0)).alias("crimes"), F.coalesce("incidents", F.lit(0)).alias("incidents")
    )


def crimes_monthly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, seasonal and remainder factors of each offence group's monthly reports."""
    counts = (
        read_table(spark, data_dir, "crime_reports")
        .groupBy(F.lower(F.trim("offense_code_group")).alias("offense_group"), F.trunc(F.to_date("occurred_on"), "month").alias("month"))
        .agg(F.count("*").alias("crimes"))
    )
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter(F.months_between("last", "first") >= 23)
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    grid = counts.select("offense_group").distinct().crossJoin(F.broadcast(months))  # one row per group and month
    series = grid.join(counts, ["offense_group", "month"], "left").fillna(0, ["crimes"])
    order = Window.partitionBy("offense_group").orderBy("month")
    around = F.sum("crimes").over(order.rowsBetween(-6, 6))
    ends = F.lag("crimes", 6).over(order) + F.lead("crimes", 6).over(order)
    series = series.withColumn("trend", (around - ends / 2) / 12).withColumn("_month", F.month("month"))
    of_month = Window.partitionBy("offense_group", "_month")
    figure = F.avg(F.when(F.col("trend") > 0, F.col("crimes") / F.col("trend"))).over(of_month)
    series = series.withColumn("_figure", figure).withColumn("_place", F.row_number().over(of_month.orderBy("month")))
    mean = F.avg(F.when(F.col("_place") == 1, F.col("_figure"))).over(Window.partitionBy("offense_group"))
    series = series.withColumn("seasonal", F.try_divide("_figure", mean))
    return series.select(
        "offense_group", "month", "crimes", "trend", "seasonal",
        F.try_divide(F.col("crimes").cast("double"), F.col("trend") * F.col("seasonal")).alias("remainder"),
    )


CRIMES_NEAR_STATIONS_SQL = """
SELECT s.id, any_value(s.station) AS station, count(incident_number) AS crimes, count(DISTINCT incident_number) AS incidents
FROM stations s LEFT JOIN crime_reports c ON 2 * 6371000 * asin(sqrt(
       pow(sin(radians(latitude - lat) / 2), 2) + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lng) / 2), 2)
     )) <= 250
WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY s.id
"""

CRIMES_MONTHLY_DECOMPOSITION_SQL = """
WITH n AS (SELECT lower(trim(offense_code_group)) AS offense_group, date_trunc('month', occurred_on)::DATE AS month, count(*) AS crimes
  FROM crime_reports GROUP BY 1, 2),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM n
  HAVING datediff('month', min(month), max(month)) >= 23),
s AS (SELECT g.offense_group, m.month, coalesce(crimes, 0) AS crimes
  FROM (SELECT DISTINCT offense_group FROM n) g CROSS JOIN m LEFT JOIN n ON n.offense_group = g.offense_group AND n.month = m.month),
t AS (SELECT *, (sum(crimes) OVER (w ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) - (lag(crimes, 6) OVER w + lead(crimes, 6) OVER w) / 2) / 12 AS trend
  FROM s WINDOW w AS (PARTITION BY offense_group ORDER BY month)),
f AS (SELECT offense_group, month(month) AS k, avg(CASE WHEN trend > 0 THEN crimes / trend END) AS figure FROM t GROUP BY 1, 2),
g AS (SELECT offense_group, k, figure / nullif(avg(figure) OVER (PARTITION BY offense_group), 0) AS seasonal FROM f)
SELECT offense_group, month, crimes, trend, seasonal, crimes / nullif(trend * seasonal, 0) AS remainder
FROM t JOIN g USING (offense_group) WHERE k = month(month)
"""
