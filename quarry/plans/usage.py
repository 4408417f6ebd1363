"""How stations and bikes are used over time: waits for the next bike, bikes out at once, moved terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import ranges as R
from quarry.operators.geo import great_circle_m
from quarry.plans.trips import CLEAN_TRIPS_SQL, load_clean_trips
from quarry.sources.tables import read_table
from quarry.sources.workspace import store


def trip_last_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every trip start the latest earlier arrival at its station, and how long no bike had come back."""
    trips = store(load_clean_trips(spark, data_dir).select("seq_id", "strt_statn", "start_ts", "end_statn", "end_ts"), "clean-moves")
    starts = trips.select("seq_id", "start_ts", "strt_statn", F.col("strt_statn").alias("station"), F.col("start_ts").alias("at"))
    arrivals = trips.select("seq_id", "end_ts", F.col("end_statn").alias("station"), F.col("end_ts").alias("at"))
    starts = starts.filter("strt_statn is not null and start_ts is not null")
    return R.as_of_join(starts, arrivals, "station", "at", "seq_id").select(
        "seq_id", "strt_statn", "start_ts", F.col("found.seq_id").alias("last_seq_id"), F.col("found.end_ts").alias("last_end_ts"),
        F.timestamp_diff("SECOND", F.col("found.end_ts"), F.col("start_ts")).alias("idle_seconds"),
    )


def fleet_peak_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day the largest number of bikes out at once and the first moment of it.

    A start adds a bike and an end takes one away. Midnights count as moments
    too, so a day begins with the bikes that are still out.
    """
    trips = load_clean_trips(spark, data_dir).filter("end_ts > start_ts")
    moves = trips.select(F.explode(F.array(
        F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("bikes")), F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("bikes"))
    )).alias("move")).select("move.*")
    moments = store(moves.groupBy("at").agg(F.sum("bikes").alias("bikes")), "moments")
    days = moments.agg(F.to_date(F.min("at")).alias("first"), F.to_date(F.max("at")).alias("last")).filter("first is not null")
    midnights = days.select(F.explode(F.sequence("first", "last")).alias("at")).select(F.col("at").cast("timestamp_ntz"), F.lit(0).cast("long").alias("bikes"))
    out = R.running_totals(moments.unionAll(midnights).groupBy("at").agg(F.sum("bikes").alias("bikes")), [], ["at"], {"out": F.col("bikes")})
    top = F.min(F.struct((-F.col("out")).alias("less"), "at")).alias("top")  # the most bikes, then the earliest moment
    return out.groupBy(F.to_date("at").alias("day")).agg(top).select("day", (-F.col("top.less")).alias("peak"), F.col("top.at").alias("peak_at"))


def terminal_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station ids of each docking terminal in the order of their use, with trips, times and the distance moved."""
    sides = load_clean_trips(spark, data_dir).select(F.explode(F.array(
        F.struct(F.col("strt_statn").alias("id"), F.col("start_ts").alias("at"), F.lit(1).alias("trips")),
        F.struct(F.col("end_statn").alias("id"), F.col("end_ts").alias("at"), F.when(F.col("end_statn").eqNullSafe(F.col("strt_statn")), 0).otherwise(1).alias("trips")),
    )).alias("side")).select("side.*")
    used = sides.groupBy("id").agg(F.sum("trips").alias("trips"), F.min("at").alias("first_used"), F.max("at").alias("last_used"))
    stations = read_table(spark, data_dir, "stations").select("terminal", "id", "lat", "lng").join(used, "id", "left")
    order = Window.partitionBy("terminal").orderBy(F.asc_nulls_last("first_used"), "id")
    earlier = F.max("last_used").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return stations.select(
        "terminal", F.row_number().over(order).cast("int").alias("position"), "id", F.coalesce("trips", F.lit(0)).alias("trips"), "first_used", "last_used",
        great_circle_m(F.lag("lat").over(order), F.lag("lng").over(order), F.col("lat"), F.col("lng")).alias("moved_m"),
        F.coalesce(F.col("first_used") <= earlier, F.lit(False)).alias("overlap"),
    )


# DuckDB statements of the same results, used by the tests.
TRIP_LAST_ARRIVAL_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
arrivals AS (SELECT end_statn, end_ts, max(seq_id) AS last_seq_id FROM clean WHERE end_statn IS NOT NULL AND end_ts IS NOT NULL GROUP BY 1, 2)
SELECT s.seq_id, s.strt_statn, s.start_ts, a.last_seq_id, a.end_ts, date_diff('second', a.end_ts, s.start_ts)
FROM (SELECT * FROM clean WHERE strt_statn IS NOT NULL AND start_ts IS NOT NULL) s
ASOF LEFT JOIN arrivals a ON s.strt_statn = a.end_statn AND s.start_ts > a.end_ts
"""

FLEET_PEAK_USAGE_SQL = f"""
WITH t AS (SELECT start_ts, end_ts FROM ({CLEAN_TRIPS_SQL}) WHERE end_ts > start_ts),
days AS (SELECT unnest(generate_series(min(start_ts)::DATE, max(end_ts)::DATE, INTERVAL 1 DAY)) AS moment FROM t),
moments AS (
  SELECT moment, sum(sum(bikes)) OVER (ORDER BY moment) AS out
  FROM (SELECT start_ts AS moment, 1 AS bikes FROM t UNION ALL SELECT end_ts, -1 FROM t UNION ALL SELECT moment, 0 FROM days) GROUP BY moment)
SELECT moment::DATE AS day, max(out)::BIGINT AS peak, arg_max(moment, (out, -epoch_us(moment))) AS peak_at FROM moments GROUP BY 1
"""

TERMINAL_STATION_HISTORY_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
sides AS (SELECT seq_id, strt_statn AS id, start_ts AS moment FROM clean UNION ALL SELECT seq_id, end_statn, end_ts FROM clean),
used AS (SELECT id, count(DISTINCT seq_id) AS trips, min(moment) AS first_used, max(moment) AS last_used FROM sides GROUP BY 1),
s AS (SELECT terminal, id, lat, lng, coalesce(trips, 0) AS trips, first_used, last_used,
             row_number() OVER (PARTITION BY terminal ORDER BY first_used NULLS LAST, id) AS position
      FROM stations LEFT JOIN used USING (id))
SELECT s.terminal, s.position::INT, s.id, s.trips, s.first_used, s.last_used,
       2 * 6371000 * asin(sqrt(pow(sin(radians(s.lat - p.lat) / 2), 2)
         + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(s.lng - p.lng) / 2), 2))) AS moved_m,
       coalesce(s.first_used <= (SELECT max(e.last_used) FROM s e WHERE e.terminal = s.terminal AND e.position < s.position), false) AS overlap
FROM s LEFT JOIN s p ON p.terminal = s.terminal AND p.position = s.position - 1
"""
