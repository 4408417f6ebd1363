"""Bike-share trip jobs: load and clean the export, enrich with stations, and count.

The clean trip table is the input of most trip analyses. It is defined once
here as a lazy transformation (``clean_trips``); each job reads the raw export
and lets Catalyst prune the columns it does not need.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.operators import describe as D
from quarry.operators import ordering as O
from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir

log = logging.getLogger(__name__)

CLEAN_COLUMNS = [
    "seq_id",
    "duration",
    "start_ts",
    "strt_statn",
    "end_ts",
    "end_statn",
    "subsc_type",
    "zip_code",
    "birth_year",
    "gender",
]

STATION_ATTRS = ["station", "municipal", "lat", "lng", "status"]


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per seq_id: a re-sent record repeats with the same seq_id."""
    return raw.dropDuplicates(["seq_id"])


def clean_columns(raw: DataFrame) -> DataFrame:
    """Parse times, normalise zip code and gender, and drop unused columns (no row filter)."""
    return raw.select(
        "seq_id",
        "duration",
        C.parse_us_datetime("start_date").alias("start_ts"),
        "strt_statn",
        C.parse_us_datetime("end_date").alias("end_ts"),
        "end_statn",
        "subsc_type",
        F.regexp_replace(F.col("zip_code"), r"^'", "").alias("zip_code"),
        F.col("birth_date").alias("birth_year"),
        C.blank_to_null("gender").alias("gender"),
    )


def clean_trips(raw: DataFrame) -> DataFrame:
    """The clean trip table: distinct records with duration 0 or more, parsed and trimmed.

    Times are parsed first, as numbers are grouped by hash and texts would have to be sorted.
    """
    return distinct_records(clean_columns(raw.filter(F.col("duration") >= 0)))


def load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(read_table(spark, data_dir, "trips"))


def unparsed_counts(raw: DataFrame) -> list:
    """Aggregates counting non-blank start and end texts that do not parse."""
    out = []
    for name in ("start_date", "end_date"):
        bad = (
            F.col(name).isNotNull()
            & ~C.is_blank(name)
            & C.parse_us_datetime(name).isNull()
        )
        out.append(F.count_if(bad).alias(f"{name}_unparsed"))
    return out


def write_clean_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw export, write the clean trip table and return it read back.

    The numbers of start and end texts that failed to parse are gathered while
    the table is written (a Spark ``Observation``, no extra pass), logged, and
    stored as one JSON row in a folder beside the table, its name ending in
    ``-unparsed``.
    """
    raw = read_table(spark, data_dir, "trips")
    kept = distinct_records(raw.filter(F.col("duration") >= 0))
    obs = Observation("trip_parse")
    observed = kept.observe(obs, *unparsed_counts(kept))
    path = out_dir or fresh_dir(spark, "clean_trips")
    clean_columns(observed).write.mode("errorifexists").parquet(path)
    report = obs.get
    spark.createDataFrame([report]).coalesce(1).write.mode("errorifexists").json(f"{path.rstrip('/')}-unparsed")
    log.info("clean trips written to %s; unparsed texts: %s", path, report)
    return spark.read.parquet(path)


def enrich_with_stations(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach start and end station attributes: two left joins on a small dimension."""
    st = stations.select("id", *STATION_ATTRS)
    start = st.select(
        F.col("id").alias("_sid"), *[F.col(a).alias(f"start_station_{a}") for a in STATION_ATTRS]
    )
    end = st.select(
        F.col("id").alias("_eid"), *[F.col(a).alias(f"end_station_{a}") for a in STATION_ATTRS]
    )
    both = clean.filter(F.col("strt_statn").isNotNull() & F.col("end_statn").isNotNull())
    out = both.join(start, both["strt_statn"] == start["_sid"], "left").join(
        end, both["end_statn"] == end["_eid"], "left"
    )
    return out.select(
        "seq_id",
        "duration",
        "start_ts",
        "end_ts",
        "strt_statn",
        "end_statn",
        "subsc_type",
        *[f"start_station_{a}" for a in STATION_ATTRS],
        *[f"end_station_{a}" for a in STATION_ATTRS],
    )


def trip_station_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_with_stations(
        load_clean_trips(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def top_station_names(enriched: DataFrame, side: str, n: int) -> DataFrame:
    """Station names with the most trips on one side (start or end), ties kept."""
    name = f"{side}_station_station"
    counts = (
        enriched.filter(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("number_of_trips"))
    )
    return O.top_n(counts, n, "number_of_trips")


def top_end_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_station_names(trip_station_enrichment(spark, data_dir), "end", 3)


def top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_station_names(trip_station_enrichment(spark, data_dir), "start", 5)


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five longest trips in days, ties kept."""
    e = trip_station_enrichment(spark, data_dir)
    ranked = O.top_n(e, 5, "duration", descending=True)
    return ranked.select(
        "seq_id",
        "start_station_station",
        "end_station_station",
        (F.col("duration") / 86400.0).alias("duration_days"),
        "rank",
    )


def shortest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six shortest trips of positive duration, ties kept."""
    e = trip_station_enrichment(spark, data_dir).filter(F.col("duration") > 0)
    ranked = O.top_n(e, 6, "duration", descending=False)
    return ranked.select(
        "seq_id", "start_station_station", "end_station_station", "duration", "rank"
    )


def _count_label(df: DataFrame, label, name: str) -> DataFrame:
    return df.select(label.alias(name)).groupBy(name).agg(
        F.count(F.lit(1)).alias("number_of_trips")
    )


def trips_weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_clean_trips(spark, data_dir).filter(F.col("start_ts").isNotNull())
    return _count_label(t, C.weekend_label("start_ts"), "is_weekend")


def trips_rush_hour_split(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_clean_trips(spark, data_dir).filter(F.col("start_ts").isNotNull())
    return _count_label(t, C.rush_hour_label("start_ts"), "is_rush")


def trips_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_clean_trips(spark, data_dir).filter(F.col("start_ts").isNotNull())
    return _count_label(t, C.season_label("start_ts"), "season")


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_clean_trips(spark, data_dir).filter(F.col("start_ts").isNotNull())
    counts = _count_label(t, F.hour("start_ts").cast("int"), "hour")
    return O.share_of_total(counts, "number_of_trips")


def frequency(df: DataFrame, col: str) -> DataFrame:
    """Absolute and relative counts of one column's values, NULL as a value."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("number_of_trips"))
    return O.share_of_total(counts, "number_of_trips")


def trips_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency(load_clean_trips(spark, data_dir), "gender")


def trips_by_subscription_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency(load_clean_trips(spark, data_dir), "subsc_type")


def trips_by_start_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency(trip_station_enrichment(spark, data_dir), "start_station_municipal")


def rider_birth_year_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent birth year (lowest on ties) and the count of unknown years."""
    t = load_clean_trips(spark, data_dir)
    m = D.mode(t, "birth_year")
    missing = t.agg(F.count_if(F.col("birth_year").isNull()).alias("missing"))
    return D.attach_scalars(m, missing).select(
        F.col("birth_year").cast("int"),
        F.col("cnt").cast("bigint").alias("number_of_trips"),
        F.col("missing").cast("bigint"),
    )


def trips_from_removed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips that start or end at a station whose status is removed."""
    t = load_clean_trips(spark, data_dir)
    removed = (
        read_table(spark, data_dir, "stations")
        .filter(F.lower(F.trim(F.col("status"))) == "removed")
        .select(F.col("id").alias("rid"))
        .distinct()
    )
    rs = removed.select(F.col("rid").alias("rs"), F.lit(True).alias("at_start"))
    re_ = removed.select(F.col("rid").alias("re"), F.lit(True).alias("at_end"))
    out = t.select("seq_id", "strt_statn", "end_statn").join(
        rs, F.col("strt_statn") == F.col("rs"), "left"
    ).join(re_, F.col("end_statn") == F.col("re"), "left")
    return out.select(
        "seq_id",
        "strt_statn",
        "end_statn",
        F.coalesce("at_start", F.lit(False)).alias("at_start"),
        F.coalesce("at_end", F.lit(False)).alias("at_end"),
    ).filter(F.col("at_start") | F.col("at_end"))


def subscriber_gender_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.crosstab(load_clean_trips(spark, data_dir), "subsc_type", "gender", "trips")


def station_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination counts, each flow's share of its origin, and the median duration."""
    t = load_clean_trips(spark, data_dir).filter(
        F.col("strt_statn").isNotNull() & F.col("end_statn").isNotNull()
    )
    med = D.exact_quantiles(t, "duration", {"median_duration": 0.5}, ["strt_statn", "end_statn"])
    flows = med.withColumnRenamed("n", "trips")
    origin = Window.partitionBy("strt_statn")
    return flows.select(
        "strt_statn",
        "end_statn",
        F.col("trips").cast("bigint"),
        (F.col("trips") / F.sum("trips").over(origin)).alias("origin_share"),
        "median_duration",
    )


def trip_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate distinct trip records and write one row per (seq_id, broken rule)."""
    raw = distinct_records(read_table(spark, data_dir, "trips"))
    ids = read_table(spark, data_dir, "stations").select(F.col("id")).distinct()
    s_ids = ids.select(F.col("id").alias("_s"), F.lit(True).alias("_s_known"))
    e_ids = ids.select(F.col("id").alias("_e"), F.lit(True).alias("_e_known"))
    t = raw.join(s_ids, raw["strt_statn"] == F.col("_s"), "left").join(
        e_ids, raw["end_statn"] == F.col("_e"), "left"
    )
    rules = [
        ("start_unparsed", C.parse_us_datetime("start_date").isNull()),
        ("end_unparsed", C.parse_us_datetime("end_date").isNull()),
        ("negative_duration", F.col("duration") < 0),
        ("start_station_missing", F.col("strt_statn").isNull()),
        ("start_station_unknown", F.col("strt_statn").isNotNull() & F.col("_s_known").isNull()),
        ("end_station_missing", F.col("end_statn").isNull()),
        ("end_station_unknown", F.col("end_statn").isNotNull() & F.col("_e_known").isNull()),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    out = t.select("seq_id", F.explode(broken).alias("rule"))
    path = out_dir or fresh_dir(spark, "trip_quarantine")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# DuckDB statements of the same results stating what the trip jobs return, used by the tests.
CLEAN_TRIPS_SQL = r"""
SELECT seq_id, duration,
  CASE WHEN regexp_full_match(start_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]\d:[0-5]\d')
       THEN try_strptime(start_date, '%m/%d/%Y %H:%M:%S') END AS start_ts,
  strt_statn,
  CASE WHEN regexp_full_match(end_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]\d:[0-5]\d')
       THEN try_strptime(end_date, '%m/%d/%Y %H:%M:%S') END AS end_ts,
  end_statn, subsc_type,
  regexp_replace(zip_code, '^''', '') AS zip_code,
  birth_date AS birth_year,
  CASE WHEN trim(gender) = '' THEN NULL ELSE gender END AS gender
FROM (SELECT DISTINCT * FROM trips) WHERE duration >= 0
"""

ENRICHED_TRIPS_SQL = f"""
SELECT c.seq_id, c.duration, c.start_ts, c.end_ts, c.strt_statn, c.end_statn, c.subsc_type,
  s.station AS start_station_station, s.municipal AS start_station_municipal,
  s.lat AS start_station_lat, s.lng AS start_station_lng, s.status AS start_station_status,
  e.station AS end_station_station, e.municipal AS end_station_municipal,
  e.lat AS end_station_lat, e.lng AS end_station_lng, e.status AS end_station_status
FROM ({CLEAN_TRIPS_SQL}) c
LEFT JOIN stations s ON c.strt_statn = s.id
LEFT JOIN stations e ON c.end_statn = e.id
WHERE c.strt_statn IS NOT NULL AND c.end_statn IS NOT NULL
"""

TRIP_CLEANING_SQL = CLEAN_TRIPS_SQL

TRIP_STATION_ENRICHMENT_SQL = ENRICHED_TRIPS_SQL

TOP_END_STATIONS_SQL = f"""
SELECT * FROM (
  SELECT end_station_station, count(*) AS number_of_trips,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS rank
  FROM ({ENRICHED_TRIPS_SQL}) WHERE end_station_station IS NOT NULL GROUP BY 1)
WHERE rank <= 3
"""

TOP_START_STATIONS_SQL = f"""
SELECT * FROM (
  SELECT start_station_station, count(*) AS number_of_trips,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS rank
  FROM ({ENRICHED_TRIPS_SQL}) WHERE start_station_station IS NOT NULL GROUP BY 1)
WHERE rank <= 5
"""

LONGEST_TRIPS_SQL = f"""
SELECT seq_id, start_station_station, end_station_station, duration / 86400.0 AS duration_days, rank
FROM (SELECT *, CAST(rank() OVER (ORDER BY duration DESC) AS INT) AS rank
      FROM ({ENRICHED_TRIPS_SQL})) WHERE rank <= 5
"""

SHORTEST_TRIPS_SQL = f"""
SELECT seq_id, start_station_station, end_station_station, duration, rank
FROM (SELECT *, CAST(rank() OVER (ORDER BY duration ASC) AS INT) AS rank
      FROM ({ENRICHED_TRIPS_SQL}) WHERE duration > 0) WHERE rank <= 6
"""

TRIPS_WEEKEND_SPLIT_SQL = f"""
SELECT CASE WHEN dayofweek(start_ts) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS is_weekend,
       count(*) AS number_of_trips
FROM ({CLEAN_TRIPS_SQL}) WHERE start_ts IS NOT NULL GROUP BY 1
"""

TRIPS_RUSH_HOUR_SPLIT_SQL = f"""
SELECT CASE WHEN hour(start_ts) BETWEEN 6 AND 9 OR hour(start_ts) BETWEEN 16 AND 19
            THEN 'Rush hour' ELSE 'Not rush hour' END AS is_rush,
       count(*) AS number_of_trips
FROM ({CLEAN_TRIPS_SQL}) WHERE start_ts IS NOT NULL GROUP BY 1
"""

TRIPS_BY_SEASON_SQL = f"""
SELECT CASE WHEN month(start_ts) BETWEEN 3 AND 5 THEN 'spring'
            WHEN month(start_ts) BETWEEN 6 AND 8 THEN 'summer'
            WHEN month(start_ts) BETWEEN 9 AND 11 THEN 'fall' ELSE 'winter' END AS season,
       count(*) AS number_of_trips
FROM ({CLEAN_TRIPS_SQL}) WHERE start_ts IS NOT NULL GROUP BY 1
"""

TRIPS_BY_HOUR_SQL = f"""
SELECT CAST(hour(start_ts) AS INT) AS hour, count(*) AS number_of_trips,
       count(*) / sum(count(*)) OVER () AS share
FROM ({CLEAN_TRIPS_SQL}) WHERE start_ts IS NOT NULL GROUP BY 1
"""

TRIPS_BY_GENDER_SQL = f"""
SELECT gender, count(*) AS number_of_trips, count(*) / sum(count(*)) OVER () AS share
FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1
"""

TRIPS_BY_SUBSCRIPTION_TYPE_SQL = f"""
SELECT subsc_type, count(*) AS number_of_trips, count(*) / sum(count(*)) OVER () AS share
FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1
"""

TRIPS_BY_START_MUNICIPALITY_SQL = f"""
SELECT start_station_municipal, count(*) AS number_of_trips,
       count(*) / sum(count(*)) OVER () AS share
FROM ({ENRICHED_TRIPS_SQL}) GROUP BY 1
"""

RIDER_BIRTH_YEAR_MODE_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
m AS (SELECT birth_year, count(*) AS n FROM c WHERE birth_year IS NOT NULL GROUP BY 1
      ORDER BY n DESC, birth_year ASC LIMIT 1)
SELECT birth_year, n AS number_of_trips, (SELECT count(*) FROM c WHERE birth_year IS NULL) AS missing
FROM m
"""

TRIPS_FROM_REMOVED_STATIONS_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
r AS (SELECT DISTINCT id FROM stations WHERE lower(trim(status)) = 'removed')
SELECT seq_id, strt_statn, end_statn,
       strt_statn IN (SELECT id FROM r) IS TRUE AS at_start,
       end_statn IN (SELECT id FROM r) IS TRUE AS at_end
FROM c WHERE strt_statn IN (SELECT id FROM r) OR end_statn IN (SELECT id FROM r)
"""

SUBSCRIBER_GENDER_CROSSTAB_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL})
SELECT s.subsc_type, g.gender,
       (SELECT count(*) FROM c WHERE c.subsc_type IS NOT DISTINCT FROM s.subsc_type
                              AND c.gender IS NOT DISTINCT FROM g.gender) AS trips
FROM (SELECT DISTINCT subsc_type FROM c) s, (SELECT DISTINCT gender FROM c) g
"""

STATION_FLOW_MATRIX_SQL = f"""
SELECT strt_statn, end_statn, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY strt_statn) AS origin_share,
       quantile_cont(duration, 0.5) AS median_duration
FROM ({CLEAN_TRIPS_SQL}) WHERE strt_statn IS NOT NULL AND end_statn IS NOT NULL GROUP BY 1, 2
"""

TRIP_QUARANTINE_SQL = r"""
WITH t AS (SELECT DISTINCT * FROM trips),
p AS (SELECT *,
  CASE WHEN regexp_full_match(start_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]\d:[0-5]\d')
       THEN try_strptime(start_date, '%m/%d/%Y %H:%M:%S') END AS s_ts,
  CASE WHEN regexp_full_match(end_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]\d:[0-5]\d')
       THEN try_strptime(end_date, '%m/%d/%Y %H:%M:%S') END AS e_ts FROM t)
SELECT seq_id, 'start_unparsed' AS rule FROM p WHERE s_ts IS NULL
UNION ALL SELECT seq_id, 'end_unparsed' FROM p WHERE e_ts IS NULL
UNION ALL SELECT seq_id, 'negative_duration' FROM p WHERE duration < 0
UNION ALL SELECT seq_id, 'start_station_missing' FROM p WHERE strt_statn IS NULL
UNION ALL SELECT seq_id, 'start_station_unknown' FROM p
  WHERE strt_statn IS NOT NULL AND strt_statn NOT IN (SELECT id FROM stations)
UNION ALL SELECT seq_id, 'end_station_missing' FROM p WHERE end_statn IS NULL
UNION ALL SELECT seq_id, 'end_station_unknown' FROM p
  WHERE end_statn IS NOT NULL AND end_statn NOT IN (SELECT id FROM stations)
"""


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of a bike between two of its trips: the next trip starts elsewhere than the last one ended.

    One row per trip that starts away from the end station of the bike's previous
    trip, both stations known.
    """
    raw = read_table(spark, data_dir, "trips").filter("duration >= 0 and bike_nr is not null")
    t = distinct_records(raw).select(
        "seq_id",
        "bike_nr",
        "strt_statn",
        "end_statn",
        C.parse_us_datetime("start_date").alias("found_at"),
        C.parse_us_datetime("end_date").alias("end_ts"),
    )
    w = Window.partitionBy("bike_nr").orderBy("found_at", "seq_id")
    moved = t.filter("found_at is not null").select(
        "seq_id",
        "bike_nr",
        F.lag("end_statn").over(w).alias("from_station"),
        F.col("strt_statn").alias("to_station"),
        F.lag("end_ts").over(w).alias("left_at"),
        "found_at",
    )
    return moved.filter("from_station != to_station")


WEEKDAYS = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]


def station_weekday_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals minus departures per station and weekday, one column per weekday.

    Trips are reduced to one row per station and weekday before the stations' names are joined.
    """
    t = load_clean_trips(spark, data_dir)
    sides = t.select(
        F.explode(
            F.array(
                F.struct(F.col("end_statn").alias("id"), C.weekday("end_ts").alias("day"), F.lit(1).alias("bikes")),
                F.struct(F.col("strt_statn").alias("id"), C.weekday("start_ts").alias("day"), F.lit(-1).alias("bikes")),
            )
        ).alias("side")
    ).select("side.*").filter("id is not null and day is not null")
    days = [
        F.coalesce(F.sum(F.when(F.col("day") == k, F.col("bikes"))), F.lit(0)).cast("bigint").alias(name)
        for k, name in enumerate(WEEKDAYS, 1)
    ]
    sums = sides.groupBy("id").agg(*days, F.sum("bikes").cast("bigint").alias("total"))
    names = read_table(spark, data_dir, "stations").select("id", "station")
    return sums.join(names, "id", "left").select("id", "station", *WEEKDAYS, "total")


BIKE_RELOCATIONS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
bikes AS (SELECT DISTINCT seq_id, bike_nr FROM trips WHERE bike_nr IS NOT NULL),
moved AS (
  SELECT seq_id, bike_nr, lag(end_statn) OVER w AS from_station, strt_statn AS to_station,
         lag(end_ts) OVER w AS left_at, start_ts AS found_at
  FROM clean JOIN bikes USING (seq_id) WHERE start_ts IS NOT NULL
  WINDOW w AS (PARTITION BY bike_nr ORDER BY start_ts, seq_id))
SELECT * FROM moved WHERE from_station <> to_station
"""

STATION_WEEKDAY_BALANCE_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
sides AS (
  SELECT end_statn AS id, dayofweek(end_ts) AS day, 1 AS bikes FROM clean
  UNION ALL SELECT strt_statn, dayofweek(start_ts), -1 FROM clean)
SELECT s.id, any_value(station) AS station,
       {", ".join(f"CAST(coalesce(sum(bikes) FILTER (day = {k}), 0) AS BIGINT) AS {d}" for k, d in enumerate(WEEKDAYS))},
       CAST(sum(bikes) AS BIGINT) AS total
FROM sides s LEFT JOIN stations t ON s.id = t.id
WHERE s.id IS NOT NULL AND day IS NOT NULL GROUP BY s.id
"""
