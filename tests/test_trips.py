"""Trip jobs against DuckDB statements of the same results."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from quarry.plans import trips as T

CASES = [
    ("trip_station_enrichment", T.trip_station_enrichment, T.TRIP_STATION_ENRICHMENT_SQL),
    ("top_end_stations", T.top_end_stations, T.TOP_END_STATIONS_SQL),
    ("top_start_stations", T.top_start_stations, T.TOP_START_STATIONS_SQL),
    ("longest_trips", T.longest_trips, T.LONGEST_TRIPS_SQL),
    ("shortest_trips", T.shortest_trips, T.SHORTEST_TRIPS_SQL),
    ("trips_weekend_split", T.trips_weekend_split, T.TRIPS_WEEKEND_SPLIT_SQL),
    ("trips_rush_hour_split", T.trips_rush_hour_split, T.TRIPS_RUSH_HOUR_SPLIT_SQL),
    ("trips_by_season", T.trips_by_season, T.TRIPS_BY_SEASON_SQL),
    ("trips_by_hour", T.trips_by_hour, T.TRIPS_BY_HOUR_SQL),
    ("trips_by_gender", T.trips_by_gender, T.TRIPS_BY_GENDER_SQL),
    ("trips_by_subscription_type", T.trips_by_subscription_type, T.TRIPS_BY_SUBSCRIPTION_TYPE_SQL),
    ("trips_by_start_municipality", T.trips_by_start_municipality, T.TRIPS_BY_START_MUNICIPALITY_SQL),
    ("rider_birth_year_mode", T.rider_birth_year_mode, T.RIDER_BIRTH_YEAR_MODE_SQL),
    ("trips_from_removed_stations", T.trips_from_removed_stations, T.TRIPS_FROM_REMOVED_STATIONS_SQL),
    ("subscriber_gender_crosstab", T.subscriber_gender_crosstab, T.SUBSCRIBER_GENDER_CROSSTAB_SQL),
    ("station_flow_matrix", T.station_flow_matrix, T.STATION_FLOW_MATRIX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_trip_job_matches_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_clean_table_written_and_equal(spark, data_dir):
    df = T.write_clean_trips(spark, data_dir)
    assert df.columns == T.CLEAN_COLUMNS
    assert_same(df, duck(data_dir), T.TRIP_CLEANING_SQL)


def test_quarantine(spark, data_dir):
    assert_same(T.trip_quarantine(spark, data_dir), duck(data_dir), T.TRIP_QUARANTINE_SQL)


def test_parse_ignores_session_zone(spark):
    # a wall-clock time inside a daylight-saving gap must survive unchanged
    from quarry.functions.columns import parse_us_datetime

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("3/11/2012 2:30:00",), ("07/4/2012 10:00:00",), ("x",)], "s string").select(
            parse_us_datetime("s").cast("string").alias("t")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.t for r in row] == ["2012-03-11 02:30:00", "2012-07-04 10:00:00", None]
