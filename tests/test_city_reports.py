"""Station, film, renter, crime and weather reports against DuckDB, on clean and on dirty tables."""

import os

import pytest

from conftest import assert_same, data_root, duck
from quarry.plans import crimes, rentals, trips, weather

REPORTS = [
    (trips.bike_relocations, trips.BIKE_RELOCATIONS_SQL),
    (trips.station_weekday_balance, trips.STATION_WEEKDAY_BALANCE_SQL),
    (rentals.film_companions, rentals.FILM_COMPANIONS_SQL),
    (rentals.film_rating_report, rentals.FILM_RATING_REPORT_SQL),
    (rentals.renter_cohort_retention, rentals.RENTER_COHORT_RETENTION_SQL),
    (crimes.crimes_near_stations, crimes.CRIMES_NEAR_STATIONS_SQL),
    (crimes.crimes_monthly_decomposition, crimes.CRIMES_MONTHLY_DECOMPOSITION_SQL),
    (weather.weather_gap_repair, weather.WEATHER_GAP_REPAIR_SQL),
]


@pytest.mark.parametrize("job, sql", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report(spark, job, sql, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {folder}")
    assert_same(job(spark, path), duck(path), sql)
