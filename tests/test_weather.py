"""Weather alignment, merges and reshaping against DuckDB."""

import pytest

from conftest import assert_same, duck
from quarry.plans import weather as Q


@pytest.mark.parametrize(
    "job,sql",
    [
        (Q.weather_calendar_fill, Q.WEATHER_CALENDAR_FILL_SQL),
        (Q.trips_crimes_daily_merge, Q.TRIPS_CRIMES_DAILY_MERGE_SQL),
        (Q.weather_long, Q.WEATHER_LONG_SQL),
    ],
    ids=["calendar_fill", "daily_merge", "long"],
)
def test_weather_jobs(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)
