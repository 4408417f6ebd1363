"""Scalar column expressions (JVM side, inside whole-stage code generation).

Each function takes and returns ``Column`` objects, so they compose inside
``select``/``withColumn`` and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the export's timestamps: unpadded month/day/year hour:minute:second.
_US_DATETIME = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_datetime(text: Column | str) -> Column:
    """Parse ``M/d/yyyy H:mm:ss`` wall-clock text into ``timestamp_ntz``.

    The text is matched once and cut once, and the parts are assembled with
    ``try_make_timestamp_ntz``, so the result never depends on the session time
    zone (no daylight-saving shift). Any other text, one with spaces around it
    or a second 60 included, gives NULL.
    """
    s = _col(text)
    parts = F.split(F.when(s.rlike(_US_DATETIME), s), "[/ :]")
    month, day, year, hour, minute, second = (parts[k].cast("int") for k in range(6))
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)"))


def is_blank(text: Column | str) -> Column:
    """True for empty or all-space text; NULL stays NULL."""
    return F.trim(_col(text)) == F.lit("")


def blank_to_null(text: Column | str) -> Column:
    """NULL when the text is empty or only spaces, else the text as stored."""
    c = _col(text)
    return F.when(~is_blank(c), c)


def weekday(ts: Column | str) -> Column:
    """Day of week, 1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(ts))


def is_weekend(ts: Column | str) -> Column:
    """True on Saturdays and Sundays."""
    return weekday(ts).isin(1, 7)


def weekend_label(ts: Column | str) -> Column:
    """``Weekend`` or ``Weekday``."""
    return F.when(is_weekend(ts), F.lit("Weekend")).when(
        _col(ts).isNotNull(), F.lit("Weekday")
    )


def is_rush_hour(hour: Column) -> Column:
    """Hours 6-9 and 16-19 inclusive."""
    return hour.between(6, 9) | hour.between(16, 19)


def rush_hour_label(ts: Column | str) -> Column:
    """``Rush hour`` or ``Not rush hour`` by the hour of a timestamp."""
    h = F.hour(_col(ts))
    return F.when(is_rush_hour(h), F.lit("Rush hour")).when(h.isNotNull(), F.lit("Not rush hour"))


def season_of_month(month: Column) -> Column:
    """Meteorological season of a month number, lower case."""
    return (
        F.when(month.between(3, 5), F.lit("spring"))
        .when(month.between(6, 8), F.lit("summer"))
        .when(month.between(9, 11), F.lit("fall"))
        .when(month.isNotNull(), F.lit("winter"))
    )


def season_label(ts: Column | str) -> Column:
    """Season of a timestamp's month."""
    return season_of_month(F.month(_col(ts)))


def strip_part_suffix(name: Column | str) -> Column:
    """Remove a trailing ``_<digits>`` part suffix from a polygon part name."""
    return F.regexp_replace(_col(name), r"_\d+$", "")
