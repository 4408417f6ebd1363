"""Keyed time-series operators.

A table of many series is ``(keys..., time, values...)``. Windows are always
partitioned by the series keys, so each series is ordered on its own and the
series spread over the cluster; a single series holds at most one row per
period of its calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: Sequence[str], time: str) -> Window:
    return Window.partitionBy(*keys).orderBy(time)


def calendar(df: DataFrame, keys: Sequence[str], time: str, step: str = "1 day") -> DataFrame:
    """Every period from each series' first to last time: (keys..., time)."""
    bounds = df.groupBy(*keys).agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    return bounds.select(
        *keys, F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step}"))).alias(time)
    )


def carry_forward(col: str, keys: Sequence[str], time: str) -> Column:
    """Latest non-NULL value at or before each row (``na.locf``)."""
    w = _w(keys, time).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(F.col(col), ignorenulls=True).over(w)


def interpolate_linear(col: str, keys: Sequence[str], time: str, position: Column) -> Column:
    """Linear interpolation in ``position`` between the nearest known neighbours.

    Known values stay as they are; gaps before the first or after the last
    known value stay NULL.
    """
    known = F.when(F.col(col).isNotNull(), F.struct(position.alias("p"), F.col(col).alias("v")))
    before = F.last(known, ignorenulls=True).over(_w(keys, time).rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(known, ignorenulls=True).over(_w(keys, time).rowsBetween(0, Window.unboundedFollowing))
    frac = (position - before.p) / (after.p - before.p)
    filled = before.v + frac * (after.v - before.v)
    return F.when(F.col(col).isNotNull(), F.col(col)).otherwise(filled)


def centred_moving_average(col: str, keys: Sequence[str], time: str, period: int) -> Column:
    """Centred moving average over one period; half weights at both ends for even periods.

    NULL where the window is not complete.
    """
    w = _w(keys, time)
    half = period // 2
    if period % 2:
        full = F.avg(col).over(w.rowsBetween(-half, half))
        ok = F.lag(col, half).over(w).isNotNull() & F.lead(col, half).over(w).isNotNull()
        return F.when(ok, full)
    s = F.sum(col).over(w.rowsBetween(-half, half))
    first, last = F.lag(col, half).over(w), F.lead(col, half).over(w)
    return F.when(first.isNotNull() & last.isNotNull(), (s - 0.5 * (first + last)) / period)
