"""Running totals and last known values over ordered rows of any number.

An ordered window holds all rows of its key in one task. Here rows are dealt in
ranges of key and order and stored instead, so that a key with very many rows
lies in several ranges. What earlier ranges add up to, or last knew, is one small
row per key and range; it is carried over and joined to the rows' own ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.workspace import store


def deal(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows, stored, with the number of their range of ``order`` as ``_range``."""
    return store(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")


def _carried(dealt: DataFrame, by: Sequence[str], per_range: dict[str, Column], carry) -> DataFrame:
    """The dealt rows joined with what the earlier ranges of their key give."""
    small = dealt.groupBy(*by, "_range").agg(*[c.alias(n) for n, c in per_range.items()])
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*by, "_range"]
    small = small.select(*[F.col(k).alias(f"_of_{k}") for k in keys], *[carry(F.col(n)).over(before).alias(n) for n in per_range])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return dealt.join(small, same).drop(*[f"_of_{k}" for k in keys])


def running_totals(rows: DataFrame, by: Sequence[str], order: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """The rows with running totals of ``totals`` (name to value) within ``by``, each row's own value included.

    Null values add nothing and null keys form a group. Rows equal in ``order`` are taken one after the other.
    """
    named = {f"_add_{n}": F.coalesce(c, F.lit(0)) for n, c in totals.items()}
    dealt = deal(rows.withColumns(named), [*by, *order])
    found = _carried(dealt, by, {f"_past_{n}": F.sum(f"_add_{n}") for n in totals}, F.sum)
    here = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = {n: F.sum(f"_add_{n}").over(here) + F.coalesce(f"_past_{n}", F.lit(0)) for n in totals}
    return found.withColumns(sums).drop("_range", *named, *[f"_past_{n}" for n in totals])


def previous(rows: DataFrame, by: Sequence[str], order: str, name: str) -> DataFrame:
    """The rows with the value of ``order`` in the row before them within ``by``, null for the first one."""
    found = _carried(deal(rows, [*by, order]), by, {"_past": F.max(order)}, F.max)
    here = Window.partitionBy("_range", *by).orderBy(order)
    return found.withColumn(name, F.coalesce(F.lag(order).over(here), "_past")).drop("_range", "_past")


def last_known(rows: DataFrame, by: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """The rows with ``value`` filled from the latest row before them in ``order`` that has one."""
    dealt = deal(rows, [*by, *order])
    latest = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    found = _carried(dealt, by, {"_past": latest}, lambda c: F.last(c, ignorenulls=True))
    here = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return found.withColumn(value, F.coalesce(F.last(value, ignorenulls=True).over(here), "_past")).drop("_range", "_past")


def as_of_join(events: DataFrame, known: DataFrame, by: str, at: str, tie: str, strict: bool = True) -> DataFrame:
    """Each event with the latest row of ``known`` before it that has the same key, as the struct ``found``.

    Both tables have the key ``by`` and the time ``at``. ``strict`` leaves out rows of the
    event's own time. Among rows of one time the highest ``tie`` counts. Events
    without such a row, or without key or time, keep a null ``found``.
    """
    side = F.lit(1 if strict else -1)
    usable = known.filter(F.col(by).isNotNull() & F.col(at).isNotNull())
    rows = events.select(F.col(by).alias("_by"), F.col(at).alias("_at"), F.lit(0).alias("_side"), F.struct("*").alias("event")).unionByName(
        usable.select(F.col(by).alias("_by"), F.col(at).alias("_at"), side.alias("_side"), F.col(tie).alias("_tie"), F.struct("*").alias("found")),
        allowMissingColumns=True,
    )
    filled = last_known(rows, ["_by"], ["_at", "_side", "_tie"], "found")
    return filled.filter(F.col("event").isNotNull()).select("event.*", "found")
