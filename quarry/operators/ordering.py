"""Sorting, ranking and top-k operators.

Ranks with shared ties are ``rank()`` windows. A filter ``rank <= n`` on top of
them lets Spark plan a ``WindowGroupLimit`` that keeps only the top rows of each
partition before the final exchange, so a top-k over row-level data never sends
the whole table to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column] | str | Column) -> list:
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def with_rank(
    df: DataFrame,
    value: str | Column,
    descending: bool = True,
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add a competition rank (1, 1, 3) of ``value`` within ``by`` groups."""
    v = F.col(value) if isinstance(value, str) else value
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def with_rank_of_counts(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Competition rank of a count, largest first, over a table of any size.

    Counts take few values, so the ranks are worked out on the distinct ones.
    """
    sizes = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select(value, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, value)


def top_n(
    df: DataFrame,
    n: int,
    value: str | Column,
    descending: bool = True,
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Rows whose rank of ``value`` is at most ``n``, ties kept."""
    return with_rank(df, value, descending, by, name).filter(F.col(name) <= n)


def share_of_total(df: DataFrame, col: str, name: str = "share", by: Sequence[str] = ()) -> DataFrame:
    """``col`` divided by its total over the table or ``by`` groups.

    Meant for aggregated results; the total is a window sum over the groups.
    """
    total = F.sum(F.col(col)).over(Window.partitionBy(*by))
    return df.withColumn(name, F.try_divide(F.col(col).cast("double"), total.cast("double")))
