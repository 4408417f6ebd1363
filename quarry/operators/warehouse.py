"""Dimensional-modelling operators: date dimensions, surrogate keys and key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.workspace import fresh_dir


def surrogate_key(df: DataFrame, order_by: Sequence[str], name: str = "id") -> DataFrame:
    """Dense ids from 1 in ``order_by`` order, like an auto-increment key.

    Meant for dimension-sized tables (dates, stores): the numbering is one
    ordered window. ``order_by`` must be unique.
    """
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def fact_key(df: DataFrame, order_by: Sequence[str], name: str = "id") -> DataFrame:
    """Dense ids from 1 in ``order_by`` order for a table of any size.

    Rows are dealt in ranges of the order and stored; a row's id is the number
    of rows in earlier ranges plus its place in its own. ``order_by`` must be unique.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "keyed")
    df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))  # one row per range
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    return stored.join(offsets, "_range").withColumn(name, F.col("_before") + place).drop("_range", "_before")


def date_dimension(df: DataFrame, ts: str) -> DataFrame:
    """Distinct calendar dates of a timestamp with id, year, quarter, month and day.

    Dates are reduced map-side to at most one row per calendar day before the
    numbering window, so the window sees the calendar, not the facts.
    """
    dates = df.select(F.to_date(F.col(ts)).alias("date")).filter(F.col("date").isNotNull()).distinct()
    keyed = surrogate_key(dates, ["date"], "id")
    return keyed.select(
        "id",
        "date",
        F.year("date").cast("int").alias("year"),
        F.quarter("date").cast("int").alias("quarter"),
        F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"),
    )


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows with a NULL key plus, for each repeated key, the rows beyond the first."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(
        F.coalesce(
            F.sum(F.when(F.col(key).isNull(), F.col("c")).otherwise(F.col("c") - 1)), F.lit(0)
        )
        .cast("bigint")
        .alias("violations")
    )


def foreign_key_violations(df: DataFrame, key: str, ref: DataFrame, ref_key: str) -> DataFrame:
    """Rows whose non-NULL ``key`` is absent from ``ref.ref_key``; NULL keys are no violation."""
    refs = ref.select(F.col(ref_key).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    missing = df.select(key).filter(F.col(key).isNotNull()).join(
        refs, F.col(key) == F.col("_ref"), "left_anti"
    )
    return missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
