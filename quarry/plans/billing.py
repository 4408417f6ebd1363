"""What renters were charged: statements, reconciliation with rentals, and revenue on every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ranges as R
from quarry.operators.membership import keep_members
from quarry.plans.rentals import MONEY, film_dimension, payment_double_charges
from quarry.sources.io import replace_table
from quarry.sources.tables import read_table

RECONCILIATION = "rental_payments"
RECONCILIATION_BUCKETS = 64


def double_charge_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment of the renters who were ever charged twice, with running totals, to settle refunds."""
    doubled = payment_double_charges(spark, data_dir).select("customer_id", F.slice("payment_ids", 2, F.size("payment_ids")).alias("again"))
    payments = read_table(spark, data_dir, "payments").select("customer_id", "payment_id", "payment_date", "amount")
    again = doubled.select(F.explode("again").alias("payment_id"), F.lit(True).alias("repeated"))
    lines = keep_members(payments, doubled.select("customer_id").distinct(), "customer_id").join(again, "payment_id", "left")
    lines = lines.withColumn("repeated", F.coalesce("repeated", F.lit(False)))
    totals = {
        "line": F.lit(1).cast("long"), "running_total": F.col("amount").cast(MONEY),
        "running_repeated": F.when(F.col("repeated"), F.col("amount")).cast(MONEY),
    }
    found = R.running_totals(lines, ["customer_id"], ["payment_date", "payment_id"], totals)
    return found.select(
        "customer_id", "line", "payment_id", "payment_date", "amount", "repeated",
        F.col("running_total").cast(MONEY), F.col("running_repeated").cast(MONEY),
    )


def rental_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was paid for each rental, which were never paid and which payments fit none, as a stored table.

    Rentals and payments are added up per rental and renter, then per rental, so
    payments without a rental never meet in one task. The table ``rental_payments``
    replaces that of an earlier run and is bucketed by rental for later joins.
    """
    rentals = read_table(spark, data_dir, "rentals").select("rental_id", "customer_id", F.lit(True).alias("own"), F.lit(0).alias("n"), F.lit(0).cast(MONEY).alias("amount"))
    payments = read_table(spark, data_dir, "payments").select("rental_id", "customer_id", F.lit(False), F.lit(1), F.col("amount").cast(MONEY))
    per_renter = rentals.unionAll(payments).groupBy("rental_id", "customer_id").agg(
        F.max("own").alias("own"), F.sum("n").alias("n"), F.sum("amount").alias("amount")
    )
    found = per_renter.groupBy("rental_id").agg(
        F.max("own").alias("in_rentals"), F.max(F.when(F.col("own"), F.col("customer_id"))).alias("customer_id"),
        F.sum("n").alias("payments"), F.sum("amount").cast(MONEY).alias("paid"),
        F.sum(F.when(~F.col("own"), F.col("n")).otherwise(0)).alias("_others"),
    )
    others = F.when(F.col("in_rentals"), F.col("_others")).otherwise(0).alias("other_renter")
    rows = found.select("rental_id", "in_rentals", "customer_id", "payments", "paid", others)
    return replace_table(rows, RECONCILIATION, "rental_id", RECONCILIATION_BUCKETS)


LEVELS = ["store_id", "category", "quarter"]


def rental_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by store, film category and quarter with every level of subtotals.

    Payments are added up on the finest level first; the subtotals come from those sums.
    """
    rentals = read_table(spark, data_dir, "rentals").select("rental_id", "customer_id", "inventory_id")
    renters = read_table(spark, data_dir, "renters").select("customer_id", "store_id")
    copies = read_table(spark, data_dir, "inventory").select("inventory_id", "film_id")
    payments = read_table(spark, data_dir, "payments").select("rental_id", "payment_date", "amount").filter("rental_id is not null")
    finest = (
        payments.join(rentals, "rental_id").join(renters, "customer_id").join(read_table(spark, data_dir, "shops").select("store_id"), "store_id")
        .join(copies, "inventory_id").join(film_dimension(spark, data_dir).select("film_id", "category"), "film_id")
        .groupBy("store_id", "category", F.trunc(F.to_date("payment_date"), "quarter").alias("quarter"))
        .agg(F.count("*").alias("payments"), F.sum("amount").cast(MONEY).alias("amount"))
    )
    kept = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS])
    cube = finest.cube(*LEVELS).agg(kept.alias("kept"), F.sum("payments").alias("payments"), F.sum("amount").cast(MONEY).alias("amount"))
    level = F.when(F.col("kept") == "", "all").otherwise(F.col("kept")).alias("level")
    return cube.filter("payments is not null").select(level, *LEVELS, "payments", "amount")


# DuckDB statements of the same results, used by the tests.
DOUBLE_CHARGE_STATEMENTS_SQL = """
WITH marked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, staff_id, rental_id, amount, payment_date ORDER BY payment_id) > 1 AS repeated FROM payments)
SELECT customer_id, row_number() OVER w AS line, payment_id, payment_date, amount, repeated,
       CAST(sum(amount) OVER w AS DECIMAL(18,2)) AS running_total,
       CAST(coalesce(sum(amount) FILTER (repeated) OVER w, 0) AS DECIMAL(18,2)) AS running_repeated
FROM marked WHERE customer_id IN (SELECT customer_id FROM marked WHERE repeated)
WINDOW w AS (PARTITION BY customer_id ORDER BY payment_date, payment_id)
"""

RENTAL_PAYMENT_RECONCILIATION_SQL = """
SELECT coalesce(r.rental_id, p.rental_id) AS rental_id, r.rental_id IS NOT NULL AS in_rentals, any_value(r.customer_id) AS customer_id,
       count(p.payment_id) AS payments, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS paid,
       count(*) FILTER (p.customer_id <> r.customer_id) AS other_renter
FROM rentals r FULL JOIN payments p ON r.rental_id = p.rental_id GROUP BY 1, 2
"""

RENTAL_REVENUE_CUBE_SQL = """
WITH dim AS (SELECT f.film_id, arg_min(category_name, category_id) AS category FROM films f JOIN film_category USING (film_id) GROUP BY 1),
paid AS (
  SELECT c.store_id, d.category, date_trunc('quarter', p.payment_date)::DATE AS quarter, p.amount
  FROM payments p JOIN rentals r ON p.rental_id = r.rental_id JOIN renters c ON r.customer_id = c.customer_id JOIN shops USING (store_id)
  JOIN inventory i ON r.inventory_id = i.inventory_id JOIN dim d ON i.film_id = d.film_id)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(store_id) = 0 THEN 'store_id' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
       CASE WHEN grouping(quarter) = 0 THEN 'quarter' END), ''), 'all') AS level,
       store_id, category, quarter, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM paid GROUP BY CUBE (store_id, category, quarter) HAVING count(*) > 0
"""
