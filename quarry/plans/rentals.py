"""Film-rental warehouse jobs: star schemas, OLAP reports and key checks.

The store database is normalised (payments -> rentals -> renters -> shops,
rentals -> inventory -> films -> film_category). The jobs build a payment star
and a rental star from it, write the dimension and fact tables, and answer
reports from the facts. Fact totals are exact decimals widened to (18,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import ordering as O
from quarry.operators import warehouse as WH
from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir

MONEY = "decimal(18,2)"


def attributed_payments(spark: SparkSession, data_dir: str, payments: DataFrame | None = None) -> DataFrame:
    """Payments with the renter's home store and the calendar date of payment.

    Payments whose rental, renter or shop is unknown drop out (inner joins).
    """
    pay = payments if payments is not None else read_table(spark, data_dir, "payments")
    rentals = read_table(spark, data_dir, "rentals").select("rental_id", F.col("customer_id").alias("_renter"))
    renters = read_table(spark, data_dir, "renters").select(
        F.col("customer_id").alias("_renter"), "store_id"
    )
    shops = read_table(spark, data_dir, "shops").select("store_id")
    return (
        pay.filter(F.col("rental_id").isNotNull())
        .join(rentals, "rental_id")
        .join(renters, "_renter")
        .join(shops, "store_id")
        .select(
            "payment_id",
            "store_id",
            F.to_date("payment_date").alias("pay_date"),
            "amount",
        )
    )


def payment_fact(attributed: DataFrame) -> DataFrame:
    """Payment totals per (date, store)."""
    return attributed.groupBy("pay_date", "store_id").agg(
        F.sum("amount").cast(MONEY).alias("amount")
    )


def payment_star_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write dim_time, dim_store and h_payment; return the fact with its date keys."""
    root = out_dir or fresh_dir(spark, "payment_star")
    payments = read_table(spark, data_dir, "payments")
    dim_time = WH.date_dimension(payments, "payment_date").select(
        "id", "date", "year", "month", "day"
    )
    dim_time.write.mode("errorifexists").parquet(f"{root}/dim_time")
    dim_time = spark.read.parquet(f"{root}/dim_time")
    shops = read_table(spark, data_dir, "shops")
    shops.select(F.col("store_id").alias("id"), "address").write.mode("errorifexists").parquet(
        f"{root}/dim_store"
    )
    fact = payment_fact(attributed_payments(spark, data_dir, payments))
    keyed = fact.join(
        dim_time.select(F.col("id").alias("time_id"), F.col("date").alias("pay_date")), "pay_date"
    )
    h_payment = WH.fact_key(keyed, ["time_id", "store_id"], "payment_id").select(
        "payment_id",
        F.col("time_id").alias("dim_time_id"),
        F.col("store_id").alias("dim_store_id"),
        "amount",
    )
    h_payment.write.mode("errorifexists").parquet(f"{root}/h_payment")
    h = spark.read.parquet(f"{root}/h_payment")
    return h.join(
        dim_time.select(F.col("id").alias("dim_time_id"), F.col("date").alias("pay_date")),
        "dim_time_id",
    ).select(
        F.col("dim_time_id").cast("int").alias("time_id"),
        F.col("dim_store_id").cast("int").alias("store_id"),
        "pay_date",
        F.col("amount").cast(MONEY),
    )


def store_revenue_by_year(
    spark: SparkSession, data_dir: str, first_year: int = 2019, last_year: int = 2020
) -> DataFrame:
    """Stores ranked by payments taken per year in a year range.

    The year range is applied as a range on the raw payment timestamp, so the
    Parquet scan skips row groups outside it.
    """
    payments = read_table(spark, data_dir, "payments").filter(
        (F.col("payment_date") >= F.lit(f"{first_year}-01-01").cast("timestamp_ntz"))
        & (F.col("payment_date") < F.lit(f"{last_year + 1}-01-01").cast("timestamp_ntz"))
    )
    fact = payment_fact(attributed_payments(spark, data_dir, payments))
    per_year = fact.groupBy("store_id", F.year("pay_date").alias("year")).agg(
        F.sum("amount").cast(MONEY).alias("amount")
    )
    shops = read_table(spark, data_dir, "shops").select("store_id", "address")
    out = per_year.join(shops, "store_id")
    return O.with_rank(out, "amount").select(
        "store_id", "address", F.col("year").cast("int"), "amount", "rank"
    )


def film_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with their primary category: the name of the lowest category id."""
    bridge = read_table(spark, data_dir, "film_category")
    primary = bridge.groupBy("film_id").agg(
        F.min_by("category_name", "category_id").alias("category")
    )
    films = read_table(spark, data_dir, "films").select("film_id", "title")
    return films.join(primary, "film_id")


def rental_fact(spark: SparkSession, data_dir: str, rentals: DataFrame | None = None) -> DataFrame:
    """Rental counts per (date, film), joined on keys, never on title."""
    r = rentals if rentals is not None else read_table(spark, data_dir, "rentals")
    inv = read_table(spark, data_dir, "inventory").select("inventory_id", "film_id")
    films = film_dimension(spark, data_dir).select("film_id")
    return (
        r.join(inv, "inventory_id")
        .join(films, "film_id")
        .groupBy(F.to_date("rental_date").alias("rental_date"), "film_id")
        .agg(F.count(F.lit(1)).alias("rental_count"))
    )


def rental_star_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write dim_time, dim_film and h_rental; return the fact with its date keys."""
    root = out_dir or fresh_dir(spark, "rental_star")
    rentals = read_table(spark, data_dir, "rentals")
    dim_time = WH.date_dimension(rentals, "rental_date").select(
        F.col("id").alias("id_date"),
        F.col("date").alias("date_original"),
        F.col("day").alias("date_day"),
        F.col("month").alias("date_month"),
        F.col("year").alias("date_year"),
        F.col("quarter").alias("date_quarter"),
    )
    dim_time.write.mode("errorifexists").parquet(f"{root}/dim_time")
    dim_time = spark.read.parquet(f"{root}/dim_time")
    dim_film = film_dimension(spark, data_dir).select(
        F.col("film_id").alias("id_film"), "title", "category"
    )
    dim_film.write.mode("errorifexists").parquet(f"{root}/dim_film")
    fact = rental_fact(spark, data_dir, rentals).join(
        dim_time.select("id_date", F.col("date_original").alias("rental_date")), "rental_date"
    )
    h_rental = WH.fact_key(fact, ["id_date", "film_id"], "id_rental").select(
        "id_rental", "id_date", F.col("film_id").alias("id_film"), F.col("rental_count").alias("cantidad_alquilada")
    )
    h_rental.write.mode("errorifexists").parquet(f"{root}/h_rental")
    h = spark.read.parquet(f"{root}/h_rental")
    return h.join(dim_time, "id_date").select(
        F.col("id_date").cast("int").alias("date_id"),
        F.col("id_film").cast("int").alias("film_id"),
        F.col("date_original").alias("rental_date"),
        F.col("cantidad_alquilada").cast("bigint").alias("rental_count"),
    )


def quarter_rental_report(spark: SparkSession, data_dir: str, year: int = 2019, quarter: int = 2) -> DataFrame:
    """Fact rows of one quarter with film title and category, most rented first."""
    first_month = 3 * (quarter - 1) + 1
    start = F.make_date(F.lit(year), F.lit(first_month), F.lit(1))
    end = F.add_months(start, 3)
    rentals = read_table(spark, data_dir, "rentals").filter(
        (F.col("rental_date") >= start.cast("timestamp_ntz")) & (F.col("rental_date") < end.cast("timestamp_ntz"))
    )
    fact = rental_fact(spark, data_dir, rentals)
    films = film_dimension(spark, data_dir)
    out = fact.join(films, "film_id")
    return O.with_rank_of_counts(out, "rental_count").select(
        "rental_date", "film_id", "title", "category", "rental_count", "rank"
    )


def payment_split_union(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split payments into per-year tables by film rental length, then store their distinct union."""
    root = out_dir or fresh_dir(spark, "payment_split")
    pay = read_table(spark, data_dir, "payments").select("rental_id", "amount", "payment_date")
    rentals = read_table(spark, data_dir, "rentals").select("rental_id", "inventory_id", "customer_id")
    inv = read_table(spark, data_dir, "inventory").select("inventory_id", "film_id")
    films = read_table(spark, data_dir, "films").select("film_id", "rental_duration")
    joined = pay.join(rentals, "rental_id").join(inv, "inventory_id").join(films, "film_id")

    def year_range(y: int):
        return (F.col("payment_date") >= F.lit(f"{y}-01-01").cast("timestamp_ntz")) & (
            F.col("payment_date") < F.lit(f"{y + 1}-01-01").cast("timestamp_ntz")
        )

    cols = ["customer_id", "amount", "payment_date"]
    t2019 = joined.filter(year_range(2019) & (F.col("rental_duration") > 3)).select(*cols)
    t2020 = joined.filter(year_range(2020) & (F.col("rental_duration") <= 3)).select(*cols)
    t2019.write.mode("errorifexists").parquet(f"{root}/payments_2019")
    t2020.write.mode("errorifexists").parquet(f"{root}/payments_2020")
    a = spark.read.parquet(f"{root}/payments_2019")
    b = spark.read.parquet(f"{root}/payments_2020")
    a.unionByName(b).distinct().write.mode("errorifexists").parquet(f"{root}/payments_2019_2020")
    return spark.read.parquet(f"{root}/payments_2019_2020")


# Declared keys of the rental database: (table, column) primary keys and
# (table, column, referenced table, referenced column) foreign keys.
PRIMARY_KEYS = [
    ("shops", "store_id"),
    ("films", "film_id"),
    ("inventory", "inventory_id"),
    ("renters", "customer_id"),
    ("rentals", "rental_id"),
    ("payments", "payment_id"),
]
FOREIGN_KEYS = [
    ("film_category", "film_id", "films", "film_id"),
    ("inventory", "film_id", "films", "film_id"),
    ("inventory", "store_id", "shops", "store_id"),
    ("renters", "store_id", "shops", "store_id"),
    ("rentals", "inventory_id", "inventory", "inventory_id"),
    ("rentals", "customer_id", "renters", "customer_id"),
    ("payments", "customer_id", "renters", "customer_id"),
    ("payments", "rental_id", "rentals", "rental_id"),
]


def rental_warehouse_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the declared primary and foreign keys."""
    tables = {t: read_table(spark, data_dir, t) for t in {k[0] for k in PRIMARY_KEYS + FOREIGN_KEYS} | {k[2] for k in FOREIGN_KEYS}}
    parts = [
        WH.primary_key_violations(tables[t], c).select(
            F.lit(t).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.lit("primary_key").alias("rule"),
            F.lit(None).cast("string").alias("ref_table"),
            F.lit(None).cast("string").alias("ref_column"),
            "violations",
        )
        for t, c in PRIMARY_KEYS
    ]
    parts += [
        WH.foreign_key_violations(tables[t], c, tables[rt], rc).select(
            F.lit(t).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.lit("foreign_key").alias("rule"),
            F.lit(rt).alias("ref_table"),
            F.lit(rc).alias("ref_column"),
            "violations",
        )
        for t, c, rt, rc in FOREIGN_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def renter_top_spenders(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per store, the renters with the largest payment totals, ties kept."""
    totals = read_table(spark, data_dir, "payments").groupBy("customer_id").agg(
        F.sum("amount").cast(MONEY).alias("total_amount")
    )
    renters = read_table(spark, data_dir, "renters").select("customer_id", "store_id")
    out = totals.join(renters, "customer_id")
    return O.top_n(out, n, "total_amount", by=["store_id"]).select(
        "store_id", "customer_id", "total_amount", "rank"
    )


def film_never_rented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films no rental ever touched, and whether any copy is in stock."""
    inv = read_table(spark, data_dir, "inventory").select("inventory_id", "film_id")
    # Copies first: however often a popular film went out, it has few of them.
    out = read_table(spark, data_dir, "rentals").select("inventory_id").distinct()
    rented = out.join(inv, "inventory_id").select("film_id").distinct()
    films = read_table(spark, data_dir, "films").select("film_id", "title")
    never = films.join(rented, "film_id", "left_anti")
    stocked = inv.select("film_id").distinct().withColumn("in_stock", F.lit(True))
    return never.join(stocked, "film_id", "left").select(
        "film_id", "title", F.coalesce("in_stock", F.lit(False)).alias("in_stock")
    )


def payment_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments recorded more than once under different ids; NULL rental ids compare equal."""
    keys = ["customer_id", "staff_id", "rental_id", "amount", "payment_date"]
    pay = read_table(spark, data_dir, "payments")
    groups = pay.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("payment_id")).alias("payment_ids"),
    )
    return groups.filter(F.col("copies") >= 2)


# DuckDB statements of the same results for the warehouse jobs, used by the tests.
_ATTRIBUTED_SQL = """
SELECT p.payment_id, r2.store_id, CAST(p.payment_date AS DATE) AS pay_date, p.amount
FROM payments p JOIN rentals r ON p.rental_id = r.rental_id
JOIN renters r2 ON r.customer_id = r2.customer_id JOIN shops s ON r2.store_id = s.store_id
"""

PAYMENT_STAR_BUILD_SQL = f"""
WITH d AS (SELECT date, CAST(row_number() OVER (ORDER BY date) AS INT) AS id
           FROM (SELECT DISTINCT CAST(payment_date AS DATE) AS date FROM payments))
SELECT d.id AS time_id, a.store_id, a.pay_date, CAST(sum(a.amount) AS DECIMAL(18,2)) AS amount
FROM ({_ATTRIBUTED_SQL}) a JOIN d ON a.pay_date = d.date GROUP BY 1, 2, 3
"""

STORE_REVENUE_BY_YEAR_SQL = f"""
SELECT a.store_id, s.address, CAST(year(a.pay_date) AS INT) AS year,
       CAST(sum(a.amount) AS DECIMAL(18,2)) AS amount,
       CAST(rank() OVER (ORDER BY sum(a.amount) DESC) AS INT) AS rank
FROM ({_ATTRIBUTED_SQL}) a JOIN shops s ON a.store_id = s.store_id
WHERE year(a.pay_date) BETWEEN 2019 AND 2020 GROUP BY 1, 2, 3
"""

_FILM_DIM_SQL = """
SELECT f.film_id, f.title, arg_min(fc.category_name, fc.category_id) AS category
FROM films f JOIN film_category fc ON f.film_id = fc.film_id GROUP BY 1, 2
"""

_RENTAL_FACT_SQL = f"""
SELECT CAST(r.rental_date AS DATE) AS rental_date, i.film_id, count(*) AS rental_count
FROM rentals r JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN ({_FILM_DIM_SQL}) fd ON i.film_id = fd.film_id GROUP BY 1, 2
"""

RENTAL_STAR_BUILD_SQL = f"""
WITH d AS (SELECT date, CAST(row_number() OVER (ORDER BY date) AS INT) AS id
           FROM (SELECT DISTINCT CAST(rental_date AS DATE) AS date FROM rentals))
SELECT d.id AS date_id, f.film_id, f.rental_date, f.rental_count
FROM ({_RENTAL_FACT_SQL}) f JOIN d ON f.rental_date = d.date
"""

QUARTER_RENTAL_REPORT_SQL = f"""
SELECT f.rental_date, f.film_id, fd.title, fd.category, f.rental_count,
       CAST(rank() OVER (ORDER BY f.rental_count DESC) AS INT) AS rank
FROM ({_RENTAL_FACT_SQL}) f JOIN ({_FILM_DIM_SQL}) fd ON f.film_id = fd.film_id
WHERE f.rental_date >= DATE '2019-04-01' AND f.rental_date < DATE '2019-07-01'
"""

PAYMENT_SPLIT_UNION_SQL = """
WITH j AS (SELECT r.customer_id, p.amount, p.payment_date, f.rental_duration
           FROM payments p JOIN rentals r ON p.rental_id = r.rental_id
           JOIN inventory i ON r.inventory_id = i.inventory_id JOIN films f ON i.film_id = f.film_id)
SELECT customer_id, amount, payment_date FROM j WHERE year(payment_date) = 2019 AND rental_duration > 3
UNION
SELECT customer_id, amount, payment_date FROM j WHERE year(payment_date) = 2020 AND rental_duration <= 3
"""

RENTER_TOP_SPENDERS_SQL = """
SELECT * FROM (
  SELECT r.store_id, t.customer_id, t.total_amount,
         CAST(rank() OVER (PARTITION BY r.store_id ORDER BY t.total_amount DESC) AS INT) AS rank
  FROM (SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount FROM payments GROUP BY 1) t
  JOIN renters r ON t.customer_id = r.customer_id)
WHERE rank <= 5
"""

FILM_NEVER_RENTED_SQL = """
SELECT f.film_id, f.title, EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id) AS in_stock
FROM films f
WHERE f.film_id NOT IN (SELECT i.film_id FROM rentals r JOIN inventory i ON r.inventory_id = i.inventory_id)
"""

PAYMENT_DOUBLE_CHARGES_SQL = """
SELECT customer_id, staff_id, rental_id, amount, payment_date, count(*) AS copies,
       list_sort(list(payment_id)) AS payment_ids
FROM payments GROUP BY ALL HAVING count(*) >= 2
"""

RENTAL_WAREHOUSE_KEY_CHECK_SQL = " UNION ALL ".join(
    [
        f"""SELECT '{t}' AS table_name, '{c}' AS column_name, 'primary_key' AS rule,
               CAST(NULL AS VARCHAR) AS ref_table, CAST(NULL AS VARCHAR) AS ref_column,
               count(*) - count(DISTINCT {c}) AS violations FROM {t}"""
        for t, c in PRIMARY_KEYS
    ]
    + [
        f"""SELECT '{t}', '{c}', 'foreign_key', '{rt}', '{rc}',
               count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {rc} FROM {rt} WHERE {rc} IS NOT NULL))
            FROM {t}"""
        for t, c, rt, rc in FOREIGN_KEYS
    ]
)


def film_companions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The films most often rented by the renters of each film.

    Renters and films are reduced to distinct pairs first, so a renter adds at
    most one row for two films of the catalogue, and counts are added up before
    they move.
    """
    copies = read_table(spark, data_dir, "inventory").select("inventory_id", "film_id")
    seen = read_table(spark, data_dir, "rentals").select("customer_id", "inventory_id").join(copies, "inventory_id")
    seen = seen.select("customer_id", "film_id").distinct()
    other = seen.withColumnRenamed("film_id", "other_film_id")
    shared = (
        seen.join(other, "customer_id")
        .filter("film_id != other_film_id")
        .groupBy("film_id", "other_film_id")
        .agg(F.count("*").alias("shared_renters"))
    )
    order = Window.partitionBy("film_id").orderBy(F.desc("shared_renters"), "other_film_id")
    best = shared.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    renters = seen.groupBy("film_id").agg(F.count("*").alias("film_renters"))
    return best.join(renters, "film_id").select(
        "film_id",
        "other_film_id",
        "film_renters",
        "shared_renters",
        (F.col("shared_renters") / F.col("film_renters")).alias("share"),
        "rank",
    )


RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]


def film_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films, stock, rentals and revenue per rating, in the declared order of ratings.

    Levels without films are listed with zeros; films of an undeclared rating share one row without a level.
    """
    level = F.array_position(F.array(*[F.lit(r) for r in RATINGS]), F.col("rating"))
    films = read_table(spark, data_dir, "films").select(
        "film_id", "replacement_cost", F.when(level > 0, level).cast("int").alias("level")
    )
    copies = read_table(spark, data_dir, "inventory").select("inventory_id", "film_id").join(films, "film_id")
    rented = read_table(spark, data_dir, "rentals").select("rental_id", "inventory_id").join(copies, "inventory_id")
    paid = read_table(spark, data_dir, "payments").select("rental_id", "amount").join(rented, "rental_id")
    count, money = F.count("*"), lambda c: F.sum(c).cast(MONEY)
    declared = spark.createDataFrame(list(enumerate(RATINGS, 1)), "level int, rating string")
    out = films.groupBy("level").agg(count.alias("films")).join(declared, "level", "full")
    for part in (
        copies.groupBy("level").agg(count.alias("copies"), money("replacement_cost").alias("stock_value")),
        rented.groupBy("level").agg(count.alias("rentals")),
        paid.groupBy("level").agg(money("amount").alias("revenue")),
    ):
        part = part.withColumnRenamed("level", "_level")
        out = out.join(part, F.col("level").eqNullSafe(F.col("_level")), "left").drop("_level")
    known = {c: F.coalesce(c, F.lit(0)) for c in ("films", "copies", "rentals")}
    known |= {c: F.coalesce(c, F.lit(0).cast(MONEY)) for c in ("stock_value", "revenue")}
    out = out.withColumns(known)
    all_stock = F.sum(F.col("stock_value").cast("double")).over(Window.partitionBy())  # six rows at most
    return out.select(
        "level",
        "rating",
        "films",
        "copies",
        "stock_value",
        F.try_divide(100 * F.col("stock_value").cast("double"), all_stock).alias("stock_pct"),
        "rentals",
        "revenue",
    )


def renter_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the renters of each starting month who rent in each later month."""
    months = (
        read_table(spark, data_dir, "rentals")
        .select("customer_id", F.trunc(F.to_date("rental_date"), "month").alias("month"))
        .distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    active = months.join(first, "customer_id").groupBy("cohort", "month").agg(F.count("*").alias("active"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    last = months.agg(F.max("month").alias("last"))
    step = F.expr("interval 1 month")
    grid = sizes.crossJoin(F.broadcast(last)).select(
        "cohort", "cohort_size", F.explode(F.sequence("cohort", "last", step)).alias("month")
    )
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_later"),
        "cohort_size",
        F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("share"),
    )


FILM_COMPANIONS_SQL = """
WITH seen AS (SELECT DISTINCT customer_id, film_id FROM rentals JOIN inventory USING (inventory_id)),
shared AS (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS shared_renters
  FROM seen a JOIN seen b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY film_id ORDER BY shared_renters DESC, other_film_id) AS INT) AS rank
  FROM shared)
SELECT film_id, other_film_id, film_renters, shared_renters, shared_renters / film_renters AS share, rank
FROM ranked JOIN (SELECT film_id, count(*) AS film_renters FROM seen GROUP BY 1) USING (film_id) WHERE rank <= 5
"""

FILM_RATING_REPORT_SQL = """
WITH levels(level, rating) AS (VALUES (1, 'G'), (2, 'PG'), (3, 'PG-13'), (4, 'R'), (5, 'NC-17')),
f AS (SELECT film_id, replacement_cost, level FROM films LEFT JOIN levels USING (rating)),
c AS (SELECT inventory_id, level, replacement_cost FROM inventory JOIN f USING (film_id)),
r AS (SELECT rental_id, level FROM rentals JOIN c USING (inventory_id)),
p AS (SELECT amount, level FROM payments JOIN r USING (rental_id)),
rows_ AS (SELECT level, rating FROM levels UNION SELECT NULL, NULL FROM f WHERE level IS NULL),
t AS (SELECT level, rating,
  (SELECT count(*) FROM f WHERE f.level IS NOT DISTINCT FROM x.level) AS films,
  (SELECT count(*) FROM c WHERE c.level IS NOT DISTINCT FROM x.level) AS copies,
  coalesce((SELECT sum(replacement_cost) FROM c WHERE c.level IS NOT DISTINCT FROM x.level), 0) AS stock_value,
  (SELECT count(*) FROM r WHERE r.level IS NOT DISTINCT FROM x.level) AS rentals,
  coalesce((SELECT sum(amount) FROM p WHERE p.level IS NOT DISTINCT FROM x.level), 0) AS revenue FROM rows_ x)
SELECT level, rating, films, copies, stock_value,
       100 * stock_value::DOUBLE / nullif(sum(stock_value::DOUBLE) OVER (), 0) AS stock_pct, rentals, revenue FROM t
"""

RENTER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', rental_date)::DATE AS month FROM rentals),
f AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT cohort, cohort_size, unnest(generate_series(cohort, (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE AS month FROM s),
a AS (SELECT cohort, month, count(*) AS active FROM m JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort, CAST(datediff('month', cohort, month) AS INT) AS months_later, cohort_size,
       coalesce(active, 0) AS active, coalesce(active, 0) / cohort_size AS share
FROM g LEFT JOIN a USING (cohort, month)
"""
