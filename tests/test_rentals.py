"""Warehouse jobs against DuckDB statements of the same results."""

import pytest

from conftest import assert_same, duck
from quarry.plans import rentals as R

CASES = [
    ("payment_star_build", R.payment_star_build, R.PAYMENT_STAR_BUILD_SQL),
    ("store_revenue_by_year", R.store_revenue_by_year, R.STORE_REVENUE_BY_YEAR_SQL),
    ("rental_star_build", R.rental_star_build, R.RENTAL_STAR_BUILD_SQL),
    ("quarter_rental_report", R.quarter_rental_report, R.QUARTER_RENTAL_REPORT_SQL),
    ("payment_split_union", R.payment_split_union, R.PAYMENT_SPLIT_UNION_SQL),
    ("renter_top_spenders", R.renter_top_spenders, R.RENTER_TOP_SPENDERS_SQL),
    ("film_never_rented", R.film_never_rented, R.FILM_NEVER_RENTED_SQL),
    ("payment_double_charges", R.payment_double_charges, R.PAYMENT_DOUBLE_CHARGES_SQL),
    ("rental_warehouse_key_check", R.rental_warehouse_key_check, R.RENTAL_WAREHOUSE_KEY_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_warehouse_job_matches_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_fact_total_equals_source_total(spark, data_dir):
    fact = R.payment_star_build(spark, data_dir)
    got = fact.agg({"amount": "sum"}).collect()[0][0]
    want = duck(data_dir).sql(
        "SELECT sum(p.amount) FROM payments p JOIN rentals r USING (rental_id) "
        "JOIN renters c ON r.customer_id = c.customer_id JOIN shops s ON c.store_id = s.store_id"
    ).fetchall()[0][0]
    assert got == want


def test_odd_tables(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for name, job, sql in CASES:
        assert_same(job(spark, odd), duck(odd), sql)
