"""Jobs over ordered events, memberships and bucketed tables against DuckDB and plain Python."""

import os
import random

import pytest

from conftest import assert_same, data_root, duck
from quarry.operators import membership, ranges
from quarry.plans import billing, stations, usage
from quarry.sources.io import replace_table

REPORTS = [
    (usage.trip_last_arrival, usage.TRIP_LAST_ARRIVAL_SQL),
    (usage.fleet_peak_usage, usage.FLEET_PEAK_USAGE_SQL),
    (usage.terminal_station_history, usage.TERMINAL_STATION_HISTORY_SQL),
    (billing.double_charge_statements, billing.DOUBLE_CHARGE_STATEMENTS_SQL),
    (billing.rental_payment_reconciliation, billing.RENTAL_PAYMENT_RECONCILIATION_SQL),
    (billing.rental_revenue_cube, billing.RENTAL_REVENUE_CUBE_SQL),
    (stations.station_trip_periodicity, stations.STATION_TRIP_PERIODICITY_SQL),
]


@pytest.mark.parametrize("job, sql", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report(spark, job, sql, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {folder}")
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("strict", [True, False])
def test_as_of_join_across_ranges(spark, strict):
    """One key holds most rows, so it lies in several ranges; many times are equal."""
    rng = random.Random(7)
    key = lambda: rng.choice(["hot"] * 8 + ["a", "b", None])
    time = lambda: rng.choice([None, *range(300)])
    events = [(n, key(), time()) for n in range(2000)]
    known = [(n, key(), rng.choice([None, *range(20, 300, 7)])) for n in range(500)]
    got = ranges.as_of_join(
        spark.createDataFrame(events, "id int, k string, t int"), spark.createDataFrame(known, "id int, k string, t int"), "k", "t", "id", strict
    )
    want = {}
    for n, k, t in events:
        earlier = [(u, m) for m, j, u in known if k is not None and j == k and None not in (t, u) and (u < t if strict else u <= t)]
        want[n] = max(earlier, default=(None, None))
    assert {r.id: (r.found and r.found.t, r.found and r.found.id) for r in got.collect()} == want


def test_running_totals_across_ranges(spark):
    rng = random.Random(1)
    rows = [(n, rng.choice(["hot", "hot", "hot", "cold", None]), rng.choice([None, 1, 2, -5])) for n in range(3000)]
    got = ranges.running_totals(spark.createDataFrame(rows, "n int, k string, v int"), ["k"], ["n"], {"total": ranges.F.col("v")})
    sums, want = {}, {}
    for n, k, v in rows:
        sums[k] = want[n] = sums.get(k, 0) + (v or 0)
    assert {r.n: r.total for r in got.collect()} == want


def test_members_are_kept_exactly(spark):
    rows = spark.createDataFrame([(k if k % 5 else None, k) for k in range(4000)], "id long, v int")
    keys = spark.range(0, 4000, 7).withColumnRenamed("id", "id").unionAll(spark.range(0, 50, 7))
    got = sorted(r.v for r in membership.keep_members(rows, keys, "id", bits=1 << 15).collect())
    assert got == [k for k in range(4000) if k % 5 and k % 7 == 0]
    maybe = membership.maybe_in(rows, "id", membership.key_bitmap(keys, "id"))
    assert len(got) <= maybe.count() < len(got) + 20  # few others pass the bitmap


def test_bucketed_tables_join_without_a_shuffle(spark):
    one = spark.range(1000).withColumnRenamed("id", "k")
    for _ in range(2):  # the second run replaces the first one's rows
        left, right = replace_table(one, "bucketed_left", "k", 8), replace_table(one.filter("k % 3 = 0"), "bucketed_right", "k", 8)
    joined = left.hint("merge").join(right, "k")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == 334 and left.count() == 1000
