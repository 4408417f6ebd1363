"""Streaming jobs equal their batch counterparts, also across a restart with new input."""

import os
import tempfile

import pytest
from conftest import rows_of_spark
from pyspark.sql import functions as F

from quarry.plans import crimes, rentals, trips
from quarry.streaming import jobs as S


def test_clean_stream_equals_batch(spark, data_dir):
    got = S.trips_stream_clean(spark, data_dir)
    assert rows_of_spark(got) == rows_of_spark(trips.load_clean_trips(spark, data_dir))


def test_hourly_counts_equal_batch(spark, data_dir):
    got = S.trips_stream_hourly_station_counts(spark, data_dir)
    want = (
        trips.load_clean_trips(spark, data_dir)
        .filter(F.col("start_ts").isNotNull() & F.col("strt_statn").isNotNull())
        .groupBy("strt_statn", F.date_trunc("hour", "start_ts").cast("timestamp_ntz").alias("hour"))
        .count()
    )
    assert rows_of_spark(got.select("strt_statn", "hour", "trips")) == rows_of_spark(want)


def test_payment_fact_equals_star(spark, data_dir):
    got = S.payment_fact_upsert(spark, data_dir)
    want = rentals.payment_star_build(spark, data_dir).select("pay_date", "store_id", "amount")
    assert rows_of_spark(got.select("pay_date", "store_id", "amount")) == rows_of_spark(want)


def test_crime_stream_matches_batch_assignment(spark, data_dir):
    got = {(r.full_neighborhood, r.day): r.crimes for r in S.crimes_stream_neighborhood_daily(spark, data_dir).collect()}
    parts = crimes.neighborhood_parts(spark, data_dir)
    pts = crimes.crime_points(spark, data_dir).withColumn("rid", F.monotonically_increasing_id())
    from quarry.operators import geo as G

    hits = G.points_in_parts(pts, parts, "longitude", "latitude").select(
        "rid", F.regexp_replace("name", r"_\d+$", "").alias("full_neighborhood")
    ).distinct()
    placed = pts.select("rid", F.to_date("occurred_on").alias("day")).join(hits, "rid", "left")
    want = {(r.full_neighborhood, r.day): r["count"] for r in placed.groupBy("full_neighborhood", "day").count().collect()}
    assert got == want


@pytest.mark.parametrize(
    "job, table", [(S.trips_stream_hourly_station_counts, "trips"), (S.crimes_stream_neighborhood_daily, "crime_reports"), (S.payment_fact_upsert, "payments")]
)
@pytest.mark.parametrize("stored", [False, True])
def test_stop_within_a_batch(spark, small_dir, tmp_path, monkeypatch, job, table, stored):
    """The stream stops in its third batch, before or after the batch is stored, and goes on where it was."""
    for name in ("stations", "neighborhoods", "rentals", "renters", "shops"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(4).write.parquet(f"{tmp_path}/{table}.parquet")
    add, root = S.MergedTable.add, f"{tmp_path}/job"

    def stop(self, batch, batch_id):
        if batch_id < 2 or stored:
            add(self, batch, batch_id)
        if batch_id == 2:
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(S.MergedTable, "add", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            job(spark, str(tmp_path), root=root, files_per_batch=1)
    got = job(spark, str(tmp_path), root=root, files_per_batch=1)
    assert rows_of_spark(got) == rows_of_spark(job(spark, small_dir))


def test_restart_with_more_input(spark, data_dir):
    # split the trip table into several files, stream the first part, then resume with the rest
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(os.path.join(data_dir, "trips.parquet"))
    parts = raw.withColumn("_p", F.col("seq_id") % 4)
    root = os.path.join(src, "job")
    folder = os.path.join(src, "in")
    for p in range(4):
        parts.filter(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(os.path.join(folder, "trips.parquet"))
        if p == 1:
            S.trips_stream_clean(spark, folder, root=root)
    # the file stream picks up new files below the table folder
    got = S.trips_stream_clean(spark, folder, root=root)
    want = trips.load_clean_trips(spark, data_dir)
    assert got.count() == want.count()
    assert rows_of_spark(got) == rows_of_spark(want)
