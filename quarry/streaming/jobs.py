"""Structured Streaming jobs: clean trips, hourly station counts, neighbourhood crime counts
and the payment fact, each restartable from its checkpoint without loss or double counting.

The aggregating jobs clean and enrich the stream with stream-static joins and add
each micro-batch's sums to a stored table. Every batch writes a new version of that
table under its own number, from the version of the batches before it. A batch
that is repeated after a stop starts from the same earlier version again, so it
is never counted twice.

Each job takes a ``root`` folder. Running again with the same root resumes
from its checkpoint; by default a fresh folder under the shared checkpoint
location is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import geo as G
from quarry.plans.rentals import MONEY
from quarry.plans.trips import clean_columns
from quarry.sources.tables import SCHEMAS, read_table, table_path
from quarry.sources.workspace import fresh_dir


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def _source(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table read as a file stream with its declared schema.

    A micro-batch takes the files that have arrived, or ``files_per_batch`` of them at most.

    A table stored as a folder streams every file that lands in it; a table
    stored as a single file streams from its folder, filtered to its name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


class MergedTable:
    """A stored table of sums per key to which a stream adds its micro-batches.

    A version is the whole table after a batch, one row per key. Versions that
    this run wrote are removed once two later ones are complete; the last but one
    is what a repeated batch starts from.
    """

    def __init__(self, spark: SparkSession, path: str, keys: str, total: str, kind: str):
        self.spark, self.path, self.total, self.kind = spark, path, total, kind
        self.schema = f"{keys}, {total} {kind}"
        self.keys = [part.split()[0] for part in keys.split(", ")]
        self.written: list[str] = []

    def _files(self, path: str):
        jvm = self.spark.sparkContext._jvm
        place = jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def versions(self) -> list[tuple[int, str]]:
        """Number and folder of every complete version, in order."""
        files, root = self._files(self.path)
        found = []
        if files.exists(root):
            for entry in files.listStatus(root):
                folder = f"{self.path}/{entry.getPath().getName()}"
                success_files, success = self._files(f"{folder}/_SUCCESS")
                if success_files.exists(success):
                    found.append((int(entry.getPath().getName().split("-")[1]), folder))
        return sorted(found)

    def read(self, before: int | None = None) -> DataFrame:
        """The table after all batches, or after those with a lower number."""
        usable = [folder for number, folder in self.versions() if before is None or number < before]
        return self.spark.read.schema(self.schema).parquet(usable[-1]) if usable else self.spark.createDataFrame([], self.schema)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Write the next version; the sink of a stream."""
        folder = f"{self.path}/batch-{batch_id}-{uuid.uuid4().hex}"
        both = self.read(before=batch_id).unionByName(batch.select(*self.keys, self.total))
        merged = both.groupBy(*self.keys).agg(F.sum(self.total).cast(self.kind).alias(self.total))
        merged.write.parquet(folder)
        self.written.append(folder)
        while len(self.written) > 2:
            files, old = self._files(self.written.pop(0))
            files.delete(old, True)


def _merge_stream(rows: DataFrame, table: MergedTable, root: str) -> DataFrame:
    """Add a stream's rows to the table until its input is used up, and return the table."""
    _run(rows.writeStream.foreachBatch(table.add), f"{root}/checkpoint")
    return table.read()


def _clean_trip_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None) -> DataFrame:
    raw = _source(spark, data_dir, "trips", files_per_batch).filter(F.col("duration") >= 0)
    return clean_columns(raw.dropDuplicates(["seq_id"]))


def trips_stream_clean(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Clean trip records as a stream; a seq_id is emitted once across all batches.

    Repeats are dropped by stateful de-duplication on seq_id (checkpointed
    state); the file sink commits each batch exactly once.
    """
    root = root or fresh_dir(spark, "trips_stream_clean")
    clean = _clean_trip_stream(spark, data_dir, files_per_batch)
    _run(clean.writeStream.format("parquet").option("path", f"{root}/table"), f"{root}/checkpoint")
    return spark.read.schema(
        "seq_id bigint, duration int, start_ts timestamp_ntz, strt_statn int, end_ts timestamp_ntz, "
        "end_statn int, subsc_type string, zip_code string, birth_year int, gender string"
    ).parquet(f"{root}/table")


def trips_stream_hourly_station_counts(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Hourly trip starts per station from the trip stream; late rows update their own hour."""
    root = root or fresh_dir(spark, "trips_stream_hourly")
    clean = _clean_trip_stream(spark, data_dir, files_per_batch).filter(
        F.col("start_ts").isNotNull() & F.col("strt_statn").isNotNull()
    )
    starts = clean.select("strt_statn", F.date_trunc("hour", "start_ts").cast("timestamp_ntz").alias("hour"), F.lit(1).cast("long").alias("trips"))
    return _merge_stream(starts, MergedTable(spark, f"{root}/table", "strt_statn int, hour timestamp_ntz", "trips", "bigint"), root)


def _whole_neighborhood_cells(spark: SparkSession, data_dir: str, cell: float) -> DataFrame:
    """Static side: per grid cell and whole neighbourhood, the rings of its parts touching the cell."""
    parts = G.numbered_parts(read_table(spark, data_dir, "neighborhoods")).select("name", "ring")
    cells = G.part_cells(parts, cell).select(
        "cx", "cy", F.regexp_replace("name", r"_\d+$", "").alias("full_neighborhood"), "ring"
    )
    return cells.groupBy("cx", "cy", "full_neighborhood").agg(F.collect_list("ring").alias("rings"))


def crimes_stream_neighborhood_daily(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None, cell: float = 0.01
) -> DataFrame:
    """Daily crime counts per whole neighbourhood from the crime stream (NULL when in none).

    A stream-static left join on the report's grid cell, with containment in
    any of the neighbourhood's parts as the join condition, gives each report
    at most one row per whole neighbourhood, or one row with no neighbourhood.
    """
    root = root or fresh_dir(spark, "crimes_stream")
    hoods = _whole_neighborhood_cells(spark, data_dir, cell)
    pts = _source(spark, data_dir, "crime_reports", files_per_batch).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        "longitude",
        "latitude",
        F.to_date("occurred_on").alias("day"),
        F.floor(F.col("longitude") / F.lit(cell)).cast("long").alias("pcx"),
        F.floor(F.col("latitude") / F.lit(cell)).cast("long").alias("pcy"),
    )
    cond = (
        (pts["pcx"] == hoods["cx"])
        & (pts["pcy"] == hoods["cy"])
        & F.exists(hoods["rings"], lambda r: G.contains(r, pts["longitude"], pts["latitude"]))
    )
    placed = pts.join(hoods, cond, "left")
    counted = placed.select("full_neighborhood", "day", F.lit(1).cast("long").alias("crimes"))
    return _merge_stream(counted, MergedTable(spark, f"{root}/table", "full_neighborhood string, day date", "crimes", "bigint"), root)


def payment_fact_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the payment fact (pay_date, store_id) current as payment batches arrive.

    Payments join rentals, renters and shops (stream-static inner joins), and
    every batch is merged into the stored totals.
    """
    root = root or fresh_dir(spark, "payment_fact")
    rentals = read_table(spark, data_dir, "rentals").select("rental_id", F.col("customer_id").alias("_renter"))
    renters = read_table(spark, data_dir, "renters").select(F.col("customer_id").alias("_renter"), "store_id")
    shops = read_table(spark, data_dir, "shops").select("store_id")
    pay = _source(spark, data_dir, "payments", files_per_batch).filter(F.col("rental_id").isNotNull())
    attributed = pay.join(rentals, "rental_id").join(renters, "_renter").join(shops, "store_id")
    paid = attributed.select(F.to_date("payment_date").alias("pay_date"), "store_id", F.col("amount").cast(MONEY))
    return _merge_stream(paid, MergedTable(spark, f"{root}/table", "pay_date date, store_id int", "amount", MONEY), root)
