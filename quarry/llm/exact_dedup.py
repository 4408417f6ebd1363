"""Exact duplicate texts, whatever share of the rows one text holds.

Copies are combined three times, each time by their full text: first inside
every input partition, then in groups of equal digest and salt, so that no task
takes all partitions' share of one text, and last the few winners of all salts.
Digests only say where texts meet; two different texts of equal digest stay
apart. Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and null as empty text; other letters stay as they are."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.length(text) == F.octet_length(text)  # lower() is much faster, and the same where all is ASCII
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256,
    salts: int = 16,
) -> DataFrame:
    """The text group of every row.

    Returns key, keep_id (the largest key of the rows with an equal text),
    group_size, kept (whether this row stays) and text_sha256, one row per input
    row. Texts are equal when they differ in the case of A-Z at most; null
    counts as empty. Rows that repeat a key count each, and all rows of the
    winning key stay. A null key loses to any other; a text that only rows
    without a key have keeps them all.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), fold_ascii(F.col(text)).alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    # Grouping adds up copies inside each partition before anything moves; the salt spreads what is left.
    salted = (
        rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("digest", "content", "salt")
        .agg(F.max("key").alias("keep_id"), F.count("*").alias("n"))
    )
    groups = (
        salted.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .withColumn("texts", F.count("*").over(Window.partitionBy("digest")))
    )
    # The stored groups go without their text, but for those that share a digest with another text.
    folder = fresh_dir(spark, "text-groups")
    groups.select(
        "digest", "keep_id", "group_size", F.when(F.col("texts") > 1, F.col("content")).alias("clashing")
    ).write.parquet(folder)
    stored = spark.read.parquet(folder)
    clashing = stored.filter(F.col("clashing").isNotNull())
    found = rows.join(stored.filter(F.col("clashing").isNull()).drop("clashing"), "digest")
    if not clashing.isEmpty():
        apart = rows.join(clashing.withColumnRenamed("clashing", "content"), ["digest", "content"])
        found = found.unionByName(apart)
    return found.select(
        F.col("key").alias(key),
        "keep_id",
        "group_size",
        F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
        (F.col("digest") if digest is sha256 else sha256(F.col("content"))).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each text in ``docs``, with the largest key; any one of them where several rows have both."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "text-copies")
    found = duplicate_groups(docs, key, text).select(F.col(key).alias("_key"), F.unhex("text_sha256").alias("_text"), "kept")
    found.groupBy("_key", "_text", "kept").count().filter("not kept or count > 1").write.parquet(folder)
    copies = spark.read.parquet(folder)
    rows = docs.withColumn("_digest", F.unhex(sha256(fold_ascii(F.col(text)))))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_digest") == F.col("_text"))
    single = rows.join(copies, same, "left_anti").drop("_digest")
    repeated = copies.filter("kept")
    if repeated.isEmpty():
        return single
    # Copies are combined inside each partition first, so one text on many rows makes no large task.
    return single.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["_digest"]).drop("_digest"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each text stays."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))
