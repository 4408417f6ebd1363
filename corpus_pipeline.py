"""A training corpus from raw documents, in stages that can be restarted.

Every stage is written as a table and read again by the next one, so a lost
executor or a stopped run repeats one stage at most.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import exact_dedup, jaccard_join, packing, personal_data, quality
from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir


def drop_bad_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return quality.keep_good(docs, quality.train_on_labels(spark, docs, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", drop_bad_texts),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Within it, Python workers get at most ``rows`` rows at once: batches of whole texts take much memory on both sides."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    # Zero or less stands for batches without a limit.
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the last one's table."""
    docs = read_table(spark, data_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    with small_batches(spark):
        for name, stage in STAGES:
            path = f"{folder}/{name.replace(' ', '-')}"
            stage(spark, docs, data_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
