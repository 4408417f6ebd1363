"""Pack tokenised documents into training sequences of a fixed length.

Bounded-space packing: every partition keeps a fixed number of open sequences
and puts each arriving piece into the one that it fills best. When none has
room, the fullest is emitted. A document longer than a sequence is cut into
whole sequences and a rest, and a piece that fits nowhere fills up the fullest
sequence before that is emitted, unless the gap is too small to be worth a cut.
The sequences still open at the end of the partitions are packed again by fewer
and fewer tasks, a fixed number of sequences from each, until one task is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encoder, vocabulary_path
from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir

END_OF_DOCUMENT = 1
# Partitions whose open sequences one task of the next round takes together.
MERGE_WIDTH = 32

PIECE = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Packer:
    """Open sequences of one task; ``put`` and ``finish`` yield the pieces of emitted sequences.

    A piece is a list [key, start, bytes of 32-bit ids, tokens of its document].
    """

    def __init__(self, first_id: int, length: int = 2048, open_sequences: int = 32, least_cut: int = 32):
        self.next_id, self.length, self.limit, self.least_cut = first_id, length, open_sequences, least_cut
        self.gaps: list[tuple[int, int]] = []
        self.pieces: dict[int, list[list]] = {}

    def emit(self, sequence: int, done: bool = True) -> Iterator[tuple]:
        offset = 0
        for key, start, ids, total in self.pieces.pop(sequence):
            n = len(ids) // 4
            yield key, start, n, zlib.crc32(ids), total, sequence, offset, None if done else ids
            offset += n

    def put(self, key, start: int, ids: bytes, total: int) -> Iterator[tuple]:
        ids = memoryview(ids)  # cutting a long document copies each piece once, not all that follows
        while ids:
            n = len(ids) // 4
            at = bisect_left(self.gaps, (n, -1)) if n < self.length else len(self.gaps)
            if at < len(self.gaps):
                gap, sequence = self.gaps.pop(at)
            elif n >= self.length or len(self.gaps) < self.limit:
                gap, sequence = self.length, self.next_id
                self.next_id += 1
                self.pieces[sequence] = []
            else:
                gap, sequence = self.gaps.pop(0)
                if gap < self.least_cut:
                    yield from self.emit(sequence)
                    continue
            taken = min(gap, n)
            self.pieces[sequence].append([key, start, bytes(ids[: 4 * taken]), total])
            start, ids = start + taken, ids[4 * taken :]
            if taken == gap:
                yield from self.emit(sequence)
            else:
                insort(self.gaps, (gap - taken, sequence))

    def finish(self, done: bool) -> Iterator[tuple]:
        """What is still open: final sequences, or pieces with their ids for a later round."""
        for _, sequence in self.gaps:
            yield from self.emit(sequence, done)
        self.gaps = []


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def pack(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    open_sequences: int = 32,
    vocabulary: str | None = None,
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Returns key, start (the document's ids before the piece), length, ids_crc32
    (of its ids as little-endian 32-bit numbers), doc_tokens (with the closing
    id), sequence_id and offset (place in the sequence, without gaps from 0).
    Null and empty texts are documents of the closing id alone. Repeated rows
    are packed each; null keys stay null.
    """
    spark = docs.sparkSession
    path = vocabulary_path(vocabulary)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    closing = np.uint32(END_OF_DOCUMENT).tobytes()

    def schema_of(batch: pa.RecordBatch) -> pa.Schema:
        whole = [(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
        return pa.schema([("key", batch.schema.field(0).type), *whole, ("ids", pa.binary())])

    def first_id(level: int) -> int:
        return (level << 56) | (TaskContext.get().partitionId() << 32)

    def encode_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, enc, schema = Packer(first_id(0), length, open_sequences), encoder(path, speculate=False), None

        def pieces() -> Iterator[tuple]:
            nonlocal schema
            for batch in batches:
                schema = schema or schema_of(batch)
                for k, ids in zip(batch.column(0).to_pylist(), enc.encode(batch.column(1).to_pylist())):
                    yield from packer.put(k, 0, ids.tobytes() + closing, len(ids) + 1)
            yield from packer.finish(done=False)

        held = pieces()
        if (first := next(held, None)) is not None:
            yield from _batches((r for part in ([first], held) for r in part), schema)

    def pack_again(level: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packer, schema = Packer(first_id(level), length, open_sequences), None

            def pieces() -> Iterator[tuple]:
                nonlocal schema
                for batch in batches:
                    schema = schema or schema_of(batch)
                    for r in batch.to_pylist():
                        yield from packer.put(r["key"], r["start"], r["ids"], r["doc_tokens"])
                yield from packer.finish(done=last)

            held = pieces()
            if (first := next(held, None)) is not None:
                yield from _batches((r for part in ([first], held) for r in part), schema)

        return run

    # Written, as the packing depends on the order in which rows arrive: a repeated task must not change it.
    folder = fresh_dir(spark, "packing")
    schema = f"key {kind}, {PIECE}"
    rows.mapInArrow(encode_and_pack, schema).write.parquet(f"{folder}/0")
    first = spark.read.schema(schema).parquet(f"{folder}/0")
    level, tasks = 0, first.select(F.shiftright("sequence_id", 32)).distinct().count()
    while True:
        level, tasks = level + 1, -(-tasks // MERGE_WIDTH)
        opened = spark.read.schema(schema).parquet(f"{folder}/{level - 1}").filter(F.col("ids").isNotNull())
        dealt = opened.repartition(max(1, tasks), F.shiftright("sequence_id", 32)).sortWithinPartitions("sequence_id", "offset")
        dealt.mapInArrow(pack_again(level, tasks <= 1), schema).write.parquet(f"{folder}/{level}")
        if tasks <= 1:
            break
    done = spark.read.schema(schema).parquet(*[f"{folder}/{k}" for k in range(level + 1)]).filter(F.col("ids").isNull())
    return done.drop("ids").withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 2,048."""
    return pack(read_table(spark, data_dir, "documents"))
