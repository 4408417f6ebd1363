"""Merkle manifest of a dataset: one root that vouches for every row, and a witness for each row.

Rows are the leaves of one tree per group; three neighbours at a time become the
node above them. The groups' roots are the leaves of a last tree in turn.

Leaves are appended in order, in blocks of a fixed number that begin at whole
subtrees. A new leaf's witness is empty; whenever its subtree is joined with its
siblings, their digests extend the witness of every leaf below. The roots of all
blocks are appended the same way as the leaves of a next, far smaller tree,
until one node a group is left, and their witnesses extend those of their
leaves. So a group that holds most rows is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir

ARITY = 3
BLOCK_LEVELS = 6
STEPS = "array<struct<left: binary, right: binary>>"
WITNESS = f"_witness {STEPS}, _root binary"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written to the shared folder and read back."""
    folder = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def numbered(rows: DataFrame, group: str, order_by: Sequence[str]) -> DataFrame:
    """The rows with their place in their group (``_at``, from 0) and the group's size (``_size``).

    Rows are dealt in ranges of group and order, so no task holds a whole group.
    Rows equal in both may stand in any order among themselves.
    """
    order = [group, *order_by, "_tie"]  # the last one lets equal rows go to several ranges
    ranged = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    kept = stored(ranged.drop("_tie").withColumn("_row", F.monotonically_increasing_id()), "numbered")
    kept = kept.withColumn("_range", F.shiftright("_row", 33))
    ranges = kept.groupBy(F.col(group).alias("_of"), F.col("_range").alias("_part")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n")
    )
    every = Window.partitionBy("_of")
    before = every.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumns(
        {"_before": F.coalesce(F.sum("_n").over(before), F.lit(0)), "_size": F.sum("_n").over(every)}
    )
    same = (F.col("_range") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_of"))
    place = F.col("_before") + F.col("_row") - F.col("_first")
    return kept.join(ranges, same).withColumn("_at", place).drop("_row", "_range", "_of", "_part", "_first", "_n", "_before")


class Appender:
    """One block of leaves, appended in order."""

    def __init__(self, levels: int):
        self.levels = levels
        self.witnesses: list[list[tuple[bytes, bytes]]] = []
        # Per level the subtrees that wait for siblings: their digest and their first leaf.
        self.open: list[list[tuple[str, int]]] = [[] for _ in range(levels + 1)]

    def append(self, leaf: bytes) -> None:
        self.witnesses.append([])
        self.open[0].append((leaf.hex(), len(self.witnesses) - 1))
        for level in range(self.levels):
            if len(self.open[level]) < ARITY:
                return
            self.join(level)

    def join(self, level: int) -> None:
        """Join the open siblings of a level and extend the witnesses below them."""
        siblings, self.open[level] = self.open[level], []
        digests = [d for d, _ in siblings]
        edges = [*(first for _, first in siblings), len(self.witnesses)]
        for k in range(len(siblings)):
            step = bytes.fromhex("".join(digests[:k])), bytes.fromhex("".join(digests[k + 1 :]))
            for witness in self.witnesses[edges[k] : edges[k + 1]]:
                witness.append(step)
        self.open[level + 1].append((sha256("".join(digests).encode()).hexdigest(), edges[0]))

    def close(self) -> bytes:
        """Join what is still open and return the block's root."""
        for level in range(self.levels):
            if self.open[level]:
                self.join(level)
        return bytes.fromhex(self.open[self.levels][0][0])


def depth(size: int) -> int:
    """Levels above ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def append_blocks(nodes: DataFrame, group: str, block_levels: int) -> DataFrame:
    """The nodes with their witness inside their block, and at its first node the block's root.

    ``nodes`` has ``group``, ``_at``, ``_size`` and the binary ``_digest``; other columns pass through.
    """
    block_size = ARITY**block_levels

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: Appender | None = None
        rows: list[pa.RecordBatch] = []
        witnesses: list[list[tuple[bytes, bytes]]] = []
        roots: list[bytes | None] = []

        def close() -> None:
            witnesses.extend(block.witnesses)
            roots.extend([block.close(), *[None] * (len(block.witnesses) - 1)])

        def finished() -> Iterator[pa.RecordBatch]:
            steps = [s for w in witnesses for s in w]
            pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.binary()) for k in (0, 1)], ["left", "right"])
            ends = pa.array(accumulate(map(len, witnesses), initial=0), pa.int32())
            found = pa.Table.from_batches(rows).append_column("_witness", pa.ListArray.from_arrays(ends, pairs))
            yield from found.append_column("_root", pa.array(roots, pa.binary())).combine_chunks().to_batches()
            for part in (rows, witnesses, roots):
                part.clear()

        for batch in batches:
            begin = 0
            for k, (at, size, digest) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("_at", "_size", "_digest")))):
                if at % block_size == 0:
                    if block:
                        close()
                    if len(roots) >= 5000:
                        rows.append(batch.slice(begin, k - begin))
                        yield from finished()
                        begin = k
                    block = Appender(min(block_levels, depth(size)))
                block.append(digest)
            rows.append(batch.slice(begin))
        if block:
            close()
            yield from finished()

    # A block's rows meet in one task, next to each other and in order.
    dealt = nodes.repartition(F.col(group), F.expr(f"_at div {block_size}")).sortWithinPartitions(group, "_at")
    more = T._parse_datatype_string(WITNESS)
    return dealt.mapInArrow(run, T.StructType([*nodes.schema, *more]))


def grow(nodes: DataFrame, group: str, block_levels: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The nodes with what ``crown`` finds for their group's root, and the witness up to there and beyond.

    ``crown`` takes the groups' roots, one row (``group``, ``_digest``) each, and
    adds ``witness`` and other columns to them.
    """
    block_size = ARITY**block_levels
    kept = stored(append_blocks(nodes, group, block_levels), "witnesses")
    block = F.expr(f"_at div {block_size}")
    roots = kept.filter(F.col("_root").isNotNull()).select(
        group, block.alias("_at"), F.expr(f"(_size + {block_size - 1}) div {block_size}").alias("_size"), F.col("_root").alias("_digest")
    )
    if roots.filter("_size > 1").isEmpty():
        upper = crown(roots.select(group, "_digest")).withColumn("_at", F.lit(0))
    else:
        upper = grow(roots, group, block_levels, crown).drop("_size")
    upper = upper.drop("_digest").withColumnsRenamed({group: "_of", "_at": "_block", "witness": "_rest"})
    found = kept.join(upper, F.col(group).eqNullSafe(F.col("_of")) & (block == F.col("_block")))
    return found.withColumn("witness", F.concat("_witness", "_rest")).drop("_witness", "_root", "_of", "_block", "_rest")


def hexadecimal(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def siblings(witness: Column) -> Column:
    """Digests of a witness, level by level and left to right, as one text."""
    return F.array_join(F.transform(witness, lambda s: F.concat(hexadecimal(s["left"]), hexadecimal(s["right"]))), "")


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's hexadecimal digest leads to along its witness."""
    return F.aggregate(witness, leaf, lambda node, s: F.sha2(F.concat(hexadecimal(s["left"]), node, hexadecimal(s["right"])), 256))


def record_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text, or a dash if null."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def manifest(leaves: DataFrame, group: str, order_by: Sequence[str], digest: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The given rows with ``witness``, ``subroot`` and ``root``.

    ``digest`` names the column with each row's hexadecimal SHA-256. In a group,
    rows stand in the order of ``order_by``, nulls first, then of their digest, so
    repeated keys have a defined place; equal rows may swap theirs. A null group is a
    group too, the first one; others follow in the order of their value. A group
    of one row has that row's digest as its subroot, and so has a single group's
    subroot as root. An empty table gives no rows. Other columns pass through, but for
    ``witness``, ``subroot``, ``root`` and names with a leading underscore, which are used inside.
    """

    def last_tree(roots: DataFrame) -> DataFrame:
        """The tree above the groups' roots."""
        tops = numbered(roots.withColumn("_all", F.lit(0)), "_all", ["_group"])
        top = lambda root: root.select("_all", "_digest", F.array().cast(STEPS).alias("witness"), F.col("_digest").alias("root"))
        return grow(tops, "_all", block_levels, top).select("_group", "_digest", "witness", F.col("_digest").alias("subroot"), "root")

    rows = stored(leaves.withColumns({"_group": F.col(group), "_digest": F.unhex(digest)}), "leaves")
    found = grow(numbered(rows, "_group", [*order_by, "_digest"]), "_group", block_levels, last_tree)
    return found.withColumns({"subroot": hexadecimal("subroot"), "root": hexadecimal("root")}).drop("_group", "_digest", "_at", "_size")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, roots and witness of every document, and whether its text, read again, still leads to the root.

    Every second document, by a checksum of its id, is read again with its line breaks lost.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = docs.select(
        "doc_id", "source", record_digest([*fields, "text"]).alias("leaf"),
        F.when(lost & F.contains("text", F.lit("\n")), record_digest([*fields, F.replace("text", F.lit("\n"), F.lit(""))])).alias("again"),
    )
    found = manifest(leaves, "source", ["doc_id"])
    checked = found.withColumn("folded_root", fold(F.coalesce("again", "leaf"), F.col("witness")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("witness")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
