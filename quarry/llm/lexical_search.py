"""Ranked search by words: the best documents for each item of a query set, exactly.

A document's score is the sum, over the item's words, of the word's weight (rare
words weigh more) times its impact (repeats count less and less, and less in long
documents). Texts are read once, to count the items' words in each document.

Every task then holds a list of postings per word for the documents it has at a
time. Each list is cut into blocks of similar documents, and a block keeps the
largest impact of every word in any of its documents. That summary bounds the
score of all documents in a block, so blocks that can't reach an item's k-th best
score so far are skipped, and so are whole lists once all words left together
can't reach it. The tasks' best documents are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir

# Letters, digits and bytes beyond ASCII make words; all other bytes part them.
FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
PIVOTS = 16
BLOCK = 32
ITEM_BYTES = 1 << 25  # item text searched for in one pass over the documents


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of several slices, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Postings:
    """The postings of some documents: their words with impacts, and each word's list in blocks."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, partners: dict[int, np.ndarray]):
        self.sizes, self.terms, self.impacts, self.partners = sizes, terms, impacts, partners
        self.starts = np.cumsum(sizes) - sizes
        self.near = self.nearest_pivots()
        docs = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((self.near[docs], terms))
        present, first = np.unique(terms[order], return_index=True)
        self.lists = dict(zip(present.tolist(), np.split(docs[order], first[1:])))
        self.highest = dict(zip(present.tolist(), np.maximum.reduceat(impacts[order], first).tolist()))
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def nearest_pivots(self) -> np.ndarray:
        """For each document the most similar one of a few documents, by the angle between their impacts."""
        best, near = np.zeros(len(self.sizes)), np.zeros(len(self.sizes), np.int64)
        pivot = np.zeros(self.terms.max() + 1)
        for k, doc in enumerate(np.unique(np.linspace(0, len(self.sizes) - 1, PIVOTS).astype(int)).tolist()):
            row = slice(self.starts[doc], self.starts[doc] + self.sizes[doc])
            pivot[self.terms[row]] = self.impacts[row] / np.linalg.norm(self.impacts[row].astype(float))
            alike = np.add.reduceat(pivot[self.terms] * self.impacts, self.starts)
            near[alike > best] = k
            best = np.maximum(best, alike)
            pivot[self.terms[row]] = 0
        return near

    def summarised(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """First place of each block in a word's list, and per block the largest impact of each of the word's partners."""
        if term not in self.blocks:
            docs = self.lists[term]
            at = np.arange(len(docs))
            group = np.append(0, np.flatnonzero(np.diff(self.near[docs])) + 1)
            begins = (at - np.repeat(group, np.diff(np.append(group, len(docs))))) % BLOCK == 0
            block = np.repeat(np.cumsum(begins) - 1, self.sizes[docs])
            rows = places(self.starts[docs], self.sizes[docs])
            partners = self.partners[term]
            column = np.minimum(np.searchsorted(partners, self.terms[rows]), len(partners) - 1)
            known = partners[column] == self.terms[rows]
            summary = np.zeros((begins.sum(), len(partners)), np.int64)
            np.maximum.at(summary, (block[known], column[known]), self.impacts[rows[known]])
            self.blocks[term] = np.flatnonzero(begins), summary
        return self.blocks[term]

    def search(self, item: np.ndarray, weights: np.ndarray, k: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Documents with their scores, among them all of the k best that score ``least`` or more."""
        ceilings = sorted(((int(weights[t]) * self.highest[t], t) for t in item.tolist() if t in self.lists), reverse=True)
        left = sum(c for c, _ in ceilings)
        value = np.zeros(len(weights), np.int64)
        value[item] = weights[item]
        seen, scores = np.zeros(len(self.sizes), bool), np.zeros(0, np.int64)
        for ceiling, term in ceilings:
            if left < least:
                return
            left -= ceiling
            starts, summary = self.summarised(term)
            bounds = summary[:, np.searchsorted(self.partners[term], item)] @ weights[item]
            ends = np.append(starts[1:], len(self.lists[term]))
            # The most promising blocks come first, in growing numbers, as they raise what others must reach.
            order, at, step = np.argsort(-bounds, kind="stable"), 0, 1
            while at < len(order) and bounds[order[at]] >= least:
                chosen = order[at : at + step]
                chosen = chosen[bounds[chosen] >= least]
                docs = self.lists[term][places(starts[chosen], (ends - starts)[chosen])]
                docs = docs[~seen[docs]]
                at, step = at + step, step * 4
                if len(docs):
                    seen[docs] = True
                    rows, sizes = places(self.starts[docs], self.sizes[docs]), self.sizes[docs]
                    found = np.add.reduceat(value[self.terms[rows]] * self.impacts[rows], np.cumsum(sizes) - sizes)
                    yield docs, found
                    scores = np.sort(np.append(scores, found))[-k:]
                    if len(scores) == k:
                        least = max(least, int(scores[0]))


def count_words(docs: DataFrame, key: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """Stored per row with any word: key, number of words (n), and number (terms) and repeats (counts) of known words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, n, terms, counts = [], [], [], []
            for row, value in enumerate(batch.column(1)):
                if found := words(value.as_py()):
                    repeats = Counter(found)
                    known = repeats.keys() & numbers.keys()
                    keep.append(row)
                    n.append(len(found))
                    terms.append([numbers[w] for w in known])
                    counts.append([repeats[w] for w in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keep, pa.int64())), pa.array(n, pa.int64()),
                 pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["key", "n", "terms", "counts"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    folder = fresh_dir(docs.sparkSession, "word-counts")
    rows.mapInArrow(run, f"key {kind}, n long, terms array<int>, counts array<long>").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def search_block(items: list[set[bytes]], docs: DataFrame, key: str, text: str, k: int) -> DataFrame:
    """The best documents for each of a bounded list of word sets: its place in the list, rank, key and score."""
    numbers = {w: n for n, w in enumerate(sorted(set().union(*items)))}
    counted = count_words(docs, key, text, numbers)
    total, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, df in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
    vectors = [np.array(sorted(numbers[w] for w in item), np.int64) for item in items]
    together: dict[int, set[int]] = defaultdict(set)
    for vector in vectors:
        for term in vector.tolist():
            together[term].update(vector.tolist())
    partners = {t: np.array(sorted(ts), np.int64) for t, ts in together.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in vectors]
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            keys, lengths = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            terms = batch.column(2).flatten().to_numpy().astype(np.int64)
            repeats = batch.column(3).flatten().to_numpy()
            norms = np.array([10 + 90 * n * total // length for n in lengths], np.int64)
            impacts = 1_000_000_000 * repeats // (1000 * repeats + 8 * np.repeat(norms, sizes))
            postings = Postings(sizes, terms, impacts, partners)
            for item, vector in enumerate(vectors):
                least = -best[item][-1][0] if len(best[item]) == k else 1
                for rows, scores in postings.search(vector, weights, k, least):
                    good = scores >= least
                    new = [(-s, keys[r] is None, keys[r]) for r, s in zip(rows[good].tolist(), scores[good].tolist())]
                    best[item] = sorted(best[item] + new)[:k]
        found = [(item, doc, -score) for item, rows in enumerate(best) for score, _, doc in rows]
        if found:
            columns = zip(*found)
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), kind, pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["item", "key", "score"])

    kind = counted.schema["key"].dataType.simpleString()
    known = counted.filter(F.size("terms") > 0)
    found = known.mapInArrow(run, f"item int, key {kind}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(
    items: DataFrame, docs: DataFrame, item: str = "item_id", query: str = "text", key: str = "doc_id", text: str = "text", k: int = 10
) -> DataFrame:
    """The k documents with the highest scores for each item: item, rank, key and score.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. Only documents that share a word with the item are returned, so
    items or documents that are null or without words have no rows. Equal scores go by
    ascending key, a null key last. Repeated rows of either table count each by
    itself. Large query sets are searched for in several passes over the documents.
    """
    spark = docs.sparkSession
    rows = items.select(F.col(item).alias("item"), F.col(query).cast("string").alias("query")).filter("query is not null")
    size = rows.agg(F.sum(F.octet_length("query"))).first()[0] or 0
    passes = 1 + size // ITEM_BYTES
    of = rows.schema["item"].dataType.simpleString()
    results = []
    for part in range(passes):
        block = rows.filter(F.pmod(F.xxhash64("item", "query"), F.lit(passes)) == part).collect()
        known = [(r["item"], found) for r in block if (found := set(words(r["query"])))]
        names = spark.createDataFrame([(n, name) for n, (name, _) in enumerate(known)], f"item int, name {of}")
        best = search_block([found for _, found in known], docs, key, text, k)
        results.append(best.join(F.broadcast(names), "item").select(F.col("name").alias(item), "rank", F.col("key").alias(key), "score"))
    return reduce(DataFrame.unionAll, results)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item."""
    return search(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
