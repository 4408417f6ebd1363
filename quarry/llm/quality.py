"""Text quality from trusted good texts and unlabelled ones.

Positive-unlabelled learning: no text is trusted to be bad. The share of good
texts among the unlabelled ones is estimated first: wherever bad texts are
absent, unlabelled texts are rarer than good ones by just that share, so it is
the least ratio of the two above any score (best-bin estimate, Garg et al.
2021). The model then minimises the unbiased risk that follows from the share,
held at zero or above (Kiryo et al. 2017), over measures of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

KEEP_FROM = 0.7


def _byte_classes() -> np.ndarray:
    """For each byte: upper case, lower case, digit, white space, sign, part of a longer character."""
    of = np.zeros((256, 6))
    for b in range(256):
        c = chr(b)
        kind = 5 if b > 127 else 0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit() else 3 if c.isspace() else 4
        of[b, kind] = 1
    return of


CLASSES = _byte_classes()


def measures(text: str | None) -> list[float]:
    """What the model sees of a text: sizes, repetition, and shares of kinds of characters."""
    words = (text or "").split()
    n = max(1, len(words))
    lines = (text or "").split("\n")
    counts = np.bincount(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8), minlength=256)
    total = max(1, int(counts.sum()))
    share = counts[counts > 0] / total
    distinct = len(set(words))
    return [
        np.log1p(len(words)),
        distinct / n,
        np.log1p(distinct) / np.log1p(n),
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        np.log1p(total / n),
        float(-(share * np.log(share)).sum()),
        *(counts @ CLASSES / total).tolist(),
        float(counts[33:].max(initial=0) / total),
    ]


N_MEASURES = len(measures(""))


def expand(x: np.ndarray) -> np.ndarray:
    """Measures with their squares and products, and a constant."""
    a, b = np.triu_indices(x.shape[1])
    return np.concatenate([np.ones((len(x), 1)), x, x[:, a] * x[:, b]], axis=1)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a text with these measures is good."""
        return sigmoid(expand(np.clip((x - self.centre) / self.spread, -5, 5)) @ self.weights)


def descend(gradient, size: int, steps: int, rate: float = 0.05) -> np.ndarray:
    """Minimise with Adam steps from zero."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, steps: int = 300) -> float:
    """Share of good texts among the unlabelled ones, from scores that tell the two sets apart."""
    fit_g, fit_u, g, u = good[::2], unlabelled[::2], good[1::2], unlabelled[1::2]

    def gradient(w: np.ndarray) -> np.ndarray:
        return (-(1 - sigmoid(fit_g @ w)) @ fit_g / len(fit_g) + sigmoid(fit_u @ w) @ fit_u / len(fit_u)) + 0.002 * w

    w = descend(gradient, good.shape[1], steps)
    g, u = np.sort(g @ w), np.sort(u @ w)
    above_g = 1 - np.arange(len(g)) / len(g)
    above_u = 1 - np.searchsorted(u, g) / len(u)
    doubt = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(u)) + 1 / np.sqrt(len(g)))
    best = np.argmin((above_u + doubt) / above_g)
    return float(np.clip(above_u[best] / above_g[best], 0.05, 0.98))


def fit(good: np.ndarray, unlabelled: np.ndarray, steps: int = 600, decay: float = 0.002) -> QualityModel:
    """Model of measured texts; without any good or unlabelled text it scores all 0.5."""
    if len(good) < 4 or len(unlabelled) < 4:
        width = expand(np.zeros((1, N_MEASURES))).shape[1]
        return QualityModel(np.zeros(N_MEASURES), np.ones(N_MEASURES), np.zeros(width), 0.5)
    both = np.concatenate([good, unlabelled])
    centre, spread = both.mean(0), both.std(0) + 1e-6
    g, u = (expand(np.clip((x - centre) / spread, -5, 5)) for x in (good, unlabelled))
    prior = estimate_prior(g, u)

    def gradient(w: np.ndarray) -> np.ndarray:
        pg, pu = sigmoid(g @ w), sigmoid(u @ w)
        # Logistic risk of the unlabelled texts as bad ones, less the good texts' part in it.
        bad = np.logaddexp(0, u @ w).mean() - prior * np.logaddexp(0, g @ w).mean()
        of_bad = pu @ u / len(u) - prior * (pg @ g) / len(g)
        step = -of_bad if bad < 0 else of_bad - prior * ((1 - pg) @ g) / len(g)
        return step + decay * w

    return QualityModel(centre, spread, descend(gradient, g.shape[1], steps), prior)


def measure_rows(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The kept columns with the measures of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([measures(t) for t in b.column(b.num_columns - 1).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], found], names=[*keep, "x"])

    rows = docs.select(*keep, F.col(text).cast("string").alias("x"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(run, f"{schema}, x array<double>")


def train(docs: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 8000) -> QualityModel:
    """Fit on at most ``sample`` trusted good texts and as many others, those first by a hash of their key.

    ``good`` holds the keys of trusted texts; any text of ``docs`` may be in the unlabelled part.
    Of rows that share a key, one is taken.
    """
    first = lambda keys, role: (
        keys.select(F.col(key).alias("_key")).filter("_key is not null").distinct()
        .orderBy(F.xxhash64("_key", F.lit(role)), "_key").limit(sample).withColumn("role", F.lit(role))
    )
    chosen = first(good, 1).unionByName(first(docs, 0))
    texts = docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select("_key", "role", F.col(text).alias("_text"))
    texts = texts.groupBy("_key", "role").agg(F.min_by("_text", F.xxhash64("_text")).alias("_text"))
    found = measure_rows(texts, "_text", ["_key", "role"]).toPandas().sort_values(["role", "_key"], kind="stable")
    x = np.array(found["x"].tolist(), np.float64).reshape(-1, N_MEASURES)
    role = found["role"].to_numpy()
    return fit(x[role == 1], x[role == 0])


def score(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and score (0 to 1, higher is better) of every row; null text is scored as empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.array([measures(t) for t in b.column(1).to_pylist()], np.float64).reshape(-1, N_MEASURES)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(model.score(x))], names=["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", least: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.array([measures(t) for t in b.column(text).to_pylist()], np.float64).reshape(-1, N_MEASURES)
            yield b.filter(pa.array(model.score(x) >= least))

    return docs.mapInArrow(run, docs.schema)


def held_out(key: Column) -> Column:
    """A fixed quarter of the documents that no label is learned from."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def train_on_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Model of the labelled good documents outside the held-out quarter."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    return train(docs.filter(~held_out(F.col("doc_id"))), labels.filter("quality = 1"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    scored = score(docs, train_on_labels(spark, docs, data_dir))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )
