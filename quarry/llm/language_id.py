"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One linear classifier per bit reads
the letter trigrams of the whole text and predicts its bit; the language whose
codeword costs least, bit losses weighted by how reliable each bit is for that
language, wins. One wrong bit does not change the answer. Texts whose two best
codewords cost nearly the same are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 4096

# Letters in lower case, everything else in ASCII as a space.
LETTERS = np.array(
    [b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint32
)


def trigrams(text: str | None) -> np.ndarray:
    """Shares of hashed byte trigrams of the whole text, as square roots (unit length)."""
    codes = LETTERS[np.frombuffer(f" {text or ''} ".encode("utf-8", "replace"), np.uint8)]
    codes = codes if len(codes) > 2 else np.full(3, 32, np.uint32)
    hashed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    counts = np.bincount(hashed, minlength=BUCKETS).astype(np.float32)
    counts[BLANK] = 0
    return np.sqrt(counts / max(1.0, float(counts.sum())))


BLANK = int((np.array([32], np.uint32) * np.uint32((0x9E3779B1 + 0x85EBCA6B + 0xC2B2AE35) & 0xFFFFFFFF))[0] >> np.uint32(20))


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to seven languages get every way to part them in two; more get random
    words, the best spread of many drawn with a fixed seed.
    """
    if languages <= 7:
        columns = [c for c in product([1, -1], repeat=languages) if c[0] == 1 and -1 in c]
        return np.array(columns or [[1]], np.float32).T.reshape(languages, -1)
    rng = np.random.default_rng(0)
    size = int(np.ceil(10 * np.log2(languages)))
    drawn = [rng.choice([-1.0, 1.0], (languages, size)) for _ in range(200)]
    return max(drawn, key=lambda m: -np.abs(m @ m.T - size * np.eye(languages)).max()).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def costs(self, x: np.ndarray) -> np.ndarray:
        """Weighted hinge loss of each language's codeword for each text."""
        bits = np.clip(x @ self.weights, -2, 2)
        loss = np.maximum(0, 1 - bits[:, None, :] * self.code[None])
        return (loss * self.trust[None]).sum(2)

    def predict(self, x: np.ndarray, doubt: float = 0.1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, its share of belief (0 to 1) and whether the answer is ambiguous."""
        cost = self.costs(x)
        belief = np.exp(-6 * (cost - cost.min(1, keepdims=True)))
        belief /= belief.sum(1, keepdims=True)
        two = np.sort(cost, axis=1)[:, :2]
        near = two[:, 1] - two[:, 0] < doubt if cost.shape[1] > 1 else np.zeros(len(x), bool)
        return cost.argmin(1), belief.max(1).astype(np.float64), near


def fit(x: np.ndarray, language: list[str], ridge: float = 0.3) -> LanguageModel:
    """One ridge classifier per bit, fitted together."""
    languages = sorted(set(language))
    code = codewords(len(languages))
    of = np.array([languages.index(v) for v in language])
    target = code[of]
    share = np.bincount(of, minlength=len(languages))[of]
    even = np.sqrt(len(of) / (len(languages) * share))[:, None].astype(np.float32)
    scaled = x * even
    weights = scaled.T @ np.linalg.solve(scaled @ scaled.T + ridge * np.eye(len(x), dtype=np.float32), target * even)
    right = (np.sign(x @ weights) == target).astype(np.float32)
    trust = np.stack([right[of == k].mean(0) for k in range(len(languages))]) + 1e-3
    return LanguageModel(languages, code, weights, trust / trust.sum(1, keepdims=True))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 800) -> LanguageModel | None:
    """Fit on at most ``per_language`` texts of each language, the first by a hash of their key, one for each key.

    None if no row has both a language and a letter.
    """
    known = docs.select(F.col(key).alias("_key"), F.col(lang).cast("string").alias("_lang")).filter("_key is not null and _lang is not null").distinct()
    order = Window.partitionBy("_lang").orderBy(F.xxhash64("_key"), "_key")
    chosen = known.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language).drop("place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [trigrams(t).astype(np.float16).tobytes() if has_letter(t) else None for t in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(found, pa.binary())], names=["k", "lang", "x"])

    texts = docs.select(F.col(key).alias("_k"), F.col(lang).cast("string").alias("_l"), F.col(text).cast("string").alias("_text")).filter("_text is not null")
    # At most per_language rows for each language: small enough to send everywhere.
    rows = texts.join(F.broadcast(chosen), (F.col("_k") == F.col("_key")) & (F.col("_l") == F.col("_lang")))
    rows = rows.groupBy("_key", "_lang").agg(F.min_by("_text", F.xxhash64("_text")).alias("_text"))
    rows = rows.select(F.col("_key").cast("string").alias("k"), F.col("_lang").alias("lang"), "_text")
    found = rows.mapInArrow(run, "k string, lang string, x binary").filter("x is not null").toPandas().sort_values(["lang", "k", "x"])
    if found.empty:
        return None
    x = np.stack([np.frombuffer(v, np.float16) for v in found["x"]]).astype(np.float32)
    return fit(x, found["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, lang_pred, score (0 to 1) and ambiguous for every row.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything when nothing was learned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                b = batch.slice(k, 512)
                texts = b.column(1).to_pylist()
                langs, belief, near = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
                known = [i for i, t in enumerate(texts) if model and has_letter(t)]
                if known:
                    best, belief[known], near[known] = model.predict(np.stack([trigrams(texts[i]) for i in known]))
                    for i, at in zip(known, best.tolist()):
                        langs[i] = model.languages[at]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.array(langs, pa.string()), pa.array(belief), pa.array(near)],
                    names=["key", "lang_pred", "score", "ambiguous"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, lang_pred string, score double, ambiguous boolean").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a known one."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = identify(docs, train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
