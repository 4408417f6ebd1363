"""Ranked search equals scoring every document for every item."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def every_score(items, docs, k=10):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    total, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for d, c in counts:
            m = 100 - 90 + 90 * c.total() * total // length
            parts = (math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)))
            if (score := sum(parts)) > 0:
                scored.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_benchmark_items(spark, data_dir, folder):
    path = os.path.join(os.path.dirname(data_dir), folder)
    items, docs = (spark.read.parquet(f"{path}/{t}.parquet").collect() for t in ("benchmark", "documents"))
    got = lexical_search.benchmark_matches(spark, path)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == every_score([(r.item_id, r.text) for r in items], [(r.doc_id, r.text) for r in docs])


def test_many_ties_over_several_batches(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(4000)]
    docs = [(d, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 30])))) for d in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 12])))) for i in range(40)]
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 400)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    try:
        tables = spark.createDataFrame(items, "item_id int, text string"), spark.createDataFrame(docs, "doc_id int, text string")
        got = sorted(map(tuple, lexical_search.search(*tables).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == every_score(items, docs)


def test_blocks_are_skipped():
    """With a high score to reach, only part of the documents is scored."""
    rng = np.random.default_rng(1)
    # Documents of eight kinds, each with four strong words of its own and a weak one that all share.
    terms = np.column_stack([np.arange(4000)[:, None] % 8 * 4 + np.arange(4), np.full(4000, 32)])
    impacts = np.column_stack([rng.integers(500, 1000, (4000, 4)), rng.integers(1, 10, 4000)])
    item, weights = np.array([0, 1, 32]), np.full(33, 10)
    postings = lexical_search.Postings(np.full(4000, 5), terms.ravel(), impacts.ravel(), {t: item for t in item.tolist()})
    scores = np.where(np.isin(terms, item), impacts * 10, 0).sum(1)
    assert (scores > 0).all()
    docs, found = map(np.concatenate, zip(*postings.search(item, weights, 10, 1)))
    assert sorted(found)[-10:] == sorted(scores)[-10:]
    assert len(docs) == len(set(docs.tolist())) <= 500


def test_odd_rows(spark):
    """Nulls, texts without words, repeated rows and keys, clashing and extra columns, empty tables."""
    docs = spark.createDataFrame(
        [(2, "one Two", "x"), (2, "one Two", "x"), (1, "two ONE", "x"), (None, "one two", "x"), (5, None, "x"), (6, "-- ,", "x"), (7, "Éa one", "x")],
        "doc_id int, text string, item_id string",
    )
    items = spark.createDataFrame([(1, "one TWO two"), (1, "Éa"), (2, None), (3, "?"), (None, "two"), (4, "éa")], "item_id int, text string")
    got = [(r.item_id, r["rank"], r.doc_id) for r in lexical_search.search(items, docs).collect()]
    words = [(1, 1), (2, 2), (3, 2), (4, None)]
    want = [(1, r, d) for r, d in [*words, (5, 7)]] + [(1, 1, 7)] + [(None, r, d) for r, d in words]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert lexical_search.search(items.limit(0), docs).count() == 0
    assert lexical_search.search(items, docs.limit(0)).count() == 0
