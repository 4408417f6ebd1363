"""Text quality and language on held-out texts, and on odd rows. All texts are made up for the test."""

import random

import numpy as np
import pytest

from quarry.llm import language_id, quality

SYLLABLES = {"en": "the th ing er and on ou ly", "de": "der sch ung en ß ei äu ch", "fr": "les eau é oi ç re qu ê", "es": "los ción ñ ado í que ar ez"}


def prose(rng, lang, n=60):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    out = []
    for k in range(900):
        lang = rng.choice(list(SYLLABLES))
        good = k % 5 > 0
        text = prose(rng, lang) if good else " ".join([prose(rng, lang, 1).upper() + "!!"] * rng.randint(20, 60))
        out.append((k, text, lang if good else None, int(good)))
    return out


ODD = [(10_000, None, None, 1), (10_001, "", "en", 1), (10_002, "12 !! \n\t", None, 1), (None, "the thing and the other", None, 1), (5, "the thing", "en", 1), (10_003, "word " * 100_000, None, 1)]


def test_good_texts_score_higher(spark, rows):
    docs = spark.createDataFrame(rows + ODD, "doc_id bigint, text string, lang string, score int")
    train, held = docs.filter("doc_id % 3 != 0"), docs
    model = quality.train(train, train.filter("score = 1 and doc_id < 500").select("doc_id"))
    assert 0.6 < model.prior < 0.95
    got = [(r.doc_id, r.score) for r in quality.score(held, model).collect()]
    assert len(got) == len(rows) + len(ODD) and all(0 <= s <= 1 for _, s in got)
    good = {k: g for k, _, _, g in rows if k % 3 == 0}
    by = {g: [s for k, s in got if good.get(k) == g] for g in (0, 1)}
    assert np.mean([a > b for a in by[1] for b in by[0]]) > 0.95
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(s >= quality.KEEP_FROM for _, s in got)


def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows[:10], "doc_id bigint, text string, lang string, good int")
    model = quality.train(docs, docs.limit(0))
    assert {r.score for r in quality.score(docs, model).collect()} == {0.5}
    assert quality.score(docs.limit(0), model).collect() == []
    none = language_id.train(docs.selectExpr("doc_id", "text", "cast(null as string) as lang"))
    assert {r.lang_pred for r in language_id.identify(docs, none).collect()} == {"und"}


def test_languages_of_held_out_texts(spark, rows):
    docs = spark.createDataFrame(rows + ODD, "doc_id bigint, text string, lang string, score int")
    model = language_id.train(docs.filter("doc_id % 3 != 0"))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    known = {k: lang for k, _, lang, _ in rows if lang and k % 3 == 0}
    assert np.mean([got[k].lang_pred == lang for k, lang in known.items()]) > 0.97
    assert [(got[k].lang_pred, got[k].score) for k in (10_000, 10_001, 10_002)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in got.values())


@pytest.mark.parametrize("n", [1, 2, 4, 7, 12, 40])
def test_codewords_differ(n):
    code = language_id.codewords(n)
    apart = [(code[a] != code[b]).sum() for a in range(n) for b in range(a)]
    assert code.shape[0] == n and min(apart, default=1) >= (1 if n < 3 else 2)


def test_one_key_on_many_rows_keeps_the_samples_small(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(k if k % 3 else 0, t, lang) for k, t, lang, _ in rows], "doc_id bigint, text string, lang string")
    sizes = []
    monkeypatch.setattr(language_id, "fit", lambda x, langs: sizes.append(max(map(langs.count, langs))))
    monkeypatch.setattr(quality, "fit", lambda good, others: sizes.extend((len(good), len(others))))
    language_id.train(docs, per_language=1000)
    language_id.train(docs.withColumn("doc_id", docs.doc_id % 3), per_language=2)
    quality.train(docs, docs.select("doc_id"), sample=1000)
    distinct = docs.select("doc_id").distinct().count()
    assert sizes[0] < 250 and sizes[1:] == [2, distinct, distinct]
