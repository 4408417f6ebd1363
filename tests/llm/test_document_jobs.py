"""The jobs over a data folder: their columns, one row per document, and what they promise of every row."""

import hashlib
import os
import zlib

import pytest

from quarry.llm import exact_dedup, html_wrappers, language_id, licenses, packing, personal_data, quality


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return {r.doc_id: r for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}


def rows(df, columns, documents):
    """The job's rows by document; it has the columns, and each document once."""
    assert set(columns) <= set(df.columns)
    found = df.collect()
    assert len(found) == len(documents) and {r.doc_id for r in found} == set(documents)
    return {r.doc_id: r for r in found}


def test_quality(spark, small_dir, documents):
    got = rows(quality.document_quality(spark, small_dir), ["held_out", "score", "predicted"], documents)
    for k, r in got.items():
        assert r.held_out == (zlib.crc32(str(k).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(small_dir, "labels.parquet")).collect()}
    held = [(got[k].predicted, q) for k, q in labels.items() if k in got and got[k].held_out and q is not None]
    assert sum(p == q for p, q in held) >= 0.8 * len(held)


def test_language(spark, small_dir, documents):
    got = rows(language_id.document_languages(spark, small_dir), ["held_out", "lang_pred", "score"], documents)
    known = {d.lang for d in documents.values()} - {None}
    held = []
    for k, r in got.items():
        text = documents[k].text
        assert r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (text is None or not any(c.isalpha() for c in text))
        assert r.lang_pred in known | {"und"}
        if r.held_out and documents[k].lang and r.lang_pred != "und":
            held.append(r.lang_pred == documents[k].lang)
    assert sum(held) >= 0.9 * len(held)


def test_exact_duplicates(spark, small_dir, documents):
    got = rows(exact_dedup.text_duplicates(spark, small_dir), ["keep_id", "group_size", "kept", "text_sha256"], documents)
    groups = {}
    lower = {c: c + 32 for c in range(65, 91)}
    for k, d in documents.items():
        groups.setdefault((d.text or "").translate(lower), []).append(k)
    for text, ids in groups.items():
        for k in ids:
            want = (max(ids), len(ids), k == max(ids), hashlib.sha256(text.encode()).hexdigest())
            assert (got[k].keep_id, got[k].group_size, got[k].kept, got[k].text_sha256) == want


def test_personal_data(spark, small_dir, documents):
    got = rows(personal_data.document_personal_data(spark, small_dir), ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"], documents)
    for r in got.values():
        spans = [s.split(":") for s in r.spans.split(",") if s]
        assert [int(a) for _, a, _ in spans] == sorted(int(a) for _, a, _ in spans)
        base = ",".join(":".join(s) for s in spans if s[0] != personal_data.LEARNED)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        counts = [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        assert counts == [r.n_email, r.n_ip, r.n_card, r.n_phone]


def test_licenses(spark, small_dir, documents):
    got = rows(licenses.document_licenses(spark, small_dir), ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"], documents)
    for r in got.values():
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
        assert (r.n_base == 0) == (r.first_word is None) == (r.last_word is None)


def test_packing(spark, small_dir, documents):
    pieces = packing.packed_documents(spark, small_dir).collect()
    of_document, of_sequence = {}, {}
    for r in pieces:
        of_document.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
        of_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert of_document.keys() == documents.keys()
    for parts, total in [(sorted(p), p[0][2]) for p in of_document.values()] + [(sorted(p), None) for p in of_sequence.values()]:
        at = 0
        for start, length, *_ in parts:
            assert start == at and length > 0
            at += length
        assert at == total if total is not None else at <= 2048


def test_pages(spark, small_dir):
    pages = spark.read.parquet(os.path.join(small_dir, "pages.parquet")).count()
    got = html_wrappers.page_articles(spark, small_dir).collect()
    assert len(got) == pages
    assert all(r.n_chars == len(r.text) and r.text == " ".join(r.text.split()) for r in got)
