"""Exact duplicates against a dictionary of texts."""

from pyspark.sql import functions as F

from quarry.llm.exact_dedup import UPPER, drop_duplicates, duplicate_groups

FOLD = str.maketrans(UPPER, UPPER.lower())
ROWS = [
    (1, "The same", "a"),
    (2, "the SAME", "b"),
    (3, "ÉTÉ", None),
    (4, "été", None),
    (5, None, "c"),
    (6, "", "d"),
    (7, "x" * 200_000, "e"),
    (8, "X" * 200_000, "e"),
    (9, "alone", "e"),
    *((k, "copy", "hot") for k in range(100, 400)),
]


def expected():
    groups = {}
    for k, t, _ in ROWS:
        groups.setdefault((t or "").translate(FOLD), []).append(k)
    return {k: (max(ks), len(ks), k == max(ks)) for ks in groups.values() for k in ks}


def test_groups_of_equal_texts(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, digest string").repartition(7)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in duplicate_groups(docs).collect()}
    assert got == expected()
    assert {r.doc_id for r in drop_duplicates(docs).collect()} == {k for k, v in expected().items() if v[2]}


def test_texts_of_equal_digest_stay_apart(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, keep_id string").repartition(7)
    weak = duplicate_groups(docs, digest=lambda t: F.length(t) % 2).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in weak} == expected()
    strong = {r.doc_id: r.text_sha256 for r in duplicate_groups(docs).collect()}
    assert {r.doc_id: r.text_sha256 for r in weak} == strong


def test_repeated_and_null_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id bigint, text string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in duplicate_groups(docs).collect()), key=repr)
    assert got == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]
    assert duplicate_groups(docs.limit(0)).collect() == []


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a"), (1, "A"), (None, "a"), (None, "b"), (None, "B"), (1, "c"), (2, "c"), (2, "d"), (3, "d"), (4, None), (4, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, kept string").repartition(4)
    got = drop_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(((r.text or "").lower(), r.doc_id) for r in got.collect()) == [("", 4), ("a", 1), ("b", None), ("c", 2), ("d", 3)]
