"""Personal data and licence notices against plain Python versions on invented texts."""

import re

import pytest
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import UPPER
from quarry.llm.licenses import PHRASES, find_licenses
from quarry.llm.personal_data import KINDS, find_personal_data, mask_personal_data

FOLD = str.maketrans(UPPER, UPPER.lower())

# All addresses and numbers are made up for the test.
TEXTS = {
    1: "write to jo.do@mail.example.com, or a@b.c_x@d.e now; x@y fails. é@é.é",
    2: "from 10.0.0.1 and 999.1.2.3.4 1.2.3 01.002.3.255 1.2.3.4.5.6.7.8",
    3: "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 378282246310005",
    4: "call +1 (743) 555-3824. or +49 30 123456 or +12 or +1 5",
    5: None,
    6: "",
    7: "ü" * 20 + " +1 (743) 555-3824, 4111111111111111 😀 z@z.zz",
    8: "a" * 50_000 + "1" * 50_000 + "@" + "b." * 20_000,
    **{100 + k: f"my badge number user{k}@mail.example.com ok" for k in range(9)},
    200: "my badge number QX-99817 ok",
    201: "another story 2024-99817 ok",
}


def luhn(d):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0


def plain_spans(text):
    n = lambda m: re.sub("[^0-9]", "", m[0])
    forms = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(n(m)) <= 19 and luhn(n(m))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(n(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (f, ok) in enumerate(forms) for m in re.finditer(f, text or "") if ok(m))


def test_fixed_forms_and_learned_identifiers(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in TEXTS.items()], "doc_id bigint, text string, base string")
    got = {r.doc_id: r for r in find_personal_data(docs.repartition(5)).collect()}
    assert got.keys() == TEXTS.keys()
    for k, text in TEXTS.items():
        if k != 8:  # the plain form takes too long on runs of this length
            assert [tuple(s) for s in got[k].base] == plain_spans(text), text
    assert [tuple(s) for s in got[8].base] == [(0, 0, 140_000)]
    learned = {k: [tuple(s) for s in r.spans if s not in r.base] for k, r in got.items()}
    at = TEXTS[200].index("QX")
    assert {k: v for k, v in learned.items() if v} == {200: [(at, KINDS.index("id"), at + 8)]}


def test_texts_full_of_numbers(spark):
    """More matches than are walked at a time, in the order of the text."""
    text = " ".join(f"{k}.0.0.{k % 300} é" for k in range(100, 2100))
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert [tuple(s) for s in find_personal_data(docs).first().base] == plain_spans(text)
    masked = text
    for start, kind, end in reversed(plain_spans(text)):
        masked = f"{masked[:start]}[{KINDS[kind].upper()}]{masked[end:]}"
    assert mask_personal_data(docs).first().text == masked


def test_masked_texts(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in TEXTS.items()] + [(None, "a@b.cc", "y")], "doc_id bigint, text string, spans string")
    got = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert got[1] == "write to [EMAIL], or [EMAIL][EMAIL] now; x@y fails. é@é.é"
    assert got[7] == "ü" * 20 + " [PHONE], [CARD] 😀 [EMAIL]"
    assert got[5] is None and got[6] == "" and got[201] == TEXTS[201]


def plain_licenses(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    at = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + p.count(" ") + 1] == p.split()]
    places = [k for k, _ in at]
    return len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))


LICENSED = {
    1: "All rights reserved. CC-BY, cc by! General Public License; all Rights: reserved",
    2: "Éa released under the MIT license.",
    3: "Licensed under the Apache License, Version 2.0. occ by cc byx",
    4: None,
    5: " ..! ",
    6: "permission slips are granted under the bridge; the mit license of version 2",
    7: "CC BY cc by " * 3000,
    8: "ÀÉ٣ ½ word",
    **{100 + k: f"the plain story {k} of this work under the sun" for k in range(60)},
}


def test_licenses(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in LICENSED.items()], "doc_id bigint, text string, labels string")
    got = {r.doc_id: r for r in find_licenses(docs.repartition(5)).collect()}
    for k, text in LICENSED.items():
        r = got[k]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_licenses(text), text
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
    assert [got[k].labels for k in (2, 3, 4, 5, 100)] == ["mit", "apache-2.0", "", "", ""]


@pytest.mark.parametrize("job", [find_licenses, find_personal_data, mask_personal_data])
def test_no_rows_and_repeated_rows(spark, job):
    docs = spark.createDataFrame([(1, "a@b.cc"), (1, "a@b.cc"), (None, None)], "doc_id bigint, text string")
    assert job(docs).count() == 3
    assert job(docs.filter(F.lit(False))).count() == 0
