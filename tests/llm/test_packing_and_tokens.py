"""Encoding against the tokenizers library, and packing as an exact round trip."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from quarry.llm.bpe import WordEncoder, encode_documents, encoding_digests, vocabulary_path
from quarry.llm.packing import END_OF_DOCUMENT, pack

tokenizers = pytest.importorskip("tokenizers")
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")

# Invented texts with the characters that tokenizers treat specially.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "Don't we'll: 3.14 €5!",
    "a<|endoftext|>b<|startoftext|>",
    "x" * 3000,
    "aaaa aaa aa a",
    "日本語のテキスト naïve İstanbul ΑΣ",
    "\x1ca\x1d b\x85c\xa0d",
    "é ́x é",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(vocabulary_path())


def texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("aabcehinorst'E") for _ in range(rng.randint(1, 14))) for _ in range(5000)]
    signs = "".join(chr(rng.choice([rng.randint(1, 0x250), rng.randint(0x300, 0x3FF), 32])) for _ in range(4000))
    return [*ODD_TEXTS, " ".join(words), signs]


@pytest.mark.parametrize("speculate", [True, False])
def test_same_ids_as_the_library(library, speculate):
    enc = WordEncoder(vocabulary_path(), speculate, memo_size=500)
    got = [ids.tolist() for ids in enc.encode(texts(), together=1000)]
    want = [e.ids for e in library.encode_batch([t or "" for t in texts()], add_special_tokens=False)]
    assert got == want


def test_encoded_rows(spark, library):
    rows = [(k, t, "x") for k, t in enumerate(ODD_TEXTS)] + [(None, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    got = sorted(map(tuple, encode_documents(docs).collect()), key=repr)
    want = [(k, e.ids, library.decode(e.ids, skip_special_tokens=False)) for k, t, _ in rows for e in [library.encode(t or "", add_special_tokens=False)]]
    assert got == sorted(want, key=repr)
    digests = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in encoding_digests(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert digests == {(k, len(i), sha(" ".join(map(str, i))), sha(d)) for k, i, d in want}


def check_pieces(pieces, documents, length):
    """Every id lies in one piece and every place of a sequence holds one id, without gaps."""
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert by_doc.keys() == documents.keys()
    for k, ids in documents.items():
        at = 0
        for p in sorted(by_doc[k], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for row in by_sequence.values():
        at = 0
        for p in sorted(row, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at <= length
    return len(by_sequence)


def test_packing_is_a_round_trip(spark, library):
    rng = random.Random(2)
    texts = {k: " ".join(rng.choices(["the", "and", "house", "ran."], k=rng.choice([0, 3, 40, 90, 700]))) for k in range(400)}
    texts |= {400: None, 401: "", 402: "word " * 5000}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id bigint, text string, length int")
    documents = {
        k: library.encode(t or "", add_special_tokens=False).ids + [END_OF_DOCUMENT] for k, t in texts.items()
    }
    pieces = pack(docs.repartition(40), length=256, open_sequences=4).collect()
    sequences = check_pieces(pieces, documents, 256)
    assert sequences * 256 <= 1.1 * sum(map(len, documents.values())) + 256


def test_packing_nothing(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack(docs).collect() == []
