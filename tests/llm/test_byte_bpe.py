"""Byte-level encoding gives the library's ids, and decoding gives every text back."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from quarry.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.ByteEncoder(byte_bpe.rank_path()).ranks
    return tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(5)
    signs = ["'", "'", "s", "t", "r", "e", "v", "l", "l", "m", "d", "S", " ", " ", "\n", "\t", " ", "　", "\x1c", "7", "½", "é", "中", "😀", "!", "́", "Ᲊ"]
    yield from ["", " ", "  ", "\n", " \n a", "a  ", "it's we'll they've I'm 's''s 'lll 'rest", "x" * 5000, "ab" * 3000, " " * 3000 + "a", "<|endoftext|>"]
    for n in (2, 3, 5, 8, 40):
        for _ in range(600):
            yield "".join(rng.choices(signs, k=n))


def test_ids_equal_the_library(library):
    texts = list(odd_texts())
    enc = byte_bpe.ByteEncoder(byte_bpe.rank_path(), memo_characters=2000)
    for together in (1, 500, 1 << 21):
        for text, ids in zip(texts, enc.encode(texts, together), strict=True):
            assert ids.tolist() == library.encode_ordinary(text), repr(text)
            assert enc.decode(ids, enc.offsets(ids)) == text.encode()


def test_rows_and_slices(spark, library):
    rows = [(1, "Some words, année 2024!", "x"), (1, "Some words, année 2024!", "x"), (None, "a b", "y"), (3, None, None), (4, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    encoded = byte_bpe.encode_documents(docs)
    got = encoded.collect()
    assert sorted((str(r.doc_id), r.ids) for r in got) == sorted((str(k), library.encode_ordinary(t or "")) for k, t, _ in rows)
    back = byte_bpe.decode_documents(encoded).collect()
    assert sorted((str(r.doc_id), r.text) for r in back) == sorted((str(k), t or "") for k, t, _ in rows)
    tail = encoded.filter("doc_id = 1").selectExpr("doc_id", "slice(ids, 3, 100) ids", "slice(offsets, 3, 100) offsets")
    assert {r.text for r in byte_bpe.decode_documents(tail).collect()} == {", année 2024!"}
    assert byte_bpe.encode_documents(docs.limit(0)).count() == 0


def test_every_document(spark, small_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    got = byte_bpe.document_encoding(spark, small_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
