"""The manifest equals trees built level by level in plain Python."""

import os
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from quarry.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root of the leaves, and of each leaf the siblings on its way up with its place among them."""
    proofs, nodes = [[] for _ in leaves], [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
        nodes = [(digest(*(d for d, _ in run)), [leaf for _, below in run for leaf in below]) for run in runs]
    return nodes[0][0], proofs


def record(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows):
    """Result rows by document, from (doc_id, source, lang, n_chars, text)."""
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, record(*r))):
        groups[r[1]].append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([record(*r) for r in groups[s]]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        subroot, proofs = trees[s]
        for r, proof in zip(groups[s], proofs):
            again = r
            if zlib.crc32(str(r[0]).encode()) % 2 == 0 and r[4] is not None:
                again = (*r[:4], r[4].replace("\n", ""))
            node = record(*again)
            for left, right in proof + top:
                node = digest(left, node, right)
            siblings = digest(*(left + right for left, right in proof + top))
            out.append((r[0], record(*r), subroot, root, siblings, node, node == root))
    return sorted(out, key=repr)


def test_every_document(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    rows = [(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in docs.collect()]
    got = merkle.document_manifest(spark, small_dir)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = sorted(map(tuple, got.collect()), key=repr)
    assert got == expected(rows)
    assert {r[-1] for r in got} == {True, False}


@pytest.mark.parametrize("sizes", [[1], [1, 1], [3, 4], [1, 9, 10, 27, 28, 82], [1] * 30, [200]])
def test_small_blocks(spark, sizes):
    rows = [(n, None if g == 2 else f"é{g}", None, g, f"text {n}") for g, size in enumerate(sizes) for n in range(size)]
    docs = spark.createDataFrame(rows[::-1], "doc_id int, source string, lang string, n_chars int, text string")
    leaves = docs.withColumn("leaf", merkle.record_digest(docs.columns))
    found = merkle.manifest(leaves, "source", ["doc_id"], block_levels=2)
    got = found.select("leaf", "subroot", "root", merkle.F.sha2(merkle.siblings(merkle.F.col("witness")), 256)).collect()
    assert sorted(map(tuple, got)) == sorted(r[1:5] for r in expected(rows))


def test_odd_rows(spark):
    """Repeated rows and keys, null keys and an empty table."""
    rows = [(1, "a", "x", 1, "t"), (1, "a", "x", 1, "t"), (1, "a", "x", 1, "u"), (None, "a", None, None, None), (None, None, "", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id int, source string, lang string, n_chars int, text string")
    leaves = docs.withColumn("leaf", merkle.record_digest(docs.columns))
    got = merkle.manifest(leaves, "source", ["doc_id"])
    assert sorted((r.leaf, r.subroot, r.root) for r in got.collect()) == sorted(r[1:4] for r in expected(rows))
    assert merkle.manifest(leaves.limit(0), "source", ["doc_id"]).count() == 0
