"""The corpus pipeline over a small data folder."""

import os
import sys

import pyarrow as pa
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_stages_take_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    counts = [before]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] == counts[-2] > 0.5 * before
    assert docs.select("doc_id").distinct().count() == counts[-1]
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_stages_get_texts_in_small_batches(spark, tmp_path, monkeypatch):
    # Invented texts, one row per document.
    spark.range(3000).selectExpr("id doc_id", "concat('text ', id) text").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(spark, docs, data_dir):
        return docs.mapInArrow(lambda batches: (b.slice(0, 1).select(["doc_id"]).set_column(0, "doc_id", pa.array([b.num_rows])) for b in batches), "doc_id long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(found) == 3000 and max(found) <= 500
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
