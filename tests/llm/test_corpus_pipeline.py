"""The whole corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    line = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(12)) + "."
    rows = [(k, "\n".join(line() for _ in range(6)), "en", "s", 0) for k in range(60)]
    rows += [(100 + k, rows[k][1].replace("a", "a", 1) + " more.", "en", "s", 0) for k in range(5)] + [(200, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The document without text has nothing to pack.
    assert {r.doc_id for r in pieces} == {*range(60)}


def test_toxic_stage_without_labels_keeps_all(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text", 0.9), (2, None, 0.1)], "doc_id long, text string, score double")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect() == docs.collect()


def test_toxic_stage_passes_other_scores_on(spark, tmp_path):
    rows = [(k, f"{'vile' if k % 2 else 'kind'} words {k}", float(k)) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    spark.createDataFrame([(k, 1, k % 2) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.score) for r in kept] == [(k, float(k)) for k in range(0, 40, 2)]
