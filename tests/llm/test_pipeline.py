"""Stages from raw documents to packed sequences, on documents made up for the
tests."""

import numpy as np

import corpus_pipeline


def test_rows_with_equal_or_missing_ids_stay(spark, tmp_path):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("aeilmnorst"), 5)) for _ in range(500)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(30)]
    ids = [None, *range(1, 30)]
    rows = [(i, t, "en", "a", len(t), f"own {t}", "w", "r") for i, t in zip([*ids, 7], [*texts, texts[7]], strict=True)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row_id string, n_words string, removed string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(1, 30)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "stage")
    kept = docs.collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert all((r.row_id, r.n_words, r.removed) == (f"own {r.text}", "w", "r") for r in kept)
    tokens = corpus_pipeline.packed(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} == set(ids)
