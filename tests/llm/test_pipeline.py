from __future__ import annotations

import os

import corpus_pipeline


def test_stages_pass_on_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root)
        assert docs.dtypes == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    mixed = corpus_pipeline.mix_sources(spark, docs, root)
    assert mixed.dtypes == columns and mixed.filter("n_chars != length(text)").count() == 0


def test_near_copies_with_missing_and_shared_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcde"]
    a, b, c, d, e = texts
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (5, f"{c} more"), (None, e), (9, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(None, a), (None, b), (5, f"{c} more"), (7, d), (9, e)]))


def test_ids_come_with_their_text(spark):
    docs = spark.createDataFrame([(1, "en", "web", "Two  words,\nthen more."), (2, "en", "web", "")], "doc_id long, lang string, source string, text string")
    out = {r.doc_id: (r.decoded, r.n_tokens > 0) for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert out == {1: ("Two  words,\nthen more.", True), 2: ("", False)}


def test_whole_run(spark, data_dir):
    out = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert out.filter("n_tokens > 0").count() == out.count() > 50
