from __future__ import annotations

import os
import zlib

import numpy as np

from tessera.llm import quality_classifier as q
from tessera.llm.boosted_trees import Forest, fit


def test_forest_learns_an_interaction_and_walks_its_splits():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(4000, 5))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    forest = fit(rows[:3000], labels[:3000])
    assert ((forest.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95

    def one(row):
        total = forest.base
        for f, t, leaf in zip(forest.features, forest.thresholds, forest.leaves):
            at = 0
            while at < len(f):
                at = 2 * at + 1 + int(row[f[at]] > t[at])
            total += leaf[at - len(f)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(forest.probability(rows[:50]), [one(x) for x in rows[:50]])


def test_no_rows_one_class_and_equal_rows():
    assert fit(np.zeros((0, 3)), np.zeros(0)).probability(np.zeros((2, 3))).tolist() == [0.5, 0.5]
    assert fit(np.ones((50, 3)), np.ones(50)).probability(np.ones((1, 3)))[0] > 0.9


def test_statistics_of_odd_texts():
    for text in (None, "", " \n ", "a", "é" * 9999, "x\x00y", "!! " * 500):
        got = q.statistics(text)
        assert len(got) == len(q.STATISTICS) and np.isfinite(got).all()


def test_held_out_documents_are_told_apart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = {r.doc_id: r for r in q.document_scores(spark, root).collect()}
    assert len(got) == spark.read.parquet(f"{root}/documents.parquet").count()
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    tested = [r for i, r in got.items() if r.held_out and quality.get(i) is not None]
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    good = np.array([r.score for r in tested if quality[r.doc_id] == 1])
    bad = np.array([r.score for r in tested if quality[r.doc_id] == 0])
    ranked = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    right = np.mean([r.predicted == quality[r.doc_id] for r in tested])
    print("area under the curve", ranked, "accuracy", right, len(tested))
    assert ranked > 0.9 and right > 0.95


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, None, 3), (2, "a b", 4)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int")
    forest = q.train(docs, labels, "quality")
    assert isinstance(forest, Forest)
    assert [r.score for r in q.score(docs, forest).collect()] == [0.5, 0.5]
