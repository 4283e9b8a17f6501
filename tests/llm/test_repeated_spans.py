from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

from pyspark import cloudpickle

from tessera.llm import repeated_spans
from tessera.llm.repeated_spans import remove_repeated_spans


def by_definition(texts, window=35):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    starts = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    out = {}
    for doc, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if starts[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[doc] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept if gone else None)
    return out


def found(docs, **how):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.kept) for r in remove_repeated_spans(docs, **how).collect()}


def test_removed_words_match_the_definition(spark):
    rng = random.Random(8)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(n) for n in (34, 35, 36, 50, 90, 400)]
    texts = [None, "", " \t\n", "x " * 34, "y " * 35, "z " * 36, "q " * 3000, "a b c " * 40, "É" * 5000]
    for i in range(90):
        parts = [fresh(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            own = rng.choice(passages)
            start = rng.randrange(len(own))
            parts += [own if rng.random() < 0.5 else own[start : start + rng.randrange(20, 120)], fresh(rng.choice([0, 1, 40]))]
        texts.append(rng.choice([" ", "\n", "  \x0b"]).join(sum(parts, [])))
    base = fresh(300)
    for i in range(40):
        own = list(base)
        own[rng.randrange(300)] = "edit"
        texts.append(" ".join(own))
    texts += [texts[20]] * 6
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(6)
    assert found(docs) == by_definition({i: t for i, t, _ in rows})
    assert found(docs, window=4) == by_definition({i: t for i, t, _ in rows}, 4)


def test_table_of_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    assert found(docs) == by_definition({r.doc_id: r.text for r in docs.collect()})


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == {}


def test_missing_and_shared_ids(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(None, passage), (None, None), (1, "a b"), (1, f"{passage} end"), (2, f"start {passage}")]
    got = remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 0, 0), (0, 40, 40), (1, 2, 0), (1, 41, 40), (2, 41, 40)]


def test_equal_hashes_of_different_words_remove_nothing(spark, monkeypatch):
    # With this hash, words that differ in case only collide.
    careless = repeated_spans.hash_words
    monkeypatch.setattr(repeated_spans, "hash_words", lambda texts: careless(texts, lower=True))
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage), (2, passage.upper()), (3, passage.upper()), (4, passage.replace("w1", "W1"))], "doc_id long, text string")
    cloudpickle.register_pickle_by_value(repeated_spans)
    try:
        got = found(docs)
        different = found(docs.filter("doc_id != 3"))
    finally:
        cloudpickle.unregister_pickle_by_value(repeated_spans)
    assert {doc: row[1] for doc, row in got.items()} == {1: 0, 2: 60, 3: 60, 4: 0}
    assert {doc: row[1] for doc, row in different.items()} == {1: 0, 2: 0, 4: 0}
