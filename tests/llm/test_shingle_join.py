from __future__ import annotations

import os
import random
import re

from tessera.llm import shingle_join as s


def by_definition(texts, percent=80):
    def own(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()

    sets = {i: own(t) for i, t in texts.items()}
    where = {}
    for i, x in sets.items():
        for shingle in x:
            where.setdefault(shingle, []).append(i)
    near = {i: {i} for i in texts}
    for i, x in sets.items():
        for j in {j for shingle in x for j in where[shingle]}:
            both = len(x & sets[j])
            if 100 * both >= percent * (len(x) + len(sets[j]) - both):
                near[i].add(j)
    least, changed = {i: i for i in texts}, True
    while changed:
        now = {i: min(least[j] for j in near[i]) for i in texts}
        changed, least = now != least, now
    return {i: (len(sets[i]), least[i]) for i in texts}


def test_components_match_the_definition(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = ["", None, " \n", "One two", "one TWO", "a b c d", "a b c d e", "a b c d e f", "É b c d e", "é b c d e", "x " * 5000]
    passage = rng.choices(vocabulary, k=60)
    for group in range(14):
        base = rng.choices(vocabulary, k=rng.choice([7, 30, 120, 600]))
        for copy in range(rng.choice([1, 2, 9, 60])):
            own = list(base)
            for _ in range(rng.randrange(0, max(2, len(own) // 35))):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            texts.append(" ".join(own + (passage if copy % 4 == 3 else [])))
    texts += [texts[40]] * 20 + [" ".join(passage)] * 3
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(i, texts[k], 1.5) for i, k in enumerate(order)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n double").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in s.similar_documents(docs).collect()}
    assert got == by_definition({i: t for i, t, _ in rows})


def test_table_of_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in s.near_duplicate_documents(spark, root).collect()}
    assert got == by_definition(texts)


def test_empty_table(spark):
    assert s.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
