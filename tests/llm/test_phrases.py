from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter

import pyarrow as pa

from tessera.llm import phrases
from tessera.llm.words import slices

#: ASCII only: other letters keep their case.
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_count=30, top=2000, max_words=4):
    """All contiguous phrases counted one by one."""
    counts, total = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                own.update(zip(*(words[i:] for i in range(size))))
    out = []
    for lang, own in counts.items():
        wanted = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        absorbed = {
            q[i : i + size] for q, a in wanted.items() for size in range(2, len(q)) for i in range(len(q) - size + 1) if 100 * a >= 80 * own[q[i : i + size]]
        }
        best = []
        for p, a in wanted.items():
            if p not in absorbed:
                score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_documents_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, phrases.document_phrases(spark, root).collect())) == plain(docs)


# Made-up lines with repeats, ties, piece ends, white space of all kinds and a missing language.
ROWS = [
    ("en", "New York City, new york city; NEW YORK\tcity. Old York"), ("en", "a b c d a b c d a b c d"), ("en", None), ("en", ""),
    (None, "x y x y x y"), ("und", "x  y\nx\x0by x"), ("de", "É é É é É é"), ("fr", " . , ;"), ("en", "a b c d a b c d a b c d"), ("de", "x y z " * 2000),
]


def test_small_counts_and_few_places(spark):
    docs = spark.createDataFrame([(a, b, 1, "odd") for a, b in ROWS], "lang string, text string, n int, word string").repartition(3)
    for min_count, top, longest in ((1, 5, 4), (2, 100, 4), (3, 100, 2), (2, 100, 5)):
        got = phrases.collocations(docs, min_count=min_count, top=top, max_words=longest)
        assert sorted(map(tuple, got.collect())) == plain(ROWS, min_count, top, longest)


def test_full_bitmaps_change_nothing(spark, monkeypatch):
    """With a few bits only, every word and pair counts as frequent at first."""
    monkeypatch.setattr(phrases, "MARK_BITS", 7)
    docs = spark.createDataFrame(ROWS, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(docs, min_count=3).collect())) == plain(ROWS, 3)


def test_stripes_hold_phrases_only(spark):
    """No entries for places where a frequent word or phrase does not go on."""
    docs = spark.createDataFrame(ROWS, "lang string, text string").fillna("und", ["lang"])
    got = phrases.stripes(docs, phrases.word_counts(docs), 3, 3)
    assert got.count() > 0 and got.filter("next is null").count() == 0


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_large_batches_take_little_memory():
    """Made-up texts: the arrays over a slice's words stay small however large the batch is."""
    texts = [" ".join(f"w{(i * j) % 997}" for j in range(2000)) for i in range(1, 1601)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    tracemalloc.start()
    words = sum(len(phrases.coded_words(part).number) for part in slices([batch], "text", phrases.SLICE_BYTES))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 1600 * 2000 and peak < 64 << 20
