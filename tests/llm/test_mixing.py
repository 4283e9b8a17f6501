from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import mixing


def expected_targets(sizes: dict) -> dict:
    """Share the total by weight and hand on the excess, round by round."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    target, full, due = dict.fromkeys(names, 0.0), set(), float(sum(sizes.values()))
    while True:
        open_ = [s for s in names if s not in full]
        share = due / sum(weight[s] for s in open_)
        above = [s for s in open_ if share * weight[s] >= 3 * sizes[s]]
        for s in above:
            target[s] = 3.0 * sizes[s]
            due -= target[s]
            full.add(s)
        if not above:
            return target | {s: share * weight[s] for s in open_}


@pytest.fixture(scope="module")
def corpus(spark):
    rows, doc = [], 0
    for source, docs, size in [("a", 3, 4), ("b", 400, 90), ("é", 50, 700), (None, 7, 333), ("B", 2, 40_000), ("empty", 2, 0), ("z", 1, 1)]:
        for i in range(docs):
            rows.append((doc, source, " ".join(f"{doc}.{j}" for j in range(size + i % 3 * (size > 1))), 1))
            doc += 1
    rows += [(doc, "a", None, 1), (doc + 1, "a", " \n ", 1)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, block int").repartition(5)


def test_targets_and_taken_words(spark, corpus, tmp_path):
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.source_mix(spark, str(tmp_path)).collect()
    source = {r.doc_id: r.source for r in corpus.collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 3 * r["size"]
    assert len(got) == len(source)
    for s, want in expected_targets(sizes).items():
        assert target[s] == pytest.approx(want)
        assert abs(taken[s] - want) <= 1
    assert sorted(got) == sorted(mixing.source_mix(spark, str(tmp_path)).collect())


def test_spans_take_every_word_equally_often(corpus):
    spans, _ = mixing.mix_spans(corpus, block_words=50)
    times = defaultdict(Counter)
    for r in spans.collect():
        times[r.doc_id].update(range(r.first_word, r.first_word + r.n_words))
    for r in corpus.filter("source = 'B'").collect():
        seen = [times[r.doc_id][i] for i in range(len(r.text.split()))]
        assert max(seen) - min(seen) <= 1


def test_mixed_documents_hold_the_taken_words(corpus):
    out = mixing.mixed_documents(corpus, block_words=64)
    assert out.columns == corpus.columns
    spans, _ = mixing.mix_spans(corpus, block_words=64)
    want = {r[0]: r[1] for r in spans.groupBy("doc_id").agg(F.sum("n_words")).collect()}
    got = Counter()
    for r in out.collect():
        got[r.doc_id] += len(r.text.split())
        assert all(w.split(".")[0] == str(r.doc_id) for w in r.text.split())
    assert got == want


def test_permutation(spark):
    for n in (1, 2, 7, 1000):
        place = mixing.permuted(F.col("id"), F.lit(n), F.lit(3), F.lit("k"))
        assert sorted(r[0] for r in spark.range(n).select(place).collect()) == list(range(n))


def test_empty_table(corpus):
    spans, sized = mixing.mix_spans(corpus.limit(0))
    assert spans.count() == 0 and sized.count() == 0


def test_rows_with_shared_or_missing_ids_are_taken_whole(spark):
    texts = [(1, "a b c"), (1, "a b c"), (1, "d e"), (None, "f g"), (2, "h"), (3, None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id long, text string, source string")
    assert sorted(str(tuple(r)) for r in mixing.mixed_documents(docs).select("doc_id", "text").collect()) == sorted(map(str, texts[:5]))


def test_shard_counts_fill_every_slot_once(spark):
    asked = spark.createDataFrame([("a", 9000), ("b", 150_000), ("c", 1)], "source_key string, slots long")
    shards = 40
    counts = defaultdict(list)
    for r in mixing.shard_counts(asked, shards, seed=5).collect():
        assert 0 <= r.shard < shards
        counts[r.source_key].append((r.first_slot, r.shard_slots, r.shard))
    for source, slots in (("a", 9000), ("b", 150_000), ("c", 1)):
        at = 0
        for first, taken, _ in sorted(counts[source]):
            assert first == at
            at += taken
        assert at == slots
    # The counts scatter around an equal share as multinomial draws do.
    share = 150_000 / shards
    spread = sum((taken - share) ** 2 for _, taken, _ in counts["b"]) / share
    assert 15 < spread < 75


def test_shards_lie_together_in_mixed_order(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 64)
    spans, _ = mixing.mix_spans(corpus, block_words=64)
    assert spans.select("shard").distinct().count() > 5
    at = {(r.doc_id, r.pass_no): (r[2], r[3]) for r in spans.groupBy("doc_id", "pass_no").agg(F.min(F.struct("shard", "place")).alias("at")).select("doc_id", "pass_no", "at.*").collect()}
    order = {}
    for (doc, _), place in at.items():
        order.setdefault(doc, []).append(place)
    rows = mixing.mixed_documents(corpus, block_words=64).withColumn("task", F.spark_partition_id()).collect()
    once = [(r.task, order[r.doc_id][0]) for r in rows if len(order[r.doc_id]) == 1]
    assert once == sorted(once)
    where = defaultdict(set)
    for task, (shard, _) in once:
        where[shard].add(task)
    assert all(len(tasks) == 1 for tasks in where.values())


def test_any_column_names(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 7, 8)], "doc_id long, text string, source string, _taken_id int, _spans int")
    assert [tuple(r) for r in mixing.mixed_documents(docs).collect()] == [(1, "a b", "s", 7, 8)]
