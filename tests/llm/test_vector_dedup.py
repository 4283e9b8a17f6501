from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import vector_dedup as v
from tessera.llm.graph import connected_components


def by_definition(rows, threshold):
    """Links by comparing all pairs, components by spreading the smallest id."""

    def sound(x):
        return x is not None and len(x) and all(c is not None and np.isfinite(c) for c in x) and any(x)

    ids = [r[0] for r in rows]
    links = {i: set() for i in ids}
    for i, x, a in rows:
        for j, y, b in rows:
            if i < j and a == b is not None and sound(x) and sound(y) and len(x) == len(y):
                x_, y_ = np.array(x, float), np.array(y, float)
                if x_ @ y_ / (np.linalg.norm(x_) * np.linalg.norm(y_)) >= threshold:
                    links[i].add(j)
                    links[j].add(i)
    least, changed = {i: i for i in ids}, True
    while changed:
        changed = False
        for i in ids:
            low = min([least[i], *(least[j] for j in links[i])])
            changed |= low < least[i]
            least[i] = low
    return {i: (len(links[i]), least[i], least[i] == i) for i in ids}


@pytest.mark.parametrize("tile_rows", [1024, 20])
def test_links_match_all_pairs(spark, tile_rows):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 16))
    rows = []
    for i in range(230):
        x = base[i % 12] * rng.uniform(0.1, 9) + rng.normal(size=16) * rng.choice([0, 0.1, 0.3])
        rows.append((1000 - i, [float(np.float32(c)) for c in x], int(i % 3 and 1)))
    rows += [(2000 + i, rows[3][1], rows[3][2]) for i in range(30)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows += [(3000 + i, x, 1) for i, x in enumerate(odd)] + [(4000, rows[0][1], None), (4001, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got = {r.vec_id: tuple(r)[1:] for r in v.link_vectors(table, tile_rows=tile_rows).collect()}
    assert got == by_definition(rows, v.THRESHOLD)


def test_pairs_near_the_threshold_are_exact():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 64))
    y = x[:200] + rng.normal(size=(200, 64)) * 0.2
    unit = [a / np.linalg.norm(a, axis=1)[:, None] for a in (x, y)]
    want = np.argwhere(unit[0] @ unit[1].T >= 0.98)
    got = np.stack(v.close_pairs(x, y, 0.98), axis=1)
    assert 20 < len(want) < 200
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_huge_and_tiny_numbers_and_missing_ids(spark):
    rows = [(1, [3.0, 0.1]), (2, [3e-200, 0.0]), (3, [3e200, 1e199]), (4, [-1e-300, 1e-300]), (None, [3.0, 0.1]), (None, [0.5, 2.0])]
    table = spark.createDataFrame([(i, x, 1) for i, x in rows], "vec_id long, embedding array<double>, label int")
    got = v.link_vectors(table).collect()
    assert {tuple(r) for r in got if r.vec_id} == {(1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (4, 0, 4, True)}
    assert {tuple(r) for r in got if not r.vec_id} == {(None, 3, 1, False), (None, 0, None, True)}


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert v.link_vectors(table).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 600)] + [(7, 7), (9, 8), (8, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 141)} | {i: 500 for i in range(500, 600)} | {8: 8, 9: 8}
    assert got == want
