from __future__ import annotations

import os
import random

from tessera.llm.line_dedup import without_repeated_lines


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def by_definition(texts, min_words=8):
    lines = {i: t.split("\n") if t is not None else [] for i, t in texts.items()}
    first = {}
    for i in sorted(lines):
        for k, line in enumerate(lines[i]):
            words = tuple(line.encode().split())
            if words:
                first.setdefault(words, (i, k))
    by_half = {}
    for w in (w for w in first if len(w) >= min_words):
        for n in (len(w), len(w) - 1):
            for key in ((n, 0, w[: n // 2]), (n, 1, w[len(w) - (n - n // 2) :])):
                by_half.setdefault(key, []).append(w)
    late = set()
    for group in by_half.values():
        group.sort(key=first.get)
        late.update(b for i, b in enumerate(group) if any(within_one_edit(a, b) and a != b for a in group[:i]))
    out = {}
    for i in lines:
        kept = []
        for k, line in enumerate(lines[i]):
            words = tuple(line.encode().split())
            if not words or (first[words] == (i, k) and words not in late):
                kept.append(line)
        out[i] = (None if texts[i] is None else "\n".join(kept), len(lines[i]), len(lines[i]) - len(kept))
    return out


def found(docs, **how):
    return {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in without_repeated_lines(docs, **how).collect()}


def test_halves_lose_no_pair():
    """The brute-force version above looks only at lines that share a half; all pairs say the same."""
    rng = random.Random(2)
    lines = [tuple(rng.choices("abc", k=rng.randrange(3, 7))) for _ in range(400)]
    for a in lines[:150]:
        for b in lines:
            if within_one_edit(a, b):
                keys = [{(n, 0, w[: n // 2]) for n in (len(w), len(w) - 1)} | {(n, 1, w[len(w) - (n - n // 2) :]) for n in (len(w), len(w) - 1)} for w in (a, b)]
                assert keys[0] & keys[1]


def test_lines_match_the_definition(spark):
    rng = random.Random(4)
    pool = [[f"w{rng.randrange(900)}" for _ in range(rng.randrange(1, 30))] for _ in range(60)] + [["a"] * 9, ["a"] * 10, list("abababab")]
    texts = [None, "", "\n\n", "a b c d e f g h", "a b c d e f g h\na b c d e f g h", "a b c d e f g\n" * 3, "é " * 4000]
    for _ in range(120):
        lines = []
        for _ in range(rng.randrange(7)):
            own = list(rng.choice(pool))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at, act = rng.randrange(len(own) + 1), rng.randrange(3)
                own[at : at + (act > 0)] = [] if act == 1 else [rng.choice("xyz")]
            lines.append(rng.choice([" ", "  ", "\t"]).join(own))
        texts.append("\n".join(lines))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string").repartition(5)
    assert found(docs) == by_definition(dict(enumerate(texts)))
    assert found(docs, min_words=2) == by_definition(dict(enumerate(texts)), 2)


def test_short_lines_go_only_as_exact_repeats(spark):
    rows = [(1, "All rights reserved.\n\nyes"), (2, "All  rights reserved.\nAll rights waived.\n\nyes\nno")]
    got = found(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got == {1: (rows[0][1], 3, 0), 2: ("All rights waived.\n\nno", 5, 2)}


def test_table_of_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    assert found(docs) == by_definition({r.doc_id: r.text for r in docs.collect()})


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == {}


def test_missing_and_shared_ids(spark):
    line = "one two three four five six seven eight nine"
    rows = [(None, line), (1, f"{line}\n{line}"), (1, f"{line}\n{line}"), (2, line), (None, None)]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(
        map(repr, [(None, line, 1, 0), (1, line, 2, 1), (1, line, 2, 1), (2, "", 1, 1), (None, None, 0, 0)])
    )


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    # Made-up rows: another row of the same id repeats a line at the place of a unique one.
    rows = [(1, "seen before", "x"), (2, "unique text here\nseen before", "y"), (2, "seen before\nmore of its own", "z"), (None, "seen before", "w")]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string, _gone string"))
    assert got.columns == ["doc_id", "text", "_gone", "n_lines", "n_removed"]
    assert {r[2]: (r.text, r.n_removed) for r in got.collect()} == {
        "x": ("seen before", 0), "y": ("unique text here", 1), "z": ("more of its own", 1), "w": ("seen before", 0),
    }
