from __future__ import annotations

import re
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    """Counts by definition, one text at a time."""
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    times = Counter(windows)
    covered = {j for i, x in enumerate(windows) if times[x] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def has_style(text):
    """The style rules by definition."""
    n, chars, symbols, repeated, _ = expected(text)
    lines = sum(1 for x in text.split("\n") if WORD.search(x))
    kinds = [unicodedata.category(c) for c in text]
    capitals, letters = kinds.count("Lu"), sum(k[0] == "L" for k in kinds)
    return (
        10 * symbols <= n and 3 <= chars / max(n, 1) <= 10 and 10 * repeated <= 3 * lines
        and 10 * capitals <= 3 * chars and 2 * letters >= chars
    )


PLAIN = "The quick brown fox jumps over the lazy dog while seven quiet owls watch from an old barn roof."
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e", "a b c d e f a b c d e", "x " * 40, PLAIN, PLAIN + "\n" + PLAIN,
    "é è # $ <b>\x0bnew\x0cpage", "same line\n\nsame line\nother\n same line", "a b a b a b a b a b c",
    "\U0001f600 " * 7 + PLAIN, " ".join(f"w{i % 61}" for i in range(30_000)), "solid" * 9000, PLAIN,
    PLAIN.upper(), PLAIN + " # * $", PLAIN.replace(" ", " 12345 "), "\n".join([PLAIN, "a line", "a line", "a line"]),
]


def test_counts_match_their_definition(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: r for r in q.document_quality(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        want = expected(text)
        failed = want[0] < 10 or 100 * want[4] > 20 * want[0]
        assert tuple(got[i][1:6]) == want, text and text[:60]
        assert got[i].base_failed == failed
        assert got[i].kept == (not failed and has_style(text)), text and text[:60]
    assert got[7].kept and got[15].kept


def test_filter_keeps_columns_and_order_of_rules_does_not_matter(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, tokens int")
    kept = q.keep_good_documents(docs)
    assert kept.columns == docs.columns
    rules = q.BASE_RULES + q.STYLE_RULES
    verdicts = docs.select(q.rejected(rules).alias("a"), q.rejected(rules[::-1]).alias("b"))
    assert verdicts.filter(F.col("a") != F.col("b")).count() == 0
    assert kept.count() == verdicts.filter("not a").count()
    assert q.keep_good_documents(docs.limit(0)).count() == 0


def test_rules_that_reject_more_for_their_cost_run_first(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    none = q.Rule("a_none", ("n_words",), lambda n: n < 0)
    costly = q.Rule("b_costly", ("windows",), lambda found: found["words"] == 30_000)
    most = q.Rule("c_most", ("n_words",), lambda n: n >= 0)
    assert [r.name for r in q.cascade_order(docs, [none, costly, most])][0] == "c_most"
    assert [r.name for r in q.cascade_order(docs, [none, most], counted=["n_words"])] == ["c_most", "a_none"]
    assert len(q.cascade_order(docs.limit(0), [none, most])) == 2
