"""Document quality rules, run as a cascade that stops at the first failed rule.

All rules are native column expressions over the text. A null text counts as
empty. The order of the cascade only changes its speed, never its verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window that is looked up for repetition.
WINDOW = 5
#: The longest text that the sample for the order of rules may hold.
SAMPLE_CHARS = 20_000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_chars(text: Column) -> Column:
    """Code points outside white space."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")).cast("long")


def symbol_count(text: Column) -> Column:
    filled = F.coalesce(text, F.lit(""))
    return (F.length(filled) - F.length(F.regexp_replace(filled, SYMBOLS, ""))).cast("long")


def written_lines(text: Column) -> Column:
    """The lines of the text that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: x.rlike(WORD))


def repeated_lines(lines: Column) -> Column:
    """How many of the lines equal an earlier one."""
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a five-word window that the text holds twice or more.

    Windows are compared by a 64-bit hash within one text. Only texts in which
    some window repeats pay for sorting their windows.
    """

    def of_windows(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            bind(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), of_sorted)
        )

    def of_sorted(ordered: Column) -> Column:
        def shared(x: Column, i: Column) -> Column:
            beside = [F.get(ordered, i + step)["h"] == x["h"] for step in (-1, 1)]
            return F.coalesce(beside[0], F.lit(False)) | F.coalesce(beside[1], F.lit(False))

        starts = F.sort_array(F.transform(F.filter(ordered, shared), lambda x: x["i"]))
        none = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            starts,
            none,
            lambda seen, at: F.struct(
                (seen["covered"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("covered"), at.alias("last")
            ),
            lambda seen: seen["covered"],
        )

    def windows(hashes: Column) -> Column:
        # The sequence is built only where it has at least one window.
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + step) for step in range(WINDOW)]))

    of_text = bind(F.transform(tokens, lambda x: F.xxhash64(x)), lambda hashes: bind(windows(hashes), of_windows))
    return F.when(F.size(tokens) <= WINDOW, F.lit(0)).otherwise(of_text).cast("long")


#: What rules look at, each as a function of the text.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(words(text)).cast("long"),
    "word_chars": word_chars,
    "n_symbols": symbol_count,
    "lines": lambda text: bind(
        written_lines(text), lambda x: F.struct(F.size(x).alias("written"), repeated_lines(x).alias("repeated"))
    ),
    "windows": lambda text: bind(
        words(text), lambda x: F.struct(F.size(x).alias("words"), repeated_words(x).alias("repeated"))
    ),
    "capitals": lambda text: F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")),
    "letters": lambda text: F.length(F.regexp_replace(text, r"[^\p{L}]+", "")),
}


@dataclass(frozen=True)
class Rule:
    """A named test; ``fails`` maps the columns of its ``measures`` to a boolean."""

    name: str
    measures: tuple[str, ...]
    fails: Callable[..., Column]

    def test(self, text: Column, counted: Mapping[str, Column] = {}) -> Column:
        """The test of ``text``; measures in ``counted`` are taken from there."""
        return self.fails(*(counted[m] if m in counted else MEASURES[m](text) for m in self.measures))


def too_short(n_words: Column) -> Column:
    return n_words < 10


def too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > 20 * n_words


BASE_RULES = (
    Rule("short", ("n_words",), too_short),
    Rule("repeated_words", ("windows",), lambda found: too_repetitive(found["repeated"], found["words"])),
)

#: Symbols, not letters, carry the text; one character makes up most words;
#: most lines repeat; the text is shouted or bare of letters.
STYLE_RULES = (
    Rule("symbols", ("n_symbols", "n_words"), lambda symbols, n_words: 10 * symbols > n_words),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, n_words: bind(chars / F.greatest(n_words, F.lit(1)), lambda x: (x < 3) | (x > 10)),
    ),
    Rule("repeated_lines", ("lines",), lambda lines: 10 * lines["repeated"] > 3 * lines["written"]),
    Rule("capitals", ("capitals", "word_chars"), lambda capitals, chars: 10 * capitals > 3 * chars),
    Rule("letters", ("letters", "word_chars"), lambda letters, chars: 2 * letters < chars),
)


def cascade_order(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text", counted: Sequence[str] = (), sample_rows: int = 1000
) -> list[Rule]:
    """The rules by texts rejected per second, both measured on a small sample.

    The sample decides only which rule runs first. It is fetched from as few splits of
    ``docs`` as hold ``sample_rows`` rows, without a shuffle; texts of over
    ``SAMPLE_CHARS`` are left out of it. ``counted`` names measures that cost nothing,
    as the caller has them already.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    fetched = docs.select(F.when(F.length(value) <= SAMPLE_CHARS, value).alias("text")).limit(sample_rows).collect()
    sample = docs.sparkSession.createDataFrame([row for row in fetched if row.text is not None], "text string")
    sample = sample.withColumns({m: MEASURES[m](F.col("text")) for m in counted}).persist()
    known = {m: F.col(m) for m in counted}

    def timed(test: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(test)).first()[0]
        return time.perf_counter() - began, rejected

    try:
        timed(F.length("text") < 0)  # fills the cache
        floor, _ = timed(F.length("text") < 0)
        rate = {}
        for rule in rules:
            seconds, rejected = timed(rule.test(F.col("text"), known))
            rate[rule.name] = rejected / max(seconds - floor, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: (-rate[rule.name], rule.name))


def rejected(rules: Sequence[Rule], text: str = "text", counted: Mapping[str, Column] = {}) -> Column:
    """True if any rule fails; a later rule is computed only if all before it pass."""
    filled = F.coalesce(F.col(text), F.lit(""))
    verdict = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        verdict = verdict.when(rule.test(filled, counted), F.lit(True))
    return verdict.otherwise(F.lit(False))


def keep_good_documents(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The rows whose text passes every rule, columns unchanged.

    Empty and null texts fail as too short; repeated rows are judged alike.
    """
    return docs.filter(~rejected(cascade_order(docs, rules, text), text))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its word, symbol and repetition counts and whether it is kept.

    Texts under ten words or with over a fifth of their words in repeated
    windows fail outright (``base_failed``); the rest pass through the style rules.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    measures = ("n_words", "word_chars", "n_symbols", "lines")
    style = rejected(cascade_order(docs, STYLE_RULES, counted=measures), counted={m: F.col(m) for m in measures})
    counted = docs.withColumn("tokens", words(F.col("text"))).select(
        "doc_id",
        "text",
        F.size("tokens").cast("long").alias("n_words"),
        *(MEASURES[m](F.col("text")).alias(m) for m in measures[1:]),
        repeated_words(F.col("tokens")).alias("n_repeat_words"),
    )
    failed = too_short(F.col("n_words")) | too_repetitive(F.col("n_repeat_words"), F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", F.col("lines.repeated").alias("n_dup_lines"), "n_repeat_words",
        failed.alias("base_failed"),
        F.when(failed, F.lit(False)).otherwise(~style).alias("kept"),
    )
