"""Word phrases that occur together more often than their parts suggest, per language.

Counts are kept as stripes: each prefix of words owns a counter of the words that come
next. Adding up equal entries of all tasks merges the stripes. An entry is the count of a
phrase, and so of the prefix that this phrase is for longer ones; single words, the stripe
of the empty prefix, are counted by themselves.

A phrase is no more frequent than any part of it. So words are counted first, then pairs
of frequent words, and so on; stripes are made of what turned out frequent. For this,
phrases are counted by hash and looked up in bitmaps of a fixed size. Phrases that share
a hash or a bit only cost time: the stripes hold the words themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import staged
from tessera.llm.words import hash_words, mix, slices, text_bytes
from tessera.session import read_table

MIN_COUNT = 30
MAX_WORDS = 4
TOP_PHRASES = 2000
#: A phrase goes if a longer one around it has at least this share, in percent, of its count.
ABSORBED = 80
UNKNOWN_LANGUAGE = "und"
#: Bytes of text whose stripes are counted together in memory. Arrays over their words take many times that room.
SLICE_BYTES = 1 << 21
MARK_BITS = 27
#: Bits of the hashes by which longer phrases are counted; fewer take less room on the way.
COUNTED_BITS = 40
#: Each language's phrases are ranked in so many groups before the best of them meet.
RANK_GROUPS = 256

_PIECE_ENDS = np.zeros(256, dtype=bool)
_PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _PIECE_ENDS.copy()
_APART[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Coded:
    """The words of a batch as numbers: equal numbers mean the same word of the same language.

    ``piece`` tells which piece of which text each word is in. Word w of language l is
    ``words[word[w]]`` of ``langs[lang[w]]``, and ``hashes`` has a hash for each number.
    """

    number: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    lang: np.ndarray
    words: pa.Array
    langs: pa.Array
    hashes: np.ndarray


def coded_words(batch: pa.RecordBatch) -> Coded:
    """Cut the column ``text`` into lower-cased words and number the distinct ones exactly."""
    raw, offsets = text_bytes(batch.column("text"))
    solid = ~_APART[raw]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(raw)]
    begins[cuts] = solid[cuts]
    starts = np.flatnonzero(begins)
    text = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(_PIECE_ENDS[raw]), starts) + text
    letters = _LOWER[raw[solid]]
    at = np.append(np.flatnonzero(begins[solid]), len(letters)).astype(np.int64)
    spelled = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(letters)).dictionary_encode()
    langs = batch.column("lang").dictionary_encode()
    pair = langs.indices.to_numpy()[text].astype(np.int64) * (len(spelled.dictionary) + 1) + spelled.indices.to_numpy()
    distinct, number = np.unique(pair, return_inverse=True)
    lang, word = np.divmod(distinct, len(spelled.dictionary) + 1)
    hashes = _phrase_hash(hash_words(spelled.dictionary).hashes[word], _language_hash(langs.dictionary)[lang])
    return Coded(number, piece, word, lang, spelled.dictionary, langs.dictionary, hashes)


def _language_hash(langs: pa.Array) -> np.ndarray:
    return np.array([zlib.crc32(lang.encode()) for lang in langs.to_pylist()], dtype=np.uint64)


def _phrase_hash(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    return mix(mix(first) + then)


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap, in 64-bit pieces, of the first ``MARK_BITS`` bits of each value of the column ``hash``."""
    mark = F.shiftrightunsigned("hash", 64 - MARK_BITS)
    bit = F.expr("shiftleft(1L, cast(mark % 64 as int))")
    found = hashes.select(mark.alias("mark")).groupBy(F.expr("cast(mark div 64 as int)").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (MARK_BITS - 6), dtype=np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    mark = hashes >> np.uint64(64 - (len(bitmap) * 64).bit_length() + 1)
    return (bitmap[mark >> np.uint64(6)] >> (mark & np.uint64(63)) & np.uint64(1)).astype(bool)


def _batches(docs: DataFrame, scan, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            yield from scan(coded_words(batch))

    return docs.mapInArrow(run, schema)


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``hash`` and ``n``: the stripe of the empty prefix."""

    def scan(coded: Coded) -> Iterator[pa.RecordBatch]:
        n = np.bincount(coded.number, minlength=len(coded.word))
        columns = [coded.langs.take(pa.array(coded.lang)), coded.words.take(pa.array(coded.word)).cast(pa.string()), pa.array(coded.hashes.view(np.int64)), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "hash", "n"])

    return _batches(docs, scan, "lang string, word string, hash long, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def _common_windows(coded: Coded, marks: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Where phrases that may be frequent begin.

    ``marks`` has a bitmap of the frequent phrases of each length from one word on.
    Returns their places for each length, then the places and hashes of the phrases that
    are a word longer and have frequent phrases at both ends.
    """
    total = len(coded.number)
    own = coded.hashes[coded.number]
    at, hashes, places = np.arange(total), own, []
    for size, bitmap in enumerate(marks, 1):
        found = _marked(bitmap, hashes)
        at, hashes = at[found], hashes[found]
        places.append(at)
        common = np.zeros(total + 1, dtype=bool)
        common[at] = True
        longer = common[at + 1]
        at, hashes = at[longer], hashes[longer]
        inside = np.flatnonzero(at + size < total)
        inside = inside[coded.piece[at[inside] + size] == coded.piece[at[inside]]]
        at = at[inside]
        hashes = _phrase_hash(hashes[inside], own[at + size])
    return places, at, hashes


def stripes(docs: DataFrame, counts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``lang``, ``prefix``, ``next`` and ``n``: how often the word ``next`` follows the words ``prefix``.

    Words that make a phrase which cannot reach ``min_count`` are left out. The counts of
    all phrases of two to ``max_words`` words that reach it are complete. ``counts`` has
    the words and their ``n``.
    """
    context = docs.sparkSession.sparkContext
    marks = [context.broadcast(_bitmap(counts.filter(F.col("n") >= min_count)))]

    def count_longer(coded: Coded) -> Iterator[pa.RecordBatch]:
        hashes = _common_windows(coded, [mark.value for mark in known])[2]
        hashes, n = np.unique(hashes >> rest << rest, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    rest = np.uint64(64 - COUNTED_BITS)
    for _ in range(1, max_words):
        known = list(marks)
        longer = _batches(docs, count_longer, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        marks.append(context.broadcast(_bitmap(longer.filter(F.col("n") >= min_count))))

    def count_next(coded: Coded) -> Iterator[pa.RecordBatch]:
        places, _, _ = _common_windows(coded, [mark.value for mark in marks])
        size = len(coded.word)
        spelled = coded.words.take(pa.array(coded.word)).cast(pa.string())
        at, prefix, lang, names = places[0], coded.number[places[0]], coded.lang, spelled
        for words_in_prefix, longer in enumerate(places[1:], 1):
            extended = np.zeros(len(coded.number), dtype=bool)
            extended[longer] = True
            extended = extended[at]
            at = at[extended]
            entry, phrase, n = np.unique(prefix[extended] * size + coded.number[at + words_in_prefix], return_inverse=True, return_counts=True)
            of, then = np.divmod(entry, size)
            # Entries are sorted by prefix, so each stripe is a run of them.
            own, begin = np.unique(of, return_index=True)
            ends = pa.array(np.append(begin, len(of)).astype(np.int32))
            next_words = spelled.take(pa.array(then))
            lists = [pa.ListArray.from_arrays(ends, values) for values in (next_words, pa.array(n))]
            yield pa.RecordBatch.from_arrays([coded.langs.take(pa.array(lang[own])), names.take(pa.array(own)), *lists], ["lang", "prefix", "next", "n"])

            # The extended phrases are the next length's prefixes.
            prefix, lang = phrase, lang[of]
            names = pc.binary_join_element_wise(names.take(pa.array(of)), next_words, " ")

    made = _batches(docs, count_next, "lang string, prefix string, next array<string>, n array<long>")
    entries = made.select("lang", "prefix", F.inline(F.arrays_zip("next", "n")))
    return entries.groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n"))


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP_PHRASES, absorbed: int = ABSORBED
) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``text`` and ``lang``; a missing language is ``und``. Words are lower-cased
    (A to Z); phrases do not cross ``. , ; : ! ?`` or line ends. A phrase of two to
    ``max_words`` words with ``a`` >= ``min_count`` occurrences is cut where
    score = floor(2000000 * a / (l + r)) is lowest, l and r being the counts of the two
    parts. It is left out if a longer phrase around it has ``absorbed`` percent of its
    occurrences. ``n`` is the number of words in the language. Null and empty texts add
    nothing, repeated rows count again.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    counts = staged(word_counts(docs), "phrase-words")
    merged = staged(stripes(docs, counts, min_count, max_words).filter(F.col("n") >= min_count), "phrase-stripes")
    found = (
        merged.select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), F.col("n").alias("a"))
        .withColumn("words", F.split("phrase", " "))
    )

    single = counts.filter(F.col("n") >= min_count).select("lang", F.col("word").alias("part"), F.col("n").alias("total"))
    totals = single.unionByName(found.select("lang", F.col("phrase").alias("part"), F.col("a").alias("total")))

    # An extension by one word is enough: it is at least as frequent as any longer one.
    shorter = F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))
    around = (
        found.filter(F.size("words") > 2)
        .select("lang", F.explode(shorter).alias("part"), "a")
        .groupBy("lang", F.array_join("part", " ").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    part = [F.array_join(F.expr(e), " ") for e in ("slice(words, 1, k)", "slice(words, k + 1, size(words) - k)")]
    cuts = found.withColumn("k", cut).select("lang", "phrase", "a", "k", part[0].alias("first"), part[1].alias("rest"))
    score = F.expr(f"cast(a as decimal(20, 0)) * {2_000_000} div (l + r)").alias("score")
    scored = (
        cuts.join(totals.select("lang", F.col("part").alias("first"), F.col("total").alias("l")), ["lang", "first"])
        .join(totals.select("lang", F.col("part").alias("rest"), F.col("total").alias("r")), ["lang", "rest"])
        .select("lang", "phrase", "a", "k", "l", "r", score)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("lowest"))
        .join(around, ["lang", "phrase"], "left")
        .filter(F.col("longer").isNull() | (F.col("longer").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * absorbed))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    )

    best = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    for keys in (["lang", group], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).filter(F.col("rank") <= top)
    words = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    return scored.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best phrases of each language in ``documents``."""
    return collocations(read_table(spark, root, "documents").select("lang", "text"))
