"""Removal of lines that repeat an earlier line of the corpus, or all but one word of it.

Lines are compared as word sequences. Equal ones are grouped, whatever their
length. Longer lines are also compared with those that differ in one word. Two lines lie within one edit (a word
changed, added or left out) exactly if leaving out one word at the same place
makes them equal, or leaving out one word of the longer gives the shorter. Each
line therefore emits all its variants with one word left out, as hashed keys, and
equal keys are joined; the place of the missing word verifies the distance.

Within one edit, two lines also agree on their first or on their last half. Only
lines that share a half with another line emit variants, and only with words of
the other half left out, which keeps their number small without losing a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import staged
from tessera.llm.words import Words, hash_bytes, hash_words, line_offsets, mix, slices, text_bytes
from tessera.session import read_table

#: Shorter lines go only if an equal one came before: with one word changed, they often match by chance.
MIN_WORDS = 8


#: Lines that share a half are marked in a bitmap of this many bits. It has a fixed
#: size (4 MB); a mark that other lines share costs time, never a repeat.
MARK_BITS = 25


def marked(lines: DataFrame) -> np.ndarray:
    """A bitmap, in 64-bit pieces, of the first ``MARK_BITS`` bits of each hash in ``line``."""
    mark = F.shiftrightunsigned("line", 64 - MARK_BITS)
    bit = F.expr("shiftleft(1L, cast(mark % 64 as int))")
    found = lines.select(mark.alias("mark")).groupBy(F.expr("cast(mark div 64 as int)").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (MARK_BITS - 6), dtype=np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def _is_marked(marks: np.ndarray, line: np.ndarray) -> np.ndarray:
    mark = line >> np.uint64(64 - MARK_BITS)
    return (marks[mark >> np.uint64(6)] >> (mark & np.uint64(63)) & np.uint64(1)).astype(bool)


def half_keys(words: Words, start: np.ndarray, stop: np.ndarray) -> list[np.ndarray]:
    """Keys of which two lines within one edit share at least one.

    A line has its own first and last half, and those that a line one word shorter
    would have in its place.
    """
    keys = []
    for shorter in (0, 1):
        size = stop - start - shorter
        half = size // 2
        for side, (a, b) in enumerate(((start, start + half), (stop - (size - half), stop))):
            keys.append(mix(words.runs(a, b) + (2 * size + side).astype(np.uint64)))
    return keys


def _longs(values: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64), pa.int64(), mask=missing)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``gone``, the numbers of its lines that repeat an earlier one.

    Lines are ordered by ``doc_id``, then by place. Rows that share a ``doc_id`` are told
    apart and ordered by the hash of their text; those that share both stay alike. Of equal lines the first is
    considered; it goes too if a line within one edit of it appeared earlier, both
    of ``min_words`` or more. Lines without a word stay.
    ``docs`` has a whole number ``doc_id`` and ``text``. Rows without ``doc_id`` have no
    place in that order and are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").filter("doc_id is not null")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            raw, offsets = text_bytes(batch.column("text"))
            cuts, text, number = line_offsets(raw, offsets)
            words = hash_bytes(raw, cuts)
            written = np.flatnonzero(words.counts())
            start, stop = words.first[written], words.first[written + 1]
            own = [batch.column(c).to_numpy(zero_copy_only=False)[text[written]] for c in ("doc_id", "text_hash")]
            columns = [_longs(c) for c in (words.runs(start, stop), *own, number[written])]
            short = stop - start < min_words
            halves = [_longs(k, short) for k in half_keys(words, start, stop)]
            yield pa.RecordBatch.from_arrays([*columns, *halves], names)

    keys = ["key1", "key2", "key3", "key4"]
    place = ["doc_id", "text_hash", "line_no"]
    names = ["line", *place, *keys]
    lines = staged(docs.mapInArrow(scan, ", ".join(f"{c} long" for c in names)), "lines")
    distinct = staged(
        lines.groupBy("line").agg(
            F.min(F.struct(*place)).alias("first"), F.count("*").alias("times"), *(F.any_value(k).alias(k) for k in keys)
        ),
        "lines-distinct",
    )
    # Short lines have no keys.
    halves = distinct.filter("key1 is not null").select("line", F.posexplode(F.array(*keys)).alias("side", "key"))
    # No line has a key twice, so a key that occurs again is another line's.
    common = halves.groupBy("key").count().filter("count > 1").select("key")
    # Which halves a line shares: 1 for the first, 2 for the last, 3 for both.
    near = halves.join(common, "key", "left_semi").groupBy("line").agg(F.bit_or(F.col("side") % 2 + 1).alias("sides"))
    asked = staged(distinct.join(near, "line").select("line", "first.*", "sides"), "lines-asked")
    marks = docs.sparkSession.sparkContext.broadcast(marked(asked))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The marked lines as texts of their own, so that no whole document has to travel."""
        for batch in slices(batches, "text"):
            raw, offsets = text_bytes(batch.column("text"))
            cuts, text, number = line_offsets(raw, offsets)
            words = hash_bytes(raw, cuts)
            line = words.runs(words.first[:-1], words.first[1:])
            chosen = np.flatnonzero((words.counts() >= min_words) & _is_marked(marks.value, line))
            ids = [batch.column(c).to_numpy(zero_copy_only=False)[text[chosen]] for c in ("doc_id", "text_hash")]
            own = pa.array([raw[a:b].tobytes() for a, b in zip(cuts[chosen], cuts[chosen + 1])], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*(_longs(c) for c in (line[chosen], *ids, number[chosen])), own], ["line", *place, "text"])

    def vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each asked line as it is (place -1) and with each word left out that an edit may concern."""
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"))
            sides, *known = (batch.column(c).to_numpy() for c in ("sides", "line", *place))
            start, stop = words.first[:-1], words.first[1:]
            of, out, variant = words.without_each(start, stop)
            size = (stop - start)[of]
            open_ = ((sides[of] & 1 > 0) & (out >= (size - 1) // 2)) | ((sides[of] & 2 > 0) & (out <= size // 2))
            of, out, variant = of[open_], out[open_], variant[open_]
            of = np.concatenate([np.arange(len(start)), of])
            columns = [np.concatenate([words.runs(start, stop), variant]), np.concatenate([np.full(len(start), -1), out]), *(k[of] for k in known)]
            yield pa.RecordBatch.from_arrays([_longs(c) for c in columns], ["variant", "place", "line", *place])

    picked = docs.mapInArrow(pick, "line long, doc_id long, text_hash long, line_no long, text string").join(asked, ["line", *place])
    variants = picked.mapInArrow(vary, "variant long, place long, line long, doc_id long, text_hash long, line_no long")
    variants = staged(variants.select("variant", "place", "line", F.struct(*place).alias("first")), "line-variants")
    # Per variant and place its earliest line. A whole line meets every place, others only their own.
    earliest = variants.groupBy("variant", "place").agg(F.min("first").alias("earliest"), F.count("*").alias("lines"))
    meets = earliest.groupBy("variant").agg(
        F.min(F.when(F.col("place") < 0, F.col("earliest"))).alias("whole"),
        F.min(F.when(F.col("place") >= 0, F.col("earliest"))).alias("cut"),
        F.sum("lines").alias("lines"),
    )
    meets = meets.filter("lines > 1").drop("lines")
    same_place = earliest.filter("lines > 1 and place >= 0").drop("lines")
    late = (
        variants.join(meets, "variant")
        .filter(F.when(F.col("place") < 0, F.col("cut")).otherwise(F.col("whole")) < F.col("first"))
        .select("line")
        .union(variants.join(same_place, ["variant", "place"]).filter("earliest < first").select("line"))
        .distinct()
        .withColumn("late", F.lit(True))
    )
    gone = distinct.select("line", "first", "times").join(late, "line", "left").filter("times > 1 or late").drop("times")
    return (
        lines.select("line", *place)
        .join(gone, "line")
        .filter(F.col("late").isNotNull() | (F.struct(*place) != F.col("first")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.col("line_no").cast("int")).alias("gone"))
    )


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``text`` freed of repeated lines, and ``n_lines`` and ``n_removed``.

    Columns of the last two names are replaced. Texts without such lines, null ones
    (no lines) and those without ``doc_id`` stay as they are.
    """
    held = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    # Names of our own that no column has.
    mark = "_" * max(map(len, held))
    gone_lines, of_id, of_text = (mark + name for name in ("gone", "id", "text"))
    gone = repeated_lines(docs, min_words).toDF(of_id, of_text, gone_lines)
    lines = F.split("text", "\n", -1)
    kept = F.get(
        F.transform(
            F.array(lines),
            lambda x: F.array_join(
                F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), gone_lines), lambda i: F.get(x, i)), "\n"
            ),
        ),
        F.lit(0),
    )
    return (
        docs.select(*held)
        .join(gone, (F.col("doc_id").cast("long") == F.col(of_id)) & (F.xxhash64("text") == F.col(of_text)), "left")
        .withColumn("n_lines", F.coalesce(F.length("text") - F.length(F.translate("text", "\n", "")) + 1, F.lit(0)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size(gone_lines), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col(gone_lines).isNull(), F.col("text")).otherwise(kept))
        .select(*held, "n_lines", "n_removed")
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text without lines that repeat an earlier one, and how many lines it had and lost."""
    return without_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
