"""Mix document sources to target weights, word by word.

The words of each source form one long line, cut into blocks of fixed length.
A source gets as many block slots as its target asks for. Random draws decide how many
of them each output shard takes, so a shard's source counts are multinomial while each
source's total stays exact. The shards take a source's slots in turn, a pseudorandom
permutation per source and pass turns slots into block numbers, and a join on these
finds the documents.
All of it is native column work, and the same seed always gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.quality_rules import words
from tessera.llm.staging import staged
from tessera.session import read_table

WEIGHTS = (5, 2, 1)
#: No source, and so no document, is taken more often than this.
MAX_PASSES = 3
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
#: Documents per bucket when word positions are added up; slots per generated run.
BUCKET_DOCS = 4096
RUN_SLOTS = 65_536
_ROUNDS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Per source: ``source_size``, ``n_docs`` and ``target`` words.

    Sources sorted by code point, null last, take the weights in turn and share
    the corpus total by them. A target stops at ``max_passes`` times the source's
    size; what is cut off goes to the others by weight, until none is above.
    Sorting by the total at which a source would reach its limit lets running
    sums settle this in one pass over the sources.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source_key") == "", "source_key")
    by_limit = Window.orderBy("full_at", "source_key")
    until_here = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limits = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", (max_passes * F.col("source_size")).cast("double"))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    left = F.sum("source_size").over(everything) - F.sum("limit").over(until_here) + F.col("limit")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(until_here) + F.col("weight")
    return (
        limits.withColumn("level", left / weight_left)
        .withColumn("open_level", F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "source_key", "level")))
        .withColumn("level", F.min("open_level").over(everything)["level"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source_key", "source_size", "n_docs", "target")
    )


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 .. size - 1 named by ``key``.

    Each round pairs every place with a mirror image and swaps the two or not by
    a hash of the pair, which permutes a range of any size.
    """

    def swap(place: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - place, size)
        chosen = F.xxhash64(*key, turn, F.greatest(place, mirror)).bitwiseAND(F.lit(1)) == 1
        return F.when(chosen, mirror).otherwise(place)

    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), index.cast("long"), swap)


def shard_counts(asked: DataFrame, shards: int, seed: int) -> DataFrame:
    """How many ``slots`` of each source every shard takes, and the first of them.

    One draw per slot picks a shard; draws are generated in runs and counted, so that a
    large source is spread over tasks. Returns ``source_key``, ``shard``, ``shard_slots``
    and ``first_slot``.
    """
    draw = F.xxhash64(F.lit(seed), F.lit("shard"), F.col("source_key"), F.col("draw"))
    counts = (
        asked.select("source_key", "slots", F.explode(F.expr(f"sequence(0, (slots - 1) div {RUN_SLOTS})")).alias("run"))
        .repartition("source_key", "run")
        .select("source_key", F.explode(F.expr(f"sequence(run * {RUN_SLOTS}, least(slots, (run + 1) * {RUN_SLOTS}) - 1)")).alias("draw"))
        .groupBy("source_key", F.pmod(draw, F.lit(shards)).alias("shard"))
        .agg(F.count("*").alias("shard_slots"))
    )
    earlier = Window.partitionBy("source_key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("first_slot", F.coalesce(F.sum("shard_slots").over(earlier), F.lit(0)))


def mix_spans(docs: DataFrame, text: str = "text", seed: int = 7, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix as word spans, and the sized documents it was drawn from.

    ``docs`` has ``doc_id`` and ``source``; a null source is one of its own. Spans
    have ``doc_id``, ``shard``, ``place`` (order inside the shard), ``pass_no``,
    ``first_word`` and ``n_words``. Documents have ``doc_id``, ``size``,
    ``source_size`` and ``target``. Documents without words are never taken.
    Rows that share a ``doc_id`` are drawn separately but reported under that id.
    """
    sized = staged(
        docs.select(
            "doc_id",
            F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"),
            F.size(words(F.col(text))).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col("doc_id"), F.col(text)).alias("draw"),
        ),
        "mix-sizes",
    )
    sources = staged(source_targets(sized), "mix-sources")
    n_docs, total = sources.agg(F.sum("n_docs"), F.sum("source_size")).first()
    buckets = -(-(n_docs or 0) // BUCKET_DOCS) or 1
    shards = -(-(total or 0) // (block_words * SHARD_BLOCKS)) or 1

    # Where each document starts in its source: sums per bucket, then inside it.
    placed = sized.filter("size > 0").withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    bucket_start = F.sum("words").over(Window.partitionBy("source_key").orderBy("bucket")) - F.col("words")
    starts = placed.groupBy("source_key", "bucket").agg(F.sum("size").alias("words")).select(
        "source_key", "bucket", bucket_start.alias("bucket_start")
    )
    inside = Window.partitionBy("source_key", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        placed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, ["source_key", "bucket"])
        .withColumn("start", F.col("bucket_start") + F.col("before"))
        .withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
        .select("source_key", "block", "doc_id", "start", "size")
    )

    asked = (
        sources.filter("source_size > 0")
        .withColumn("due", F.round("target").cast("long"))
        .withColumn("blocks", F.expr(f"(source_size + {block_words} - 1) div {block_words}"))
        .withColumn("rest", F.expr("due % source_size"))
        .withColumn("slots", F.expr(f"due div source_size * blocks + (rest + {block_words} - 1) div {block_words}"))
        .filter("slots > 0")
    )
    slots = (
        asked.join(shard_counts(asked, shards, seed), "source_key")
        .withColumn("slot", F.explode(F.expr("sequence(first_slot, first_slot + shard_slots - 1)")))
        .withColumn("pass_no", F.expr("slot div blocks"))
        .withColumn("turn", F.expr("slot % blocks"))
        .withColumn("whole", F.expr(f"source_size div {block_words}"))
        .withColumn("in_pass", F.expr("if(pass_no < due div source_size, source_size, rest)"))
    )
    order = permuted(F.col("turn"), F.greatest("whole", F.lit(1)), F.lit(seed), F.col("source_key"), F.col("pass_no"))
    slots = slots.select(
        "source_key",
        "pass_no",
        # The last, shorter block keeps its place at the end of a pass.
        F.when(F.col("turn") < F.col("whole"), order).otherwise(F.col("turn")).alias("block"),
        F.least(F.lit(block_words), F.col("in_pass") - F.col("turn") * block_words).alias("take"),
        "shard",
        F.xxhash64(F.lit(seed), F.lit("place"), F.col("source_key"), F.col("slot")).alias("place"),
    )
    low = F.greatest("start", F.col("block") * block_words)
    high = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("take"))
    spans = (
        slots.join(pieces, ["source_key", "block"])
        .withColumn("low", low)
        .withColumn("n_words", high - F.col("low"))
        .filter("n_words > 0")
        .select("doc_id", "shard", "place", "pass_no", (F.col("low") - F.col("start")).alias("first_word"), "n_words")
    )
    return spans, sized.join(sources, "source_key").select("doc_id", "size", "source_size", "target")


def mixed_documents(docs: DataFrame, seed: int = 7, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents: ``docs`` with one row for each pass that takes words of it.

    ``text`` holds the words taken in that pass with the white space after them,
    and ``n_chars``, if there is one, its length. Rows that share a ``doc_id``, or
    have none, are taken whole and together. Each shard's rows lie together in their mixed
    order; a document in several shards goes to the first.
    """
    # Names of our own that no column has.
    mark = "_" * max(map(len, docs.columns))
    taken_id, taken_spans, taken_at = (mark + name for name in ("id", "spans", "at"))
    spans, sized = mix_spans(docs, seed=seed, block_words=block_words)
    taken = spans.groupBy("doc_id", "pass_no").agg(
        F.sum("n_words").alias("_taken"), F.min(F.struct("shard", "place")).alias("_at"), F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_spans")
    )
    # Ids that only one row has; the spans of others do not say which row they are from.
    single = sized.filter("doc_id is not null").groupBy("doc_id").agg(F.max("size").alias("size"), F.count("*").alias("rows")).filter("rows = 1")
    taken = taken.join(single, "doc_id", "left").select(
        F.col("doc_id").alias(taken_id), F.when(F.col("_taken") < F.col("size"), F.col("_spans")).alias(taken_spans), F.col("_at").alias(taken_at)
    )
    pieces = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.get(
        F.transform(
            F.array(pieces),
            lambda w: F.array_join(
                F.flatten(F.transform(taken_spans, lambda s: F.slice(w, s["first_word"].cast("int") + 1, s["n_words"].cast("int")))), ""
            ),
        ),
        F.lit(0),
    )
    out = docs.join(taken, F.col("doc_id").eqNullSafe(F.col(taken_id))).withColumn("text", F.when(F.col(taken_spans).isNull(), F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.repartition(F.col(taken_at)["shard"]).sortWithinPartitions(taken_at).select(*docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size and source's size and target in words, and the words the mix takes."""
    spans, sized = mix_spans(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    taken = spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return sized.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
