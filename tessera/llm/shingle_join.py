"""Near-duplicate documents: a set similarity join on word shingles.

A document is the set of its distinct five-word shingles. Two documents link if
their sets' Jaccard similarity reaches the threshold. Such sets share one of their
rarest shingles, so only a short, rare-first prefix of each set is joined. Length,
position and a bitmap bound on the rest of the sets discard pairs before anything
is compared, and each remaining pair is verified once on its full sets.

Equal sets are joined once for all their documents. Documents that share a prefix
shingle are first compared with one of them only; after that, pairs are made only
between groups that are still apart. So a group of near copies costs about as many
comparisons as it has members, and no link that joins two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.graph import connected_components
from tessera.llm.staging import staged
from tessera.llm.words import Words, hash_words, mix, slices
from tessera.session import read_table

SHINGLE_WORDS = 5
PERCENT = 80
#: Shingles are counted in this many buckets to tell rare from frequent ones. The
#: table has a fixed size (4 MB); a coarse count costs time, never a link.
COUNTER_BITS = 20
_BLOCKS = 64
_BITMAP_LONGS = 8


def shingles(words: Words) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    start, hashes = words.windows(SHINGLE_WORDS)
    cut = np.searchsorted(start, words.first)
    counts = words.counts()
    short = words.runs(words.first[:-1], words.first[1:])
    return [
        np.unique(hashes[cut[i] : cut[i + 1]]) if counts[i] >= SHINGLE_WORDS else short[i : i + min(counts[i], 1)]
        for i in range(len(counts))
    ]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many shingles of all documents fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in slices(batches, text):
            _, hashes = hash_words(batch.column(text), lower=True).windows(SHINGLE_WORDS)
            total += np.bincount(_bucket(hashes), minlength=len(total))
        yield blocks(dict(enumerate(total.reshape(_BLOCKS, -1))))

    def blocks(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.int32()), pa.array([x.tobytes() for x in held.values()], pa.binary())], ["block", "counts"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                held[block] = held.get(block, 0) + np.frombuffer(counts, dtype=np.int64)
        yield blocks(held)

    kind = "block int, counts binary"
    summed = docs.select(text).mapInArrow(count, kind).repartition(_BLOCKS, "block").mapInArrow(add, kind)
    table = {r.block: np.frombuffer(r.counts, dtype=np.int64) for r in summed.collect()}
    return np.concatenate([table.get(i, np.zeros((1 << COUNTER_BITS) // _BLOCKS, np.int64)) for i in range(_BLOCKS)])


def sketches(docs: DataFrame, percent: int, text: str = "text") -> DataFrame:
    """Per document: set size, two digests of the set, its rare-first prefix and a parity bitmap."""
    rarity = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sizes, digests, prefixes, bitmaps = [], [], [], []
            for own in shingles(hash_words(batch.column(text), lower=True)):
                n = len(own)
                first = n - -(-percent * n // 100) + 1 if n else 0
                rare = own[np.lexsort((own, rarity.value[_bucket(own)]))[:first]]
                other = mix(own)
                parity = np.bincount((other >> np.uint64(55)).astype(np.int64), minlength=64 * _BITMAP_LONGS) & 1
                sizes.append(n)
                digests.append((own.sum(dtype=np.uint64), other.sum(dtype=np.uint64)))
                prefixes.append(rare.view(np.int64))
                bitmaps.append(np.packbits(parity.astype(np.uint8)).view(np.int64))
            digest = np.array(digests, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                    pa.array(prefixes, pa.list_(pa.int64())), pa.array(bitmaps, pa.list_(pa.int64())),
                ],
                ["doc_id", "n", "digest", "digest2", "prefix", "bitmap"],
            )

    kind = "doc_id long, n long, digest long, digest2 long, prefix array<long>, bitmap array<long>"
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(run, kind)


def _may_link(percent: int, sizes: tuple[Column, Column], places: tuple[Column, Column]) -> Column:
    """Length and position filter: whether sets that first meet at these places can be similar enough."""
    (a, b), (i, j) = sizes, places
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * F.least(a - i, b - j) >= percent * (a + b))


def _bitmaps_agree(percent: int, sizes: tuple[Column, Column], bitmaps: tuple[Column, Column]) -> Column:
    """Suffix filter: sets differ in at least as many shingles as their parity bitmaps differ in bits."""
    a, b = sizes
    apart = sum(F.bit_count(bitmaps[0][i].bitwiseXOR(bitmaps[1][i])) for i in range(_BITMAP_LONGS))
    return (100 + percent) * (a + b - apart) >= 2 * percent * (a + b)


def verified(docs: DataFrame, pairs: DataFrame, percent: int, text: str = "text") -> DataFrame:
    """Those of the distinct pairs (a, b) whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sets = [x.view(np.int64) for x in shingles(hash_words(batch.column(text), lower=True))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "own"])

    needed = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "shingle-ids")
    texts = docs.select(F.col("doc_id").cast("long"), text).join(needed, "doc_id", "left_semi")
    sets = staged(texts.mapInArrow(run, "doc_id long, own array<long>"), "shingle-sets")
    both = pairs.join(sets.toDF("a", "own_a"), "a").join(sets.toDF("b", "own_b"), "b")
    shared = F.size(F.array_intersect("own_a", "own_b"))
    return both.filter((100 + percent) * shared >= percent * (F.size("own_a") + F.size("own_b"))).select("a", "b")


def similar_documents(docs: DataFrame, percent: int = PERCENT, text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are compared with A to Z lower-cased. Documents link if their shingle
    sets overlap in at least ``percent`` % of their union; ``component_id`` is the
    smallest ``doc_id`` reachable over links. A null text or one without words has no
    shingles and links with nothing. ``doc_id`` must be a unique whole number.
    """
    sketched = staged(sketches(docs, percent, text), "shingle-sketches")
    alike = ["n", "digest", "digest2"]
    firsts = staged(sketched.filter("n > 0").groupBy(*alike).agg(F.min("doc_id").alias("first_id")), "shingle-firsts")
    single = sketched.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    by_shingle = Window.partitionBy("shingle").orderBy("doc_id")
    shared = staged(
        single.select("doc_id", "n", F.posexplode("prefix").alias("at", "shingle"))
        .withColumn("hub", F.first(F.struct("doc_id", "n", "at")).over(by_shingle))
        .withColumn("more", F.lead("doc_id").over(by_shingle).isNotNull())
        .filter((F.col("hub.doc_id") != F.col("doc_id")) | F.col("more"))
        .drop("more"),
        "shingle-shared",
    )
    bitmaps = single.select("doc_id", "n", "bitmap")

    with_hub = (
        shared.filter(F.col("hub.doc_id") != F.col("doc_id"))
        .filter(_may_link(percent, (F.col("n"), F.col("hub.n")), (F.col("at"), F.col("hub.at"))))
        .select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"))
        .distinct()
        .join(bitmaps.toDF("a", "n_a", "bitmap_a"), "a")
        .join(bitmaps.toDF("b", "n_b", "bitmap_b"), "b")
        .filter(_bitmaps_agree(percent, (F.col("n_a"), F.col("n_b")), (F.col("bitmap_a"), F.col("bitmap_b"))))
        .select("a", "b")
    )
    links = staged(verified(docs, staged(with_hub, "shingle-pairs"), percent, text), "shingle-links")

    groups = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    grouped = shared.select("shingle", "doc_id", "at").join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    apart = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("shingle")
    open_ = staged(grouped.join(apart, "shingle", "left_semi").join(bitmaps, "doc_id"), "shingle-open")
    left, right = (open_.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "group", "at", "n", "bitmap"))) for side in "ab")
    sizes = F.col("n_a"), F.col("n_b")
    across = (
        left.join(
            right,
            (left["shingle"] == right["shingle"])
            & (F.col("group_a") < F.col("group_b"))
            & _may_link(percent, sizes, (F.col("at_a"), F.col("at_b")))
            & _bitmaps_agree(percent, sizes, (F.col("bitmap_a"), F.col("bitmap_b"))),
        )
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
        .distinct()
    )
    links = links.union(verified(docs, staged(across, "shingle-pairs"), percent, text))

    components = connected_components(links).select(F.col("node").alias("first_id"), "component")
    placed = firsts.join(components, "first_id", "left").select(*alike, F.coalesce("component", "first_id").alias("component"))
    return sketched.select("doc_id", *alike).join(placed, alike, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of distinct shingles and the component of near copies it belongs to."""
    return similar_documents(read_table(spark, root, "documents").select("doc_id", "text"))
