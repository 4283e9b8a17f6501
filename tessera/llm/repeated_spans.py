"""Removal of long word sequences that occur more than once in a corpus.

Short word sequences (k-mers) are the edges of a de Bruijn graph, and texts are
paths through it. Consecutive windows that have the same smallest k-mer form one
path piece, cut only by its own words, so equal passages fall into equal pieces.
Joins compact the graph in two steps:

* a piece that occurs twice as a whole is repeated in all its windows;
* where different pieces run through one k-mer, the paths branch, and only there
  single windows are compared.

So far only hashes were compared. Each found piece or window is then looked up at its
place in the source text, and counts as repeated only where a digest of its very words
occurs again. Words are removed at the places confirmed in this way, so equal hashes of
different words remove nothing; at worst they hide a repeat.
About one row per 13 words is shuffled, and texts are only moved once for all
documents and once more for those with a repeated k-mer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import staged
from tessera.llm.words import Words, hash_words, ragged, slices
from tessera.session import read_table

WINDOW_WORDS = 35
#: Stands for a missing document id while texts are compared.
_NO_ID = -(2**63)
#: Places in texts that are handed on at a time.
_PLACES = 1 << 16


@dataclass
class Pieces:
    """Path pieces of a batch of texts; piece i has windows first[i] .. last[i]."""

    first: np.ndarray
    last: np.ndarray
    edges: np.ndarray
    hashes: np.ndarray
    text: np.ndarray


def cut_pieces(words: Words, window: int) -> Pieces:
    """The runs of consecutive windows that share one occurrence of their smallest k-mer."""
    k = max(1, window // 3)
    reach = window - k + 1
    left = words.left()
    starts = np.flatnonzero(left >= window)
    at, kmers = words.windows(k)
    # A hash and, below it, the place: the least value is the leftmost smallest k-mer.
    order = np.full(len(words.hashes), np.iinfo(np.uint64).max)
    order[at] = (kmers & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span = 1
    while 2 * span <= reach:
        order[:-span] = np.minimum(order[:-span], order[span:])
        span *= 2
    rest = reach - span
    place = (np.minimum(order[starts], order[starts + rest]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = place[1:] != place[:-1]
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1] if len(starts) else starts
    edge = np.zeros(len(words.hashes), dtype=np.uint64)
    edge[at] = kmers
    text = np.searchsorted(words.first, first, side="right") - 1
    return Pieces(first, last, edge[place[new]], words.runs(first, last + window), text)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64), pa.int64())


def _pieces_of(docs: DataFrame, window: int) -> DataFrame:
    """``edge``, ``piece``, ``doc_id`` and how many ``times`` the document has the piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = cut_pieces(hash_words(batch.column("text")), window)
            order = np.lexsort((found.hashes, found.text))
            text, piece = found.text[order], found.hashes[order]
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (piece[1:] != piece[:-1]))[: len(order)])
            times = np.diff(np.append(new, len(order)))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[text[new]]
            yield pa.RecordBatch.from_arrays(
                [_longs(found.edges[order][new]), _longs(piece[new]), _longs(ids), _longs(times)], ["edge", "piece", "doc_id", "times"]
            )

    return docs.mapInArrow(run, "edge long, piece long, doc_id long, times long")


def _digest(kept: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(kept)).hexdigest()


def _member(values: np.ndarray, held: list[int] | None) -> np.ndarray:
    return np.isin(values.view(np.int64), np.array(held or [], dtype=np.int64))


def _places(text: str | None, whole: list[int] | None, open_: list[int] | None, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(first window, last window, digest) of the asked pieces and of each window in the open ones.

    The digest, two 64-bit numbers, is taken from the words themselves.
    """
    pieces = cut_pieces(hash_words(pa.array([text], pa.string())), window)
    known, asked = _member(pieces.hashes, whole), _member(pieces.hashes, open_)
    single = ragged(pieces.first[asked], pieces.last[asked] - pieces.first[asked] + 1)
    first, last = np.concatenate([pieces.first[known], single]), np.concatenate([pieces.last[known], single])
    words = (text or "").encode().split()
    begin = np.cumsum([0, *(len(w) + 1 for w in words)])
    joined = memoryview(b" ".join(words))
    for part in range(0, len(first), _PLACES):
        a, b = first[part : part + _PLACES], last[part : part + _PLACES]
        digests = bytearray()
        for start, stop in zip(begin[a].tolist(), (begin[b + window] - 1).tolist()):
            digests += hashlib.blake2b(joined[start:stop], digest_size=16).digest()
        yield a, b, np.frombuffer(bytes(digests), dtype=np.int64).reshape(-1, 2)


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept`` and ``kept_sha256``.

    A word goes if any window of ``window`` consecutive words around it has a word
    sequence that also starts elsewhere, in this text or another, all judged on the
    input. ``kept`` holds the remaining words with one space between them; it is null
    where nothing was removed. ``kept_sha256`` is its digest, or that of all words. A
    null text has no words. ``doc_id`` is a whole number; rows that share one, or
    have none, are compared like all others.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    pieces = staged(_pieces_of(docs, window), "span-pieces")
    edges = pieces.groupBy("edge").agg(F.sum("times").alias("uses"), (F.min("piece") < F.max("piece")).alias("branches"))
    shared = staged(pieces.join(edges.filter("uses > 1").drop("uses"), "edge"), "span-shared")
    paths = shared.groupBy("piece").agg(F.sum("times").alias("uses"), F.min("doc_id").alias("sample"))
    # Of a piece that is repeated as a whole, one document's copy stands for all at a branch.
    repeated = F.col("uses") > 1
    compared = F.col("branches") & (~repeated | (F.col("doc_id") == F.col("sample")))
    marks = (
        shared.join(paths, "piece")
        .groupBy("doc_id")
        .agg(F.collect_set(F.when(repeated, F.col("piece"))).alias("whole"), F.collect_set(F.when(compared, F.col("piece"))).alias("open"))
    )

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish texts without repeated edges; pass the others on."""
        for batch in slices(batches, "text"):
            rows = []
            for row in batch.to_pylist():
                if row["whole"] or row["open"]:
                    rows.append(row)
                else:
                    own = (row["text"] or "").encode().split()
                    rows.append({"doc_id": row["doc_id"], "n_words": len(own), "kept_sha256": _digest(own)})
            yield pa.RecordBatch.from_pylist(rows, settled_schema)

    numbers = pa.list_(pa.int64())
    settled_schema = pa.schema(
        [("doc_id", pa.int64()), ("n_words", pa.int64()), ("kept_sha256", pa.string()), ("text", pa.string()), ("whole", numbers), ("open", numbers)]
    )
    settled = staged(
        docs.join(marks, "doc_id", "left").mapInArrow(
            settle, "doc_id long, n_words long, kept_sha256 string, text string, whole array<long>, open array<long>"
        ).withColumn("row", F.monotonically_increasing_id()),
        "span-texts",
    )
    touched = settled.filter("n_words is null").select("row", "doc_id", "text", "whole", "open")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for row, value, whole, open_ in zip(*(batch.column(c) for c in ("row", "text", "whole", "open"))):
                for first, last, digest in _places(value.as_py(), whole.as_py(), open_.as_py(), window):
                    yield pa.RecordBatch.from_arrays(
                        [_longs(digest[:, 0]), _longs(digest[:, 1]), _longs(np.full(len(first), row.as_py())), _longs(first), _longs(last)],
                        ["high", "low", "row", "first", "last"],
                    )

    places = staged(touched.mapInArrow(locate, "high long, low long, row long, first long, last long"), "span-places")
    again = places.groupBy("high", "low").count().filter("count > 1").drop("count")
    found = (
        places.join(again, ["high", "low"], "left_semi")
        .groupBy("row")
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
        .select("row", "spans.first", "spans.last")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for row in batch.to_pylist():
                words = (row["text"] or "").encode().split()
                cover = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(cover, np.array(row["first"] or [], dtype=np.int64), 1)
                np.add.at(cover, np.array(row["last"] or [], dtype=np.int64) + window, -1)
                stays = np.cumsum(cover)[:-1] == 0
                kept = [w for w, stay in zip(words, stays.tolist()) if stay]
                rows.append({
                    "doc_id": row["doc_id"], "n_words": len(stays), "n_removed": int((~stays).sum()),
                    "kept": None if stays.all() else b" ".join(kept).decode(), "kept_sha256": _digest(kept),
                })
            yield pa.RecordBatch.from_pylist(rows, removed_schema)

    removed_schema = pa.schema(
        [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()), ("kept_sha256", pa.string())]
    )
    changed = touched.select("row", "doc_id", "text").join(found, "row", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string"
    )
    same = settled.filter("n_words is not null").select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.lit(None).cast("string").alias("kept"), "kept_sha256"
    )
    return changed.union(same).withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many lie in repeated passages, and a digest of the rest."""
    return remove_repeated_spans(read_table(spark, root, "documents")).drop("kept")
