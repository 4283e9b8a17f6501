"""Alignment of two tokenizers' tokens over the same text.

Both token sequences of a text spell the same bytes. Wherever a token of either ends
at the same byte, the text is cut; the tokens between two cuts form a group, and each
token of one side is linked with each of the other side's in its group. One state
vector holds how far every document has come on both sides: each step moves the side
that is behind, notes the groups that close, and drops the documents that are done.

How many documents hold a linked pair of ids is counted over the whole corpus. Links are
kept per chunk of documents as places in the chunk's list of distinct pairs, so that a
pair which every document holds is looked up once per chunk, not once per document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.pieces import MODEL_FILE, load_model
from tessera.llm.staging import staged
from tessera.llm.token_ids import BYTE_FILE, ByteTokenizer, PieceTokenizer
from tessera.llm.words import ragged, slices, text_bytes
from tessera.session import read_table

#: Bytes of text in a chunk; a longer document is a chunk of its own.
CHUNK_BYTES = 1 << 21
#: Tokens that one lane of the lockstep walk holds, about; longer documents take several.
LANE_TOKENS = 512
#: Links that are written out at once.
LINK_SLICE = 1 << 20


@dataclass
class Groups:
    """Token ranges a_from .. a_to - 1 and b_from .. b_to - 1 that spell the same bytes, in order."""

    a_from: np.ndarray
    a_to: np.ndarray
    b_from: np.ndarray
    b_to: np.ndarray


def lanes(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, a_last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first A token, first B token, A token after the last) of each stretch that is walked by itself.

    These are the documents, given by their A tokens. Long ones are cut further, at bytes
    where tokens of both sides are seen to end.
    """
    pieces = np.maximum((a_last - a_first) // LANE_TOKENS, 1)
    at = a_first.repeat(pieces) + LANE_TOKENS * ragged(np.zeros(len(pieces), np.int64), pieces)
    begin = np.where(at > 0, a_ends[at - 1], 0)
    b = np.searchsorted(b_ends, begin, side="right")
    shared = (begin == 0) | (b_ends[b - 1] == begin)
    at, b = at[shared], b[shared]
    return at, b, np.append(at[1:], a_last[-1:])


def align(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, a_last: np.ndarray) -> Groups:
    """The groups of documents that are laid end to end; ``a_ends`` and ``b_ends`` are where tokens end.

    Every token has a byte at least, and each document has tokens on both sides.
    """
    a, b, stop = lanes(a_ends, b_ends, a_first, a_last) if len(a_first) else (a_first, a_first, a_first)
    open_a, open_b = a.copy(), b.copy()
    closed = []
    while len(a):
        behind = a_ends[a] - b_ends[b]
        a = a + (behind <= 0)
        b = b + (behind >= 0)
        cut = behind == 0
        closed.append((open_a[cut], a[cut], open_b[cut], b[cut]))
        open_a = np.where(cut, a, open_a)
        open_b = np.where(cut, b, open_b)
        # The last tokens of a lane end at the same byte, so no side runs past it.
        running = a < stop
        if not running.all():
            a, b, stop, open_a, open_b = (x[running] for x in (a, b, stop, open_a, open_b))
    columns = [np.concatenate(c) for c in zip(*closed)] if closed else [a_first] * 4
    order = np.argsort(columns[0])
    return Groups(*(c[order] for c in columns))


def linked_pairs(groups: Groups, doc: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, pair of ids, links) for each distinct pair a document has linked; ``doc`` is each group's document.

    A pair is a * 2**32 + b. Links are written out in slices, so memory stays bounded
    even for texts in which the two sides rarely meet.
    """
    n_a, n_b = groups.a_to - groups.a_from, groups.b_to - groups.b_from
    # One row per A token; its links are the B tokens of its group.
    group = np.repeat(np.arange(len(n_a)), n_a)
    row_a = ragged(groups.a_from, n_a)
    row_links = n_b[group]
    ends = np.cumsum(row_links)
    parts, start = [], 0
    while start < len(row_a):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + LINK_SLICE, side="right")))
        rows = slice(start, stop)
        b = b_ids[ragged(groups.b_from[group[rows]], row_links[rows])]
        pair = np.repeat(a_ids[row_a[rows]] << 32, row_links[rows]) | b
        parts.append(_counted(np.repeat(doc[group[rows]], row_links[rows]), pair, np.ones(len(pair), np.int64)))
        start = stop
    if not parts:
        return doc[:0], a_ids[:0], a_ids[:0]
    return parts[0] if len(parts) == 1 else _counted(*(np.concatenate(c) for c in zip(*parts)))


def _counted(doc: np.ndarray, pair: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal (document, pair) rows added up, sorted by both."""
    order = np.lexsort((pair, doc))
    doc, pair, links = doc[order], pair[order], links[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (pair[1:] != pair[:-1])))
    return doc[first], pair[first], np.add.reduceat(links, first)


def spelled(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a space and the text, for each text; nothing for null and empty ones."""
    raw, offsets = text_bytes(texts)
    held = np.flatnonzero(np.diff(offsets))
    return np.insert(raw, offsets[held], 0x20), offsets + np.searchsorted(held, np.arange(len(offsets)))


class Side:
    """One tokenizer's ids for a batch of texts, and whether they spell each text."""

    def __init__(self, token_bytes: list[bytes]):
        self.letters = np.frombuffer(b"".join(token_bytes), dtype=np.uint8)
        self.length = np.array([len(token) for token in token_bytes])
        self.start = np.cumsum(self.length) - self.length

    def spells(self, ids: np.ndarray, counts: np.ndarray, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, whether its ids stand for exactly its bytes."""
        ends = np.concatenate([[0], np.cumsum(self.length[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        made = self.letters[ragged(self.start[ids], self.length[ids])]
        right = np.diff(ends) == np.diff(offsets)
        if len(made) == len(raw) and right.all():
            wrong = np.flatnonzero(made != raw)
            right[np.searchsorted(offsets, wrong, side="right") - 1] = False
            return right
        for i in np.flatnonzero(right):
            right[i] = np.array_equal(made[ends[i] : ends[i + 1]], raw[offsets[i] : offsets[i + 1]])
        return right


def _kept(ids: np.ndarray, counts: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some texts only; the others have none."""
    return ids[np.repeat(keep, counts)], np.where(keep, counts, 0)


@lru_cache(maxsize=4)
def _written(ids: int) -> np.ndarray:
    """Every id in decimal, followed by each of the three signs."""
    return np.array([b"%d%c" % (i, sign) for i in range(ids) for sign in b",|;"], dtype=object)


def group_digests(groups: Groups, doc: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, n_docs: int) -> list[str]:
    """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    out = [""] * n_docs
    if not len(doc):
        return out
    sizes = np.stack([groups.a_to - groups.a_from, groups.b_to - groups.b_from], axis=1).ravel()
    side_from = np.stack([groups.a_from, groups.b_from + len(a_ids)], axis=1).ravel()
    sign = np.zeros(len(a_ids) + len(b_ids), dtype=np.int64)
    ends = np.cumsum(sizes)
    sign[ends[0::2] - 1] = 1
    sign[ends[1::2] - 1] = 2
    both = np.concatenate([a_ids, b_ids])
    # A round number, so that the table is made once.
    text = _written(1 << int(both.max()).bit_length())[both[ragged(side_from, sizes)] * 3 + sign]
    first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    stops = ends[1::2][np.append(first[1:], len(doc)) - 1]
    for i, a, b in zip(doc[first].tolist(), np.append(0, stops[:-1]).tolist(), stops.tolist()):
        out[i] = hashlib.sha256(b"".join(text[a:b].tolist())[:-1]).hexdigest()
    return out


ALIGNED = (
    "doc_id long, chunk long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
    " places array<int>, links array<int>, pairs array<long>, held array<int>"
)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """Per document its groups and links between the tokens of a byte-level tokenizer (A) and a piece model (B).

    A encodes a space and the text, B the text, before which it puts a space itself;
    control strings are plain text. ``places`` points into the list of distinct ``pairs``
    that the first row of each ``chunk`` has, with ``held``, the number of its documents
    with each pair. Null and empty texts, and those that either side does not spell
    exactly, have no tokens.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_coder, b_coder = ByteTokenizer(byte_tokenizer, special=False), PieceTokenizer(piece_model)
        a_side, b_side = Side(a_coder.token_bytes()), Side(b_coder.token_bytes())
        chunk = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", CHUNK_BYTES):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            raw, offsets = spelled(batch.column("text"))
            a_ids, n_a = a_coder.encode([" " + text if text else "" for text in texts])
            b_ids, n_b = b_coder.encode(texts)
            b_ids = b_ids.astype(np.int64)
            sound = (np.diff(offsets) > 0) & a_side.spells(a_ids, n_a, raw, offsets) & b_side.spells(b_ids, n_b, raw, offsets)
            (a_ids, n_a), (b_ids, n_b) = _kept(a_ids, n_a, sound), _kept(b_ids, n_b, sound)

            a_stop = np.cumsum(n_a)
            groups = align(np.cumsum(a_side.length[a_ids]), np.cumsum(b_side.length[b_ids]), (a_stop - n_a)[sound], a_stop[sound])
            doc = np.searchsorted(a_stop, groups.a_from, side="right")
            own, pair, links = linked_pairs(groups, doc, a_ids, b_ids)
            pairs, place, held = np.unique(pair, return_inverse=True, return_counts=True)
            cuts = pa.array(np.searchsorted(own, np.arange(len(texts) + 1)).astype(np.int32))
            first_only = pa.array(np.where(np.arange(len(texts) + 1) > 0, len(pairs), 0).astype(np.int32))
            columns = [
                batch.column("doc_id"),
                pa.array(np.full(len(texts), chunk)),
                pa.array(n_a),
                pa.array(n_b),
                pa.array(np.bincount(doc, minlength=len(texts))),
                pa.array(np.bincount(own, links, minlength=len(texts)).astype(np.int64)),
                pa.array(group_digests(groups, doc, a_ids, b_ids, len(texts)), pa.string()),
                pa.ListArray.from_arrays(cuts, pa.array(place.astype(np.int32))),
                pa.ListArray.from_arrays(cuts, pa.array(links.astype(np.int32))),
                pa.ListArray.from_arrays(first_only, pa.array(pairs)),
                pa.ListArray.from_arrays(first_only, pa.array(held.astype(np.int32))),
            ]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in ALIGNED.split(", ")])
            chunk += 1

    return docs.mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per linked pair of ids: ``docs``, the documents that hold it, and ``best``, whether no pair of its A id has more."""
    pairs = aligned.select(F.inline(F.arrays_zip("pairs", "held"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("held").alias("docs"))
    # An A id has at most as many pairs as B has ids.
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    return pairs.withColumn("best", F.col("docs") == F.max("docs").over(of_a))


def linked_documents(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """``align_tokens`` with each document's ``n_best`` and ``count_sum`` over its links.

    A link counts as many documents as hold its pair of ids. ``n_best`` is how many
    links have the highest count that their A id has anywhere.
    """
    aligned = staged(align_tokens(docs, byte_tokenizer, piece_model), "aligned")
    known = (
        aligned.filter(F.size("pairs") > 0)
        .select("chunk", F.posexplode("pairs").alias("place", "pair"))
        .join(staged(pair_counts(aligned), "pair-counts"), "pair")
        .select(F.col("chunk").alias("of_chunk"), "place", "docs", "best")
    )
    rows = aligned.drop("pairs", "held")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def score(documents: pa.Table, counts: pa.Table) -> pa.Table:
        """Both tables are of one chunk."""
        value, best = np.zeros((2, counts.num_rows), dtype=np.int64)
        at = counts["place"].to_numpy()
        value[at], best[at] = counts["docs"].to_numpy(), counts["best"].to_numpy()
        places, links = (documents[c].combine_chunks() for c in ("places", "links"))
        ends = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
        place, link = places.flatten().to_numpy(), links.flatten().to_numpy().astype(np.int64)
        sums = [np.diff(np.concatenate([[0], np.cumsum(of[place] * link)])[ends]) for of in (best, value)]
        return pa.table([*(documents[c] for c in names), *map(pa.array, sums)], [*names, "n_best", "count_sum"])

    schema = ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in [*names, "n_best", "count_sum"])
    return rows.groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInArrow(score, schema)


def document_alignment(spark: SparkSession, root: str, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Per document: tokens of both sides, groups, links, and how common its links are in the corpus.

    The paths default to the two vocabularies in the folder TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_path or os.path.join(folder, BYTE_FILE), encoding="utf-8") as file:
        byte_tokenizer = file.read()
    return linked_documents(
        read_table(spark, root, "documents").select("doc_id", "text"), byte_tokenizer, load_model(piece_path or os.path.join(folder, MODEL_FILE))
    )
