"""A learned document quality score from statistics of the whole text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.boosted_trees import Forest, fit
from tessera.llm.words import slices
from tessera.session import read_table

#: Labelled documents that a fit uses at most, drawn by a hash of their id.
TRAIN_ROWS = 20_000
#: Score from which a document is predicted to be good.
GOOD = 0.3
FOLDS = 5

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))
_DIGITS = b"0123456789"
_STOPS = b".,;:"
_HIGH = bytes(range(128, 256))
_OTHER = bytes(x for x in range(33, 127) if x not in _LETTERS + _DIGITS + _STOPS)

STATISTICS = (
    "words", "word_bytes", "longest_word", "distinct_words", "commonest_word", "short_words", "long_words", "lines",
    "repeated_lines", "line_words", "letters", "capitals", "digits", "stops", "other_signs", "beyond_ascii", "full_stops",
)


def statistics(text: str | None) -> list[float]:
    """The numbers named in STATISTICS; all are 0 for a text without words."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    sizes = list(map(len, words))
    times = Counter(words)
    n, solid = len(words), sum(sizes)
    held = [len(raw) - len(raw.translate(None, kind)) for kind in (_LETTERS, _UPPER, _DIGITS, _STOPS, _OTHER, _HIGH)]
    return [
        n, solid / n, max(sizes), len(times) / n, max(times.values()) / n, sum(s <= 2 for s in sizes) / n,
        sum(s >= 12 for s in sizes) / n, len(lines), 1 - len(set(lines)) / max(len(lines), 1), n / max(len(lines), 1),
        *(x / solid for x in held), raw.count(b".") / n,
    ]


def _table(batch: pa.RecordBatch, text: str) -> np.ndarray:
    return np.array([statistics(x) for x in batch.column(text).to_pylist()], dtype=np.float64)


def train(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", train_rows: int = TRAIN_ROWS) -> Forest:
    """Fit to the documents of ``labels`` (``doc_id`` and a 0/1 column ``label``).

    At most ``train_rows`` labelled rows are used; their statistics, not their
    texts, reach the driver. Null labels and labels without a document are left out.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("double").alias("_label"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label")
        .limit(train_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            rows = pa.array(list(_table(batch, text)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("_label"), rows], ["doc_id", "_label", "row"])

    # The chosen ids are few by the bound above, so they can go to every task.
    marked = docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id")
    got = marked.mapInArrow(run, "doc_id long, _label double, row array<double>").limit(2 * train_rows).toPandas()
    got = got.assign(key=got["row"].map(tuple)).sort_values(["doc_id", "_label", "key"])
    rows = np.stack(got["row"].to_list()) if len(got) else np.zeros((0, len(STATISTICS)))
    return fit(rows, got["_label"].to_numpy(dtype=np.float64))


def score(docs: DataFrame, forest: Forest, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, 0 to 1: how likely label 1 is. Empty and null texts get one too."""
    source = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            value = pa.array(forest.probability(_table(batch, text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, value], [*batch.schema.names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    return source.mapInArrow(run, f"{fields}, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, which no fit sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality score, the prediction, and whether it was held out from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").filter(~held_out(F.col("doc_id")))
    scored = score(docs, train(docs, labels, "quality")).drop("text")
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
