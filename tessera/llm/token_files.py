"""Token id files for training: packed 64-bit words in blocks, in document order.

A token table is a Parquet folder that Spark writes and commits, so a lost executor
only repeats its part. Each row is a block of whole documents: their ids as Simple-8b
words, how many ids each document has, and how many ids the part holds before the
block. Any document can thus be found and decoded without reading what comes before it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.packed_ids import Packed, pack, unpack
from tessera.llm.staging import work_path
from tessera.llm.token_ids import BYTE_FILE, ByteTokenizer
from tessera.llm.words import slices
from tessera.session import read_table

#: Bytes of text in a block; a longer document is a block of its own.
BLOCK_BYTES = 1 << 22
BLOCK = (
    "part int, before long, n_ids long, doc_ids array<long>, lengths array<long>, words binary,"
    " escape_at array<long>, escaped array<long>"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode each whole ``text`` and write the ids to a new folder in ascending ``doc_id`` order.

    ``tokenizer`` is the JSON description of a byte-level tokenizer. No special ids are
    added but ``end_id`` after every document; null and empty texts have only that. Rows
    without ``doc_id`` come first; rows that share one are ordered by a hash of their text.
    """
    order = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteTokenizer(tokenizer)
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", BLOCK_BYTES):
            ids, lengths = coder.encode(batch.column("text").to_pylist())
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            packed = pack(ids)
            row = {
                "part": part, "before": before, "n_ids": len(ids), "doc_ids": batch.column("doc_id").to_pylist(),
                "lengths": lengths + 1, "words": packed.words.astype("<u8").tobytes(),
                "escape_at": packed.escape_at, "escaped": packed.escaped.view(np.int64),
            }
            before += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", longs), ("lengths", longs),
         ("words", pa.binary()), ("escape_at", longs), ("escaped", longs)]
    )
    texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, BLOCK).write.parquet(path)


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token table with ``start``, the number of ids in the table before each."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")
    )
    # One row for each partition that was written.
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("before")).drop("part", "part_start", "before")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, start of each, length of each, all ids) of one block after the other."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row] for name in batch.schema.names}
            lists = {name: block[name].values.to_numpy(zero_copy_only=False) for name in ("lengths", "escape_at", "escaped")}
            words = np.frombuffer(block["words"].as_buffer(), dtype="<u8")
            ids = unpack(Packed(block["n_ids"].as_py(), words, lists["escape_at"].astype(np.int64), lists["escaped"].astype(np.int64).view(np.uint64)))
            lengths = lists["lengths"]
            yield block["doc_ids"].values, block["start"].as_py() + np.cumsum(lengths) - lengths, lengths, ids.astype("<u4")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token table: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, start, lengths, ids in _documents(batches):
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(ids.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start), lists], ["doc_id", "start", "ids"])

    return _blocks(spark, path).mapInArrow(run, "doc_id long, start long, ids array<long>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token table: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, start, lengths, ids in _documents(batches):
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start), pa.array(lengths), pa.array(sums, pa.int64())], names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    return _blocks(spark, path).mapInArrow(run, ", ".join(f"{name} long" for name in names))


def document_tokens(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files, read these back, and return each document's place, length and checksum.

    ``tokenizer_path`` defaults to the 50,257-token byte-level vocabulary in the folder TOKENIZER_DIR.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    path = work_path(spark, "tokens")
    write_token_files(read_table(spark, root, "documents").select("doc_id", "text"), path, tokenizer)
    return token_checksums(spark, path)
