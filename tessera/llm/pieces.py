"""SentencePiece encoding and decoding with a table of distinct words.

A model whose pieces never continue across a white space mark splits every
marked word on its own. Each task therefore segments a distinct word once, keeps
its ids in one flat array, and joins them back by the words' positions.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import ragged, slices, text_bytes
from tessera.session import read_table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Distinct words a task remembers before it starts its table anew, and the longest one.
TABLE_WORDS = 200_000
LONGEST_WORD = 64


def load_model(path: str) -> bytes:
    """The model file's content, which tasks receive whatever disks they see."""
    with open(path, "rb") as file:
        return file.read()


class WordTable(dict):
    """Words as numbers; a new word is segmented when first asked for.

    A key is what follows a white space mark: further marks, as spaces, and a word.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.model = model
        self.mark = [model.piece_to_id(MARK)]
        self.ids: list[int] = []
        self.ends: list[int] = [0]

    def __missing__(self, key: str) -> int:
        # The model puts the first mark before a text by itself, but not before an empty one.
        self.ids.extend(self.model.encode(key) if key else self.mark)
        self.ends.append(len(self.ids))
        number = len(self.ends) - 2
        if len(key) <= LONGEST_WORD:
            self[key] = number
        return number


def marked_words(text: str) -> list[str]:
    text = text.replace(MARK, " ")
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return re.findall(" ( *[^ ]*)", " " + text)
    return text.split(" ")


def splits_at_marks(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece has a mark after another character, and texts are taken as they are."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return not any(MARK in piece.lstrip(MARK) for piece in pieces) and model.encode("ﬁ  a ") == (
        model.encode("ﬁ") + model.encode(" a") + model.encode("a ")[-1:]
    )


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the array column ``ids``: the piece ids of each whole text.

    Equal to the library's ``encode`` without begin and end ids or sampling. A null
    or empty text has no ids. A column already named ``ids`` is replaced.
    """
    source = docs.drop(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        if not splits_at_marks(processor):
            raise ValueError("the model joins pieces across white space marks")
        table = WordTable(processor)
        for batch in slices(batches, text):
            if len(table.ends) > TABLE_WORDS or len(table.ids) > 8 * TABLE_WORDS:
                table = WordTable(processor)
            numbers, counts = [], []
            for value in batch.column(text).to_pylist():
                own = list(map(table.__getitem__, marked_words(value or "")))
                numbers.extend(own)
                counts.append(len(own))
            word = np.array(numbers, dtype=np.int64)
            ends = np.array(table.ends, dtype=np.int64)
            lengths = ends[word + 1] - ends[word]
            joined = np.array(table.ids, dtype=np.int32)[ragged(ends[word], lengths)]
            offsets = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
            column = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(joined))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, ids])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    return source.mapInArrow(run, f"{fields}, `{ids}` array<int>")


def decode_ids(docs: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the string column ``text``: what the library's ``decode`` makes of the ids.

    Null ids give an empty text. A column already named ``text`` is replaced.
    """
    source = docs.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        plain = np.array([not (processor.is_control(i) or processor.is_unknown(i)) for i in range(size)])
        spelled = [
            bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i) else processor.id_to_piece(i).replace(MARK, " ").encode()
            for i in range(size)
        ]
        letters = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        length = np.array([len(x) for x in spelled])
        start = np.cumsum(length) - length
        for batch in (part for whole in batches for part in _by_ids(whole, ids)):
            flat = batch.column(ids).flatten().to_numpy(zero_copy_only=False)
            counts = id_counts(batch.column(ids))
            first = np.cumsum(counts) - counts
            raw = letters[ragged(start[flat], length[flat])]
            ends = np.concatenate([[0], np.cumsum(length[flat])])
            at = np.concatenate([[0], ends[np.cumsum(counts)]]).astype(np.int64) if len(counts) else np.zeros(1, np.int64)
            usual = plain[flat].all()
            if usual:
                # The space that encoding put before each text goes.
                held = counts > 0
                lead = np.zeros(len(counts), dtype=bool)
                lead[held] = raw[at[:-1][held]] == 0x20
                keep = np.ones(len(raw), dtype=bool)
                keep[at[:-1][lead]] = False
                raw = raw[keep]
                at = at - np.concatenate([[0], np.cumsum(lead)])
                try:
                    raw.tobytes().decode()
                except UnicodeDecodeError:
                    usual = False
            if usual:
                made = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(raw)).cast(pa.string())
            else:  # bytes that form no character, or special ids
                made = pa.array([processor.decode(flat[a : a + n].tolist()) if n else "" for a, n in zip(first, counts)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, text])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    return source.mapInArrow(run, f"{fields}, `{text}` string")


def id_counts(ids: pa.Array) -> np.ndarray:
    return pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _by_ids(batch: pa.RecordBatch, ids: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Slices of the batch with about ``most`` ids each."""
    seen = np.cumsum(id_counts(batch.column(ids)))
    start = 0
    while start < batch.num_rows:
        before = seen[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(seen, before + most, side="right")))
        yield batch.slice(start, end - start)
        start = end


def document_pieces(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Per document: the number of piece ids, and digests of the ids and of the text decoded from them.

    ``model_path`` defaults to the 32,000-piece model in the folder TOKENIZER_DIR.
    """
    model = load_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), model).drop("text")
    return decode_ids(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
