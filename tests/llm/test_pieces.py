from __future__ import annotations

import hashlib
import os

import pytest
import sentencepiece

from tessera.llm import pieces

TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "▁x ▁▁ y", "<s></s> <unk> <0x0A>", "\n\n a\tb\r\nc", "é ﬁ ①",
    "\U0001f600\U0001f600 가나", "\x00 \x01", "a" * 5000, "word " * 3000, "x" * 70 + " " + "x" * 70, "a ", "Hello, hello world! " * 3,
    "  　 ​", "   lead and trail   ",
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_ids_and_texts_equal_the_library(spark, model_path):
    model = pieces.load_model(model_path)
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "id long, text string, ids string")
    got = {r.id: r for r in pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()}
    for i, text in enumerate(TEXTS):
        want = library.encode(text or "")
        assert got[i].ids == want, repr(text)[:60]
        assert got[i].decoded == library.decode(want)
        assert got[i].text == text


def test_decode_of_any_ids(spark, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = [[1, 400, 2], [0], [131, 400], [230, 157], [], None, [29871, 29871], [400, 401]]
    docs = spark.createDataFrame(list(enumerate(rows)), "id long, ids array<int>")
    got = {r.id: r.decoded for r in pieces.decode_ids(docs, pieces.load_model(model_path)).collect()}
    assert got == {i: library.decode(x) if x else "" for i, x in enumerate(rows)}


def test_digests_of_documents(spark, data_dir, model_path):
    root = os.path.join(data_dir, "sf0.001")
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = pieces.document_pieces(spark, root).collect()
    assert len(got) == len(text)
    for r in got:
        ids = library.encode(text[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
