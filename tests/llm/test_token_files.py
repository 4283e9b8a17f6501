from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm.packed_ids import BITS, COUNTS, pack, unpack
from tessera.llm.token_files import document_tokens, read_token_files, write_token_files
from tessera.llm.token_ids import BYTE_FILE, ByteTokenizer


@pytest.fixture(scope="module")
def description() -> str:
    return open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE), encoding="utf-8").read()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.just(0), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=300))
def test_packing_round_trip(numbers):
    values = np.array(numbers, dtype=np.uint64)
    assert unpack(pack(values)).tolist() == numbers


def test_packing_is_tight():
    assert len(pack(np.zeros(480, dtype=np.int64)).words) == 2
    assert len(pack(np.full(400, 4000)).words) == 80
    assert len(pack(np.array([1, 1 << 59])).words) == 2


# Made-up texts with control strings, runs of white space and rare characters.
ODD = ["", " ", "a  b", " \n x", "<|endoftext|>", "a  <|endoftext|> b", "x" * 3000, "\x85᠎​ tail ", "東京 ۳ don't", "é" * 50]


@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_the_library(description, special):
    library = Tokenizer.from_str(description)
    library.encode_special_tokens = not special
    ids, lengths = ByteTokenizer(description, special).encode(ODD)
    got = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    assert got == [e.ids for e in library.encode_batch(ODD, add_special_tokens=False)]


def test_common_scripts_need_no_library(description):
    coder = ByteTokenizer(description)
    coder.encode(["plain words", "naïve"])
    assert "library" not in vars(coder)
    coder.encode(["\u0e01"])
    assert "library" in vars(coder)


def test_words_take_as_many_numbers_as_fit():
    """Against choosing the selector of one word after the other."""
    rng = np.random.default_rng(1)
    for size in (0, 1, 5, 239, 240, 3000):
        numbers = rng.integers(0, 1 << 60, size) >> rng.choice([20, 44, 50, 58, 60], size)
        at, chosen = 0, []
        while at < size:
            s = next(s for s in range(16) if (numbers[at : at + COUNTS[s]] < 1 << int(BITS[s])).all())
            chosen.append(s)
            at += COUNTS[s]
        assert (pack(numbers).words >> np.uint64(60)).tolist() == chosen


def test_files_hold_all_ids_in_order(spark, out_dir, description):
    """Missing, shared and unordered ids, null texts and a column of another name."""
    rows = [(5, "five words are in here", 1), (None, "no id", 2), (3, None, 3), (5, "again", 4), (-2, "first", 5), *((100 + i, t, 6) for i, t in enumerate(ODD))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    write_token_files(docs, f"{out_dir}/tokens", description)
    got = read_token_files(spark, f"{out_dir}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, -2, 3, 5, 5, *range(100, 100 + len(ODD))]
    library = Tokenizer.from_str(description)
    texts = {(i, t) for i, t, _ in rows}
    start = 0
    for row in got:
        assert row.start == start
        start += len(row.ids)
        assert row.ids[-1] == 0
        assert any(i == row.doc_id and [*library.encode(t or "", add_special_tokens=False).ids, 0] == row.ids for i, t in texts)


def test_documents_table(spark, data_dir, description):
    root = os.path.join(data_dir, "sf0.001")
    library, start = Tokenizer.from_str(description), 0
    got = {r.doc_id: r for r in document_tokens(spark, root).collect()}
    for row in spark.read.parquet(f"{root}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert tuple(got[row.doc_id]) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, out_dir, description):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{out_dir}/none", description)
    assert read_token_files(spark, f"{out_dir}/none").collect() == []
