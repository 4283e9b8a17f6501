from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import alignment
from tessera.llm.pieces import MODEL_FILE, load_model
from tessera.llm.token_ids import BYTE_FILE, byte_alphabet


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    return open(os.path.join(folder, BYTE_FILE), encoding="utf-8").read(), load_model(os.path.join(folder, MODEL_FILE))


def plain(rows, vocabularies):
    """Every document by itself, token after token, with the two libraries."""
    library = Tokenizer.from_str(vocabularies[0])
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1])
    letters = byte_alphabet()

    def b_bytes(i: int) -> bytes:
        return bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()

    done, held = [], Counter()
    for doc_id, text in rows:
        groups = []
        if text:
            a = library.encode(" " + text, add_special_tokens=False).ids
            b = model.encode(text)
            a_bytes = [bytes(letters[c] for c in library.id_to_token(i)) for i in a]
            spelled = [b_bytes(i) for i in b]
            if b"".join(a_bytes) == b"".join(spelled) == (" " + text).encode():
                ends = [np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, spelled)]
                start = 0
                for end in sorted(set(ends[0]) & set(ends[1])):
                    groups.append([[i for i, e in zip(side, of) if start < e <= end] for side, of in ((a, ends[0]), (b, ends[1]))])
                    start = end
        links = Counter((x, y) for one, other in groups for x in one for y in other)
        held.update(links.keys())
        done.append((doc_id, groups, links))
    top = Counter()
    for (x, _), n in held.items():
        top[x] = max(top[x], n)
    return sorted(
        (
            doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
            hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest() if groups else "",
            sum(n for p, n in links.items() if held[p] == top[p[0]]), sum(n * held[p] for p, n in links.items()),
        )
        for doc_id, groups, links in done
    )


# Made-up texts: control strings, marks that one side rewrites, long runs and repeated rows.
TEXTS = [
    None, "", " ", "a", "Hello, hello world!", "Hello, hello world!", "<|endoftext|> <s>", "▁x ▁▁ y", "é ﬁ ① 東京 \U0001f600", "\n\n a\tb\r\n c",
    "a" * 5000, "=-" * 700, "unbelievable internationalisation " * 900, "  two  spaces ", "\x00 \x01",
]


def test_equals_plain_alignment(spark, vocabularies, monkeypatch):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(i, t, "other", 3) for i, t in rows], "doc_id int, text string, pairs string, chunk int").repartition(4)
    assert sorted(map(tuple, alignment.linked_documents(docs, *vocabularies).collect())) == plain(rows, vocabularies)


def test_documents_table(spark, data_dir, vocabularies):
    root = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, alignment.document_alignment(spark, root).collect())) == plain(rows, vocabularies)


def test_lanes_and_slices_change_nothing(monkeypatch):
    """Random tokens over the same bytes, in one walk and in very short ones."""
    random = np.random.default_rng(4)
    ends = [np.flatnonzero(np.append(random.random(4999) < share, True)) + 1 for share in (0.4, 0.3)]
    cut = np.intersect1d(*ends)[::40]
    for side in range(2):
        assert np.isin(cut, ends[side]).all()
    last = np.append(np.searchsorted(ends[0], cut) + 1, len(ends[0]))
    last = np.unique(last)
    first = np.append(0, last[:-1])
    ids = [random.integers(0, 9, len(e)) for e in ends]

    def walk():
        groups = alignment.align(*ends, first, last)
        doc = np.searchsorted(last, groups.a_from, side="right")
        return [x.tolist() for x in (groups.a_from, groups.a_to, groups.b_from, groups.b_to, *alignment.linked_pairs(groups, doc, *ids))]

    whole = walk()
    assert len(whole[0]) == len(np.intersect1d(*ends))
    monkeypatch.setattr(alignment, "LANE_TOKENS", 3)
    monkeypatch.setattr(alignment, "LINK_SLICE", 10)
    assert walk() == whole


def test_ids_missing_or_shared_and_empty_table(spark, vocabularies):
    rows = [(None, "one two"), (7, "one two"), (7, "three"), (None, None)]
    got = alignment.linked_documents(spark.createDataFrame(rows, "doc_id long, text string"), *vocabularies).collect()
    key = lambda r: (r[0] is not None, *(x or 0 for x in r[:1]), *r[1:])
    assert sorted(map(tuple, got), key=key) == sorted((tuple(r) for r in _plain_any(rows, vocabularies)), key=key)
    assert alignment.linked_documents(spark.createDataFrame([], "doc_id long, text string"), *vocabularies).collect() == []


def _plain_any(rows, vocabularies):
    """``plain`` sorts by id, so rows are numbered for it."""
    return [(rows[r[0]][0], *r[1:]) for r in plain([(i, t) for i, (_, t) in enumerate(rows)], vocabularies)]
