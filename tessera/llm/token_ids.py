"""Token ids of many texts at once, as flat numpy arrays, and what each id stands for."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from tessera.llm.pieces import MARK, marked_words, splits_at_marks
from tessera.llm.words import ragged

BYTE_FILE = "byte_bpe_50k.json"
#: The split pattern of byte-level tokenizers of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters outside these ranges (ASCII, Latin, Greek, Cyrillic, kana, Han, Hangul) may be
#: classed differently by different versions of the Unicode tables.
_UNCOMMON = re.compile(r"[^\t-\r -~\xa0-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481\u048a-\u052f\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3\u2010-\u2027\u3000-\u3003]")


class WordIds:
    """Ids of distinct words in one flat array; ``encode_words`` maps new words to id lists.

    The table starts anew when it holds ``most`` words or eight times as many ids.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]], most: int = 400_000):
        self.encode_words, self.most = encode_words, most
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, number of ids per text) of texts given as their words."""
        if len(self.numbers) > self.most or len(self.ids) > 8 * self.most:
            self._clear()
        flat = [word for text in texts for word in text]
        new = list(set(flat).difference(self.numbers))
        if new:
            made = self.encode_words(new)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            lengths = np.fromiter(map(len, made), np.int64, len(made))
            self.ids = np.concatenate([self.ids, np.fromiter((i for ids in made for i in ids), np.int32, int(lengths.sum()))])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        word = np.fromiter(map(self.numbers.__getitem__, flat), np.int64, len(flat))
        lengths = self.ends[word + 1] - self.ends[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        cuts = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
        return self.ids[ragged(self.ends[word], lengths)], np.diff(ends[cuts])


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level tokenizer from its JSON description.

    With ``special`` the vocabulary's control strings inside a text become their
    control ids, as the tokenizers library does by default; without it they are plain text.
    Texts in common scripts take tiktoken's quicker path over the same vocabulary.
    """

    def __init__(self, description: str, special: bool = True):
        self.description, self.special = description, special
        parts = json.loads(description)
        added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        letters = byte_alphabet()
        self.ranks = {bytes(map(letters.__getitem__, token)): i for token, i in parts["model"]["vocab"].items() if token not in added}
        self.quick = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=added if special else {})

    @cached_property
    def library(self) -> Tokenizer:
        """The tokenizer itself, made when a text first needs it."""
        made = Tokenizer.from_str(self.description)
        made.encode_special_tokens = not self.special
        return made

    def token_bytes(self) -> list[bytes]:
        """What each id stands for; control ids stand for nothing."""
        out = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            out[i] = token
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, number of ids per text)."""
        made = [
            np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
            if _UNCOMMON.search(text)
            else self.quick.encode_to_numpy(text, allowed_special="all", disallowed_special=())
            for text in texts
        ]
        return np.concatenate([np.zeros(0, np.uint32), *made]).astype(np.int64), np.fromiter(map(len, made), np.int64, len(made))


class PieceTokenizer:
    """A SentencePiece model whose pieces never continue across a white space mark."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if not splits_at_marks(self.library):
            raise ValueError("the model joins pieces across white space marks")
        self.table = WordIds(self._encode_words)

    def token_bytes(self) -> list[bytes]:
        """What each id stands for; control ids stand for nothing."""
        model = self.library
        return [
            b"" if model.is_control(i) or model.is_unknown(i)
            else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace(MARK, " ").encode()
            for i in range(model.get_piece_size())
        ]

    def _encode_words(self, keys: list[str]) -> list[list[int]]:
        mark = [self.library.piece_to_id(MARK)]
        # The model puts a mark before a text by itself, but not before an empty one.
        return [ids or mark for ids in self.library.encode(keys, num_threads=1)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, number of ids per text)."""
        return self.table.encode([marked_words(text) for text in texts])
