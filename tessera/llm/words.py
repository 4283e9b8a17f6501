"""Words of many texts at once, as 64-bit hashes in flat numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Whole Arrow batches are hashed with a few array
passes over their UTF-8 bytes, so no Python object is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_GOLDEN = 0x9E3779B97F4A7C15
#: An odd multiplier and its inverse modulo 2**64, for hashes of word sequences.
BASE = 0xD1342543DE82EF93
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _series(n: int) -> np.ndarray:
    """n fixed pseudorandom 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_GOLDEN))


_BYTE_VALUE = _series(512)[256:] | np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Hashed words of a batch: text i has words first[i] .. first[i + 1] - 1."""

    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.counts()) - np.arange(len(self.hashes))

    def runs(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """A hash of each word sequence start .. stop - 1."""
        total = len(self.hashes)
        sums = np.zeros(total + 1, dtype=np.uint64)
        np.cumsum(self.hashes * powers(BASE, total), out=sums[1:])
        return mix((sums[stop] - sums[start]) * powers(BASE_INVERSE, total + 1)[start])

    def without_each(self, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(sequence, place, hash) of each sequence start .. stop - 1 with the word at one place left out."""
        size = stop - start
        sequence = np.repeat(np.arange(len(start)), size)
        out = ragged(start, size)
        total = len(self.hashes)
        sums = np.zeros(total + 1, dtype=np.uint64)
        np.cumsum(self.hashes * powers(BASE, total), out=sums[1:])
        back = powers(BASE_INVERSE, total + 2)
        first, last = start[sequence], stop[sequence]
        rest = (sums[out] - sums[first]) * back[first] + (sums[last] - sums[out + 1]) * back[first + 1]
        return sequence, out - first, mix(rest)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(start, hash) of every run of n consecutive words inside one text."""
        start = np.flatnonzero(self.left() >= n)
        return start, self.runs(start, start + n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string array; a null has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def line_offsets(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets of all lines, text of each line, its number in the text) of texts given as bytes."""
    breaks = np.flatnonzero(raw == 0x0A)
    lines = np.diff(np.searchsorted(breaks, offsets)) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    text = np.repeat(np.arange(len(lines)), lines)
    return np.append(starts, len(raw)), text, ragged(np.zeros(len(lines), dtype=np.int64), lines)


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash the words of each text; ``lower`` first lower-cases A to Z."""
    return hash_bytes(*text_bytes(texts), lower)


def hash_bytes(raw: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Hash the words of the units that ``offsets`` cuts the bytes into, such as texts or lines."""
    solid = ~_SPACE[raw]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(raw)]
    begins[cuts] = solid[cuts]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(first, np.zeros(0, dtype=np.uint64))
    letters = raw[solid]
    if lower:
        letters = _LOWER[letters]
    begin = np.flatnonzero(begins[solid])
    length = np.diff(begin, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(begin, length)
    values = _series(int(length.max()))[place]
    values *= _BYTE_VALUE[letters]
    return Words(first, mix(np.add.reduceat(values, begin) + length.astype(np.uint64)))


def slices(batches, column: str, max_bytes: int = 1 << 20):
    """Cut record batches so that ``column`` holds about ``max_bytes`` in each; a longer text stands alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of many runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
