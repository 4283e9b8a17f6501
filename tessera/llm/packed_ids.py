"""Simple-8b: several small whole numbers in each 64-bit word.

The top four bits of a word select how many numbers it holds and how wide they are;
the other 60 hold the numbers, the first lowest. Each word takes as many of the next
numbers as fit. Numbers of over 60 bits are escaped: their place holds a zero, and
they are kept aside with their position. Decoding handles all words of a width at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Numbers in a word and bits of each, by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


@dataclass
class Packed:
    """``n`` numbers as 64-bit words; those at ``escape_at`` are ``escaped``."""

    n: int
    words: np.ndarray
    escape_at: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    escaped: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))


def pack(numbers: np.ndarray) -> Packed:
    """The numbers (whole, 0 to 2**64 - 1) in as few words as the next ones allow each time."""
    numbers = numbers.astype(np.uint64)
    n = len(numbers)
    escape_at = np.flatnonzero(numbers >> np.uint64(60))
    escaped = numbers[escape_at]
    numbers[escape_at] = 0

    # The selector a word would get if it began at each number. The last word may run over the end.
    # least: the first selector with room for each of the next COUNTS[s] numbers.
    least = np.searchsorted(np.uint64(1) << BITS.astype(np.uint64), numbers, side="right").astype(np.uint8)
    selector = np.full(n, len(BITS) - 1, dtype=np.uint8)
    for s in range(len(BITS) - 2, -1, -1):
        more = COUNTS[s] - COUNTS[s + 1]
        least[:-more] = np.maximum(least[:-more], least[more:])
        selector[least <= s] = s

    step = COUNTS.astype(np.uint8)[selector].tobytes()
    begins, at = [], 0
    while at < n:
        begins.append(at)
        at += step[at]
    begin = np.array(begins, dtype=np.int64)
    chosen = selector[begin]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([numbers, np.zeros(COUNTS[0], dtype=np.uint64)])
    for s in np.unique(chosen):
        own = np.flatnonzero(chosen == s)
        for place in range(COUNTS[s] if BITS[s] else 0):
            words[own] |= padded[begin[own] + place] << np.uint64(place * BITS[s])
    return Packed(n, words, escape_at, escaped)


def unpack(packed: Packed) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    words = packed.words
    selector = (words >> np.uint64(60)).astype(np.int64)
    begin = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    out = np.zeros(packed.n + COUNTS[0], dtype=np.uint64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for place in range(COUNTS[s] if BITS[s] else 0):
            out[begin[own] + place] = words[own] >> np.uint64(place * BITS[s]) & mask
    out = out[: packed.n]
    out[packed.escape_at] = packed.escaped
    return out
