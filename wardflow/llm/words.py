"""Words and word shingles of whole Arrow text columns, hashed with numpy.

Texts are read as UTF-8 bytes.  ASCII letters are lower-cased, every other byte
keeps its value, and words are the maximal runs of bytes that are no separator.
A word's hash depends on its bytes alone, so it is the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SLICE_BYTES = 1 << 20


def word_table(separators: bytes) -> np.ndarray:
    """Byte translation: 0 for separators, lower case for A-Z, else the byte itself."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255  # a byte that no UTF-8 text holds, as 0 marks separators
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words end at blanks only.
BLANKS = word_table(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Words hold ASCII letters, digits and everything beyond ASCII.
LETTERS_AND_DIGITS = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers.get("base", ())) < n:
        size = max(n, SLICE_BYTES + (64 << 10))
        for name, base in (("base", BASE), ("inverse", INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["base"][:n], _powers["inverse"][:n]


@dataclass
class Words:
    """Words of some texts: text ``i`` has the words ``bounds[i]`` up to ``bounds[i + 1]``."""

    first: int  # row of the first text in the column
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray  # translated bytes
    starts: np.ndarray  # of each word in data
    ends: np.ndarray

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def read_words(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """Hashed words of a text column, in slices of whole texts of about ``SLICE_BYTES``.

    NULL counts as a text without words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield _hashed(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], table)
        at = to


def _hashed(first: int, data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    data = table[data]
    inside = data != 0
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(first, hashes, np.searchsorted(starts, offsets), data, starts, ends)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    out = np.full(n, np.uint64(size))
    for i in range(size):
        out = out * BASE + hashes[i : i + n]
    return mix(out)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of one text; a shorter text is one shingle, an empty one has none."""
    return np.unique(shingles(hashes, min(size, len(hashes)))) if len(hashes) else hashes
