"""Words and word n-grams of many texts at once, as numpy arrays.

The functions take an Arrow string column and work on its UTF-8 buffer, so a
task handles a whole batch with a few array passes instead of a Python loop
per word.  A word is a maximal run of bytes that a class table accepts; every
class used here breaks only at ASCII bytes, so a run never splits a character.

Words are named by 64-bit hashes.  Equal words have equal hashes everywhere;
two of n different words share one with a chance of about n squared / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that one array pass takes at a time; a longer text is a pass of its own.
PASS_BYTES = 4_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def byte_class(separators: bytes) -> np.ndarray:
    """A 256-entry table that is true for the bytes a word is made of."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


# Words as runs without white space.
SPACED = byte_class(b" \t\n\v\f\r")
# Words as runs of letters and digits; capitals count once they are lowered.
ALPHANUMERIC = byte_class(bytes(range(0x30)) + bytes(range(0x3A, 0x41)) +
                          bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80)))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return values[_LOWER] if lower else values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def power_table(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2**64, for at least ``size`` exponents."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        # Short texts need only a short table; twice their size saves making it anew for the next ones.
        factors = np.full(max(size, min(2 * size, PASS_BYTES + 1)), base, np.uint64)
        factors[0] = 1
        have = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return have


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def passes(offsets: np.ndarray, limit: int = PASS_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts have about ``limit`` bytes together."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, min(end, rows)
        row = end


@dataclass
class Words:
    """The words of some texts: byte ranges, hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more entry than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED,
               lower: bool = False) -> Words:
    """Words of the texts that lie in ``data`` between ``offsets``."""
    size = len(data)
    if lower:
        word_bytes = word_bytes[_LOWER]
    inside = word_bytes[data]
    before = np.empty(size + 1, bool)
    before[0], before[1:] = False, inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.empty(size + 1, bool)
    after[:-1], after[-1] = inside, False
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    if len(starts):
        values = _VALUES[lower][data]
        values *= power_table(_BASE, size)[:size]
        values[~inside] = 0
        hashes = np.add.reduceat(values, starts)
        hashes *= power_table(_INVERSE, size)[starts]
        hashes = mix(hashes)
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every n consecutive entries; empty when there are fewer.

    Longer grams are put together from two shorter ones, so the cost grows
    with the logarithm of n.
    """
    n = int(n)
    if len(hashes) < n:
        return np.zeros(0, np.uint64)

    def build(k: int) -> np.ndarray:
        if k == 1:
            return hashes
        half = build(k // 2)
        grams = half[:len(half) - k // 2] * np.uint64(pow(_GRAM, k // 2, 1 << 64)) + half[k // 2:]
        if k % 2:
            grams = grams[:-1] * np.uint64(_GRAM) + hashes[k - 1:]
        return grams

    return mix(build(n))


def whole_windows(first: np.ndarray, n: int) -> np.ndarray:
    """For every n consecutive words: do they lie in one text?"""
    total = int(first[-1])
    if total < n:
        return np.zeros(0, bool)
    ends = np.repeat(first[1:], np.diff(first))[:total - n + 1]
    return np.arange(total - n + 1) + n <= ends
