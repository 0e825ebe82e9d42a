"""Remove passages of words that occur more than once, with an index per shard.

Every passage of ``window`` words that starts anywhere else too goes.  The
anchors of ``quipu.llm.repeats`` settle most places and deal the rest out to
shards: regions around equal anchors whose surroundings differ.  Each shard
indexes its regions once and streams them past the index:

* the index is the Burrows-Wheeler transform of the regions in a wavelet tree,
  one bit vector for each bit of a word's number, packed and with counts;
* a backward search extends a match word by word to the left, by two counts in
  the tree, and stops as soon as only one place is left.  How far it gets is the
  matching statistic of the place where it began;
* places whose statistic reaches the window are reported.

Defined results: a null text has no words, and a text with fewer words than the
window stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quipu.llm.batches import add_columns
from quipu.llm.repeats import covered, join_ranges, repeated_windows, text_key
from quipu.llm.words import SPACED, find_words, passes, utf8

WINDOW = 35
GRAM = 8
_PASS = 2_000_000


class WaveletTree:
    """Counts how often a number occurs before a place in an array."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.levels = []
        for bit in reversed(range(self.bits)):
            ones = (values >> bit & 1).astype(bool)
            padded = np.zeros(-(-(len(ones) + 1) // 64) * 64, bool)
            padded[:len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed).astype(np.int64))])
            self.levels.append((packed, before, len(ones) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def count(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each value occurs before each place."""
        start = np.zeros(len(place), np.int64)
        for level, (packed, before, zeros) in enumerate(self.levels):
            one = (value >> (self.bits - 1 - level) & 1).astype(bool)
            sides = []
            for at in (start, place):
                word = at >> 6
                mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones = before[word] + np.bitwise_count(packed[word] & mask)
                sides.append(np.where(one, zeros + ones, at - ones))
            start, place = sides
        return place - start


class FMIndex:
    """Index of a text of numbers; 0 separates its parts."""

    def __init__(self, text: np.ndarray):
        # Separators differ, so every suffix has its place after a few doublings.
        rank = np.where(text == 0, np.cumsum(text == 0), text + len(text))
        rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
        length = 1
        while True:
            after = np.zeros(len(rank), np.int64)
            after[:-length] = rank[length:] + 1
            key = rank * (len(rank) + 1) + after
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
            rank[order] = new
            length *= 2
            if new[-1] == len(rank) - 1 or length >= len(rank):
                break
        self.tree = WaveletTree(text[order - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])

    def statistics(self, text: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
        """Longest part of the text before each end that occurs twice in the index, up to ``most``."""
        length = np.zeros(len(ends), np.int64)
        going = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.smaller[-1])
        for step in range(most):
            symbol = text[ends[going] - 1 - step]
            counts = self.tree.count(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
            low = self.smaller[symbol] + counts[:len(symbol)]
            high = self.smaller[symbol] + counts[len(symbol):]
            often = high - low > 1
            going, low, high = going[often], low[often], high[often]
            length[going] += 1
        return length


def compare(part: pa.Table) -> pa.Table:
    """Repeated windows of the regions of one shard, as ranges of starts."""
    owner, low, high = (part.column(c).to_numpy() for c in ("owner", "low", "high"))
    is_open = part.column("open").to_numpy(zero_copy_only=False)
    regions = [np.frombuffer(x.as_py(), "<u8") for x in part.column("symbols")]
    sizes = np.array([len(r) + 1 for r in regions])
    begin = np.cumsum(sizes) - sizes
    text = np.zeros(sizes.sum(), np.int64)
    words = np.ones(len(text), bool)
    words[begin + sizes - 1] = False
    text[words] = np.unique(np.concatenate(regions), return_inverse=True)[1] + 1
    many = np.where(is_open, high - low + 1, 0)
    region = np.repeat(np.arange(len(regions)), many)
    nth = np.arange(len(region)) - np.repeat(np.cumsum(many) - many, many)
    found = FMIndex(text).statistics(text, begin[region] + nth + WINDOW, WINDOW) == WINDOW
    start = (low[region] + nth)[found]
    return pa.table(dict(zip(("owner", "low", "high"), join_ranges(owner[region][found], start, start))))


def _read(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    data, offsets = utf8(texts)
    for a, b in passes(offsets, _PASS):
        words = find_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], SPACED)
        yield a, words.hashes, words.hashes, words.first


def remove_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what is left of each text without repeated passages.

    New columns: ``n_words``, ``n_removed`` and ``kept``, the remaining words
    with one space between them.
    """
    windows = repeated_windows(docs, text, WINDOW, GRAM, _read, compare)
    joined = docs.withColumn("_owner", text_key(text)).join(
        windows.withColumnRenamed("owner", "_owner"), "_owner", "left").drop("_owner")

    def prepare():
        def step(texts: pa.Array, part: pa.RecordBatch) -> list[pa.Array]:
            found = part.column(part.schema.names.index("windows")).to_pylist()
            sizes, removed, kept = [], [], []
            for t, windows in zip(texts.to_pylist(), found):
                data, offsets = utf8(pa.array([t or ""]))
                words = find_words(data, offsets, SPACED)
                gone = covered(windows, len(words.starts), WINDOW)
                sizes.append(len(gone))
                removed.append(int(gone.sum()))
                raw = data.tobytes()
                kept.append(b" ".join(raw[a:b] for a, b in zip(words.starts[~gone].tolist(), words.ends[~gone].tolist())))
            return [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string())]

        return step

    return add_columns(joined, text, "n_words long, n_removed long, kept string", prepare).drop("windows")
