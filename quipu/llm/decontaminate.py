"""Find passages of benchmark items in documents.

An item is looked for by its windows: every n consecutive words, or the whole
item when it is shorter.  A document can only hold a window if it holds each of
its words, so one *necessary* word is enough to find candidates: the rarest of
the window.  Documents look up their words among these, the place of the word
in the window gives the one place where the window could begin, windows that
would not fit into the document go, and the rest is compared word by word.

Items are taken in blocks of bounded size.  A block is broadcast and all
documents pass by it once, so nothing is shuffled and any number of items works.
Words are runs of letters and digits, capitals lowered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.llm.batches import add_columns
from quipu.llm.words import ALPHANUMERIC, find_words, passes, utf8

# Text of the items that are held against all documents in one pass.
BLOCK_BYTES = 32_000_000


class WindowIndex:
    """The windows of a block of items, by their rarest word."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None], window: int):
        data, offsets = utf8(pa.array(texts, pa.string()))
        words = find_words(data, offsets, ALPHANUMERIC, lower=True)
        counts = words.counts
        per_item = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        item = np.repeat(np.arange(len(texts)), per_item)
        nth = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
        start = words.first[item] + nth
        length = np.minimum(counts[item], window)
        column = np.arange(window)
        inside = column < length[:, None]
        at = np.where(inside, start[:, None] + column, 0)
        grams = np.where(inside, words.hashes[at] if len(words.hashes) else np.uint64(0), np.uint64(0))
        # Equal windows of several items are one entry with several items.
        self.grams, which = np.unique(np.column_stack([length.astype(np.uint64), grams]),
                                      axis=0, return_inverse=True)
        self.length, self.grams = self.grams[:, 0].astype(np.int64), self.grams[:, 1:]
        order = np.argsort(which.ravel(), kind="stable")
        self.items = item[order]
        self.item_start = np.searchsorted(which.ravel()[order], np.arange(len(self.length) + 1))
        self.item_ids = item_ids
        # The rarest word: in the fewest items' windows, then the longest.
        distinct, inverse, seen = np.unique(words.hashes, return_inverse=True, return_counts=True)
        size = np.zeros(len(distinct), np.int64)
        size[inverse] = words.ends - words.starts
        known = np.searchsorted(distinct, self.grams)
        known[known == len(distinct)] = 0
        common = (seen[known] << 20) - np.minimum(size[known], (1 << 20) - 1) if len(distinct) else known
        common[column >= self.length[:, None]] = np.iinfo(np.int64).max
        self.place = np.argmin(common, axis=1) if len(common) else np.zeros(0, np.int64)
        key = self.grams[np.arange(len(self.place)), self.place]
        self.by_key = np.argsort(key, kind="stable")
        self.keys, self.key_start = np.unique(key[self.by_key], return_index=True)
        self.key_start = np.append(self.key_start, len(key))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.keys & np.uint64(0xFFFF)] = True

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in some texts' words: first word and window, for each occurrence."""
        word = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFF)])
        key = np.searchsorted(self.keys, hashes[word])
        key[key == len(self.keys)] = 0
        same = self.keys[key] == hashes[word] if len(self.keys) else np.zeros(0, bool)
        word, key = word[same], key[same]
        many = self.key_start[key + 1] - self.key_start[key]
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        window = self.by_key[np.repeat(self.key_start[key], many) + nth]
        word = np.repeat(word, many)
        text = np.searchsorted(first, word, "right") - 1
        start = word - self.place[window]
        fits = (start >= first[text]) & (start + self.length[window] <= first[text + 1])
        start, window = start[fits], window[fits]
        for column in range(self.grams.shape[1]):
            beyond = column >= self.length[window]
            at = np.where(beyond, start, start + column)
            same = beyond | (hashes[at] == self.grams[window, column])
            start, window = start[same], window[same]
        return start, window


def _spans(covered: np.ndarray) -> np.ndarray:
    """First and last-plus-one positions of the runs of true, as rows."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2)


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    for row in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add to each document its words and what it shares with the items.

    New columns: ``n_words``; ``n_hit``, the words that lie inside an occurring
    window; ``hit_spans``, their ranges as packed pairs of little-endian 64-bit
    word positions, end exclusive; and ``item_ids``, the items that have an
    occurring window, as sorted strings.  A null or wordless text has no words
    and an item without words occurs nowhere.  Rows of items that share an id
    count as one item; an item without an id counts for words only.
    """
    spark = docs.sparkSession
    ddl = "n_words long, n_hit long, hit_spans binary, item_ids array<string>"
    for number, block in enumerate(_blocks(items, item_id, item_text)):
        docs = add_columns(docs, text, ddl, _finder(spark.sparkContext.broadcast(block), window, number > 0))
    return docs


def _finder(block, window: int, again: bool):
    """``again``: the documents carry what earlier blocks have found."""
    def prepare():
        index = WindowIndex(*block.value, window)

        def step(texts: pa.Array, part: pa.RecordBatch) -> list[pa.Array]:
            data, offsets = utf8(texts)
            n_words, n_hit, spans, found = [], [], [], []
            for a, b in passes(offsets):
                words = find_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a],
                                   ALPHANUMERIC, lower=True)
                start, which = index.find(words.hashes, words.first)
                edges = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + index.length[which], -1)
                covered = np.cumsum(edges)[:-1] > 0
                owner = np.searchsorted(words.first, start, "right") - 1
                order = np.argsort(owner, kind="stable")
                which, at = which[order], np.searchsorted(owner[order], np.arange(b - a + 1))
                for row in range(b - a):
                    hit = covered[words.first[row]:words.first[row + 1]]
                    ids = set()
                    for w in np.unique(which[at[row]:at[row + 1]]):
                        ids.update(index.items[index.item_start[w]:index.item_start[w + 1]].tolist())
                    ids = {index.item_ids[i] for i in ids} - {None}
                    if again:
                        hit = hit.copy()
                        for x, y in np.frombuffer(part["hit_spans"][a + row].as_py(), "<i8").reshape(-1, 2):
                            hit[x:y] = True
                        ids.update(part["item_ids"][a + row].as_py())
                    n_words.append(len(hit))
                    n_hit.append(int(hit.sum()))
                    spans.append(_spans(hit).astype("<i8").tobytes() if n_hit[-1] else b"")
                    found.append(sorted(ids))
            return [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                    pa.array(spans, pa.binary()), pa.array(found, pa.list_(pa.string()))]

        return step

    return prepare
