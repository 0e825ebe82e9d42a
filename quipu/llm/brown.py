"""Class-based language model: word classes from exchange clustering, then n-grams of classes.

The chance of a word is that of its class after the class before, times that of
the word within its class.  Classes are few, so their transitions are well known
even where two words never met.

* **Counts.**  Every word of the training texts is counted, dealt out by hash.
* **Types.**  To find the classes, frequent words are types as they are, all others
  by how they end.  The number of types is fixed, so their table of neighbours has
  a proven size, whatever the corpus.
* **Exchange clustering.**  Each type moves to the class that makes the training
  text most likely, given the classes of the rest, until few move.
* **All other words.**  The classes before and after each remaining word are summed,
  and the word joins the class that suits them best.  Only words that training has
  not met keep the class of their ending.
* **Scores.**  A fixed number of common words is broadcast with counts and classes.
  The others meet theirs by hash, packed per document, and send back sums, and their
  classes where two of them are neighbours.

Words are runs without white space, capitals lowered; each text has one end,
which counts as a word.

Defined results: a null text is just its end.  Without training texts all words
are unknown and equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.llm.repeats import buckets
from quipu.llm.words import SPACED, find_words, mix, passes, utf8
from quipu.session import ensure_checkpoint_dir

FREQUENT = 1500   # words that are types of their own
COMMON = 1 << 16  # words whose counts and classes are broadcast
ENDINGS = 512     # types of all other words
CLASSES = 48
ROUNDS = 12
HELD = 1 << 22    # neighbours that a task adds up before it sends them

END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text

# The lowest bits of a word's hash give way to the class of a neighbour, with _AFTER for a following one.
_SLOTS = 128
_AFTER = 64
_WORD = ~np.uint64(_SLOTS - 1)

_OTHER = 255  # in place of the class of a neighbour that has to be looked up as well
_RARE = np.dtype([("word", "<u8"), ("text", "<i4"), ("place", "<i4"), ("before", "u1"), ("after", "u1"), ("ending", "u1")])
_PLACED = np.dtype([("place", "<i4"), ("label", "u1")])


def _bucket(words: np.ndarray, many: int) -> np.ndarray:
    return (mix(words & _WORD) % np.uint64(many)).astype(np.int64)


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, word hashes with ends, their endings, where each text begins)."""
    data, offsets = utf8(texts)
    for a, b in passes(offsets):
        part = data[offsets[a]:offsets[b]]
        words = find_words(part, offsets[a:b + 1] - offsets[a], SPACED, lower=True)
        tail = np.zeros(len(words.starts), np.uint64)
        for back in (1, 2, 3):
            at = np.maximum(words.ends - back, words.starts)
            tail = tail * np.uint64(257) + part[at]
        first = words.first + np.arange(len(words.first))
        hashes, endings = np.full(first[-1], END), np.zeros(first[-1], np.int64)
        inside = np.ones(len(hashes), bool)
        inside[first[1:] - 1] = False
        hashes[inside] = words.hashes
        endings[inside] = (mix(tail) % np.uint64(ENDINGS)).astype(np.int64)
        yield a, hashes, endings, first


@dataclass
class Types:
    """Numbers words by type: the frequent ones first, then endings."""

    frequent: np.ndarray  # sorted hashes

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        types = len(self.frequent) + endings
        if len(self.frequent):
            at = np.searchsorted(self.frequent, hashes)
            at[at == len(self.frequent)] = 0
            types = np.where(self.frequent[at] == hashes, at, types)
        return types

    @property
    def size(self) -> int:
        return len(self.frequent) + ENDINGS


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """(bucket, words, counts): the words of each bucket, packed, in ascending order."""
    many = buckets(docs)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashes for _, hashes, _, _ in _words(batch.column(0))]
            if not found:
                continue
            words, counts = np.unique(np.concatenate(found), return_counts=True)
            bucket = _bucket(words, many)
            order = np.argsort(bucket, kind="stable")
            words, counts = words[order].astype("<u8"), counts[order].astype("<i8")
            cut = np.searchsorted(bucket[order], np.arange(many + 1)).tolist()
            full = [k for k in range(many) if cut[k] < cut[k + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([words[cut[k]:cut[k + 1]].tobytes() for k in full], pa.binary()),
                 pa.array([counts[cut[k]:cut[k + 1]].tobytes() for k in full], pa.binary())],
                ["bucket", "words", "counts"])

    def add(part: pa.Table) -> pa.Table:
        words = np.frombuffer(b"".join(part.column("words").to_pylist()), "<u8")
        counts = np.frombuffer(b"".join(part.column("counts").to_pylist()), "<i8")
        distinct, which = np.unique(words, return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, which, counts)
        # Words are dealt out evenly, so each bucket has about its share of the common ones.
        top = np.argsort(np.where(distinct == END, -np.inf, -total), kind="stable")[:COMMON // many + 8]
        return pa.table({"bucket": part.column("bucket").slice(0, 1), "words": pa.array([distinct.tobytes()], pa.binary()),
                         "counts": pa.array([total.tobytes()], pa.binary()), "n": [int(total.sum())],
                         "distinct": [len(distinct)],
                         "top": pa.array([[(int(w), int(c)) for w, c in zip(distinct[top].astype(np.int64), total[top])]],
                                         pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())])))})

    schema = "bucket int, words binary, counts binary"
    return docs.select(text).mapInArrow(deal, schema).groupBy("bucket").applyInArrow(
        add, f"{schema}, n long, distinct long, top array<struct<word:long,n:long>>")


def neighbours(docs: DataFrame, text: str, types: Types) -> np.ndarray:
    """How often each type follows each other in the training texts; a text begins after an end."""
    size = types.size

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * size, np.int64)
        for batch in batches:
            for _, hashes, endings, _ in _words(batch.column(0)):
                now = types.of(hashes, endings)
                before = np.concatenate([types.of(np.array([END]), np.zeros(1, np.int64)), now[:-1]])
                table += np.bincount(before * size + now, minlength=size * size)
        for row in np.flatnonzero(table.reshape(size, size).any(axis=1)).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array(
                [table[row * size:(row + 1) * size].astype("<i8").tobytes()], pa.binary())], ["type", "after"])

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), "<i8") for x in part.column("after"))
        return pa.table({"type": part.column("type").slice(0, 1), "after": pa.array([total.tobytes()], pa.binary())})

    table = np.zeros((size, size))
    for row in docs.select(text).mapInArrow(pairs, "type int, after binary").groupBy("type") \
            .applyInArrow(add, "type int, after binary").toLocalIterator():
        table[row[0]] = np.frombuffer(row[1], "<i8")
    return table


def _gains(right: np.ndarray, left: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """How well each class suits words with these classes after and before them."""
    after = np.log(joint / joint.sum(axis=1, keepdims=True))
    before = np.log(joint / joint.sum(axis=0))
    return right @ after.T + left @ before


def exchange(table: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """The class of each type.

    With classes fixed for all other types, a type belongs where its neighbours
    to the left and right are least surprising.  All types look for their best
    class at once; half of them may move in a round, so that two don't swap.
    """
    size = len(table)
    total = table.sum(axis=0)
    order = np.argsort(-total, kind="stable")
    label = np.empty(size, np.int64)
    label[order] = np.arange(size) % classes
    for turn in range(rounds):
        member = np.zeros((size, classes))
        member[np.arange(size), label] = 1
        right, left = table @ member, table.T @ member      # classes after and before each type
        best = np.argmax(_gains(right, left, member.T @ right + 0.1), axis=1)
        moves = (best != label) & ((np.arange(size) + turn) % 2 == 0) & (total > 0)
        label[moves] = best[moves]
    return label


def classify(docs: DataFrame, text: str, counted: DataFrame, types: Types, label: np.ndarray,
             joint: np.ndarray, common: np.ndarray) -> DataFrame:
    """Add the class of each counted word: that of its type if frequent, else the one that suits its neighbours.

    ``common_at`` and ``common_labels`` repeat the classes of the words in ``common``;
    ``sums`` has what the counts of each class's words add up to, with one added to each.
    """
    many = buckets(docs)
    frequent = len(types.frequent)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(word and class of a neighbour, how often), added up as far as memory allows."""
        start = label[types.of(np.array([END]), np.zeros(1, np.int64))]
        held, size = [], 0

        def add_up():
            keys, n = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(keys, kind="stable")
            keys, n = keys[order], n[order]
            new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            return keys[new], np.add.reduceat(n, new)

        def send(keys, n):
            bucket = _bucket(keys, many)
            order = np.argsort(bucket, kind="stable")
            keys, n = keys[order].astype("<u8"), n[order].astype("<i8")
            cut = np.searchsorted(bucket[order], np.arange(many + 1)).tolist()
            full = [k for k in range(many) if cut[k] < cut[k + 1]]
            return pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([keys[cut[k]:cut[k + 1]].tobytes() for k in full], pa.binary()),
                 pa.array([n[cut[k]:cut[k + 1]].tobytes() for k in full], pa.binary())], ["bucket", "keys", "n"])

        for batch in batches:
            for _, hashes, endings, _ in _words(batch.column(0)):
                kind = types.of(hashes, endings)
                own = label[kind].astype(np.uint64)
                # The end of a text is a frequent word, so a word always follows.
                at = np.flatnonzero(kind >= frequent)
                before = np.concatenate([start.astype(np.uint64), own[:-1]])[at]
                word = hashes[at] & _WORD
                keys, n = np.unique(np.concatenate([word | before, word | (own[at + 1] + np.uint64(_AFTER))]), return_counts=True)
                if len(keys):
                    held.append((keys, n))
                    size += len(keys)
                if size > HELD:
                    held = [add_up()]
                    size = len(held[0][0])
                    if size > HELD // 2:
                        yield send(*held[0])
                        held, size = [], 0
        if held:
            yield send(*add_up())

    def choose(key, left: pa.Table, right: pa.Table) -> pa.Table:
        words = np.frombuffer(right.column("words")[0].as_py(), "<u8")
        counts = np.frombuffer(right.column("counts")[0].as_py(), "<i8")
        keys = np.frombuffer(b"".join(left.column("keys").to_pylist()), "<u8")
        n = np.frombuffer(b"".join(left.column("n").to_pylist()), "<i8")
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        kind = types.of(words, np.zeros(len(words), np.int64))
        found = label[kind]
        for a in range(0, len(words), 10_000):
            part = words[a:a + 10_000] & _WORD
            low, high = np.searchsorted(keys, part[0]), np.searchsorted(keys, part[-1] + np.uint64(_SLOTS - 1), "right")
            at = np.searchsorted(part, keys[low:high] & _WORD) * _SLOTS + (keys[low:high] % np.uint64(_SLOTS)).astype(np.int64)
            sides = np.bincount(at, n[low:high], len(part) * _SLOTS).reshape(-1, _SLOTS)
            best = np.argmax(_gains(sides[:, _AFTER:_AFTER + CLASSES], sides[:, :CLASSES], joint), axis=1)
            rest = kind[a:a + 10_000] >= frequent
            found[a:a + 10_000][rest] = best[rest]
        at = np.flatnonzero(np.isin(words, common))
        return pa.table({
            "bucket": right.column("bucket"), "words": right.column("words"), "counts": right.column("counts"),
            "labels": pa.array([found.astype("u1").tobytes()], pa.binary()),
            "common_at": pa.array([np.searchsorted(common, words[at]).tolist()], pa.list_(pa.int64())),
            "common_labels": pa.array([found[at].tolist()], pa.list_(pa.int64())),
            "sums": pa.array([np.bincount(found, counts + 1, CLASSES).astype(np.int64).tolist()], pa.list_(pa.int64()))})

    return (docs.select(text).mapInArrow(near, "bucket int, keys binary, n binary").groupBy("bucket")
            .cogroup(counted.select("bucket", "words", "counts").groupBy("bucket"))
            .applyInArrow(choose, "bucket int, words binary, counts binary, labels binary, "
                                  "common_at array<long>, common_labels array<long>, sums array<long>"))


@dataclass
class Model:
    types: Types
    label: np.ndarray          # class of each type
    transitions: np.ndarray    # log10 chance of a class after another
    within: np.ndarray         # log10 of what the counts of a class's words add up to
    common: np.ndarray         # sorted hashes of common words
    counts: np.ndarray         # how often they occur
    common_label: np.ndarray   # and their classes
    total: int
    distinct: int

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes and counts of the common words among these; the others get the class of their ending and 0."""
        label = self.label[self.types.of(hashes, endings)]
        if not len(self.common):
            return label, np.zeros(len(hashes), np.int64)
        at = np.searchsorted(self.common, hashes)
        at[at == len(self.common)] = 0
        there = self.common[at] == hashes
        return np.where(there, self.common_label[at], label), np.where(there, self.counts[at], 0)

    @property
    def start(self) -> np.ndarray:
        """The class that a text begins after."""
        return self.look_up(np.array([END]), np.zeros(1, np.int64))[0]


def follow(docs: DataFrame, text: str, model: Model) -> np.ndarray:
    """How often each class follows each other in the training texts, as far as the broadcast words tell."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for _, hashes, endings, _ in _words(batch.column(0)):
                now = model.look_up(hashes, endings)[0]
                table += np.bincount(np.concatenate([model.start, now[:-1]]) * CLASSES + now, minlength=len(table))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table))), pa.array(table)], ["pair", "n"])

    table = np.zeros(CLASSES * CLASSES)
    for pair, n in docs.select(text).mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        table[pair] = n
    return table.reshape(CLASSES, CLASSES)


def train(docs: DataFrame, text: str = "text") -> tuple[Model, DataFrame]:
    """Fit the model; also return the counted words with their classes, which scoring needs."""
    ensure_checkpoint_dir(docs.sparkSession)
    counted = count_words(docs, text).checkpoint()
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    top = (counted.select(F.explode("top").alias("t")).select("t.*")
           .orderBy(F.col("word") != int(END.astype(np.int64)), F.desc("n"), "word").limit(COMMON).toArrow())
    common, counts = top.column("word").to_numpy().astype(np.uint64), top.column("n").to_numpy()
    types = Types(np.union1d(common[np.argsort(-counts, kind="stable")[:FREQUENT]], [END]))
    by_hash = np.argsort(common)
    common, counts = common[by_hash], counts[by_hash]
    table = neighbours(docs, text, types)
    label = exchange(table)
    member = np.zeros((types.size, CLASSES))
    member[np.arange(types.size), label] = 1
    classified = classify(docs, text, counted, types, label, member.T @ table @ member + 0.1, common).checkpoint()
    common_label = np.zeros(len(common), np.int64)
    sums = np.ones(CLASSES)  # each class also expects one unknown word
    for at, found, more in classified.select("common_at", "common_labels", "sums").toLocalIterator():
        common_label[at] = found
        sums += more
    model = Model(types, label, np.zeros(0), np.log10(sums), common, counts, common_label, int(total), int(distinct))
    joint = follow(docs, text, model)
    # Classes never seen next to each other share what the class frequencies suggest.
    usual = (joint.sum(axis=0) + 1) / (joint.sum() + CLASSES)
    model.transitions = np.log10((joint + 5 * usual) / (joint.sum(axis=1, keepdims=True) + 5))
    return model, classified.select("bucket", "words", "counts", "labels")


def score(docs: DataFrame, model: Model, counted: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its scores under the model and under word counts alone.

    New columns: ``n_tokens``, ``n_known`` (words of the training texts),
    ``base_score`` from counts with one added to each, and ``score``, both as
    log10 of the chance of the whole text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    many = buckets(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known = docs.select(F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_owner"), text)

    def read(texts: pa.Array):
        """(first text, word hashes, classes, counts, which of both are final, where each text begins)."""
        for row, hashes, endings, first in _words(texts):
            label, count = shared.value.look_up(hashes, endings)
            yield row, hashes, label, count, (count > 0) | (hashes == END), first

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All that a text's score needs but what depends on its rare words."""
        m = shared.value
        for batch in batches:
            owners = batch.column(0).to_numpy()
            for row, _, label, count, common, first in read(batch.column(1)):
                before = np.concatenate([m.start, label[:-1]])
                both = common & np.concatenate([[True], common[:-1]])
                sums = [np.concatenate([[0], np.cumsum(x)])[first] for x in
                        (both * m.transitions[before, label] - common * m.within[label], np.log10(count + 1), count > 0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owners[row:row + len(first) - 1]), *(pa.array(np.diff(x)) for x in (first, *sums))],
                    ["_owner", "n", "common_part", "common_logs", "common_seen"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rare words of the texts and the classes next to them."""
        m = shared.value
        for batch in batches:
            owners = batch.column(0).to_numpy()
            for row, hashes, label, _, common, first in read(batch.column(1)):
                at = np.flatnonzero(~common)  # never the last word, which is an end
                if not len(at):
                    continue
                sizes = np.diff(first)
                known = np.where(common, label, _OTHER)
                packed = np.empty(len(at), _RARE)
                packed["word"], packed["ending"] = hashes[at], label[at]
                packed["text"] = np.repeat(np.arange(len(sizes)), sizes)[at]
                packed["before"], packed["after"] = np.concatenate([m.start, known[:-1]])[at], known[at + 1]
                alone = (packed["before"] != _OTHER) & (packed["after"] != _OTHER)
                packed["place"] = np.where(alone, -1, at - first[packed["text"]])
                bucket = _bucket(packed["word"], many)
                order = np.argsort(bucket, kind="stable")
                cut = np.searchsorted(bucket[order], np.arange(many + 1)).tolist()
                packed = packed[order]
                full = [k for k in range(many) if cut[k] < cut[k + 1]]
                own = owners[row:row + len(sizes)].astype("<i8").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), pa.array([own] * len(full), pa.binary()),
                     pa.array([packed[cut[k]:cut[k + 1]].tobytes() for k in full], pa.binary())],
                    ["bucket", "owners", "found"])

    sums = "_owner long, logs double, seen long, part double"

    def look_up(key, left: pa.Table, right: pa.Table) -> pa.Table:
        m = shared.value
        words, counts, labels = (np.frombuffer(right.column(name)[0].as_py() if len(right) else b"", kind)
                                 for name, kind in (("words", "<u8"), ("counts", "<i8"), ("labels", "u1")))
        tables = []
        for owners, found in zip(left.column("owners"), left.column("found")):
            found, ids = np.frombuffer(found.as_py(), _RARE), np.frombuffer(owners.as_py(), "<i8")
            count, label = np.zeros(len(found), np.int64), found["ending"]
            if len(words):
                at = np.searchsorted(words, found["word"])
                at[at == len(words)] = 0
                there = words[at] == found["word"]
                count, label = np.where(there, counts[at], 0), np.where(there, labels[at], label)
            before, after = found["before"], found["after"]
            part = (np.where(before == _OTHER, 0, m.transitions[before % _OTHER, label])
                    + np.where(after == _OTHER, 0, m.transitions[label, after % _OTHER]) - m.within[label])
            logs, seen, part = (np.bincount(found["text"], x, len(ids)) for x in (np.log10(count + 1), count > 0, part))
            open_ = found["place"] >= 0
            placed = np.empty(int(open_.sum()), _PLACED)
            placed["place"], placed["label"] = found["place"][open_], label[open_]
            cut = np.searchsorted(found["text"][open_], np.arange(len(ids) + 1)) * _PLACED.itemsize
            placed = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cut.astype("<i4").tobytes()),
                                                                   pa.py_buffer(placed.tobytes())])
            tables.append(pa.table({"_owner": ids, "logs": logs, "seen": seen.astype(np.int64), "part": part, "placed": placed})
                          .take(np.unique(found["text"])))
        if not tables:
            return pa.table({"_owner": pa.array([], pa.int64()), "logs": pa.array([], pa.float64()), "seen": pa.array([], pa.int64()),
                             "part": pa.array([], pa.float64()), "placed": pa.array([], pa.binary())})
        # Copies of a text come with equal sums.
        every = pa.concat_tables(tables)
        return every.take(np.unique(every.column("_owner").to_numpy(), return_index=True)[1])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the transitions between rare words that follow each other."""
        m = shared.value
        for batch in batches:
            lists = batch.column(4)
            sizes = [sum(map(len, x)) // _PLACED.itemsize for x in lists.to_pylist()]
            placed = np.frombuffer(b"".join(lists.flatten().to_pylist()), _PLACED)
            text_of = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort([placed["place"], text_of])
            placed, text_of = placed[order], text_of[order]
            next_ = np.flatnonzero((text_of[1:] == text_of[:-1]) & (placed["place"][1:] == placed["place"][:-1] + 1))
            more = np.bincount(text_of[next_], m.transitions[placed["label"][next_], placed["label"][next_ + 1]], len(sizes))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(batch.column(3).to_numpy() + more)],
                                             ["_owner", "logs", "seen", "part"])

    rare = (known.mapInArrow(deal, "bucket int, owners binary, found binary").groupBy("bucket")
            .cogroup(counted.select("bucket", "words", "counts", "labels").groupBy("bucket"))
            .applyInArrow(look_up, f"{sums}, placed binary").groupBy("_owner")
            .agg(*[F.sum(x).alias(x) for x in ("logs", "seen", "part")], F.collect_list("placed").alias("placed"))
            .mapInArrow(join_up, sums))
    parts = (known.mapInArrow(add_up, "_owner long, n long, common_part double, common_logs double, common_seen long")
             .dropDuplicates(["_owner"]).join(rare, "_owner", "left")
             .withColumns({x: F.col(f"common_{x}") + F.coalesce(x, F.lit(0)) for x in ("logs", "seen", "part")}))
    new = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), *new)]
    return (docs.select(*[F.col(f"`{c}`") for c in kept], F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_owner"))
            .join(parts, "_owner").select(
                *[F.col(f"`{c}`") for c in kept], F.col("n").alias("n_tokens"), F.col("seen").alias("n_known"),
                (F.col("logs") - F.col("n") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
                (F.col("logs") + F.col("part")).alias("score")))
