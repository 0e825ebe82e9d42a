"""Group documents whose word n-grams overlap, by a grouped prefix join.

Two documents link when their sets of shingles (n-grams of words) have a Jaccard
similarity of at least ``threshold``.  Put all shingles into one global order,
frequent ones last.  Sets that overlap that much share at least one of the first
few shingles in this order, their *prefix*.  So the join works on prefixes:

1. Documents with equal sets form one class.  Only classes take part in the join.
2. Prefixes are dealt out by shingle.  Each shingle gives the group of classes that
   have it; equal groups are counted once, with their number of shingles.
3. The places of a common shingle in two prefixes bound the overlap from above;
   pairs that can't reach the threshold go.  So do those whose sets differ too
   much by their parity bits.  The rest is verified on the whole sets.

Documents are reported by component, so a list of m similar documents must not
become m * m pairs.  A first round only pairs each class with the head of one
list.  Heads are typical classes, with few rare shingles, so the links found join
most families at once.  A second round takes all remaining pairs whose classes
are still apart, so no link is lost.

Defined results: a document with fewer words than a shingle has one shingle of
all its words; without words it has none and links with nothing.  A null key is
never the name of a component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.llm.batches import add_columns, slices
from quipu.llm.words import SPACED, find_words, ngram_hashes, passes, utf8, whole_windows
from quipu.operators.components import connected_components
from quipu.session import ensure_checkpoint_dir

# The frequent shingles that go last in the order; the table is broadcast.
FREQUENT = 1 << 19
BUCKETS = 4  # for each shuffle partition
SLOTS = 1 << 22
PAIRS = 1 << 19  # compared at once
GATHERED = 16 << 20  # bytes of sets that are dealt with at once

_SHINGLE = np.uint64((1 << 48) - 1)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text, capitals lowered."""
    data, offsets = utf8(texts)
    for a, b in passes(offsets):
        words = find_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], SPACED, lower=True)
        grams = ngram_hashes(words.hashes, n)
        for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if end - start >= n:
                yield np.unique(grams[start:end - n + 1])
            else:
                yield ngram_hashes(words.hashes[start:end], end - start) if end > start else grams[:0]


def _pack(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash: enough to compare two sets."""
    high = shingles >> np.uint64(16)
    return (high >> np.uint64(16)).astype("<u4").tobytes() + (high & np.uint64(0xFFFF)).astype("<u2").tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    n = len(packed) // 6
    return (np.frombuffer(packed, "<u4", n).astype(np.uint64) << np.uint64(16)) | np.frombuffer(packed, "<u2", n, 4 * n)


def _describe(texts: pa.Array, n: int, contents: Callable[[np.ndarray], bytes]) -> list[pa.Array]:
    """Size, class and contents of each text's set.  A class is named by a hash of its set."""
    found = [*shingle_sets(texts, n)]
    return [pa.array(map(len, found), pa.int64()),
            pa.array([int.from_bytes(hashlib.blake2b(x.tobytes(), digest_size=8).digest(), signed=True)
                      for x in found], pa.int64()),
            pa.array(map(contents, found), pa.binary())]


def _classes(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """(size, node, content) with the shingles of each text of batches with one column."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, 0):
            held.append(pa.RecordBatch.from_arrays(_describe(part.column(0), n, _pack), ["size", "node", "content"]))
            size += held[-1].nbytes
            if size > GATHERED:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _needed(size: int, threshold: int) -> int:
    """Least overlap of a set with any set that it can link with."""
    return -(-threshold * size // 100)


def _frequent(texts: DataFrame, n: int) -> np.ndarray:
    """Shingles that occur often within batches of sets, the least frequent first.

    Any fixed order gives right results; this one keeps shared passages out of
    the prefixes.  Every batch reports what it holds three times or more.
    """
    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _classes(batches, n):
            found = [_unpack(x) for x in batch.column("content").to_pylist()]
            values, counts = np.unique(np.concatenate(found), return_counts=True) if found else ([], [])
            kept = np.asarray(counts) > 2
            yield pa.RecordBatch.from_arrays([pa.array(np.asarray(values)[kept].astype(np.int64)),
                                              pa.array(np.asarray(counts)[kept].astype(np.int64))], ["shingle", "n"])

    rows = (texts.mapInArrow(often, "shingle long, n long").groupBy("shingle")
            .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow())
    return rows.column("shingle").to_numpy()[::-1].astype(np.uint64)


def _prefix(shingles: np.ndarray, size: int, frequent: np.ndarray, by_value: np.ndarray) -> tuple[np.ndarray, int]:
    """The first shingles in the global order, and the share (0 to 255) of frequent ones among them."""
    if not len(frequent):
        return shingles[:size], 0
    at = np.searchsorted(frequent[by_value], shingles)
    at[at == len(frequent)] = 0
    rank = np.where(frequent[by_value[at]] == shingles, by_value[at] + 1, 0)
    first = np.argsort(rank, kind="stable")[:size]
    return shingles[first], int((rank[first] > 0).mean() * 255)


# A prefix shingle on its way to its list.  The word holds the shingle's 48 bits
# and, above them, how typical its class is.  Places from 65,535 on count as that.
_ENTRY = np.dtype([("word", "<u8"), ("node", "<i8"), ("size", "<i4"), ("place", "<u2")])
_LIST = "members array<long>, sizes array<int>, places array<int>, n long"


def _lists(texts: DataFrame, n: int, threshold: int) -> DataFrame:
    """Lists of classes with a common prefix shingle, the most typical class first.

    ``places`` tells where the shingle stands in each class's prefix and ``n``
    how many shingles have just this list; of their places the first counts.
    """
    spark = texts.sparkSession
    buckets = BUCKETS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = spark.sparkContext.broadcast(_frequent(texts, n))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = order.value
        by_value = np.argsort(frequent)
        for batch in _classes(batches, n):
            found = []
            rows = {node: (size, packed) for size, node, packed in zip(*(c.to_pylist() for c in batch.columns)) if size}
            for node, (size, packed) in rows.items():
                prefix, typical = _prefix(_unpack(packed), size - _needed(size, threshold) + 1, frequent, by_value)
                entries = np.empty(len(prefix), _ENTRY)
                entries["word"] = prefix | np.uint64(typical << 48)
                entries["node"], entries["size"] = node, size
                entries["place"] = np.minimum(np.arange(len(prefix)), 0xFFFF)
                found.append(entries)
            if not found:
                continue
            entries = np.concatenate(found)
            bucket = (entries["word"] & _SHINGLE) % np.uint64(buckets)
            by_bucket = np.argsort(bucket, kind="stable")
            entries = entries[by_bucket]
            cut = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1).astype(np.uint64)).tolist()
            full = [k for k in range(buckets) if cut[k] < cut[k + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([entries[cut[k]:cut[k + 1]].tobytes() for k in full], pa.binary())],
                ["bucket", "entries"])

    def gather(part: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(part.column("entries").to_pylist()), _ENTRY)
        token, typical = entries["word"] & _SHINGLE, (entries["word"] >> np.uint64(48)).astype(np.int64)
        order = np.lexsort([entries["node"], -typical, token])
        entries, token = entries[order], token[order]
        # Copies of a class in other batches bring the same entries.
        new = np.concatenate([[True], (token[1:] != token[:-1]) | (entries["node"][1:] != entries["node"][:-1])])
        entries, token = entries[new], token[new]
        cut = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1], [True]]))
        shared = np.flatnonzero(np.diff(cut) > 1)
        found: dict[bytes, list] = {}
        for a, b in zip(cut[shared].tolist(), cut[shared + 1].tolist()):
            members, places = entries["node"][a:b], entries["place"][a:b].astype(np.int32)
            known = found.setdefault(members.tobytes(), [members, entries["size"][a:b], places, 0])
            known[2] = np.minimum(known[2], places)
            known[3] += 1
        columns = [*zip(*found.values())] or [[]] * 4
        kinds = (pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64())
        return pa.table({name: pa.array(column, kind) for name, column, kind in
                         zip(("members", "sizes", "places", "n"), columns, kinds)})

    return (texts.mapInArrow(deal, "bucket int, entries binary")
            .groupBy("bucket").applyInArrow(gather, _LIST))


def _largest(size, place, threshold: int):
    """Size of the largest set that can link with one whose first common shingle stands at this place."""
    return (size - place) * (100 + threshold) // threshold - size


def _heads(lists: DataFrame, threshold: int) -> DataFrame:
    """(a, b): each class with the one head of its lists that it shares most prefix shingles with."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n = [], [], []
            for members, sizes, places, times in zip(*batch.columns):
                node, size, place = (np.asarray(x.values) for x in (members, sizes, places))
                most = _largest(size.astype(np.int64), place, threshold)
                fits = (size <= most[0]) & (size[0] <= most)
                fits[0] = False
                a.append(node[fits])
                b.append(np.full(len(a[-1]), node[0]))
                n.append(np.full(len(a[-1]), times.as_py()))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b, n)], ["a", "b", "n"])

    return (lists.mapInArrow(pair, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
            .groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b")))


def _apart(lists: DataFrame, joined: DataFrame, threshold: int) -> DataFrame:
    """(a, b): all pairs of a list that are in different components and can link."""
    members = (lists.withColumn("list", F.monotonically_increasing_id())
               .select("list", F.explode(F.arrays_zip("members", "sizes", "places")).alias("m"))
               .select("list", F.col("m.members").alias("node"), F.col("m.sizes").alias("size"), F.col("m.places").alias("place"))
               .join(joined, "node").groupBy("list")
               .agg(*[F.collect_list(F.struct("size", "node", "place", "component")).alias("m"),
                      F.min("component").alias("low"), F.max("component").alias("high")])
               .filter("low <> high"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for m in batch.column(0):
                size, node, place, component = (np.asarray(x) for x in m.values.flatten())
                order = np.argsort(size, kind="stable")
                size, node, place, component = size[order].astype(np.int64), node[order], place[order], component[order]
                most = _largest(size, place, threshold)
                # Members of the greatest component only meet the others.
                names, which, counts = np.unique(component, return_inverse=True, return_counts=True)
                others = np.flatnonzero(which != np.argmax(counts))
                low = np.searchsorted(size, -(-threshold * size[others] // 100))
                many = np.maximum(np.searchsorted(size, most[others], "right") - low, 0)
                total = np.cumsum(many)
                start = 0
                while start < len(others):
                    # Some hundred thousand pairs at a time, or those of one member.
                    end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS, "right")))
                    k = many[start:end]
                    x = np.repeat(others[start:end], k)
                    y = np.repeat(low[start:end] - np.cumsum(k) + k, k) + np.arange(k.sum())
                    fits = (size[x] <= most[y]) & (component[x] != component[y])
                    x, y = node[x[fits]], node[y[fits]]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])
                    start = end

    return members.select("m").mapInArrow(pair, "a long, b long").distinct()


def parity_bits(shingles: np.ndarray) -> bytes:
    """Whether an odd number of a set's shingles falls into each slot, one bit a slot.

    The slots are a power of two, two to four for each shingle and 64 at least.
    """
    slots = max(64, 1 << int(2 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    at = (shingles & np.uint64(slots - 1)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=slots) & 1).astype(bool), bitorder="little").tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """A lower bound of the number of shingles that only one of two sets has, from their parity bits.

    Common shingles cancel out, and each other shingle changes one slot.  The
    longer bits are folded to the shorter ones' slots first.
    """
    if len(x) < len(y):
        x, y = y, x
    bits, size = int.from_bytes(x, "little"), 8 * len(x)
    while size > 8 * len(y):
        size //= 2
        bits = (bits >> size) ^ (bits & ((1 << size) - 1))
    return (bits ^ int.from_bytes(y, "little")).bit_count()


def _sets_of(rows: DataFrame, pairs: DataFrame, n: int | None = None) -> DataFrame:
    """One row for each class that is in a pair, and few others, with its contents.

    ``rows`` are classes with their contents or, if ``n`` is given, texts whose
    shingles are wanted.  The pairs' classes mark slots of a table of fixed size;
    sets without a mark go before the shuffle.
    """
    slots = (pairs.select(F.explode(F.array("a", "b")).alias("node"))
             .select((F.col("node").bitwiseAND(SLOTS - 1)).alias("slot")).distinct().toArrow())
    marked = np.zeros(SLOTS, bool)
    marked[slots.column(0).to_numpy()] = True
    shared = rows.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches if n is None else _classes(batches, n):
            yield batch.filter(pa.array(wanted[batch.column("node").to_numpy() & (SLOTS - 1)]))

    return rows.mapInArrow(keep, "size long, node long, content binary").dropDuplicates(["node"])


def _with_both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs with the sizes (m, n) and the contents (x, y) of both their sets."""
    return (pairs.select("a", "b").join(sets.withColumnsRenamed({"node": "a", "size": "m", "content": "x"}), "a")
            .join(sets.withColumnsRenamed({"node": "b", "size": "n", "content": "y"}), "b")
            .select("a", "b", "m", "n", "x", "y"))


def _verify(pairs: DataFrame, parities: DataFrame, texts: DataFrame, n: int, threshold: int) -> DataFrame:
    """The pairs whose whole sets reach the threshold, as edges (src, dst).

    ``parities`` has the parity bits of each class.  They take a twentieth of a
    set's room and rule out most pairs that only share a passage, so that whole
    sets travel for few others than links.
    """
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = (100 - threshold) * (batch.column(2).to_numpy() + batch.column(3).to_numpy())
            apart = [least_difference(x.as_py(), y.as_py()) for x, y in zip(batch.column(4), batch.column(5))]
            yield batch.select([0, 1]).filter(pa.array((100 + threshold) * np.asarray(apart, np.int64) <= both))

    pairs = pairs.checkpoint()
    pairs = (_with_both(pairs, _sets_of(parities, pairs))
             .mapInArrow(possible, "a long, b long").checkpoint())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(4), batch.column(5)):
                x, y = _unpack(x.as_py()), _unpack(y.as_py())
                merged = np.concatenate([x, y])
                merged.sort(kind="stable")
                common = int((merged[1:] == merged[:-1]).sum())
                linked.append(100 * common >= threshold * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["src", "dst"]) \
                .filter(pa.array(linked, pa.bool_()))

    return _with_both(pairs, _sets_of(texts, pairs, n)).mapInArrow(compare, "src long, dst long")


def components(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5,
               threshold: int = 75) -> DataFrame:
    """(key, n_shingles, component_id) of every document.

    ``key`` is an integer column; ``component_id`` is the smallest key that can
    be reached over links, ``threshold`` the least similarity in percent.  ``docs``
    is read several times, so store what is costly to compute.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    # All sets together are about as large as the texts, so only their parity bits
    # are stored; the sets are made from the texts again where they are needed.
    stored = add_columns(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), "text",
                         "size long, node long, content binary",
                         lambda: lambda texts, _: _describe(texts, n, lambda x: parity_bits(x >> np.uint64(16)))
                         ).drop("text").checkpoint()
    nodes = stored.select("key", "size", "node")
    parities = stored.select("size", "node", "content")
    texts = docs.select(F.col(text).alias("text"))
    sizes = nodes.filter("size > 0").select("node", "size").distinct()

    lists = _lists(texts, n, threshold).checkpoint()
    links = _verify(_heads(lists, threshold), parities, texts, n, threshold).checkpoint()
    joined = connected_components(sizes.select("node"), links, "node").checkpoint()
    more = _verify(_apart(lists, joined, threshold), parities, texts, n, threshold)
    labels = connected_components(sizes.select("node"), links.unionByName(more), "node")
    named = nodes.join(labels, "node", "left")
    least = named.groupBy("component").agg(F.min("key").alias("least"))
    return named.join(least, "component", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.coalesce("least", "key").alias("component_id"))
