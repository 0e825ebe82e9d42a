"""Remove byte strings that occur more than once, by merging sorted suffix runs.

Every string of ``window`` bytes that starts anywhere else too goes.  The anchors
of ``quipu.llm.repeats`` settle most places; what is left are regions around
equal anchors whose surroundings differ.  Their suffixes, from the anchor on, are
sorted and compared:

* suffixes are sorted in runs and front-coded: each as the number of bytes that it
  shares with the one before, and the rest;
* runs are merged by a loser tree that knows how much each waiting suffix shares
  with the last winner.  Of two suffixes the one that shares more comes first,
  without a look at their bytes; only a tie is decided by comparing, beyond what
  both are known to share;
* the merged order comes with the common prefix of neighbours.  A window reaches
  some bytes to the left of the anchor and the rest to the right, so it repeats
  if two suffixes share the rest and the bytes before them are equal.

Defined results: a null text is empty, and a text shorter than the window stays
whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quipu.llm.batches import add_columns
from quipu.llm.repeats import covered, join_ranges, repeated_windows, text_key
from quipu.llm.words import mix, passes, utf8

WINDOW = 200
GRAM = 40
_PASS = 1_000_000

_rng = np.random.default_rng(9)
_BYTES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many bytes two strings share, given that they share ``known``."""
    end = min(len(a), len(b))
    step = 16
    while known < end and a[known:known + step] == b[known:known + step]:
        known = min(known + step, end)
        step *= 2
    step //= 2
    while step:
        if known + step <= end and a[known:known + step] == b[known:known + step]:
            known += step
        else:
            step //= 2
    return known


def front_code(suffixes: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """Each sorted suffix as what it shares with the one before, and the rest."""
    before = b""
    for suffix in suffixes:
        shared = common_prefix(before, suffix)
        yield shared, suffix[shared:]
        before = suffix


def merge(runs: list[list[tuple[int, bytes, int]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded runs of (shared, rest, payload) into (payload, shared, suffix).

    ``shared`` counts the bytes in common with the suffix before, in the run and
    in the result.  The tree holds the losers of all matches on the way from each
    run to the top; a player is [shared with the last winner, suffix, run].
    """
    size = 1 << max(0, (len(runs) - 1).bit_length())
    at = [0] * len(runs)
    end = [-1, b"", -1]  # loses against everyone

    def load(run: int, before: bytes) -> list:
        if run >= len(runs) or at[run] == len(runs[run]):
            return end
        shared, rest, _ = runs[run][at[run]]
        at[run] += 1
        return [shared, before[:shared] + rest, run]

    def play(a: list, b: list) -> tuple[list, list]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if a[0] != b[0]:
            # The one that shares more with the last winner is smaller, and the
            # other shares with it just what it shared with the last winner.
            return (a, b) if a[0] > b[0] else (b, a)
        if a[2] < 0:
            return a, b
        shared = common_prefix(a[1], b[1], a[0])
        if a[1][shared:shared + 1] > b[1][shared:shared + 1] or (a[1] == b[1] and a[2] > b[2]):
            a, b = b, a
        b[0] = shared
        return a, b

    losers: list[list] = [end] * size

    def build(node: int) -> list:
        if node >= size:
            return load(node - size, b"")
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while winner[2] >= 0:
        shared, suffix, run = winner
        yield runs[run][at[run] - 1][2], shared, suffix
        player, node = load(run, suffix), (run + size) // 2
        while node:
            player, losers[node] = play(player, losers[node])
            node //= 2
        winner = player


def compare(part: pa.Table) -> pa.Table:
    """Repeated windows of the regions of one bucket, as ranges of starts."""
    low, high, place = (part.column(c).to_numpy() for c in ("low", "high", "place"))
    owner, is_open = part.column("owner").to_numpy(), part.column("open").to_numpy(zero_copy_only=False)
    symbols = [x.as_py() for x in part.column("symbols")]
    left = [s[:p - a] for s, a, p in zip(symbols, low.tolist(), place.tolist())]
    right = [s[p - a:] for s, a, p in zip(symbols, low.tolist(), place.tolist())]
    runs, begin = [], 0
    for batch in part.to_batches(max_chunksize=4096):
        order = sorted(range(begin, begin + len(batch)), key=lambda i: right[i])
        runs.append([(shared, rest, i) for i, (shared, rest) in zip(order, front_code([right[i] for i in order]))])
        begin += len(batch)
    order, shared = np.zeros(len(right), np.int64), np.zeros(len(right), np.int64)
    for rank, (i, common, _) in enumerate(merge(runs)):
        order[rank], shared[rank] = i, common
    # Hash of the last k bytes before each anchor, grown byte by byte.
    before = np.zeros((WINDOW, len(order)), np.uint8)
    for column, i in enumerate(order.tolist()):
        tail = np.frombuffer(left[i], np.uint8)[::-1]
        before[:len(tail), column] = tail
    most, least = (place - low)[order], (place - high)[order]
    hashes = np.zeros(len(order), np.uint64)
    found = np.zeros((int(most.max(initial=0)) + 1, len(order)), bool)
    for reach in range(len(found)):
        block = np.cumsum(shared < WINDOW - reach).astype(np.uint64)
        here = np.flatnonzero((least <= reach) & (reach <= most))
        key = mix(hashes[here] ^ mix(block[here]))
        by_key = np.argsort(key, kind="stable")
        same = key[by_key][1:] == key[by_key][:-1]
        found[reach, here[by_key[1:][same]]] = True
        found[reach, here[by_key[:-1][same]]] = True
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + _BYTES[before[reach]] if reach < WINDOW else hashes
    found[:, ~is_open[order]] = False
    reach, column = np.nonzero(found)
    start = place[order[column]] - reach
    return pa.table(dict(zip(("owner", "low", "high"), join_ranges(owner[order[column]], start, start))))


def _read(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    data, offsets = utf8(texts)
    for a, b in passes(offsets, _PASS):
        symbols = data[offsets[a]:offsets[b]]
        yield a, symbols, _BYTES[symbols], offsets[a:b + 1] - offsets[a]


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what is left of each text without repeated strings.

    New columns: ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes)
    and ``kept``, the remaining bytes, which may begin or end inside a character.
    """
    windows = repeated_windows(docs, text, WINDOW, GRAM, _read, compare)
    joined = docs.withColumn("_owner", text_key(text)).join(
        windows.withColumnRenamed("owner", "_owner"), "_owner", "left").drop("_owner")

    def prepare():
        def step(texts: pa.Array, part: pa.RecordBatch) -> list[pa.Array]:
            data, offsets = utf8(texts)
            found = part.column(part.schema.names.index("windows"))
            sizes, removed, spans, kept = np.diff(offsets), [], [], []
            for row, size in enumerate(sizes.tolist()):
                gone = covered(found[row].as_py(), size, WINDOW)
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                kept.append(data[offsets[row]:offsets[row + 1]][~gone].tobytes())
            return [pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                    pa.array(kept, pa.binary())]

        return step

    return add_columns(joined, text, "n_bytes long, n_removed long, n_spans long, kept binary", prepare).drop("windows")
