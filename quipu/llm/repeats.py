"""Narrow a search for repeated windows down to the few that need a closer look.

A text is a row of symbols (bytes or words) and a window is a fixed number of
them in a row.  Each window names one *anchor*: the short gram inside it with the
smallest hash.  Equal windows name equal anchors, so windows can only repeat
where anchors do, and anchors are far fewer than windows.

Neighbouring windows mostly share an anchor; together they cover its *region*.
All anchors are dealt out by hash once, with a hash of their region:

* an anchor that occurs once settles all its windows: none repeats;
* a region that occurs twice settles them too: all repeat;
* only where an anchor repeats in different regions, as at the edges of copied
  passages, do the regions have to be compared.  One example of each settled
  region joins them, so nothing is lost.

Texts are known by a 64-bit hash, so rows of equal text share one entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.llm.words import mix, ngram_hashes, power_table, whole_windows
from quipu.session import ensure_checkpoint_dir

BUCKETS = 4  # for each shuffle partition
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = 28  # bits that hold a place within the symbols of one pass

REPEATED, COMPARE, EXAMPLE = 1, 2, 3


@dataclass
class Anchors:
    """Anchors of some texts, in order.  Windows from ``low`` to ``high`` belong to each."""

    text: np.ndarray
    place: np.ndarray
    low: np.ndarray
    high: np.ndarray
    token: np.ndarray   # hash of the anchor
    region: np.ndarray  # hash of all symbols of its windows
    nth: np.ndarray     # number of the anchor within its text


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` keys in a row."""
    best, have = keys, 1
    while have < width:
        step = min(have, width - have)
        best = np.minimum(best[:len(best) - step], best[step:])
        have += step
    return best


def find_anchors(symbols: np.ndarray, first: np.ndarray, window: int, gram: int) -> Anchors:
    """``first`` tells where each text begins in the symbols, and their end."""
    none = np.zeros(0, np.int64)
    inside = whole_windows(first, window)
    starts = np.flatnonzero(inside)
    if not len(starts):
        return Anchors(none, none, none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    grams = ngram_hashes(symbols, gram)
    keys = (grams >> np.uint64(_PLACE) << np.uint64(_PLACE)) | np.arange(len(grams), dtype=np.uint64)
    place = (_smallest(keys, window - gram + 1)[starts] & np.uint64((1 << _PLACE) - 1)).astype(np.int64)
    text = np.searchsorted(first, starts, "right") - 1
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(new[1:], len(starts)) - 1
    low, high, place, text = starts[new], starts[last], place[new], text[new]
    # The sum of a region is brought to the power of its first symbol, so equal
    # regions have equal hashes wherever they lie.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * power_table(_BASE, len(symbols))[:len(symbols)], dtype=np.uint64)])
    region = mix((sums[high + window] - sums[low]).astype(np.uint64) * power_table(_INVERSE, len(symbols) + 1)[low]
                 + (high - low).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + (place - low).astype(np.uint64))
    nth = np.arange(len(text)) - np.searchsorted(text, text)
    return Anchors(text, place, low, high, grams[place], region, nth)


def buckets(df: DataFrame) -> int:
    return BUCKETS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _settle(part: pa.Table) -> pa.Table:
    """States of the anchors of one bucket that occur more than once."""
    columns = np.frombuffer(b"".join(part.column("anchors").to_pylist()),
                            [("token", "<u8"), ("region", "<u8"), ("owner", "<i8"), ("nth", "<i4")])
    order = np.lexsort([columns["region"], columns["token"]])
    columns = columns[order]
    new_token = np.concatenate([[True], columns["token"][1:] != columns["token"][:-1]])
    new_region = new_token | np.concatenate([[True], columns["region"][1:] != columns["region"][:-1]])
    of_region, of_token = np.cumsum(new_region) - 1, np.cumsum(new_token) - 1
    copies = np.bincount(of_region)[of_region]
    regions = np.bincount(of_token[new_region])[of_token]
    state = np.where(copies > 1, np.where(new_region & (regions > 1), EXAMPLE, REPEATED), COMPARE)
    found = (copies > 1) | (regions > 1)
    owner, code = columns["owner"][found], (columns["nth"][found].astype(np.int64) << 2) | state[found]
    # Rows of equal text report the same anchors; the greatest code has the example.
    order = np.lexsort([-code, code >> 2, owner])
    owner, code = owner[order], code[order]
    if len(owner):
        one = np.concatenate([[True], (owner[1:] != owner[:-1]) | (code[1:] >> 2 != code[:-1] >> 2)])
        owner, code = owner[one], code[one]
    return pa.table({"owner": owner.astype(np.int64), "code": code})


def text_key(text: str) -> F.Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def join_ranges(owner: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of the same owner that follow each other without a gap, as one."""
    order = np.lexsort([low, owner])
    owner, low, high = owner[order], low[order], high[order]
    if not len(owner):
        return owner, low, high
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (low[1:] > high[:-1] + 1)])
    first = np.flatnonzero(new)
    return owner[first], low[first], np.maximum.reduceat(high, first)


def repeated_windows(docs: DataFrame, text: str, window: int, gram: int,
                     read: Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]],
                     compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """(owner, windows): for each text its repeated windows, as (low, high) ranges of starts.

    ``read`` gives the texts in passes, as (number of the first text, symbols,
    hashes of the symbols, where each text begins).  ``compare`` gets the regions of a bucket
    (owner, low, high, place, symbols) and returns ranges (owner, low, high).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    many = buckets(docs)
    keyed = docs.select(text_key(text).alias("owner"), F.col(text).alias("text"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch.column(0).to_numpy()
            for row, symbols, hashes, first in read(batch.column(1)):
                a = find_anchors(hashes, first, window, gram)
                packed = np.empty(len(a.text), [("token", "<u8"), ("region", "<u8"), ("owner", "<i8"), ("nth", "<i4")])
                packed["token"], packed["region"], packed["nth"] = a.token, a.region, a.nth
                packed["owner"] = owners[row + a.text]
                bucket = (a.token % np.uint64(many)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cut = np.searchsorted(bucket[order], np.arange(many + 1)).tolist()
                packed = packed[order]
                full = [k for k in range(many) if cut[k] < cut[k + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), pa.array([packed[cut[k]:cut[k + 1]].tobytes() for k in full], pa.binary())],
                    ["bucket", "anchors"])

    marks = (keyed.mapInArrow(deal, "bucket int, anchors binary").groupBy("bucket")
             .applyInArrow(_settle, "owner long, code long")
             .groupBy("owner").agg(F.collect_set("code").alias("codes")))
    # Rows of equal text are settled by one of them.
    marked = keyed.join(marks, "owner").dropDuplicates(["owner"]).select("owner", "text", "codes")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, codes = batch.column(0).to_numpy(), batch.column(2)
            for row, symbols, hashes, first in read(batch.column(1)):
                a = find_anchors(hashes, first, window, gram)
                begin = np.searchsorted(a.text, np.arange(len(first)))
                known = [np.asarray(codes[row + i].as_py(), np.int64) for i in range(len(first) - 1)]
                at = np.concatenate([begin[i] + (c >> 2) for i, c in enumerate(known)])
                state = np.concatenate(known) & 3
                own, low, high, place = owners[row + a.text[at]], a.low[at], a.high[at], a.place[at]
                shift = first[a.text[at]]
                place, low, high = place - shift, low - shift, high - shift
                known_by = join_ranges(*(x[state != COMPARE] for x in (own, low, high)))
                ship = np.flatnonzero(state != REPEATED)
                none = np.zeros(len(known_by[0]), np.int64)
                regions = [symbols[x:y + window].tobytes()
                           for x, y in zip((low + shift)[ship].tolist(), (high + shift)[ship].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([x, y[ship]])) for x, y in
                     ((known_by[0], own), (known_by[1], low), (known_by[2], high), (none, place))]
                    + [pa.array(np.concatenate([none, a.token[at[ship]] % np.uint64(many)]).astype(np.int32)),
                       pa.array(np.concatenate([none, state[ship] == COMPARE]).astype(bool)),
                       pa.array([None] * len(none) + regions, pa.binary())],
                    ["owner", "low", "high", "place", "bucket", "open", "symbols"])

    regions = marked.mapInArrow(
        settle, "owner long, low long, high long, place long, bucket int, open boolean, symbols binary").checkpoint()
    compared = (regions.filter("symbols is not null").groupBy("bucket")
                .applyInArrow(compare, "owner long, low long, high long"))
    return (regions.filter("symbols is null").select("owner", "low", "high").unionByName(compared)
            .groupBy("owner").agg(F.collect_list(F.struct("low", "high")).alias("windows")))


def covered(windows: list[dict] | None, size: int, window: int) -> np.ndarray:
    """Which of a text's symbols lie in one of its repeated windows."""
    edges = np.zeros(size + 1, np.int64)
    for w in windows or ():
        edges[w["low"]] += 1
        edges[w["high"] + window] -= 1
    return np.cumsum(edges)[:-1] > 0
