"""Ranked search: the documents that fit each query best, by weighted words.

The score of a document sums, over the query's terms, a weight that falls with the
documents that hold the term, times a part that grows with its occurrences and
shrinks with the document's length.  All scores are whole numbers, so ranks are exact.

Documents pass by in windows.  In a window, a query works *term at a time* over its
short lists: their scores are summed once into accumulators.  These then count as
one more list, with its largest sum as bound, when the query works *document at a
time* over the long lists.  A document is a candidate only if it is on lists whose
bounds together reach the least score that still matters; on the other lists only
candidates are looked up, and they drop out as soon as the bounds left are too low.
That least score rises from window to window, so common words are mostly skipped.

Every task keeps the best documents of each query; these few rows are merged.
Queries are taken in blocks of bounded size, each broadcast to one pass over all
documents.  Terms are runs of letters and digits, capitals lowered, and are named
by 64-bit hashes.

Defined results: a null text has no terms; queries that share an id are one query
with the terms of all; a document without an id comes last among equals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quipu.llm.batches import fields, slices
from quipu.llm.words import ALPHANUMERIC, Words, find_words, utf8

BLOCK_BYTES = 16_000_000  # text of the queries of one pass
NO_ID = np.iinfo(np.int64).max
SCALE, SATURATION = 1_000_000_000, 1000
SHORT_PART = 8  # short lists together have at most this part of a window's documents
BUCKETS = 64    # in which the rows of many tasks are merged first


@dataclass
class Queries:
    """The terms of some queries: each term once, and the places of every query's terms."""

    ids: list
    terms: np.ndarray
    of_query: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Queries:
        words = _words(pa.array(texts, pa.string()))
        terms, place = np.unique(words.hashes, return_inverse=True)
        own: dict = {}
        for n, i in enumerate(ids):
            own.setdefault(i, []).append(place[words.first[n]:words.first[n + 1]])
        return cls([*own], terms, [np.unique(np.concatenate(x)) for x in own.values()])

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Term, text and number of occurrences of the queries' terms in some texts, by term and text."""
        texts = len(words.first) - 1
        if not len(self.terms) or not len(words.hashes):
            return (np.zeros(0, np.int64),) * 3
        place = np.searchsorted(self.terms, words.hashes)
        place[place == len(self.terms)] = 0
        same = self.terms[place] == words.hashes
        pairs, times = np.unique(place[same] * texts + words.text_of()[same], return_counts=True)
        return pairs // texts, pairs % texts, times


def _words(texts: pa.Array) -> Words:
    data, offsets = utf8(texts)
    return find_words(data, offsets, ALPHANUMERIC, lower=True)


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    """Queries in blocks of bounded text; equal ids stay together."""
    ids, texts, size = [], [], 0
    for query, text in queries.distinct().orderBy("id").toLocalIterator():
        if size >= BLOCK_BYTES and query != ids[-1]:
            yield Queries.of(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(query)
        texts.append(text)
        size += len(text or "")
    if ids:
        yield Queries.of(ids, texts)


def _statistics(docs: DataFrame, shared, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms with repeats, and for each query term the documents that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, holding, documents, length = shared.value, np.zeros(terms, np.int64), 0, 0
        for batch in batches:
            for part in slices(batch, 1):
                words = _words(part.column(1))
                documents += int((words.counts > 0).sum())
                length += len(words.hashes)
                holding += np.bincount(queries.find(words)[0], minlength=terms)
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *held], pa.int64()),
                                          pa.array([documents, length, *holding[held]], pa.int64())], names=["term", "n"])

    found = dict(map(tuple, docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(t, 0) for t in range(terms)], np.int64)


class Searcher:
    """Holds the best documents of each query while windows of documents pass by."""

    def __init__(self, queries: Queries, weights: np.ndarray, documents: int, length: int, most: int):
        self.queries, self.weights, self.most = queries, weights, most
        self.documents, self.length = documents, length
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]  # scores, ids

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        """Rank one more window of documents."""
        words = _words(texts)
        term, text, times = self.queries.find(words)
        norm = 10 + 90 * words.counts * self.documents // max(self.length, 1)
        score = self.weights[term] * (SCALE * times // (SATURATION * times + 8 * norm[text]))
        start = np.searchsorted(term, np.arange(len(self.weights) + 1))
        bound = np.zeros(len(self.weights), np.int64)
        there = np.flatnonzero(np.diff(start))
        if len(there):
            bound[there] = np.maximum.reduceat(score, start[there])
        for query, terms in enumerate(self.queries.of_query):
            terms = terms[bound[terms] > 0]
            if len(terms):
                self._rank(query, ids, [(text[start[t]:start[t + 1]], score[start[t]:start[t + 1]]) for t in terms],
                           bound[terms])

    def _rank(self, query: int, ids: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]],
              bounds: np.ndarray) -> None:
        scores, names = self.best[query]
        least = int(scores[-1]) if len(scores) == self.most else 1
        if bounds.sum() < least:
            return
        # Term at a time: the short lists become one.
        sizes = np.array([len(docs) for docs, _ in lists])
        order = np.argsort(sizes, kind="stable")
        short = int(np.searchsorted(np.cumsum(sizes[order]), len(ids) // SHORT_PART, "right"))
        if short > 1:
            docs, where = np.unique(np.concatenate([lists[n][0] for n in order[:short]]), return_inverse=True)
            sums = np.zeros(len(docs), np.int64)
            np.add.at(sums, where, np.concatenate([lists[n][1] for n in order[:short]]))
            lists = [(docs, sums), *(lists[n] for n in order[short:])]
            bounds = np.append(sums.max(), bounds[order[short:]])
        # Document at a time: only lists whose bounds reach the least score give candidates.
        order = np.argsort(bounds, kind="stable")
        reach = np.cumsum(bounds[order])
        needed = int(np.searchsorted(reach, least))
        total = np.zeros(len(ids), np.int64)
        for n in order[needed:]:
            total[lists[n][0]] += lists[n][1]
        docs = np.flatnonzero(total)
        for n in range(needed - 1, -1, -1):
            docs = docs[total[docs] + reach[n] >= least]
            if not len(docs):
                return
            listed, values = lists[order[n]]
            at = np.searchsorted(listed, docs)
            at[at == len(listed)] = 0
            found = listed[at] == docs
            total[docs[found]] += values[at[found]]
        docs = docs[total[docs] >= least]
        scores, names = np.append(scores, total[docs]), np.append(names, ids[docs])
        order = np.lexsort((names, -scores))[:self.most]
        self.best[query] = scores[order], names[order]


def _rank(rows: DataFrame, groups: list[str], most: int) -> DataFrame:
    window = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= most)


def search(docs: DataFrame, queries: DataFrame, most: int = 10, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``most`` best documents of every query: query id, rank from 1, doc_id and score.

    Only scores above 0 count; of equal scores the least id comes first.  Ids of
    documents are whole numbers.  Queries without any match have no row.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    queries = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))
    kind = queries.schema["id"].dataType
    found = spark.createDataFrame([], f"query {kind.simpleString()}, doc_id long, score long")
    for block in _blocks(queries):
        shared = spark.sparkContext.broadcast(block)
        found = found.unionByName(_best(docs, shared, len(block.terms), most, kind.simpleString()))
    merged = _rank(found.withColumn("bucket", F.pmod(F.hash("doc_id"), F.lit(BUCKETS))), ["query", "bucket"], most)
    return _rank(merged, ["query"], most).select(F.col("query").alias(query_id), F.col("rank").cast("int").alias("rank"),
                                                 "doc_id", "score")


def _best(docs: DataFrame, shared, terms: int, most: int, kind: str) -> DataFrame:
    """The best documents of each query within each task."""
    documents, length, holding = _statistics(docs, shared, terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(shared.value, weights, documents, length, most)
        for batch in batches:
            for part in slices(batch, 1):
                searcher.add(part.column(0).fill_null(NO_ID).to_numpy(), part.column(1))
        schema = pa.schema([("query", query_type), ("doc_id", pa.int64()), ("score", pa.int64())])
        for query, (scores, names) in zip(searcher.queries.ids, searcher.best):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query] * len(scores), query_type), pa.array(names, mask=names == NO_ID), pa.array(scores)],
                    schema=schema)

    query_type = to_arrow_type(fields(f"query {kind}")[0].dataType)
    return docs.mapInArrow(run, f"query {kind}, doc_id long, score long")
