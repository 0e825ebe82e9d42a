"""Ranks against scores of every document and query worked out one by one, on texts made up for the test."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quipu.llm import queries, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, most=10):
    bags = [(i, terms(t)) for i, t in docs]
    documents, length = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    holding = {}
    for _, bag in bags:
        for term in set(bag):
            holding[term] = holding.get(term, 0) + 1
    wanted = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(terms(t))
    found = []
    for item, own in wanted.items():
        scores = []
        for i, bag in bags:
            m = 10 + 90 * len(bag) * documents // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * bag.count(t) // (1000 * bag.count(t) + 8 * m)) for t in own & set(bag))
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        found += [(item, n, None if i == math.inf else i, -s) for n, (s, i) in enumerate(sorted(scores)[:most], 1)]
    return found


@pytest.fixture(scope="module")
def tables():
    pick = random.Random(8)
    common, rare = ["the", "of", "Été", "x1"], [f"w{n}" for n in range(300)]

    def text(size):
        return "".join(pick.choice(common if pick.random() < 0.6 else rare) + pick.choice([" ", ", ", "\n"])
                       for _ in range(size))

    docs = [(n, text(pick.choice([1, 5, 40, 400]))) for n in range(600)]
    docs += [(n, docs[7][1]) for n in (900, 7, 3000)] + [(901, None), (902, ""), (903, "--"), (None, docs[7][1])]
    items = [(n, text(pick.choice([2, 12, 60]))) for n in range(25)]
    return docs, items + [(3, items[4][1]), (5, items[5][1]), (50, None), (51, "nowhere"), (52, docs[7][1]), (53, "The")]


def test_query_equals_one_by_one(spark, tables, tmp_path):
    docs, items = tables
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' score").repartition(7) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.benchmark_neighbours(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(docs, items), key=str)


def test_blocks_of_queries_and_windows_change_nothing(spark, tables, monkeypatch):
    docs, items = tables
    monkeypatch.setattr(search, "BLOCK_BYTES", 3000)
    found = search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string"), most=3)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(docs, items, 3), key=str)


def test_later_windows_skip_documents_that_cannot_win(tables):
    docs, items = tables
    docs = [d for d in docs if d[0] is not None]
    block = search.Queries.of(*map(list, zip(*items)))
    bags = [set(terms(t)) for _, t in docs]
    length = sum(len(terms(t)) for _, t in docs)
    documents = sum(map(bool, bags))
    held = search._words(pa.array([" ".join(b) for b in bags]))
    holding = np.bincount(block.find(held)[0], minlength=len(block.terms))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding])
    searcher = search.Searcher(block, weights, documents, length, 10)
    for start in range(0, len(docs), 50):
        ids, texts = zip(*docs[start:start + 50])
        searcher.add(np.array(ids), pa.array(texts, pa.string()))
    got = [(q, n, int(i), int(s)) for q, best in zip(block.ids, searcher.best) for n, (s, i) in enumerate(zip(*best), 1)]
    assert sorted(got) == sorted(expected(docs, items))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(none, items).count() == 0
    assert search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
