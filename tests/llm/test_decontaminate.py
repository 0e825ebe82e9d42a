"""Shared passages against a word-by-word search, on texts made up for the test."""

import random
import re

import pytest

from quipu.llm import decontaminate

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(docs, items, n=10):
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            w = words_of(item)
            for at in range(max(1, len(w) - n + 1) if w else 0):
                window = w[at:at + n]
                for s in range(len(words) - len(window) + 1):
                    if words[s:s + len(window)] == window:
                        hit.update(range(s, s + len(window)))
                        found.add(item_id)
        yield doc_id, len(words), len(hit), sorted(found - {None})


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_equals_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    r = random.Random(3)
    some = lambda k: " ".join(r.choice(["a", "B", "é1", "dd-d", "the", "\n", "Über"]) for _ in range(k))
    items = [("1", some(30)), ("10", some(12)), ("2", "one two, three"), ("3", ""), ("4", None), ("5", "..."),
             ("6", "a a a a a a a a a a a a"), (None, some(14)), ("1", some(11))]
    with_text = [text for _, text in items if text]
    docs = [(i, some(40) + " " + r.choice(with_text) + " " + some(30) if i % 3 else some(80))
            for i in range(20)]
    docs += [(100, None), (101, ""), (101, ""), (None, "ONE two three"), (102, "two three one two"), (103, "A " * 40)]
    found = decontaminate.find_items(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("N_HIT", decontaminate.F.lit("x")),
        spark.createDataFrame(items, "item_id string, text string")).collect()
    key = lambda x: str(x)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found), key=key) == \
        sorted(search(docs, items), key=key)


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    row = decontaminate.find_items(docs, items).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
    assert decontaminate.find_items(docs.limit(0), items).count() == 0
