"""The class model on two made-up languages."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quipu.llm import brown


def test_scores(spark):
    r = random.Random(6)
    words = [[f"{a}{b}{e}" for a in "bdfgk" for b in "aeiou" for e in ends] for ends in (("ta", "na"), ("lu", "su"))]
    rows = [(i, " ".join(r.choice(words[i % 2]) for _ in range(r.randrange(60)))) for i in range(300)]
    rows += [(None, None), (1000, ""), (1000, ""), (1001, "New  Words bata")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learn = docs.filter("doc_id < 200")
    model, counted = brown.train(learn)
    found = brown.score(docs.withColumn("Score", brown.F.lit(1)), model, counted)
    assert found.columns == ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    count = Counter(w for i, t in rows if i is not None and i < 200 for w in tokens(t))
    total, distinct = sum(count.values()), len(count)
    assert (model.total, model.distinct) == (total, distinct)
    expected = {i: (len(tokens(t)), sum(w in count for w in tokens(t)),
                    sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in tokens(t))) for i, t in rows}
    result = found.collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.n_tokens, row.n_known) == expected[row.doc_id][:2]
        assert abs(row.base_score - expected[row.doc_id][2]) < 1e-6
    held = [x for x in result if x.doc_id is not None and 200 <= x.doc_id < 300]
    assert sum(x.score for x in held) > sum(x.base_score for x in held) * 0.95


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model, counted = brown.train(docs.limit(0))
    row = brown.score(docs, model, counted).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert brown.score(docs.limit(0), model, counted).count() == 0


@pytest.fixture(scope="module")
def small(spark):
    """A model with few broadcast words; rare words of both languages end alike."""
    r = random.Random(8)
    frequent = [["bata", "dena", "fita"], ["golu", "kusu", "balu"]]
    rows = []
    for i in range(600):
        last = lambda: f"{'xy'[i % 2]}{r.choice(['', r.randrange(40)])}end"
        rows.append((i, " ".join([w for _ in range(8) for w in (r.choice(frequent[i % 2]), last())] + [last() for _ in range(i % 3)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(brown, "FREQUENT", 9)
        patch.setattr(brown, "COMMON", 14)
        model, counted = brown.train(docs)
    classes = {}
    for row in counted.collect():
        classes |= zip(np.frombuffer(row.words, "<u8").tolist(),
                       zip(np.frombuffer(row.labels, "u1").tolist(), np.frombuffer(row.counts, "<i8").tolist()))
    return docs, model, counted, classes


def hashes(text):
    return next(brown._words(pa.array([text])))[1].tolist()


def test_rare_words_get_the_class_of_their_own_neighbours(small):
    _, _, _, classes = small
    found = [{classes[hashes(f"{side}{i}end")[0]][0] for i in range(40)} for side in "xy"]
    assert not found[0] & found[1]


def test_a_score_is_the_sum_over_all_words(small):
    docs, model, counted, classes = small
    start = classes[int(brown.END)][0]
    texts = dict(docs.collect())
    for row in brown.score(docs, model, counted).collect():
        label, count = zip(*(classes[h] for h in hashes(texts[row.doc_id])))
        expected = sum(model.transitions[a, b] - model.within[b] + math.log10(n + 1)
                       for a, b, n in zip((start, *label), label, count))
        assert abs(row.score - expected) < 1e-6


def test_chances_add_up_to_one_in_every_class(small):
    _, model, _, classes = small
    chance = 10 ** -model.within  # of an unknown word
    for label, count in classes.values():
        chance[label] += (count + 1) * 10 ** -model.within[label]
    assert np.allclose(chance, 1) and np.allclose((10 ** model.transitions).sum(axis=1), 1)
