"""The toxicity model on made-up texts, half of them with one mild insult between random words."""

import random
import tracemalloc

import pytest

from quipu.llm import toxicity


def labelled(word, n=6):
    r = random.Random(4)
    texts = []
    for i in range(200):
        words = [word(r) for _ in range(n)]
        if i % 2:
            words.insert(r.randrange(n), "idiot")
        texts.append(" ".join(words))
    return texts, [i % 2 for i in range(200)]


@pytest.mark.parametrize("word", [
    lambda r: "".join(r.choice("abcdefghijklmnoprstu") for _ in range(r.randrange(2, 7))),
    lambda r: "".join(r.choice("abcdef") for _ in range(2)),
    lambda r: r.choice(["sun", "sky", "tree", "warm", "rain", "green", "river"]),
    lambda r: "day",
])
def test_finds_the_insult_with_gaps_and_extra_letters(word):
    model = toxicity.train(*labelled(word))
    assert min(model.scores(["such an idiot", "you i.d.i.o.t", "an idiooot"])) > 0.5
    assert max(model.scores(["a good day", "", "é 5"])) < 0.3


def test_learns_a_rare_insult_beside_a_common_one_but_not_copies_of_a_mislabelled_text():
    r = random.Random(9)
    plain = lambda n: ["".join(r.choice("abcdefghilmnoprstu") for _ in range(r.randrange(2, 9))) for _ in range(n)]
    texts = [" ".join(plain(12)) for _ in range(400)]
    texts += [" ".join([*plain(6), "moron" if i < 25 else "idiot", *plain(6)]) for i in range(400)]
    story = " ".join([*plain(15), "zucchini", *plain(15)])
    texts += [f"{story} {r.choice(plain(9))}" for _ in range(40)]
    model = toxicity.train(texts, [0] * 400 + [1] * 440)
    rare, common, copied = model.scores(["such a moron", "such an idiot", "fresh zucchini"])
    assert min(rare, common) > 0.5 > copied


def test_training_on_long_texts_takes_little_memory():
    r = random.Random(3)
    words = ["".join(r.choice("abcdefghilmnoprstu") for _ in range(r.randrange(6, 10))) for _ in range(5000)]
    texts = [" ".join([*r.choices(words, k=600), *["idiot"] * (i % 2)]) for i in range(400)]
    tracemalloc.start()
    try:
        model = toxicity.train(texts, [i % 2 for i in range(400)], landmarks=8, rounds=1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.scores(["such an idiot"])[0] > 0.5
    assert peak < 40 * sum(map(len, texts))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "such an idiot"), (3, "x " * 300_000)],
                                 "doc_id long, text string").selectExpr("*", "0 as Toxicity_2")
    for model in (toxicity.train(*labelled(lambda r: "day")), toxicity.train([], [])):
        rows = toxicity.score(docs, model).collect()
        assert len(rows) == 5 and all(0 <= r["toxicity"] <= 1 for r in rows)
        assert toxicity.score(docs.limit(0), model).count() == 0
