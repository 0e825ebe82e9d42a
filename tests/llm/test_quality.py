"""Quality counts and verdicts on texts made up for the test."""

import random
import re

import pytest

from quipu.llm import classifier, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines), len(lines) - len(set(lines)), len(covered), len(re.findall("[A-Z]", text or "")))


def texts():
    r = random.Random(5)
    some = ["", None, " \n ", "one", "a b\n\n a b\na b\n", "é ü" * 9, "x " * 50, "\n".join(["same line here"] * 9)]
    return some + ["".join(r.choice("ab é\n\t#|X") for _ in range(r.randrange(400))) for _ in range(60)]


def test_counts_equal_a_plain_count(spark):
    rows = [(i, t, None) for i, t in enumerate(texts())] * 2
    df = quality.count(spark.createDataFrame(rows, "doc_id long, text string, N_Words string"))
    for row in df.collect():
        assert tuple(row[c] for c in quality.COUNTS) == counts(row.text)


@pytest.fixture(scope="module")
def sites(spark):
    """A good host, a host of junk with one good text, and a tiny host."""
    good = " ".join(f"word{i}" for i in range(60))
    edge = " ".join(f"word{i}" for i in range(25))
    rows = [(i, good, "good") for i in range(200)] + [(i, "#" * 9 + " x" * 50, "bad") for i in range(1000, 1200)]
    rows += [(2000, good, "bad"), (2001, edge, "bad"), (2002, edge, "good"), (2003, "junk", "tiny"),
             (2004, edge, "tiny"), (2005, None, None)]
    return quality.count(spark.createDataFrame(rows, "doc_id long, text string, source string"))


def test_hosts_move_the_limits(sites):
    kept = {r.doc_id: (r.kept, r.host_rate) for r in quality.judge(sites).collect()}
    assert kept[0][0] and not kept[1000][0]
    assert kept[2000][0] and not kept[2001][0] and kept[2002][0]
    assert 0.25 < kept[2003][1] < 0.9
    assert not kept[2005][0]
    assert quality.judge(sites.limit(0)).count() == 0


def test_classifier_follows_labels(spark, sites):
    labels = spark.createDataFrame([(i, int(i < 1000)) for i in [*range(50), *range(1000, 1050)]],
                                   "doc_id long, quality int")
    weights = classifier.train(sites, labels)
    score = {r.doc_id: r.score for r in classifier.score(sites, weights, "source", "source").collect()}
    assert score[150] > 0.9 and score[1150] < 0.1
    assert score[2002] > score[2001]
    even = classifier.score(sites, classifier.train(sites, labels.limit(0)), "source", "source")
    assert {round(r.score, 3) for r in even.collect()} == {0.5}
