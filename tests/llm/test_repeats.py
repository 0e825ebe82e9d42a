"""Repeated strings and passages against a count of all windows, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from quipu.llm import fmindex, suffixes


def left_over(rows, window):
    """Which symbols of each row lie in no repeated window."""
    seen = Counter(r[i:i + window] for r in rows for i in range(len(r) - window + 1))
    for r in rows:
        gone = {i + k for i in range(len(r) - window + 1) if seen[r[i:i + window]] > 1 for k in range(window)}
        yield [i not in gone for i in range(len(r))]


def texts():
    r = random.Random(8)
    words = lambda n: " ".join(r.choice(["é", "ab", "the", "x1", f"w{r.randrange(10**5)}"]) for _ in range(n))
    passage, long = words(90), words(400)
    found = [words(r.randrange(200)) for _ in range(20)]
    found += [f"{words(r.randrange(60))} {passage} {words(r.randrange(60))}" for _ in range(12)]
    found += [f"{passage[r.randrange(90):-r.randrange(1, 90)]}{words(3)}" for _ in range(12)]
    for _ in range(10):
        copy = long.split(" ")
        for _ in range(r.randrange(6)):
            copy[r.randrange(len(copy))] = f"v{r.randrange(99)}"
        found.append(" ".join(copy))
    found += [long, long, "ab " * 300, "ab " * 36, "y" * 450, "y" * 199, "", None, "one", words(80) + "\n\t" + passage]
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, KEPT string").repartition(3)


def test_strings(docs):
    rows = [(t or "").encode() for t in texts()]
    expected = [bytes(b for b, k in zip(r, keep) if k) for r, keep in zip(rows, left_over(rows, 200))]
    found = suffixes.remove_repeats(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_bytes, r.n_removed, r.kept) == \
            (len(rows[r.doc_id]), len(rows[r.doc_id]) - len(expected[r.doc_id]), expected[r.doc_id])


def test_passages(docs):
    rows = [tuple(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts()]
    expected = [[w for w, k in zip(r, keep) if k] for r, keep in zip(rows, left_over(rows, 35))]
    for r in fmindex.remove_passages(docs).collect():
        assert (r.n_words, r.n_removed, r.kept) == \
            (len(rows[r.doc_id]), len(rows[r.doc_id]) - len(expected[r.doc_id]), " ".join(expected[r.doc_id]))


def test_no_rows(docs):
    assert suffixes.remove_repeats(docs.limit(0)).count() == fmindex.remove_passages(docs.limit(0)).count() == 0


def test_merge_of_front_coded_runs():
    r = random.Random(4)
    for count in (1, 2, 5, 9):
        runs = [sorted("".join(r.choice("ab") for _ in range(r.randrange(12))).encode() for _ in range(r.randrange(30)))
                for _ in range(count)]
        coded = [[(shared, rest, i) for i, (shared, rest) in enumerate(suffixes.front_code(run))] for run in runs]
        merged, before = [], b""
        for _, shared, suffix in suffixes.merge(coded):
            assert shared == suffixes.common_prefix(before, suffix)
            merged.append(suffix)
            before = suffix
        assert merged == sorted(sum(runs, []))
