"""Groups of near copies against a comparison of all pairs, on made-up texts."""

import random
import re
from pathlib import Path

from quipu.llm import similarity
from quipu.session import ensure_checkpoint_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute(rows):
    sets = [shingles(t) for _, t in rows]
    group = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(len(rows)):
                common = len(sets[a] & sets[b])
                linked = common and 100 * common >= 75 * len(sets[a] | sets[b])
                if linked and group[a] < group[b]:
                    group[b], changed = group[a], True
    return sorted((i, len(s), g) for (i, _), s, g in zip(rows, sets, group))


def family(r, words, copies, changes):
    for _ in range(copies):
        copy = list(words)
        for _ in range(r.randrange(changes + 1)):
            copy[r.randrange(len(copy))] = f"w{r.randrange(10**6)}"
        yield " ".join(copy)


def test_equals_all_pairs(spark):
    r = random.Random(11)
    texts = ["", " \n", "One two", "one  TWO", "one two three", "É é", "é é"]
    passage = " ".join(f"p{i}" for i in range(30))
    for size, copies, changes in ((8, 6, 1), (40, 12, 3), (60, 25, 4), (200, 10, 14), (300, 8, 25)):
        texts += family(r, [f"v{r.randrange(10**6)}" for _ in range(size)], copies, changes)
    texts += [f"{passage} {' '.join(f'u{r.randrange(10**6)}' for _ in range(r.randrange(1, 60)))}" for _ in range(40)]
    texts += [" ".join(r.choice("abc") for _ in range(r.randrange(5, 30))) for _ in range(30)]
    texts += texts[10:20]
    r.shuffle(texts)
    rows = [*enumerate(texts, 100)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(x) for x in similarity.components(df).collect()) == brute(rows)


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (2, "same words in this text here"), (None, "same words in this text here"),
            (3, "same words in this text here"), (4, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("Size", similarity.F.lit(0))
    found = {tuple(x) for x in similarity.components(df).collect()}
    assert found == {(1, 0, 1), (2, 2, 2), (None, 2, 2), (3, 2, 2), (4, 0, 4)}
    assert similarity.components(df.limit(0)).count() == 0


def test_whole_sets_are_not_stored(spark):
    r = random.Random(3)
    rows = [(i, " ".join(f"w{r.randrange(10**6)}" for _ in range(2000))) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))

    def stored():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = stored()
    assert similarity.components(df).filter("component_id = doc_id").count() == 300
    assert stored() - before < sum(len(t) for _, t in rows) // 4


def test_parity_bits_bound_the_difference():
    r = similarity.np.random.default_rng(5)
    for size in (0, 1, 31, 32, 33, 500, 2100):
        for common in {0, size // 2, size - size // 10, size}:
            pool = similarity.np.unique(r.integers(0, 1 << 48, 3 * size + 9, dtype="uint64"))
            r.shuffle(pool)
            x, y = pool[:size], pool[size - common:2 * size - common + r.integers(0, 9)]
            apart = len(set(x.tolist()) ^ set(y.tolist()))
            bound = similarity.least_difference(similarity.parity_bits(x), similarity.parity_bits(y))
            assert bound <= apart
            assert bound >= apart // 3  # most differences fall into slots of their own
