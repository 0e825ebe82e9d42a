"""Score texts for toxicity with a string kernel that tolerates gaps.

Two words are alike when they share many subsequences of three letters; a
subsequence spread over more letters counts less.  So a word with letters
inserted, doubled or left out stays close to the original.  Signs inside a
word are skipped.

A support vector machine on this kernel would have to compare every word with
every training word.  Instead a few hundred *landmark* words span the space
(Nystroem's method): a word is described by its likeness to the landmarks, and
a linear machine is trained on that.  Its weights fold back into one weight per
subsequence, so scoring a text takes a few array passes over its letters,
however many landmarks there are.

Training sees sentences, labelled as the text they come from.  A toxic text has
mostly harmless sentences, and a toxic sentence mostly harmless words, so the
machine learns from the word of each toxic sentence that speaks most surely
against it, and from the harmless words that look worst after every round.

Defined results: a text without letters (null, empty) gets the score of the
least suspicious text.  Without training texts of both kinds, every score is the
share of toxic training texts (0 without any).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.llm.batches import add_columns
from quipu.llm.similarity import shingle_sets

LETTERS = 40  # codes: 1-26 for a-z, the others share 27-39, 0 ends a word
SPAN = 6      # letters that a subsequence of three may spread over
DECAY = 0.6   # weight of each letter of the spread
FLOOR = -3.0  # suspicion of a text without letters

# How many labelled texts of either kind are used for training, and how long they may be.
TRAINING_TEXTS = 1500
TRAINING_CHARS = 100_000
LANDMARKS = 160
SURE = 4.0  # standard deviations of evidence that make a word a toxic example
SKETCH = 64  # five-word runs that a text is compared with others by

_SKIP = 255
_SENTENCE = re.compile(r"[.!?\n]+")
_BARE = re.compile(r"[\W\d_]+")


def _code_table() -> np.ndarray:
    codes = np.full(0x10000, _SKIP, np.uint8)
    for code in range(0x10000):
        letter = chr(code).lower()[0]
        if letter.isspace():
            codes[code] = 0
        elif "a" <= letter <= "z":
            codes[code] = ord(letter) - 96
        elif letter.isalpha():
            codes[code] = 27 + ord(letter) % 13
    return codes


_CODES = _code_table()


@dataclass
class Letters:
    """Letter codes of some texts; words begin at ``starts`` and do not run into the next text."""

    codes: np.ndarray
    left: np.ndarray     # letters from here to the end of the word
    starts: np.ndarray
    first: np.ndarray    # first word of each text, and one more entry

    @classmethod
    def of(cls, texts: list[str]) -> Letters:
        points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), "<u4")
        codes = _CODES[np.minimum(points, 0xFFFF)]
        ends = np.cumsum([0, *map(len, texts)])
        kept = codes != _SKIP
        ends = np.concatenate([[0], np.cumsum(kept)])[ends]
        codes = codes[kept]
        inside = codes > 0
        new = np.append(True, ~inside[:-1]) if len(codes) else np.zeros(0, bool)
        new[ends[:-1][ends[:-1] < len(codes)]] = True
        starts = np.flatnonzero(inside & new)
        # A word ends at the next separator or where the next text begins.
        stops = np.unique(np.concatenate([np.flatnonzero(~inside), ends]))
        stop = stops[np.searchsorted(stops, starts, "right")] if len(starts) else starts
        left = np.zeros(len(codes), np.int64)
        if len(starts):
            sizes = stop - starts
            at = np.repeat(starts, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            left[at] = np.repeat(stop, sizes) - at
        return cls(codes, np.minimum(left, SPAN).astype(np.int8), starts, np.searchsorted(starts, ends))

    def triples(self):
        """Every subsequence of three letters: (place, other letters, decay), by spread."""
        codes = self.codes.astype(np.int32)
        for spread in range(2, SPAN):
            at = np.flatnonzero(self.left > spread)
            outer = codes[at] * LETTERS * LETTERS + codes[at + spread]
            for middle in range(1, spread):
                yield at, outer + codes[at + middle] * LETTERS, DECAY ** (spread + 1)

    def sizes(self) -> np.ndarray:
        """Length of each word's vector if no subsequence came twice."""
        total = np.zeros(len(self.codes))
        for spread in range(2, SPAN):
            total[self.left > spread] += (spread - 1) * DECAY ** (2 * spread + 2)
        return np.sqrt(np.add.reduceat(total, self.starts)) if len(self.starts) else np.zeros(0)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Product of each word's normalised vector with a vector of weights."""
        total = np.zeros(len(self.codes), np.float32)
        for at, triple, decay in self.triples():
            total[at] += weights[triple] * np.float32(decay)
        if not len(self.starts):
            return np.zeros(0)
        return np.add.reduceat(total, self.starts) / np.maximum(self.sizes(), 1e-9)


def _vectors(words: list[str]) -> np.ndarray:
    """The normalised vectors of a few words, as rows."""
    rows = np.zeros((len(words), LETTERS ** 3), np.float32)
    for row, word in zip(rows, words):
        letters = Letters.of([word])
        for _, triple, decay in letters.triples():
            np.add.at(row, triple, decay)
        row /= max(letters.sizes().max(initial=0), 1e-9)
    return rows


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        xi, ci = x[inside], cost[inside]
        new = np.linalg.solve((xi.T * ci) @ xi + ridge * np.eye(len(w)), (xi.T * ci) @ y[inside])
        step = new - w
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _fit_scale(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A rising curve from a text's suspicion to the chance that it is toxic.

    Neighbouring texts are pooled until the share of toxic ones rises
    throughout, which mislabelled texts hardly disturb.
    """
    order = np.argsort(x, kind="stable")
    pools: list[list[float]] = []  # toxic weight, weight, least and greatest suspicion
    for suspicion, toxic, w in zip(x[order], y[order], weight[order]):
        pools.append([toxic * w, w, suspicion, suspicion])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last, into = pools.pop(), pools[-1]
            pools[-1] = [into[0] + last[0], into[1] + last[1], into[2], last[3]]
    table = np.array(pools)
    # One more text of the usual mixture keeps small pools from being too sure.
    usual = (y * weight).sum() / weight.sum()
    chance = (table[:, 0] + usual) / (table[:, 1] + 1)
    # Between two pools the curve stays low at first: training has met more
    # kinds of toxic words than of harmless ones.
    between = (table[:-1, 3] + table[1:, 2]) / 2
    knots = np.concatenate([table[:, 2], table[:, 3], between])
    heights = np.concatenate([chance, chance, chance[:-1] + np.diff(chance) / 5])
    order = np.lexsort([heights, knots])
    return knots[order], heights[order]


@dataclass
class Model:
    weights: np.ndarray  # of each subsequence
    bias: float
    curve: tuple[np.ndarray, np.ndarray]  # suspicion and chance

    def suspicion(self, texts: list[str]) -> np.ndarray:
        """That of the most suspicious word of each text."""
        letters = Letters.of(texts)
        words = np.append(letters.dot(self.weights) + self.bias, FLOOR)
        worst = np.maximum.reduceat(words, letters.first[:-1]) if texts else np.zeros(0)
        worst[np.diff(letters.first) == 0] = FLOOR
        return np.maximum(worst, FLOOR)

    def scores(self, texts: list[str]) -> np.ndarray:
        worst = self.suspicion(texts)
        # A slight slope keeps the order of texts where the curve is flat.
        return 0.98 * np.interp(worst, *self.curve) + 0.02 / (1 + np.exp(-np.clip(worst, -30, 30)))


def _evidence(seen: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How surely each entry occurs in more of the toxic texts, in standard deviations.

    ``seen`` counts the texts of either kind with each entry, ``n`` all texts of either kind.
    """
    # One more text of each kind keeps entries seen once or twice from looking sure.
    mean = (seen.sum(axis=0) + 1) / (n.sum() + 2)
    gap = seen[1] / n[1] - (seen[0] + 1) / n[0]
    return gap / np.sqrt(mean * (1 - mean) * (1 / n[0] + 1 / n[1]))


def _stems(word: str) -> list[str]:
    """The word and how it begins, with a mark to tell them apart; always four, so some repeat."""
    return [word, *(f"{word[:n]}-" if len(word) > n else word for n in (4, 5, 6))]


def _originals(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """For each text the first one with its label that it is a near copy of, or itself.

    Near copies share two thirds of their five-word runs, judged by the least
    hash in each of some slots.
    """
    unused = np.iinfo(np.uint64).max
    least = np.full((len(texts), SKETCH), unused)
    for start in range(0, len(texts), 100):  # so that few texts' runs are in memory
        some = pa.array([t or "" for t in texts[start:start + 100]], pa.large_string())
        for row, runs in zip(least[start:], shingle_sets(some, 5)):
            np.minimum.at(row, (runs % np.uint64(SKETCH)).astype(np.int64), runs)
    original = np.full(len(texts), -1)
    for i in range(len(texts)):
        if original[i] < 0:
            left = np.flatnonzero((original < 0) & (toxic == toxic[i]))
            used = (least[left] != unused) | (least[i] != unused)
            same = used & (least[left] == least[i])
            original[left[3 * same.sum(axis=1) >= 2 * used.sum(axis=1)]] = i
    return original


def _accused(words: list[str], sentences: list[tuple[int, np.ndarray]], toxic: np.ndarray,
             original: np.ndarray) -> dict[str, int]:
    """Words that make toxic sentences toxic, and in how many sentences they do.

    Sentences hold their text and the numbers of their words.  A word is as
    suspicious as the most telling of its beginnings, so rare forms of a common
    stem count as well.  In each toxic sentence the worst word stands accused, if
    the evidence against it is sure.  A text and its near copies are evidence
    once, so copies of a mislabelled text prove nothing.
    """
    number: dict[str, int] = {}
    stems = np.fromiter((number.setdefault(s, len(number)) for w in words for s in _stems(w)), np.int32).reshape(-1, 4)
    seen = np.zeros((2, len(number)), np.int64)

    def first(sentence: tuple[int, np.ndarray]) -> int:
        return original[sentence[0]]

    for text, copies in groupby(sorted(sentences, key=first), key=first):
        seen[toxic[text], np.unique(stems[np.concatenate([found for _, found in copies])])] += 1
    sure = _evidence(seen, np.bincount(toxic[np.unique(original)], minlength=2))[stems].max(axis=1, initial=-np.inf)
    worst: dict[str, int] = {}
    for i, found in sentences:
        if toxic[i] and len(found):
            most = sure[found].max()
            if most >= SURE:
                word = max(words[w] for w in found[sure[found] == most])
                worst[word] = worst.get(word, 0) + 1
    return worst


def _fit_words(landmarks: list[str], accused: list[str], innocent: list[str], cost: np.ndarray) -> Model:
    """A machine that tells accused words, each with its cost, from innocent ones; it has no curve yet."""
    marks = _vectors(landmarks)
    values, axes = np.linalg.eigh((marks @ marks.T).astype(float))
    good = values > 1e-3 * values.max()
    onto = axes[:, good] / np.sqrt(values[good])  # from likeness to Nystroem features
    letters = Letters.of([f"{w} " for w in accused + innocent])
    has = np.diff(letters.first) > 0
    likeness = np.zeros((len(has), len(marks)))
    for column, mark in enumerate(marks):
        likeness[has, column] = letters.dot(mark)
    y = np.repeat([1.0, -1.0], [len(accused), len(innocent)])
    w = _fit_svm(likeness @ onto, y, np.concatenate([cost * (len(innocent) / cost.sum() / 2), np.ones(len(innocent))]))
    return Model((onto @ w[:-1]).astype(np.float32) @ marks, float(w[-1]), (np.zeros(1), np.zeros(1)))


def train(texts: list[str], toxic: list[int], share: float | None = None,
          landmarks: int = LANDMARKS, rounds: int = 3) -> Model:
    """Fit the machine to labelled texts.

    ``share`` is how many of all texts are toxic, if the given ones are a
    sample with another mixture.
    """
    label = np.array(toxic, np.int64)
    sampled = float(label.mean()) if len(label) else 0.0
    share = sampled if share is None else share
    # Only toxic texts are judged sentence by sentence.  Words are numbered, which takes far less memory than sets.
    number: dict[str, int] = {}
    sentences = [(i, np.array([number.setdefault(w, len(number)) for w in
                               {_BARE.sub("", w) for w in s.lower().split()} if len(w) > 2], np.int32))
                 for i, text in enumerate(texts)
                 for s in (_SENTENCE.split(text or "") if label[i] else [text or ""])]
    words = list(number)
    against = {}
    if 0 < sampled < 1:
        # Where too few texts differ to be sure of any word, every copy counts.
        against = _accused(words, sentences, label, _originals(texts, label)) or \
            _accused(words, sentences, label, np.arange(len(texts)))
    if not against:
        return Model(np.zeros(LETTERS ** 3, np.float32), 0.0, (np.zeros(1), np.array([share])))
    accused = sorted(against, key=lambda w: (-against[w], w))[:3000]
    # Without other harmless words, one too short for a subsequence tells where they lie.
    harmless = np.unique(np.concatenate([found for i, found in sentences if not label[i]]))
    clean = sorted({words[w] for w in harmless} - set(against)) or ["a"]
    del number, words, sentences
    order = np.random.default_rng(7).permutation(len(clean))
    innocent = [clean[i] for i in order[:4000]]
    model = None
    for _ in range(rounds):
        picked = accused[:landmarks // 2] + innocent[-(landmarks // 4):] + innocent[:landmarks // 4]
        model = _fit_words(picked, accused, innocent, np.array([float(against[w]) ** 0.5 for w in accused]))
        # The next round also sees the harmless words that look worst now.
        doubt = np.concatenate([model.suspicion(clean[i:i + 10_000]) for i in range(0, len(clean), 10_000)])
        known = set(innocent)
        innocent += [clean[i] for i in np.argsort(-doubt, kind="stable")[:2000] if clean[i] not in known]
    model.curve = _fit_scale(
        np.concatenate([model.suspicion([t or ""]) for t in texts]), label,
        np.where(label, share / sampled, (1 - share) / (1 - sampled)))
    return model


def train_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
             label: str = "toxic", per_kind: int = TRAINING_TEXTS) -> Model:
    """Train on labelled documents: at most ``per_kind`` of each kind, in an order by hash.

    Labels other than 0 and 1 and rows without a key are left out.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")) \
        .filter("_key is not null and _label in (0, 1)").dropDuplicates(["_key"])
    chosen = None
    for kind in (0, 1):
        part = known.filter(F.col("_label") == kind).orderBy(F.xxhash64("_key"), "_key").limit(per_kind)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")) \
        .filter(F.length("_text") <= TRAINING_CHARS) \
        .join(F.broadcast(chosen), "_key").dropDuplicates(["_key"]).select("_key", "_text", "_label").collect()
    rows.sort(key=lambda r: r[0])
    share = known.agg(F.avg("_label")).first()[0]
    return train([r[1] for r in rows], [r[2] for r in rows], share)


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the chance, from 0 to 1, that a text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        def step(texts: pa.Array, _) -> list[pa.Array]:
            found, held, size = [], [], 0
            for t in texts.to_pylist():
                held.append(t or "")
                size += len(held[-1])
                if size > 500_000:
                    found.append(shared.value.scores(held))
                    held, size = [], 0
            found.append(shared.value.scores(held) if held else np.zeros(0))
            return [pa.array(np.concatenate(found), pa.float64())]

        return step

    return add_columns(docs, text, f"`{name}` double", prepare)
