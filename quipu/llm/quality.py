"""Quality rules for documents, judged together with the site they come from.

Simple counts tell junk from prose: too few words, phrases said over and over,
repeated lines, symbols between words, text in capitals.  A site that mostly
publishes junk deserves less patience, but a site with three documents can't be
judged by three documents alone.  So failures are counted by host, and each
host's rate is shrunk towards the usual one: a beta prior is fitted to the rates
of all hosts, which leaves large hosts as they are and pulls small ones to the
mean.  Documents of a distrusted host must keep twice the distance to each limit.

Defined results: a null text has no words and fails.  Documents without a host
form one host of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.llm.batches import add_columns
from quipu.llm.words import SPACED, byte_class, find_words, mix, ngram_hashes, passes, utf8, whole_windows

PHRASE = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]

MIN_WORDS = 20
# Each rule: what is counted, in what, and the share from which a document fails.
RULES = [("n_repeat_words", "n_words", 0.30),
         ("n_dup_lines", "n_lines", 0.50),
         ("n_symbols", "n_words", 0.25),
         ("n_capitals", "word_chars", 0.40)]
DISTRUSTED = 0.5

_LINES = byte_class(b"\n")
_SYMBOLS = ~byte_class(b"#*$%&|<>")
_CAPITALS = ~byte_class(bytes(range(65, 91)))


def _seen(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    return often, again


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[first])


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words = find_words(data, offsets, SPACED)
    characters = (data & 0xC0) != 0x80
    own = mix(words.text_of().astype(np.uint64) + np.uint64(1))
    repeated = np.zeros(len(words.hashes), bool)
    inside = whole_windows(words.first, PHRASE)
    if inside.any():
        at = np.flatnonzero(inside)
        often, _ = _seen(ngram_hashes(words.hashes, PHRASE)[at] ^ own[at])
        for step in range(PHRASE):
            repeated[at[often] + step] = True
    lines = find_words(data, offsets, _LINES)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    again = np.zeros(len(filled), bool)
    again[filled] = _seen((lines.hashes ^ mix(lines.text_of().astype(np.uint64) + np.uint64(1)))[filled])[1]
    return np.column_stack([
        words.counts, _sums(characters & SPACED[data], offsets), _sums(_SYMBOLS[data], offsets),
        _sums(filled, lines.first), _sums(again, lines.first), _sums(repeated, words.first),
        _sums(_CAPITALS[data], offsets)])


def count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules need, in the order of COUNTS."""
    def prepare():
        def step(texts: pa.Array, _) -> list[pa.Array]:
            data, offsets = utf8(texts)
            table = np.concatenate([_counts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                                    for a, b in passes(offsets)])
            return [pa.array(column, pa.int64()) for column in table.T]

        return step

    return add_columns(docs, text, ", ".join(f"{c} long" for c in COUNTS), prepare)


def _fails(strictness: float):
    """Whether a document breaks a rule whose limits are divided by ``strictness``."""
    failed = F.col("n_words") < MIN_WORDS * strictness
    for part, whole, limit in RULES:
        failed = failed | (F.col(part) * strictness > limit * F.col(whole))
    return failed


def prior(rates: DataFrame) -> tuple[float, float]:
    """Beta prior of (bad, total) counts by the moments of the rates."""
    total = rates.agg(F.sum("bad"), F.sum("total"), F.count("*")).first()
    if not total[1]:
        return 1.0, 1.0
    mean = (total[0] + 0.5) / (total[1] + 1)
    spread = rates.agg(F.sum(F.col("total") * (F.col("bad") / F.col("total") - mean) ** 2) / total[1],
                       F.sum(F.lit(1.0)) / total[1]).first()
    # What chance alone makes of the counts isn't a difference between hosts.
    between = max(spread[0] - mean * (1 - mean) * spread[1], 1e-6)
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1e6)
    return mean * weight, (1 - mean) * weight


def judge(counted: DataFrame, host: str = "source") -> DataFrame:
    """Add ``host_rate``, the shrunken failure rate of the host, and ``kept``.

    The counts are read twice, so hand in a table or a checkpoint of them.
    """
    name = F.coalesce(F.col(host).cast("string"), F.lit(""))
    rates = counted.groupBy(name.alias("_host")).agg(
        F.sum(_fails(1.0).cast("long")).alias("bad"), F.count("*").alias("total"))
    bad, good = prior(rates)
    verdicts = rates.select("_host", ((F.col("bad") + bad) / (F.col("total") + bad + good)).alias("_rate"))
    kept = [c for c in counted.columns if c.lower() not in ("host_rate", "kept")]
    return counted.withColumn("_host", name).join(verdicts, "_host", "left").select(
        *[F.col(f"`{c}`") for c in kept], F.col("_rate").alias("host_rate"),
        (~F.when(F.col("_rate") > DISTRUSTED, _fails(2.0)).otherwise(_fails(1.0))).alias("kept"))
