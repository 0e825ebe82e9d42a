"""Find personal data by form, and more of it by the words around it.

E-mail addresses, network addresses, card numbers and phone numbers have strict
forms; whatever matches one is a *seed*.  Texts also hold identifiers written
more loosely (``ann (at) example.com``, ``555 0123``) that no strict form covers
without also hitting harmless numbers.  Their surroundings tell them apart:

1. every seed and every loose candidate names the lexical patterns around it
   (the two words before; the word before with the word after);
2. patterns and the values seen in them form a graph.  A pattern is as reliable
   as the values in it are on average, a candidate as reliable as the best
   pattern it occurs in, and seeds are reliable.  A few rounds spread this over
   the graph with grouped sums;
3. candidates in reliable patterns count as personal data too.

The graph only holds mentions, not texts, and every step on it is an
aggregation or a join on a pattern or a value.

Defined results: a null or empty text has no spans.  Positions are code points,
the end exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.llm.batches import add_columns
from quipu.session import ensure_checkpoint_dir

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can only begin where a run of digits does.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

# Loose forms of an address and of a number; their length keeps matching linear.
_LOOSE_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}"
                          r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}){1,4}", re.I)
_LOOSE_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9][0-9() .-]{5,24}[0-9](?!\w)")
_WORD = re.compile(r"[^\W\d_]+")
CONTEXT_CHARS = 60

ROUNDS = 3
RELIABLE = 0.7
DOUBT = 2.0  # unreliable values that every pattern is assumed to have besides those seen

MENTIONS = ("array<struct<kind:int,start:long,end:long,seed:boolean,value:string,"
            "around:array<string>>>")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def seeds(text: str) -> Iterator[tuple[int, int, int]]:
    """Spans of the strict forms as (kind, start, end): by kind, from left to right."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield 0, start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            yield 1, *m.span()
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            yield 2, *m.span()
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield 3, *m.span()


def _candidates(text: str) -> Iterator[tuple[int, int, int]]:
    if "@" in text or "(at)" in text.lower() or "[at]" in text.lower():
        for m in _LOOSE_EMAIL.finditer(text):
            yield 0, *m.span()
    if _DIGIT.search(text):
        for m in _LOOSE_NUMBER.finditer(text):
            digits = len(_NOT_DIGIT.sub("", m[0]))
            if 7 <= digits <= 19:
                yield (3 if digits <= 12 else 2), *m.span()


def mentions(text: str) -> list[dict]:
    """Seeds and candidates of a text with the patterns around them."""
    found = [(*span, True) for span in seeds(text)]
    taken = sorted((s, e) for _, s, e, _ in found)
    reach = [0, *accumulate((e for _, e in taken), max)]
    for kind, start, end in _candidates(text):
        if reach[bisect_left(taken, (end,))] <= start:  # no seed begins before its end and ends after its start
            found.append((kind, start, end, False))
    rows = []
    for kind, start, end, seed in found:
        before = _WORD.findall(text[max(0, start - CONTEXT_CHARS):start].lower())[-2:]
        after = _WORD.findall(text[end:end + CONTEXT_CHARS].lower())[:1]
        around = []
        if len(before) == 2:
            around.append(f"{kind} {' '.join(before)} _")
        if before and after:
            around.append(f"{kind} {before[-1]} _ {after[0]}")
        rows.append({"kind": kind, "start": start, "end": end, "seed": seed,
                     "value": re.sub(r"\W+", "", text[start:end]).lower()[:64], "around": around})
    return rows


def extract(docs: DataFrame, text: str = "text", name: str = "mentions") -> DataFrame:
    """Add the seeds and candidates of every text."""
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
                               ("seed", pa.bool_()), ("value", pa.string()),
                               ("around", pa.list_(pa.string()))]))

    def prepare():
        return lambda texts, _: [pa.array([mentions(t or "") for t in texts.to_pylist()], kind)]

    return add_columns(docs, text, f"`{name}` {MENTIONS}", prepare)


def reliable_patterns(seen: DataFrame) -> DataFrame:
    """Score the graph of patterns and values; ``seen`` has (pattern, value, seed)."""
    edges = seen.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    edges = edges.checkpoint()
    trust = F.col("seed")
    weighted = edges.withColumn("trust", trust)
    for _ in range(ROUNDS):
        patterns = weighted.groupBy("pattern").agg(
            (F.sum("trust") / (F.count("*") + DOUBT)).alias("reliability"))
        values = edges.join(patterns, "pattern").groupBy("value").agg(
            F.max(F.greatest("seed", "reliability")).alias("trust"))
        weighted = edges.join(values, "value")
    return patterns.filter(F.col("reliability") >= RELIABLE)


def find(extracted: DataFrame, name: str = "mentions", spans: str = "spans") -> DataFrame:
    """Replace the mentions by the spans of personal data.

    ``spans`` is an array of (kind, start, end, seed), ordered by kind as in
    KINDS and by place; ``seed`` tells the strict forms from those found by
    their surroundings.
    """
    ensure_checkpoint_dir(extracted.sparkSession)
    # The row number holds as long as the rows are read from the checkpoint.
    rows = extracted.checkpoint().withColumn("_row", F.monotonically_increasing_id())
    each = rows.select("_row", F.explode(name).alias("m")).select("_row", "m.*")
    around = each.select("_row", "kind", "start", "end", "seed", "value", F.explode("around").alias("pattern"))
    found = (around.filter(~F.col("seed"))
             .join(reliable_patterns(around.select("pattern", "value", "seed")), "pattern")
             .groupBy("_row").agg(F.collect_set(F.struct("kind", "start", "end", "seed")).alias("_more")))
    strict = F.transform(F.filter(name, lambda m: m["seed"]),
                         lambda m: F.struct(m["kind"], m["start"], m["end"], m["seed"]))
    kept = [c for c in extracted.columns if c.lower() not in (name.lower(), spans.lower())]
    return rows.join(found, "_row", "left").select(
        *[F.col(f"`{c}`") for c in kept],
        F.array_sort(F.concat(strict, F.coalesce("_more", F.array().cast(
            "array<struct<kind:int,start:long,end:long,seed:boolean>>")))).alias(spans))


def mask(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace each span in the text by the name of its kind in angle brackets."""
    def prepare():
        def step(texts: pa.Array, part: pa.RecordBatch) -> list[pa.Array]:
            out = []
            for t, found in zip(texts.to_pylist(), part.column(part.schema.names.index(spans)).to_pylist()):
                if t is not None and found:
                    parts, done = [], 0
                    for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
                        if s["start"] >= done:
                            parts += [t[done:s["start"]], f"<{KINDS[s['kind']]}>"]
                        done = max(done, s["end"])
                    t = "".join([*parts, t[done:]])
                out.append(t)
            return [pa.array(out, pa.string())]

        return step

    order = df.columns
    return add_columns(df, text, f"`{text}` string", prepare).select(*[F.col(f"`{c}`") for c in order])
