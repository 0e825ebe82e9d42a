"""Byte-pair encoding as a stream: text in, tokens out, in constant memory.

A merge list decides how far later bytes can change earlier tokens.  A byte
that arrives can take the token before it into a merge; that frees or blocks a
merge further left only if that merge comes later in the list; and so on.
Following such chains through the list once gives the *sufficient lookahead*:
tokens that end at least that many bytes before the end of what has been read
are final, whatever follows.  The encoder keeps a window of a few lookaheads,
emits the tokens that are final and drops their bytes.

Decoding is the reverse stream: tokens become bytes, and a UTF-8 state machine
turns bytes into text, holding back at most three bytes of an open character.

Defined results: a null text encodes to no tokens, null tokens decode to an
empty text, and bytes that are no UTF-8 decode to U+FFFD.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quipu.llm.batches import add_columns


def _characters(kind: str, below: int) -> str:
    """Characters whose Unicode category begins with a letter, as ranges of a pattern."""
    codes = [c for c in range(below) if unicodedata.category(chr(c))[0] == kind]
    starts = [c for c, before in zip(codes, [-2, *codes]) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -2]) if c + 1 != after]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))


# Characters with the Unicode property White_Space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _pieces(below: int) -> re.Pattern:
    """How byte-level vocabularies cut text before merging.

    Pieces are contractions, words, numbers and signs with the space before
    them, and white space.  The pattern knows the characters under ``below``.
    """
    letter, number = _characters("L", below), _characters("N", below)
    return re.compile(f" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+"
                      f"| ?[^{_SPACE}{letter}{number}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


# Sets of characters match several times faster without those above U+FFFF,
# which few texts have.
_COMMON, _ALL = _pieces(0x10000), _pieces(0x110000)
_RARE = re.compile("[\U00010000-\U0010ffff]")
# A piece always starts at a single space between a non-space and a letter.
_CUT = re.compile(f"(?<=[^{_SPACE}]) (?=[A-Za-z])")


def pieces(text: str) -> list[str]:
    """The parts of a text that are merged each on its own."""
    return (_ALL if _RARE.search(text) else _COMMON).findall(text)


BLOCK_CHARS = 1 << 20
CACHED_PIECES = 1 << 17
NO_MERGE = 1 << 30  # a priority after every merge


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeList:
    """A byte-level vocabulary with its merges in order of priority."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]],
                 added: dict[str, int] | None = None):
        letters = byte_letters()
        self.added = added or {}
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.added.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b])
                       for rank, (a, b) in enumerate(merges)}
        self.lookahead = self._sufficient_lookahead()

    @classmethod
    def from_file(cls, path: str) -> MergeList:
        """Read the JSON file of a byte-level BPE tokenizer."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in spec["model"]["merges"]]
        return cls(spec["model"]["vocab"], merges,
                   {t["content"]: t["id"] for t in spec.get("added_tokens", [])})

    def _sufficient_lookahead(self) -> int:
        """Bytes from the end of the input within which tokens may still change.

        A change that starts at the end reaches left through merges of rising
        rank, by the left part of each; the right part of the next merge has
        to begin with the left part of the one before.
        """
        reach: dict[int, int] = {}  # by the left part of a merge, over the merges so far
        begins_with: dict[int, int] = {}
        most = 1
        for (left, right), (_, made) in self.merges.items():
            begins_with.setdefault(made, left)
            part, beyond = right, 0
            while part is not None:
                beyond = max(beyond, reach.get(part, 0))
                part = begins_with.get(part)
            far = len(self.bytes_of[left]) + beyond
            reach[left] = max(reach.get(left, 0), far)
            most = max(most, far)
        return most

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merges to some bytes: always the first in the list, leftmost first."""
        ids = [self.byte_ids[b] for b in piece]
        if len(ids) > 48:
            return self._merge_long(ids)
        merges = self.merges
        while len(ids) > 1:
            best = min((merges.get(pair, (1 << 60, 0)) + (at,) for at, pair in enumerate(zip(ids, ids[1:]))))
            if best[0] == 1 << 60:
                break
            ids[best[2]:best[2] + 2] = [best[1]]
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of possible merges, for long pieces."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        queue = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0 and (found := self.merges.get((ids[at], ids[after[at]]))):
                heapq.heappush(queue, (found[0], at, ids[at], ids[after[at]], found[1]))

        for at in range(len(ids)):
            offer(at)
        while queue:
            _, at, left, right, made = heapq.heappop(queue)
            follows = after[at]
            if ids[at] != left or follows < 0 or ids[follows] != right:
                continue
            ids[at], ids[follows], after[at] = made, -1, after[follows]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [i for i in ids if i >= 0]

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Tokens of one piece that arrives in chunks, each as soon as it is final."""
        held = b""
        for chunk in chunks:
            for start in range(0, len(chunk), 4 * self.lookahead):
                held += chunk[start:start + 4 * self.lookahead]
                if len(held) < 4 * self.lookahead:
                    continue
                done = 0
                for token in self.merge(held):
                    end = done + len(self.bytes_of[token])
                    if end > len(held) - self.lookahead:
                        break
                    yield token
                    done = end
                held = held[done:]
        yield from self.merge(held)


class PairTable:
    """The merge list as arrays, to look up many pairs at once."""

    BITS = 20

    def __init__(self, merges: MergeList):
        pairs = np.array(list(merges.merges), np.uint64).reshape(-1, 2)
        found = np.array(list(merges.merges.values()), np.int64).reshape(-1, 2)
        codes = (pairs[:, 0] << np.uint64(32)) | pairs[:, 1]
        slots = self._slots(codes)
        order = np.argsort(slots, kind="stable")
        self.codes, self.found = codes[order], found[order]
        self.start = np.searchsorted(slots[order], np.arange((1 << self.BITS) + 1))
        self.deepest = int(np.diff(self.start).max(initial=0))

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.BITS)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Priority and result of merging each pair; NO_MERGE where there is none."""
        codes = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slots = self._slots(codes)
        at, end = self.start[slots], self.start[slots + np.uint64(1)]
        rank, made = np.full(len(codes), NO_MERGE), np.zeros(len(codes), np.int64)
        for _ in range(self.deepest):
            open_ = np.flatnonzero(at < end)
            hit = open_[self.codes[at[open_]] == codes[open_]]
            rank[hit], made[hit] = self.found[at[hit]].T
            at = at + 1
        return rank, made


class Encoder:
    """Encodes texts; remembers the tokens of recent pieces up to a fixed number."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.pairs = PairTable(merges)
        self.byte_ids = np.array(merges.byte_ids)
        self.known: dict[str, bytes] = {}
        special = "|".join(re.escape(t) for t in sorted(merges.added, key=len, reverse=True))
        self.special = re.compile(f"({special})") if special else None

    def _learn(self, new: list[str]) -> None:
        """Find the tokens of new pieces, one merge in every piece at a time."""
        raw = [p.encode() for p in new]
        window = 4 * self.merges.lookahead
        for piece, data in zip(new, raw):
            if len(data) > window:
                self.known[piece] = np.fromiter(self.merges.stream([data]), "<u4").tobytes()
            elif len(data) > 48:
                self.known[piece] = np.array(self.merges.merge(data), "<u4").tobytes()
        short = [i for i, data in enumerate(raw) if len(data) <= 48]
        sizes = np.array([len(raw[i]) for i in short], np.int64)
        tokens = self.byte_ids[np.frombuffer(b"".join(raw[i] for i in short), np.uint8)]
        owner = np.repeat(np.arange(len(short)), sizes)
        done = []
        last = np.append(owner[1:] != owner[:-1], True) if len(owner) else np.zeros(0, bool)
        rank, made = self.pairs.look_up(tokens, np.append(tokens[1:], 0)) if len(owner) else (owner, owner)
        rank[last] = NO_MERGE
        while len(tokens):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(tokens)))
            best = np.minimum.reduceat((rank << 32) | np.arange(len(tokens)), starts)
            stuck = best >> 32 >= NO_MERGE
            if stuck.any():
                out = np.repeat(stuck, sizes)
                done.append((owner[out], tokens[out]))
                owner, tokens, rank, made, last = (x[~out] for x in (owner, tokens, rank, made, last))
                if not len(tokens):
                    break
                gone = np.cumsum(out) - out
                best = best[~stuck] & 0xFFFFFFFF
                best = best - gone[best]
            else:
                best = best & 0xFFFFFFFF
            tokens[best], last[best] = made[best], last[best + 1]
            keep = np.ones(len(tokens), bool)
            keep[best + 1] = False
            best = best - np.arange(len(best))
            owner, tokens, rank, made, last = (x[keep] for x in (owner, tokens, rank, made, last))
            left = best[(best > 0)] - 1
            for at in (best[~last[best]], left[~last[left]]):
                rank[at], made[at] = self.pairs.look_up(tokens[at], tokens[at + 1])
            rank[best[last[best]]] = NO_MERGE
        if done:
            owner, tokens = (np.concatenate(x) for x in zip(*done))
            order = np.argsort(owner, kind="stable")
            packed = tokens[order].astype("<u4").tobytes()
            ends = 4 * np.cumsum(np.bincount(owner, minlength=len(short)))
            start = 0
            for i, end in zip(short, ends.tolist()):
                self.known[new[i]] = packed[start:end]
                start = end

    def blocks(self, text: str) -> Iterator[str]:
        """The text in parts of about BLOCK_CHARS, cut where a piece starts anyway."""
        start = 0
        while len(text) - start > BLOCK_CHARS and (cut := _CUT.search(text, start + BLOCK_CHARS)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:] if start else text

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Tokens of many texts; new pieces are looked up for all of them together."""
        cut = [[(part, self.merges.added.get(part)) for part in
                (self.special.split(text) if self.special else [text]) if part] for text in texts]
        held: list[tuple[int, list[str]]] = []
        results: list[list[bytes]] = [[] for _ in texts]

        def settle() -> None:
            if len(self.known) > CACHED_PIECES:
                self.known.clear()
            self._learn(list(set().union(*(p for _, p in held)).difference(self.known)))
            for row, found in held:
                results[row].append(b"".join(map(self.known.__getitem__, found)))
            held.clear()

        size = 0
        for row, parts in enumerate(cut):
            for part, added in parts:
                for block in [] if added is not None else self.blocks(part):
                    held.append((row, pieces(block)))
                    size += len(block)
                    if size > 2 * BLOCK_CHARS:
                        settle()
                        size = 0
                if added is not None:
                    settle()
                    results[row].append(np.array([added], "<u4").tobytes())
        settle()
        return [b"".join(x) for x in results]


class TextDecoder:
    """Turns tokens into text as they arrive."""

    def __init__(self, merges: MergeList):
        self.table = [merges.bytes_of.get(i, b"") for i in range(max(merges.bytes_of) + 1)]
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.state.decode(b"".join(map(self.table.__getitem__, ids)))

    def finish(self) -> str:
        """Text of the bytes still held back; the decoder can then start anew."""
        rest = self.state.decode(b"", True)
        self.state.reset()
        return rest


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the tokens of every text, packed as little-endian unsigned 32-bit integers."""
    def prepare():
        encoder = Encoder(MergeList.from_file(tokenizer_file))
        return lambda texts, _: [pa.array(encoder.encode_all([t or "" for t in texts.to_pylist()]),
                                          pa.binary())]

    return add_columns(df, text, f"`{ids}` binary", prepare)


def decode(df: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Add the text that packed tokens stand for."""
    def prepare():
        decoder = TextDecoder(MergeList.from_file(tokenizer_file))

        def texts(packed: pa.Array, _) -> list[pa.Array]:
            found = []
            for tokens in packed:
                numbers = np.frombuffer(tokens.as_py() or b"", "<u4")
                parts = [decoder.feed(numbers[i:i + BLOCK_CHARS].tolist())
                         for i in range(0, len(numbers), BLOCK_CHARS)]
                found.append("".join([*parts, decoder.finish()]))
            return [pa.array(found, pa.string())]

        return texts

    return add_columns(df, ids, f"`{text}` string", prepare)
