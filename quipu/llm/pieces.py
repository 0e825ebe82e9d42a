"""SentencePiece encoding with a table of last tokens, and decoding.

The byte-pair encoding of a text is a chain of pieces in which every neighbouring
pair *stays apart*: merging the text of the two alone gives the two again.
Each prefix of a text has one such chain, so it has one last piece.  The table
stores that piece for every prefix.  An automaton names the pieces that end at a
place; of these the one that stays apart from the last piece of the prefix before
it is the entry.  Read from the end, the entries give the whole encoding, in time
that grows with the length of the text alone.

Defined results: a null text counts as empty, an empty text has no piece (only
the end id, if asked for), and characters without a piece become their bytes.
Null ids decode to an empty text.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from quipu.llm.batches import add_columns

SPACE = "▁"  # stands for a space in pieces
KNOWN_WORDS = 1 << 19
KNOWN_PAIRS = 1 << 20
NEVER = 1 << 60  # later than every merge
_NONE = -1       # a prefix that ends in no piece


def _one_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    """Each byte that belongs to no character becomes one U+FFFD."""
    return "�", error.start + 1


codecs.register_error("quipu.one_byte", _one_byte)


class Pieces:
    """The pieces of a model and which of them can follow each other."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        texts = self.model.id_to_piece([*ids])
        special = {i for i in ids if self.model.is_control(i) or self.model.is_unknown(i)
                   or self.model.is_unused(i) or self.model.is_byte(i)}
        self.ids = {t: i for i, t in zip(ids, texts) if i not in special}
        self.sizes = [len(t) for t in texts]
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end_id = self.model.eos_id()
        self.adds_space = self.model.normalize("a").startswith(SPACE)
        # Merges go by score, the highest first.
        scores = sorted({self.model.get_score(i) for i in self.ids.values()}, reverse=True)
        place = {s: n for n, s in enumerate(scores)}
        self.rank = {i: place[self.model.get_score(i)] for i in self.ids.values()}
        self.texts = texts
        self._grow()
        self.apart: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.cut = self._cuts()
        self.controls = {i for i in ids if self.model.is_control(i)}
        self.raw = [b"" if i in self.controls else " ⁇ ".encode() if self.model.is_unknown(i)
                    else bytes([int(t[1:-1], 16)]) if self.model.is_byte(i)
                    else t.replace(SPACE, " ").encode() for i, t in zip(ids, texts)]
        self.raw_table = pa.array(self.raw, pa.large_binary())
        self.is_control = np.array([i in self.controls for i in ids])

    def _grow(self) -> None:
        """How each piece grows at its edges, and the automaton of the pieces that can occur.

        ``left[i]`` and ``right[i]`` list what stands at that edge of piece i
        from the first character on, each with the time of the merge that made it.
        """
        self.left: dict[int, list[tuple[int, int]]] = {}
        self.right: dict[int, list[tuple[int, int]]] = {}
        self.automaton = ahocorasick.Automaton()
        for text, i in sorted(self.ids.items(), key=lambda x: (len(x[0]), x[1])):
            if len(text) == 1:
                self.left[i] = self.right[i] = [(i, -1)]
            else:
                parts = self._last_two(text)
                if parts is None:
                    continue  # merging its characters never ends in this piece
                a, b = parts
                made = max(self.rank[i], self.left[a][-1][1], self.left[b][-1][1])
                self.left[i] = [*self.left[a], (i, made)]
                self.right[i] = [*self.right[b], (i, made)]
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()

    def _last_two(self, text: str) -> tuple[int, int] | None:
        """The pieces whose merge gives this text as one piece."""
        parts = [*text]
        if any(c not in self.ids for c in parts):
            return None
        while len(parts) > 2:
            best, at = min((self.rank.get(self.ids.get(a + b), NEVER), n)
                           for n, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == NEVER:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        a, b = (self.ids[p] for p in parts)
        return (a, b) if a in self.left and b in self.left else None

    def _cuts(self) -> re.Pattern:
        """Parts that no piece crosses: Latin words and other signs with the spaces before them, if the pieces allow it.

        A cut depends on the two characters beside it alone, so a piece that is
        not cut itself is not cut in a text either.
        """
        letter = "[A-Za-zÀ-ɏ]"
        for pattern in (f"{SPACE}*{letter}+|{SPACE}*(?:(?!{letter})[^{SPACE}])+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+"):
            cut = re.compile(pattern)
            if all(cut.fullmatch(t) and len(cut.findall(t)) == 1 for t in self.ids):
                return cut
        return re.compile("(?s).+")

    def stays_apart(self, a: int, b: int) -> bool:
        """Does merging the text of two pieces give the two again?

        Both grow towards the border between them; they stay apart unless what
        stands at the border at some time merges across it first.  Of equal
        merges the leftmost comes first.
        """
        grown_a, grown_b = self.right[a], self.left[b]
        i = j = 0
        while True:
            across = self.rank.get(self.ids.get(self.texts[grown_a[i][0]] + self.texts[grown_b[j][0]]), NEVER)
            next_a = grown_a[i + 1][1] if i + 1 < len(grown_a) else NEVER
            next_b = grown_b[j + 1][1] if j + 1 < len(grown_b) else NEVER
            if across < next_a and across <= next_b and across < NEVER:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def last_pieces(self, text: str) -> list[int]:
        """For every prefix of a text, the last piece of its encoding."""
        table = [_NONE] * (len(text) + 1)
        sizes, apart, many = self.sizes, self.apart, len(self.sizes)
        for end, piece in self.automaton.iter(text):
            if table[end + 1] != _NONE:
                continue
            before = table[end + 1 - sizes[piece]]
            if before != _NONE:
                pair = before * many + piece
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.stays_apart(before, piece)
                if not fits:
                    continue
            table[end + 1] = piece
        return table

    def _learn(self, words: list[str]) -> None:
        """Ids of new words, all from one table; a line feed has no piece and keeps them apart."""
        if len(self.apart) > KNOWN_PAIRS:
            self.apart.clear()
        border = "\n" if "\n" not in self.ids else "\0"
        joined = border.join(words)
        table, sizes, start = self.last_pieces(joined), self.sizes, 0
        for word in words:
            at, found = start + len(word), []
            while at > start:
                piece = table[at]
                if piece == _NONE:
                    found.extend(self.byte_ids[b] for b in reversed(joined[at - 1].encode()))
                    at -= 1
                else:
                    found.append(piece)
                    at -= sizes[piece]
            found.reverse()
            self.words[word] = array("i", found).tobytes()
            start += len(word) + 1

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of some texts; new words are looked up for all of them together."""
        cut = [self.cut.findall(self.model.normalize(t)) if t else [] for t in texts]
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        self._learn([*set().union(*cut).difference(self.words)])
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text that some ids stand for; no character goes across a control id."""
        text = "".join(b"".join(map(self.raw.__getitem__, part)).decode("utf-8", "quipu.one_byte")
                       for control, part in itertools.groupby(ids, self.controls.__contains__) if not control)
        first = next((i for i in ids if self.raw[i]), None)
        added = self.adds_space and first is not None and self.texts[first].startswith(SPACE)
        return text[1:] if added else text


    def decode_lists(self, lists: pa.ListArray) -> list[str]:
        """The text of each list of ids, all looked up at once; a null list has none."""
        ids = lists.flatten()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        _, places, found = self.raw_table.take(ids).buffers()
        places, numbers = np.frombuffer(places, np.int64), ids.to_numpy()
        controls = np.concatenate([[0], np.cumsum(self.is_control[numbers])])
        texts, start = [], 0
        for end in ends.tolist():
            if start == end:
                texts.append("")
            elif controls[end - 1] > controls[start]:  # a control id before the last one
                texts.append(self.decode(numbers[start:end].tolist()))
            else:
                text = found[places[start]:places[end]].to_pybytes().decode("utf-8", "quipu.one_byte")
                added = self.adds_space and self.texts[numbers[start]].startswith(SPACE)
                texts.append(text[1:] if added else text)
            start = end
        return texts


@functools.lru_cache(maxsize=2)
def load(model_file: str) -> Pieces:
    """The pieces of a model file, kept by the process for its later tasks."""
    return Pieces(model_file)


def encode(df: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids",
           end: bool = True) -> DataFrame:
    """Add the piece ids of every text, with the end id after them if ``end``."""
    def prepare():
        pieces = load(model_file)
        last = np.array([pieces.end_id] if end else [], np.int32)

        def step(texts: pa.Array, _) -> list[pa.Array]:
            found = [np.append(x, last) for x in pieces.encode([t or "" for t in texts.to_pylist()])]
            starts = np.cumsum([0, *map(len, found)])
            return [pa.ListArray.from_arrays(pa.array(starts, pa.int32()),
                                             pa.array(np.concatenate(found) if found else [], pa.int32()))]

        return step

    return add_columns(df, text, f"`{ids}` array<int>", prepare)


def decode(df: DataFrame, model_file: str, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """Add the text that piece ids stand for."""
    def prepare():
        pieces = load(model_file)
        return lambda column, _: [pa.array(pieces.decode_lists(column), pa.string())]

    return add_columns(df, ids, f"`{text}` string", prepare)
