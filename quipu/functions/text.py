"""Text expressions: Unicode trimming, blank handling and accent folding.

All of them are built-in Spark expressions so they stay inside whole-stage
code generation; only ``fold_text_exact`` runs Python, as an Arrow-batched
pandas UDF, for callers that need full compatibility decomposition.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@functools.lru_cache(maxsize=1)
def white_space() -> str:
    """Every character the Unicode database treats as white space (the set
    ``str.split`` and ``str.strip`` use): tab, no-break space, ideographic
    space, the line and paragraph separators, the information separators."""
    return "".join(chr(cp) for cp in range(0x110000)
                   if not 0xD800 <= cp <= 0xDFFF and chr(cp).isspace())


def trim_text(c: Column | str) -> Column:
    """Strip Unicode white space at both ends; case and inner spaces are kept.
    Spark's one-argument ``trim`` only removes the ASCII space, so padded
    names would otherwise stay apart.  A character-set trim, not a regex."""
    return F.btrim(_col(c), F.lit(white_space()))


def blank_to_null(c: Column | str, null_words: tuple[str, ...] = ("", "nan")) -> Column:
    """Trimmed text, or null when it is empty or one of ``null_words``
    (exact, case-sensitive: spreadsheet exports write a missing cell as 'nan')."""
    t = trim_text(c)
    return F.when(~t.isin(*null_words), t)


def fill_unspecified(c: Column | str, default: str = "NO ESPECIFICADO") -> Column:
    """Trimmed text, or ``default`` when null or empty after trimming."""
    t = trim_text(c)
    return F.when(t.isNull() | (t == ""), F.lit(default)).otherwise(t)


def _char_class(chars: str) -> str:
    return "".join(f"\\x{{{ord(ch):X}}}" for ch in chars)


def first_word(c: Column | str, delimiters: str | None = None) -> Column:
    """First word of the text, words being split on runs of ``delimiters``
    (white space by default) and leading delimiters skipped; '' if none."""
    cls = _char_class(delimiters or white_space())
    return F.regexp_extract(_col(c), f"^[{cls}]*([^{cls}]*)", 1)


@functools.lru_cache(maxsize=1)
def fold_delimiters() -> str:
    """White space plus the characters that fold to white space (a spacing
    accent such as U+00B4 folds to a plain space)."""
    source, target = _fold_tables()
    extra = "".join(s for s, t in zip(source, target) if t.isspace())
    return white_space() + extra


def first_word_folded(c: Column | str) -> Column:
    """The first word of ``fold_text(c)``, computed by folding only the first
    word: leading delimiters (white space, or characters that fold to it) are
    trimmed and the text is cut at its first plain space, so only this short part
    is searched for other delimiters.  What one character of the word unfolds to
    may hold a space again."""
    delims = fold_delimiters()
    head = F.substring_index(F.ltrim(_col(c), F.lit(delims)), " ", 1)
    word = F.substring_index(F.translate(head, delims, " " * len(delims)), " ", 1)
    return F.substring_index(F.ltrim(fold_text(word)), " ", 1)


# Characters up to here have a compatibility form, apart from Hangul syllables,
# whose parts are no letters that any rule looks for.
_LAST_FOLDED = 0x30000
_HANGUL = range(0xAC00, 0xD7A4)


@functools.lru_cache(maxsize=1)
def _folded() -> dict[str, str]:
    """What each character becomes, from the Unicode database: its compatibility
    decomposition without combining marks, where that is another text."""
    found = {}
    for code in range(_LAST_FOLDED):
        if 0xD800 <= code <= 0xDFFF or code in _HANGUL:
            continue
        folded = "".join(x for x in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(x))
        if folded != chr(code):
            found[chr(code)] = folded
    return found


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str]:
    """Translation table of the characters that become one other character or nothing."""
    single = sorted(((c, t) for c, t in _folded().items() if len(t) <= 1), key=lambda x: not x[1])
    return "".join(c for c, _ in single), "".join(t for _, t in single)


_ENTRY = "\x01"


@functools.lru_cache(maxsize=1)
def _unfolding() -> tuple[str, str, str]:
    """Characters that become several, such as an ellipsis: a pattern of all that lies
    outside the first two gaps between them, where nearly all Latin text is, a slower
    pattern of the ranges where they lie, and one text of entries, each a mark, the
    character and what it becomes."""
    several = {c: t for c, t in _folded().items() if len(t) > 1}
    codes = [ord(c) for c in several]
    starts = [c for c, before in zip(codes, [-1000, *codes]) if c - before > 100]
    ends = [c for c, after in zip(codes, [*codes[1:], 1 << 30]) if after - c > 100]
    ranges = "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in zip(starts, ends))
    beyond = f"[^\\x{{0}}-\\x{{{starts[0] - 1:X}}}\\x{{{ends[0] + 1:X}}}-\\x{{{starts[1] - 1:X}}}]"
    return beyond, f"[{ranges}]", _ENTRY + _ENTRY.join(c + t for c, t in several.items())


def fold_text(c: Column | str) -> Column:
    """Upper-case, decompose and drop combining marks ('ñ' -> 'N', 'é' -> 'E', '…' -> '...'),
    for matching only.  Precomposed and decomposed accents both fold.  Only texts
    that hold a character which becomes several are taken apart.  Hangul syllables
    keep their form; ``fold_text_exact`` decomposes those too."""
    source, target = _fold_tables()
    beyond, pattern, entries = _unfolding()
    upper, table = F.upper(_col(c)), F.lit(entries)

    def unfold(x: Column) -> Column:
        entry = F.concat(F.lit(_ENTRY), x)
        after = F.substr(table, F.instr(table, entry) + F.length(entry))
        return F.when(table.contains(entry), F.substring_index(after, _ENTRY, 1)).otherwise(x)

    apart = F.array_join(F.transform(F.regexp_extract_all(upper, F.lit("(?s)(.)")), unfold), "")
    return F.translate(F.when(upper.rlike(beyond) & upper.rlike(pattern), apart).otherwise(upper), source, target)


def _fold_python(text: str | None) -> str | None:
    if text is None:
        return None
    return "".join(x for x in unicodedata.normalize("NFKD", text.upper())
                   if not unicodedata.combining(x))


@F.pandas_udf(StringType())
def _fold_exact_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold_python, na_action="ignore")


def fold_text_exact(c: Column | str) -> Column:
    """Exact Python-compatible fold (full NFKD); Arrow-batched pandas UDF."""
    return _fold_exact_udf(_col(c))
