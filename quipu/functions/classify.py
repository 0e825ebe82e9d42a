"""Rule-list classifiers compiled into native ``CASE WHEN`` chains."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from quipu.functions.text import first_word_folded, fold_text, trim_text


@dataclass(frozen=True)
class KeywordRule:
    """A label given when the folded text contains any keyword or starts with
    any prefix.  Keywords are substrings, not words."""
    label: str
    contains: tuple[str, ...] = ()
    starts_with: tuple[str, ...] = ()


@dataclass(frozen=True)
class KeywordClassifier:
    rules: tuple[KeywordRule, ...]
    default: str = field(default="OTROS")

    def column(self, c: Column | str) -> Column:
        """First matching rule wins; null text gets the default."""
        return self.on_folded(fold_text(trim_text(F.col(c) if isinstance(c, str) else c)))

    def on_folded(self, folded: Column) -> Column:
        """The rules applied to already folded text (fold once, test many)."""
        expr = None
        for rule in self.rules:
            cond = F.lit(False)
            for word in rule.contains:
                cond = cond | folded.contains(word)
            for prefix in rule.starts_with:
                cond = cond | folded.startswith(prefix)
            cond = F.coalesce(cond, F.lit(False))
            expr = F.when(cond, F.lit(rule.label)) if expr is None \
                else expr.when(cond, F.lit(rule.label))
        return F.lit(self.default) if expr is None else expr.otherwise(F.lit(self.default))


@dataclass(frozen=True)
class FirstWordClassifier:
    """Type from the first word of the folded text, with a set of edge
    punctuation removed; words outside the list give the default."""
    words: tuple[str, ...]
    strip_chars: str = ",.;:"
    default: str = "OTROS"

    def column(self, c: Column | str) -> Column:
        return self.on_folded_word(first_word_folded(F.col(c) if isinstance(c, str) else c))

    def on_folded_word(self, folded_word: Column) -> Column:
        """The type of an already folded first word."""
        word = F.btrim(folded_word, F.lit(self.strip_chars))
        return F.when(word.isin(*self.words), word).otherwise(F.lit(self.default))
