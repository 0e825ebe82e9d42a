"""Column expressions used by the cleaning and reporting plans."""

from quipu.functions.text import (blank_to_null, fill_unspecified, first_word, first_word_folded,
                                  fold_text, fold_text_exact, trim_text)
from quipu.functions.dates import calendar_parts, parse_dayfirst
from quipu.functions.numbers import cost_variance, fill_zero_long, to_money
from quipu.functions.formatting import (format_count, format_millions,
                                        format_signed_pct)

__all__ = [
    "blank_to_null", "fill_unspecified", "first_word", "first_word_folded", "fold_text",
    "fold_text_exact", "trim_text", "calendar_parts", "parse_dayfirst",
    "cost_variance", "fill_zero_long", "to_money", "format_count",
    "format_millions", "format_signed_pct",
]
