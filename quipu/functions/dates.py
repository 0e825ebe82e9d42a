"""Date expressions: day-first parsing of typed dates and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, after trimming: d/M/yyyy (day first) or yyyy-M-d, one or two
# digits for day and month, optionally followed by a space and H:mm[:ss].
_TIME = r"(?: \d{1,2}:\d{2}(?::\d{2})?)?$"
_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})" + _TIME
_ISO = r"^(\d{4}-\d{1,2}-\d{1,2})" + _TIME


def parse_dayfirst(c: Column | str) -> Column:
    """Parse typed dates day first; anything else, or an impossible date such as
    31/02/2019, gives null.  Month-first text (04/25/2020) is not guessed.  The
    time of day is dropped so one day is one date.

    Two regex passes: day-first text is rewritten as year-month-day, then the
    date part of a year-month-day text is taken and cast, which is strict too."""
    from quipu.functions.text import trim_text
    t = trim_text(F.col(c) if isinstance(c, str) else c)
    return F.regexp_extract(F.regexp_replace(t, _DAY_FIRST, "$3-$2-$1"), _ISO, 1).try_cast("date")


def calendar_parts(d: Column | str, prefix: str = "") -> list[Column]:
    """Year, quarter, month, English month name, ISO week, day, English day name
    and a Saturday-or-Sunday flag.  The ISO week sits beside the calendar year
    (2021-01-03 is year 2021, week 53)."""
    d = F.col(d) if isinstance(d, str) else d
    return [
        F.year(d).alias(prefix + "year"),
        F.quarter(d).alias(prefix + "quarter"),
        F.month(d).alias(prefix + "month"),
        F.date_format(d, "MMMM").alias(prefix + "month_name"),
        F.weekofyear(d).alias(prefix + "iso_week"),
        F.dayofmonth(d).alias(prefix + "day"),
        F.date_format(d, "EEEE").alias(prefix + "day_name"),
        (F.weekday(d) >= 5).alias(prefix + "is_weekend"),
    ]
