"""Display labels for KPI cards.  Rounding is half to even throughout."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_count(c: Column | str) -> Column:
    """Whole number with comma thousands: 1234 -> '1,234'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_number(c, 0)


def format_millions(c: Column | str, currency: str = "S/") -> Column:
    """Money in millions with one decimal: 1234500000 -> 'S/ 1,234.5M'."""
    c = F.col(c) if isinstance(c, str) else c
    # A product of decimals keeps every digit, so the label rounds only once.
    millions = c.cast("decimal(24,2)") * F.lit(Decimal("0.000001"))
    return F.concat(F.lit(currency + " "), F.format_number(millions, 1), F.lit("M"))


def format_signed_pct(c: Column | str) -> Column:
    """Signed percentage with one decimal: 15.34 -> '+15.3%', 0 -> '+0.0%'."""
    c = F.col(c) if isinstance(c, str) else c
    rounded = F.bround(c, 1)
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(sign, F.format_string("%.1f", F.abs(rounded)), F.lit("%"))
