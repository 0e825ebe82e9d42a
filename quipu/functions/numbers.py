"""Numeric expressions for money and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def to_money(c: Column | str) -> Column:
    """Amount rounded to cents as an exact decimal, so sums do not depend on
    the order rows are added in.  NaN counts as missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), F.round(c, 2)).cast(MONEY)


def fill_zero_long(c: Column | str) -> Column:
    """Null or NaN becomes 0; a fraction truncates toward zero."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | F.isnan(c), F.lit(0)).otherwise(c).cast("bigint")


def cost_variance(cost: Column | str, approved: Column | str) -> Column:
    """Updated cost minus approved amount; positive is an overrun."""
    cost = F.col(cost) if isinstance(cost, str) else cost
    approved = F.col(approved) if isinstance(approved, str) else approved
    return (cost - approved).cast(MONEY)


def total(c: Column | str) -> Column:
    """Exact sum of a money column, widened so large totals never overflow."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(TOTAL)).cast(TOTAL)
