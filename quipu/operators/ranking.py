"""Shares of a total over aggregated (bounded) tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pct_of(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double; null when whole is 0 or null."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.when(whole != 0, F.lit(100.0) * part.cast("double") / whole.cast("double"))


def share_of_total(df: DataFrame, value: str, out: str = "pct",
                   partition_by: list[str] | None = None) -> DataFrame:
    """Add each row's percentage of the total of ``value`` (per partition).
    Meant for aggregated tables: the total is a window sum."""
    total = F.sum(value).over(Window.partitionBy(*(partition_by or [])))
    return df.withColumn(out, pct_of(F.col(value), total))

