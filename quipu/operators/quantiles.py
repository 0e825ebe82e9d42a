"""Exact quantiles of groups that may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def least_reached(df: DataFrame, keys: list[str], value: str, part: float,
                  widths: tuple[float, ...] = (1.0, 0.001)) -> DataFrame:
    """For each group, its least value that at least ``part`` of its values don't exceed.

    Values are counted in intervals of the first width; only the interval where
    the part is reached is counted again in narrower ones, and at last value by
    value.  Counts combine before each shuffle, so a large group or a frequent
    value is a few rows.  Null values don't count; a null key is a group.
    """
    def find(rows: DataFrame, step: Column, name: str) -> DataFrame:
        """The first step of each group at which the wanted count is reached."""
        order = Window.partitionBy(*keys).orderBy(name)
        counts = rows.groupBy(*keys, step.alias(name)).agg(F.count(F.lit(1)).alias("_n"), F.first("_wanted").alias("_wanted"))
        counts = counts.withColumn("_so_far", F.sum("_n").over(order))
        return counts.filter((F.col("_so_far") >= F.col("_wanted")) & (F.col("_so_far") - F.col("_n") < F.col("_wanted"))) \
            .select(*keys, name, (F.col("_wanted") - F.col("_so_far") + F.col("_n")).alias("_rest"))

    def same(left: DataFrame, right: DataFrame) -> Column:
        condition = F.lit(True)
        for key in keys:
            condition &= left[key].eqNullSafe(right[f"_{key}"])
        return condition

    def within(rows: DataFrame, found: DataFrame, extra: list[Column]) -> DataFrame:
        found = found.select(*[F.col(k).alias(f"_{k}") for k in keys], *extra)
        return rows.join(F.broadcast(found), same(rows, found)).drop(*[f"_{k}" for k in keys])

    rows = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"))
    # ceil(part * n) in whole numbers, so that a part such as 0.8 has no rounding error
    tenths = round(part * 10_000)
    totals = rows.groupBy(*keys).agg(F.expr(f"(count(1) * {tenths} + 9999) div 10000").alias("_wanted"))
    rows = within(rows, totals, [F.col("_wanted")])
    for width in widths:
        found = find(rows, F.floor(F.col("_value") / width), "_step")
        rows = within(rows.drop("_wanted"), found, [F.col("_step"), F.col("_rest").alias("_wanted")]) \
            .filter(F.floor(F.col("_value") / width) == F.col("_step")).drop("_step")
    return find(rows, F.col("_value"), value).drop("_rest")
