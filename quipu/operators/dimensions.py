"""Dimension builders and key lookups for a star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quipu.operators.keys import ids_in_value_order

# A dimension is broadcast to the fact join only after its row count is
# checked against this bound; above it the join shuffles both sides.
BROADCAST_MAX_ROWS = 200_000


def dims_from_distinct(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Distinct non-null values of several columns, numbered in ascending
    binary (code point) order per column, in one pass over ``df``.

    ``columns`` maps source column -> dimension name.  Returns a long table
    (dimension, value, id); one shuffle serves every dimension."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(src).cast("string").alias("value"))
        for src, name in columns.items()]))
    values = (df.select(pairs.alias("p")).select("p.dimension", "p.value")
              .filter(F.col("value").isNotNull()).distinct())
    return ids_in_value_order(values, "id", ["value"], ["dimension"])


def dim_from_list(spark: SparkSession, values: tuple[str, ...], id_col: str,
                  value_col: str) -> DataFrame:
    """Fixed domain numbered in list order; members without facts stay."""
    schema = StructType([StructField(id_col, LongType(), False),
                         StructField(value_col, StringType(), False)])
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], schema)


def list_id(c: Column | str, values: tuple[str, ...]) -> Column:
    """Id of a fixed-list member (its 1-based list position, as numbered by
    ``dim_from_list``), null when absent: a lookup without a join."""
    c = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), c)
    return F.when(pos > 0, pos).cast("bigint")


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``dim`` holds at most ``max_rows`` rows, so it may be
    broadcast; otherwise the join is left to the planner (a shuffle join).
    The dimension should be persisted or stored so the count is cheap."""
    return dim.limit(max_rows + 1).count() <= max_rows


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str | Column, dim_key: str,
           id_col: str, how: str = "left", broadcast: bool = False) -> DataFrame:
    """Add the dimension id of a natural key (null on a miss or a null key)."""
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    d = dim.select(F.col(dim_key).alias("_lk"), F.col(id_col))
    if broadcast:
        d = F.broadcast(d)
    return fact.join(d, fk == F.col("_lk"), how).drop("_lk")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is within ``max_rows``;
    otherwise unchanged, so the planner falls back to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
