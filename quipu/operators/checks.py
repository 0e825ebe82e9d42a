"""Declared-constraint checks as queries: not-null, unique and foreign keys.

Parquet tables carry no constraints, so they are checked before a mart is
published.  Each check returns rows (table_name, column_name, rule,
violations); all checks of a mart are one union, planned together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.operators.dimensions import BROADCAST_MAX_ROWS, broadcast_if_small

_SCHEMA = "table_name string, column_name string, rule string, violations bigint"


def not_null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Null count of every listed column in one pass."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit("not_null").alias("rule"), F.col(c).cast("bigint").alias("violations"))
        for c in columns])).alias("x")).select("x.*")


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Number of values of ``column`` that occur more than once."""
    dup = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
           .filter(F.col("count") > 1))
    return dup.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit("unique").alias("rule"), "violations")


def missing_references(df: DataFrame, table: str, column: str, dim: DataFrame,
                       dim_key: str, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Non-null values of ``column`` absent from ``dim``'s key (an anti-join)."""
    keys = broadcast_if_small(dim.select(F.col(dim_key).alias("_k")).distinct(), max_broadcast_rows)
    miss = df.filter(F.col(column).isNotNull()).join(keys, F.col(column) == keys["_k"], "left_anti")
    return miss.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit("foreign_key").alias("rule"), "violations")


def unique_violations(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``duplicate_values`` for several columns in one shuffle: rows are
    exploded into (column, value) pairs and counted per pair map-side."""
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("v"))
                                for i, c in enumerate(columns)]))
    dups = (df.select(pairs.alias("p")).select("p.*").filter(F.col("v").isNotNull())
            .groupBy("i", "v").count().filter(F.col("count") > 1)
            .groupBy("i").agg(F.count(F.lit(1)).alias("violations")))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)],
                                            "i int, column_name string")
    return names.join(dups, "i", "left").select(
        F.lit(table).alias("table_name"), "column_name", F.lit("unique").alias("rule"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def foreign_key_violations(df: DataFrame, table: str,
                           references: dict[str, tuple[DataFrame, str]],
                           dim_rows: dict[str, int] | None = None,
                           max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``missing_references`` for several columns in one pass over ``df``:
    each dimension key is left-joined (broadcast when its size allows) and
    the misses of all columns are counted by one aggregate.  ``dim_rows``
    gives known dimension sizes per column, saving a count each."""
    checked = df.select(*references)
    flags = []
    for i, (column, (dim, key)) in enumerate(references.items()):
        keys = dim.select(F.col(key).alias(f"_k{i}")).distinct()
        known = (dim_rows or {}).get(column)
        if known is None:
            keys = broadcast_if_small(keys, max_broadcast_rows)
        elif known <= max_broadcast_rows:
            keys = F.broadcast(keys)
        checked = checked.join(keys, F.col(column) == F.col(f"_k{i}"), "left")
        flags.append(F.count(F.when(F.col(column).isNotNull() & F.col(f"_k{i}").isNull(), 1))
                     .alias(f"m{i}"))
    counts = checked.agg(*flags)
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit("foreign_key").alias("rule"), F.col(f"m{i}").cast("bigint").alias("violations"))
        for i, c in enumerate(references)])).alias("x")).select("x.*")


def table_checks(tables: dict[str, DataFrame], unique_keys: dict[str, list[str]]) -> DataFrame:
    """Not-null counts of every column and duplicate counts of the listed key
    columns, for many small tables in one plan: all cells become one long
    (table, column, value) table, so the uniqueness checks of every table
    share a single shuffle."""
    spark = next(iter(tables.values())).sparkSession
    cells = None
    for table, df in tables.items():
        keys = set(unique_keys.get(table, ()))
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("string").alias("v"), F.lit(c in keys).alias("is_key"))
            for c in df.columns])).alias("x")).select("x.*")
        cells = long if cells is None else cells.unionByName(long)
    nulls = cells.groupBy("table_name", "column_name").agg(
        F.count(F.when(F.col("v").isNull(), 1)).cast("bigint").alias("violations")) \
        .withColumn("rule", F.lit("not_null"))
    dups = (cells.filter(F.col("is_key") & F.col("v").isNotNull())
            .groupBy("table_name", "column_name", "v").count().filter(F.col("count") > 1)
            .groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("n")))
    keys = spark.createDataFrame([(t, c) for t, cs in unique_keys.items() for c in cs],
                                 "table_name string, column_name string")
    unique = keys.join(dups, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.lit("unique").alias("rule"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("violations"))
    return nulls.select("table_name", "column_name", "rule", "violations").unionByName(unique)


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
