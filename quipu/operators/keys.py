"""Surrogate keys: consecutive ids from 1 that do not depend on partitioning.

``ids_in_source_order`` numbers fact-sized tables without a global sort in one
task: rows are numbered inside (file, block of positions) groups, and each
group adds the running count of the groups before it -- blocks before it in
its file, then files before its file.  Only the file level is one window
(one row per workbook); a file holding a third of all rows is spread over
many blocks.

``ids_in_value_order`` is for small domains (sectors, statuses, dates):
distinct values sorted in one task per dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Small enough that the blocks of a large table spread evenly over the tasks
# and each is sorted in memory.
BLOCK_ROWS = 1 << 16


def ids_in_source_order(df: DataFrame, id_col: str, file_col: str = "src_file",
                        row_col: str = "src_row", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``id_col`` numbering rows 1..n in (file_col, row_col) order.

    Rows sharing (file_col, row_col) must be identical (exact copies), so the
    numbering of the table is the same on every run and every partitioning.
    """
    block = F.floor(F.col(row_col) / F.lit(block_rows)).cast("bigint")
    tagged = df.withColumn("_block", block)
    within = Window.partitionBy(file_col, "_block").orderBy(row_col)
    numbered = tagged.withColumn("_pos", F.row_number().over(within))
    # Running counts in two levels: blocks within their file (a window per
    # file), then files (one row per file in a single window).
    blocks = tagged.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier_blocks = Window.partitionBy(file_col).orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_in_file", F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0)))
    files = blocks.groupBy(file_col).agg(F.sum("_n").alias("_file_n"))
    earlier_files = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(file_col, F.coalesce(F.sum("_file_n").over(earlier_files), F.lit(0))
                         .alias("_before_file"))
    offsets = blocks.join(files, file_col).select(
        file_col, "_block", (F.col("_before_file") + F.col("_in_file")).alias("_offset"))
    return (numbered.join(offsets, [file_col, "_block"], "inner")
            .withColumn(id_col, (F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_block", "_pos", "_offset"))


def ids_in_value_order(df: DataFrame, id_col: str, order: list[str | Column],
                       partition_by: list[str] | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows 1..n by ``order`` (within ``partition_by``).
    Only for bounded domains: each partition is sorted in one task."""
    w = Window.partitionBy(*(partition_by or [])).orderBy(*order)
    return df.withColumn(id_col, F.row_number().over(w).cast("bigint"))


def keep_first(df: DataFrame, key: str | list[str], attrs: list[str],
               order: tuple[str, ...] = ("src_file", "src_row")) -> DataFrame:
    """One row per key with the attributes of its first row in ``order``, plus
    the order columns of that row.  ``min`` of a struct compares field by field
    and aggregates partially on each map task, so a hot key is absorbed before
    the shuffle; ``dropDuplicates`` would keep an arbitrary row instead."""
    keys = [key] if isinstance(key, str) else list(key)
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(a) for a in attrs])).alias("_first")
    return (df.groupBy(*keys).agg(first)
            .select(*keys, *[F.col("_first." + c).alias(c) for c in (*order, *attrs)]))
