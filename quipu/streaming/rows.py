"""Streaming jobs over arriving workbook rows.

Rows are read with ``readStream`` from a folder of Parquet files and every
job keeps its progress in a checkpoint folder, so a stopped run restarts
where it left off: Spark replays an unfinished micro-batch and skips the
committed ones.  Results go to file sinks or to per-batch folders written
idempotently (a replayed batch overwrites its own folder), so a restart
never counts a row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quipu.functions.dates import parse_dayfirst
from quipu.functions.numbers import TOTAL
from quipu.plans.staging import clean_source


def row_stream(spark: SparkSession, folder: str, schema: StructType,
               file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows of the Parquet files matching ``file_pattern`` in
    ``folder``, in arrival order of the files."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _batch_folders(out: str):
    """foreachBatch writer that stores each micro-batch's output in its own
    folder; rewriting a replayed batch overwrites the same folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))
    return write


def latest_per_key(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Final result of an update-mode stream: for every key, its row of the
    latest batch that emitted it."""
    rows = spark.read.parquet(out)
    latest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, [*keys, "batch_id"], "left_semi").drop("batch_id")


# ----------------------------------------------------------- running totals
def running_totals(rows: DataFrame) -> DataFrame:
    """Fact count and approved amount per department as rows arrive; a row is
    a fact when it has a project code and a valid registration date, and it
    counts under its own cleaned department."""
    facts = clean_source(rows).filter(F.col("registered_on").isNotNull())
    return facts.groupBy("department").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("approved_amount").cast(TOTAL).alias("approved"))


def run_running_totals(spark: SparkSession, folder: str, schema: StructType, out: str,
                       checkpoint: str, file_pattern: str = "*.parquet") -> DataFrame:
    stream = running_totals(row_stream(spark, folder, schema, file_pattern))
    _run(stream.writeStream.outputMode("update").foreachBatch(_batch_folders(out)), checkpoint)
    return latest_per_key(spark, out, ["department"])


# ------------------------------------------------------------------ dedup
DEDUP_COLUMNS = ("src_file", "src_row", "project_code", "project_name", "approved_amount",
                 "registered_on")


def dedup_rows(rows: DataFrame) -> DataFrame:
    """One row per (src_file, src_row): repeated deliveries are dropped.  The
    seen keys live in the state store (RocksDB keeps large state on disk)."""
    return rows.select(*DEDUP_COLUMNS).dropDuplicates(["src_file", "src_row"])


def run_dedup(spark: SparkSession, folder: str, schema: StructType, out: str,
              checkpoint: str, file_pattern: str = "*.parquet") -> DataFrame:
    stream = dedup_rows(row_stream(spark, folder, schema, file_pattern))
    _run(stream.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


# -------------------------------------------------------------- late rows
BLOCK_ROWS = 1 << 16  # positions of a workbook that one task looks at together


def row_days(rows: DataFrame) -> DataFrame:
    """Position and registration day of each row; null for an invalid date."""
    return rows.select("src_file", "src_row", parse_dayfirst("registered_on").alias("day"))


def late_rows(days: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per workbook: its rows, those registered before an earlier row's date,
    and the largest shortfall in days.  Copies of a row count once.

    The latest date so far is found inside blocks of positions, each starting
    from the latest date of the blocks before it, so a long workbook is spread
    over many tasks."""
    once = days.groupBy("src_file", "src_row").agg(F.max("day").alias("day")) \
        .withColumn("block", F.floor(F.col("src_row") / block_rows))
    earlier = Window.partitionBy("src_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (once.groupBy("src_file", "block").agg(F.max("day").alias("day"))
              .select("src_file", "block", F.max("day").over(earlier).alias("before_block")))
    inside = Window.partitionBy("src_file", "block").orderBy("src_row").rowsBetween(Window.unboundedPreceding, -1)
    lag = F.datediff(F.greatest("before_block", "before"), "day")  # greatest() skips nulls
    return (once.withColumn("before", F.max("day").over(inside))
            .join(blocks.withColumnRenamed("src_file", "file"),
                  F.col("src_file").eqNullSafe(F.col("file")) & once["block"].eqNullSafe(blocks["block"]))
            .withColumn("lag", F.when(lag > 0, lag))
            .groupBy("src_file").agg(F.count(F.lit(1)).alias("rows"), F.count("lag").alias("late"),
                                     F.max("lag").alias("max_lag_days")))


def run_late_rows(spark: SparkSession, folder: str, schema: StructType, out: str,
                  checkpoint: str, file_pattern: str = "*.parquet") -> DataFrame:
    """Store the days of arriving rows, then compare them in workbook order,
    whatever the order in which they came."""
    stream = row_days(row_stream(spark, folder, schema, file_pattern))
    _run(stream.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return late_rows(spark.read.schema(stream.schema).parquet(out))
