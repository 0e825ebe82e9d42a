"""Counts registry changes per day as they arrive, with bounded state.

Changes arrive in the order of their receipt.  One that comes more than a week
after it was recorded is late: it goes to a table of its own and is not counted.
So once a change recorded at some time is here, no change that still counts can
have been recorded more than a week before that.  This is the watermark: state of
earlier days, and of the numbers of earlier changes, is dropped.  Counts already
written stay, as each batch stores the counts that it altered.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quipu.functions.text import trim_text
from quipu.plans.changes import WITHDRAWAL
from quipu.streaming.rows import _batch_folders, _run, latest_per_key, row_stream

LATE = "7 days"
# An event that is exactly as old as the watermark counts as behind it.
WATERMARK = "7 days 1 minute"
CLOSED = "CERRADO"


def is_late() -> Column:
    return F.col("received_at") > F.col("changed_at") + F.expr(f"INTERVAL {LATE}")


def _instant(local: str) -> Column:
    """A time without zone as the instant with the same clock time in UTC, whatever the session's zone."""
    seconds = F.datediff(F.to_date(local), F.lit("1970-01-01")) * 86400 + F.hour(local) * 3600 \
        + F.minute(local) * 60 + F.second(local)
    return F.timestamp_seconds(seconds)


def daily_counts(changes: DataFrame) -> DataFrame:
    """Changes, closures and withdrawals per day and workbook, each change counted once."""
    timely = (changes.filter(~is_late()).withColumn("at", _instant("changed_at")).withWatermark("at", WATERMARK)
              .dropDuplicatesWithinWatermark(["change_id"]))
    return timely.groupBy(F.window("at", "1 day").alias("day"), "src_file").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(trim_text("status") == CLOSED).alias("closures"),
        F.count_if(F.col("action") == WITHDRAWAL).alias("withdrawals"))


def run_daily_counts(spark: SparkSession, folder: str, schema: StructType, source_files: DataFrame, out: str,
                     checkpoint: str, file_pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Count what has arrived in ``folder`` since the last run with this checkpoint; returns all counts so far.

    Late changes are appended to ``<out>/late``."""
    arrived = row_stream(spark, folder, schema, file_pattern, files_per_batch)
    _run(arrived.filter(is_late()).writeStream.outputMode("append").format("parquet")
         .option("path", os.path.join(out, "late")), os.path.join(checkpoint, "late"))
    counts = daily_counts(arrived).withColumn(
        "day", F.date_add(F.lit("1970-01-01"), F.floor(F.unix_seconds("day.start") / 86400).cast("int")))
    _run(counts.writeStream.outputMode("update").foreachBatch(_batch_folders(os.path.join(out, "counts"))),
         os.path.join(checkpoint, "counts"))
    files = source_files.select(F.col("file_id").alias("src_file"), "department")
    return (latest_per_key(spark, os.path.join(out, "counts"), ["day", "src_file"]).join(files, "src_file", "left")
            .groupBy("day", "department").agg(*[F.sum(c).alias(c) for c in ("changes", "closures", "withdrawals")]))


def late_changes(spark: SparkSession, out: str) -> DataFrame:
    """The late changes so far, each once."""
    return spark.read.parquet(os.path.join(out, "late")).dropDuplicates(["change_id"])
