"""Stored mart: eleven Parquet tables published together, with what readers ask of them most.

Layout under the mart folder::

    versions/<version>/<table>/   Parquet files of one load
    commits/                      one JSON record per published version

Beside the eleven tables, a version holds ``star_view`` (every fact with its
attributes), ``dashboard_cells`` (its sums by everything a dashboard filters or
groups by) and ``quarantine`` (rows that are no facts).  The commit record keeps
the row counts, the counts of the load and a stamp of the source that was read.

A load writes a complete new version, validates it, and only then appends
its commit record; readers use the latest committed version.  A load that
stops or fails leaves an uncommitted folder that no reader sees, so the
previous mart stays readable and a rerun simply writes again.  Writes use
Spark's file commit protocol, so lost executors retry their tasks without
leaving partial files behind.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quipu.plans.schema import MART_SCHEMAS, MART_TABLES

_COMMIT_SCHEMA = ("version string, committed_at timestamp_ntz, tables array<string>, rows array<bigint>, "
                  "metrics map<string,bigint>, source string")


def _commits_path(root: str) -> str:
    return os.path.join(root, "commits")


def version_path(root: str, version: str, table: str | None = None) -> str:
    base = os.path.join(root, "versions", version)
    return os.path.join(base, table) if table else base


def new_version() -> str:
    """Sortable, unique version name."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path
    (local, HDFS or an object store alike)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def source_stamp(spark: SparkSession, path: str) -> str:
    """Size, number of files and time of change of a source: differs once its data differ."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return f"{summary.getLength()}-{summary.getFileCount()}-{fs.getFileStatus(hpath).getModificationTime()}"


def latest_commit(spark: SparkSession, root: str) -> Row | None:
    """Record of the latest published version, or None for an empty catalogue."""
    if not path_exists(spark, _commits_path(root)):
        return None
    commits = spark.read.schema(_COMMIT_SCHEMA).json(_commits_path(root))
    return commits.orderBy(F.desc("version")).first()


def current_version(spark: SparkSession, root: str) -> str | None:
    """Latest committed version, or None for an empty catalogue."""
    record = latest_commit(spark, root)
    return record["version"] if record else None


def table_rows(spark: SparkSession, root: str, version: str) -> dict[str, int]:
    """Row counts of the tables of a published version, from its commit record."""
    commits = spark.read.schema(_COMMIT_SCHEMA).json(_commits_path(root))
    record = commits.filter(F.col("version") == version).first()
    return dict(zip(record["tables"], record["rows"]))


def read_table(spark: SparkSession, root: str, version: str, table: str) -> DataFrame:
    schema: StructType = MART_SCHEMAS[table]
    return spark.read.schema(schema).parquet(version_path(root, version, table))


def open_mart(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The eleven tables of the current version, or None if none is published."""
    version = current_version(spark, root)
    if version is None:
        return None
    return {t: read_table(spark, root, version, t) for t in MART_TABLES}


def write_counted(df: DataFrame, path: str) -> int:
    """Write a table; its rows are read off the footers of the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def write_version(spark: SparkSession, root: str, version: str,
                  tables: dict[str, DataFrame]) -> dict[str, int]:
    """Write every table of one version (dimensions first, in load order); the rows of each."""
    return {table: write_counted(tables[table], version_path(root, version, table)) for table in MART_TABLES}


def commit(spark: SparkSession, root: str, version: str, rows: dict[str, int],
           metrics: dict[str, int] | None = None, source: str | None = None) -> None:
    """Publish ``version``: one small commit record makes all tables current."""
    record = spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), list(MART_TABLES),
          [int(rows[t]) for t in MART_TABLES], metrics or {}, source)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(_commits_path(root))


def create_mart(spark: SparkSession, root: str) -> DataFrame:
    """Create the eleven tables, empty, if no mart is published; otherwise
    change nothing.  Returns (table_name, n_columns, rows)."""
    version = current_version(spark, root)
    if version is None:
        version = "0" * 8
        empty = {t: spark.createDataFrame([], MART_SCHEMAS[t]) for t in MART_TABLES}
        write_version(spark, root, version, empty)
        commit(spark, root, version, {t: 0 for t in MART_TABLES})
    return table_report(spark, root, version)


def table_report(spark: SparkSession, root: str, version: str) -> DataFrame:
    """(table_name, n_columns, rows) of a version, from its commit record."""
    commits = spark.read.schema(_COMMIT_SCHEMA).json(_commits_path(root))
    rec = commits.filter(F.col("version") == version).limit(1)
    sizes = spark.createDataFrame(
        [(t, len(MART_SCHEMAS[t].fields), i) for i, t in enumerate(MART_TABLES)],
        "table_name string, n_columns int, _pos int")
    counts = rec.select(F.posexplode(F.arrays_zip("tables", "rows")).alias("_pos", "x")) \
        .select("_pos", F.col("x.rows").alias("rows"))
    return sizes.join(counts, "_pos", "left").orderBy("_pos").select(
        "table_name", "n_columns", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
