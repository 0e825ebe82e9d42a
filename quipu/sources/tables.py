"""Readers for the registry tables stored as Parquet.

Every table is read with ``spark.read.parquet`` so column pruning and filter
pushdown reach the scan; nothing is collected to the Spark driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PROJECT_ROWS = "project_rows"
SOURCE_FILES = "source_files"
DEPARTMENTS = "departments"
SECTOR_CATALOG = "sector_catalog"
DASHBOARD_SELECTIONS = "dashboard_selections"
REGISTRY_CHANGES = "registry_changes"
PREINVESTMENT_STUDIES = "preinvestment_studies"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def project_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged workbook rows, one per data row of a regional workbook."""
    return read_table(spark, base_dir, PROJECT_ROWS)


def source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbook manifest: one row per listed workbook with its header."""
    return read_table(spark, base_dir, SOURCE_FILES)


def departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reference list of departments with zone and population."""
    return read_table(spark, base_dir, DEPARTMENTS)


def sector_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reference list of sectors with the basic-service flag."""
    return read_table(spark, base_dir, SECTOR_CATALOG)


def dashboard_selections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved dashboard requests (filter lists and a date range)."""
    return read_table(spark, base_dir, DASHBOARD_SELECTIONS)


def registry_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of workbook rows recorded after the workbooks were exported."""
    return read_table(spark, base_dir, REGISTRY_CHANGES)


def preinvestment_studies(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known about each studied project before its registration."""
    return read_table(spark, base_dir, PREINVESTMENT_STUDIES)
