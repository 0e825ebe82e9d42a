"""Cleaning: consolidated workbook rows -> typed, trimmed staged rows.

The staged rows feed every dimension and the fact table.  Cleaning is one
projection and one filter, so it fuses into a single whole-stage-codegen span
over the scan; only the columns the mart uses are read (the long free-text
description is never carried).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.functions.dates import parse_dayfirst
from quipu.functions.numbers import fill_zero_long, to_money
from quipu.functions.text import (blank_to_null, fill_unspecified, first_word_folded,
                                  fold_text, trim_text)
from quipu.plans.rules import GOV_LEVEL_RULES, INTERVENTION_RULES, UNSPECIFIED

STAGED_COLUMNS = (
    "src_file", "src_row", "project_code", "project_name", "sector", "entity",
    "status", "executing_unit", "department", "province", "district", "geo_code",
    "approved_amount", "updated_cost", "beneficiaries", "registered_on",
    "approved_on", "gov_level", "intervention_type",
)


def clean_columns(rows: DataFrame) -> list:
    """Column expressions turning one consolidated row into a staged row."""
    return [
        F.col("src_file").cast("bigint").alias("src_file"),
        F.col("src_row").cast("bigint").alias("src_row"),
        F.col("project_code").cast("bigint").alias("project_code"),
        trim_text("project_name").alias("project_name"),
        trim_text("sector").alias("sector"),
        trim_text("entity").alias("entity"),
        trim_text("status").alias("status"),
        blank_to_null("executing_unit").alias("executing_unit"),
        fill_unspecified("department", UNSPECIFIED).alias("department"),
        fill_unspecified("province", UNSPECIFIED).alias("province"),
        fill_unspecified("district", UNSPECIFIED).alias("district"),
        F.col("geo_code").cast("int").alias("geo_code"),
        to_money("approved_amount").alias("approved_amount"),
        to_money("updated_cost").alias("updated_cost"),
        fill_zero_long("beneficiaries").alias("beneficiaries"),
        parse_dayfirst("registered_on").alias("registered_on"),
        parse_dayfirst("approved_on").alias("approved_on"),
        fold_text(trim_text("entity")).alias("_entity_folded"),
        first_word_folded(trim_text("project_name")).alias("_name_word"),
    ]


def clean_source(rows: DataFrame) -> DataFrame:
    """Staged rows: every consolidated row with a project code, repeats kept,
    undated rows still present (the dimensions are built from them too).

    The entity is folded once and the name's first word once, in the first
    projection; the rule lists then test those columns (the optimizer does
    not copy a costly expression into each of its uses)."""
    first = rows.filter(F.col("project_code").isNotNull()).select(*clean_columns(rows))
    return first.select(
        *STAGED_COLUMNS[:-2],
        GOV_LEVEL_RULES.on_folded(F.col("_entity_folded")).alias("gov_level"),
        INTERVENTION_RULES.on_folded_word(F.col("_name_word")).alias("intervention_type"))


def entity_levels(staged: DataFrame) -> DataFrame:
    """Government level of each distinct trimmed entity."""
    return staged.select("entity", "gov_level").distinct()


def name_types(staged: DataFrame) -> DataFrame:
    """Intervention type of each distinct trimmed project name."""
    return staged.select("project_name", "intervention_type").distinct()
