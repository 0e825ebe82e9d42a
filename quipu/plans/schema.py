"""Schemas of the eleven mart tables, in load order (dimensions first)."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MART_SCHEMAS: dict[str, StructType] = {
    "dim_date": _schema(("date_id", LongType()), ("date", DateType()), ("year", IntegerType()),
                        ("quarter", IntegerType()), ("month", IntegerType()),
                        ("month_name", StringType()), ("iso_week", IntegerType()),
                        ("day", IntegerType()), ("day_name", StringType()),
                        ("is_weekend", BooleanType())),
    "dim_sector": _schema(("sector_id", LongType()), ("sector", StringType())),
    "dim_entity": _schema(("entity_id", LongType()), ("entity", StringType())),
    "dim_executing_unit": _schema(("executing_unit_id", LongType()),
                                  ("executing_unit", StringType())),
    "dim_status": _schema(("status_id", LongType()), ("status", StringType())),
    "dim_location": _schema(("location_id", LongType()), ("geo_code", IntegerType()),
                            ("department", StringType()), ("province", StringType()),
                            ("district", StringType())),
    "dim_gov_level": _schema(("gov_level_id", LongType()), ("gov_level", StringType())),
    "dim_intervention_type": _schema(("intervention_type_id", LongType()),
                                     ("intervention_type", StringType())),
    "dim_project": _schema(("project_id", LongType()), ("project_code", LongType()),
                           ("project_name", StringType())),
    "fact_investment": _schema(
        ("fact_id", LongType()), ("project_id", LongType()), ("registered_date_id", LongType()),
        ("approved_date_id", LongType()), ("location_id", LongType()), ("sector_id", LongType()),
        ("entity_id", LongType()), ("status_id", LongType()), ("executing_unit_id", LongType()),
        ("gov_level_id", LongType()), ("intervention_type_id", LongType()),
        ("approved_amount", MONEY), ("updated_cost", MONEY), ("beneficiaries", LongType()),
        ("cost_variance", MONEY)),
    "audit_log": _schema(("log_id", LongType()), ("action", StringType()), ("fact_id", LongType()),
                         ("project_code", LongType()), ("logged_at", TimestampNTZType()),
                         ("user_name", StringType())),
}

MART_TABLES: tuple[str, ...] = tuple(MART_SCHEMAS)
DIMENSION_TABLES: tuple[str, ...] = MART_TABLES[:9]

# Natural key of each dimension and its id column.
DIMENSION_KEYS: dict[str, tuple[str, str]] = {
    "dim_date": ("date_id", "date"),
    "dim_sector": ("sector_id", "sector"),
    "dim_entity": ("entity_id", "entity"),
    "dim_executing_unit": ("executing_unit_id", "executing_unit"),
    "dim_status": ("status_id", "status"),
    "dim_location": ("location_id", "geo_code"),
    "dim_gov_level": ("gov_level_id", "gov_level"),
    "dim_intervention_type": ("intervention_type_id", "intervention_type"),
    "dim_project": ("project_id", "project_code"),
}

# Fact foreign keys -> dimension they point to.
FACT_FOREIGN_KEYS: dict[str, str] = {
    "project_id": "dim_project",
    "registered_date_id": "dim_date",
    "approved_date_id": "dim_date",
    "location_id": "dim_location",
    "sector_id": "dim_sector",
    "entity_id": "dim_entity",
    "status_id": "dim_status",
    "executing_unit_id": "dim_executing_unit",
    "gov_level_id": "dim_gov_level",
    "intervention_type_id": "dim_intervention_type",
}

# Fact columns that may be null: an unapproved fact and a fact without unit.
FACT_OPTIONAL = ("approved_date_id", "executing_unit_id")
