"""Full reload of the mart: clean, build, validate, write, verify, publish.

The built tables are validated first, the new version is written, its row
counts are verified from the written files, and it is committed only when
all of that passes.  The view of all facts and the sums that the dashboard
needs are stored with it.  Ids restart at 1 on every load, so two loads of the same
input publish identical tables.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.operators.checks import (foreign_key_violations, not_null_counts,
                                    table_checks, union_all, unique_violations)
from quipu.plans.dashboard import summarise
from quipu.plans.mart import DEFAULT_RUN_TIME, DEFAULT_USER, StarSchema
from quipu.plans.quality import quarantine_rejected_rows
from quipu.plans.schema import (DIMENSION_KEYS, DIMENSION_TABLES, FACT_FOREIGN_KEYS,
                                FACT_OPTIONAL, MART_SCHEMAS, MART_TABLES)
from quipu.sources import mart_store


class ValidationError(RuntimeError):
    """The built mart breaks a declared constraint; nothing was published."""


def integrity_report(tables: dict[str, DataFrame],
                     table_rows: dict[str, int] | None = None) -> DataFrame:
    """(table_name, column_name, rule, violations) for every declared rule.
    ``table_rows`` (known table sizes) decides which dimensions to broadcast."""
    parts = [table_checks({t: tables[t] for t in DIMENSION_TABLES},
                          {t: list(DIMENSION_KEYS[t]) for t in DIMENSION_TABLES})]
    fact = tables["fact_investment"]
    fact_cols = [f.name for f in MART_SCHEMAS["fact_investment"].fields
                 if f.name not in FACT_OPTIONAL]
    parts.append(not_null_counts(fact, "fact_investment", fact_cols))
    parts.append(unique_violations(fact, "fact_investment", ["fact_id"]))
    parts.append(foreign_key_violations(fact, "fact_investment", {
        column: (tables[dim], DIMENSION_KEYS[dim][0]) for column, dim in FACT_FOREIGN_KEYS.items()},
        dim_rows=None if table_rows is None else {
            column: table_rows[dim] for column, dim in FACT_FOREIGN_KEYS.items()}))
    return union_all(parts)


def load_mart(spark: SparkSession, rows: DataFrame, root: str,
              run_time: dt.datetime = DEFAULT_RUN_TIME, user: str = DEFAULT_USER,
              star: StarSchema | None = None, report: DataFrame | None = None,
              source: str | None = None) -> DataFrame:
    """Reload the mart under ``root`` from consolidated rows.

    Validate, write, verify, publish: the declared rules are checked on the
    persisted tables that are about to be written (``ValidationError``, and
    nothing written, when one fails); the new version is written; the rows in its
    files must add up to those of the source, and the dimensions must be complete;
    only then is the version committed.  Returns (metric, rows):
    raw_rows, dropped_missing_code, staged_rows, dropped_undated and the row
    count of every table; the commit keeps them too.  ``star`` may pass a
    persisted build of the same rows, ``report`` its integrity report, and
    ``source`` a stamp by which readers know what was loaded.
    """
    mart_store.create_mart(spark, root)
    owned = star is None
    if owned:
        star = StarSchema.from_rows(spark, rows, run_time=run_time, user=user)
    try:
        built = star.tables()
        if report is None:
            report = integrity_report(built, {t: star.dimension_rows(t) for t in DIMENSION_TABLES})
        bad = report.filter(F.col("violations") > 0).collect()
        if bad:
            raise ValidationError("mart not published: " + ", ".join(
                f"{r['table_name']}.{r['column_name']} {r['rule']}={r['violations']}" for r in bad))
        version = mart_store.new_version()
        place = partial(mart_store.version_path, root, version)
        counts = mart_store.write_version(spark, root, version, built | {
            "fact_investment": by_date(built["fact_investment"], "registered_date_id")})
        counts["star_view"] = mart_store.write_counted(by_date(star.placed_view, "registered_on"), place("star_view"))
        cells = summarise(spark.read.parquet(place("star_view")))
        cells.write.mode("overwrite").parquet(place("dashboard_cells"))
        rejected = quarantine_rejected_rows(rows)
        counts["quarantine"] = mart_store.write_counted(rejected, place("quarantine"))
        missing = spark.read.schema(rejected.schema).parquet(place("quarantine")).filter("project_code IS NULL").count()
        raw = rows.count()
        metrics = {"raw_rows": raw, "dropped_missing_code": missing, "staged_rows": raw - missing,
                   "dropped_undated": counts["quarantine"] - missing}
        facts = raw - counts["quarantine"]
        if {counts["fact_investment"], counts["star_view"], counts["audit_log"]} != {facts} \
                or any(counts[t] != star.dimension_rows(t) for t in DIMENSION_TABLES):
            raise ValidationError(f"mart not published: {facts} facts expected, rows written {counts}")
        metrics |= {t: counts[t] for t in MART_TABLES}
        mart_store.commit(spark, root, version, counts, metrics, source)
    finally:
        if owned:
            star.release()
    return metric_rows(spark, metrics)


def metric_rows(spark: SparkSession, metrics: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(m, int(n)) for m, n in metrics.items()], "metric string, rows bigint")


def by_date(df: DataFrame, date: str) -> DataFrame:
    """Facts in files by registration date, so that a range of dates reads few of them.

    The fact id divides a day that holds many facts.
    """
    return df.repartitionByRange(date, "fact_id").sortWithinPartitions(date, "fact_id")
