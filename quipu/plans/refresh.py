"""Brings a loaded mart up to date with recorded changes, without a full reload.

The refreshed mart is published beside the loaded one, which stays as it was.  It
holds the tables that changes touch (facts, statuses, audit log, the view of all
facts and the dashboard's sums) and names the load whose other tables it shares.
It also keeps the last change of each kind for every row.  The next delivery is
merged with these and applied to the facts as loaded, so the result doesn't depend
on how changes were dealt out to deliveries, and a delivery that comes again alters
nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.functions.numbers import cost_variance
from quipu.operators.keys import ids_in_source_order, ids_in_value_order
from quipu.plans.changes import ROW, WITHDRAWAL, clean_changes, latest
from quipu.plans.dashboard import summarise
from quipu.plans.load import ValidationError, by_date
from quipu.plans.mart import DEFAULT_RUN_TIME, DEFAULT_USER, conform
from quipu.plans.schema import MART_TABLES
from quipu.sources import mart_store

OWN = ("dim_status", "fact_investment", "audit_log")  # tables that changes touch


def open_refreshed(spark: SparkSession, loaded: str, root: str) -> dict[str, DataFrame] | None:
    """All tables of the latest refreshed mart under ``root``; ``loaded`` is the folder of the loads."""
    record = mart_store.latest_commit(spark, root)
    if record is None:
        return None
    return {t: mart_store.read_table(spark, root, record["version"], t) if t in OWN else
            mart_store.read_table(spark, loaded, record["source"], t) for t in MART_TABLES}


def facts_of(spark: SparkSession, root: str) -> DataFrame:
    """The remaining facts of the latest refreshed mart with their status and costs."""
    version = mart_store.current_version(spark, root)
    return spark.read.parquet(mart_store.version_path(root, version, "star_view")).select(
        "fact_id", "project_code", "status", "approved_amount", "updated_cost", "cost_variance")


def refresh(spark: SparkSession, loaded: str, version: str, changes: DataFrame, root: str,
            run_time: dt.datetime = DEFAULT_RUN_TIME, user: str = DEFAULT_USER) -> DataFrame:
    """Apply a delivery of changes to load ``version`` and publish the outcome under ``root``.

    Deliveries that were applied to the same load before still count.  Changes that
    match no fact go to the table ``unmatched_changes`` of the new version.  The audit
    log gets one ``UPDATE`` or ``DELETE`` entry for each fact that differs from the
    load.  Returns the remaining facts.
    """
    new = mart_store.new_version()
    place = partial(mart_store.version_path, root, new)
    before = mart_store.latest_commit(spark, root)
    same_load = before is not None and before["source"] == version
    earlier = partial(mart_store.version_path, root, before["version"]) if same_load else None

    changes = clean_changes(changes)
    states = latest(changes, *([spark.read.parquet(earlier("row_states"))] if same_load else []))
    states.write.parquet(place("row_states"))
    states = spark.read.parquet(place("row_states")).select(
        *ROW, F.col("status.status").alias("new_status"), F.col("updated_cost.updated_cost").alias("new_cost"),
        (F.col("action.action") == WITHDRAWAL).alias("withdrawn"))

    view = spark.read.parquet(mart_store.version_path(loaded, version, "star_view"))
    status, cost = F.coalesce("new_status", "status"), F.coalesce("new_cost", "updated_cost")
    # What differs from the load; read by every table below, so stored.
    touched = view.join(states, [*ROW]).select(
        "fact_id", "project_code", status.alias("new_status"), cost.alias("new_cost"), "withdrawn",
        (~status.eqNullSafe(F.col("status")) | ~cost.eqNullSafe(F.col("updated_cost"))).alias("altered"))
    touched.filter("withdrawn OR altered").write.parquet(place("touched_facts"))
    touched = spark.read.parquet(place("touched_facts"))

    unmatched = changes.join(view.select(*ROW), [*ROW], "left_anti")
    if same_load:
        unmatched = unmatched.unionByName(spark.read.parquet(earlier("unmatched_changes")))
    unmatched.dropDuplicates(["change_id"]).write.parquet(place("unmatched_changes"))

    kept = view.join(touched.drop("project_code"), "fact_id", "left").filter("NOT coalesce(withdrawn, false)")
    kept = kept.withColumns({"status": F.coalesce("new_status", "status"),
                             "updated_cost": F.coalesce("new_cost", "updated_cost")})
    kept = kept.withColumn("cost_variance", cost_variance("updated_cost", "approved_amount")).select(view.columns)
    rows = {"star_view": mart_store.write_counted(by_date(kept, "registered_on"), place("star_view"))}
    summarise(spark.read.parquet(place("star_view"))).write.parquet(place("dashboard_cells"))

    own = {t: mart_store.read_table(spark, loaded, version, t) for t in OWN}
    statuses = own["dim_status"]
    last = statuses.agg(F.coalesce(F.max("status_id"), F.lit(0))).first()[0]
    added = ids_in_value_order(touched.select(F.col("new_status").alias("status")).distinct()
                               .join(statuses, "status", "left_anti"), "status_id", ["status"])
    statuses = statuses.unionByName(added.withColumn("status_id", F.col("status_id") + last))
    ids = F.broadcast(statuses.select(F.col("status").alias("new_status"), F.col("status_id").alias("new_status_id")))
    facts = (own["fact_investment"].join(touched.drop("project_code").join(ids, "new_status", "left"), "fact_id", "left")
             .filter("NOT coalesce(withdrawn, false)")
             .withColumns({"status_id": F.coalesce("new_status_id", "status_id"),
                           "updated_cost": F.coalesce("new_cost", "updated_cost")})
             .withColumn("cost_variance", cost_variance("updated_cost", "approved_amount")))

    log = own["audit_log"]
    logged = log.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
    entries = ids_in_source_order(touched.withColumn("_all", F.lit(0)), "log_id", "_all", "fact_id").select(
        (F.col("log_id") + logged).alias("log_id"),
        F.when(F.col("withdrawn"), "DELETE").otherwise("UPDATE").alias("action"), "fact_id", "project_code",
        F.lit(run_time.replace(microsecond=0)).cast("timestamp_ntz").alias("logged_at"), F.lit(user).alias("user_name"))

    tables = {"dim_status": statuses, "fact_investment": by_date(conform(facts, "fact_investment"), "registered_date_id"),
              "audit_log": log.unionByName(entries)}
    rows |= {t: mart_store.write_counted(conform(df, t), place(t)) for t, df in tables.items()}
    lost = mart_store.read_table(spark, root, new, "fact_investment").filter("status_id IS NULL").count()
    if rows["fact_investment"] != rows["star_view"] or lost:
        raise ValidationError(f"refresh not published: {rows}, facts without a status: {lost}")
    base = mart_store.table_rows(spark, loaded, version)
    mart_store.commit(spark, root, new, base | {t: rows[t] for t in OWN}, {"touched_facts": touched.count()}, version)
    return facts_of(spark, root)
