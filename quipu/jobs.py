"""Ready-to-run jobs: each takes a session and the folder holding the
registry tables (``project_rows.parquet``, ``departments.parquet``, ...) and
returns a DataFrame.

The dashboard, the analyses and the jobs named for a table of the mart read the
published mart of the folder.  It is loaded when none of the present source is
published yet; after that, reading starts no load.  Jobs on the quality of the
source work on its staged rows, which stay persisted for the application.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quipu.plans import analyses, changes, dashboard, quality
from quipu.plans.load import integrity_report, load_mart as run_load, metric_rows
from quipu.plans.mart import StarSchema
from quipu.plans.refresh import refresh
from quipu.plans.schema import MART_TABLES
from quipu.session import ensure_checkpoint_dir
from quipu.sources import mart_store, tables

# Changes whenever the rules of the load do, so that readers don't take a mart of older rules.
RULES = "5"

# Per-application caches, keyed by (application id, data folder): the
# persisted build and the integrity report.
_BUILDS: dict[tuple[str, str], StarSchema] = {}
_REPORTS: dict[tuple[str, str], DataFrame] = {}


def _spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores (one
    large file written as a single row group); a no-op on a many-file scan."""
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _spread(spark, tables.project_rows(spark, data_dir))


def star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    """The star schema of ``data_dir``, built once per application."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    star = _BUILDS.get(key)
    if star is None:
        star = StarSchema.from_rows(spark, source_rows(spark, data_dir))
        _BUILDS[key] = star
    return star


def forget(spark: SparkSession, data_dir: str) -> None:
    """Drop the cached build, load and report of ``data_dir`` (after its
    tables changed); the next job rebuilds them."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    star = _BUILDS.pop(key, None)
    if star is not None:
        star.release()
    report = _REPORTS.pop(key, None)
    if report is not None:
        report.unpersist()


def mart_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the published mart for ``data_dir``: under ``quipu.mart.dir``
    when set, else under the session's shared checkpoint folder."""
    base = spark.conf.get("quipu.mart.dir", None) or ensure_checkpoint_dir(spark)
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return os.path.join(base, "quipu-mart", hashlib.sha1(place.encode()).hexdigest()[:12])


def _stamp(spark: SparkSession, data_dir: str) -> str:
    return f"{RULES}-{mart_store.source_stamp(spark, tables.table_path(data_dir, tables.PROJECT_ROWS))}"


def published(spark: SparkSession, data_dir: str) -> Row:
    """Commit record of the mart of the present source, which is loaded if there is none."""
    root = mart_root(spark, data_dir)
    record = mart_store.latest_commit(spark, root)
    if record is None or record["source"] != _stamp(spark, data_dir):
        reload_mart(spark, data_dir)
        record = mart_store.latest_commit(spark, root)
    return record


def published_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the published mart, or one that is stored beside the eleven."""
    version = published(spark, data_dir)["version"]
    root = mart_root(spark, data_dir)
    if name in MART_TABLES:
        return mart_store.read_table(spark, root, version, name)
    return spark.read.parquet(mart_store.version_path(root, version, name))


def published_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    version = published(spark, data_dir)["version"]
    return {t: mart_store.read_table(spark, mart_root(spark, data_dir), version, t) for t in MART_TABLES}


def view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published fact with its attributes."""
    return placed_view(spark, data_dir).drop("src_file", "src_row")


def placed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published fact with its attributes and its source row."""
    return published_table(spark, data_dir, "star_view")


# ---------------------------------------------------------------- staging
def clean_source(spark, data_dir):
    return star_schema(spark, data_dir).staged


def entity_levels(spark, data_dir):
    from quipu.plans.staging import entity_levels as levels
    return levels(star_schema(spark, data_dir).staged)


def name_types(spark, data_dir):
    from quipu.plans.staging import name_types as types
    return types(star_schema(spark, data_dir).staged)


# ------------------------------------------------------------- the mart
def _dim(name):
    def job(spark, data_dir):
        return published_table(spark, data_dir, name)
    job.__name__ = name
    job.__doc__ = f"The published {name} table of the mart."
    return job


dim_date = _dim("dim_date")
dim_sector = _dim("dim_sector")
dim_entity = _dim("dim_entity")
dim_executing_unit = _dim("dim_executing_unit")
dim_status = _dim("dim_status")
dim_location = _dim("dim_location")
dim_gov_level = _dim("dim_gov_level")
dim_intervention_type = _dim("dim_intervention_type")
dim_project = _dim("dim_project")
build_fact = _dim("fact_investment")
audit_log = _dim("audit_log")
star_view = view


# ------------------------------------------------------ recorded changes
def refresh_mart(spark, data_dir):
    """The loaded mart brought up to date with all recorded changes; returns the remaining facts."""
    version, root = published(spark, data_dir)["version"], mart_root(spark, data_dir)
    return refresh(spark, root, version, tables.registry_changes(spark, data_dir), os.path.join(root, "refreshed"))


def project_history(spark, data_dir):
    """Every state of each staged row with the time span in which it held."""
    return changes.history(star_schema(spark, data_dir).staged, tables.registry_changes(spark, data_dir))


def overrun_timeline(spark, data_dir):
    """Facts, amounts and overrun of each sector at the end of each month of recorded changes."""
    return changes.timeline(placed_view(spark, data_dir), tables.registry_changes(spark, data_dir))


def create_mart(spark, data_dir):
    return mart_store.create_mart(spark, mart_root(spark, data_dir))


def reload_mart(spark, data_dir):
    """Full reload of the current source rows and publication of the mart;
    returns the load metrics."""
    forget(spark, data_dir)
    stamp = _stamp(spark, data_dir)
    return run_load(spark, source_rows(spark, data_dir), mart_root(spark, data_dir),
                    star=star_schema(spark, data_dir), report=mart_integrity_report(spark, data_dir),
                    source=stamp)


load_mart = reload_mart


def mart_integrity_report(spark, data_dir):
    """Constraint checks of the built mart (computed once per application)."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    if key not in _REPORTS:
        star = star_schema(spark, data_dir)
        rows = {t: star.dimension_rows(t) for t in MART_TABLES[:9]}
        _REPORTS[key] = integrity_report(star.tables(), rows).persist()
    return _REPORTS[key]


def category_distribution(spark, data_dir):
    mart = published_tables(spark, data_dir)
    return quality.category_distribution(mart["fact_investment"], mart)


def check_limits(spark, data_dir):
    return quality.check_limits(star_schema(spark, data_dir).staged)


def quarantine_rejected_rows(spark, data_dir):
    """The rows that the last load did not make facts of."""
    return published_table(spark, data_dir, "quarantine")


# -------------------------------------------------------------- quality
def profile_columns(spark, data_dir):
    return quality.profile_columns(source_rows(spark, data_dir))


def duplicate_source_rows(spark, data_dir):
    return quality.duplicate_source_rows(source_rows(spark, data_dir))


def date_parse_failures(spark, data_dir):
    return quality.date_parse_failures(source_rows(spark, data_dir))


def geo_code_conflicts(spark, data_dir):
    star = star_schema(spark, data_dir)
    return quality.geo_code_conflicts(star.staged, star.dim_location)


def repair_locations(spark, data_dir):
    """Facts with a mistyped geo code or booked in a wrong department, with the right ones."""
    star = star_schema(spark, data_dir)
    return quality.repair_locations(star.numbered, star.dim_location, tables.departments(spark, data_dir))


def entity_name_variants(spark, data_dir):
    return quality.entity_name_variants(star_schema(spark, data_dir).staged)


def multiregional_projects(spark, data_dir):
    return quality.multiregional_projects(star_schema(spark, data_dir).dated)


def approx_distinct_projects(spark, data_dir):
    return quality.approx_distinct_projects(star_schema(spark, data_dir).staged)


def department_components(spark, data_dir):
    return quality.department_components(star_schema(spark, data_dir).staged)


# ------------------------------------------------------------- dashboard
def dashboard_filter_options(spark, data_dir):
    return dashboard.filter_options(view(spark, data_dir))


def dashboard_kpis(spark, data_dir):
    return dashboard.kpis(published_table(spark, data_dir, "dashboard_cells"), tables.dashboard_selections(spark, data_dir))


def dashboard_request(spark, data_dir, sectors=("VIAS Y CONECTIVIDAD", "AGUA Y SANEAMIENTO", "SALUD PUBLICA"),
                      gov_levels=("GOBIERNO LOCAL", "GOBIERNO REGIONAL"), statuses=("ACTIVO",), entities=(),
                      start_date=dt.date(2010, 1, 1), end_date=dt.date(2020, 12, 31)):
    """KPIs and charts of one request, answered from the sums stored with the mart.

    A list that is empty or None doesn't filter, nor do dates unless both are given."""
    return dashboard.answer(published_table(spark, data_dir, "dashboard_cells"), sectors=sectors, gov_levels=gov_levels,
                            statuses=statuses, entities=entities, start_date=start_date, end_date=end_date)


def dashboard_charts(spark, data_dir):
    return dashboard.charts(published_table(spark, data_dir, "dashboard_cells"), tables.dashboard_selections(spark, data_dir))


# -------------------------------------------------------------- analyses
def zone_concentration(spark, data_dir):
    return analyses.zone_concentration(view(spark, data_dir), tables.departments(spark, data_dir))


def sector_share(spark, data_dir):
    return analyses.sector_share(view(spark, data_dir))


def overrun_by_sector(spark, data_dir):
    return analyses.overrun_by_sector(view(spark, data_dir))


def peak_year_geography(spark, data_dir):
    return analyses.peak_year_geography(view(spark, data_dir), tables.departments(spark, data_dir))


def per_capita_investment(spark, data_dir):
    return analyses.per_capita_investment(view(spark, data_dir), tables.departments(spark, data_dir),
                                          tables.sector_catalog(spark, data_dir))


def capital_gap_by_year(spark, data_dir):
    return analyses.capital_gap_by_year(view(spark, data_dir), tables.departments(spark, data_dir))


def basic_services_share(spark, data_dir):
    return analyses.basic_services_share(view(spark, data_dir), tables.departments(spark, data_dir),
                                         tables.sector_catalog(spark, data_dir))


def days_to_approval(spark, data_dir):
    return analyses.days_to_approval(view(spark, data_dir))


def investment_cube(spark, data_dir):
    return analyses.investment_cube(view(spark, data_dir))


def level_by_department(spark, data_dir):
    return analyses.level_by_department(view(spark, data_dir))


def approx_median_amount(spark, data_dir):
    return analyses.approx_median_amount(view(spark, data_dir))


def approx_top_entities(spark, data_dir):
    return analyses.approx_top_entities(view(spark, data_dir))


def flag_amount_outliers(spark, data_dir):
    return analyses.flag_amount_outliers(view(spark, data_dir))


def monthly_registrations(spark, data_dir):
    return analyses.monthly_registrations(view(spark, data_dir))


def top_overrun_projects(spark, data_dir):
    return analyses.top_overrun_projects(view(spark, data_dir),
                                         published_table(spark, data_dir, "dim_project"))


def executing_unit_summary(spark, data_dir):
    return analyses.executing_unit_summary(view(spark, data_dir))


def status_by_year(spark, data_dir):
    return analyses.status_by_year(view(spark, data_dir))


def cost_per_beneficiary(spark, data_dir):
    return analyses.cost_per_beneficiary(view(spark, data_dir))


def approval_lag_median(spark, data_dir):
    return analyses.approval_lag_median(view(spark, data_dir))


def yearly_growth(spark, data_dir):
    return analyses.yearly_growth(view(spark, data_dir))


def cumulative_amount_by_department(spark, data_dir):
    return analyses.cumulative_amount_by_department(view(spark, data_dir))


def department_rank_by_year(spark, data_dir):
    return analyses.department_rank_by_year(view(spark, data_dir))


def sector_concentration_hhi(spark, data_dir):
    return analyses.sector_concentration_hhi(view(spark, data_dir))


def pareto_projects(spark, data_dir):
    return analyses.pareto_projects(view(spark, data_dir))


def reserve_adequacy(spark, data_dir):
    return analyses.reserve_adequacy(view(spark, data_dir), tables.preinvestment_studies(spark, data_dir))


# -------------------------------------------------------------- streaming
def _stream_folders(spark, data_dir, name):
    """Fresh output and checkpoint folders for one run of a stream job."""
    from quipu.session import scratch_path
    base = scratch_path(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def _rows_schema(spark, data_dir):
    return tables.project_rows(spark, data_dir).schema


def _files_of(table, data_dir, name):
    """Folder and file pattern to stream a table from, be it one file or a folder of part files."""
    folder = table.inputFiles()[0].rpartition("/")[0]
    return (folder, "*.parquet") if folder.endswith(f"/{name}.parquet") else (data_dir, f"{name}.parquet")


def _rows_source(spark, data_dir):
    return _files_of(tables.project_rows(spark, data_dir), data_dir, tables.PROJECT_ROWS)


def stream_registry_changes(spark, data_dir):
    """Changes per day and department as they arrive; late ones go to a table of their own."""
    from quipu.streaming.changes import run_daily_counts
    out, checkpoint = _stream_folders(spark, data_dir, "registry-changes")
    arrived = tables.registry_changes(spark, data_dir)
    folder, pattern = _files_of(arrived, data_dir, tables.REGISTRY_CHANGES)
    return run_daily_counts(spark, folder, arrived.schema, tables.source_files(spark, data_dir), out, checkpoint, pattern)


def stream_running_totals(spark, data_dir):
    from quipu.streaming.rows import run_running_totals
    out, ckpt = _stream_folders(spark, data_dir, "running-totals")
    folder, pattern = _rows_source(spark, data_dir)
    return run_running_totals(spark, folder, _rows_schema(spark, data_dir), out, ckpt, file_pattern=pattern)


def stream_dedup_rows(spark, data_dir):
    from quipu.streaming.rows import run_dedup
    out, ckpt = _stream_folders(spark, data_dir, "dedup")
    folder, pattern = _rows_source(spark, data_dir)
    return run_dedup(spark, folder, _rows_schema(spark, data_dir), out, ckpt, file_pattern=pattern)


def stream_late_rows(spark, data_dir):
    from quipu.streaming.rows import run_late_rows
    out, ckpt = _stream_folders(spark, data_dir, "late-rows")
    folder, pattern = _rows_source(spark, data_dir)
    return run_late_rows(spark, folder, _rows_schema(spark, data_dir), out, ckpt, file_pattern=pattern)


# -------------------------------------------------------------------- JDBC
def _derby(spark, data_dir):
    from quipu.session import scratch_path
    from quipu.sources.jdbc import derby_url
    return derby_url(os.path.join(scratch_path(spark, "mart-db").removeprefix("file:"), "mart"))


def export_mart_jdbc(spark, data_dir):
    from quipu.sources.jdbc import export_mart
    url, props = _derby(spark, data_dir)
    return export_mart(spark, published_tables(spark, data_dir), url, props)


def read_mart_jdbc(spark, data_dir):
    from quipu.sources.jdbc import export_mart, read_fact
    url, props = _derby(spark, data_dir)
    export_mart(spark, published_tables(spark, data_dir), url, props)
    return read_fact(spark, url, props)


# ------------------------------------------------------------------- model
def predict_cost_overrun(spark, data_dir):
    from quipu.plans.model import predict_cost_overrun as predict
    return predict(view(spark, data_dir))


# ---------------------------------------------- dashboard building blocks
def kpi_totals(spark, data_dir):
    return dashboard.kpi_totals(view(spark, data_dir))


def kpi_variation_pct(spark, data_dir):
    return dashboard.kpi_totals(view(spark, data_dir)).select("variation_pct")


def amount_by_level(spark, data_dir):
    return dashboard.amount_by_level(view(spark, data_dir))


def share_of_total(spark, data_dir):
    """Each government level's percentage of the total approved amount."""
    return dashboard.amount_by_level(view(spark, data_dir)).select("gov_level", "pct")


def yearly_evolution(spark, data_dir):
    return dashboard.yearly_evolution(view(spark, data_dir))


def date_bounds(spark, data_dir):
    return dashboard.date_bounds(view(spark, data_dir))


def top_sectors_by_amount(spark, data_dir):
    return dashboard.top_members(view(spark, data_dir), "sector", "approved_amount")


def top_types_by_count(spark, data_dir):
    return dashboard.top_members(view(spark, data_dir), "intervention_type", "facts", count=True)


def top_departments_by_beneficiaries(spark, data_dir):
    return dashboard.top_members(view(spark, data_dir), "department", "beneficiaries")


def top_departments_by_amount(spark, data_dir):
    return dashboard.top_members(view(spark, data_dir), "department", "approved_amount")


def dashboard_panels(spark, data_dir):
    return dashboard.panels(published_table(spark, data_dir, "dashboard_cells"), tables.dashboard_selections(spark, data_dir))


def load_metrics(spark, data_dir):
    """Row counts of the last load (raw, dropped, staged and per table)."""
    return metric_rows(spark, published(spark, data_dir)["metrics"])


def _integrity_rule(rule):
    def job(spark, data_dir):
        return mart_integrity_report(spark, data_dir).filter(F.col("rule") == rule)
    job.__name__ = f"check_{rule}"
    job.__doc__ = f"The {rule} rows of the mart integrity report."
    return job


check_not_null = _integrity_rule("not_null")
check_unique = _integrity_rule("unique")
check_foreign_keys = _integrity_rule("foreign_key")


def surrogate_keys(spark, data_dir):
    """Fact ids of the dated staged rows: consecutive from 1 in source order."""
    return star_schema(spark, data_dir).numbered.select("src_file", "src_row", "fact_id")


def union_dates(spark, data_dir):
    """Distinct non-null dates seen as registration or approval date."""
    return star_schema(spark, data_dir).dim_date.select("date")


def dim_from_distinct(spark, data_dir):
    """The four text dimensions in one long table (dimension, value, id)."""
    return star_schema(spark, data_dir)._text_dims.select("dimension", "value", "id")


def dim_from_list(spark, data_dir):
    """The two fixed dimensions in one long table (dimension, value, id)."""
    star = star_schema(spark, data_dir)
    return star.dim_gov_level.select(F.lit("dim_gov_level").alias("dimension"),
                                     F.col("gov_level").alias("value"),
                                     F.col("gov_level_id").alias("id")).unionByName(
        star.dim_intervention_type.select(F.lit("dim_intervention_type").alias("dimension"),
                                          F.col("intervention_type").alias("value"),
                                          F.col("intervention_type_id").alias("id")))


filter_options = dashboard_filter_options
export_jdbc = export_mart_jdbc
read_jdbc = read_mart_jdbc
