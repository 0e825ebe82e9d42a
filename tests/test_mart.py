"""Laws of the star schema and of a full load."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quipu import jobs
from quipu.operators import dimensions
from quipu.plans import mart
from quipu.plans.load import ValidationError, load_mart
from quipu.plans.mart import StarSchema, star_view_from_tables
from quipu.plans.schema import MART_SCHEMAS, MART_TABLES
from quipu.sources import mart_store, tables


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_view_equals_fact_joined_to_dimensions(spark, odd_dir):
    star = jobs.star_schema(spark, odd_dir)
    direct = star.star_view
    joined = star_view_from_tables(star.tables())
    assert direct.count() == joined.count()
    assert direct.exceptAll(joined).count() == 0 and joined.exceptAll(direct).count() == 0


def test_first_project_rows_are_kept_for_numbering(spark, odd_dir):
    star = StarSchema.from_rows(spark, tables.project_rows(spark, odd_dir))
    try:
        names = star.dim_project.select("project_code", "project_name")
        assert star.first_project_rows.is_cached
        assert names.exceptAll(star.first_project_rows.select(*names.columns)).count() == 0
    finally:
        star.release()


def test_facts_meet_many_projects_without_their_texts(spark, monkeypatch):
    met = {}

    def lookup(fact, dim, key, *args, **kw):
        met[key] = set(fact.columns)
        return dimensions.lookup(fact, dim, key, *args, **kw)

    monkeypatch.setattr(mart, "lookup", lookup)
    rows = spark.range(1, 13).selectExpr(
        "1 AS src_file", "id AS src_row", "id div 2 AS project_code", "'Mejoramiento vial' AS project_name",
        "10D AS approved_amount", "'ACTIVO' AS status", "'SALUD' AS sector", "'Ministerio' AS entity",
        "'Unidad' AS executing_unit", "'1/2/2004' AS registered_on", "'2/2/2004' AS approved_on",
        "12D AS updated_cost", "1D AS beneficiaries", "'A' AS department", "'B' AS province", "'C' AS district",
        "101 AS geo_code")
    star = StarSchema.from_rows(spark, rows, broadcast_max_rows=5)
    try:
        found = star.fact_investment.join(star.dim_project, "project_id").join(star.numbered, ["fact_id", "project_code"])
        assert found.count() == 12
        assert not met["project_code"] & {"sector", "entity", "status", "executing_unit", "gov_level", "intervention_type"}
    finally:
        star.release()


def test_tables_have_declared_schemas(spark, odd_dir):
    for name, df in jobs.star_schema(spark, odd_dir).tables().items():
        assert [f.name for f in df.schema.fields] == [f.name for f in MART_SCHEMAS[name].fields]
        assert [f.dataType for f in df.schema.fields] == \
            [f.dataType for f in MART_SCHEMAS[name].fields], name


def test_integrity_report_is_clean(spark, odd_dir):
    report = jobs.mart_integrity_report(spark, odd_dir)
    assert report.filter(F.col("violations") != 0).count() == 0
    assert report.count() > 40


def test_fact_ids_follow_source_order(spark, odd_dir):
    star = jobs.star_schema(spark, odd_dir)
    ids = [r["fact_id"] for r in star.numbered.orderBy("src_file", "src_row", "fact_id").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_load_laws_and_repeatable_ids(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = tables.project_rows(spark, odd_dir)
    m = {r["metric"]: r["rows"] for r in load_mart(spark, rows, root).collect()}
    assert m["raw_rows"] == m["staged_rows"] + m["dropped_missing_code"]
    assert m["staged_rows"] == m["fact_investment"] + m["dropped_undated"]
    assert m["audit_log"] == m["fact_investment"]
    assert (m["dim_gov_level"], m["dim_intervention_type"]) == (4, 16)
    first = mart_store.open_mart(spark, root)
    fact1 = first["fact_investment"].collect()
    load_mart(spark, rows, root)
    second = mart_store.open_mart(spark, root)
    assert sorted(second["fact_investment"].collect()) == sorted(fact1)
    report = {r["table_name"]: r["rows"] for r in mart_store.create_mart(spark, root).collect()}
    assert report["fact_investment"] == m["fact_investment"]


def test_create_mart_on_empty_catalogue_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = [tuple(r) for r in mart_store.create_mart(spark, root).collect()]
    again = [tuple(r) for r in mart_store.create_mart(spark, root).collect()]
    assert first == again
    assert [r[0] for r in first] == list(MART_TABLES)
    assert [r[1] for r in first] == [10, 2, 2, 2, 2, 5, 2, 2, 3, 15, 6]
    assert all(r[2] == 0 for r in first)


def test_failed_validation_keeps_previous_mart(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = tables.project_rows(spark, odd_dir)
    load_mart(spark, rows, root)
    before = mart_store.current_version(spark, root)
    # Made-up breakage for the test: a null sector cannot get a sector id.
    broken = rows.withColumn("sector", F.when(F.col("src_row") == 3, F.lit(None))
                             .otherwise(F.col("sector")))
    with pytest.raises(ValidationError):
        load_mart(spark, broken, root)
    assert mart_store.current_version(spark, root) == before


def test_audit_log_records_run(spark, odd_dir):
    log = jobs.audit_log(spark, odd_dir)
    assert log.filter(F.col("log_id") != F.col("fact_id")).count() == 0
    assert {tuple(r) for r in log.select("action", "user_name", F.col("logged_at").cast("string"))
            .distinct().collect()} == {("INSERT", "etl", "2024-09-30 00:00:00")}


def test_stopped_load_is_invisible(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = tables.project_rows(spark, odd_dir)
    load_mart(spark, rows, root)
    before = mart_store.current_version(spark, root)
    facts = sorted(mart_store.open_mart(spark, root)["fact_investment"].collect())
    # A load stopped after writing part of a new version, before its commit.
    partial = mart_store.new_version()
    star = StarSchema.from_rows(spark, rows.limit(10))
    star.dim_sector.write.parquet(mart_store.version_path(root, partial, "dim_sector"))
    assert mart_store.current_version(spark, root) == before
    load_mart(spark, rows, root)
    assert sorted(mart_store.open_mart(spark, root)["fact_investment"].collect()) == facts


def test_single_request_matches_saved_request(spark, odd_dir):
    import datetime as dt

    from quipu.plans.dashboard import request
    view = jobs.view(spark, odd_dir)
    k, c = request(view, gov_levels=["GOBIERNO LOCAL"], statuses=["ACTIVO"],
                   start_date=dt.date(2015, 1, 1), end_date=dt.date(2020, 12, 31))
    expected = view.filter((F.col("gov_level") == "GOBIERNO LOCAL") & (F.col("status") == "ACTIVO")
                           & F.col("registered_on").between("2015-01-01", "2020-12-31"))
    row = k.first()
    assert row["facts"] == expected.count()
    assert c.filter("panel = 'level'").count() == 1


def test_checks_report_seeded_faults(spark, odd_dir):
    """Made-up faults: a repeated code, a fact of no sector, a text that is too long."""
    from quipu.plans.load import integrity_report
    from quipu.plans.quality import check_limits
    mart = jobs.published_tables(spark, odd_dir)
    place = mart["dim_location"].limit(1)
    mart["dim_location"] = mart["dim_location"].unionByName(place.withColumn("location_id", F.lit(10**6).cast("bigint")))
    mart["fact_investment"] = mart["fact_investment"].withColumn(
        "sector_id", F.when(F.col("fact_id") <= 2, F.lit(10**6)).otherwise(F.col("sector_id")).cast("bigint"))
    found = {(r.table_name, r.column_name, r.rule): r.violations
             for r in integrity_report(mart).filter("violations > 0").collect()}
    assert found == {("dim_location", "geo_code", "unique"): 1, ("fact_investment", "sector_id", "foreign_key"): 2}
    staged = jobs.clean_source(spark, odd_dir).limit(3).withColumn("status", F.repeat(F.lit("x"), 51))
    before = {tuple(r) for r in check_limits(staged.withColumn("status", F.lit("x"))).collect()}
    assert {tuple(r) for r in check_limits(staged).collect()} != before


def test_reading_loads_only_after_the_source_changed(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = tables.project_rows(spark, source)
    rows.limit(200).write.parquet(f"{folder}/project_rows.parquet")
    facts = jobs.build_fact(spark, folder).count()
    version = jobs.published(spark, folder)["version"]
    jobs.dim_sector(spark, folder).count()
    jobs.sector_share(spark, folder).count()
    assert jobs.published(spark, folder)["version"] == version
    rows.write.mode("append").parquet(f"{folder}/project_rows.parquet")
    assert jobs.build_fact(spark, folder).count() > facts
    assert {r.metric: r.rows for r in jobs.load_metrics(spark, folder).collect()}["raw_rows"] == 200 + rows.count()


def test_analyses_read_only_their_columns(spark, odd_dir):
    plan = jobs.sector_share(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert {s.split(">")[0] for s in plan.split("ReadSchema: struct<")[1:]} == {"sector:string,approved_amount:decimal(18,2)"}
    assert "row_number() windowspecdefinition(src_file" not in plan
