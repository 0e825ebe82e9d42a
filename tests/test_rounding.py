"""Results at the edge of a rounding, and tables that arrive in other shapes."""

from decimal import Decimal

from quipu import jobs
from quipu.functions.formatting import format_millions
from quipu.plans.analyses import pareto_projects


def test_money_labels_round_once(spark):
    df = spark.createDataFrame([(Decimal("1250000.01"),), (Decimal("1250000.00"),)], "v decimal(20,2)")
    assert [r[0] for r in df.select(format_millions("v")).collect()] == ["S/ 1.3M", "S/ 1.2M"]


def test_pareto_counts_the_last_cent(spark):
    amounts = ["79999999.99", "10000000.01", "10000000.00"]
    view = spark.createDataFrame([("D", Decimal(a)) for a in amounts], "department string, approved_amount decimal(18,2)")
    assert pareto_projects(view).first().top_facts == 2


def test_streams_read_a_folder_of_part_files(spark, data_root, tmp_path):
    whole = f"{data_root}/sf0.001"
    spark.read.parquet(f"{whole}/project_rows.parquet").repartition(4).write.parquet(f"{tmp_path}/project_rows.parquet")
    rows = lambda path: sorted(map(str, jobs.stream_running_totals(spark, path).collect()))
    assert rows(str(tmp_path)) == rows(whole)
