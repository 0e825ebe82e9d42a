"""The command-line runner and the cache reset."""

import os

from quipu import __main__ as cli
from quipu import jobs


def test_cli_lists_and_runs_jobs(spark, data_root, capsys, tmp_path):
    assert {"dashboard_kpis", "reload_mart", "sector_share"} <= set(cli.available())
    out = str(tmp_path / "share")
    cli.main(["sector_share", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == jobs.sector_share(
        spark, os.path.join(data_root, "sf0.001")).count()


def test_forget_rebuilds(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    first = jobs.star_schema(spark, d)
    jobs.forget(spark, d)
    second = jobs.star_schema(spark, d)
    assert first is not second
    assert second.star_view.count() == first.star_view.count()
