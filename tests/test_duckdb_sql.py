"""Every query with a SQL statement matches DuckDB on the same tables."""

import os

import pytest

from quipu import jobs
from quipu.plans.duckdb_sql import STATEMENTS
from tests.compare import duckdb_rows, same_rows

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = [r.asDict() for r in getattr(jobs, name)(spark, data_dir).collect()]
    cols, expected = duckdb_rows(data_dir, STATEMENTS[name])
    assert same_rows(got, cols, expected) == []
