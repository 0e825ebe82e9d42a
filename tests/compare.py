"""Order-insensitive comparison of query results."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("project_rows", "departments", "sector_catalog", "dashboard_selections", "source_files",
          "preinvestment_studies", "registry_changes")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(got: list[dict], expected_cols: list[str], expected: list[tuple]) -> list[str]:
    """Problems found comparing Spark rows with expected rows (as multisets)."""
    problems = []
    if not got and not expected:
        return problems
    cols = list(got[0].keys()) if got else expected_cols
    if sorted(cols) != sorted(expected_cols):
        return [f"columns differ: {cols} vs {expected_cols}"]
    g = Counter(tuple(_norm(r[c]) for c in expected_cols) for r in got)
    e = Counter(tuple(_norm(v) for v in row) for row in expected)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        problems.append(f"{sum((e - g).values())} expected rows missing, e.g. {missing}; "
                        f"{sum((g - e).values())} unexpected, e.g. {extra}")
    return problems
