"""Quality reports and approximate queries against exact brute force."""

import os
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quipu import jobs
from quipu.plans import quality
from tests import expected as E


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def raw(odd):
    return pq.read_table(os.path.join(odd, "project_rows.parquet")).to_pylist()


def test_profile_columns(spark, odd, raw):
    got = {r["column_name"]: (r["rows"], r["nulls"], r["distinct_values"])
           for r in jobs.profile_columns(spark, odd).collect()}
    assert len(got) == 18
    for col in raw[0]:
        values = [r[col] for r in raw]
        non_null = [v for v in values if v is not None]
        assert got[col] == (len(values), len(values) - len(non_null), len(set(non_null))), col


def test_entity_name_variants(spark, odd, raw):
    staged = E.staged_rows(raw)
    rows_per = defaultdict(int)
    for r in staged:
        rows_per[r["entity"]] += 1
    groups = defaultdict(set)
    for ent in rows_per:
        groups["".join(c for c in unicodedata.normalize("NFKD", ent.upper())
                       if not unicodedata.combining(c))].add(ent)
    expected = {f: (len(es), sum(rows_per[e] for e in es)) for f, es in groups.items() if len(es) > 1}
    got = {r["folded"]: (r["variants"], r["rows"]) for r in jobs.entity_name_variants(spark, odd).collect()}
    assert got == expected


def test_approx_distinct_projects_within_bound(spark, odd, raw):
    staged = E.staged_rows(raw)
    exact = defaultdict(set)
    for r in staged:
        exact[r["department"]].add(r["project_code"])
    got = {r["department"]: r["projects"] for r in jobs.approx_distinct_projects(spark, odd).collect()}
    assert set(got) == set(exact)
    for d, codes in exact.items():
        assert abs(got[d] - len(codes)) <= 0.05 * len(codes), d


def test_approx_median_rank_within_bound(spark, odd):
    view = jobs.view(spark, odd).select("sector", "approved_amount").toPandas()
    got = jobs.approx_median_amount(spark, odd).collect()
    for r in got:
        amounts = sorted(view[view["sector"] == r["sector"]]["approved_amount"])
        n = len(amounts)
        assert r["n"] == n
        lo = sum(1 for a in amounts if a < r["median_amount"])
        hi = sum(1 for a in amounts if a <= r["median_amount"])
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n, r["sector"]


def test_approx_top_entities_bounds(spark, odd):
    view = jobs.view(spark, odd)
    exact = {r["entity"]: r["count"] for r in view.groupBy("entity").count().collect()}
    total = sum(exact.values())
    got = {r["entity"]: r["facts"] for r in jobs.approx_top_entities(spark, odd).collect()}
    for e, n in exact.items():
        if n >= 0.01 * total:
            assert e in got
        if n < 0.005 * total:
            assert e not in got
    for e, n in got.items():
        assert abs(n - exact[e]) <= 0.001 * total


def test_department_components_match_union_find(spark, odd, raw):
    staged = E.staged_rows(raw)
    by_code = defaultdict(set)
    for r in staged:
        by_code[r["project_code"]].add(r["department"])
    parent = {r["department"]: r["department"] for r in staged}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for depts in by_code.values():
        ds = sorted(depts)
        for d in ds[1:]:
            a, b = find(ds[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {d: find(d) for d in parent}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    got = {r["department"]: (r["component"], r["size"])
           for r in jobs.department_components(spark, odd).collect()}
    assert got == {d: (c, size[c]) for d, c in comp.items()}


def test_category_distribution_sums(spark, odd):
    rows = jobs.category_distribution(spark, odd).collect()
    facts = jobs.build_fact(spark, odd).count()
    for dim, n_members in (("status", None), ("gov_level", 4), ("intervention_type", 16)):
        part = [r for r in rows if r["dimension"] == dim]
        if n_members:
            assert len(part) == n_members
        assert sum(r["facts"] for r in part) == facts
        assert abs(sum(r["pct"] for r in part) - 100) < 1e-9


def test_entity_levels_ignore_case_and_accents(spark, odd):
    levels = jobs.entity_levels(spark, odd)
    assert levels.count() == levels.select("entity").distinct().count()
    by_fold = levels.withColumn("f", F.upper("entity")).groupBy("f") \
        .agg(F.countDistinct("gov_level").alias("n"))
    assert by_fold.filter("n > 1").count() == 0


def test_repair_locations_by_hand(spark):
    facts = spark.createDataFrame([
        (1, 10101, "CUSCO", "CALCA", "PISAC"), (2, 10102, "Cusco", "CALCA", "PÍSAC"),  # equally common: the least
        (3, 20101, "CUSCO", "CALCA", "PISAC"), (4, None, "CUSCO", "CALCA", "PISAC"),
        (5, 20101, "CUSCO", "CALCA", "LAMAY"),  # no sound fact there
        (6, 10103, "CUSCO", "CALCA", "NO ESPECIFICADO"), (7, 20101, "CUSCO", "CALCA", "NO ESPECIFICADO"),
        (8, 20101, "PUNO", "LAMPA", "CABANILLA"), (9, 20101, "ELSEWHERE", "LAMPA", "CABANILLA"),
    ], "fact_id long, geo_code int, department string, province string, district string")
    booked = spark.createDataFrame([(10101, "CUSCO"), (10102, "PUNO"), (10103, "CUSCO"), (20101, "PUNO")],
                                   "geo_code int, department string")
    departments = spark.createDataFrame([(1, "CUSCO"), (2, "PUNO"), (3, "Cusco")], "dept_code int, department string")
    for order in (F.col("fact_id"), F.col("fact_id").desc()):
        found = quality.repair_locations(facts.orderBy(order), booked, departments)
        assert sorted(map(tuple, found.collect())) == [
            (2, 10102, 10102, "PUNO", "CUSCO"), (3, 20101, 10101, "PUNO", "CUSCO"), (4, None, 10101, None, "CUSCO"),
            (5, 20101, None, "PUNO", "CUSCO"), (7, 20101, None, "PUNO", "CUSCO")]
