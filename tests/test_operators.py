"""Operators against brute-force versions on small made-up tables."""

import random

import pytest
from decimal import Decimal

from pyspark.sql import functions as F

from quipu.operators.components import connected_components, star_edges
from quipu.operators.keys import ids_in_source_order, keep_first
from quipu.plans.analyses import pareto_projects


def test_ids_in_source_order_across_blocks(spark):
    rng = random.Random(3)
    rows = [(f, r, f"v{f}-{r}") for f in (3, 1, 2) for r in range(1, rng.randint(5, 40))]
    rows += rows[:7]  # exact copies share (file, row)
    df = spark.createDataFrame(rows, "src_file long, src_row long, v string").repartition(5)
    got = ids_in_source_order(df, "id", block_rows=4).collect()
    order = sorted(rows)
    assert sorted(r["id"] for r in got) == list(range(1, len(rows) + 1))
    by_id = {r["id"]: (r["src_file"], r["src_row"], r["v"]) for r in got}
    assert [by_id[i] for i in range(1, len(rows) + 1)] == order


def test_a_long_file_is_numbered_by_several_tasks(spark):
    rows = spark.range(1, 400_001).select(F.lit(1).alias("src_file"), F.col("id").alias("src_row"))
    # Spark would merge small tasks, or join so small a table in one.
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        got = ids_in_source_order(rows, "id").select("id", "src_row", F.spark_partition_id().alias("task"))
        wrong, tasks = got.agg(F.count(F.when(F.col("id") != F.col("src_row"), 1)), F.countDistinct("task")).first()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert wrong == 0 and tasks > 1


def test_keep_first_takes_first_row_attributes(spark):
    rows = [(2, 1, 10, "b"), (1, 5, 10, "a"), (1, 2, 11, "c"), (1, 3, 10, "z"), (3, 1, 11, "d")]
    df = spark.createDataFrame(rows, "src_file long, src_row long, k long, name string")
    got = {r["k"]: r["name"] for r in keep_first(df, "k", ["name"]).collect()}
    assert got == {10: "z", 11: "c"}


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_a_long_chain_is_one_component(spark):
    n = 3000
    order = random.Random(2).sample(range(n), n)
    edges = spark.createDataFrame([*zip(order, order[1:]), (5, 5), (7, 7)], "src long, dst long")
    found = connected_components(spark.range(n + 2).toDF("vertex"), edges)
    assert sorted(map(tuple, found.groupBy("component").count().collect())) == [(0, n), (n, 1), (n + 1, 1)]


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    members = [(rng.randint(1, 40), f"D{rng.randint(1, 30):02d}") for _ in range(120)]
    members += [(1000 + i, f"D{i:02d}") for i in range(40, 45)]  # isolated vertices
    df = spark.createDataFrame(members, "g long, m string")
    vertices = df.select(F.col("m").alias("vertex")).distinct()
    got = {r["vertex"]: r["component"] for r in
           connected_components(vertices, star_edges(df, "g", "m")).collect()}
    groups = {}
    for g, m in members:
        groups.setdefault(g, []).append(m)
    pairs = [(ms[0], m) for ms in groups.values() for m in ms]
    expected = _union_find(pairs)
    assert got == expected


def test_pareto_matches_sorting(spark):
    rng = random.Random(11)
    rows = []
    for dept, n in (("A", 300), ("B", 40), ("C", 1), ("Z", 5)):
        for _ in range(n):
            amount = Decimal(rng.choice([0, 0, 1, 5, 5, 5, 100, 250.5, rng.randint(1, 10**6)])) \
                .quantize(Decimal("0.01"))
            rows.append((dept, 0 if dept == "Z" else amount))
    df = spark.createDataFrame([(d, Decimal(a)) for d, a in rows],
                               "department string, approved_amount decimal(18,2)")
    got = {r["department"]: (r["facts"], r["top_facts"]) for r in
           pareto_projects(df, buckets_per_octave=2).collect()}
    for dept in ("A", "B", "C", "Z"):
        amounts = sorted((Decimal(a) for d, a in rows if d == dept), reverse=True)
        total = sum(amounts)
        k, run = 0, Decimal(0)
        if total > 0:
            for k, a in enumerate(amounts, start=1):
                run += a
                if run >= total * Decimal("0.8"):
                    break
        assert got[dept] == (len(amounts), k), dept


def test_least_value_reached_by_a_part_of_each_group(spark):
    import math
    import random

    from quipu.operators.quantiles import least_reached
    pick = random.Random(5)
    rows = [(g, v) for g, size in (("a", 1), ("b", 5), (None, 37), ("c", 400))
            for v in [round(pick.gauss(0, 3), pick.choice([0, 1, 6])) for _ in range(size)]]
    rows += [("c", 0.5)] * 900 + [("b", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for part in (0.2, 0.8, 1.0):
        expected = {}
        for g in {g for g, v in rows if v is not None}:
            values = sorted(v for h, v in rows if h == g and v is not None)
            expected[g] = values[math.ceil(round(part * len(values), 6)) - 1]
        assert {r.g: r.v for r in least_reached(df, ["g"], "v", part).collect()} == expected
