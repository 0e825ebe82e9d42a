"""Recorded changes: refresh, history, timeline and stream against a plain replay of every row's changes."""

import datetime as dt
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quipu import jobs
from quipu.plans import refresh
from quipu.plans.changes import history, timeline
from quipu.sources import mart_store, tables
from quipu.streaming.changes import late_changes, run_daily_counts
from tests.compare import same_rows

FOLDERS = ("odd", "sf0.01")


def money(value):
    return None if value is None else round(Decimal(str(value)), 2)


def replay(changes):
    """For each row its changes in order, each once: (time, status, cost, withdrawn)."""
    rows = defaultdict(list)
    for c in sorted({tuple(c) for c in changes}, key=lambda c: (c[3], c[0])):
        rows[c[1], c[2]].append((c[3], c[6] and c[6].strip(), money(c[7]), c[5] == "BAJA"))
    return rows


def changes_of(spark, folder):
    return [tuple(r) for r in tables.registry_changes(spark, folder).collect()]


def refreshed(facts, rows):
    """Facts (id, code, status, approved, cost, file, row) after the changes of their rows."""
    for fact, code, status, approved, cost, *row in facts:
        changes = rows.get(tuple(row), [])
        if changes and changes[-1][3]:
            continue
        status = next((s for _, s, _, _ in reversed(changes) if s is not None), status)
        cost = next((c for _, _, c, _ in reversed(changes) if c is not None), cost)
        yield fact, code, status, approved, cost, cost - approved


def loaded_facts(spark, folder):
    return [tuple(r) for r in jobs.placed_view(spark, folder).select(
        "fact_id", "project_code", "status", "approved_amount", "updated_cost", "src_file", "src_row").collect()]


@pytest.mark.parametrize("name", FOLDERS)
def test_refresh_equals_replay(spark, data_root, name):
    folder = os.path.join(data_root, name)
    before = jobs.published(spark, folder)
    expected = sorted(refreshed(loaded_facts(spark, folder), replay(changes_of(spark, folder))))
    assert sorted(map(tuple, jobs.refresh_mart(spark, folder).collect())) == expected
    assert jobs.published(spark, folder) == before


def test_deliveries_in_any_order_give_the_same_mart(spark, data_root):
    folder = os.path.join(data_root, "odd")
    version, loaded = jobs.published(spark, folder)["version"], jobs.mart_root(spark, folder)
    changes = tables.registry_changes(spark, folder)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in (2, 0, 2, 1):
        refresh.refresh(spark, loaded, version, changes.filter(F.col("change_id") % 3 == part), root)
    expected = sorted(refreshed(loaded_facts(spark, folder), replay(changes_of(spark, folder))))
    assert sorted(map(tuple, refresh.facts_of(spark, root).collect())) == expected

    mart = refresh.open_refreshed(spark, loaded, root)
    fact = mart["fact_investment"].join(mart["dim_status"], "status_id")
    assert sorted(map(tuple, fact.select("fact_id", "status", "updated_cost").collect())) == \
        sorted((f, s, c) for f, _, s, _, c, _ in expected)
    # One entry for each fact that differs from the load, numbered on from the load's own.
    old = {f: (s, c) for f, _, s, _, c, _, _ in loaded_facts(spark, folder)}
    new = {f: (s, c) for f, _, s, _, c, _ in expected}
    log = mart["audit_log"].filter("action <> 'INSERT'").orderBy("log_id").collect()
    assert {r.fact_id: r.action for r in log} == {
        f: "UPDATE" if f in new else "DELETE" for f in old if old[f] != new.get(f)}
    assert [r.log_id for r in log] == list(range(len(old) + 1, len(old) + len(log) + 1))
    unmatched = spark.read.parquet(mart_store.version_path(root, mart_store.current_version(spark, root), "unmatched_changes"))
    rows = {tuple(f[-2:]) for f in loaded_facts(spark, folder)}
    assert sorted(r.change_id for r in unmatched.collect()) == \
        sorted({c[0] for c in changes_of(spark, folder) if (c[1], c[2]) not in rows})


def versions(row, changes):
    """Versions (status, cost, from, to) of one row."""
    _, status, cost = row
    found, state, gone = [[status, cost, None, None]], (status, cost), False
    for at in sorted({c[0] for c in changes}):
        for _, s, c, w in (c for c in changes if c[0] == at):
            status, cost, gone_now = s if s is not None else status, c if c is not None else cost, w
        if (gone_now, status, cost) != (gone, *state) and not (gone and gone_now):
            if not gone:
                found[-1][3] = at
            if not gone_now:
                found.append([status, cost, at, None])
        state, gone = (status, cost), gone_now
    return found


@pytest.mark.parametrize("name", FOLDERS)
def test_history_equals_replay(spark, data_root, name):
    folder = os.path.join(data_root, name)
    staged = {(r.src_file, r.src_row): (r.project_code, r.status, r.updated_cost) for r in
              jobs.clean_source(spark, folder).select("src_file", "src_row", "project_code", "status", "updated_cost").collect()}
    changes = replay(changes_of(spark, folder))
    expected = sorted((*at, n, row[0], *v) for at, row in staged.items()
                      for n, v in enumerate(versions(row, changes.get(at, [])), 1))
    assert sorted(map(tuple, jobs.project_history(spark, folder).collect())) == expected


def test_changes_at_once_take_effect_together(spark):
    """Made-up changes: two at one time, one that alters nothing, a withdrawal and a return."""
    staged = spark.createDataFrame([(1, 1, 7, "A", Decimal("5.00"))],
                                   "src_file long, src_row long, project_code long, status string, updated_cost decimal(18,2)")
    t = [dt.datetime(2024, 1, d) for d in range(1, 7)]
    rows = [(1, 1, 1, t[0], t[0], "CAMBIO", "B", None), (2, 1, 1, t[0], t[0], "CAMBIO", "A", 6.0),
            (3, 1, 1, t[1], t[1], "CAMBIO", " A ", 6.0), (4, 1, 1, t[2], t[2], "BAJA", None, None),
            (5, 1, 1, t[3], t[3], "BAJA", "C", None), (6, 1, 1, t[4], t[4], "CAMBIO", None, None), (7, 9, 9, t[5], t[5], "BAJA", None, None)]
    changes = spark.createDataFrame(rows, "change_id long, src_file long, src_row long, changed_at timestamp_ntz, "
                                          "received_at timestamp_ntz, action string, status string, updated_cost double")
    found = [tuple(r)[2:] for r in history(staged, changes).orderBy("version").collect()]
    assert found == [(1, 7, "A", Decimal("5.00"), None, t[0]), (2, 7, "A", Decimal("6.00"), t[0], t[2]),
                     (3, 7, "C", Decimal("6.00"), t[4], None)]


@pytest.mark.parametrize("name", FOLDERS)
def test_timeline_equals_refresh_month_by_month(spark, data_root, name):
    folder = os.path.join(data_root, name)
    changes = changes_of(spark, folder)
    sectors = {r.fact_id: r.sector for r in jobs.view(spark, folder).select("fact_id", "sector").collect()}
    facts = loaded_facts(spark, folder)
    month, last, expected = min(c[3] for c in changes).date().replace(day=1), max(c[3] for c in changes).date(), []
    while month <= last:
        following = (month + dt.timedelta(32)).replace(day=1)
        sums = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
        for fact, _, _, approved, cost, _ in refreshed(facts, replay(c for c in changes if c[3].date() < following)):
            for at, value in enumerate((1, approved, cost)):
                sums[sectors[fact]][at] += value
        expected += [(month, s, n, a, c, float(100 * (c - a) / a) if a else 0.0) for s, (n, a, c) in sums.items()]
        month = following
    found = [r.asDict() for r in jobs.overrun_timeline(spark, folder).collect()]
    assert same_rows(found, ["month", "sector", "facts", "approved", "cost", "overrun_pct"], expected) == []


def test_timeline_without_changes_is_empty(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert timeline(jobs.placed_view(spark, folder), tables.registry_changes(spark, folder).limit(0)).count() == 0


def daily(spark, folder):
    files = {r.file_id: r.department for r in tables.source_files(spark, folder).collect()}
    found = defaultdict(lambda: [0, 0, 0])
    for _, file, _, changed, received, action, status, _ in {tuple(c) for c in changes_of(spark, folder)}:
        if received - changed <= dt.timedelta(days=7):
            for at, value in enumerate((1, (status or "").strip() == "CERRADO", action == "BAJA")):
                found[changed.date(), files.get(file)][at] += value
    return sorted(((d, p, *v) for (d, p), v in found.items()), key=str)


def test_stream_equals_batch_however_it_is_cut(spark, data_root):
    folder = os.path.join(data_root, "odd")
    expected = daily(spark, folder)
    assert sorted(map(tuple, jobs.stream_registry_changes(spark, folder).collect()), key=str) == expected

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arrived = tables.registry_changes(spark, folder)
    rows = sorted(arrived.collect(), key=lambda r: r.received_at)
    for part in range(4):  # each delivery is a run of its own, as after a stop
        spark.createDataFrame(rows[part * len(rows) // 4:(part + 1) * len(rows) // 4], arrived.schema) \
            .coalesce(1).write.mode("append").parquet(f"{base}/in")
        found = run_daily_counts(spark, f"{base}/in", arrived.schema, tables.source_files(spark, folder),
                                 f"{base}/out", f"{base}/checkpoint")
    assert sorted(map(tuple, found.collect()), key=str) == expected
    late = {c[0] for c in changes_of(spark, folder) if c[4] - c[3] > dt.timedelta(days=7)}
    assert {r.change_id for r in late_changes(spark, f"{base}/out").collect()} == late
