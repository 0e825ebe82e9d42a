"""Streaming jobs equal their batch statements, also across restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from quipu.streaming.rows import late_rows, row_days, run_dedup, run_late_rows, run_running_totals
from tests import expected as E


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def raw(odd):
    return pq.read_table(os.path.join(odd, "project_rows.parquet"))


def _chunks(raw, n):
    """The rows split into ``n`` files in (src_file, src_row) order."""
    table = raw.sort_by([("src_file", "ascending"), ("src_row", "ascending")])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-table.num_rows // n)
    paths = []
    for i in range(n):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def _batch_totals(raw):
    out = {}
    for r in E.staged_rows(raw.to_pylist()):
        if r["registered_on"] is None:
            continue
        facts, amount = out.get(r["department"], (0, 0))
        out[r["department"]] = (facts + 1, amount + r["approved_amount"])
    return out


def test_running_totals_survive_restart(spark, raw):
    folder, paths = _chunks(raw, 6)
    hidden = paths[3:]
    for p in hidden:
        os.rename(p, p + ".later")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    schema = spark.read.parquet(paths[0]).schema
    run_running_totals(spark, folder, schema, out, ckpt)
    for p in hidden:
        os.rename(p + ".later", p)
    got = {r["department"]: (r["facts"], r["approved"])
           for r in run_running_totals(spark, folder, schema, out, ckpt).collect()}
    assert got == _batch_totals(raw)


def test_dedup_keeps_one_row_per_pair(spark, raw):
    folder, paths = _chunks(raw, 4)
    schema = spark.read.parquet(paths[0]).schema
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = run_dedup(spark, folder, schema, os.path.join(base, "out"), os.path.join(base, "c"))
    pairs = {(r["src_file"], r["src_row"]) for r in raw.select(["src_file", "src_row"]).to_pylist()}
    assert got.count() == len(pairs)
    assert {(r["src_file"], r["src_row"]) for r in got.collect()} == pairs


def test_late_rows_match_brute_force(spark, raw):
    folder, paths = _chunks(raw, 5)
    schema = spark.read.parquet(paths[0]).schema
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r["src_file"]: (r["rows"], r["late"], r["max_lag_days"]) for r in
           run_late_rows(spark, folder, schema, os.path.join(base, "out"),
                         os.path.join(base, "c")).collect()}
    expected = {}
    seen = set()
    state = {}
    for r in sorted(raw.select(["src_file", "src_row", "registered_on"]).to_pylist(),
                    key=lambda r: (r["src_file"], r["src_row"])):
        if (r["src_file"], r["src_row"]) in seen:
            continue
        seen.add((r["src_file"], r["src_row"]))
        rows, late, lag, top = state.get(r["src_file"], (0, 0, None, None))
        d = E.parse_date(r["registered_on"])
        rows += 1
        if d is not None:
            if top is not None and d < top:
                late += 1
                lag = max(lag or 0, (top - d).days)
            top = d if top is None or d > top else top
        state[r["src_file"]] = (rows, late, lag, top)
    expected = {f: (n, late, lag) for f, (n, late, lag, _) in state.items()}
    assert got == expected


def test_late_rows_in_any_order_of_delivery(spark):
    # Made-up rows: the second half of the workbook comes first.
    days = ["05/03/2020", "01/03/2020", "not a date", "09/03/2020", "02/03/2020", "09/03/2020"]
    rows = [(1, i, day) for i, day in enumerate(days)]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder, out, ckpt = (os.path.join(base, x) for x in ("in", "out", "ckpt"))
    for part in (rows[3:], rows[:3] + rows[:1]):
        df = spark.createDataFrame(part, "src_file long, src_row long, registered_on string")
        df.write.mode("append").parquet(folder)
        got = run_late_rows(spark, folder, df.schema, out, ckpt)
    assert [tuple(r) for r in got.collect()] == [(1, 6, 2, 7)]
    assert [tuple(r) for r in late_rows(row_days(df.sparkSession.read.parquet(folder)), 2).collect()] == [(1, 6, 2, 7)]


def _drop_last_commit(checkpoint):
    """Simulate a run that died after writing a batch but before committing
    it: remove the newest commit entry of the checkpoint."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_batch_is_not_counted_twice(spark, raw):
    folder, paths = _chunks(raw, 3)
    schema = spark.read.parquet(paths[0]).schema
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    run_running_totals(spark, folder, schema, out, ckpt)
    _drop_last_commit(ckpt)
    got = {r["department"]: (r["facts"], r["approved"])
           for r in run_running_totals(spark, folder, schema, out, ckpt).collect()}
    assert got == _batch_totals(raw)


def test_dedup_sink_survives_replay(spark, raw):
    folder, paths = _chunks(raw, 3)
    schema = spark.read.parquet(paths[0]).schema
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    run_dedup(spark, folder, schema, out, ckpt)
    _drop_last_commit(ckpt)
    got = run_dedup(spark, folder, schema, out, ckpt)
    pairs = {(r["src_file"], r["src_row"]) for r in raw.select(["src_file", "src_row"]).to_pylist()}
    assert got.count() == len(pairs)
