"""Dashboard charts and KPIs against a pandas brute force over the view."""

import os

import pandas as pd

from quipu import jobs
from quipu.sources import tables


def _matches(row, sel):
    for col, lst in (("sector", "sectors"), ("gov_level", "gov_levels"),
                     ("status", "statuses"), ("entity", "entities")):
        values = sel[lst]
        if values is not None and len(values) and row[col] not in list(values):
            return False
    if sel["start_date"] is not None and sel["end_date"] is not None:
        return sel["start_date"] <= row["registered_on"] <= sel["end_date"]
    return True


def test_charts_match_brute_force(spark, data_root):
    d = os.path.join(data_root, "odd")
    view = jobs.view(spark, d).toPandas()
    sels = tables.dashboard_selections(spark, d).toPandas()
    got = jobs.dashboard_charts(spark, d).toPandas()
    expected = []
    for _, sel in sels.iterrows():
        m = view[view.apply(lambda r: _matches(r, sel), axis=1)]
        if m.empty:
            continue
        sid = sel["selection_id"]
        total = float(m["approved_amount"].astype(float).sum())
        lv = m.groupby("gov_level")["approved_amount"].apply(lambda s: float(s.astype(float).sum()))
        for i, (k, v) in enumerate(sorted(lv.items()), start=1):
            expected.append((sid, "level", k, i, v, 100 * v / total if total else None))
        yr = m.groupby("year").agg(a=("approved_amount", lambda s: float(s.astype(float).sum())),
                                   c=("updated_cost", lambda s: float(s.astype(float).sum())))
        for i, (k, r) in enumerate(sorted(yr.iterrows(), key=lambda kv: str(kv[0])), start=1):
            expected.append((sid, "year", str(k), i, r["a"], r["c"]))
        for panel, key, values in (
                ("top_sector", "sector", m.groupby("sector")["approved_amount"]
                 .apply(lambda s: float(s.astype(float).sum()))),
                ("top_type", "intervention_type", m.groupby("intervention_type").size().astype(float)),
                ("top_dept_beneficiaries", "department",
                 m.groupby("department")["beneficiaries"].sum().astype(float)),
                ("top_dept_amount", "department", m.groupby("department")["approved_amount"]
                 .apply(lambda s: float(s.astype(float).sum())))):
            ranked = sorted(values.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
            for i, (k, v) in enumerate(ranked, start=1):
                expected.append((sid, panel, k, i, v, None))
    exp = pd.DataFrame(expected, columns=["selection_id", "panel", "member", "rank", "value", "value2"])
    key = ["selection_id", "panel", "member"]
    merged = got.merge(exp, on=key, how="outer", suffixes=("_g", "_e"), indicator=True)
    assert (merged["_merge"] == "both").all(), merged[merged["_merge"] != "both"].head()
    assert (merged["rank_g"] == merged["rank_e"]).all()
    assert ((merged["value_g"] - merged["value_e"]).abs() <= 1e-6 * merged["value_e"].abs() + 1e-6).all()
    both = merged.dropna(subset=["value2_e"])
    assert ((both["value2_g"] - both["value2_e"]).abs() <= 1e-6 * both["value2_e"].abs() + 1e-6).all()
    assert merged[merged["value2_e"].isna()]["value2_g"].isna().all()


def test_kpis_zero_for_empty_selection(spark, data_root):
    d = os.path.join(data_root, "odd")
    kpis = jobs.dashboard_kpis(spark, d)
    assert kpis.count() == tables.dashboard_selections(spark, d).count()
    empty = kpis.filter("facts = 0").collect()
    for r in empty:
        assert (r["approved"], r["cost"], r["beneficiaries"], r["variation_pct"]) == (0, 0, 0, 0.0)
        assert (r["facts_label"], r["variation_label"]) == ("0", "+0.0%")
