"""Overrun risk model: held-out accuracy is measured and scores are sane."""

import os

from pyspark.sql import functions as F

from quipu import jobs
from quipu.plans.model import held_out_auc


def test_scores_every_active_project(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    view = jobs.view(spark, d)
    auc = held_out_auc(view)
    assert 0.0 <= auc <= 1.0
    scores = jobs.predict_cost_overrun(spark, d)
    active = view.filter(F.col("status") == "ACTIVO").select("project_code").distinct().count()
    assert scores.count() == active
    assert scores.filter((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0
