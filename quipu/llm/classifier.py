"""Quality classifier that weighs a document together with its site.

A logistic model on simple counts gives the evidence of the document alone.
Sites have levels: all documents, the host, a path of the host.  From the top
down, each level's share of good documents is estimated from its documents and
from the level above, which counts like a number of extra documents.  Sparse
hosts and paths so stay close to what is usual one level up.  The document's
evidence is then moved by how much its path differs from the whole.

Defined results: null texts count as empty, null hosts and paths as a site of
their own.  Without labels of both kinds, every document gets the same evidence.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quipu.llm.quality import RULES, prior

TRAINING_ROWS = 4000


def features() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log1p("n_words"), (F.col("n_words") < 20).cast("double"), F.col("word_chars") / words / 10,
            *[F.least(F.col(part) / F.greatest(F.col(whole), F.lit(1)), F.lit(1.0)) for part, whole, _ in RULES]]


def train(counted: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> list[float]:
    """Weights of the features and the bias, from at most TRAINING_ROWS labelled documents."""
    known = (labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
             .filter("_key is not null and _label in (0, 1)").dropDuplicates(["_key"])
             .orderBy(F.xxhash64("_key"), "_key").limit(TRAINING_ROWS))
    rows = counted.withColumn("_key", F.col(key)).join(F.broadcast(known), "_key") \
        .select("_label", *features()).collect()
    table = np.array(rows, float).reshape(-1, 1 + len(features()))
    y, x = table[:, 0], np.column_stack([table[:, 1:], np.ones(len(table))])
    w = np.zeros(x.shape[1])
    if len(set(y)) == 2:
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            ridge = np.full(len(w), 0.05)
            w = w + np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
    return w.tolist()


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def score(counted: DataFrame, weights: list[float], host: str, path: str) -> DataFrame:
    """Add ``host_share`` and ``path_share``, the estimated shares of good documents, and ``score``.

    The counts are read more than once, so hand in a table or a checkpoint.
    """
    evidence = sum((f * F.lit(w) for f, w in zip(features(), weights)), F.lit(weights[-1]))
    alone = 1 / (1 + F.exp(-F.greatest(F.least(evidence, F.lit(30.0)), F.lit(-30.0))))
    kept = [c for c in counted.columns if c.lower() not in ("host_share", "path_share", "score")]
    docs = (counted.withColumn("_host", F.coalesce(F.col(host).cast("string"), F.lit("")))
            .withColumn("_path", F.coalesce(F.col(path).cast("string"), F.lit("")))
            .withColumn("_alone", alone))
    paths = docs.groupBy("_host", "_path").agg(F.sum("_alone").alias("bad"), F.count("*").alias("total"))
    hosts = paths.groupBy("_host").agg(F.sum("bad").alias("bad"), F.sum("total").alias("total"))
    good, rest = prior(hosts)
    above, usual = good + rest, good / (good + rest)
    hosts = hosts.select("_host", ((F.col("bad") + good) / (F.col("total") + above)).alias("_host_share"))
    within = sum(prior(paths))
    shares = paths.join(hosts, "_host").select(
        "_host", "_path", "_host_share",
        ((F.col("bad") + within * F.col("_host_share")) / (F.col("total") + within)).alias("_path_share"))
    moved = _logit(F.greatest(F.least("_alone", F.lit(1 - 1e-9)), F.lit(1e-9))) \
        + _logit(F.greatest(F.least("_path_share", F.lit(0.999)), F.lit(0.001))) - float(np.log(usual / (1 - usual)))
    return docs.join(shares, ["_host", "_path"], "left").select(
        *[F.col(f"`{c}`") for c in kept], F.col("_host_share").alias("host_share"),
        F.col("_path_share").alias("path_share"), (1 / (1 + F.exp(-moved))).alias("score"))
