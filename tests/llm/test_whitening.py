"""Whitened vectors against numpy, on vectors made up for the test."""

import math

import numpy as np
import pytest

from quipu.llm import queries, whitening

DIMENSIONS = 6


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(4)
    mixed = random.normal(size=(700, DIMENSIONS)) @ random.normal(size=(DIMENSIONS, DIMENSIONS))
    odd = [None, [], [1.0, None] * 3, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    copies = [mixed[0].tolist()] * 300
    return [(n % 650, v, "x") for n, v in enumerate([*mixed.tolist(), *copies, *odd])]


def expected(rows):
    kept = [(k, v) for k, v, _ in rows if v and len(v) == DIMENSIONS and all(c is not None and math.isfinite(c) for c in v)]
    x = np.floor(64 * np.array([v for _, v in kept])).astype(np.int64) + 1_000_000
    centred = (len(x) * x - x.sum(0)) / len(x)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return [k for k, _ in kept], x, centred @ vectors[:, ::-1] / np.sqrt(variances[::-1]), variances[::-1] / variances.sum()


def test_equals_numpy(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(5) \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    keys, x, whitened, explained = expected(rows)
    n = len(keys)
    deviation = ((n * x - x.sum(0)) ** 2).sum(1)
    assert len(found) == n * DIMENSIONS and set(found.n) == {n}
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    for component, part in found.groupby("component"):
        at = component - 1
        assert np.allclose(part.explained, explained[at])
        got = sorted(zip(part.vec_id, part.deviation, part.whitened.round(6) + 0.0))
        either = [sorted(zip(keys, deviation, (sign * whitened[:, at]).round(6) + 0.0)) for sign in (1, -1)]
        assert any(np.allclose(got, e, atol=1e-5) for e in either)


def test_tables_without_vectors_or_variance(spark):
    schema = "k string, v array<long>"
    for rows in ([], [("a", None)], [("a", [3, 4]), ("b", [3, 4])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema), "k", "v").count() == 0


def test_one_direction_is_one_component(spark):
    rows = spark.createDataFrame([("a", [0, 0]), ("b", [2, 2]), ("c", [4, 4])], "k string, v array<long>")
    found = whitening.whiten(rows, "k", "v").collect()
    assert sorted((r.k, r.component, abs(round(r.whitened, 4))) for r in found) == [
        ("a", 1, 1.2247), ("b", 1, 0.0), ("c", 1, 1.2247)]
    assert {int(r.deviation) for r in found} == {0, 72}
