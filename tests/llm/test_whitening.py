"""Whitening against an eigenvalue decomposition. The vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pandas as pd

from panelforge.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>, n string"


def _frame(spark, vectors, odd=()):
    rows = [(i, [int(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, *[(9000 + i, v, None) for i, v in enumerate(odd)]], SCHEMA).repartition(5)


def _table(found: pd.DataFrame) -> np.ndarray:
    return found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()


def test_components_match_the_covariance(spark):
    rng = np.random.default_rng(5)
    spread = np.logspace(4, 0.5, 12)
    vectors = np.floor(rng.normal(size=(700, 12)) * spread @ np.linalg.qr(rng.normal(size=(12, 12)))[0]) + 10**6
    odd = [None, [], [None] * 12, [1, 2]]
    found = whiten(_frame(spark, vectors, odd), components=5).toPandas()
    assert len(found) == 700 * 5 and set(found["n"]) == {700}

    centred = vectors - vectors.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 700)
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :5] / np.sqrt(values[:5])
    whitened = _table(found)
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-7)
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(5), atol=1e-10)
    shares = found.groupby("component")["explained"].first()
    assert np.allclose(shares, values[:5] / values.sum(), rtol=1e-10)
    assert found["identity_error"].max() < 1e-10
    scaled = vectors.astype(np.int64) * 700 - vectors.astype(np.int64).sum(axis=0)
    exact = [sum(int(x) ** 2 for x in row) for row in scaled]
    assert found.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].tolist() == exact


def test_dependent_columns_and_equal_vectors_have_no_component(spark):
    rng = np.random.default_rng(6)
    base = rng.integers(-30, 30, size=(300, 3))
    vectors = np.column_stack([base, base.sum(axis=1), np.full(300, 7), base[:, 0] * 2]) + 10**6
    found = whiten(_frame(spark, np.concatenate([vectors, vectors]))).toPandas()
    assert found["component"].max() == 3 and len(found) == 600 * 3
    assert np.allclose(np.cov(_table(found).T, bias=True), np.eye(3), atol=1e-8)
    assert whiten(_frame(spark, [[5, 6]] * 4)).count() == 0
    assert whiten(_frame(spark, [])).count() == 0


def test_large_entries_stay_exact(spark):
    rows = [[10**15, 3], [-(10**15), 4], [2 * 10**15, 9], [5, 5]]
    found = whiten(_frame(spark, rows)).toPandas()
    assert found["deviation"].isna().all() and found["identity_error"].max() < 1e-6
