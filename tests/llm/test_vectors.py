"""Near-duplicate vectors against brute force. The vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelforge.llm.near_vectors import WHOLE, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def _brute_force(vectors, label):
    unit = np.array([np.float64(v) / np.linalg.norm(np.float64(v)) for v in np.float32(vectors)])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    group = np.arange(len(vectors))
    for _ in range(10):
        group = np.where(linked, group[None, :], len(group)).min(axis=1)
    return linked, group


@pytest.mark.parametrize("whole", [0, WHOLE])
def test_links_and_groups_match_brute_force(spark, whole):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(6, 16))
    near = [base[k] + rng.normal(size=16) * 0.05 for k in (0, 0, 1) for _ in range(20)]
    vectors = [*rng.normal(size=(200, 16)), *base, *near, *[base[2]] * 30]
    rows = [(i, [float(x) for x in np.float32(v)], i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), whole=whole).collect()}

    linked, group = _brute_force(vectors, np.arange(len(vectors)) % 2)
    assert all(found[i].n_links == linked[i].sum() - 1 for i in range(len(vectors)))
    assert all(found[i].component_id == group[i] for i in range(len(vectors)))
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 1000)
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("whole", [0, WHOLE])
def test_large_families_near_each_other_are_linked(spark, whole):
    rng = np.random.default_rng(2)
    one, across = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    centres = [one, 0.945 * one + (1 - 0.945**2) ** 0.5 * across]
    vectors = [c + rng.normal(size=32) * 0.002 for c in centres for _ in range(12)]
    vectors += [v for v in one + rng.normal(size=(8, 32)) * 0.002 for _ in range(600)]  # many easily found links
    label = np.repeat([0, 1], [24, 4800])
    rows = [(i, [float(x) for x in np.float32(v)], int(label[i])) for i, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), whole=whole).where("vec_id < 24").collect()
    assert _brute_force(vectors[:24], label[:24])[0].all() and len(found) == 24
    assert all((r.n_links, r.component_id) == (23, 0) for r in found)


def test_small_labels_keep_their_links_beside_a_large_one(spark):
    rng = np.random.default_rng(3)
    one, across = rng.normal(size=(2, 1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    across -= (across * one).sum(axis=1, keepdims=True) * one
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    pairs = np.stack([one, 0.932 * one + (1 - 0.932**2) ** 0.5 * across], axis=1).reshape(-1, 64)
    vectors = np.concatenate([pairs, rng.normal(size=(20000, 64))]).astype(np.float32)
    frame = pd.DataFrame({"vec_id": range(22000), "embedding": list(vectors), "label": np.repeat([0, 1], [2000, 20000])})
    found = near_duplicate_vectors(spark.createDataFrame(frame, SCHEMA)).where("vec_id < 2000")
    assert found.where("n_links = 1 and component_id = vec_id - vec_id % 2").count() == 2000


def test_every_row_is_returned_once_if_ids_repeat(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [0.01, 1.0], 1), (2, [0.0, 1.0], None)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (1, 1, 1), (2, 0, 2), (2, 1, 1)]
