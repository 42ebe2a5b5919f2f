"""Model fits, attributions and reports: laws that hold whatever the fit."""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from panelforge.plans import modelling as m
from panelforge.operators.features import FeatureSpec
from panelforge.sources.store import TableStore


@pytest.fixture(scope="module")
def small_temporal(spark, small_folder):
    return m.temporal_setup(spark, small_folder)


def test_forest_fit_is_reproducible_and_useful(spark, small_folder, small_temporal):
    first = m.fit_forest_job(spark, small_folder).toPandas().sort_values(["name_clean", "year"])
    again = m.fold_predictions(small_temporal, 5, m.fit_fold(small_temporal, 5, "random_forest")).toPandas()
    again = again.sort_values(["name_clean", "year"])
    n = small_temporal.design.rows.count()
    assert len(first) == n // 6
    assert np.allclose(first.prediction.to_numpy(), again.prediction.to_numpy())
    sse = ((first.label - first.prediction) ** 2).sum()
    sst = ((first.label - first.label.mean()) ** 2).sum()
    assert 1 - sse / sst > 0


def test_tree_attributions_add_up(spark, small_folder):
    attr = m.tree_attributions_job(spark, small_folder).toPandas()
    g = attr.groupby(["name_clean", "year"]).agg(s=("phi", "sum"), b=("base_value", "first"), p=("prediction", "first"))
    assert np.allclose(g.b + g.s, g.p, atol=1e-6)
    assert attr.base_value.nunique() == 1
    summary = m.attribution_summary(spark.createDataFrame(attr)).toPandas()
    assert (np.diff(summary.mean_abs_phi) <= 1e-15).all()
    assert summary.direction.dropna().between(-1, 1).all()


def test_summary_explains_every_row_once(spark):
    explained = spark.sparkContext.accumulator(0)

    def explain(batches):
        for batch in batches:
            explained.add(len(batch))
            yield batch

    rows = [("a", 1.0, 2.0), ("a", 2.0, 4.0), ("a", None, -9.0), ("b", 1.0, 1.0), ("b", 2.0, -1.0), ("c", 3.0, 0.5)]
    attr = spark.createDataFrame(rows, "feature string, value double, phi double")
    summary = m.attribution_summary(attr.mapInPandas(explain, attr.schema)).collect()
    assert [(r["feature"], r["mean_abs_phi"], r["direction"]) for r in summary] == [("a", 5.0, 1.0), ("b", 1.0, -1.0), ("c", 0.5, None)]
    assert explained.value == len(rows)


def test_explain_top_errors_steps(spark, small_folder):
    out = m.explain_top_errors_job(spark, small_folder).toPandas()
    assert len(out) == 100
    last = out[out.step == 10]
    preds = m.fit_forest_job(spark, small_folder).toPandas().set_index(["name_clean", "year"])
    joined = last.set_index(["name_clean", "year"]).join(preds)
    assert np.allclose(joined.cumulative, joined.prediction, atol=1e-6)
    assert set(last.feature) == {"remainder"}


def test_importance_ranks(spark, small_folder):
    imp = m.feature_importance_job(spark, small_folder).toPandas()
    assert len(imp) == 20 and list(imp["rank"]) == list(range(1, 21))
    assert (imp.importance >= 0).all() and (np.diff(imp.importance) <= 0).all() and imp.importance.sum() <= 1 + 1e-9


def test_holdout_models_and_curve(spark, small_folder):
    res = m.train_holdout_models_job(spark, small_folder).toPandas()
    assert sorted(res.model) == sorted(m.MODELS)
    n = res.n_train.iloc[0] + res.n_test.iloc[0]
    assert (res.n_test == math.ceil(0.2 * n)).all()
    assert list(res.sort_values("mape")["rank"]) == [1, 2, 3]
    curve = m.boosting_curve_job(spark, small_folder).toPandas()
    assert len(curve) == 100 and (curve.rmse > 0).all()
    setup = m.holdout_setup(spark, small_folder)
    fast = m.fit_holdout(setup, "boosted_fast")
    p = m.holdout_predictions(setup, fast).toPandas()
    rmse = math.sqrt(((p.label - p.prediction) ** 2).mean())
    assert math.isclose(curve.rmse.iloc[-1], rmse, rel_tol=1e-9)
    report = m.holdout_residual_report_job(spark, small_folder).toPandas()
    assert np.allclose(report.residual, report.actual - report.predicted)
    assert set(report.salary_range.dropna()) <= {"Under $2M", "$2M–$10M", "$10M–$20M", "Over $20M"}


def _small_design(spark):
    rng = np.random.default_rng(3)
    rows = [(f"p{i}", 2020, float(a), None, float(1000 * a + 1)) for i, a in enumerate(rng.integers(20, 40, 200))]
    panel = spark.createDataFrame(rows, "name_clean string, year int, age double, war double, pay double")
    return m.design(panel, FeatureSpec(numeric=("age", "war"), categorical=(), amount="pay"))


def test_fit_accepts_empty_features_and_keeps_settings_apart(spark, scratch_dir):
    design, store = _small_design(spark), TableStore(spark, scratch_dir)
    fits = [
        m.fit(design, design.rows, "random_forest", store, "t", RandomForestRegressor(numTrees=n, labelCol="label", seed=1))
        for n in (2, 7, 2)
    ]
    assert [f.model.getNumTrees for f in fits] == [2, 7, 2]
    assert fits[0].path == fits[2].path != fits[1].path


def test_fits_of_one_model_at_the_same_time_do_not_disturb_each_other(spark, scratch_dir):
    design, store = _small_design(spark), TableStore(spark, scratch_dir)
    forest = RandomForestRegressor(numTrees=3, labelCol="label", seed=1)
    with ThreadPoolExecutor(4) as pool:
        fits = list(pool.map(lambda _: m.fit(design, design.rows, "random_forest", store, "t", forest), range(4)))
    scores = [[r.prediction for r in m.score(f, design.rows).sort("name_clean").collect()] for f in fits]
    assert all(np.allclose(s, scores[0]) for s in scores)


def test_training_partitions_are_bounded(spark):
    rows = spark.range(100).select(F.col("id").cast("string").alias("name_clean"), F.lit(2024).alias("year"))
    assert m._training_layout(rows, 12_000).rdd.getNumPartitions() == 3
    assert m._training_layout(rows, 10_000_000).rdd.getNumPartitions() == 24


def test_boosting_tasks_of_larger_tables_have_enough_rows(spark):
    rows = spark.range(100).select(F.col("id").cast("string").alias("name_clean"), F.lit(2024).alias("year"))
    assert m._training_layout(rows, 60_000, boosted=True).rdd.getNumPartitions() == 4
    assert m._training_layout(rows, 500_000, boosted=True).rdd.getNumPartitions() == 10
