"""Folds, holdout split and stand-in evaluation jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from panelforge.operators import metrics, splits
from panelforge.plans import evaluation
from panelforge.plans import evaluation_sql as sql
from tests.compare import assert_same_rows, reference_frame

CASES = [
    (evaluation.expanding_folds_job, sql.EXPANDING_FOLDS_SQL, ["name_clean", "year", "fold"]),
    (evaluation.fold_periods_job, sql.FOLD_PERIODS_SQL, ["fold", "year"]),
    (evaluation.group_mean_cross_validation_job, sql.GROUP_MEAN_CROSS_VALIDATION_SQL, ["model", "fold"]),
    (evaluation.group_mean_metrics_job, sql.GROUP_MEAN_METRICS_SQL, ["model"]),
    (evaluation.residual_table_job, sql.RESIDUAL_TABLE_SQL, ["name_clean", "year"]),
    (evaluation.value_bands_job, sql.VALUE_BANDS_SQL, ["name_clean", "year"]),
    (evaluation.residual_band_stats_job, sql.RESIDUAL_BAND_STATS_SQL, ["salary_range"]),
    (evaluation.top_errors_job, sql.TOP_ERRORS_SQL, ["rank"]),
    (evaluation.format_report_job, sql.FORMAT_REPORT_SQL, ["model"]),
]


@pytest.mark.parametrize("job,query,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_matches_reference(spark, medium_folder, job, query, key):
    actual = job(spark, medium_folder).toPandas()
    expected = reference_frame(medium_folder, query)
    assert_same_rows(actual, expected, key, rel=1e-7, abs_tol=1e-6)


def test_fold_positions_on_twenty_rows(spark):
    df = spark.createDataFrame([(f"p{i:02d}", 2017 + i // 4) for i in range(20)], "name_clean string, year int")
    folds = splits.expanding_folds(df, ["year", "name_clean"], 5).where("role = 'test'")
    got = {}
    for r in folds.collect():
        got.setdefault(r.fold, []).append(r.position)
    assert {k: sorted(v) for k, v in got.items()} == {
        1: [5, 6, 7], 2: [8, 9, 10], 3: [11, 12, 13], 4: [14, 15, 16], 5: [17, 18, 19]
    }
    train = splits.expanding_folds(df, ["year", "name_clean"], 5).where("role = 'train'")
    assert train.groupBy("fold").agg(F.max("position").alias("m")).where("m >= 5 + 3 * (fold - 1)").count() == 0


def test_holdout_is_exact_and_layout_free(spark):
    # Made-up keys for the split test.
    rows = [(f"name{i}", 2017 + i % 7) for i in range(11)]
    df = spark.createDataFrame(rows, "name_clean string, year int")
    a = splits.seeded_holdout(df, ["name_clean", "year"], 0.2, 42)
    b = splits.seeded_holdout(df.repartition(5).orderBy(F.desc("name_clean")), ["name_clean", "year"], 0.2, 42)
    pick = lambda d: sorted((r.name_clean, r.year) for r in d.where("is_test").collect())
    assert len(pick(a)) == math.ceil(0.2 * 11) == 3
    assert pick(a) == pick(b)
    assert a.where("not is_test").count() == 8
    many = spark.createDataFrame([(f"name{i}", 2017 + i % 7) for i in range(200)], "name_clean string, year int")
    seeded = [pick(splits.seeded_holdout(many, ["name_clean", "year"], 0.2, s)) for s in (42, 7)]
    assert len(seeded[0]) == len(seeded[1]) == 40
    assert seeded[0] != seeded[1]


def test_holdout_job_size(spark, medium_folder):
    out = evaluation.holdout_split_job(spark, medium_folder)
    n = out.count()
    assert out.where("is_test").count() == math.ceil(0.2 * n)
    assert out.select("name_clean", "year").distinct().count() == n


def test_metric_values(spark):
    import numpy as np

    actual = [1e6, 4e6, 12e6, 25e6]
    pred = [1.5e6, 3e6, 9e6, 15e6]
    df = spark.createDataFrame(
        [(float(np.log1p(a)), float(np.log1p(p))) for a, p in zip(actual, pred)], "label double, prediction double"
    )
    m = metrics.regression_metrics(df, []).collect()[0]
    assert math.isclose(m.mae, 3625000.0, rel_tol=1e-9)
    assert math.isclose(m.mape, 35.0, rel_tol=1e-9)
    assert math.isclose(m.r2, 0.899691, abs_tol=1e-6)


def test_band_boxes_include_empty_bands(spark):
    rows = [("low", float(v)) for v in (1, 2, 3, 4, 100)] + [("high", 7.0), (None, 1.0)]
    residuals = spark.createDataFrame(rows, "salary_range string, residual double")
    low, mid, high = evaluation.band_boxes(residuals, ["low", "mid", "high"]).orderBy("band_order").collect()
    assert tuple(low)[2:] == (2.0, 3.0, 4.0, 1.0, 4.0, 1, 5)
    assert tuple(mid)[2:] == (None, None, None, None, None, 0, 0)
    assert tuple(high)[2:] == (7.0, 7.0, 7.0, 7.0, 7.0, 0, 1)
