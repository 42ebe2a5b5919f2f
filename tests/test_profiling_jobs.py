"""Profiling jobs against their reference SQL and closed forms."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.operators import stats
from panelforge.plans import profiling
from panelforge.plans import profiling_sql as sql
from panelforge.plans.panel import TEMPORAL_COLUMNS, panel_from_sources
from tests.compare import assert_same_rows, reference_frame

CASES = [
    (profiling.null_profile_job, sql.NULL_PROFILE_SQL, ["rank"], 1e-9),
    (profiling.describe_numeric_job, sql.DESCRIBE_NUMERIC_SQL, ["column_name"], 1e-7),
    (profiling.age_salary_profile_job, sql.AGE_SALARY_PROFILE_SQL, ["age"], 1e-9),
    (profiling.position_group_counts_job, sql.POSITION_GROUP_COUNTS_SQL, ["pos_group"], 1e-9),
    (profiling.team_median_ranking_job, sql.TEAM_MEDIAN_RANKING_SQL, ["team"], 1e-9),
    (profiling.complete_feature_rows_job, sql.COMPLETE_FEATURE_ROWS_SQL, ["name_clean", "year"], 1e-9),
    (profiling.histogram_salary_job, sql.HISTOGRAM_SALARY_SQL, ["bin"], 1e-9),
    (profiling.histogram_log_salary_job, sql.HISTOGRAM_LOG_SALARY_SQL, ["bin"], 1e-9),
    (profiling.histogram_features_job, sql.HISTOGRAM_FEATURES_SQL, ["column_name", "bin"], 1e-9),
    (profiling.density_curve_job, sql.DENSITY_CURVE_SQL, ["point"], 1e-7),
    (profiling.box_stats_job, sql.BOX_STATS_SQL, ["grouping", "grp"], 1e-9),
    (profiling.correlation_matrix_job, sql.CORRELATION_MATRIX_SQL, ["col_a", "col_b"], 1e-7),
    (profiling.correlated_pairs_job, sql.CORRELATED_PAIRS_SQL, ["feature_a", "feature_b"], 1e-7),
    (profiling.linear_trend_job, sql.LINEAR_TREND_SQL, ["feature"], 1e-6),
    (profiling.season_over_season_job, sql.SEASON_OVER_SEASON_SQL, ["name_clean", "year"], 1e-9),
]


@pytest.mark.parametrize("job,query,key,rel", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_reference(spark, medium_folder, job, query, key, rel):
    actual = job(spark, medium_folder).toPandas()
    expected = reference_frame(medium_folder, query)
    assert_same_rows(actual, expected, key, rel=rel, abs_tol=1e-6)


def test_numeric_columns_follow_panel_schema(spark, small_folder):
    out = profiling.numeric_columns_job(spark, small_folder).orderBy("position").toPandas()
    assert list(out.column_name) == list(TEMPORAL_COLUMNS)
    numeric = set(out.column_name[out.is_numeric])
    assert numeric == set(sql.PANEL_NUMERIC)


def _brute_vif(x: np.ndarray) -> np.ndarray:
    out = []
    for i in range(x.shape[1]):
        others = np.delete(x, i, axis=1)
        coef, *_ = np.linalg.lstsq(others, x[:, i], rcond=None)
        sse = float(((x[:, i] - others @ coef) ** 2).sum())
        out.append((x[:, i] ** 2).sum() / sse if sse > 0 else np.inf)
    return np.array(out)


@pytest.mark.parametrize("features", [profiling.VIF_CANDIDATES, profiling.VIF_SELECTED])
def test_variance_inflation_matches_per_feature_least_squares(spark, medium_folder, features):
    out = profiling.variance_inflation(panel_from_sources(spark, medium_folder), features).toPandas()
    rows = panel_from_sources(spark, medium_folder).na.drop("any", subset=list(features)).select(*features).toPandas()
    expected = dict(zip(features, _brute_vif(rows.to_numpy(dtype=float))))
    assert set(out.rows) == {len(rows)}
    for f, v in zip(out.feature, out.vif):
        assert np.isclose(v, expected[f], rtol=1e-6)
    assert list(out["rank"]) == list(range(1, len(features) + 1))
    assert (np.diff(out.vif.to_numpy()) <= 0).all()


def test_small_vif_case_is_uncentred(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0)], "a double, b double")
    gram, n = stats.gram_matrix(df, ["a", "b"])
    assert n == 4
    assert np.allclose(stats.uncentred_vif(gram), [7.758621, 7.758621], rtol=1e-6)


def test_exactly_collinear_feature_is_infinite(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 1.0, 3.0), (3.0, 5.0, 8.0)], "a double, b double, c double")
    gram, _ = stats.gram_matrix(df, ["a", "b", "c"])
    assert np.isinf(stats.uncentred_vif(gram)).all()


def test_quartiles_interpolate_and_constant_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    out = stats.describe_columns(df, ["v"]).collect()[0]
    assert (out.q25, out.q50, out.q75) == (1.75, 3.0, 5.5)
    pairs = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (3.0, 7.0, 5.0), (None, 90.0, 5.0), (50.0, None, 5.0)],
        "a double, b double, c double",
    )
    r = {(x.col_a, x.col_b): x.r for x in stats.pairwise_correlations(pairs, ["a", "b", "c"]).collect()}
    assert np.isclose(r[("a", "b")], 0.777714, atol=1e-6)
    assert r[("a", "c")] is None and r[("c", "c")] is None


def test_approximate_quartiles_stay_within_rank_tolerance(spark, medium_folder):
    panel = panel_from_sources(spark, medium_folder)
    cols = stats.numeric_columns(panel)
    approx = profiling.approx_describe_numeric_job(spark, medium_folder).toPandas().set_index("column_name")
    values = panel.select(*cols).toPandas()
    for c in cols:
        v = np.sort(values[c].dropna().to_numpy(dtype=float))
        if len(v) == 0:
            continue
        row = approx.loc[c]
        assert row["min"] <= row.q25 <= row.q50 <= row.q75 <= row["max"]
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            target = p * (len(v) - 1) + 1
            ranks = np.nonzero(v == q)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * len(v) + 1e-9, (c, p)


def test_quantiles_of_a_frequent_value_and_of_weighted_values(spark):
    rows = [("a", 5.0)] * 5000 + [("a", float(i)) for i in range(100)] + [("b", 1.0), ("b", 2.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = {"low": 0.01, "q50": 0.5, "high": 0.999}
    found = {r.g: r for r in stats.exact_quantiles(df, ["g"], "v", probs).collect()}
    expected = np.quantile([v for g, v in rows if g == "a"], list(probs.values()))
    assert np.allclose([found["a"][p] for p in probs], expected)
    assert found["b"].q50 == 1.5
    counted = spark.createDataFrame([("a", 1.0, 3), ("a", 9.0, 1)], "g string, v double, times int")
    assert stats.exact_quantiles(counted, ["g"], "v", {"q": 0.75}, "times").first().q == 3.0


def test_densities_match_a_direct_sum(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.lognormal(2, 1, 3000), 1)
    rows = [(float(v), 4.0, None) for v in values] + [(None, 4.0, 1.0), (float("nan"), 4.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(6)
    found = stats.column_densities(df, {c: F.col(c) for c in "abc"}, points=50, scale_bins=30).toPandas()
    assert set(found["column_name"]) == {"a"}
    h, at = values.std(ddof=1) * len(values) ** -0.2, np.linspace(values.min(), values.max(), 50)
    kernel = np.exp(-0.5 * ((at[:, None] - values) / h) ** 2).sum(axis=1) / np.sqrt(2 * np.pi)
    found = found.sort_values("point")
    assert np.allclose(found["x"], at)
    assert np.allclose(found["density"], kernel / h * np.ptp(values) / 30)


def test_density_features_cover_every_numeric_column(spark, small_folder):
    found = profiling.density_features_job(spark, small_folder).groupBy("column_name").count().collect()
    panel = panel_from_sources(spark, small_folder)
    assert {r.column_name for r in found} <= {*stats.numeric_columns(panel), "log_target_salary"}
    assert {"log_target_salary", "salary_real", "war_fg"} <= {r.column_name for r in found}
    assert {r["count"] for r in found} == {200}
