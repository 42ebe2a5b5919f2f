"""Salary models: fits, cross-validation, importance, attributions and reports.

Two setups exist. *Temporal*: the temporal panel, label log1p(real salary),
five expanding folds ordered by season then name. *Holdout*: the holdout
panel, label log1p(salary), a seeded exact 20% test set. Three tree
ensembles are fitted with MLlib:

* `random_forest`: 100 bagged trees, every feature considered at each split.
* `boosted_slow`: 100 rounds, learning rate 0.05, depth 5, 20 rows per leaf.
* `boosted_fast`: 100 rounds, learning rate 0.3, depth 6.

MLlib's boosting fits each tree to twice the residual (the squared-error
gradient), so `stepSize` is half the learning rate it reproduces. Forests are
capped at depth 8 (unbounded depth is not available in MLlib, and attribution
cost grows with leaves). Training rows are hash-partitioned by key into a number of
partitions that follows from their count, and sorted, so a seeded fit gives the same
model on any cluster.
Fitted models are stored under their settings and a fingerprint of their training
rows, and reused.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import BAND_LABELS_EN_DASH, BAND_LABELS_HYPHEN, value_band
from panelforge.operators import metrics, splits, trees
from panelforge.operators.features import (
    FeatureSpec,
    category_levels,
    feature_names,
    long_features,
    vector_pipeline,
    with_features,
)
from panelforge.operators.sequence import sequence_positions
from panelforge.operators.stats import top_ranked
from panelforge.plans.evaluation import (
    HOLDOUT_FRACTION,
    HOLDOUT_SEED,
    N_FOLDS,
    PANEL_KEY,
    PANEL_ORDER,
    band_boxes,
    residual_rows,
    top_errors,
)
from panelforge.plans.panel import HOLDOUT, TEMPORAL, build_panel_holdout, panel_from_sources
from panelforge.session import default_partitions
from panelforge.sources.store import TableStore

TEMPORAL_FEATURES = FeatureSpec(
    numeric=("age", "is_veteran", "pa", "war_bref", "wrc_plus", "bb_pct", "k_pct", "def", "bsr", "career_award_score"),
    categorical=("team", "pos_group"),
    amount="salary_real",
)
HOLDOUT_FEATURES = FeatureSpec(
    numeric=(
        "age", "age_squared", "is_veteran", "pa", "war_bref", "wrc_plus", "iso", "bb_pct", "k_pct", "def", "bsr",
        "career_award_score",
    ),
    categorical=("team", "pos_group"),
    amount="target_salary",
)
MODELS = ("random_forest", "boosted_slow", "boosted_fast")
SEED = 42
FOREST_DEPTH = 8
# Concurrent fits; MLlib jobs from several threads share the cluster.
FIT_PARALLELISM = 8
_ROWS_PER_PARTITION = 5000
# Boosting runs hundreds of short jobs, one tree at a time. Beyond a few partitions,
# starting a task for fewer rows than this takes longer than its work.
_FEW_PARTITIONS = 4
_ROWS_WORTH_A_TASK = 50_000
# Every partition sends its sums for all nodes of a level, so more of them move more data.
_MOST_PARTITIONS = 24


def estimator(kind: str, seed: int = SEED):
    common = {"labelCol": "label", "featuresCol": "features", "seed": seed}
    if kind == "random_forest":
        return RandomForestRegressor(numTrees=100, featureSubsetStrategy="all", maxDepth=FOREST_DEPTH, **common)
    if kind == "boosted_slow":
        return GBTRegressor(maxIter=100, stepSize=0.025, maxDepth=5, minInstancesPerNode=20, **common)
    if kind == "boosted_fast":
        return GBTRegressor(maxIter=100, stepSize=0.15, maxDepth=6, **common)
    raise ValueError(kind)


@dataclass
class Design:
    """Panel rows with label and feature columns, plus the feature layout."""

    rows: DataFrame
    spec: FeatureSpec
    levels: dict[str, list[str]]

    @property
    def names(self) -> list[str]:
        return feature_names(self.spec, self.levels)


@dataclass
class Fitted:
    kind: str
    pipeline: PipelineModel
    path: str

    @property
    def model(self):
        return self.pipeline.stages[-1]

    def tree_weights(self) -> list[float]:
        m = self.model
        if self.kind == "random_forest":
            return [1.0 / m.getNumTrees] * m.getNumTrees
        return list(m.treeWeights)


def design(panel: DataFrame, spec: FeatureSpec) -> Design:
    levels = category_levels(panel, spec.categorical)
    return Design(with_features(panel, spec, levels), spec, levels)


def _training_layout(df: DataFrame, rows: int, boosted: bool = False) -> DataFrame:
    partitions = min(max(1, -(-rows // _ROWS_PER_PARTITION)), _MOST_PARTITIONS)
    if boosted:
        partitions = min(partitions, max(_FEW_PARTITIONS, -(-rows // _ROWS_WORTH_A_TASK)))
    return df.repartition(partitions, *PANEL_KEY).sortWithinPartitions(*PANEL_KEY)


def _fingerprint(train: DataFrame, names: Sequence[str]) -> str:
    cols = [F.col(k) for k in PANEL_KEY] + [F.col("label")] + [F.col(f"`{n}`") for n in names]
    row = train.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h")).collect()[0]
    return f"{row['n']}-{abs(int(row['h'] or 0)) % (10 ** 16):016d}"


def _settings(model) -> str:
    """A short name for all settings of an estimator."""
    values = sorted((param.name, str(value)) for param, value in model.extractParamMap().items())
    return hashlib.sha1(repr(values).encode()).hexdigest()[:10]


def _features_without_values(train: DataFrame, spec: FeatureSpec) -> list[str]:
    if not spec.numeric:
        return []
    counts = train.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in spec.numeric]).first()
    return [c for c in spec.numeric if not counts[c]]


def fit(design_: Design, train: DataFrame, kind: str, store: TableStore, tag: str, model=None) -> Fitted:
    """Fit (or reload) one model on `train` rows of a design.

    `model` replaces the usual estimator of a kind. Every fit is saved to a folder of
    its own, and a record of that folder is written last. Jobs that fit the same model
    at the same time therefore never touch each other's files, and only whole models
    are reused.
    """
    model = model or estimator(kind)
    names = design_.names
    rows = _fingerprint(train, names)
    base = f"models/{tag}/{kind}-{len(names)}f-{_settings(model)}-{rows}"
    published = store.published(base)
    if published:
        return Fitted(kind, PipelineModel.load(f"{published}/pipeline"), published)
    path = store.path(f"{base}/{uuid4().hex}")
    empty = _features_without_values(train, design_.spec)
    n = int(rows.split("-")[0])
    vectors = vector_pipeline(design_.spec, design_.levels, empty).fit(_training_layout(train, n))
    # Vectors are much smaller than one column per feature, so they are made before rows move.
    examples = vectors.transform(train).select(*PANEL_KEY, "label", "features")
    fitted = PipelineModel(stages=[*vectors.stages, model.fit(_training_layout(examples, n, isinstance(model, GBTRegressor)))])
    fitted.stages[-1].write().save(f"{path}/trees")
    fitted.write().save(f"{path}/pipeline")
    store.publish(base, path)
    return Fitted(kind, fitted, path)


def score(fitted: Fitted, rows: DataFrame) -> DataFrame:
    return fitted.pipeline.transform(rows)


# Temporal setup -------------------------------------------------------------


@dataclass
class TemporalSetup:
    """The design with each row's place in time order, which alone decides the folds."""

    design: Design
    sizes: dict[int, tuple[int, int]]  # training and test rows by fold
    store: TableStore

    def fold_rows(self, fold: int, role: str) -> DataFrame:
        n_train, n_test = self.sizes[fold]
        first, last = (0, n_train) if role == "train" else (n_train, n_train + n_test)
        return self.design.rows.where((F.col("_place") >= first) & (F.col("_place") < last))


def temporal_setup(spark: SparkSession, folder: str, spec: FeatureSpec = TEMPORAL_FEATURES) -> TemporalSetup:
    panel = panel_from_sources(spark, folder, TEMPORAL)
    placed = sequence_positions(panel, PANEL_ORDER, position_col="_place").checkpoint(eager=True)
    sizes = {fold: (n_train, n_test) for fold, n_train, n_test in splits.fold_sizes(placed.count(), N_FOLDS)}
    return TemporalSetup(design(placed, spec), sizes, TableStore.for_sources(spark, folder))


def fit_fold(setup: TemporalSetup, fold: int, kind: str) -> Fitted:
    tag = f"temporal-fold{fold}"
    return fit(setup.design, setup.fold_rows(fold, "train"), kind, setup.store, tag)


def fold_predictions(setup: TemporalSetup, fold: int, fitted: Fitted) -> DataFrame:
    scored = score(fitted, setup.fold_rows(fold, "test"))
    return scored.select(*PANEL_KEY, "label", "prediction")


def cross_validate(setup: TemporalSetup, kinds: Sequence[str] = MODELS, n_folds: int = N_FOLDS) -> tuple[DataFrame, dict]:
    """Metrics of every (model, fold), and the fitted models by (fold, kind)."""
    tasks = [(f, k) for f in range(1, n_folds + 1) for k in kinds]
    with ThreadPoolExecutor(max_workers=FIT_PARALLELISM) as pool:
        fitted = dict(zip(tasks, pool.map(lambda t: fit_fold(setup, *t), tasks)))
    parts = [
        fold_predictions(setup, f, fitted[(f, k)]).select(F.lit(k).alias("model"), F.lit(f).alias("fold"), "label", "prediction")
        for f, k in tasks
    ]
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    sizes = preds.sparkSession.createDataFrame(
        [(fold, *setup.sizes[fold]) for fold in range(1, n_folds + 1)], "fold int, n_train long, n_test long"
    )
    m = metrics.regression_metrics(preds, ["model", "fold"]).join(sizes, "fold")
    return m.select("model", F.col("fold").cast("int"), "n_train", "n_test", "mae", "mape", "r2"), fitted


def importance_table(fitted: Fitted, names: Sequence[str], top: int = 20) -> DataFrame:
    spark = SparkSession.getActiveSession()
    imp = fitted.model.featureImportances.toArray()
    frame = spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)], "feature string, importance double")
    return top_ranked(frame, [F.desc("importance"), F.asc("feature")], top).select("rank", "feature", "importance")


def attributions(setup_rows: DataFrame, fitted: Fitted, names: Sequence[str]) -> DataFrame:
    """Per row and feature: value, phi, base_value and prediction (log space)."""
    spark = setup_rows.sparkSession
    ensemble = trees.load_ensemble(spark, f"{fitted.path}/trees", fitted.tree_weights(), len(names))
    spread = setup_rows.repartition(default_partitions(spark), *PANEL_KEY)
    scored = score(fitted, spread).select(
        *PANEL_KEY,
        vector_to_array("features").alias("_inputs"),
        F.array(*[F.col(f"`{n}`") for n in names]).alias("_raw"),
    )
    return trees.attribution_rows(scored, ensemble, names, PANEL_KEY)


def attribution_summary(attr: DataFrame, top: int = 20) -> DataFrame:
    """Features by mean absolute contribution. One pass, so that rows are explained once."""
    value, phi = F.col("value"), F.when(F.col("value").isNotNull(), F.col("phi"))
    summed = attr.groupBy("feature").agg(
        F.avg(F.abs("phi")).alias("mean_abs_phi"),
        F.count(value).alias("_n"),
        F.covar_pop(value, phi).alias("_c"),
        F.stddev_pop(value).alias("_sv"),
        F.stddev_pop(phi).alias("_sp"),
    )
    direction = F.when(F.col("_n") >= 2, F.try_divide(F.col("_c"), F.col("_sv") * F.col("_sp")))
    # greatest() and least() skip NULL, which stands for an undefined direction.
    within = F.when(direction.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), direction)))
    joined = summed.select("feature", "mean_abs_phi", within.alias("direction"))
    return top_ranked(joined, [F.desc("mean_abs_phi"), F.asc("feature")], top).select(
        "rank", "feature", "mean_abs_phi", "direction"
    )


def _worst_rows(preds: DataFrame, n: int = 10) -> DataFrame:
    err = F.abs(F.exp("label") - F.exp("prediction"))
    return top_ranked(preds.withColumn("_err", err), [F.desc("_err"), F.asc("name_clean"), F.asc("year")], n).select(
        F.col("rank").alias("error_rank"), *PANEL_KEY
    )


def explain_rows(design_: Design, rows: DataFrame, worst: DataFrame, fitted: Fitted) -> DataFrame:
    chosen = rows.join(worst, list(PANEL_KEY))
    attr = attributions(chosen, fitted, design_.names).join(worst, list(PANEL_KEY))
    steps = trees.waterfall_steps(attr, ["error_rank", *PANEL_KEY])
    return steps.select("error_rank", *PANEL_KEY, "step", "feature", "phi", "base_value", "cumulative")


# Temporal jobs -----------------------------------------------------------------


def feature_matrix_job(spark: SparkSession, source_folder: str) -> DataFrame:
    panel = panel_from_sources(spark, source_folder, TEMPORAL)
    levels = category_levels(panel, TEMPORAL_FEATURES.categorical)
    return long_features(panel, TEMPORAL_FEATURES, levels, PANEL_KEY)


def _fit_last_fold(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    setup = temporal_setup(spark, folder)
    return fold_predictions(setup, N_FOLDS, fit_fold(setup, N_FOLDS, kind))


def fit_forest_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return _fit_last_fold(spark, source_folder, "random_forest")


def fit_boosted_slow_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return _fit_last_fold(spark, source_folder, "boosted_slow")


def fit_boosted_fast_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return _fit_last_fold(spark, source_folder, "boosted_fast")


def batch_predict_job(spark: SparkSession, source_folder: str) -> DataFrame:
    setup = temporal_setup(spark, source_folder)
    with ThreadPoolExecutor(max_workers=len(MODELS)) as pool:
        fitted = list(pool.map(lambda k: fit_fold(setup, N_FOLDS, k), MODELS))
    parts = [fold_predictions(setup, N_FOLDS, f).select(*PANEL_KEY, F.lit(f.kind).alias("model"), "label", "prediction") for f in fitted]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validate_temporal_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return cross_validate(temporal_setup(spark, source_folder))[0]


def cv_summary_report_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return metrics.cv_summary(cross_validate_temporal_job(spark, source_folder))


def award_score_effect_job(spark: SparkSession, source_folder: str) -> DataFrame:
    setup = temporal_setup(spark, source_folder)
    fewer = replace(setup.design, spec=TEMPORAL_FEATURES.without("career_award_score"))
    with ThreadPoolExecutor(max_workers=2) as pool:  # so that the last fits of one run don't leave the cluster idle
        with_score, without = (found for found, _ in pool.map(cross_validate, [setup, replace(setup, design=fewer)]))
    a = with_score.groupBy("model").agg(F.avg("r2").alias("r2_with"), F.avg("mae").alias("mae_with"))
    b = without.groupBy("model").agg(F.avg("r2").alias("r2_without"), F.avg("mae").alias("mae_without"))
    return a.join(b, "model").select(
        "model", "r2_with", "r2_without", (F.col("r2_with") - F.col("r2_without")).alias("r2_gain"), "mae_with", "mae_without"
    )


def feature_importance_job(spark: SparkSession, source_folder: str) -> DataFrame:
    setup = temporal_setup(spark, source_folder)
    return importance_table(fit_fold(setup, N_FOLDS, "random_forest"), setup.design.names)


def tree_attributions_job(spark: SparkSession, source_folder: str) -> DataFrame:
    setup = temporal_setup(spark, source_folder)
    forest = fit_fold(setup, N_FOLDS, "random_forest")
    return attributions(setup.fold_rows(N_FOLDS, "test"), forest, setup.design.names)


def attribution_summary_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return attribution_summary(tree_attributions_job(spark, source_folder))


def explain_top_errors_job(spark: SparkSession, source_folder: str) -> DataFrame:
    setup = temporal_setup(spark, source_folder)
    forest = fit_fold(setup, N_FOLDS, "random_forest")
    test = setup.fold_rows(N_FOLDS, "test")
    worst = _worst_rows(fold_predictions(setup, N_FOLDS, forest))
    return explain_rows(setup.design, test, worst, forest).drop("base_value")


def last_fold_residual_report_job(spark: SparkSession, source_folder: str) -> DataFrame:
    setup = temporal_setup(spark, source_folder)
    preds = fold_predictions(setup, N_FOLDS, fit_fold(setup, N_FOLDS, "random_forest"))
    res = residual_rows(preds, setup.design.rows, "salary_real")
    return res.withColumn("salary_range", value_band("actual", BAND_LABELS_HYPHEN))


# Holdout setup ------------------------------------------------------------------


@dataclass
class HoldoutSetup:
    design: Design
    store: TableStore

    def rows(self, test: bool) -> DataFrame:
        return self.design.rows.where(F.col("is_test") == F.lit(test))


def holdout_setup(spark: SparkSession, folder: str, store_panel: bool = False) -> HoldoutSetup:
    panel = build_panel_holdout(spark, folder) if store_panel else panel_from_sources(spark, folder, HOLDOUT)
    marked = splits.seeded_holdout(panel, PANEL_KEY, HOLDOUT_FRACTION, HOLDOUT_SEED).checkpoint(eager=True)
    return HoldoutSetup(design(marked, HOLDOUT_FEATURES), TableStore.for_sources(spark, folder))


def fit_holdout(setup: HoldoutSetup, kind: str) -> Fitted:
    return fit(setup.design, setup.rows(False), kind, setup.store, "holdout")


def holdout_predictions(setup: HoldoutSetup, fitted: Fitted) -> DataFrame:
    return score(fitted, setup.rows(True)).select(*PANEL_KEY, "label", "prediction")


def holdout_residuals(setup: HoldoutSetup, forest: Fitted) -> DataFrame:
    res = residual_rows(holdout_predictions(setup, forest), setup.design.rows, "target_salary")
    return res.withColumn("salary_range", value_band("actual", BAND_LABELS_EN_DASH))


def train_holdout_models_job(spark: SparkSession, source_folder: str) -> DataFrame:
    setup = holdout_setup(spark, source_folder, store_panel=True)
    with ThreadPoolExecutor(max_workers=len(MODELS)) as pool:
        fitted = list(pool.map(lambda k: fit_holdout(setup, k), MODELS))
    parts = [holdout_predictions(setup, f).withColumn("model", F.lit(f.kind)) for f in fitted]
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    n_test = setup.rows(True).count()
    n_train = setup.rows(False).count()
    m = metrics.regression_metrics(preds, ["model"])
    ranked = top_ranked(m, [F.asc("mape"), F.asc("model")], None)
    forest = next(f for f in fitted if f.kind == "random_forest")
    setup.store.replace(holdout_residuals(setup, forest), "holdout_residual_report")
    setup.store.replace(importance_table(forest, setup.design.names), "holdout_feature_importance")
    fast = next(f for f in fitted if f.kind == "boosted_fast")
    setup.store.replace(
        attribution_summary(attributions(setup.rows(True), fast, setup.design.names)), "holdout_attribution_summary"
    )
    return ranked.select(
        "model", F.lit(n_train).cast("bigint").alias("n_train"), F.lit(n_test).cast("bigint").alias("n_test"),
        "mae", "mape", "r2", "rank",
    )


def holdout_residual_report_job(spark: SparkSession, source_folder: str) -> DataFrame:
    setup = holdout_setup(spark, source_folder)
    return holdout_residuals(setup, fit_holdout(setup, "random_forest"))


def holdout_band_stats_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return metrics.band_stats(holdout_residual_report_job(spark, source_folder), BAND_LABELS_EN_DASH)


def residual_band_boxes_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Box-plot numbers of the forest's salary errors per band, for both reports."""
    reports = {
        "holdout": band_boxes(holdout_residual_report_job(spark, source_folder), BAND_LABELS_EN_DASH),
        "last_fold": band_boxes(last_fold_residual_report_job(spark, source_folder), BAND_LABELS_HYPHEN),
    }
    holdout, last_fold = (boxes.select(F.lit(name).alias("report"), "*") for name, boxes in reports.items())
    return holdout.union(last_fold)


def holdout_top_errors_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return top_errors(holdout_residual_report_job(spark, source_folder))


def holdout_feature_importance_job(spark: SparkSession, source_folder: str) -> DataFrame:
    setup = holdout_setup(spark, source_folder)
    return importance_table(fit_holdout(setup, "random_forest"), setup.design.names)


def holdout_attribution_summary_job(spark: SparkSession, source_folder: str) -> DataFrame:
    setup = holdout_setup(spark, source_folder)
    fast = fit_holdout(setup, "boosted_fast")
    return attribution_summary(attributions(setup.rows(True), fast, setup.design.names))


def holdout_error_explanations_job(spark: SparkSession, source_folder: str) -> DataFrame:
    setup = holdout_setup(spark, source_folder)
    forest = fit_holdout(setup, "random_forest")
    fast = fit_holdout(setup, "boosted_fast")
    res = holdout_residuals(setup, forest)
    ranked = top_ranked(res, [F.desc("absolute_error"), F.asc("name_clean"), F.asc("year")], 10)
    worst = ranked.select(F.col("rank").alias("error_rank"), *PANEL_KEY)
    return explain_rows(setup.design, setup.rows(True), worst, fast)


def boosting_curve_job(spark: SparkSession, source_folder: str) -> DataFrame:
    setup = holdout_setup(spark, source_folder)
    fast = fit_holdout(setup, "boosted_fast")
    vectors = PipelineModel(stages=fast.pipeline.stages[:-1])
    losses = fast.model.evaluateEachIteration(vectors.transform(setup.rows(True)), "squared")
    return spark.createDataFrame(
        [(i, math.sqrt(v)) for i, v in enumerate(losses, start=1)], "round int, rmse double"
    )
