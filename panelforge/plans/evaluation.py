"""Time-ordered folds, the seeded holdout split and group-mean stand-in models.

The stand-in predictors (mean log salary of the training rows sharing a
position group, team or age, falling back to the overall training mean) give
the evaluation and report jobs something to score that needs no model fit.
All five folds are evaluated in one plan over the long (row, fold, role) table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import BAND_LABELS_HYPHEN, value_band
from panelforge.operators import metrics, splits
from panelforge.operators.stats import box_summary, top_ranked
from panelforge.plans.panel import HOLDOUT, TEMPORAL, panel_from_sources

PANEL_ORDER = ("year", "name_clean")
PANEL_KEY = ("name_clean", "year")
N_FOLDS = 5
HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 42
STAND_IN_MODELS = {"by_pos_group": "pos_group", "by_team": "team", "by_age": "age"}


def with_log_label(panel: DataFrame, amount: str) -> DataFrame:
    return panel.withColumn("label", F.log1p(F.col(amount)))


def temporal_folds(panel: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """(name_clean, year, fold, role) of the expanding folds."""
    return splits.expanding_folds(panel.select(*PANEL_KEY), PANEL_ORDER, n_folds).select(
        "name_clean", "year", F.col("fold").cast("int"), "role"
    )


def fold_periods(folds: DataFrame) -> DataFrame:
    return (
        folds.where(F.col("role") == "test")
        .groupBy("fold", "year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("test_rows"))
    )


def group_mean_predictions(labelled: DataFrame, folds: DataFrame, models: dict[str, str] = STAND_IN_MODELS) -> DataFrame:
    """Test rows of every fold scored by every stand-in model:
    (name_clean, year, fold, model, label, prediction)."""
    rows = labelled.join(folds, list(PANEL_KEY))
    choices = F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).cast("string").alias("grp")) for m, c in models.items()])
    long = rows.select(*PANEL_KEY, "fold", "role", "label", F.inline(choices))
    train = long.where(F.col("role") == "train")
    group_means = train.where(F.col("grp").isNotNull()).groupBy("fold", "model", "grp").agg(F.avg("label").alias("_gm"))
    overall = train.groupBy("fold", "model").agg(F.avg("label").alias("_om"))
    test = long.where(F.col("role") == "test")
    scored = test.join(group_means, ["fold", "model", "grp"], "left").join(overall, ["fold", "model"], "left")
    return scored.select(
        *PANEL_KEY, "fold", "model", "label", F.coalesce(F.col("_gm"), F.col("_om")).alias("prediction")
    )


def fold_metrics(predictions: DataFrame, folds: DataFrame) -> DataFrame:
    """(model, fold, n_train, n_test, mae, mape, r2) from scored test rows."""
    sizes = folds.groupBy("fold").agg(
        F.count_if(F.col("role") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("role") == "test").cast("bigint").alias("n_test"),
    )
    m = metrics.regression_metrics(predictions, ["model", "fold"])
    return m.join(sizes, "fold").select("model", "fold", "n_train", "n_test", "mae", "mape", "r2")


def residual_rows(scored: DataFrame, panel: DataFrame, amount: str = "salary_real") -> DataFrame:
    """Currency residuals of scored rows with name, age and team attached."""
    joined = scored.join(panel.select(*PANEL_KEY, "age", "team", amount), list(PANEL_KEY))
    cols = metrics.residual_columns(F.col(amount), F.col("prediction"))
    return joined.select("name_clean", "year", "age", "team", *[c.alias(n) for n, c in cols.items()])


def top_errors(residuals: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_ranked(residuals, [F.desc("absolute_error"), F.asc("year"), F.asc("name_clean")], n)
    return ranked.select("rank", "name_clean", "year", "age", "team", "actual", "predicted", "residual", "absolute_error")


def band_boxes(residuals: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Box-plot numbers of the residuals in each salary band, empty bands included."""
    bands = residuals.sparkSession.createDataFrame(list(enumerate(labels, start=1)), "band_order int, salary_range string")
    boxes = box_summary(residuals, "salary_range", "residual").withColumnRenamed("grp", "salary_range")
    none = F.lit(0).cast("long")
    return bands.join(boxes, "salary_range", "left").select(
        "band_order", "salary_range", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.coalesce("outliers", none).alias("outliers"), F.coalesce("rows", none).alias("rows"),
    )


# Jobs over a source folder -------------------------------------------------


def _temporal(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    panel = panel_from_sources(spark, folder, TEMPORAL)
    return panel, temporal_folds(panel)


def _last_fold_stand_in(spark: SparkSession, folder: str, model: str = "by_pos_group"):
    panel, folds = _temporal(spark, folder)
    preds = group_mean_predictions(with_log_label(panel, "salary_real"), folds.where(F.col("fold") == N_FOLDS))
    return panel, preds.where(F.col("model") == model)


def expanding_folds_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return _temporal(spark, source_folder)[1]


def fold_periods_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return fold_periods(_temporal(spark, source_folder)[1])


def holdout_split_job(spark: SparkSession, source_folder: str) -> DataFrame:
    panel = panel_from_sources(spark, source_folder, HOLDOUT)
    return splits.seeded_holdout(panel.select(*PANEL_KEY), PANEL_KEY, HOLDOUT_FRACTION, HOLDOUT_SEED)


def group_mean_cross_validation_job(spark: SparkSession, source_folder: str) -> DataFrame:
    panel, folds = _temporal(spark, source_folder)
    preds = group_mean_predictions(with_log_label(panel, "salary_real"), folds)
    return fold_metrics(preds, folds)


def group_mean_metrics_job(spark: SparkSession, source_folder: str) -> DataFrame:
    panel, folds = _temporal(spark, source_folder)
    last = folds.where(F.col("fold") == N_FOLDS)
    m = metrics.regression_metrics(group_mean_predictions(with_log_label(panel, "salary_real"), last), ["model"])
    return top_ranked(m, [F.asc("mape"), F.asc("model")], None).select("model", "mae", "mape", "r2", "rank")


def residual_table_job(spark: SparkSession, source_folder: str) -> DataFrame:
    panel, preds = _last_fold_stand_in(spark, source_folder)
    return residual_rows(preds, panel)


def value_bands_job(spark: SparkSession, source_folder: str) -> DataFrame:
    res = residual_table_job(spark, source_folder)
    return res.select("name_clean", "year", "actual", value_band("actual", BAND_LABELS_HYPHEN).alias("salary_range"))


def residual_band_stats_job(spark: SparkSession, source_folder: str) -> DataFrame:
    res = residual_table_job(spark, source_folder).withColumn(
        "salary_range", value_band("actual", BAND_LABELS_HYPHEN)
    )
    return metrics.band_stats(res, BAND_LABELS_HYPHEN)


def top_errors_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return top_errors(residual_table_job(spark, source_folder))


def format_report_job(spark: SparkSession, source_folder: str) -> DataFrame:
    summary = metrics.cv_summary(group_mean_cross_validation_job(spark, source_folder))
    return summary.select("model", "mae_text", "mae_std_text", "mape_text", "r2_text")
