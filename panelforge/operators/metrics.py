"""Regression accuracy, residuals and report summaries.

Labels and predictions are in log space (log1p of salary). MAE and MAPE are
measured in currency after expm1; R^2 is measured in log space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions import bands, money_text, percent_text, plus_minus_money_text, fixed_text

MACHINE_EPSILON = 2.220446049250313e-16


def regression_metrics(df: DataFrame, group_cols: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: n, mae, mape (percent) and r2 = 1 - SSE/SST.

    A constant label gives r2 = 1 for a perfect fit, else 0.
    """
    a = F.expm1(F.col(label))
    p = F.expm1(F.col(prediction))
    err = F.abs(a - p)
    sq = (F.col(label) - F.col(prediction)) ** 2
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mae"),
        (F.avg(err / F.greatest(F.abs(a), F.lit(MACHINE_EPSILON))) * 100.0).alias("mape"),
        F.sum(sq).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") > 0, 1.0 - F.col("_sse") / F.col("_sst")).when(F.col("_sse") == 0, 1.0).otherwise(0.0)
    return agg.withColumn("r2", r2).drop("_sse", "_sst")


def residual_columns(actual: Column, log_prediction: Column) -> dict[str, Column]:
    """Currency residual columns from an actual amount and a log prediction."""
    predicted = F.expm1(log_prediction)
    return {
        "actual": actual,
        "predicted": predicted,
        "residual": actual - predicted,
        "absolute_error": F.abs(actual - predicted),
    }


def band_stats(df: DataFrame, labels: Sequence[str], band_col: str = "salary_range", value: str = "residual") -> DataFrame:
    """Mean, sample deviation and count of `value` per band; every band is
    returned in order, empty ones with 0 rows and NULL statistics."""
    spark = df.sparkSession
    order = spark.createDataFrame([(i, b) for i, b in enumerate(labels, start=1)], f"band_order int, {band_col} string")
    agg = df.where(F.col(band_col).isNotNull()).groupBy(band_col).agg(
        F.avg(value).alias("mean_residual"),
        F.stddev_samp(value).alias("std_residual"),
        F.count(F.lit(1)).alias("rows"),
    )
    return order.join(agg, band_col, "left").select(
        "band_order",
        band_col,
        "mean_residual",
        F.when(F.col("rows") >= 2, F.col("std_residual")).alias("std_residual"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def cv_summary(fold_metrics: DataFrame) -> DataFrame:
    """Per model: unweighted fold means, the population deviation of MAE and
    the report text forms."""
    agg = fold_metrics.groupBy("model").agg(
        F.avg("mae").alias("mae_mean"),
        F.stddev_pop("mae").alias("mae_std"),
        F.avg("mape").alias("mape_mean"),
        F.avg("r2").alias("r2_mean"),
    )
    return agg.select(
        "model", "mae_mean", "mae_std", "mape_mean", "r2_mean",
        money_text("mae_mean").alias("mae_text"),
        plus_minus_money_text("mae_std").alias("mae_std_text"),
        percent_text("mape_mean").alias("mape_text"),
        fixed_text("r2_mean", 4).alias("r2_text"),
    )


def value_band_column(actual: str, labels: Sequence[str]) -> Column:
    return bands.value_band(actual, labels)
