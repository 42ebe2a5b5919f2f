"""Profiling the temporal panel: missing values, distributions, group
comparisons, collinearity and simple trends. Each job returns the numbers a
chart or table would show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.operators import stats
from panelforge.plans.panel import TEMPORAL_COLUMNS, panel_from_sources, player_seasons

# Candidate features of the collinearity check and the nine kept for modelling.
VIF_CANDIDATES = (
    "age", "pa", "war_fg", "war_bref", "wrc_plus", "xwoba", "iso", "bb_pct", "k_pct", "f_avg",
    "f_hr", "def", "bsr", "rpos", "career_award_score",
)
VIF_SELECTED = ("age", "pa", "war_bref", "wrc_plus", "bb_pct", "k_pct", "def", "bsr", "career_award_score")
TREND_FEATURES = VIF_SELECTED
CORRELATION_THRESHOLD = 0.9


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel_from_sources(spark, folder).select(*TEMPORAL_COLUMNS)


def null_profile(panel: DataFrame, top: int = 10) -> DataFrame:
    counts = stats.null_counts(panel)
    ranked = stats.top_ranked(counts, [F.desc("null_count"), F.asc("column_name")], top)
    return ranked.select("rank", "column_name", "null_count")


def age_salary_profile(panel: DataFrame) -> DataFrame:
    med = stats.group_medians(panel, "age", "salary_real")
    wars = panel.where(F.col("age").isNotNull()).groupBy("age").agg(F.avg("war_bref").alias("mean_war_bref"))
    return med.join(wars, "age").select(
        "age", F.col("median").alias("median_salary_real"), "mean_war_bref", F.col("rows").cast("bigint")
    )


def position_group_counts(panel: DataFrame) -> DataFrame:
    counts = panel.groupBy("pos_group").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return stats.top_ranked(counts, [F.desc("rows"), F.asc("pos_group")], None).select("rank", "pos_group", "rows")


def team_median_ranking(panel: DataFrame) -> DataFrame:
    med = stats.group_medians(panel, "team", "salary_real").withColumnRenamed("median", "median_salary_real")
    ranked = stats.top_ranked(med, [F.desc("median_salary_real"), F.asc("team")], None)
    return ranked.select("rank", "team", "median_salary_real", F.col("rows").cast("bigint"))


def box_stats(panel: DataFrame, exact: bool = True) -> DataFrame:
    """Box statistics per position group and per team, in one quantile pass."""
    long = panel.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("grp"))
                    for g in ("pos_group", "team")
                ]
            )
        ),
        "salary_real",
    ).withColumn("_group", F.concat_ws("\u0000", "grouping", "grp"))
    summary = stats.box_summary(long.where(F.col("grp").isNotNull()), "_group", "salary_real", exact)
    parts = F.split(F.col("grp"), "\u0000")
    return summary.select(parts[0].alias("grouping"), parts[1].alias("grp"), *summary.columns[1:])


def group_medians_by_age_and_team(panel: DataFrame, exact: bool = False) -> DataFrame:
    parts = []
    for g in ("age", "team"):
        med = stats.group_medians(panel, g, "salary_real", exact)
        parts.append(
            med.select(
                F.lit(g).alias("grouping"),
                F.col(g).cast("string").alias("grp"),
                F.col("median").alias("median_salary_real"),
                F.col("rows").cast("bigint"),
            )
        )
    return parts[0].unionByName(parts[1])


def complete_feature_rows(panel: DataFrame, features=VIF_CANDIDATES) -> DataFrame:
    return panel.na.drop("any", subset=list(features)).select(
        "name_clean", "year", *[F.col(f).cast("double").alias(f) for f in features]
    )


def variance_inflation(panel: DataFrame, features) -> DataFrame:
    gram, rows = stats.gram_matrix(panel, list(features))
    vif = stats.uncentred_vif(gram)
    spark = panel.sparkSession
    frame = spark.createDataFrame(
        [(f, float(v), rows) for f, v in zip(features, vif)], "feature string, vif double, rows bigint"
    )
    ranked = stats.top_ranked(frame, [F.desc("vif"), F.asc("feature")], None)
    return ranked.select("rank", "feature", "vif", "rows")


def correlated_pairs(matrix: DataFrame, positions: dict[str, int], threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    spark = matrix.sparkSession
    pos = spark.createDataFrame(list(positions.items()), "column_name string, position int")
    a = pos.select(F.col("column_name").alias("col_a"), F.col("position").alias("_pa"))
    b = pos.select(F.col("column_name").alias("col_b"), F.col("position").alias("_pb"))
    strong = (
        matrix.join(a, "col_a").join(b, "col_b")
        .where((F.col("_pa") > F.col("_pb")) & (F.abs("r") > threshold))
        .select(F.col("col_a").alias("feature_a"), F.col("col_b").alias("feature_b"), "r")
    )
    ranked = stats.top_ranked(strong, [F.desc("r"), F.asc("feature_a"), F.asc("feature_b")], None)
    return ranked.select("rank", "feature_a", "feature_b", "r")


# Jobs over a source folder -------------------------------------------------


def null_profile_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return null_profile(_panel(spark, source_folder))


def describe_numeric_job(spark: SparkSession, source_folder: str) -> DataFrame:
    panel = _panel(spark, source_folder)
    return stats.describe_columns(panel, stats.numeric_columns(panel), exact=True)


def approx_describe_numeric_job(spark: SparkSession, source_folder: str) -> DataFrame:
    panel = _panel(spark, source_folder)
    return stats.describe_columns(panel, stats.numeric_columns(panel), exact=False)


def age_salary_profile_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return age_salary_profile(_panel(spark, source_folder))


def position_group_counts_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return position_group_counts(_panel(spark, source_folder))


def team_median_ranking_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return team_median_ranking(_panel(spark, source_folder))


def numeric_columns_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return stats.column_kinds(_panel(spark, source_folder))


def complete_feature_rows_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return complete_feature_rows(_panel(spark, source_folder))


def histogram_salary_job(spark: SparkSession, source_folder: str) -> DataFrame:
    rows = player_seasons(spark, source_folder)
    return stats.column_histograms(rows, {"salary": F.col("target_salary")}, 50).drop("column_name")


def histogram_log_salary_job(spark: SparkSession, source_folder: str) -> DataFrame:
    rows = player_seasons(spark, source_folder)
    return stats.column_histograms(rows, {"salary": F.log1p("target_salary")}, 30).drop("column_name")


def histogram_features_job(spark: SparkSession, source_folder: str) -> DataFrame:
    panel = _panel(spark, source_folder)
    return stats.column_histograms(panel, {c: F.col(c) for c in stats.numeric_columns(panel)}, 30)


def density_curve_job(spark: SparkSession, source_folder: str) -> DataFrame:
    rows = player_seasons(spark, source_folder)
    return stats.column_densities(rows, {"salary": F.col("target_salary")}, 200, 50).drop("column_name")


def density_features_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Density curves of log salary, before any floor, and of every numeric panel column,
    scaled to the 30-bin histograms they are drawn over."""
    panel, rows = _panel(spark, source_folder), player_seasons(spark, source_folder)
    columns = {c: F.col(c) for c in stats.numeric_columns(panel)}
    log_salary = stats.column_densities(rows, {"log_target_salary": F.log1p("target_salary")}, 200, 30)
    return stats.column_densities(panel, columns, 200, 30).union(log_salary)


def box_stats_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return box_stats(_panel(spark, source_folder), exact=True)


def approx_box_stats_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return box_stats(_panel(spark, source_folder), exact=False)


def approx_group_medians_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return group_medians_by_age_and_team(_panel(spark, source_folder), exact=False)


def correlation_matrix_job(spark: SparkSession, source_folder: str) -> DataFrame:
    panel = _panel(spark, source_folder)
    return stats.pairwise_correlations(panel, stats.numeric_columns(panel))


def correlated_pairs_job(spark: SparkSession, source_folder: str) -> DataFrame:
    panel = _panel(spark, source_folder)
    cols = stats.numeric_columns(panel)
    positions = {c: i for i, c in enumerate(panel.columns, start=1)}
    return correlated_pairs(stats.pairwise_correlations(panel, cols), positions)


def variance_inflation_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return variance_inflation(_panel(spark, source_folder), VIF_CANDIDATES)


def variance_inflation_selected_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return variance_inflation(_panel(spark, source_folder), VIF_SELECTED)


def linear_trend_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return stats.simple_regressions(_panel(spark, source_folder), TREND_FEATURES, "salary_real")


def season_over_season(panel: DataFrame) -> DataFrame:
    """Each player-season with the same player's previous panel season:
    real salary and batting WAR then and now, and the relative salary change.

    The panel has at most one row per cleaned name and season, so a window per
    name holds at most one row per season however frequent the name is."""
    w = Window.partitionBy("name_clean").orderBy("year")

    def prev(c: str):
        return F.lag(c).over(w)

    out = panel.select(
        "name_clean", "year", "salary_real", "war_bref",
        prev("year").alias("prev_year"),
        prev("salary_real").alias("prev_salary_real"),
        prev("war_bref").alias("prev_war_bref"),
    )
    return out.withColumns(
        {
            "salary_change_pct": F.try_divide(F.col("salary_real") - F.col("prev_salary_real"), F.col("prev_salary_real")) * 100.0,
            "war_change": F.col("war_bref") - F.col("prev_war_bref"),
        }
    )


def season_over_season_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return season_over_season(_panel(spark, source_folder))
