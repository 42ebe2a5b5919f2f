"""Audits of matching, de-duplication and filtering.

They size what the name matching loses, list ambiguous player-seasons and
count rows through every stage. Counts of joined combinations are computed
from per-key line counts (batting x advanced x salary) rather than by
materialising the combinations, so a frequent name costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions import fold_accents, match_key
from panelforge.plans.loading import bad_salaries
from panelforge.plans.panel import HOLDOUT, Sources, season_lookup, panel_frames, temporal_panel
from panelforge.sources.tables import PAY, PANEL_SEASONS, read_line_table


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("name_clean").isNotNull()).withColumn("key", match_key("name_clean"))


def _seasons(spark: SparkSession, seasons: Sequence[int]) -> DataFrame:
    return spark.createDataFrame([(int(y),) for y in seasons], "year int")


def key_line_counts(sources: Sources) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Line counts: batting per (name_clean, key, year); advanced and positive
    salary per (key, year)."""
    b = _keyed(sources.batting).groupBy("name_clean", "key", "year").agg(F.count(F.lit(1)).alias("nb"))
    a = _keyed(sources.advanced).groupBy("key", "year").agg(F.count(F.lit(1)).alias("na"))
    s = (
        _keyed(sources.salary)
        .where(F.col("salary_numeric") > 0)
        .groupBy("key", "year")
        .agg(F.count(F.lit(1)).alias("ns"))
    )
    return b, a, s


def source_match_audit(sources: Sources, seasons: Sequence[int] = PANEL_SEASONS) -> DataFrame:
    """Per season: batting name-seasons and how many find advanced and salary lines."""
    spark = sources.batting.sparkSession
    b = _keyed(sources.batting).select("key", "year").distinct()
    a = _keyed(sources.advanced).select("key", "year").distinct().withColumn("has_a", F.lit(True))
    s = (
        _keyed(sources.salary)
        .where(F.col("salary_numeric") > 0)
        .select("key", "year")
        .distinct()
        .withColumn("has_s", F.lit(True))
    )
    flagged = b.join(a, ["key", "year"], "left").join(s, ["key", "year"], "left")
    per_year = flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("batting_keys"),
        F.count_if(F.col("has_a").isNotNull()).alias("with_advanced"),
        F.count_if(F.col("has_s").isNotNull()).alias("with_salary"),
        F.count_if(F.col("has_a").isNotNull() & F.col("has_s").isNotNull()).alias("with_both"),
    )
    out = _seasons(spark, seasons).join(per_year, "year", "left")
    return out.select(
        "year",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("batting_keys", "with_advanced", "with_salary", "with_both")
        ],
    )


def joined_count(sources: Sources) -> DataFrame:
    """One row: the number of (batting, advanced, positive salary) line combinations."""
    b, a, s = key_line_counts(sources)
    per_key = b.groupBy("key", "year").agg(F.sum("nb").alias("nb"))
    return (
        per_key.join(a, ["key", "year"])
        .join(s, ["key", "year"])
        .agg(F.coalesce(F.sum(F.col("nb") * F.col("na") * F.col("ns")), F.lit(0)).cast("bigint").alias("rows"))
    )


def duplicate_keys(sources: Sources) -> DataFrame:
    """Player-seasons with more than one matching line combination."""
    b, a, s = key_line_counts(sources)
    matches = (F.col("nb") * F.col("na") * F.col("ns")).cast("bigint")
    return (
        b.join(a, ["key", "year"])
        .join(s, ["key", "year"])
        .select("name_clean", F.col("year").cast("int"), matches.alias("matches"))
        .where(F.col("matches") > 1)
    )


def duplicate_rows(sources: Sources) -> DataFrame:
    """Every batting-advanced pairing of player-seasons paired more than once."""
    b, a, _ = key_line_counts(sources)
    groups = (
        b.join(a, ["key", "year"])
        .select("name_clean", "year", (F.col("nb") * F.col("na")).cast("bigint").alias("pairs"))
        .where(F.col("pairs") > 1)
    )
    batting = _keyed(sources.batting).join(groups, ["name_clean", "year"])
    adv = _keyed(sources.advanced).select("key", "year", F.col("line_id").alias("advanced_line_id"))
    return batting.join(adv, ["key", "year"]).select(
        F.col("line_id").alias("batting_line_id"),
        "advanced_line_id",
        "name_clean",
        F.col("year").cast("int"),
        "team",
        "pa",
        "pairs",
    )


def below_flat_floor(unfloored: DataFrame, amount: float = 740_000.0) -> DataFrame:
    """Merged player-seasons paid below one constant amount."""
    return unfloored.where(F.col("target_salary") < F.lit(amount)).select(
        "name_clean", "year", "team", "target_salary", "pa"
    )


def floor_filter_audit(
    unfloored: DataFrame, floors: dict[int, int], seasons: Sequence[int] = PANEL_SEASONS
) -> DataFrame:
    """Per season: rows before and after the season salary floor."""
    spark = unfloored.sparkSession
    floor = season_lookup(F.col("year"), floors)
    per_year = unfloored.groupBy("year").agg(
        F.count(F.lit(1)).alias("before_floor"),
        F.count_if(F.col("target_salary") >= floor).alias("kept"),
    )
    out = _seasons(spark, seasons).join(per_year, "year", "left")
    before = F.coalesce(F.col("before_floor"), F.lit(0)).cast("bigint")
    kept = F.coalesce(F.col("kept"), F.lit(0)).cast("bigint")
    return out.select(
        "year",
        floor.alias("min_salary"),
        before.alias("before_floor"),
        kept.alias("kept"),
        (before - kept).alias("removed"),
    )


def row_count_audit(sources: Sources, unfloored: DataFrame, floors: dict[int, int], pay_raw: DataFrame) -> DataFrame:
    """Row counts per stage and the rows each filter removed."""
    floor = season_lookup(F.col("year"), floors)

    def stage(name: str, order: int, df: DataFrame, counted=None) -> DataFrame:
        value = F.count(F.lit(1)) if counted is None else counted
        return df.agg(value.cast("bigint").alias("rows")).select(
            F.lit(order).alias("_order"), F.lit(name).alias("stage"), "rows"
        )

    stages = (
        stage("batting_loaded", 1, sources.batting)
        .unionByName(stage("advanced_loaded", 2, sources.advanced))
        .unionByName(stage("salary_loaded", 3, sources.salary))
        .unionByName(stage("salary_quarantined", 4, bad_salaries(pay_raw)))
        .unionByName(joined_count(sources).select(F.lit(5).alias("_order"), F.lit("joined").alias("stage"), "rows"))
        .unionByName(stage("panel_unfloored", 6, unfloored))
        .unionByName(stage("panel_temporal", 7, unfloored, F.count_if(F.col("target_salary") >= floor)))
        .unionByName(
            stage("panel_holdout", 8, unfloored, F.count_if(F.col("target_salary") >= F.lit(HOLDOUT.flat_floor)))
        )
    )
    # Eight rows: one window over all of them looks up the earlier stage counts.
    everything = Window.partitionBy(F.lit(0))

    def rows_of(name: str):
        return F.max(F.when(F.col("stage") == name, F.col("rows"))).over(everything)

    removed = (
        F.when(F.col("stage") == "panel_unfloored", rows_of("joined") - F.col("rows"))
        .when(F.col("stage").isin("panel_temporal", "panel_holdout"), rows_of("panel_unfloored") - F.col("rows"))
    )
    return stages.select("stage", "rows", removed.cast("bigint").alias("removed"))


def multi_team_seasons(panel: DataFrame, batting: DataFrame) -> DataFrame:
    """Panel rows of player-seasons with several batting lines, and whether the
    kept line is a multi-team total (`2TM`, `3TM`)."""
    lines = (
        batting.where(F.col("name_clean").isNotNull())
        .groupBy("name_clean", "year")
        .agg(F.count(F.lit(1)).alias("batting_lines"))
        .where(F.col("batting_lines") > 1)
    )
    return panel.join(lines, ["name_clean", "year"]).select(
        "name_clean",
        "year",
        "batting_lines",
        F.col("team").alias("kept_team"),
        F.coalesce(F.col("team").rlike(r"^[0-9]TM$"), F.lit(False)).alias("kept_is_total"),
    )


def name_variant_mismatches(batting: DataFrame, salary: DataFrame) -> DataFrame:
    """Batting player-seasons without a salary match whose name equals a salary
    name of the same season once accents are folded."""
    bk = _keyed(batting).select("name_clean", "key", "year").distinct()
    sk = _keyed(salary).select("key", "year", F.col("line_id").alias("salary_line_id"), F.col("name").alias("salary_name"))
    unmatched = bk.join(sk.select("key", "year"), ["key", "year"], "left_anti")
    left = unmatched.withColumn("folded", fold_accents("key"))
    right = sk.withColumn("folded", fold_accents("key")).drop("key")
    return left.join(right, ["folded", "year"]).select(
        "name_clean", F.col("year").cast("int"), "salary_line_id", "salary_name"
    )


def name_match_report(sources: Sources, seasons: Sequence[int] = PANEL_SEASONS) -> DataFrame:
    """Per season: how many batting name-seasons find a positive salary line by
    the case-insensitive key, how many more only after accent folding, and how
    many folded keys would reach two or more salary names (a folded-key join
    would duplicate those rows).

    Both sides are reduced to distinct (key, season) pairs before folding and
    joining, so a frequent name is one row per season and the folding UDF runs
    once per distinct key.
    """
    spark = sources.batting.sparkSession
    b = _keyed(sources.batting).select("key", "year").distinct().withColumn("folded", fold_accents("key"))
    s = (
        _keyed(sources.salary)
        .where(F.col("salary_numeric") > 0)
        .select("key", "year")
        .distinct()
        .withColumn("folded", fold_accents("key"))
    )
    exact = s.select("key", "year", F.lit(True).alias("exact"))
    per_folded = s.groupBy("folded", "year").agg(F.count(F.lit(1)).alias("salary_keys"))
    flagged = b.join(exact, ["key", "year"], "left").join(per_folded, ["folded", "year"], "left")
    per_year = flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("batting_keys"),
        F.count_if(F.col("exact").isNotNull()).alias("exact_matches"),
        F.count_if(F.col("exact").isNull() & F.col("salary_keys").isNotNull()).alias("folded_only_matches"),
        F.count_if(F.col("salary_keys") >= 2).alias("ambiguous_folded"),
    )
    counts = ("batting_keys", "exact_matches", "folded_only_matches", "ambiguous_folded")
    out = _seasons(spark, seasons).join(per_year, "year", "left").select(
        "year", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
    total = F.when(F.col("batting_keys") > 0, F.col("batting_keys").cast("double"))
    return out.select(
        "year",
        "batting_keys",
        "exact_matches",
        "folded_only_matches",
        (F.col("batting_keys") - F.col("exact_matches") - F.col("folded_only_matches")).alias("unmatched"),
        "ambiguous_folded",
        (F.col("exact_matches") / total).alias("exact_rate"),
        ((F.col("exact_matches") + F.col("folded_only_matches")) / total).alias("folded_rate"),
    )


def ordered_preview(panel: DataFrame, rows: int = 5) -> DataFrame:
    """The first panel rows by season, then name (code point order)."""
    first = panel.orderBy("year", "name_clean").limit(rows)
    rank = F.row_number().over(Window.orderBy("year", "name_clean"))
    return first.select(
        rank.cast("int").alias("rank"), "name_clean", "year", "team", "target_salary", "salary_real"
    )


# Jobs over a source folder -------------------------------------------------


def merge_source_audit_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return source_match_audit(Sources.read(spark, source_folder))


def row_count_audit_job(spark: SparkSession, source_folder: str) -> DataFrame:
    sources, unfloored, floors = panel_frames(spark, source_folder)
    return row_count_audit(sources, unfloored, floors, read_line_table(spark, source_folder, PAY))


def duplicate_keys_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return duplicate_keys(Sources.read(spark, source_folder))


def duplicate_rows_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return duplicate_rows(Sources.read(spark, source_folder))


def list_below_floor_job(spark: SparkSession, source_folder: str) -> DataFrame:
    _, unfloored, _ = panel_frames(spark, source_folder)
    return below_flat_floor(unfloored)


def floor_filter_audit_job(spark: SparkSession, source_folder: str) -> DataFrame:
    _, unfloored, floors = panel_frames(spark, source_folder)
    return floor_filter_audit(unfloored, floors)


def multi_team_seasons_job(spark: SparkSession, source_folder: str) -> DataFrame:
    sources, unfloored, floors = panel_frames(spark, source_folder)
    return multi_team_seasons(temporal_panel(unfloored, floors), sources.batting)


def name_variant_mismatches_job(spark: SparkSession, source_folder: str) -> DataFrame:
    sources = Sources.read(spark, source_folder)
    return name_variant_mismatches(sources.batting, sources.salary)


def name_match_report_job(spark: SparkSession, source_folder: str) -> DataFrame:
    return name_match_report(Sources.read(spark, source_folder))


def ordered_preview_job(spark: SparkSession, source_folder: str) -> DataFrame:
    _, unfloored, floors = panel_frames(spark, source_folder)
    return ordered_preview(temporal_panel(unfloored, floors))
