"""Loading the three line sources.

Each loader keeps one row per source line (re-delivered lines are distinct
lines), takes the season from the file name where the source is per season,
and cleans names. Salary text is validated: unreadable amounts are set aside
in a quarantine table instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import clean_name, is_decimal_text, parse_amount, strip_rank_prefix
from panelforge.sources.store import TableStore
from panelforge.sources.tables import (
    ADVANCED,
    ADVANCED_FILE_PATTERN,
    BATTING,
    BATTING_FILE_PATTERN,
    PAY,
    PANEL_SEASONS,
    read_line_table,
    season_from_file,
)

BATTING_COLUMNS = (
    "line_id", "year", "source_file", "loaded_at", "rk", "player", "name_clean", "age",
    "team", "lg", "g", "pa", "hr", "ba", "ops", "war", "rpos", "pos", "awards",
)
ADVANCED_COLUMNS = (
    "line_id", "year", "source_file", "loaded_at", "name", "name_clean", "team", "pa", "hr",
    "avg", "obp", "slg", "woba", "xwoba", "wrc_plus", "bsr", "off", "def", "iso", "babip",
    "bb_pct", "k_pct", "war",
)
PAY_COLUMNS = (
    "line_id", "year", "source_file", "loaded_at", "name", "name_clean", "salary",
    "salary_numeric", "team",
)
QUARANTINE_COLUMNS = ("line_id", "name", "year", "salary", "reason")
UNPARSEABLE = "unparseable salary"


def salary_lines(pay: DataFrame) -> DataFrame:
    """Every salary line with its cleaned name, parsed amount and a `bad` flag."""
    bad = F.col("salary").isNotNull() & ~F.coalesce(is_decimal_text("salary"), F.lit(False))
    return pay.select(
        "line_id", "year", "source_file", "loaded_at", "name",
        clean_name("name").alias("name_clean"),
        "salary",
        parse_amount("salary").alias("salary_numeric"),
        "team",
        bad.alias("bad"),
    )


def pay_records(pay: DataFrame) -> DataFrame:
    """Readable salary lines (NULL salary counts as readable)."""
    return salary_lines(pay).where(~F.col("bad")).select(*PAY_COLUMNS)


def bad_salaries(pay: DataFrame) -> DataFrame:
    """Salary lines whose non-NULL amount text is not a decimal number."""
    return (
        salary_lines(pay)
        .where(F.col("bad"))
        .select("line_id", "name", "year", "salary", F.lit(UNPARSEABLE).alias("reason"))
    )


def batting_lines(batting: DataFrame, seasons: Sequence[int] = PANEL_SEASONS) -> DataFrame:
    """Batting lines of the listed seasons, season taken from the file name."""
    season = season_from_file("source_file", BATTING_FILE_PATTERN)
    return (
        batting.withColumn("year", season)
        .where(F.col("year").isin(list(seasons)))
        .withColumn("name_clean", clean_name("player"))
        .select(*BATTING_COLUMNS)
    )


def advanced_lines(advanced: DataFrame, seasons: Sequence[int] = PANEL_SEASONS) -> DataFrame:
    """Advanced-metric lines of the listed seasons, season taken from the file name."""
    season = season_from_file("source_file", ADVANCED_FILE_PATTERN)
    return (
        advanced.withColumn("year", season)
        .where(F.col("year").isin(list(seasons)))
        .withColumn("name_clean", clean_name("name"))
        .select(*ADVANCED_COLUMNS)
    )


def ranked_names(advanced: DataFrame) -> DataFrame:
    """Names recovered from an export whose name field starts with the rank."""
    return advanced.select("line_id", "name", strip_rank_prefix("name").alias("name_clean"))


def _require_rows(df: DataFrame, what: str) -> None:
    if not df.take(1):
        raise ValueError(f"no {what} line of any listed season exists")


# Jobs over a source folder -------------------------------------------------


def load_pay_records(spark: SparkSession, source_folder: str) -> DataFrame:
    """Store readable salary lines as a table and bad lines as a quarantine table."""
    store = TableStore.for_sources(spark, source_folder)
    pay = read_line_table(spark, source_folder, PAY)
    store.replace(bad_salaries(pay), "salary_quarantine")
    stored = store.replace(pay_records(pay), "pay_records")
    return stored.select(*PAY_COLUMNS)


def quarantine_bad_salaries(spark: SparkSession, source_folder: str) -> DataFrame:
    """Salary lines that cannot be read as amounts, with the reason."""
    return bad_salaries(read_line_table(spark, source_folder, PAY))


def load_batting_seasons(
    spark: SparkSession, source_folder: str, seasons: Sequence[int] = PANEL_SEASONS
) -> DataFrame:
    """Store the season-partitioned batting table, replacing the previous one."""
    lines = batting_lines(read_line_table(spark, source_folder, BATTING), seasons)
    _require_rows(lines, "batting")
    stored = TableStore.for_sources(spark, source_folder).replace(lines, "batting", ["year"])
    return stored.select(*BATTING_COLUMNS).withColumn("year", F.col("year").cast("int"))


def load_advanced_seasons(
    spark: SparkSession, source_folder: str, seasons: Sequence[int] = PANEL_SEASONS
) -> DataFrame:
    """Store the season-partitioned advanced-metric table, replacing the previous one."""
    lines = advanced_lines(read_line_table(spark, source_folder, ADVANCED), seasons)
    _require_rows(lines, "advanced")
    stored = TableStore.for_sources(spark, source_folder).replace(lines, "advanced", ["year"])
    return stored.select(*ADVANCED_COLUMNS).withColumn("year", F.col("year").cast("int"))


def strip_rank_prefix_names(spark: SparkSession, source_folder: str) -> DataFrame:
    """Names of the advanced export with any printed rank prefix removed."""
    return ranked_names(read_line_table(spark, source_folder, ADVANCED))
