"""Trailing award history.

For every batting line, count the MVP, SS, GG and AS awards over the previous
five batting lines of the same cleaned name, ordered by season, plate
appearances (descending, missing last) and line id. The line's own awards
never count, and a name's first line gets NULL counts. A name can hold a large
share of all lines, so the window runs on the skew-safe `trailing_sums`
operator rather than a window partitioned by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import AWARD_TOKENS, award_flag
from panelforge.operators.sequence import trailing_sums
from panelforge.plans.loading import batting_lines
from panelforge.sources.store import TableStore, files_version
from panelforge.sources.tables import BATTING, read_line_table

HISTORY = "award_history"
HISTORY_LINES = 5
COUNT_COLUMNS = tuple(f"{t.lower()}_5yr" for t in AWARD_TOKENS)
HISTORY_COLUMNS = ("line_id", "name_clean", "year", *COUNT_COLUMNS)


def award_history(batting: DataFrame, lines: int = HISTORY_LINES) -> DataFrame:
    """Trailing award counts per loaded batting line with a non-NULL name."""
    flags = {f"_f_{t.lower()}": award_flag("awards", t) for t in AWARD_TOKENS}
    prepared = (
        batting.where(F.col("name_clean").isNotNull())
        .select(
            "line_id",
            "name_clean",
            "year",
            F.when(F.col("pa").isNull(), 1).otherwise(0).alias("_pa_missing"),
            (-F.coalesce(F.col("pa"), F.lit(0))).cast("bigint").alias("_pa_neg"),
            *[expr.alias(name) for name, expr in flags.items()],
        )
    )
    result = trailing_sums(
        prepared,
        group_col="name_clean",
        order_cols=["year", "_pa_missing", "_pa_neg", "line_id"],
        value_cols=list(flags),
        out_cols=list(COUNT_COLUMNS),
        preceding=lines,
        keep_cols=["line_id"],
    )
    return result.select(*HISTORY_COLUMNS)


def build_award_history(spark: SparkSession, source_folder: str) -> DataFrame:
    """Compute and store the award history table reused by the panel jobs."""
    store = TableStore.for_sources(spark, source_folder)
    batting = batting_lines(read_line_table(spark, source_folder, BATTING))
    return store.replace(award_history(batting), HISTORY, source=files_version(spark, source_folder, [BATTING]))


def stored_award_history(spark: SparkSession, source_folder: str) -> DataFrame:
    """The stored award history, built first where it is missing or older than its source."""
    store = TableStore.for_sources(spark, source_folder)
    if store.source(HISTORY) == files_version(spark, source_folder, [BATTING]):
        return store.read(HISTORY)
    return build_award_history(spark, source_folder)
