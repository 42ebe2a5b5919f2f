"""The player-season panel.

Batting, advanced and salary lines match on the lower-cased cleaned name and
the season; the salary must be positive. A player-season (case-sensitive
cleaned batting name and season) with at least one match becomes one panel
row, built from the match that sorts first by batting plate appearances
(descending, missing last), batting line id, salary (descending) and advanced
line id.

Because every advanced and salary line of a name-season matches every batting
line of it, the first match is simply: the best batting line of the
player-season, the first advanced line and the largest salary of the
name-season. Each is an ordinary aggregate (reduced on the map side), so the
joins see at most a handful of rows per key and a name with a huge share of
the lines never fans out into a hot join or a hot rank window.

Two presets exist: `TEMPORAL` (season salary floors, salaries rebased to the
base season, fine position groups, veteran from 31) and `HOLDOUT` (flat floor
of 700,000, coarse position groups, veteran from 28, age squared).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import (
    AWARD_WEIGHTS,
    COARSE_POSITION_RULES,
    FINE_POSITION_RULES,
    match_key,
    position_group,
    weighted_score,
)
from panelforge.operators.dedup import first_by_order
from panelforge.plans.history import COUNT_COLUMNS, award_history, stored_award_history
from panelforge.plans.loading import advanced_lines, bad_salaries, batting_lines, pay_records
from panelforge.sources.csv_files import read_line_files
from panelforge.sources.store import TableStore, files_version
from panelforge.sources.tables import (
    ADVANCED,
    BATTING,
    FLOORS,
    PAY,
    PANEL_SEASONS,
    read_line_table,
)


@dataclass(frozen=True)
class PanelPreset:
    name: str
    veteran_age: int
    position_rules: tuple[tuple[str, str], ...]
    flat_floor: float | None
    season_floors: bool
    base_season: int
    age_squared: bool


TEMPORAL = PanelPreset(
    name="temporal",
    veteran_age=31,
    position_rules=FINE_POSITION_RULES,
    flat_floor=None,
    season_floors=True,
    base_season=2024,
    age_squared=False,
)
HOLDOUT = PanelPreset(
    name="holdout",
    veteran_age=28,
    position_rules=COARSE_POSITION_RULES,
    flat_floor=700_000.0,
    season_floors=False,
    base_season=2024,
    age_squared=True,
)

PLAYER_SEASONS = "player_seasons"
# Named in the stored merge; raise it with every change of the rules that make its rows.
MERGE_RULES = 1

BATTING_PAYLOAD = (
    "line_id", "team", "age", "lg", "g", "pa", "hr", "ba", "ops", "war", "rpos", "pos", "awards",
)
ADVANCED_PAYLOAD = (
    "line_id", "wrc_plus", "woba", "xwoba", "bsr", "off", "def", "iso", "babip", "avg", "obp",
    "slg", "hr", "bb_pct", "k_pct", "war",
)

_SHARED_COLUMNS = (
    "name_clean", "year", "team", "age", "lg", "g", "pa", "hr", "ba", "ops", "war_bref", "rpos",
    "pos", "awards", "wrc_plus", "woba", "xwoba", "bsr", "off", "def", "iso", "babip", "f_avg",
    "f_obp", "f_slg", "f_hr", "bb_pct", "k_pct", "war_fg", "target_salary", *COUNT_COLUMNS,
    "career_award_score",
)
TEMPORAL_COLUMNS = (
    *_SHARED_COLUMNS, "min_salary", "inflation_factor", "salary_real", "is_veteran", "pos_group",
)
HOLDOUT_COLUMNS = (*_SHARED_COLUMNS, "is_veteran", "pos_group", "age_squared")

# Row cap for collecting the season floor dimension to the driver; it holds
# one row per season.
MAX_FLOOR_ROWS = 10_000


@dataclass
class Sources:
    """Loaded lines of the three sources plus the season floors."""

    batting: DataFrame
    advanced: DataFrame
    salary: DataFrame
    floors: DataFrame | None

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, seasons: Sequence[int] = PANEL_SEASONS, with_floors: bool = True
    ) -> "Sources":
        lines = [read_line_table(spark, folder, name) for name in (BATTING, ADVANCED, PAY)]
        return cls.of_lines(*lines, read_line_table(spark, folder, FLOORS) if with_floors else None, seasons)

    @classmethod
    def of_lines(
        cls,
        batting: DataFrame,
        advanced: DataFrame,
        pay: DataFrame,
        floors: DataFrame | None,
        seasons: Sequence[int] = PANEL_SEASONS,
    ) -> "Sources":
        """The raw lines of each source, cleaned; unreadable salary lines are left out."""
        return cls(batting_lines(batting, seasons), advanced_lines(advanced, seasons), pay_records(pay), floors)


def loaded_through(sources: "Sources", until) -> "Sources":
    """The sources as they were when every line loaded after `until` was missing."""
    keep = F.col("loaded_at") <= F.lit(until)
    return Sources(
        batting=sources.batting.where(keep),
        advanced=sources.advanced.where(keep),
        salary=sources.salary.where(keep),
        floors=sources.floors,
    )


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("name_clean").isNotNull()).withColumn("key", match_key("name_clean"))


def best_batting(batting: DataFrame) -> DataFrame:
    """Per (name_clean, year): the batting line with most plate appearances."""
    order = [
        F.when(F.col("pa").isNull(), 1).otherwise(0),
        -F.coalesce(F.col("pa"), F.lit(0)),
        F.col("line_id"),
    ]
    return first_by_order(
        batting.where(F.col("name_clean").isNotNull()), ["name_clean", "year"], order, BATTING_PAYLOAD
    )


def first_advanced(advanced: DataFrame) -> DataFrame:
    """Per (key, year): the advanced line with the smallest line id."""
    return first_by_order(_keyed(advanced), ["key", "year"], [F.col("line_id")], ADVANCED_PAYLOAD)


def top_salary(salary: DataFrame) -> DataFrame:
    """Per (key, year): the largest positive salary and the first line that has it."""
    paid = _keyed(salary).where(F.col("salary_numeric") > 0)
    best = first_by_order(paid, ["key", "year"], [-F.col("salary_numeric"), F.col("line_id")], ["salary_numeric", "line_id"])
    return best.select(
        "key", "year", F.col("salary_numeric").alias("target_salary"), F.col("line_id").alias("salary_line_id")
    )


def matched_seasons(sources: Sources, history: DataFrame | None = None, paid: bool = True) -> DataFrame:
    """Panel rows before any salary floor, with the ids of the three kept lines.

    `history` is the award history by batting line (computed when omitted). With `paid`
    off, these are the player-seasons that lack nothing but a positive salary.
    """
    if history is None:
        history = award_history(sources.batting)
    batting = best_batting(sources.batting).withColumn("key", match_key("name_clean"))
    adv = first_advanced(sources.advanced).select(
        "key", "year", *[F.col(c).alias(f"a_{c}") for c in ADVANCED_PAYLOAD]
    )
    sal = top_salary(sources.salary)
    joined = batting.join(adv, ["key", "year"])
    if paid:
        joined = joined.join(sal, ["key", "year"])
    else:
        nothing = {"target_salary": F.lit(None).cast("double"), "salary_line_id": F.lit(None).cast("long")}
        joined = joined.join(sal, ["key", "year"], "left_anti").withColumns(nothing)
    counts = history.select("line_id", *COUNT_COLUMNS)
    joined = joined.join(counts, "line_id", "left")
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in COUNT_COLUMNS}
    return joined.withColumns(filled).select(
        "name_clean",
        F.col("year").cast("int").alias("year"),
        "team", "age", "lg", "g", "pa", "hr", "ba", "ops",
        F.col("war").alias("war_bref"),
        "rpos", "pos", "awards",
        F.col("a_wrc_plus").alias("wrc_plus"),
        F.col("a_woba").alias("woba"),
        F.col("a_xwoba").alias("xwoba"),
        F.col("a_bsr").alias("bsr"),
        F.col("a_off").alias("off"),
        F.col("a_def").alias("def"),
        F.col("a_iso").alias("iso"),
        F.col("a_babip").alias("babip"),
        F.col("a_avg").alias("f_avg"),
        F.col("a_obp").alias("f_obp"),
        F.col("a_slg").alias("f_slg"),
        F.col("a_hr").alias("f_hr"),
        F.col("a_bb_pct").alias("bb_pct"),
        F.col("a_k_pct").alias("k_pct"),
        F.col("a_war").alias("war_fg"),
        "target_salary",
        *COUNT_COLUMNS,
        weighted_score(
            {t: f"{t.lower()}_5yr" for t in AWARD_WEIGHTS}, AWARD_WEIGHTS
        ).alias("career_award_score"),
        F.col("line_id").alias("batting_line_id"),
        F.col("a_line_id").alias("advanced_line_id"),
        "salary_line_id",
    )


def season_floor_map(floors: DataFrame) -> dict[int, int]:
    """The season floor dimension as a dict; it has one row per season."""
    rows = floors.select("year", "min_salary").limit(MAX_FLOOR_ROWS + 1).collect()
    if len(rows) > MAX_FLOOR_ROWS:
        raise ValueError("season floor table is larger than one row per season")
    return {int(r["year"]): int(r["min_salary"]) for r in rows if r["year"] is not None}


def season_lookup(c: Column, table: dict[int, int]) -> Column:
    if not table:
        return F.lit(None).cast("bigint")
    pairs = []
    for k, v in sorted(table.items()):
        pairs += [F.lit(k), F.lit(v).cast("bigint")]
    return F.element_at(F.create_map(*pairs), c)


def with_season_floor(unfloored: DataFrame, floors: dict[int, int], base_season: int) -> DataFrame:
    """Add the season floor, inflation factor to the base season and real salary."""
    base = floors.get(base_season)
    min_salary = season_lookup(F.col("year"), floors)
    factor = (F.lit(float(base)) / F.col("min_salary")) if base else F.lit(None).cast("double")
    return (
        unfloored.withColumn("min_salary", min_salary)
        .withColumn("inflation_factor", factor)
        .withColumn("salary_real", F.col("target_salary") * F.col("inflation_factor"))
    )


def with_groups(rows: DataFrame, preset: PanelPreset) -> DataFrame:
    """Add whether a player counts as a veteran and the position group."""
    veteran = F.when(F.col("age") >= preset.veteran_age, 1).otherwise(0)
    return rows.withColumns({"is_veteran": veteran, "pos_group": position_group("pos", preset.position_rules)})


def temporal_panel(unfloored: DataFrame, floors: dict[int, int], preset: PanelPreset = TEMPORAL) -> DataFrame:
    """Keep rows at or above their season floor; rebase salaries to the base season."""
    floored = with_season_floor(unfloored, floors, preset.base_season).where(
        F.col("target_salary") >= F.col("min_salary")
    )
    return with_groups(floored, preset).select(*TEMPORAL_COLUMNS)


def holdout_panel(unfloored: DataFrame, preset: PanelPreset = HOLDOUT) -> DataFrame:
    """Keep rows at or above a flat floor; coarse groups and age squared."""
    kept = with_groups(unfloored.where(F.col("target_salary") >= F.lit(preset.flat_floor)), preset)
    return kept.withColumn("age_squared", (F.col("age") * F.col("age")).cast("int")).select(*HOLDOUT_COLUMNS)


# Jobs over a source folder -------------------------------------------------


def player_seasons(spark: SparkSession, source_folder: str) -> DataFrame:
    """The merged panel rows before any salary floor, from a stored table.

    The table is built when it is missing or a source has changed since, so the jobs that
    report on the panel share one merge."""
    store = TableStore.for_sources(spark, source_folder)
    version = f"{MERGE_RULES}-{files_version(spark, source_folder, [BATTING, ADVANCED, PAY])}"
    if store.source(PLAYER_SEASONS) == version:
        return store.read(PLAYER_SEASONS)
    sources = Sources.read(spark, source_folder, with_floors=False)
    rows = matched_seasons(sources, stored_award_history(spark, source_folder))
    return store.replace(rows, PLAYER_SEASONS, ["year"], version)


def panel_frames(spark: SparkSession, source_folder: str) -> tuple[Sources, DataFrame, dict[int, int]]:
    """Sources, the unfloored panel and the season floors of a source folder."""
    sources = Sources.read(spark, source_folder)
    return sources, player_seasons(spark, source_folder), season_floor_map(sources.floors)


def build_panel_temporal(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build and store the temporal panel, partitioned by season."""
    store = TableStore.for_sources(spark, source_folder)
    return store.replace(panel_from_sources(spark, source_folder), "panel_temporal", ["year"])


def build_panel_holdout(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build and store the holdout panel, partitioned by season."""
    store = TableStore.for_sources(spark, source_folder)
    return store.replace(panel_from_sources(spark, source_folder, HOLDOUT), "panel_holdout", ["year"])


def build_panel_from_files(
    spark: SparkSession, folder: str, floors: DataFrame, encoding: str = "UTF-8"
) -> DataFrame:
    """Build and store the temporal panel from the CSV files in `folder`.

    `floors` has the minimum salary of each season. Lines with an unreadable salary go to
    the table `salary_quarantine` beside the panel.
    """
    store = TableStore.for_sources(spark, folder)
    lines = {name: read_line_files(spark, folder, name, encoding=encoding) for name in (BATTING, ADVANCED, PAY)}
    store.replace(bad_salaries(lines[PAY]), "salary_quarantine")
    sources = Sources.of_lines(*lines.values(), floors)
    rows = temporal_panel(matched_seasons(sources), season_floor_map(floors))
    return store.replace(rows, "panel_temporal", ["year"])


def panel_from_sources(
    spark: SparkSession, source_folder: str, preset: PanelPreset = TEMPORAL
) -> DataFrame:
    """The panel of a preset. Only presets with season floors read these."""
    rows = player_seasons(spark, source_folder)
    if preset.season_floors:
        return temporal_panel(rows, season_floor_map(read_line_table(spark, source_folder, FLOORS)), preset)
    return holdout_panel(rows, preset)
