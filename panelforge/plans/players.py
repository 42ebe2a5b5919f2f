"""Jobs that know players by id, and what matching by printed name costs.

Link tables give most lines a player id. Careers follow that id, so namesakes stay apart
and a player whose name is spelt in several ways is one player. The audit counts how
often the panel, which matches names, joins lines of different people. Names garbled by
a wrong decoding are restored, to show which of them would then find a match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions import clean_name, fold_accents, match_key, repair_decoding
from panelforge.operators.dedup import first_by_order
from panelforge.plans.history import COUNT_COLUMNS
from panelforge.plans.loading import batting_lines, pay_records
from panelforge.plans.panel import Sources, matched_seasons, season_floor_map, season_lookup
from panelforge.sources.store import TableStore
from panelforge.sources.tables import (
    ADVANCED,
    ADVANCED_PLAYERS,
    BATTING,
    BATTING_PLAYERS,
    FLOORS,
    PANEL_SEASONS,
    PAY,
    PAY_PLAYERS,
    read_line_table,
)

BASE_SEASON = 2024
SEVERAL_TEAMS = ("2TM", "3TM")  # team codes of lines that add up a traded player's season
COMPLETED_LINKS = "completed_player_links"


def with_player(lines: DataFrame, links: DataFrame, line_id: str = "line_id", player: str = "player_id") -> DataFrame:
    """`lines` with the player of `line_id`; NULL where the person is unknown."""
    known = links.where("player_id is not null").select(F.col("line_id").alias(line_id), F.col("player_id").alias(player))
    return lines.join(known, line_id, "left")


def player_careers(
    batting: DataFrame,
    pay: DataFrame,
    batting_players: DataFrame,
    pay_players: DataFrame,
    floors: dict[int, int],
    base_season: int = BASE_SEASON,
) -> DataFrame:
    """One row per player with a batting line, over the player's main line of each season.

    Salaries are the season's highest and are rebased to `base_season` by the ratio of the
    minimum salaries in `floors`. Lines without a known player are left out.
    """
    missing = F.when(F.col("pa").isNull(), 1).otherwise(0)
    order = [missing, -F.coalesce(F.col("pa"), F.lit(0)), F.col("line_id")]
    played = with_player(batting, batting_players).where("player_id is not null")
    seasons = first_by_order(played, ["player_id", "year"], order, ["line_id", "name_clean", "pa", "hr", "war"])
    paid = with_player(pay, pay_players).where("player_id is not null and salary_numeric > 0")
    salaries = paid.groupBy("player_id", "year").agg(F.max("salary_numeric").alias("salary"))
    factor = F.lit(floors.get(base_season)).cast("double") / season_lookup(F.col("year"), floors)
    return (
        seasons.join(salaries, ["player_id", "year"], "left")
        .withColumn("real", F.col("salary") * factor)
        .groupBy("player_id")
        .agg(
            F.max_by("name_clean", "year").alias("name_clean"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("seasons"),
            F.sum("pa").alias("pa"),
            F.sum("hr").alias("hr"),
            F.sum("war").alias("war"),
            F.count("salary").alias("paid_seasons"),
            F.sum("real").alias("pay_real"),
        )
    )


def match_identity(
    sources: Sources,
    matches: DataFrame,
    links: Sequence[DataFrame],
    seasons: Sequence[int] = PANEL_SEASONS,
) -> DataFrame:
    """Per season, whether the lines behind each of `matches` belong to one person.

    `links` are the link tables of the batting, advanced and salary lines. A match is
    `mixed` if two of its lines have different known players and `unclear` if a player is
    unknown otherwise. `lost_players` have lines in all sources but are not the player of
    any match's batting line.
    """
    names = ["batting", "advanced", "salary"]
    rows = matches.select("year", *[f"{n}_line_id" for n in names])
    for name, table in zip(names, links):
        rows = with_player(rows, table, f"{name}_line_id", name)
    same = (F.col("batting") == F.col("advanced")) & (F.col("batting") == F.col("salary"))
    differ = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.col(a) != F.col(b), F.lit(False)) for a, b in (names[:2], names[1:], names[::2])],
    )
    counts = rows.groupBy("year").agg(
        F.count("*").alias("matches"), F.count_if(same).alias("same_player"), F.count_if(differ).alias("mixed")
    )
    lines = [sources.batting, sources.advanced, sources.salary.where("salary_numeric > 0")]
    players = [
        with_player(source.select("line_id", "year"), table).where("player_id is not null").select("year", "player_id").distinct()
        for source, table in zip(lines, links)
    ]
    matched = rows.where("batting is not null").select("year", F.col("batting").alias("player_id"), F.lit(1).alias("found"))
    complete = reduce(lambda a, b: a.join(b, ["year", "player_id"]), players)
    kept = complete.join(matched.distinct(), ["year", "player_id"], "left").groupBy("year").agg(
        F.count("*").alias("complete_players"), F.count_if(F.col("found").isNull()).alias("lost_players")
    )
    every = rows.sparkSession.createDataFrame([(y,) for y in seasons], "year int")
    found = every.join(counts, "year", "left").join(kept, "year", "left").na.fill(0)
    unclear = (F.col("matches") - F.col("same_player") - F.col("mixed")).alias("unclear")
    return found.select("year", "matches", "same_player", "mixed", unclear, "complete_players", "lost_players")


def repaired_names(pay: DataFrame, batting: DataFrame) -> DataFrame:
    """Salary lines whose name was garbled by a wrong decoding, the restored name, and
    whether either has a batting line of that season, accents kept and case ignored.

    `pay` are raw salary lines and `batting` loaded batting lines.
    """
    garbled = pay.withColumn("spelt", repair_decoding("name")).where("spelt is not null").select(
        "line_id", "year", "name", clean_name("spelt").alias("name_repaired"), match_key(clean_name("name")).alias("before")
    )
    seasons = batting.select(F.col("year"), match_key("name_clean").alias("key")).where("key is not null").distinct()
    before = seasons.select("year", F.col("key").alias("before"), F.lit(True).alias("matched_before"))
    after = seasons.select("year", F.col("key").alias("after"), F.lit(True).alias("matched_after"))
    found = garbled.withColumn("after", match_key("name_repaired")).join(before, ["year", "before"], "left")
    return found.join(after, ["year", "after"], "left").select(
        "line_id", "year", "name", "name_repaired",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("matched_before", "matched_after")],
    )


def team_payroll(batting: DataFrame, pay: DataFrame, batting_players: DataFrame, pay_players: DataFrame) -> DataFrame:
    """Players, payroll, WAR and pay per win of every team and season.

    A player's highest salary of a season is divided over their teams in proportion to
    plate appearances, or equally if there are none. Players without pay and lines that
    add up several teams are left out.
    """
    order = [F.col("pa").isNull().cast("int"), -F.coalesce(F.col("pa"), F.lit(0)), F.col("line_id")]
    known = with_player(batting, batting_players).where("player_id is not null and team is not null")
    played = first_by_order(known.where(~F.col("team").isin(*SEVERAL_TEAMS)), ["player_id", "year", "team"], order, ["pa", "war"])
    paid = with_player(pay, pay_players).where("player_id is not null and salary_numeric > 0")
    salaries = paid.groupBy("player_id", "year").agg(F.max("salary_numeric").alias("salary"))
    season = Window.partitionBy("player_id", "year")  # a player's few teams
    share = F.greatest(F.coalesce("pa", F.lit(0)), F.lit(0))
    return (
        played.join(salaries, ["player_id", "year"])
        .withColumn("share", F.coalesce(F.try_divide(share, F.sum(share).over(season)), 1 / F.count("*").over(season)))
        .groupBy("year", "team")
        .agg(
            F.count("*").alias("players"),
            F.sum(F.col("salary") * F.col("share")).alias("payroll"),
            F.round(F.sum(F.coalesce(F.nanvl("war", F.lit(0.0)), F.lit(0.0))), 1).alias("war"),
        )
        .withColumn("pay_per_win", F.when(F.col("war") > 0, F.col("payroll") / F.col("war")))
    )


def completed_links(lines: DataFrame) -> DataFrame:
    """The players that fit the lines without a known one, by name.

    `lines` has `source_table`, `line_id`, `name` and `player_id`. Names are compared
    without case, accents and markers, and garbled ones are restored first. `candidates`
    counts the known players with that name in any table; `player_id` is set if there is
    just one. Lines without a name have none.
    """
    name = clean_name(F.coalesce(repair_decoding("name"), F.col("name")))
    keyed = lines.withColumn("key", F.nullif(fold_accents(F.lower(name)), F.lit("")))
    known = keyed.where("player_id is not null and key is not null").select("key", "player_id").distinct()
    fitting = known.groupBy("key").agg(F.count("*").alias("candidates"), F.min("player_id").alias("only"))
    open_lines = keyed.where("player_id is null").select("source_table", "line_id", "key")
    return open_lines.join(fitting, "key", "left").select(
        "source_table",
        "line_id",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("only")).cast("bigint").alias("player_id"),
    )


# Jobs over a source folder -------------------------------------------------


def allocate_team_payroll(spark: SparkSession, source_folder: str) -> DataFrame:
    """Every team's payroll per season and what it paid per win."""
    batting, pay, *links = (read_line_table(spark, source_folder, name) for name in (BATTING, PAY, BATTING_PLAYERS, PAY_PLAYERS))
    return team_payroll(batting_lines(batting), pay_records(pay), *links)


def complete_player_links(spark: SparkSession, source_folder: str) -> DataFrame:
    """Players for lines that have none, stored for jobs that match by player."""
    tables = [(BATTING, "player", BATTING_PLAYERS), (ADVANCED, "name", ADVANCED_PLAYERS), (PAY, "name", PAY_PLAYERS)]
    lines = [
        with_player(
            read_line_table(spark, source_folder, table).select(F.lit(table).alias("source_table"), "line_id", F.col(name).alias("name")),
            read_line_table(spark, source_folder, links),
        )
        for table, name, links in tables
    ]
    store = TableStore.for_sources(spark, source_folder)
    store.replace(completed_links(reduce(DataFrame.unionByName, lines)), COMPLETED_LINKS)
    return store.read(COMPLETED_LINKS)


def build_player_careers(spark: SparkSession, source_folder: str) -> DataFrame:
    """One career record per player, over all panel seasons."""
    batting, pay, batting_players, pay_players, floors = (
        read_line_table(spark, source_folder, name) for name in (BATTING, PAY, BATTING_PLAYERS, PAY_PLAYERS, FLOORS)
    )
    lines = batting_lines(batting), pay_records(pay)
    return player_careers(*lines, batting_players, pay_players, season_floor_map(floors))


def audit_match_identity(spark: SparkSession, source_folder: str) -> DataFrame:
    """How many name matches behind the panel join lines of different people."""
    sources = Sources.read(spark, source_folder)
    links = [read_line_table(spark, source_folder, name) for name in (BATTING_PLAYERS, ADVANCED_PLAYERS, PAY_PLAYERS)]
    history = sources.batting.select("line_id", *[F.lit(0).alias(c) for c in COUNT_COLUMNS]).limit(0)
    return match_identity(sources, matched_seasons(sources, history), links)


def repair_misdecoded_names(spark: SparkSession, source_folder: str) -> DataFrame:
    """Garbled salary-list names, restored, and which then find their batting season."""
    pay = read_line_table(spark, source_folder, PAY)
    return repaired_names(pay, batting_lines(read_line_table(spark, source_folder, BATTING)))
