"""Raw line tables.

Each source arrives as lines with a load line id, the file they came from and
a load time. The season of a line is the year in its file name; the printed
year column is unreliable and ignored where a file name gives the season.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Seasons the panel covers (2020 is skipped).
PANEL_SEASONS: tuple[int, ...] = (2017, 2018, 2019, 2021, 2022, 2023, 2024)

# File-name patterns of the per-season exports; group 1 is the season.
BATTING_FILE_PATTERN = r"(?:^|/)(\d{4})_stats\.csv$"
ADVANCED_FILE_PATTERN = r"(?:^|/)fg_stats_(\d{4})\.csv$"

BATTING = "season_batting"
ADVANCED = "season_advanced"
PAY = "pay_records"
FLOORS = "season_floors"

# Which player a line of each source belongs to.
BATTING_PLAYERS = "batting_players"
ADVANCED_PLAYERS = "advanced_players"
PAY_PLAYERS = "pay_players"

PAY_FILE = "salaries.csv"

# The columns of each source's lines, as loaded.
LINE_SCHEMAS: dict[str, str] = {
    BATTING: "line_id long, source_file string, loaded_at timestamp, rk int, player string, age int, team string,"
    " lg string, g int, pa int, hr int, ba double, ops double, war double, rpos double, pos string,"
    " awards string, year int",
    ADVANCED: "line_id long, source_file string, loaded_at timestamp, name string, team string, pa int, hr int,"
    " avg double, obp double, slg double, woba double, xwoba double, iso double, babip double, wrc_plus double,"
    " bsr double, off double, def double, bb_pct double, k_pct double, war double, year int",
    PAY: "line_id long, source_file string, loaded_at timestamp, name string, year int, salary string, team string",
}


def read_line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table stored as `{folder}/{name}.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def season_from_file(source_file: Column | str, pattern: str) -> Column:
    """Season number parsed from a file name, NULL when the name does not match."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    digits = F.regexp_extract(c, pattern, 1)
    return F.when(digits != "", digits.cast("int"))


def in_seasons(c: Column | str, seasons: Sequence[int]) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isin(list(seasons))
