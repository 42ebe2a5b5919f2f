"""The panel from CSV files. Names and amounts are made up for the test."""

from __future__ import annotations

import csv

import pytest

from panelforge.plans.loading import batting_lines
from panelforge.plans.panel import build_panel_from_files
from panelforge.sources.csv_files import read_line_files
from panelforge.sources.store import TableStore

FLOORS = [(2018, 545000), (2024, 740000)]


def _write(folder, name, header, *rows):
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file)
        writer.writerows([header, *rows])


def test_panel_from_exports_with_printed_headers(spark, scratch_dir):
    _write(scratch_dir, "2018_stats.csv", ["Rk", "Player", "Age", "PA", "WAR", "Pos"],
           [1, "Ana Núñez*", 31, 600, 4.5, "*6/D"], [2, "Bo Reyes", 25, "n/a", 1, "2"], [3, "Cy Park", 28, 10, 0, "7"])
    _write(scratch_dir, "2024_stats.csv", ["Pos", "PA", "Name", "Rk"], ["9", 650, "Ana Núñez", 1])
    _write(scratch_dir, "fg_stats_2018.csv", ["Name", "wRC+", "BB%", "WAR"], ["ANA NÚÑEZ", 130, 0.1, 4], ["Bo Reyes", 90, 0.05, 1], ["Cy Park", 80, 0.1, 0])
    _write(scratch_dir, "fg_stats_2024.csv", ["K%", "Name"], [0.2, "ana núñez "])
    _write(scratch_dir, "salaries.csv", ["Salary", "Name", "Year"],
           ["$1,000,000", "Ana Núñez", 2018], ["TBD,\nask again", "Bo Reyes", 2018], ["$100", "Cy Park", 2018], ["$2,000,000", "Ana Núñez", 2024])
    floors = spark.createDataFrame(FLOORS, "year int, min_salary long")
    rows = {r.year: r for r in build_panel_from_files(spark, scratch_dir, floors).collect()}
    assert sorted(rows) == [2018, 2024]
    first, last = rows[2018], rows[2024]
    assert (first.name_clean, first.age, first.wrc_plus, first.bb_pct, first.war_bref) == ("Ana Núñez", 31, 130.0, 0.1, 4.5)
    assert round(first.salary_real, 6) == round(1_000_000 * 740000 / 545000, 6) and first.pos_group == "Shortstop"
    assert (last.pa, last.k_pct, last.age, last.salary_real) == (650, 0.2, None, 2_000_000.0)
    (bad,) = TableStore.for_sources(spark, scratch_dir).read("salary_quarantine").collect()
    assert (bad.name, bad.salary) == ("Bo Reyes", "TBD,\nask again")


def test_texts_survive_and_missing_differs_from_empty(spark, scratch_dir):
    with open(f"{scratch_dir}/salaries.csv", "w", encoding="utf-8", newline="") as file:
        file.write('line_id,name,salary,team\r\n7," Ann ""A"" Vale\n",,""\r\n8,\\x,"",AAA\r\n')
    rows = {r.line_id: r for r in read_line_files(spark, scratch_dir, "pay_records").collect()}
    assert (rows[7].name, rows[7].salary, rows[7].team) == (' Ann "A" Vale\n', None, "")
    assert (rows[8].name, rows[8].salary, rows[8].year) == ("\\x", "", None)
    assert rows[8].source_file == "salaries.csv"


def test_the_file_name_gives_the_season(spark, scratch_dir):
    _write(scratch_dir, "2019_stats.csv", ["Player", "year", "source_file"], ["Ann Vale", 1999, "2017_stats.csv"], ["Bo Reyes", 2019, ""])
    lines = batting_lines(read_line_files(spark, scratch_dir, "season_batting")).orderBy("line_id").collect()
    assert [(r.name_clean, r.year) for r in lines] == [("Ann Vale", 2019), ("Bo Reyes", 2019)]
    with pytest.raises(FileNotFoundError):
        read_line_files(spark, scratch_dir, "season_advanced")
