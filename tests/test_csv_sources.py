"""Per-season CSV exports: header drift, Latin-1, missing seasons and tokens."""

from __future__ import annotations

import pytest

from panelforge.sources import csv_files


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_period_files_align_by_name_and_skip_absent_seasons(spark, scratch_dir):
    # Made-up exports whose headers drift between seasons.
    _write(f"{scratch_dir}/2018_stats.csv", "Rk,Player,Age,PA,Year\n1,Ann Vale*,27,600,1999\n")
    _write(f"{scratch_dir}/2019_stats.csv", "Rk,Player,PA,Age,Pos\n2, Bo Reyes#\t,90,25,2\n")
    df = csv_files.read_batting_pages(spark, scratch_dir, [2017, 2018, 2019])
    rows = {r.Name_Clean: r for r in df.collect()}
    assert set(rows) == {"Ann Vale", "Bo Reyes"}
    assert rows["Ann Vale"].Year == 2018 and rows["Ann Vale"].PA == 600 and rows["Ann Vale"].Pos is None
    assert rows["Bo Reyes"].Year == 2019 and rows["Bo Reyes"].Age == 25 and rows["Bo Reyes"].Pos == "2"


def test_no_season_file_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        csv_files.read_batting_pages(spark, scratch_dir, [2017])


def test_ranked_export_without_name_header(spark, scratch_dir):
    _write(f"{scratch_dir}/fg_stats_2021.csv", "#,Team,wRC+\n12 Bo Reyes*,CCC,NA\n")
    df = csv_files.read_advanced_exports(spark, scratch_dir, [2021])
    row = df.collect()[0]
    assert row.Name_Clean == "Bo Reyes" and row["wRC+"] is None and row.Year == 2021


def test_latin1_salary_list(spark, scratch_dir):
    _write(f"{scratch_dir}/salaries.csv", 'Name,Year,Salary\nCy Nuñez,2021,"$900,000"\nDi Park,2021,$0\n', "latin-1")
    rows = {r.Name_Clean: r for r in csv_files.read_salary_csv(spark, f"{scratch_dir}/salaries.csv").collect()}
    assert rows["Cy Nuñez"].Salary_Numeric == 900000.0 and rows["Di Park"].Salary_Numeric == 0.0


def test_repeated_header_keeps_bare_first_name(spark, scratch_dir):
    _write(f"{scratch_dir}/2022_stats.csv", "Player,W,W,PA\nAnn Vale,1,2,3\n")
    df = csv_files.read_batting_pages(spark, scratch_dir, [2022])
    assert "W" in df.columns and "W.1" in df.columns
    row = df.collect()[0]
    assert (row["W"], row["W.1"]) == ("1", "2")
