"""Careers, the identity audit and restored names. Names are made up for the test."""

from __future__ import annotations

import pytest

from panelforge.plans import players
from panelforge.plans.reference_sql import reference_query
from panelforge.sources.tables import read_line_table
from tests.compare import assert_same_rows, reference_frame

CASES = [
    (players.build_player_careers, "player_careers", ["player_id"]),
    (players.audit_match_identity, "match_identity", ["year"]),
    (players.allocate_team_payroll, "team_payroll", ["year", "team"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["medium_folder", "odd_folder"])
def test_job_matches_reference(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).toPandas(), reference_frame(folder, reference_query(sql)), key)


def test_namesakes_stay_apart_and_spellings_come_together(spark):
    batting = spark.createDataFrame(
        [(1, 2018, "Al Roe", 500, 10, 2.0), (2, 2019, "AL ROE", None, 1, None), (3, 2019, "Al Roe", 90, None, 1.0), (4, 2018, "Al Roe", 9, 0, 0.1)],
        "line_id long, year int, name_clean string, pa int, hr int, war double",
    )
    pay = spark.createDataFrame([(7, 2018, 5.0), (8, 2018, 8.0), (9, 2019, 0.0)], "line_id long, year int, salary_numeric double")
    links = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, None), (7, 10), (8, 10), (9, 10)], "line_id long, player_id long")
    found = players.player_careers(batting, pay, links, links, {2018: 100, 2019: 100, 2024: 200}).orderBy("player_id").collect()
    assert [tuple(r) for r in found] == [
        (10, "AL ROE", 2018, 2019, 2, 500, 11, 2.0, 1, 16.0),
        (11, "Al Roe", 2019, 2019, 1, 90, None, 1.0, 0, None),
    ]


def _restored(name):
    try:
        return None if name is None or name.isascii() else name.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return None


def test_only_garbled_names_are_restored(spark, small_folder):
    names = ["JosÃ© Ruiz*", "José Ruiz", "Ana", "Ä\x8c\n", "Ã", "ÃÂ©", None, "Ж Ã©", "Ã©\n"]
    pay = spark.createDataFrame([(i, 2018, n) for i, n in enumerate(names)], "line_id long, year int, name string")
    batting = spark.createDataFrame([(2018, "JOSÉ RUIZ")], "year int, name_clean string")
    found = {r.line_id: r for r in players.repaired_names(pay, batting).collect()}
    expected = {i: _restored(n) for i, n in enumerate(names) if _restored(n) is not None}
    assert found.keys() == expected.keys()
    assert (found[0].name_repaired, found[0].matched_before, found[0].matched_after) == ("José Ruiz", False, True)
    lines = read_line_table(spark, small_folder, "pay_records").select("line_id", "name").collect()
    repaired = {r.line_id for r in players.repair_misdecoded_names(spark, small_folder).collect()}
    assert repaired == {r.line_id for r in lines if _restored(r.name) is not None} and repaired


def test_lines_get_the_only_player_whose_name_fits(spark, odd_folder):
    rows = [
        ("a", 1, "José Ruiz*", 7), ("b", 1, "JOSE RUIZ", None), ("b", 2, "JosÃ© Ruiz", None), ("a", 2, "Al Roe", 8),
        ("b", 3, "al roe#", 9), ("a", 3, "Al Roe", None), ("a", 4, None, None), ("a", 5, " * ", None), ("b", 6, " ", 5), ("a", 6, "New", None),
    ]
    lines = spark.createDataFrame(rows, "source_table string, line_id long, name string, player_id long")
    assert {tuple(r) for r in players.completed_links(lines).collect()} == {
        ("b", 1, 1, 7), ("b", 2, 1, 7), ("a", 3, 2, None), ("a", 4, 0, None), ("a", 5, 0, None), ("a", 6, 0, None),
    }
    stored = players.complete_player_links(spark, odd_folder)
    assert stored.count() == stored.select("source_table", "line_id").distinct().count() > 0
