"""Bringing stored tables up to date after late or new lines arrive.

Both jobs are safe to rerun: the rows they write are recomputed from the
sources, the partitions they replace are swapped as a whole, and the load time
they have caught up to is recorded only after the data is committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.plans.loading import bad_salaries, pay_records
from panelforge.plans.panel import (
    Sources,
    TEMPORAL_COLUMNS,
    matched_seasons,
    season_floor_map,
    temporal_panel,
)
from panelforge.sources.store import TableStore

MERGED_PAY = "pay_records_merged"
MERGED_PAY_COLUMNS = ("line_id", "year", "source_file", "name_clean", "salary_numeric")
PANEL = "panel_temporal"


def _batch_tag(since: dt.datetime, until: dt.datetime) -> str:
    return f"{since:%Y%m%dT%H%M%S%f}-{until:%Y%m%dT%H%M%S%f}"


def latest_load(df: DataFrame) -> dt.datetime | None:
    return df.agg(F.max("loaded_at")).collect()[0][0]


def _latest_of(sources: Sources) -> dt.datetime | None:
    times = [lines.select("loaded_at") for lines in (sources.batting, sources.advanced, sources.salary)]
    return latest_load(times[0].union(times[1]).union(times[2]))


def store_pay_records(store: TableStore, pay_raw: DataFrame, through: dt.datetime) -> None:
    """Initial state: readable salary lines loaded at or before `through`."""
    lines = pay_records(pay_raw.where(F.col("loaded_at") <= F.lit(through)))
    store.replace(lines.withColumn("batch", F.lit("initial")), MERGED_PAY, ["batch"])
    bad = bad_salaries(pay_raw.where(F.col("loaded_at") <= F.lit(through)))
    store.replace(bad.withColumn("batch", F.lit("initial")), "salary_quarantine_merged", ["batch"])
    store.write_state(MERGED_PAY, {"loaded_through": through.isoformat()})


def merge_pay_records(store: TableStore, pay_raw: DataFrame) -> DataFrame:
    """Insert salary lines loaded after the recorded load time, keyed by
    `line_id`; known line ids are left unchanged and unreadable lines go to
    the quarantine table. Returns the merged table."""
    state = store.read_state(MERGED_PAY)
    since = dt.datetime.fromisoformat(state["loaded_through"])
    fresh = pay_raw.where(F.col("loaded_at") > F.lit(since))
    until = latest_load(fresh)
    if until is not None:
        tag = _batch_tag(since, until)
        fresh = fresh.where(F.col("loaded_at") <= F.lit(until))
        known = store.read(MERGED_PAY).where(F.col("batch") != tag).select("line_id")
        inserts = pay_records(fresh).join(known, "line_id", "left_anti").withColumn("batch", F.lit(tag))
        store.replace_partitions(inserts, MERGED_PAY, ["batch"])
        store.replace_partitions(bad_salaries(fresh).withColumn("batch", F.lit(tag)), "salary_quarantine_merged", ["batch"])
        store.write_state(MERGED_PAY, {"loaded_through": until.isoformat()})
    return store.read(MERGED_PAY).select(*MERGED_PAY_COLUMNS)


def store_panel(store: TableStore, sources: Sources) -> None:
    """Initial state: the temporal panel of the given sources."""
    panel = temporal_panel(matched_seasons(sources), season_floor_map(sources.floors))
    store.replace(panel, PANEL, ["year"])


def affected_seasons(sources: Sources, since: dt.datetime) -> list[int]:
    """Seasons whose panel rows can change because of lines loaded after
    `since`: the seasons of those lines, plus later seasons of every name with
    a late batting line (its award history shifts)."""
    late = F.col("loaded_at") > F.lit(since)
    direct = (
        sources.batting.where(late).select("year")
        .unionByName(sources.advanced.where(late).select("year"))
        .unionByName(sources.salary.where(late).select("year"))
    )
    first_late = (
        sources.batting.where(late & F.col("name_clean").isNotNull())
        .groupBy("name_clean").agg(F.min("year").alias("_from"))
    )
    later = sources.batting.join(first_late, "name_clean").where(F.col("year") > F.col("_from")).select("year")
    rows = direct.unionByName(later).where(F.col("year").isNotNull()).distinct().collect()
    return sorted(int(r.year) for r in rows)


def refresh_panel(store: TableStore, sources: Sources, since: dt.datetime) -> list[int]:
    """Recompute the panel rows of affected seasons from all lines and swap
    those season partitions; an affected season left with no rows is emptied,
    and other seasons keep their stored rows."""
    until = _latest_of(sources)
    seasons = affected_seasons(sources, since)
    if seasons:
        floors = season_floor_map(sources.floors)
        panel = temporal_panel(matched_seasons(sources), floors).where(F.col("year").isin(seasons))
        store.replace_partitions(panel, PANEL, ["year"], seasons)
    if until is not None:
        store.write_state(PANEL, {"loaded_through": max(until, since).isoformat()})
    return seasons


def stored_panel(store: TableStore) -> DataFrame:
    return store.read(PANEL).select(*TEMPORAL_COLUMNS)


def refresh_changed_seasons(spark: SparkSession, store: TableStore, sources: Sources) -> DataFrame:
    """Catch the stored panel up from its recorded load time. A panel without one, such as
    one that was just built, is stored anew and gets one."""
    state = store.read_state(PANEL)
    if state is None:
        store_panel(store, sources)
        refresh_panel(store, sources, _latest_of(sources))
    else:
        refresh_panel(store, sources, dt.datetime.fromisoformat(state["loaded_through"]))
    return stored_panel(store)
