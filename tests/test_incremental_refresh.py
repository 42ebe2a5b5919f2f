"""Refreshing a stored panel after late lines: same rows as a full rebuild,
including a season that is left with no rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelforge.plans.panel import Sources, loaded_through, matched_seasons, season_floor_map, temporal_panel
from panelforge.sources.store import TableStore
from panelforge.streaming import incremental
from tests.compare import assert_same_rows

KEY = ["name_clean", "year"]


def _cut(sources: Sources):
    return sources.batting.agg(F.percentile_approx("loaded_at", 0.8).alias("t")).collect()[0]["t"]


def _full(sources: Sources):
    return temporal_panel(matched_seasons(sources), season_floor_map(sources.floors))


def _stored(store: TableStore):
    return incremental.stored_panel(store).toPandas()


def test_refresh_equals_full_rebuild(spark, small_folder, scratch_dir):
    sources = Sources.read(spark, small_folder)
    cut = _cut(sources)
    store = TableStore(spark, f"{scratch_dir}/store")
    incremental.store_panel(store, loaded_through(sources, cut))
    seasons = incremental.refresh_panel(store, sources, cut)
    assert seasons
    assert_same_rows(_stored(store), _full(sources).toPandas(), KEY)


def test_refresh_empties_a_season_left_without_rows(spark, small_folder, scratch_dir):
    sources = Sources.read(spark, small_folder)
    cut = _cut(sources)
    store = TableStore(spark, f"{scratch_dir}/store")
    incremental.store_panel(store, loaded_through(sources, cut))
    before = _stored(store)
    affected = incremental.affected_seasons(sources, cut)
    emptied = max(y for y in affected if (before["year"] == y).any())

    # A floor above every salary leaves the season with no panel rows.
    raised = sources.floors.withColumn(
        "min_salary",
        F.when(F.col("year") == emptied, F.lit(10**12).cast(sources.floors.schema["min_salary"].dataType))
        .otherwise(F.col("min_salary")),
    )
    changed = Sources(sources.batting, sources.advanced, sources.salary, raised)
    incremental.refresh_panel(store, changed, cut)

    after = _stored(store)
    assert not (after["year"] == emptied).any()
    assert_same_rows(after, _full(changed).toPandas(), KEY)
