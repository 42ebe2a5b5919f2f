"""Skew-safe ordering operators equal their plain-window definitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelforge.operators.dedup import first_by_order
from panelforge.operators.sequence import sequence_positions, trailing_sums


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        # One hot group with about a third of the rows, many small groups.
        g = "hot" if rng.random() < 0.35 else f"g{rng.randrange(300)}"
        rows.append((i, g, rng.randrange(8), rng.randrange(3), rng.randrange(2)))
    return spark.createDataFrame(rows, "id long, g string, season int, v int, w int")


@pytest.mark.parametrize("partitions", [1, 3, 17, 200])
def test_trailing_sums_match_window(spark, skewed, partitions):
    got = trailing_sums(
        skewed, "g", ["season", "id"], ["v", "w"], ["sv", "sw"], preceding=5, keep_cols=["id"], num_partitions=partitions
    )
    w = Window.partitionBy("g").orderBy("season", "id").rowsBetween(-5, -1)
    want = skewed.select("id", F.sum("v").over(w).alias("sv"), F.sum("w").over(w).alias("sw"))
    a = {r.id: (r.sv, r.sw) for r in got.collect()}
    b = {r.id: (r.sv, r.sw) for r in want.collect()}
    assert a == b


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_positions_match_row_number(spark, skewed, partitions):
    got = sequence_positions(skewed, ["season", "id"], ["g"], num_partitions=partitions)
    w = Window.partitionBy("g").orderBy("season", "id")
    want = skewed.select("id", (F.row_number().over(w) - 1).alias("position"))
    assert {r.id: r.position for r in got.collect()} == {r.id: r.position for r in want.collect()}
    glob = sequence_positions(skewed, ["season", "id"], num_partitions=partitions)
    ids = [r.id for r in glob.orderBy("position").collect()]
    assert ids == [r.id for r in skewed.orderBy("season", "id").collect()]


def test_first_by_order_keeps_best_row(spark):
    df = spark.createDataFrame(
        [("a", 1, None, 5), ("a", 1, 300, 7), ("a", 1, 300, 6), ("b", 2, None, 1), ("b", 2, None, 0)],
        "k string, y int, pa int, line int",
    )
    order = [F.when(F.col("pa").isNull(), 1).otherwise(0), -F.coalesce(F.col("pa"), F.lit(0)), F.col("line")]
    got = {(r.k, r.y): r.line for r in first_by_order(df, ["k", "y"], order, ["line", "pa"]).collect()}
    assert got == {("a", 1): 6, ("b", 2): 0}


def test_trailing_sums_stay_right_after_union_and_coalesce(spark):
    rows = [(f"name{i % 7}", i, i % 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "name string, at int, wins long")
    window = Window.partitionBy("name").orderBy("at").rowsBetween(-5, -1)
    wanted = {(r.name, r.at): r.s for r in df.withColumn("s", F.sum("wins").over(window)).collect()}
    sums = trailing_sums(df, "name", ["at"], ["wins"], ["s"], 5)
    for changed in (sums.coalesce(2), df.select("name", "at", F.lit(0).cast("long").alias("s")).limit(0).union(sums.select("name", "at", "s"))):
        assert {(r.name, r.at): r.s for r in changed.collect()} == wanted
