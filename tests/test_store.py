"""Stored tables are replaced as a whole, whoever reads or writes them meanwhile."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from panelforge.sources.store import TableStore, files_version


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_readers_keep_their_version_and_a_stopped_write_changes_nothing(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    before = store.replace(spark.createDataFrame([(1, 2017), (2, 2018)], "v int, year int"), "t", ["year"], "a")
    store.write(spark.createDataFrame([(3, 2019)], "v int, year int"), "t", ["year"], "b")
    assert _rows(before) == [(1, 2017), (2, 2018)] and _rows(store.read("t")) == [(3, 2019)]
    assert store.source("t") == "b"
    broken = spark.range(10).select(F.raise_error(F.lit("stopped")).cast("int").alias("v"), F.lit(1).alias("year"))
    with pytest.raises(Exception, match="stopped"):
        store.write(broken, "t", ["year"])
    with open(f"{scratch_dir}/t/_record-000000000003", "w") as file:
        file.write('{"schema": ')  # a record whose writer was stopped
    assert _rows(store.read("t")) == [(3, 2019)]
    store.write(spark.createDataFrame([], "v int, year int"), "t", ["year"])
    assert _rows(store.read("t")) == [] and store.read("t").columns == ["v", "year"]
    assert not store.exists("other")


def test_partitions_are_replaced_emptied_and_kept(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write(spark.createDataFrame([(1, 2017), (2, 2018), (3, 2019)], "v int, year int"), "t", ["year"])
    store.replace_partitions(spark.createDataFrame([(9, 2018)], "v int, year int"), "t", ["year"])
    assert _rows(store.read("t")) == [(1, 2017), (3, 2019), (9, 2018)]
    store.replace_partitions(spark.createDataFrame([(8, 2017)], "v int, year int"), "t", ["year"], [2017, 2018])
    assert _rows(store.read("t")) == [(3, 2019), (8, 2017)]


def test_writers_at_the_same_time_lose_nothing(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)

    def add(year):
        store.replace_partitions(spark.createDataFrame([(year, year)], "v int, year int"), "t", ["year"])

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(add, range(12)))
    assert _rows(store.read("t")) == [(y, y) for y in range(12)]


def test_version_of_source_files_changes_with_them(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/a.parquet")
    first = files_version(spark, scratch_dir, ["a"])
    assert first == files_version(spark, scratch_dir, ["a"])
    spark.range(3).write.mode("append").parquet(f"{scratch_dir}/a.parquet")
    assert first != files_version(spark, scratch_dir, ["a"])
