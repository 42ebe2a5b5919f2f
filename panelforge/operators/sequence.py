"""Order-dependent operators that stay balanced when one group is huge.

A plain `Window.partitionBy(group)` sends every row of a group to one task, so
a name holding a third of all rows would run in one task. These operators
instead range-partition on the full ordering key (group columns, order
columns and a unique tie-breaker), which splits even a single hot group evenly
over partitions. Work that crosses a partition boundary only needs a bounded
amount of boundary data:

* `trailing_sums` needs the last `preceding` rows of earlier partitions
  (at most `partitions * preceding` rows, collected once);
* `sequence_positions` and `running_totals` need one number per (partition, group) pair.

The range-partitioned frame is checkpointed so that every pass sees the same
partitions, also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.session import ensure_checkpoint_dir, default_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _ranged(df: DataFrame, keys: Sequence[str], num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or default_partitions(spark)
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)


def _tail_rows(preceding: int, cols: list[str]):
    def emit(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        tail = None
        for batch in batches:
            frame = batch[cols] if tail is None else pd.concat([tail, batch[cols]], ignore_index=True)
            tail = frame.iloc[-preceding:]
        if tail is None or tail.empty:
            return
        out = tail.reset_index(drop=True).copy()
        out.insert(0, "_seq", np.arange(len(out), dtype="int64"))
        out.insert(0, "_pid", np.int32(pid))
        yield out

    return emit


def _window_sums(
    preceding: int,
    group_col: str,
    value_cols: list[str],
    keep_cols: list[str],
    out_cols: list[str],
    halos: dict[int, pd.DataFrame],
):
    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carry = halos.get(pid)
        if carry is None:
            carry = pd.DataFrame({c: pd.Series(dtype="object") for c in [group_col, *value_cols]})
        for batch in batches:
            if batch.empty:
                continue
            n_carry = len(carry)
            frame = pd.concat([carry, batch[[group_col, *value_cols]]], ignore_index=True)
            groups = frame[group_col].to_numpy(dtype=object)
            size = len(frame)
            idx = np.arange(size)
            new_group = np.ones(size, dtype=bool)
            new_group[1:] = groups[1:] != groups[:-1]
            start = np.maximum.accumulate(np.where(new_group, idx, 0))
            lo = np.maximum(idx - preceding, start)
            has_prev = idx > start
            out = batch[keep_cols].reset_index(drop=True).copy()
            for value_col, out_col in zip(value_cols, out_cols):
                v = frame[value_col].to_numpy(dtype="int64")
                csum = np.concatenate([[0], np.cumsum(v)])
                sums = csum[idx] - csum[lo]
                col = pd.array(sums[n_carry:], dtype="Int64")
                col[~has_prev[n_carry:]] = pd.NA
                out[out_col] = col
            yield out
            carry = frame.iloc[-preceding:][[group_col, *value_cols]].reset_index(drop=True)

    return run


def trailing_sums(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    out_cols: Sequence[str],
    preceding: int,
    keep_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Sum each integer value column over the up to `preceding` rows just before
    each row of its group, in ascending order of `order_cols`.

    Equivalent to `sum(v).over(partitionBy(group).orderBy(order).rowsBetween(-preceding, -1))`
    (NULL for a group's first row) but balanced under skew. `group_col` and
    `order_cols` must be non-NULL and together unique; order columns are
    ascending, so callers encode descending or NULL-last keys as columns.
    """
    keys = [group_col, *order_cols]
    keep = [c for c in keep_cols if c not in keys]
    cols = list(dict.fromkeys([*keep, *keys, *value_cols]))
    ranged = _ranged(df.select(*cols), keys, num_partitions)

    tail_cols = [group_col, *value_cols]
    schema = ranged.select(*tail_cols).schema
    tail_schema = T.StructType(
        [T.StructField("_pid", T.IntegerType()), T.StructField("_seq", T.LongType()), *schema.fields]
    )
    tails = (
        ranged.mapInPandas(_tail_rows(preceding, tail_cols), tail_schema).toPandas()
        if preceding > 0
        else pd.DataFrame(columns=["_pid", "_seq", *tail_cols])
    )
    tails = tails.sort_values(["_pid", "_seq"])
    halos: dict[int, pd.DataFrame] = {}
    running = tails.iloc[0:0][tail_cols]
    n_parts = ranged.rdd.getNumPartitions()
    by_pid = {int(p): g[tail_cols] for p, g in tails.groupby("_pid")}
    for pid in range(n_parts):
        if len(running):
            halos[pid] = running.reset_index(drop=True)
        if pid in by_pid:
            running = pd.concat([running, by_pid[pid]], ignore_index=True).iloc[-preceding:]

    out_keep = [*keep, *[c for c in keys if c not in keep]]
    fields = [ranged.schema[c] for c in out_keep] + [T.StructField(c, T.LongType()) for c in out_cols]
    sums = ranged.mapInPandas(
        _window_sums(preceding, group_col, list(value_cols), out_keep, list(out_cols), halos),
        T.StructType(fields),
    )
    # The sums depend on the present partitions, which a later union or coalesce changes.
    return sums.checkpoint(eager=True)


def sequence_positions(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    group_cols: Sequence[str] = (),
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """0-based position of each row within its group under `order_cols`.

    The ordering should be total (include a unique tie-breaker) when positions
    must be reproducible per row; for quantiles ties are harmless. No group is
    ever gathered into one task: rows are range-partitioned on the whole key,
    positions are local indexes plus per-(partition, group) offsets.
    """
    keys: list[str | Column] = [*group_cols, *order_cols]
    ranged = _ranged(df, keys, num_partitions)
    mid = F.monotonically_increasing_id()
    indexed = ranged.withColumn("_mid", mid).withColumns(
        {
            "_pid": F.shiftright("_mid", _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    part_keys = ["_pid", *group_cols]
    counts = indexed.groupBy(*part_keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    joined = indexed.join(offsets, on=part_keys, how="inner")
    return joined.withColumn(
        position_col, (F.col("_local") - F.col("_first") + F.col("_offset")).cast("bigint")
    ).drop("_mid", "_pid", "_local", "_first", "_offset")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    total_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """The sum of `value_col` up to and including each row of its group.

    `group_cols` and `order_cols` must be unique together, and groups non-NULL. No task
    gets more of a group than one range partition holds.
    """
    groups = list(group_cols)
    ranged = _ranged(df, [*groups, *order_cols], num_partitions).withColumn("_pid", F.spark_partition_id())
    local = Window.partitionBy("_pid", *groups).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_pid", *groups).agg(F.sum(value_col).alias("_held"))
    offsets = parts.withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0))).drop("_held")
    return (
        ranged.withColumn(total_col, F.sum(value_col).over(local))
        .join(offsets, ["_pid", *groups])
        .withColumn(total_col, F.col(total_col) + F.col("_before"))
        .drop("_pid", "_before")
    )
