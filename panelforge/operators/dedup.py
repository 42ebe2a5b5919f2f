"""Keeping one row per key without a rank window.

`min(struct(sort keys..., payload...))` is an ordinary aggregate, so Spark
reduces every group on the map side before the shuffle; a key that holds a
third of all rows costs no more than any other. A `row_number()` window would
instead sort the whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_nulls_last(c: str) -> list[Column]:
    """Ascending sort-key columns equivalent to `c DESC NULLS LAST` for numbers."""
    return [
        F.when(F.col(c).isNull(), 1).otherwise(0).alias(f"_{c}_missing"),
        (-F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"_{c}_neg"),
    ]


def first_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per `keys`: the payload of the row that sorts first by `order`.

    `order` columns are ascending and should be non-NULL (encode direction and
    NULL placement as columns, see `desc_nulls_last`).
    """
    order_names = [f"_o{i}" for i in range(len(order))]
    ordered = [o.alias(n) for o, n in zip(order, order_names)]
    packed = F.struct(*ordered, *[F.col(p) for p in payload])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])
