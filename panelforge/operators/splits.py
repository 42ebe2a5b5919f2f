"""Train/test assignment that is exact in size and independent of layout.

Both splits need each row's position in a total order. Positions come from
`sequence_positions`, which never gathers the table into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.sequence import sequence_positions


def expanding_folds(
    df: DataFrame, order_cols: Sequence[str], n_folds: int = 5, position_col: str = "position"
) -> DataFrame:
    """Rows with their (fold, role) for expanding time-ordered folds.

    With n rows and t = n // (n_folds + 1), fold i (1..n_folds) tests positions
    n-(n_folds+1-i)t .. n-(n_folds-i)t-1 and trains on all earlier positions;
    later positions are absent from that fold. `order_cols` must be unique.
    """
    n = df.count()
    t = n // (n_folds + 1)
    positioned = sequence_positions(df, list(order_cols), position_col=position_col)
    p = F.col(position_col)
    roles = []
    for i in range(1, n_folds + 1):
        start = n - (n_folds + 1 - i) * t
        end = n - (n_folds - i) * t - 1
        role = F.when(p < start, "train").when((p >= start) & (p <= end), "test")
        roles.append(F.struct(F.lit(i).alias("fold"), role.alias("role")))
    picked = F.filter(F.array(*roles), lambda x: x["role"].isNotNull())
    return positioned.select("*", F.inline(picked))


def fold_sizes(n: int, n_folds: int = 5) -> list[tuple[int, int, int]]:
    """(fold, n_train, n_test) of `expanding_folds` for n rows."""
    t = n // (n_folds + 1)
    return [(i, n - (n_folds + 1 - i) * t, t) for i in range(1, n_folds + 1)]


def seeded_holdout(
    df: DataFrame, key_cols: Sequence[str], test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Mark exactly ceil(test_fraction * n) rows as test, chosen by a hash of
    the seed and the row key, so the choice does not depend on row order,
    partitioning or the run."""
    n = df.count()
    n_test = math.ceil(test_fraction * n)
    ticket = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    ranked = sequence_positions(
        df.withColumn("_ticket", ticket), ["_ticket", *key_cols], position_col="_draw"
    )
    return ranked.withColumn("is_test", F.col("_draw") < F.lit(n_test)).drop("_ticket", "_draw")
