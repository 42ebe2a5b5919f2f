"""Distribution and association statistics as distributed aggregates.

* Exact quantiles count the distinct values first, which reduces frequent ones before
  any row moves, and then pick by running totals over a range-partitioned sort, so no
  group's values are ever held by one task; approximate ones use `percentile_approx`.
* Histograms, densities and correlations work on columns side by side. A first aggregate
  gives each column's range or mean, and its one row of scalars goes into the expressions
  of the second pass. No row is made per value and column pair or point.
* Only fixed-size results reach the driver: one row of scalars, or a p x p Gram matrix.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.sequence import running_totals

NUMERIC_TYPES = ("int", "bigint", "double", "smallint", "tinyint", "float")


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns typed int, bigint or double, in schema order."""
    return [name for name, kind in df.dtypes if kind in NUMERIC_TYPES]


def column_kinds(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and whether it is numeric."""
    spark = df.sparkSession
    rows = [(i, name, kind in NUMERIC_TYPES) for i, (name, kind) in enumerate(df.dtypes, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, is_numeric boolean")


def unpivot_values(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = (), name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form `(id..., name, value)` with values cast to double."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
    return df.select(*id_cols, F.inline(pairs))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """`(column_name, null_count)` for each column, from one aggregate."""
    cols = list(columns or df.columns)
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias("null_count")) for i, c in enumerate(cols)])
    return row.select(F.inline(pairs))


def top_ranked(df: DataFrame, order: Sequence[Column], n: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1.. by `order`, keeping the first `n`.

    With `n`, the top rows are taken with `orderBy().limit(n)` (each partition
    keeps only its own first n) before ranking, so no task sees more than n
    rows per partition. Without `n` the input must be a small result, such as
    one row per column, feature or group."""
    if n is not None:
        df = df.orderBy(*order).limit(n)
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def exact_quantiles(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Mapping[str, float],
    count_col: str | None = None,
) -> DataFrame:
    """Linear-interpolation quantiles at position p(n-1) of each group's sorted
    non-NULL values: one row per group with one column per entry of `probs`.
    `count_col` says how often a row's value counts, where that is not once."""
    groups = list(group_cols)
    held = F.sum(count_col) if count_col else F.count(F.lit(1))
    distinct = long_df.where(F.col(value_col).isNotNull()).groupBy(*groups, value_col).agg(held.alias("_c"))
    totals = running_totals(distinct, groups, [value_col], "_c", "_upto")
    sizes = totals.groupBy(*groups).agg(F.sum("_c").alias("_n"))

    def at(position: Column) -> Column:
        inside = (F.col("_upto") - F.col("_c") <= position) & (position < F.col("_upto"))
        return F.max(F.when(inside, F.col(value_col)))

    places = {name: F.lit(float(p)) * (F.col("_n") - 1) for name, p in probs.items()}
    found = totals.join(sizes, groups).groupBy(*groups, "_n").agg(
        *[at(F.floor(place)).alias(f"_lo_{name}") for name, place in places.items()],
        *[at(F.ceil(place)).alias(f"_hi_{name}") for name, place in places.items()],
    )
    return found.select(
        *groups,
        *[
            (F.col(f"_lo_{name}") + (place - F.floor(place)) * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name)
            for name, place in places.items()
        ],
    )


def approx_quantiles(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Quantiles from `percentile_approx` (rank error at most n / accuracy)."""
    values = long_df.where(F.col(value_col).isNotNull())
    ps = [float(p) for p in probs.values()]
    agg = values.groupBy(*group_cols).agg(F.percentile_approx(value_col, ps, accuracy).alias("_qs"))
    return agg.select(*group_cols, *[F.col("_qs")[i].alias(k) for i, k in enumerate(probs)])


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe_columns(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """count, mean, std (n-1), min, quartiles and max of each column's non-NULL values."""
    spark = df.sparkSession
    long = unpivot_values(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quantiles = (exact_quantiles if exact else approx_quantiles)(long, ["column_name"], "value", QUARTILES)
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(moments, "column_name", "left").join(quantiles, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def group_medians(df: DataFrame, group_col: str, value_col: str, exact: bool = True) -> DataFrame:
    """Median of `value_col` per non-NULL group value, with the group's row count."""
    rows = df.where(F.col(group_col).isNotNull())
    medians = (exact_quantiles if exact else approx_quantiles)(rows, [group_col], value_col, {"median": 0.5})
    counts = rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(medians, group_col, "left")


def box_summary(df: DataFrame, group_col: str, value_col: str, exact: bool = True) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group value."""
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    rows = df.where(F.col(group_col).isNotNull() & F.col(value_col).isNotNull()).select(
        F.col(group_col).cast("string").alias("grp"), F.col(value_col).alias("v")
    )
    values = rows.groupBy("grp", "v").agg(F.count(F.lit(1)).alias("_c"))
    quart = exact_quantiles(values, ["grp"], "v", probs, "_c") if exact else approx_quantiles(rows, ["grp"], "v", probs)
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    held = values.join(quart, "grp")
    whiskers = held.groupBy("grp").agg(
        F.min(F.when(F.col("v") >= F.col("q1") - reach, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("q3") + reach, F.col("v"))).alias("whisker_high"),
        # Whiskers end at values, so whatever lies beyond them lies beyond the fences.
        F.coalesce(
            F.sum(F.when((F.col("v") < F.col("q1") - reach) | (F.col("v") > F.col("q3") + reach), F.col("_c"))), F.lit(0)
        ).alias("outliers"),
        F.sum("_c").alias("rows"),
    )
    return quart.join(whiskers, "grp").select(
        "grp", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("bigint"), F.col("rows").cast("bigint"),
    )


def column_histograms(df: DataFrame, columns: Mapping[str, Column], bins: int) -> DataFrame:
    """Equal-width bins over [min, max] of each named column; the last bin holds max and
    every bin is returned, empty ones with 0 rows. A column without values has no bins."""
    named = df.select(*[c.cast("double").alias(f"_{i}") for i, c in enumerate(columns.values())])
    ends = named.agg(*[end(c).alias(f"{end.__name__}{c}") for c in named.columns for end in (F.min, F.max)]).first()
    every, binned = [], []
    for i, name in enumerate(columns):
        low, high = ends[f"min_{i}"], ends[f"max_{i}"]
        if low is None:
            continue
        width = (high - low) / bins
        every += [(name, b, low + (b - 1) * width, low + b * width) for b in range(1, bins + 1)]
        place = F.floor((F.col(f"_{i}") - low) / width) + 1 if width else F.lit(1)
        place = F.when(F.col(f"_{i}").isNotNull(), F.least(place, F.lit(bins)).cast("int"))
        binned.append(F.struct(F.lit(name).alias("column_name"), place.alias("bin")))
    spark, schema = df.sparkSession, "column_name string, bin int, lower double, upper double"
    if not every:
        return spark.createDataFrame([], f"{schema}, rows long")
    counts = named.select(F.inline(F.array(*binned))).groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    found = spark.createDataFrame(every, schema).join(counts, ["column_name", "bin"], "left")
    return found.withColumn("rows", F.coalesce("rows", F.lit(0).cast("long")))


def column_densities(df: DataFrame, columns: Mapping[str, Column], points: int = 200, scale_bins: int = 50) -> DataFrame:
    """Gaussian kernel density of each named column at `points` evenly spaced points from
    min to max, with bandwidth s * n^(-1/5), scaled to the counts of a `scale_bins`
    histogram. NULL and NaN are left out; a column with fewer than two values or without
    spread has no rows. Each task adds up its own values and sends one sum per point."""
    named = df.select(*[F.nanvl(c.cast("double"), F.lit(None).cast("double")).alias(f"_{i}") for i, c in enumerate(columns.values())])
    kinds = {"n": F.count, "s": F.stddev_samp, "lo": F.min, "hi": F.max}
    row = named.agg(*[kind(c).alias(f"{k}{c}") for c in named.columns for k, kind in kinds.items()]).first()
    grids, table = {}, []
    for i, name in enumerate(columns):
        n, s, low, high = (row[f"{k}_{i}"] for k in kinds)
        if n >= 2 and s and s > 0:
            bandwidth = s * n ** (-1.0 / 5.0)
            at = low + np.arange(points) * ((high - low) / (points - 1))
            grids[i] = at / bandwidth, bandwidth
            scale = (high - low) / scale_bins / bandwidth / math.sqrt(2.0 * math.pi)
            table += [(i, k, name, float(x), scale) for k, x in enumerate(at)]
    spark = df.sparkSession
    if not table:
        return spark.createDataFrame([], "column_name string, point int, x double, density double")

    def add_up(batches):
        sums = {i: np.zeros(points) for i in grids}
        for batch in batches:
            for i, (at, bandwidth) in grids.items():
                values = batch.column(i).drop_null().to_numpy(zero_copy_only=False) / bandwidth
                for start in range(0, len(values), 1024):
                    sums[i] += np.exp(-0.5 * (at[:, None] - values[None, start : start + 1024]) ** 2).sum(axis=1)
        for i, total in sums.items():
            places = [pa.array(np.full(points, i, np.int32)), pa.array(np.arange(points, dtype=np.int32)), pa.array(total)]
            yield pa.RecordBatch.from_arrays(places, ["place", "point", "part"])

    totals = named.mapInArrow(add_up, "place int, point int, part double").groupBy("place", "point").agg(F.sum("part").alias("_sum"))
    found = spark.createDataFrame(table, "place int, point int, column_name string, x double, _scale double")
    return found.join(totals, ["place", "point"]).select(
        "column_name", "point", "x", (F.col("_sum") * F.col("_scale")).alias("density")
    )


def _cross_products(means: np.ndarray):
    """Sums over the rows of a task for each pair of columns, where both have a value."""

    def add_up(batches):
        total = None
        for batch in batches:
            known = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            values = np.column_stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns])
            values = np.where(known > 0, values - means, 0.0)
            part = np.stack([known.T @ known, values.T @ known, (values**2).T @ known, values.T @ values])
            total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(means))
            n, sums, squares, products = total
            columns = [i, j, n[i, j], sums[i, j], sums[j, i], squares[i, j], squares[j, i], products[i, j]]
            names = ["i", "j", "n", "sa", "sb", "saa", "sbb", "sab"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return add_up


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered column pair over rows where both are present;
    NULL with fewer than two rows or a constant column.

    Columns are centred on their means, then each task multiplies its rows as small
    matrices and sends one row per pair."""
    cols = list(columns)
    spark = df.sparkSession
    values = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)])
    means = values.agg(*[F.avg(c) for c in values.columns]).first() if cols else []
    add_up = _cross_products(np.array([m or 0.0 for m in means]))
    parts = values.mapInArrow(add_up, "i long, j long, n double, sa double, sb double, saa double, sbb double, sab double")
    sums = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in parts.columns[2:]])

    def spread(total: str, squares: str) -> Column:
        left = F.col(squares) - F.col(total) * F.col(total) / F.col("n")
        return F.when(left > 1e-12 * F.col(squares), left)  # less is the rounding of equal values

    shared = F.col("sab") - F.col("sa") * F.col("sb") / F.col("n")
    r = F.when(F.col("n") >= 2, shared / F.sqrt(spread("sa", "saa")) / F.sqrt(spread("sb", "sbb")))
    names = spark.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i],
        "i long, j long, col_a string, col_b string",
    )
    upper = names.join(sums.where("n > 0").select("i", "j", r.alias("r"), "n"), ["i", "j"], "left").select(
        "col_a", "col_b", "r", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pairs")
    )
    lower = upper.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r", "pairs"
    )
    return upper.unionByName(lower)


def gram_matrix(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, int]:
    """X'X of complete rows (a p x p matrix) and the number of rows used."""
    cols = list(columns)
    complete = df.na.drop("any", subset=cols)
    sums = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            sums.append(F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"g_{a}__{b}"))
    row = complete.agg(F.count(F.lit(1)).alias("_n"), *sums).collect()[0]
    p = len(cols)
    g = np.zeros((p, p))
    for i, a in enumerate(cols):
        for j in range(i, p):
            v = row[f"g_{a}__{cols[j]}"] or 0.0
            g[i, j] = g[j, i] = v
    return g, int(row["_n"])


def uncentred_vif(gram: np.ndarray, tol: float = 1e-12) -> np.ndarray:
    """VIF of each column regressed on the others through the origin:
    sum x_i^2 / SSE_i, +inf when SSE_i vanishes."""
    p = gram.shape[0]
    out = np.empty(p)
    for i in range(p):
        others = [j for j in range(p) if j != i]
        gii = gram[i, i]
        if not others:
            out[i] = 1.0
            continue
        sub = gram[np.ix_(others, others)]
        rhs = gram[others, i]
        coef, *_ = np.linalg.lstsq(sub, rhs, rcond=None)
        sse = gii - rhs @ coef
        out[i] = math.inf if gii <= 0 or sse <= tol * max(gii, 1.0) else gii / sse
    return out


def simple_regressions(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Least-squares line of `target` on each feature, with r^2 and the
    classical standard errors; NULL statistics when n < 3 or Sxx = 0."""
    long = df.select(
        F.col(target).cast("double").alias("_y"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("_x")) for f in features])),
    ).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    agg = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_x").alias("_mx"),
        F.avg("_y").alias("_my"),
        (F.var_pop("_x") * F.count(F.lit(1))).alias("_sxx"),
        (F.var_pop("_y") * F.count(F.lit(1))).alias("_syy"),
        (F.covar_pop("_x", "_y") * F.count(F.lit(1))).alias("_sxy"),
    )
    ok = (F.col("n") >= 3) & (F.col("_sxx") > 0)
    slope = F.col("_sxy") / F.col("_sxx")
    sse = F.greatest(F.col("_syy") - slope * F.col("_sxy"), F.lit(0.0))
    mse = sse / (F.col("n") - 2)
    spark = df.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(agg, "feature", "left")
    return out.select(
        "feature",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok, F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx") * F.col("_syy"))).alias("r2"),
        F.when(ok, F.sqrt(mse / F.col("_sxx"))).alias("slope_se"),
        F.when(ok, F.sqrt(mse * (1.0 / F.col("n") + F.col("_mx") * F.col("_mx") / F.col("_sxx")))).alias("intercept_se"),
    )
