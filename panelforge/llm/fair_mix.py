"""Mix document sources to target weights by weighted fair queueing.

Every source gets a share of the word budget. Its documents are shuffled and
each gets a virtual finish time: the source's words up to and including the
document, divided by the source's share. A source that must give more words
than it has goes round again, so a document can be taken several times. All
sources progress at the same virtual speed, so sorting by finish time and
stopping at the budget gives every source its share, at any prefix of the mix.

The targets add up to the budget, or to all that may be taken. Either way the budget
is spent at virtual time 1. A document that this time falls into is taken if at least
half of its words come before it, which leaves every source as near to its target as
whole documents in this order allow.

Running totals never gather a source in one task: the shuffle order is cut into
slices of a few thousand documents, and only one row per slice is summed in
sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.staging import read_table, staged

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_PASSES = 2
ROWS_PER_SLICE = 4096
_HASH_RANGE = float(2**64)


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """One row per source: `source`, `source_rank`, `source_size` and `target`.

    `sizes` has `source` and `size`. Sources in code point order, NULL last,
    take the weights in turn. A target is limited to `max_passes` times the
    source's size; what a limited source cannot use is shared among the others.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("_limit_ratio", "source_rank")
    everything = Window.partitionBy()
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_rank") - 1) % len(weights) + 1
    )
    # With sources sorted by limit / weight, the common level of the unlimited
    # ones is the highest level reached while limited sources are set aside.
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        per_source.withColumn("source_rank", F.row_number().over(by_name))
        .withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * float(max_passes))
        .withColumn("_limit_ratio", F.col("_limit") / F.col("_weight"))
        .withColumn("_budget", F.sum("source_size").over(everything) * float(budget_share))
        .withColumn(
            "_level",
            (F.col("_budget") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
            / F.sum("_weight").over(onwards),
        )
        .withColumn("_level", F.max("_level").over(everything))
        .select(
            "source",
            "source_rank",
            "source_size",
            F.least(F.col("_limit"), F.col("_level") * F.col("_weight")).alias("target"),
        )
    )


class FairMix:
    """The schedule of a mix, worked out from a narrow table of sizes.

    `sizes` has `doc_id`, `source` and `size` (words); it is read several times,
    so pass a stored table. Rows without an id or source and repeated rows are
    ordinary documents; a document without words is never taken, so a source without
    words has target 0 and no finish times.
    """

    def __init__(
        self,
        sizes: DataFrame,
        weights: Sequence[float] = WEIGHTS,
        budget_share: float = BUDGET_SHARE,
        max_passes: int = MAX_PASSES,
        seed: int = 17,
    ):
        self.max_passes = max_passes
        self._seed = seed
        self._slices = max(1, -(-sizes.count() // ROWS_PER_SLICE))
        self.targets = staged(source_targets(sizes, weights, budget_share, max_passes))
        per_slice = self._shuffled(sizes).groupBy("source_rank", "_slice").agg(F.sum("size").alias("_n"))
        earlier = Window.partitionBy("source_rank").orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        self._starts = staged(
            per_slice.select(
                "source_rank", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
            )
        )

    def _shuffled(self, rows: DataFrame) -> DataFrame:
        """Rows with their source's target and a slice of the shuffled order."""
        targets = self.targets.withColumnRenamed("source", "_source")
        order = F.xxhash64(F.col("doc_id"), F.col("size"), F.lit(self._seed))
        return (
            rows.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .drop("_source")
            .withColumn("_order", order)
            .withColumn(
                "_slice",
                F.floor((F.col("_order") / F.lit(_HASH_RANGE) + 0.5) * self._slices).cast("int"),
            )
        )

    def _finish_times(self, rows: DataFrame) -> DataFrame:
        """Rows with `_reached`: the source's words up to and including the row."""
        within = (
            Window.partitionBy("source_rank", "_slice")
            .orderBy("_order", "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            self._shuffled(rows)
            .withColumn("_reached", F.sum("size").over(within))
            .join(self._starts, ["source_rank", "_slice"])
            .withColumn("_reached", F.col("_reached") + F.col("_start"))
        )

    def _time(self, words: Column, turn: int) -> Column:
        """The virtual time at which a source has given so many words in this turn."""
        return F.try_divide(words + F.lit(turn) * F.col("source_size"), F.col("target"))

    def schedule(self, rows: DataFrame) -> DataFrame:
        """`rows` (with `doc_id`, `source`, `size`) plus `source_size`, `target`,
        `finish` (first virtual finish time) and `copies` (times taken)."""
        middle = F.col("_reached") - F.col("size") / 2
        copies = sum(
            (F.when(self._time(middle, turn) <= 1, 1).otherwise(0) for turn in range(self.max_passes)), F.lit(0)
        )
        return (
            self._finish_times(rows)
            .withColumn("finish", self._time(F.col("_reached"), 0))
            .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
            .drop("_order", "_slice", "_reached", "_start", "source_rank")
        )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of `docs` as often as they are taken, range-sorted
    by virtual finish time. `settings` are those of `FairMix`."""
    sized = docs.withColumn("_size", word_count("text"))
    sizes = staged(sized.select("doc_id", "source", F.col("_size").alias("size")))
    payload = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), payload.alias("_row"))
    mix = FairMix(sizes, **settings)
    times = (F.col("finish") + F.col("_turn") * F.col("source_size") / F.col("target")).alias("_time")
    return (
        mix.schedule(rows)
        .where("copies > 0")
        .withColumn("_turn", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .select("_row", times, "doc_id")
        .sort("_time", "doc_id")
        .select("_row.*")
    )


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the `documents` table: its size in words, its source's size
    and word target, and the words the mix takes from it (repeats counted)."""
    docs = read_table(spark, folder, "documents")
    sizes = staged(docs.select("doc_id", "source", word_count("text").alias("size")))
    return FairMix(sizes).schedule(sizes).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).cast("bigint").alias("taken"),
        "source",
        "finish",
    )
