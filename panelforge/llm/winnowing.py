"""Document fingerprints by winnowing.

A text becomes a sequence of hashes, one for each run of five consecutive
words. From every window of consecutive hashes the smallest is selected, the
rightmost one on ties, and kept with its position. Two texts that share a
passage of at least `GRAM_WORDS + WINDOW - 1` words therefore always share a
selected hash, wherever the passage stands, while most hashes are never stored.

Everything here is built from SQL functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.staging import read_table
from panelforge.session import default_partitions

GRAM_WORDS = 5
WINDOW = 16  # a power of two

# A mark is one number: 39 bits of hash above 24 bits of reversed position, so
# the smallest number is the smallest hash and, on ties, the rightmost one.
_POSITION_BITS = 24
_LAST_POSITION = (1 << _POSITION_BITS) - 1
_HASH_MASK = (1 << 63) - 1 - _LAST_POSITION


def let(value: Column, use) -> Column:
    """`use(value)` with `value` computed once per row, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """Runs of characters other than white space; none for NULL."""
    parts = F.split(F.coalesce(text, F.lit("")), r"\s+")
    return F.filter(parts, lambda word: word != "")


def _gram_hashes(words: Column, gram: int) -> Column:
    """A hash per run of `gram` words; one for all words if there are fewer."""

    def of(hashes: Column) -> Column:
        grams = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - gram),
            lambda at: F.xxhash64(*[F.get(hashes, at + k) for k in range(gram)]),
        )
        return (
            F.when(F.size(hashes) == 0, F.array().cast("array<bigint>"))
            .when(F.size(hashes) < gram, F.array(F.xxhash64(hashes)))
            .otherwise(grams)
        )

    return let(F.transform(words, lambda w: F.xxhash64(w)), of)


def winnow(text: str | Column, gram: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """The selected marks of a text, in text order, as packed numbers.

    NULL, empty and blank texts have none. A text with fewer hashes than a
    window keeps its smallest. Positions from 2^24 words on share one number.
    """
    text = F.col(text) if isinstance(text, str) else text

    def pack(h: Column, at: Column) -> Column:
        return h.bitwiseAND(F.lit(_HASH_MASK)).bitwiseOR(
            F.greatest(F.lit(_LAST_POSITION) - at, F.lit(0)).cast("bigint")
        )

    def widen(minima: Column, width: int) -> Column:
        """Window minima, doubling the windows' width until it is reached."""
        if width == window:
            return minima
        wider = F.transform(minima, lambda low, at: F.least(low, F.get(minima, at + width)))
        return let(wider, lambda twice: widen(twice, 2 * width))

    def select(packed: Column) -> Column:
        whole = F.greatest(F.size(packed) - window + 1, F.least(F.size(packed), F.lit(1)))
        return F.array_distinct(F.slice(widen(packed, 1), F.lit(1), whole))

    return let(F.transform(_gram_hashes(_words(text), gram), pack), select)


def marks(packed: str | Column) -> Column:
    """Packed marks as an array of (hash, position)."""
    return F.transform(
        packed,
        lambda m: F.struct(
            F.shiftright(m, _POSITION_BITS).alias("hash"),
            (F.lit(_LAST_POSITION) - m.bitwiseAND(F.lit(_LAST_POSITION))).cast("int").alias("position"),
        ),
    )


def mark_hashes(packed: Column) -> Column:
    """The distinct selected hashes, without positions."""
    return F.array_distinct(F.transform(packed, lambda m: F.shiftright(m, _POSITION_BITS)))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard likeness of two hash sets; 1 if both are empty."""
    shared = F.size(F.array_intersect(left, right))
    union = F.size(left) + F.size(right) - shared
    return F.when(union == 0, 1.0).otherwise(shared / union)


def digest(hashes: Column) -> Column:
    """A short name of a fingerprint: equal hash lists have equal digests."""
    return F.sha2(F.array_join(F.transform(hashes, lambda h: F.hex(h)), " "), 256)


def fingerprint_texts(docs: DataFrame, gram: int = GRAM_WORDS, window: int = WINDOW) -> DataFrame:
    """`docs` plus `marks`, the (hash, position) fingerprint of each `text`."""
    packed = docs.withColumn("marks", winnow("text", gram, window))
    return packed.withColumn("marks", marks("marks"))


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of `docs` plus `next`, a struct of the given columns of the row with the
    next higher `doc_id`; the last row is followed by the first.

    Rows are dealt into id ranges of about equal size. The first row of a range is
    also sent to the range before it, so one exchange is enough and no task sees
    more than its range. Rows with equal ids follow each other in any order.
    """
    ranges = 2 * default_partitions(docs.sparkSession)
    share = F.array(*[F.lit(k / ranges) for k in range(1, ranges)])
    first, cuts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", share, 100 * ranges)).first()
    if first is None:
        return docs.withColumn("next", F.struct(*columns))
    starts = sorted({first, *cuts})
    steps = [1 << k for k in reversed(range(len(starts).bit_length()))]
    bounds = F.array(*[F.lit(s) for s in starts])
    # Binary search for the last range that starts at or below the id.
    own = F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda at, step: F.when(F.get(bounds, at + step) <= F.col("doc_id"), at + step).otherwise(at),
    )
    before = F.when(F.col("_range") == 0, len(starts) - 1).otherwise(F.col("_range") - 1)
    is_start = F.get(bounds, F.col("_range")) == F.col("doc_id")
    seats = F.when(
        is_start,
        F.array(
            F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest")),
            F.struct(before.alias("at"), F.lit(True).alias("guest")),
        ),
    ).otherwise(F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest"))))
    order = Window.partitionBy("_seat.at").orderBy("_seat.guest", "doc_id")
    return (
        docs.withColumn("_range", own)
        .withColumn("_seat", F.explode(seats))
        .withColumn("next", F.lead(F.struct(*columns)).over(order))
        .where("not _seat.guest")
        .drop("_range", "_seat")
    )


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """How fingerprints react to edits, per row of the `documents` table.

    Each text is compared with an edited copy, whose second half is replaced by the
    start of the next document, and with the next document itself. `near_edited` and
    `near_next` are the likeness of the fingerprints.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint")).withColumn(
        "marks", mark_hashes(winnow("text"))
    )
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
        F.substring("next.text", F.lit(1), half),
    )
    return (
        with_next_document(docs, ["text", "marks"])
        .select("doc_id", "n_chars", "marks", F.col("next.marks").alias("next_marks"), edited.alias("edited"))
        .withColumn("edited_marks", mark_hashes(winnow("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            digest(F.col("marks")).alias("fingerprint"),
            digest(F.col("edited_marks")).alias("edited_fingerprint"),
            likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
            likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
        )
    )
