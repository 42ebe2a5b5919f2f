"""Delete passages that repeat lines of earlier documents.

A passage is a run of consecutive lines with at least `MIN_WORDS` words. Windows are the
shortest such runs from every line on and the shortest that end with every line, and a
window's smallest line hash is its fingerprint. Two texts that share a passage share its
windows and therefore fingerprints, so only windows whose fingerprint occurs more than
once are looked at further. Windows with equal contents are joined and later ones are
matches. Those that start in a repeated run and those that end in it cover it from its
first line to its last, also where it ends in a few short lines.

The first occurrence of every line is kept. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.staging import read_table, staged
from panelforge.llm.winnowing import let

MIN_WORDS = 50


def _windows(text: Column, min_words: int) -> Column:
    """The shortest runs with enough words from every line on and up to every line:
    `start` and `last` line, `low` (the fingerprint) and `content` (a hash of all lines)."""

    def runs_from(lines: Column, first: Column, at: Column) -> Column:
        def add(run: Column, line: Column) -> Column:
            words = run.words + line.words
            low, content = F.least(run.low, line.hash), F.xxhash64(run.content, line.hash)
            # Shortest from `first` on, or shortest up to `line`.
            shortest = (run.words < min_words) | (words - first.words < min_words)
            window = F.struct(first.at.alias("start"), line.at.alias("last"), low.alias("low"), content.alias("content"))
            longer = F.struct(
                words.alias("words"),
                low.alias("low"),
                content.alias("content"),
                F.when((words >= min_words) & shortest, F.array_append(run.found, window)).otherwise(run.found).alias("found"),
            )
            return F.when(run.words - first.words >= min_words, run).otherwise(longer)

        nothing = F.struct(
            F.lit(0).alias("words"),
            F.lit((1 << 63) - 1).alias("low"),
            F.lit(0).cast("bigint").alias("content"),
            F.array().cast("array<struct<start:int,last:int,low:bigint,content:bigint>>").alias("found"),
        )
        # Blank lines are left out before, so a window has no more lines than words.
        return F.aggregate(F.slice(lines, at + 1, F.lit(min_words)), nothing, add, lambda run: run.found)

    described = F.transform(
        F.split(text, "\n"),
        lambda line, at: F.struct(
            at.alias("at"),
            F.xxhash64(F.trim(line)).alias("hash"),
            F.regexp_count(line, F.lit(r"\S+")).alias("words"),
        ),
    )
    return let(
        F.filter(described, lambda line: line.words > 0),
        lambda lines: F.flatten(F.transform(lines, lambda line, at: runs_from(lines, line, at))),
    )


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`doc_id`, `text_hash` and `repeated`, the numbers of the lines of `text` that
    belong to a passage found earlier, for documents that have any.

    Earlier means in a document with a smaller id, or further up in the same one
    without overlapping. NULL ids come first. Rows with equal id and text count as one
    document. NULL, blank and short texts have no passages.
    """
    windows = staged(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(_windows(F.col("text"), min_words)).alias("w"))
        .select("doc_id", "text_hash", "w.*")
    )
    place = F.struct("doc_id", "text_hash", "start")
    shared = windows.groupBy("low").agg(F.count("*").alias("n")).where("n > 1")
    likely = windows.join(shared, "low", "left_semi")
    first = likely.groupBy("content").agg(
        F.min(F.struct("doc_id", "text_hash", "start", "last")).alias("first"), F.count("*").alias("n")
    )
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    later = likely.join(first.where("n > 1"), "content").where(
        F.when(same_text, F.col("start") > F.col("first.last")).otherwise(
            place > F.struct("first.doc_id", "first.text_hash", "first.start")
        )
    )
    lines = F.flatten(F.collect_set(F.sequence("start", "last")))
    return later.groupBy("doc_id", "text_hash").agg(F.array_distinct(lines).alias("repeated"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with repeated passages cut out of `text`, plus `removed_lines`.

    All rows stay; a text that only repeats earlier ones becomes empty.
    """
    found = repeated_lines(docs, min_words).select(F.struct("*").alias("found"))
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "removed_lines"]
    rows = docs.select(F.struct(*own).alias("row"))  # so that no column can clash
    text, repeated = F.col("row.text"), F.col("found.repeated")
    same = F.col("row.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64(text) == F.col("found.text_hash"))
    kept = let(
        F.split(text, "\n"),
        lambda lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), repeated), lambda at: F.get(lines, at)
        ),
    )
    cut = F.when(repeated.isNull(), text).otherwise(F.array_join(kept, "\n"))
    others = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("text", "removed_lines")]
    removed = F.coalesce(F.size(repeated), F.lit(0))
    cut_rows = rows.join(found, same, "left").select("row", cut.alias("text"), removed.alias("removed_lines"))
    return cut_rows.select(*others, "text", "removed_lines")


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the `documents` table without passages of earlier ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "removed_lines", "text")
