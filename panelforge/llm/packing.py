"""Pack tokenized documents into sequences of a fixed size with little room left over.

Documents longer than a sequence are cut into pieces. Pieces are then placed by best fit:
the longest first, each into the smallest gap that holds it. That order is kept for all
pieces at once. In every round, pieces and gaps are sorted together by size over the
cluster, and each task sweeps its part from large to small: a piece takes the gap that
was passed last and is still free. Pieces and gaps that find no partner in their own part
are numbered, and the numbers alone tell which of them belong together. Then the gaps
shrink and the next round begins. Where only small pieces are left, a gap is offered in
several parts. New sequences are opened only when no gap holds the next piece.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.prefix_bpe import tokenizer_definition
from panelforge.llm.staging import StagedTable, read_table
from panelforge.llm.word_ids import WordIds

CAPACITY = 2048
END_ID = 0
_ROWS_PER_TASK = 50_000
_ROWS_AT_ONCE = 4096
_PIECE = ["doc_id", "piece", "start", "length", "ids_crc32"]


def tokenized_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token ids of every whole `text` and an end id, cut into pieces of `capacity`.

    `definition` is the text of a tokenizer file as `WordIds` takes it. Per piece:
    `doc_id`, `piece` (from 0), `start` (the document's ids before it), `length` and
    `ids_crc32` of its ids as little-endian 32-bit numbers. A NULL text counts as empty
    and has one piece, its end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordIds(definition))
    end = end_id.to_bytes(4, "little")
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches):
        rows: list[tuple] = []

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _PIECE)

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                ids = shared.value.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part)))
                if len(rows) >= _ROWS_AT_ONCE:
                    yield batch_of(rows)
                    rows = []
        if rows:
            yield batch_of(rows)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def match_sorted(is_piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of gaps and of the pieces that take them, in a list sorted from large to
    small with a gap before a piece of its size: each piece takes the last free gap."""
    step = np.where(is_piece, -1, 1)
    height = np.cumsum(step)
    lowest = np.minimum.accumulate(np.minimum(height, 0))
    served = np.flatnonzero(height >= np.concatenate([[0], lowest[:-1]]))
    height = np.cumsum(step[served])
    level = np.where(is_piece[served], height + 1, height)  # free gaps, with the one concerned
    order = served[np.argsort(level, kind="stable")]
    level = np.sort(level)
    pair = np.flatnonzero(~is_piece[order[:-1]] & is_piece[order[1:]] & (level[:-1] == level[1:]))
    return order[pair], order[pair + 1]


def _sweep(batches):
    """Match the sorted pieces and gaps of one task; number those without a partner."""
    part = TaskContext.get().partitionId()
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    is_piece = table.column("length").is_valid().to_numpy()
    sequence = table.column("sequence_id").fill_null(0).to_numpy().copy()
    gaps, pieces = match_sorted(is_piece)
    sequence[pieces] = sequence[gaps]
    alone = np.ones(len(is_piece), bool)
    alone[gaps] = alone[pieces] = False
    rank = np.where(is_piece, np.cumsum(alone & is_piece), np.cumsum(alone & ~is_piece)) - 1
    keep = alone | is_piece
    table = table.drop(["size", "sequence_id"]).filter(pa.array(keep))
    table = table.append_column("sequence_id", pa.array(sequence[keep]))
    table = table.append_column("part", pa.array(np.full(keep.sum(), part, np.int32), mask=~alone[keep]))
    table = table.append_column("rank", pa.array(rank[keep]))
    yield from table.to_batches(max_chunksize=_ROWS_AT_ONCE)


def partners(free: dict[int, int], waiting: dict[int, int]) -> list[tuple[int, int, int, int, int]]:
    """Which numbered gaps go to which numbered pieces, given how many of both each part
    has. Pieces take the last free gaps of earlier parts. Returns `(part, first, last,
    gap_part, gap)`: piece `first` takes `gap`, the one after it the gap before."""
    found, stack = [], []
    for part in sorted(free.keys() | waiting.keys()):
        first = 0
        while first < waiting.get(part, 0) and stack:
            gap_part, left = stack.pop()
            taken = min(left, waiting[part] - first)
            found.append((part, first, first + taken - 1, gap_part, left - 1))
            if left > taken:
                stack.append((gap_part, left - taken))
            first += taken
        if free.get(part):
            stack.append((part, free[part]))
    return found


def _round(pieces: DataFrame, slots: DataFrame, rows: int) -> StagedTable:
    """All `pieces`, each with the `sequence_id` of the gap it takes or NULL."""
    spark = pieces.sparkSession
    nothing = [F.lit(None).cast(pieces.schema[c].dataType).alias(c) for c in _PIECE]
    sized = pieces.select(F.col("length").alias("size"), F.lit(None).cast("long").alias("sequence_id"), *_PIECE)
    merged = sized.union(slots.select("size", "sequence_id", *nothing))
    order = [F.desc("size"), F.col("length").isNotNull(), "doc_id", "piece", "sequence_id"]
    sorted_rows = merged.repartitionByRange(max(1, -(-rows // _ROWS_PER_TASK)), *order).sortWithinPartitions(*order)
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, part int, rank long"
    swept = StagedTable(sorted_rows.mapInArrow(_sweep, columns))

    alone = swept.rows.where("part is not null")
    counts = alone.groupBy("part", F.col("length").isNotNull().alias("is_piece")).count().collect()  # two rows a task
    free, waiting = ({r["part"]: r["count"] for r in counts if r["is_piece"] == kind} for kind in (False, True))
    links = spark.createDataFrame(
        partners(free, waiting), "_part int, _first long, _last long, gap_part int, gap long"
    )
    own = (F.col("part") == F.col("_part")) & F.col("rank").between(F.col("_first"), F.col("_last"))
    gaps = alone.where("length is null").select(
        F.col("part").alias("gap_part"), F.col("rank").alias("gap_rank"), F.col("sequence_id").alias("_found")
    )
    asked = alone.where("length is not null").join(F.broadcast(links), own, "left")
    asked = asked.withColumn("gap_rank", F.col("gap") - (F.col("rank") - F.col("_first")))
    late = asked.join(gaps, ["gap_part", "gap_rank"], "left").select(*_PIECE, F.col("_found").alias("sequence_id"))
    done = StagedTable(swept.rows.where("part is null").select(*_PIECE, "sequence_id").union(late))
    swept.drop()
    return done


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` plus `sequence_id` and `offset`, their place in sequences of `capacity`.

    `pieces` has the columns of `tokenized_pieces` with lengths from 1 to `capacity`. Rows
    may be repeated. A sequence is filled without holes from offset 0 on.
    """
    spark = pieces.sparkSession
    whole = F.col("length") == capacity
    rows = StagedTable(pieces.select(*_PIECE)).rows
    placed = [rows.where(whole).withColumn("sequence_id", -1 - F.monotonically_increasing_id())]
    waiting, opened = rows.where(~whole), 0
    gaps = StagedTable(spark.createDataFrame([], "sequence_id long, gap long"))
    large = F.sum((F.col("length") > capacity / 2).cast("long"))
    while True:
        state = waiting.agg(F.count("*"), F.sum("length"), F.min("length"), F.max("length"), large)
        left, total, shortest, longest, alone = state.first()
        if not left:
            break
        open_gaps = gaps.rows.where(F.col("gap") >= shortest)
        count, widest = open_gaps.agg(F.count("*"), F.max("gap")).first()
        if (widest or 0) < longest:
            more = max(alone, -(-total // capacity))
            new = spark.range(opened, opened + more).toDF("sequence_id").withColumn("gap", F.lit(capacity).cast("long"))
            open_gaps, opened, count = open_gaps.union(new), opened + more, count + more
        shares = F.greatest(F.floor(F.col("gap") / longest), F.lit(1))
        slots = open_gaps.select("sequence_id", F.floor(F.col("gap") / shares).alias("size"), F.explode(F.sequence(F.lit(1), shares)))
        found = _round(waiting, slots, left + count).rows
        matched, waiting = found.where("sequence_id is not null"), found.where("sequence_id is null").select(*_PIECE)
        placed.append(matched)
        used = matched.select("sequence_id", -F.col("length"))
        smaller = StagedTable(open_gaps.union(used).groupBy("sequence_id").agg(F.sum("gap").alias("gap")))
        gaps.drop()
        gaps = smaller
    before = (
        Window.partitionBy("sequence_id")  # at most `capacity` rows
        .orderBy(F.desc("length"), "doc_id", "piece", "start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return reduce(DataFrame.union, placed).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every text of `documents` lies in the packed sequences."""
    docs = read_table(spark, folder, "documents")
    return pack(tokenized_pieces(docs, tokenizer_definition("word_bpe_49k.json")))
