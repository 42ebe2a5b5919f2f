"""Near-duplicate texts by an exact Jaccard join of their word shingles.

Two texts whose shingle sets are similar enough must share a shingle among the
first few of each set, in whatever order all shingles are sorted. Candidates are
found through such prefixes in one order that puts frequent shingles last, and must
also share prefix shingles in further orders before their whole sets are compared.

Groups of copies do not lead to all their pairs. Equal sets count as one. Of the
texts that share a shingle, each is first compared with one of them, the hub; texts
that this links need no comparison with each other any more. Texts that are still in
different groups are then compared one by one, or in blocks if a shingle has many.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.components import connected_components
from panelforge.llm.staging import StagedTable, read_table, staged
from panelforge.llm.word_hashes import mix, shingle_hashes, word_hashes

WORDS = 5
PERCENT = 80
FURTHER_ORDERS = 2
_BUCKETS = 1 << 22
_BUCKETS_PER_ROW = 1 << 14
FEW_TEXTS = 512  # up to so many texts with a shingle, pairs of ids move less data than their sets
_BLOCK_SHINGLES = 1 << 19
_BLOCK_TEXTS = 1024
_BLOCK_COLUMNS = 1024
_BLOCK_ROWS = 512
_TEXTS_AT_ONCE = 256
_MARKS = 1 << 25


def _text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield batch.slice(at, _TEXTS_AT_ONCE)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(42)).astype(np.int64)


def _pack_counts(counts: np.ndarray) -> bytes:
    """Compressed 32-bit counts. Most are small, so bytes of one place stand together."""
    return zlib.compress(counts.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack_counts(packed: bytes) -> np.ndarray:
    places = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(places.T).view("<i4").ravel()


def frequency_classes(docs: DataFrame, words: int = WORDS) -> np.ndarray:
    """A class for each of 2^22 buckets of shingles, higher for more frequent ones.

    Shingles are counted over all texts. A bucket that rare shingles fill by chance stays
    near the median; only those clearly above it leave class 0. The classes only make the
    join faster: any order gives the same links.
    """

    def count(batches):
        totals = np.zeros(_BUCKETS, np.int32)
        for part in _text_parts(batches):
            shingles, _ = shingle_hashes(*word_hashes(part.column(0)), words)
            np.add.at(totals, _bucket(shingles), 1)
        for part, counts in enumerate(totals.reshape(-1, _BUCKETS_PER_ROW)):
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([_pack_counts(counts)])], ["part", "counts"])

    def classify(rows: pa.Table) -> pa.Table:  # a few KB for each task that counted
        totals = np.zeros(_BUCKETS_PER_ROW, np.int64)
        for counts in rows.column("counts"):
            totals += _unpack_counts(counts.as_py())
        usual = np.median(totals)
        above = totals - usual
        classes = np.where(above > 8 + 6 * np.sqrt(usual), np.log2(np.maximum(above, 1)), 0).astype(np.uint8)
        return pa.table({"part": rows.column("part")[:1], "classes": [classes.tobytes()]})

    counts = docs.select("text").mapInArrow(count, "part long, counts binary")
    found = counts.groupBy("part").applyInArrow(classify, "part long, classes binary").collect()  # 4 MB in all
    classes = np.zeros((_BUCKETS // _BUCKETS_PER_ROW, _BUCKETS_PER_ROW), np.uint8)
    for part, values in found:
        classes[part] = np.frombuffer(values, np.uint8)
    return classes.ravel()


def _prefix_length(size: int, percent: int) -> int:
    return size - (size * percent + 99) // 100 + 1


def _per_text(docs: DataFrame, words: int, describe: Callable[[np.ndarray], tuple], columns: str) -> DataFrame:
    """`doc_id` and what `describe` returns for the sorted shingle set of each text."""
    names, types = zip(*(c.split() for c in columns.split(", ")))
    types = [pa.int64() if t == "long" else pa.binary() for t in types]

    def convert(batches):
        for part in _text_parts(batches):
            shingles, starts = shingle_hashes(*word_hashes(part.column(1)), words)
            rows = [describe(np.unique(shingles[a:b])) for a, b in zip(starts[:-1], starts[1:])]
            values = [pa.array(v, t) for v, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([part.column(0), *values], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(convert, f"doc_id long, {columns}")


def _smallest(values: np.ndarray, rank: np.ndarray, percent: int) -> np.ndarray:
    """The prefix of a set in the order of `rank`."""
    length = _prefix_length(len(values), percent)
    return values[np.argpartition(rank, length - 1)[:length]]


def shingle_prefixes(docs: DataFrame, classes: np.ndarray, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """`doc_id`, `n_shingles`, `content` (a digest of the shingle set), `prefix`, the set's
    first shingles in the order that puts frequent ones last, and `spread`, how many of
    its shingles fall into each of 256 buckets."""
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def describe(own):
        if not len(own):
            return 0, b"", b"", b""
        spread = np.minimum(np.bincount((own >> np.uint64(20)).astype(np.int64) & 255, minlength=256), 255)
        # The class decides first: it takes the place of the highest bits.
        rank = shared.value[_bucket(own)].astype(np.uint64) << np.uint64(58) | mix(own) >> np.uint64(6)
        content = hashlib.md5(own.tobytes()).digest()
        prefix = own[np.argsort(rank, kind="stable")[: _prefix_length(len(own), percent)]]
        return len(own), content, _pack(prefix), spread.astype(np.uint8).tobytes()

    return _per_text(docs, words, describe, "n_shingles long, content binary, prefix binary, spread binary")


def _pack(hashes: np.ndarray) -> bytes:
    """The first six bytes of each hash: enough to compare two sets, and less to move."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack(packed: bytes | pa.Buffer) -> np.ndarray:
    parts = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    hashes = np.zeros((len(parts), 8), np.uint8)
    hashes[:, 2:] = parts
    return hashes.view("<u8").ravel()


def _named_in(ids: DataFrame) -> np.ndarray:
    """2^25 marks; that of an id's hash is set for all `ids` and few others. Its size
    does not grow, so it can go to every task, where a join would move all texts."""
    hashed = ids.select(F.pmod(F.xxhash64("id"), F.lit(_MARKS)).alias("h")).distinct()
    parts = hashed.groupBy(F.floor(F.col("h") / 32768).cast("int").alias("part")).agg(
        F.bitmap_construct_agg(F.col("h") % 32768).alias("bits")
    )
    marks = np.zeros((_MARKS // 32768, 4096), np.uint8)
    for part, bits in parts.collect():  # at most 1024 rows of 4 KB
        marks[part] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _named(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("id"))


def shingle_sets(docs: DataFrame, ids: DataFrame, words: int = WORDS) -> DataFrame:
    """`doc_id` and the sorted set `shingles` of the texts named in `ids`, and a few more."""
    shared = docs.sparkSession.sparkContext.broadcast(_named_in(ids))

    def choose(batches):
        for batch in batches:
            at = batch.column(2).to_numpy()
            marked = shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1
            yield batch.select([0, 1]).filter(pa.array(marked.astype(bool)))

    mark = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(_MARKS)).alias("mark")
    chosen = docs.select(F.col("doc_id").cast("long"), "text", mark).mapInArrow(choose, "doc_id long, text string")
    return _per_text(chosen, words, lambda own: (_pack(own),), "shingles binary")


def _listed(sets: DataFrame) -> DataFrame:
    """One row per text and prefix shingle, for shingles that several texts list. `place`
    counts the shingles of the text that come before it in the common order."""

    def spread(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                ids, sizes, prefixes = batch.slice(at, _TEXTS_AT_ONCE).columns
                tokens = [(_unpack(p) >> np.uint64(16)).astype(np.int64) for p in prefixes.to_pylist()]
                counts = [len(t) for t in tokens]
                places = np.concatenate([np.arange(n) for n in counts])
                columns = [np.concatenate(tokens), np.repeat(ids, counts), np.repeat(sizes, counts), places]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["token", "id", "size", "place"])

    rows = sets.select("doc_id", "n_shingles", "prefix").mapInArrow(spread, "token long, id long, size long, place long")
    return rows.withColumn("texts", F.count("*").over(Window.partitionBy("token"))).where("texts > 1")


def _with_centrality(listed: DataFrame) -> DataFrame:
    """Listed rows plus `central`, higher for texts that share more of their prefix.

    A text that others were copied from has no changes of its own, so it stands out.
    """
    weights = listed.groupBy("id").agg(F.sum("texts").alias("central"))
    return listed.drop("texts").join(weights, "id")


def _can_be_similar(a: Sequence[str], b: Sequence[str], percent: int) -> Column:
    """Whether two texts, each given as `size` and `place`, have enough shingles left from a
    shared one on. Similar texts do at the first shingle that they share."""
    (size_a, place_a), (size_b, place_b) = ([F.col(c) for c in side] for side in (a, b))
    return F.least(size_a - place_a, size_b - place_b) * (100 + percent) >= (size_a + size_b) * percent


def _possible(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets may be similar: every difference between the buckets of two
    sets is a shingle that they do not share. This spares moving most whole sets."""
    for side in ("a", "b"):
        pairs = pairs.join(prefixes.select(F.col("doc_id").alias(side), F.col("spread").alias(f"spread_{side}")), side)

    def compare(batches):
        for batch in _text_parts(batches):
            one, other = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 256).astype(np.int64)
                for c in ("spread_a", "spread_b")
            )
            apart, total = np.abs(one - other).sum(axis=1), (one + other).sum(axis=1)
            # Full buckets hide shingles, so such pairs are let through.
            full = (one == 255).any(axis=1) | (other == 255).any(axis=1)
            keep = full | (apart * (100 + percent) <= total * (100 - percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.select("a", "b", "spread_a", "spread_b").mapInArrow(compare, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs `a`, `b` that pass all orders' filters and whose sets are similar."""
    one, other = sets.alias("one"), sets.alias("other")  # the same table, moved once
    pairs = pairs.join(one, F.col("a") == F.col("one.doc_id")).join(other, F.col("b") == F.col("other.doc_id"))
    seeds = [np.uint64(0x51ED270B * (k + 1)) for k in range(FURTHER_ORDERS)]

    def common(left, right):
        both = np.concatenate([left, right])
        both.sort()
        return int((both[1:] == both[:-1]).sum())

    def share_prefixes(left, right):
        """Whether the sets meet in the prefixes of every further order."""
        ranks = ((mix(left ^ seed), mix(right ^ seed)) for seed in seeds)
        return all(common(_smallest(left, x, percent), _smallest(right, y, percent)) for x, y in ranks)

    def verify(batches):
        for batch in batches:
            keep = []
            for row, sides in enumerate(zip(batch.column(2), batch.column(3))):
                left, right = (_unpack(side.as_buffer()) for side in sides)
                if share_prefixes(left, right):
                    shared = common(left, right)
                    if 100 * shared >= percent * (len(left) + len(right) - shared):
                        keep.append(row)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    contents = [F.col(f"{side}.shingles").alias(f"shingles_{side}") for side in ("one", "other")]
    return pairs.select("a", "b", *contents).mapInArrow(verify, "a long, b long")


def _hub_pairs(listed: DataFrame, percent: int) -> DataFrame:
    """Each listed text with the hub of its shingle, the most central text."""
    hub = F.max(F.struct("central", "id", "size", "place")).over(Window.partitionBy("token"))
    rows = listed.withColumn("_hub", hub).where("id != _hub.id")
    return rows.where(_can_be_similar(["size", "place"], ["_hub.size", "_hub.place"], percent)).select(
        F.least("id", "_hub.id").alias("a"), F.greatest("id", "_hub.id").alias("b")
    )


def _open(listed: DataFrame, groups: DataFrame) -> DataFrame:
    """The listed rows with their `group`, where a shingle still has several groups."""
    rows = listed.join(groups, F.col("id") == F.col("node"), "left").select(
        "token", "id", "size", "place", F.coalesce("component", "id").alias("group")
    )
    own = Window.partitionBy("token")
    return (
        rows.withColumn("_several", F.min("group").over(own) != F.max("group").over(own))
        .withColumn("texts", F.count("*").over(own))
        .withColumn("shingles_listed", F.sum("size").over(own))
        .where("_several")
        .drop("_several")
    )


def _remaining_pairs(listed: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that share one of the less frequent shingles."""
    few = listed.where(F.col("texts") <= FEW_TEXTS)
    left = few.select("token", *[F.col(c).alias(f"{c}_a") for c in ("id", "size", "place", "group")])
    right = few.select("token", *[F.col(c).alias(f"{c}_b") for c in ("id", "size", "place", "group")])
    return (
        left.join(right, "token")
        .where("id_a < id_b and group_a != group_b")
        .where(_can_be_similar(["size_a", "place_a"], ["size_b", "place_b"], percent))
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    )


def _groups_of_sets(own: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it is linked with directly or through others.

    Only the counts of common shingles are held for all pairs at once; all else is worked
    out for a few rows or columns at a time.
    """
    sizes = np.array([len(s) for s in own])
    _, column, count = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = np.repeat(np.arange(len(own)), sizes)[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    common = np.zeros((len(own), len(own)), np.float32)
    for first in range(0, int((count > 1).sum()), _BLOCK_COLUMNS):
        at = slice(*np.searchsorted(column, [first, first + _BLOCK_COLUMNS]))
        present = np.zeros((len(own), _BLOCK_COLUMNS), np.float32)
        present[row[at], column[at] - first] = 1
        for top in range(0, len(own), _BLOCK_ROWS):
            common[top : top + _BLOCK_ROWS] += present[top : top + _BLOCK_ROWS] @ present.T
    rows = [slice(top, top + _BLOCK_ROWS) for top in range(0, len(own), _BLOCK_ROWS)]
    linked = np.concatenate(
        [100 * common[r] >= percent * (sizes[r, None] + sizes[None, :] - common[r]) for r in rows]
    )
    np.fill_diagonal(linked, True)
    group, before = np.arange(len(own)), None
    while before is None or (group != before).any():
        before = group
        group = np.concatenate([np.where(linked[r], before[None, :], len(own)).min(axis=1) for r in rows])
    return group


def _linked_in_blocks(listed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the texts that share a frequent shingle.

    They are dealt into parts of bounded size, and every two parts meet in one block,
    where a matrix product counts the common shingles of all texts at once. A block
    returns one link per linked text, which joins the same texts as all links would.
    """
    parts = F.ceil(F.greatest(F.col("shingles_listed") / _BLOCK_SHINGLES, F.col("texts") / _BLOCK_TEXTS))
    blocks = (
        listed.withColumn("_own", F.pmod(F.xxhash64("id"), parts))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("token", "id", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"))
        .join(sets.select(F.col("doc_id").alias("id"), "shingles"), "id")
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["id"].to_numpy()
        group = _groups_of_sets([_unpack(s) for s in block["shingles"]], percent)
        keep = ids != ids[group]
        return pd.DataFrame({"a": ids[keep], "b": ids[group][keep]})

    return blocks.groupBy("token", "low", "high").applyInPandas(compare, "a long, b long")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` per row of `docs` (`doc_id`, `text`).

    Texts are linked if their sets of `words`-word shingles have a Jaccard similarity
    of at least `percent`; `component_id` is the smallest id reachable by links. Case
    of A-Z is ignored. NULL and blank texts have no shingles and are linked with
    nothing. Rows with the same id count as one node. A NULL id stays NULL.
    """
    whole = StagedTable(shingle_prefixes(docs, frequency_classes(docs, words), words, percent))
    named = staged(whole.rows.select("doc_id", "n_shingles", "content"))
    first = staged(named.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first_id")))
    distinct = whole.rows.where("n_shingles > 0").join(first, F.col("doc_id") == F.col("first_id"), "left_semi")
    shared = StagedTable(_listed(distinct))
    listed = StagedTable(_with_centrality(shared.rows))
    shared.drop()
    # Most texts share no shingle of their prefix; only what the others hold is kept.
    members = listed.rows.select("id").distinct()
    spreads = StagedTable(whole.rows.select("doc_id", "spread").join(members, F.col("doc_id") == F.col("id"), "left_semi"))
    whole.drop()

    # Whole sets are kept only for the texts of pairs that may still be similar.
    hubs = staged(_possible(_hub_pairs(listed.rows, percent).distinct(), spreads.rows, percent))
    sets = StagedTable(shingle_sets(docs, _named(hubs), words))
    to_hubs = staged(_linked(hubs, sets.rows, percent))
    sets.drop()
    rows = StagedTable(_open(listed.rows, connected_components(to_hubs)))
    listed.drop()
    pairs = staged(_possible(_remaining_pairs(rows.rows, percent).distinct(), spreads.rows, percent))
    spreads.drop()
    crowded = rows.rows.where(F.col("texts") > FEW_TEXTS)
    sets = StagedTable(shingle_sets(docs, _named(pairs).union(crowded.select("id")), words))
    found = staged(to_hubs.union(_linked(pairs, sets.rows, percent)).union(_linked_in_blocks(crowded, sets.rows, percent)))
    rows.drop()
    sets.drop()
    same = named.join(first, "content").where("doc_id != first_id")
    groups = connected_components(found.union(same.select("doc_id", "first_id")))
    return named.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every row of the `documents` table."""
    return similar_groups(read_table(spark, folder, "documents"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """`docs` without the texts that are near-duplicates of one with a smaller id.

    Rows without an id are kept, as are repeated rows of an id that stays.
    """
    groups = similar_groups(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti")
