"""Near-duplicate embeddings by NN-descent.

Labels of up to `WHOLE` vectors are compared in full. In larger ones, every vector keeps a short list of its nearest known neighbours. The lists start from
groups that random planes cut out, and each round compares the neighbours of every
vector with each other: a neighbour of a neighbour is often a neighbour. Lists full of
near-duplicates are too short to hold them all. A link that no list holds is one between
two such vectors, so these are all compared with each other, in blocks of bounded size.
At the end a sample of every label is compared with the whole label. Where links are
missing, more planes' groups and longer lists are tried, and in the end all vectors of the label are compared.

Vectors are compared with those of the same label and length only. NULL labels and
vectors that are NULL, zero or hold a NULL or non-finite number are linked with nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.components import connected_components
from panelforge.llm.staging import read_table, staged

MIN_COSINE = 0.93
LIST_LENGTH = 8
MISSED = 0.001
MOST_TABLES = 64
ROUNDS = 4
AUDITED = 512
MIN_RECALL = 0.99
_PART = 512
_BLOCK = 1024
WHOLE = 8 * _BLOCK
_SHARES = 16
_ROUNDING = 0.01  # the lists hold cosines of half-precision vectors


def _content() -> Column:
    return F.xxhash64("embedding", "label")


def unit_vectors(rows: DataFrame) -> DataFrame:
    """`vec_id`, `content` (a hash of the row's vector and label), `space` (label and
    length) and `unit`, the vector scaled to length 1 as double bytes, for the rows that
    can be linked."""

    def convert(batches):
        for batch in batches:
            ids, contents, vectors, labels = (column.to_pylist() for column in batch.columns)
            found = []
            for vec_id, content, vector, label in zip(ids, contents, vectors, labels):
                if not vector or label is None or None in vector:
                    continue
                values = np.array(vector, np.float64)
                largest = np.abs(values).max()
                if np.isfinite(largest) and largest > 0:
                    values /= largest
                    unit = values / np.sqrt(values @ values)
                    found.append((vec_id, content, f"{label}/{len(vector)}", unit.tobytes()))
            columns = list(zip(*found)) or [[], [], [], []]
            types = (pa.int64(), pa.int64(), pa.string(), pa.binary())
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "content", "space", "unit"])

    rows = rows.select(F.col("vec_id").cast("long"), _content().alias("content"), "embedding", F.col("label").cast("string"))
    return rows.mapInArrow(convert, "vec_id long, content long, space string, unit binary")


def _matrix(units, dtype=np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(units), dtype).reshape(len(units), -1)


def _best(lists: DataFrame, length: int) -> DataFrame:
    """The nearest `length` entries of every node's list."""
    ranked = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    unique = lists.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    return unique.withColumn("_n", F.row_number().over(ranked)).where(F.col("_n") <= length).drop("_n")


def _with_size(members: DataFrame) -> DataFrame:
    """`members` plus `size`, how many there are in their space. A large space is joined
    in shares, so that no task gets all of it."""
    share = F.pmod(F.xxhash64("node"), F.lit(_SHARES)).cast("int")
    sizes = members.groupBy("space").agg(F.count("*").alias("size"))
    sizes = sizes.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))
    return members.withColumn("share", share).join(sizes, ["space", "share"]).drop("share")


def planes_and_tables(size: int, min_cosine: float) -> tuple[int, int]:
    """How many random planes cut a space of `size` vectors into small groups, and how
    often to repeat that until a pair at `min_cosine` shares a group, but for `MISSED`."""
    planes = max(0, int(np.log2(size / (_PART / 4))))
    together = (1 - np.arccos(np.clip(min_cosine, -1, 1)) / np.pi) ** planes
    if together >= 1 - MISSED:
        return planes, 1
    return planes, int(min(MOST_TABLES, np.ceil(np.log(MISSED) / np.log1p(-max(together, 1e-9)))))


def _first_lists(nodes: DataFrame, length: int, min_cosine: float, effort: int) -> DataFrame:
    """Lists from groups of vectors on the same side of random planes."""

    def sides(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for (_, size), rows in frame.groupby([frame["unit"].str.len(), "size"]):
                vectors = _matrix(rows["unit"].to_list())
                half = [v.tobytes() for v in vectors.astype(np.float16)]
                planes, tables = planes_and_tables(size, min_cosine)
                for table in range(tables * effort):
                    normals = np.random.default_rng(table).standard_normal((vectors.shape[1], planes))
                    side = ((vectors @ normals > 0) << np.arange(planes)).sum(axis=1).astype(np.int64)
                    out = {"node": rows["node"], "space": rows["space"], "side": side | table << 40, "half": half}
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(out), preserve_index=False)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = group["node"].to_numpy(), _matrix(group["half"].to_list(), np.float16).astype(np.float32)
        cosines = vectors @ vectors.T
        np.fill_diagonal(cosines, -2)
        own = min(length, len(ids) - 1)
        nearest = np.argpartition(-cosines, max(own - 1, 0), axis=1)[:, :own]
        values = np.take_along_axis(cosines, nearest, axis=1).astype(np.float64)
        return pd.DataFrame({"node": np.repeat(ids, own), "other": ids[nearest].ravel(), "cosine": values.ravel()})

    dealt = nodes.select("node", "space", "unit", "size").mapInArrow(sides, "node long, space string, side long, half binary")
    # A side with many vectors is cut into parts; the rounds that follow connect them.
    sizes = staged(dealt.groupBy("space", "side").agg(F.ceil(F.count("*") / _PART).alias("parts")))
    part = F.pmod(F.xxhash64("node", "side"), "parts").alias("part")
    dealt = dealt.join(sizes, ["space", "side"]).select("space", "side", part, "node", "half")
    return dealt.groupBy("space", "side", "part").applyInPandas(compare, "node long, other long, cosine double")


def _neighbours_of_neighbours(lists: DataFrame, halves: DataFrame, length: int) -> DataFrame:
    """New entries from comparing the neighbours of every vector with each other.

    A vector's neighbours are those in its list and `length` of those that list it.
    Only entries that are nearer than the last of a list are returned.
    """
    some = Window.partitionBy("centre").orderBy(F.xxhash64("member", "centre"))
    listing = lists.select(F.col("other").alias("centre"), F.col("node").alias("member"))
    listing = listing.withColumn("_n", F.row_number().over(some)).where(F.col("_n") <= length).drop("_n")
    around = lists.select(F.col("node").alias("centre"), F.col("other").alias("member")).union(listing).distinct()
    reach = lists.groupBy("node").agg(F.min("cosine").alias("reach"))
    members = halves.join(reach, "node").withColumnRenamed("node", "member")
    met = around.join(members, "member").groupBy("centre").agg(
        F.collect_list(F.struct("member", "reach", "half")).alias("met")  # at most twice `length`
    )

    def compare(batches):
        for batch in batches:
            nodes, others, cosines = [], [], []
            met = batch.column(0)
            ids, reach, half = (met.flatten().field(i) for i in range(3))
            ids, reach, half = ids.to_numpy(), reach.to_numpy(), half.to_pylist()
            starts = met.offsets.to_numpy() - met.offsets[0].as_py()
            for first, last in zip(starts[:-1], starts[1:]):
                vectors = _matrix(half[first:last], np.float16).astype(np.float32)
                found = vectors @ vectors.T
                np.fill_diagonal(found, -2)
                one, other = np.nonzero(found > reach[first:last, None] + 1e-6)
                nodes.append(ids[first + one])
                others.append(ids[first + other])
                cosines.append(found[one, other])
            columns = [np.concatenate(c) if c else [] for c in (nodes, others, cosines)]
            types = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["node", "other", "cosine"])

    return met.select("met").mapInArrow(compare, "node long, other long, cosine double")


def neighbour_lists(
    nodes: DataFrame, length: int = LIST_LENGTH, min_cosine: float = MIN_COSINE, effort: int = 1, rounds: int = ROUNDS
) -> DataFrame:
    """`node`, `other`, `cosine`: the `length` nearest found neighbours of every node.

    The lists start from `effort` times as many groups as pairs at `min_cosine` need.
    """

    def halve(batches):
        for batch in batches:
            half = [np.frombuffer(u, np.float64).astype(np.float16).tobytes() for u in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(half, pa.binary())], ["node", "half"])

    halves = staged(nodes.select("node", "unit").mapInArrow(halve, "node long, half binary"))
    lists = staged(_best(_first_lists(nodes, length, min_cosine, effort), length))
    total = F.sum("cosine")
    before = lists.agg(total).first()[0] or 0.0
    for _ in range(rounds):
        lists = staged(_best(lists.union(_neighbours_of_neighbours(lists, halves, length)), length))
        now = lists.agg(total).first()[0] or 0.0
        if now - before <= 0.001 * abs(now):
            break
        before = now
    return lists


def _exact_links(lists: DataFrame, nodes: DataFrame, min_cosine: float) -> DataFrame:
    """The listed pairs `a` < `b` whose cosine in double precision reaches the threshold."""
    pairs = lists.where(F.col("cosine") >= min_cosine - _ROUNDING)
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("unit").alias(f"unit_{side}")), side)

    def verify(batches):
        for batch in batches:
            one, other = (batch.column(c).to_pylist() for c in ("unit_a", "unit_b"))
            near = [float(np.frombuffer(x) @ np.frombuffer(y)) >= min_cosine for x, y in zip(one, other)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.select("a", "b", "unit_a", "unit_b").mapInArrow(verify, "a long, b long")


def _roots(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric link matrix, the first row it is connected with; -1 without links."""
    roots = np.full(len(linked), -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        reached = np.array([start] if roots[start] < 0 else [], np.int64)
        while len(reached):
            roots[reached] = start
            reached = np.flatnonzero(linked[reached].any(axis=0) & (roots < 0))
    return roots


def _compare_all(members: DataFrame, min_cosine: float) -> DataFrame:
    """Compare all `members` of a space with each other, in pairs of blocks.

    `space`, `node`, `other` and `linked`, once for every pair of blocks in which the
    node has links: the copies it is linked with, and a node it is connected with.
    """
    blocks = (
        _with_size(members.drop("size"))
        .withColumn("parts", F.ceil(F.col("size") / _BLOCK))
        .withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("own", "_other"))
        .withColumn("high", F.greatest("own", "_other"))
        .select("space", "low", "high", "own", "node", "unit", "copies")
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        vectors, own, ids = _matrix(block["unit"].to_list()), block["own"].to_numpy(), block["node"].to_numpy()
        linked = vectors @ vectors.T >= min_cosine
        linked |= linked.T
        np.fill_diagonal(linked, False)
        if block["low"].iloc[0] != block["high"].iloc[0]:
            linked &= own[:, None] != own[None, :]
        roots = _roots(linked)
        out = {"space": block["space"], "node": ids, "other": ids[roots], "linked": linked @ block["copies"].to_numpy()}
        return pd.DataFrame(out)[roots >= 0]

    return blocks.groupBy("space", "low", "high").applyInPandas(compare, "space string, node long, other long, linked long")


def _compare_neighbours(nodes: DataFrame, min_cosine: float, length: int, effort: int) -> DataFrame:
    """The same columns as `_compare_all`, from neighbour lists. Only vectors with a list
    full of near-duplicates are all compared with each other."""
    lists = neighbour_lists(nodes, length, min_cosine, effort)
    full = lists.where(F.col("cosine") >= min_cosine - _ROUNDING).groupBy("node").count()
    full = full.where(F.col("count") >= length).select("node", F.lit(True).alias("full"))
    known = staged(nodes.join(full, "node", "left").withColumn("full", F.coalesce("full", F.lit(False))))
    links = staged(_exact_links(lists, nodes, min_cosine))
    both = links.union(links.select("b", "a")).toDF("node", "other")
    others = known.select(F.col("node").alias("other"), "copies", F.col("full").alias("other_full"))
    listed = both.join(known.select("space", "node", "full"), "node").join(others, "other").select(
        "space", "node", "other", F.when(F.col("full") & F.col("other_full"), 0).otherwise(F.col("copies")).alias("linked")
    )
    return listed.union(_compare_all(known.where("full"), min_cosine))


def _recalls(nodes: DataFrame, found: DataFrame, min_cosine: float) -> DataFrame:
    """`space` and `recall`, the mean share of their links found for about `AUDITED`
    sample nodes of every space. Spaces whose sample has no links are left out."""
    parts = F.ceil(F.col("size") / _BLOCK)
    drawn = F.pmod(F.xxhash64("node", F.lit("audit")), F.ceil(F.col("size") / AUDITED)) == 0
    sample = nodes.where(drawn).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = nodes.withColumn("part", F.pmod(F.xxhash64("node"), parts))
    columns = ["space", "part", "node", "unit", "copies"]
    dealt = sample.select(*columns, F.lit(True).alias("drawn")).union(dealt.select(*columns, F.lit(False)))

    def count(block: pd.DataFrame) -> pd.DataFrame:
        one, other = block[block["drawn"]], block[~block["drawn"]]
        if one.empty or other.empty:
            return pd.DataFrame({"space": [], "node": [], "n": []})
        near = _matrix(one["unit"].to_list()) @ _matrix(other["unit"].to_list()).T >= min_cosine
        near &= one["node"].to_numpy()[:, None] != other["node"].to_numpy()[None, :]
        return pd.DataFrame({"space": one["space"], "node": one["node"], "n": near @ other["copies"].to_numpy()})

    true = dealt.groupBy("space", "part").applyInPandas(count, "space string, node long, n long")
    true = true.groupBy("space", "node").agg(F.sum("n").alias("n")).where("n > 0")
    counts = found.groupBy("space", "node").agg(F.sum("linked").alias("linked"))
    share = F.least("n", F.coalesce("linked", F.lit(0))) / F.col("n")
    return true.join(counts, ["space", "node"], "left").groupBy("space").agg(F.avg(share).alias("recall"))


def near_duplicate_vectors(
    rows: DataFrame,
    min_cosine: float = MIN_COSINE,
    length: int = LIST_LENGTH,
    min_recall: float = MIN_RECALL,
    whole: int = WHOLE,
) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` per row of `rows` (`vec_id`,
    `embedding`, `label`).

    `n_links` counts the other vectors at `min_cosine` or above, `component_id` is the
    smallest id reachable by links, and `kept` marks the row with that id. Equal vectors
    are handled as one and counted as many. Every row is returned once; where an
    id repeats, different vectors under it share their links. Labels with more than `whole` different vectors are searched by lists. Where
    the audit finds less than `min_recall`, the lists and the groups they start from are
    doubled, up to 16 times; what is still below it then is compared in full.
    """
    units = staged(unit_vectors(rows))
    nodes = staged(units.groupBy("space", "unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    sized = staged(_with_size(nodes))
    links = staged(_compare_all(sized.where(F.col("size") <= whole), min_cosine))
    left, effort = sized.where(F.col("size") > whole), 1
    while not left.isEmpty():
        if effort > 16:
            links = links.union(staged(_compare_all(left, min_cosine)))
            break
        found = staged(_compare_neighbours(left, min_cosine, length * effort, effort))
        missed = staged(_recalls(left, found, min_cosine).where(F.col("recall") < min_recall))
        links = links.union(found.join(missed, "space", "left_anti"))
        left = staged(left.join(missed, "space", "left_semi"))
        effort *= 2
    counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    groups = connected_components(links, "node", "other")
    nodes = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "space", "unit", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    found = units.join(nodes, ["space", "unit"]).select(
        F.col("vec_id").alias("_id"), F.col("content").alias("_content"), "n_links", "component_id"
    )
    same = F.col("vec_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", _content().alias("content")).join(found.distinct(), same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every row of the `embeddings` table."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
