"""Connected components of large link tables.

Links are rewired towards the smallest member of their component until every node
points at it. Each round halves long chains at least, needs only joins and grouped
minima, and works whatever the number of links that meet in one node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.staging import StagedTable


def _towards_neighbours_minimum(links: DataFrame) -> DataFrame:
    both = links.select("node", F.col("root").alias("other")).union(links.select("root", "node"))
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), "low")


def _towards_own_minimum(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("low").alias("root"))
    rest = links.join(lowest, "node").where("low != root").select(F.col("low").alias("node"), "root")
    return lowest.union(rest).distinct()


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """`node` and `component`, the smallest id reachable, for every node with a link.

    Repeated links, links in both directions and links of a node with itself are
    allowed; nodes without a link to another node are left out.
    """
    ordered = links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    )
    now, before = StagedTable(ordered.distinct()), None
    state = F.struct(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("node", "root")), F.lit(0)))
    while True:
        seen = now.rows.agg(state).first()[0]
        if seen == before or not seen[0]:
            smallest = now.rows.select("root", "root").distinct().toDF("node", "root")
            return now.rows.union(smallest).withColumnRenamed("root", "component")
        following = StagedTable(_towards_own_minimum(_towards_neighbours_minimum(now.rows)))
        now.drop()
        now, before = following, seen
