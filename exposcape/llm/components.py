"""Connected components of a link table, by repeated contraction.

In each round every node adopts the neighbour (or itself) with the lowest
pseudo-random rank, links are rewritten to the adopted nodes, and links within
one node vanish. Ranks change per round, so the link table shrinks by a constant
share on average, also for long chains. Nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcape.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; nodes of a component share one root.

    Self-links and repeated links are harmless; an empty table gives an empty result.
    """
    links = written(links.select("a", "b").where("a <> b").distinct(), "links")
    adopted, turn = [], 0
    while not adopted or not links.isEmpty():
        ranked = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"), F.col(c).alias("node"))
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = ends.groupBy("a").agg(F.min(ranked("b")).alias("near"))
        parents = written(
            lowest.select(F.col("a").alias("node"), F.least("near", ranked("a"))["node"].alias("parent")), "parents")
        adopted.append(parents)
        of = lambda end: parents.select(F.col("node").alias(end), F.col("parent").alias(f"{end}_parent"))
        moved = links.join(of("a"), "a").join(of("b"), "b").where("a_parent <> b_parent")
        links = written(moved.select(F.least("a_parent", "b_parent").alias("a"),
                                     F.greatest("a_parent", "b_parent").alias("b")).distinct(), "links")
        turn += 1
    roots = adopted.pop().withColumnRenamed("parent", "root")
    while adopted:
        later = roots.select(F.col("node").alias("parent"), "root")
        roots = adopted.pop().join(later, "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))
    return roots
