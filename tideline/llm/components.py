"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.storage import stored


def _ranked(n: int, node: str) -> Column:
    return F.struct(F.xxhash64(F.lit(n), node).alias("rank"), F.col(node).alias("node"))


def _jump(pointers: DataFrame) -> DataFrame:
    """Every node's pointer, replaced by the pointer of the node it points to."""
    ahead = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
    return stored(pointers.join(ahead, "root").select("node", F.col("next").alias("root")), "roots")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node with an edge; nodes of one component share a root.

    Each pass points every node to the neighbour, itself included, that a hash of the
    pass ranks lowest, follows the pointers up to four steps, and redraws the edges
    between the nodes reached.  In dense groups few nodes are the lowest around, and the
    hash is new in each pass, so chains shrink too; the number of passes grows with the
    logarithm of the largest component.  Only minima are taken per node, and joins look
    up one row, so a node with very many edges can be split.  Edges with a null end are
    ignored.
    """
    one_way = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    both = stored(one_way.union(one_way.select("b", "a")).distinct(), "edges")
    found, n = None, 0
    while not both.isEmpty():
        lowest = both.groupBy("a").agg(F.min(_ranked(n, "b")).alias("lowest"))
        pointers = lowest.select(F.col("a").alias("node"), F.least(_ranked(n, "a"), "lowest")["node"].alias("root"))
        pointers = _jump(_jump(stored(pointers, "roots")))
        both = stored(
            both.join(pointers.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(pointers.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "edges")
        later = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = pointers if found is None else stored(
            found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots")
        n += 1
    return one_way.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0) if found is None else found
