"""Connected components of a graph of any size and shape.

Every round links each node's larger neighbours, then its smaller ones, to the
smallest node it knows ("large star" and "small star").  The number of rounds
grows with the logarithm of a chain's length, edges never outnumber the input
by more than a constant, and the loop ends only when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.plans.storage import RunTables


def connected_components(edges: DataFrame, tables: RunTables) -> DataFrame:
    """(a, b) links -> (node, component): each linked node with its component's smallest node.

    Node columns may have any orderable type.  Nulls and links of a node to
    itself are ignored; a node without links has no row.
    """
    current = tables.keep(_downward(edges.select("a", "b")))
    mark = _mark(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = tables.keep(both.groupBy("a").agg(F.min("b").alias("low")))
        linked = both.join(lowest, "a").where(F.col("b") > F.col("a"))
        large = tables.keep(_downward(linked.select("b", F.least("a", "low").alias("a"))))
        parents = tables.keep(large.groupBy("a").agg(F.min("b").alias("low")))
        moved = large.join(parents, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = tables.keep(_downward(moved.unionByName(parents.select("a", F.col("low").alias("b")))))
        for done in (current, lowest, large, parents):
            tables.drop(done)
        current, before, mark = after, mark, _mark(after)
        if mark == before:
            roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct links with the larger node in `a`."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _mark(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links: equal marks mean that nothing moved."""
    low, high = F.xxhash64("a", "b").bitwiseAND(0xFFFFFFFF), F.shiftright(F.xxhash64("a", "b"), 32)
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(low), F.sum(high)).first())
