"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its least node.

    Alternates two steps until nothing changes: each node's larger neighbours
    are re-attached to the least node it sees, then its smaller ones are. Every
    step is a grouped minimum and one join, so a node with very many edges is
    reduced before it is shuffled and split by the adaptive join. Null ends and
    loops carry no link and are ignored; no edges give an empty table.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = stored(pairs.where("a is not null and b is not null and u > v").distinct(), "edges")
    before = _signature(pairs)
    while before[0]:
        pairs = stored(_attach_smaller(_attach_larger(pairs)), "edges")
        after = _signature(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _attach_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.distinct()


def _attach_smaller(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    moved = pairs.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _signature(pairs: DataFrame) -> tuple:
    hashed = F.xxhash64("u", "v")
    return tuple(pairs.agg(F.count("*"), F.sum(hashed.bitwiseAND(0xFFFFFFFF)), F.bit_xor(hashed)).first())
