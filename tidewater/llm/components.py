"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _to_smallest(ends: DataFrame, keep_smaller: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node around it."""
    least = ends.groupBy("a").agg(F.min("b").alias("low"))
    around = ends.join(least, "a").withColumn("low", F.least("a", "low"))
    if keep_smaller:
        moved = around.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    else:
        moved = around.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but the smallest of each
    component; component is the smallest node that can be reached.

    Alternates two steps until nothing changes: larger neighbours of a node are
    pointed at the smallest node around it, then smaller ones are. The number of
    rounds grows with the logarithm of the longest path. Null ends and links from
    a node to itself are ignored.
    """
    now = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .where("a > b").distinct().checkpoint())
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = now.union(now.select("b", "a"))
        now = _to_smallest(_to_smallest(both, False), True).checkpoint()
