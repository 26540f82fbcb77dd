"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportlake.llm.scratch import Scratch


def connected_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links(a, b)``; linked nodes share their root.

    In each round a node hooks to the lowest of itself and its neighbours, in
    the order of their hashes, and the links are redrawn between the nodes
    hooked to.  Hashed order makes paths shrink by a constant share a round,
    so the number of rounds grows with the logarithm of the longest path.  A
    node with very many links is summed up before the shuffle and split by
    adaptive joins.  Self-links are ignored; a null on either side is no link.
    """
    links = links.where("a <> b")
    edges = scratch.store(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct())
    rounds = []
    while not rounds or not edges.isEmpty():
        lowest = F.least(F.min(_ranked("b")), _ranked("a"))
        hooks = scratch.store(edges.groupBy("a").agg(lowest.alias("low"))
                              .select(F.col("a").alias("node"), F.col("low.node").alias("root")))
        rounds.append(hooks)
        redrawn = (edges.join(hooks.toDF("a", "to_a"), "a").join(hooks.toDF("b", "to_b"), "b")
                   .where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
        edges = scratch.store(redrawn)
    return scratch.store(reduce(_follow, rounds[1:], rounds[0]))


def _ranked(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))


def _follow(found: DataFrame, hooks: DataFrame) -> DataFrame:
    """Replace each root by what it hooked to in a later round."""
    return (found.join(hooks.toDF("root", "next"), "root", "left")
            .select("node", F.coalesce("next", "root").alias("root")))
