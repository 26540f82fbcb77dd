"""Comparing all members of a group with each other without gathering the group in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportlake.llm.scratch import Scratch


def pair_cells(scratch: Scratch, groups: DataFrame, most: int) -> DataFrame:
    """``groups(group, node)`` dealt to cells in which every pair of a group meets: ``(node, block, cell)``.

    A group of up to ``most`` nodes is one cell.  A larger one is cut into
    blocks of about ``most`` nodes, and each pair of blocks is a cell, so a
    cell stays near ``2 * most`` nodes however large its group is.
    """
    sizes = scratch.store(groups.groupBy("group").agg(F.ceil(F.count("*") / most).alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = groups.join(sizes, "group").select("group", "node", block.alias("block"), other.alias("other"))
    return dealt.select("node", "block", F.struct("group", F.least("block", "other").alias("low"),
                                                  F.greatest("block", "other").alias("high")).alias("cell"))


def parts_of(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it hangs together with."""
    part = np.arange(len(linked))
    while True:
        lowest = np.minimum(np.where(linked, part[None, :], len(part)).min(axis=1), part)
        lowest = np.minimum(lowest, lowest[lowest])
        if (lowest == part).all():
            return part
        part = lowest
