"""Mixing sources to target weights by iterative proportional fitting.

The documents' tokens are summed up by cell, a combination of source, language
and topic.  Raking then scales the cells in turn to each margin's target
shares until all margins hold together, never above what a cell has.  The
ratio of wanted to present tokens is the probability with which each of the
cell's documents is kept.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Combinations of margins that the driver works on; beyond it, margins are too fine to rake.
MOST_CELLS = 100_000


def rake(cells: pd.DataFrame, margins: Mapping[str, Mapping[str, float] | float], share: float,
         rounds: int = 100) -> np.ndarray:
    """Probability for each cell, from its ``tokens`` and its value in every margin."""
    present = cells["tokens"].to_numpy(dtype=np.float64)
    wanted = present * share
    targets = []
    for column, weights in margins.items():
        codes, values = pd.factorize(cells[column], use_na_sentinel=False)
        held = np.bincount(codes, present)
        if isinstance(weights, Mapping):
            # A value without a weight keeps its share of the tokens.
            named = np.array([value in weights for value in values])
            goal = np.where(named, [weights.get(value, 0.0) for value in values], 0.0)
            rest = held[~named].sum() / held.sum()
            goal = goal / (goal.sum() or 1) * (1 - rest) + np.where(named, 0, held / held.sum())
        else:
            goal = np.power(held, weights) / np.power(held, weights).sum()
        targets.append((codes, np.minimum(goal * present.sum() * share, held)))
    for _ in range(rounds):
        for codes, goal in targets:
            now = np.bincount(codes, wanted)
            wanted = np.minimum(wanted * (goal / np.maximum(now, 1e-9))[codes], present)
    return np.divide(wanted, present, out=np.zeros_like(wanted), where=present > 0)


def largest_share(cells: pd.DataFrame, margins: Mapping[str, Mapping[str, float] | float]) -> tuple[float, np.ndarray]:
    """The largest part of all tokens that can have the wanted shares in every margin, and the cells' probabilities."""
    low, high, total = 0.0, 1.0, cells["tokens"].sum()
    best = np.zeros(len(cells))
    while high - low > 0.005:
        share = (low + high) / 2
        chances = rake(cells, margins, share)
        # Where a value has too few tokens, raking falls short of the share.
        met = (chances * cells["tokens"]).sum() >= 0.999 * share * total
        low, high, best = (share, high, chances) if met else (low, share, best)
    return low, best


def mix_documents(documents: DataFrame, margins: Mapping[str, Mapping[str, float] | float], share: float | None = None,
                  seed: int = 11) -> DataFrame:
    """``documents(doc_id, text, ...)`` with ``tokens``, ``probability`` and ``sampled``.

    ``margins`` gives for each column either target weights by value or a
    power: 0.5 draws shares in proportion to the square root of the present
    tokens, 0 gives equal shares.  ``share`` is the part of all tokens to keep,
    by default the largest with which every margin can have its target.  With a
    larger one, all is kept of what a target asks for more of than there is.

    Tokens are words.  A null margin value is a value of its own; a text
    without words is never sampled.  Rows with equal doc_id and text are drawn
    alike.  An empty table stays empty.  Other columns are kept; those named
    ``tokens``, ``probability`` or ``sampled`` are replaced.
    """
    columns = [c for c in documents.columns if c.lower() not in ("tokens", "probability", "sampled")]
    counted = documents.select(*columns, F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
                               .cast("long").alias("tokens"))
    cell = F.to_json(F.array(*(F.col(name).cast("string") for name in margins)))
    cells = (counted.groupBy(cell.alias("cell"), *(F.col(name).cast("string").alias(name) for name in margins))
             .agg(F.sum("tokens").alias("tokens")).orderBy("cell").limit(MOST_CELLS + 1).toPandas())
    if len(cells) > MOST_CELLS:
        raise ValueError(f"More than {MOST_CELLS} combinations of {', '.join(margins)}; use coarser margins")
    for name in margins:
        cells[name] = [value if isinstance(value, str) else None for value in cells[name]]
    if not cells["tokens"].sum():
        chances = np.zeros(len(cells))
    else:
        chances = largest_share(cells, margins)[1] if share is None else rake(cells, margins, share)
    rated = documents.sparkSession.createDataFrame(
        [(str(name), float(chance)) for name, chance in zip(cells["cell"], chances, strict=True)],
        "`_cell` string, probability double")
    # A number from 0 to 1 that depends on the document alone.
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    joined = counted.join(F.broadcast(rated), cell == F.col("_cell"), "left").drop("_cell")
    return joined.withColumn("sampled", (F.col("tokens") > 0) & (draw < F.col("probability")))
