"""Language-model scores by Katz backoff over word pairs.

A word pair seen in training keeps its relative frequency, discounted by
Good-Turing; what the discounts free goes to the other words in proportion to
their own, equally discounted frequency.  The backoff weight of each context
makes its probabilities add up to one exactly.

The model is two tables in shared storage: words and word pairs by 64-bit
hash.  The probability of a text splits into one term per word and one per
stored pair, so scoring looks each up once.  The most frequent words and pairs
(a fixed number) go to every task; only the rest is shuffled, which keeps the
hot keys out of the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportlake.llm.scratch import Scratch
from sportlake.llm.words import WordHashes, mix, slices, texts_of

#: Entries that every task holds in memory; 24 bytes each.
MOST_FREQUENT = 100_000
#: Counts up to which Good-Turing discounts apply.
DISCOUNTED = 5

START, END = np.uint64(1), np.uint64(2)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def pair_keys(words: np.ndarray) -> np.ndarray:
    """Keys of neighbouring words."""
    return mix(words[:-1] * _MIX + mix(words[1:]))


def _tokens(text: bytes, hashes: WordHashes) -> np.ndarray:
    return np.concatenate([[START], hashes.of(text.lower().split()), [END]])


def _counts(documents: DataFrame, pairs: bool) -> DataFrame:
    """Words, or word pairs, of the texts and how often each occurs in a slice of the table."""
    schema = "context long, word long, n int" if pairs else "key long, n int"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text", 2 << 20):
            texts = [_tokens(text, hashes) for text in texts_of(batch.column("text"))]
            if pairs:
                _, first, n = np.unique(np.concatenate([pair_keys(text) for text in texts]),
                                        return_index=True, return_counts=True)
                columns = [np.concatenate([text[:-1] for text in texts])[first],
                           np.concatenate([text[1:] for text in texts])[first]]
            else:
                keys, n = np.unique(np.concatenate([text[1:] for text in texts]), return_counts=True)
                columns = [keys]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c.view(np.int64)) for c in columns), pa.array(n.astype(np.int32))],
                names=["context", "word", "n"] if pairs else ["key", "n"])

    return documents.select("text").mapInArrow(count, schema)


def _with_keys(pairs: DataFrame) -> DataFrame:
    """``pairs(context, word, c)`` with the keys under which texts look them up."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "word"))
            keys = mix(context * _MIX + mix(word)).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], names=["context", "word", "c", "key"])

    return pairs.mapInArrow(add, "context long, word long, c long, key long")


def discounts(times: dict[int, int]) -> list[float]:
    """Good-Turing discounts of the counts 1 to ``DISCOUNTED``; ``times`` tells how many keys have each count."""
    found = []
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * times.get(r + 1, 0) / (r * times[r]) if times.get(r) else 0.0
        # Few or odd data can turn the estimate around; half an occurrence is then given up.
        found.append(ratio if 0 < ratio < 1 else (r - 0.5) / r)
    return found


def _discounted(count: str, by: list[float]) -> Column:
    """The count less its discount; high counts give up a tenth of an occurrence, so no context lacks mass."""
    found = F.col(count) - 0.1
    for r, discount in enumerate(by, 1):
        found = F.when(F.col(count) == r, r * discount).otherwise(found)
    return found


def _times(counted: DataFrame) -> dict[int, int]:
    few = counted.where(F.col("c") <= DISCOUNTED + 1).groupBy("c").agg(F.count("*").alias("n"))
    return {row.c: row.n for row in few.collect()}


def _frequent(terms: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in rising order and their terms, of the most frequent entries."""
    size = F.floor(4 * F.log2("c"))
    sizes = sorted(terms.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect(), reverse=True)
    fits = [row.size for row, n in zip(sizes, np.cumsum([row.n for row in sizes]), strict=True) if n <= MOST_FREQUENT]
    rows = terms.where(size >= fits[-1]) if fits else terms.limit(0)
    rows = rows.select("key", "model", "base", "known").toPandas().sort_values("key")
    return rows["key"].to_numpy(np.int64), rows[["model", "base", "known"]].to_numpy(np.float64)


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents that are not held out, and score all of ``documents(doc_id, text)``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training has), ``train_tokens``, ``base_score``
    (log10 probability under add-one word frequencies) and ``score`` (log10
    probability under the model, where all unknown words are one).

    A null or empty text is its end alone.  Repeated rows are trained on and
    scored each on its own; a null ``held_out`` counts as false.  Without any
    training text all words are unknown.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "language-model")
    rows = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where("not held_out")

    words = scratch.store(_counts(training, False).groupBy("key").agg(F.sum("n").alias("c")))
    total, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    ends = words.where(F.col("key") == int(END)).agg(F.coalesce(F.max("c"), F.lit(0))).first()[0]
    mass = _discounted("c", discounts(_times(words)))
    unknown = math.log10(max(1 - (words.agg(F.sum(mass)).first()[0] or 0) / total, 1e-12)) if total else 0.0
    least = -math.log10(total + distinct + 1)
    words = words.select("key", "c", (mass / max(total, 1)).alias("p"))

    pairs = _counts(training, True).groupBy("context", "word").agg(F.sum("n").alias("c"))
    pairs = scratch.store(_with_keys(pairs))
    kept = _discounted("c", discounts(_times(pairs)))
    sizes = words.select(F.col("key").alias("context"), F.col("c").alias("size")).where(F.col("key") != int(END))
    sizes = sizes.union(words.where(F.col("key") == int(END)).select(F.lit(int(START)), "c"))
    # Words and pairs grow with the corpus: their joins are merged, never broadcast from a small estimate.
    rated = scratch.store(pairs.join(words.select(F.col("key").alias("word"), "p").hint("merge"), "word")
                          .join(sizes.hint("merge"), "context")
                          .select("key", "c", "context", "p", (kept / F.col("size")).alias("q")))
    # What the stored pairs leave of a context, over what their words leave of the word frequencies.
    weights = scratch.store(rated.groupBy("context").agg(
        F.log10(F.greatest(1 - F.sum("q"), F.lit(1e-12)) / F.greatest(1 - F.sum("p"), F.lit(1e-12))).alias("weight")))

    # Terms say by how much a text's score exceeds that of as many unknown words.
    of_words = words.join(weights.withColumnRenamed("context", "key").hint("merge"), "key", "left").select(
        "key", "c", (F.log10("p") + F.coalesce("weight", F.lit(0.0)) - unknown).alias("model"),
        F.log10(F.col("c") + 1.0).alias("base"), F.lit(1).alias("known"))
    of_pairs = rated.join(weights.hint("merge"), "context").select(
        "key", "c", (F.log10("q") - F.log10("p") - F.col("weight")).alias("model"), F.lit(0.0).alias("base"),
        F.lit(0).alias("known"))
    terms = scratch.store(of_words.union(of_pairs))
    frequent, values = _frequent(terms)
    start = weights.where(F.col("context") == int(START)).agg(F.max("weight")).first()[0] or 0.0

    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    split = lambda rest: numbered.mapInArrow(
        lambda batches: _looked_up(batches, frequent, values, rest),
        "row long, key long, n long" if rest else
        "row long, doc_id long, held_out boolean, n_tokens long, model double, base double, known double")
    looked_up = split(True).join(terms.hint("merge"), "key").groupBy("row").agg(
        *(F.sum(F.col("n") * F.col(name)).alias(f"more_{name}") for name in ("model", "base", "known")))
    both = lambda name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0.0))
    return split(False).join(looked_up.hint("merge"), "row", "left").select(
        "doc_id", "held_out", "n_tokens", both("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (both("base") + F.col("n_tokens") * least).alias("base_score"),
        (both("model") + F.col("n_tokens") * unknown + start).alias("score"))


def _looked_up(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, values: np.ndarray,
               rest: bool) -> Iterator[pa.RecordBatch]:
    """Each text's sums over the frequent keys, or the keys that are not among them."""
    hashes = WordHashes()
    for batch in slices(batches, "text", 2 << 20):
        texts = [_tokens(text, hashes) for text in texts_of(batch.column("text"))]
        keys = np.concatenate([part for text in texts for part in (text[1:], pair_keys(text))]).view(np.int64)
        sizes = np.array([len(text) - 1 for text in texts])
        owner = np.repeat(np.arange(len(texts)), 2 * sizes)
        at = np.minimum(np.searchsorted(frequent, keys), max(len(frequent) - 1, 0))
        known = frequent[at] == keys if len(frequent) else np.zeros(len(keys), dtype=bool)
        if rest:
            order = np.lexsort((keys[~known], owner[~known]))
            owner, keys = owner[~known][order], keys[~known][order]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(keys) != 0)])[:len(keys)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(owner[new])), pa.array(keys[new]),
                 pa.array(np.diff(np.append(new, len(keys))))], names=["row", "key", "n"])
        else:
            sums = [np.bincount(owner[known], values[at[known], i], len(texts)) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "held_out")), pa.array(sizes), *map(pa.array, sums)],
                names=["row", "doc_id", "held_out", "n_tokens", "model", "base", "known"])
