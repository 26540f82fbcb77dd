"""Quality rules: plain limits, then robust multivariate outliers.

Every document gets counts over its whole text.  Two plain limits reject texts
that are too short or mostly repeat themselves.  The rest is judged per
language and source: the counts become a vector of transformed statistics, the
minimum covariance determinant gives a centre and spread that outliers cannot
pull away, and documents too far from the centre (Mahalanobis distance) go.

Scale: texts are read once; the estimates run over the small table of
vectors.  Each concentration step is one aggregation whose rows are (group,
distance class), so a source with a third of all documents is summed up
before the shuffle, and all documents take part in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportlake.llm.scratch import Scratch
from sportlake.llm.words import WordHashes, slices, texts_of, windows

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct")
WINDOW = 5

#: Spread of each statistic that is ordinary in any source; keeps a source whose documents are alike from
#: rejecting slight differences.
ORDINARY_SPREAD = {"word_length": 0.08, "symbols": 0.05, "repeated_lines": 0.1, "repeated_words": 0.1,
                   "variety": 0.04}
STATISTICS = tuple(ORDINARY_SPREAD)
#: Classes of squared distance per doubling, and the highest class.
PER_DOUBLING, HIGHEST = 8, 400


def _repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window found twice or more in the text."""
    if len(hashes) <= WINDOW:
        return 0
    _, which, times = np.unique(windows(hashes, WINDOW), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    if not len(starts):
        return 0
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def text_counts(text: bytes, hashes: WordHashes) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    found = hashes.of(words)
    return (len(words), len(b"".join(words).decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(found), len(lines), len(np.unique(found)))


def count_texts(documents: DataFrame) -> DataFrame:
    """``documents`` with the text replaced by its counts."""
    others = [c for c in documents.columns if c != "text"]
    fields = documents.select(*others).schema.simpleString()[len("struct<"):-1]
    schema = ", ".join([fields, *(f"{name}:bigint" for name in COUNTS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            found = np.array([text_counts(text, hashes) for text in texts_of(batch.column("text"))], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *map(pa.array, found.T.copy())],
                                             names=[*others, *COUNTS])

    return documents.mapInArrow(count, schema)


def _statistics() -> dict[str, Column]:
    """Transformed statistics; the added constants damp the noise of short texts."""
    share = lambda part, whole, damp: F.sqrt(F.col(part) / (F.col(whole) + damp))
    return {"word_length": F.log((F.col("word_chars") + 25) / (F.col("n_words") + 5)),
            "symbols": share("n_symbols", "word_chars", 100),
            "repeated_lines": share("n_dup_lines", "n_lines", 5),
            "repeated_words": share("n_repeat_words", "n_words", 20),
            "variety": F.log(F.col("n_distinct") + 20.0) / F.log(F.col("n_words") + 20.0)}


def _distance() -> Column:
    """Squared Mahalanobis distance from ``centre`` under ``precision`` (row by row)."""
    apart = [F.col(name) - F.col("centre")[i] for i, name in enumerate(STATISTICS)]
    size = len(STATISTICS)
    terms = [apart[i] * apart[j] * F.col("precision")[i * size + j] * (1 if i == j else 2)
             for i in range(size) for j in range(i, size)]
    return sum(terms[1:], terms[0])


def _estimate(classes: pd.DataFrame, share: float) -> tuple[list[float], list[float]]:
    """Centre and precision from the nearest classes that hold ``share`` of a group's rows."""
    classes = classes.sort_values("class")
    before = classes["n"].cumsum() - classes["n"]
    total = classes[before < share * classes["n"].sum()].sum()
    size = len(STATISTICS)
    centre = np.array([total[f"s{i}"] for i in range(size)]) / total["n"]
    spread = np.array([[total[f"p{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)]) / total["n"]
    spread = (spread - np.outer(centre, centre)) * GROWTH + np.diag(np.square(list(ORDINARY_SPREAD.values())))
    return centre.tolist(), np.linalg.inv(spread).ravel().tolist()


#: Makes up for the spread that leaving out the farthest quarter takes away from normal data in five dimensions.
GROWTH = 1.36


def robust_centres(scratch: Scratch, vectors: DataFrame, share: float, steps: int) -> DataFrame:
    """``(pool, centre, precision)`` by concentration steps from the medians."""
    size = len(STATISTICS)
    quarters = [F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in STATISTICS]
    widths = [F.pow((F.col(n)[2] - F.col(n)[0]) / 1.349, 2) + s * s for n, s in ORDINARY_SPREAD.items()]
    centres = scratch.store(vectors.groupBy("pool").agg(*quarters).select(
        "pool", F.array(*(F.col(n)[1] for n in STATISTICS)).alias("centre"),
        F.array(*(1 / widths[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size)))
        .alias("precision")))
    sums = [F.count("*").alias("n"), *(F.sum(n).alias(f"s{i}") for i, n in enumerate(STATISTICS)),
            *(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"p{i}_{j}")
              for i in range(size) for j in range(i, size))]

    def concentrate(classes: pd.DataFrame) -> pd.DataFrame:
        centre, precision = _estimate(classes, share)
        return pd.DataFrame({"pool": classes["pool"].iloc[:1], "centre": [centre], "precision": [precision]})

    for _ in range(steps):
        step = F.least(F.floor(F.log2(_distance() + 0.01) * PER_DOUBLING) + 60, F.lit(HIGHEST))
        classes = vectors.join(centres, "pool").groupBy("pool", step.cast("int").alias("class")).agg(*sums)
        centres = scratch.store(classes.groupBy("pool").applyInPandas(concentrate, centres.schema))
    return centres


def judge_quality(documents: DataFrame, fewest_words: int = 10, most_repeated_percent: int = 20,
                  share: float = 0.75, steps: int = 4, smallest_pool: int = 200, farthest: float = 25.7) -> DataFrame:
    """Counts and verdict for every row of ``documents(doc_id, text, lang, source)``.

    Returns ``doc_id``, ``text_key`` (hash of the text, which tells apart rows
    that share a doc_id), the counts, ``base_failed`` (fewer than
    ``fewest_words`` words, or more than ``most_repeated_percent`` percent of
    them in repeated windows), ``distance`` (squared Mahalanobis distance from
    the centre of the document's pool, null if base_failed) and ``kept``.

    A pool is a language and source; one with fewer than ``smallest_pool``
    documents is judged by the centre of its whole language, large sources
    included, and a small language by that of all documents.  ``farthest`` is the squared distance up to which documents are
    kept; 25.7 is exceeded by one in 10,000 normal vectors.  Null or empty texts have zero words and fail; a null language or
    source is a value of its own; repeated rows are judged alike, each on its
    own row.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "quality")
    counted = scratch.store(count_texts(
        documents.select("doc_id", "text", "lang", "source", F.xxhash64("text").alias("text_key"))))
    failed = ((F.col("n_words") < fewest_words)
              | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")))
    counted = counted.withColumn("base_failed", failed)

    pools = scratch.store(counted.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n")))
    languages = scratch.store(pools.groupBy(F.col("lang").alias("of_lang")).agg(
        F.sum("n").alias("n_lang"), F.min("n").alias("n_least")))
    small_language = not languages.where(F.col("n_lang") < smallest_pool).isEmpty()
    own = F.when(F.col("n") >= smallest_pool, F.to_json(F.array("lang", "source")))
    whole = F.when(F.col("n_lang") >= smallest_pool, F.to_json(F.array("lang")))
    # A document counts in every pool that covers it and by which some document is judged.
    named = scratch.store(pools.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        "of_lang", F.col("source").alias("of_source"), F.coalesce(own, whole, F.lit("[]")).alias("pool"),
        F.array_compact(F.array(own, F.when(F.col("n_least") < smallest_pool, whole),
                                F.lit("[]" if small_language else None).cast("string"))).alias("counts_in")))
    fits = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    vectors = scratch.store(counted.where("not base_failed").join(named, fits)
                            .select("counts_in", *(x.alias(name) for name, x in _statistics().items())))
    centres = robust_centres(scratch, vectors.select(F.explode("counts_in").alias("pool"), *STATISTICS), share, steps)

    placed = scratch.store(named.join(centres, "pool"))
    judged = counted.withColumns(_statistics()).join(placed, fits & ~F.col("base_failed"), "left")
    return (judged.withColumn("distance", _distance())
            .select("doc_id", "text_key", *COUNTS, "base_failed", "distance",
                    F.coalesce(~F.col("base_failed") & (F.col("distance") <= farthest), F.lit(False)).alias("kept")))
