"""Repeated passages across documents by collinear chaining of shared seeds.

Seeds are hashes of five words, picked by minimizers: the smallest of every
few neighbouring hashes, so two copies of a passage pick the same ones.  A
seed in several documents ties each of them to the first and to the nearest
earlier one, so a passage in thousands of documents gives about as many
matches, not as many pairs.  A document's matches with an earlier one are
chained in the order of both texts under a cost for gaps, with a Fenwick tree
for the best chain so far.  Along a chain the words of the two texts are
aligned; a passage is a long enough part of it in which most words have a
partner.

Seeds outside the passages found so may belong to one that another document
has.  These are looked up once more, in all earlier documents that have the
seed and a second one at a passage's distance from it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportlake.llm.scratch import Scratch
from sportlake.llm.words import WordHashes, mix, slices, texts_of, windows

SEED_WORDS = 5
#: Neighbouring seeds of which one is kept.
NEIGHBOURS = 8
#: Score of a seed and cost of each word that a chain skips in either text.
SEED_SCORE, GAP_COST = 4.0, 0.05

#: Words between two seeds beyond which texts of different length there are no longer one passage.
WIDEST_GAP = 100
#: Words before and after a chain that are compared too, and to whose multiples the compared words are rounded.
MARGIN = 32
#: Words between neighbouring seeds of a passage up to which all earlier documents are searched for it.
SEED_STEP = 30

#: Stands for a null doc_id, which sorts before all others.
NO_ID = -1 << 63

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def minimizers(values: np.ndarray) -> np.ndarray:
    """Places of the seeds kept of a text's runs of words."""
    near = min(NEIGHBOURS, len(values))
    lowest = np.lib.stride_tricks.sliding_window_view(values, near).argmin(axis=1)
    return np.unique(lowest + np.arange(len(lowest)))


def seeds_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values and places of a text's seeds."""
    if len(words) < SEED_WORDS:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    values = windows(words.astype(np.uint64), SEED_WORDS)
    places = minimizers(values)
    values = values[places]
    # A few words said over and over give the same seed again and again; numbered, it tells the places of such a run apart.
    new = np.append(True, (values[1:] != values[:-1]) | (np.diff(places) > NEIGHBOURS))
    number = (places - places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]) // NEIGHBOURS
    kept = new | np.append(True, np.diff(number) != 0)
    return (values ^ mix(number.astype(np.uint64)))[kept], places[kept]


def least_span(fewest_words: int) -> int:
    """Words from the first to the last seed of the shortest passage; some at either end have no seed of their own."""
    return max(1, fewest_words - SEED_WORDS - 2 * (NEIGHBOURS - 1))


class BestBefore:
    """Fenwick tree of the best score, and who has it, over all positions up to a given one."""

    def __init__(self, size: int) -> None:
        self.best = [(-1e18, -1)] * (size + 1)

    def put(self, position: int, score: float, owner: int) -> None:
        position += 1
        while position < len(self.best):
            if score > self.best[position][0]:
                self.best[position] = (score, owner)
            position += position & -position

    def get(self, position: int) -> tuple[float, int]:
        """The best strictly before ``position``."""
        found = (-1e18, -1)
        while position:
            found = max(found, self.best[position])
            position -= position & -position
        return found


def chains(here: np.ndarray, there: np.ndarray) -> list[list[int]]:
    """Collinear chains of matches between places in two texts, the best first; no match is in two."""
    order = np.lexsort((-there, here))
    step, other = np.diff(here[order]), np.diff(there[order])
    if np.all((step > 0) & (other > 0) & (GAP_COST * (step + other) < SEED_SCORE)):
        return [order.tolist()] if len(order) > 1 else []
    ranks = np.unique(there, return_inverse=True)[1]
    tree, score, back = BestBefore(int(ranks.max()) + 1), np.empty(len(here)), np.full(len(here), -1)
    for i in order:
        reach = GAP_COST * float(here[i] + there[i])
        before, owner = tree.get(int(ranks[i]))
        # Seeds of equal place here come in falling order there, so none follows another.
        score[i] = SEED_SCORE + max(0.0, before - reach)
        back[i] = owner if before > reach else -1
        tree.put(int(ranks[i]), score[i] + reach, int(i))
    found, used = [], np.zeros(len(here), dtype=bool)
    for i in np.argsort(-score, kind="stable"):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(int(i))
            i = back[i]
        if len(chain) > 1:
            found.append(chain[::-1])
    return found


def candidates(here: np.ndarray, there: np.ndarray, fewest_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in both texts of the seeds of each stretch that may hold a passage."""
    for chain in chains(here, there) if len(here) > 1 else []:
        ours, theirs = here[chain], there[chain]
        step, other = np.diff(ours), np.diff(theirs)
        cuts = np.flatnonzero((np.maximum(step, other) > WIDEST_GAP) & (step != other)) + 1
        for ours, theirs in zip(np.split(ours, cuts), np.split(theirs, cuts), strict=True):
            if ours[-1] - ours[0] >= least_span(fewest_words):
                yield ours, theirs


def beside(equal: np.ndarray) -> np.ndarray:
    """Of the words from a seed outward, equal or not: those next to it, and further ones that are as many in a row as a seed has."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]])))
    kept = np.zeros(len(equal), dtype=bool)
    for start, stop in edges.reshape(-1, 2).tolist():
        kept[start:stop] = not start or stop - start >= SEED_WORDS
    return kept


def partners(ours: np.ndarray, theirs: np.ndarray, here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """For each of our words the place of its partner in the other text, or -1; ``here`` and ``there`` are seeds."""
    found = np.full(len(ours), -1)
    first, other = here[0], there[0]
    size = min(first, other)
    alike = beside((ours[first - size:first] == theirs[other - size:other])[::-1])[::-1]
    found[first - size:first] = np.where(alike, np.arange(other - size, other), -1)
    last, other = here[-1], there[-1]
    size = min(len(ours) - last, len(theirs) - other)
    alike = beside(ours[last:last + size] == theirs[other:other + size])
    found[last:last + size] = np.where(alike, np.arange(other, other + size), -1)
    step, ends = np.diff(here), (here[0], here[-1])
    places = np.arange(*ends) + np.repeat(there[:-1] - here[:-1], step)
    equal = ours[slice(*ends)] == theirs[np.minimum(places, len(theirs) - 1)]
    differ = np.add.reduceat(~equal, here[:-1] - first, dtype=np.int64)
    straight = (step == np.diff(there)) & ((step > WIDEST_GAP) | (differ < 2))
    found[slice(*ends)] = np.where(equal & np.repeat(straight, step), places, -1)
    for i in np.flatnonzero(~straight):
        low, start = int(here[i]), int(there[i])
        a, b = ours[low:here[i + 1]].tolist(), theirs[start:there[i + 1]].tolist()
        for block in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks():
            found[low + block.a:low + block.a + block.size] = np.arange(start + block.b, start + block.b + block.size)
    return found


def alike_parts(paired: np.ndarray, fewest_words: int, similarity: float) -> Iterator[tuple[int, int]]:
    """Parts of at least ``fewest_words`` words, ``similarity`` of them paired, that begin and end with a paired one."""
    left = [(0, len(paired))]
    while left:
        low, high = left.pop()
        if high - low < fewest_words:
            continue
        part = paired[low:high]
        total = np.concatenate([[0.0], np.cumsum(part - similarity)])
        starts = np.where(part, total[:-1], np.inf)[:len(part) - fewest_words + 1]
        gain = np.where(part, total[1:], -np.inf)[fewest_words - 1:] - np.minimum.accumulate(starts)
        best = int(gain.argmax())
        if gain[best] > -1e-6:
            start, end = low + int(starts[:best + 1].argmin()), low + best + fewest_words
            yield start, end
            left += [(low, start), (end, high)]


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def _version() -> Column:
    """Tells apart rows that share a doc_id."""
    return F.pmod(F.xxhash64("text"), F.lit(1 << 16)).cast("int")


def _hashed(documents: DataFrame) -> DataFrame:
    """``(id, version, words)``: the texts with two bytes of hash for each word."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            words = [hashes.of(text.lower().split()).astype(np.uint16).tobytes() for text in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("version"), pa.array(words, pa.binary())],
                                             names=["id", "version", "words"])

    return documents.select(_id().alias("id"), _version().alias("version"), "text").mapInArrow(
        shorten, "id long, version int, words binary")


def _seeds(hashed: DataFrame) -> DataFrame:
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words", 4 << 20):
            found = [seeds_of(np.frombuffer(words, np.uint16)) for words in batch.column("words").to_pylist()]
            row = pa.array(np.repeat(np.arange(len(found)), [len(values) for values, _ in found]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([values for values, _ in found]).view(np.int64)),
                 batch.column("id").take(row), batch.column("version").take(row),
                 pa.array(np.concatenate([places for _, places in found]).astype(np.int32))],
                names=["seed", "id", "version", "place"])

    return hashed.mapInArrow(pick, "seed long, id long, version int, place int")


def _sorted_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of each row with the seed's first document and the nearest earlier one, from rows in order."""
    kept, passed = np.empty((4, 0), dtype=np.int64), 0
    names = ("seed", "id", "version", "here", "other_id", "other_version", "there", "earlier")
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([kept, [batch.column(i).to_numpy().astype(np.int64) for i in range(4)]], axis=1)
        index, changed = np.arange(rows.shape[1]), np.diff(rows[:3], axis=1) != 0
        starts = np.append(True, changed.any(axis=0))
        first = np.maximum.accumulate(np.where(np.append(True, changed[0]), index, 0))
        own = np.maximum.accumulate(np.where(starts, index, 0))
        before = np.where(own > first, own[own - 1], first)
        # Documents that have the row's seed before it; of those in earlier batches only some are kept.
        earlier = np.cumsum(starts)
        earlier -= earlier[first]
        earlier[first == 0] += passed - earlier[kept.shape[1] - 1] if kept.shape[1] else 0
        new = index >= kept.shape[1]
        for which, here, other, count in ((new & starts & (earlier == 1), first, first, 0 * earlier),
                                          (new & (earlier > 0), index, first, earlier),
                                          (new & (earlier > 1), index, before, np.full(len(index), -1))):
            columns = [*rows[:, here[which]], *rows[1:, other[which]], count[which]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column.astype(np.int64 if name in ("seed", "id", "other_id") else np.int32))
                 for name, column in zip(names, columns, strict=True)], names=names)
        kept, passed = rows[:, np.unique([first[-1], before[-1], own[-1]])], earlier[-1]


def _matches(seeds: DataFrame) -> DataFrame:
    """``(seed, id, version, here, other_id, other_version, there, earlier)``: seeds that several documents have.

    ``earlier`` counts the documents that have the seed before this one.  It is
    0 in a row for the first of them, matched with itself, and -1 in a row's
    second match, with the nearest earlier document.
    """
    order = ["seed", "id", "version", "place"]
    return seeds.repartition("seed").sortWithinPartitions(*order).mapInArrow(
        _sorted_matches, "seed long, id long, version int, here int, other_id long, other_version int, there int, earlier int")


def repeated_passages(documents: DataFrame, fewest_words: int = 30, similarity: float = 0.8) -> DataFrame:
    """Passages of ``documents(doc_id, text)`` that an earlier document has too, if slightly changed.

    Returns one row per passage: ``doc_id``, ``version`` (tells apart rows
    that share a doc_id), ``start`` and ``end`` (words, from 0),
    ``first_doc_id`` (a document with a smaller doc_id that has the passage)
    and ``first_start``.  At least ``similarity`` of a passage's words, the first and
    last among them, stand in the other document in the same order.  A passage
    within another one of the same document is left out.

    Null and short texts have no passages; rows equal in doc_id and text count
    as one document; a null doc_id sorts before all others.  Passages repeated
    only within one document are left alone.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "substrings")
    hashed = scratch.store(_hashed(documents))
    matches = scratch.store(_matches(_seeds(hashed)))
    found = scratch.store(_passages(scratch, hashed, matches.where("earlier <> 0"), fewest_words, similarity))
    more = _passages(scratch, hashed, _other_matches(scratch, matches, found, fewest_words), fewest_words, similarity)
    return _outermost(found.union(more))


def _other_matches(scratch: Scratch, matches: DataFrame, found: DataFrame, fewest_words: int) -> DataFrame:
    """Matches of seeds outside the passages ``found`` with all earlier documents that have two seeds of a passage.

    Only seeds in more than two earlier documents have any left to look at.
    """
    spans = found.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    inside = F.exists("spans", lambda s: (s["start"] <= F.col("here")) & (s["end"] >= F.col("here") + SEED_WORDS))
    left = scratch.store(matches.where("earlier > 2").join(spans.hint("merge"), ["id", "version"], "left")
                         .where(~F.coalesce(inside, F.lit(False))).select("seed", "id", "version", "here"))
    wanted = left.select("seed", F.lit(True).alias("wanted")).distinct()
    held = matches.where("earlier >= 0").select("seed", "id", "version", "here").join(wanted.hint("merge"), "seed", "left")
    asking = left.withColumn("asks", F.lit(True))
    rows = held.select("seed", "id", "version", "here", F.coalesce("wanted", F.lit(False)).alias("wanted"), F.lit(False).alias("asks"))
    rows = rows.union(asking.select("seed", "id", "version", "here", F.lit(True), "asks"))
    gathered = rows.groupBy("id", "version").agg(
        F.collect_list(F.struct("here", "seed", "wanted", "asks")).alias("seeds")).where(F.exists("seeds", lambda s: s["wanted"]))
    least = least_span(fewest_words)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("seeds")
            row = np.repeat(np.arange(batch.num_rows), np.diff(column.offsets.to_numpy()))
            here, seed, wanted, asks = (x.to_numpy(zero_copy_only=False) for x in column.flatten().flatten())
            # A seed that asks comes twice; the row that asks is the one to keep.
            order = np.lexsort((~asks, seed, here, row))
            row, here, seed, wanted, asks = (x[order] for x in (row, here, seed, wanted, asks))
            new = np.append(True, (np.diff(row) != 0) | (np.diff(here) != 0))[:len(row)]
            row, here, seed, wanted, asks = (x[new] for x in (row, here, seed, wanted, asks))
            for step in range(1, len(row)):
                far = np.where(row[step:] == row[:-step], here[step:] - here[:-step], least + SEED_STEP + 1)
                if far.min() > least + SEED_STEP:
                    break
                a = np.flatnonzero((far >= least) & (far <= least + SEED_STEP) & (wanted[step:] | wanted[:-step]))
                b, values = a + step, seed.view(np.uint64)
                keys = mix(mix(values[a]) + values[b]).view(np.int64)
                # An earlier document that has the two seeds in several places is looked at in the first.
                first = np.zeros(len(a), dtype=bool)
                first[np.unique(np.stack([row[a], keys]), axis=1, return_index=True)[1]] = True
                which = pa.array(row[a])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), batch.column("id").take(which), batch.column("version").take(which),
                     pa.array(here[a]), pa.array(here[b]), pa.array(asks[a] | asks[b]), pa.array(first)],
                    names=["pair", "id", "version", "here", "last", "asks", "first"])

    pairs = scratch.store(gathered.mapInArrow(
        pair, "pair long, id long, version int, here int, last int, asks boolean, first boolean"))
    others = pairs.where("first").select("pair", F.col("id").alias("other_id"), F.col("version").alias("other_version"),
                          F.col("here").alias("there"), F.col("last").alias("other_last"))
    before = (F.col("other_id") < F.col("id")) | ((F.col("other_id") == F.col("id")) & (F.col("other_version") < F.col("version")))
    both = pairs.where("asks").join(others.hint("merge"), "pair").where(before)
    ends = F.array(F.struct("here", "there"), F.struct(F.col("last").alias("here"), F.col("other_last").alias("there")))
    return both.select("id", "version", "other_id", "other_version", F.inline(ends)).distinct()


def _passages(scratch: Scratch, hashed: DataFrame, matches: DataFrame, fewest_words: int, similarity: float) -> DataFrame:
    """Passages along the chains of ``matches(id, version, here, other_id, other_version, there)``."""
    gathered = matches.groupBy("id", "version").agg(
        F.collect_list(F.struct("other_id", "other_version", "there", "here")).alias("matches"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            matches, ends = batch.column("matches"), batch.column("matches").offsets.to_numpy()
            fields = [matches.values.field(i).to_numpy().astype(np.int64) for i in range(4)]
            for i, (low, high) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                found = np.array([field[low:high] for field in fields])
                found = found[:, np.lexsort(found[::-1])]
                new = (np.diff(found[:2], axis=1) != 0).any(axis=0)
                for part in np.split(found, np.flatnonzero(new) + 1, axis=1):
                    rows += [(i, part[0, 0], part[1, 0], ours, theirs)
                             for ours, theirs in candidates(part[3], part[2], fewest_words)]
            which, other_id, other_version, here, there = zip(*rows, strict=True) if rows else [()] * 5
            which, edges = pa.array(which, pa.int64()), []
            for places in (here, there):
                edges += [[max(0, int(x[0]) // MARGIN - 1) * MARGIN for x in places],
                          [(int(x[-1]) // MARGIN + 3) * MARGIN for x in places]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(which), batch.column("version").take(which), pa.array(other_id, pa.int64()),
                 pa.array(other_version, pa.int32()), pa.array(here, pa.list_(pa.int32())),
                 pa.array(there, pa.list_(pa.int32())), *(pa.array(x, pa.int32()) for x in edges)],
                names=["id", "version", "other_id", "other_version", "here", "there", "low", "high", "other_low",
                       "other_high"])

    found = scratch.store(gathered.mapInArrow(
        chain, "id long, version int, other_id long, other_version int, here array<int>, there array<int>, "
               "low int, high int, other_low int, other_high int"))
    return _aligned(scratch, hashed, found, fewest_words, similarity)


def _words_between(scratch: Scratch, hashed: DataFrame, spans: DataFrame) -> DataFrame:
    """``spans(id, version, low, high)`` with the ``words`` there."""
    part = F.substring("words", 2 * F.col("low") + 1, 2 * (F.col("high") - F.col("low")))
    # Both sides grow with the corpus: merged, never broadcast from a small estimate.
    found = hashed.join(spans.distinct().hint("merge"), ["id", "version"]).select("id", "version", "low", "high", part.alias("words"))
    # Rows repeated as they are give their words once.
    return scratch.store(found.groupBy("id", "version", "low", "high").agg(F.first("words").alias("words")))


def _aligned(scratch: Scratch, hashed: DataFrame, found: DataFrame, fewest_words: int, similarity: float) -> DataFrame:
    """Passages in the candidate stretches ``found``, by the words of both texts."""
    names = ["id", "version", "low", "high"]
    others = [f"other_{name}" for name in names]
    words = _words_between(scratch, hashed, found.select(*names).union(found.select(*others)))
    both = found.join(words, names).join(words.toDF(*others, "other_words"), others).select(
        "id", "version", "other_id", "here", "there", "low", "other_low", "words", "other_words")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = [batch.column(name).to_pylist() for name in ("words", "other_words", "low", "other_low")]
            seeds = [batch.column(name) for name in ("here", "there")]
            for i, (ours, theirs, low, other_low) in enumerate(zip(*columns, strict=True)):
                here, there = (places[i].values.to_numpy() for places in seeds)
                found = partners(np.frombuffer(ours, np.uint16), np.frombuffer(theirs, np.uint16),
                                 here - low, there - other_low)
                rows += [(i, low + start, low + end, other_low + found[start])
                         for start, end in alike_parts(found >= 0, fewest_words, similarity)]
            which, start, end, first_start = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            which = pa.array(which)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).take(which) for name in ("id", "version")), pa.array(start), pa.array(end),
                 batch.column("other_id").take(which), pa.array(first_start)],
                names=["id", "version", "start", "end", "first", "first_start"])

    return both.mapInArrow(align, "id long, version int, start long, end long, first long, first_start long")


def _outermost(found: DataFrame) -> DataFrame:
    """Passages that lie in no other one of their document; of equal ones, that with the earliest document."""
    before = (Window.partitionBy("id", "version").orderBy("start", F.desc("end"), "first", "first_start")
              .rowsBetween(Window.unboundedPreceding, -1))
    no_id = F.lit(NO_ID)
    return (found.withColumn("reached", F.max("end").over(before)).where("reached is null or reached < end")
            .select(F.nullif("id", no_id).alias("doc_id"), "version", "start", "end",
                    F.nullif("first", no_id).alias("first_doc_id"), "first_start"))


def cut_words(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """The text without the words in ``spans``, nor the white space that follows them."""
    places = [match.start() for match in _WORD.finditer(text)] + [len(text)]
    kept, position = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        kept.append(text[position:max(position, places[span["start"]])])
        position = max(position, places[min(span["end"], len(places) - 1)])
    return b"".join([*kept, text[position:]])


def drop_repeated_passages(documents: DataFrame, fewest_words: int = 30, similarity: float = 0.8) -> DataFrame:
    """``documents`` with each repeated passage cut from all but its first document.

    Every row stays, with an empty text if nothing else is left, and ``n_chars``
    follows the text where there is such a column.  Texts without repeated
    passages come back unchanged, null included.
    """
    scratch = Scratch(documents.sparkSession, "cut-passages")
    # Names that no column of the documents has.
    of, version, passages = "passages: doc_id", "passages: version", "passages: spans"
    found = repeated_passages(documents, fewest_words, similarity)
    spans = scratch.store(found.groupBy(F.col("doc_id").alias(of), F.col("version").alias(version))
                          .agg(F.collect_list(F.struct("start", "end")).alias(passages)))
    joined = documents.join(spans, F.col("doc_id").eqNullSafe(F.col(of)) & (_version() == F.col(version)), "left")
    joined = joined.drop(of, version)
    names = [c for c in joined.columns if c not in ("text", passages)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut_words(text, spans).decode("utf-8", "replace") for text, spans in
                     zip(texts_of(batch.column("text")), batch.column(passages).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.string())],
                                             names=[*names, "text"])

    changed = joined.where(F.col(passages).isNotNull()).select(*names, "text", passages).mapInArrow(
        cut, documents.select(*names, "text").schema)
    whole = changed.select(*documents.columns).union(joined.where(F.col(passages).isNull()).select(*documents.columns))
    if "n_chars" in documents.columns:
        whole = whole.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return whole
