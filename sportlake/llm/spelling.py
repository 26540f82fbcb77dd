"""Grouping the spelling variants of a corpus' words under their most frequent form.

Words are arranged in a trie by how many letters of each group they have, one
group a level.  One changed letter raises at most one of these counts by one
and lowers at most one, so a depth-first search that may spend one surplus and
one deficit reaches every word at that distance; the words in its leaves are
then compared letter by letter.  The first levels are shared out: a word is
sent to each upper node that it may reach, together with what is left of its
budget, and every task searches the lower levels of some nodes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportlake.llm.scratch import Scratch
from sportlake.llm.words import slices

#: Letter groups, and so levels of the trie: a letter belongs to the group of its code's remainder.
GROUPS = 10
#: Words of one upper node that a task searches at once, and words that it searches for.
NODE_WORDS, SEARCHED_WORDS = 40_000, 80_000
#: Distinct words that a task counts before it hands its counts on.
COUNTED_WORDS = 300_000
#: Letters that are compared at once.
COMPARED_LETTERS = 1 << 22

LETTERS = bytes([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)])
#: Latin-1 letters as they are, A-Z in lower case, everything else a space.
AS_WORDS = bytes(byte if byte in LETTERS else 32 for byte in range(256)).lower()


def latin_words(text: str) -> list[bytes]:
    """The runs of letters up to U+00FF in Latin-1, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(AS_WORDS).split()


def count_words(documents: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in slices(batches, "text", 4 << 20):
            for text in batch.column("text").to_pylist():
                counts.update(latin_words(text or ""))
                if len(counts) > COUNTED_WORDS:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter[bytes]) -> pa.RecordBatch:
    words = pa.array([word.decode("latin-1") for word in counts], pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])


def _group_count(group: int) -> Column:
    """How many letters of ``word`` are in the group."""
    letters = "".join(chr(letter) for letter in LETTERS if letter % GROUPS == group)
    return F.char_length("word") - F.char_length(F.translate("word", letters, ""))


def _moves(levels: int) -> Column:
    """The upper nodes that ``word`` may reach within its budget, and what it has left."""
    counts = [_group_count(group) for group in range(levels)]
    steps = [(up, down) for up in range(-1, levels) for down in range(-1, levels) if up < 0 or up != down]
    return F.array(*(
        F.struct(F.array(*(count + int(group == up) - int(group == down) for group, count in enumerate(counts))).alias("node"),
                 F.lit(int(up < 0)).alias("surplus"), F.lit(int(down < 0)).alias("deficit"))
        for up, down in steps))


def near_words(scratch: Scratch, words: DataFrame) -> DataFrame:
    """``(word, near, n_near)`` for the words of ``words(word, n)`` that differ in one letter from others.

    ``near`` holds the most frequent of those others and its ``n``; of equally
    frequent ones it is the first in code-point order.
    """
    levels = min(GROUPS, max(3, math.ceil(math.log(1 + words.count() / NODE_WORDS, 4))))
    held = words.withColumn("node", F.array(*(_group_count(group) for group in range(levels))))
    sent = words.select("*", F.explode(_moves(levels)).alias("move")).select("word", "n", "move.*")
    # A node with many words is cut into parts, and so are the words sent there; each part meets each.
    sizes = scratch.store(held.groupBy("node").agg(F.count("*").alias("size")))
    arrivals = sent.join(sizes, "node").groupBy("node").agg(F.first("size").alias("size"), F.count("*").alias("arriving"))
    parts = scratch.store(arrivals.select("node", F.ceil(F.col("size") / NODE_WORDS).alias("parts"),
                                          F.ceil(F.col("arriving") / SEARCHED_WORDS).alias("searches")))
    part, search = (F.pmod(F.xxhash64("word"), F.col(count)) for count in ("parts", "searches"))
    every_part, every_search = (F.explode(F.sequence(F.lit(0), F.col(count) - 1)) for count in ("parts", "searches"))
    residents = (held.join(parts, "node").select("word", "n", "node", part.alias("part"), every_search.alias("search"))
                 .withColumns({"surplus": F.lit(None).cast("int"), "deficit": F.lit(None).cast("int")}))
    visitors = sent.join(parts, "node").select("word", "n", "node", every_part.alias("part"), search.alias("search"),
                                               "surplus", "deficit")

    def search_node(table: pa.Table) -> pa.Table:
        resident = np.array(table.column("surplus").is_null())
        trie = LetterTrie(table.filter(pa.array(resident)), levels)
        return trie.search(table.filter(pa.array(~resident)))

    found = (residents.unionByName(visitors).groupBy("node", "part", "search")
             .applyInArrow(search_node, "word string, near string, n long, n_near long"))
    best = F.min_by(F.struct("near", "n"), F.struct(-F.col("n"), "near"))
    return found.groupBy("word").agg(best.alias("near"), F.sum("n_near").alias("n_near"))


def _packed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters in one array, where each word begins in it, and each word's counts by group."""
    letters = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    cells = np.repeat(np.arange(len(words)), sizes) * GROUPS + letters % GROUPS
    return letters, np.cumsum(sizes) - sizes, np.bincount(cells, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


class LetterTrie:
    """The lower levels of the trie below one upper node, as a sorted list of words."""

    def __init__(self, table: pa.Table, levels: int) -> None:
        words = np.array([word.encode("latin-1") for word in table.column("word").to_pylist()], dtype=object)
        order = np.lexsort(_packed(words)[2][:, :levels - GROUPS - 1:-1].T) if levels < GROUPS else np.arange(len(words))
        self.words, self.n, self.levels = words[order], table.column("n").to_numpy()[order], levels
        self.letters, self.starts, self.counts = _packed(self.words)
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []

    def search(self, visitors: pa.Table) -> pa.Table:
        """The most frequent near word of each visitor that has any, and their number."""
        names = visitors.column("word").to_pylist()
        self.visitor_letters, self.visitor_starts, self.visitor_counts = _packed([name.encode("latin-1") for name in names])
        self.visitor_sizes = self.visitor_counts.sum(axis=1)
        self._descend(self.levels, 0, len(self.words), np.arange(len(names)),
                      *(visitors.column(side).to_numpy() for side in ("surplus", "deficit")))
        visitor, resident = map(np.concatenate, zip(*self.pairs, strict=True)) if self.pairs else np.zeros((2, 0), np.int64)
        rank = np.argsort(np.argsort(self.words, kind="stable"), kind="stable")
        order = np.lexsort((rank[resident], -self.n[resident], visitor))
        found, first, near = np.unique(visitor[order], return_index=True, return_counts=True)
        best = resident[order][first]
        return pa.table({"word": pa.array([names[place] for place in found], pa.string()),
                         "near": pa.array([word.decode("latin-1") for word in self.words[best]], pa.string()),
                         "n": pa.array(self.n[best], pa.int64()), "n_near": pa.array(near, pa.int64())})

    def _descend(self, level: int, low: int, high: int, visitors: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
        """Search words ``low`` to ``high``, which agree in all earlier levels, for visitors with some budget left."""
        if not len(visitors) or low == high:
            return
        if level == GROUPS:
            self._verify(low, high, visitors)
            return
        column, wanted = self.counts[low:high, level], self.visitor_counts[visitors, level]
        cuts = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1).tolist(), high - low]
        for first, last in zip(cuts, cuts[1:], strict=False):
            more = column[first] - wanted
            kept = np.flatnonzero((more <= surplus) & (-more <= deficit))
            more = more[kept]
            self._descend(level + 1, low + first, low + last, visitors[kept], surplus[kept] - (more > 0),
                          deficit[kept] - (more < 0))

    def _verify(self, low: int, high: int, visitors: np.ndarray) -> None:
        """Note the pairs that differ in exactly one letter; the words of a leaf are equally long."""
        size = int(self.counts[low].sum())
        start = self.starts[low]
        words = self.letters[start:start + size * (high - low)].reshape(1, high - low, size)
        step = max(1, COMPARED_LETTERS // words.size)
        for length in (size - 1, size, size + 1):
            alike = visitors[self.visitor_sizes[visitors] == length]
            for first in range(0, len(alike), step):
                some = alike[first:first + step]
                letters = self.visitor_letters[self.visitor_starts[some, None] + np.arange(length)][:, None]
                visitor, word = np.nonzero(_one_apart(letters, words))
                if len(visitor):
                    self.pairs.append((some[visitor], low + word))


def _one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words, given letter by letter along the last axis, differ by one replaced, inserted or deleted letter."""
    if a.shape[-1] == b.shape[-1]:
        return (a != b).sum(axis=-1) == 1
    longer, shorter = (a, b) if a.shape[-1] > b.shape[-1] else (b, a)
    head = np.logical_and.accumulate(longer[..., :-1] == shorter, axis=-1).sum(axis=-1)
    tail = np.logical_and.accumulate((longer[..., 1:] == shorter)[..., ::-1], axis=-1).sum(axis=-1)
    return head + tail >= shorter.shape[-1]


def spelling_variants(documents: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The words of ``documents(text)`` with the form that each is a variant of.

    Words are runs of letters up to U+00FF with A-Z in lower case, of at least
    ``least_letters`` letters and ``least_count`` occurrences.  Two are near
    when one letter is inserted, deleted or replaced between them.

    Returns ``word``, ``n`` (its occurrences), ``form`` and ``form_n`` (its most
    frequent near word, if that is at least ``times`` as frequent; else null),
    ``root`` (where following the forms ends; the word itself without a form)
    and ``n_near``.  Of equally frequent near words the first in code-point
    order counts.  Null and empty texts have no words, repeated rows count each
    time, and an empty table gives no rows.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "spelling")
    counted = count_words(documents)
    words = scratch.store(counted.where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)))
    near = near_words(scratch, words)
    frequent = F.col("near.n") >= times * F.col("n")
    found = scratch.store(words.join(near, "word", "left").select(
        "word", "n", F.when(frequent, F.col("near.near")).alias("form"), F.when(frequent, F.col("near.n")).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).alias("n_near")))
    return found.join(_roots(scratch, found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))), "word",
                      "left").withColumn("root", F.coalesce("root", "word"))


def _roots(scratch: Scratch, steps: DataFrame) -> DataFrame:
    """Follow ``steps(word, root)`` to their ends; each round doubles the steps taken.

    A form is at least twice as frequent as its variant, so chains are short.
    """
    while True:
        onward = steps.toDF("root", "next")
        taken = scratch.store(steps.join(onward, "root", "left")
                              .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = taken.select("word", "root")
        if taken.where("moved").isEmpty():
            return steps
