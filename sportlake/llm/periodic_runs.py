"""Stretches of a text in which a block of words repeats over and over.

Every such run holds a Lyndon word as long as its period: one that is smaller
than all its own endings, under the words' order or the reversed one.  Grouping
the text's endings by their longest Lyndon beginning, the first half of a
linear-time suffix sorter, gives these words at every place at once.  Comparing
the text with itself one period further then stretches each to its whole run.

Only places that can lie in a run are grouped: those covered by a sequence of
words that the text holds twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportlake.llm.words import WordHashes, slices, texts_of, windows


def lyndon_lengths(symbols: np.ndarray) -> list[int]:
    """For each place, the length of the longest Lyndon word that begins there."""
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else ranked
    # A group is known by the rank of its first member; groups[rank] lists its members in the order of the text.
    group = heads[np.searchsorted(heads, np.argsort(order, kind="stable"), side="right") - 1].tolist()
    ends = [*heads[1:].tolist(), len(symbols)]
    groups = {head: order[head:end].tolist() for head, end in zip(heads.tolist(), ends, strict=False)}
    sizes = {head: len(members) for head, members in groups.items()}
    head_of = dict(zip(ends, groups, strict=False))
    length, smaller = [1] * len(symbols), [-1] * len(symbols)
    end = len(symbols)
    while end:
        head = head_of[end]
        copies: dict[int, int] = {}
        for place in groups.pop(head):
            if group[place] != head:
                continue
            size, before = length[place], place - 1
            while before >= 0 and group[before] >= head:
                before = smaller[before]
            smaller[place] = before
            if before >= 0:
                copies[before] = copies.get(before, 0) + 1
        # The nearest smaller place to the left takes in all the copies that follow it; more copies rank higher.
        taken: dict[tuple[int, int], list[int]] = {}
        for place, count in copies.items():
            length[place] += count * size
            taken.setdefault((-count, group[place]), []).append(place)
        for (_, old), places in sorted(taken.items()):
            stop = old + sizes[old]
            new = stop - len(places)
            sizes[old] -= len(places)
            if sizes[old]:
                head_of[new] = old
            groups[new], sizes[new], head_of[stop] = places, len(places), new
            for place in places:
                group[place] = new
        end = head
    return length


def common_length(left: np.ndarray, right: np.ndarray) -> int:
    """How many elements two arrays have in common from their start."""
    size, most, step = 0, min(len(left), len(right)), 16
    while size < most:
        stop = min(size + step, most)
        different = left[size:stop] != right[size:stop]
        if different.any():
            return size + int(different.argmax())
        size, step = stop, 2 * step
    return size


def find_runs(symbols: np.ndarray, least: int, copies: int) -> set[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of ``least`` symbols and ``copies`` periods or more."""
    found = set()
    for ordered in (symbols, -symbols):
        lengths = np.array(lyndon_lengths(ordered), dtype=np.int64)
        places = np.arange(len(lengths))
        # A run of three periods or more holds two such words in a row.
        following = np.minimum(places + lengths, len(lengths) - 1)
        places = places[(places + 2 * lengths <= len(lengths)) & (lengths[following] == lengths)]
        seen: dict[int, int] = {}
        for place, period in zip(places.tolist(), lengths[places].tolist(), strict=True):
            if place + period < seen.get(period, 0):
                continue
            after = common_length(symbols[place:], symbols[place + period:])
            before = common_length(symbols[:place][::-1], symbols[:place + period][::-1])
            length = before + period + after
            if length >= 2 * period:
                seen[period] = place + period + after
            if length >= max(least, copies * period):
                found.add((place - before, length, period))
    return found


def runs_of_words(words: list[bytes], hashes: WordHashes, least: int, copies: int) -> list[tuple[int, int, int]]:
    """The runs of a text, by start and period."""
    if len(words) < least:
        return []
    # In a run, a window of this width always stands one period further or earlier too.
    width = least - least // copies
    marks = windows(hashes.of(words), width)
    order = np.argsort(marks, kind="stable")
    twice = np.flatnonzero(marks[order[1:]] == marks[order[:-1]])
    if not len(twice):
        return []
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    repeated = np.unique(np.concatenate([order[twice], order[twice + 1]]))
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + width, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False))
    found = []
    for start, stop in edges.reshape(-1, 2).tolist():
        number: dict[bytes, int] = {}
        part = np.array([number.setdefault(word, len(number)) for word in words[start:stop]])
        found += [(start + first, length, period) for first, length, period in find_runs(part, least, copies)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_runs(documents: DataFrame, least: int = 24, copies: int = 3) -> DataFrame:
    """The runs of ``documents(doc_id, text)``, and each text with every run cut to its first period.

    Words are separated by ASCII white space and compared as they are.  A run
    is a stretch of at least ``least`` words and ``copies`` (three or more)
    times its smallest period, in which words one period apart are equal, and
    which no neighbouring word continues.

    Returns ``doc_id``, ``runs`` (start, length and period in words, by start
    and period) and ``collapsed``, the words left, joined by single spaces.
    A null or empty text has no runs and collapses to the empty text.  Repeated
    rows and null doc_ids stay as they are; an empty table gives no rows.
    Other columns are ignored.
    """
    if copies < 3:
        raise ValueError("copies must be 3 or more")
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text", 4 << 20):
            runs, texts = [], []
            for text in texts_of(batch.column("text")):
                words = text.split()
                found = runs_of_words(words, hashes, least, copies)
                runs.append([dict(zip(("start", "length", "period"), one, strict=True)) for one in found])
                if found:
                    kept = np.ones(len(words), dtype=bool)
                    for start, length, period in found:
                        kept[start + period:start + length] = False
                    words = [words[place] for place in np.flatnonzero(kept)]
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(runs, pa.list_(run)), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
