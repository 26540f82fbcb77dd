"""Packing documents into token sequences of equal length: concatenate and cut.

All documents' tokens, each followed by an end token, form one long stream
that is cut every ``length`` tokens, so only the last sequence can need
padding.  The first pass tokenises each text once, numbers the tokens within
its partition and stores them; prefix sums over the partitions' totals then
give every document its place in the stream.  The second pass cuts the
documents at the sequence borders without moving any row.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sportlake.llm.scratch import Scratch
from sportlake.llm.words import REMEMBERED_WORDS, slices, texts_of


#: Words that one call of the tokenizer takes.
WORDS_PER_CALL = 5_000


class WordTokens(dict):
    """Token ids by white-space separated word, for tokenizers that never join across ASCII white space.

    The dictionary gives a word's number; its ids are a run in one flat array.
    Words that a batch of texts brings in are numbered first and tokenised
    together at its end, as one call for many words costs less.
    """

    def __init__(self, path: str, end: int) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        # Spark runs a task on every core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.end = Tokenizer.from_file(path), end
        self.last = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, bool)
        # In a vocabulary with word ends, these ids close a run of letters.
        self.last[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._reset()

    def _reset(self) -> None:
        """Know only the end token, under a key that no word can have."""
        self.clear()
        self[b"\n"] = 0
        self.new: list[bytes] = []
        self.ids, self.ends = array("I", [self.end]), array("q", [0, 1])

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def _each(self, words: list[str]) -> list[list[int]]:
        # The fast call leaves out each token's place in the text, which nothing here needs.
        return [found.ids for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _letters(self, words: list[str]) -> list[list[int]]:
        """Ids of words of letters alone, told apart by their last tokens."""
        ids = self._each([" ".join(words)])[0]
        ends = (np.flatnonzero(self.last[ids]) + 1).tolist()
        # Every word has at least one such token; some hold more, for example where lower case adds a mark.
        if len(ends) != len(words) or ends[-1] != len(ids):
            return self._each(words)
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def _learn(self) -> None:
        """Tokenise the new words."""
        first, joined, letters, others = len(self.ends) - 1, [], [], []
        for word in self.new:
            text = word.decode("utf-8", "replace")
            if text.isalpha():
                letters.append((self[word], text))
            elif word[-1:] in (b",", b".") and text[:-1].lower().isalpha():
                # The mark is a token of its own, so the word shares other words' ids; these may be new too.
                # (A letter whose lower case ends in an accent of its own would draw the mark to it.)
                joined.append((self[word], self[word[:-1]], self[word[-1:]]))
            else:
                others.append((self[word], text))
        found: list = [None] * len(self.new)
        for words, encode in ((letters, self._letters), (others, self._each)):
            for start in range(0, len(words), WORDS_PER_CALL):
                numbers, texts = zip(*words[start:start + WORDS_PER_CALL], strict=True)
                for number, ids in zip(numbers, encode(texts), strict=True):
                    found[number - first] = ids

        def known(number: int) -> list[int]:
            return found[number - first] if number >= first else self.ids[self.ends[number]:self.ends[number + 1]].tolist()

        for number, word, mark in joined:
            found[number - first] = known(word) + known(mark)
        for ids in found:
            self.ids.extend(ids)
            self.ends.append(len(self.ids))
        self.new = []

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, the end token after each text, and every text's number of ids."""
        if len(self) > REMEMBERED_WORDS:
            self._reset()
        numbers = []
        for text in texts:
            words = text.split()
            words.append(b"\n")
            numbers.append(np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words)))
        self._learn()
        which = np.concatenate(numbers)
        ids, ends = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64)
        sizes = (ends[1:] - ends[:-1])[which]
        after = np.cumsum(sizes)
        places = np.arange(after[-1]) + np.repeat(ends[which] - (after - sizes), sizes)
        return ids[places], np.diff(after[np.cumsum([len(n) for n in numbers]) - 1], prepend=0)


@lru_cache(maxsize=1)
def word_tokens(path: str, end: int) -> WordTokens:
    """The words that this process has tokenised; a Python worker keeps them from task to task."""
    return WordTokens(path, end)


def _binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow column whose rows take ``sizes`` values each."""
    ends = np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes),
                                            [None, pa.py_buffer(ends), pa.py_buffer(values)]).cast(pa.binary())


def _tokenised(documents: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """``(doc_id, tokens, part, before, ids)``; before counts the tokens that precede the row in its partition."""
    schema = "doc_id long, tokens long, part int, before long, ids binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before, part = word_tokens(tokenizer, end), 0, TaskContext.get().partitionId()
        # Sixteen bits hold every id of a vocabulary of up to 65,536.
        kind = "<u2" if words.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for batch in slices(batches, "text", 4 << 20):
            ids, sizes = words.encode(texts_of(batch.column("text")))
            starts = before + np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(np.full(len(sizes), part, np.int32)),
                 pa.array(starts), _binaries(ids.astype(kind), sizes)],
                names=["doc_id", "tokens", "part", "before", "ids"])
            before += len(ids)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def pack_documents(documents: DataFrame, tokenizer: str | None = None, length: int = 2048, end: int = 1) -> DataFrame:
    """Pieces of ``documents(doc_id, text)`` in sequences of at most ``length`` tokens.

    ``tokenizer`` is a tokenizer file that splits words at white space; by
    default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens`` (with the end token),
    ``sequence_id``, ``offset`` (its place in the sequence) and ``ids``
    (little-endian unsigned 32-bit integers).  Pieces fill each sequence without gaps.

    A null or empty text is its end token alone.  Repeated rows are packed
    each on its own; a null doc_id stays null; an empty table gives no rows.
    Other columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    scratch = Scratch(documents.sparkSession, "packing")
    stored = scratch.store(_tokenised(documents, tokenizer, end))
    totals = stored.groupBy("part").agg(F.sum("tokens").alias("total"))
    # One row per partition of the input.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = scratch.store(totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")))
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", 32 << 20):
            tokens, places = batch.column("tokens").to_numpy(), batch.column("place").to_numpy()
            kind = f"<u{len(batch.column('ids')[0].as_py()) // tokens[0]}"
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype=kind).astype("<u4")
            first = places // length
            pieces = (places + tokens - 1) // length - first + 1
            row = np.repeat(np.arange(len(tokens)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(sequence * length, places[row])
            size = np.minimum((sequence + 1) * length, places[row] + tokens[row]) - start
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)),
                 *map(pa.array, (start - places[row], size, tokens[row], sequence, start - sequence * length)),
                 _binaries(ids, size)],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    placed = stored.join(F.broadcast(starts), "part")
    return placed.select("doc_id", "tokens", (F.col("base") + F.col("before")).alias("place"), "ids").mapInArrow(
        cut, schema)
