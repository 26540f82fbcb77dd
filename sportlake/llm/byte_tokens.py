"""Byte-level BPE: texts to token ids and back, by replaying all merges over many words at once.

A block of texts is one small corpus.  Its distinct new words are laid end to
end, an index lists for every pair of neighbouring tokens where it stands, and
the merges are applied in rank order, each at all its places; only the pairs to
the left and right of a merged place are looked up again.  Words are remembered
from block to block, so most of a text is read from memory.  Every task works
on its own texts, and nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportlake.llm.words import slices, texts_of

#: How texts are split before merging; the vocabulary file was made for this pattern.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: A space here does not simply begin a word, so cutting at every space would tear white space apart.
WIDE_SPACE = regex.compile(r"\s (?:\s|$)")

#: Bytes of words and ids that a worker remembers before it starts afresh.
REMEMBERED_BYTES = 12 << 20


class Merges:
    """A vocabulary of byte strings; a token's id is also the rank of the merge that makes it."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = 1 + max(ranks.values())
        self.bytes = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        made = [(ranks[token[:cut]] * self.size + ranks[token[cut:]], rank, max(ranks[token[:cut]], ranks[token[cut:]]))
                for token, rank in ranks.items() for cut in range(1, len(token))
                if token[:cut] in ranks and token[cut:] in ranks]
        made = np.array(sorted(made), np.int64).reshape(-1, 3)
        self.pairs, self.made = made[:, 0].copy(), made[:, 1].astype(np.int32)
        #: Tokens that can be part of a merge of lower rank than their own.
        self.overtaken = set(made[made[:, 1] < made[:, 2], 2].tolist())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens; -1 where there is none."""
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.made[at], -1)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in one array, and where each word's ids end."""
        edges = np.cumsum([0, *map(len, words)])
        size = int(edges[-1])
        starts = np.zeros(size + 1, bool)
        starts[edges] = True
        token = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        # The token at p ends before after[p]; the one to its left starts at before[p].
        after, before = np.arange(1, size + 2, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
        alive = np.ones(size, bool)
        pair, places, queue = np.full(size, -1, np.int32), {}, []

        def enter(left: np.ndarray) -> None:
            """Look up the pairs that begin at these places, and enter them in the index."""
            found = pair[left] = self.rank(token[left], token[after[left]])
            left, found = left[found >= 0], found[found >= 0]
            order = np.argsort(found, kind="stable")
            left, found = left[order], found[order]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
            for rank, first, last in zip(found[cuts[:-1]].tolist() if len(found) else (), cuts, cuts[1:], strict=False):
                if rank not in places:
                    places[rank] = []
                    heappush(queue, rank)
                places[rank].append(left[first:last])

        enter(np.flatnonzero(~starts[1:]))
        while queue:
            rank = heappop(queue)
            spots = np.concatenate(places.pop(rank))
            spots = np.sort(spots[pair[spots] == rank])
            if not len(spots):
                continue
            # A place can have been entered from both of its sides.
            spots = spots[np.concatenate([[True], spots[1:] != spots[:-1]])]
            if rank in self.overtaken:
                # The first place in each word only: what it makes possible may have to go before the others.
                first = np.diff(np.searchsorted(edges, spots, side="right"), prepend=-1) > 0
                if not first.all():
                    places[rank] = [spots[~first]]
                    heappush(queue, rank)
                spots = spots[first]
            follows = np.flatnonzero(after[spots[:-1]] == spots[1:]) + 1
            if len(follows):
                # Of places that overlap, as in a row of equal letters, every other one is merged.
                number = np.arange(len(spots))
                head = number.copy()
                head[follows] = 0
                spots = spots[(number - np.maximum.accumulate(head)) % 2 == 0]
            middle = after[spots]
            stop = after[middle]
            after[spots], token[spots], alive[middle] = stop, rank, False
            before[stop[stop < size]] = spots[stop < size]
            pair[spots] = pair[middle] = -1
            enter(np.concatenate([spots[~starts[stop]], before[spots[~starts[spots]]]]))
        return token[alive], np.concatenate([[0], np.cumsum(alive)])[edges[1:]]


class ByteTokens:
    """A vocabulary of byte strings with their ranks, and the words tokenised so far."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (1 + max(self.ranks.values()))
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.known: dict[str | tuple[str], bytes] = {}
        self.remembered = 0

    @cached_property
    def merges(self) -> Merges:
        return Merges(self.ranks)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers."""
        parts = [self._parts(text) for text in texts]
        if self.remembered > REMEMBERED_BYTES:
            self.known, self.remembered = {}, 0
        self._learn(set().union(*parts) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, part)) for part in parts]

    @staticmethod
    def _parts(text: str) -> list[str | tuple[str]]:
        """The text cut where no token can cross: strings stand for themselves after a space, tuples for themselves."""
        if WIDE_SPACE.search(text):
            return [(piece,) for piece in SPLIT.findall(text)]
        first, *rest = text.split(" ")
        return [(first,), *rest]

    def _learn(self, parts: Iterable[str | tuple[str]]) -> None:
        pieces = {part: SPLIT.findall(part[0] if isinstance(part, tuple) else f" {part}") for part in parts}
        new = {piece: piece.encode() for piece in set().union(*pieces.values())}
        # A piece that is a token itself is never split.
        ids = {piece: self.ranks[word].to_bytes(4, "little") for piece, word in new.items() if word in self.ranks}
        split = [piece for piece in new if piece not in ids]
        if split:
            found, ends = self.merges.replay([new[piece] for piece in split])
            packed, ends = found.astype("<i4").tobytes(), (4 * ends).tolist()
            ids.update((piece, packed[start:end]) for piece, start, end in zip(split, [0, *ends], ends, strict=False))
        for part, found in pieces.items():
            self.known[part] = ids[found[0]] if len(found) == 1 else b"".join([ids[piece] for piece in found])
            self.remembered += len(self.known[part]) + sum(map(len, found))


@lru_cache(maxsize=1)
def byte_tokens(path: str) -> ByteTokens:
    """The vocabulary and the words that this process has tokenised; a Python worker keeps them from task to task."""
    return ByteTokens(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 6 << 20):
        found = byte_tokens(path).encode([text.decode() for text in texts_of(batch.column("text"))])
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokens = byte_tokens(path).tokens
    for batch in batches:
        texts = [b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist() if ids.is_valid else ()))
                 for ids in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])


def encode_texts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` for ``documents(doc_id, text)``: the token ids of each whole text.

    ``vocabulary`` is a file of base64 tokens and their ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names.  Strings
    that look like special tokens are ordinary text.

    A null or empty text has no ids.  Repeated rows and null doc_ids stay as
    they are; an empty table gives no rows.  Other columns are ignored.
    """
    path = vocabulary or default_vocabulary()
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _encoded(batches, path), "doc_id long, ids array<int>")


def decode_tokens(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` with the column ``decoded``: the bytes that the ids stand for; null ids give no bytes."""
    path = vocabulary or default_vocabulary()
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(batches, path), "doc_id long, ids array<int>, decoded binary")


def encode_and_decode(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What :func:`encode_texts` and then :func:`decode_tokens` return, in one pass of one Python process a task."""
    path = vocabulary or default_vocabulary()
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _decoded(_encoded(batches, path), path), "doc_id long, ids array<int>, decoded binary")
