"""Words of a text and their hashes, for jobs that run over Arrow batches.

A word is a run of characters other than space and the control characters
``\\t`` to ``\\r``.  Words are handled as UTF-8 bytes: ``bytes.split`` cuts at
exactly these characters and ``bytes.lower`` changes only A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Words that one Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """64-bit hashes of words, each worked out once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def texts_of(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null becomes the empty text."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    values ^= values >> np.uint64(29)
    values *= _ODD
    values ^= values >> np.uint64(32)
    return values


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` words; fewer words make one shorter run."""
    width = min(width, len(hashes))
    if not width:
        return hashes[:0]
    last = len(hashes) - width + 1
    joined = np.full(last, width, dtype=np.uint64)
    for i in range(width):
        joined = joined * _MIX + hashes[i:i + last]
        joined ^= joined >> np.uint64(31)
    return mix(joined)


def shingle_set(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` lower-cased words."""
    return np.unique(windows(hashes.of(text.lower().split()), width))


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of one piece stay near ``most_bytes``; a longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.array([size or 0 for size in pc.binary_length(batch.column(column)).to_pylist()])
        group = np.cumsum(sizes) // most_bytes
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, stop - start)
