"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document's set holds its distinct runs of ``width`` words, A-Z lower-cased.
Two documents are linked when the Jaccard similarity of their sets reaches
``percent`` / 100; linked documents form components.

Signatures need only two permutations of the shingle universe: the first
scatters the items, the second is shifted by one place for each further
coordinate.  A pair at similarity s agrees in a band of r coordinates with
probability s^r and so is missed by all b bands with (1 - s^r)^b: 2e-4 at 0.8
with the default 36 bands of 7.

Scale: documents with equal sets are one node from the start, so copies are
never compared.  Nodes that share buckets, directly or through others, form a
group; its full sets meet block by block, and each pair of blocks returns no
more links than it has nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportlake.llm.blocks import pair_cells, parts_of
from sportlake.llm.components import connected_components
from sportlake.llm.scratch import Scratch
from sportlake.llm.words import WordHashes, mix, shingle_set, slices, texts_of

#: Numbers of sets up to which their keys are sent to every executor (8 bytes each).
BROADCAST_KEYS = 1_000_000
#: Sets of one block; two blocks meet in a task.
BLOCK_SETS = 256

_FIRST = np.uint32(0x7FEB352D)
_SECOND = np.uint32(0x846CA68B)
_BLOCK = 1 << 15


def circulant_minhash(items: np.ndarray, coordinates: int) -> np.ndarray:
    """The ``coordinates`` minima of the twice permuted, circularly shifted items."""
    # The shift is an addition modulo 2^32; the first product of the second
    # permutation is linear, so it is taken once for the items and the shifts.
    scattered = (items ^ (items >> np.uint64(32))).astype(np.uint32) * _FIRST
    shifts = np.arange(coordinates, dtype=np.uint32) * _FIRST
    signature = np.full(coordinates, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(scattered), _BLOCK):
        part = scattered[start:start + _BLOCK]
        rows = max(1, _BLOCK // len(part))
        for first in range(0, coordinates, rows):
            values = part[None, :] + shifts[first:first + rows, None]
            values ^= values >> np.uint32(15)
            values *= _SECOND
            values ^= values >> np.uint32(13)
            values *= _FIRST
            np.minimum(signature[first:first + rows], values.min(axis=1), out=signature[first:first + rows])
    return signature


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band; the band's number is part of the key."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature.reshape(bands, -1).T:
        keys = mix(keys * np.uint64(0x100000001B3) + column)
    return keys


def shingle_signatures(documents: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """``(doc_id, text_key, n_shingles, set_key, bands)`` for every document."""
    schema = "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            sizes, keys, found = [], [], []
            for text in texts_of(batch.column("text")):
                items = shingle_set(text, width, hashes)
                sizes.append(len(items))
                keys.append(xxhash.xxh3_128_digest(items.tobytes()))
                found.append(band_keys(circulant_minhash(items, bands * rows), bands) if len(items)
                             else np.empty(0, np.uint64))
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.binary()), lists],
                names=["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    return _keyed(documents).mapInArrow(sign, schema)


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))


def _shingles(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(node, items)``: the full sets of the wanted nodes, from their first documents' texts."""
    schema = "node long, items array<long>"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            found = [shingle_set(text, width, hashes) for text in texts_of(batch.column("text"))]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists], names=["node", "items"])

    keys = wanted.select("node", "text_key", F.col("first_id").alias("first"))
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    texts = _keyed(documents).join(keys, "text_key").where(F.col("doc_id").eqNullSafe(F.col("first")))
    return texts.select("node", "text").mapInArrow(build, schema).dropDuplicates(["node"])


def _common_items(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common items of every two sets, as a product of indicator matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    held = times[item] > 1
    owner, item = owner[held], (np.cumsum(times > 1) - 1)[item[held]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    columns = max(64, (1 << 21) // len(sets))
    for first in range(0, int(item[-1]) + 1 if len(item) else 0, columns):
        low, high = np.searchsorted(item, [first, first + columns])
        holds = np.zeros((len(sets), min(columns, int(item[-1]) + 1 - first)), dtype=np.float32)
        holds[owner[low:high], item[low:high] - first] = 1
        common += holds @ holds.T
    return common


def _linked(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together what similar sets tie together: each node with the first of its part."""
    common = _common_items(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    part = parts_of(similar)
    linked = part != np.arange(len(sets))
    return nodes[part[linked]], nodes[linked]


def _links(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` within the cells, confirmed on full sets."""

    def link(cell: pa.Table) -> pa.Table:
        items = cell.column("items").combine_chunks()
        ends, flat = items.offsets.to_numpy(), items.values.to_numpy(zero_copy_only=False)
        found = [flat[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)]
        a, b = _linked(cell.column("node").to_numpy(), found, percent)
        return pa.table({"a": a, "b": b})

    return cells.drop("block").join(sets, "node").groupBy("cell").applyInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, bands: int = 36,
                    rows: int = 7) -> DataFrame:
    """Near-duplicate components of ``documents(doc_id, text)``.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (the smallest doc_id reachable through links,
    itself included), ``kept`` (``doc_id = component_id``) and ``text_key`` (hash
    of the text, which tells apart rows that share a doc_id).

    A null text counts as empty.  Texts without words have an empty set and
    link with nothing; a text with fewer than ``width`` words is one shingle.
    Repeated rows all come back; those with the kept doc_id are all marked
    kept.  A null doc_id is never kept unless all its component's are null, and
    never names a component that holds another id.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    documents = documents.select("doc_id", "text")
    signed = scratch.store(shingle_signatures(documents, width, bands, rows))
    nodes = scratch.store(
        signed.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first"),
             F.first("bands").alias("bands"))
        .select(F.monotonically_increasing_id().alias("node"), "set_key", F.col("first.doc_id").alias("first_id"),
                F.col("first.text_key").alias("text_key"), "bands"))

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    firsts = members.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    alike = members.join(firsts, "bucket").where("a <> node").select("a", F.col("node").alias("b")).distinct()
    groups = connected_components(scratch, alike)
    sets = scratch.store(_shingles(documents, nodes.join(groups.select("node"), "node"), width))
    cells = pair_cells(scratch, groups.select(F.col("root").alias("group"), "node"), BLOCK_SETS)
    roots = connected_components(scratch, scratch.store(_links(cells, sets, percent)))

    placed = scratch.store(nodes.join(roots, "node", "left")
                           .select("set_key", "first_id", F.coalesce("root", "node").alias("root")))
    lowest = scratch.store(placed.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = scratch.store(placed.join(lowest, "root").select("set_key", "component_id"))
    filled = F.when(F.col("n_shingles") > 0, F.col("set_key"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "text_key", "n_shingles", filled.alias("set_key")).join(named, "set_key", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"), "text_key")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
