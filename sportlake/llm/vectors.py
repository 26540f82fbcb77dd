"""Near-duplicate embeddings: randomised binary codes, then exact cosine where these leave a doubt.

Every vector is rotated at random and stored as the signs of its coordinates
with one correction factor, its inner product with that code.  Dividing by the
factor makes the inner product of another vector with the code an unbiased
estimate of the cosine, with a known spread.  Only pairs whose upper
confidence bound reaches the threshold are computed exactly.

Pairs meet in hash tables keyed by random hyperplanes.  The keys' length
follows the number of vectors, so that a bucket holds about a thousand of them
at every size, and the number of tables follows from the allowed miss rate.
A larger bucket is compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportlake.llm.blocks import pair_cells, parts_of
from sportlake.llm.components import connected_components
from sportlake.llm.scratch import Scratch

BUCKET_VECTORS = 1000
#: Standard deviations between an estimate and its confidence bound.
BOUND = 6.0


def rotation(dimensions: int) -> np.ndarray:
    """The random orthogonal matrix that all tasks use for vectors of this length."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of the rotated unit vectors and their correction factors."""
    rotated = vectors @ rotation(vectors.shape[1])
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(vectors.shape[1])


def upper_bounds(vectors: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each vector (row) and code (column), what their cosine hardly ever exceeds."""
    size = vectors.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    estimate = (vectors @ rotation(size)).astype(np.float32) @ signs.T / (math.sqrt(size) * factors)
    return estimate + BOUND * np.sqrt((1 - np.minimum(factors, 1) ** 2) / max(size - 1, 1)) / factors


def similar_pairs(vectors: np.ndarray, codes: np.ndarray, factors: np.ndarray, least: float) -> np.ndarray:
    """Matrix of pairs whose exact cosine reaches ``least``."""
    possible = upper_bounds(vectors, codes, factors) >= least
    possible &= possible.T
    a, b = np.nonzero(np.triu(possible, 1))
    found = np.zeros_like(possible)
    for start in range(0, len(a), 1 << 16):
        i, j = a[start:start + (1 << 16)], b[start:start + (1 << 16)]
        near = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= least
        found[i[near], j[near]] = found[j[near], i[near]] = True
    return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _coded(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """``(node, embedding, code, factor, keys)`` of usable vectors."""
    schema = "node long, embedding array<double>, code binary, factor double, keys array<long>"

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("embedding").to_pylist()
            for size in sorted({len(row) for row in rows}):
                which = [i for i, row in enumerate(rows) if len(row) == size]
                unit = _unit(np.array([rows[i] for i in which], dtype=np.float64))
                codes, factors = encode(unit)
                planes = np.random.default_rng([size, bits]).normal(size=(size, tables * bits))
                signs = (unit @ planes > 0).reshape(len(unit), tables, bits)
                keys = signs @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros((len(unit), tables), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").take(pa.array(which)), pa.array(list(unit)),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(factors),
                     pa.array(list(keys.astype(np.int64)))],
                    names=["node", "embedding", "code", "factor", "keys"])

    return vectors.mapInArrow(code, schema)


def _link(cell: pa.Table, least: float) -> pa.Table:
    """Links of each vector that this cell is the first to find, and the first vector it hangs together with."""
    where = cell.column("cell")[0].as_py()
    stack = lambda name: np.stack(cell.column(name).combine_chunks().to_numpy(zero_copy_only=False))
    nodes, blocks, keys = cell.column("node").to_numpy(), cell.column("block").to_numpy(), stack("keys")
    codes = np.frombuffer(b"".join(cell.column("code").to_pylist()), np.uint8).reshape(len(nodes), -1)
    near = similar_pairs(stack("embedding"), codes, cell.column("factor").to_numpy(), least)
    part = parts_of(near)
    if where["low"] != where["high"]:
        near &= blocks[:, None] != blocks[None, :]
    a, b = np.nonzero(near)
    earlier = where["group"]["table"]
    new = np.ones(len(a), dtype=bool)
    for table in range(earlier):
        new &= keys[a, table] != keys[b, table]
    links = np.bincount(a[new], minlength=len(nodes))
    told = (links > 0) | (part != np.arange(len(nodes)))
    return pa.table({"node": nodes[told], "links": links[told].astype(np.int64), "first": nodes[part[told]]})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, miss_rate: float = 1e-4) -> DataFrame:
    """Links and components of ``vectors(vec_id, embedding)`` by cosine of at least ``least``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    to it), ``component_id`` (smallest vec_id reachable through links, itself
    included) and ``kept`` (``vec_id = component_id``).  A pair right at the
    threshold is missed with probability ``miss_rate``, closer ones far less.

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing; vectors of different lengths do not link.  Repeated
    rows are vectors of their own and link with each other.  Other columns are
    ignored.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    rows = scratch.store(vectors.select(F.monotonically_increasing_id().alias("node"), F.col("vec_id").cast("long"),
                                        F.col("embedding").cast("array<double>").alias("embedding")))
    sound = F.coalesce(F.size("embedding") > 0, F.lit(False)) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    usable = rows.where(sound).select("node", "embedding")
    bits = max(0, round(math.log2(max(usable.count(), 1) / BUCKET_VECTORS)))
    meet = (1 - math.acos(least) / math.pi) ** bits
    tables = 1 if not bits else math.ceil(math.log(miss_rate) / math.log(1 - meet))

    coded = scratch.store(_coded(usable, bits, tables))
    groups = coded.select("node", F.posexplode("keys").alias("table", "key"),
                          F.size("embedding").alias("size")).select(F.struct("table", "key", "size").alias("group"), "node")
    cells = pair_cells(scratch, groups, BUCKET_VECTORS)
    found = scratch.store(cells.join(coded, "node").groupBy("cell").applyInArrow(
        lambda cell: _link(cell, least), "node long, links long, first long"))

    roots = connected_components(scratch, found.select(F.col("first").alias("a"), F.col("node").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    placed = scratch.store(rows.select("node", "vec_id").join(counts, "node", "left").join(roots, "node", "left")
                           .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                   F.coalesce("root", "node").alias("root")))
    lowest = scratch.store(placed.groupBy("root").agg(F.min("vec_id").alias("component_id")))
    return (placed.join(lowest, "root").select("vec_id", "n_links", "component_id")
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
