"""Links between embeddings of a high cosine, without comparing whole vectors of all pairs.

For unit vectors, a cosine is a squared distance. Rotated vectors are split into
blocks of few dimensions. If the whole squared distance is within its limit,
that of at least one block is within the block's share of it (the pigeonhole principle). Each
block is joined by range: it is cut into slabs as wide as the distance allowed,
and only the same and neighbouring slabs meet. What passes a block is compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.llm.components import components

COSINE = 0.9
BLOCKS = 4
#: Vectors of a slab that one task holds; a fuller slab is dealt into parts, each of which meets every other.
PART = 30_000
#: Pairs are compared in tiles of so many vectors, small enough for a core's cache.
_ROWS, _COLUMNS = 1024, 512
_SLACK = 1e-9


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = array.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(array), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _rotated(unit: np.ndarray) -> list[np.ndarray]:
    """The blocks of the vectors after a fixed random rotation, which spreads any distance evenly over them."""
    size = unit.shape[1]
    rotation, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return np.array_split(unit @ rotation, min(BLOCKS, size), axis=1)


def _limit(block: np.ndarray, size: int, cosine: float) -> float:
    """A block's share of the squared distance, in proportion to its dimensions."""
    return (2 - 2 * cosine) * block.shape[1] / size + _SLACK


def vector_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """For every vector, how many others it is linked with, and its component.

    Takes ``vec_id`` and ``embedding`` (an array of numbers) and returns
    ``vec_id``, ``n_links``, ``component_id`` (the smallest id that links reach) and ``kept``
    (whether that is its own). Vectors link if their cosine, in double precision, is at least
    ``cosine``. Null, empty and zero vectors, and those with null or non-finite
    components, link with nothing, nor do vectors of different lengths, nor rows without id. Equal vectors are compared once, for all their copies.
    """
    as_double = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keyed = as_double.select("vec_id", F.when(sound, F.col("embedding")).alias("embedding")).withColumns(
        {"k1": F.when(sound, F.xxhash64("embedding")), "k2": F.when(sound, F.hash("embedding"))})
    different = keyed.where("k1 is not null").groupBy("k1", "k2").agg(
        F.min(F.struct("vec_id", "embedding")).alias("one"), F.count("*").alias("copies")).select("one.*", "copies", "k1", "k2")
    parts = max(1, math.ceil(vectors.count() / PART))

    def deal(batches):
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                for b, block in enumerate(_rotated(_unit(rows.column("embedding")))):
                    slab = np.floor(block[:, 0] / math.sqrt(_limit(block, size, cosine)) / (1 + 1e-6)).astype(np.int64)
                    for lower in (0, 1):  # to its own slab, and as a neighbour to the one below
                        yield pa.record_batch([
                            pa.array(np.full(len(slab), size), pa.int64()), pa.array(np.full(len(slab), b), pa.int64()), pa.array(slab - lower),
                            pa.array(np.full(len(slab), lower), pa.int64()), rows.column("vec_id"), rows.column("copies"), rows.column("embedding"),
                        ], names=["size", "block", "slab", "lower", "vec_id", "copies", "embedding"])

    def join(table: pa.Table) -> pa.Table:
        return _join(table, cosine)

    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    dealt = different.select("vec_id", "copies", "embedding").mapInArrow(
        deal, "size long, block long, slab long, lower long, vec_id long, copies long, embedding array<double>")
    paired = dealt.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other")
    found = paired.groupBy("size", "block", "slab", "low", "high").applyInArrow(join, "vec_id long, root long, links long").checkpoint()
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    groups = different.select("k1", "k2", "vec_id", "copies").join(links, "vec_id", "left").join(roots, F.col("vec_id") == F.col("node"), "left").select(
        "k1", "k2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
    joined = keyed.select("vec_id", "k1", "k2").join(groups, ["k1", "k2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def _join(table: pa.Table, cosine: float) -> pa.Table:
    """The links found in one slab of a block: for each vector with one, their number and a vector that they reach."""
    first = table.slice(0, 1).to_pylist()[0]
    size, own = first["size"], first["block"]
    across = first["low"] != first["high"]
    table = table.sort_by("lower")  # the slab's own vectors before its neighbours
    unit = _unit(table["embedding"])
    blocks = _rotated(unit)
    limits = [_limit(block, size, cosine) for block in blocks]
    ids, copies, part = (table[c].to_numpy() for c in ("vec_id", "copies", "part"))
    here = int((table["lower"].to_numpy() == 0).sum())
    near = blocks[own].astype(np.float32)
    norm = (near * near).sum(axis=1, keepdims=True)
    one = np.ones_like(norm)
    left, right = np.hstack((-2 * near, norm, one)), np.hstack((near, one, norm))
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    distance, close = np.empty(_ROWS * _COLUMNS, np.float32), np.empty(_ROWS * _COLUMNS, bool)
    for i in range(0, here, _ROWS):
        for j in range(i, len(ids), _COLUMNS):
            rows, columns = left[i : min(i + _ROWS, here)], right[j : j + _COLUMNS]
            n = len(rows) * len(columns)
            np.matmul(rows, columns.T, out=distance[:n].reshape(len(rows), -1))
            np.less_equal(distance[:n], limits[own] + 1e-5, out=close[:n])
            if not close[:n].any():
                continue
            a, b = np.divmod(np.flatnonzero(close[:n]), len(columns))
            a, b = a + i, b + j
            fits = (a < b) & ((part[a] != part[b]) if across else True)
            a, b = a[fits], b[fits]
            # a pair within several blocks' limits counts in the first of them
            for k in range(own + 1):
                apart = ((blocks[k][a] - blocks[k][b]) ** 2).sum(axis=1) <= limits[k]
                fits = apart if k == own else ~apart
                a, b = a[fits], b[fits]
            fits = (unit[a] * unit[b]).sum(axis=1) >= cosine
            a, b = a[fits], b[fits]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
            while len(a):  # joins the pairs' groups under their first vectors
                low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
                open_ = low < high
                if not open_.any():
                    break
                np.minimum.at(root, high[open_], low[open_])
                root = root[root]
                while (root != root[root]).any():
                    root = root[root]
    linked = np.flatnonzero(links)
    return pa.table({"vec_id": pa.array(ids[linked]), "root": pa.array(ids[root[linked]]), "links": pa.array(links[linked])})
