"""Counts over the whole corpus of hashed features, for the texts that hold them.

A corpus has too many words, word pairs or shingles to broadcast their counts,
and one row for each would be many times the text. So the documents are dealt
into shards of a few megabytes by a hash of id and text, which no frequent text
or source can skew. Each shard asks once for each different feature, in packed
arrays addressed to buckets of the hash range; a bucket sums what the shards
hold and answers each of them. A feature that every document has costs a bucket
one entry for each shard, not for each document.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.llm.textbytes import U64, groups, pack, unpack

SHARD_BYTES = 2 << 20
ANSWER = "shard long, bucket long, counts binary, keys_seen long, keys_once long, keys_twice long, total long"


def in_shards(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """The rows with a ``shard`` column, dealt out by it, and the number of shards.

    Needs the columns ``doc_id`` and ``text``. The exchange is one and the same
    in every branch of a plan that uses the result, so Spark runs it once.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(total / shard_bytes))
    return documents.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards))).repartition("shard"), shards


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key, in the order of the keys."""
    return ((keys >> U64(32)) * U64(buckets)) >> U64(32)


def ask_counts(shards: DataFrame, keys_of: Callable[..., tuple[np.ndarray, np.ndarray]], buckets: int, key_bytes: int = 8,
               known: DataFrame | None = None) -> DataFrame:
    """The corpus's sums for the features of each shard.

    ``keys_of`` gives a shard's different feature hashes, sorted, and the number
    each adds to the corpus's sum (0 to ask only). Features are told apart by
    the first ``key_bytes`` bytes of their hashes. What to ask may depend on earlier answers: with
    ``known``, ``keys_of`` also gets the shard's rows of it. Next to the packed answers
    (see ``answers``) stand the bucket's number of features with a sum over 0,
    of those with 1 and 2, and the sum of all.
    """

    def ask(table: pa.Table, keys: np.ndarray, adds: np.ndarray) -> pa.Table:
        own = bucket_of(keys, buckets)
        starts = groups(own)
        stops = np.append(starts[1:], len(own))
        return pa.table({
            "shard": pa.array([table["shard"][0].as_py()] * len(starts), pa.int64()),
            "bucket": pa.array(own[starts].astype(np.int64)),
            "keys": pa.array([_pack_keys(keys[a:b], key_bytes) for a, b in zip(starts, stops)], pa.binary()),
            "adds": pa.array([pack(adds[a:b].astype(np.uint32)) for a, b in zip(starts, stops)], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        asked = [_unpack_keys(x, key_bytes) for x in table["keys"].to_pylist()]
        cuts = np.cumsum([0, *map(len, asked)])
        keys = np.concatenate(asked)
        adds = np.concatenate([unpack(x, np.uint32) for x in table["adds"].to_pylist()]).astype(np.int64)
        order = np.argsort(keys)
        starts = groups(keys[order])
        sums = np.add.reduceat(adds[order], starts)
        back = np.empty(len(order), dtype=np.uint32)
        back[order] = np.repeat(sums, np.diff(np.append(starts, len(order))))
        n = len(asked)
        first = [1] + [0] * (n - 1)
        stats = [int((sums > 0).sum()), int((sums == 1).sum()), int((sums == 2).sum()), int(sums.sum())]
        return pa.table({
            "shard": table["shard"], "bucket": table["bucket"],
            "counts": pa.array([pack(back[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
            **{name: pa.array([x * f for f in first], pa.int64()) for name, x in zip(("keys_seen", "keys_once", "keys_twice", "total"), stats)},
        })

    asked = "shard long, bucket long, keys binary, adds binary"
    by_shard = shards.groupBy("shard")
    if known is None:
        asks = by_shard.applyInArrow(lambda table: ask(table, *keys_of(table)), asked)
    else:
        asks = by_shard.cogroup(known.groupBy("shard")).applyInArrow(lambda table, earlier: ask(table, *keys_of(table, earlier)), asked)
    return asks.groupBy("bucket").applyInArrow(answer, ANSWER)


def _pack_keys(keys: np.ndarray, key_bytes: int) -> bytes:
    """Sorted keys as the steps between them, all first bytes before all second ones, which leaves little of the steps' zeros."""
    steps = np.diff(keys >> U64(64 - 8 * key_bytes), prepend=U64(0))
    return pack(steps.view(np.uint8).reshape(-1, 8)[:, :key_bytes].T)


def _unpack_keys(packed: bytes, key_bytes: int) -> np.ndarray:
    planes = unpack(packed, np.uint8).reshape(key_bytes, -1)
    steps = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    steps[:, :key_bytes] = planes.T
    return np.cumsum(steps.view(U64).ravel(), dtype=U64)


def answers(replies: pa.Table) -> np.ndarray:
    """The sums for a shard's features, in the order of its sorted hashes, from its rows of ``ask_counts``."""
    rows = replies.select(["bucket", "counts"]).sort_by("bucket")
    return np.concatenate([unpack(x, np.uint32) for x in rows["counts"].to_pylist()] or [np.zeros(0, np.uint32)])


def bucket_count(spark) -> int:
    """Four buckets for each of the session's shuffle partitions, as a task holds one bucket at a time."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
