"""Groups of near-duplicate documents by consistent weighted sampling.

A document is a bag of five-word shingles, weighted by how often it has each and
how rare the shingle is in the corpus. Consistent weighted sampling draws
samples from such bags so that two documents share one with a probability equal to their
weighted Jaccard similarity. Samples are joined in bands. The documents that
share a band are compared exactly, and linked ones form groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.llm.components import components
from shopline.llm.corpus_counts import answers, ask_counts, bucket_count, in_shards
from shopline.llm.textbytes import PUNCTUATION, U64, Spans, groups, mix, pack, shingles, text_bytes, unpack, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Documents at the similarity share none of 10 bands of 3 samples with a probability of 0.0008.
BANDS, ROWS = 10, 3
#: How much more a shingle of one document weighs than one that all have. Copies make their own shingles frequent,
#: so a larger share would part large groups of copies.
RARITY = 0.1
#: A task compares up to this many documents with as many others.
BLOCK = 2000

# Draws for the sampling, picked by hash: ln c and r of Gamma(2, 1), and b of Uniform(0, 1).
_DRAWS = np.random.default_rng(20).random((5, 1 << 16))
_R = -np.log(_DRAWS[0] * _DRAWS[1] + 1e-300).astype(np.float32)
_LOG_C = np.log(-np.log(_DRAWS[2] * _DRAWS[3] + 1e-300)).astype(np.float32)
_B = _DRAWS[4].astype(np.float32)
_PER_R = 1 / _R


class _Bags:
    """The different shingles of each document of a shard, by hash, with their weights once the corpus's counts are known."""

    def __init__(self, table: pa.Table):
        data, offsets = text_bytes(table["text"])
        starts, ends, _, cuts = words(data, offsets, PUNCTUATION)
        keys, doc = shingles(Spans(data, lower=True).hash(starts, ends), cuts, SHINGLE_WORDS)
        order = np.argsort(keys, kind="stable")  # the documents of a shingle stay in order
        keys, doc = keys[order], doc[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
        at = np.flatnonzero(new)
        self.times = np.diff(np.append(at, len(keys)))
        self.keys, self.doc = keys[at], doc[at]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        first = groups(self.keys)
        return self.keys[first], np.diff(np.append(first, len(self.keys)))

    def weigh(self, documents_with: np.ndarray, documents: int) -> None:
        """Weights, and the shingles in order of documents."""
        first = groups(self.keys)
        rare = 1 + RARITY * np.log((documents + 1) / np.maximum(documents_with, 1)) / np.log(documents + 1)
        weight = np.repeat(rare, np.diff(np.append(first, len(self.keys)))) * (1 + np.log(self.times))
        order = np.argsort(self.doc.astype(np.uint16) if self.doc.max(initial=0) < 1 << 16 else self.doc, kind="stable")
        self.keys, self.doc, self.weight = self.keys[order], self.doc[order], weight[order].astype(np.float32)

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """The documents that have shingles, and for each its BANDS * ROWS samples."""
        first = groups(self.doc)
        out = np.empty((len(first), BANDS * ROWS), dtype=np.uint32)
        log_weight = np.log(self.weight)
        for k in range(out.shape[1] if len(first) else 0):
            drawn = self.keys * U64(2 * k + 0x9E3779B97F4A7C15) + U64(k)
            pick = (drawn >> U64(48)).astype(np.int64)
            r, b = _R[pick], _B[pick]
            step = np.floor(log_weight * _PER_R[pick] + b)
            rank = _LOG_C[pick] - r * (step - b + 1)
            rank += 4096  # now positive, so that its bits are in the order of its values
            name = (drawn ^ (drawn >> U64(29))).astype(np.uint32) + step.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)
            out[:, k] = np.minimum.reduceat((rank.view(np.uint32).astype(U64) << U64(32)) | name, first) & U64(0xFFFFFFFF)
        return self.doc[first], out


def _similar(first: tuple[np.ndarray, np.ndarray], keys: np.ndarray, weights: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The larger of the weighted and the plain Jaccard similarity of one document with each of several."""
    own, weight = first
    at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
    shared = own[at] == keys
    total = np.add.reduceat(weights, cuts[:-1]) + weight.sum()
    both = np.add.reduceat(np.where(shared, np.minimum(weights, weight[at]), 0), cuts[:-1])
    common = np.add.reduceat(shared.astype(np.int64), cuts[:-1])
    return np.maximum(both / (total - both), common / (np.diff(cuts) + len(own) - common))


def _links(ids: np.ndarray, bags: list[tuple[np.ndarray, np.ndarray]], side: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same documents as all links between similar ones would. ``side``: 0 and 1 are compared with each other,
    equal sides only if all are 0."""
    across = bool(side.any())
    group = np.arange(len(ids))
    mass = np.array([w.sum() for _, w in bags])
    size = np.array([len(k) for k, _ in bags])
    out = []
    # the largest groups grow from documents in the middle of the range of sizes
    for i in np.argsort(np.abs(mass - np.median(mass)), kind="stable"):
        near = np.minimum(mass, mass[i]) >= SIMILARITY * np.maximum(mass, mass[i]) * 0.999
        near |= np.minimum(size, size[i]) >= SIMILARITY * np.maximum(size, size[i])
        others = np.flatnonzero(near & (group != group[i]) & ((side != side[i]) if across else True))
        if len(others):
            cuts = np.concatenate(([0], np.cumsum(size[others])))
            alike = others[_similar(bags[i], np.concatenate([bags[o][0] for o in others]), np.concatenate([bags[o][1] for o in others]), cuts) >= SIMILARITY]
            for o in alike:
                if group[o] != group[i]:
                    out.append((int(ids[i]), int(ids[o])))
                    group[group == group[o]] = group[i]
    return out


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest ``doc_id`` of its group, for every row.

    Texts are alike from a similarity of 0.8 on. Equal texts are always in one group,
    documents without words (null texts too) only with equal texts; a row without
    ``doc_id`` gets no group. Takes the columns ``doc_id`` and ``text``.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    same_text = documents.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    firsts = same_text.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    shards, _ = in_shards(documents)
    buckets = bucket_count(documents.sparkSession)
    number = documents.count()
    counts = ask_counts(shards, lambda table: _Bags(table).counts(), buckets, key_bytes=5).select("shard", "bucket", "counts")
    nobody = F.lit(None).cast("long")

    def sample(table: pa.Table, replies: pa.Table) -> pa.Table:
        bags = _weighed(table, replies, number)
        doc, samples = bags.samples() if bags else (np.zeros(0, np.int64), np.zeros((0, BANDS * ROWS), np.uint32))
        values = np.zeros((len(doc), BANDS), dtype=U64)
        for k in range(ROWS):
            values = mix(values * U64(31) + samples[:, k::ROWS])
        ids = table["doc_id"].to_numpy()[doc] if len(doc) else doc
        text = table["digest"].take(pa.array(np.repeat(doc, BANDS)))
        return pa.table({"doc_id": pa.array(np.repeat(ids, BANDS), pa.int64()), "digest": text, "shard": pa.array(np.repeat(table["shard"].to_numpy()[doc], BANDS), pa.int64()) if len(doc) else pa.array([], pa.int64()),
                         "band": pa.array(np.tile(np.arange(BANDS), len(doc)), pa.int64()), "value": pa.array(values.ravel().view(np.int64))})

    def bag(table: pa.Table, replies: pa.Table) -> pa.Table:
        wanted = replies.filter(replies["member"].is_valid())
        rows = []
        if wanted.num_rows and table.num_rows:
            bags = _weighed(table, replies.filter(replies["member"].is_null()), number)
            cuts = np.searchsorted(bags.doc, np.arange(table.num_rows + 1))
            place = {d: i for i, d in enumerate(table["doc_id"].to_pylist())}
            for member, group, parts in zip(*(wanted[c].to_pylist() for c in ("member", "group_key", "parts"))):
                a, b = cuts[place[member]], cuts[place[member] + 1]
                rows.append((group, parts, member, pack(bags.keys[a:b] >> U64(16)), pack(bags.weight[a:b])))
        names = ("group_key", "parts", "doc_id", "keys", "weights")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.table({n: pa.array(v, k) for n, k, v in zip(names, kinds, zip(*rows) if rows else [[]] * 5)})

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        bags = []
        for keys, weights in zip(table["keys"].to_pylist(), table["weights"].to_pylist()):
            keys, weights = unpack(keys, U64), unpack(weights, np.float32)
            order = np.argsort(keys)
            bags.append((keys[order], weights[order]))
        found = _links(table["doc_id"].to_numpy(), bags, table["side"].to_numpy())
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    with_digest = shards.withColumn("digest", F.md5("text"))
    bands = with_digest.groupBy("shard").cogroup(counts.groupBy("shard")).applyInArrow(
        sample, "doc_id long, digest string, shard long, band long not null, value long not null")
    # one document of each different text stands for its copies
    texts = bands.groupBy("band", "value", "digest").agg(F.min(F.struct("doc_id", "shard")).alias("one")).select("band", "value", "one.*")
    # both uses of the texts need the same columns, and bands are never null, so that Spark draws the samples once
    sizes = texts.groupBy("band", "value").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id", "shard")).alias("members")).where("n > 1")
    # bands with the same members are compared once
    once = sizes.groupBy("members", "n").agg(F.min(F.struct("band", "value")).alias("one")).select("n", F.col("members").alias("group_key"), "one.*")
    members = texts.join(once, ["band", "value"]).select(
        "shard", F.col("doc_id").alias("member"), "group_key", F.ceil(F.col("n") / BLOCK).alias("parts"))
    replies = counts.withColumns({"member": nobody, "group_key": nobody, "parts": nobody}).unionByName(
        members.withColumns({"bucket": nobody, "counts": F.lit(None).cast("binary")}))
    bags = shards.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(
        bag, "group_key long, parts long, doc_id long, keys binary, weights binary")
    # a group too large for one task is dealt into parts, and each part meets every other
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    pairs = bags.withColumn("part", part).withColumn("other", other).select(
        "group_key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        F.when(F.col("part") > F.col("other"), 1).otherwise(0).alias("side"), "doc_id", "keys", "weights")
    edges = pairs.groupBy("group_key", "low", "high").applyInArrow(link, "a long, b long")
    roots = components(edges)
    grouped = firsts.join(roots, firsts.first_id == roots.node, "left").select("digest", F.coalesce("root", "first_id").alias("group_id"))
    return same_text.join(grouped, "digest").select("doc_id", "group_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents, with one of each group of near-duplicates: that of the smallest ``doc_id``. Rows without id stay."""
    copies = near_duplicates(documents).where("doc_id <> group_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti")


def _weighed(table: pa.Table, replies: pa.Table, documents: int) -> _Bags | None:
    if not table.num_rows or not replies.num_rows:
        return None
    bags = _Bags(table)
    bags.weigh(answers(replies), documents)
    return bags
