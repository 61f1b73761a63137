"""A Kneser-Ney model of word pairs, whose counts are summed over all texts and joined to the texts that need them.

The model knows words that are frequent in trusted text; all others are one and the same rare word to it. The texts come in
shards, and every shard is in one of two halves by its number. A shard is scored by the counts of the other half, so no text
meets a model that knows it.

The frequent words are few, whatever the size of the corpus. Their pairs are not: each shard asks once for each different
pair it has, in packed arrays addressed to buckets, and a bucket sums what the shards hold and answers each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shopline.llm.corpus_counts import bucket_of
from shopline.llm.textbytes import U64, WHITE_SPACE, Spans, groups, mix, pack, unpack, words

#: Numbers of what the first word of a text or sentence follows, and of every rare word. Those of frequent words come after.
START, RARE = 0, 1
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[33, 46, 63]] = True
ASKED = "shard long, bucket long, size long, pairs binary, adds binary"
ANSWERED = "shard long, bucket long, counts binary, followers binary"


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts by their first bytes, their second ones and so on, most of which are zeros."""
    return pack(np.ascontiguousarray(counts, dtype=np.int64).view(np.uint8).reshape(-1, 8).T)


def unpack_counts(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(unpack(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts, stops, _, _ = words(data, offsets, WHITE_SPACE)
    return Spans(data).hash(starts, stops)


class Pairs:
    """The words of texts, each with the word before it. ``frequent`` has the hashes of frequent words, sorted."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, frequent: np.ndarray):
        self.starts, self.stops, self.text, cuts = words(data, offsets, WHITE_SPACE)
        hashes = Spans(data).hash(self.starts, self.stops)
        self.size = len(frequent) + 2
        at = np.searchsorted(frequent, hashes)
        found = np.append(frequent, U64(0))[at] == hashes
        self.word = np.where(found & (at < len(frequent)), at + 2, RARE)
        self.before = np.roll(np.where(_ENDS_SENTENCE[data[self.stops - 1]], START, self.word), 1)
        self.before[cuts[:-1][np.diff(cuts) > 0]] = START
        self.pairs, self.pair = np.unique(self.before * self.size + self.word, return_inverse=True)

    def _by_bucket(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        bucket = bucket_of(mix(self.pairs.astype(U64)), buckets).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        return order, bucket[order]

    def ask(self, shard: int, trusted: np.ndarray, buckets: int) -> pa.Table:
        """The different pairs for each bucket, and how often ``trusted`` texts have them."""
        order, bucket = self._by_bucket(buckets)
        adds = np.bincount(self.pair[trusted[self.text]], minlength=len(self.pairs))[order]
        pairs, starts = self.pairs[order], groups(bucket)
        parts = list(zip(starts, np.append(starts[1:], len(order))))
        column = lambda value: pa.array([value] * len(parts), pa.int64())
        return pa.table({"shard": column(shard), "bucket": pa.array(bucket[starts]), "size": column(self.size),
                         "pairs": pa.array([pack_counts(np.diff(pairs[a:b], prepend=0)) for a, b in parts], pa.binary()),
                         "adds": pa.array([pack_counts(adds[a:b]) for a, b in parts], pa.binary())})

    def counts(self, answers: pa.Table, buckets: int) -> np.ndarray:
        """The answers for the different pairs, in their order."""
        n = np.zeros(len(self.pairs), dtype=np.int64)
        n[self._by_bucket(buckets)[0]] = np.concatenate([n[:0], *map(unpack_counts, answers.sort_by("bucket")["counts"].to_pylist())])
        return n

    def bits(self, answers: pa.Table, buckets: int, followers: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        """The information of each word after the one before it; rare words add that of their ``spelling``."""
        context, once, twice, thrice, four, kinds, ends = followers
        cut = discounts([x.sum() for x in (once, twice, thrice, four)])
        left = cut[1:] @ np.stack([once, twice, kinds - once - twice])
        alone = np.maximum(ends, 1) / np.maximum(ends, 1).sum()
        n, alone, total = self.counts(answers, buckets)[self.pair], alone[self.word], context[self.before]
        after = (n - cut[np.minimum(n, 3)] + left[self.before] * alone) / np.maximum(total, 1)
        return np.where(self.word == RARE, spelling, 0) - np.log2(np.where(total > 0, after, alone))


def discounts(counts: list[int]) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2, and 3 or more, by how many pairs have counts of 1 to 4."""
    n = np.maximum(counts, 0.5)
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *np.clip([k + 1 - (k + 2) * share * n[k + 1] / n[k] for k in range(3)], 0.05, [0.95, 1.95, 2.95])])


def answer(table: pa.Table) -> pa.Table:
    """The other half's count of every pair that a bucket is asked for.

    One row also has the bucket's ``followers``, for each half and word: how often it stands before another, before how many different
    ones once, twice, three and four times and at all, and how many different ones it follows.
    """
    asked = [np.cumsum(unpack_counts(x)) for x in table["pairs"].to_pylist()]
    cuts = np.cumsum([0, *map(len, asked)])
    half = np.repeat(table["shard"].to_numpy() % 2, np.diff(cuts))
    pairs, place = np.unique(np.concatenate(asked), return_inverse=True)
    adds = np.concatenate([unpack_counts(x) for x in table["adds"].to_pylist()])
    size = table["size"][0].as_py()
    sums = np.bincount(place + half * len(pairs), weights=adds, minlength=2 * len(pairs)).astype(np.int64).reshape(2, -1)
    followers = []
    for n in sums:
        before, word = np.divmod(pairs[n > 0], size)
        n = n[n > 0]
        followers += [np.bincount(before, weights=n, minlength=size), *(np.bincount(before[n == k], minlength=size) for k in range(1, 5)),
                      np.bincount(before, minlength=size), np.bincount(word, minlength=size)]
    counts = sums[1 - half, place]
    return pa.table({"shard": table["shard"], "bucket": table["bucket"],
                     "counts": pa.array([pack_counts(counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                     "followers": pa.array([pack_counts(np.stack(followers))] + [None] * (len(asked) - 1), pa.binary())})


def add_followers(table: pa.Table) -> pa.Table:
    """The sum of all buckets' ``followers``."""
    return pa.table({"followers": pa.array([pack_counts(sum(unpack_counts(x.as_py()) for x in table["followers"]))], pa.binary())})
