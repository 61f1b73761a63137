"""Removal of byte strings that an earlier document already has.

A string of ``min_bytes`` bytes is removed wherever a document with a smaller
``doc_id`` has it too. A suffix array of the whole corpus would be many times its size, so only the
parts that can repeat are sorted, and all suffixes that share a prefix of that
length meet in one task:

1. Every window of ``min_bytes`` bytes has an anchor: its short string with the
   smallest hash. Equal windows have equal anchors. The shards ask which
   anchors more than one document has.
2. Consecutive windows with the same anchor form one string. Strings of shared
   anchors are sent, each different one once per shard, to a bucket by anchor.
3. A bucket sorts the suffixes of its strings that share their first
   ``min_bytes`` bytes and scans the common-prefix lengths with a stack. Intervals whose
   occurrences differ in the byte before them are the maximal repeats. All
   occurrences but those of a repeat's first document are marked.
4. The shards take the marks back and cut the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopline.llm.corpus_counts import answers, ask_counts, bucket_count, bucket_of, in_shards
from shopline.llm.textbytes import SLICE_BYTES, U64, Spans, groups, pack, spread, text_bytes, unpack

MIN_BYTES = 50
ANCHOR_BYTES = 20
NO_ID = np.iinfo(np.int64).max


def maximal_repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """All maximal repeats of at least ``min_bytes`` bytes among the strings data[starts[i]:ends[i]].

    Returns the suffixes' positions and string numbers in suffix order, and for
    each repeat its first and last place in that order and its length. A repeat
    is maximal if its occurrences don't all have the same byte before them, nor
    all the same byte after them; the edge of a string differs from any byte.
    """
    none = np.zeros(0, np.int64)
    counts = np.maximum(ends - starts - min_bytes + 1, 0)
    at, own = spread(starts, counts), np.repeat(np.arange(len(starts)), counts)
    if not len(at):
        return none, none, none, none, none
    prefix = Spans(data).hash(at, at + min_bytes)
    order = np.argsort(prefix)
    first = groups(prefix[order])
    size = np.diff(np.append(first, len(order)))
    before = np.where(at > starts[own], data[at - 1].astype(np.int64), -1)[order]
    low, high = np.minimum.reduceat(before, first), np.maximum.reduceat(before, first)
    kept = (size > 1) & ((low != high) | (low < 0))
    order, group = order[np.repeat(kept, size)], np.repeat(np.arange(int(kept.sum())), size[kept])
    if not len(order):
        return none, none, none, none, none
    at, own = at[order], own[order]
    left = ends[own] - at - min_bytes
    width = int(left.max()) // 8 * 8 + 8
    tail = np.zeros((len(at), width), dtype=np.uint8)
    for k in range(int(left.max())):
        more = np.flatnonzero(left > k)
        tail[more, k] = data[at[more] + min_bytes + k]
    order = np.lexsort([*tail.view(">u8").T[::-1], group])
    at, own, left, group, tail = at[order], own[order], left[order], group[order], tail[order]
    same = tail[1:] == tail[:-1]
    common = np.where(same.all(axis=1), width, same.argmin(axis=1))
    common = np.minimum(common, np.minimum(left[1:], left[:-1])) + min_bytes
    common[group[1:] != group[:-1]] = 0
    before = np.where(at > starts[own], data[at - 1].astype(np.int64), -1)
    return at, own, *_intervals(common, before)


def _intervals(common: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """The intervals of the common-prefix tree whose suffixes don't all follow the same byte: first, last, length."""
    found: list[tuple[int, int, int]] = []
    stack: list[list[int]] = []  # length, first suffix, the one byte before all suffixes so far or -1
    bytes_before = before.tolist()
    for i, length in enumerate([*common.tolist(), 0]):
        start, byte = i, bytes_before[i]
        while stack and stack[-1][0] > length:
            deep, start, other = stack.pop()
            byte = byte if byte == other else -1
            if byte < 0:
                found.append((start, i, deep))
        if length:
            if stack and stack[-1][0] == length:
                if stack[-1][2] != byte:
                    stack[-1][2] = -1
            else:
                stack.append([length, start, byte])
    return tuple(np.array(found, dtype=np.int64).reshape(-1, 3).T)


class _Windows:
    """The strings of a shard: runs of windows that have the same anchor."""

    def __init__(self, table: pa.Table, min_bytes: int):
        self.data, self.offsets = text_bytes(table["text"])
        ids = table["doc_id"].combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)
        seed = min(ANCHOR_BYTES, min_bytes)
        self.spans = Spans(self.data)
        anchors = self.spans.windows(seed)
        span = min_bytes - seed + 1
        best = anchors & U64(0xFFFFFFFF00000000)
        best |= np.arange(len(anchors), dtype=U64)
        done = 1
        while done < span:
            step = min(done, span - done)
            best = np.minimum(best[:-step], best[step:]) if len(best) > step else best[:0]
            done += step
        lengths = np.diff(self.offsets)
        whole = lengths >= min_bytes
        starts = spread(self.offsets[:-1][whole], lengths[whole] - min_bytes + 1)
        best &= U64(0xFFFFFFFF)
        anchor_at = best.take(starts).view(np.int64) if len(starts) else starts
        del best
        run = groups(anchor_at)
        last = np.append(run[1:], len(starts)) - 1
        self.first = starts[run]
        self.end = starts[last] + min_bytes if len(run) else self.first
        self.anchor = anchors[anchor_at[run]]
        doc = np.searchsorted(self.offsets, self.first, "right") - 1
        self.doc = ids[doc] if len(ids) else doc

    def anchor_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The different anchors, and 1, or 2 for those in several documents."""
        if not len(self.anchor):
            return self.anchor, self.doc
        order = np.argsort(self.anchor)
        first = groups(self.anchor[order])
        doc = self.doc[order]
        return self.anchor[order][first], 1 + (np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first))

    def keep(self, runs: np.ndarray) -> None:
        self.first, self.end, self.anchor, self.doc = self.first[runs], self.end[runs], self.anchor[runs], self.doc[runs]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """One run for each different string, of its first document, in order of anchors; and each run's place among them."""
        text = self.spans.hash(self.first, self.end) ^ self.anchor
        order = np.lexsort((self.first, self.doc, text, self.anchor))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (text[order][1:] != text[order][:-1]) | (self.anchor[order][1:] != self.anchor[order][:-1])
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        return order[new], place


def _shared(shard: _Windows, replies: pa.Table) -> None:
    keys, _ = shard.anchor_counts()
    keys = keys[answers(replies) > 1]
    at = np.searchsorted(keys, shard.anchor)
    shard.keep((keys[np.minimum(at, len(keys) - 1)] == shard.anchor) if len(keys) else np.zeros(len(at), bool))


def _marks(table: pa.Table, min_bytes: int) -> list[bytes]:
    """For each shard's strings, a bit for every window that a document before the string's own has too."""
    rows = table.select(["anchors", "docs", "sizes", "bytes"]).to_pylist()
    anchor = np.concatenate([unpack(r["anchors"], U64) for r in rows])
    doc = np.concatenate([unpack(r["docs"], np.int64) for r in rows])
    shard_cuts = np.cumsum([0] + [len(unpack(r["docs"], np.int64)) for r in rows])
    size = np.concatenate([unpack(r["sizes"], np.int32) for r in rows]).astype(np.int64)
    data = np.concatenate([unpack(r["bytes"], np.uint8) for r in rows])
    start, windows = np.cumsum(size) - size, size - min_bytes + 1
    marks, first = np.zeros(int(windows.sum()), dtype=bool), np.cumsum(windows) - windows
    # strings of different anchors share nothing, so they are sorted a few megabytes at a time
    order = np.argsort(anchor, kind="stable")
    one = groups(anchor[order])
    part = np.cumsum(np.add.reduceat(size[order], one)) // SLICE_BYTES
    for strings in np.split(order, one[groups(part)][1:]):
        own = size[strings]
        marks[spread(first[strings], windows[strings])] = _mark(data.take(spread(start[strings], own)), own, anchor[strings], doc[strings], min_bytes)
    cuts = np.concatenate(([0], np.cumsum(windows)))[shard_cuts]
    return [pack(np.packbits(marks[a:b])) for a, b in zip(cuts, cuts[1:])]


def _mark(data: np.ndarray, size: np.ndarray, anchor: np.ndarray, doc: np.ndarray, min_bytes: int) -> np.ndarray:
    """The marks of the strings that follow each other in the data."""
    end = np.cumsum(size)
    start = end - size
    text = Spans(data).hash(start, end)
    order = np.lexsort((doc, text, anchor))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (text[order][1:] != text[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
    alike = np.empty(len(order), dtype=np.int64)
    alike[order] = np.cumsum(new) - 1
    one = order[new]  # of each different string, the one of its first document
    several = groups(anchor[one])
    mixed = np.repeat(np.diff(np.append(several, len(one))) > 1, np.diff(np.append(several, len(one))))
    few = one[mixed]

    windows = size - min_bytes + 1
    edge = np.zeros(int(windows.sum()) + len(size) + 1, dtype=np.int64)  # +1 and -1 where marked windows begin and end
    base = np.cumsum(windows + 1) - windows - 1
    at, own, low, high, length = maximal_repeats(data, start[few], end[few], min_bytes)
    if len(low):
        order = spread(low, high - low + 1)
        which = np.repeat(np.arange(len(low)), high - low + 1)
        docs = doc[few[own[order]]]
        earliest = np.minimum.reduceat(docs, np.cumsum(high - low + 1) - (high - low + 1))
        later = docs > earliest[which]
        string, place = few[own[order[later]]], at[order[later]]
        first = base[string] + place - start[string]
        np.add.at(edge, first, 1)
        np.add.at(edge, first + length[which[later]] - min_bytes + 1, -1)
    covered = np.cumsum(edge) > 0
    # a string that another shard has in an earlier document is covered whole; else it has the marks of its like
    source = one[alike]
    later = doc > doc[source]
    return np.repeat(later, windows) | covered[spread(base[source], windows)]


def remove_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The documents without the byte strings that documents before them have.

    Takes the columns ``doc_id`` and ``text`` and returns every row with
    ``doc_id``, ``n_bytes``, ``kept`` (the remaining UTF-8 bytes, as binary),
    ``removed`` (an array of the removed spans' ``start`` and ``stop`` in bytes) and
    the input's other columns, unless they have one of these names.

    A null text is empty. Rows without ``doc_id`` come after all others, and
    rows with equal ids never remove each other's text. Strings are judged on the
    input, overlapping ones count, and none crosses documents.
    """
    others = [c for c in documents.columns if c not in ("doc_id", "text", "n_bytes", "kept", "removed")]
    rest = F.struct(*others) if others else F.lit(None).cast("int")
    shards, _ = in_shards(documents.select("doc_id", "text", rest.alias("rest")))
    buckets = bucket_count(documents.sparkSession)
    counts = ask_counts(shards, lambda table: _Windows(table, min_bytes).anchor_counts(), buckets, key_bytes=5)

    def strings(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows or not replies.num_rows:
            return _sent([], [], [], [], [], [])
        shard = _Windows(table, min_bytes)
        _shared(shard, replies)
        runs, _ = shard.distinct()
        own = bucket_of(shard.anchor[runs], buckets)
        sent = []
        for a, b in zip(first := groups(own), np.append(first[1:], len(own))):
            part = runs[a:b]
            size = shard.end[part] - shard.first[part]
            sent.append((table["shard"][0].as_py(), int(own[a]), pack(shard.anchor[part]), pack(shard.doc[part]),
                         pack(size.astype(np.int32)), pack(shard.data[spread(shard.first[part], size)])))
        return _sent(*zip(*sent)) if sent else _sent([], [], [], [], [], [])

    def mark(table: pa.Table) -> pa.Table:
        return pa.table({"shard": table["shard"], "bucket": table["bucket"], "counts": pa.array([None] * table.num_rows, pa.binary()),
                         "marks": pa.array(_marks(table, min_bytes), pa.binary())})

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _cut(table, [], [], [])
        shard = _Windows(table, min_bytes)
        edge = np.zeros(len(shard.data) + 1, dtype=np.int32)
        marked = replies.filter(replies["marks"].is_valid())
        if marked.num_rows:
            _shared(shard, replies.filter(replies["counts"].is_valid()))
            runs, place = shard.distinct()
            windows = shard.end[runs] - shard.first[runs] - min_bytes + 1
            by_bucket = np.append(first := groups(bucket_of(shard.anchor[runs], buckets)), len(runs))
            cuts = np.concatenate(([0], np.cumsum(windows)))
            bits = [np.unpackbits(unpack(m, np.uint8), count=int(cuts[b] - cuts[a])) for m, a, b in
                    zip(marked.sort_by("bucket")["marks"].to_pylist(), by_bucket, by_bucket[1:])]
            bits = np.concatenate(bits).astype(bool)
            own = windows[place]
            covered = np.repeat(shard.doc > shard.doc[runs][place], own) | bits[spread(cuts[:-1][place], own)]
            at = spread(shard.first, own)[covered]
            edge += np.bincount(at, minlength=len(edge)).astype(np.int32)
            edge -= np.bincount(at + min_bytes, minlength=len(edge)).astype(np.int32)
        gone = np.cumsum(edge[:-1]) > 0
        steps = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
        kept, removed = [], []
        for a, b in zip(shard.offsets, shard.offsets[1:]):
            kept.append(shard.data[a:b][~gone[a:b]].tobytes())
            inner = steps[np.searchsorted(steps, a, "right") : np.searchsorted(steps, b)] if b > a else steps[:0]
            ends = np.concatenate(([a] * bool(b > a and gone[a]), inner, [b] * bool(b > a and gone[b - 1]))).astype(np.int64) - a
            removed.append([{"start": int(x), "stop": int(y)} for x, y in ends.reshape(-1, 2)])
        return _cut(table, np.diff(shard.offsets), kept, removed)

    sent = shards.groupBy("shard").cogroup(counts.select("shard", "bucket", "counts").groupBy("shard")).applyInArrow(
        strings, "shard long, bucket long, anchors binary, docs binary, sizes binary, bytes binary")
    marks = sent.groupBy("bucket").applyInArrow(mark, "shard long, bucket long, counts binary, marks binary")
    replies = counts.select("shard", "bucket", "counts", F.lit(None).cast("binary").alias("marks")).unionByName(marks)
    columns = T.StructType.fromDDL("doc_id long, n_bytes long, kept binary, removed array<struct<start:long,stop:long>>")
    done = shards.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(cut, columns.add(shards.schema["rest"]))
    return done.select("doc_id", "n_bytes", "kept", "removed", *(F.col("rest")[c].alias(c) for c in others))


def _sent(shard, bucket, anchors, docs, sizes, data) -> pa.Table:
    return pa.table({"shard": pa.array(shard, pa.int64()), "bucket": pa.array(bucket, pa.int64()), "anchors": pa.array(anchors, pa.binary()),
                     "docs": pa.array(docs, pa.binary()), "sizes": pa.array(sizes, pa.binary()), "bytes": pa.array(data, pa.binary())})


def _cut(table: pa.Table, n_bytes, kept, removed) -> pa.Table:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    return pa.table({"doc_id": table["doc_id"], "n_bytes": pa.array(n_bytes, pa.int64()), "kept": pa.array(kept, pa.binary()),
                     "removed": pa.array(removed, spans), "rest": table["rest"]})
