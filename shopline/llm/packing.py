"""Packing tokenized documents into sequences of equal length for training."""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.llm.textbytes import PUNCTUATION, WHITE_SPACE, Spans, slices, spread, text_bytes, words
from shopline.session import shared_folder

SEQUENCE = 2048
END_ID = 1
OPEN_WINDOWS = 64
#: Partitions whose leftovers are merged in one task.
MERGED = 64
#: Words that a process remembers, and the ids it keeps of each; a longer one is encoded anew in every slice.
REMEMBERED = 1 << 19
_IDS = 8
_SLICE = 1 << 20
_LETTERS_OR_DIGITS = ~PUNCTUATION & (np.arange(256) < 128)
_MARKS = PUNCTUATION & ~WHITE_SPACE


class Encoder:
    """Token ids of many texts, by a tokenizer file of the tokenizers library.

    For tokenizers that lower-case their input, drop white space and never join a
    letter or digit with a mark after it. Texts repeat most of their words, so a
    word's ids are remembered in tables of fixed size, where a new word takes the
    place of an old one. Texts that may hold a special token go to the tokenizer as they are.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each thread of its own would keep a heap
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.steps = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keys, self.sizes = np.zeros(REMEMBERED, np.uint64), np.full(REMEMBERED, -1, np.int8)
        self.ids = np.zeros((REMEMBERED, _IDS), np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the n + 1 offsets between them."""
        raw = data.tobytes().lower()
        if not any(token in raw for token in self.special):
            return self._by_words(data, offsets)
        found = []
        for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
            if any(raw.find(token, a, b) >= 0 for token in self.special):
                text = data[a:b].tobytes().decode()
                found.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32))
            else:
                found.append(self._by_words(data[a:b], np.array([0, b - a]))[0])
        return np.concatenate(found), np.cumsum([0, *map(len, found)])

    def _by_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, _, _ = words(data, offsets, WHITE_SPACE)
        between = np.zeros(len(data) + 1, dtype=bool)
        between[1:-1] = _LETTERS_OR_DIGITS[data[:-1]] & _MARKS[data[1:]]
        between[offsets] = False
        between = np.flatnonzero(between)
        starts, ends = np.sort(np.concatenate((starts, between))), np.sort(np.concatenate((ends, between)))
        keys = Spans(data, lower=True).hash(starts, ends)
        different, first, which = np.unique(keys, return_index=True, return_inverse=True)
        place = (different & np.uint64(REMEMBERED - 1)).astype(np.int64)
        known = (self.keys[place] == different) & (self.sizes[place] >= 0)
        new = first[~known]
        own, sizes = self._by_tokenizer([data[a:b].tobytes().decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])

        # the remembered words' ids, then the new ones'
        size = np.empty(len(different), np.int64)
        size[known], size[~known] = self.sizes[place[known]], sizes
        table = self.ids[place[known]]
        flat = np.concatenate((table[np.arange(_IDS) < size[known][:, None]], own))
        at = np.empty(len(different), np.int64)
        at[known] = np.cumsum(size[known]) - size[known]
        begins = np.cumsum(sizes) - sizes
        at[~known] = begins + int(size[known].sum())

        short = sizes <= _IDS
        slots = place[~known][short]
        rows = np.zeros((len(slots), _IDS), np.uint32)
        rows[np.arange(_IDS) < sizes[short][:, None]] = own[spread(begins[short], sizes[short])]
        slots, last = np.unique(slots, return_index=True)
        self.keys[slots], self.sizes[slots], self.ids[slots] = different[~known][short][last], sizes[short][last], rows[last]

        total = np.concatenate(([0], np.cumsum(size[which])))
        return flat[spread(at[which], size[which])], total[np.searchsorted(starts, offsets)]

    def _by_tokenizer(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[list[int]] = [[]] * len(found)
        plain = np.array([word.isascii() and word.isalpha() for word in found], bool)
        for which, steps in ((~plain, self.steps), (plain, (None, None))):  # a-z pass the first steps unchanged
            self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = steps
            which = np.flatnonzero(which).tolist()
            for i in range(0, len(which), 1024):
                part = which[i : i + 1024]
                words_ = [found[k].lower() if steps[0] is None else found[k] for k in part]
                for k, encoding in zip(part, self.tokenizer.encode_batch_fast(words_, add_special_tokens=False)):
                    ids[k] = encoding.ids
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = self.steps
        return np.array([x for own in ids for x in own], np.uint32), np.array([len(own) for own in ids], np.int64)


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """The one encoder of a process, which serves all its tasks."""
    return Encoder(path)


class Packer:
    """Puts pieces into a fixed number of open windows: the one they fill best, and where none has room, the fullest,
    which is topped up with the piece's start and closed."""

    def __init__(self, size: int = SEQUENCE, windows: int = OPEN_WINDOWS):
        self.size, self.windows = size, windows
        self.room: list[list[int]] = []  # free tokens, window number
        self.next = 0

    def place(self, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Window, offset there, start in the piece and length, for each part of a piece of ``length`` tokens."""
        start = 0
        while start < length:
            left = length - start
            fits = [w for w in self.room if w[0] >= left]
            if fits:
                window = min(fits)
            elif left >= self.size or len(self.room) < self.windows:
                window = [self.size, self.next]
                self.next += 1
                self.room.append(window)
            else:
                window = min(self.room)
            part = min(left, window[0])
            yield window[1], self.size - window[0], start, part
            start += part
            window[0] -= part
            if not window[0]:
                self.room.remove(window)


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


_COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
            "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.binary()}
_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(_COLUMNS), _COLUMNS.values())], names=list(_COLUMNS))


def pack_documents(documents: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """Sequences of at most 2048 token ids that hold every document's ids once, as one row for each piece.

    A document's ids are the tokenizer's, then id 1. A piece has the document's
    ``doc_id`` and ``doc_tokens``, its ``start`` among the document's ids, its
    ``length`` and ``ids_crc32``, the ``sequence_id`` and its ``offset`` there,
    and with ``with_ids`` the ``ids`` as unsigned little-endian 32-bit numbers.
    Takes the columns ``doc_id`` and ``text``; a null or empty text is the id 1 alone.

    Every partition packs its documents by itself, with 64 sequences open at a
    time, and all it closes are full. What is left open at the end is packed
    again, in one task for every 64 partitions, each of which leaves one sequence that isn't full.
    ``tokenizer`` is a file that every executor can read under this path.
    """
    shared_folder(documents.sparkSession)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, open_windows = _encoder(tokenizer), Packer(), {}
        base = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", _SLICE):
            ids, cuts = encoder.encode(*text_bytes(batch.column("text")))
            closed = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), cuts.tolist(), cuts[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(END_ID))
                for window, offset, start, length in packer.place(len(own)):
                    piece = own[start : start + length]
                    row = (doc_id, start, length, _crc(piece), len(own), base + window, offset, piece.tobytes())
                    open_windows.setdefault(window, []).append(row)
                    if offset + length == SEQUENCE:
                        closed += [r if with_ids else (*r[:-1], None) for r in open_windows.pop(window)]
            yield _rows(closed)
        yield _rows([(*r[:5], -1 - r[5], *r[6:]) for rows in open_windows.values() for r in rows])

    def merge(table: pa.Table) -> pa.Table:
        packer, out = Packer(windows=1), []
        base = (1 << 62) + (table["task"][0].as_py() << 32)
        order = [("sequence_id", "descending"), ("offset", "ascending")]
        for row in table.sort_by(order).select(list(_COLUMNS)).to_pylist():
            ids = np.frombuffer(row["ids"], np.uint32)
            for window, offset, start, length in packer.place(len(ids)):
                piece = ids[start : start + length]
                out.append((row["doc_id"], row["start"] + start, length, _crc(piece), row["doc_tokens"], base + window, offset,
                            piece.tobytes() if with_ids else None))
        return pa.Table.from_batches([_rows(out)])

    pieces = documents.select("doc_id", "text").mapInArrow(fill, _SCHEMA).checkpoint()
    left = pieces.where("sequence_id < 0").withColumn("task", F.shiftright(-1 - F.col("sequence_id"), 32 + MERGED.bit_length() - 1))
    packed = pieces.where("sequence_id >= 0").unionByName(left.groupBy("task").applyInArrow(merge, _SCHEMA))
    return packed if with_ids else packed.drop("ids")
