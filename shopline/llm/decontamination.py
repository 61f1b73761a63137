"""Finding benchmark items inside documents, also with their parts in another order.

Every run of five words of a document is looked up among those of the benchmark. Where
they share one, greedy string tiling covers the item with the longest common word runs, so passages that
were cut up and reordered still cover it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.llm.textbytes import PUNCTUATION, U64, Spans, shingles, slices, text_bytes, words

SEED_WORDS = 5
COVERAGE = 0.8
#: Bytes of benchmark text that the tasks hold at once; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 32 << 20
FOUND = "doc_id long, item_id long, covered_words long, item_words long, coverage double"


class _Texts:
    """Hashes of the words and seeds of many texts."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        data, offsets = text_bytes(column)
        starts, ends, _, self.cuts = words(data, offsets, PUNCTUATION)
        self.words = Spans(data, lower=True).hash(starts, ends)


class _Benchmark(_Texts):
    """A benchmark's seeds in order of their hashes. An item of under five words is one seed."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, item_ids: list[int]):
        super().__init__(column)
        self.ids = item_ids
        self.sizes = []  # for each length of seeds, their sorted hashes, items and a table of the hashes' first bits
        count = np.diff(self.cuts)
        for size in range(1, SEED_WORDS + 1):
            seeds, item = shingles(self.words, self.cuts, size)
            own = (count[item] == size) if size < SEED_WORDS else (count[item] >= size)
            order = np.argsort(seeds[own])
            if len(order):
                seeds, item = seeds[own][order], item[own][order]
                may = np.zeros(1 << 20, dtype=bool)
                may[(seeds >> U64(44)).astype(np.int64)] = True
                self.sizes.append((size, seeds, item, may))

    def candidates(self, texts: _Texts) -> set[tuple[int, int]]:
        """The texts and items that share a seed."""
        found = set()
        for size, seeds, item, may in self.sizes:
            own, text = shingles(texts.words, texts.cuts, size)
            hits = np.flatnonzero(may.take((own >> U64(44)).astype(np.int64)))
            low, high = np.searchsorted(seeds, own[hits], "left"), np.searchsorted(seeds, own[hits], "right")
            for t, a, b in zip(text[hits].tolist(), low.tolist(), high.tolist()):
                found.update((t, i) for i in item[a:b].tolist())
        return found


def tile(text: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> int:
    """How many of the item's words greedy string tiling covers with runs of at least ``least`` words of the text.

    The longest common run is marked in both, then the longest among what is
    left, and so on; no word is marked twice. Common runs of each length are found by a rolling hash.
    """
    free_text, free_item, covered = np.ones(len(text), bool), np.ones(len(item), bool), 0
    size = min(len(item), len(text))
    while size >= least:
        runs_text, runs_item = _free_runs(text, free_text, size), _free_runs(item, free_item, size)
        common = np.intersect1d(runs_text[0], runs_item[0])
        if not len(common):
            # no longer run can match where the halves don't, so the length is looked for between the two
            size = _longest(text, free_text, item, free_item, least, size - 1)
            continue
        where = dict(zip(runs_text[0][::-1].tolist(), range(len(runs_text[0]) - 1, -1, -1)))
        for value, i in zip(*(x.tolist() for x in runs_item)):
            if value in where and free_item[i : i + size].all():
                for t in runs_text[1][runs_text[0] == U64(value)].tolist():
                    if free_text[t : t + size].all():
                        free_text[t : t + size] = free_item[i : i + size] = False
                        covered += size
                        break
        size -= 1
    return covered


def _free_runs(values: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs of ``size`` words of which none is marked."""
    hashes, _ = shingles(values, np.array([0, len(values)]), size)
    marked = np.concatenate(([0], np.cumsum(~free)))
    at = np.flatnonzero(marked[size:] == marked[:-size])
    return hashes[at], at


def _longest(text: np.ndarray, free_text: np.ndarray, item: np.ndarray, free_item: np.ndarray, low: int, high: int) -> int:
    """The length of the longest common free run, or less than ``low`` if there is none that long."""
    low -= 1
    while low < high:
        middle = (low + high + 1) // 2
        if len(np.intersect1d(_free_runs(text, free_text, middle)[0], _free_runs(item, free_item, middle)[0])):
            low = middle
        else:
            high = middle - 1
    return low


def find_benchmark(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold at least ``coverage`` of a benchmark item's words in common runs of five words or more.

    One row for each document (``doc_id``) and item (``item_id``) with the
    ``covered_words``, all ``item_words`` and their ratio. Words are runs of letters and digits; punctuation and
    the case of A-Z don't count. Items of under five words must be there whole; items or documents
    without words, nulls too, match nothing. An id may be null. Equal rows are each found.
    """
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    blocks = math.ceil((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES)
    found = [documents.sparkSession.createDataFrame([], FOUND)]
    for block in range(blocks):
        found.append(_search(documents, benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), coverage))
    whole = found[-1]
    for part in found[1:-1]:
        whole = whole.unionByName(part)
    return whole


def _search(documents: DataFrame, items: DataFrame, coverage: float) -> DataFrame:
    table = items.toArrow()
    shared = documents.sparkSession.sparkContext.broadcast((table["text"].to_pylist(), table["item_id"].to_pylist()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, ids = shared.value
        known = _Benchmark(pa.array(texts, pa.string()), ids)
        for batch in slices(batches, "text"):
            own, rows = _Texts(batch.column("text")), []
            doc_ids = batch.column("doc_id")
            for t, i in sorted(known.candidates(own)):
                item = known.words[known.cuts[i] : known.cuts[i + 1]]
                covered = tile(own.words[own.cuts[t] : own.cuts[t + 1]], item, min(SEED_WORDS, len(item)))
                if covered >= coverage * len(item):
                    rows.append((doc_ids[t].as_py(), known.ids[i], covered, len(item), covered / len(item)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
            names = ["doc_id", "item_id", "covered_words", "item_words", "coverage"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], names=names)

    return documents.select("doc_id", "text").mapInArrow(search, FOUND)
