"""Vectorised work on the UTF-8 bytes of many texts at once.

Inside a task, the texts of an Arrow column are one byte array plus offsets.
Words, shingles and byte strings are spans of that array, and every span gets a
64-bit hash from one running (Karp-Rabin) prefix hash, so no text is ever split
into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes of text that a task works on at once; a single longer text is worked on whole.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C1B


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the SplitMix64 finaliser)."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _CODES[_LOWER]

#: Bytes that end a word: the ASCII white space, or everything in ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one byte array, and the n + 1 offsets between them. A null is an empty text."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks)
    if array.null_count:
        array = array.fill_null("")
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    width = np.int64 if pa.types.is_large_string(array.type) else np.int32
    cuts = np.frombuffer(offsets, width)[array.offset : array.offset + len(array) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[cuts[0] : cuts[-1]], cuts - cuts[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in runs of about ``size`` bytes of text, so that memory doesn't follow the batch size."""
    for batch in batches:
        cuts = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(cuts, cuts[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


class Spans:
    """64-bit hashes of any spans of a byte array; with ``lower``, A-Z count as a-z."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self.sums = np.zeros(len(data) + 1, dtype=U64)
        part = self.sums[1:]
        (_LOWER_CODES if lower else _CODES).take(data, out=part, mode="clip")
        part *= _powers(_BASE, len(data))
        np.cumsum(part, out=part)
        self.back = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every span of ``size`` bytes, by its start."""
        if len(self.sums) <= size:
            return np.zeros(0, dtype=U64)
        out = self.sums[size:] - self.sums[:-size]
        out *= self.back[: len(out)]
        return mix(out)


def words(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, ...]:
    """Start, end and text number of every word, and the n + 1 offsets between the texts' words."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~ends_word[data]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins = solid[1:-1] & ~solid[:-2]
    begins[inner] = solid[inner + 1]
    closes = solid[1:-1] & ~solid[2:]
    closes[inner - 1] = solid[inner]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    cuts = np.searchsorted(starts, offsets)
    return starts, stops, np.repeat(np.arange(len(offsets) - 1), np.diff(cuts)), cuts


def shingles(word_hashes: np.ndarray, cuts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their text numbers. A text of fewer words is one shingle of all its words;
    one without words has none."""
    n = np.diff(cuts)
    counts = np.where(n >= size, n - size + 1, (n > 0).astype(np.int64))
    at = spread(cuts[:-1], counts)
    text = np.repeat(np.arange(len(n)), counts)
    last = cuts[1:][text]
    out = np.zeros(len(at), dtype=U64)
    for k in range(size):
        here = at + k
        inside = here < last
        part = word_hashes[np.minimum(here, max(len(word_hashes) - 1, 0))] if len(word_hashes) else out
        out = out * U64(_BASE) + np.where(inside, part, U64(0))
    return mix(out), text


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[i], starts[i] + 1, ... counts[i] values for each i, one after another."""
    ends = np.cumsum(counts)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def groups(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts in a sorted array."""
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)


def pack(array: np.ndarray) -> bytes:
    """An array as compressed bytes."""
    raw = np.ascontiguousarray(array).ravel().view(np.uint8)
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, codec="zstd", asbytes=True) if len(raw) else b"")


def unpack(packed: bytes, dtype) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    raw = pa.decompress(packed[8:], decompressed_size=size, codec="zstd", asbytes=True) if size else b""
    return np.frombuffer(raw, dtype)
