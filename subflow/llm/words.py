"""Splitting whole text columns into words and hashing them, a few passes over the bytes at a time.

Tasks that only compare words never need them as Python strings. A word is a run of bytes of one
class; its hash is a polynomial over its bytes, read off running sums, so that a column costs a few
vector operations per byte. Hashes have 64 bits: two different words of a billion get the same one
with a chance below 3 %, and two shingles of one document practically never.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 17
SLICE_BYTES = 3 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Alphabet(NamedTuple):
    """Per byte: the class of the words it belongs to (0: none) and the value that it is hashed as."""

    classes: np.ndarray
    values: np.ndarray


class Words(NamedTuple):
    """Hashes of all words of a column, their byte ranges, and where each row's words begin and end."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def alphabet(separators: bytes, lower: bool, symbols: bytes = b"") -> Alphabet:
    """Words are runs of bytes that are not separators; runs of symbols are words of their own."""
    classes = np.ones(256, np.uint8)
    classes[list(symbols)] = 2
    classes[list(separators)] = 0
    folded = np.arange(256)
    if lower:
        folded[65:91] += 32
    return Alphabet(classes, mixed(folded.astype(np.uint64) + np.uint64(1)))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, SEGMENT_BYTES), _powers(_INVERSE, SEGMENT_BYTES)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each row; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array, kind: Alphabet) -> Words:
    """Every word of a text column. Memory beyond the result is bounded unless one word is longer than a segment."""
    data, offsets = text_bytes(column)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        size = SEGMENT_BYTES
        while True:
            to = min(at + size, len(data))
            classes = kind.classes[data[at:to]]
            change = np.empty(to - at + 1, bool)
            change[0] = change[-1] = True
            np.not_equal(classes[1:], classes[:-1], out=change[1:-1])
            first = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to)]
            change[first - at] = True
            edges = np.flatnonzero(change)
            if to == len(data) or len(edges) > 2:
                break
            size *= 2
        if to < len(data):
            edges = edges[:-1]
        up, down = (_UP, _DOWN) if size == SEGMENT_BYTES else (_powers(_BASE, size), _powers(_INVERSE, size))
        sums = np.zeros(edges[-1] + 1, np.uint64)
        np.cumsum(kind.values[data[at : at + edges[-1]]] * up[: edges[-1]], out=sums[1:])
        begin, end = edges[:-1], edges[1:]
        inside = classes[begin] > 0
        begin, end = begin[inside], end[inside]
        hashes.append(mixed((sums[end] - sums[begin]) * down[begin]))
        starts.append(begin + at)
        ends.append(end + at)
        at += int(edges[-1])
    joined = [np.concatenate(x) if x else np.zeros(0, kind_of) for x, kind_of in ((hashes, np.uint64), (starts, np.int64), (ends, np.int64))]
    return Words(*joined, np.searchsorted(joined[1], offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of so many words within a row, and where each row's begin; a shorter row is one run."""
    counts = np.diff(words.offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], runs)
    end = np.repeat(words.offsets[1:], runs)
    hashes = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for i in range(size):
        hashes = hashes * np.uint64(_BASE) + np.where(first + i < end, padded[first + i], np.uint64(i))
    return mixed(hashes), offsets


def text_slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about SLICE_BYTES of text, or one row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to
        pa.default_memory_pool().release_unused()
