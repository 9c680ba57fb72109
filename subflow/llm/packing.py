"""Packing tokenised documents into sequences of equal length without padding.

Full windows of a long document are sequences of their own. What remains of it is shorter than a
window; each window is then filled by the selection of remaining lengths whose sum comes closest to
its size. The sums that can be reached are the set bits of one integer, so that a length is added to
all of them by one shift, and the selection is read off by going back through the steps.

Each task packs the documents of its own partition, a few million tokens at a time: nothing is
shuffled, and memory does not depend on how many documents share a length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Tokens of unfinished documents that a task holds while it looks for good selections.
POOL_TOKENS = 4_000_000
#: Tokens in one batch of finished pieces.
BATCH_TOKENS = 1_000_000


class Piece(NamedTuple):
    """Some consecutive tokens of a document."""

    doc: object
    doc_tokens: int
    start: int
    tokens: np.ndarray


def closest_selection(counts: dict[int, int], size: int) -> dict[int, int]:
    """How often to take each length, of those there are, to come closest to a size without exceeding it."""
    lengths = sorted((n for n in counts if n <= size), reverse=True)
    within = (1 << size + 1) - 1
    reached = [1]
    for length in lengths:
        sums, left, step = reached[-1], min(counts[length], size // length), 1
        while left:
            step = min(step, left)
            sums |= sums << step * length & within
            left -= step
            step *= 2
        reached.append(sums)
        if sums >> size:
            break
    total, chosen = reached[-1].bit_length() - 1, {}
    for length, before in zip(reversed(lengths[: len(reached) - 1]), reversed(reached[:-1]), strict=True):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


class Packer:
    """Fills windows from a pool of pieces that are shorter than a window."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.pool: defaultdict[int, list[Piece]] = defaultdict(list)
        self.held = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take in a piece; full windows of it come back as sequences."""
        full = len(piece.tokens) // self.window * self.window
        for at in range(0, full, self.window):
            yield [piece._replace(start=piece.start + at, tokens=piece.tokens[at : at + self.window])]
        if full < len(piece.tokens):
            self._hold(piece._replace(start=piece.start + full, tokens=piece.tokens[full:].copy()))

    def _hold(self, piece: Piece) -> None:
        self.pool[len(piece.tokens)].append(piece)
        self.held += len(piece.tokens)

    def _take(self, length: int) -> Piece:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.held -= length
        return piece

    def fill(self, down_to: int = 0) -> Iterator[list[Piece]]:
        """Full sequences, until the pool holds less than a window or no more than so many tokens.

        Each begins with the longest piece there is. A window that no selection fills is topped up with
        the beginning of one more piece.
        """
        while self.held >= self.window and self.held > down_to:
            longest = max(self.pool)
            counts = Counter({length: len(pieces) for length, pieces in self.pool.items()})
            counts[longest] -= 1
            chosen = Counter(closest_selection(+counts, self.window - longest))
            chosen[longest] += 1
            for _ in range(min(len(self.pool[length]) // n for length, n in chosen.items())):
                sequence = [self._take(length) for length, n in sorted(chosen.items(), reverse=True) for _ in range(n)]
                missing = self.window - sum(len(p.tokens) for p in sequence)
                if missing:
                    if not self.pool:
                        for piece in sequence:
                            self._hold(piece)
                        return
                    cut = self._take(max(self.pool))
                    sequence.append(cut._replace(tokens=cut.tokens[:missing]))
                    self._hold(cut._replace(start=cut.start + missing, tokens=cut.tokens[missing:]))
                yield sequence
                if missing:  # the cut has changed the lengths
                    break

    def rest(self) -> Iterator[list[Piece]]:
        """What is left, less than a window, in sequences whose lengths are powers of two."""
        pieces = [self._take(max(self.pool)) for _ in range(sum(map(len, self.pool.values())))]
        while total := sum(len(p.tokens) for p in pieces):
            room, sequence = 1 << total.bit_length() - 1, []
            while room:
                piece = pieces.pop(0)
                sequence.append(piece._replace(tokens=piece.tokens[:room]))
                if len(piece.tokens) > room:
                    pieces.insert(0, piece._replace(start=piece.start + room, tokens=piece.tokens[room:]))
                room -= len(sequence[-1].tokens)
            yield sequence


def _packed(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[list[Piece]]:
    packer = Packer(window)
    for batch in batches:
        for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            tokens = np.frombuffer(ids.as_buffer() if ids.is_valid else b"", "<i4")
            yield from packer.add(Piece(doc, len(tokens), 0, tokens))
            if packer.held > POOL_TOKENS:
                yield from packer.fill(POOL_TOKENS // 2)
    yield from packer.fill()
    yield from packer.rest()


def pack(encoded: DataFrame, window: int = 2048, doc: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """Every token of every document in exactly one piece of one sequence.

    ``ids`` holds a document's tokens as little-endian 32-bit integers, as ``word_tokens`` gives them.
    Returns a row per piece: the document's id, ``start`` (its tokens before the piece), ``length``,
    ``token_ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Sequences have
    ``window`` tokens; what a task has left at its end goes into sequences whose lengths are powers of
    two. A document without tokens, or with null, has no piece. Repeated rows are packed each for
    itself, null ids are kept, and other columns are left out.
    """
    schema = T.StructType([T.StructField(doc, encoded.schema[doc].dataType)]
                          + [T.StructField(c, T.LongType()) for c in ("start", "length")]
                          + [T.StructField("token_ids", T.BinaryType())]
                          + [T.StructField(c, T.LongType()) for c in ("doc_tokens", "sequence_id", "offset")])

    def batch_of(rows: list[tuple[Piece, int, int]], kind: pa.DataType) -> pa.RecordBatch:
        pieces, sequences, offsets = zip(*rows, strict=True)
        sizes = [len(p.tokens) for p in pieces]
        ids = pa.array([p.tokens.tobytes() for p in pieces], pa.binary())
        numbers = [pa.array(x, pa.int64()) for x in ([p.start for p in pieces], sizes, [p.doc_tokens for p in pieces], sequences, offsets)]
        return pa.RecordBatch.from_arrays([pa.array([p.doc for p in pieces], kind), *numbers[:2], ids, *numbers[2:]], schema.names)

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        rows, held, number = [], 0, TaskContext.get().partitionId() << 33

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        for number, sequence in enumerate(_packed(all_batches(), window), number):
            offset = 0
            for piece in sequence:
                rows.append((piece, number, offset))
                offset += len(piece.tokens)
            held += offset
            if held >= BATCH_TOKENS:
                yield batch_of(rows, first.schema.field(0).type)
                rows, held = [], 0
        if rows:
            yield batch_of(rows, first.schema.field(0).type)

    return encoded.select(doc, ids).mapInArrow(on_batches, schema)

