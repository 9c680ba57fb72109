"""Benchmark passages in documents: find them, and cut them out.

A phrase is a run of so many words of a benchmark item; an item with fewer words is one phrase. Each
few megabytes of documents get an FM-index of their own, in which all phrases are looked up. Phrases
reach the tasks in blocks of bounded size; a benchmark of several blocks takes as many passes over the
whole texts, each written to the shared folder before the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.llm.phrase_index import PhraseIndex
from subflow.llm.words import Words, alphabet, hash_words, shingles, text_bytes, text_slices
from subflow.session import run_folder, write_and_reload

#: Characters of benchmark text in one block.
BLOCK_CHARS = 20_000_000
_BETWEEN = bytes(b for b in range(128) if not chr(b).isalnum())
_WORDS = alphabet(_BETWEEN, lower=True)
_NO_PASSAGES = "cast(array() as array<struct<item: bigint, first: bigint, end: bigint>>)"


class Phrases(NamedTuple):
    """Distinct phrases as rows of word numbers, the words' hashes, and the items that have each phrase."""

    rows: np.ndarray
    words: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray


class Hits(NamedTuple):
    """Passages of items in rows of a column: from one word of the row up to another."""

    rows: np.ndarray
    items: np.ndarray
    first: np.ndarray
    end: np.ndarray


def phrases_of(ids: list[int], texts: list[str | None], window: int) -> Phrases:
    """The phrases of some benchmark items."""
    words = hash_words(pa.array(texts, pa.large_string()), _WORDS)
    known, numbers = np.unique(words.hashes, return_inverse=True)
    hashes, offsets = shingles(words, window)
    item = np.repeat(np.arange(len(ids)), np.diff(offsets))
    start = np.arange(len(hashes)) - offsets[item] + words.offsets[item]
    size = np.minimum(window, np.diff(words.offsets))[item]
    column = np.arange(window) - (window - size)[:, None]
    padded = np.append(numbers + 1, 0)
    rows = np.where(column >= 0, padded[np.minimum(start[:, None] + column, len(numbers))], 0)
    rows, which = np.unique(rows, axis=0, return_inverse=True) if len(rows) else (rows, np.zeros(0, np.int64))
    pairs = np.unique(np.stack([which, item], axis=1), axis=0)
    return Phrases(rows, known, np.array(ids, np.int64)[pairs[:, 1]], np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1)))


def find(column: pa.Array, phrases: Phrases) -> tuple[Words, Hits]:
    """All words of a text column and every passage in it; passages of one item that overlap are one."""
    words = hash_words(column, _WORDS)
    none = np.zeros(0, np.int64)
    if not len(phrases.rows) or not len(words.hashes):
        return words, Hits(none, none, none, none)
    number = np.searchsorted(phrases.words, words.hashes).clip(max=len(phrases.words) - 1)
    known = phrases.words[number] == words.hashes
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    of_row = words.offsets[words.offsets < len(known)]
    begins[of_row] = known[of_row]
    run = np.cumsum(begins) - 1
    long_enough = np.bincount(run[known], minlength=1) >= (phrases.rows > 0).sum(axis=1).min()
    kept = np.flatnonzero(known & long_enough[run])
    if not len(kept):
        return words, Hits(none, none, none, none)
    place = np.arange(len(kept)) + np.cumsum(begins[kept])
    symbols, source = np.zeros(place[-1] + 1, np.int64), np.zeros(place[-1] + 1, np.int64)
    symbols[place], source[place] = number[kept] + 1, kept
    which, at = PhraseIndex(symbols, len(phrases.words)).find(phrases.rows)
    first, size = source[at], (phrases.rows > 0).sum(axis=1)[which]
    shared = np.diff(phrases.item_offsets)[which]
    spread = np.arange(shared.sum()) - np.repeat(np.cumsum(shared) - shared - phrases.item_offsets[which], shared)
    items, first, end = phrases.items[spread], np.repeat(first, shared), np.repeat(first + size, shared)
    rows = np.searchsorted(words.offsets, first, side="right") - 1
    return words, _merged(Hits(rows, items, first - words.offsets[rows], end - words.offsets[rows]))


def _merged(hits: Hits) -> Hits:
    """Join passages of one row and item that overlap or touch. All phrases of an item have one length."""
    order = np.lexsort((hits.first, hits.items, hits.rows))
    rows, items, first, end = (x[order] for x in hits)
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (items[1:] != items[:-1]) | (first[1:] > end[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(rows)) - 1 if len(rows) else np.zeros(0, np.int64)
    return Hits(rows[new], items[new], first[new], end[last])


def covered(rows: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of spans within each row, as disjoint spans in order."""
    order = np.lexsort((first, rows))
    rows, first, end = rows[order], first[order], end[order]
    if not len(rows):
        return rows, first, end
    shift = rows * (end.max() + 1)
    reach = np.maximum.accumulate(end + shift)
    new = np.ones(len(rows), bool)
    new[1:] = (first + shift)[1:] > reach[:-1]
    last = np.append(np.flatnonzero(new)[1:], len(rows)) - 1
    return rows[new], first[new], (reach - shift)[last]


def _blocks(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[Phrases]:
    """Phrases of all items with an id and a text, a bounded number of characters at a time; one empty block if there are none."""
    items = items.where(F.col(item_id).isNotNull() & F.col(text).isNotNull()).select(F.col(item_id).alias("id"), F.col(text).alias("text"))
    ids, texts, size, full = [], [], 0, 0
    for row in items.toLocalIterator():
        ids.append(row.id)
        texts.append(row.text)
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield phrases_of(ids, texts, window)
            ids, texts, size, full = [], [], 0, full + 1
    if ids or not full:
        yield phrases_of(ids, texts, window)


def _listed(column: pa.Array) -> Hits:
    """The passages that a column of lists holds."""
    rows = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    return Hits(rows, *(x.to_numpy(zero_copy_only=False) for x in column.flatten().flatten()))


def _lists(hits: Hits, n_rows: int) -> pa.Array:
    """A column of lists that holds these passages."""
    rows, *spans = (x[np.argsort(hits.rows, kind="stable")] for x in hits)
    offsets = pa.array(np.searchsorted(rows, np.arange(n_rows + 1)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in spans], ["item", "first", "end"]))


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    place = batch.schema.get_field_index(name)
    return batch.set_column(place, name, values.cast(batch.schema.field(place).type))


def _search(rows: DataFrame, blocks: Iterator[Phrases], text: str, passages: str,
            finish: Callable[[pa.RecordBatch, Words, Hits], pa.RecordBatch]) -> DataFrame:
    """Look every block up in the texts as they came; ``finish`` gets each batch with the passages of all blocks."""
    context, schema = rows.sparkSession.sparkContext, rows.schema

    def one_pass(phrases: Phrases, last: bool) -> DataFrame:
        sent = context.broadcast(tuple(phrases))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, text):
                words, found = find(batch.column(text), Phrases(*sent.value))
                hits = Hits(*map(np.concatenate, zip(_listed(batch.column(passages)), found, strict=True)))
                yield finish(batch, words, hits) if last else _with(batch, passages, _lists(hits, batch.num_rows))

        return rows.mapInArrow(search, schema)

    phrases = next(blocks)
    for following in blocks:
        rows = write_and_reload(one_pass(phrases, last=False), run_folder(rows.sparkSession, "passages"))
        phrases = following
    return one_pass(phrases, last=True)


def find_passages(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  window: int = 10) -> DataFrame:
    """``doc_id``, ``n_words`` and ``passages`` (item, first word, end) of every document.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII, without regard to
    the case of A-Z. A null or empty text has no words and no passages; items without words or
    without an id are in no document.
    """
    def count(batch: pa.RecordBatch, words: Words, hits: Hits) -> pa.RecordBatch:
        counted = _with(batch, "n_words", pa.array(np.diff(words.offsets), pa.int64()))
        nothing = pa.nulls(batch.num_rows, batch.schema.field("text").type)
        return _with(_with(counted, "passages", _lists(hits, batch.num_rows)), "text", nothing)

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(None).cast("long").alias("n_words"),
                            F.expr(_NO_PASSAGES).alias("passages"))
    return _search(rows, _blocks(items, item_id, text, window), "text", "passages", count).drop("text")


def remove_passages(documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", window: int = 10) -> DataFrame:
    """The documents without the words of benchmark passages; a line break takes the place of each.

    Passages that overlap or touch are cut as one. Other columns, and texts without a passage, stay as they are.
    """
    # Longer than any column's name, so none is replaced.
    passages = "passages".ljust(max(map(len, documents.columns)) + 1, "_")

    def cut(batch: pa.RecordBatch, words: Words, hits: Hits) -> pa.RecordBatch:
        if not len(hits.rows):
            return batch
        texts, base, begins = batch.column(text).to_pylist(), words.offsets, text_bytes(batch.column(text))[1]
        rows, first, end = covered(hits.rows, hits.first, hits.end)
        for row in np.unique(rows):
            raw, pieces, at = texts[row].encode(), [], 0
            for i in np.flatnonzero(rows == row):
                pieces.append(raw[at : words.starts[base[row] + first[i]] - begins[row]])
                at = words.ends[base[row] + end[i] - 1] - begins[row]
            texts[row] = b"\n".join([*pieces, raw[at:]]).decode()
        return _with(batch, text, pa.array(texts, pa.string()))

    rows = documents.withColumn(passages, F.expr(_NO_PASSAGES))
    return _search(rows, _blocks(items, item_id, text, window), text, passages, cut).drop(passages)


def summarise(found: DataFrame) -> DataFrame:
    """Replace ``passages`` by ``n_hit``, the number of words in any of them, and ``items``, the distinct items."""
    schema = found.drop("passages").withColumns({"n_hit": F.lit(0).cast("long"), "items": F.expr("cast(array() as array<bigint>)")}).schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, item, first, end = _listed(batch.column("passages"))
            in_row, start, stop = covered(rows, first, end)
            hit = np.bincount(in_row, stop - start, batch.num_rows).astype(np.int64)
            pairs = np.unique(np.stack([rows, item], axis=1), axis=0)
            offsets = np.searchsorted(pairs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            items = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(pairs[:, 1]), pa.int64()))
            others = [batch.column(c) for c in batch.schema.names if c != "passages"]
            yield pa.RecordBatch.from_arrays([*others, pa.array(hit), items], schema.names)

    return found.mapInArrow(digest, schema)
