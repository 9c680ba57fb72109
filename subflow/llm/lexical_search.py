"""Exact lexical search: the best documents for each query text, by whole-number term weights.

Queries are compared with all documents by multiplying two dense matrices, tile by tile: how often each
query has each term, and what each term is worth in each document. Only terms of queries have columns.
Products are added in 64-bit floats, which are exact below 2**53; tiles of terms are cut so that no sum
can reach that, and the sums of tiles are added as integers. Scores therefore don't depend on how the
documents are spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from subflow.llm.words import alphabet, hash_words, text_slices
from subflow.session import run_folder, write_and_reload

#: Queries, and characters of their text, that are compared with the documents in one pass.
BLOCK_QUERIES = 2048
BLOCK_CHARS = 8_000_000
#: Documents and terms in a tile.
TILE_DOCUMENTS = 256
TILE_TERMS = 1024
#: What a term is worth in a document stays below its weight times this.
MOST = 1_000_000
TERMS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


class Queries(NamedTuple):
    """A block of queries: their ids, all their terms in order, and how often each query has which."""

    ids: list
    terms: np.ndarray
    query: np.ndarray
    term: np.ndarray
    count: np.ndarray


def _counted(rows: np.ndarray, columns: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of row and column, and how often each occurs."""
    pairs, counts = np.unique(rows * width + columns, return_counts=True)
    return pairs // width, pairs % width, counts


def query_block(ids: list, texts: list[str | None]) -> Queries:
    """Terms of a block of queries."""
    words = hash_words(pa.array(texts, pa.string()), TERMS)
    terms, places = np.unique(words.hashes, return_inverse=True)
    return Queries(ids, terms, *_counted(words.rows(), places, max(len(terms), 1)))


def _query_blocks(queries: DataFrame, query: str, text: str) -> Iterator[Queries]:
    ids, texts, chars = [], [], 0
    for row in queries.select(query, text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        chars += len(row[1] or "")
        if len(ids) == BLOCK_QUERIES or chars >= BLOCK_CHARS:
            yield query_block(ids, texts)
            ids, texts, chars = [], [], 0
    if ids:
        yield query_block(ids, texts)


def _found(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Terms in each text, and how often each text has which query terms."""
    words = hash_words(column, TERMS)
    at = np.searchsorted(terms, words.hashes).clip(max=max(len(terms) - 1, 0))
    hit = terms[at] == words.hashes if len(terms) else np.zeros(len(at), bool)
    return np.diff(words.offsets), _counted(words.rows()[hit], at[hit], max(len(terms), 1))


def corpus_counts(documents: DataFrame, terms: np.ndarray, text: str = "text") -> tuple[int, int, np.ndarray]:
    """Documents with any term, terms in all of them, and documents that have each of the given terms."""
    sent = documents.sparkSession.sparkContext.broadcast(terms)

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(sent.value) + 2, np.int64)
        for part in text_slices(batches, text):
            sizes, (_, term, _) = _found(part.column(0), sent.value)
            totals[:2] += (sizes > 0).sum(), sizes.sum()
            totals[2:] += np.bincount(term, minlength=len(sent.value))
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals[place])], ["place", "n"])

    rows = documents.select(text).mapInArrow(on_batches, "place long, n long").groupBy("place").agg(F.sum("n")).toArrow()
    totals = np.zeros(len(terms) + 2, np.int64)
    totals[rows[0].to_numpy()] = rows[1].to_numpy()
    return int(totals[0]), int(totals[1]), totals[2:]


def term_tiles(queries: Queries, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, bool]]:
    """Term numbers of each tile, how often each query has them, and whether sums of products stay exact in floats.

    A tile ends before the terms of any one query in it could add up to 2**53.
    """
    order = np.argsort(queries.term, kind="stable")
    query, term, count = queries.query[order], queries.term[order], queries.count[order]
    starts = np.searchsorted(term, np.arange(len(queries.terms) + 1))
    tiles, begin, load = [], 0, np.zeros(len(queries.ids))

    def close(end: int) -> None:
        part = slice(starts[begin], starts[end])
        matrix = np.zeros((end - begin, len(queries.ids)))
        matrix[term[part] - begin, query[part]] = count[part]
        tiles.append((np.arange(begin, end), matrix, bool(load.max(initial=0) < 2**53)))

    for t in range(len(queries.terms)):
        part = slice(starts[t], starts[t + 1])
        more = count[part] * float(weights[t]) * MOST
        if t > begin and (t - begin == TILE_TERMS or (load[query[part]] + more).max(initial=0) >= 2**53):
            close(t)
            begin, load = t, np.zeros(len(queries.ids))
        load[query[part]] += more
    if len(queries.terms):
        close(len(queries.terms))
    return tiles


class Best:
    """The best documents of each query so far; of equal scores those with the smallest ids."""

    def __init__(self, queries: int, top: int) -> None:
        self.top = top
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.lowest = np.ones(queries, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some documents (rows) for all queries (columns)."""
        row, query = np.nonzero(scores >= self.lowest)
        if not len(row):
            return
        query = np.concatenate([self.query, query])
        doc, score = np.concatenate([self.doc, docs[row]]), np.concatenate([self.score, scores[row, query[len(self.query) :]]])
        order = np.lexsort((doc, -score, query))
        query = query[order]
        begins = np.searchsorted(query, np.arange(len(self.lowest)))
        place = np.arange(len(query)) - begins[query]
        kept = order[place < self.top]
        self.query, self.doc, self.score = query[place < self.top], doc[kept], score[kept]
        full = place == self.top - 1
        self.lowest[query[full]] = score[order[full]]


def _best_of_block(documents: DataFrame, queries: Queries, top: int, kind: T.DataType, doc: str, text: str) -> DataFrame:
    n, size, having = corpus_counts(documents, queries.terms, text)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in having.tolist()], np.int64)
    sent = documents.sparkSession.sparkContext.broadcast((queries, weights, term_tiles(queries, weights)))
    id_type = to_arrow_type(kind)

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, tiles = sent.value
        best = Best(len(queries.ids), top)
        for part in text_slices(batches, text):
            docs = part.column(0).to_numpy()
            sizes, (row, term, count) = _found(part.column(1), queries.terms)
            length = 25 + 75 * sizes * n // max(size, 1)
            worth = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[row]))
            for first in range(0, len(docs), TILE_DOCUMENTS):
                here = slice(*np.searchsorted(row, [first, first + TILE_DOCUMENTS]))
                rows, terms, values = row[here] - first, term[here], worth[here]
                scores = np.zeros((len(docs[first : first + TILE_DOCUMENTS]), len(queries.ids)), np.int64)
                for columns, matrix, exact in tiles:
                    inside = (terms >= columns[0]) & (terms <= columns[-1])
                    if inside.any():
                        dense = np.zeros((len(scores), len(columns)))
                        dense[rows[inside], terms[inside] - columns[0]] = values[inside]
                        scores += (dense @ matrix).astype(np.int64) if exact else dense.astype(np.int64) @ matrix.astype(np.int64)
                best.add(docs[first : first + TILE_DOCUMENTS], scores)
        ids = pa.array([queries.ids[q] for q in best.query.tolist()], id_type)
        yield pa.RecordBatch.from_arrays([pa.array(best.query), ids, pa.array(best.doc), pa.array(best.score)], ["place", "query", "doc", "score"])

    schema = T.StructType([T.StructField("place", T.LongType()), T.StructField("query", kind), T.StructField("doc", T.LongType()), T.StructField("score", T.LongType())])
    rows = documents.where(F.col(doc).isNotNull()).select(F.col(doc).cast("long"), text).mapInArrow(on_batches, schema)
    order = Window.partitionBy("place").orderBy(F.desc("score"), "doc")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).drop("place")


def search(documents: DataFrame, queries: DataFrame, top: int = 10, doc: str = "doc_id", query: str = "item_id", text: str = "text") -> DataFrame:
    """The ``top`` best documents for each query: the query's id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are
    lower-cased. A term of a query counts as often as it stands there. Of documents with equal scores the
    one with the smaller id comes first; documents without a common term are not returned, so a query
    without terms has no rows. Null texts have no terms. Documents without id count in the statistics
    but are never returned; repeated documents and repeated queries are ranked each for itself. Other
    columns are ignored.
    """
    folder = run_folder(documents.sparkSession, "lexical_search")
    kind = queries.schema[query].dataType
    schema = T.StructType([T.StructField(query, kind), T.StructField("rank", T.IntegerType()), T.StructField(doc, T.LongType()), T.StructField("score", T.LongType())])
    found = documents.sparkSession.createDataFrame([], schema)
    for number, block in enumerate(_query_blocks(queries, query, text)):
        best = _best_of_block(documents, block, top, kind, doc, text).select(F.col("query").alias(query), "rank", F.col("doc").alias(doc), "score")
        found = found.unionByName(write_and_reload(best, f"{folder}/{number}"))
    return found
