"""Toxicity by category, from a chain of linear models over the words of a text and pieces of them.

The categories are predicted in order. Each model sees which words and pieces of words a text has, so
that it knows inflected and new forms in any language, and the probabilities of the categories before
its own. While training, those come from models that have not seen the text,
so that later models learn how far to trust earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.llm import linear
from subflow.llm.words import Words, alphabet, hash_words, mixed, text_bytes, text_slices

#: Words that tell which kind of abuse a text labelled toxic has. Only training labels are made from them;
#: a toxic text without any of them, such as one in another language, is no example of a kind or its absence.
KINDS = {
    "insult": ("idiot", "moron", "stupid", "clown", "loser"),
    "contempt": ("trash", "pathetic", "worthless", "disgusting", "scum"),
}
CATEGORIES = (*KINDS, "toxic")
SETTINGS = linear.Settings(rate=1.0, l1=3.0, passes=4)
#: A text counts as toxic from this probability on.
TOXIC_FROM = 0.3
MAX_EXAMPLES = 12_000
FOLDS = 3
#: Characters in a piece of a word; the gap before a word counts as one.
PIECE = 5
_HASHED = SETTINGS.slots - len(CATEGORIES)
_WORDS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


def _pieces(column: pa.Array, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``PIECE`` characters in lower case inside of some words, and the place of each one's word among them."""
    sizes = words.ends[chosen] - words.starts[chosen] + 1
    begins = np.cumsum(sizes) - sizes
    source = np.arange(sizes.sum()) + np.repeat(words.starts[chosen] - 1 - begins, sizes)
    held = text_bytes(column)[0][source] if len(source) else np.zeros(0, np.uint8)
    held[begins] = ord(" ")
    points = np.frombuffer(held.tobytes().decode(errors="replace").lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    gaps = points == ord(" ")
    n = max(len(points) - PIECE + 1, 0)
    hashes, inside = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(PIECE):
        hashes = mixed(hashes + points[i : i + n])
        if i:
            inside &= ~gaps[i : i + n]
    return (np.cumsum(gaps) - 1)[:n][inside], hashes[inside]


def features(column: pa.Array, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots for the distinct words of each row and for their pieces, with a value that grows with the number of words.

    With weights, only slots where some model has one.
    """
    words = hash_words(column, _WORDS)
    rows = words.rows()
    order = np.lexsort((words.hashes, rows))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(rows[order]) != 0) | (words.hashes[order][1:] != words.hashes[order][:-1])
    chosen = order[new]
    which, pieces = _pieces(column, words, chosen)
    rows = np.concatenate([rows[chosen], rows[chosen][which]])
    slots = (np.concatenate([words.hashes[chosen], pieces]) % np.uint64(_HASHED)).astype(np.int64)
    if weights is not None:
        used = weights.any(axis=0)[slots]
        rows, slots = rows[used], slots[used]
    keys, counts = np.unique(rows * SETTINGS.slots + slots, return_counts=True)
    return keys // SETTINGS.slots, keys % SETTINGS.slots, np.log2(1.0 + counts)


def chain(rows: np.ndarray, slots: np.ndarray, values: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    """Probabilities of all categories, one row for each text."""
    found = np.zeros((n, len(weights)))
    for k, w in enumerate(weights):
        earlier = found[:, :k] @ w[_HASHED : _HASHED + k]
        found[:, k] = linear.probability(np.bincount(rows, w[slots] * values, n) + earlier + w[-1])
    return found


def _fit(slots: np.ndarray, values: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Train the chain on rows with a label; earlier probabilities come from models of other folds."""
    n = len(labels)
    fold = np.arange(n) % FOLDS
    earlier = np.zeros((n, 0))

    def fitted(chosen: np.ndarray, target: np.ndarray) -> np.ndarray:
        chosen = chosen[~np.isnan(target[chosen])]
        more = np.arange(_HASHED, _HASHED + earlier.shape[1])
        parts = [(np.append(slots[offsets[i] : offsets[i + 1]], more), np.append(values[offsets[i] : offsets[i + 1]], earlier[i])) for i in chosen]
        ends = np.concatenate([[0], np.cumsum([len(s) for s, _ in parts])]).astype(np.int64)
        none = [np.zeros(0, np.int64)]
        return linear.learn(np.concatenate([s for s, _ in parts] or none), np.concatenate([v for _, v in parts] or none), ends, target[chosen], SETTINGS)

    models = []
    rows = np.repeat(np.arange(n), np.diff(offsets))
    for k in range(labels.shape[1]):
        models.append(fitted(np.arange(n), labels[:, k]))
        unseen = np.zeros(n)
        for f in range(FOLDS):
            w = fitted(np.flatnonzero(fold != f), labels[:, k])
            scores = np.bincount(rows, w[slots] * values, n) + earlier @ w[_HASHED : _HASHED + k] + w[-1]
            unseen[fold == f] = linear.probability(scores)[fold == f]
        earlier = np.column_stack([earlier, unseen])
    return np.concatenate(models)


def train_toxicity_model(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> np.ndarray:
    """Learn from labelled documents with ``toxic`` 0 or 1; a row of weights for each category."""
    chosen = linear.sample(labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic"), "doc_id", max_examples)
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    has = {kind: F.coalesce(F.col("text"), F.lit("")).rlike(r"(?i)\b(" + "|".join(words) + r")\b") for kind, words in KINDS.items()}
    told = (F.col("toxic") == 0) | reduce(or_, has.values())
    examples = examples.withColumns({kind: F.when(told, (names & (F.col("toxic") == 1)).cast("double")) for kind, names in has.items()})
    return linear.train(examples, "text", list(CATEGORIES), features, _fit,
                        size=len(CATEGORIES) * (SETTINGS.slots + 1)).reshape(-1, SETTINGS.slots + 1)


def score_toxicity(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Add the probability of each category; texts without words get that of an empty text.

    Input columns with the names of categories are replaced. Without a model all probabilities are 0.5.
    """
    kept = documents.drop(*CATEGORIES)
    sent = documents.sparkSession.sparkContext.broadcast(model if len(model) else np.zeros((len(CATEGORIES), SETTINGS.slots + 1)))
    schema = kept.withColumns({c: F.lit(0.0) for c in CATEGORIES}).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows, slots, values = features(batch.column("text"), sent.value)
            found = chain(rows, slots, values, batch.num_rows, sent.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x) for x in found.T.copy())], schema.names)

    return kept.mapInArrow(score, schema)
