"""Text quality as a probability, from a linear model over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.llm import linear
from subflow.llm.words import WHITE_SPACE, alphabet, hash_words, mixed, text_slices

SETTINGS = linear.Settings()
#: A document is kept when its score reaches this.
KEEP_FROM = 0.3
_WORDS = alphabet(WHITE_SPACE, lower=False, symbols=b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_AGAIN = np.uint64(1)


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all single words and word pairs, each with its share of the row's.

    Runs of punctuation are words of their own. A word that repeats one of the two before it counts
    as "again", so that repetitive text looks alike whatever it repeats.
    """
    words = hash_words(column, _WORDS)
    rows, hashes = words.rows(), words.hashes.copy()
    for back in (1, 2):
        same = (words.hashes[back:] == words.hashes[:-back]) & (rows[back:] == rows[:-back])
        hashes[back:][same] = _AGAIN
    follows = rows[1:] == rows[:-1]
    pairs = mixed(hashes[:-1] * np.uint64(3) + hashes[1:])[follows]
    slots = np.concatenate([hashes, pairs]) % np.uint64(SETTINGS.slots)
    rows = np.concatenate([rows, rows[1:][follows]])
    return rows, slots.astype(np.int64), 1 / np.bincount(rows, minlength=len(column))[rows]


def _examples(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same features with one entry for each row and slot."""
    rows, slots, values = ngrams(column)
    keys, entry = np.unique(rows * SETTINGS.slots + slots, return_inverse=True)
    return keys // SETTINGS.slots, keys % SETTINGS.slots, np.bincount(entry, values, len(keys))


def train_quality_model(documents: DataFrame, labels: DataFrame, max_examples: int = linear.MAX_EXAMPLES) -> np.ndarray:
    """Learn from labelled documents with ``quality`` 0 or 1; other labels are passed over."""
    labelled = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    chosen = linear.sample(labelled, "doc_id", max_examples)
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return linear.train(examples, "text", ["quality"], _examples,
                        lambda slots, values, offsets, y: linear.learn(slots, values, offsets, y[:, 0], SETTINGS),
                        size=SETTINGS.slots + 1)


def score_quality(documents: DataFrame, model: np.ndarray, name: str = "score") -> DataFrame:
    """Add a column with the probability of good quality, to every document.

    Null and empty texts get the model's score for a text without words; without a model, every
    text gets 0.5. An input column of that name is replaced.
    """
    kept = [c for c in documents.columns if c != name]
    weights = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = weights.value if len(weights.value) else np.zeros(SETTINGS.slots + 1)
        for batch in text_slices(batches, "text"):
            rows, slots, values = ngrams(batch.column("text"))
            sums = np.bincount(rows, w[slots] * values, batch.num_rows) + w[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(linear.probability(sums))], [*kept, name])

    schema = documents.select(*kept).withColumn(name, F.lit(0.0)).schema
    return documents.select(*kept).mapInArrow(score, schema)
