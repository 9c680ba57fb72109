"""Logistic regression over hashed features, trained with follow-the-regularised-leader updates.

Training takes a bounded sample of labelled rows. The sample is split over a few tasks, each learns
a model of its own, and the mean of their weights is the model. Spark adds the weights up, so one
vector of fixed size reaches the driver, however many tasks there were.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.llm.words import text_slices

#: Labelled rows that a model learns from at most; those with the lowest hash of their id are taken.
MAX_EXAMPLES = 24_000
SHARDS = 4
#: Weights are added up as whole multiples of this, so that their order makes no difference.
_UNIT = 2.0**-32
#: In place of a slot, marks the rows that count models.
_MODELS = -1

#: Features of some rows: the row, the feature's slot and its value for each entry.
Features = tuple[np.ndarray, np.ndarray, np.ndarray]


class Settings(NamedTuple):
    """Slots of the weight vector, learning rate, penalties and passes over the examples."""

    slots: int = 1 << 18
    rate: float = 20.0
    l1: float = 0.0
    l2: float = 0.0
    passes: int = 8


def held_out(doc_id: str, modulus: int, remainder: int):
    """Whether a document is kept out of learning: a fixed share of ids, by their checksum."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % modulus == remainder


def sample(labelled: DataFrame, doc_id: str, size: int) -> DataFrame:
    """At most so many labelled rows, the same ones in every run."""
    return labelled.orderBy(F.xxhash64(doc_id), doc_id).limit(size)


def learn(slots: np.ndarray, values: np.ndarray, offsets: np.ndarray, labels: np.ndarray, how: Settings) -> np.ndarray:
    """Weights after a few passes over the examples; the last slot holds the bias."""
    z, n = np.zeros(how.slots + 1), np.zeros(how.slots + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        pull = np.sign(z) * np.maximum(np.abs(z) - how.l1, 0)
        return -pull / ((1 + np.sqrt(n)) / how.rate + how.l2)

    order = np.random.default_rng(0)
    for _ in range(how.passes):
        for i in order.permutation(len(labels)):
            at = np.append(slots[offsets[i] : offsets[i + 1]], how.slots)
            x = np.append(values[offsets[i] : offsets[i + 1]], 1.0)
            w, seen = weights(z[at], n[at]), n[at]
            slope = (probability(w @ x) - labels[i]) * x
            n[at] = seen + slope**2
            z[at] += slope - (np.sqrt(n[at]) - np.sqrt(seen)) / how.rate * w
    return weights(z, n)


def probability(score: np.ndarray) -> np.ndarray:
    """Logistic function, safe for large scores."""
    return 1 / (1 + np.exp(-np.clip(score, -35, 35)))


def train(examples: DataFrame, text: str, labels: list[str], features: Callable[[pa.Array], Features],
          fit: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Mean of what ``fit`` learns from each shard of a bounded set of examples.

    ``fit`` gets slots, values, row offsets and a column per label, and returns ``size`` weights.
    Shards without examples don't count; without any example the result is an empty array.
    """

    def on_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, values, sizes, targets = [], [], [], []
        for batch in text_slices(batches, "text"):
            rows, slot, value = features(batch.column("text"))
            slots.append(slot.astype(np.int32))
            values.append(value.astype(np.float32))
            sizes.append(np.bincount(rows, minlength=batch.num_rows))
            targets.append(np.stack([batch.column(x).to_numpy(zero_copy_only=False) for x in labels], axis=1))
        if sizes and sum(map(len, sizes)):
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            model = fit(np.concatenate(slots), np.concatenate(values), offsets, np.concatenate(targets).astype(float))
            weights = np.round(model / _UNIT).astype(np.int64)
            used = np.flatnonzero(weights)
            yield pa.record_batch({"slot": np.append(used, _MODELS), "weight": np.append(weights[used], 1)})

    sums = (
        examples.select("doc_id", F.col(text).alias("text"), *labels)
        .repartition(SHARDS, "doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(on_shard, "slot long, weight long").groupBy("slot").agg(F.sum("weight").alias("weight")).toArrow()
    )
    slots, weights = sums["slot"].to_numpy(), sums["weight"].to_numpy()
    if not len(slots):
        return np.zeros(0, np.float32)
    model, used = np.zeros(size, np.float32), slots != _MODELS
    model[slots[used]] = weights[used] * _UNIT / weights[~used]
    return model
