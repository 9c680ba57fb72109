"""An interpolated modified Kneser-Ney model over runs of words, as sorted arrays of hashes on shared disk.

Tasks count the distinct n-grams of a few megabytes of text and send them to the part that the words
before the last one belong to. The task of a part adds them up, writes them as sorted array files, and
sends on what the next shorter n-grams need: how many different words stand before each. While scoring,
workers map the files into memory and look up the distinct n-grams of a few megabytes of text at a time.
No n-gram is dropped, and the model and its number of parts grow with the corpus.

Beginnings that hold a large share of all words are found first. Their n-grams are spread over all parts.
Frequent words travel as small numbers. What was sent for one length is dropped once its tables are written.
"""

from __future__ import annotations

import mmap
import os
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import urlparse
from urllib.request import url2pathname

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.llm.words import WHITE_SPACE, alphabet, hash_words, mixed, text_slices
from subflow.session import run_folder, write_and_reload

#: Words in the longest n-grams.
ORDER = 3
#: A beginning is spread over all parts from one in so many words on.
SPREAD_FROM = 500
#: Words of text for each part of the model, beyond the session's number of shuffle partitions.
PART_WORDS = 4_000_000
#: Words whose n-grams are counted together: the more, the fewer are sent repeatedly.
COUNTED_WORDS = 2_000_000
#: Words that travel as numbers, and about how many words of text they are chosen from. Only sizes depend on the choice.
COMMON_WORDS, CHOSEN_FROM = 1 << 16, 20_000_000
#: Buckets of keys whose beginnings are stored as distances from a common one, and the largest count stored with its key.
_NEAR, _MOST = 32, 255
_WORDS = alphabet(WHITE_SPACE, lower=True)
#: Hashes of what stands before and after a text.
_START, _END = np.uint64(1), np.uint64(2)
#: Words are told apart by 48 bits: one of a billion shares them with another with a chance of 4 in a million.
_WORD_BITS = np.uint64((1 << 48) - 1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_DROP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW = "name string, part int, n long, distinct long, packed binary"


class Model(NamedTuple):
    """Where the files are, which there are, and totals over all of them.

    Tables: ``words``, how often each occurs; ``grams n``, how often each n-gram occurs or, below the
    longest, how many words stand before it; ``contexts n`` and ``spread n``, for the words before the last
    of an n-gram, the sum of its counts and how many of them are 1, 2 and more. Contexts with a single
    n-gram seen once are not stored: they are known from the shorter n-grams.
    """

    folder: str
    order: int
    parts: int
    stored: frozenset[tuple[str, int]]
    spread: np.ndarray
    tokens: int
    vocabulary: int
    #: Per length of n-grams, from 1: what to take off counts of 0, 1, 2 and more.
    discounts: tuple[tuple[float, ...], ...]
    #: Distinct pairs, and the share that the discounts leave over for unseen words.
    pair_types: int
    rest: float


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end token behind each row's, and the row of each."""
    words = hash_words(column, _WORDS)
    ends = words.offsets[1:]
    return np.insert(words.hashes & _WORD_BITS, ends, _END), np.insert(words.rows(), ends, np.arange(len(column)))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tokens of a task's texts, COUNTED_WORDS or a little more at a time."""
    held, n_words, n_rows = [], 0, 0
    for batch in text_slices(batches, "text"):
        hashes, rows = tokens(batch.column("text"))
        held.append((hashes, rows + n_rows))
        n_words, n_rows = n_words + len(hashes), n_rows + batch.num_rows
        if n_words >= COUNTED_WORDS:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, n_words, n_rows = [], 0, 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _grams(values: np.ndarray, rows: np.ndarray, order: int, start: int) -> np.ndarray:
    """Each token behind those before it; ``start`` stands for what is missing at the beginning of a row."""
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    grams = np.full((len(values), order), start, values.dtype)
    for back in range(order):
        inside = np.flatnonzero(place >= back)
        grams[inside, order - 1 - back] = values[inside - back]
    return grams


def _joined(keys: np.ndarray, following: np.ndarray) -> np.ndarray:
    return mixed(keys * _BASE + following)


def _keys(grams: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    keys = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        keys = _joined(keys, column)
    return keys


def _among(keys: np.ndarray, held: np.ndarray) -> np.ndarray:
    return held[np.searchsorted(held, keys).clip(max=len(held) - 1)] == keys if len(held) else np.zeros(len(keys), bool)


def _parts(grams: np.ndarray, parts: int, spread: np.ndarray) -> np.ndarray:
    """The part of each n-gram: that of its context, unless the context is spread."""
    contexts = _keys(grams[:, :-1])
    keys = _joined(contexts, grams[:, -1])
    if grams.shape[1] > 1:
        keys = np.where(_among(contexts, spread), keys, contexts)
    return (keys % np.uint64(parts)).astype(np.int64)


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sums of their counts, and a row where each occurs."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts, order[first]


def _planes(values: np.ndarray) -> bytes:
    """Equal bytes of neighbouring numbers side by side, which packs best."""
    return np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T).tobytes()


def _numbers(raw: np.ndarray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(raw.reshape(size, -1).T).view(kind)[:, 0]


def _sent(name: str, grams: np.ndarray, counts: np.ndarray, part: np.ndarray, parts: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows that carry n-grams and counts to their parts: words that are not common, and the number of each word."""
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    ranks = np.argsort(common)
    held = common[ranks]
    for p in np.flatnonzero(np.diff(ends)):
        rows = order[ends[p] : ends[p + 1]]
        mine = grams[rows]
        at = np.searchsorted(held, mine).clip(max=len(held) - 1)
        known = held[at] == mine
        words, places = np.unique(mine[~known], return_inverse=True)
        numbers = ranks[at].astype(np.uint32)
        numbers[~known] = len(common) + places
        in_order = np.lexsort(numbers.T[::-1])
        numbers = numbers[in_order].T.copy()
        numbers[0] = np.diff(numbers[0], prepend=np.uint32(0))
        raw = _planes(np.diff(words, prepend=np.uint64(0))) + b"".join(map(_planes, (*numbers, *counts[rows[in_order]].astype(np.int64).T.copy())))
        yield _row(name, p, len(rows), len(words), pa.compress(raw, "zstd", asbytes=True))


def _row(name: str, part: int, n: int, distinct: int, packed: bytes) -> pa.RecordBatch:
    return pa.record_batch({"name": pa.array([name]), "part": pa.array([part], pa.int32()), "n": pa.array([n], pa.int64()),
                            "distinct": pa.array([distinct], pa.int64()), "packed": pa.array([packed], pa.binary())})


def _length(name: str) -> int:
    """Words in the rows of a table; contexts travel as one key."""
    return int(name.split()[1]) if name.startswith("grams") else 1


def _received(name: str, n: int, distinct: int, packed: bytes, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length, width = _length(name), 4 if name.startswith("spread") else 1
    raw = np.frombuffer(pa.decompress(packed, 8 * distinct + n * (4 * length + 8 * width), "zstd", asbytes=True), np.uint8)
    words, places, counts = np.split(raw, [8 * distinct, 8 * distinct + 4 * n * length])
    numbers = np.stack([_numbers(x, np.uint32) for x in places.reshape(length, -1)], axis=1)
    numbers[:, 0] = np.cumsum(numbers[:, 0], dtype=np.uint32)
    return np.append(common, np.cumsum(_numbers(words, np.uint64), dtype=np.uint64))[numbers], np.stack([_numbers(x, np.int64) for x in counts.reshape(width, -1)], axis=1)


def _split(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key by its leading bits, one fewer than ``bits``, and the 32 bits behind them."""
    keys = keys >> np.uint64(64 - 32 - (bits - 1))
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)


def _begins(size: int) -> np.dtype:
    """Where neighbouring buckets begin: the first, and the distance of each from it in so many bytes."""
    return np.dtype([("first", np.uint32), ("near", f"u{size}", _NEAR)])


def _written(folder: str, name: str, part: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Write a part of a table as array files; the row tells its keys, their counts' sum, and how many are 1 to 4.

    About as many buckets as keys share the leading bits, so only the next 32 bits of each key are stored.
    Counts take a byte each; the few larger ones are in a file of their own, behind their places.
    """
    buckets, rest = _split(keys, len(keys).bit_length())
    begins = np.searchsorted(buckets, np.arange(((1 << len(keys).bit_length() - 1) // _NEAR + 1) * _NEAR)).reshape(-1, _NEAR)
    near = begins - begins[:, :1]
    table = np.empty(len(begins), _begins(np.min_scalar_type(near.max()).itemsize))
    table["first"], table["near"] = begins[:, 0], near
    large = np.flatnonzero(counts >= _MOST)
    files = {"begins": table, "keys": rest, "counts": np.minimum(counts, _MOST).astype(np.uint8), "large": np.stack([large, counts.flat[large]])}
    for kind, values in files.items():
        unfinished = f"{folder}/{uuid.uuid4().hex}"
        with open(unfinished, "wb") as file:
            file.write(values.tobytes())
        os.replace(unfinished, f"{folder}/{name}-{part}-{kind}")
    found = [len(counts), int(counts[:, 0].sum()), *(int((counts[:, 0] == i).sum()) for i in range(1, 5))]
    return _row(f"total {name}", part, 0, 0, np.array(found, np.int64).tobytes())


def _stored(rows: DataFrame, folder: str, parts: int, spread: np.ndarray, common: np.ndarray) -> DataFrame:
    """Add up and write each part of each table; return totals and what the next shorter n-grams need."""
    def finish(name: str, part: int, received: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        grams, counts = (np.concatenate(x) for x in zip(*received, strict=True))
        keys, counts, first = _added(grams[:, 0] if name.startswith("spread") else _keys(grams), counts)
        yield _written(folder, name, part, keys, counts)
        if (length := _length(name)) == 1:
            return
        grams = grams[first]
        seen = np.concatenate([counts, counts == 1, counts == 2, counts > 2], axis=1).astype(np.int64)
        contexts, seen, first = _added(_keys(grams[:, :-1]), seen)
        apart = _among(contexts, spread)
        if apart.any():
            yield from _sent(f"spread {length}", contexts[apart, None], seen[apart], (contexts[apart] % np.uint64(parts)).astype(np.int64), parts, common)
        kept = ~apart & ((seen[:, 0] > 1) | (grams[first, -2] == _START))
        if kept.any():
            yield _written(folder, f"contexts {length}", part, contexts[kept], seen[kept])
        _, before, first = _added(_keys(grams[:, 1:]), np.ones((len(grams), 1), np.int64))
        shorter = grams[first, 1:]
        yield from _sent(f"grams {length - 1}", shorter, before, _parts(shorter, parts, spread), parts, common)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                name, part = row["name"], row["part"]
                if name.startswith("total"):
                    yield _row(**row)
                    continue
                if held and (name, part) not in held:
                    yield from finish(*(table := next(iter(held))), held.pop(table))
                held[name, part].append(_received(name, row["n"], row["distinct"], row["packed"], common))
        for (name, part), received in held.items():
            yield from finish(name, part, received)

    return rows.repartition(parts, "name", "part").sortWithinPartitions("name", "part").mapInArrow(store, _ROW)


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """What to take off counts of 0, 1, 2 and more, from how many keys occur once to four times."""
    if not (n1 and n2 and n3 and n4):
        return (0.0, 0.5, 0.75, 0.9)
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return (0.0, *(min(max(d, 0.05), i - 0.05) for i, d in enumerate(found, 1)))


def _local(folder: str) -> str:
    """The folder's path for workers, which open its files themselves."""
    parsed = urlparse(folder)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"{folder}: the model needs a shared folder that is mounted on every machine")
    return url2pathname(parsed.path)


def _frequent(texts: DataFrame, order: int, spread_from: int) -> tuple[int, np.ndarray]:
    """The number of tokens, and the contexts before at least one in ``spread_from`` of them.

    Slices of text report their own frequent contexts only, so some just above the limit can be missed. That
    changes where n-grams are added up, not the sums.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashes, rows = tokens(batch.column("text"))
            grams = _grams(hashes, rows, order, _START)
            found = [(np.zeros(1, np.uint64), np.array([len(hashes)]))]
            for length in range(1, order):
                keys, counts = np.unique(_keys(grams[:, order - 1 - length : -1]), return_counts=True)
                often = counts * 2 * spread_from >= len(hashes)
                found.append((keys[often], counts[often]))
            keys, counts = map(np.concatenate, zip(*found, strict=True))
            yield pa.record_batch({"key": pa.array(keys.view(np.int64)), "n": pa.array(counts, pa.int64())})

    counted = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    most = counted.orderBy(F.desc("n")).limit(order * spread_from + 1).collect()
    total = next((row.n for row in most if row.key == 0), 0)
    often = [row.key for row in most if row.key != 0 and row.n * spread_from >= total]
    return total, np.sort(np.array(often, np.int64).view(np.uint64))


def _common(texts: DataFrame, n_tokens: int) -> np.ndarray:
    """Words that are frequent in some of the texts, the most frequent first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, _ in _gathered(batches):
            words, counts = np.unique(hashes, return_counts=True)
            often = counts > 1
            yield pa.record_batch({"word": pa.array(words[often].view(np.int64)), "n": pa.array(counts[often], pa.int64())})

    some = texts.sample(min(1.0, CHOSEN_FROM / max(n_tokens, 1)), seed=0).mapInArrow(count, "word long, n long")
    most = some.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()
    return np.array([row.word for row in most] or [int(_END)], np.int64).view(np.uint64)


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as soon as it has ended."""
    before = spark.conf.get(_DROP_CONF, "false")
    spark.conf.set(_DROP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_CONF, before)


def train(documents: DataFrame, text: str = "text", folder: str | None = None, order: int = ORDER, spread_from: int = SPREAD_FROM) -> Model:
    """Learn n-grams of up to ``order`` words, at least 2, from all rows.

    Null texts count as empty, and an empty text is one end token. ``folder`` must be mounted on all
    machines; by default it is made in the session's shared folder.
    """
    if order < 2:
        raise ValueError("the model needs n-grams of two words or more")
    spark = documents.sparkSession
    folder = _local(folder or run_folder(spark, "language_model"))
    os.makedirs(folder, exist_ok=True)
    texts = documents.select(F.col(text).alias("text"))
    n_tokens, spread = _frequent(texts, order, spread_from)
    common = _common(texts, n_tokens)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_tokens // PART_WORDS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, rows in _gathered(batches):
            words, numbers, counts = np.unique(np.append(hashes, _START), return_inverse=True, return_counts=True)
            start = int(numbers[-1])
            counts[start] -= 1
            real = np.flatnonzero(counts)
            yield from _sent("words", words[real, None], counts[real, None], _parts(words[real, None], parts, spread), parts, common)
            grams = _grams(numbers[:-1], rows, order, start)
            codes = grams[:, 0]
            for column in grams.T[1:]:
                if int(codes.max(initial=0) + 1) * len(words) >= 1 << 63:
                    codes = np.unique(codes, return_inverse=True)[1]
                codes = codes * len(words) + column
            _, first, counts = np.unique(codes, return_index=True, return_counts=True)
            distinct = words[grams[first]]
            yield from _sent(f"grams {order}", distinct, counts[:, None], _parts(distinct, parts, spread), parts, common)

    rows = texts.mapInArrow(count, _ROW)
    sent = run_folder(spark, "language_model_rows")
    with _shuffles_dropped(spark):
        for length in range(order, 0, -1):
            rows = write_and_reload(_stored(rows, folder, parts, spread, common), f"{sent}/{length}")
    totals, stored = defaultdict(lambda: np.zeros(6, np.int64)), set()
    for row in rows.select("name", "part", "packed").collect():
        name = row.name.removeprefix("total ")
        stored.add((name, row.part))
        totals[name] += np.frombuffer(row.packed, np.int64)
    off = tuple(discounts(*totals[f"grams {n}"][2:].tolist()) for n in range(1, order + 1))
    n_words, pair_types, once, twice = totals["grams 1"][:4].tolist()
    rest = (off[0][1] * once + off[0][2] * twice + off[0][3] * (n_words - once - twice)) / pair_types if pair_types else 1.0
    return Model(folder, order, parts, frozenset(stored), spread, int(totals["words"][1]), int(totals["words"][0]), off, pair_types, rest)


def _mapped(path: str, kind: type | np.dtype) -> np.ndarray:
    with open(path, "rb") as file:
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), kind)


def _looked_up(model: Model, name: str, keys: np.ndarray, part: np.ndarray, width: int = 1) -> np.ndarray:
    """Counts of each key in its part, 0 for keys that the table lacks."""
    found = np.zeros((len(keys), width), np.int64)
    # Small numbers sort much faster.
    order = np.argsort(part.astype(np.min_scalar_type(model.parts)), kind="stable")
    ends = np.searchsorted(part[order], np.arange(model.parts + 1))
    for p in np.flatnonzero(np.diff(ends)):
        if (name, p) in model.stored:
            mine = order[ends[p] : ends[p + 1]]
            begins, held, counts = (_mapped(f"{model.folder}/{name}-{p}-{kind}", of) for kind, of in (("begins", np.uint8), ("keys", np.uint32), ("counts", np.uint8)))
            counts = counts.reshape(-1, width)
            bits = len(held).bit_length()
            begins = begins.view(_begins(len(begins) // ((1 << bits - 1) // _NEAR + 1) // _NEAR))
            bucket, rest = _split(keys[mine], bits)
            at, end = (begins["first"][b // _NEAR] + begins["near"][b // _NEAR, b % _NEAR].astype(np.int64) for b in (bucket, bucket + 1))
            while len(left := np.flatnonzero(at < end)):
                mine, rest, at, end = mine[left], rest[left], at[left], end[left]
                same = held[at] == rest
                seen = counts[at[same]].astype(np.int64)
                if len((most := np.nonzero(seen == _MOST))[0]):
                    places, large = _mapped(f"{model.folder}/{name}-{p}-large", np.int64).reshape(2, -1)
                    seen[most] = large[np.searchsorted(places, at[same][most[0]] * width + most[1])]
                found[mine[same]] = seen
                at = np.where(same, end, at + 1)
    return found


def _word_counts(model: Model, hashes: np.ndarray, *names: str) -> list[np.ndarray]:
    """Counts of each word in tables of single words."""
    words, which = np.unique(hashes, return_inverse=True)
    keys, part = _keys(words[:, None]), _parts(words[:, None], model.parts, model.spread)
    return [_looked_up(model, name, keys, part)[which, 0] for name in names]


def probabilities(model: Model, hashes: np.ndarray, rows: np.ndarray, types: np.ndarray | None = None) -> np.ndarray:
    """The probability of each token after those before it in its row; ``types`` are its counts as a 1-gram, if known."""
    grams, parts = _grams(hashes, rows, model.order, _START), np.uint64(model.parts)
    counts = _word_counts(model, hashes, "grams 1")[0] if types is None else types
    found = (counts - np.array(model.discounts[0])[np.minimum(counts, 3)]) / max(model.pair_types, 1) + model.rest / (model.vocabulary + 1)
    for length in range(2, model.order + 1):
        off = np.array(model.discounts[length - 1])
        contexts = _keys(grams[:, -length:-1])
        keys, apart = _joined(contexts, hashes), _among(contexts, model.spread)
        part = (contexts % parts).astype(np.int64)
        context = np.zeros((len(keys), 4), np.int64)
        for name, some in (("contexts", ~apart), ("spread", apart)):
            context[some] = _looked_up(model, f"{name} {length}", contexts[some], part[some], 4)
        # The context of a token is the shorter n-gram that ends before it.
        once = (context[:, 0] == 0) & (np.concatenate([[0], counts[:-1]]) > 0) & (grams[:, -2] != _START)
        context[once] = (1, 1, 0, 0)
        part[apart] = keys[apart] % parts
        counts = _looked_up(model, f"grams {length}", keys, part)[:, 0]
        total = np.maximum(context[:, 0], 1)
        share = np.where(context[:, 0] > 0, context[:, 1:] @ off[1:] / total, 1.0)
        found = (counts - off[np.minimum(counts, 3)]) / total + share * found
    return found


def score(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace the text by its log10 probabilities.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens that the model has learnt), ``score``, and
    ``base_score`` by single words with one added to each count. A null text counts as empty. Input columns
    with the names of added ones are replaced.
    """
    added = {"n_tokens": F.lit(0).cast("long"), "n_known": F.lit(0).cast("long"), "base_score": F.lit(0.0), "score": F.lit(0.0)}
    kept = documents.drop(*added)
    others = [c for c in kept.columns if c != text]
    schema = kept.select(*others).withColumns(added).schema
    settings = tuple(model)

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Model(*settings)
        for batch in text_slices(batches, text):
            n = batch.num_rows
            hashes, rows = tokens(batch.column(text))
            counts, types = _word_counts(held, hashes, "words", "grams 1")
            base = np.log10((counts + 1) / (held.tokens + held.vocabulary + 1))
            found = np.log10(probabilities(held, hashes, rows, types))
            sums = [np.bincount(rows, minlength=n), np.bincount(rows[counts > 0], minlength=n), np.bincount(rows, base, n), np.bincount(rows, found, n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *map(pa.array, sums)], schema.names)

    return kept.mapInArrow(on_batches, schema)
