"""Groups of near-duplicate texts by bottom-k sketches.

A text is the set of its word shingles. Its sketch is the k smallest hashes of the set under one hash
function. Texts that are similar enough share most of their sketch, so they meet in the inverted
list of a rare value near the front of both, when values are ordered by how many sketches retain
them. The lists are not expanded into all pairs:

1. Texts with equal sets form one class, whose smallest id stands for it.
2. In each list, every member is compared with two members only: the smallest, and one picked by
   hash. Groups of copies, however large, come together this way.
3. Where members of a list are then still in different groups, each member outside of the list's
   largest group is compared with the members of other groups. This finds the remaining links.

Most texts that meet in a list do so by chance. A signature tells them apart without their texts: the
hash values are dealt to 128 bins, and one bit tells of the smallest value in each. Pairs that pass are
estimated from the sketch of the union and then confirmed on the full sets. For texts of up to k shingles the lists miss no link; for longer ones the allowance for
chance is five standard deviations: at the threshold itself, about one link in a million is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subflow.llm import bloom
from subflow.llm.components import components
from subflow.llm.words import WHITE_SPACE, alphabet, hash_words, shingles, text_slices
from subflow.session import run_folder, write_and_reload

#: Texts of up to so many shingles are compared without an allowance for chance. Otherwise each two members of a large
#: family of texts that are almost similar enough would have to be compared in full.
SKETCH = 512
#: Bytes kept of each value of a sketch; values that share them by chance only add pairs to compare.
VALUE_BYTES = 6
ALLOWANCE = 5.0
#: Sizes in one class differ by this factor at most.
SIZE_STEP = 0.85
#: Counters for how many sketches retain a value; values share counters, so their number is fixed.
COUNTERS = 1 << 21
_COUNTER_BLOCKS = 32
#: Bins of a signature; two columns of 64 bits tell which are filled, two hold a bit of each bin's smallest value.
BINS = 128
SIGNATURE = ("filled_0", "filled_1", "bits_0", "bits_1")
_WORDS = alphabet(WHITE_SPACE, lower=True)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row in ascending order, and where each row's begin."""
    hashes, offsets = shingles(hash_words(column, _WORDS), size)
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(column) + 1))


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The signature of each row of shingle sets, in four columns of 64 bits."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    # Sets are in ascending order: the first value of a bin, told by its low bits, is its smallest.
    cells, first = np.unique(rows * BINS + (hashes % np.uint64(BINS)).astype(np.int64), return_index=True)
    table = np.zeros((2, len(offsets) - 1, BINS), np.uint8)
    table[0].flat[cells] = 1
    table[1].flat[cells] = (hashes[first] >> np.uint64(7)) & np.uint64(1)
    return np.packbits(table, axis=2).view(np.int64).transpose(1, 0, 2).reshape(-1, 4)


def _sketches(documents: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashes, offsets = shingle_sets(batch.column("text"), size)
            sets = [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            signs = signatures(hashes, offsets)
            yield pa.record_batch({
                "doc": batch.column("doc"), "n": pa.array(np.diff(offsets), pa.int64()),
                "same": pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                "sketch": pa.array([s[:SKETCH].view(np.uint8).reshape(-1, 8)[:, :VALUE_BYTES].tobytes() for s in sets], pa.binary())}
                | {c: pa.array(signs[:, i]) for i, c in enumerate(SIGNATURE)})

    return documents.mapInArrow(sketch, "doc long, n long, same binary, sketch binary, " + ", ".join(f"{c} long" for c in SIGNATURE))


def _retained(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All sketch values of a batch, and the row of each."""
    sketches = batch.column("sketch").to_pylist()
    held = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, VALUE_BYTES)
    values = np.zeros((len(held), 8), np.uint8)
    values[:, :VALUE_BYTES] = held
    return values.view(np.uint64)[:, 0], np.repeat(np.arange(len(sketches)), [len(s) // VALUE_BYTES for s in sketches])


def _usage(sketches: DataFrame) -> np.ndarray:
    """How many sketches retain a value of each counter, in small steps of a logarithm; of fixed size."""
    width = COUNTERS // _COUNTER_BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            counts += np.bincount((_retained(batch)[0] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.int32)
        packed = [pa.compress(block.tobytes(), "zstd", asbytes=True) for block in counts.reshape(_COUNTER_BLOCKS, width)]
        yield pa.record_batch({"block": pa.array(range(_COUNTER_BLOCKS), pa.int32()), "counts": pa.array(packed, pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(pa.decompress(counts, 4 * width, "zstd", asbytes=True), np.int32).astype(np.int64)
        steps = [np.minimum(8 * np.log2(x + 1.0), 255).astype(np.uint8) for x in sums.values()]
        yield pa.record_batch({"block": pa.array(list(sums), pa.int32()), "counts": pa.array([x.tobytes() for x in steps], pa.binary())})

    schema = "block int, counts binary"
    found = np.zeros((_COUNTER_BLOCKS, width), np.uint8)
    for row in sketches.select("sketch").mapInArrow(count, schema).repartition(_COUNTER_BLOCKS, "block").mapInArrow(add, schema).collect():
        found[row.block] = np.frombuffer(row.counts, np.uint8)
    return found.ravel()


def _lists(sketches: DataFrame, share: float) -> DataFrame:
    """The front of each sketch, rarest values first: enough that similar texts share one of them."""
    usage = sketches.sparkSession.sparkContext.broadcast(_usage(sketches))

    def front(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            values, rows = _retained(batch)
            n = batch.column("n").to_numpy()
            order = np.lexsort((values, usage.value[(values % np.uint64(COUNTERS)).astype(np.int64)], rows))
            held = np.minimum(n, SKETCH)
            place = np.arange(len(rows)) - np.repeat(np.cumsum(held) - held, held)
            largest = np.maximum(n, 1) / share
            chance = ALLOWANCE * np.sqrt(SKETCH * share * (1 - share) * np.maximum(1 - SKETCH / largest, 0))
            depth = held - np.ceil(held * share - chance - 1e-6).clip(1) + 1
            kept = place < depth[rows]
            rows = rows[kept]
            yield pa.record_batch({
                "value": pa.array(values[order][kept].view(np.int64)), "doc": batch.column("doc").take(pa.array(rows)),
                "place": pa.array(place[kept].astype(np.int32)), "n": pa.array(n[rows])})

    return sketches.select("doc", "n", "sketch").mapInArrow(front, "value long, doc long, place int, n long")


def _needed(share: float, n_a: Column, n_b: Column) -> Column:
    """How many sketch values two texts with so many shingles have in common at least, if similar enough."""
    small, large = F.least(n_a, n_b), F.greatest(n_a, n_b)
    compared = F.least(large, F.lit(SKETCH))
    common = share / (1 + share) * (1 + small / large)
    # The sketch is a sample of the set without repeats: the larger its share of the set, the less is left to chance.
    chance = ALLOWANCE * F.sqrt(compared * common * (1 - common) * (1 - compared / large))
    return compared * common - chance - 1e-6


def _left(member: str) -> Column:
    """Values of a member's sketch from its place in the list on; those before it are not shared."""
    return F.least(F.col(f"{member}.n"), F.lit(SKETCH)) - F.col(f"{member}.place")


def _possible(share: float, a: str, b: str) -> Column:
    """Whether two members of a list, by their sizes and places in it, can be similar enough."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    in_size = F.least(n_a, n_b) >= share * F.greatest(n_a, n_b) - 1e-6
    return in_size & (F.least(_left(a), _left(b)) >= _needed(share, n_a, n_b))


def _resembling(share: float, a: str, b: str) -> Column:
    """Whether two signatures leave it possible that their texts are similar enough.

    A bin filled on one side only differs for certain; of bins that are filled differently on both sides,
    the bits show every other one.
    """
    def ones(combined: str) -> Column:
        return sum(F.expr(f"bit_count({combined.format(a=a, b=b, i=i)})") for i in (0, 1))

    filled = ones("{a}.filled_{i} | {b}.filled_{i}")
    differ = ones("{a}.filled_{i} ^ {b}.filled_{i}") + 2 * ones("({a}.bits_{i} ^ {b}.bits_{i}) & {a}.filled_{i} & {b}.filled_{i}")
    return differ <= (1 - share) * filled + ALLOWANCE * F.sqrt(2 * (1 - share) * filled)


def _by_size(rows: DataFrame, share: float) -> DataFrame:
    """A row for each class of sizes that a member's partners can have, with its own class.

    Members far down a list can only match much smaller or larger texts, so most classes drop out.
    """
    step = float(-np.log(SIZE_STEP))
    n = F.col("own.n")
    kind = lambda size: F.floor(F.log(size) / step)
    rows = rows.select("*", kind(n).alias("size"), F.explode(F.sequence(kind(n * (share - 1e-9)), kind(n / (share - 1e-9)))).alias("partner"))
    ends = [F.exp((F.col("partner") + i) * step) for i in (0, 1)]
    return rows.where(_left("own") >= F.least(*(_needed(share, n.cast("double"), end) for end in ends)))


def _pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.select(F.least(f"{a}.doc", f"{b}.doc").alias("a"), F.greatest(f"{a}.doc", f"{b}.doc").alias("b")).distinct()


def _texts(documents: DataFrame, docs: DataFrame) -> DataFrame:
    """Compressed texts of the given documents. A filter of fixed size keeps most others out of the join."""
    passing = documents.sparkSession.sparkContext.broadcast(bloom.build(docs.select(F.xxhash64("doc").alias("key")), "key"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(bloom.may_contain(passing.value, batch.column("key").to_numpy())))
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc": batch.column("doc"), "size": pa.array([len(t) for t in texts], pa.int64()),
                                   "packed": pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())})

    packed = documents.select("doc", "text", F.xxhash64("doc").alias("key")).mapInArrow(compress, "doc long, size long, packed binary")
    return packed.join(docs, "doc", "left_semi").dropDuplicates(["doc"])


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Estimate from the sketch of the union, then compare the full sets."""
    share = percent / 100
    union = np.union1d(x[:SKETCH], y[:SKETCH])[:SKETCH]
    both = np.isin(union, x[:SKETCH], assume_unique=True) & np.isin(union, y[:SKETCH], assume_unique=True)
    if both.sum() < len(union) * share - ALLOWANCE * np.sqrt(len(union) * share * (1 - share)):
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _confirmed(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs, given as a written table, whose full shingle sets are similar enough."""
    texts = _texts(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct())

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sides = []
                for side in ("a", "b"):
                    whole = [pa.decompress(p, s, "zstd", asbytes=True).decode() if s else ""
                             for p, s in zip(part.column(f"packed_{side}").to_pylist(), part.column(f"size_{side}").to_pylist(), strict=True)]
                    hashes, offsets = shingle_sets(pa.array(whole, pa.large_string()), size)
                    sides.append([hashes[i:j] for i, j in zip(offsets[:-1], offsets[1:], strict=True)])
                yield part.select(["a", "b"]).filter(pa.array([_alike(x, y, percent) for x, y in zip(*sides, strict=True)], pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc").alias(side), F.col("size").alias(f"size_{side}"), F.col("packed").alias(f"packed_{side}")), side)
    return pairs.mapInArrow(confirm, "a long, b long")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of shingles have a similarity of so many per cent. The
    component is the smallest id that links lead to. Words are compared without regard to the case
    of A-Z. A text with fewer words than a shingle is one shingle; a null or empty one has none and is
    linked with nothing. Rows with equal ids count as copies of one document. A null id stays null
    and alone.
    """
    spark, share = documents.sparkSession, percent / 100
    folder = run_folder(spark, "near_duplicates")
    documents = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    sketches = write_and_reload(_sketches(documents, size), f"{folder}/sketches")
    filled = sketches.where("n > 0 and doc is not null")
    classes = filled.groupBy("same").agg(F.min("doc").alias("first"))
    firsts = classes.select(F.col("first").alias("doc")).distinct()
    lists = write_and_reload(_lists(filled, share).join(firsts, "doc", "left_semi"), f"{folder}/lists")

    lengths = lists.groupBy("value").agg(F.count("doc").alias("members")).where("members > 1").select("value")
    member = F.struct("doc", "place", "n")
    several = write_and_reload(lists.join(lengths, "value").select("value", member.alias("own")), f"{folder}/several")
    chosen = several.groupBy("value").agg(F.min("own").alias("low"), F.min_by("own", F.xxhash64("own.doc", "value")).alias("any"))
    shared = write_and_reload(several.join(chosen, "value"), f"{folder}/shared")
    near = [_pairs(shared.where((F.col("own.doc") != F.col(f"{x}.doc")) & _possible(share, "own", x)), "own", x) for x in ("low", "any")]
    signs = firsts.join(sketches.select("doc", F.struct(*SIGNATURE).alias("sign")), "doc").groupBy("doc").agg(F.min("sign").alias("sign"))
    signs = write_and_reload(signs, f"{folder}/signatures")
    pairs = near[0].union(near[1]).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(signs.select(F.col("doc").alias(side), F.col("sign").alias(f"sign_{side}")), side)
    pairs = write_and_reload(pairs.where(_resembling(share, "sign_a", "sign_b")).select("a", "b"), f"{folder}/pairs")
    links = write_and_reload(_confirmed(pairs, documents, size, percent), f"{folder}/links")

    grouped = components(links).withColumnRenamed("node", "doc")
    rows = shared.select("value", "own", F.col("own.doc").alias("doc")).join(grouped, "doc", "left")
    rows = rows.select("value", "own", F.coalesce("component", "doc").alias("component"))
    counted = rows.groupBy("value", "component").agg(F.count("own").alias("members"))
    mixed = counted.groupBy("value").agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("members").alias("groups"))
    rows = rows.join(mixed.where("groups > 1"), "value").drop("groups").withColumn("doc", F.col("own.doc")).join(signs, "doc").drop("doc")
    rows = write_and_reload(_by_size(rows, share), f"{folder}/mixed")
    apart = rows.where("component <> largest").join(
        rows.select("value", F.col("partner").alias("size"), F.col("size").alias("partner"), F.col("own").alias("other"), F.col("sign").alias("other_sign"),
                    F.col("component").alias("other_component")), ["value", "size", "partner"])
    apart = apart.where((F.col("component") != F.col("other_component")) & _possible(share, "own", "other") & _resembling(share, "sign", "other_sign"))
    rest = _pairs(apart, "own", "other").join(pairs, ["a", "b"], "left_anti")
    rest = write_and_reload(rest, f"{folder}/rest")
    more = write_and_reload(_confirmed(rest, documents, size, percent), f"{folder}/more")

    grouped = components(links.union(more)).withColumnRenamed("node", "first")
    classes = classes.join(grouped, "first", "left").select("same", F.coalesce("component", "first").alias("component"))
    found = sketches.select("doc", "n", F.when(F.col("n") > 0, F.col("same")).alias("same")).join(classes, "same", "left")
    return found.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                        F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"))
