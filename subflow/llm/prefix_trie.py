"""A trie of conversations: every distinct beginning, how many conversations share it, and what it costs.

Conversations are sorted by the checksums of their turns, so that those with a common beginning stand
together. Each task takes stretches of this order and peels them: it starts at the greatest depth,
merges the conversations that end there with the nodes that survived from below, emits the merged
nodes, strips the last turn of each and goes on one turn higher. Neighbours in the order tell where a
beginning was seen first and where it was seen last, so that what a node counts in one stretch can be
added to what it counts in others. Only nodes that reach across the border of two stretches need that;
they are few, however many conversations share a beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from subflow.session import run_folder, write_and_reload

#: Turns in one stretch of conversations.
STRETCH_TURNS = 1 << 19
#: Conversations that end at a node across borders are listed in pieces of so many.
LISTED = 1000
#: Bytes of a turn's checksum.
WIDTH = 16
WORD = r"[^\x20\x09-\x0D]+"
_NODES = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, ends binary, piece long, part long, stretch long")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (the checksums of its turns in order) and ``words`` (of each turn) of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").alias("turn"), F.unhex(F.md5(F.concat(F.md5(role), text))).alias("digest"),
                 F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    if conversations is not None:
        digests = digests.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(digests.schema["t"].dataType).alias("t")))
    ordered = digests.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))  # collect_list leaves nulls out
    path = F.unhex(F.array_join(F.transform("t.digest", F.hex), ""))
    return ordered.select("conv_id", path.alias("path"), F.col("t.words").alias("words"))


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common at their beginning."""
    turns = min(len(a), len(b)) // WIDTH
    if a[: turns * WIDTH] == b[: turns * WIDTH]:
        return turns
    differ = np.frombuffer(a, np.uint8, turns * WIDTH) != np.frombuffer(b, np.uint8, turns * WIDTH)
    return int(differ.argmax()) // WIDTH


class Stretch(NamedTuple):
    """Consecutive conversations of the order, and the turns that its ends share with the conversations around it (none there: -1)."""

    ids: np.ndarray
    paths: list[bytes]
    words: np.ndarray
    before: int
    after: int


def _node_key(path: bytes, depth: int) -> bytes:
    return hashlib.blake2b(path[: depth * WIDTH], digest_size=WIDTH).digest()


def _joined(ids: list[str]) -> bytes:
    return ",".join(ids).encode()


def peel(stretch: Stretch) -> Iterator[dict[str, list]]:
    """The nodes of a stretch, deepest first, one batch per depth.

    A node that reaches across the stretch's border has a ``node`` key and lists the conversations that
    end at it in ``ends``, long lists in further rows that count nothing; a node below such a one has its
    key as ``parent``.
    """
    ids, paths, words, before, after = stretch
    lengths = np.array([len(p) // WIDTH for p in paths])
    offsets = np.cumsum(lengths) - lengths
    shared = np.array([before, *map(_shared, paths, paths[1:])])
    last = np.append(shared[1:], after) < lengths  # nothing longer or equal follows: the end of a leaf
    by_length = np.argsort(lengths, kind="stable")
    ended_at = np.searchsorted(lengths[by_length], np.arange(lengths.max() + 2))
    start, low = np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = np.zeros((4, 0), np.int64)
    waiting: dict[str, list] | None = None
    for depth in range(int(lengths.max()), -1, -1):
        ended = by_length[ended_at[depth] : ended_at[depth + 1]]
        # Survivors of the depth below are children here, counted where their beginning was seen first.
        children = (shared[start] <= depth).astype(np.int64)
        fresh = np.stack([np.ones(len(ended), np.int64), np.zeros(len(ended), np.int64), last[ended].astype(np.int64), np.zeros(len(ended), np.int64)])
        rows = np.concatenate([start, ended])
        order = np.argsort(rows, kind="stable")
        sums = np.concatenate([np.stack([sums[0], children, sums[2], sums[3]]), fresh], axis=1)[:, order]
        lows, rows, from_below = np.concatenate([low, ids[ended]])[order], rows[order], (np.arange(len(rows)) < len(start))[order]
        begins = shared[rows] < depth
        begins[0] = True
        groups, heads = np.cumsum(begins) - 1, np.flatnonzero(begins)
        sums, low, start = np.add.reduceat(sums, heads, axis=1), np.minimum.reduceat(lows, heads), rows[heads]
        first_seen = shared[start] < depth
        if depth:
            sums[3] += (sums[0] - first_seen) * words[offsets[start] + depth - 1]
        key: list[bytes | None] = [None] * len(start)
        if before >= depth:
            key[0] = _node_key(paths[0], depth)
        if after >= depth:
            key[-1] = _node_key(paths[-1], depth)
        if waiting is not None:
            above = groups[from_below]
            waiting["parent"] = [key[g] for g in above.tolist()]
            waiting["parent_conv_id"] = low[above].tolist()
            yield waiting
        listed: list[list[str]] = [[] for _ in key]
        for group, conv in zip(groups[~from_below].tolist(), lows[~from_below].tolist(), strict=True):
            listed[group].append(str(conv))
        for group in {0, len(key) - 1}:
            for at in range(LISTED, len(listed[group]) if key[group] else 0, LISTED):
                yield {"node": [key[group]], "conv_id": [int(low[group])], "depth": [depth], **{c: [0] for c in _SUMS},
                       "ends": [_joined(listed[group][at : at + LISTED])], "piece": [at]}
        waiting = {
            "node": key, "conv_id": low.tolist(), "depth": [depth] * len(key), **dict(zip(_SUMS, sums.tolist(), strict=True)),
            "ends_sha256": [None if k else hashlib.sha256(_joined(some)).hexdigest() for k, some in zip(key, listed, strict=True)],
            "ends": [_joined(some[:LISTED]) if k else None for k, some in zip(key, listed, strict=True)], "piece": [0] * len(key)}
    yield waiting


def _stretches(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple[int, int]]) -> Iterator[tuple[int, Stretch]]:
    """Cut a partition into stretches of whole conversations, with what each shares with its neighbours."""
    held: list[tuple[np.ndarray, list[bytes], np.ndarray]] = []
    part, before, turns = 0, -1, 0

    def joined(after: int) -> Stretch:
        ids, paths, words = zip(*held, strict=True)
        return Stretch(np.concatenate(ids), [p for some in paths for p in some], np.concatenate(words), before, after)

    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch.column("path").to_pylist()
        if not held:
            part = batch.column("part")[0].as_py()
            before = borders[part][0]
        elif turns >= STRETCH_TURNS:
            after = _shared(held[-1][1][-1], paths[0])
            yield part, joined(after)
            held, before, turns = [], after, 0
        words = batch.column("words").flatten().to_numpy(zero_copy_only=False)
        held.append((batch.column("conv_id").to_numpy(), paths, words))
        turns += len(words) + len(paths)
    if held:
        yield part, joined(borders[part][1])


def _merge_across(rows: DataFrame) -> DataFrame:
    """Add up what the nodes across borders count in each stretch; their lists of ends are hashed piece by piece in order."""
    schema = rows.drop("ends", "piece", "part", "stretch").schema

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        done: list[dict] = []

        def finish() -> None:
            if node is not None:
                done.append(node | {"ends_sha256": digest.hexdigest()})

        for batch in batches:
            for row in batch.to_pylist():
                if node is None or row["node"] != node["node"]:
                    finish()
                    node, digest, any_end = {c: row[c] for c in schema.names}, hashlib.sha256(), False
                else:
                    node |= {c: node[c] + row[c] for c in _SUMS} | {"conv_id": min(node["conv_id"], row["conv_id"])}
                    node["parent"] = node["parent"] or row["parent"]
                if row["ends"]:
                    digest.update(b"," + row["ends"] if any_end else row["ends"])
                    any_end = True
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done.clear()
        finish()
        if done:
            yield pa.RecordBatch.from_pylist(done, arrow)

    arrow = to_arrow_schema(schema)
    return rows.repartition("node").sortWithinPartitions("node", "part", "stretch", "piece").mapInArrow(on_batches, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations, the empty one at depth 0 included.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are ordered by ``turn``, nulls
    first, and turns of one number by the checksum of role and text. Null role or text counts as empty;
    turns without conv_id are left out, repeated rows are turns of their own, and other columns are
    ignored. ``conversations`` may name further conv_ids, which have no turns if ``turns`` has none.

    Returns conv_id (the smallest of a node's conversations), depth, parent_conv_id, n_convs,
    n_children, n_leaves (nodes without children from here down), saved_tokens (words that need not be
    processed again when shared beginnings are processed once, from here down) and ends_sha256 (of the
    ascending, comma-joined conv_ids that end here). Without conversations there are no nodes. A task
    holds the checksums of one conversation's turns, not their texts.
    """
    spark = turns.sparkSession
    folder = run_folder(spark, "prefix_trie")
    # A checkpoint keeps partitions and their order, which the borders below refer to.
    ordered = (conversation_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
               .checkpoint().withColumn("part", F.spark_partition_id().cast("long")))
    # One row per partition: its first and last path, beside those of the partitions around it.
    ends = ordered.groupBy("part").agg(F.min("path"), F.max("path")).collect()
    borders: dict[int, tuple[int, int]] = {}
    previous = None
    for part, first, last in sorted(ends):
        shared = -1
        if previous is not None:
            shared = _shared(bytes(previous[1]), bytes(first))
            borders[previous[0]] = (borders[previous[0]][0], shared)
        borders[part], previous = (shared, -1), (part, last)

    names = [c.split()[0] for c in _NODES.split(", ")]

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (part, stretch) in enumerate(_stretches(batches, borders)):
            for nodes in peel(stretch):
                size = len(nodes["depth"])
                columns = {c: [None] * size for c in names} | nodes | {"part": [part] * size, "stretch": [number] * size}
                yield pa.RecordBatch.from_arrays([pa.array(columns[c], kinds[c]) for c in names], names)

    kinds = {c: {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[k] for c, k in (x.split() for x in _NODES.split(", "))}
    nodes = write_and_reload(ordered.mapInArrow(on_batches, _NODES), f"{folder}/nodes")
    across = write_and_reload(_merge_across(nodes.where("node is not null").drop("parent_conv_id")), f"{folder}/across")
    result = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    inside = nodes.where("node is null")
    below = inside.where("parent is not null").select("parent", *(c for c in result if c != "parent_conv_id"))
    below = below.unionByName(across.select("parent", *(c for c in result if c != "parent_conv_id")))
    parents = across.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inside.where("parent is null").select(*result).unionByName(below.join(parents, "parent", "left").select(*result))
