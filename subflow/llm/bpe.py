"""Byte-level BPE with the vocabulary of a tokenizer file: text to token ids and back.

Most words are settled by a guess: the longest token at each place. A guess is the right encoding if
and only if no two neighbouring tokens would have merged across their border, which is looked up for
all new words of a batch at once. Only words that fail are merged pair by pair.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.llm.words import text_slices

#: How the byte-level tokenizer splits text into words before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts of these characters only are split by a faster expression, which comes to the same for them.
LATIN = "[\t\n\r -~\u00a0-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u024f]*"
LATIN_LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LATIN_SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN_LETTERS}]+| ?[0-9]+| ?[^\s{LATIN_LETTERS}0-9]+|\s+(?!\S)|\s+"
#: Encoded words that a task remembers.
REMEMBERED = 100_000
#: Bytes of a word up to which words are merged together.
SHORT = 64
_APART = "Ā"


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(file: dict) -> list[bytes]:
    """What each token id of a tokenizer file stands for; special tokens stand for their own text."""
    letters, ids = _byte_letters(), file["model"]["vocab"]
    special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
    found = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        found[i] = bytes(letters[c] for c in token)
    for token, i in special.items():
        found[i] = token.encode()
    return found


def decoded(ids: list[int], tokens: list[bytes]) -> str:
    """The text of token ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(tokens.__getitem__, ids)).decode(errors="replace")


class Encoder:
    """Vocabulary and merges of a byte-level BPE tokenizer file."""

    def __init__(self, file: dict) -> None:
        ids, of_id = file["model"]["vocab"], token_bytes(file)
        tokens = {token: of_id[i] for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        self.size = len(of_id)
        self.of_byte = {t[0]: ids[token] for token, t in tokens.items() if len(t) == 1}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.result = np.array([i for _, i in self.merges.values()])
        self.made = np.full(self.size, -1)
        self.left, self.right = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        for (a, b), (rank, i) in self.merges.items():
            self.made[i], self.left[i], self.right[i] = rank, a, b
        keys = np.array([a * self.size + b for a, b in self.merges])
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.longest = ahocorasick.Automaton()
        for token, i in ids.items():
            self.longest.add_word(tokens[token].decode("latin-1"), (i, len(tokens[token])))
        self.longest.make_automaton()
        self.any_words, self.latin_words, self.latin = regex.compile(SPLIT), re.compile(LATIN_SPLIT), re.compile(LATIN)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.known: dict[str, bytes] = {}

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens stays two tokens when their bytes stand side by side.

        Undoes the merges that made the two tokens, latest first. If the tokens at the border could
        have merged before the merge just undone, they would have.
        """
        a, b = a.copy(), b.copy()
        apart = np.ones(len(a), bool)
        limit = np.full(len(a), len(self.pair_keys))
        live = np.arange(len(a))
        while len(live):
            keys = a[live] * self.size + b[live]
            at = np.searchsorted(self.pair_keys, keys).clip(max=len(self.pair_keys) - 1)
            merges = (self.pair_keys[at] == keys) & (self.pair_ranks[at] < limit[live])
            apart[live[merges]] = False
            live = live[~merges]
            live = live[np.maximum(self.made[a[live]], self.made[b[live]]) >= 0]
            in_a = self.made[a[live]] > self.made[b[live]]
            first, second = live[in_a], live[~in_a]
            limit[first], a[first] = self.made[a[first]], self.right[a[first]]
            # A pair at the border stands further left than the same pair inside the second token, and so merges first.
            limit[second], b[second] = self.made[b[second]] + 1, self.left[b[second]]
        return apart

    def merge(self, word: bytes) -> list[int]:
        """Encode a word by its merges in order, lowest rank first and leftmost first."""
        tokens = [self.of_byte[b] for b in word]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue = [(*self.merges[pair], i, pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
        queue = [(rank, i, made, pair) for rank, made, i, pair in queue]
        heapq.heapify(queue)
        while queue:
            _, i, made, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(tokens) or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j], after[i] = made, -1, after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(tokens) and (near := (tokens[x], tokens[y])) in self.merges:
                    rank, made = self.merges[near]
                    heapq.heappush(queue, (rank, x, made, near))
        return [t for t in tokens if t >= 0]

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """Encode many short words at once: in each round, every word merges its lowest pair."""
        of_byte = np.array([self.of_byte[b] for b in range(256)])
        tokens = of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            keys = tokens[:-1] * self.size + tokens[1:]
            at = np.searchsorted(self.pair_keys, keys).clip(max=len(self.pair_keys) - 1)
            ranks = np.append(np.where((self.pair_keys[at] == keys) & (word[:-1] == word[1:]), self.pair_ranks[at], len(self.pair_keys)), len(self.pair_keys))
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, begins), np.diff(np.append(begins, len(word))))
            settled = lowest == len(self.pair_keys)
            done.append((word[settled], tokens[settled]))
            merging = np.flatnonzero((ranks == lowest) & ~settled)
            # Of overlapping equal pairs, as in "aaa", every other one merges, from the left.
            fresh = np.append(True, np.diff(merging) > 1)[: len(merging)]
            place = np.arange(len(merging))
            merging = merging[(place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0]
            tokens[merging] = self.result[ranks[merging]]
            kept = ~settled
            kept[merging + 1] = False
            tokens, word = tokens[kept], word[kept]
        word, tokens = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        offsets = np.searchsorted(word[order], np.arange(len(words) + 1)) * 4
        packed = tokens[order].astype("<u4").tobytes()
        return [packed[i:j] for i, j in zip(offsets[:-1], offsets[1:], strict=True)]

    def learn(self, new: list[str]) -> None:
        """Encode words that are not known yet."""
        raw = [w.encode().decode("latin-1") for w in new]
        ends, found = zip(*self.longest.iter_long(_APART.join(raw)), strict=True)
        ids, sizes = np.array(found).T
        starts = np.array(ends) + 1 - sizes
        lengths = np.array([len(w) for w in raw])
        begins = np.cumsum(lengths + 1) - lengths - 1
        word = np.searchsorted(begins, starts, side="right") - 1
        right = np.bincount(word, sizes, len(new)) == lengths
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[inside] * self.size + ids[inside + 1], return_inverse=True)
        right[word[inside[~self._apart(pairs // self.size, pairs % self.size)[which]]]] = False
        offsets = np.searchsorted(word, np.arange(len(new) + 1)) * 4
        packed = ids.astype("<u4").tobytes()
        self.known |= {new[i]: packed[offsets[i] : offsets[i + 1]] for i in np.flatnonzero(right)}
        self.known |= {new[i]: np.array(self.merge(new[i].encode()), "<u4").tobytes() for i in np.flatnonzero(~right & (lengths > SHORT))}
        if failed := [new[i] for i in np.flatnonzero(~right & (lengths <= SHORT))]:
            self.known |= zip(failed, self.merge_all([w.encode() for w in failed]), strict=True)

    def words(self, text: str) -> list[str]:
        """Split text as the tokenizer does before it merges."""
        return (self.latin_words if self.latin.fullmatch(text) else self.any_words).findall(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        split = []
        for text in texts:
            words, at = [], 0
            for special in self.specials.finditer(text or "") if self.specials else ():
                words += [*self.words(text[at : special.start()]), (special[0],)]
                at = special.end()
            split.append(words + self.words((text or "")[at:]))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known |= {(token,): np.array([i], "<u4").tobytes() for token, i in self.special.items()}
        if new := list(set().union(*split).difference(self.known)):
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def _kept_in_worker(sent: Broadcast, build: Callable[[dict], object]) -> object:
    """Build tables from a broadcast tokenizer file once per worker process: its copy of the value keeps them."""
    if "tables" not in sent.value:
        sent.value["tables"] = build(json.loads(sent.value["file"]))
    return sent.value["tables"]


def encode(documents: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text, by a tokenizer given as the JSON text of its file.

    A null text is encoded like an empty one. Special tokens in a text become their ids; none are added.
    """
    sent = documents.sparkSession.sparkContext.broadcast({"file": tokenizer})
    kept = documents.drop(ids)
    schema = kept.withColumn(ids, F.expr("cast(array() as array<int>)")).schema

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _kept_in_worker(sent, Encoder)
        for batch in text_slices(batches, text):
            rows = encoder.encode(batch.column(text).to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], schema.names)

    return kept.mapInArrow(on_batches, schema)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids; null ids give an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast({"file": tokenizer})
    kept = encoded.drop(text)
    schema = kept.withColumn(text, F.lit("")).schema

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _kept_in_worker(sent, token_bytes)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [decoded(row.values.to_numpy().tolist() if row.is_valid else [], tokens) for row in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], schema.names)

    return kept.mapInArrow(on_batches, schema)


def digest(rows: DataFrame, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Replace token ids and text by their count and checksums, to compare encodings without storing them.

    ``ids_sha256`` is over the ids as little-endian 32-bit integers, ``decoded_sha256`` over the UTF-8 text.
    """
    kept = rows.select(*(c for c in rows.columns if c not in (ids, text)), ids, F.sha2(text, 256).alias("decoded_sha256"))
    schema = kept.drop(ids).withColumns({"n_tokens": F.lit(0).cast("long"), "ids_sha256": F.lit("")}).schema

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.values.to_numpy().astype("<u4") for row in batch.column(ids)]
            others = [batch.column(c) for c in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*others, pa.array([len(r) for r in found], pa.int64()),
                                              pa.array([hashlib.sha256(r.tobytes()).hexdigest() for r in found], pa.string())], schema.names)

    return kept.mapInArrow(on_batches, schema)
