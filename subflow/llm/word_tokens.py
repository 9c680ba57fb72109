"""Token ids by a tokenizer file that lower-cases and never joins letters with white space or punctuation.

Such a tokenizer gives a word the same ids wherever it stands, so a task asks it once per distinct
word and looks all others up by their hashes, a whole column at a time. The ids are those of the
``tokenizers`` library for the whole text; texts with words whose borders depend on their neighbours,
such as quotes next to other punctuation, are left to the library as they are.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from subflow.llm.words import WHITE_SPACE, alphabet, hash_words, text_bytes, text_slices

#: Distinct words that a task remembers.
REMEMBERED = 1_500_000
#: Words of letters only that the tokenizer is asked for in one text.
_ASKED = 100
_MARKS = bytes(b for b in range(128) if not chr(b).isalnum() and b not in WHITE_SPACE + b"'")
_WORDS = alphabet(WHITE_SPACE, lower=True, symbols=_MARKS)


def _letter(char: str) -> bool:
    """Whether a character is a letter or digit in every version of Unicode that matters here."""
    return char.isalnum() and (char < "԰" or "ぁ" <= char <= "鿌")


class WordEncoder:
    """A tokenizer that remembers words."""

    def __init__(self, file: str) -> None:
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        content = json.loads(file)
        self.special = {t["content"][:2] for t in content.get("added_tokens", [])}
        suffix, vocabulary = content["model"].get("end_of_word_suffix"), content["model"]["vocab"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.marks = {chr(b) for b in _MARKS}
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of some texts, one after the other, and how many each has."""
        rows = [f.ids for f in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        return np.fromiter(chain.from_iterable(rows), np.int32, sizes.sum()), sizes

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember new words; size -1 marks those whose ids depend on what stands next to them."""
        # Lower-cased, a word may hold a mark that is no letter, such as the dot of a capital I.
        lowered = [w.lower() for w in words]
        plain = np.fromiter((w.isalpha() and max(w) < "԰" for w in lowered), bool, len(words)) & self.ends_word.any()
        letters = list(compress(words, plain))
        others = list(compress(words, ~plain))
        ids, _ = self._ask([" ".join(letters[i : i + _ASKED]) for i in range(0, len(letters), _ASKED)])
        sizes = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        other_ids, other_sizes = self._ask(others)
        alone = [w[0] in self.marks and w[:2] not in self.special or _letter(w[0]) and _letter(w[-1]) for w in compress(lowered, ~plain)]
        ids, sizes = np.concatenate([ids, other_ids]), np.concatenate([sizes, other_sizes])
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        starts = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)
        sizes[len(letters) :][~np.array(alone, bool)] = -1
        merged = np.concatenate([self.hashes, hashes[plain], hashes[~plain]])
        order = np.argsort(merged, kind="stable")
        self.hashes, self.starts, self.sizes = merged[order], np.concatenate([self.starts, starts])[order], np.concatenate([self.sizes, sizes])[order]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text of a column; null counts as empty."""
        words = hash_words(texts, _WORDS)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            data = text_bytes(texts)[0]
            self._learn(distinct[new], [data[a:b].tobytes().decode() for a, b in zip(words.starts[first[new]], words.ends[first[new]], strict=True)])
        at = np.searchsorted(self.hashes, distinct)[which]
        sizes, starts = self.sizes[at], self.starts[at]
        together = np.unique(words.rows()[sizes < 0])
        sizes = np.maximum(sizes, 0)
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])]
        ends = before[words.offsets].tolist()
        rows = [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for row, whole in zip(together.tolist(), self.tokenizer.encode_batch_fast(texts.take(pa.array(together)).to_pylist(), add_special_tokens=False), strict=True):
            rows[row] = np.array(whole.ids, np.int32)
        return rows


def encode_words(documents: DataFrame, tokenizer: str, end_id: int | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as little-endian 32-bit integers, by a tokenizer given as the JSON text of its file.

    A null text is encoded like an empty one. ``end_id`` is put behind every text, empty ones too. No
    other special tokens are added. A column that is named like ``ids`` is replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast({"file": tokenizer})
    kept = documents.drop(ids)
    schema = kept.withColumn(ids, F.lit(b"")).schema
    end = b"" if end_id is None else np.array([end_id], "<i4").tobytes()

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in sent.value:  # once per worker process
            sent.value["encoder"] = WordEncoder(sent.value["file"])
        for part in text_slices(batches, text):
            rows = sent.value["encoder"].encode(part.column(text))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([r.astype("<i4").tobytes() + end for r in rows], pa.binary())], schema.names)

    return kept.mapInArrow(on_batches, schema)
