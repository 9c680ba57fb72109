"""Lexical search, packing and conversation tries on small made-up rows, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from subflow.llm import lexical_search, packing, prefix_trie
from subflow.llm.word_tokens import WordEncoder, encode_words

TOKENIZER = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ranked(documents, queries, top):
    """Search results by counting every term of every document."""
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts = [(d, Counter(terms.findall((t or "").translate(lower)))) for d, t in documents]
    n, size = sum(map(bool, (c for _, c in counts))), sum(c.total() for _, c in counts)
    having, found = Counter(t for _, c in counts for t in c), []
    for q, text in queries:
        scores = []
        for d, c in counts:
            length = 25 + 75 * c.total() * n // max(size, 1)
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                        for t, k in Counter(terms.findall((text or "").translate(lower))).items() if t in c)
            scores += [(-score, d)] if score and d is not None else []
        found += [(q, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("most", [lexical_search.MOST, 1 << 50])
def test_search_equals_counting(spark, monkeypatch, most):
    """Also with tiles so small, and bounds so large, that terms are added in several tiles and as integers."""
    pick = random.Random(5)
    words = ["a", "B", "c3", "été", "日本", "e", "f", "g", "hh", "i"]
    documents = [(i, " ".join(pick.choices(words, k=pick.randrange(40)))) for i in range(120)]
    documents += [(200, None), (201, ""), (202, "a " * 50_000), (None, "a b hh"), (203, documents[0][1]), (204, "!? ,"), (203, documents[0][1])]
    queries = [(1, "a b c3"), (2, "HH hh, i été"), (3, None), (4, ""), (5, "nothing known"), (6, "日本 " * 3000), (6, "g")]
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 3)
    monkeypatch.setattr(lexical_search, "TILE_DOCUMENTS", 7)
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 4)
    monkeypatch.setattr(lexical_search, "MOST", most)
    rows = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, score int, place string").repartition(3)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id int, text string, rank int")
    assert sorted(tuple(r) for r in lexical_search.search(rows, asked, top=5).collect()) == ranked(documents, queries, 5)
    assert lexical_search.search(rows.limit(0), asked).collect() == []
    assert lexical_search.search(rows, asked.limit(0)).collect() == []


def test_selection_comes_as_close_as_any():
    pick = random.Random(2)
    for _ in range(200):
        counts = Counter(pick.choices(range(1, 30), k=pick.randrange(1, 7)))
        size = pick.randrange(1, 60)
        sums = {0}
        for length in counts.elements():
            sums |= {s + length for s in sums if s + length <= size}
        chosen = packing.closest_selection(counts, size)
        assert sum(length * n for length, n in chosen.items()) == max(sums)
        assert all(n <= counts[length] for length, n in chosen.items())


@pytest.mark.parametrize("pool", [packing.POOL_TOKENS, 500])
def test_every_token_is_packed_once(spark, monkeypatch, pool):
    monkeypatch.setattr(packing, "POOL_TOKENS", pool)
    monkeypatch.setattr(packing, "BATCH_TOKENS", 300)
    pick = random.Random(4)
    lengths = [0, 1, 64, 65, 128, 1000, 37, 37, 37] + [pick.choice([40, pick.randrange(150)]) for _ in range(300)]
    rows = [(i, np.array([pick.randrange(50_000) for _ in range(n)], "<i4").tobytes(), -1) for i, n in enumerate(lengths)]
    rows += [(900, None, -1), (None, b"12345678", -1)]
    table = spark.createDataFrame(rows, "doc_id long, token_ids binary, length int").repartition(2)
    pieces = packing.pack(table, window=64).collect()
    for doc, ids, _ in rows:
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert b"".join(p.token_ids for p in own) == (ids or b"")
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert all(p.doc_tokens == len(ids) // 4 and p.length == len(p.token_ids) // 4 for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    short = [n for n in sequences.values() if n != 64]
    assert all(n < 64 and n & n - 1 == 0 for n in short) and len(short) <= 2 * 6
    assert packing.pack(table.limit(0)).collect() == []


def test_remembered_words_get_the_ids_of_whole_texts(spark):
    texts = ["The cat. the CAT! it's  don't.", "a..b ,c;d  ''s", None, "", "é É x y\x1cz İstanbul ΣΑΣ.", "x<|endoftext|>y <|EndOfText|>",
             "日本語。 42.5 a1b2.", "—. \"'x'\" (=\u0338) ''a'', é.", "<|startoftext|", "İ. aİ.", "|<x <|>", "é ́x", "word " * 20_000, "\r\n\t a\tb\vc"]
    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoder = WordEncoder(TOKENIZER.read_text(encoding="utf-8"))
    assert [r.tolist() for r in encoder.encode(pa.array(texts))] == wanted
    assert [r.tolist() for r in encoder.encode(pa.array(texts[::-1]))] == wanted[::-1]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
    encoded = encode_words(rows, TOKENIZER.read_text(encoding="utf-8"), end_id=1).orderBy("doc_id").collect()
    assert [np.frombuffer(r.token_ids, "<i4").tolist() for r in encoded] == [[*ids, 1] for ids in wanted]


def trie(conversations):
    """Nodes by listing every beginning of every conversation."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = []
    for node, found in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c in found if len(conversations[c]) == len(node)))
        nodes.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children), len(leaves), saved,
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


@pytest.mark.parametrize("stretch", [prefix_trie.STRETCH_TURNS, 9])
def test_trie_equals_listing_all_beginnings(spark, monkeypatch, stretch):
    """Also when shared beginnings, and a conversation that half of all repeat, reach across many stretches."""
    monkeypatch.setattr(prefix_trie, "STRETCH_TURNS", stretch)
    monkeypatch.setattr(prefix_trie, "LISTED", 2)
    pick = random.Random(6)
    turns = [("user", "a b"), ("assistant", "a b"), ("user", ""), ("", "c d  e"), ("user", "x " * 2000)]
    conversations = {c: [pick.choice(turns) for _ in range(pick.randrange(5))] for c in range(60)}
    conversations |= {c: turns[:3] for c in range(-60, 0)} | {500: turns * 12, 501: turns * 12, 502: []}
    rows = [(c, None if i == 0 else i, r or None, t or None, 1) for c, all_turns in conversations.items() for i, (r, t) in enumerate(all_turns)]
    rows += [(None, 1, "user", "left out", 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(3)
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(table, listed).collect()
    assert sorted((tuple(r) for r in found), key=str) == trie(conversations)
    assert prefix_trie.prefix_trie(table.limit(0)).collect() == []
