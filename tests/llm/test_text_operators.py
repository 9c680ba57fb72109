"""Text operators on small made-up rows, against plain Python or exact round trips."""

from __future__ import annotations

import json
import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from subflow.llm import (bloom, bpe, components, decontamination, html_text, language_model, licenses, linear, near_duplicates,
                         quality_classifier, quality_rules, toxicity, url_filter, words)

SCHEMA = "doc_id long, text string, score string, extra string"
#: Nulls, empty and blank texts, one very long text, repeated rows and clashing column names; all made up.
ODD = [(1, None, "x", None), (2, "", None, "y"), (None, "one two three", None, None), (3, " \n\t ", None, None),
       (4, "word " * 60_000, None, None), (5, "é 日本   a", None, None), (5, "é 日本   a", None, None)]
OPERATORS = {
    "rules": lambda d: quality_rules.ledger(d),
    "classifier": lambda d: quality_classifier.score_quality(d, np.zeros(0, np.float32)),
    "toxicity": lambda d: toxicity.score_toxicity(d, np.zeros(0, np.float32)),
    "licenses": lambda d: licenses.find_notices(d, licenses.notices(d.sparkSession)),
    "near_duplicates": lambda d: near_duplicates.near_duplicates(d),
    "decontamination": lambda d: decontamination.remove_passages(d, d.select(d.doc_id.alias("item_id"), "text")),
    "passages": lambda d: decontamination.summarise(decontamination.find_passages(d, d.select(d.doc_id.alias("item_id"), "text"))),
    "language_model": lambda d: language_model.score(d, language_model.train(d)),
    "html": lambda d: html_text.extract_text(d, html="text"),
    "urls": lambda d: url_filter.judge(d, d.sparkSession.createDataFrame([("a/", "block")], "rule string, verdict string"), url="text"),
    "bpe": lambda d: bpe.digest(bpe.decode(bpe.encode(d, tokenizer()), tokenizer())),
}


def tokenizer() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables_keep_their_rows(spark, name):
    rows = spark.createDataFrame(ODD, SCHEMA)
    assert len(OPERATORS[name](rows).collect()) == len(ODD)
    assert OPERATORS[name](rows.limit(0)).collect() == []


def test_words_are_split_and_hashed_like_plain_python():
    texts = ["Hello hello", None, " a\tB ", "é É", "q" * 300_000 + " q", ""]
    found = words.hash_words(pa.array(texts), words.alphabet(words.WHITE_SPACE, lower=True))
    plain = [w for t in texts for w in re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())]
    assert np.diff(found.offsets).tolist() == [2, 0, 2, 2, 2, 0]
    assert [plain.index(w) for w in plain] == [found.hashes.tolist().index(h) for h in found.hashes.tolist()]


def test_rules_measure_like_plain_python(spark):
    texts = ["a b c a b c d", "x x x x", "one\n two\none\n\n one", "A! #b $c", "a b", None]
    rows = quality_rules.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(found), sum(map(len, found)), len(repeated), len(lines) - len(set(lines)))


def test_ablation_counts_what_only_one_rule_removes(spark):
    bits = {rule: 1 << i for i, rule in enumerate(quality_rules.RULES)}
    rows = spark.createDataFrame([(bits["few_words"],), (bits["few_words"] | bits["symbols"],), (0,)], "failures long")
    found = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablation(rows).collect()}
    assert found["few_words"] == (2, 1) and found["symbols"] == (1, 0) and found["capitals"] == (0, 0)


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(3)
    base = [[pick.choice("abcdefghijklmnopqrstuvwxyz") * pick.randrange(1, 9) for _ in range(n)] for n in (40, 90, 400, 700)]
    texts = []
    for i in range(120):
        text = list(pick.choice(base))
        for _ in range(pick.randrange(len(text) // 14)):
            text[pick.randrange(len(text))] = f"new{pick.randrange(10**6)}"
        texts.append(" ".join(text))
    texts += [None, "", "two words", "Two WORDS"]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for _ in root:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and y and root[i] != root[j] and 100 * len(x & y) >= 85 * len(x | y):
                    root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
        break
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=3, percent=85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows.collect()} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_large_family_of_texts_below_the_threshold_is_not_compared_pair_by_pair(spark, monkeypatch):
    pick, compared, confirmed = random.Random(5), [], near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *args: compared.append(pairs.count()) or confirmed(pairs, *args))
    texts = []
    for i in range(100):
        text = [f"word{n}" for n in range(400)]
        for place in pick.sample(range(400), 12):
            text[place] = f"new{i}x{place}"
        texts.append(" ".join(text))
    texts.append(texts[40] + " more")
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=3, percent=85)
    assert {r.doc_id for r in rows.collect() if r.component_id != r.doc_id} == {100}
    assert sum(compared) < 2 * len(texts)


def test_components_follow_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_bloom_filter_never_loses_a_key(spark):
    keys = spark.range(5000).selectExpr("xxhash64(id) as key")
    held = bloom.build(keys, "key", max_blocks=256)
    assert len(held) <= 256 and bloom.may_contain(held, keys.toPandas().key.to_numpy()).all()


def test_longest_url_rule_wins(spark):
    urls = ["http://WWW.a.com/x/1?q", "https://a.com/x/", "http://b.a.com/", "notacom/x/", "http://ba.com/x/", None]
    rules = spark.createDataFrame([("a.com/x/", "block"), ("com/", "allow"), ("www.a.com/x/", "allow")], "rule string, verdict string")
    rows = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r.url: r.rule for r in rows} == dict(zip(urls, ["www.a.com/x/", "a.com/x/", "com/", None, "com/", None], strict=True))


def test_very_long_url_rules_count(spark):
    rule = "a.com/" + "x" * 3000
    rules = spark.createDataFrame([(rule, "block")], "rule string, verdict string")
    rows = url_filter.judge(spark.createDataFrame([(f"http://{rule}/y",), ("http://a.com/x",)], "url string"), rules).collect()
    assert {r.verdict for r in rows if r.rule == rule} == {"block"} and sum(r.rule is None for r in rows) == 1


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    pick = random.Random(1)
    texts = ["", "a<|endoftext|>b", "aaaaaaaaaaa " * 9, "it's  \n\n x", "=" * 999, "thethandentre" * 20]
    texts += ["".join(chr(pick.choice([pick.randrange(1, 0x3000), pick.randrange(32, 127)])) for _ in range(80)) for _ in range(200)]
    library, file = Tokenizer.from_str(tokenizer()), json.loads(tokenizer())
    tokens, own = bpe.token_bytes(file), bpe.Encoder(file).encode(texts)
    for text, ids in zip(texts, own, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert bpe.decoded(np.frombuffer(ids, "<u4").tolist(), tokens) == text


def test_passages_equal_brute_force_and_are_cut(spark):
    pick = random.Random(5)
    some = lambda n: [pick.choice("abcd") for _ in range(n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate((3, 6, 8, 1))]
    docs = [(i, ", ".join(some(40)).upper()) for i in range(30)]
    phrases = [(i, w[k : k + 5]) for i, t in items for w in [t.split()] for k in range(max(1, len(w) - 4))]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.summarise(decontamination.find_passages(*tables, window=5)).collect():
        w = docs[row.doc_id][1].lower().split(", ")
        hits = [(i, k, k + len(p)) for i, p in phrases for k in range(len(w)) if w[k : k + len(p)] == p]
        assert (row.n_words, row.n_hit, row["items"]) == (40, len({x for _, a, b in hits for x in range(a, b)}), sorted({i for i, _, _ in hits}))
    text = "Before it. " + "one two three four five six. " + "After it."
    cut = decontamination.remove_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                          spark.createDataFrame([(1, "ONE two three four five six")], "item_id long, text string"), window=5)
    assert cut.first().text == "Before it. \n. After it."


@pytest.mark.parametrize("block", [1, 10**6])
def test_passages_do_not_depend_on_the_size_of_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    docs = spark.createDataFrame([(1, "x a b c d e f g y", "kept"), (2, None, None), (3, "p q", "kept")], "doc_id long, text string, passages string")
    items = spark.createDataFrame([(1, "a b c d e"), (2, "d e f g"), (3, None)], "item_id long, text string")
    cut = decontamination.remove_passages(docs, items, window=4)
    assert sorted(map(tuple, cut.collect())) == [(1, "x \n y", "kept"), (2, None, None), (3, "p q", "kept")]
    found = decontamination.summarise(decontamination.find_passages(docs, items, window=4)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in found) == [(1, 9, 7, [1, 2]), (2, 0, 0, []), (3, 2, 0, [])]


def test_words_are_counted_without_benchmark_items(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "")], "doc_id long, text string")
    for items in ([], [(1, None)], [(1, " ")]):
        found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
        assert {r.doc_id: (r.n_words, r.passages) for r in found} == {1: (2, []), 2: (0, [])}


def test_columns_named_like_internal_ones_stay(spark):
    rows = spark.createDataFrame([("http://a.com/x", "one two two", 1, 2, 3)], "url string, text string, best int, _words int, _lines int")
    judged = url_filter.judge(rows, spark.createDataFrame([("a.com/", "block")], "rule string, verdict string")).first()
    measured = quality_rules.ledger(rows).first()
    assert (judged.best, judged.rule, judged.verdict) == (1, "a.com/", "block")
    assert (measured._words, measured._lines, measured.n_words, measured.n_lines) == (2, 3, 3, 1)


def _plain_kneser_ney(texts, order):
    """Probability of a token after others, by dictionaries."""
    rows = [["<s>"] * (order - 1) + (t or "").lower().split() + ["</s>"] for t in texts]
    counts = {order: Counter(tuple(r[i - order + 1 : i + 1]) for r in rows for i in range(order - 1, len(r)))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    off = {n: language_model.discounts(*(sum(c == i for c in counts[n].values()) for i in range(1, 5))) for n in counts}

    def probability(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        n = len(gram)
        after = [c for g, c in counts[n].items() if g[:-1] == gram[:-1]]
        if not after:
            return probability(gram[1:])
        seen = counts[n][gram]
        left = sum(off[n][min(c, 3)] for c in after) / sum(after)
        return (seen - off[n][min(seen, 3)]) / sum(after) + left * probability(gram[1:])

    return probability


@pytest.mark.parametrize(("order", "spread_from"), [(2, 500), (3, 500), (3, 1), (3, 12), (4, 20)])
def test_language_model_equals_plain_kneser_ney(spark, order, spread_from):
    pick = random.Random(order)
    texts = [" ".join(pick.choice("aaaabbbccdefgh") for _ in range(pick.randrange(12))) for _ in range(40)] + [None, "once only here"]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), order=order, spread_from=spread_from)
    plain = _plain_kneser_ney(texts, order)
    asked = ["a b c unknown a", "", "only here a b", "h g f e d c b a", *texts[:5]]
    found = language_model.score(spark.createDataFrame(list(enumerate(asked)), "i int, text string"), model).collect()
    for row in found:
        words = ["<s>"] * (order - 1) + asked[row.i].split() + ["</s>"]
        assert row.score == pytest.approx(sum(math.log10(plain(tuple(words[i - order + 1 : i + 1]))) for i in range(order - 1, len(words))))
    every = [*"abcdefgh", "once", "only", "here", "unknown", "</s>"]
    assert sum(plain((*["a", "b", "c"][: order - 1], w)) for w in every) == pytest.approx(1)


def test_language_model_takes_few_bytes_for_each_run_of_words(spark):
    pick = random.Random(7)
    texts = [" ".join(f"w{pick.randrange(3000)}" for _ in range(200)) + " often" * 4 for _ in range(200)]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    runs = {tuple(w[i : i + 3]) for w in (["<s>", "<s>", *t.split(), "</s>"] for t in texts) for i in range(len(w) - 2)}
    assert sum(f.stat().st_size for f in Path(model.folder).glob("grams 3-*")) < 6.5 * len(runs)
    hashes, _ = language_model.tokens(pa.array(["often never"]))
    assert language_model._word_counts(model, hashes, "words")[0].tolist() == [800, 0, 200]


def test_a_lost_model_file_is_an_error(spark):
    model = language_model.train(spark.createDataFrame([("a b a",)], "text string"))
    with pytest.raises(FileNotFoundError):
        language_model.probabilities(model._replace(folder=model.folder + "/elsewhere"), *language_model.tokens(pa.array(["a b"])))


def test_article_without_the_rest_of_the_page():
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><header>Site</header><nav><a>Menu</a></nav>
    <article><h1>Title</h1><p>One &amp; <b>t</b>wo<br>three<div class="ad">Buy</div><p>End.</p><section id="comments"><p>First!</p></section></article>
    <footer>Foot</footer></body>"""
    assert html_text.main_text(page) == "Title\nOne & two\nthree\nEnd."
    plain = "<div><a>Home</a></div><div>" + "<p>" + "Long text of an article. " * 9 + "</p>" * 2 + "</div><div class=footer>Foot</div>"
    assert html_text.main_text(plain) == ("Long text of an article. " * 9).strip()


def test_elements_without_end_tags_end_as_in_browsers():
    assert html_text.main_text("<article><p class='ad'>Buy now<p>First real paragraph.<p>Second</article>") == "First real paragraph.\nSecond"
    rows = "<article><table><tr><td class=promo>Buy<td>Cell<tr><td>Next</table><ul><li class=share>Share<li>Item<ul><li>Inner</ul></ul></article>"
    assert html_text.main_text(rows) == "Cell\nNext\nItem\nInner"


def test_comments_and_teasers_are_no_articles():
    page = "<article class='post has-comments'><p>Text.<article class='user-comment'>First!</article></article><article class='comment'>Second!</article>"
    assert html_text.main_text(page + "<article class='teaser related'>Read on</article>") == "Text."


def test_short_lines_do_not_cut_an_unmarked_article():
    lines = [f"{i}" * size for i, size in enumerate((200, 200, 10, 10, 10, 200, 300))]
    page = "<div><a>Home</a></div>" + "".join(f"<p>{line}</p>" for line in lines[:5]) + "<p><a>Source</a></p>" + "".join(f"<p>{line}</p>" for line in lines[5:])
    assert html_text.main_text(page + "<div><a>Next</a></div>").split("\n") == [*lines[:5], "Source", *lines[5:]]


def test_notices_are_found_inside_of_texts(spark):
    rows = [(1, "Some text here. " * 30 + "Released under the MIT License. " + "More of it. " * 30), (2, "the License of an Apache, version 2"),
            (3, licenses.NOTICES["BSD"][0].upper())]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), licenses.notices(spark)).collect()
    assert {r.doc_id: r.licenses for r in found} == {1: ["MIT"], 2: [], 3: ["BSD"]}


def test_conditions_and_tags_tell_licenses_apart(spark):
    opening, ending = licenses.NOTICES["BSD"][0] + """:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
       in the documentation and/or other materials provided with the distribution.
    """, """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
    third = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
       derived from this software without specific prior written permission. """
    expected = {opening + ending: ["BSD", "BSD-2-Clause"], opening + third + ending: ["BSD", "BSD-3-Clause"],
                "// SPDX-License-Identifier: Apache-2.0\nint x;": ["Apache-2.0"], "SPDX-License-Identifier: MIT.": ["MIT"],
                "# SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR MIT and more": ["GPL-2.0", "MIT"]}
    texts = spark.createDataFrame([(text,) for text in expected], "text string")
    assert {r.text: r.licenses for r in licenses.find_notices(texts, licenses.notices(spark)).collect()} == expected


def test_every_wording_names_its_license_only(spark):
    rows = [(name, "Some text here. " * 9 + notice + " More of it." * 9) for name, wordings in licenses.NOTICES.items() for notice in wordings]
    header = """# This program is free software: you can redistribute it and/or modify
    # it under the terms of the GNU {}General Public License as published by
    # the Free Software Foundation, either version {} of the License, or
    # (at your option) any later version."""
    rows += [("GPL-3.0", header.format("", 3)), ("GPL-2.0", header.format("", 2)), ("LGPL-2.1", header.format("Lesser ", 2.1)),
             ("AGPL-3.0", header.format("Affero ", 3)), ("MIT", "This code is licensed under the MIT License, see below.")]
    found = licenses.find_notices(spark.createDataFrame(rows, "name string, text string"), licenses.notices(spark)).collect()
    assert [(r.name, r.text[100:], r.licenses) for r in found if r.licenses != [r.name]] == []


def _labelled(spark, name):
    root = os.environ["TEST_DATA_DIR"]
    documents, labels = (spark.read.parquet(f"{root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    apart = linear.held_out("doc_id", 5, 0)
    return documents, labels.where(~apart), documents.where(apart).join(labels.select("doc_id", name), "doc_id")


def test_quality_of_held_out_documents(spark):
    documents, labels, unseen = _labelled(spark, "quality")
    rows = quality_classifier.score_quality(unseen, quality_classifier.train_quality_model(documents, labels)).select("quality", "score").toPandas()
    assert ((rows.score >= quality_classifier.KEEP_FROM) == (rows.quality == 1)).mean() > 0.97


def test_toxicity_of_held_out_documents(spark):
    documents, labels, unseen = _labelled(spark, "toxic")
    model = toxicity.train_toxicity_model(documents, labels)
    rows = toxicity.score_toxicity(unseen.withColumnRenamed("toxic", "label"), model).select("text", "lang", "label", "toxic").toPandas()
    abusive = rows.text.str.contains(r"\b(?:" + "|".join(w for kind in toxicity.KINDS.values() for w in kind) + r")\b", case=False)
    flagged = rows.toxic >= toxicity.TOXIC_FROM
    assert flagged[abusive].mean() > 0.9 and flagged[~abusive & (rows.label == 0)].mean() < 0.01
    found = flagged[rows.label == 1].groupby(rows.lang).mean()
    assert set(found.index) == {"de", "en", "es", "fr"} and found.min() >= 0.7, found
    assert flagged[rows.label == 0].mean() < 0.01
