"""Language model, language identification, toxicity and page extraction."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import product
from zlib import crc32

import numpy as np
from made_texts import sentence

from tallyframe.llm import language, page_text, suffix_tree, toxicity


def test_language_model_counts_and_held_out_gain(spark, documents, tmp_path):
    rng = random.Random(5)
    stems = [sentence(rng, 1, "bcdfg") for _ in range(40)]
    endings = ["ation", "ing", "ness"]
    texts = [None, "", "Only ONE"] + [
        " ".join(f"{rng.choice(stems)}{e} {e}{rng.choice(stems)}" for e in rng.choices(endings, k=30)) for _ in range(200)
    ]

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + [None]

    known = Counter(t for i, x in enumerate(texts) if crc32(str(i).encode()) % 5 != 1 for t in tokens(x))
    total, distinct = sum(known.values()), len(known)
    rows = suffix_tree.score_texts(spark, documents(texts, tmp_path)).collect()
    assert len(rows) == len(texts)
    gain = []
    for row in rows:
        words = tokens(texts[row.doc_id])
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in known for w in words), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
        if crc32(str(row.doc_id).encode()) % 5 == 1 and len(words) > 10:
            gain.append(row.score - row.base_score)
    assert np.mean(gain) > 0


def test_language_model_is_the_same_however_texts_are_dealt(spark, documents, tmp_path):
    rng = random.Random(6)
    stems = [sentence(rng, 1, "bcdfg") + e for e in ("ation", "ing", "ness") for _ in range(60)]
    docs = documents([" ".join(rng.choices(stems, k=40)) for _ in range(60)], tmp_path)
    one, many = (
        {r.doc_id: r.score for r in suffix_tree.score_texts(spark, x).collect()} for x in (docs.coalesce(1), docs.repartition(9))
    )
    assert all(math.isclose(one[i], many[i], rel_tol=1e-6) for i in one)


def test_suffix_tree_equals_one_grown_context_by_context(spark, documents, tmp_path):
    rng = random.Random(7)
    stems = [sentence(rng, 1, "abé") for _ in range(12)]
    texts = [None, "", " \t", "x\n\nY "] + [" ".join(rng.choices(stems, k=rng.randint(1, 30))) for _ in range(60)]
    depth, follows, windows = suffix_tree.DEPTH, {}, []
    for i, text in enumerate(texts):
        read = "".join(w + " " for w in re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())).encode() + b"\n"
        whole = bytes(depth - 1) + b"\n" + read
        windows.append([(whole[j : j + depth], whole[j + depth]) for j in range(len(read))])
        for before, symbol in windows[-1] if crc32(str(i).encode()) % 5 != 1 else ():
            for d in range(depth + 1):
                follows.setdefault(before[depth - d :], Counter())[symbol] += 1

    @cache
    def chance(context, symbol):
        above = chance(context[1:], symbol) if context else 1 / 256
        seen = follows.get(context, Counter())
        total, kinds = sum(seen.values()), len(seen)
        gain = 0.0
        for x, n in seen.items():
            shorter = chance(context[1:], x) if context else 1 / 256
            gain += n * math.log((n - 1 + kinds * shorter) / (total - 1 + kinds) / shorter)
        return (seen[symbol] + kinds * above) / (total + kinds) if gain >= suffix_tree.DIVERGENCE or not context else above

    rows = {r.doc_id: r.score for r in suffix_tree.score_texts(spark, documents(texts, tmp_path)).collect()}
    for i, pairs in enumerate(windows):
        assert math.isclose(rows[i], sum(math.log10(chance(*x)) for x in pairs), rel_tol=1e-5)


def test_held_out_languages(spark, documents, tmp_path):
    rng = random.Random(6)
    letters = {"aa": "abcdefg", "bb": "efghijk", "cc": "абвгдеж"}
    rows = [(i, sentence(rng, 40, letters[x]), x) for i, x in enumerate(rng.choices(list(letters), k=240))]
    docs = documents(rows, tmp_path)
    found = {r.doc_id: r for r in language.identify(docs, docs.where("doc_id % 4 > 0")).collect()}
    right = [found[i].lang_pred == x for i, _, x in rows if i % 4 == 0]
    assert np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())
    none = language.identify(documents([None, "", "123 !?"], tmp_path), docs).collect()
    assert {r.lang_pred for r in none} == {"und"}


def test_marginals_equal_those_of_all_tag_sequences():
    rng = np.random.default_rng(7)
    weight = np.array([[0.0, 2.0, 0.0, 1.0], [3.0, 0.0, 0.0, 0.0]])
    length = np.array([4, 2])
    emission, transition = rng.normal(size=4), rng.normal(size=(2, 2))
    found, _ = toxicity.marginals(weight, length, emission, transition)
    local = toxicity.features(weight) @ emission
    for i, n in enumerate(length):
        chance, total = np.zeros(4), 0.0
        for tags in product((0, 1), repeat=int(n)):
            p = math.exp(sum(local[i, t] * y for t, y in enumerate(tags)) + sum(transition[a, b] for a, b in zip(tags, tags[1:], strict=False)))
            total += p
            chance[:n] += p * np.array(tags)
        assert np.allclose(found[i], chance / total)


def test_toxic_words_are_learned_and_located(spark, documents, tmp_path):
    """The offensive words are made up for the test."""
    rng = random.Random(8)
    bad = ["grobnik", "snarfle", "vexwort"]
    rows, toxic = [], []
    for i in range(400):
        sentences = [f"é {sentence(rng, 8)}" for _ in range(6)]
        toxic.append(int(rng.random() < 0.3))
        if toxic[-1]:
            for k in rng.sample(range(6), 3):
                sentences[k] = f"é {sentence(rng, 3)} {rng.choice(bad)} {sentence(rng, 3)}"
        rows.append(". ".join(sentences))
    docs = documents(rows, tmp_path)
    labels = spark.createDataFrame([(i, 0, t) for i, t in enumerate(toxic) if i % 4], "doc_id bigint, quality int, toxic int")
    field = toxicity.train(docs, labels)
    found = {r.doc_id: r for r in toxicity.score_documents(docs, field).collect()}
    assert np.mean([(found[i].score >= 0.3) == toxic[i] for i in range(0, 400, 4)]) > 0.95
    marked = {rows[i][s.start : s.end] for i, r in found.items() for s in r.spans}
    assert marked == set(bad)
    kept = {r.doc_id for r in toxicity.without_toxic(docs, field).collect()}
    assert kept == {i for i, r in found.items() if r.score < 0.3}


def test_toxic_words_late_in_long_sentences(spark, documents, tmp_path):
    """The offensive word is made up for the test."""
    rng = random.Random(13)
    toxic = [int(i % 5 == 0) for i in range(150)]
    rows = [f"{sentence(rng, 45)} {'grobnik' if t else 'garden'} {sentence(rng, 3)}" for t in toxic]
    docs = documents(rows, tmp_path)
    field = toxicity.train(docs, spark.createDataFrame([(i, 0, t) for i, t in enumerate(toxic)], "doc_id bigint, quality int, toxic int"))
    found = {r.doc_id: {rows[r.doc_id][s.start : s.end] for s in r.spans} for r in toxicity.score_documents(docs, field).collect()}
    assert found == {i: {"grobnik"} if t else set() for i, t in enumerate(toxic)}


PAGE = """<!doctype html><html><head><title>T</title><style>p {{}}</style></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<{tag}><h1>A &amp; B</h1><p>First   part of the
 text, which says a good deal about the matter.</p><script>var x = "<p>no</p>";</script>
<p>Second part &#233;t <b>bold</b> words, which go on for a while as well.</p></{end}>
<div class="comments"><p>Nice one!</p></div><footer><p>Copyright, all rights reserved</p></footer></body></html>"""
TEXT = (
    "A & B\nFirst part of the text, which says a good deal about the matter.\n"
    "Second part ét bold words, which go on for a while as well."
)


def test_main_text_without_surroundings(spark):
    rows = [
        (1, "u", PAGE.format(tag="article", end="article")), (2, None, PAGE.format(tag='div class="content"', end="div")),
        (3, "u", None), (4, "u", ""), (None, "u", "<nav><a href=x>Menu</a></nav>"), (6, "u", "<p" * 1000 + "<div>" * 5000),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in page_text.main_text(pages, page_text.learn(pages)).collect()}
    assert found[1] == found[2] == TEXT
    assert found[3] == found[4] == found[None] == ""
    empty = pages.limit(0)
    assert page_text.main_text(empty, page_text.learn(empty)).count() == 0
