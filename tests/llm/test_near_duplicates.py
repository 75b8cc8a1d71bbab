"""SimHash groups, MinHash fingerprints and repeated passages against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from made_texts import sentence

from tallyframe.llm import minhash, simhash, suffix_dedup
from tallyframe.llm.blocks import Block
from tallyframe.llm.text import spread


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_those_of_all_pairs(spark, documents, tmp_path):
    rng = random.Random(1)
    texts = [None, "", "one two", "One  TWO"]
    for _ in range(25):
        words = sentence(rng, 120).split()
        texts.append(" ".join(words))
        for _ in range(4):
            words[rng.randrange(120)] = "changed"
            texts.append(" ".join(words))
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert len(set(group)) < len(texts) - 20
    found = simhash.near_duplicates(spark, documents(texts, tmp_path), 4, 4).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == list(
        zip(range(len(texts)), prints, group, strict=True)
    )
    kept = simhash.without_near_duplicates(spark, documents(texts, tmp_path)).collect()
    assert sorted(group[r.doc_id] for r in kept) == sorted(set(group))


def test_fingerprints_estimate_shared_shingles(spark, documents, tmp_path):
    rng = random.Random(2)
    texts = [sentence(rng, 300) for _ in range(12)] + ["", None, "one", "one"]
    texts.append(texts[0])
    rows = sorted(minhash.edited_fingerprints(spark, documents(texts, tmp_path)).collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(texts)

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    whole = [t or "" for t in texts]
    for i, row in enumerate(rows):
        text, after = whole[i], whole[(i + 1) % len(whole)]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if len(text) > 100:
            a, b = shingles(text), shingles(edited)
            assert abs(row.near_edited - len(a & b) / len(a | b)) < 0.2
            assert 0 <= row.near_next <= 0.1 or after == text
    assert rows[0].fingerprint == rows[-1].fingerprint
    assert rows[14].fingerprint == rows[15].fingerprint != rows[0].fingerprint


def test_repeated_bytes_equal_those_of_a_dictionary(spark, documents, tmp_path):
    rng = random.Random(4)
    passages = [sentence(rng, 30, "abé漢") for _ in range(4)]
    texts = [None, "", "ab" * 300, "x" * 99, "x" * 100, "x" * 101]
    for _ in range(40):
        parts = [sentence(rng, rng.randint(0, 40)), rng.choice(passages), sentence(rng, 5), rng.choice(passages)[rng.randint(0, 30) :]]
        texts.append(" ".join(rng.sample(parts, rng.randint(1, 4))))
    texts += texts[10:14]
    seen, want = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            piece = data[at : at + 100]
            if piece in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        want.append((i, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    found = suffix_dedup.remove_repeats(spark, documents(texts, tmp_path)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == want


def test_a_common_line_fills_no_bucket(spark, documents, tmp_path):
    rng = random.Random(12)
    line = sentence(rng, 30)[:60]
    texts = [f"{sentence(rng, 30)} {line} {sentence(rng, 30)}" for _ in range(60)]
    texts += texts[:5]
    data = [x.encode() for x in texts]
    offsets = np.cumsum([0, *map(len, data)])
    block = Block(0, pa.array(range(len(texts))), np.frombuffer(b"".join(data), np.uint8), offsets)
    first, stop, key = suffix_dedup.segments(block)
    assert np.unique(key, return_counts=True)[1].max() > 30
    starts, cuts = spread(first, stop - first), np.append(0, np.cumsum(stop - first))
    a, b, bucket = suffix_dedup.deal(block, starts, np.ones(len(starts), bool), cuts, key, np.ones(len(key), bool))
    strings = [bytes(block.data[x : x + 100]) for x in starts[a].tolist()]
    assert len(a) == len(starts) and (b - a == 1).all()
    assert len(set(strings)) == len(set(bucket.tolist())) == len(set(zip(strings, bucket.tolist(), strict=True)))
    docs = documents(texts, tmp_path)
    usual, dealt = (sorted(map(tuple, suffix_dedup.remove_repeats(spark, docs, largest=n).collect())) for n in (1 << 15, 2))
    assert usual == dealt and sum(r[2] for r in usual) == sum(map(len, data[:5]))
