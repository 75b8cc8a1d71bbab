"""Spelling variants, token files and whitening against plain versions on small rows."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tallyframe.llm import spelling, token_files, whitening


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_near_words_equal_all_pairs(spark):
    """Made-up words over few letters, so that grams repeat inside a word and most pairs share some."""
    rng = random.Random(5)
    words = {"".join(rng.choice("abé漢") for _ in range(rng.randint(4, 7))) for _ in range(500)} | {"aaaa", "aaaaa", "aaaaaa"}
    counts = spark.createDataFrame([(w, 3) for w in sorted(words)], "word string, n bigint")
    found = sorted((r.word, r.near) for r in spelling.near_words(counts).collect())
    assert found == sorted((a, b) for a in words for b in words if edits(a, b) == 1)


def test_word_keys_are_never_broadcast(spark, tmp_path, capsys):
    # The table of words is small enough to broadcast, but that of their keys is many times larger.
    spark.createDataFrame([("letter", 9), ("leter", 3)], "word string, n bigint").write.parquet(str(tmp_path / "words"))
    spelling.near_words(spark.read.parquet(str(tmp_path / "words"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_forms_and_roots(spark):
    counts = [("colour", 100), ("color", 40), ("colr", 9), ("coolr", 3), ("colours", 60), ("lonely", 5), ("cloor", 7)]
    rows = {r.word: tuple(r)[1:] for r in spelling.group_variants(spark, spark.createDataFrame(counts, "word string, n bigint")).collect()}
    assert rows == {
        "colour": (None, "colour", 100, 2, None),
        "color": ("colour", "colour", 40, 2, 100),
        "colr": ("color", "colour", 9, 2, 40),
        "coolr": ("colr", "colour", 3, 1, 9),
        "colours": (None, "colours", 60, 1, None),
        "lonely": (None, "lonely", 5, 0, None),
        "cloor": (None, "cloor", 7, 0, None),
    }


def test_words_of_odd_documents(spark, odd_documents):
    places = spelling.word_places(odd_documents)
    assert places.where("doc_id = 7").distinct().collect()[0].word == "é"
    counted = {r.word: r.n for r in spelling.count_words(places, min_count=1).collect()}
    assert counted["x" * 50_000] == 1
    assert spelling.group_variants(spark, spelling.count_words(places)).count() == sum(n >= 3 for n in counted.values())
    assert spelling.group_variants(spark, spelling.count_words(places.limit(0))).count() == 0


@cache
def whole_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(token_files.vocabulary_path())


def encoded(text: str | None) -> list[int]:
    return [*whole_tokenizer().encode(text or "", add_special_tokens=False).ids, token_files.END_ID]


def test_token_files_round_trip(spark, odd_documents, tmp_path):
    files = token_files.write_sequences(odd_documents, str(tmp_path / "tokens"), token_files.vocabulary_path(), length=64)
    rows = token_files.read_sequences(files).collect()
    source = [(r.doc_id, r.text) for r in odd_documents.collect()]
    found = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert found == sorted((str(i), encoded(t)) for i, t in source)
    start = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == start
        start += len(r.ids) // 4
    ids = [r.doc_id for r in sorted(rows, key=lambda r: r.start)]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))


def test_sequences_are_views_of_equal_length(tmp_path):
    writer = token_files.SequenceWriter(str(tmp_path / "a.arrow"), 8, np.dtype(np.uint16))
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 30, 400)
    ids = rng.integers(0, 50_000, sizes.sum())
    for cut in (slice(0, 150), slice(150, 151), slice(151, 400)):
        before = int(sizes[: cut.start].sum())
        writer.add(list(range(400))[cut], ids[before : before + int(sizes[cut].sum())], sizes[cut])
    writer.close()
    made = token_files.SequenceFile(str(tmp_path / "a.arrow"))
    assert len(made) == -(-len(ids) // 8)
    for i in (0, 63, 64, 65, len(made) - 1):
        tokens, mask, ends = made[i]
        assert len(tokens) == len(mask) == len(ends) == 8
        assert not tokens.flags.owndata
        assert tokens[: mask.true_count].tolist() == ids[i * 8 : i * 8 + 8].tolist()
        stops = np.flatnonzero(ends.to_numpy(zero_copy_only=False)) + i * 8 + 1
        assert set(stops.tolist()) == set(np.cumsum(sizes).tolist()) & set(range(i * 8 + 1, i * 8 + 9))
    assert [d for d, _ in made.documents()] == list(range(400))
    with pytest.raises(IndexError):
        made[len(made)]


def test_words_alone_have_the_ids_of_whole_texts():
    rng = random.Random(1)
    bits = ["word", "Word", " ", "  ", "\t", "\n", "é", "e\u0301", "\u0301", "don't", "42", "漢字", "<|endoftext|>", "'s", "\u00a0", "\x0b", "ΟΔΟΣ", "!!"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 60))) for _ in range(300)] + ["", " ", None]
    with open(token_files.vocabulary_path(), encoding="utf-8") as stream:
        encode = token_files.Encoder(stream.read())
    ids, sizes = encode(pa.array(texts), token_files.END_ID)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [encoded(t) for t in texts]


def test_pieces_alone_have_the_ids_of_whole_texts(monkeypatch):
    """Made-up texts of signs beside which a cut or a small letter could change the ids."""
    rng = random.Random(2)
    bits = [*"aHTsZ59',.|<>_!\"", "'S", "'re", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "endoftext", " ", "\x00", "\x1c", "\x85"]
    bits += [*"éÉ×÷ßÿжЖ漢٣²İ\u00a0\u2003\u0301\u0331\u0338\u212a", "\U0001f600", "h\u0331", "H\u0331", "=\u0338", "T\u0308"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 12))) for _ in range(20_000)]
    with open(token_files.vocabulary_path(), encoding="utf-8") as stream:
        vocabulary = stream.read()
    encode, tokenizer = token_files.Encoder(vocabulary), Tokenizer.from_str(vocabulary)
    monkeypatch.setattr(token_files, "KNOWN_BYTES", 1_000)  # each part of the texts starts anew
    found = []
    for start in range(0, len(texts), 5_000):
        ids, sizes = encode(pa.array(texts[start : start + 5_000]), token_files.END_ID)
        found += [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
    want = [[*x.ids, token_files.END_ID] for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, x, y in zip(texts, found, want, strict=True) if x != y] == []


def test_words_stay_whole_for_other_tokenizers():
    """This made-up vocabulary has tokens of letters and signs together."""
    model = models.BPE({"a": 0, ",": 1, "a,": 2, "A": 3}, [("a", ",")])
    tokenizer = Tokenizer(model)
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.NFC(), pre_tokenizers.WhitespaceSplit()
    ids, sizes = token_files.Encoder(tokenizer.to_str())(pa.array(["a, a", "A,"]), 9)
    assert (ids.tolist(), sizes.tolist()) == ([2, 0, 9, 3, 1, 9], [3, 3])


def test_each_piece_is_given_to_the_tokenizer_once():
    with open(token_files.vocabulary_path(), encoding="utf-8") as stream:
        encode = token_files.Encoder(stream.read())
    given = []

    class Listening:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode(self, pieces, **options):
            given.extend(pieces)
            return self.tokenizer.encode(pieces, **options)

    encode.tokenizer = Listening(encode.tokenizer)
    for texts in (["Word word, (word)", "word's élan, 42 24"], ["élan. Word!", "word 4242"]):
        ids, sizes = encode(pa.array(texts), token_files.END_ID)
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [encoded(t) for t in texts]
    assert sorted(given) == sorted(["word", ",", "(", ")", "'s", "élan", "4", "2", ".", "!"])


def test_no_files_for_no_documents(spark, odd_documents, tmp_path):
    files = token_files.write_sequences(odd_documents.limit(0), str(tmp_path / "tokens"), token_files.vocabulary_path())
    assert token_files.read_sequences(files).count() == 0
    listed = pafs.LocalFileSystem().get_file_info(pafs.FileSelector(str(tmp_path / "tokens")))
    assert not [f for f in listed if f.path.endswith(".arrow")]


def whitened(spark, vectors, components=4):
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, whitened string")
    return whitening.whiten(spark, table, components).toPandas().sort_values(["vec_id", "component"])


def test_whitening_equals_an_eigen_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(120, 7)) * [3, 1, 1, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    odd = [None, [], [1.0] * 3, [float("nan")] + [0.0] * 6, [float("inf")] + [0.0] * 6, [None] + [0.0] * 6]
    found = whitened(spark, [*vectors.tolist(), *vectors[:40].tolist(), *odd])
    assert len(found) == 160 * 4
    x = np.floor(vectors.astype(float) * 256)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    made = found.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(made[:120]), np.abs(want), atol=1e-9)
    assert np.array_equal(made[:40], made[120:])
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum())
    assert found.identity_error.max() < 1e-9
    assert (found.n == 120).all()
    assert found.deviation.to_numpy().reshape(-1, 4)[:120, 0].tolist() == ((120 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_repeated_and_missing_variance(spark):
    """Corners of a square have two equal eigenvalues; the third entry never varies."""
    found = whitened(spark, [[a, b, 0.5] for a in (0.0, 1.0) for b in (0.0, 1.0)])
    made = found.whitened.to_numpy().reshape(-1, 3)
    assert np.allclose(made[:, :2].T @ made[:, :2] / 4, np.eye(2))
    assert np.isnan(made[:, 2]).all()
    assert found.explained[:3].tolist() == [0.5, 0.5, 0.0]
    single = whitened(spark, [[1.0, 2.0]])
    assert single.whitened.isna().all()
    assert whitened(spark, [None]).empty


def test_characteristic_polynomial_and_its_roots(spark):
    scatter = np.array([[4, 2, 0], [2, 5, 0], [0, 0, 7]], object) * 10**20
    assert whitening.characteristic(spark, scatter) == [-112 * 10**60, 79 * 10**40, -16 * 10**20, 1]
    assert whitening.largest_roots([0, 0, 9, -6, 1], 4, 8) == [3 << 8, 3 << 8, 0, 0]
    assert [x / 2**64 for x in whitening.largest_roots([-2 + 3, -4, 1], 2, 64)] == [2 + 3**0.5, pytest.approx(2 - 3**0.5)]
