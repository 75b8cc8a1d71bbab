"""Small document tables for the text operators, odd rows included."""

from __future__ import annotations

import random

import pytest
from made_texts import sentence

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Makes a stored documents table from texts or (id, text, lang) rows."""

    def make(rows, tmp_path):
        full = [
            (i, r, None, None, None) if r is None or isinstance(r, str) else (r[0], r[1], r[2], "web", len(r[1] or ""))
            for i, r in enumerate(rows)
        ]
        folder = str(tmp_path / f"documents-{random.random()}")
        spark.createDataFrame(full, DOCUMENT).repartition(3).write.parquet(folder)
        return spark.read.parquet(folder)

    return make


@pytest.fixture
def odd_documents(spark, tmp_path):
    """Null ids and texts, empty and long texts, repeated rows, and columns named like the operators' own."""
    rng = random.Random(3)
    long = sentence(rng, 40_000)
    texts = [
        (1, None), (2, ""), (3, " \t\n "), (4, "a"), (4, "a"), (None, "no id here"), (None, None),
        (5, long), (6, long), (7, "é漢字 🙂 " * 30), (8, "x" * 50_000), (9, "\x00 ▁ ́"), (10, "1" * 30 + "a" * 30),
    ]
    clashing = "fingerprint string, score string, block int, spans int, row int, component_id int, fold int, `key` int"
    rows = [(i, t, None, None, None, "f", "s", 1, 2, 3, 4, 5, 6) for i, t in texts]
    folder = str(tmp_path / "odd")
    spark.createDataFrame(rows, f"{DOCUMENT}, {clashing}").repartition(2).write.parquet(folder)
    return spark.read.parquet(folder)
