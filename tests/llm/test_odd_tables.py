"""Every operator and pipeline stage on odd rows and on empty tables."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

from tallyframe.llm import decontamination, language, minhash, pieces, secret_scan, simhash, suffix_dedup, suffix_tree, toxicity

LABELS = [(4, 1, 0), (5, None, 1), (None, 1, 1), (7, 0, None), (7, 0, 0)]
ITEMS = [(1, None), (2, ""), (None, "some words of an item that has no id at all"), (3, "x" * 5000)]

OPERATORS = {
    "language model": lambda spark, docs, labels, items: suffix_tree.score_texts(spark, docs),
    "secrets": lambda spark, docs, labels, items: secret_scan.find_secrets(docs),
    "pieces": lambda spark, docs, labels, items: pieces.encode(docs, pieces.model_path()),
    "minhash": lambda spark, docs, labels, items: minhash.edited_fingerprints(spark, docs),
    "toxicity": lambda spark, docs, labels, items: toxicity.score_documents(docs, toxicity.train(docs, labels)),
    "simhash": lambda spark, docs, labels, items: simhash.near_duplicates(spark, docs),
    "repeats": lambda spark, docs, labels, items: suffix_dedup.remove_repeats(spark, docs),
    "language": lambda spark, docs, labels, items: language.identify(docs, docs),
}


def tables(spark, docs, empty):
    labels = spark.createDataFrame([] if empty else LABELS, "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([] if empty else ITEMS, "item_id bigint, text string")
    if empty:
        folder = docs.inputFiles()[0].rsplit("/", 1)[0] + "-empty"
        docs.limit(0).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs, labels, items


@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_every_row(spark, odd_documents, name, empty):
    docs, labels, items = tables(spark, odd_documents, empty)
    found = [r.doc_id for r in OPERATORS[name](spark, docs, labels, items).collect()]
    assert sorted(found, key=str) == sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str)


@pytest.mark.parametrize("empty", [False, True])
def test_nothing_overlaps_odd_items(spark, odd_documents, empty):
    docs, _, items = tables(spark, odd_documents, empty)
    assert decontamination.contaminated(docs, items).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_all_columns(spark, odd_documents, tmp_path, empty):
    docs, labels, items = tables(spark, odd_documents, empty)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert out.count() <= docs.count()
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "pieces", "lossless"]
