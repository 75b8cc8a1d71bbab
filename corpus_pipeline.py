"""Corpus preparation: raw documents to token ids, in five stored stages.

Each stage takes (spark, docs, tables_dir). All but the last return the columns
of ``docs`` and keep every row they do not reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm import decontamination, pieces, secret_scan, simhash, toxicity
from tallyframe.session import fresh_folder
from tallyframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, does not reject."""
    labels = read_table(spark, tables_dir, "labels")
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secret_scan.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode(docs, pieces.model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written and read again before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        folder = fresh_folder(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
