"""Language identification by nearest centroid.

A text is its TF-IDF vector of letter pairs and triples, hashed to a fixed
width and normalised. Every language has several centroids, found by clustering
its training vectors, and a text gets the language of the centroid with the
highest cosine. A text farther from that centroid than any of its training
texts, with a margin, is marked as rejected and scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.text import LOWER, documents, fold, map_slices, slices, utf8
from tallyframe.sources.tables import read_table

WIDTH = 4096
CENTROIDS = 3
# Training texts per language that are clustered, chosen by a hash of their ids.
TEXTS_PER_LANGUAGE = 500
MARGIN = 1.25

# Letters as they are (A-Z in lower case), everything else as a space.
LETTERS = LOWER.copy()
LETTERS[[*range(0, 65), *range(91, 97), *range(123, 128)]] = 32


def counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed pair and triple of bytes occurs in each text."""
    data, offsets = utf8(texts)
    b = LETTERS[data].astype(np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * WIDTH, np.diff(offsets))
    out = np.zeros(len(texts) * WIDTH, np.float32)
    code = b
    for n in (2, 3):
        if len(b) >= n:
            code = code[:-1] << np.uint32(8) | b[n - 1 :]
            same = row[: len(code)] == row[n - 1 :]
            bucket = (code * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
            out += np.bincount((row[: len(code)] + bucket)[same], minlength=len(out)).astype(np.float32)
    return out.reshape(len(texts), WIDTH)


def vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    found = np.log1p(counts(texts)) * idf
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def cluster(found: np.ndarray, k: int = CENTROIDS, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart seeds: centroids, and each one's largest distance to a member."""
    picked = [int((found @ found.mean(axis=0)).argmax())]
    while len(picked) < min(k, len(found)):
        picked.append(int((found @ found[picked].T).max(axis=1).argmin()))
    centroids = found[picked]
    for _ in range(rounds):
        nearest = (found @ centroids.T).argmax(axis=1)
        sums = np.stack([found[nearest == i].sum(axis=0) for i in range(len(centroids))])
        centroids = sums[np.linalg.norm(sums, axis=1) > 0]
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    cosine = found @ centroids.T
    nearest = cosine.argmax(axis=1)
    reach = [1 - cosine[nearest == i, i].min(initial=1.0) for i in range(len(centroids))]
    return centroids, np.array(reach)


def train(docs: DataFrame) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """IDF weights, and the language, centroid and reach of every cluster, from texts with a ``lang``.

    IDF counts all texts; up to ``TEXTS_PER_LANGUAGE`` texts of each language are clustered.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text"
    )

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(WIDTH, np.int64), 0
        for batch in batches:
            for piece in slices(batch):
                for i in range(0, piece.num_rows, 1024):
                    part = piece.column("text").slice(i, 1024)
                    seen += (counts(part) > 0).sum(axis=0)
                    total += len(part)
        yield pa.record_batch([pa.array(np.arange(WIDTH + 1)), pa.array(np.append(seen, total))], ["bucket", "n"])

    seen = np.zeros(WIDTH + 1)
    for bucket, n in known.select("text").mapInArrow(frequencies, "bucket bigint, n bigint").groupBy("bucket").sum("n").collect():
        seen[bucket] = n
    idf = (np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1).astype(np.float32)

    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= TEXTS_PER_LANGUAGE
    )
    sample = known.join(F.broadcast(picked.select("lang", "doc_id").distinct()), ["lang", "doc_id"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(group.sort_values(["doc_id", "text"]).text)
        parts = [vectors(texts.slice(i, 256), idf) for i in range(0, len(texts), 256)]
        centroids, reach = cluster(np.concatenate(parts))
        return pd.DataFrame({"lang": group.lang.iloc[0], "centroid": centroids.tolist(), "reach": reach})

    made = sample.groupBy("lang").applyInPandas(fit, "lang string, centroid array<float>, reach double").orderBy("lang", "centroid").collect()
    return idf, [r.lang for r in made], np.array([r.centroid for r in made], np.float32), np.array([r.reach for r in made])


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(doc_id, lang_pred, score, rejected)`` for every row of ``docs``.

    Learns from ``text`` and ``lang`` of ``labelled``. ``lang_pred`` is one of
    its languages, or ``und`` for texts without a letter (null and empty ones
    too) and where there was nothing to learn from. ``score`` is the cosine.
    """
    idf, languages, centroids, reach = train(labelled)

    def one_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        lang, score = np.full(len(texts), "und", object), np.zeros(len(texts))
        rejected = np.zeros(len(texts), bool)
        for i in range(0, len(texts) if languages else 0, 1024):
            rows = slice(i, i + 1024)
            cosine = vectors(texts.slice(i, 1024), idf) @ centroids.T
            best, top = cosine.argmax(axis=1), cosine.max(axis=1)
            lang[rows] = np.where(letters[rows], np.array(languages, object)[best], "und")
            rejected[rows] = letters[rows] & (1 - top > MARGIN * reach[best])
            score[rows] = np.where(letters[rows] & ~rejected[rows], np.clip(top, 0, 1), 0)
        columns = [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)]
        return pa.record_batch(columns, ["doc_id", "lang_pred", "score", "rejected"])

    return map_slices(documents(docs), one_slice, "doc_id bigint, lang_pred string, score double, rejected boolean")


def identify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from four of five folds; the fifth is marked as held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs, docs.where(fold("doc_id", 5) != 0))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "rejected")
