"""SimHash near-duplicates: fingerprints of word shingles linked within a bit distance by BK-trees.

Equal fingerprints are folded together first, so a group of copies, however
large, is one fingerprint. The distinct fingerprints are dealt into shards such
that any two within the distance share a shard: the 64 bits are cut into
``distance + spare`` blocks, and at least ``spare`` blocks of a close pair are
equal. Each shard is one BK-tree, whose children are keyed by their Hamming
distance to the parent; a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text import LOWER, SPACE, documents, map_slices, runs, utf8, whole_keys
from tallyframe.operators.graph import connected_components
from tallyframe.session import fresh_folder
from tallyframe.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 128


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint is a signed 64-bit number.

    A-Z are lower-cased; words end at ASCII white space; each run of ``words``
    words (or the whole sequence, if shorter) votes with its XXH64, seed 42. A
    bit is set if over half the votes set it. Texts without words get zero.
    """

    def one_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8(batch.column("text"))
        data = LOWER[data]
        starts, ends = runs(~SPACE[data], offsets)
        # The words again with one space between them, so that a shingle is one span of bytes.
        lengths = ends - starts
        new_ends = np.cumsum(lengths + 1) - 1
        new_starts = new_ends - lengths
        keep = np.repeat(starts - new_starts, lengths + 1) + np.arange(int((lengths + 1).sum()))
        joined = data[np.minimum(keep, max(0, len(data) - 1))] if len(starts) else data[:0]
        joined[new_ends] = 32
        cuts = np.searchsorted(starts, offsets)
        body, out = joined.tobytes(), np.zeros(batch.num_rows, np.uint64)
        digest = xxhash.xxh64_intdigest
        for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
            if a == b:
                continue
            n = max(1, b - a - words + 1)
            firsts, lasts = new_starts[a : a + n].tolist(), new_ends[b - n : b].tolist()
            votes = np.array([digest(body[s:e], 42) for s, e in zip(firsts, lasts, strict=True)], np.uint64)
            out[i] = majority(votes)
        return pa.record_batch([batch.column("doc_id"), pa.array(out.view(np.int64))], ["doc_id", "fingerprint"])

    return map_slices(documents(docs), one_slice, "doc_id bigint, fingerprint bigint")


def majority(votes: np.ndarray) -> int:
    """The 64-bit number whose bits are those set in over half the votes."""
    count = np.zeros(64, np.int64)
    for i in range(0, len(votes), 1 << 16):
        part = votes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(votes), bitorder="little").view("<u8")[0])


class BKTrees:
    """One tree for each shard; children are keyed by their Hamming distance to the parent.

    ``shards`` says which (consecutive) rows belong together. All trees are
    built and searched at once, level by level: each round moves every waiting
    fingerprint one edge down, or follows, for every search, the edges whose
    distance differs from the search's own by at most the radius.
    """

    def __init__(self, values: np.ndarray, shards: np.ndarray) -> None:
        first = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1]]))
        self.values, self.roots = values, np.repeat(first, np.diff(np.append(first, len(values))))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = np.flatnonzero(self.roots != np.arange(len(values)))
        parent = self.roots[waiting]
        while len(waiting):
            edge = parent * 65 + np.bitwise_count(values[waiting] ^ values[parent])
            edges, first, which = np.unique(edge, return_index=True, return_inverse=True)
            self.levels.append((edges, waiting[first]))
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            parent, waiting = waiting[first][which][rest], waiting[rest]

    def links(self, radius: int, searches: int = 1 << 14) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows (search, found) within the radius, a block of searches at a time."""
        for start in range(0, len(self.values), searches):
            who = np.arange(start, min(start + searches, len(self.values)))
            node = self.roots[who]
            for edges, children in [*self.levels, (np.zeros(0, np.int64), np.zeros(0, np.int64))]:
                distance = np.bitwise_count(self.values[who] ^ self.values[node]).astype(np.int64)
                near = (distance <= radius) & (node < who)
                if near.any():
                    yield who[near], node[near]
                low = np.searchsorted(edges, node * 65 + np.maximum(distance - radius, 0))
                high = np.searchsorted(edges, node * 65 + np.minimum(distance + radius, 64), "right")
                many = high - low
                who = np.repeat(who, many)
                at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(who))
                node = children[at]
                if not len(node):
                    break


def forest(values: np.ndarray, shards: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked fingerprint and the one that stands for its group inside the shard."""
    label = np.arange(len(values))

    def root(x: np.ndarray) -> np.ndarray:
        while not np.array_equal(up := label[x], x):
            x = up
        return x

    for a, b in BKTrees(values, shards).links(radius):
        while len(a):
            a, b = root(a), root(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
    top = root(np.arange(len(values)))
    linked = np.flatnonzero(top != np.arange(len(values)))
    return values[linked], values[top[linked]]


def shard_keys(distance: int, spare: int) -> list[int]:
    """Bit masks such that two numbers within ``distance`` bits agree under at least one."""
    cuts = np.linspace(0, 64, distance + spare + 1).astype(int)
    blocks = [sum(1 << b for b in range(x, y)) for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
    return [sum(c) for c in combinations(blocks, spare)]


def fingerprint_links(prints: DataFrame, distinct: int, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(a, b)`` links that join all distinct fingerprints within ``distance`` bits into groups.

    ``distinct`` is their number: the more there are, the longer the shard keys,
    so that shards of unrelated fingerprints keep about the same size.
    """
    spare = 1
    while spare < 6 and distinct / 2.0 ** (64 * spare // (distance + spare)) > SHARD_SIZE:
        spare += 1
    masks = shard_keys(distance, spare)
    keys = F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("bits"))
        for i, m in enumerate(masks)
    ])
    dealt = (
        prints.select("fingerprint", F.explode(keys).alias("shard"))
        .select(F.xxhash64("shard.mask", "shard.bits").alias("shard"), "fingerprint")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches):
            a, b = forest(rows["fingerprint"].to_numpy().view(np.uint64), rows["shard"].to_numpy(), distance)
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.mapInArrow(search, "a bigint, b bigint").distinct()


def near_duplicates(
    spark: SparkSession, docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits, the row's own included. Rows with a null id
    take part with that null; a group of nothing but nulls has a null id. Empty
    and null texts have fingerprint zero, linked like any other.
    """
    folder = fresh_folder(spark, "simhash")
    fingerprints(docs, words).write.parquet(folder)
    rows = spark.read.parquet(folder)
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = fingerprint_links(prints.select("fingerprint"), prints.count(), distance).checkpoint()
    both = links.union(links.select("b", "a")).toDF("node", "neighbor")
    groups = connected_components(spark, both.select(F.col("node").alias("user_id")).distinct(), both).select(
        F.col("user_id").alias("fingerprint"), F.col("component_id").alias("group")
    )
    grouped = prints.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = grouped.join(smallest, "group").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row, with all its columns, of each group of near-duplicates in ``docs``.

    Rows are told apart by their place, so repeated and null ids do no harm;
    ``docs`` must be a stored table, which numbers its rows alike at each read.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    groups = near_duplicates(spark, numbered.select(F.col(row).alias("doc_id"), "text"), words, distance)
    first = groups.select(F.col("component_id").alias(row)).distinct()
    return numbered.join(first, row, "left_semi").drop(row)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hex digits."""
    found = near_duplicates(spark, read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
