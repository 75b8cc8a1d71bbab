"""Removal of repeated passages by hashes of fixed-length strings.

Every byte that belongs to a string of ``LENGTH`` bytes which also starts
earlier in the corpus is removed. The strings are dealt into buckets so that
equal strings meet: a string's bucket is its smallest hashed substring of
``ANCHOR`` bytes, which neighbouring strings mostly share, so a bucket gets
short runs of text instead of single suffixes. Buckets asked for only once hold
nothing repeated and are never sent. A line common to very many texts would fill
one bucket: its strings are dealt further, each by a hash of all its bytes.

Inside a bucket's text, strings are grouped by a hash of their first and last
bytes. Those that agree there are told apart by numbered hashes of their middle,
kept for the positions of a difference cover: for any two positions, some small
step leads from both to covered ones. Nothing is put in text order, as only
equality matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.blocks import Block, pack, totals, unpack
from tallyframe.llm.text import mix, prefix_hash, runs, span_hash, spread, whole_keys, window_hash
from tallyframe.session import fresh_folder
from tallyframe.sources.tables import read_table

LENGTH = 100
ANCHOR = 32
BLOCK_BYTES = 1 << 20
PART = 1 << 20
# Runs of strings that a bucket may get; about six megabytes of text.
LARGEST_BUCKET = 1 << 15

# Every difference modulo 31 is one of two members of this set.
PERIOD, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
SLOT = np.full(PERIOD, -1)
SLOT[COVER] = np.arange(len(COVER))
# STEP[a, b]: the way from positions a and b (modulo the period) to covered positions at once.
STEP = np.array([
    [next(k for k in range(PERIOD) if SLOT[(a + k) % PERIOD] >= 0 and SLOT[(b + k) % PERIOD] >= 0) for b in range(PERIOD)]
    for a in range(PERIOD)
])


def cover_ranks(prefix: np.ndarray, length: int) -> np.ndarray:
    """Number of the hash of the ``length`` bytes from every covered position; equal bytes have equal numbers."""
    n = len(prefix) - 1
    at = (np.arange(0, n + PERIOD, PERIOD)[:, None] + COVER).ravel()
    inside = np.flatnonzero(at + length <= n)
    ranks = np.full(len(at), -1, np.int64)
    ranks[inside] = np.unique(span_hash(prefix, at[inside], at[inside] + length), return_inverse=True)[1]
    return ranks


def repeated(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of the strings of ``length`` bytes at the (ascending) starts equal one at an earlier start."""
    out = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return out
    prefix = prefix_hash(data)
    ranks = cover_ranks(prefix, length - PERIOD)
    # A string is its first bytes, its last bytes, and a covered middle that overlaps both.
    ends = mix(span_hash(prefix, starts, starts + PERIOD) * np.uint64(0x9E3779B97F4A7C15) ^ span_hash(prefix, starts + length - PERIOD, starts + length))
    parts = 1 + len(starts) // PART
    part = (ends >> np.uint64(40)) % np.uint64(parts)
    for i in range(parts):
        own = np.flatnonzero(part == i) if parts > 1 else np.arange(len(starts))
        own = own[np.argsort(ends[own], kind="stable")]
        while len(own) > 1:
            new = np.concatenate([[True], ends[own[1:]] != ends[own[:-1]]])
            leader = own[np.flatnonzero(new)[np.cumsum(new) - 1]]
            own, leader = own[~new], leader[~new]
            p, q = starts[own], starts[leader]
            step = STEP[p % PERIOD, q % PERIOD]
            same = _rank(ranks, p + step) == _rank(ranks, q + step)
            out[own[same]] = True
            own = own[~same]
    return out


def _rank(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ranks[at // PERIOD * len(COVER) + SLOT[at % PERIOD]]


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, from running minima of two halves."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    onward = np.minimum.accumulate(table, axis=1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], onward[width - 1 : width - 1 + n])


def segments(block: Block, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts (first, one past the last) with a common anchor, and its hash."""
    hashes = window_hash(prefix_hash(block.data), ANCHOR)
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    place = np.arange(len(hashes), dtype=np.uint64)
    least = smallest_in_window(hashes >> bits << bits | place, length - ANCHOR + 1)
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Strings that would run into the next text are none.
    inside = np.zeros(len(anchor) + 1, np.int64)
    sizes = np.diff(block.offsets)
    long = sizes >= length
    np.add.at(inside, block.offsets[:-1][long], 1)
    np.add.at(inside, np.minimum(block.offsets[1:][long] - length + 1, len(anchor)), -1)
    valid = np.cumsum(inside)[:-1] > 0
    turn = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1])]) | ~valid | np.isin(np.arange(len(anchor)), block.offsets)) if len(anchor) else anchor
    first = turn[valid[turn]] if len(turn) else turn
    stop = np.append(turn, len(anchor))[np.searchsorted(turn, first) + 1] if len(first) else first
    return first, stop, hashes[anchor[first]]


def _binary(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[spread(starts, sizes)])])


def deal(
    block: Block, starts: np.ndarray, left: np.ndarray, cuts: np.ndarray, key: np.ndarray, crowded: np.ndarray, length: int = LENGTH
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the strings that are ``left`` (first, one past the last), and the bucket of each.

    ``cuts`` bound the runs that ``key`` and ``crowded`` belong to. Strings of a
    crowded key are runs of their own, in the bucket of their whole text.
    """
    owner = np.repeat(np.arange(len(key)), np.diff(cuts))
    a, b = runs(left, np.union1d(cuts, np.flatnonzero(crowded[owner])))
    bucket = key[owner[a]]
    alone = np.flatnonzero(crowded[owner[a]])
    if len(alone):
        at = starts[a[alone]]
        bucket[alone] = span_hash(prefix_hash(block.data), at, at + length)
    return a, b, bucket


RUNS = "key bigint, unknown boolean, doc_id bigint, block bigint, start bigint, stop bigint, text binary"


def _repeats(spark: SparkSession, blocks: DataFrame, length: int, largest: int) -> DataFrame:
    """``(block, start, stop)``: runs of string starts in a block's text that also start earlier."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in unpack(batch):
                key, n = np.unique(segments(block, length)[2], return_counts=True)
                columns = [key.view(np.int64), np.full(len(key), block.key), n]
                yield pa.record_batch([pa.array(x) for x in columns], ["key", "block", "n"])

    def send(left: pa.Table, right: pa.Table) -> pa.Table:
        # What repeats inside the block is settled here; of each string, only the first is sent on.
        made = []
        shared, size = right["key"].to_numpy().view(np.uint64), right["n"].to_numpy()
        order = np.argsort(shared)
        shared, size = shared[order], size[order]
        for block in unpack(left):
            first, stop, key = segments(block, length)
            at = np.minimum(np.searchsorted(shared, key), max(0, len(shared) - 1))
            known = shared[at] == key if len(shared) else np.zeros(len(key), bool)
            first, stop, key, crowded = first[known], stop[known], key[known], size[at[known]] > largest
            starts, owner = spread(first, stop - first), np.repeat(np.arange(len(first)), stop - first)
            again = repeated(block.data, starts, length)
            cuts = np.searchsorted(owner, np.arange(len(first) + 1))
            text = np.searchsorted(block.offsets, first, "right") - 1
            done = starts[again]
            gap = np.flatnonzero(np.diff(done) != 1)
            begin, n = np.append(done[:1], done[gap + 1]), len(gap) + (len(done) > 0)
            made.append(pa.table({
                "key": pa.nulls(n, pa.int64()), "unknown": pa.nulls(n, pa.bool_()), "doc_id": pa.nulls(n, pa.int64()),
                "block": np.full(n, block.key), "start": begin, "stop": np.append(done[gap], done[-1:]) + 1, "text": pa.nulls(n, pa.binary()),
            }))
            a, b, bucket = deal(block, starts, ~again, cuts, key, crowded, length)
            begin, many = starts[a], b - a
            ids = block.ids.take(pa.array(text[owner[a]]))
            made.append(pa.table({
                "key": bucket.view(np.int64), "unknown": ids.is_null(), "doc_id": ids,
                "block": np.full(len(a), block.key), "start": begin, "stop": begin + many, "text": _binary(block.data, begin, many + length - 1),
            }))
        return pa.concat_tables(made)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches):
            order = [(c, "ascending") for c in ("unknown", "doc_id", "block", "start")]
            rows = rows.sort_by(order).combine_chunks()
            start, stop = rows["start"].to_numpy(), rows["stop"].to_numpy()
            size = stop - start
            ends = np.cumsum(size + length - 1)
            data = np.frombuffer(b"".join(rows["text"].to_pylist()), np.uint8)
            again = repeated(data, spread(ends - size - length + 1, size), length)
            cuts = np.concatenate([[0], np.cumsum(size)])
            a, b = runs(again, cuts)
            row = np.searchsorted(cuts, a, "right") - 1
            begin = start[row] + a - cuts[row]
            columns = [rows["block"].to_numpy()[row], begin, begin + b - a]
            yield pa.record_batch([pa.array(x) for x in columns], ["block", "start", "stop"])

    shared = totals(blocks.mapInArrow(ask, "key bigint, block bigint, n bigint"), least=2).select("key", "block", "n")
    folder = fresh_folder(spark, "suffixes")
    blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(send, RUNS).write.parquet(folder)
    sent = spark.read.parquet(folder)
    buckets = sent.where(F.col("text").isNotNull()).repartition("key").sortWithinPartitions("key")
    found = buckets.mapInArrow(settle, "block bigint, start bigint, stop bigint")
    return found.union(sent.where(F.col("text").isNull()).select("block", "start", "stop"))


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH, largest: int = LARGEST_BUCKET) -> DataFrame:
    """What is left of every row's text without its repeated passages.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes joined. "Earlier" goes by ``doc_id``
    (null ids last, rows of one id in stored order), then by place in the text.
    Texts shorter than ``length`` bytes, null and empty ones keep everything.
    ``largest`` bounds how many runs of text share a bucket; it changes no result.
    """
    blocks = pack(spark, docs, BLOCK_BYTES)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        made = []
        for block in unpack(left):
            change = np.zeros(len(block.data) + 1, np.int64)
            np.add.at(change, right["start"].to_numpy(), 1)
            np.add.at(change, right["stop"].to_numpy() + length - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            total = np.concatenate([[0], np.cumsum(gone)])[block.offsets]
            spans = np.searchsorted(runs(gone, block.offsets)[0], block.offsets)
            kept = block.data[~gone]
            sizes = np.diff(block.offsets) - np.diff(total)
            made.append(pa.table({
                "doc_id": block.ids, "n_bytes": np.diff(block.offsets), "n_removed": np.diff(total),
                "n_spans": np.diff(spans), "kept": _binary(kept, np.cumsum(sizes) - sizes, sizes),
            }))
        return pa.concat_tables(made)

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    found = _repeats(spark, blocks, length, largest)
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(cut, schema)


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents: how much is removed, and a digest of what stays."""
    left = remove_repeats(spark, read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
