"""Documents packed into written blocks, so that whole groups of texts can be matched by one key.

Operators that must look something up for every word or passage of a text send
each distinct question of a block once, not once for each document, and get the
answers back by block. Blocks are written to the shared folder: a lost task that
runs again finds the same blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text import documents, utf8, whole_keys
from tallyframe.session import fresh_folder

SCHEMA = "block bigint, length bigint, ids binary, sizes binary, body binary"
# Text whose questions make up one pool.
POOL_BYTES = 4 << 20


@dataclass
class Block:
    """Documents of one block: their ids (null flags apart), UTF-8 bytes and where each starts."""

    key: int
    ids: pa.Array
    data: np.ndarray
    offsets: np.ndarray


def pack(spark: SparkSession, docs: DataFrame, block_bytes: int) -> DataFrame:
    """One row for each block of about ``block_bytes`` of text, in the order of ``doc_id`` inside."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        key = task.partitionId() << 32
        held: list[pa.RecordBatch] = []
        size = 0

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).sort_by([("doc_id", "ascending")]).combine_chunks()
            ids = table["doc_id"].combine_chunks() if table["doc_id"].num_chunks != 1 else table["doc_id"].chunk(0)
            text = table["text"].combine_chunks() if table["text"].num_chunks != 1 else table["text"].chunk(0)
            data, offsets = utf8(text)
            known = ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = np.stack([ids.fill_null(0).to_numpy(), known])
            row = [numbers.tobytes(), np.diff(offsets).tobytes(), pa.compress(data.tobytes(), "zstd", asbytes=True)]
            parts = [pa.array([key]), pa.array([len(data)]), *[pa.array([x], pa.binary()) for x in row]]
            return pa.record_batch(parts, ["block", "length", "ids", "sizes", "body"])

        for batch in batches:
            start = 0
            sizes = pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            while start < batch.num_rows:
                before = int(ends[start - 1]) if start else 0
                stop = min(batch.num_rows, int(np.searchsorted(ends, before + block_bytes - size)) + 1)
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1]) - before
                start = stop
                if size >= block_bytes:
                    yield packed()
                    held, size, key = [], 0, key + 1
        if held:
            yield packed()

    folder = fresh_folder(spark, "blocks")
    documents(docs).mapInArrow(run, SCHEMA).write.parquet(folder)
    return spark.read.parquet(folder)


def unpack(batch: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    batch = batch.select(["block", "ids", "sizes", "body"])
    for i in range(batch.num_rows):
        (row,) = batch.slice(i, 1).to_pylist()
        numbers = np.frombuffer(row["ids"], np.int64).reshape(2, -1)
        sizes = np.frombuffer(row["sizes"], np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer(pa.decompress(row["body"], int(offsets[-1]), "zstd"), np.uint8)
        yield Block(row["block"], pa.array(numbers[0], mask=numbers[1] == 0), data, offsets)


def totals(questions: DataFrame, least: int = 1) -> DataFrame:
    """Answer each row ``(key, block, n)`` with the sum of ``n`` over all blocks, where it is ``least`` or more.

    A key has one row for each block that asks about it. ``new`` marks one row of each key.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches):
            key, first, which = np.unique(rows["key"].to_numpy(), return_index=True, return_inverse=True)
            total = np.bincount(which, rows["n"].to_numpy(), len(key)).astype(np.int64)[which]
            new = np.zeros(rows.num_rows, bool)
            new[first] = True
            made = pa.table({"key": rows["key"], "block": rows["block"], "n": pa.array(total), "new": pa.array(new)})
            yield from made.filter(pa.array(total >= least)).to_batches()

    sorted_rows = questions.select("key", "block", "n").repartition("key").sortWithinPartitions("key")
    return sorted_rows.mapInArrow(answer, "key bigint, block bigint, n bigint, new boolean")


def pools(blocks: DataFrame) -> int:
    """Into how many pools the questions of all blocks are dealt, so that each fits in a task."""
    return max(1, -(-(blocks.agg(F.sum("length")).first()[0] or 0) // POOL_BYTES))


def ask(block: int, keys: np.ndarray, n: np.ndarray, count: int) -> pa.RecordBatch:
    """Questions of a block about distinct, ascending hashes: one row for each of ``count`` pools it has keys in."""
    pool = ((keys >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
    cuts = np.append(np.flatnonzero(np.diff(pool, prepend=-1)), len(pool))
    packed = [binary(keys, cuts), binary(n.astype(np.uint32), cuts)]
    return pa.record_batch([pa.array(pool[cuts[:-1]]), pa.array(np.full(len(cuts) - 1, block)), *packed], ["pool", "block", "keys", "n"])


def pooled_totals(questions: DataFrame) -> DataFrame:
    """Answer the rows of :func:`ask` with the sums of ``n`` over all blocks, in the order of their keys.

    ``total`` and ``kinds`` are the sum and the number of the pool's odd keys with a
    sum above zero; they stand in one row of each pool and are zero in the others.
    """

    def answer(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        sizes = pc.binary_length(rows["keys"]).to_numpy().astype(np.int64) // 8
        key, which = np.unique(np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint64), return_inverse=True)
        n = np.frombuffer(b"".join(rows["n"].to_pylist()), np.uint32)
        total = np.bincount(which, n, len(key)).astype(np.int64)
        odd = total[key % np.uint64(2) == 1]
        once = np.zeros((2, rows.num_rows), np.int64)
        once[:, 0] = odd.sum(), np.count_nonzero(odd)
        made = binary(total[which], np.append(0, np.cumsum(sizes)))
        return pa.table({"pool": rows["pool"], "block": rows["block"], "n": made, "total": once[0], "kinds": once[1]})

    return questions.groupBy("pool").applyInArrow(answer, "pool bigint, block bigint, n binary, total bigint, kinds bigint")


def answers(rows: pa.Table, kind: type = np.int64) -> np.ndarray:
    """All answers for one block, in the ascending order of its keys."""
    return np.frombuffer(b"".join(rows.sort_by("pool")["n"].to_pylist()), kind)


def binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The values between each two cuts as one binary value."""
    ends = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(values))])
