"""Helpers shared by the text operators: Arrow text as bytes, word spans and span hashes.

Texts reach the workers as Arrow batches. A batch is cut into slices of a few
megabytes of UTF-8 (one longer text is a slice of its own), and each slice is
worked on as one byte array, so that no Python loop runs over characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

# Byte tables: white space that ends a word, and A-Z to a-z.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_MIXER = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, whatever other columns there are; a null text is empty."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def fold(doc_id: Column | str, folds: int) -> Column:
    """CRC32 of the id as text modulo ``folds``; a null id counts as empty text."""
    key = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % folds


def map_slices(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: StructType | str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``function`` to slices of the rows holding about ``slice_bytes`` of ``text`` each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, slice_bytes):
                made = function(piece)
                if made is not None:
                    yield made

    return df.mapInArrow(run, schema)


def map_rows(
    docs: DataFrame, function: Callable[[pa.RecordBatch], pa.Array], column: str | None = None, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Keep the rows for which ``function`` is true, or replace ``column`` by what it returns.

    All columns of ``docs`` pass through untouched, whatever their names.
    """

    def one_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = function(batch)
        if column is None:
            return batch.filter(made)
        at = batch.schema.get_field_index(column)
        return batch.set_column(at, batch.schema.field(at), made.cast(batch.schema.field(at).type))

    return map_slices(docs, one_slice, docs.schema, slice_bytes)


def slices(batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    if not batch.num_rows:
        return
    _, offsets = utf8(batch.column("text"))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text starts in it (with the end)."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    ends = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[ends[0] : ends[-1]] if body is not None else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true flags; a run never crosses from one text to the next."""
    n = len(inside)
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    before = np.empty(n, bool)
    before[:1], before[1:] = False, inside[:-1]
    starts = np.flatnonzero(inside & (~before | first[:n]))
    after = np.empty(n, bool)
    after[-1:], after[:-1] = False, inside[1:]
    return starts, np.flatnonzero(inside & (~after | first[1:])) + 1


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash, from which :func:`span_hash` has the hash of any span at once."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data))[: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans: equal bytes have equal hashes, wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix))[starts])


def window_hash(prefix: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on."""
    n = max(0, len(prefix) - length)
    return mix((prefix[length:] - prefix[:n]) * powers(_INVERSE, len(prefix))[:n])


def mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(_MIXER)
    h ^= h >> np.uint64(32)
    return h


def unmix(h: np.ndarray) -> np.ndarray:
    """The numbers that :func:`mix` turned into these."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(pow(_MIXER, -1, 2**64))
    h ^= h >> np.uint64(32)
    return h


def powers(base: int, n: int) -> np.ndarray:
    have = _powers[base]
    size = (n >> 16) + 1 << 16
    while len(have) < size:
        have = np.concatenate([have, have[: size - len(have)] * np.uint64(pow(base, len(have), 2**64))])
    _powers[base] = have
    return have


def per_text(values: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values whose (ascending) start lies in each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    cuts = np.searchsorted(starts, offsets)
    return total[cuts[1:]] - total[cuts[:-1]]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes of all spans, one after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, re-cut so that no key is split between two pieces."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if held and (cut or key[0] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        last = key[-1]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
