"""Benchmark decontamination by spaced seeds.

A seed looks at a fixed pattern of word positions and ignores those between, so
it still matches when ignored words were substituted. Seeds of the test items
are joined with those of the documents by hash. Around each hit, the words of
the item and of the document are compared along the same alignment, which gives
stretches with few substitutions. One long stretch is an overlap; shorter ones
are if they make up half the item together, so that words put in or left out
between them hide nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text import LOWER, documents, map_rows, map_slices, mix, prefix_hash, runs, span_hash, utf8
from tallyframe.sources.tables import read_table

MASKS = ("11011001011", "1110010100111", "11111111")
# Agreeing words that make a stretch, and those that make it an overlap whatever the item's length.
MIN_WORDS = 8
ENOUGH_WORDS = 13
# Share of the item that shorter stretches must span together.
COVERAGE = 0.5
BLOCK_BYTES = 16 << 20

# Letters, digits and all bytes of other scripts make words; the rest stands between them.
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z lower-cased), and where each text's words start in that list."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends = runs(WORD[data], offsets)
    return span_hash(prefix_hash(data), starts, ends), np.searchsorted(starts, offsets)


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the mask's positions from each word on."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.full(n, len(mask), np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mix(out)


class Items:
    """The test items' words, and their seeds in sorted order with a bit table before them."""

    def __init__(self, ids: pa.Array, texts: pa.Array) -> None:
        self.ids, (self.words, self.starts) = ids, word_hashes(texts)
        self.lengths = np.diff(self.starts)
        self.seeds = []
        for mask in MASKS:
            found = seeds(self.words, mask)
            at = np.arange(len(found))
            item = np.searchsorted(self.starts, at, "right") - 1
            inside = at + len(mask) <= self.starts[item + 1]
            found, at, item = found[inside], at[inside], item[inside]
            order = np.argsort(found, kind="stable")
            bits = np.zeros(1 << 22, bool)
            bits[found & np.uint64(len(bits) - 1)] = True
            self.seeds.append((mask, found[order], item[order], at[order], bits))

    def overlaps(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Row, item, and the first word in the row, words spanned and words agreeing of the longest stretch."""
        words, starts = word_hashes(texts)
        hits = []
        for mask, known, item, at, bits in self.seeds:
            found = seeds(words, mask)
            likely = np.flatnonzero(bits[found & np.uint64(len(bits) - 1)])
            low, high = (np.searchsorted(known, found[likely], side) for side in ("left", "right"))
            many = high - low
            which = np.repeat(low - np.cumsum(many) + many, many) + np.arange(int(many.sum()))
            # The alignment: where the item's first word would stand among the row's words.
            hits.append(np.stack([item[which], np.repeat(likely, many) - at[which] + self.starts[item[which]], np.repeat(likely, many)]))
        item, first, hit = np.concatenate(hits, axis=1)
        row = np.searchsorted(starts, hit, "right") - 1
        (item, first, row), _ = np.unique(np.stack([item, first, row]), axis=1, return_index=True)
        out = []
        for length in np.unique(self.lengths[item]):
            same = np.flatnonzero(self.lengths[item] == length)
            for part in np.array_split(same, 1 + len(same) * int(length) // (1 << 20)):
                out.append(self._compare(item[part], first[part], row[part], int(length), words, starts))
        made = np.concatenate(out, axis=1) if out else np.zeros((6, 0), np.int64)
        made = made[:, np.lexsort((made[5], made[1], made[0]))]
        new = np.ones(made.shape[1], bool)
        new[1:] = (made[:2, 1:] != made[:2, :-1]).any(axis=0)
        pair = np.cumsum(new) - 1
        # Words of the item that each stretch adds to those before it.
        base = pair * (int(self.lengths.max(initial=0)) + 1)
        end = np.maximum.accumulate(base + made[5] + made[3])
        added = end - np.maximum(base + made[5], np.append(0, end)[: len(end)])
        spanned = np.bincount(pair, np.maximum(added, 0), int(new.sum()))
        most = np.zeros(len(spanned), np.int64)
        np.maximum.at(most, pair, made[4])
        found = (most >= ENOUGH_WORDS) | (spanned >= COVERAGE * self.lengths[made[1, new]])
        # The longest stretch of each row with each item.
        made = made[:, np.lexsort((made[2], -made[4], made[1], made[0]))]
        return tuple(made[:5, new][:, found])

    def _compare(self, item, first, row, length, words, starts) -> np.ndarray:
        """All stretches along the given alignments; the last number is the stretch's first word in the item."""
        at = first[:, None] + np.arange(length)
        inside = (at >= starts[row][:, None]) & (at < starts[row + 1][:, None])
        equal = inside & (words[np.clip(at, 0, len(words) - 1)] == self.words[self.starts[item][:, None] + np.arange(length)])
        # A difference costs as much as four agreeing words: at least four in five agree.
        value = np.where(equal, 1, -4)
        made = [np.zeros((6, 0), np.int64)]
        while len(item):
            # The best stretch of each alignment, then the best of what is left beside it.
            none = np.zeros((len(item), 1), np.int64)
            score = np.concatenate([none, np.cumsum(value, axis=1)], axis=1)
            end = (score - np.minimum.accumulate(score, axis=1)).argmax(axis=1)
            begin = np.where(np.arange(length + 1) <= end[:, None], score, 1 << 60).argmin(axis=1)
            agree = np.concatenate([none, np.cumsum(equal, axis=1)], axis=1)
            rows = np.arange(len(item))
            agreeing = agree[rows, end] - agree[rows, begin]
            keep = agreeing >= MIN_WORDS
            item, first, row, value, equal, begin, end, agreeing = (
                x[keep] for x in (item, first, row, value, equal, begin, end, agreeing)
            )
            made.append(np.stack([row, item, first + begin - starts[row], end - begin, agreeing, begin]))
            place = np.arange(length)
            value[(place >= begin[:, None]) & (place < end[:, None])] = -5 * length
        return np.concatenate(made, axis=1)


def item_blocks(benchmark: DataFrame) -> list[Items]:
    """The test items in blocks of bounded size, each small enough to send to every task."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    tables = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toArrow() for i in range(blocks))
    return [Items(t["item_id"].combine_chunks(), t["text"].combine_chunks()) for t in tables]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, n_words, n_equal)``: documents that hold a test item.

    A stretch has at least eight words equal to the item's, and four in five of
    its words agree. An item is found by one stretch of thirteen equal words, or
    by stretches that span half its words together. Each item found in a row is
    one row here, with its longest stretch; items of fewer than eight words are
    never found.
    Null and empty texts overlap nothing.
    """
    out = None
    for block in item_blocks(benchmark):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def one_slice(batch: pa.RecordBatch, items: Broadcast = items) -> pa.RecordBatch:
            row, item, *numbers = items.value.overlaps(batch.column("text"))
            columns = [batch.column("doc_id").take(pa.array(row)), items.value.ids.take(pa.array(item)), *map(pa.array, numbers)]
            return pa.record_batch(columns, ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        schema = "doc_id bigint, item_id string, first_word bigint, n_words bigint, n_equal bigint"
        found = map_slices(documents(docs), one_slice, schema)
        out = found if out is None else out.union(found)
    return out


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text overlaps no test item."""
    for block in item_blocks(benchmark):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batch: pa.RecordBatch, items: Broadcast = items) -> pa.Array:
            keep = np.ones(batch.num_rows, bool)
            keep[items.value.overlaps(batch.column("text"))[0]] = False
            return pa.array(keep)

        docs = map_rows(docs, clean)
    return docs


def contaminated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
