"""Language-model scores from a probabilistic suffix tree over letters.

A text is read as the bytes of its words, lower-cased, with one mark after each word
and one at the end. A state of the tree is a context: up to ``DEPTH`` of the symbols
just read, across words. The tree has every context of the training texts for which
the divergence test holds: the symbols after it, each predicted as if it had not been
counted itself, must be likelier by ``DIVERGENCE`` nats than in the state of its
longest retained suffix. Distributions are smoothed towards that suffix's, by the
number of different symbols seen. A text's score is the sum over its symbols, each in
the longest retained suffix of what stands before it.

The test is the only thing that limits the tree, which grows with the corpus. It is
therefore a table and never in one place: texts are packed into blocks, and each
block asks once for every distinct window of a context and its next symbol.

As a plain baseline, texts also get the smoothed frequency of their words among all
training tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.blocks import Block, answers, ask, binary, pack, pooled_totals, pools, unpack
from tallyframe.llm.text import LOWER, SPACE, fold, mix, per_text, prefix_hash, runs, span_hash, unmix
from tallyframe.session import fresh_folder
from tallyframe.sources.tables import read_table

BLOCK_BYTES = 16 << 20
SLICE_BYTES = 1 << 20
# Symbols of context; with the next one they must fit in 63 bits.
DEPTH = 5
# Gain in log-likelihood, in nats, that keeps a context.
DIVERGENCE = 5.0
WORD_END, TEXT_END = 32, 10  # neither occurs in a word


@dataclass
class Slice:
    """A few megabytes of a block, lower-cased; ``first`` is the number of its first text in the block."""

    data: np.ndarray
    offsets: np.ndarray
    first: int


def slices(block: Block) -> Iterator[Slice]:
    start, n = 0, len(block.offsets) - 1
    while start < n:
        stop = max(start + 1, int(np.searchsorted(block.offsets, block.offsets[start] + SLICE_BYTES, "right")) - 1)
        offsets = block.offsets[start : stop + 1] - block.offsets[start]
        yield Slice(LOWER[block.data[block.offsets[start] : block.offsets[stop]]], offsets, start)
        start = stop


def word_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Odd hashes of all words, and where each starts."""
    starts, ends = runs(~SPACE[part.data], part.offsets)
    return span_hash(prefix_hash(part.data), starts, ends) | np.uint64(1), starts


def windows(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with the ``DEPTH`` before it as one number, itself lowest, and where each text starts.

    Before a text stand one end mark and zeros.
    """
    texts = len(part.offsets) - 1
    mark = part.offsets[1:] + 2 * np.arange(texts)
    letters = np.ones(len(part.data) + 2 * texts, bool)
    letters[mark] = letters[mark + 1] = False
    whole = np.empty(len(letters), np.uint8)
    whole[letters] = np.where(SPACE[part.data], WORD_END, part.data)
    whole[mark], whole[mark + 1] = WORD_END, TEXT_END
    # Of the marks after a word only the first counts, and none before the first word.
    inside = (whole != WORD_END) & (whole != TEXT_END)
    keep = whole != WORD_END
    keep[1:] |= inside[:-1]
    symbols = whole[keep]

    ends = np.flatnonzero(symbols == TEXT_END) + 1
    offsets = np.append(0, ends)
    padded = np.concatenate([np.zeros(DEPTH - 1, np.uint8), np.full(1, TEXT_END, np.uint8), symbols]).astype(np.uint64)
    code = padded[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        code |= padded[DEPTH - back : len(padded) - back] << np.uint64(8 * back)
    for place in range(DEPTH - 1):
        at = offsets[:-1] + place
        code[at[at < ends]] &= np.uint64((1 << 8 * (place + 2)) - 1)
    return code, offsets


def training(block: Block, folds: int, held_out: int) -> np.ndarray:
    """Whether each text of the block is learned from, by the CRC32 of its id."""
    return np.array([crc32(b"" if x is None else str(x).encode()) % folds != held_out for x in block.ids.to_pylist()], bool)


def counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of each one's counts."""
    key, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return key, np.bincount(which, np.concatenate([n for _, n in parts]), len(key))


def occurrences(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys below 2^63, and how often each stands in a learned text."""
    flagged, n = np.unique(keys << np.uint64(1) | learned, return_counts=True)
    key = flagged >> np.uint64(1)
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[first], np.add.reduceat(n * (flagged & np.uint64(1)).astype(np.int64), first)


def asked(blocks: DataFrame, folds: int, held_out: int, count: int) -> tuple[DataFrame, DataFrame]:
    """Rows of :func:`ask` for the distinct words, and for the distinct windows, of every block."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in unpack(batch):
                learned, parts = training(block, folds, held_out), [(np.zeros(0, np.uint64), np.zeros(0))]
                for part in slices(block):
                    word, starts = word_hashes(part)
                    key, which = np.unique(word, return_inverse=True)
                    own = learned[np.searchsorted(part.offsets, starts, "right") - 1 + part.first]
                    parts.append((key, np.bincount(which, own, len(key))))
                yield ask(block.key, *counted(parts), count)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in unpack(batch):
                learned, parts = training(block, folds, held_out).astype(np.uint64), []
                for part in slices(block):
                    code, offsets = windows(part)
                    own = np.repeat(learned[part.first : part.first + len(offsets) - 1], np.diff(offsets))
                    key, n = occurrences(code, own)
                    parts.append((mix(key), n))
                yield ask(block.key, *counted(parts), count)

    schema = "pool bigint, block bigint, keys binary, n binary"
    return blocks.mapInArrow(words, schema), blocks.mapInArrow(contexts, schema)


def window_counts(questions: DataFrame) -> DataFrame:
    """``(pool, code, n)``: every distinct window once, with its number in the training texts."""

    def add(rows: pa.Table) -> pa.Table:
        keys, n = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("n", np.uint32)))
        key, total = counted([(keys, n)])
        pool = np.full(len(key), rows["pool"][0].as_py())
        return pa.table({"pool": pool, "code": unmix(key).view(np.int64), "n": total.astype(np.int64)})

    return questions.groupBy("pool").applyInArrow(add, "pool bigint, code bigint, n bigint")


def suffix_tree(counts: DataFrame) -> DataFrame:
    """``(pool, code, chance)``: log10 probability of each window's last symbol in its longest retained context.

    A context has at most 256 next symbols, and a suffix 256 longer contexts, so no
    group grows with the corpus.
    """

    def last(symbols: int) -> int:
        return (1 << 8 * symbols) - 1

    spark = counts.sparkSession
    shorter = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), F.col("code").bitwiseAND(F.lit(last(d + 1))).alias("code")) for d in range(DEPTH + 1)]))
    folder = fresh_folder(spark, "contexts")
    by_depth = counts.select("pool", "n", shorter.alias("at")).groupBy("at.depth", "at.code").agg(F.sum("n").alias("n"), F.max("pool").alias("pool"))
    by_depth.write.partitionBy("depth").parquet(folder)
    levels = spark.read.schema("code bigint, n bigint, pool bigint, depth int").parquet(folder)

    context = Window.partitionBy("context")
    chance = None
    for depth in range(DEPTH + 1):
        level = levels.where(F.col("depth") == depth).select("pool", "code", "n", F.shiftright("code", 8).alias("context"))
        if chance is None:
            level = level.withColumn("above", F.lit(1 / 256))
        else:
            suffix = chance.select(F.col("code").alias("suffix"), F.col("chance").alias("above"))
            level = level.join(suffix, F.col("code").bitwiseAND(F.lit(last(depth))) == F.col("suffix"))
        level = level.withColumn("total", F.sum("n").over(context)).withColumn("kinds", F.count_if(F.col("n") > 0).over(context))
        others = (F.col("n") - 1 + F.col("kinds") * F.col("above")) / (F.col("total") - 1 + F.col("kinds"))
        gain = F.sum(F.when(F.col("n") > 0, F.col("n") * F.log(others / F.col("above")))).over(context)
        smoothed = (F.col("n") + F.col("kinds") * F.col("above")) / (F.col("total") + F.col("kinds"))
        kept = (gain >= DIVERGENCE) if depth else F.col("total") > 0
        chance = level.select("pool", "code", F.when(kept, smoothed).otherwise(F.col("above")).alias("chance"))
    return chance.withColumn("chance", F.log10("chance"))


def looked_up(questions: DataFrame, tree: DataFrame) -> DataFrame:
    """Answer the rows of :func:`ask` with the log10 probabilities of their windows."""

    def answer(rows: pa.Table, known: pa.Table) -> pa.Table:
        key = mix(known["code"].to_numpy().view(np.uint64))
        order = np.argsort(key)
        key, chance = key[order], known["chance"].to_numpy()[order].astype(np.float32)
        sizes = pc.binary_length(rows["keys"]).to_numpy().astype(np.int64) // 8
        found = chance[np.searchsorted(key, np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint64))]
        return pa.table({"pool": rows["pool"], "block": rows["block"], "n": binary(found, np.append(0, np.cumsum(sizes)))})

    return questions.groupBy("pool").cogroup(tree.groupBy("pool")).applyInArrow(answer, "pool bigint, block bigint, n binary")


def symbol_sums(block: Block, chance: np.ndarray) -> np.ndarray:
    """Sum over each text's symbols of what ``chance`` has for their windows, in the order of the block's questions."""
    parts = []
    for part in slices(block):
        code, offsets = windows(part)
        key, which = np.unique(code, return_inverse=True)
        parts.append((mix(key), which.astype(np.int32), offsets))
    keys = np.unique(np.concatenate([key for key, _, _ in parts]))
    return np.concatenate([
        np.add.reduceat(chance[np.searchsorted(keys, key)].astype(np.float64)[which], offsets[:-1]) for key, which, offsets in parts
    ])


def score_texts(spark: SparkSession, docs: DataFrame, folds: int = 5, held_out: int = 1) -> DataFrame:
    """Scores of every row of ``docs``, learned from all folds but ``held_out``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    training has), ``train_tokens``, ``base_score`` (smoothed token frequencies)
    and ``score`` (suffix tree), both log10 probabilities of the whole text.
    Null and empty texts are one end mark. Repeated rows are scored, and learned
    from, each time. Without training texts all symbols are equally likely.
    """
    blocks = pack(spark, docs, BLOCK_BYTES)
    words, contexts = asked(blocks, folds, held_out, pools(blocks))

    folder = fresh_folder(spark, "word-counts")
    pooled_totals(words).write.parquet(folder)
    counts = spark.read.parquet(folder)
    tokens, kinds = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    texts = docs.where(fold("doc_id", folds) != held_out).count()
    tokens, kinds = tokens + texts, kinds + (texts > 0)

    folder = fresh_folder(spark, "windows")
    contexts.write.parquet(folder)
    questions = spark.read.parquet(folder)
    chances = looked_up(questions, suffix_tree(window_counts(questions)))
    found = counts.select(F.lit(True).alias("word"), "pool", "block", "n").union(chances.select(F.lit(False), "pool", "block", "n"))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        (block,) = unpack(left)
        n = answers(right.filter(right["word"]))
        sums = symbol_sums(block, answers(right.filter(pc.invert(right["word"])), np.float32))
        hashed = [(*word_hashes(part), part) for part in slices(block)]
        key = np.unique(np.concatenate([word for word, _, _ in hashed]))
        chance = np.log10((n + 0.5) / (tokens + 0.5 * (kinds + 1)))
        end = float(np.log10((texts + 0.5) / (tokens + 0.5 * (kinds + 1))))
        size, known, base = [], [], []
        for word, starts, part in hashed:
            at = np.searchsorted(key, word)
            size.append(np.diff(np.searchsorted(starts, part.offsets)) + 1)
            known.append(per_text(n[at] > 0, starts, part.offsets) + (texts > 0))
            base.append(per_text(chance[at], starts, part.offsets) + end)
        size = np.concatenate(size)
        return pa.table({
            "doc_id": block.ids,
            "n_tokens": size,
            "n_known": np.concatenate(known).astype(np.int64),
            "train_tokens": np.full(len(size), tokens),
            "base_score": np.concatenate(base),
            "score": sums,
        })

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(score, schema)


def score_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; one fold of five is held out from training."""
    found = score_texts(spark, read_table(spark, tables_dir, "documents"))
    names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return found.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), *names)
