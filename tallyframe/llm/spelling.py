"""Spelling variants: words one edit apart, found by pivotal grams.

All two-letter grams have one order, rarest first. A word's *prefix* is its three
rarest grams (with ties); its *pivots* are two disjoint grams of the prefix, chosen
by dynamic programming to be the rarest together. One edit can break only one of
two disjoint grams, so of two near words the one whose prefix ends earlier has a
pivot that stands unbroken in the other's prefix.

Positions limit what is compared: text on the far side of an unbroken pivot is equal,
and so is the half of the near side that the edit missed. A pivot meets a prefix gram
only where all of that agrees, so words that merely share a common gram never meet.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text import documents
from tallyframe.session import fresh_folder
from tallyframe.sources.tables import read_table

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 5
MIN_COUNT = 3
# A variant's form must be at least this many times as frequent.
DOMINANCE = 2
# Grams are counted in this many classes, so their order has a fixed size in every alphabet.
GRAM_CLASSES = 1 << 16

Key = tuple[str, int, int, str]


def word_places(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every word of every text, A-Z in lower case; a null text has none."""
    text = F.translate("text", UPPER, LOWER)
    return documents(docs).select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(places: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of the words with enough letters and occurrences."""
    kept = places.where(F.length("word") >= min_length)
    return kept.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two disjoint grams of ``(place, frequency)`` with the least total frequency."""
    cheapest: list[tuple[int, int]] = []  # of the grams so far, with its place
    best = (float("inf"), 0, 0)
    for place, frequency in sorted(grams):
        apart = [x for x in cheapest[-2:] if x[1] <= place - 2]
        if apart:
            best = min(best, (apart[-1][0] + frequency, apart[-1][1], place))
        cheapest.append(min([*cheapest[-1:], (frequency, place)]))
    return best[1], best[2]


def pivot_keys(word: str, first: int, second: int) -> Iterator[Key]:
    """What a near word has in its prefix keys, for each length it may have.

    An edit before the second pivot leaves that pivot and all after it equal; any
    other edit leaves the first pivot and all before it equal.
    """
    for change in (-1, 0, 1):
        length = len(word) + change
        head = second + change
        half = head // 2
        if head >= 0:
            yield "a", length, head, word[max(0, half - change) :]
            yield "b", length, head, word[:half] + word[second:]
        tail = length - first - 2
        half = tail - tail // 2
        if tail >= 0:
            yield "c", length, first, word[: first + 2 + half]
            yield "d", length, first, word[: first + 2] + word[len(word) - tail // 2 :]


def prefix_keys(word: str, place: int) -> Iterator[Key]:
    """A gram's place with the text on its one side and each half of the text on its other side."""
    half = place // 2
    yield "a", len(word), place, word[half:]
    yield "b", len(word), place, word[:half] + word[place:]
    tail = len(word) - place - 2
    yield "c", len(word), place, word[: place + 2 + tail - tail // 2]
    yield "d", len(word), place, word[: place + 2] + word[len(word) - tail // 2 :]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for each ordered pair of words that are exactly one edit apart.

    ``words`` has distinct words of four letters or more with their counts ``n``.
    """
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2))))
    classes = words.select(gram.alias("gram")).groupBy((F.crc32(F.col("gram").cast("binary")) % GRAM_CLASSES).alias("class")).count()
    counted = sorted((r["count"], r["class"]) for r in classes.collect())
    rank = {gram_class: i for i, (_, gram_class) in enumerate(counted)}

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(100_000)
        def order(gram: str) -> int:
            return rank[zlib.crc32(gram.encode()) % GRAM_CLASSES] << 42 | ord(gram[0]) << 21 | ord(gram[1])

        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                part = batch.slice(start, 5000)
                rows: list[tuple[str, bool, str, int, int]] = []
                for word, n in zip(part["word"].to_pylist(), part["n"].to_pylist(), strict=True):
                    orders = [order(word[i : i + 2]) for i in range(len(word) - 1)]
                    last = sorted(orders)[2]
                    prefix = [i for i, x in enumerate(orders) if x <= last]
                    chosen = pivots([(i, counted[orders[i] >> 42][0]) for i in prefix])
                    rows += [(repr(k), True, word, n, last) for k in set(pivot_keys(word, *chosen))]
                    rows += [(repr(k), False, word, n, last) for k in {k for i in prefix for k in prefix_keys(word, i)}]
                if rows:
                    columns = [pa.array(x) for x in zip(*rows, strict=True)]
                    yield pa.record_batch(columns, ["key", "pivot", "word", "n", "last"])

    keyed = words.select("word", "n").mapInArrow(keys, "key string, pivot boolean, word string, n bigint, last bigint")
    keyed = keyed.withColumn("key", F.xxhash64("key"))
    one = keyed.where("pivot").drop("pivot")
    other = keyed.where("not pivot").select("key", *[F.col(c).alias(f"other_{c}") for c in ("word", "n", "last")])
    # Each word has some dozen keys, which Spark cannot foresee: it would take them for a table small enough to broadcast.
    met = one.join(other.hint("merge"), "key").where("last < other_last or (last = other_last and word < other_word)")
    pairs = met.where("levenshtein(word, other_word, 1) = 1").select("word", "n", "other_word", "other_n").distinct()
    there = F.struct("word", F.col("other_word").alias("near"), F.col("other_n").alias("near_n"))
    back = F.struct(F.col("other_word").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(there, back)).alias("pair")).select("pair.*")


def roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each row ``(word, form)``: where following the forms ends.

    Each pass follows twice as many forms as the one before, and is written, so
    that a lost executor costs one pass.
    """
    root = forms.select("word", F.col("form").alias("root"))
    while True:
        folder = fresh_folder(spark, "spelling")
        root.write.parquet(folder)
        root = spark.read.parquet(folder)
        onward = root.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if root.join(onward.hint("merge"), "root", "left_semi").isEmpty():
            return root
        root = root.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_variants(spark: SparkSession, words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``(word, n)``.

    ``form`` is the most frequent word one edit away (of equals, the smallest), if
    it is ``dominance`` times as frequent; ``root`` is where following the forms
    ends, or the word itself. ``words`` needs distinct words of four letters or
    more; an empty table gives none.
    """
    if dominance < 2:
        raise ValueError("forms must be at least twice as frequent, or following them might not end")
    folder = fresh_folder(spark, "spelling")
    words.select("word", "n").write.parquet(folder)
    words = spark.read.parquet(folder)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.n") >= dominance * F.col("n")
    found = words.join(found.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
    )
    folder = fresh_folder(spark, "spelling")
    found.write.parquet(folder)
    found = spark.read.parquet(folder)
    ends = roots(spark, found.where("form is not null"))
    return found.join(ends.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(spark, count_words(word_places(read_table(spark, tables_dir, "documents"))))
