"""One-permutation MinHash fingerprints, in built-in functions only.

Each shingle of five words is hashed once. The hash's top bits choose one of
``BINS`` bins, and every bin keeps its smallest hash. An empty bin takes over the
hash of a filled one, drawn by a fixed random order of its own (optimal
densification), so that equal sets fill it equally. The fingerprint packs the
low byte of each bin; likeness is the share of equal bytes, corrected for bytes
that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.text import documents
from tallyframe.session import fresh_folder
from tallyframe.sources.tables import read_table

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once, though used several times."""
    return F.transform(F.array(value), then)[0]


def _bin(h: Column) -> Column:
    return F.shiftright(h, 64 - BIN_BITS)


def signature(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The low byte of every bin as an array; a text without words has zeros.

    A-Z and other capitals count as small letters. A text of fewer than
    ``words`` words is one shingle.
    """
    word_hashes = F.transform(
        F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w)
    )
    shingles = _let(word_hashes, lambda h: F.when(
        F.size(h) > 0,
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(h) - words + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(h, i, words))),
    ))
    # Sorted, the hashes of a bin stand together, its smallest first.
    smallest = _let(F.sort_array(shingles), lambda h: F.filter(
        h, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(h, i - 1)))
    ))

    def filled(least: Column) -> Column:
        def value(bins: Column, k: Column) -> Column:
            own = F.array_position(bins, k)
            drawn = F.array_min(F.transform(least, lambda x: F.struct(F.xxhash64(k, _bin(x)).alias("turn"), x.alias("x"))))["x"]
            return F.when(own > 0, F.get(least, (own - 1).cast("int"))).otherwise(drawn)

        every = F.sequence(F.lit(-BINS // 2).cast("bigint"), F.lit(BINS // 2 - 1).cast("bigint"))
        return _let(F.transform(least, _bin), lambda bins: F.transform(every, lambda k: value(bins, k)))

    low = F.transform(_let(smallest, filled), lambda x: x.bitwiseAND(F.lit(255)).cast("smallint"))
    return F.coalesce(low, F.array_repeat(F.lit(0).cast("smallint"), BINS))


def packed(found: Column) -> Column:
    """The signature as two hex digits for each bin."""
    return F.lower(F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles: equal bytes, less the 1 in 256 that agree by chance."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    return F.greatest(F.lit(0.0), (equal - 1 / 256) / (1 - 1 / 256))


def _neighbours(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``(row, before, half)``: each row's predecessor by ``doc_id`` and half its length; the first follows the last."""
    folder = fresh_folder(spark, "order")
    order = [F.asc_nulls_last("doc_id"), F.asc("row")]
    sizes = rows.select("row", "doc_id", F.floor(F.char_length("text") / 2).alias("half"))
    sizes.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(folder)
    placed = spark.read.parquet(folder)
    # Only the last row of each range is needed from the range before it.
    last = placed.groupBy("part").agg(F.max(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "half")).alias("last"))
    parts = Window.orderBy("part")
    final = F.first("last").over(Window.orderBy(F.desc("part")))
    last = last.select("part", F.coalesce(F.lag("last").over(parts), final).alias("last"))
    within = Window.partitionBy("part").orderBy(*order)
    before = F.coalesce(F.lag(F.struct("row", "half")).over(within), F.struct("last.row", "last.half"))
    return placed.join(F.broadcast(last), "part").select("row", before.alias("b")).select(
        "row", F.col("b.row").alias("before"), F.col("b.half").alias("half")
    )


def edited_fingerprints(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprints of every row's text and of an edited copy, and how alike they are.

    The edited copy has its second half replaced by as much of the start of the
    next row's text, by ``doc_id`` (null ids last, rows of one id in stored
    order; the first row follows the last). ``docs`` must be a stored table,
    which numbers its rows alike each time it is read. Null texts are empty.
    """
    rows = documents(docs).withColumn("row", F.monotonically_increasing_id())
    placed = rows.join(_neighbours(spark, rows), "row")
    heads = placed.select(
        F.col("before").alias("row"), F.col("row").alias("next"), F.col("doc_id").alias("next_id"),
        F.expr("substring(text, 1, int(half))").alias("head"),
    )
    whole = F.char_length("text")
    edited = F.concat(F.expr("substring(text, 1, int(char_length(text) - floor(char_length(text) / 2)))"), "head")
    folder = fresh_folder(spark, "minhash")
    rows.join(heads, "row").select("row", "next", "doc_id", "next_id", "text", edited.alias("edited")).select(
        "row", "next", "doc_id", "next_id", whole.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        signature(F.col("text")).alias("found"), signature(F.col("edited")).alias("changed"),
    ).write.parquet(folder)
    made = spark.read.parquet(folder)
    following = made.select(F.col("row").alias("next"), F.col("found").alias("other"))
    return made.join(following, "next").select(
        "doc_id", "n_chars", "edited_sha256", packed(F.col("found")).alias("fingerprint"),
        packed(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("found"), F.col("changed")).alias("near_edited"),
        likeness(F.col("found"), F.col("other")).alias("near_next"), "next_id",
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row."""
    return documents(docs).select("doc_id", packed(signature(F.col("text"))).alias("fingerprint"))


def edited_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edited_fingerprints(spark, read_table(spark, tables_dir, "documents"))
