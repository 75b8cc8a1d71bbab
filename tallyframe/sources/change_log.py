"""Append-only logs of distinct row versions: idempotent incremental loads on plain Parquet.

A batch is appended only with the row versions (key plus content fingerprint)
the log does not hold yet, found with an anti-join against the log's keys and
fingerprints. Re-applying a batch therefore appends nothing, and any split of
the same rows into batches leaves the same log. Tables of current rows are
derived from the log with decomposable aggregates (latest version per key,
conflict checks), so they equal a computation over all rows at once.

Each append is one Spark write job: files become visible only when the job
commits, so a failed or repeated load never leaves half a batch behind.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.dedup import row_fingerprint

FINGERPRINT = ("_h1", "_h2")
BUCKET = "_bucket"


def read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The log's rows (with fingerprint columns), or None before the first append."""
    try:
        return spark.read.parquet(log_path)
    except AnalysisException:
        return None


# Largest number of distinct batch keys broadcast to prune the log before the
# anti-join; larger batches use a plain shuffle join.
BROADCAST_KEY_LIMIT = 2_000_000


# Most log partitions a batch may name for its anti-join to read only those;
# a batch touching more reads the whole log.
PARTITION_FILTER_LIMIT = 10_000


def together(rows: DataFrame) -> DataFrame:
    """The rows of each log partition in one task, or in a few where they are many.

    Otherwise each task would write a file into each partition, and the number of
    files would grow with the product of both.
    """
    return rows.hint("rebalance", BUCKET)


@contextmanager
def kept_on_disk(batch: DataFrame) -> Iterator[DataFrame]:
    """The batch, stored on the executors' disks while a merge reads it several times.

    Its source is then read once per merge. A batch the caller has cached stays cached.
    """
    own = batch.storageLevel == StorageLevel.NONE
    if own:
        batch.persist(StorageLevel.DISK_ONLY)
    try:
        yield batch
    finally:
        if own:
            batch.unpersist()


def append_new_versions(
    spark: SparkSession,
    batch: DataFrame,
    log_path: str,
    key: Sequence[str],
    broadcast_key_limit: int = BROADCAST_KEY_LIMIT,
    bucket: Column | None = None,
    touched: list | None = None,
) -> int:
    """Append the batch's row versions that the log lacks; returns how many were appended.

    ``bucket``, an expression of the key columns (for example ranges of an
    increasing id), partitions the log on disk. The anti-join then reads only
    the log partitions the batch's keys fall in (partition pruning), so a batch
    of mostly new keys reads a few partitions rather than the whole log. A caller
    that knows these partitions (:func:`touched_buckets`) passes them as ``touched``.

    Within those partitions the log is first cut down to the batch's keys:
    when the batch has at most ``broadcast_key_limit`` distinct keys they are
    broadcast and the log is filtered map-side, so only the matching part of
    the log is shuffled for the anti-join; beyond that the anti-join shuffles
    both sides.
    """
    fp = row_fingerprint(batch)
    incoming = batch.select(*batch.columns, fp["h1"].alias("_h1"), fp["h2"].alias("_h2"))
    if bucket is not None:
        incoming = incoming.withColumn(BUCKET, bucket)
    incoming = incoming.dropDuplicates([*key, *FINGERPRINT])
    log = read_log(spark, log_path)
    if log is not None:
        known = log
        if bucket is not None and BUCKET in log.columns:
            touched = touched_buckets(batch, bucket) if touched is None else touched
            if touched is not None:
                known = known.where(F.col(BUCKET).isin(touched))
        known = known.select(*key, *FINGERPRINT)
        batch_keys = batch.select(*key).distinct()
        if batch_keys.limit(broadcast_key_limit + 1).count() <= broadcast_key_limit:
            known = known.join(F.broadcast(batch_keys), list(key), "left_semi")
        incoming = incoming.join(known, [*key, *FINGERPRINT], "left_anti")
    if bucket is not None:
        incoming = together(incoming)
    observation = Observation("appended")
    writer = incoming.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if bucket is not None:
        writer = writer.partitionBy(BUCKET)
    writer.parquet(log_path)
    return int(observation.get["rows"])


def log_rows(spark: SparkSession, log_path: str, columns: Sequence[str]) -> DataFrame:
    """The logged row versions without fingerprints (empty schema-less logs are an error)."""
    log = read_log(spark, log_path)
    if log is None:
        raise FileNotFoundError(f"no change log at {log_path}")
    return log.select(*columns)


def touched_buckets(batch: DataFrame, bucket: Column) -> list | None:
    """The log partitions a batch writes to, or None when it names too many to list."""
    found = batch.select(bucket.alias(BUCKET)).distinct().limit(PARTITION_FILTER_LIMIT + 1).collect()
    return None if len(found) > PARTITION_FILTER_LIMIT else [r[0] for r in found]


def refresh_partitions(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    buckets: list | None,
    derive,
) -> None:
    """Recompute the partitions ``buckets`` of a table derived from the log (all when None).

    ``derive`` maps log rows (fingerprints dropped, ``_bucket`` kept) to the
    table's rows, also carrying ``_bucket``; only the listed log partitions are
    read, and only the matching table partitions are replaced (dynamic
    partition overwrite). The table is read from nowhere but the log, so it can
    be rewritten in place.
    """
    log = read_log(spark, log_path)
    if log is None:
        return
    if buckets is not None:
        log = log.where(F.col(BUCKET).isin(buckets))
    rows = together(derive(log.drop(*FINGERPRINT)))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        BUCKET
    ).parquet(table_path)
