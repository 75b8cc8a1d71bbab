"""Ranking and top-k operators.

Ranks are computed with window functions ordered descending with nulls last.
A filter on the rank right after the window lets Spark insert a partial
``WindowGroupLimit`` below the shuffle, so only each partition's top rows move
across the network even for a single global ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_root


def _order(by: Sequence[str | Column]) -> list[Column]:
    return [F.desc_nulls_last(c) if isinstance(c, str) else c for c in by]


def with_rank(
    df: DataFrame,
    by: str | Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "rank",
    dense: bool = False,
) -> DataFrame:
    """Add a tie-sharing rank (1, 1, 3 …) by ``by`` descending, nulls last."""
    by = [by] if isinstance(by, str) else list(by)
    window = Window.partitionBy(*partition_by).orderBy(*_order(by))
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, fn.over(window))


def with_row_number(
    df: DataFrame,
    by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
) -> DataFrame:
    """Add a unique position 1..n; ``by`` must include a tiebreak for a stable result."""
    window = Window.partitionBy(*partition_by).orderBy(*_order(by))
    return df.withColumn(name, F.row_number().over(window))


def top_k(
    df: DataFrame,
    by: str | Sequence[str | Column],
    k: int,
    partition_by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Rows ranked at most ``k`` by ``by`` descending, keeping ties (so maybe more than k)."""
    ranked = with_rank(df, by, partition_by, name)
    return ranked.where(F.col(name) <= k)


def _numbered_pieces(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    partitions: int | None,
    sums: Sequence[str],
    maxes: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Range-partitioned, numbered rows plus one row per (group, partition) piece.

    Rows are range-partitioned on ``(groups, *order)`` — Spark samples the keys,
    so a group holding most rows is split over many partitions; without an
    explicit count adaptive execution may merge neighbouring ranges — sorted inside
    each partition and numbered with ``monotonically_increasing_id`` (the
    partition in the high bits, the row in the low bits). The numbered rows are
    checkpointed so every later pass sees the same partitions. Each piece
    carries the counts (and ``sums``) of the group's rows in earlier partitions.
    """
    spark = df.sparkSession
    key = [F.asc_nulls_last(g) for g in groups] + list(order)
    spread = df.repartitionByRange(partitions, *key) if partitions else df.repartitionByRange(*key)
    numbered = (
        spread.sortWithinPartitions(*key)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    checkpoint_root(spark)
    numbered = numbered.checkpoint(eager=True).withColumn("_part", F.shiftright("_mid", 33))
    pieces = numbered.groupBy(*groups, "_part").agg(
        F.min("_mid").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_sum_{c}") for c in sums],
        *[F.max(c).alias(f"_max_{c}") for c in maxes],
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups],
        F.col("_part").alias("_p"),
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.sum(f"_sum_{c}").over(before).alias(f"_before_{c}") for c in sums],
        *[F.max(f"_max_{c}").over(before).alias(f"_top_{c}") for c in maxes],
    )
    same = F.col("_part") == F.col("_p")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return numbered, numbered.join(offsets, same)


def positions_within_groups(
    df: DataFrame,
    groups: str | Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a unique 1-based position inside each group by ``order``.

    Unlike a window partitioned by the group, one group never has to fit in
    one task (see ``_numbered_pieces``); ``order`` must make rows unique within
    a group for the positions to be deterministic.
    """
    groups = [groups] if isinstance(groups, str) else list(groups)
    _, joined = _numbered_pieces(df, groups, order, partitions, [])
    position = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    return joined.select(*df.columns, position.alias(name))


def running_sums_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over each row and all earlier rows of its group (nulls add nothing).

    A window inside each (group, partition) piece gives the local running sum;
    the totals of the group's earlier pieces come from a small per-piece table.
    Null when no non-null value has been seen yet.
    """
    _, joined = _numbered_pieces(df, list(groups), order, partitions, [value])
    local = Window.partitionBy(*groups, "_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(value).over(local)
    earlier = F.col(f"_before_{value}")
    total = F.when(running.isNull() & earlier.isNull(), F.lit(None)).otherwise(
        F.coalesce(earlier, F.lit(0)) + F.coalesce(running, F.lit(0))
    )
    return joined.select(*df.columns, total.alias(name))


def prefix_max_before(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add the greatest ``value`` over all rows strictly before each row in ``order``.

    A global running maximum, computed without one task holding every row:
    rows are range-partitioned on ``order``, each partition keeps its own
    running maximum, and the maximum of all earlier partitions comes from a
    small per-partition table. Null for the first row (or when all earlier
    values are null). ``order`` must be unique.
    """
    _, joined = _numbered_pieces(df, [], order, None, [], [value])
    local = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    best = F.greatest(F.max(value).over(local), F.col(f"_top_{value}"))
    return joined.select(*df.columns, best.alias(name))
