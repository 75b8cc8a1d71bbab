"""Row-framed windows that stay balanced when one key holds most of the rows.

A window partitioned by a key runs each key in one task. For row frames that
look back a fixed number of rows (a moving mean, the previous reading) that is
not needed: number the rows of each key (``with_ordinal``), cut each key into
blocks of ``block_size`` rows, and copy the last ``lookback`` rows of every
block into the next one as context. A window over ``(key, block)`` then sees
every row it needs, and a hot key is spread over many tasks.

Numbering itself is a distributed sort: rows are range-partitioned on the key
and order, numbered inside each partition, and offset by the counts of the
key's rows in earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.ranking import positions_within_groups

ORDINAL = "_ord"
BLOCK = "_block"
CONTEXT = "_context"


def with_ordinal(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_ord``: the 0-based position of each row within its key by ``order``.

    Numbered by a distributed sort (``positions_within_groups``), so a key with
    most of the rows is numbered by many tasks. ``order`` must be unique per key.
    """
    placed = positions_within_groups(df, list(key), [F.asc(c) for c in order], name="_pos1")
    return placed.select(*df.columns, (F.col("_pos1") - 1).alias(ORDINAL))


def row_frame_blocks(
    numbered: DataFrame, lookback: int, block_size: int = 10_000
) -> DataFrame:
    """Rows tagged with ``_block``, plus copies of each block's last ``lookback`` rows in the next.

    Copies carry ``_context = true``; drop them after the window. Needs
    ``block_size > lookback``.
    """
    if block_size <= lookback:
        raise ValueError("block_size must exceed lookback")
    ordinal = F.col(ORDINAL)
    block = F.floor(ordinal / F.lit(block_size))
    own = numbered.withColumn(BLOCK, block).withColumn(CONTEXT, F.lit(False))
    if lookback <= 0:
        return own
    tail = numbered.where(F.pmod(ordinal, F.lit(block_size)) >= block_size - lookback)
    copies = tail.withColumn(BLOCK, block + 1).withColumn(CONTEXT, F.lit(True))
    return own.unionByName(copies)


def block_window(key: Sequence[str]) -> Window:
    """The window to use over :func:`row_frame_blocks` output, ordered by ordinal."""
    return Window.partitionBy(*key, BLOCK).orderBy(ORDINAL)
