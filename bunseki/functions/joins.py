"""Broadcast only what has been counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to a shuffle join.

    The count reads at most ``max_rows + 1`` rows, so the check itself is bounded.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def right_sized(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """The rows of ``df``, computed once, in fewer partitions if they are few, as input to an iterative algorithm.

    Iterative MLlib fits run one job per step; a few large partitions cut the
    per-task overhead of every step while large inputs keep about
    ``rows_per_partition`` rows per partition. The rows are written to the checkpoint
    folder before partitions are merged. Otherwise one task would run the sorts and
    windows of all the partitions it merges, and hold the memory of all of them.
    """
    import math

    from bunseki.session import work_dir

    work_dir(df.sparkSession)
    rows = df.checkpoint()
    want = max(1, math.ceil(rows.count() / rows_per_partition))
    return rows.coalesce(want) if want < rows.rdd.getNumPartitions() else rows
