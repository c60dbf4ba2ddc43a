"""Global positions and running sums without a single-partition window.

A window with no ``partitionBy`` moves every row to one task. Instead the rows
are range-partitioned on the ordering keys (and checkpointed, so every later
use sees the same buckets), each bucket is numbered locally, and each bucket's
first position comes from a tiny table of bucket sizes that is broadcast back.
The ordering must be a total order (add a unique key to break ties) unless
tied rows are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_buckets(df: DataFrame, order: Sequence[Column], num_buckets: int | None = None) -> DataFrame:
    """Range-partitioned rows tagged with their bucket, written once to the checkpoint folder.

    Spark seeds the range partitioner's sample with the RDD id, so two
    evaluations of the same plan may cut different ranges. Checkpointing makes
    the bucket sizes and the rows come from one partitioning, and cuts the
    lineage so a lost executor does not recompute the input.
    """
    from bunseki.session import work_dir

    spark = df.sparkSession
    work_dir(spark)
    n = num_buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionByRange(n, *order).withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  running: dict[str, Column] | None = None, num_buckets: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column: the row's place in ``order``.

    ``running`` maps output names to numeric columns whose running sums, in the
    same order and including the row itself, are added as well.
    """
    running = running or {}
    ranged = range_buckets(df, order, num_buckets)
    for out, expr in running.items():
        ranged = ranged.withColumn(f"_r_{out}", expr)
    w_local = Window.partitionBy("_bucket").orderBy(*order)
    frame = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.row_number().over(w_local))
    for out in running:
        local = local.withColumn(f"_lr_{out}", F.sum(f"_r_{out}").over(frame))
    size_aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(f"_r_{out}").alias(f"_s_{out}") for out in running]
    sizes = ranged.groupBy("_bucket").agg(*size_aggs)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{out}").over(before), F.lit(0)).alias(f"_o_{out}") for out in running],
    )
    out = local.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
    for r in running:
        out = out.withColumn(r, F.col(f"_o_{r}") + F.col(f"_lr_{r}"))
    drop = ["_bucket", "_local", "_off"] + [f"_{p}_{r}" for r in running for p in ("r", "lr", "o")]
    return out.drop(*drop)
