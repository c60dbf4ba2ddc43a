"""Exact and approximate quantiles of columns of any size.

Spark's ``percentile`` keeps the distinct values of a group in one buffer, which for a
continuous column is the whole column. So the distinct values are counted first. Up to
``BUFFERED`` of them in all, ``percentile`` runs over the counts. More are cut into ranges
and selected by rank: the sizes of the ranges tell which of them hold a wanted rank, and
only those are numbered. No task holds more than one range, and it can spill. Linear
interpolation is at position p·(n − 1) from 0, as in NumPy and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunseki.functions.columns import c, value as value_of
from bunseki.functions.ranking import range_buckets
from bunseki.session import work_dir

BUFFERED = 500_000


def exact_quantiles(df: DataFrame, value: Column, probs: Sequence[float], by: Sequence[str] = (),
                    name: str = "quantiles") -> DataFrame:
    """One row per group of ``by``: an array of interpolated quantiles of ``value``.

    Null values are ignored. ``value`` is computed as double. Without ``by`` there is
    always one row, with null quantiles if there are no values.
    """
    key = F.struct(*[c(k).alias(k) for k in by]) if by else F.lit(0)
    counted = (df.select(key.alias("_k"), value.cast("double").alias("_v")).filter(F.col("_v").isNotNull())
               .groupBy("_k", "_v").agg(F.count(F.lit(1)).alias("_w")))
    work_dir(df.sparkSession)
    counted = counted.checkpoint()
    fields = [F.col("_k").getField(k).alias(k) for k in by]
    if counted.count() <= BUFFERED:
        groups = counted.groupBy("_k") if by else counted
        return groups.agg(F.percentile("_v", [float(p) for p in probs], F.col("_w")).alias(name)).select(*fields, name)
    return _by_rank(counted, probs, bool(by)).select(*fields, F.col("_q").alias(name))


def _by_rank(counted: DataFrame, probs: Sequence[float], grouped: bool) -> DataFrame:
    """Quantiles ``_q`` for each ``_k`` of counted values (_k, _v, _w), or of all of them if not ``grouped``."""
    ranged = range_buckets(counted, [F.col("_k"), F.col("_v")])
    group = Window.partitionBy("_k")
    before = F.sum("_in").over(group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ranges = (ranged.groupBy("_k", "_bucket").agg(F.sum("_w").alias("_in"))
              .select("_k", "_bucket", "_in", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_in").over(group).alias("_n")))
    places = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    holds = lambda rank, first, count: (rank >= first) & (rank < first + count)
    wanted = ranges.filter(F.exists(F.array(*[f(p) for p in places for f in (F.floor, F.ceil)]),
                                    lambda rank: holds(rank, F.col("_before"), F.col("_in"))))
    upto = F.sum("_w").over(Window.partitionBy("_k", "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = ranged.join(wanted, ["_k", "_bucket"]).withColumn("_first", F.col("_before") + upto - F.col("_w"))
    at = lambda rank: F.max(F.when(holds(rank, F.col("_first"), F.col("_w")), F.col("_v")))
    found = placed.groupBy("_k") if grouped else placed.groupBy()
    picked = found.agg(*[F.struct(at(F.floor(p)).alias("low"), at(F.ceil(p)).alias("high"), F.max(p - F.floor(p)).alias("part"))
                         .alias(f"_q{i}") for i, p in enumerate(places)])
    between = lambda q: F.when(q["low"] == q["high"], q["low"]).otherwise(q["low"] + (q["high"] - q["low"]) * q["part"])
    return picked.select(*["_k"] * grouped, F.array(*[between(F.col(f"_q{i}")) for i in range(len(places))]).alias("_q"))


def stacked(df: DataFrame, columns: dict[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """One row ``(keep, column, _x)`` for each non-null value of the named numeric expressions."""
    each = F.array(*[F.struct(F.lit(n).alias("column"), x.cast("double").alias("_x")) for n, x in columns.items()])
    return df.select(*[c(k).alias(k) for k in keep], F.inline(each)).filter(F.col("_x").isNotNull())


def quantile_row(df: DataFrame, columns: dict[str, Column], probs: Sequence[float]) -> DataFrame:
    """One row with an array of quantiles for each named expression, all found in the same passes."""
    found = exact_quantiles(stacked(df, columns), F.col("_x"), probs, by=["column"], name="_q")
    return found.agg(*[F.max(F.when(F.col("column") == n, F.col("_q"))).alias(n) for n in columns])


def approximate_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Quantiles of several columns as rows ``(column, quantiles)``, with rank error about 1/accuracy."""
    return stacked(df, {n: value_of(df, n) for n in columns}).groupBy("column").agg(
        F.percentile_approx("_x", [float(p) for p in probs], accuracy).alias("quantiles"))
