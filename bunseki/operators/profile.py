"""Profiling: table and column summaries, distributions, paging and long form."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunseki.functions.columns import (CATEGORICAL, DATETIME, NUMERIC, c, missing, q, require_columns,
                                       role_of, round_half_even, small_frame, value)
from bunseki.functions.quantiles import approximate_quantiles, exact_quantiles, stacked
from bunseki.functions.ranking import with_position


def _long_counts(df: DataFrame) -> DataFrame:
    """One row per column: schema position, type, role and null count, from one aggregate."""
    fields = df.schema.fields
    nulls = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(missing(df, f.name)).alias(f"_m{i}") for i, f in enumerate(fields)])
    pairs = [F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                      F.lit(f.dataType.simpleString()).alias("spark_type"),
                      F.lit(role_of(f.dataType)).alias("role"), F.col(f"_m{i}").alias("missing"))
             for i, f in enumerate(fields)]
    return nulls.select("_rows", F.inline(F.array(*pairs)))


def table_summary(df: DataFrame) -> DataFrame:
    """One row: rows, columns, missing cells and the number of columns per role."""
    kinds = [role_of(f.dataType) for f in df.schema.fields]
    per = _long_counts(df)
    return per.agg(
        F.first("_rows").alias("rows"),
        F.lit(len(kinds)).alias("columns"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("long").alias("missing_cells"),
        F.lit(kinds.count(NUMERIC)).alias("numeric_columns"),
        F.lit(kinds.count(CATEGORICAL)).alias("categorical_columns"),
        F.lit(kinds.count(DATETIME)).alias("datetime_columns"),
    )


def column_profile(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: position, type, role, rows, missing count and %, distinct non-null values.

    Distinct counts are exact by default (Spark expands the rows once per
    column and aggregates in two phases); ``approx=True`` uses HyperLogLog++.
    """
    fields = df.schema.fields
    if approx:
        dist = [F.approx_count_distinct(c(f.name), rsd).alias(f"_d{i}") for i, f in enumerate(fields)]
    else:
        dist = [F.count_distinct(c(f.name)).alias(f"_d{i}") for i, f in enumerate(fields)]
    counts = df.agg(*dist)
    per = _long_counts(df)
    d = counts.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"_d{i}").alias("distinct"))
                                          for i, f in enumerate(fields)])))
    return (per.join(F.broadcast(d), "column").select(
        "column", F.col("position").cast("int"), "spark_type", "role", F.col("_rows").alias("rows"),
        F.col("missing").cast("long"),
        round_half_even(F.try_divide(100.0 * F.col("missing"), F.col("_rows")), 2).alias("missing_pct"),
        F.col("distinct").cast("long")).orderBy("position"))


def approx_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact rows and missing count, HyperLogLog++ estimate of distinct values.

    The columns are stacked as (column, value as text) in one scan, so each
    group holds one fixed-size sketch; text casts keep distinct values distinct.
    """
    fields = df.schema.fields
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("column"), c(f.name).cast("string").alias("v"))
                                           for f in fields])))
    sketches = stacked.groupBy("column").agg(F.approx_count_distinct("v", rsd).cast("double").alias("approx_distinct"))
    per = _long_counts(df)
    return (per.join(sketches, "column", "left")
            .select("column", F.col("_rows").alias("rows"), F.col("missing").cast("long"),
                    F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"), "position")
            .orderBy("position").drop("position"))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with gaps, with count, % of rows (2 places) and rank, most missing first."""
    per = _long_counts(df).filter(F.col("missing") > 0)
    w = Window.orderBy(F.col("missing").desc(), F.col("position"))
    return per.select("column", F.col("missing").cast("long"),
                      round_half_even(100.0 * F.col("missing") / F.col("_rows"), 2).alias("missing_pct"),
                      F.row_number().over(w).cast("int").alias("rank"))


SORTED_ROWS = 100_000


def page_index(df: DataFrame, order_by: Sequence[Column | str], path: str) -> DataFrame:
    """Store the rows in order, with ``row_number`` and the number of ``rows``, for :func:`indexed_page`.

    Every file holds one range of positions, so any page is found by the files' statistics.
    ``order_by`` should be a total order; the folder ``path`` must not exist yet.
    """
    placed = with_position(df, [c(o) if isinstance(o, str) else o for o in order_by], name="row_number")
    ranges = placed.withColumn("rows", F.lit(df.count())).repartitionByRange("row_number").sortWithinPartitions("row_number")
    ranges.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def indexed_page(index: DataFrame, page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of a stored :func:`page_index`, with ``row_number`` and the page count, reading only its own range."""
    start = (page - 1) * page_size
    pages = F.ceil(F.col("rows") / F.lit(page_size)).cast("long").alias("pages")
    return index.filter(F.col("row_number").between(start + 1, start + page_size)).select(
        "row_number", pages, *[c(n) for n in index.columns if n not in ("row_number", "rows")])


def page_rows(df: DataFrame, order_by: Sequence[Column | str], page: int = 1, page_size: int = 20) -> DataFrame:
    """One 1-based page under ``order_by``, with ``row_number`` and the page count.

    Only the first ``page·page_size`` rows of each partition are kept before the
    final merge (Spark's top-k), so a page costs one scan, not a full sort. Pages beyond
    ``SORTED_ROWS`` rows number all rows by ranges instead; :func:`page_index` keeps such numbers.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    order = [c(o) if isinstance(o, str) else o for o in order_by]
    start = (page - 1) * page_size
    if start + page_size > SORTED_ROWS:
        numbered = with_position(df, order, name="row_number").filter(F.col("row_number").between(start + 1, start + page_size))
    else:
        top = df.orderBy(*order).limit(start + page_size)
        numbered = top.withColumn("row_number", F.row_number().over(Window.orderBy(*order)).cast("long")).filter(F.col("row_number") > start)
    pages = df.agg(F.ceil(F.count(F.lit(1)) / F.lit(page_size)).cast("long").alias("pages"))
    return numbered.crossJoin(F.broadcast(pages)).select("row_number", "pages", *[c(n) for n in df.columns])


STAT_PROBS = (0.25, 0.5, 0.75)


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    from bunseki.functions.columns import is_numeric

    cols = list(columns) if columns else [n for n in df.columns if is_numeric(df, n)]
    require_columns(df, cols)
    values = stacked(df, {n: value(df, n) for n in cols})
    moments = values.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("_x").alias("mean"), F.stddev_samp("_x").alias("std"),
        F.min("_x").alias("min"), F.max("_x").alias("max"))
    qs = exact_quantiles(values, F.col("_x"), STAT_PROBS, by=["column"], name="_q")
    order = {n: i for i, n in enumerate(cols)}
    pos = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    return (moments.join(qs, "column").select(
        "column", "count", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"), "max").orderBy(pos[F.col("column")]))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Per column and probability: an actual value within rank error n/accuracy, and the exact count."""
    require_columns(df, columns)
    qs = approximate_quantiles(df, columns, probs, accuracy)
    counts = df.agg(*[F.count(value(df, n)).alias(f"_c{i}") for i, n in enumerate(columns)]).select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("column"), F.col(f"_c{i}").alias("count"))
                           for i, n in enumerate(columns)])))
    return (qs.join(counts, "column")
            .select("column", F.posexplode("quantiles").alias("_i", "value"), "count")
            .select("column", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
                    F.col("value").cast("double"), "count"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count per non-null level, % of all rows (1 place, half to even) and rank within the column."""
    require_columns(df, columns)
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column"), c(n).cast("string").alias("value"))
                                           for n in columns])))
    counts = stacked.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("count"))
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value"))
    return counts.crossJoin(F.broadcast(total)).select(
        "column", "value", "count", round_half_even(100.0 * F.col("count") / F.col("_rows"), 1).alias("pct"),
        F.row_number().over(w).cast("int").alias("rank"))


def _bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``x`` in [lo, hi]; max goes to the last bin; lo = hi is one bin."""
    width = (hi - lo) / bins
    raw = F.floor((x - lo) / width) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins))).cast("int")


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width bin counts per numeric column between its min and max; empty bins are 0."""
    require_columns(df, columns)
    spark = df.sparkSession
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column"), value(df, n).alias("_x"))
                                           for n in columns]))).filter(F.col("_x").isNotNull())
    rng = stacked.groupBy("column").agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    counted = (stacked.join(F.broadcast(rng), "column")
               .withColumn("bin", _bin_index(F.col("_x"), F.col("_lo"), F.col("_hi"), bins))
               .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.crossJoin(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))
    grid = grid.filter((F.col("_hi") != F.col("_lo")) | (F.col("bin") == 1))
    width = (F.col("_hi") - F.col("_lo")) / bins
    return (grid.join(counted, ["column", "bin"], "left").select(
        "column", "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, column: str, by: str) -> DataFrame:
    """Per group: n, quartiles, IQR, whiskers at the last values inside 1.5·IQR, outlier count."""
    require_columns(df, [column, by])
    rows = df.select(c(by).alias(by), value(df, column).alias("_x")).filter(
        c(by).isNotNull() & F.col("_x").isNotNull())
    qs = exact_quantiles(rows, F.col("_x"), STAT_PROBS, by=[by], name="_q").select(
        by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    inside = F.col("_x").between(lo, hi)
    return (rows.join(qs, by).groupBy(by, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(inside, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_x"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))
        .select(by, "n", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
                "lower_whisker", "upper_whisker", "outliers"))


def kde(df: DataFrame, column: str, by: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density per group on a grid, weighted by the group's share of rows.

    Bandwidth s·n^(−1/5); the grid spans min − 3h to max + 3h. Each task adds up the
    kernels of its rows and emits one total per group and grid point, so no value is
    shuffled. A group whose values are all equal has no bandwidth and gets a null
    density; a group with fewer than two values is left out.
    """
    require_columns(df, [column, by])
    rows = df.select(c(by).alias(by), value(df, column).alias("_x")).filter(c(by).isNotNull() & F.col("_x").isNotNull())
    stats = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("_x").alias("s"), F.min("_x").alias("low"),
                                 F.max("_x").alias("high")).orderBy(by).collect()
    total, groups = sum(r.n for r in stats), [r for r in stats if r.n >= 2]
    width = [r.s * r.n ** -0.2 for r in groups]
    points = [np.linspace(r.low - 3 * h, r.high + 3 * h, grid) for r, h in zip(groups, width)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(groups), grid))
        for batch in batches:
            group, x = (column.to_numpy() for column in batch.columns)
            for g in np.unique(group):
                own = x[group == g]
                for first in range(0, len(own), 5_000):
                    z = (points[g][:, None] - own[None, first:first + 5_000]) / width[g]
                    totals[g] += np.exp(-0.5 * z * z).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(groups)), pa.int32()), pa.array(totals.tolist(), pa.list_(pa.float64()))], ["_g", "sums"])

    spark, kind = df.sparkSession, rows.schema[by].dataType.simpleString()
    names = F.broadcast(small_frame(spark, [(g, r[0], r.n, h) for g, (r, h) in enumerate(zip(groups, width))],
                                    f"_g int, {q(by)} {kind}, _n bigint, _h double"))
    spread = rows.join(names.filter("_h > 0"), by).select("_g", "_x").mapInArrow(summed, "_g int, sums array<double>")
    kernels = spread.groupBy("_g").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(grid)]).alias("_k"))
    xs = small_frame(spark, [(g, x.tolist()) for g, x in enumerate(points)], "_g int, _xs array<double>")
    norm = F.try_divide(F.lit(1.0), F.lit(total) * F.col("_h") * math.sqrt(2 * math.pi))
    return (names.join(xs, "_g").join(kernels, "_g", "left").select(c(by), "_h", "_k", F.posexplode("_xs").alias("_i", "x"))
            .select(c(by), (F.col("_i") + 1).alias("point"), "x", F.when(F.col("_h") > 0, norm * F.get("_k", F.col("_i"))).alias("density")))


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], variable: str = "variable",
         value_name: str = "value") -> DataFrame:
    """Wide to long: one row per input row and value column; nulls kept."""
    require_columns(df, list(ids) + list(values))
    return df.unpivot([c(i) for i in ids], [c(v) for v in values], variable, value_name)
