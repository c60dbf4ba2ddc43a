"""Grouped aggregates, two-way tables and pivots in long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bunseki.functions.columns import c, require_columns, value
from bunseki.functions.quantiles import exact_quantiles, stacked

FUNCS = ("sum", "mean", "median", "count", "min", "max", "std", "var")
ALL = "All"


def _keep_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in by:
        cond = cond & c(k).isNotNull()
    return df.filter(cond)


def group_aggregate(df: DataFrame, by: Sequence[str], values: Sequence[str],
                    funcs: Sequence[str] = ("mean",)) -> DataFrame:
    """Per key group and value column: ``<value>_<func>`` for sum, mean, median, count, min, max, std, var.

    Rows with a null key are dropped. Sums of no values are 0; std and var use
    the n − 1 divisor. Medians are exact and come from per-value counts.
    """
    bad = [f for f in funcs if f not in FUNCS]
    if bad:
        raise ValueError(f"unknown aggregate {bad}; use {FUNCS}")
    require_columns(df, list(by) + list(values))
    rows = _keep_keys(df, by)
    aggs = []
    for v in values:
        col = c(v)
        for f in funcs:
            if f == "sum":
                aggs.append(F.coalesce(F.sum(col), F.lit(0)).alias(f"{v}_sum"))
            elif f == "mean":
                aggs.append(F.avg(value(rows, v)).alias(f"{v}_mean"))
            elif f == "count":
                aggs.append(F.count(value(rows, v)).alias(f"{v}_count"))
            elif f == "min":
                aggs.append(F.min(col).alias(f"{v}_min"))
            elif f == "max":
                aggs.append(F.max(col).alias(f"{v}_max"))
            elif f == "std":
                aggs.append(F.stddev_samp(value(rows, v)).alias(f"{v}_std"))
            elif f == "var":
                aggs.append(F.var_samp(value(rows, v)).alias(f"{v}_var"))
    keys = [c(k).alias(k) for k in by]
    out = rows.groupBy(*keys).agg(*aggs) if aggs else rows.select(*keys).distinct()
    if "median" in funcs:
        numbered = stacked(rows.select(*[c(k).alias(f"_k{i}") for i, k in enumerate(by)], *[value(rows, v).alias(f"_v{j}") for j, v in enumerate(values)]),
                           {str(j): F.col(f"_v{j}") for j in range(len(values))}, [f"_k{i}" for i in range(len(by))])
        found = exact_quantiles(numbered, F.col("_x"), [0.5], by=[*[f"_k{i}" for i in range(len(by))], "column"], name="_q")
        medians = found.groupBy(*[F.col(f"_k{i}").alias(k) for i, k in enumerate(by)]).agg(
            *[F.max(F.when(F.col("column") == str(j), F.col("_q")[0])).alias(f"{v}_median") for j, v in enumerate(values)])
        out = out.join(medians, list(by), "left")
    ordered = [k for k in by] + [f"{v}_{f}" for v in values for f in funcs]
    return out.select(*[c(n) for n in ordered])


def _level_grid(rows: DataFrame, row: str, col: str) -> DataFrame:
    """Every pair of present row and column levels (bounded by levels, not rows)."""
    return rows.select(row).distinct().crossJoin(rows.select(col).distinct())


def contingency(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts per present level pair, zeros included; rows with a null in either are dropped."""
    require_columns(df, [row, col])
    rows = _keep_keys(df, [row, col]).select(c(row).alias(row), c(col).alias(col))
    counts = rows.groupBy(row, col).agg(F.count(F.lit(1)).alias("count"))
    grid = _level_grid(counts, row, col)
    return grid.join(counts, [row, col], "left").select(row, col, F.coalesce("count", F.lit(0)).alias("count"))


def crosstab(df: DataFrame, row: str, col: str, margins: bool = True) -> DataFrame:
    """Two-way counts in long form with zero cells and ``All`` margins for rows, columns and total."""
    cells = contingency(df, row, col).select(F.col(row).cast("string").alias(row),
                                             F.col(col).cast("string").alias(col), "count")
    if not margins:
        return cells
    row_tot = cells.groupBy(row).agg(F.sum("count").alias("count")).select(row, F.lit(ALL).alias(col), "count")
    col_tot = cells.groupBy(col).agg(F.sum("count").alias("count")).select(F.lit(ALL).alias(row), col, "count")
    grand = cells.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("count")).select(
        F.lit(ALL).alias(row), F.lit(ALL).alias(col), "count")
    return cells.unionByName(row_tot).unionByName(col_tot).unionByName(grand).select(
        row, col, F.col("count").cast("long"))


def crosstab_row_percent(df: DataFrame, row: str, col: str) -> DataFrame:
    """Two-way counts with each cell as a percentage of its row total (zero cells included)."""
    cells = contingency(df, row, col)
    w = Window.partitionBy(row)
    return cells.withColumn("row_pct", F.try_divide(100.0 * F.col("count"), F.sum("count").over(w)))


PIVOT_FUNCS = ("mean", "sum", "median", "count", "min", "max", "std")


def _pivot_agg(func: str, x):
    return {"mean": F.avg(x), "sum": F.sum(x), "count": F.count(x), "min": F.min(x), "max": F.max(x),
            "std": F.stddev_samp(x)}[func]


def pivot_table(df: DataFrame, row: str, col: str, value_: str, func: str = "mean",
                margins: bool = True) -> DataFrame:
    """Long-form pivot: aggregate per (row, col) cell with values, plus ``All`` margins over source rows.

    Margins come from ``rollup``/``cube`` grouping sets over the source rows, so a
    margin is the aggregate of the underlying values, never of the cells.
    """
    if func not in PIVOT_FUNCS:
        raise ValueError(f"unknown aggregate {func}; use {PIVOT_FUNCS}")
    require_columns(df, [row, col, value_])
    rows = _keep_keys(df, [row, col]).select(c(row).cast("string").alias(row), c(col).cast("string").alias(col),
                                             value(df, value_).alias("_x"))
    if func == "median":
        pieces = [exact_quantiles(rows, F.col("_x"), [0.5], by=[row, col], name="_q")
                  .select(row, col, F.col("_q")[0].alias("value"))]
        if margins:
            pieces.append(exact_quantiles(rows, F.col("_x"), [0.5], by=[row], name="_q")
                          .select(row, F.lit(ALL).alias(col), F.col("_q")[0].alias("value")))
            pieces.append(exact_quantiles(rows, F.col("_x"), [0.5], by=[col], name="_q")
                          .select(F.lit(ALL).alias(row), col, F.col("_q")[0].alias("value")))
            pieces.append(exact_quantiles(rows, F.col("_x"), [0.5], name="_q")
                          .select(F.lit(ALL).alias(row), F.lit(ALL).alias(col), F.col("_q")[0].alias("value")))
        out = pieces[0]
        for p in pieces[1:]:
            out = out.unionByName(p)
        return out.filter(F.col("value").isNotNull())
    grouped = rows.cube(row, col) if margins else rows.groupBy(row, col)
    agg = grouped.agg(_pivot_agg(func, F.col("_x")).cast("double").alias("value"),
                      F.count("_x").alias("_n"), F.grouping_id().alias("_g"))
    out = agg.select(
        F.when(F.col("_g").bitwiseAND(2) > 0, F.lit(ALL)).otherwise(F.col(row)).alias(row),
        F.when(F.col("_g").bitwiseAND(1) > 0, F.lit(ALL)).otherwise(F.col(col)).alias(col),
        "value", "_n")
    return out.filter(F.col("_n") > 0).drop("_n")
