"""Projection, filtering and cleaning steps.

Each step that needs a statistic (mean, median, mode, quartiles, deviation)
computes it in one aggregate and attaches it as a one-row broadcast, so the
step is a single lazy plan with no driver round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bunseki.functions.columns import c, is_numeric, missing, require_columns, value
from bunseki.functions.quantiles import quantile_row
from bunseki.functions.ranking import with_position

OPERATORS = ("==", "!=", ">", "<", ">=", "<=")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project onto ``columns`` in the given order; an unknown name is an error."""
    require_columns(df, columns)
    return df.select(*[c(n) for n in columns])


def filter_rows(df: DataFrame, column: str, op: str, value_: object) -> DataFrame:
    """Keep rows whose ``column`` compares true against a literal.

    A null fails every operator except ``!=``, which keeps it.
    """
    require_columns(df, [column])
    col, lit = c(column), F.lit(value_)
    conds = {"==": col == lit, "!=": ~col.eqNullSafe(lit), ">": col > lit, "<": col < lit,
             ">=": col >= lit, "<=": col <= lit}
    if op not in conds:
        raise ValueError(f"unknown operator {op!r}; use one of {OPERATORS}")
    return df.filter(F.coalesce(conds[op], F.lit(False)))


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any listed column, by default any column."""
    cols = list(columns) if columns else df.columns
    require_columns(df, cols)
    cond = F.lit(False)
    for n in cols:
        cond = cond | missing(df, n)
    return df.filter(~cond)


def _numeric_listed(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    cols = list(columns) if columns else df.columns
    require_columns(df, cols)
    return [n for n in cols if is_numeric(df, n)]


def _fill_with(df: DataFrame, stats: DataFrame, names: list[str]) -> DataFrame:
    """Coalesce each listed column with its statistic ``_f_<i>`` from a one-row table."""
    if not names:
        return df
    joined = df.crossJoin(F.broadcast(stats))
    out = []
    for f in df.schema.fields:
        if f.name in names:
            i = names.index(f.name)
            out.append(F.coalesce(value(df, f.name), F.col(f"_f_{i}")).alias(f.name))
        else:
            out.append(c(f.name))
    return joined.select(*out)


def fill_mean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill gaps of numeric columns with the column mean; they become double."""
    names = _numeric_listed(df, columns)
    stats = df.agg(*[F.avg(value(df, n)).alias(f"_f_{i}") for i, n in enumerate(names)]) if names else None
    return _fill_with(df, stats, names)


def fill_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill gaps of numeric columns with the exact (interpolated) median; they become double."""
    names = _numeric_listed(df, columns)
    if not names:
        return df
    medians = quantile_row(df, {f"_f_{i}": value(df, n) for i, n in enumerate(names)}, [0.5])
    stats = medians.select(*[F.col(f"_f_{i}")[0].alias(f"_f_{i}") for i in range(len(names))])
    return _fill_with(df, stats, names)


def column_mode(df: DataFrame, name: str, alias: str = "_mode") -> DataFrame:
    """One row: the most frequent non-null value of ``name``, the smallest on ties.

    Values are counted by a grouped aggregate, then one ``min_by`` over the
    distinct values picks the winner, so no buffer holds every value at once.
    """
    col = c(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        col = value(df, name)
    counts = df.select(col.alias("_v")).filter(F.col("_v").isNotNull()).groupBy("_v").agg(
        F.count(F.lit(1)).alias("_n"))
    best = counts.agg(F.min_by("_v", F.struct((-F.col("_n")).alias("n"), F.col("_v").alias("v"))).alias(alias))
    return best


def fill_mode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill gaps of any column with its most frequent value (smallest on ties); types are kept."""
    cols = list(columns) if columns else df.columns
    require_columns(df, cols)
    stats = None
    for i, n in enumerate(cols):
        one = column_mode(df, n, f"_f_{i}")
        stats = one if stats is None else stats.crossJoin(one)
    joined = df.crossJoin(F.broadcast(stats))
    out = []
    for f in df.schema.fields:
        if f.name in cols:
            i = cols.index(f.name)
            cur = value(df, f.name) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else c(f.name)
            out.append(F.coalesce(cur, F.col(f"_f_{i}")).cast(f.dataType).alias(f.name))
        else:
            out.append(c(f.name))
    return joined.select(*out)


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: all rows, distinct rows (null equals null) and rows repeating an earlier one."""
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return total.crossJoin(distinct).select(
        "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None,
                    order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Keep the first row per key under ``order_by``; null keys are equal.

    With no subset, whole rows are the key. The first row per key is picked by
    a ``min_by`` aggregate, which combines partially before the shuffle, so a
    key holding a third of the table does not land on one sorting task.
    ``order_by`` takes ascending column names or columns.
    """
    if not subset:
        return df.distinct()
    require_columns(df, subset)
    if not order_by:
        return df.dropDuplicates(list(subset))
    order = [c(o) if isinstance(o, str) else o for o in order_by]
    keep = (df.groupBy(*[c(k).alias(f"_k{i}") for i, k in enumerate(subset)])
            .agg(F.min_by(F.struct(*[c(n) for n in df.columns]), F.struct(*order)).alias("_row")))
    return keep.select(*[F.col("_row")[n].alias(n) for n in df.columns])


def iqr_fences(df: DataFrame, column: str, threshold: float = 1.5) -> DataFrame:
    """One row: Q1, Q3 and the fences Q1 − t·IQR and Q3 + t·IQR."""
    q = quantile_row(df, {"_q": value(df, column)}, [0.25, 0.75])
    return q.select(F.col("_q")[0].alias("_q1"), F.col("_q")[1].alias("_q3")).select(
        "_q1", "_q3", (F.col("_q1") - threshold * (F.col("_q3") - F.col("_q1"))).alias("_lo"),
        (F.col("_q3") + threshold * (F.col("_q3") - F.col("_q1"))).alias("_hi"))


def filter_outliers_iqr(df: DataFrame, column: str, threshold: float = 1.5) -> DataFrame:
    """Keep rows inside the interquartile fences, bounds included; missing values are dropped."""
    require_columns(df, [column])
    fences = iqr_fences(df, column, threshold)
    x = value(df, column)
    return (df.crossJoin(F.broadcast(fences)).filter(x.between(F.col("_lo"), F.col("_hi")))
            .select(*[c(n) for n in df.columns]))


def filter_outliers_zscore(df: DataFrame, column: str, threshold: float = 3.0) -> DataFrame:
    """Keep rows with abs(z) < threshold using the sample deviation; a constant column keeps all."""
    require_columns(df, [column])
    x = value(df, column)
    stats = df.agg(F.avg(x).alias("_m"), F.stddev_samp(x).alias("_s"))
    z = F.when(F.col("_s").isNull() | (F.col("_s") == 0), F.lit(0.0)).otherwise(F.abs(x - F.col("_m")) / F.col("_s"))
    return (df.crossJoin(F.broadcast(stats)).filter(x.isNotNull() & (z < threshold))
            .select(*[c(n) for n in df.columns]))


def level_codes(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` numbered 0..k−1 in sorted order.

    Numbering uses range-bucketed positions, so a column with many distinct
    values is not sorted on one task.
    """
    levels = df.select(c(column).alias("_level")).filter(F.col("_level").isNotNull()).distinct()
    ranked = with_position(levels, [F.col("_level")], name="_pos")
    return ranked.select("_level", (F.col("_pos") - 1).cast("int").alias("_code"))


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value by its 0-based position among sorted distinct values; null is k."""
    require_columns(df, columns)
    out = df
    for n in columns:
        codes = level_codes(df, n)
        k = codes.agg(F.count(F.lit(1)).cast("int").alias("_k"))
        out = (out.join(codes, c(n).eqNullSafe(F.col("_level")), "left").crossJoin(F.broadcast(k))
               .withColumn(n, F.coalesce(F.col("_code"), F.col("_k")).cast("int")).drop("_level", "_code", "_k"))
    return out.select(*[c(n) for n in df.columns])


def one_hot_encode(df: DataFrame, columns: Sequence[str], drop_first: bool = False,
                   max_levels: int = 1000) -> DataFrame:
    """Replace each column with 0/1 int columns ``<column>_<level>``, levels sorted; null is all zeros.

    The level list is read first and capped at ``max_levels`` per column.
    """
    require_columns(df, columns)
    keep = [c(n) for n in df.columns if n not in columns]
    added = []
    for n in columns:
        levels = [r[0] for r in df.select(c(n)).filter(c(n).isNotNull()).distinct().orderBy(c(n))
                  .limit(max_levels + 1).collect()]
        if len(levels) > max_levels:
            raise ValueError(f"{n} has more than {max_levels} levels")
        for lv in levels[1:] if drop_first else levels:
            name = f"{n}_{lv}"
            if name in df.columns or name in [a[0] for a in added]:
                raise ValueError(f"dummy column name collides: {name}")
            added.append((name, F.coalesce((c(n) == F.lit(lv)).cast("int"), F.lit(0)).alias(name)))
    return df.select(*keep, *[a[1] for a in added])


def scale_standard(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x − mean) / population deviation per column; a constant column becomes 0; gaps stay."""
    require_columns(df, columns)
    stats = df.agg(*[F.avg(value(df, n)).alias(f"_m{i}") for i, n in enumerate(columns)],
                   *[F.stddev_pop(value(df, n)).alias(f"_s{i}") for i, n in enumerate(columns)])
    joined = df.crossJoin(F.broadcast(stats))
    out = []
    for f in df.schema.fields:
        if f.name in columns:
            i = list(columns).index(f.name)
            x, m, s = value(df, f.name), F.col(f"_m{i}"), F.col(f"_s{i}")
            out.append(F.when(x.isNull(), None).when(s == 0, 0.0).otherwise((x - m) / s).alias(f.name))
        else:
            out.append(c(f.name))
    return joined.select(*out)


def scale_minmax(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x − min) / (max − min) per column; a constant column becomes 0; gaps stay."""
    require_columns(df, columns)
    stats = df.agg(*[F.min(value(df, n)).alias(f"_lo{i}") for i, n in enumerate(columns)],
                   *[F.max(value(df, n)).alias(f"_hi{i}") for i, n in enumerate(columns)])
    joined = df.crossJoin(F.broadcast(stats))
    out = []
    for f in df.schema.fields:
        if f.name in columns:
            i = list(columns).index(f.name)
            x, lo, hi = value(df, f.name), F.col(f"_lo{i}"), F.col(f"_hi{i}")
            out.append(F.when(x.isNull(), None).when(hi == lo, 0.0).otherwise((x - lo) / (hi - lo)).alias(f.name))
        else:
            out.append(c(f.name))
    return joined.select(*out)
