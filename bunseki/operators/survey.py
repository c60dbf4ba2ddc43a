"""Survey analytics: Likert items and net promoter score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunseki.functions.columns import c, require_columns, value


def _stack(df: DataFrame, items: Sequence[str]) -> DataFrame:
    require_columns(df, items)
    return df.select(F.inline(F.array(*[F.struct(F.lit(n).alias("item"), value(df, n).alias("_x"))
                                        for n in items]))).filter(F.col("_x").isNotNull())


def likert_summary(df: DataFrame, items: Sequence[str]) -> DataFrame:
    """Per item: count, mean, sample std, min, exact quartiles, max and the smallest mode."""
    stacked = _stack(df, items)
    counts = stacked.groupBy("item", "_x").agg(F.count(F.lit(1)).alias("_n"))
    modes = counts.groupBy("item").agg(
        F.min_by("_x", F.struct((-F.col("_n")).alias("n"), F.col("_x").alias("x"))).cast("long").alias("mode"))
    mom = stacked.groupBy("item").agg(F.count(F.lit(1)).alias("count"), F.avg("_x").alias("mean"),
                                      F.stddev_samp("_x").alias("std"), F.min("_x").alias("min"),
                                      F.max("_x").alias("max"))
    qs = counts.groupBy("item").agg(F.percentile("_x", [0.25, 0.5, 0.75], F.col("_n")).alias("_q"))
    order = F.create_map(*[x for i, n in enumerate(items) for x in (F.lit(n), F.lit(i))])
    return (mom.join(qs, "item").join(modes, "item").select(
        "item", "count", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"), "max", "mode").orderBy(order[F.col("item")]))


def likert_distribution(df: DataFrame, items: Sequence[str]) -> DataFrame:
    """Count and % of each answer per item; the % base is the item's non-missing answers."""
    stacked = _stack(df, items)
    counts = stacked.groupBy("item", F.col("_x").cast("long").alias("answer")).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("item")
    return counts.withColumn("pct", 100.0 * F.col("count") / F.sum("count").over(w))


def nps_bands(score: Column) -> dict[str, Column]:
    return {"promoters": score >= 9, "passives": (score >= 7) & (score <= 8), "detractors": score <= 6}


def nps_aggs(score: Column) -> list[Column]:
    bands = nps_bands(score)
    answers = F.count(score)
    out = [answers.alias("answers")] + [F.count_if(cond).alias(name) for name, cond in bands.items()]
    out.append(F.try_divide(100.0 * (F.count_if(bands["promoters"]) - F.count_if(bands["detractors"])), answers)
               .alias("nps"))
    return out


def nps_rating(nps: Column) -> Column:
    return F.when(nps > 50, "excellent").when(nps > 0, "good").otherwise("needs_improvement")


def nps(df: DataFrame, column: str) -> DataFrame:
    """One row: answers, promoters (≥ 9), passives (7–8), detractors (≤ 6), shares, NPS and its rating."""
    require_columns(df, [column])
    s = value(df, column)
    base = df.agg(*nps_aggs(s))
    pct = {n: F.try_divide(100.0 * F.col(n), F.col("answers")) for n in ("promoters", "passives", "detractors")}
    return base.select("answers", "promoters", "passives", "detractors",
                       pct["promoters"].alias("promoter_pct"), pct["passives"].alias("passive_pct"),
                       pct["detractors"].alias("detractor_pct"), "nps", nps_rating(F.col("nps")).alias("rating"))


def nps_by(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Answers, band counts and NPS per group of ``by``; rows with a null key or score are dropped."""
    require_columns(df, [column, *by])
    s = value(df, column)
    cond = s.isNotNull()
    for k in by:
        cond = cond & c(k).isNotNull()
    return df.filter(cond).groupBy(*[c(k).alias(k) for k in by]).agg(*nps_aggs(s))


def nps_band(score: Column) -> Column:
    return F.when(score >= 9, "promoter").when(score >= 7, "passive").otherwise("detractor")


def nps_distribution(df: DataFrame, column: str) -> DataFrame:
    """Answers per score with its band: promoter (≥ 9), passive (≥ 7) or detractor."""
    require_columns(df, [column])
    return (df.filter(c(column).isNotNull()).groupBy(c(column).alias("score")).agg(F.count(F.lit(1)).alias("count"))
            .withColumn("band", nps_band(F.col("score"))))
