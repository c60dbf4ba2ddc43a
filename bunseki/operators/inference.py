"""Hypothesis tests as aggregates followed by column arithmetic.

Each test reduces the rows to a few sums in one job; p-values come from
Commons Math special functions on the aggregated row (see ``functions.dist``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunseki.functions import dist
from bunseki.functions.columns import c, require_columns, value
from bunseki.operators.aggregate import contingency


def ttest_one_sample(df: DataFrame, column: str, mu: float = 0.0) -> DataFrame:
    """One row: n, mean, sample sd, t = (mean − mu)/(sd/√n), df = n − 1, two-sided p."""
    require_columns(df, [column])
    x = value(df, column)
    base = df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"))
    t = F.when(F.col("sd") > 0, (F.col("mean") - mu) / (F.col("sd") / F.sqrt("n")))
    return (base.withColumn("t", t).withColumn("df", F.col("n") - 1)
            .withColumn("p", dist.t_two_sided_p(F.col("t"), F.col("df"))))


def ttest_independent(df: DataFrame, column: str, group: str, levels: Sequence[str] | None = None) -> DataFrame:
    """Pooled-variance two-sample t test between two levels; group 1 is ``levels[0]``.

    Without ``levels`` the two present levels are taken in sorted order; more or
    fewer than two is an error, as is a given level without a row. A level with a single
    row adds nothing to the pooled variance; with one row each there is no test.
    """
    require_columns(df, [column, group])
    x = value(df, column)
    rows = df.filter(c(group).isNotNull() & x.isNotNull())
    if levels is None:
        found = [r[0] for r in rows.select(c(group)).distinct().orderBy(c(group)).limit(3).collect()]
        if len(found) != 2:
            raise ValueError(f"{group} must have exactly two levels, found {found}")
        levels = found
    a, b = levels
    g = c(group)
    base = rows.agg(
        F.count_if(g == a).alias("n1"), F.count_if(g == b).alias("n2"),
        F.avg(F.when(g == a, x)).alias("mean1"), F.avg(F.when(g == b, x)).alias("mean2"),
        F.var_samp(F.when(g == a, x)).alias("_v1"), F.var_samp(F.when(g == b, x)).alias("_v2"))
    dof = F.col("n1") + F.col("n2") - 2
    spread = lambda n, v: (F.col(n) - 1) * F.coalesce(F.col(v), F.lit(0.0))
    sp2 = F.try_divide(spread("n1", "_v1") + spread("n2", "_v2"), dof)
    t = F.try_divide(F.col("mean1") - F.col("mean2"), F.sqrt(sp2 * (1.0 / F.col("n1") + 1.0 / F.col("n2"))))
    absent = F.raise_error(F.lit(f"each of the levels {a} and {b} of {group} needs a row"))
    t = F.when((F.col("n1") == 0) | (F.col("n2") == 0), absent).otherwise(t)
    return (base.withColumn("t", t).withColumn("df", dof.cast("long"))
            .withColumn("p", dist.t_two_sided_p(F.col("t"), F.col("df")))
            .select("n1", "n2", "mean1", "mean2", "t", "df", "p"))


def ttest_paired(df: DataFrame, a: str, b: str) -> DataFrame:
    """Paired t test of a − b over rows where both are present."""
    require_columns(df, [a, b])
    xa, xb = value(df, a), value(df, b)
    rows = df.select(xa.alias("_a"), xb.alias("_b")).filter(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    d = F.col("_a") - F.col("_b")
    base = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("_a").alias("mean_a"), F.avg("_b").alias("mean_b"),
                    F.avg(d).alias("mean_diff"), F.stddev_samp(d).alias("sd_diff"))
    t = F.when(F.col("sd_diff") > 0, F.col("mean_diff") / (F.col("sd_diff") / F.sqrt("n")))
    return (base.withColumn("t", t).withColumn("df", F.col("n") - 1)
            .withColumn("p", dist.t_two_sided_p(F.col("t"), F.col("df"))))


def expected_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Observed and expected counts of every present level pair, and whether E < 5."""
    cells = contingency(df, a, b).withColumnRenamed("count", "observed")
    ra, cb = Window.partitionBy(a), Window.partitionBy(b)
    total = cells.agg(F.sum("observed").alias("_n"))
    return (cells.crossJoin(F.broadcast(total))
            .withColumn("_row", F.sum("observed").over(ra)).withColumn("_col", F.sum("observed").over(cb))
            .withColumn("expected", F.col("_row") * F.col("_col") / F.col("_n"))
            .withColumn("below_5", F.col("expected") < 5))


def chi_square_stats(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: n, levels, df, chi2 (Yates-corrected when df = 1) and its p-value."""
    e = expected_counts(df, a, b)
    base = e.agg(F.first("_n").alias("n"), F.count_distinct(a).cast("int").alias("row_levels"),
                 F.count_distinct(b).cast("int").alias("col_levels"),
                 F.collect_list(F.struct("observed", "expected")).alias("_cells"))
    dof = ((F.col("row_levels") - 1) * (F.col("col_levels") - 1)).cast("int")
    k = F.when(dof == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    chi2 = F.aggregate("_cells", F.lit(0.0), lambda acc, x: acc + F.pow(
        F.greatest(F.abs(x["observed"] - x["expected"]) - k, F.lit(0.0)), 2) / x["expected"])
    return (base.withColumn("df", dof).withColumn("chi2", chi2).withColumn("yates", dof == 1)
            .withColumn("p", dist.chi2_upper_p(F.col("chi2"), F.col("df")))
            .select("n", "row_levels", "col_levels", "df", "chi2", "p", "yates"))


def chi_square(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson's chi-square test of independence (levels × levels cells, held as one array)."""
    return chi_square_stats(df, a, b)


def adjusted_residuals(df: DataFrame, a: str, b: str) -> DataFrame:
    """Per cell: O, E, O − E and the adjusted residual; notable beyond ±1.96."""
    e = expected_counts(df, a, b)
    div = F.sqrt(F.col("expected") * (1 - F.col("_row") / F.col("_n")) * (1 - F.col("_col") / F.col("_n")))
    adj = F.when(div == 0, F.lit(0.0)).otherwise((F.col("observed") - F.col("expected")) / div)
    return e.select(a, b, "observed", "expected", (F.col("observed") - F.col("expected")).alias("residual"),
                    adj.alias("adjusted"), (F.abs(adj) > 1.96).alias("notable"))


def association_strength(df: DataFrame, a: str, b: str) -> DataFrame:
    """Cramér's V and, for a 2×2 table, phi, from the (corrected when df = 1) chi-square."""
    s = chi_square_stats(df, a, b)
    r, k = F.col("row_levels"), F.col("col_levels")
    v = F.when(F.least(r, k) > 1, F.sqrt(F.col("chi2") / (F.col("n") * (F.least(r, k) - 1))))
    phi = F.when((r == 2) & (k == 2), F.sqrt(F.col("chi2") / F.col("n")))
    return s.select("n", r.alias("r"), k.alias("c"), "chi2", v.alias("cramers_v"), phi.alias("phi"))


def fisher_exact(df: DataFrame, a: str, b: str) -> DataFrame:
    """Fisher's exact test of a 2×2 table: the cells, odds ratio and two-sided p.

    The p-value sums the hypergeometric probabilities of every table with the
    observed margins that is no likelier than the observed one (relative
    tolerance 1e−7). The tables are enumerated with ``sequence`` on the one
    aggregated row; log-probabilities use ``logGamma``.
    """
    cells = contingency(df, a, b)
    levels_a = [r[0] for r in cells.select(a).distinct().orderBy(a).collect()]
    levels_b = [r[0] for r in cells.select(b).distinct().orderBy(b).collect()]
    if len(levels_a) != 2 or len(levels_b) != 2:
        raise ValueError("both columns must have exactly two levels")
    cell = {}
    for i, la in enumerate(levels_a):
        for j, lb in enumerate(levels_b):
            cell[f"x{i + 1}{j + 1}"] = F.sum(F.when((F.col(a) == la) & (F.col(b) == lb), F.col("count")))
    base = cells.agg(*[v.cast("long").alias(k) for k, v in cell.items()])
    r1 = F.col("x11") + F.col("x12")
    c1 = F.col("x11") + F.col("x21")
    n = F.col("x11") + F.col("x12") + F.col("x21") + F.col("x22")
    with_m = base.withColumn("_r1", r1).withColumn("_c1", c1).withColumn("_n", n)

    def log_p(x: Column) -> Column:
        r1_, c1_, n_ = F.col("_r1"), F.col("_c1"), F.col("_n")
        return (dist.log_gamma(r1_ + 1) + dist.log_gamma(n_ - r1_ + 1) + dist.log_gamma(c1_ + 1)
                + dist.log_gamma(n_ - c1_ + 1) - dist.log_gamma(n_ + 1) - dist.log_gamma(x + 1)
                - dist.log_gamma(r1_ - x + 1) - dist.log_gamma(c1_ - x + 1) - dist.log_gamma(n_ - r1_ - c1_ + x + 1))

    lo = F.greatest(F.lit(0), F.col("_c1") - (F.col("_n") - F.col("_r1")))
    hi = F.least(F.col("_r1"), F.col("_c1"))
    tables = with_m.withColumn("_x", F.explode(F.sequence(lo, hi))).withColumn("_lp", log_p(F.col("_x")))
    obs = with_m.select(log_p(F.col("x11")).alias("_lobs"))
    p = (tables.crossJoin(obs).agg(F.sum(F.when(F.col("_lp") <= F.col("_lobs") + F.log1p(F.lit(1e-7)),
                                                 F.exp("_lp"))).alias("p")))
    odds = F.try_divide(F.col("x11") * F.col("x22"), (F.col("x12") * F.col("x21")).cast("double"))
    return base.crossJoin(p).select("x11", "x12", "x21", "x22", odds.alias("odds_ratio"),
                                    F.least(F.col("p"), F.lit(1.0)).alias("p"))


def anova_group_stats(df: DataFrame, value_: str, group: str) -> DataFrame:
    """Count, mean and sample deviation per group (null keys and values dropped)."""
    require_columns(df, [value_, group])
    x = value(df, value_)
    return (df.filter(c(group).isNotNull() & x.isNotNull()).groupBy(c(group).alias(group))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd")))


def anova_oneway(df: DataFrame, value_: str, group: str) -> DataFrame:
    """One-way ANOVA: k, n, SSB, SSW, degrees of freedom, F and its upper-tail p."""
    require_columns(df, [value_, group])
    x = value(df, value_)
    per = (df.filter(c(group).isNotNull() & x.isNotNull()).groupBy(c(group).alias("_g"))
           .agg(F.count(F.lit(1)).alias("_n"), F.avg(x).alias("_m"), F.var_pop(x).alias("_v")))
    tot = per.agg(F.count(F.lit(1)).cast("int").alias("k"), F.sum("_n").alias("n"),
                  (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("_gm"))
    out = per.crossJoin(F.broadcast(tot)).groupBy("k", "n", "_gm").agg(
        F.sum(F.col("_n") * F.pow(F.col("_m") - F.col("_gm"), 2)).alias("ssb"),
        F.sum(F.col("_n") * F.col("_v")).alias("ssw"))
    dfb = (F.col("k") - 1).cast("int")
    dfw = (F.col("n") - F.col("k")).cast("long")
    f = F.try_divide(F.try_divide(F.col("ssb"), dfb), F.try_divide(F.col("ssw"), dfw))
    return (out.select("k", "n", "ssb", "ssw", dfb.alias("df_between"), dfw.alias("df_within"), f.alias("f"))
            .withColumn("p", dist.f_upper_p(F.col("f"), F.col("df_between"), F.col("df_within"))))


def cohen_band(d: Column) -> Column:
    return (F.when(d < 0.2, "negligible").when(d < 0.5, "small").when(d < 0.8, "medium").otherwise("large"))


def sample_size_means(df: DataFrame, value_: str, group: str, treatment: str, control: str,
                      by: Sequence[str] = (), alpha: float = 0.05, power: float = 0.8, tails: int = 2) -> DataFrame:
    """Per segment: Cohen's d between two arms and n per arm to detect it."""
    require_columns(df, [value_, group, *by])
    spark = df.sparkSession
    z = dist.z_quantile(spark, 1 - alpha / tails) + dist.z_quantile(spark, power)
    x = value(df, value_)
    g = c(group)
    rows = df.filter(x.isNotNull() & g.isin(treatment, control))
    keys = [c(k).alias(k) for k in by]
    agg = rows.groupBy(*keys).agg(
        F.count_if(g == treatment).alias("_n1"), F.count_if(g == control).alias("_n2"),
        F.avg(F.when(g == treatment, x)).alias("_m1"), F.avg(F.when(g == control, x)).alias("_m2"),
        F.var_samp(F.when(g == treatment, x)).alias("_v1"), F.var_samp(F.when(g == control, x)).alias("_v2"))
    pooled = F.sqrt(((F.col("_n1") - 1) * F.col("_v1") + (F.col("_n2") - 1) * F.col("_v2"))
                    / (F.col("_n1") + F.col("_n2") - 2))
    d = F.try_divide(F.abs(F.col("_m1") - F.col("_m2")), pooled)
    n = F.when(d > 0, F.ceil(2 * F.pow(F.lit(z) / d, 2))).cast("long")
    return agg.select(*by, d.alias("d"), n.alias("n_per_arm"), (2 * n).alias("n_total"), cohen_band(d).alias("band"))


def sample_size_proportions(df: DataFrame, outcome: str, group: str, first: str, second: str,
                            by: Sequence[str] = (), alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Per segment: success shares p1 (``first``) and p2 (``second``) and n per arm to detect the gap."""
    require_columns(df, [outcome, group, *by])
    spark = df.sparkSession
    z = dist.z_quantile(spark, 1 - alpha / 2) + dist.z_quantile(spark, power)
    y = value(df, outcome)
    g = c(group)
    rows = df.filter(y.isNotNull())
    keys = [c(k).alias(k) for k in by]
    agg = rows.groupBy(*keys).agg(F.avg(F.when(g == first, (y == 1).cast("double"))).alias("p1"),
                                  F.avg(F.when(g == second, (y == 1).cast("double"))).alias("p2"))
    pbar = (F.col("p1") + F.col("p2")) / 2
    n = F.when(F.col("p1") != F.col("p2"), F.ceil(2 * pbar * (1 - pbar) * F.pow(
        F.lit(z) / (F.col("p1") - F.col("p2")), 2))).cast("long")
    return agg.select(*by, "p1", "p2", n.alias("n_per_arm"), (2 * n).alias("n_total"))
