"""Hypothesis-test jobs over the trial, survey and purchase tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.operators import inference
from bunseki.plans.common import table


def _trial(spark, data_dir):
    return table(spark, data_dir, "trial_measurements")


def ttest_one_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the mean baseline score 60?"""
    return inference.ttest_one_sample(_trial(spark, data_dir), "before_score", 60.0)


def ttest_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of control against variant A, pooled variance."""
    return inference.ttest_independent(_trial(spark, data_dir), "after_score", "arm", ["control", "variant_a"])


def ttest_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline against outcome on the same subjects."""
    return inference.ttest_paired(_trial(spark, data_dir), "before_score", "after_score")


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm × conversion independence."""
    return inference.chi_square(_trial(spark, data_dir), "arm", "converted")


def expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender × region observed and expected counts."""
    return inference.expected_counts(table(spark, data_dir, "survey_responses"), "gender", "region").select(
        "gender", "region", "observed", "expected", "below_5")


def adjusted_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store × payment residuals."""
    return inference.adjusted_residuals(table(spark, data_dir, "purchase_log"), "store", "payment_method")


def association_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramér's V of store × category."""
    return inference.association_strength(table(spark, data_dir, "purchase_log"), "store", "product_category")


def fisher_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact test of conversion between control and variant A."""
    trial = _trial(spark, data_dir).filter(F.col("arm").isin("control", "variant_a"))
    return inference.fisher_exact(trial, "arm", "converted")


def anova_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the purchase amount differ by payment method?"""
    return inference.anova_oneway(table(spark, data_dir, "purchase_log"), "total_amount", "payment_method")


def anova_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics per payment method."""
    return inference.anova_group_stats(table(spark, data_dir, "purchase_log"), "total_amount", "payment_method")


def sample_size_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: effect of variant A on the outcome and the sample needed to detect it."""
    return inference.sample_size_means(_trial(spark, data_dir), "after_score", "arm", "variant_a", "control",
                                       by=["site"])


def sample_size_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: conversion of control and variant A and the sample needed per arm."""
    return inference.sample_size_proportions(_trial(spark, data_dir), "converted", "arm", "control", "variant_a",
                                             by=["site"])


# DuckDB statements of the same results (tests whose p-values need a t or F
# distribution are checked against printed critical values in the tests instead).

def _cells_sql(table_name: str, a: str, b: str, where: str = "") -> str:
    cond = f"{a} IS NOT NULL AND {b} IS NOT NULL" + (f" AND {where}" if where else "")
    return f"""
WITH kept AS (SELECT {a} AS a, {b} AS b FROM {table_name} WHERE {cond}),
cells AS (
    SELECT r.a, c.b, count(k.a) AS o
    FROM (SELECT DISTINCT a FROM kept) r CROSS JOIN (SELECT DISTINCT b FROM kept) c
    LEFT JOIN kept k ON k.a = r.a AND k.b = c.b GROUP BY r.a, c.b),
e AS (SELECT a, b, o, sum(o) OVER (PARTITION BY a) AS rt, sum(o) OVER (PARTITION BY b) AS ct,
             sum(o) OVER () AS n FROM cells)
"""


EXPECTED_COUNTS_SQL = _cells_sql("survey_responses", "gender", "region") + """
SELECT a AS gender, b AS region, o AS observed, rt * ct / n AS expected, rt * ct / n < 5 AS below_5 FROM e
"""

ADJUSTED_RESIDUALS_SQL = _cells_sql("purchase_log", "store", "payment_method") + """
SELECT a AS store, b AS payment_method, o AS observed, rt * ct / n AS expected, o - rt * ct / n AS residual,
       CASE WHEN sqrt(rt * ct / n * (1 - rt / n) * (1 - ct / n)) = 0 THEN 0.0
            ELSE (o - rt * ct / n) / sqrt(rt * ct / n * (1 - rt / n) * (1 - ct / n)) END AS adjusted,
       abs(CASE WHEN sqrt(rt * ct / n * (1 - rt / n) * (1 - ct / n)) = 0 THEN 0.0
            ELSE (o - rt * ct / n) / sqrt(rt * ct / n * (1 - rt / n) * (1 - ct / n)) END) > 1.96 AS notable
FROM e
"""

ASSOCIATION_STRENGTH_SQL = _cells_sql("purchase_log", "store", "product_category") + """,
s AS (SELECT max(n) AS n, CAST(count(DISTINCT a) AS INTEGER) AS r, CAST(count(DISTINCT b) AS INTEGER) AS c,
             list(struct_pack(o := o, ex := rt * ct / n)) AS cells FROM e),
x AS (SELECT n, r, c, (SELECT sum(pow(greatest(abs(u.o - u.ex) - CASE WHEN (r - 1) * (c - 1) = 1 THEN 0.5 ELSE 0 END,
                                              0), 2) / u.ex) FROM (SELECT unnest(cells) AS u)) AS chi2 FROM s)
SELECT n, r, c, chi2, CASE WHEN least(r, c) > 1 THEN sqrt(chi2 / (n * (least(r, c) - 1))) END AS cramers_v,
       CASE WHEN r = 2 AND c = 2 THEN sqrt(chi2 / n) END AS phi
FROM x
"""

FISHER_EXACT_SQL = """
WITH kept AS (SELECT arm, converted FROM trial_measurements
              WHERE arm IN ('control', 'variant_a') AND arm IS NOT NULL AND converted IS NOT NULL),
c AS (SELECT count_if(arm = 'control' AND converted = 0) AS x11, count_if(arm = 'control' AND converted = 1) AS x12,
             count_if(arm = 'variant_a' AND converted = 0) AS x21, count_if(arm = 'variant_a' AND converted = 1) AS x22
      FROM kept),
m AS (SELECT *, x11 + x12 AS r1, x11 + x21 AS c1, x11 + x12 + x21 + x22 AS n FROM c),
t AS (SELECT m.*, g.x,
             lgamma(r1 + 1) + lgamma(n - r1 + 1) + lgamma(c1 + 1) + lgamma(n - c1 + 1) - lgamma(n + 1)
             - lgamma(g.x + 1) - lgamma(r1 - g.x + 1) - lgamma(c1 - g.x + 1) - lgamma(n - r1 - c1 + g.x + 1) AS lp,
             lgamma(r1 + 1) + lgamma(n - r1 + 1) + lgamma(c1 + 1) + lgamma(n - c1 + 1) - lgamma(n + 1)
             - lgamma(x11 + 1) - lgamma(r1 - x11 + 1) - lgamma(c1 - x11 + 1) - lgamma(n - r1 - c1 + x11 + 1) AS lobs
      FROM m, range(CAST(greatest(0, c1 - (n - r1)) AS BIGINT), CAST(least(r1, c1) + 1 AS BIGINT)) g(x))
SELECT CAST(x11 AS BIGINT) AS x11, CAST(x12 AS BIGINT) AS x12, CAST(x21 AS BIGINT) AS x21, CAST(x22 AS BIGINT) AS x22,
       CASE WHEN x12 * x21 = 0 THEN NULL ELSE x11 * x22 / (x12 * x21)::DOUBLE END AS odds_ratio,
       least(sum(CASE WHEN lp <= lobs + ln(1 + 1e-7) THEN exp(lp) END), 1.0) AS p
FROM t GROUP BY x11, x12, x21, x22
"""

ANOVA_GROUP_STATS_SQL = """
SELECT payment_method, count(*) AS n, avg(total_amount) AS mean, stddev_samp(total_amount) AS sd
FROM purchase_log WHERE payment_method IS NOT NULL AND total_amount IS NOT NULL GROUP BY payment_method
"""

# Standard normal quantiles: z(0.975) and z(0.8).
_Z = 1.959963984540054 + 0.8416212335729143

SAMPLE_SIZE_MEANS_SQL = f"""
WITH v AS (SELECT site, arm, CASE WHEN isnan(after_score) THEN NULL ELSE after_score END AS x FROM trial_measurements),
g AS (SELECT site, count_if(arm = 'variant_a') AS n1, count_if(arm = 'control') AS n2,
             avg(CASE WHEN arm = 'variant_a' THEN x END) AS m1, avg(CASE WHEN arm = 'control' THEN x END) AS m2,
             var_samp(CASE WHEN arm = 'variant_a' THEN x END) AS v1, var_samp(CASE WHEN arm = 'control' THEN x END) AS v2
      FROM v WHERE x IS NOT NULL AND arm IN ('variant_a', 'control') GROUP BY site),
d AS (SELECT site, abs(m1 - m2) / sqrt(((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2)) AS d FROM g)
SELECT site, d, CAST(CASE WHEN d > 0 THEN ceil(2 * pow({_Z} / d, 2)) END AS BIGINT) AS n_per_arm,
       CAST(2 * CASE WHEN d > 0 THEN ceil(2 * pow({_Z} / d, 2)) END AS BIGINT) AS n_total,
       CASE WHEN d < 0.2 THEN 'negligible' WHEN d < 0.5 THEN 'small' WHEN d < 0.8 THEN 'medium' ELSE 'large' END AS band
FROM d
"""

SAMPLE_SIZE_PROPORTIONS_SQL = f"""
WITH g AS (SELECT site, avg(CASE WHEN arm = 'control' THEN (converted = 1)::INTEGER::DOUBLE END) AS p1,
                  avg(CASE WHEN arm = 'variant_a' THEN (converted = 1)::INTEGER::DOUBLE END) AS p2
           FROM trial_measurements WHERE converted IS NOT NULL GROUP BY site)
SELECT site, p1, p2,
       CAST(CASE WHEN p1 <> p2 THEN ceil(2 * ((p1 + p2) / 2) * (1 - (p1 + p2) / 2) * pow({_Z} / (p1 - p2), 2)) END
            AS BIGINT) AS n_per_arm,
       CAST(2 * CASE WHEN p1 <> p2 THEN ceil(2 * ((p1 + p2) / 2) * (1 - (p1 + p2) / 2) * pow({_Z} / (p1 - p2), 2)) END
            AS BIGINT) AS n_total
FROM g
"""
