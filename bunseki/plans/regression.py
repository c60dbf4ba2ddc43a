"""Regression and conjoint jobs over survey answers and conjoint ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bunseki.operators import regression
from bunseki.plans.common import table

XS = ["q1_satisfaction", "q2_quality", "q3_price", "q4_service"]
Y = "nps_score"
ATTRIBUTES = ["brand", "price", "screen", "battery"]


def _fit(spark, data_dir, with_mae=True):
    return regression.ols(table(spark, data_dir, "survey_responses"), XS, Y, with_mae=with_mae)


def ols_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation score on satisfaction."""
    return regression.ols_simple(table(spark, data_dir, "survey_responses"), "q1_satisfaction", Y)


def ols_multiple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of recommendation on four ratings."""
    return regression.ols_coefficients(_fit(spark, data_dir, with_mae=False))


def ols_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of that regression."""
    return regression.ols_fit_stats(_fit(spark, data_dir))


def ols_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-fold contiguous cross-validated R² in respondent order."""
    return regression.ols_cross_validate(table(spark, data_dir, "survey_responses"), XS, Y, ["respondent_id"])


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation of the four ratings."""
    return regression.vif(table(spark, data_dir, "survey_responses"), XS)


def standardized_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients on standardised predictors, ranked."""
    return regression.standardized_coefficients(_fit(spark, data_dir, with_mae=False))


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, fitted and residual per fitted response."""
    return regression.ols_residuals(_fit(spark, data_dir, with_mae=False), ids=["respondent_id"])


def qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q points of the residuals."""
    res = regression.ols_residuals(_fit(spark, data_dir, with_mae=False))
    return regression.qq_normal(res, "residual")


def _conjoint(spark, data_dir):
    return regression.conjoint_fit(table(spark, data_dir, "conjoint_ratings"), "rating", ATTRIBUTES)


def conjoint_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating on dummy-coded brand, price, screen and battery."""
    return regression.conjoint_table(_conjoint(spark, data_dir))


def conjoint_part_worths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utility of every attribute level."""
    return regression.part_worths(_conjoint(spark, data_dir))


def conjoint_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative importance of each attribute."""
    return regression.importance(regression.part_worths(_conjoint(spark, data_dir)))


# DuckDB statement of the simple regression.

OLS_SIMPLE_SQL = """
WITH k AS (SELECT q1_satisfaction::DOUBLE AS x, nps_score::DOUBLE AS y FROM survey_responses
           WHERE q1_satisfaction IS NOT NULL AND nps_score IS NOT NULL),
f AS (SELECT count(*) AS n, regr_sxy(y, x) / regr_sxx(y, x) AS slope,
             avg(y) - regr_sxy(y, x) / regr_sxx(y, x) * avg(x) AS intercept,
             regr_syy(y, x) AS sst, regr_syy(y, x) - regr_sxy(y, x) * regr_sxy(y, x) / regr_sxx(y, x) AS sse FROM k)
SELECT f.n, f.slope, f.intercept, 1 - f.sse / f.sst AS r2, sqrt(f.sse / f.n) AS rmse,
       (SELECT avg(abs(k.y - f.intercept - f.slope * k.x)) FROM k) AS mae
FROM f
"""
