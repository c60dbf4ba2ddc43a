"""Cleaning jobs over the workload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.operators import clean
from bunseki.plans.common import table

PROFILE_NUMERIC = ["age", "visits_per_month", "avg_basket_yen", "coupon_use_rate", "gender"]
SCALED = ["visits_per_month", "avg_basket_yen", "coupon_use_rate", "app_sessions_per_week"]
ANSWERS = ["q1_satisfaction", "q2_quality", "q3_price", "q4_service", "q5_recommendation", "nps_score"]


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase log projected onto amount, customer and time, in that order."""
    return clean.select_columns(table(spark, data_dir, "purchase_log"), ["total_amount", "customer_id", "purchased_at"])


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases not paid in cash (unknown payment kept, as != keeps missing values)."""
    return clean.filter_rows(table(spark, data_dir, "purchase_log"), "payment_method", "!=", "現金")


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey responses with every scale answer present."""
    return clean.drop_missing(table(spark, data_dir, "survey_responses"), ANSWERS)


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member profiles with numeric gaps filled by column means."""
    return clean.fill_mean(table(spark, data_dir, "member_profiles"), PROFILE_NUMERIC)


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member profiles with numeric gaps filled by exact column medians."""
    return clean.fill_median(table(spark, data_dir, "member_profiles"), PROFILE_NUMERIC)


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey responses with gaps in gender, region, price rating and feedback filled by the mode."""
    return clean.fill_mode(table(spark, data_dir, "survey_responses"), ["gender", "region", "q3_price", "feedback"])


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of the purchase log."""
    return clean.duplicate_count(table(spark, data_dir, "purchase_log"))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first recorded version of each transaction."""
    return clean.drop_duplicates(table(spark, data_dir, "purchase_log"), ["transaction_id"], [F.col("recorded_at")])


def filter_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose amount lies inside the 1.5·IQR fences."""
    return clean.filter_outliers_iqr(table(spark, data_dir, "purchase_log"), "total_amount", 1.5)


def filter_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose average basket lies within 3 sample deviations of the mean."""
    return clean.filter_outliers_zscore(table(spark, data_dir, "member_profiles"), "avg_basket_yen", 3.0)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey responses with gender and region replaced by sorted level codes."""
    return clean.label_encode(table(spark, data_dir, "survey_responses"), ["gender", "region"])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey responses with gender and region as 0/1 level columns, as dummy coding uses them."""
    return clean.one_hot_encode(table(spark, data_dir, "survey_responses"), ["gender", "region"])


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member behaviour columns standardised by mean and population deviation."""
    return clean.scale_standard(table(spark, data_dir, "member_profiles"), SCALED)


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member behaviour columns rescaled to 0..1."""
    return clean.scale_minmax(table(spark, data_dir, "member_profiles"), SCALED)


# DuckDB statements of the same results.

_PURCHASE_COLUMNS = ("transaction_id, customer_id, purchased_at, recorded_at, store, product_category, product_name, "
                     "quantity, unit_price, total_amount, payment_method")

SELECT_COLUMNS_SQL = "SELECT total_amount, customer_id, purchased_at FROM purchase_log"

FILTER_ROWS_SQL = "SELECT * FROM purchase_log WHERE payment_method IS DISTINCT FROM '現金'"

DROP_MISSING_SQL = """
SELECT * FROM survey_responses
WHERE q1_satisfaction IS NOT NULL AND q2_quality IS NOT NULL AND q3_price IS NOT NULL AND q4_service IS NOT NULL
  AND q5_recommendation IS NOT NULL AND nps_score IS NOT NULL
"""


def _fill_sql(stat: str) -> str:
    cols = ["age", "visits_per_month", "avg_basket_yen", "coupon_use_rate"]
    stats = ", ".join(f"{stat}(CASE WHEN isnan({n}::DOUBLE) THEN NULL ELSE {n}::DOUBLE END) AS f_{n}" for n in cols)
    filled = {n: f"coalesce(CASE WHEN isnan(m.{n}::DOUBLE) THEN NULL ELSE m.{n}::DOUBLE END, s.f_{n}) AS {n}"
              for n in cols}
    order = ["customer_id", "joined_at", "age", "gender", "region", "member_rank", "visits_per_month",
             "avg_basket_yen", "coupon_use_rate", "app_sessions_per_week", "email_open_rate", "tenure_months",
             "churned", "ltv_next_year_yen"]
    select = ", ".join(filled.get(n, f"m.{n}") for n in order)
    return f"WITH s AS (SELECT {stats} FROM member_profiles) SELECT {select} FROM member_profiles m CROSS JOIN s"


FILL_MEAN_SQL = _fill_sql("avg")
FILL_MEDIAN_SQL = _fill_sql("median")

FILL_MODE_SQL = """
WITH g AS (SELECT gender AS v FROM survey_responses WHERE gender IS NOT NULL
           GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1),
r AS (SELECT region AS v FROM survey_responses WHERE region IS NOT NULL
      GROUP BY region ORDER BY count(*) DESC, region LIMIT 1),
p AS (SELECT q3_price AS v FROM survey_responses WHERE q3_price IS NOT NULL
      GROUP BY q3_price ORDER BY count(*) DESC, q3_price LIMIT 1),
f AS (SELECT feedback AS v FROM survey_responses WHERE feedback IS NOT NULL
      GROUP BY feedback ORDER BY count(*) DESC, feedback LIMIT 1)
SELECT s.respondent_id, s.answered_at, s.age, coalesce(s.gender, (SELECT v FROM g)) AS gender,
       coalesce(s.region, (SELECT v FROM r)) AS region, s.q1_satisfaction, s.q2_quality,
       coalesce(s.q3_price, (SELECT v FROM p)) AS q3_price, s.q4_service, s.q5_recommendation, s.nps_score,
       coalesce(s.feedback, (SELECT v FROM f)) AS feedback, s.customer_id
FROM survey_responses s
"""

DUPLICATE_COUNT_SQL = """
SELECT (SELECT count(*) FROM purchase_log) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_log)) AS distinct_rows,
       (SELECT count(*) FROM purchase_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_log))
           AS duplicate_rows
"""

DROP_DUPLICATES_SQL = f"""
SELECT {_PURCHASE_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at) AS rn FROM purchase_log)
WHERE rn = 1
"""

FILTER_OUTLIERS_IQR_SQL = """
WITH q AS (SELECT quantile_cont(total_amount, 0.25) AS q1, quantile_cont(total_amount, 0.75) AS q3 FROM purchase_log)
SELECT p.* FROM purchase_log p CROSS JOIN q
WHERE p.total_amount BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
"""

FILTER_OUTLIERS_ZSCORE_SQL = """
WITH v AS (SELECT *, CASE WHEN isnan(avg_basket_yen) THEN NULL ELSE avg_basket_yen END AS x FROM member_profiles),
s AS (SELECT avg(x) AS m, stddev_samp(x) AS sd FROM v)
SELECT v.* EXCLUDE (x) FROM v CROSS JOIN s
WHERE v.x IS NOT NULL AND (CASE WHEN s.sd IS NULL OR s.sd = 0 THEN 0 ELSE abs(v.x - s.m) / s.sd END) < 3.0
"""

LABEL_ENCODE_SQL = """
WITH g AS (SELECT gender AS v, CAST(row_number() OVER (ORDER BY gender) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT gender FROM survey_responses WHERE gender IS NOT NULL)),
r AS (SELECT region AS v, CAST(row_number() OVER (ORDER BY region) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT region FROM survey_responses WHERE region IS NOT NULL))
SELECT s.respondent_id, s.answered_at, s.age,
       coalesce(g.code, CAST((SELECT count(*) FROM g) AS INTEGER)) AS gender,
       coalesce(r.code, CAST((SELECT count(*) FROM r) AS INTEGER)) AS region,
       s.q1_satisfaction, s.q2_quality, s.q3_price, s.q4_service, s.q5_recommendation, s.nps_score, s.feedback,
       s.customer_id
FROM survey_responses s LEFT JOIN g ON g.v = s.gender LEFT JOIN r ON r.v = s.region
"""


def _scale_sql(kind: str) -> str:
    cols = ["visits_per_month", "avg_basket_yen", "coupon_use_rate", "app_sessions_per_week"]
    clean = {n: f"(CASE WHEN isnan({n}) THEN NULL ELSE {n} END)" for n in cols}
    if kind == "standard":
        stats = ", ".join(f"avg({clean[n]}) AS a_{n}, stddev_pop({clean[n]}) AS b_{n}" for n in cols)
        expr = {n: f"CASE WHEN {clean[n]} IS NULL THEN NULL WHEN s.b_{n} = 0 THEN 0.0 "
                   f"ELSE ({clean[n]} - s.a_{n}) / s.b_{n} END AS {n}" for n in cols}
    else:
        stats = ", ".join(f"min({clean[n]}) AS a_{n}, max({clean[n]}) AS b_{n}" for n in cols)
        expr = {n: f"CASE WHEN {clean[n]} IS NULL THEN NULL WHEN s.b_{n} = s.a_{n} THEN 0.0 "
                   f"ELSE ({clean[n]} - s.a_{n}) / (s.b_{n} - s.a_{n}) END AS {n}" for n in cols}
    order = ["customer_id", "joined_at", "age", "gender", "region", "member_rank", "visits_per_month",
             "avg_basket_yen", "coupon_use_rate", "app_sessions_per_week", "email_open_rate", "tenure_months",
             "churned", "ltv_next_year_yen"]
    return (f"WITH s AS (SELECT {stats} FROM member_profiles) SELECT "
            + ", ".join(expr.get(n, n) for n in order) + " FROM member_profiles CROSS JOIN s")


SCALE_STANDARD_SQL = _scale_sql("standard")
SCALE_MINMAX_SQL = _scale_sql("minmax")
