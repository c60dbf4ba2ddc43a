"""Profiling, distribution and aggregation jobs over the workload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bunseki.operators import aggregate, profile
from bunseki.plans.common import materialize, table

LIKERT = ["q1_satisfaction", "q2_quality", "q3_price", "q4_service", "q5_recommendation"]


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, missing cells and columns per role of the purchase log."""
    return profile.table_summary(table(spark, data_dir, "purchase_log"))


def data_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column profile of the purchase log, written as a table."""
    log = table(spark, data_dir, "purchase_log")
    if not log.take(1):
        raise ValueError("the table is empty: nothing to profile")
    return materialize(profile.column_profile(log), "data_overview")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing and HyperLogLog++ distinct estimate per purchase-log column."""
    return profile.approx_profile(table(spark, data_dir, "purchase_log"))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of purchase amounts and quantities."""
    return profile.approx_quantiles(table(spark, data_dir, "purchase_log"), ["total_amount", "quantity"],
                                    [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey columns with gaps, most missing first."""
    return profile.missing_report(table(spark, data_dir, "survey_responses"))


def page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 (rows 41–60) of the purchase log in arrival order."""
    return profile.page_rows(table(spark, data_dir, "purchase_log"), ["recorded_at", "transaction_id"], 3, 20)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of quantities, prices and amounts."""
    return profile.describe_numeric(table(spark, data_dir, "purchase_log"), ["quantity", "unit_price", "total_amount"])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of stores, payment methods and categories."""
    return profile.value_counts(table(spark, data_dir, "purchase_log"), ["store", "payment_method", "product_category"])


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histograms of members' basket size and visit rate."""
    return profile.histogram(table(spark, data_dir, "member_profiles"), ["avg_basket_yen", "visits_per_month"], 20)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of purchase amounts per category."""
    return profile.box_stats(table(spark, data_dir, "purchase_log"), "total_amount", "product_category")


def kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of trial outcomes per arm."""
    return profile.kde(table(spark, data_dir, "trial_measurements"), "after_score", "arm", 200)


def melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likert answers in long form per respondent."""
    return profile.melt(table(spark, data_dir, "survey_responses"), ["respondent_id"], LIKERT)


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight statistics of amount and quantity per store and payment method."""
    return aggregate.group_aggregate(table(spark, data_dir, "purchase_log"), ["store", "payment_method"],
                                     ["total_amount", "quantity"], aggregate.FUNCS)


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store × payment method counts with margins."""
    return aggregate.crosstab(table(spark, data_dir, "purchase_log"), "store", "payment_method")


def pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean purchase amount per store and category with margins."""
    return aggregate.pivot_table(table(spark, data_dir, "purchase_log"), "store", "product_category",
                                 "total_amount", "mean")


def crosstab_row_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store × payment method counts as % of each store's purchases."""
    return aggregate.crosstab_row_percent(table(spark, data_dir, "purchase_log"), "store", "payment_method")


# DuckDB statements of the same results.

_PURCHASE_FIELDS = [("transaction_id", "string", "categorical"), ("customer_id", "string", "categorical"),
                    ("purchased_at", "timestamp_ntz", "datetime"), ("recorded_at", "timestamp_ntz", "datetime"),
                    ("store", "string", "categorical"), ("product_category", "string", "categorical"),
                    ("product_name", "string", "categorical"), ("quantity", "bigint", "numeric"),
                    ("unit_price", "bigint", "numeric"), ("total_amount", "bigint", "numeric"),
                    ("payment_method", "string", "categorical")]

TABLE_SUMMARY_SQL = "SELECT count(*) AS \"rows\", 11 AS \"columns\", CAST(" + " + ".join(
    f"count_if({n} IS NULL)" for n, _, _ in _PURCHASE_FIELDS) + """ AS BIGINT) AS missing_cells,
    3 AS numeric_columns, 6 AS categorical_columns, 2 AS datetime_columns FROM purchase_log"""

DATA_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS \"column\", {i + 1} AS position, '{t}' AS spark_type, '{r}' AS role, count(*) AS \"rows\", "
    f"count_if({n} IS NULL) AS missing, round_even(100.0 * count_if({n} IS NULL) / count(*), 2) AS missing_pct, "
    f"count(DISTINCT {n}) AS \"distinct\" FROM purchase_log"
    for i, (n, t, r) in enumerate(_PURCHASE_FIELDS))

_SURVEY_COLUMNS = ["respondent_id", "answered_at", "age", "gender", "region", "q1_satisfaction", "q2_quality",
                   "q3_price", "q4_service", "q5_recommendation", "nps_score", "feedback", "customer_id"]

MISSING_REPORT_SQL = "WITH m AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS col, {i} AS pos, count_if({n} IS NULL) AS missing, count(*) AS n FROM survey_responses"
    for i, n in enumerate(_SURVEY_COLUMNS)) + """)
SELECT col AS "column", missing, round_even(100.0 * missing / n, 2) AS missing_pct,
       CAST(row_number() OVER (ORDER BY missing DESC, pos) AS INTEGER) AS rank
FROM m WHERE missing > 0"""

PAGE_ROWS_SQL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY recorded_at, transaction_id) AS row_number,
           CAST(ceil(count(*) OVER () / 20.0) AS BIGINT) AS pages, *
    FROM purchase_log)
WHERE row_number BETWEEN 41 AND 60
"""

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS \"column\", count({n}) AS \"count\", avg({n}) AS mean, stddev_samp({n}) AS std, "
    f"CAST(min({n}) AS DOUBLE) AS \"min\", quantile_cont({n}, 0.25) AS q25, quantile_cont({n}, 0.5) AS q50, "
    f"quantile_cont({n}, 0.75) AS q75, CAST(max({n}) AS DOUBLE) AS \"max\" FROM purchase_log"
    for n in ["quantity", "unit_price", "total_amount"])

VALUE_COUNTS_SQL = "WITH c AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS col, {n} AS value, count(*) AS cnt FROM purchase_log WHERE {n} IS NOT NULL GROUP BY {n}"
    for n in ["store", "payment_method", "product_category"]) + """)
SELECT col AS "column", value, cnt AS "count", round_even(100.0 * cnt / (SELECT count(*) FROM purchase_log), 1) AS pct,
       CAST(row_number() OVER (PARTITION BY col ORDER BY cnt DESC, value) AS INTEGER) AS rank
FROM c"""

HISTOGRAM_SQL = "WITH v AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS col, CASE WHEN isnan({n}) THEN NULL ELSE {n} END AS x FROM member_profiles"
    for n in ["avg_basket_yen", "visits_per_month"]) + """),
r AS (SELECT col, min(x) AS lo, max(x) AS hi FROM v WHERE x IS NOT NULL GROUP BY col),
b AS (SELECT v.col, CASE WHEN r.hi = r.lo THEN 1
                         ELSE least(greatest(CAST(floor((v.x - r.lo) / ((r.hi - r.lo) / 20)) AS INTEGER) + 1, 1), 20)
                    END AS bin
      FROM v JOIN r USING (col) WHERE v.x IS NOT NULL),
grid AS (SELECT r.col, CAST(g.i AS INTEGER) AS bin, r.lo, r.hi FROM r CROSS JOIN range(1, 21) g(i)
         WHERE r.hi <> r.lo OR g.i = 1)
SELECT grid.col AS "column", grid.bin, grid.lo + (grid.bin - 1) * (grid.hi - grid.lo) / 20 AS lower,
       CASE WHEN grid.bin = 20 THEN grid.hi ELSE grid.lo + grid.bin * (grid.hi - grid.lo) / 20 END AS upper,
       count(b.bin) AS "count"
FROM grid LEFT JOIN b ON b.col = grid.col AND b.bin = grid.bin
GROUP BY grid.col, grid.bin, grid.lo, grid.hi"""

BOX_STATS_SQL = """
WITH v AS (SELECT product_category AS k, CAST(total_amount AS DOUBLE) AS x FROM purchase_log
           WHERE product_category IS NOT NULL AND total_amount IS NOT NULL),
q AS (SELECT k, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY k)
SELECT q.k AS product_category, count(*) AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(CASE WHEN v.x BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN v.x END) AS lower_whisker,
       max(CASE WHEN v.x BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN v.x END) AS upper_whisker,
       count_if(NOT (v.x BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))) AS outliers
FROM v JOIN q USING (k) GROUP BY q.k, q.q1, q.median, q.q3
"""

KDE_SQL = """
WITH v AS (SELECT arm, CASE WHEN isnan(after_score) THEN NULL ELSE after_score END AS x FROM trial_measurements),
kept AS (SELECT * FROM v WHERE arm IS NOT NULL AND x IS NOT NULL),
s AS (SELECT arm, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
      FROM kept GROUP BY arm HAVING count(*) >= 2),
pts AS (SELECT s.*, CAST(g.i AS INTEGER) AS point,
               (s.lo - 3 * s.h) + (g.i - 1) * ((s.hi + 3 * s.h) - (s.lo - 3 * s.h)) / 199 AS px
        FROM s CROSS JOIN range(1, 201) g(i))
SELECT p.arm, p.point, p.px AS x,
       (p.n / (SELECT count(*) FROM kept)) / (p.n * p.h * sqrt(2 * pi())) * sum(exp(-0.5 * pow((p.px - k.x) / p.h, 2)))
           AS density
FROM pts p JOIN kept k ON k.arm = p.arm
GROUP BY p.arm, p.point, p.px, p.n, p.h
"""

MELT_SQL = "\nUNION ALL\n".join(
    f"SELECT respondent_id, '{n}' AS variable, {n} AS value FROM survey_responses"
    for n in ["q1_satisfaction", "q2_quality", "q3_price", "q4_service", "q5_recommendation"])

GROUP_AGGREGATE_SQL = """
SELECT store, payment_method,
       CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount_sum, avg(total_amount) AS total_amount_mean,
       quantile_cont(total_amount, 0.5) AS total_amount_median, count(total_amount) AS total_amount_count,
       min(total_amount) AS total_amount_min, max(total_amount) AS total_amount_max,
       stddev_samp(total_amount) AS total_amount_std, var_samp(total_amount) AS total_amount_var,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_sum, avg(quantity) AS quantity_mean,
       quantile_cont(quantity, 0.5) AS quantity_median, count(quantity) AS quantity_count,
       min(quantity) AS quantity_min, max(quantity) AS quantity_max,
       stddev_samp(quantity) AS quantity_std, var_samp(quantity) AS quantity_var
FROM purchase_log WHERE store IS NOT NULL AND payment_method IS NOT NULL
GROUP BY store, payment_method
"""

_CELLS_SQL = """
WITH kept AS (SELECT store, payment_method FROM purchase_log WHERE store IS NOT NULL AND payment_method IS NOT NULL),
cells AS (
    SELECT r.store, c.payment_method, count(k.store) AS cnt
    FROM (SELECT DISTINCT store FROM kept) r CROSS JOIN (SELECT DISTINCT payment_method FROM kept) c
    LEFT JOIN kept k ON k.store = r.store AND k.payment_method = c.payment_method
    GROUP BY r.store, c.payment_method)
"""

CROSSTAB_SQL = _CELLS_SQL + """
SELECT store, payment_method, cnt AS "count" FROM cells
UNION ALL SELECT store, 'All', sum(cnt)::BIGINT FROM cells GROUP BY store
UNION ALL SELECT 'All', payment_method, sum(cnt)::BIGINT FROM cells GROUP BY payment_method
UNION ALL SELECT 'All', 'All', sum(cnt)::BIGINT FROM cells
"""

CROSSTAB_ROW_PERCENT_SQL = _CELLS_SQL + """
SELECT store, payment_method, cnt AS "count", 100.0 * cnt / sum(cnt) OVER (PARTITION BY store) AS row_pct FROM cells
"""

PIVOT_TABLE_SQL = """
WITH kept AS (SELECT store, product_category, total_amount AS x FROM purchase_log
              WHERE store IS NOT NULL AND product_category IS NOT NULL)
SELECT store, product_category, avg(x) AS value FROM kept GROUP BY store, product_category HAVING count(x) > 0
UNION ALL SELECT store, 'All', avg(x) FROM kept GROUP BY store HAVING count(x) > 0
UNION ALL SELECT 'All', product_category, avg(x) FROM kept GROUP BY product_category HAVING count(x) > 0
UNION ALL SELECT 'All', 'All', avg(x) FROM kept HAVING count(x) > 0
"""
