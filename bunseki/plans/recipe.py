"""Recorded cleaning recipes: replay a list of steps on any table with a per-step row audit.

A recipe is a list of ``{"operation": name, "parameters": {...}}`` steps, as a
cleaning session records them. Each step reads the previous step's output.
The row count after each step is taken and the step's output is checkpointed,
so statistics of later steps are computed on materialised data and the plan
does not double with each statistic-and-filter step.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.functions.columns import missing, small_frame
from bunseki.operators import clean
from bunseki.plans.common import export_csv, table
from bunseki.session import work_dir

STEPS = {
    "select_columns": clean.select_columns,
    "filter_rows": clean.filter_rows,
    "drop_missing": clean.drop_missing,
    "fill_mean": clean.fill_mean,
    "fill_median": clean.fill_median,
    "fill_mode": clean.fill_mode,
    "drop_duplicates": clean.drop_duplicates,
    "filter_outliers_iqr": clean.filter_outliers_iqr,
    "filter_outliers_zscore": clean.filter_outliers_zscore,
    "label_encode": clean.label_encode,
    "one_hot_encode": clean.one_hot_encode,
    "scale_standard": clean.scale_standard,
    "scale_minmax": clean.scale_minmax,
}

FILL_STEPS = {"fill_mean", "fill_median", "fill_mode"}


def apply_recipe(df: DataFrame, steps: Sequence[dict]) -> tuple[DataFrame, DataFrame]:
    """Replay ``steps``; returns (result, audit) with one audit row per step.

    Audit columns: step, operation, parameters (JSON), rows_in, rows_out,
    removed, filled (cells changed from null by a fill step).
    """
    spark = df.sparkSession
    work_dir(spark)
    cur = df
    rows_in = cur.count()
    audit = []
    for i, step in enumerate(steps, start=1):
        op, params = step["operation"], dict(step.get("parameters", {}))
        if op not in STEPS:
            raise ValueError(f"unknown recipe step {op}")
        filled = 0
        if op in FILL_STEPS:
            cols = params.get("columns") or cur.columns
            gaps_before = cur.agg(*[F.count_if(missing(cur, n)) for n in cols]).first()
        nxt = STEPS[op](cur, **params).checkpoint()
        rows_out = nxt.count()
        if op in FILL_STEPS:
            gaps_after = nxt.agg(*[F.count_if(missing(nxt, n)) for n in cols]).first()
            filled = int(sum(gaps_before) - sum(gaps_after))
        audit.append((i, op, json.dumps(params, ensure_ascii=False, default=str), rows_in, rows_out,
                      rows_in - rows_out, filled))
        cur, rows_in = nxt, rows_out
    audit_df = small_frame(spark, audit, "step int, operation string, parameters string, rows_in bigint, "
                                            "rows_out bigint, removed bigint, filled bigint")
    return cur, audit_df


PURCHASE_RECIPE = [
    {"operation": "drop_missing", "parameters": {"columns": ["customer_id", "total_amount"]}},
    {"operation": "drop_duplicates", "parameters": {}},
    {"operation": "filter_outliers_iqr", "parameters": {"column": "total_amount", "threshold": 1.5}},
    {"operation": "fill_mode", "parameters": {"columns": ["payment_method"]}},
]


def clean_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the purchase-log cleaning recipe and export the cleaned rows as CSV."""
    result, _ = apply_recipe(table(spark, data_dir, "purchase_log"), PURCHASE_RECIPE)
    export_csv(result, "clean_and_export")
    return result


def recipe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering and leaving each step of the purchase-log cleaning recipe."""
    _, audit = apply_recipe(table(spark, data_dir, "purchase_log"), PURCHASE_RECIPE)
    return audit.select("step", "operation", "rows_in", "rows_out", "removed", "filled")


# DuckDB statements of the recipe's result and audit.

_RECIPE_STEPS_SQL = """
WITH a AS (SELECT * FROM purchase_log WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL),
b AS (SELECT DISTINCT * FROM a),
q AS (SELECT quantile_cont(total_amount, 0.25) AS q1, quantile_cont(total_amount, 0.75) AS q3 FROM b),
c AS (SELECT b.* FROM b, q WHERE b.total_amount BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)),
m AS (SELECT payment_method AS v FROM c WHERE payment_method IS NOT NULL
      GROUP BY payment_method ORDER BY count(*) DESC, payment_method LIMIT 1)
"""

CLEAN_AND_EXPORT_SQL = _RECIPE_STEPS_SQL + """
SELECT transaction_id, customer_id, purchased_at, recorded_at, store, product_category, product_name, quantity,
       unit_price, total_amount, coalesce(payment_method, (SELECT v FROM m)) AS payment_method
FROM c
"""

RECIPE_AUDIT_SQL = _RECIPE_STEPS_SQL + """,
counts AS (
    SELECT * FROM (VALUES
        (1, 'drop_missing', (SELECT count(*) FROM purchase_log), (SELECT count(*) FROM a), 0),
        (2, 'drop_duplicates', (SELECT count(*) FROM a), (SELECT count(*) FROM b), 0),
        (3, 'filter_outliers_iqr', (SELECT count(*) FROM b), (SELECT count(*) FROM c), 0),
        (4, 'fill_mode', (SELECT count(*) FROM c), (SELECT count(*) FROM c),
            CASE WHEN (SELECT count(*) FROM m) > 0 THEN (SELECT count_if(payment_method IS NULL) FROM c) ELSE 0 END))
        t(step, operation, rows_in, rows_out, filled))
SELECT step, operation, rows_in, rows_out, rows_in - rows_out AS removed, filled FROM counts
"""
