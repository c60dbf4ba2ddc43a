"""Ingestion jobs: curated purchase and survey tables with quarantines, and CSV export round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bunseki.sources import files, ingest
from bunseki.session import new_output_dir


def purchase_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated purchase table: bad rows quarantined, latest recorded version per transaction."""
    raw = ingest.read_declared(spark, f"{data_dir.rstrip('/')}/purchase_log.parquet", ingest.PURCHASE_LOG_SCHEMA)
    curated, quarantine = ingest.curate_purchases(raw)
    out = new_output_dir(spark, "purchase_log_ingest")
    ingest.write_table(quarantine, f"{out}/quarantine")
    return ingest.write_table(curated, f"{out}/curated")


def survey_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean survey table: resubmissions once, out-of-scale answers quarantined."""
    raw = ingest.read_declared(spark, f"{data_dir.rstrip('/')}/survey_responses.parquet", ingest.SURVEY_SCHEMA)
    clean, quarantine = ingest.curate_survey(raw)
    out = new_output_dir(spark, "survey_ingest")
    ingest.write_table(quarantine, f"{out}/quarantine")
    return ingest.write_table(clean, f"{out}/clean")


WRITE_COLUMNS = ["transaction_id", "customer_id", "product_name", "quantity", "total_amount"]


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five purchase columns as CSV and read the folder back as text."""
    log = spark.read.parquet(f"{data_dir.rstrip('/')}/purchase_log.parquet")
    path = new_output_dir(spark, "write_csv") + "/export"
    files.write_csv(log, path, WRITE_COLUMNS)
    return files.read_csv_text(spark, path)


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks an analysis of the trial table would run first."""
    from bunseki.sources.validate import validate_table as check

    trial = spark.read.parquet(f"{data_dir.rstrip('/')}/trial_measurements.parquet")
    return check(trial, required=["subject_id", "arm", "after_score", "dose"],
                 numeric=["before_score", "after_score", "arm"], categorical=["arm", "site"])


# DuckDB statements of the same results.

PURCHASE_LOG_INGEST_SQL = """
SELECT transaction_id, customer_id, purchased_at, recorded_at, store, product_category, product_name, quantity,
       unit_price, total_amount, payment_method
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) AS rn
      FROM purchase_log WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL)
WHERE rn = 1
"""

DAILY_STORE_SALES_SQL = "WITH c AS (" + PURCHASE_LOG_INGEST_SQL + """)
SELECT CAST(purchased_at AS DATE) AS day, store, count(*) AS transactions,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity, CAST(sum(total_amount) AS BIGINT) AS sales
FROM c GROUP BY 1, 2
"""

SURVEY_INGEST_SQL = """
SELECT DISTINCT * FROM survey_responses
WHERE NOT (coalesce(q1_satisfaction NOT BETWEEN 1 AND 5, false) OR coalesce(q2_quality NOT BETWEEN 1 AND 5, false)
        OR coalesce(q3_price NOT BETWEEN 1 AND 5, false) OR coalesce(q4_service NOT BETWEEN 1 AND 5, false)
        OR coalesce(q5_recommendation NOT BETWEEN 1 AND 5, false) OR coalesce(nps_score NOT BETWEEN 0 AND 10, false))
"""

WRITE_CSV_SQL = """
SELECT transaction_id, customer_id, product_name, CAST(quantity AS VARCHAR) AS quantity,
       CAST(total_amount AS VARCHAR) AS total_amount
FROM purchase_log
"""

VALIDATE_TABLE_SQL = """
SELECT * FROM (VALUES ('not_empty', NULL, (SELECT count(*) > 0 FROM trial_measurements)),
    ('exists', 'subject_id', true), ('exists', 'arm', true), ('exists', 'after_score', true),
    ('exists', 'dose', false), ('numeric', 'before_score', true), ('numeric', 'after_score', true),
    ('numeric', 'arm', false), ('categorical', 'arm', true), ('categorical', 'site', true)) t("check", "column", passed)
"""
