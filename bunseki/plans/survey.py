"""Survey jobs: Likert items, net promoter score overall, by segment and by RFM segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.operators import survey
from bunseki.plans.common import table
from bunseki.plans.purchases import rfm_customers

LIKERT = ["q1_satisfaction", "q2_quality", "q3_price", "q4_service", "q5_recommendation"]


def likert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and modal answer of each Likert item."""
    return survey.likert_summary(table(spark, data_dir, "survey_responses"), LIKERT)


def likert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer counts and shares of each Likert item."""
    return survey.likert_distribution(table(spark, data_dir, "survey_responses"), LIKERT)


def nps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net promoter score of the survey."""
    return survey.nps(table(spark, data_dir, "survey_responses"), "nps_score")


def nps_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers per recommendation score with its band."""
    return survey.nps_distribution(table(spark, data_dir, "survey_responses"), "nps_score")


def nps_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPS per region and gender."""
    return survey.nps_by(table(spark, data_dir, "survey_responses"), "nps_score", ["region", "gender"])


def nps_by_rfm_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPS of surveyed customers per RFM segment of their purchases (exact id match)."""
    responses = table(spark, data_dir, "survey_responses").filter(
        F.col("customer_id").isNotNull() & F.col("nps_score").isNotNull())
    segments = rfm_customers(spark, data_dir).select("customer_id", "segment")
    joined = responses.join(segments, "customer_id")
    per = survey.nps_by(joined, "nps_score", ["segment"])
    return per.select("segment", F.col("answers").alias("responses"), "nps",
                      (100.0 * F.col("promoters") / F.col("answers")).alias("promoter_pct"),
                      (100.0 * F.col("detractors") / F.col("answers")).alias("detractor_pct"))


# DuckDB statements of the same results.

_LIKERT_LONG_SQL = """
WITH long AS (
    SELECT 'q1_satisfaction' AS item, 0 AS o, q1_satisfaction AS x FROM survey_responses
    UNION ALL SELECT 'q2_quality', 1, q2_quality FROM survey_responses
    UNION ALL SELECT 'q3_price', 2, q3_price FROM survey_responses
    UNION ALL SELECT 'q4_service', 3, q4_service FROM survey_responses
    UNION ALL SELECT 'q5_recommendation', 4, q5_recommendation FROM survey_responses)
"""

LIKERT_SUMMARY_SQL = _LIKERT_LONG_SQL + """,
counts AS (SELECT item, x, count(*) AS n FROM long WHERE x IS NOT NULL GROUP BY item, x),
modes AS (SELECT item, arg_min(x, [-n, x]) AS mode FROM counts GROUP BY item)
SELECT l.item, count(l.x) AS "count", avg(l.x) AS mean, stddev_samp(l.x) AS std, CAST(min(l.x) AS DOUBLE) AS "min",
       quantile_cont(l.x, 0.25) AS q25, quantile_cont(l.x, 0.5) AS median, quantile_cont(l.x, 0.75) AS q75,
       CAST(max(l.x) AS DOUBLE) AS "max", CAST(any_value(m.mode) AS BIGINT) AS mode
FROM long l JOIN modes m USING (item) WHERE l.x IS NOT NULL GROUP BY l.item
"""

LIKERT_DISTRIBUTION_SQL = _LIKERT_LONG_SQL + """
SELECT item, CAST(x AS BIGINT) AS answer, count(*) AS "count",
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY item) AS pct
FROM long WHERE x IS NOT NULL GROUP BY item, x
"""

NPS_SQL = """
WITH b AS (
    SELECT count(nps_score) AS answers, count_if(nps_score >= 9) AS promoters,
           count_if(nps_score >= 7 AND nps_score <= 8) AS passives, count_if(nps_score <= 6) AS detractors
    FROM survey_responses)
SELECT answers, promoters, passives, detractors, 100.0 * promoters / answers AS promoter_pct,
       100.0 * passives / answers AS passive_pct, 100.0 * detractors / answers AS detractor_pct,
       100.0 * (promoters - detractors) / answers AS nps,
       CASE WHEN 100.0 * (promoters - detractors) / answers > 50 THEN 'excellent'
            WHEN 100.0 * (promoters - detractors) / answers > 0 THEN 'good' ELSE 'needs_improvement' END AS rating
FROM b
"""

NPS_DISTRIBUTION_SQL = """
SELECT nps_score AS score, count(*) AS "count",
       CASE WHEN nps_score >= 9 THEN 'promoter' WHEN nps_score >= 7 THEN 'passive' ELSE 'detractor' END AS band
FROM survey_responses WHERE nps_score IS NOT NULL GROUP BY nps_score
"""

NPS_BY_SEGMENT_SQL = """
SELECT region, gender, count(*) AS answers, count_if(nps_score >= 9) AS promoters,
       count_if(nps_score >= 7 AND nps_score <= 8) AS passives, count_if(nps_score <= 6) AS detractors,
       100.0 * (count_if(nps_score >= 9) - count_if(nps_score <= 6)) / count(*) AS nps
FROM survey_responses
WHERE region IS NOT NULL AND gender IS NOT NULL AND nps_score IS NOT NULL
GROUP BY region, gender
"""


def _nps_by_rfm_sql() -> str:
    from bunseki.plans.purchases import _RFM_SCORED_SQL

    return _RFM_SCORED_SQL + """
SELECT g.segment, count(*) AS responses,
       100.0 * (count_if(s.nps_score >= 9) - count_if(s.nps_score <= 6)) / count(*) AS nps,
       100.0 * count_if(s.nps_score >= 9) / count(*) AS promoter_pct,
       100.0 * count_if(s.nps_score <= 6) / count(*) AS detractor_pct
FROM survey_responses s JOIN segmented g ON g.customer_id = s.customer_id
WHERE s.nps_score IS NOT NULL
GROUP BY g.segment
"""


NPS_BY_RFM_SEGMENT_SQL = _nps_by_rfm_sql()
