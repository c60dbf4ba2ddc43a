import pytest

from bunseki.plans import inference as I
from bunseki.plans import ingest as G
from bunseki.plans import recipe as RC
from bunseki.plans import regression as R
from bunseki.plans import text as T
from tests.oracle import compare

CASES = [
    (I.expected_counts, I.EXPECTED_COUNTS_SQL),
    (I.adjusted_residuals, I.ADJUSTED_RESIDUALS_SQL),
    (I.association_strength, I.ASSOCIATION_STRENGTH_SQL),
    (I.fisher_exact, I.FISHER_EXACT_SQL),
    (I.anova_group_stats, I.ANOVA_GROUP_STATS_SQL),
    (I.sample_size_means, I.SAMPLE_SIZE_MEANS_SQL),
    (I.sample_size_proportions, I.SAMPLE_SIZE_PROPORTIONS_SQL),
    (R.ols_simple, R.OLS_SIMPLE_SQL),
    (T.word_frequency, T.WORD_FREQUENCY_SQL),
    (T.lemma_frequency, T.LEMMA_FREQUENCY_SQL),
    (T.document_term_counts, T.DOCUMENT_TERM_COUNTS_SQL),
    (T.sentiment_distribution, T.SENTIMENT_DISTRIBUTION_SQL),
    (T.sentiment_samples, T.SENTIMENT_SAMPLES_SQL),
    (G.purchase_log_ingest, G.PURCHASE_LOG_INGEST_SQL),
    (G.survey_ingest, G.SURVEY_INGEST_SQL),
    (G.write_csv, G.WRITE_CSV_SQL),
    (G.validate_table, G.VALIDATE_TABLE_SQL),
    (RC.clean_and_export, RC.CLEAN_AND_EXPORT_SQL),
    (RC.recipe_audit, RC.RECIPE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    compare(job(spark, d), sql, d, rel=1e-7, abs_=1e-9)
