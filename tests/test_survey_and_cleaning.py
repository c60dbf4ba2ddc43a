import pytest

from bunseki.plans import cleaning as C
from bunseki.plans import survey as S
from tests.oracle import compare

CASES = [
    (S.likert_summary, S.LIKERT_SUMMARY_SQL),
    (S.likert_distribution, S.LIKERT_DISTRIBUTION_SQL),
    (S.nps, S.NPS_SQL),
    (S.nps_distribution, S.NPS_DISTRIBUTION_SQL),
    (S.nps_by_segment, S.NPS_BY_SEGMENT_SQL),
    (S.nps_by_rfm_segment, S.NPS_BY_RFM_SEGMENT_SQL),
    (C.select_columns, C.SELECT_COLUMNS_SQL),
    (C.filter_rows, C.FILTER_ROWS_SQL),
    (C.drop_missing, C.DROP_MISSING_SQL),
    (C.fill_mean, C.FILL_MEAN_SQL),
    (C.fill_median, C.FILL_MEDIAN_SQL),
    (C.fill_mode, C.FILL_MODE_SQL),
    (C.duplicate_count, C.DUPLICATE_COUNT_SQL),
    (C.drop_duplicates, C.DROP_DUPLICATES_SQL),
    (C.filter_outliers_iqr, C.FILTER_OUTLIERS_IQR_SQL),
    (C.filter_outliers_zscore, C.FILTER_OUTLIERS_ZSCORE_SQL),
    (C.label_encode, C.LABEL_ENCODE_SQL),
    (C.scale_standard, C.SCALE_STANDARD_SQL),
    (C.scale_minmax, C.SCALE_MINMAX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    compare(job(spark, d), sql, d)
