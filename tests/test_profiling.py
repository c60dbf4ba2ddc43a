import pytest

from bunseki.plans import profiling as P
from tests.oracle import compare

CASES = [
    (P.table_summary, P.TABLE_SUMMARY_SQL),
    (P.data_overview, P.DATA_OVERVIEW_SQL),
    (P.missing_report, P.MISSING_REPORT_SQL),
    (P.page_rows, P.PAGE_ROWS_SQL),
    (P.describe_numeric, P.DESCRIBE_NUMERIC_SQL),
    (P.value_counts, P.VALUE_COUNTS_SQL),
    (P.histogram, P.HISTOGRAM_SQL),
    (P.box_stats, P.BOX_STATS_SQL),
    (P.kde, P.KDE_SQL),
    (P.melt, P.MELT_SQL),
    (P.group_aggregate, P.GROUP_AGGREGATE_SQL),
    (P.crosstab, P.CROSSTAB_SQL),
    (P.crosstab_row_percent, P.CROSSTAB_ROW_PERCENT_SQL),
    (P.pivot_table, P.PIVOT_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    compare(job(spark, d), sql, d)
