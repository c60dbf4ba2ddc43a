"""Constant, dependent and missing groups, on small made-up tables."""

import datetime
import math

import pytest

from bunseki.operators import inference, profile, regression
from bunseki.sources.files import write_csv


def test_dependent_predictors_have_infinite_inflation(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, float(i * i % 7)) for i in range(30)], "a double, b double, c double")
    got = {r.variable: r for r in regression.vif(df, ["a", "b", "c"]).collect()}
    assert math.isinf(got["a"].vif) and math.isinf(got["b"].vif) and got["a"].band == "high"
    assert 1 <= got["c"].vif < 1.5


def test_density_of_a_constant_group_is_null(spark):
    df = spark.createDataFrame([("flat", 1.0), ("flat", 1.0), ("wide", 1.0), ("wide", 4.0)], "arm string, score double")
    rows = profile.kde(df, "score", "arm", grid=5).collect()
    assert {r.density is None for r in rows if r.arm == "flat"} == {True}
    assert all(r.density > 0 for r in rows if r.arm == "wide")


def test_t_test_needs_both_levels(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "arm string, score double")
    with pytest.raises(Exception, match="needs a row"):
        inference.ttest_independent(df, "score", "arm", ["a", "b"]).collect()


def test_t_test_with_a_single_row(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 1.0), ("b", 2.0), ("b", 3.0)], "arm string, score double")
    row = inference.ttest_independent(df, "score", "arm", ["a", "b"]).first()
    # Pooled variance 1 with 2 degrees of freedom, so t = 3 / sqrt(4/3).
    assert math.isclose(row.t, 3 / math.sqrt(4 / 3)) and row.df == 2 and math.isclose(row.p, 1 - row.t / math.sqrt(2 + row.t ** 2))
    alone = inference.ttest_independent(df.filter("score IN (1, 5)"), "score", "arm", ["a", "b"]).first()
    assert alone.t is None and alone.p is None


def test_anova_of_single_rows_has_no_f(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "arm string, score double")
    assert inference.anova_oneway(df, "score", "arm").first().f is None


def test_csv_keeps_microseconds(spark, tmp_path):
    times = (datetime.datetime(2024, 5, 1, 23, 59, 59, 123456),) * 2
    kinds = "a timestamp, b timestamp_ntz"
    write_csv(spark.createDataFrame([times], kinds), str(tmp_path / "out"))
    assert tuple(spark.read.csv(str(tmp_path / "out"), header=True, schema=kinds).first()) == times
