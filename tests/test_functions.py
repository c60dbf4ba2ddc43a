"""Shared helpers: range-bucketed positions, exact quantiles, distribution tails."""

import numpy as np
from pyspark.sql import functions as F

from bunseki.functions import quantiles
from bunseki.functions.joins import right_sized
from bunseki.functions.quantiles import exact_quantiles
from bunseki.functions.ranking import with_position
from bunseki.operators import profile


def test_positions_are_a_stable_permutation(spark):
    # Made-up rows: a heavy tie on the first key (a third of the rows) broken by a unique id.
    rows = [(i % 7 if i % 3 else 0, f"k{i:05d}", float(i % 11)) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, k string, v double").repartition(5)
    ranked = with_position(df, [F.col("a"), F.col("k")], name="pos", running={"cum": F.col("v")}, num_buckets=6)
    first = ranked.select("k", "pos", "cum").toPandas().sort_values("pos")
    second = ranked.filter("pos > 1000").select("k", "pos").toPandas()
    assert first["pos"].tolist() == list(range(1, 3001))
    expected = sorted(rows, key=lambda r: (r[0], r[1]))
    assert first["k"].tolist() == [r[1] for r in expected]
    assert np.allclose(first["cum"].to_numpy(), np.cumsum([r[2] for r in expected]))
    merged = second.merge(first, on="k", suffixes=("", "_first"))
    assert len(second) == 2000 and (merged["pos"] == merged["pos_first"]).all()


def test_exact_quantiles_interpolate_like_numpy(spark):
    # Made-up values with repeats and a null.
    vals = [1.0, 2.0, 2.0, 2.0, 5.0, 9.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = exact_quantiles(df, F.col("x"), [0.0, 0.25, 0.5, 0.9, 1.0]).first()[0]
    want = np.quantile(np.array([v for v in vals if v is not None]), [0.0, 0.25, 0.5, 0.9, 1.0])
    assert np.allclose(got, want)


def test_quantiles_by_rank_match_numpy(spark, monkeypatch):
    # Made-up groups: heavy ties, a null key, a single row, infinities and a continuous column.
    rng = np.random.default_rng(8)
    groups = {"ties": rng.integers(0, 4, 3000).astype(float), None: rng.normal(size=2000), "one": np.array([7.0]),
              "ends": np.array([-np.inf, 1.0, 2.0, np.inf, np.inf]), "wide": np.exp(rng.normal(size=5000) * 5)}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("ties", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(4)
    probs = [0.0, 0.013, 0.25, 0.5, 0.9, 1.0]
    for buffered in (0, quantiles.BUFFERED):
        monkeypatch.setattr(quantiles, "BUFFERED", buffered)
        got = {r.g: r.q for r in exact_quantiles(df, F.col("x"), probs, by=["g"], name="q").collect()}
        assert set(got) == set(groups)
        assert all(np.allclose(got[k], np.quantile(v, probs)) for k, v in groups.items() if k != "ends")
        assert got["ends"][0] == -np.inf and got["ends"][3] == 2.0 and got["ends"][5] == np.inf
        everything = np.concatenate([groups["wide"], groups["ties"]])
        whole = exact_quantiles(df.filter("g in ('wide', 'ties')"), F.col("x"), probs).first()[0]
        assert np.allclose(whole, np.quantile(everything, probs))
        assert exact_quantiles(df.filter("g = 'empty'"), F.col("x"), [0.5]).selectExpr("quantiles[0]").collect() == [(None,)]


def test_page_past_the_end_is_empty(spark):
    from bunseki.operators.profile import page_rows

    # Made-up rows: 45 rows give 3 pages of 20; page 4 is empty.
    df = spark.createDataFrame([(i,) for i in range(45)], "i int")
    assert page_rows(df, ["i"], page=3, page_size=20).count() == 5
    assert page_rows(df, ["i"], page=4, page_size=20).count() == 0
    assert page_rows(df, ["i"], page=1).first()["pages"] == 3


def test_deep_pages_read_their_own_range(spark, monkeypatch, tmp_path):
    df = spark.range(5000).selectExpr("(id * 7919) % 5000 AS i", "id AS other").repartition(6)
    monkeypatch.setattr(profile, "SORTED_ROWS", 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    index = profile.page_index(df, ["i"], str(tmp_path / "index"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for page in (1, 6, 200, 250, 251):
        expected = [(i + 1, 250, i) for i in range((page - 1) * 20, min(page * 20, 5000))]
        for got in (profile.page_rows(df, ["i"], page=page), profile.indexed_page(index, page)):
            assert sorted((r.row_number, r.pages, r.i) for r in got.collect()) == expected
    files = profile.indexed_page(index, 200).select(F.input_file_name()).distinct().count()
    ranges = index.groupBy(F.input_file_name()).agg(F.min("row_number").alias("low"), F.max("row_number").alias("high")).orderBy("low").collect()
    assert files <= 2 < len(ranges) and all(a.high < b.low for a, b in zip(ranges, ranges[1:]))


def test_merged_partitions_do_not_run_the_sorts_before_them(spark):
    # Made-up rows, ranked over eight partitions.
    df = with_position(spark.range(1000).withColumn("v", F.xxhash64("id")), [F.col("v")], name="pos", num_buckets=8)
    merged = right_sized(df)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert merged.rdd.getNumPartitions() == 1 and "Window" not in plan and "Sort" not in plan
    assert sorted(r.pos for r in merged.collect()) == list(range(1, 1001))
