"""Model and iterative jobs checked by invariants and by brute-force NumPy versions."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from bunseki.functions import model_store as store
from bunseki.operators import regression, trees
from bunseki.plans import inference as I
from bunseki.plans import models as M
from bunseki.plans import regression as R

BEHAVIOUR = ["visits_per_month", "avg_basket_yen", "coupon_use_rate"]


def members(spark, d):
    return spark.read.parquet(f"{d}/member_profiles.parquet").toPandas()


def standardise(pdf, cols):
    x = pdf[cols].astype(float).dropna()
    return x.index, ((x - x.mean()) / x.std(ddof=0)).to_numpy()


def test_ols_matches_numpy(spark, small_dir):
    pdf = spark.read.parquet(f"{small_dir}/survey_responses.parquet").toPandas()
    cols = R.XS + [R.Y]
    x = pdf[cols].dropna().astype(float)
    xm = np.column_stack([np.ones(len(x)), x[R.XS].to_numpy()])
    y = x[R.Y].to_numpy()
    beta, *_ = np.linalg.lstsq(xm, y, rcond=None)
    resid = y - xm @ beta
    dof = len(y) - len(R.XS) - 1
    se = np.sqrt(np.diag(resid @ resid / dof * np.linalg.inv(xm.T @ xm)))
    got = R.ols_multiple(spark, small_dir).toPandas()
    assert np.allclose(got["estimate"], beta, rtol=1e-7)
    assert np.allclose(got["std_error"], se, rtol=1e-6)
    stats = R.ols_fit_stats(spark, small_dir).first()
    assert math.isclose(stats["r2"], 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel_tol=1e-9)
    assert math.isclose(stats["mae"], np.abs(resid).mean(), rel_tol=1e-9)


def test_vif_matches_numpy(spark, small_dir):
    pdf = spark.read.parquet(f"{small_dir}/survey_responses.parquet").toPandas()
    x = pdf[R.XS].dropna().astype(float).to_numpy()
    got = R.vif(spark, small_dir).toPandas().set_index("variable")
    for j, name in enumerate(R.XS):
        others = np.delete(x, j, axis=1)
        a = np.column_stack([np.ones(len(x)), others])
        res = x[:, j] - a @ np.linalg.lstsq(a, x[:, j], rcond=None)[0]
        r2 = 1 - res @ res / ((x[:, j] - x[:, j].mean()) @ (x[:, j] - x[:, j].mean()))
        res0 = x[:, j] - others @ np.linalg.lstsq(others, x[:, j], rcond=None)[0]
        r20 = 1 - res0 @ res0 / (x[:, j] @ x[:, j])
        assert math.isclose(got.loc[name, "vif"], 1 / (1 - r2), rel_tol=1e-6)
        assert math.isclose(got.loc[name, "vif_uncentered"], 1 / (1 - r20), rel_tol=1e-6)


def test_cross_validated_r2_matches_numpy(spark, small_dir):
    pdf = spark.read.parquet(f"{small_dir}/survey_responses.parquet").toPandas()
    x = pdf[["respondent_id"] + R.XS + [R.Y]].dropna().sort_values("respondent_id", kind="mergesort")
    n = len(x)
    f = min(5, n // 2)
    sizes = [n // f + (1 if i < n % f else 0) for i in range(f)]
    got = R.ols_cross_validate(spark, small_dir).toPandas().sort_values("fold")
    start = 0
    for k, size in enumerate(sizes):
        test = x.iloc[start:start + size]
        train = pd.concat([x.iloc[:start], x.iloc[start + size:]])
        a = np.column_stack([np.ones(len(train)), train[R.XS].to_numpy(float)])
        beta = np.linalg.lstsq(a, train[R.Y].to_numpy(float), rcond=None)[0]
        pred = np.column_stack([np.ones(len(test)), test[R.XS].to_numpy(float)]) @ beta
        yt = test[R.Y].to_numpy(float)
        r2 = 1 - ((yt - pred) ** 2).sum() / ((yt - yt.mean()) ** 2).sum()
        assert got.iloc[k]["n_test"] == size
        assert math.isclose(got.iloc[k]["r2"], r2, rel_tol=1e-7)
        start += size


def test_qq_normal_positions(spark, small_dir):
    got = R.qq_normal(spark, small_dir).toPandas().sort_values("i")
    n = len(got)
    m = np.array([(i - 0.3175) / (n + 0.365) for i in range(1, n + 1)])
    m[-1] = 0.5 ** (1 / n)
    m[0] = 1 - m[-1]
    expected = [NormalDist().inv_cdf(p) for p in m]
    assert np.allclose(got["theoretical"], expected, atol=1e-9)
    assert (np.diff(got["sample"].to_numpy()) >= 0).all()


def test_distribution_tails_match_tables(spark):
    df = spark.createDataFrame([(2.228138851986303, 10.0, 3.841458820694124, 3.885293834652392)], "t double, d double, c double, f double")
    from bunseki.functions import dist
    from pyspark.sql import functions as F

    r = df.select(dist.t_two_sided_p(F.col("t"), F.col("d")).alias("pt"), dist.chi2_upper_p(F.col("c"), F.lit(1)).alias("pc"),
                  dist.f_upper_p(F.col("f"), F.lit(2), F.lit(12)).alias("pf"),
                  dist.normal_quantile(F.lit(0.975)).alias("z")).first()
    assert math.isclose(r["pt"], 0.05, rel_tol=1e-6)
    assert math.isclose(r["pc"], 0.05, rel_tol=1e-6)
    assert math.isclose(r["pf"], 0.05, rel_tol=1e-6)
    assert math.isclose(r["z"], 1.959963984540054, rel_tol=1e-9)


def test_t_tests_match_numpy(spark, small_dir):
    pdf = spark.read.parquet(f"{small_dir}/trial_measurements.parquet").toPandas()
    x = pdf["before_score"].dropna()
    t = (x.mean() - 60) / (x.std(ddof=1) / math.sqrt(len(x)))
    assert math.isclose(I.ttest_one_sample(spark, small_dir).first()["t"], t, rel_tol=1e-9)
    a = pdf.loc[pdf["arm"] == "control", "after_score"].dropna()
    b = pdf.loc[pdf["arm"] == "variant_a", "after_score"].dropna()
    sp2 = ((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2)
    t2 = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
    assert math.isclose(I.ttest_independent(spark, small_dir).first()["t"], t2, rel_tol=1e-9)


def test_anova_matches_numpy(spark, small_dir):
    pdf = spark.read.parquet(f"{small_dir}/purchase_log.parquet").toPandas().dropna(
        subset=["total_amount", "payment_method"])
    groups = [g["total_amount"].to_numpy(float) for _, g in pdf.groupby("payment_method")]
    allv = np.concatenate(groups)
    ssb = sum(len(g) * (g.mean() - allv.mean()) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    got = I.anova_oneway(spark, small_dir).first()
    assert math.isclose(got["ssb"], ssb, rel_tol=1e-6) and math.isclose(got["ssw"], ssw, rel_tol=1e-9)


def _lloyd(z, k, seed):
    rng = np.random.default_rng(seed)
    c = [z[rng.integers(len(z))]]
    for _ in range(1, k):
        d = np.min(((z[:, None, :] - np.array(c)[None]) ** 2).sum(axis=2), axis=1)
        c.append(z[rng.choice(len(z), p=d / d.sum())])
    c = np.array(c)
    for _ in range(300):
        lab = ((z[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([z[lab == j].mean(axis=0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return ((z[:, None, :] - c[None]) ** 2).sum(axis=2).min(axis=1).sum()


def _dbscan_brute(z, ids, eps, min_samples):
    d = np.sqrt(((z[:, None, :] - z[None, :, :]) ** 2).sum(axis=2))
    nb = d <= eps + 1e-12
    core = nb.sum(axis=1) >= min_samples
    comp = -np.ones(len(z), dtype=int)
    c = 0
    for i in np.argsort(ids):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for k in np.where(nb[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    first = {}
    for i in range(len(z)):
        if core[i]:
            first[comp[i]] = min(first.get(comp[i], ids[i]), ids[i])
    order = {cid: n for n, cid in enumerate(sorted(first, key=lambda k: first[k]))}
    label = np.array([order[comp[i]] if core[i] else -1 for i in range(len(z))])
    for i in range(len(z)):
        if not core[i]:
            near = [order[comp[k]] for k in np.where(nb[i] & core)[0]]
            label[i] = min(near) if near else -1
    return label, core


def test_split_is_exact_and_order_free(spark, small_dir):
    a = M.train_test_split(spark, small_dir).toPandas()
    n = len(a)
    assert (a["split"] == "test").sum() == math.ceil(0.2 * n)
    shuffled = spark.read.parquet(f"{small_dir}/member_profiles.parquet").repartition(7)
    b = trees.train_test_split(shuffled, "customer_id").select("customer_id", "split").toPandas()
    assert a.sort_values("customer_id").reset_index(drop=True).equals(b.sort_values("customer_id").reset_index(drop=True))


def test_tree_rules_add_up(spark, small_dir):
    fit = M._classifier(spark, small_dir)
    rules = trees.tree_rules(fit).toPandas().set_index("node_id")
    train = fit.train.select(*M.FEATURES, "label").toPandas()
    for nid, row in rules.iterrows():
        mask = np.ones(len(train), dtype=bool)
        node = nid
        while not pd.isna(rules.loc[node, "parent"]):
            parent = int(rules.loc[node, "parent"])
            f, t = rules.loc[parent, "feature"], rules.loc[parent, "threshold"]
            left = min(rules.index[rules["parent"] == parent]) == node
            mask &= (train[f] <= t) if left else (train[f] > t)
            node = parent
        assert mask.sum() == row["samples"]
        assert (train.loc[mask, "label"] == 1).sum() == row["count_1"]
    assert rules["depth"].max() <= 4


def _reaching(nodes, rows):
    """Which rows reach each node of a node table, by its path conditions."""
    reach = {}
    for node in nodes.itertuples():
        if pd.isna(node.parent):
            reach[node.node_id] = np.ones(len(rows), bool)
        else:
            up = nodes[nodes["node_id"] == node.parent].iloc[0]
            left = nodes[nodes["parent"] == node.parent]["node_id"].min() == node.node_id
            low = (rows[up["feature"]] <= up["threshold"]).to_numpy()
            reach[node.node_id] = reach[int(node.parent)] & (low if left else ~low)
    return reach


def test_regression_tree_nodes(spark, small_dir):
    nodes = M.ltv_tree_rules(spark, small_dir).toPandas()
    rows = trees.tree_regress(spark.read.parquet(f"{small_dir}/member_profiles.parquet"), M.FEATURES, "ltv_next_year_yen", M.KEY).train.toPandas()
    assert nodes["depth"].max() == 3 and nodes["node_id"].tolist() == list(range(len(nodes)))
    for node, mask in _reaching(nodes, rows).items():
        values, row = rows["ltv_next_year_yen"][mask], nodes.iloc[node]
        assert len(values) == row["samples"] and math.isclose(row["share"], len(values) / len(rows))
        assert math.isclose(values.mean(), row["mean_value"], rel_tol=1e-9) and math.isclose(values.var(ddof=0), row["impurity"], rel_tol=1e-6)


def test_tree_of_three_text_classes(spark, small_dir):
    nodes = M.nps_driver_tree(spark, small_dir).toPandas()
    rows = pd.read_parquet(f"{small_dir}/survey_responses.parquet").drop_duplicates().dropna(subset=[*M.LIKERT, "nps_score"])
    rows = rows[rows[M.LIKERT].isin(range(1, 6)).all(axis=1) & rows["nps_score"].between(0, 10)]
    for node, mask in _reaching(nodes, rows).items():
        assert mask.sum() == nodes.iloc[node]["samples"] + nodes.iloc[node]["test_samples"]
    assert (nodes[["promoters", "passives", "detractors"]].sum(axis=1) == nodes["samples"]).all()
    largest = nodes[["detractors", "passives", "promoters"]].idxmax(axis=1).str.removesuffix("s")
    assert (largest == nodes["prediction"]).all() and nodes["accuracy"].iloc[0] > 0.4


def test_boosting_of_several_text_classes(spark):
    # Made-up rows: three classes told apart by two features, a tenth of them mislabelled, and an odd one out.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 2))
    kind = np.where(x[:, 0] > 0.5, "赤", np.where(x[:, 1] > 0, "blue", "green"))
    kind = np.where(rng.random(900) < 0.1, rng.choice(["赤", "blue", "green"], 900), kind)
    rows = [(i, float(a), float(b), str(k)) for i, ((a, b), k) in enumerate(zip(x, kind))] + [(1000, None, 1.0, "red"), (1001, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "id long, a double, b double, kind string")
    fit = trees.boosted_classify(df, ["a", "b"], "kind", "id", n_estimators=8, learning_rate=0.3)
    got = trees.class_probabilities(fit, "id").toPandas()
    chances = pd.DataFrame(got["probabilities"].tolist())
    assert fit.classes == ["blue", "green", "赤"] and len(got) == 180
    assert np.allclose(chances.sum(axis=1), 1) and ((chances > 0) & (chances < 1)).all(axis=None)
    assert (chances.idxmax(axis=1) == got["predicted"]).all()
    assert math.isclose((got["actual"] == got["predicted"]).mean(), got["accuracy"][0]) and got["accuracy"][0] > 0.8
    right = np.array([p[k] for p, k in zip(got["probabilities"], got["actual"])])
    assert math.isclose(-np.log(right).mean(), got["log_loss"][0], rel_tol=1e-9)
    nodes = trees.boosted_nodes(fit).toPandas()
    assert nodes["tree"].nunique() == 24
    assert trees.boosted_importance(fit).toPandas()["splits"].sum() == nodes["feature"].notna().sum()


def test_cross_validated_regression(spark, small_dir):
    columns = [*M.FEATURES, "ltv_next_year_yen"]
    rows = members(spark, small_dir).sort_values("customer_id").dropna(subset=columns)[columns].to_numpy(float)
    df = spark.read.parquet(f"{small_dir}/member_profiles.parquet")
    got = trees.cross_validate(df, M.FEATURES, "ltv_next_year_yen", M.KEY, LinearRegression()).toPandas().sort_values("fold")
    for (_, row), part in zip(got.iterrows(), np.array_split(np.arange(len(rows)), 5)):
        train, test = np.delete(rows, part, axis=0), rows[part]
        one = lambda m: np.column_stack([np.ones(len(m)), m[:, :-1]])
        fitted = one(test) @ np.linalg.lstsq(one(train), train[:, -1], rcond=None)[0]
        y = test[:, -1]
        assert row["n_test"] == len(part)
        assert math.isclose(row["r2"], 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum(), abs_tol=1e-6)


def test_interrupted_model_is_not_loaded(spark, tmp_path):
    path, calls = str(tmp_path / "model"), []

    def stopped(folder):
        spark.range(3).write.parquet(folder)
        raise OSError("disk full")

    with pytest.raises(OSError):
        store.save_finished(spark, path, stopped)
    assert store.saved_at(spark, path) is None
    folder = store.save_finished(spark, path, spark.range(3).write.parquet)
    assert store.saved_at(spark, path) == folder and spark.read.parquet(folder).count() == 3


def test_boosted_classifier_beats_base_rate(spark, small_dir):
    fit = M._boosted(spark, small_dir)
    rows = trees.probability_rows(fit, "customer_id").toPandas()
    assert ((rows["probability"] > 0) & (rows["probability"] < 1)).all()
    base = fit.train.agg({"label": "avg"}).first()[0]
    y = rows["actual"].to_numpy()
    base_ll = -(y * math.log(base) + (1 - y) * math.log(1 - base)).mean()
    assert rows["log_loss"].iloc[0] < base_ll
    curve = trees.learning_curve(fit).toPandas()
    assert math.isclose(curve["test_loss"].iloc[-1], rows["log_loss"].iloc[0], rel_tol=1e-6)
    assert curve["train_loss"].iloc[-1] < curve["train_loss"].iloc[0]
    imp = trees.boosted_importance(fit).toPandas()
    nodes = trees.boosted_nodes(fit).toPandas()
    assert imp["splits"].sum() == nodes["feature"].notna().sum()


def test_stratified_folds(spark, small_dir):
    got = M.cross_validate(spark, small_dir).toPandas()
    pdf = members(spark, small_dir).dropna(subset=M.FEATURES + ["churned"])
    f = min(5, pdf["churned"].value_counts().min())
    sizes = np.zeros(f, dtype=int)
    for _, g in pdf.groupby("churned"):
        for j in range(len(g)):
            sizes[j % f] += 1
    assert got.sort_values("fold")["n_test"].tolist() == sizes.tolist()


def test_regression_helpers_on_made_up_rows(spark):
    # Made-up rows: y = 1 + 2x exactly, with one null and one NaN row that must be ignored.
    df = spark.createDataFrame([(float(x), 1 + 2.0 * x) for x in range(10)] + [(None, 3.0), (float("nan"), 1.0)],
                               "x double, y double")
    fit = regression.ols(df, ["x"], "y")
    assert fit.n == 10 and np.allclose(fit.coef, [1, 2]) and fit.sse < 1e-18


def _tau_b_brute(x, y):
    dx = np.sign(x[:, None] - x[None, :])
    dy = np.sign(y[:, None] - y[None, :])
    iu = np.triu_indices(len(x), 1)
    s = (dx * dy)[iu].sum()
    n0 = len(x) * (len(x) - 1) / 2
    tx = (dx[iu] == 0).sum()
    ty = (dy[iu] == 0).sum()
    return s / math.sqrt((n0 - tx) * (n0 - ty))
