"""Tree models on MLlib: hold-out split, decision trees, boosted trees, their node tables and metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       GBTClassificationModel, GBTClassifier, OneVsRest, OneVsRestModel)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressionModel, DecisionTreeRegressor, GBTRegressionModel,
                                   GBTRegressor)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunseki.functions.columns import c, complete_rows, require_columns, small_frame, value
from bunseki.functions.joins import right_sized
from bunseki.functions.model_store import fit_or_load
from bunseki.functions.ranking import with_position

MAX_BINS = 256
MAX_CLASSES = 100


def train_test_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` = test or train: exactly ceil(test_size·n) test rows, chosen by a seeded key hash.

    Rows are ordered by (xxhash64(key, seed), key) with range-bucketed
    positions, so the split depends only on the key values and the seed, not on
    row order or partitioning.
    """
    if not 0.1 <= test_size <= 0.4:
        raise ValueError("test_size must lie between 0.1 and 0.4")
    require_columns(df, [key])
    n = df.count()
    n_test = math.ceil(test_size * n)
    h = F.xxhash64(c(key), F.lit(seed))
    ranked = with_position(df.withColumn("_h", h), [F.col("_h"), c(key)], name="_pos")
    return ranked.withColumn("split", F.when(F.col("_pos") <= n_test, "test").otherwise("train")).drop("_h", "_pos")


@dataclass
class TreeModelFit:
    model: object
    features: list[str]
    target: str
    train: DataFrame
    test: DataFrame
    predictions: DataFrame  # test rows with prediction (and probability)
    classes: list | None = None


def target_classes(df: DataFrame, features: Sequence[str], target: str) -> list:
    """The classes of ``target`` in order (numbers by size, text by code points) over the rows a model can use."""
    found = complete_rows(df, [*features, target]).select(c(target)).distinct().limit(MAX_CLASSES + 1).collect()
    if len(found) > MAX_CLASSES:
        raise ValueError(f"{target} has more than {MAX_CLASSES} classes; use a regression model")
    return sorted(r[0] if isinstance(r[0], str) else float(r[0]) for r in found)


def _place(classes: Sequence, col: Column) -> Column:
    """The position of a class in ``classes``, as a model's label."""
    kind = "string" if isinstance(classes[0], str) else "double"
    return (F.array_position(F.array(*map(F.lit, classes)), col.cast(kind)) - 1).cast("double")


def _class_at(fit: TreeModelFit, place: Column) -> Column:
    """The class at a position; whole numbers are long."""
    named = F.element_at(F.array(*map(F.lit, fit.classes)), place.cast("int") + 1)
    return named if isinstance(fit.classes[0], str) or not all(map(float.is_integer, fit.classes)) else named.cast("long")


def _assemble(df: DataFrame, features: Sequence[str], target: str, classes: Sequence | None = None) -> DataFrame:
    """Complete rows with a ``features`` vector and a numeric ``label``; classes become their positions."""
    rows = complete_rows(df, [*features, target])
    vec = VectorAssembler(inputCols=[f"_f{i}" for i in range(len(features))], outputCol="features")
    proj = rows.select("*", *[value(rows, f).alias(f"_f{i}") for i, f in enumerate(features)],
                       (_place(classes, c(target)) if classes else value(rows, target)).alias("label"))
    return vec.transform(proj)


def _split(df: DataFrame, key: str, test_size: float, seed: int) -> tuple[DataFrame, DataFrame]:
    marked = train_test_split(df, key, test_size, seed)
    return marked.filter(F.col("split") == "train"), marked.filter(F.col("split") == "test")


def tree_classify(df: DataFrame, features: Sequence[str], target: str, key: str, max_depth: int = 4,
                  min_samples_split: int = 5, test_size: float = 0.2, seed: int = 42,
                  model_path: str | None = None) -> TreeModelFit:
    """Gini classification tree fitted on the training rows, predicting the held-out rows.

    The target may have up to 100 classes, numbers or text.
    MLlib bins candidate thresholds (``maxBins`` 256 here) and limits child
    size rather than parent size, so a node is split only if each child keeps
    at least half of ``min_samples_split`` rows (rounded up).
    """
    classes = target_classes(df, features, target)
    train, test = _split(_assemble(df, features, target, classes), key, test_size, seed)
    train = right_sized(train).persist()
    est = classification_tree(max_depth, min_samples_split, seed)
    model = fit_or_load(df.sparkSession, model_path, lambda: est.fit(train), DecisionTreeClassificationModel)
    pred = model.transform(test)
    return TreeModelFit(model, list(features), target, train, test, pred, classes)


def tree_regress(df: DataFrame, features: Sequence[str], target: str, key: str, max_depth: int = 4,
                 min_samples_split: int = 5, test_size: float = 0.2, seed: int = 42,
                 model_path: str | None = None) -> TreeModelFit:
    """Squared-error regression tree on the training rows, predicting the held-out rows."""
    data = _assemble(df, features, target)
    train, test = _split(data, key, test_size, seed)
    train = right_sized(train).persist()
    est = regression_tree(max_depth, min_samples_split, seed)
    model = fit_or_load(df.sparkSession, model_path, lambda: est.fit(train), DecisionTreeRegressionModel)
    return TreeModelFit(model, list(features), target, train, test, model.transform(test))


def classified_rows(fit: TreeModelFit, key: str) -> DataFrame:
    """Per test row: key, actual, predicted, plus accuracy and tree depth on every row."""
    p = fit.predictions.select(c(key), _class_at(fit, F.col("label")).alias("actual"),
                               _class_at(fit, F.col("prediction")).alias("predicted"))
    acc = p.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))
    return p.crossJoin(F.broadcast(acc)).withColumn("depth", F.lit(int(fit.model.depth)))


def regressed_rows(fit: TreeModelFit, key: str) -> DataFrame:
    """Per test row: key, actual, predicted, plus held-out R² on every row."""
    p = fit.predictions.select(c(key), F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
    m = regression_metrics(p, "actual", "predicted").select("r2")
    return p.crossJoin(F.broadcast(m))


def tree_importance(fit: TreeModelFit) -> DataFrame:
    """Normalised impurity-decrease importance per feature, ranked (ties by feature order)."""
    imp = fit.model.featureImportances.toArray()
    imp = np.zeros(len(fit.features)) if len(imp) == 0 else imp
    order = sorted(range(len(fit.features)), key=lambda i: (-imp[i], i))
    rank = {j: r + 1 for r, j in enumerate(order)}
    rows = [(f, float(imp[i]), rank[i]) for i, f in enumerate(fit.features)]
    return small_frame(fit.train.sparkSession, rows, "feature string, importance double, rank int")


def _walk(node, features: Sequence[str], max_depth: int | None = None, depth: int = 0, parent: int | None = None,
          out: list | None = None, leaves: list | None = None) -> list[dict]:
    """Nodes of a fitted MLlib tree down to ``max_depth``, depth-first, left child first.

    ``leaves`` of a node are the first and last+1 of its leaves, numbered from the left over the whole tree.
    """
    out, leaves = [] if out is None else out, [0] if leaves is None else leaves
    is_leaf = node.getClass().getSimpleName() == "LeafNode"
    stats, number, first = node.impurityStats(), len(out), leaves[0]
    row = {"node_id": number, "parent": parent, "depth": depth, "prediction": float(node.prediction()),
           "samples": int(stats.rawCount()), "stats": list(stats.stats()),
           "feature": None, "threshold": None, "gain": None}
    if max_depth is None or depth <= max_depth:
        out.append(row)
    if is_leaf:
        leaves[0] += 1
    else:
        split = node.split()
        row.update(feature=features[split.featureIndex()], threshold=float(split.threshold()), gain=float(node.gain()))
        for child in (node.leftChild(), node.rightChild()):
            _walk(child, features, max_depth, depth + 1, number, out, leaves)
    row["leaves"] = (first, leaves[0])
    return out


def tree_nodes(fit: TreeModelFit, max_depth: int | None = None) -> DataFrame:
    """Node table of a fitted tree down to ``max_depth``, for any number of classes or a numeric target.

    ``samples`` and ``test_samples`` are the training and held-out rows that reach a node, ``share`` its
    part of the training rows. Rows with feature ≤ threshold go left. A classification tree
    has ``counts``, the training rows by class in the order of ``fit.classes``, and as
    ``prediction`` the largest class, the first on a tie; a regression tree has null counts and
    the mean as prediction. The table is bounded by the fitted tree.
    """
    leaf = fit.model.copy({fit.model.leafCol: "_leaf"}).transform(fit.test)
    tested = {int(r["_leaf"]): r["count"] for r in leaf.groupBy("_leaf").count().collect()}
    nodes, rows = _walk(fit.model._java_obj.rootNode(), fit.features, max_depth), []
    for n in nodes:
        counts = None
        if fit.classes:
            counts = [int(round(x)) for x in n["stats"]]
            impurity = 1 - sum((x / sum(counts)) ** 2 for x in counts)
        else:
            count, total, squares = n["stats"]
            impurity = max(0.0, squares / count - (total / count) ** 2)
        predicted = str(fit.classes[counts.index(max(counts))]) if counts else str(n["prediction"])
        rows.append((n["node_id"], n["parent"], n["depth"], n["feature"], n["threshold"], n["samples"], n["samples"] / nodes[0]["samples"],
                     counts, impurity, predicted, sum(tested.get(x, 0) for x in range(*n["leaves"]))))
    return small_frame(fit.train.sparkSession, rows, "node_id int, parent int, depth int, feature string, threshold double, samples bigint, "
                                                     "share double, counts array<bigint>, impurity double, prediction string, test_samples bigint")


def tree_rules(fit: TreeModelFit) -> DataFrame:
    """Node table of a tree for a 0/1 target, with a column of training rows for each class."""
    counts = [F.coalesce(F.get("counts", F.lit(i)), F.lit(0)).alias(f"count_{i}") for i in (0, 1)]
    return tree_nodes(fit).select("node_id", "parent", "depth", "feature", "threshold", "samples", *counts, "impurity",
                                  F.col("prediction").cast("double").cast("bigint").alias("prediction"))


def boosted_classify(df: DataFrame, features: Sequence[str], target: str, key: str, n_estimators: int = 100,
                     learning_rate: float = 0.1, max_depth: int = 4, num_leaves: int = 31,
                     test_size: float = 0.2, seed: int = 42, min_leaf_rows: int = 20,
                     model_path: str | None = None) -> TreeModelFit:
    """Gradient-boosted trees (log loss) on the training rows, scoring the held-out rows.

    With more than two classes, every round has one tree for each class against the
    rest, the classes are fitted side by side, and their chances are scaled to sum to 1.

    Depth is capped at floor(log2(num_leaves)) so no tree has more leaves than
    allowed, and each leaf keeps at least ``min_leaf_rows`` training rows.
    """
    depth = min(max_depth if max_depth > 0 else 30, math.floor(math.log2(num_leaves)))
    classes = target_classes(df, features, target)
    train, test = _split(_assemble(df, features, target, classes), key, test_size, seed)
    train = right_sized(train).persist()
    est = GBTClassifier(maxIter=n_estimators, stepSize=learning_rate, maxDepth=depth, maxBins=MAX_BINS, seed=seed,
                        lossType="logistic", minInstancesPerNode=min_leaf_rows)
    several = len(classes) > 2
    model = fit_or_load(df.sparkSession, model_path,
                        lambda: (OneVsRest(classifier=est, parallelism=len(classes)) if several else est).fit(train.select("features", "label")),
                        OneVsRestModel if several else GBTClassificationModel)
    return TreeModelFit(model, list(features), target, train, test, model.transform(test), classes)


def boosted_regress(df: DataFrame, features: Sequence[str], target: str, key: str, n_estimators: int = 100,
                    learning_rate: float = 0.1, max_depth: int = 4, num_leaves: int = 31,
                    test_size: float = 0.2, seed: int = 42, min_leaf_rows: int = 20,
                    model_path: str | None = None) -> TreeModelFit:
    """Squared-loss gradient-boosted regression trees on the training rows."""
    data = _assemble(df, features, target)
    train, test = _split(data, key, test_size, seed)
    train = right_sized(train).persist()
    est = boosted_regression(n_estimators, learning_rate, max_depth, num_leaves, seed, min_leaf_rows)
    model = fit_or_load(df.sparkSession, model_path, lambda: est.fit(train), GBTRegressionModel)
    return TreeModelFit(model, list(features), target, train, test, model.transform(test))


def probability_rows(fit: TreeModelFit, key: str) -> DataFrame:
    """Per test row: key, actual, P(class 1), predicted (P ≥ 0.5), accuracy and log loss."""
    p1 = vector_to_array(F.col("probability"))[1]
    eps = 1e-15
    rows = fit.predictions.select(c(key), F.col("label").cast("long").alias("actual"), p1.alias("probability"))
    rows = rows.withColumn("predicted", (F.col("probability") >= 0.5).cast("long"))
    pc = F.least(F.greatest(F.col("probability"), F.lit(eps)), F.lit(1 - eps))
    ll = -(F.col("actual") * F.log(pc) + (1 - F.col("actual")) * F.log(1 - pc))
    m = rows.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"),
                 F.avg(ll).alias("log_loss"))
    return rows.crossJoin(F.broadcast(m))


def class_probabilities(fit: TreeModelFit, key: str) -> DataFrame:
    """Per test row: key, actual, predicted and ``probabilities`` by class, with accuracy and log loss on every row.

    The most probable class is predicted, the first on a tie. The chances of a boosted
    model lie strictly between 0 and 1 and sum to 1.
    """
    if isinstance(fit.model, OneVsRestModel):
        alone = F.transform(vector_to_array(F.col("rawPrediction")), lambda margin: 1 / (1 + F.exp(-2 * margin)))
        chances = F.transform(alone, lambda p: p / F.aggregate(alone, F.lit(0.0), lambda a, b: a + b))
    else:
        chances = vector_to_array(F.col("probability"))
    rows = fit.predictions.select(c(key), "label", chances.alias("_p"))
    best = (F.array_position("_p", F.array_max("_p")) - 1).cast("double")
    rows = rows.withColumn("_best", best).withColumn("_right", F.element_at("_p", F.col("label").cast("int") + 1))
    scores = rows.agg(F.avg((F.col("label") == F.col("_best")).cast("double")).alias("accuracy"),
                      F.avg(-F.log(F.greatest("_right", F.lit(1e-15)))).alias("log_loss"))
    names = F.array(*[F.lit(str(x)) for x in fit.classes])
    return rows.crossJoin(F.broadcast(scores)).select(
        c(key), _class_at(fit, F.col("label")).alias("actual"), _class_at(fit, F.col("_best")).alias("predicted"),
        F.map_from_arrays(names, "_p").alias("probabilities"), "accuracy", "log_loss")


def boosted_nodes(fit: TreeModelFit, tree_index: int | None = None, max_depth: int | None = None) -> DataFrame:
    """Node table of the ensemble: tree, node, depth, feature, threshold, gain, rows, leaf value, weight.

    With several classes, the trees of the first class come first, then those of the next.
    """
    models = fit.model.models if isinstance(fit.model, OneVsRestModel) else [fit.model]
    grown = [(tree, weight) for m in models for tree, weight in zip(m._java_obj.trees(), m.treeWeights)]
    rows = []
    for t, (tree, weight) in enumerate(grown):
        if tree_index is not None and t != tree_index:
            continue
        for n in _walk(tree.rootNode(), fit.features, max_depth):
            leaf = n["feature"] is None
            total_gain = n["gain"] * n["samples"] if n["gain"] is not None else None
            rows.append((t, n["node_id"], n["parent"], n["depth"], n["feature"], n["threshold"], total_gain,
                         n["samples"], n["prediction"] if leaf else None, float(weight)))
    return small_frame(fit.train.sparkSession, 
        rows, "tree int, node_id int, parent int, depth int, feature string, threshold double, gain double, "
              "count bigint, leaf_value double, tree_weight double")


def boosted_importance(fit: TreeModelFit) -> DataFrame:
    """Total split gain (impurity decrease × rows) and number of splits per feature, not normalised."""
    nodes = boosted_nodes(fit)
    feats = small_frame(fit.train.sparkSession, [(f, i) for i, f in enumerate(fit.features)], "feature string, _o int")
    agg = nodes.filter(F.col("feature").isNotNull()).groupBy("feature").agg(
        F.sum("gain").alias("gain"), F.count(F.lit(1)).alias("splits"))
    return (feats.join(agg, "feature", "left").select(
        "feature", F.coalesce("gain", F.lit(0.0)).alias("gain"), F.coalesce("splits", F.lit(0)).cast("long").alias("splits"),
        "_o").orderBy("_o").drop("_o"))


def learning_curve(fit: TreeModelFit, classification: bool = True) -> DataFrame:
    """Train and held-out loss after each boosting round (log loss for two classes, RMSE for regression).

    MLlib reports twice the binary log loss (labels ±1, margin 2F), so it is halved.
    """
    tr = fit.model.evaluateEachIteration(fit.train)
    te = fit.model.evaluateEachIteration(fit.test)
    if classification:
        tr = [x / 2 for x in tr]
        te = [x / 2 for x in te]
    else:
        tr = [math.sqrt(x) for x in tr]
        te = [math.sqrt(x) for x in te]
    rows = [(i + 1, float(a), float(b)) for i, (a, b) in enumerate(zip(tr, te))]
    return small_frame(fit.train.sparkSession, rows, "round int, train_loss double, test_loss double")


def cross_validate(df: DataFrame, features: Sequence[str], target: str, key: str, model: Estimator, classes: bool = False,
                   max_folds: int = 5) -> DataFrame:
    """Held-out score of any Spark ML model on each fold, with its mean and population deviation over the folds.

    For ``classes``, the score is accuracy. Folds f = min(max_folds, smallest class), and
    within each class rows in key order, the j-th (from 0) goes to fold (j mod f) + 1. Otherwise
    the score is R² around the fold's own mean, on f = min(max_folds, n // 2) contiguous
    blocks in key order, the first n mod f being one row longer. Fewer than 2 folds give no rows.
    Positions come from range-bucketed ranks, not from a window over all rows. Folds are fitted side by side.
    """
    named = target_classes(df, features, target) if classes else None
    data = _assemble(df, features, target, named).select(c(key).alias("_key"), "features", "label")
    sizes = [r["count"] for r in (data.groupBy("label") if classes else data.groupBy()).count().collect()]
    f = min([max_folds, *(sizes if classes else [sizes[0] // 2])]) if sizes else 0
    score = "accuracy" if classes else "r2"
    schema = f"fold int, n_test bigint, {score} double, mean_{score} double, sd_{score} double"
    if f < 2:
        return small_frame(df.sparkSession, [], schema)
    if classes:
        ranked = with_position(data, [F.col("label"), F.col("_key")], name="_pos")
        start = ranked.groupBy("label").agg(F.min("_pos").alias("_start"))
        folded = ranked.join(F.broadcast(start), "label").withColumn("_fold", F.pmod(F.col("_pos") - F.col("_start"), F.lit(f)) + 1)
    else:
        size, longer = divmod(sizes[0], f)
        end = longer * (size + 1)
        folded = with_position(data, [F.col("_key")], name="_pos").withColumn("_fold", F.when(
            F.col("_pos") <= end, F.ceil(F.col("_pos") / (size + 1))).otherwise(longer + F.ceil((F.col("_pos") - end) / size)))
    folded = right_sized(folded.select("_fold", "features", "label")).persist()

    def held_out(k: int) -> tuple[int, int, float | None]:
        found = model.fit(folded.filter(F.col("_fold") != k)).transform(folded.filter(F.col("_fold") == k))
        if classes:
            return k, *found.agg(F.count("*"), F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()
        return k, *regression_metrics(found, "label", "prediction").select("n", "r2").first()

    with ThreadPool(f) as pool:
        scores = pool.map(inheritable_thread_target(df.sparkSession)(held_out), range(1, f + 1))
    folded.unpersist()
    values = np.array([np.nan if s is None else s for *_, s in scores], float)
    return small_frame(df.sparkSession, [(*row, float(values.mean()), float(values.std())) for row in scores], schema)


def boosted_regression(n_estimators: int = 100, learning_rate: float = 0.1, max_depth: int = 4, num_leaves: int = 31, seed: int = 42,
                       min_leaf_rows: int = 20) -> GBTRegressor:
    depth = min(max_depth if max_depth > 0 else 30, math.floor(math.log2(num_leaves)))
    return GBTRegressor(maxIter=n_estimators, stepSize=learning_rate, maxDepth=depth, maxBins=MAX_BINS, seed=seed,
                        lossType="squared", minInstancesPerNode=min_leaf_rows)


def classification_tree(max_depth: int = 4, min_samples_split: int = 5, seed: int = 42) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=max_depth, impurity="gini", maxBins=MAX_BINS,
                                  minInstancesPerNode=max(1, math.ceil(min_samples_split / 2)), seed=seed)


def regression_tree(max_depth: int = 4, min_samples_split: int = 5, seed: int = 42) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(maxDepth=max_depth, impurity="variance", maxBins=MAX_BINS,
                                 minInstancesPerNode=max(1, math.ceil(min_samples_split / 2)), seed=seed)


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: n, R² (may be negative), RMSE and MAE over rows with both values."""
    a, p = value(df, actual), value(df, predicted)
    rows = df.select(a.alias("_a"), p.alias("_p")).filter(F.col("_a").isNotNull() & F.col("_p").isNotNull())
    e = F.col("_a") - F.col("_p")
    return rows.agg(F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("_sse"), F.var_pop("_a").alias("_v"),
                    F.avg(F.abs(e)).alias("mae")).select(
        "n", (1 - F.try_divide(F.col("_sse"), F.col("_v") * F.col("n"))).alias("r2"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), "mae")


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Counts per (actual, predicted) over every pair of classes present in either; zeros included."""
    rows = df.select(c(actual).cast("string").alias("actual"), c(predicted).cast("string").alias("predicted"))
    counts = rows.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    classes = counts.select(F.col("actual").alias("_c")).union(counts.select("predicted")).distinct()
    grid = classes.withColumnRenamed("_c", "actual").crossJoin(classes.withColumnRenamed("_c", "predicted"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def classification_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Precision, recall, F1 and support per class; then accuracy, macro and weighted averages."""
    cm = confusion_matrix(df, actual, predicted)
    tp = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")))
    by_pred = cm.groupBy(F.col("predicted").alias("class")).agg(F.sum("count").alias("_pred"))
    by_act = cm.groupBy(F.col("actual").alias("class")).agg(F.sum("count").alias("support"),
                                                           tp.alias("_tp"))
    per = by_act.join(by_pred, "class")
    prec = F.coalesce(F.try_divide(F.col("_tp"), F.col("_pred").cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("_tp"), F.col("support").cast("double")), F.lit(0.0))
    per = per.select("class", prec.alias("precision"), rec.alias("recall"), "support", "_tp")
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                      F.col("precision") + F.col("recall")), F.lit(0.0)))
    tot = per.agg(F.sum("support").alias("n"), F.sum("_tp").alias("_tp"), F.avg("precision").alias("mp"),
                  F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
                  (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
                  (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"))
    acc = F.col("_tp") / F.col("n")
    summary = tot.select(F.inline(F.array(
        F.struct(F.lit("accuracy").alias("class"), acc.cast("double").alias("precision"),
                 acc.cast("double").alias("recall"), acc.cast("double").alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("n").alias("support")))))
    return per.select("class", "precision", "recall", "f1", F.col("support").cast("long")).unionByName(
        summary.select("class", "precision", "recall", "f1", F.col("support").cast("long")))
