"""Supervised jobs on member profiles: hold-out split, trees, boosting, churn."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.functions.model_store import model_path
from bunseki.operators import trees
from bunseki.operators.survey import nps_band
from bunseki.plans.common import materialize, table
from bunseki.plans.ingest import survey_ingest
from bunseki.plans.purchases import rfm_customers

FEATURES = ["age", "visits_per_month", "avg_basket_yen", "coupon_use_rate", "app_sessions_per_week", "tenure_months"]
KEY = "customer_id"
LIKERT = ["q1_satisfaction", "q2_quality", "q3_price", "q4_service", "q5_recommendation"]
RANK_ROUNDS = 50


def _members(spark, data_dir):
    return table(spark, data_dir, "member_profiles")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of members."""
    return trees.train_test_split(_members(spark, data_dir), KEY, 0.2, 42).select(KEY, "split")


def _member_file(data_dir):
    return [f"{data_dir.rstrip('/')}/member_profiles.parquet"]


def _classifier(spark, data_dir):
    path = model_path(spark, "churn_tree", _member_file(data_dir), {"features": FEATURES, "depth": 4, "split": 5})
    return trees.tree_classify(_members(spark, data_dir), FEATURES, "churned", KEY, model_path=path)


def tree_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn predicted by a depth-4 Gini tree on held-out members."""
    return trees.classified_rows(_classifier(spark, data_dir), KEY)


def tree_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-year value predicted by a depth-4 regression tree."""
    fit = trees.tree_regress(_members(spark, data_dir), FEATURES, "ltv_next_year_yen", KEY)
    return trees.regressed_rows(fit, KEY)


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importance of the churn tree."""
    return trees.tree_importance(_classifier(spark, data_dir))


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the churn tree."""
    return trees.tree_rules(_classifier(spark, data_dir))


def _boosted(spark, data_dir):
    path = model_path(spark, "churn_boosted", _member_file(data_dir), {"features": FEATURES, "rounds": 100})
    return trees.boosted_classify(_members(spark, data_dir), FEATURES, "churned", KEY, n_estimators=100,
                                  model_path=path)


def boosted_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probabilities from 100 boosted trees."""
    return trees.probability_rows(_boosted(spark, data_dir), KEY)


def boosted_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-year value from 100 boosted regression trees, with held-out R² and RMSE."""
    fit = trees.boosted_regress(_members(spark, data_dir), FEATURES, "ltv_next_year_yen", KEY, n_estimators=100)
    p = fit.predictions.select(F.col(KEY), F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
    m = trees.regression_metrics(p, "actual", "predicted").select("r2", "rmse")
    return p.crossJoin(F.broadcast(m))


def boosted_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total gain and splits per feature over the boosted churn model."""
    return trees.boosted_importance(_boosted(spark, data_dir))


def boosted_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of every tree of the boosted churn model."""
    return trees.boosted_nodes(_boosted(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out log loss after each boosting round."""
    return trees.learning_curve(_boosted(spark, data_dir), classification=True)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 5-fold accuracy of the churn tree."""
    return trees.cross_validate(_members(spark, data_dir), FEATURES, "churned", KEY, trees.classification_tree(), classes=True)


def member_rank_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of each member rank for the held-out members, from boosted trees of the other attributes."""
    fit = trees.boosted_classify(_members(spark, data_dir), FEATURES, "member_rank", KEY, n_estimators=RANK_ROUNDS)
    return trees.class_probabilities(fit, KEY)


def ltv_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of the regression tree for members' next-year value, three levels deep, with each node's share of members."""
    fit = trees.tree_regress(_members(spark, data_dir), FEATURES, "ltv_next_year_yen", KEY)
    return trees.tree_nodes(fit, max_depth=3).select(
        "node_id", "parent", "depth", "feature", "threshold", "samples", "share",
        F.col("prediction").cast("double").alias("mean_value"), "impurity")


def nps_driver_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """What makes respondents promoters, passives or detractors: rules of a tree on their five answers."""
    rows = survey_ingest(spark, data_dir).filter("nps_score IS NOT NULL").withColumn("band", nps_band(F.col("nps_score")))
    fit = trees.tree_classify(rows, LIKERT, "band", "respondent_id")
    count = lambda name: (F.get("counts", F.lit(fit.classes.index(name))) if name in fit.classes else F.lit(0)).cast("bigint").alias(f"{name}s")
    accuracy = trees.classified_rows(fit, "respondent_id").agg(F.max("accuracy").alias("accuracy"))
    return trees.tree_nodes(fit).crossJoin(F.broadcast(accuracy)).select(
        "node_id", "parent", "depth", "feature", "threshold", "samples", "share", *map(count, ("promoter", "passive", "detractor")),
        "impurity", "prediction", "test_samples", "accuracy")


def ltv_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear regression, a tree and boosted trees for next-year value, compared by R² on the same five folds."""
    models = {"linear": LinearRegression(), "tree": trees.regression_tree(), "boosted": trees.boosted_regression()}
    found = [trees.cross_validate(_members(spark, data_dir), FEATURES, "ltv_next_year_yen", KEY, model)
             .select(F.lit(name).alias("model"), "*") for name, model in models.items()]
    scores = found[0].unionByName(found[1]).unionByName(found[2])
    best = scores.agg(F.min_by("model", F.struct(-F.col("mean_r2"), "model")).alias("_best"))
    return scores.crossJoin(F.broadcast(best)).withColumn("selected", F.col("model") == F.col("_best")).drop("_best")


NO_PURCHASE_RECENCY = 100_000


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member features plus RFM of their purchases (exact id match).

    Members without purchases get frequency 0 and monetary 0; their recency is
    unknown, so it is set to a value beyond any real one, which a tree can
    separate with one split.
    """
    members = _members(spark, data_dir)
    rfm = rfm_customers(spark, data_dir).select(KEY, "recency", "frequency", "monetary")
    joined = members.join(rfm, KEY, "left")
    return joined.select(
        *[F.col(n) for n in members.columns],
        F.coalesce("recency", F.lit(NO_PURCHASE_RECENCY)).alias("recency"),
        F.coalesce("frequency", F.lit(0)).alias("frequency"), F.coalesce("monetary", F.lit(0)).alias("monetary"))


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted churn model on profile plus purchase features; the scored test members are written."""
    feats = churn_features(spark, data_dir)
    fit = trees.boosted_classify(feats, [*FEATURES, "recency", "frequency", "monetary"], "churned", KEY,
                                 n_estimators=100)
    return materialize(trees.probability_rows(fit, KEY), "churn_model")
