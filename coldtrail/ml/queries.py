"""Queries that run each step of the reply model pipeline on an archive directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.ml import evaluation, features
from coldtrail.ml.scoring import most_common_campaign, rank_leads, uncontacted_leads
from coldtrail.ml.training import (
    TrainingData,
    fit_model,
    held_out_scores,
    in_sample_scores,
    pooled_auc,
    train_and_log,
)
from coldtrail.ml.trees import TREES
from coldtrail.plans.first_contact import build_training_set
from coldtrail.plans.marts import FEATURE_ATTRIBUTES
from coldtrail.plans.star import Star
from coldtrail.storage.scratch import materialize
from coldtrail.storage.warehouse import Warehouse


def _read_star(spark: SparkSession, archive_dir: str) -> Star:
    return Star.read(
        spark,
        archive_dir,
        ["dim_lead", "fact_sends", "mart_ml_training_set"],
        FEATURE_ATTRIBUTES,
    )


def _load_training_set(spark: SparkSession, archive_dir: str) -> DataFrame:
    return materialize(build_training_set(Star.read(spark, archive_dir)))


def _load_labels(spark: SparkSession, archive_dir: str) -> DataFrame:
    return Star.read(
        spark, archive_dir, reused=["fact_sends", "lead_labels"]
    ).lead_labels


def category_codes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the integer code for each categorical feature value, shared by training and scoring."""
    return features.category_codes(_load_training_set(spark, archive_dir))


def feature_matrix(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Encode the training table as eleven numeric features and a label."""
    training_df = _load_training_set(spark, archive_dir)
    return features.feature_matrix(training_df, features.category_codes(training_df))


def stratified_folds(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Split the training leads into five reproducible random folds, stratified by ``replied``."""
    return evaluation.stratified_folds(
        _load_labels(spark, archive_dir).drop("campaign_id"), "replied", "slug"
    )


def feature_auc(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the univariate AUC of each numeric feature as a baseline for the model."""
    return evaluation.feature_aucs(
        features.cast_numeric_features(
            features.with_label(_load_training_set(spark, archive_dir))
        )
    )


def training_readiness(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report whether there are enough positive and negative examples to cross-validate, overall and per campaign."""
    return evaluation.training_readiness(_load_labels(spark, archive_dir))


def fit_reply_model(
    spark: SparkSession, archive_dir: str, trees: int = TREES
) -> DataFrame:
    """Fit the model on all contacted leads and return their in-sample reply probabilities."""
    data = TrainingData.prepare(_load_training_set(spark, archive_dir))
    return in_sample_scores(data, fit_model(data, trees))


def cross_validate_reply_model(
    spark: SparkSession, archive_dir: str, trees: int = TREES
) -> DataFrame:
    """Return each contacted lead's out-of-fold score and the pooled AUC across all folds."""
    scores = held_out_scores(
        TrainingData.prepare(_load_training_set(spark, archive_dir)), trees
    )
    return scores.withColumn("pooled_auc", F.lit(pooled_auc(scores)).cast("double"))


def train_reply_model(
    spark: SparkSession,
    archive_dir: str,
    warehouse_dir: str | None = None,
    trees: int = TREES,
) -> DataFrame:
    """Retrain, save and evaluate the model, and append the run record to a JSON Lines log."""
    return train_and_log(
        _load_training_set(spark, archive_dir),
        Warehouse.open(spark, warehouse_dir),
        trees,
    )


def score_uncontacted_leads(
    spark: SparkSession,
    archive_dir: str,
    warehouse_dir: str | None = None,
    trees: int = TREES,
) -> DataFrame:
    """Rank uncontacted leads by their probability of a human reply to the most common campaign, and save the result."""
    star = _read_star(spark, archive_dir)
    training_df = star.mart_ml_training_set
    model = fit_model(TrainingData.prepare(training_df), trees)
    ranked = rank_leads(
        uncontacted_leads(star.dim_lead, star.fact_sends),
        model,
        most_common_campaign(training_df),
    )
    return Warehouse.open(spark, warehouse_dir).replace("ranked_leads", ranked)
