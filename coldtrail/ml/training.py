"""Retraining job: fit on all contacted leads, cross-validate if there is enough data, and log the run."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from coldtrail.concurrency import map_concurrently
from coldtrail.functions.columns import create_literal_df, union_all
from coldtrail.ml.evaluation import FOLDS, MIN_CLASS_ROWS, roc_auc, stratified_folds
from coldtrail.ml.features import FEATURES, category_codes, feature_matrix
from coldtrail.ml.model import ReplyModel
from coldtrail.ml.trees import TREES, fit_trees, lay_out, n_training_tasks, with_score
from coldtrail.storage.scratch import materialize
from coldtrail.storage.warehouse import Warehouse

RUN_LOG = "model_runs"
RUN_LOG_COLUMNS = {
    "ran_at": "string",
    "rows": "bigint",
    "positives": "bigint",
    "features": "array<string>",
    "auc": "double",
    "in_sample_auc": "double",
    "note": "string",
}
_NULL_SCORE_SQL = "double(NULL) AS score"


@dataclass(frozen=True)
class TrainingData:
    """An encoded training set with its category codes, class counts and number of training tasks."""

    codes: DataFrame
    matrix: DataFrame
    positives: int
    negatives: int
    tasks: int

    @classmethod
    def prepare(cls, training_df: DataFrame, tasks: int | None = None) -> Self:
        """Encode a stored ``mart_ml_training_set``. By default the tasks follow from its size and the cluster's."""
        codes = materialize(category_codes(training_df))
        matrix = materialize(feature_matrix(training_df, codes))
        class_counts = matrix.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        cores = training_df.sparkSession.sparkContext.defaultParallelism
        return cls(
            codes,
            matrix,
            *class_counts,
            tasks or n_training_tasks(sum(class_counts), cores),
        )

    @property
    def rows(self) -> int:
        """The number of leads in the training set."""
        return self.positives + self.negatives

    @property
    def can_cross_validate(self) -> bool:
        """Whether there are enough rows for every held-out fold to contain both classes."""
        return min(self.positives, self.negatives) >= MIN_CLASS_ROWS


def fit_model(data: TrainingData, trees: int = TREES) -> ReplyModel | None:
    """Fit a model on the full training set. Return None if the set is empty."""
    return (
        ReplyModel(fit_trees(lay_out(data.matrix, data.tasks), trees), data.codes)
        if data.rows
        else None
    )


def in_sample_scores(data: TrainingData, model: ReplyModel | None) -> DataFrame:
    """Score each training lead with the model fitted on the full training set."""
    if model is None:
        return data.matrix.selectExpr("slug", "label", _NULL_SCORE_SQL)
    return with_score(model.trees, data.matrix).select("slug", "label", "score")


def held_out_scores(data: TrainingData, trees: int = TREES) -> DataFrame:
    """Return each lead's out-of-fold score. Scores are null if there are too few leads to cross-validate."""
    folds_df = materialize(stratified_folds(data.matrix, "label", "slug"))
    if not data.can_cross_validate:
        return folds_df.selectExpr("slug", "label", "fold", _NULL_SCORE_SQL)
    examples = lay_out(folds_df, data.tasks)

    def score_fold(fold: int) -> DataFrame:
        model = fit_trees(examples.filter(f"fold <> {fold}"), trees)
        return with_score(model, folds_df.filter(f"fold = {fold}")).select(
            "slug", "label", "fold", "score"
        )

    return materialize(
        union_all(map_concurrently(folds_df.sparkSession, score_fold, range(FOLDS)))
    )


def pooled_auc(scores: DataFrame) -> float | None:
    """Compute a single AUC over all scores rather than averaging per-fold AUCs."""
    return roc_auc(scores).first().auc


def train_and_log(
    training_df: DataFrame,
    warehouse: Warehouse,
    trees: int = TREES,
    tasks: int | None = None,
) -> DataFrame:
    """Fit and save the model, append a JSON record of its metrics to ``RUN_LOG``, and return the record."""
    spark = warehouse.spark
    data = TrainingData.prepare(training_df, tasks)

    def fit_save_and_score() -> DataFrame:
        model = fit_model(data, trees)
        if model:
            model.save(warehouse)
        return in_sample_scores(data, model)

    score_fns = [partial(held_out_scores, data, trees), fit_save_and_score]
    auc, in_sample_auc = map_concurrently(
        spark, lambda score_fn: pooled_auc(score_fn()), score_fns
    )
    if data.can_cross_validate:
        note = "five-fold stratified cross-validation, with one AUC over the scores of all 5 folds"
    else:
        note = (
            f"not cross-validated: that needs {MIN_CLASS_ROWS} rows of each class, "
            f"and there are {data.positives} positive and {data.negatives} negative"
        )
    ran_at = datetime.now(UTC).isoformat(timespec="seconds")
    record = create_literal_df(
        spark,
        [(ran_at, data.rows, data.positives, FEATURES, auc, in_sample_auc, note)],
        **RUN_LOG_COLUMNS,
    )
    record.write.json(
        (warehouse.root / RUN_LOG).path, mode="append", ignoreNullFields=False
    )
    return record
