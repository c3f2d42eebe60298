"""Train and apply an MLlib gradient-boosted tree classifier on the feature matrix."""

from math import ceil

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.ml.evaluation import SEED
from coldtrail.ml.features import FEATURES
from coldtrail.storage.scratch import enable_checkpoints

TREES = 100
MAX_DEPTH = 3
LEARNING_RATE = 0.1

# MLlib doesn't support missing values. This sentinel is below every real value, so a split can still isolate them.
_MISSING_SENTINEL = -1e18

# Each level of each tree runs a Spark job, so tasks need enough rows to justify the scheduling overhead. The task
# count exceeds the core count only when needed to keep each partition small enough to cache.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 500_000


def n_training_tasks(row_count: int, cores: int) -> int:
    """Return the number of tasks to split the training rows across."""
    return max(
        1,
        min(cores, ceil(row_count / _MIN_ROWS_PER_TASK)),
        ceil(row_count / _MAX_ROWS_PER_TASK),
    )


def lay_out(matrix: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition, vectorize and checkpoint the feature matrix for reuse across model fits.

    MLlib picks its split points from a sample. Partitioning and sorting by slug makes training deterministic for
    the same rows and partition count, regardless of input order or file layout.
    """
    enable_checkpoints(matrix.sparkSession)
    return (
        _with_feature_vector(
            matrix.repartition(num_partitions, "slug").sortWithinPartitions("slug")
        )
        .drop(*FEATURES)
        .checkpoint()
    )


def fit_trees(examples: DataFrame, num_trees: int = TREES) -> GBTClassificationModel:
    """Fit boosted trees with logistic loss to ``label`` in ``lay_out`` output, treating category codes as numeric."""
    return GBTClassifier(
        maxDepth=MAX_DEPTH, stepSize=LEARNING_RATE, maxIter=num_trees, seed=SEED
    ).fit(examples)


def with_score(model: GBTClassificationModel, matrix: DataFrame) -> DataFrame:
    """Add a ``score`` column with the predicted probability of a human reply."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(_with_feature_vector(matrix)).select(
        *matrix.columns, probability.alias("score")
    )


def _with_feature_vector(matrix: DataFrame) -> DataFrame:
    features_sql = ", ".join(
        f"coalesce({feature}, {_MISSING_SENTINEL})" for feature in FEATURES
    )
    return matrix.withColumn(
        "features", array_to_vector(F.expr(f"array({features_sql})"))
    )
