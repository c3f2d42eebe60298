"""Exact ROC AUC, stratified k-fold assignment and minimum class size checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.columns import create_literal_df, named_exprs, union_all
from coldtrail.ml.features import NUMERIC
from coldtrail.operators.ranking import add_row_numbers, add_exclusive_prefix_sum

FOLDS = 5
SEED = 0

# A class with fewer rows would be missing from at least one held-out fold.
MIN_CLASS_ROWS = FOLDS


def roc_auc(predictions: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the ``auc`` of ``score`` against the 0/1 ``label`` for each group.

    The AUC is the fraction of correctly ordered positive-negative pairs, with ties counted as half, and is null unless
    both classes are present. To avoid generating pairs, each score is weighted by the number of negatives below it.
    """
    counts_by_score = (
        predictions.filter("score IS NOT NULL")
        .groupBy(*group_columns, "score")
        .agg(*named_exprs(pos="count_if(label = 1)", neg="count_if(label = 0)"))
    )
    ranked = add_exclusive_prefix_sum(
        counts_by_score, "neg_below", "neg", ["score"], group_columns
    )
    # Use decimals because pair counts overflow 64 bits long before row counts do.
    totals = named_exprs(
        positives="coalesce(sum(pos), 0)",
        negatives="coalesce(sum(neg), 0)",
        doubled_wins="sum(CAST(pos AS decimal(18, 0)) * (2 * neg_below + neg))",
    )
    return (
        ranked.groupBy(*group_columns)
        .agg(*totals)
        .selectExpr(
            "*",
            "try_divide(double(doubled_wins), 2 * double(positives) * negatives) AS auc",
        )
        .drop("doubled_wins")
    )


def feature_aucs(matrix: DataFrame) -> DataFrame:
    """Compute the univariate AUC of each numeric feature, ignoring rows where it is null."""
    aucs = roc_auc(
        matrix.unpivot("label", list(NUMERIC), "feature", "score"), ["feature"]
    )
    features = create_literal_df(
        matrix.sparkSession, [(feature,) for feature in NUMERIC], feature="string"
    )
    return features.join(aucs, "feature", "left").fillna(0, ["positives", "negatives"])


def stratified_folds(
    df: DataFrame, label: str, key: str, n_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, assigned round-robin within each class after ordering by a seeded hash of the unique ``key``."""
    numbered = add_row_numbers(df, "fold", [F.xxhash64(F.lit(seed), key), key], [label])
    return numbered.withColumn("fold", F.expr(f"int(fold % {n_folds})"))


def training_readiness(training_df: DataFrame) -> DataFrame:
    """Report class counts and the rows still needed to cross-validate, per campaign and overall (null campaign)."""
    class_counts = named_exprs(
        lead_count="count(*)",
        positives="count_if(replied)",
        negatives="count_if(NOT replied)",
    )
    return union_all(
        [
            training_df.groupBy("campaign_id").agg(*class_counts),
            training_df.agg(*class_counts),
        ]
    ).selectExpr(
        "*",
        f"least(positives, negatives) >= {MIN_CLASS_ROWS} AS can_cross_validate",
        f"greatest({MIN_CLASS_ROWS} - positives, 0) AS positives_needed",
        f"greatest({MIN_CLASS_ROWS} - negatives, 0) AS negatives_needed",
    )
