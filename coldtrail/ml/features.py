"""Encode the training table as numeric features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.concurrency import map_concurrently
from coldtrail.functions.columns import named_exprs
from coldtrail.operators.ranking import add_row_numbers
from coldtrail.operators.skew import lookup_join
from coldtrail.storage.scratch import materialize

# The model's features, in order. Bounces and replies are outcomes, so they are excluded to avoid target leakage.
CATEGORICAL = (
    "campaign_id",
    "tier",
    "email_confidence",
    "verify_result",
    "mailbox_role",
)
NUMERIC = (
    "declares_protected_customer_data",
    "has_ai_signal",
    "rating",
    "review_count",
    "launched_year",
    "category_count",
)
FEATURES = CATEGORICAL + NUMERIC

# Placeholder category for null values.
_NULL_CATEGORY = "NULL"

_DECLARATION_SQL = """CASE WHEN declares_protected_customer_data IN ('yes', 'true') THEN 1
                       WHEN declares_protected_customer_data IN ('no', 'false') THEN 0 END"""


def category_codes(training_df: DataFrame) -> DataFrame:
    """Assign zero-based codes to each categorical feature's values in lexicographic order.

    There can be as many mailbox roles as leads, so the codes are kept in a DataFrame rather than a fitted indexer.
    """
    values = training_df.fillna(_NULL_CATEGORY, CATEGORICAL).unpivot(
        [], list(CATEGORICAL), "feature", "value"
    )
    counts = materialize(
        values.groupBy("feature", "value").agg(*named_exprs(lead_count="count(*)"))
    )
    return add_row_numbers(counts, "code", ["value"], ["feature"]).select(
        "feature", "value", "code", "lead_count"
    )


def encode(leads: DataFrame, codes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``slug``, the features encoded as doubles, and the ``keep`` columns. Missing and unseen values are null."""

    def build_code_lookup(feature: str) -> DataFrame:
        # Separate lookup tables let low-cardinality features be broadcast even if another has high cardinality.
        feature_codes = codes.filter(f"feature = '{feature}'")
        return materialize(
            feature_codes.selectExpr(f"value AS {feature}", "double(code) AS code")
        )

    df = leads.fillna(_NULL_CATEGORY, CATEGORICAL)
    for feature, lookup in zip(
        CATEGORICAL,
        map_concurrently(leads.sparkSession, build_code_lookup, CATEGORICAL),
    ):
        joined = lookup_join(df, lookup, [feature], "left", spread_by="slug")
        df = joined.drop(feature).withColumnRenamed("code", feature)
    return cast_numeric_features(df).select("slug", *FEATURES, *keep)


def cast_numeric_features(leads: DataFrame) -> DataFrame:
    """Cast the numeric features to double, mapping yes/true to 1 and no/false to 0."""
    feature_exprs = {feature: feature for feature in NUMERIC} | {
        "declares_protected_customer_data": _DECLARATION_SQL
    }
    return leads.withColumns(
        {feature: F.expr(f"double({sql})") for feature, sql in feature_exprs.items()}
    )


def with_label(training_df: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the lead replied, otherwise 0."""
    return training_df.selectExpr("*", "int(replied) AS label")


def feature_matrix(training_df: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the encoded training table with its label."""
    return encode(with_label(training_df), codes, keep=["label"])
