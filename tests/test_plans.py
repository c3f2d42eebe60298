"""Tests for shuffles and intermediate writes in query plans, which affect performance at scale but not results."""

import pytest

from coldtrail.catalog import QUERIES
from coldtrail.plans.star import Star
from coldtrail.quality.rules import count_failures, relationship, unique
from tests.support import physical_plan, get_plan_nodes


def test_descriptive_columns_bypass_status_join_and_history_window(
    spark, odd_archive, no_broadcast
):
    dim_lead = Star.read(spark, odd_archive).dim_lead
    nodes = get_plan_nodes(dim_lead)
    column_sets = [
        columns
        for line, columns in nodes
        if ("Join" in line and "_salt" in line) or "lag(" in line
    ]
    assert len(column_sets) >= 2 and not any(
        {"name", "rating"} & columns for columns in column_sets
    )

    dim_lead.collect()
    assert (
        sum(
            line.startswith("Exchange") and "name" in columns
            for line, columns in get_plan_nodes(dim_lead)
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    ["mart_ml_training_set", "check_unique", "feature_auc", "reply_rate_by_category"],
)
def test_unused_columns_are_pruned_from_materialized_dimension(
    spark, odd_archive, written, name
):
    QUERIES[name](spark, odd_archive)
    (dim_lead,) = [df for df in written if "valid_from" in df.columns]
    assert len(dim_lead.columns) <= 16 and "name" not in dim_lead.columns


def test_staging_listings_does_not_shuffle(spark, odd_archive, written):
    staged_df = QUERIES["stg_leads"](spark, odd_archive)
    assert written and not any(
        "Exchange" in physical_plan(df) for df in [staged_df, *written]
    )


def test_key_column_is_unpivoted_once_for_all_rules(spark):
    relations = {
        "parent": spark.range(9).toDF("key"),
        "a": spark.range(3),
        "b": spark.range(12),
    }
    rules = [
        unique("parent", "key"),
        *(relationship(child, "id", "parent", "key") for child in "ab"),
    ]
    failures_df = count_failures(relations, rules)
    assert physical_plan(failures_df).count("stack(1,") == 3
    assert sorted(row.failures for row in failures_df.collect()) == [0, 0, 3]
