"""Tests that the training set stays complete when most sends and loads are pruned early."""

from datetime import datetime

import pytest

from coldtrail.ml import queries
from coldtrail.ml.training import TrainingData, held_out_scores
from coldtrail.plans.first_contact import build_training_set
from coldtrail.plans.star import Star
from tests.scenario import (
    MESSAGE_TYPES,
    Inputs,
    build_archive_tables,
    make_listing,
    make_status,
)
from tests.support import (
    to_multiset,
    to_dict,
    physical_plan,
    get_plan_nodes,
    collect_shuffle_metrics,
    write_archive,
)


def test_training_resolves_one_send_per_address_and_no_later_lead_versions(
    spark, tmp_path, written
):
    # Synthetic data: a lead that changes in every load and is emailed repeatedly.
    sends = [
        f"2026-09-0{day} {kind} alpha@example.com"
        for day in range(2, 9)
        for kind in ("pitch", "pitch-c-t2")
    ]
    loads = {
        datetime(2026, 9, day): Inputs(
            [make_listing("alpha", tier=str(day)), make_listing("beta")], sends=sends
        )
        for day in (1, 3, 5, 7)
    }
    assert (
        queries.feature_matrix(
            spark, write_archive(tmp_path, **build_archive_tables(loads))
        ).count()
        == 1
    )
    assert {df.count() for df in written if "lead_key" in df.columns} == {1}


def test_later_loads_are_filtered_to_contacted_leads(spark, tmp_path, written):
    # Synthetic data: beta first appears in the second load, along with leads that are never emailed.
    lead_names = ["alpha", "beta", *map(str, range(100))]
    sends = [f"2026-09-02 pitch {name}@example.com" for name in lead_names[:2]]
    loads = {
        datetime(2026, 9, day): Inputs(
            [make_listing(name, reviews=str(day)) for name in names], sends=sends
        )
        for day, names in ((1, lead_names[:1]), (3, lead_names), (5, lead_names[:2]))
    }
    training_df = build_training_set(
        Star.read(spark, write_archive(tmp_path, **build_archive_tables(loads)))
    )
    assert to_dict(training_df, "slug", "review_count") == {
        "demo-alpha": 1,
        "demo-beta": 3,
    }
    assert (
        max(
            count
            for df in written
            if "Exchange" in physical_plan(df)
            for _, count in collect_shuffle_metrics(df)
        )
        < 100
    )


def test_earliest_touch_is_found_without_sorting_send_log(spark, tmp_path, written):
    # Synthetic data: the earliest date is before the Unix epoch and has sends from two campaigns.
    days = ("9999-12-31", "2026-09-02", "1969-12-31", "0001-01-01")
    sends = [
        f"{day} {kind} alpha@example.com"
        for day in days
        for kind in ("research", "pitch-c")
    ]
    archive = write_archive(
        tmp_path, **build_archive_tables({datetime(2026, 9, 1): Inputs(sends=sends)})
    )
    training_df = build_training_set(Star.read(spark, archive))
    assert training_df.selectExpr("string(sent_on)", "campaign_id").collect() == [
        ("0001-01-01", "pitch-c")
    ]
    earliest_df = next(df for df in written if "sent_on" in df.columns)
    operators = [
        node.split("(")[0]
        for node, _ in get_plan_nodes(earliest_df)
        if node.startswith(("Sort", "HashAggregate"))
    ]
    assert operators[-1] == "HashAggregate"


@pytest.mark.parametrize("is_large", [False, True])
def test_training_set_matches_mart_with_ties_late_listings_and_id_collisions(
    spark, tmp_path, request, is_large
):
    # Synthetic data: the first two lines share a send ID. The bounced one, with an unknown message type, is kept.
    sends = [
        "2026-09-01 pitch a|b@example.com",
        "2026-09-01 pitch|a b@example.com bounced",
        "2026-09-04 pitch a|b@example.com",
        *(
            f"2026-09-03 {kind} {user}@example.com"
            for kind in ("pitch", "twin", "research")
            for user in ("alpha", "old")
        ),
        "2026-09-06 pitch alpha@example.com",
        "2026-09-02 pitch beta@example.com",
        "2026-09-04 pitch gamma@example.com",
    ]
    replies = [
        f"2026-09-0{day} reply {user}@example.com"
        for day, user in ((2, "a|b"), (7, "alpha"), (3, "gamma"))
    ]
    lead_names = ("alpha", "beta", "gamma", "a|b")
    statuses = [make_status("old", slug="demo-alpha"), make_status("alpha")]
    loads = {
        datetime(2026, 9, day): Inputs(
            [make_listing(name, reviews=str(day)) for name in names],
            load_statuses,
            sends,
            replies,
        )
        for day, names, load_statuses in (
            (1, ("alpha", "gamma", "a|b"), statuses[:1]),
            (3, ("alpha", "beta", "a|b"), statuses),
            (5, lead_names, statuses),
        )
    }
    tables = build_archive_tables(loads) | {
        "message_types": [*MESSAGE_TYPES, ("twin", "pitch-b", 1)]
    }
    archive = write_archive(tmp_path, **tables)
    expected = to_multiset(
        Star.read(
            spark, archive, reused=["dim_lead", "fact_sends"]
        ).mart_ml_training_set
    )
    if is_large:
        request.getfixturevalue("no_broadcast")
    training_df = build_training_set(Star.read(spark, archive))
    assert to_multiset(training_df) == expected
    assert to_dict(training_df, "slug", "replied") == {
        f"demo-{name}": name == "alpha" for name in lead_names
    }


def test_cross_validation_on_pruned_sends_matches_full_star_schema(
    spark, odd_archive, written
):
    scores_df = queries.cross_validate_reply_model(spark, odd_archive, trees=3)
    (sends_df,) = [df for df in written if "send_id" in df.columns]
    star = Star.read(
        spark, odd_archive, reused=["dim_lead", "fact_sends", "mart_ml_training_set"]
    )
    assert sends_df.count() < star.fact_sends.count() / 2
    assert to_multiset(scores_df.drop("pooled_auc")) == to_multiset(
        held_out_scores(TrainingData.prepare(star.mart_ml_training_set), 3)
    )
