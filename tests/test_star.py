"""Tests for the star schema's business rules, using inputs small enough to verify by hand."""

from datetime import date, datetime
from hashlib import md5

import pytest

from coldtrail.errors import RejectedRowsError
from coldtrail.plans import dimensions
from coldtrail.plans.queries import stg_sends
from coldtrail.plans.star import RELATIONS, Star
from coldtrail.quality.queries import rejected_raw_rows
from coldtrail.reports.queries import funnel_stage_totals
from tests.scenario import (
    FIRST_RUN,
    Inputs,
    build_archive_tables,
    make_listing,
    make_status,
)
from tests.support import to_multiset, to_dict, physical_plan, write_archive


@pytest.fixture
def star_of(spark, tmp_path):
    def build_star(loads, reused=("fact_sends",)):
        return Star.read(
            spark, write_archive(tmp_path, **build_archive_tables(loads)), reused
        )

    return build_star


def september(day):
    return date(2026, 9, day)


def test_marts_match_expected_values_for_default_scenario(spark, star_of, tmp_path):
    star = star_of({FIRST_RUN: Inputs()})
    assert to_multiset(star.mart_reply_rate_by_message_type) == to_multiset(
        [
            ("pitch", "pitch-b", 1, 2, 1, 1, 0, 0.0, september(1), september(1)),
            ("research", "research", 1, 2, 0, 2, 0, 0.0, september(2), september(8)),
            ("pitch-c", "pitch-c", 1, 1, 0, 1, 1, 1.0, september(3), september(3)),
            ("pitch-c-t2", "pitch-c", 2, 1, 0, 1, 0, 0.0, september(8), september(8)),
        ]
    )
    assert to_multiset(star.mart_weekly_funnel) == to_multiset(
        [
            (date(2026, 8, 31), "2026-W36", 4, 4, 4, 1, 3, 0, 1),
            (september(7), "2026-W37", 1, 2, 1, 0, 2, 1, 0),
        ]
    )
    assert star.mart_ml_training_set.filter("replied").collect() == [
        (
            "demo-delta",
            september(3),
            "pitch-c",
            "A",
            "yes",
            True,
            "HIGH",
            "ok",
            4.5,
            10,
            2025,
            1,
            "delta",
            True,
        )
    ]
    totals_df = funnel_stage_totals(spark, str(tmp_path))
    assert to_dict(totals_df, "position", "total") == dict(
        enumerate([5, 5, 5, 6, 5, 2, 1], start=1)
    )


def test_send_log_parsing_edge_cases(spark, star_of, tmp_path):
    lines = [
        " 2026-09-01 pitch A@Example.com bounced twice ",
        "2026-09-01 pitch a@example.com <7>",
        "2026-09-01  a@example.com",
        "2026-09-01 pitch",
        "#2026-09-01 pitch a@example.com",
        "   ",
        " # indented",
    ]
    star = star_of({FIRST_RUN: Inputs(sends=lines)})
    send_id, empty_type_id = (
        md5(f"2026-09-01|{t}|a@example.com".encode()).hexdigest() for t in ("pitch", "")
    )
    assert to_multiset(star.stg_sends.drop("loaded_at", "sent_on")) == to_multiset(
        [
            (send_id, "pitch", "a@example.com", True, None),
            (send_id, "pitch", "a@example.com", False, "<7>"),
            (empty_type_id, "", "a@example.com", False, None),
            (None, "pitch", None, False, None),
        ]
    )
    with pytest.raises(RejectedRowsError, match="1 rejected, such as ' # indented'"):
        rejected_raw_rows(spark, str(tmp_path), strict=True)


def test_address_mapping_prefers_status_file_over_smallest_slug(star_of):
    listings = [
        make_listing(name, contact_email=f"{name[0]}@example.com")
        for name in ("a1", "a2", "b1", "b2")
    ]
    star = star_of(
        {
            FIRST_RUN: Inputs(
                listings=listings, statuses=[make_status("a", slug="demo-a2")]
            )
        }
    )
    assert to_dict(star.address_to_lead, "address", "slug") == {
        "a@example.com": "demo-a2",
        "b@example.com": "demo-b1",
    }


def test_send_joins_lead_version_effective_at_midnight(star_of):
    first = datetime(2026, 9, 5, 7, 15)
    morning = datetime(2026, 9, 10, 7, 15)
    midnight = datetime(2026, 9, 15)
    removed = datetime(2026, 9, 20, 7, 15)
    restored = datetime(2026, 9, 25, 7, 15)
    expected = {
        1: first,
        10: first,
        11: morning,
        15: midnight,
        22: midnight,
        26: restored,
    }
    sends = [f"{september(day)} pitch alpha@example.com" for day in expected]
    tiers = {first: "A", morning: "B", midnight: "C", restored: "C"}
    loads = {
        time: Inputs(listings=[make_listing("alpha", tier=tier)], sends=sends)
        for time, tier in tiers.items()
    }
    star = star_of(
        loads | {removed: Inputs(listings=[make_listing("beta")], sends=sends)}
    )
    joined_df = star.fact_sends.join(star.dim_lead, "lead_key").selectExpr(
        "day(sent_on) AS day", "valid_from"
    )
    assert to_dict(joined_df, "day", "valid_from") == expected


def test_reply_is_attributed_to_latest_first_touch(star_of):
    send_day_by_type = {"pitch": 5, "research": 10, "pitch-c": 10, "pitch-c-t2": 12}
    sends = [
        f"{september(day)} {name} alpha@example.com bounced"
        for name, day in send_day_by_type.items()
    ]
    replies = [f"{september(day)} reply alpha@example.com" for day in (4, 5, 13, 13)]
    tie_winner = min(
        "research",
        "pitch-c",
        key=lambda t: md5(f"2026-09-10|{t}|alpha@example.com".encode()).digest(),
    )
    fact_replies = star_of(
        {FIRST_RUN: Inputs(sends=sends, replies=replies)}
    ).fact_replies
    assert to_multiset(
        fact_replies.selectExpr("day(received_on)", "message_type", "days_to_reply")
    ) == to_multiset([(4, None, None), (5, "pitch", 0), (13, tie_winner, 3)])


def test_inactive_weeks_are_zero_filled_and_reply_rate_is_null_without_deliveries(
    star_of,
):
    replies = [
        "2026-08-03 reply alpha@example.com",
        "2026-09-15 close alpha@example.com",
    ]
    star = star_of(
        {
            FIRST_RUN: Inputs(
                sends=["2026-09-01 pitch alpha@example.com bounced"], replies=replies
            )
        }
    )
    assert to_multiset(
        star.mart_weekly_funnel.select(
            "iso_week_label", "emails_sent", "machine_responses"
        )
    ) == to_multiset([("2026-W36", 1, 0), ("2026-W37", 0, 0), ("2026-W38", 0, 1)])
    assert star.mart_reply_rate_by_message_type.first().reply_rate is None


def test_empty_archive_produces_empty_relations(spark, tmp_path):
    relations = Star.read(
        spark, write_archive(tmp_path), reused=["dim_lead", "fact_sends"]
    ).relations()
    assert [name for name in RELATIONS if not relations[name].isEmpty()] == ["dim_date"]
    assert stg_sends(spark, str(tmp_path)).isEmpty() and spark.catalog.tableExists(
        "stg_sends"
    )


def test_dim_date_attributes_and_range_validation(spark):
    days = {row.date_day: row[1:] for row in dimensions.dim_date(spark).collect()}
    assert len(days) == 579
    new_year = date(2027, 1, 1)
    assert days[new_year] == (
        date(2026, 12, 28),
        2026,
        53,
        "2026-W53",
        new_year,
        2027,
        "Friday",
        False,
    )
    with pytest.raises(ValueError, match="before its start"):
        dimensions.dim_date(spark, september(2), september(1))


def test_scan_pushes_down_latest_load_filter_and_prunes_columns(star_of):
    plan = physical_plan(star_of({FIRST_RUN: Inputs()}).address_to_lead)
    assert "EqualTo(loaded_at," in plan
    assert (
        "ReadSchema: struct<loaded_at:timestamp_ntz,slug:string,contact_email:string>"
        in plan
    )
