"""Tests that jobs limit shuffle and write volume, and that optimized plans return the same rows."""

import gzip
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from coldtrail.jobs import queries
from coldtrail.operators import sieve
from coldtrail.operators.history import merge_load
from coldtrail.plans import dimensions, facts
from coldtrail.plans.star import Star
from coldtrail.quality.rules import unique, find_violations
from coldtrail.storage.scratch import materialize
from coldtrail.storage.warehouse import Warehouse
from tests.support import (
    to_multiset,
    make_df,
    to_dict,
    physical_plan,
    collect_shuffle_metrics,
    shuffled_bytes,
)


def test_unique_check_shuffles_hash_keys_compactly_and_reports_original_values(spark):
    duplicate_keys = ["0a" * 16, "0A" * 16, "\n" * 16, "é" * 16, "0a", ""]
    keys_df = spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS key")
    df = keys_df.union(
        make_df(spark, "key string", [(key,) for key in [*duplicate_keys, None] * 2])
    )
    violations_df = find_violations({"rows": df}, [unique("rows", "key")])
    assert shuffled_bytes(violations_df) < 32 * 20_000
    assert to_dict(violations_df, "value", "occurrences") == dict.fromkeys(
        duplicate_keys, 2
    )


def test_fact_sends_does_not_shuffle_send_id(
    spark, odd_archive, odd_twin, no_broadcast
):
    sends_df = Star.read(spark, odd_archive, reused=["lead_versions"]).fact_sends
    assert not any(
        "send_id" in columns for columns, _ in collect_shuffle_metrics(sends_df)
    )
    odd_twin.assert_same(sends_df, "fact_sends")


@pytest.mark.parametrize(("words", "most"), [(sieve.WORDS, 1010), (4, 10_001)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "WORDS", words)
    bloom = sieve.BloomFilter.of(
        spark.range(0, 10_001, 10).selectExpr("nullif(id, 0) AS key"), ["key"]
    )
    matches = [
        row.key
        for row in bloom.passed(
            spark.range(10_001).selectExpr("int(nullif(id, 0)) AS key")
        ).collect()
    ]
    assert {None, *range(10, 10_001, 10)} <= set(matches) and len(matches) <= most
    assert bloom.words.count() <= words


def make_sends(spark):
    return spark.range(5000).selectExpr(
        *(
            f"string(id) AS {name}"
            for name in ("send_id", "lead_key", "slug", "address")
        ),
        "'c' AS campaign_id",
        "'pitch' AS message_type",
        "1 AS touch_number",
        "DATE '2026-09-01' AS sent_on",
    )


def make_replies(spark):
    return spark.range(20).selectExpr(
        "string(-id) AS reply_id",
        "DATE '2026-09-02' AS received_on",
        "'reply' AS kind",
        "string(id) AS address",
    )


def test_replies_since_does_not_shuffle_sends_to_addresses_without_replies(
    spark, no_broadcast
):
    replies_df = facts.replies_since(
        make_replies(spark), make_sends(spark), date(2026, 9, 1)
    )
    assert max(count for _, count in collect_shuffle_metrics(replies_df)) < 100
    assert to_dict(replies_df, "reply_id", "send_id") == {
        str(-number): str(number) for number in range(20)
    }


def test_hash_keys_are_stored_close_to_their_binary_size(spark, folder, tmp_path):
    keys_df = spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS key")
    warehouse = Warehouse(folder)
    tables = {
        "whole": warehouse.replace("whole", keys_df),
        "parted": warehouse.replace_parts("parted", keys_df, F.lit("a")),
    }
    for name, df in tables.items():
        assert to_multiset(df) == to_multiset(keys_df)
        assert (
            sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))
            < 22 * 20_000
        )


def make_notes(spark, tier_expr):
    """Build a DataFrame of 2,000 keys, each with an incompressible 512-character note."""
    hash_exprs = ", ".join(f"sha2(concat(id, '{salt}'), 512)" for salt in "abcd")
    return materialize(
        spark.range(2000).selectExpr(
            "id AS key", f"{tier_expr} AS tier", f"concat({hash_exprs}) AS note"
        )
    )


def test_merge_shuffles_untracked_columns_only_for_changed_keys(spark, no_broadcast):
    history_df = merge_load(
        None,
        make_notes(spark, "'A'").filter("key > 0"),
        "key",
        ["tier"],
        datetime(2026, 9, 1),
    )
    snapshot_df = make_notes(spark, "if(id < 10, NULL, 'A')").filter("key < 1999")
    merged_df = merge_load(
        history_df, snapshot_df, "key", ["tier"], datetime(2026, 9, 2)
    )
    assert shuffled_bytes(merged_df) < 100 * 512
    intervals_df = merged_df.selectExpr("tier", "day(valid_from)", "day(valid_to)")
    assert to_multiset(intervals_df) == {
        ("A", 1, None): 1989,
        ("A", 1, 2): 10,
        (None, 2, None): 10,
    }


def test_deduplicate_leads_shuffles_full_rows_only_for_duplicates(
    spark, no_broadcast, written
):
    listings_df = make_notes(spark, "'A'").union(
        make_notes(spark, "'B'").filter("key < 10")
    )
    leads_df = dimensions.deduplicate_leads(
        listings_df.withColumnRenamed("key", "slug"), one_load=True
    )
    shuffled_dfs = [
        df for df in [leads_df, *written] if "Exchange" in physical_plan(df)
    ]
    assert sum(map(shuffled_bytes, shuffled_dfs)) < 200 * 512
    assert to_multiset(leads_df.select("slug", "tier")) == to_multiset(
        (key, "B" if key < 10 else "A") for key in range(2000)
    )


def test_merge_joins_full_rows_to_status_only_for_changed_listings(spark, no_broadcast):
    statuses_df = make_df(
        spark,
        "contact_email string, priority int, slug string, status string",
        [("1", 1, "1", "sent")],
    )

    def apply_load(history_df, tier_expr, day):
        tracked_exprs = (
            f"string(key) AS {name}"
            for name in ("slug", "contact_email", "email_confidence", "verify_result")
        )
        leads_df = make_notes(spark, tier_expr).selectExpr(
            *tracked_exprs, "tier", "note"
        )
        return dimensions.update_lead_history(
            history_df, leads_df, statuses_df, datetime(2026, 9, day)
        )

    merged_df = apply_load(
        materialize(apply_load(None, "'A'", 1)), "if(id < 10, 'B', 'A')", 2
    )
    assert shuffled_bytes(merged_df) < 100 * 512
    assert to_multiset(merged_df.filter("tier = 'B'").select("status")) == {
        ("sent",): 1,
        ("none",): 9,
    }


def test_fact_replies_does_not_shuffle_sends_to_addresses_without_replies(
    spark, no_broadcast
):
    replies_df = facts.fact_replies(make_replies(spark), make_sends(spark))
    assert max(count for _, count in collect_shuffle_metrics(replies_df)) < 100
    assert to_dict(replies_df, "reply_id", "send_id") == {
        str(-number): str(number) for number in range(20)
    }


def test_fact_sends_at_resolves_only_addresses_with_replies(
    spark, odd_archive, odd_twin, no_broadcast
):
    star = Star.read(spark, odd_archive, reused=["lead_versions"])
    rarest_address_sql = (
        "SELECT address FROM fact_sends GROUP BY ALL ORDER BY count(*), address LIMIT 1"
    )
    sends_df = star.fact_sends_at(
        star.archive.runs[-1],
        make_df(spark, "address string", odd_twin.rows(rarest_address_sql)),
    )
    assert (
        max(
            count
            for columns, count in collect_shuffle_metrics(sends_df)
            if "sent_on" in columns
        )
        < 10
    )
    odd_twin.assert_same(
        sends_df, f"SELECT * FROM fact_sends WHERE address = ({rarest_address_sql})"
    )


def test_fact_sends_shuffles_versions_only_for_leads_that_own_an_address(
    spark, no_broadcast
):
    sends_df = make_sends(spark)
    staged_df = sends_df.selectExpr(
        "sent_on",
        "message_type",
        "address",
        "false AS bounced",
        "'' AS message_id",
        "send_id",
    )
    message_types_df = make_df(
        spark,
        "message_type string, campaign_id string, touch_number int",
        [("pitch", "c", 1)],
    )
    versions_df = sends_df.selectExpr(
        "slug", "lead_key", "TIMESTAMP_NTZ '2026-08-01' AS valid_from"
    )
    owners_df = make_df(spark, "address string, slug string", [("1", "7"), ("2", "8")])
    resolved_df = facts.fact_sends(
        materialize(staged_df), message_types_df, owners_df, materialize(versions_df)
    )
    assert (
        max(
            count
            for columns, count in collect_shuffle_metrics(resolved_df)
            if "lead_key" in columns
        )
        < 10
    )
    assert to_dict(resolved_df, "address", "lead_key") == {"1": "7", "2": "8"}


def test_descriptive_columns_are_shuffled_once_per_version_and_not_per_load(
    spark, odd_archive, odd_twin, no_broadcast
):
    dim_lead_df = Star.read(spark, odd_archive).dim_lead
    shuffles = collect_shuffle_metrics(dim_lead_df)
    assert sum({"tier", "loaded_at"} <= columns for columns, _ in shuffles) == 2
    descriptive_row_count = sum(
        count for columns, count in shuffles if "name" in columns
    )
    assert descriptive_row_count < 1.05 * len(odd_twin.rows("SELECT * FROM dim_lead"))
    odd_twin.assert_same(dim_lead_df, "dim_lead")


def test_fact_replies_at_shuffles_only_sends_matching_recent_replies(
    spark, odd_archive, no_broadcast
):
    star = Star.read(spark, odd_archive, reused=["lead_versions"])
    reply_dates = sorted(row.received_on for row in star.replies.collect())
    recent_df = star.fact_replies_at(star.archive.runs[-1], reply_dates[-5])
    assert (
        max(count for _, count in collect_shuffle_metrics(recent_df))
        < star.fact_sends.count() / 2
    )
    assert to_multiset(recent_df) == to_multiset(
        star.fact_replies.filter(F.col("received_on") >= reply_dates[-5])
    )
