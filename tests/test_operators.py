"""Tests for the generic operators, compared with brute-force results on small random inputs."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from coldtrail.operators.asof import asof_join, is_effective_at, with_effective_range
from coldtrail.operators.components import connected_components
from coldtrail.operators.incremental import get_lookback_cutoff, upsert_recent
from coldtrail.operators.ranking import (
    first_per_key,
    add_row_numbers,
    add_exclusive_prefix_sum,
)
from coldtrail.operators.skew import lookup_join
from tests.support import to_multiset, make_df, to_dict, physical_plan


def largest_partition_share(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, no_coalescing, hot_key
):
    df = spark.range(12_000).selectExpr("id", f"if(id % 2 = 0, {hot_key}, id) AS key")
    lookup_df = spark.range(6_000).groupBy(F.col("id").alias("key")).count()
    joined_df = lookup_join(df, lookup_df, ["key"], "left", spread_by="id")
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", "left"))
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.5
    assert largest_partition_share(joined_df) < 0.25


def test_salted_inner_join_matches_unsalted_join(spark, no_broadcast):
    df = spark.range(300).selectExpr(
        "id % 3 AS a", "if(id < 200, 0, id % 7) AS b", "id"
    )
    lookup_df = spark.range(30).selectExpr("id % 3 AS a", "id % 5 AS b", "id AS value")
    joined_df = lookup_join(df, lookup_df, ["a", "b"], "inner", spread_by="id")
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, ["a", "b"]))


def test_salted_join_rejects_mismatched_key_types(spark, no_broadcast):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            spark.range(9),
            spark.range(9).selectExpr("int(id) AS id"),
            ["id"],
            "left",
            spread_by="id",
        )


def test_lookup_is_broadcast_only_when_source_is_small(spark):
    df = spark.range(10).selectExpr("id", "id AS key")

    def get_join_plan(lookup_size):
        return physical_plan(
            lookup_join(
                df,
                spark.range(lookup_size).toDF("key"),
                ["key"],
                "left",
                spread_by="id",
            )
        )

    assert "_salt" not in get_join_plan(100)
    assert "_salt" in get_join_plan(10**9)


def test_first_per_key_deduplicates_before_shuffle(spark):
    deduped_df = first_per_key(
        spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key", "id"),
        ["key"],
        ["id DESC"],
    )
    assert "Partial" in physical_plan(deduped_df).partition("Exchange")[2]
    assert to_dict(deduped_df, "key", "id") == {0: 98, 1: 99}


def test_prefix_sum_continues_across_range_partitions(spark, no_coalescing):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), position, rng.randrange(-3, 9))
        for position in rng.sample(range(900), 900)
    ]
    expected = {}
    for group in "ab":
        group_rows = sorted(row for row in rows if row[0] == group)
        expected |= zip(
            [row[1] for row in group_rows],
            accumulate([row[2] for row in group_rows], initial=0),
        )
    totals_df = add_exclusive_prefix_sum(
        make_df(spark, "g string, place int, n int", rows),
        "before",
        "n",
        ["place"],
        ["g"],
    )
    assert to_dict(totals_df, "place", "before") == expected


def test_rows_are_numbered_in_parallel(spark, no_coalescing):
    numbered_df = add_row_numbers(spark.range(4000), "place", [F.desc("id")], start=1)
    assert to_dict(numbered_df, "id", "place") == {
        row_id: 4000 - row_id for row_id in range(4000)
    }
    assert largest_partition_share(numbered_df) < 0.25


def join_latest_events(df, events_df):
    return asof_join(
        df,
        events_df,
        ["key"],
        row_id="id",
        row_time="at",
        event_id="id",
        event_time="at",
        into="event",
    )


def test_asof_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, no_coalescing
):
    df = spark.range(12_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id AS at", "id"
    )
    joined_df = join_latest_events(
        df, spark.range(0, 12_000, 1000).selectExpr("0L AS key", "id AS at", "id")
    )
    assert to_dict(joined_df, "id", "event.id") == {
        n: None if n % 2 else n - n % 1000 for n in range(12_000)
    }
    assert largest_partition_share(joined_df) < 0.25


def test_asof_join_picks_latest_event_and_breaks_ties_by_smallest_id(spark):
    rng = random.Random(3)

    def make_random_rows(count):
        return [
            (rng.choice([None, *"aaabcdefg"]), rng.choice([None, *range(15)]), n)
            for n in range(count)
        ]

    rows = make_random_rows(200)
    events = make_random_rows(60)

    def find_event_id(key, time):
        candidates = [
            e
            for e in events
            if None not in (key, time, e[1]) and e[0] == key and e[1] <= time
        ]
        return min(candidates, key=lambda e: (-e[1], e[2]))[2] if candidates else None

    joined_df = join_latest_events(
        *(make_df(spark, "key string, at int, id int", side) for side in (rows, events))
    )
    assert to_dict(joined_df, "id", "event.id") == {
        row_id: find_event_id(key, time) for key, time, row_id in rows
    }


def test_exactly_one_version_is_effective_at_any_time(spark):
    versions_df = with_effective_range(
        make_df(spark, "key int, start int", [(0, 5), (0, 2), (0, 6)]), "key", "start"
    )
    matched_df = (
        spark.range(8)
        .selectExpr("id", "0 AS key")
        .join(versions_df, "key")
        .filter(is_effective_at("id"))
    )
    assert to_dict(matched_df, "id", "start") == dict(
        enumerate([2, 2, 2, 2, 2, 5, 6, 6])
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, 1001 + n) for n in range(100)]
        + [(5000, 5000)]
    )
    edges += [tuple(rng.sample(range(2000, 2100), 2)) for _ in range(45)]
    expected = []
    for edge in ({a, b} for a, b in edges if a != b):
        expected = [c for c in expected if not c & edge] + [
            edge.union(*(c for c in expected if c & edge))
        ]

    labels = to_dict(
        connected_components(make_df(spark, "a int, b int", edges)), "node", "component"
    )
    actual = [
        sorted(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    ]
    assert sorted(actual) == sorted(map(sorted, expected))


def test_connected_components_on_empty_graph(spark):
    assert (
        connected_components(make_df(spark, "a int, b int", []))
        .select("node", "component")
        .isEmpty()
    )


def test_upsert_only_affects_rows_within_lookback_window(spark):
    def make_table(source, **day_by_id):
        rows = [(key, date(2026, 9, day), source) for key, day in day_by_id.items()]
        return make_df(spark, "id string, day date, source string", rows)

    stored_df = make_table("stored", old=5, edge=6, withdrawn=10, newest=20)
    batch_df = make_table("batch", old=5, too_late=5, edge=6, just_in_time=6, newest=20)
    cutoff = get_lookback_cutoff(stored_df, "day", 14)
    assert to_dict(
        upsert_recent(stored_df, batch_df, "id", "day", cutoff), "id", "source"
    ) == {
        "old": "stored",
        "withdrawn": "stored",
        "edge": "batch",
        "just_in_time": "batch",
        "newest": "batch",
    }

    empty_df = make_table("stored")
    assert to_multiset(
        upsert_recent(
            empty_df, batch_df, "id", "day", get_lookback_cutoff(empty_df, "day", 14)
        )
    ) == to_multiset(batch_df)
    with pytest.raises(ValueError, match="negative"):
        get_lookback_cutoff(stored_df, "day", -1)
