import random
from datetime import datetime

import pytest

from coldtrail.errors import OutOfOrderError
from coldtrail.operators.history import history_from_loads, merge_load
from coldtrail.storage.scratch import materialize
from tests.support import to_multiset, make_df, physical_plan

LOAD_SCHEMA = "key int, tier string, note string"
LOAD_TIMES = [datetime(2026, 9, day, 7, 15) for day in range(1, 8)]


def random_loads():
    rng = random.Random(5)
    loads = {
        time: [
            (key, rng.choice([None, "A", "A", "A"]), str(time))
            for key in range(150)
            if rng.random() < 0.75
        ]
        for time in LOAD_TIMES
    }
    return loads | {LOAD_TIMES[4]: []}


def brute_force_history(loads):
    closed, current = [], {}
    for time, rows in loads.items():
        tiers = {key: tier for key, tier, _ in rows}
        for key in [
            key for key in current if key not in tiers or tiers[key] != current[key][1]
        ]:
            closed.append((*current.pop(key), time))
        for row in rows:
            current.setdefault(row[0], (*row, time))
    return closed + [(*version, None) for version in current.values()]


def merge_rows(spark, history_df, rows, time):
    return merge_load(
        history_df, make_df(spark, LOAD_SCHEMA, rows), "key", ["tier"], time
    )


def test_incremental_merge_matches_brute_force(spark):
    loads, history_df = random_loads(), None
    for time, rows in loads.items():
        history_df = materialize(merge_rows(spark, history_df, rows, time))
    assert to_multiset(history_df) == to_multiset(brute_force_history(loads))


def test_full_rebuild_uses_one_shuffle(spark):
    loads = random_loads()
    loads_df = make_df(
        spark,
        f"loaded_at timestamp_ntz, {LOAD_SCHEMA}",
        [(t, *row) for t in loads for row in loads[t]],
    )
    history_df = history_from_loads(loads_df, "key", ["tier"], LOAD_TIMES)
    assert physical_plan(history_df).count("Exchange hashpartitioning") == 1
    assert to_multiset(history_df) == to_multiset(brute_force_history(loads))


@pytest.mark.parametrize("time", LOAD_TIMES[:3])
def test_ignores_untracked_column_changes_at_any_load_time(spark, time):
    history_df = merge_rows(spark, None, [(1, None, "old")], LOAD_TIMES[1])
    assert to_multiset(
        merge_rows(spark, history_df, [(1, None, "new")], time)
    ) == to_multiset(history_df)


@pytest.mark.parametrize("rows", [[(1, "B", "")], [], [(1, "A", ""), (2, "A", "")]])
@pytest.mark.parametrize("time", LOAD_TIMES[:2])
def test_rejects_out_of_order_changes(spark, rows, time):
    history_df = merge_rows(spark, None, [(1, "A", "")], LOAD_TIMES[1])
    with pytest.raises(OutOfOrderError):
        merge_rows(spark, history_df, rows, time)
