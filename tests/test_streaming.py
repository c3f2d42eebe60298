"""Tests for streaming jobs under restarts, replayed micro-batches and load backlogs."""

from contextlib import nullcontext
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from coldtrail.session import default_setting
from coldtrail.sources import schemas
from coldtrail.storage.appendonly import AppendOnlyTable
from coldtrail.streaming.batches import STATE_STORE_SETTING
from coldtrail.streaming.inbox import Inbox
from coldtrail.streaming.leads import feed_lead_changes
from coldtrail.streaming.replies import alert_on_replies, ingest_replies
from coldtrail.streaming.sends import count_weekly_sends
from tests.scenario import MESSAGE_TYPES, make_listing
from tests.support import to_multiset, make_df, to_dict

LOAD_TIMES = [datetime(2026, 10, day, 7, 15) for day in range(1, 5)]
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture
def inbox(folder):
    return Inbox(folder / "inbox")


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Run a job and inject a failure after it writes to a table but before it commits its checkpoint."""
    append_once = AppendOnlyTable.append_once

    def run(table_name, job):
        def append_then_fail(table, partition, df):
            append_once(table, partition, df)
            if table.root.path.endswith(table_name):
                raise RuntimeError("node lost")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="node lost"
        ):
            patch.setattr(AppendOnlyTable, "append_once", append_then_fail)
            job()

    return run


def deliver(inbox, source_name, loaded_at, records):
    rows = [
        {"loaded_at": loaded_at}
        | (record if isinstance(record, dict) else {"line": record})
        for record in records
    ]
    inbox.deliver(
        source_name,
        loaded_at,
        make_df(inbox.root.spark, schemas.get_archive_schema(source_name), rows),
    )


def test_inbox_ignores_duplicate_loads_and_rejects_out_of_order_loads(inbox):
    deliver(inbox, "reply_log", LOAD_TIMES[1], ["a"])
    deliver(inbox, "reply_log", LOAD_TIMES[1], ["a"])
    with pytest.raises(ValueError, match="later"):
        deliver(inbox, "reply_log", LOAD_TIMES[0], ["b"])
    assert [
        inbox.load("reply_log", loaded_at).count() for loaded_at in LOAD_TIMES[:2]
    ] == [0, 1]


def test_watermark_drops_replies_more_than_14_days_late(
    inbox, folder, crash_after_writing
):
    deliver(
        inbox,
        "reply_log",
        LOAD_TIMES[0],
        ["2026-09-20 reply newest", "1960-01-01 reply ancient", "no date"],
    )
    crash_after_writing("replies", lambda: ingest_replies(inbox, folder))
    deliver(
        inbox,
        "reply_log",
        LOAD_TIMES[1],
        ["2026-09-06 reply edge", "2026-09-05 reply late", "2030-01-01 reply typo"],
    )
    deliver(
        inbox,
        "reply_log",
        LOAD_TIMES[2],
        ["2030-01-01 reply typo", "2026-10-02 reply hidden"],
    )

    stored = to_dict(ingest_replies(inbox, folder), "address", "first_loaded_at")
    assert stored == {
        "newest": LOAD_TIMES[0],
        "ancient": LOAD_TIMES[0],
        "edge": LOAD_TIMES[1],
        "typo": LOAD_TIMES[1],
    }
    assert AppendOnlyTable(
        folder / "quarantine", "raw_value string"
    ).read().collect() == [("no date",)]


def test_weekly_counts_deduplicate_sends_and_include_late_bounces(
    spark, inbox, folder, crash_after_writing
):
    def run_job():
        return count_weekly_sends(
            inbox, folder, make_df(spark, schemas.MESSAGE_TYPES, MESSAGE_TYPES)
        )

    lines = [
        "2026-09-01 pitch-c a",
        "2026-09-01 pitch-c A",
        "2026-09-02 pitch-c-t2 b bounced",
        "2026-09-02 odd c",
    ]
    deliver(inbox, "send_log", LOAD_TIMES[0], lines)
    crash_after_writing("increments", run_job)
    assert run_job().collect() == [(date(2026, 8, 31), "pitch-c", 2, 1, 1, 1)]
    deliver(
        inbox,
        "send_log",
        LOAD_TIMES[1],
        ["2026-09-01 pitch-c a bounced", "2026-09-02 pitch-c-t2 b", *lines],
    )
    assert run_job().collect() == [(date(2026, 8, 31), "pitch-c", 2, 1, 2, 0)]


@pytest.mark.parametrize(
    ("chosen", "extension"), [(None, ".zip"), (HDFS_STATE_STORE_PROVIDER, ".delta")]
)
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, inbox, folder, tmp_path, chosen, extension
):
    deliver(inbox, "send_log", LOAD_TIMES[0], ["2026-09-01 pitch a"])
    with (
        default_setting(spark, STATE_STORE_SETTING, chosen) if chosen else nullcontext()
    ):
        count_weekly_sends(
            inbox, folder, make_df(spark, schemas.MESSAGE_TYPES, MESSAGE_TYPES)
        )
        assert spark.conf.get(STATE_STORE_SETTING, None) == chosen
    assert {path.suffix for path in tmp_path.glob("checkpoint/state/0/0/1.*")} & {
        ".zip",
        ".delta",
    } == {extension}


def test_human_reply_triggers_one_alert_even_without_matching_send(
    spark, inbox, folder
):
    key_schema = "address string, campaign_id string, send_id string, lead_key string, slug string, message_type string"
    empty_sends_df = make_df(spark, f"{key_schema}, sent_on date, touch_number int", [])
    assert alert_on_replies(inbox, folder, empty_sends_df).isEmpty()
    for loaded_at, kinds in zip(
        LOAD_TIMES, (["close"], ["reply", "reply"], ["reply", "Reply"])
    ):
        deliver(
            inbox, "reply_log", loaded_at, [f"2026-09-01 {kind} a" for kind in kinds]
        )
        alerts_df = alert_on_replies(inbox, folder, empty_sends_df)
    assert alerts_df.select("address", "send_id").collect() == [("a", None)]


@pytest.mark.parametrize("crash_at", ["lead_state", "lead_changes"])
def test_lead_change_feed_recovers_from_crash(
    inbox, folder, crash_after_writing, crash_at
):
    deliver(inbox, "listings", LOAD_TIMES[0], [make_listing("a"), make_listing("b")])
    deliver(
        inbox,
        "listings",
        LOAD_TIMES[1],
        [make_listing("a", tier=None, verify_result="invalid")],
    )
    crash_after_writing(crash_at, lambda: feed_lead_changes(inbox, folder))
    deliver(inbox, "listings", LOAD_TIMES[2], [make_listing("b", tier="C")])

    assert to_multiset(feed_lead_changes(inbox, folder)) == to_multiset(
        [
            ("demo-a", LOAD_TIMES[0], "new", None),
            ("demo-b", LOAD_TIMES[0], "new", None),
            ("demo-a", LOAD_TIMES[1], "changed", "tier,verify_result"),
            ("demo-b", LOAD_TIMES[1], "removed", None),
            ("demo-a", LOAD_TIMES[2], "removed", None),
            ("demo-b", LOAD_TIMES[2], "returned", None),
        ]
    )
