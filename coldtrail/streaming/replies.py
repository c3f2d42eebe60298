"""Streaming jobs for the reply log. Each log snapshot largely overlaps the previous one."""

from datetime import datetime

from pyspark.sql import DataFrame

from coldtrail.functions.dates import instant
from coldtrail.operators.incremental import filter_within_lookback, get_lookback_cutoff
from coldtrail.plans import facts, staging
from coldtrail.storage.appendonly import AppendOnlyTable
from coldtrail.storage.location import Location, format_folder_timestamp
from coldtrail.storage.scratch import materialize
from coldtrail.streaming.batches import (
    deduplicate_stream,
    for_each_batch,
    for_each_load,
)
from coldtrail.streaming.inbox import Inbox

REPLIES_SCHEMA = "reply_id string, received_on date, kind string, address string, first_loaded_at timestamp_ntz"
QUARANTINE_SCHEMA = (
    "source_table string, loaded_at timestamp_ntz, reason string, raw_value string"
)
ALERTS_SCHEMA = (
    "reply_id string, received_on date, address string, send_id string, slug string, campaign_id string, "
    "days_to_reply bigint"
)


def ingest_replies(
    inbox: Inbox, folder: Location, lookback_days: int = facts.LOOKBACK_DAYS
) -> DataFrame:
    """Deduplicate and append new replies within the lookback window, then return all stored replies.

    The replies table serves as the stream's state. A watermark can't replace it, because watermarks advance per
    micro-batch rather than per load. Each load is compared only with stored replies within the lookback window.
    """
    replies_table = AppendOnlyTable(folder / "replies", REPLIES_SCHEMA)
    quarantine_table = AppendOnlyTable(folder / "quarantine", QUARANTINE_SCHEMA)

    def process_load(reply_log: DataFrame, loaded_at: datetime) -> None:
        part = format_folder_timestamp(loaded_at)
        quarantine_table.append_once(
            part, staging.find_rejected_rows({"reply_log": reply_log})
        )
        existing = replies_table.read()
        cutoff = get_lookback_cutoff(existing, "received_on", lookback_days)
        candidates = facts.deduplicate_replies(
            filter_within_lookback(
                staging.stage_replies(reply_log), "received_on", cutoff
            )
        )
        new_replies = candidates.join(
            filter_within_lookback(existing, "received_on", cutoff),
            "reply_id",
            "left_anti",
        )
        replies_table.append_once(
            part,
            new_replies.withColumn("first_loaded_at", instant(loaded_at)).select(
                existing.columns
            ),
        )

    for_each_load(inbox, "reply_log", folder, process_load)
    return replies_table.read()


def alert_on_replies(
    inbox: Inbox, folder: Location, fact_sends: DataFrame
) -> DataFrame:
    """Write one alert per human reply, attributed to its lead and campaign, and return all alerts."""
    alerts_table = AppendOnlyTable(folder / "alerts", ALERTS_SCHEMA)
    columns = alerts_table.read().columns

    def write_alerts(replies: DataFrame, batch_name: str) -> None:
        # Attribution reads the replies more than once, and each read would rerun the micro-batch's stateful operator.
        new_replies = materialize(replies)
        attributed = facts.attribute_replies(
            new_replies, facts.prefilter_by_reply_addresses(fact_sends, new_replies)
        )
        alerts_table.append_once(batch_name, attributed.select(columns))

    reply_stream = facts.assign_reply_ids(
        staging.stage_replies(inbox.stream("reply_log"))
    )
    for_each_batch(
        deduplicate_stream(reply_stream.filter("is_human_reply")), folder, write_alerts
    )
    return alerts_table.read()
