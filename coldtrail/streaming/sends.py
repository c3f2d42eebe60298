"""Weekly send counts, updated incrementally from the send log."""

from pyspark.sql import DataFrame

from coldtrail.functions.columns import named_exprs, sum_columns
from coldtrail.functions.dates import week_start
from coldtrail.plans.staging import stage_sends
from coldtrail.storage.appendonly import AppendOnlyTable
from coldtrail.storage.location import Location
from coldtrail.storage.warehouse import Warehouse
from coldtrail.streaming.batches import deduplicate_stream, for_each_batch
from coldtrail.streaming.inbox import Inbox

_INCREMENTS_SCHEMA = (
    "week_start date, message_type string, emails_sent bigint, bounced bigint"
)


def count_weekly_sends(
    inbox: Inbox, folder: Location, message_types: DataFrame
) -> DataFrame:
    """Refresh and return the ``weekly_sends`` table.

    Each log line yields a sent event and possibly a bounced event. Each event type is counted once per email,
    so a bounce that arrives weeks late increments the bounce count without requiring a retraction.
    """
    increments_table = AppendOnlyTable(folder / "increments", _INCREMENTS_SCHEMA)
    sends = stage_sends(inbox.stream("send_log")).filter("send_id IS NOT NULL")
    events = sends.withColumn("week_start", week_start("sent_on")).selectExpr(
        "send_id",
        "week_start",
        "message_type",
        "explode(if(bounced, array('sent', 'bounced'), array('sent'))) AS event",
    )

    def write_increments(new_events: DataFrame, batch_name: str) -> None:
        count_exprs = named_exprs(
            emails_sent="count_if(event = 'sent')",
            bounced="count_if(event = 'bounced')",
        )
        increments_table.append_once(
            batch_name,
            new_events.groupBy("week_start", "message_type").agg(*count_exprs),
        )

    for_each_batch(deduplicate_stream(events), folder, write_increments)
    totals = (
        increments_table.read()
        .join(message_types, "message_type")
        .selectExpr(
            "*",
            "if(touch_number = 1, emails_sent, 0) AS first_touches",
            "emails_sent - bounced AS delivered",
        )
        .groupBy("week_start", "campaign_id")
        .agg(*sum_columns("emails_sent", "first_touches", "bounced", "delivered"))
    )
    return Warehouse(folder).replace("weekly_sends", totals)
